"""Byte-level BPE encoding and decoding in batched NumPy merge rounds.

The distinct words of many texts lie in one flat array of symbols. Each round looks up every neighbouring pair by
binary search over the sorted pair keys, and every word merges its pair of lowest rank, all words at once. Words
that have no pair left drop out, so a batch takes as many rounds as its hardest word needs.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from churnlens.llm.documents import map_texts, read_documents
from churnlens.llm.word_table import WordTable, take_runs

#: How byte-level BPE splits a text into words before merging.
_WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: visible Latin-1 characters stand for themselves,
    the others for the code points from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Codec:
    """A byte-level BPE vocabulary in the JSON format of the `tokenizers` library."""

    def __init__(self, data: bytes):
        spec = json.loads(data)
        vocabulary = spec["model"]["vocab"]
        letters = _byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.byte_ids = np.array([vocabulary[c] for c in letters], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        pieces = {i: bytes(byte_of[c] for c in s) for s, i in vocabulary.items()} | {i: s.encode() for s, i in self.special.items()}
        in_order = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.piece_lengths = np.array([len(p) for p in in_order], dtype=np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(in_order), dtype=np.uint8)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.table = WordTable(self._encode_words)

    def words(self, text: str) -> list[str]:
        """The text cut into the words that merges never cross; special tokens are words of their own."""
        if self.split_special is None or not self.split_special.search(text):
            return _WORDS.findall(text)
        out: list[str] = []
        for part in self.split_special.split(text):
            out += [part] if part in self.special else _WORDS.findall(part)
        return out

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = [b"" if w in self.special else w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(d) for d in data], dtype=np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(data), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done_owner, done_symbols = [], []
        for i, w in enumerate(words):
            if w in self.special:
                done_owner.append(np.array([i]))
                done_symbols.append(np.array([self.special[w]]))
        while len(symbols):
            rank = np.full(len(symbols), _NO_RANK)  # of the pair that begins at each symbol
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
            rank[:-1][known] = self.ranks[at[known]]
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            size = np.diff(np.append(first, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            still = lowest != _NO_RANK
            done_owner.append(owner[~still])
            done_symbols.append(symbols[~still])
            symbols, owner, hit, lowest = symbols[still], owner[still], (rank == lowest)[still], lowest[still]
            # In a run of equal symbols pairs overlap: every second one merges, from the left.
            where = np.flatnonzero(hit)
            run = np.cumsum(np.concatenate(([0], np.diff(where) != 1)))[: len(where)]
            begins = where[np.searchsorted(run, run)]
            where = where[(where - begins) % 2 == 0]
            symbols[where] = self.merged[lowest[where]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[where + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owners, out = np.concatenate(done_owner or [owner]), np.concatenate(done_symbols or [symbols])
        return out[np.argsort(owners, kind="stable")], np.bincount(owners.astype(np.int64), minlength=len(words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        words = [self.words(t) for t in texts]
        rows = self.table.rows([w for ws in words for w in ws])
        ids, ends = self.table.gather(rows), np.cumsum(np.append(0, self.table.lengths[rows]))
        cuts = ends[np.cumsum([len(ws) for ws in words])]
        return np.split(ids, cuts[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids; bytes that are not UTF-8 become replacement characters."""
        return take_runs(self.piece_bytes, self.piece_starts[ids], self.piece_lengths[ids]).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(data: bytes) -> Codec:
    """The codec of a vocabulary file's content; a Python worker keeps it, with its words, from task to task."""
    return Codec(data)


def read_vocabulary(path: str) -> bytes:
    """Content of a vocabulary file on the Spark driver; it is a few MB whatever the corpus, and travels with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """One row per document: `doc_id` and `ids`, the token ids of its whole text (none for a NULL or empty text)."""

    def work(texts: list[str]) -> dict[str, list]:
        return {"ids": _id_arrays(load_codec(vocabulary).encode(texts))}

    return map_texts(docs, work, "ids array<int>")


def _id_arrays(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32)).cast(pa.list_(pa.field("element", pa.int32(), True)))


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Turns `doc_id` and `ids` back into `doc_id` and `text`; NULL ids give an empty text."""

    def batches(parts):
        schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
        codec = load_codec(vocabulary)
        for part in parts:
            texts = [codec.decode(np.array(x or [], dtype=np.int64)) for x in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], schema=schema)

    return encoded.select(encoded["doc_id"].cast("long").alias("doc_id"), "ids").mapInArrow(batches, "doc_id bigint, text string")


def round_trip_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encodes and decodes each text in one pass and keeps counts and digests only: number of tokens, SHA-256 of the
    ids as little-endian unsigned 32-bit integers, and SHA-256 of the decoded text."""

    def work(texts: list[str]) -> dict[str, list]:
        codec = load_codec(vocabulary)
        ids = codec.encode(texts)
        return {
            "n_tokens": [len(x) for x in ids],
            "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids],
        }

    return map_texts(docs, work, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def byte_bpe_round_trip(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes every document with the byte-level BPE vocabulary file (by default the one of 50,257 tokens in
    `$TOKENIZER_DIR`), decodes it again, and reports token counts and digests of both."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip_digests(read_documents(spark, source), read_vocabulary(path))
