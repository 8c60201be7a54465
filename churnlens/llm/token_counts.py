"""Exact SentencePiece BPE token counts at every prefix of a text, by dynamic programming.

Encoding each prefix anew would take quadratic time. But the tokens of a prefix are those of a shorter prefix plus one
last token, and a piece is that last token exactly when the piece before it and the piece itself stay apart when
encoded together. So one pass over the characters finds the last token and the count of every prefix. Pieces never
hold a space after a letter, so the pass runs per word and repeated words are looked up.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.bpe import read_vocabulary
from churnlens.llm.documents import map_texts, read_documents
from churnlens.llm.word_table import WordTable, take_runs

_SPACE = "▁"
_WORDS = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


_NO_PAIRS = np.array([-1], dtype=np.int64), np.array([False])


def _merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, values = np.concatenate((a[0], b[0])), np.concatenate((a[1], b[1]))
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


class PrefixCounter:
    """Counts the tokens of all prefixes for a SentencePiece BPE model with byte fallback that leaves texts as they are,
    but for spaces shown as U+2581 and one space put in front."""

    def __init__(self, data: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        if model.normalize(" Ａ  b ") != f"{_SPACE * 2}Ａ{_SPACE * 2}b{_SPACE}":
            raise ValueError("the model changes texts before encoding; prefixes of its texts are not prefixes of ours")
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = [model.id_to_piece(i) for i in plain]
        self.scores = {p: model.get_score(i) for p, i in zip(self.pieces, plain)}
        if any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in self.pieces):
            raise ValueError("the model has pieces that go on after a space; words cannot be encoded one by one")
        # A trie over the pieces: (node, character) to the next node, as sorted keys; node 0 is the root.
        nodes = {"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = sorted((nodes[stem[:-1]] << 21 | ord(stem[-1]), node) for stem, node in nodes.items() if stem)
        self.step_keys, self.step_nodes = (np.array(x, dtype=np.int64) for x in zip(*steps))
        self.piece_at = np.full(len(nodes), -1, dtype=np.int64)
        self.piece_at[[nodes[p] for p in self.pieces]] = np.arange(len(self.pieces))
        # Known pairs by key: a large table, and the latest ones aside, so that few are sorted when new ones come.
        self.pairs, self.latest = _NO_PAIRS, _NO_PAIRS
        self.table = WordTable(self._count_words)

    def stay_apart(self, before: str, piece: str) -> bool:
        """Whether plain BPE leaves both whole when it encodes them together.

        It joins the neighbours whose piece scores best, leftmost first, until none is left.
        """
        parts, own = list(before + piece), len(before)  # own: how many parts make up `before`
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts == [p for p in (before, piece) if p]
            i = -best[1]
            if i == own - 1:
                return False
            own -= i < own
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _apart(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether encoding each two pieces together leaves both whole. Piece -1, a character outside the vocabulary, never
        merges; piece -2 is the start of a word."""
        keys = (before + 2) << 32 | piece + 2
        known, apart = self._look_up(keys)
        if not known.all():
            new = np.unique(keys[~known])
            pairs = [((k >> 32) - 2, (k & 0xFFFFFFFF) - 2) for k in new.tolist()]
            found = np.array([self.stay_apart(*(self.pieces[i] if i >= 0 else "" for i in pair)) for pair in pairs])
            self.latest = _merged(self.latest, (new, found))
            missing = np.flatnonzero(~known)
            apart[missing] = found[np.searchsorted(new, keys[missing])]
            if len(self.latest[0]) > 10_000 + len(self.pairs[0]) // 4:
                self.pairs = _merged(self.pairs if len(self.pairs[0]) < 4_000_000 else _NO_PAIRS, self.latest)
                self.latest = _NO_PAIRS
        return apart

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are known, and which of these stay apart."""
        known, apart = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
        for table, values in (self.pairs, self.latest):
            at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
            here = table[at] == keys
            known |= here
            apart |= here & values[at]
        return known, apart

    def _matches(self, letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece that lies in the words: where it starts and ends, and its number, by start."""
        start, node, depth, found = np.arange(len(letters)), np.zeros(len(letters), dtype=np.int64), 0, []
        while len(start):
            key = node << 21 | letters[start + depth]
            at = np.minimum(np.searchsorted(self.step_keys, key), len(self.step_keys) - 1)
            known = self.step_keys[at] == key
            piece = np.where(known, self.piece_at[self.step_nodes[at]], -1)
            whole = piece >= 0 if depth else np.ones(len(start), dtype=bool)
            depth += 1
            found.append((start[whole], start[whole] + depth, piece[whole]))
            on = known & (start + depth < ends[start])
            start, node = start[on], self.step_nodes[at][on]
        first, last, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(first, kind="stable")
        return first[order], last[order], piece[order]

    def _count_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of word[:1], word[:2], ... for words that others cannot merge with, one after the other.

        Each round takes the prefixes of one token more than the round before, in all words at once.
        """
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        ends = np.repeat(np.cumsum(lengths), lengths)
        starts, stops, pieces = self._matches(letters, ends)
        first = np.searchsorted(starts, np.arange(len(letters) + 1))
        bytes_of = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
        counts = np.zeros(len(letters), dtype=np.int64)  # of the prefix that ends with each letter
        at = np.cumsum(lengths) - lengths
        last, total = np.full(len(at), -2), np.zeros(len(at), dtype=np.int64)
        while len(at):
            options = first[at + 1] - first[at]
            match = take_runs(np.arange(len(starts)), first[at], options)
            last, total = np.repeat(last, options), np.repeat(total, options)
            good = self._apart(last, pieces[match])
            match, total = match[good], total[good]
            total = total + np.where(pieces[match] >= 0, 1, bytes_of[starts[match]])
            counts[stops[match] - 1] = total
            on = stops[match] < ends[starts[match]]
            at, last, total = stops[match][on], pieces[match][on], total[on]
        return counts, lengths

    def count(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the tokens of text[:0], text[:1], ..., text."""
        words = [_WORDS.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
        rows = self.table.rows([w for ws in words for w in ws])
        within, lengths = self.table.gather(rows), self.table.lengths[rows]
        totals = within[np.cumsum(lengths) - 1]
        before = np.cumsum(totals) - totals
        counts, out, word, letter = within + np.repeat(before, lengths), [], 0, 0
        for text, ws in zip(texts, words):
            if not text:
                out.append(np.zeros(1, dtype=np.int64))
                continue
            own = counts[letter : letter + len(text) + 1] - before[word]
            own[0] = 0  # the space put in front belongs to the first character
            out.append(own)
            word, letter = word + len(ws), letter + len(text) + 1
        return out


@lru_cache(maxsize=2)
def load_counter(data: bytes) -> PrefixCounter:
    """The counter of a model file's content; a Python worker keeps it, with its words, from task to task."""
    return PrefixCounter(data)


def count_prefix_tokens(docs: DataFrame, model: bytes, budget: int, keep_prefixes: bool = False) -> DataFrame:
    """One row per document: `n_tokens` of the whole text and `fitting_chars`, the code points of its longest prefix with
    at most `budget` tokens. With `keep_prefixes`, `prefix_tokens` holds the count of every prefix from 0 code points on.

    A NULL or empty text has no tokens, and all of it fits.
    """

    def work(texts: list[str]) -> dict[str, list]:
        counter = load_counter(model)
        counts = counter.count(texts)
        out = {"n_tokens": [int(c[-1]) for c in counts], "fitting_chars": [int(np.flatnonzero(c <= budget)[-1]) for c in counts]}
        return out | ({"prefix_tokens": counts} if keep_prefixes else {})

    return map_texts(docs, work, "n_tokens bigint, fitting_chars bigint" + ", prefix_tokens array<int>" * keep_prefixes)


def token_budget_report(spark: SparkSession, source: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Size and exact token count of every document, whether it exceeds `limit` tokens, and where to cut it if so.

    `model` is a SentencePiece model file, by default the one of 32,000 pieces in `$TOKENIZER_DIR`.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_documents(spark, source)
    sized = docs.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc_id"), "text")
    counted = count_prefix_tokens(sized, read_vocabulary(path), limit)
    return counted.select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")
