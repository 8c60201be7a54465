"""Benchmark passages in a corpus, by greedy string tiling.

Words that a document and a benchmark item share in runs of `SEED_WORDS` are joined first; running Karp-Rabin hashes find the
runs. Only such pairs are tiled: the longest match that is still free is marked, again and again, so that a passage counts
even if its parts come in another order. The share of the item that the tiles cover decides.

The benchmark travels to the documents in blocks of bounded size, one pass over the corpus per block, so neither side is
ever paired with the other as a whole. The matches of a block are stored before the next one is read, so that the driver
never holds more than one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.documents import read_documents
from churnlens.llm.hashing import distinct, shingle_hashes, word_hashes
from churnlens.sources.tables import table_path
from churnlens.sources.workspace import cut_lineage

#: Shortest tile in words, the covered share of an item from which a document is contaminated, and a block's characters.
SEED_WORDS, LEAST_COVERAGE, BLOCK_CHARS = 4, 0.6, 16_000_000


@dataclass(frozen=True)
class Tile:
    item_word: int
    doc_word: int
    words: int


def tile(item: np.ndarray, doc: np.ndarray, seed_words: int = SEED_WORDS) -> list[Tile]:
    """Greedy string tiling of two sequences of word hashes: the longest common run of free words is marked first, ties by
    place, until no run of `seed_words` (or of the whole item, if shorter) is left."""
    seed_words = min(seed_words, len(item))
    if not 0 < seed_words <= len(doc):
        return []
    own, other = shingle_hashes(item, seed_words), shingle_hashes(doc, seed_words)
    # All pairs of places whose runs agree; each diagonal's neighbours make one maximal match.
    order = np.argsort(own, kind="stable")
    low, high = (np.searchsorted(own[order], other, side=side) for side in ("left", "right"))
    at_doc = np.repeat(np.arange(len(other)), high - low)
    at_item = order[np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(at_doc))]
    by = np.lexsort((at_doc, at_doc - at_item))
    at_doc, at_item = at_doc[by], at_item[by]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(at_doc) != 1) | (np.diff(at_item) != 1)))) if len(at_doc) else []
    sizes = np.diff(np.append(first, len(at_doc))) + seed_words - 1
    matches: dict[int, list[tuple[int, int]]] = {}
    for i, size in zip(first, sizes):
        matches.setdefault(int(size), []).append((int(at_item[i]), int(at_doc[i])))
    free_item, free_doc, tiles = np.ones(len(item), dtype=bool), np.ones(len(doc), dtype=bool), []
    while matches:
        size = max(matches)
        for a, b in sorted(matches.pop(size)):
            free = free_item[a : a + size] & free_doc[b : b + size]
            if free.all():
                free_item[a : a + size] = free_doc[b : b + size] = False
                tiles.append(Tile(a, b, size))
                continue
            # Partly marked by now: what is left of it takes its turn by its own length.
            edges = np.flatnonzero(np.diff(np.concatenate(([0], free.astype(np.int8), [0]))))
            for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
                if end - start >= seed_words:
                    matches.setdefault(end - start, []).append((a + start, b + start))
    return tiles


class _Block:
    """Distinct benchmark items, (key, text, how often), as word hashes, and the sorted seeds that lead to them."""

    def __init__(self, items: list[tuple[int, str, int]], seed_words: int):
        self.ids, self.copies = [i for i, _, _ in items], [n for _, _, n in items]
        self.words = [word_hashes(t.lower(), letters_only=True) for _, t, _ in items]
        seeds = [distinct(shingle_hashes(w, seed_words)) for w in self.words]
        owner = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
        joined = np.concatenate(seeds) if seeds else np.empty(0, dtype=np.uint64)
        order = np.argsort(joined, kind="stable")
        self.seeds, self.owner, self.seed_words = joined[order], owner[order], seed_words
        #: Items shorter than a seed have lengths of their own.
        self.lengths = sorted({min(seed_words, len(w)) for w in self.words if len(w)})

    def candidates(self, doc: np.ndarray) -> np.ndarray:
        """Numbers of the items that share a seed with the document."""
        found = []
        for length in self.lengths:
            runs = shingle_hashes(doc, length) if len(doc) >= length else doc[:0]
            at = np.searchsorted(self.seeds, runs)
            hit = distinct(runs[self.seeds[np.minimum(at, len(self.seeds) - 1)] == runs])
            low, high = (np.searchsorted(self.seeds, hit, side=side) for side in ("left", "right"))
            found += [self.owner[a:b] for a, b in zip(low, high)]
        return np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.int64)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE, seed_words: int = SEED_WORDS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row per document and benchmark item that it holds: `doc_id`, `item_id`, `coverage` (share of the item's words in
    tiles, at least `least_coverage`) and `tiles`, as (item_word, doc_word, words).

    Words are runs of letters and digits, whatever the case. Items and documents without words match nothing; repeated
    rows on either side give repeated results.
    """
    items = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = items.groupBy("item_id", "text").agg(F.count("*").alias("copies"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    schema = "doc_id bigint, item_id bigint, coverage double, tiles array<struct<item_word: int, doc_word: int, words: int>>"
    found = None
    for number in range(blocks):
        block = _Block([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()], seed_words)
        part = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_tiler(block, least_coverage), schema)
        part = cut_lineage(part)
        found = part if found is None else found.unionByName(part)
    return found


def _tiler(block: _Block, least_coverage: float):
    def batches(parts):
        tiles_type = pa.list_(pa.struct([("item_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())]))
        for part in parts:
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                doc = word_hashes((text.as_py() or "").lower(), letters_only=True)
                for i in block.candidates(doc):
                    tiles = tile(block.words[i], doc, block.seed_words)
                    coverage = sum(t.words for t in tiles) / len(block.words[i])
                    if coverage >= least_coverage:
                        rows += [(doc_id, block.ids[i], coverage, [vars(t) for t in tiles])] * block.copies[i]
            columns = list(zip(*rows)) or [(), (), (), ()]
            types = [pa.int64(), pa.int64(), pa.float64(), tiles_type]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "coverage", "tiles"])

    return batches


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items found in the documents of the folder `source`."""
    return find_contamination(read_documents(spark, source), spark.read.parquet(table_path(source, "benchmark")))
