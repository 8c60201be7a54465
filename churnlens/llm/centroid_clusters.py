"""k-means clusters of embeddings in whole numbers, so that every run gives the same result to the last digit.

1. Vectors are sorted along a Hilbert curve through the axes on which the centroids differ most. Runs of neighbours form
   blocks with a zone map: the least and greatest value on every axis. Blocks are written once and read in each round.
2. The distance from a centroid to a block's box is a lower bound for all vectors inside, and the farthest corner an upper
   one. A centroid whose lower bound exceeds another's upper bound is nearest to none of them. The remaining ones are
   the block's candidates, compared with its vectors exactly, in one matrix product.
3. Each round adds up the vectors per centroid in the tasks; only these sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.vectors import matrix, whole_vectors
from churnlens.operators.arrays import sum_arrays
from churnlens.sources.tables import table_path
from churnlens.sources.workspace import cut_lineage

#: Vectors per block.
BLOCK = 128
#: The curve runs through this many axes, with as many bits each as fill a long.
CURVE_AXES = 8
#: Up to here, sums of products of whole numbers are exact as doubles.
_EXACT = 2**53


def hilbert_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of the points (one per row, `bits` bits per axis, all together 63 at most) along a Hilbert curve.

    After Skilling, "Programming the Hilbert curve" (2004): undo the rotations from the highest bit on, then read the
    bits of all axes in turn as a Gray code.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        high, low = np.int64(1) << bit, (np.int64(1) << bit) - 1
        for axis in x:
            turned = (axis & high) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (np.int64(1) << bit), (np.int64(1) << bit) - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | ((axis >> bit) & 1)
    return place


def curve_places(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Positions of vectors on the curve through the axes on which the centroids spread most, within their range."""
    axes = np.argsort(-centroids.astype(float).var(axis=0), kind="stable")[:CURVE_AXES]
    bits = 63 // len(axes)
    low, high = centroids[:, axes].min(axis=0).astype(float), centroids[:, axes].max(axis=0).astype(float)
    scaled = (x[:, axes] - low) / np.maximum(high - low, 1.0) * (2**bits - 1)
    return hilbert_positions(np.clip(scaled, 0, 2**bits - 1).astype(np.int64), bits)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector between `low` and `high`, in order."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector, the smaller number on a tie; exact."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    kind = float if 4 * x.shape[1] * int(largest) ** 2 < _EXACT else np.int64
    x, c = x.astype(kind), centroids.astype(kind)
    distances = (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(x)), best].astype(np.int64)


def first_centroids(whole: DataFrame, key: str, count: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the `count` smallest SHA-256 digests of `seed:key`, in that order."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256)
    return np.array([r["x"] for r in whole.orderBy(digest, "x").limit(count).collect()], dtype=np.int64)


def build_blocks(whole: DataFrame, key: str, centroids: np.ndarray) -> DataFrame:
    """Vectors in curve order as rows of up to `BLOCK`: `keys`, their entries `x` in one list, and the box `low`, `high`.

    Equal vectors are told apart by their key, so that a vector with very many copies still spreads over partitions.
    """
    dimensions = centroids.shape[1]
    key_type = whole.schema[key].dataType.simpleString()

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            places = curve_places(matrix(part.column(1), dimensions), centroids) if part.num_rows else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(places), part.column(0), part.column(1)], ["place", "key", "x"])

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, part.num_rows, BLOCK):
                piece = part.slice(start, BLOCK)
                x = matrix(piece.column(1), dimensions)
                columns = [pa.array([v], pa.list_(v.type)) for v in (piece.column(0), pa.array(x.ravel()), pa.array(x.min(axis=0)), pa.array(x.max(axis=0)))]
                yield pa.RecordBatch.from_arrays(columns, ["keys", "x", "low", "high"])

    placed = whole.select(F.col(key).alias("key"), "x").mapInArrow(place, f"place bigint, key {key_type}, x array<bigint>")
    ordered = placed.repartitionByRange("place", "key").sortWithinPartitions("place", "key").select("key", "x")
    return cut_lineage(ordered.mapInArrow(pack, f"keys array<{key_type}>, x array<bigint>, low array<bigint>, high array<bigint>"))


def assign_blocks(part: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, vectors, nearest centroids and squared distances, block by block."""
    for row in range(part.num_rows):
        keys, entries, low, high = (column[row].values for column in part.columns)
        x = entries.to_numpy().reshape(-1, centroids.shape[1])
        possible = candidates(low.to_numpy(), high.to_numpy(), centroids)
        best, distances = nearest(x, centroids[possible])
        yield keys, x, possible[best], distances


def add_up(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per centroid, over its vectors: the sum on every axis, then their number, then the sum of squared distances."""

    def totals_of(part: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros((len(centroids), centroids.shape[1] + 2), dtype=np.int64)
        for _, x, clusters, distances in assign_blocks(part, centroids):
            np.add.at(totals, clusters, np.column_stack((x, np.ones_like(distances), distances)))
        return totals

    return sum_arrays(blocks, totals_of)


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, seed: int, dimensions: int, key: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """Assigns every vector to one of up to `clusters` centroids after `rounds` rounds of moving them to their vectors' mean.

    Works on entries times 256, rounded down; means are rounded down, too, and a centroid without vectors stays. Returns
    `key`, `cluster`, `distance` (squared), `cluster_inertia` and `inertia` (distances summed over the cluster and over all)
    and `centroid_sha256`. Vectors that are NULL, hold NULL or non-finite entries, or have other than `dimensions` entries,
    have no row. Repeated rows count each. With fewer vectors than `clusters`, each starts a cluster. Other columns are ignored.
    """
    whole = whole_vectors(vectors, key, column, dimensions)
    schema = whole.select(key, *[F.lit(None).cast(t).alias(c) for c, t in _RESULT.items()]).schema
    centroids = first_centroids(whole, key, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = build_blocks(whole, key, centroids)
    for _ in range(rounds):
        totals = add_up(blocks, centroids)
        filled = totals[:, -2] > 0
        centroids[filled] = totals[filled, :-2] // totals[filled, -2:-1]
    inertia = add_up(blocks, centroids)[:, -1]
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for keys, _, found, distances in assign_blocks(part, centroids):
                columns = [found.astype(np.int32), distances, inertia[found], np.full(len(found), inertia.sum()), digests[found]]
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns)], schema.names)

    return blocks.mapInArrow(batches, schema)


_RESULT = {"cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string"}


def embedding_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Forty clusters of the table `embeddings` in the folder `source`, after five rounds."""
    embeddings = spark.read.parquet(table_path(source, "embeddings"))
    return cluster_vectors(embeddings, clusters=40, rounds=5, seed=2, dimensions=64)
