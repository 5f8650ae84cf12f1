"""Nearest neighbours through one-bit codes of randomly rotated vectors.

A vector is turned by random rotations and only the signs are kept, one bit for
each turned dimension, with two correction scalars (the norm, and how well the signs
follow the vector). The inner product of the signs with a rotated query estimates the
true one, and its error shrinks with the square root of the number of bits, so short
vectors are turned several times. That gives a lower and an upper bound for each distance. Only vectors whose lower
bound beats the k-th best upper bound are compared exactly, in double precision.

The searched rows are cut into blocks, and the queries are gathered into full ones
first, so how the table is partitioned hardly changes their number. Every block of
queries visits every block of rows once and keeps its k best there; the best of
all blocks are then merged per query. No task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from ordernest.llm.arrays import binary, flat
from ordernest.session import stored
from ordernest.sources.tables import read_table

NEIGHBOURS = 10
# Vectors in a block of searched rows, and about as many in a block of queries.
BLOCK_ROWS = 4096
QUERY_ROWS = 4096
# Bits of a code at least; longer vectors have one for each dimension.
CODE_BITS = 512
# Width of the error bounds in standard deviations. A neighbour is missed only if its
# own estimate is further off and the k-th best upper bound is close as well.
BOUND_WIDTH = 2.5
ROTATION_SEED = 20

_BLOCK_SCHEMA = "dim int, block long, ids binary, vectors binary, codes binary, norms binary, follows binary"


@cache
def rotations(dim: int) -> np.ndarray:
    """Random orthogonal matrices side by side, scaled to keep lengths; the same in every task."""
    draw, times = np.random.default_rng(ROTATION_SEED), -(-CODE_BITS // dim)
    return np.hstack([np.linalg.qr(draw.standard_normal((dim, dim)))[0] for _ in range(times)]) / np.sqrt(times)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, norms, and the inner product of each turned unit vector
    with its own signs (scaled to unit length)."""
    turned = vectors @ rotations(vectors.shape[1])
    norms = np.linalg.norm(turned, axis=1)
    return np.packbits(turned > 0, axis=1), norms, np.abs(turned).sum(axis=1) / (norms * np.sqrt(turned.shape[1]))


def distance_bounds(signs: np.ndarray, norms: np.ndarray, follows: np.ndarray,
                    queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of squared distances, one row per query; ``signs`` are 1 and -1."""
    turned, bits = queries @ rotations(queries.shape[1]), signs.shape[1]
    length = np.linalg.norm(turned, axis=1)
    cosine = (turned / length[:, None]).astype(np.float32) @ signs.T / np.sqrt(bits) / follows
    error = np.sqrt(np.maximum(1 / follows**2 - 1, 0)) * min(1.0, BOUND_WIDTH / np.sqrt(max(bits - 1, 1))) + 1e-5
    middle, scale = norms**2 + length[:, None] ** 2, 2 * length[:, None] * norms
    return middle - scale * np.minimum(cosine + error, 1 + 1e-5), middle - scale * np.maximum(cosine - error, -1 - 1e-5)


def _blocks(rows: int):
    """Arrow function: gather usable vectors of one dimension into blocks."""

    def block(number: int, dim: int, ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.stack(vectors)
        codes, norms, follows = encode(matrix.astype(np.float64))
        return pa.RecordBatch.from_arrays(
            [pa.array([dim], pa.int32()), pa.array([number]), binary([np.array(ids, dtype=np.int64)]), binary([matrix]),
             binary([codes]), binary([norms]), binary([follows])],
            names=["dim", "block", "ids", "vectors", "codes", "norms", "follows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            column = batch.column("embedding")
            for i, vec_id in enumerate(batch.column("vec_id").to_pylist()):
                if vec_id is None or not column[i].is_valid:
                    continue
                values = column[i].values
                if not len(values) or values.null_count:
                    continue
                vector = values.to_numpy()
                if not np.isfinite(vector).all() or not vector.any():
                    continue
                ids, vectors = held.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                vectors.append(vector)
                if len(ids) == rows:
                    yield block(number, len(vector), *held.pop(len(vector)))
                    number += 1
        for dim, (ids, vectors) in held.items():
            yield block(number, dim, ids, vectors)
            number += 1

    return run


def _search(k: int, dtype: type):
    def best(ids: np.ndarray, vectors: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], query_ids: np.ndarray,
             queries: np.ndarray) -> Iterator[tuple]:
        lower, upper = bounds
        for i, (query_id, query) in enumerate(zip(query_ids, queries)):
            other = ids != query_id
            limits = upper[i][other]
            # one more than k, as exact ties at the limit go to the smaller id
            limit = np.partition(limits, k - 1)[k - 1] if len(limits) > k else np.inf
            chosen = np.flatnonzero(other & (lower[i] <= limit))
            distance = np.sqrt(((vectors[chosen].astype(np.float64) - query) ** 2).sum(axis=1))
            for j in np.lexsort((ids[chosen], distance))[:k]:
                yield query_id, ids[chosen[j]], distance[j]

    def run(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            dim = rows.column("dim")[0].as_py()
            ids, norms, follows = (flat(rows.column(c)[0], t) for c, t in
                                   (("ids", np.int64), ("norms", np.float64), ("follows", np.float64)))
            vectors = flat(rows.column("vectors")[0], dtype).reshape(-1, dim)
            codes = flat(rows.column("codes")[0], np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(codes, axis=1, count=rotations(dim).shape[1]).astype(np.float32) * 2 - 1
            query_ids = flat(asked.column("ids")[0], np.int64)
            queries = flat(asked.column("vectors")[0], dtype).reshape(-1, dim).astype(np.float64)
            for i in range(0, len(queries), 64):
                part = queries[i:i + 64]
                found += best(ids, vectors, distance_bounds(signs, norms, follows, part), query_ids[i:i + 64], part)
        columns = list(zip(*found)) or [()] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (``vec_id, embedding``) to each row
    that meets ``is_query``, itself left out: ``query_id, rank, vec_id, score``
    (Euclidean distance in double precision; ties go to the smaller id).

    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers, and
    rows without an id, take no part. Vectors of different dimensions are not
    compared. With fewer than ``k`` other rows all are returned. A repeated row
    counts once for each time it occurs, and never as its own neighbour.
    """
    short = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{'float' if short else 'double'}>"),
                          is_query.alias("asks"))
    blocks = stored(rows.mapInArrow(_blocks(BLOCK_ROWS), _BLOCK_SCHEMA), "vector_blocks")
    queries = rows.where("asks")
    # a task gets one block's worth, give or take a few rows
    gathered = queries.repartition(queries.count() // QUERY_ROWS + 1)
    asked = stored(gathered.mapInArrow(_blocks(2 * QUERY_ROWS), _BLOCK_SCHEMA).select(
        "dim", F.col("block").alias("query_block"), "ids", "vectors"), "query_blocks")
    # each side is repeated for the blocks it visits; only block numbers are joined
    pairs = blocks.select("dim", "block").join(asked.select("dim", "query_block"), "dim")
    visiting = asked.join(pairs, ["dim", "query_block"]).select(
        F.col("block").alias("visited"), F.col("query_block").alias("visitor"), "dim", "ids", "vectors")
    visited = blocks.join(pairs, ["dim", "block"])
    found = visited.groupBy("block", "query_block").cogroup(visiting.groupBy("visited", "visitor")).applyInArrow(
        _search(k, np.float32 if short else np.float64), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


# Rows whose id this number divides are the queries of the registered search.
QUERY_STEP = 100


def nearest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search the whole ``embeddings`` table for the neighbours of every hundredth row."""
    return nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
