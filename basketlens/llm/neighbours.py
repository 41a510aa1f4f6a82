"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one unit
of work of bounded size. Within it, vectors rounded to 8-bit integers are
multiplied as matrices. The rounding errors are bounded, so only candidates that
may still be among the nearest are multiplied again in full precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.plans.materialize import reliable
from basketlens.session import ship_package
from basketlens.sources.tables import read_table

BLOCK_QUERIES = 2_048
BLOCK_CANDIDATES = 16_384
#: Candidates multiplied at once within a block.
TILE = 4_096
#: Dimensions whose 8-bit products add up exactly in 32-bit floats.
EXACT_DIMENSIONS = 1_024


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit integers and the scale of each row; a row is about scale * integers."""
    scale = np.abs(vectors).max(axis=1) / 127
    return np.rint(vectors / scale[:, None]).astype(np.int8), scale


def approximate_products(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of the rows of a and b from 8-bit products, and error bounds.

    A rounded component is off by half a scale at most. So a product is off by
    at most half of scale_b * |a|_1 + scale_a * |rounded b|_1.
    """
    (qa, sa), (qb, sb) = quantise(a), quantise(b)
    products = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], EXACT_DIMENSIONS):
        part = slice(k, k + EXACT_DIMENSIONS)
        products += qa[:, part].astype(np.float32) @ qb[:, part].astype(np.float32).T
    products *= sa[:, None] * sb
    sums = np.abs(qb.astype(np.int64)).sum(axis=1) * sb
    bounds = 0.5 * (np.abs(a).sum(axis=1)[:, None] * sb + sa[:, None] * sums)
    return products, bounds * (1 + 1e-9)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, vector, score) of the k nearest of a block for each query.

    Equal vectors tie, smaller ids first, so of each distinct vector only the
    k + 1 smallest ids can count (one may be the query itself).
    """
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
    place = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    ids, vectors = ids[place <= k], vectors[place <= k]
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for start in range(0, len(ids), TILE):
        tile, tile_ids = vectors[start : start + TILE], ids[start : start + TILE]
        for first in range(0, len(queries), 256):
            some = slice(first, first + 256)
            products, bounds = approximate_products(queries[some], tile)
            products[query_ids[some, None] == tile_ids] = -np.inf
            low = products - bounds
            floor = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
            for j, row in enumerate(products + bounds):
                heap = best[first + j]
                least = max(floor[j], heap[0][0] if len(heap) == k else -np.inf)
                near = np.flatnonzero((row >= least) & (row > -np.inf))
                scores = (tile[near] * queries[first + j]).sum(axis=1)
                for score, i in zip(scores.tolist(), tile_ids[near].tolist()):
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -i))
                    elif (score, -i) > heap[0]:
                        heapq.heapreplace(heap, (score, -i))
    return [(q, -i, score) for q, heap in zip(query_ids.tolist(), best) for score, i in heap]


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table["embedding"].combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table["vec_id"].to_numpy(), flat.reshape(len(column), -1)


def _join_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    rows = []
    if queries.num_rows and candidates.num_rows:
        rows = nearest_in_block(*_vectors(queries), *_vectors(candidates), k)
    columns = zip(*rows) if rows else ([], [], [])
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding, dims) without null, zero, empty or non-finite vectors; one per id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    vectors = embeddings.where(F.col("vec_id").isNotNull() & good).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return vectors.withColumn("dims", F.size("embedding"))


def nearest_neighbours(embeddings: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The k candidates with the largest inner product for each query row.

    ``is_query`` is a condition on ``embeddings`` (vec_id, embedding). Every
    other row is a candidate, queries included. Result: query_id, rank, vec_id
    and the exact score; ties go to the smaller vec_id. Null, zero and
    non-finite vectors take no part, vectors only meet others of their length,
    and of rows that repeat a vec_id the smallest vector counts.
    """
    vectors = reliable(usable_vectors(embeddings))
    queries = vectors.where(is_query)
    n_queries = max(1, -(-queries.count() // BLOCK_QUERIES))
    n_candidates = max(1, -(-vectors.count() // BLOCK_CANDIDATES))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("_q", own(n_queries)).withColumn("_c", every(n_candidates))
    right = vectors.withColumn("_c", own(n_candidates)).withColumn("_q", every(n_queries))
    ship_package(embeddings.sparkSession)
    found = left.groupBy("dims", "_q", "_c").cogroup(right.groupBy("dims", "_q", "_c")).applyInArrow(
        lambda a, b: _join_blocks(a, b, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def sampled_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of each one whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
