"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

Every vector is represented by its ``length`` nearest pivots, nearest first, and
is posted in the inverted file of each of them together with the pivot's rank.
Vectors that lie close together rank the same pivots alike, so the footrule
distance (the sum of rank differences, a missing pivot counting as rank
``length``) tells where a query's neighbours are.  The exact inner product then
orders the vectors that the footrule lets through.

How much of the index the footrule may let through depends on the data: little
for clustered vectors, more for vectors without structure.  It is therefore
measured: for a bounded sample of queries the true neighbours are found by
brute force, and the cut is placed so that the stated share of them passes.
The cut bounds a distance, never a number of vectors.

The rows are dealt over shards by a hash of their id, so copies of one vector
never meet in one task.  A task builds the inverted files of its shard and then
streams the queries past them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstock.operators.matching import rank_within

#: Most vectors in one shard: 500,000 vectors of 64 floats and their postings take about 300 MB.
SHARD_ROWS = 500_000


def usable(vector: Column) -> Column:
    """Holds numbers only, and not only zeros."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column; short ones are filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths, values = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in double precision, equal for equal rows wherever they stand."""
    return (vectors.astype(np.float64) * query.astype(np.float64)).sum(axis=1)


def nearest_first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


class Pivots:
    """Pivots, and the order in which vectors see them."""

    def __init__(self, vectors: np.ndarray, length: int):
        self.vectors = vectors.astype(np.float64)
        self.length = min(length, len(vectors))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Numbers of the nearest pivots of every row, nearest first."""
        out = np.empty((len(vectors), self.length), np.int32)
        for at in range(0, len(vectors), 8192):
            block = vectors[at : at + 8192].astype(np.float64) @ self.vectors.T
            out[at : at + 8192] = np.argsort(-block, axis=1, kind="stable")[:, : self.length]
        return out

    def agreement(self, one: np.ndarray, other: np.ndarray) -> int:
        """What two orders have in common: ``length * (length + 1) - 2 * agreement`` is their footrule distance."""
        _, a, b = np.intersect1d(one, other, assume_unique=True, return_indices=True)
        return int((self.length - np.maximum(a, b)).sum())


class InvertedFiles:
    """The rows of one shard, posted under each of their nearest pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: Pivots):
        self.ids, self.vectors, self.length = ids, vectors, pivots.length
        posted = pivots.order(vectors).ravel()
        by_pivot = np.argsort(posted, kind="stable").astype(np.int64)
        self.starts = np.searchsorted(posted[by_pivot], np.arange(len(pivots.vectors) + 1))
        self.rows = (by_pivot // self.length).astype(np.int32)
        self.ranks = (by_pivot % self.length).astype(np.int32)

    def search(self, own: int, query: np.ndarray, order: np.ndarray, cut: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` nearest rows within the footrule cut; the cut widens until ``k`` rows pass."""
        files = [slice(self.starts[pivot], self.starts[pivot + 1]) for pivot in order]
        rank = np.repeat(np.arange(self.length), self.starts[order + 1] - self.starts[order])
        ranks = np.maximum(np.concatenate([self.ranks[file] for file in files]), rank)
        rows = np.concatenate([self.rows[file] for file in files])
        agreement = np.bincount(rows, self.length - ranks, len(self.ids))
        if len(agreement) > k:
            cut = min(cut, np.partition(agreement, -k - 1)[-k - 1])
        else:
            cut = 0
        near = np.flatnonzero((agreement >= cut) & (self.ids != own))
        scores = exact_scores(self.vectors[near], query)
        best = nearest_first(self.ids[near], scores, k)
        return self.ids[near[best]], scores[best]


def footrule_cut(rows: DataFrame, queries: DataFrame, pivots: Pivots, width: int, k: int, sample: int, recall: float) -> int:
    """The least agreement at which ``recall`` of the true neighbours of sampled queries still pass."""
    probes = queries.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(sample).toArrow()
    if not probes.num_rows:
        return 0
    own, probe = probes["id"].to_numpy(), matrix(probes["vector"], width)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))] * len(own)
        order = pivots.order(probe)
        for batch in batches:
            ids, vectors = batch["id"].to_numpy(), matrix(batch["vector"], width)
            scores = probe.astype(np.float64) @ vectors.astype(np.float64).T
            scores[own[:, None] == ids[None, :]] = -np.inf
            for q, row in enumerate(scores):
                top = nearest_first(ids, row, k)
                alike = [pivots.agreement(order[q], o) for o in pivots.order(vectors[top])]
                merged = [np.concatenate(pair) for pair in zip(best[q], (ids[top], row[top], np.array(alike, np.int64)))]
                keep = nearest_first(merged[0], merged[1], k)
                best[q] = tuple(part[keep] for part in merged)
        probe_of = np.repeat(np.arange(len(own)), [len(b[0]) for b in best])
        columns = [np.concatenate([b[i] for b in best]) for i in range(3)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (probe_of, *columns)], ["probe", "id", "score", "agreement"])

    found = rows.mapInArrow(nearest, "probe bigint, id bigint, score double, agreement bigint")
    true = rank_within(found.filter(F.col("score") > float("-inf")), ["probe"], [F.col("score").desc(), F.col("id")], k)
    passing = np.sort(true.select("agreement").toArrow()["agreement"].to_numpy())
    return int(passing[int(len(passing) * (1 - recall))]) if len(passing) else 0


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    pivots: int = 256,
    length: int = 64,
    recall: float = 0.96,
    sample: int = 100,
) -> DataFrame:
    """The ``k`` rows of largest inner product for every row that ``is_query`` names, searched among all other rows.

    Returns ``query_id, rank, <key>, score`` (``query_id, rank, vec_id, score``
    by default): rank from 1, ties to the smaller id, the score exact.  All
    other rows are returned where there are fewer than ``k``.

    ``pivots`` vectors and at most ``sample`` queries are sampled by a hash of
    their id; every row is indexed.  ``recall`` is the share of true neighbours
    that the footrule cut keeps for the sampled queries.

    Rows without an id, and vectors that are null, empty, zero or hold a null
    or a number that is not finite, take no part.  Vectors shorter than the
    longest are filled with zeros.  Where an id repeats, every such row can be
    found, none by a query of that id, and the smallest vector is the query's.
    Columns other than the two named play no part.
    """
    spark = vectors.sparkSession
    value_type = "double" if isinstance(vectors.schema[vector].dataType.elementType, T.DoubleType) else "float"
    rows = vectors.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast(f"array<{value_type}>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    size = rows.agg(F.count("id").alias("n"), F.max(F.size("vector")).alias("width")).first()
    result = f"query_id bigint, {key} bigint, score double"
    if not size["n"]:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), key, "score")
    width, shards = size["width"], max(math.ceil((size["n"] / 1500) ** 0.5), math.ceil(size["n"] / SHARD_ROWS))
    sampled = matrix(rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow()["vector"], width)
    chosen = Pivots(np.unique(sampled, axis=0), length)
    queries = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    cut = footrule_cut(rows.select("id", "vector"), queries, chosen, width, k, sample, recall)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, files = None, [], None
        for batch in batches:
            numbers, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            ends = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *ends], [*ends, len(numbers)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                ids, block = part["id"].to_numpy(), matrix(part["vector"], width)
                if numbers[start] != shard:
                    shard, held, files = numbers[start], [], None
                if not asks[start]:
                    held.append((ids, block))
                    continue
                if files is None:
                    files = InvertedFiles(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]), chosen) if held else False
                    held = []
                if files:
                    found = [files.search(own, q, order, cut, k) for own, q, order in zip(ids, block, chosen.order(block))]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(ids, [len(f[0]) for f in found])),
                            pa.array(np.concatenate([f[0] for f in found])),
                            pa.array(np.concatenate([f[1] for f in found])),
                        ],
                        ["query_id", key, "score"],
                    )

    dealt = rows.select(F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "vector")
    found = (
        dealt.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(search, result)
    )
    return rank_within(found, ["query_id"], [F.col("score").desc(), F.col(key)], k).select("query_id", "rank", key, "score")
