"""Nearest neighbours by largest inner product, through vantage-point trees.

One more coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance and the triangle inequality holds. A tree
learned from a sample deals the vectors out to shards; each shard has a tree of
its own. A query first searches the shard it falls into, then those that its
current reach touches. Subtrees farther off than the reach divided by
``relax`` are skipped: 1 gives exact results, larger values faster ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelens.llm.tables import bounded_sample
from pricelens.session import store

NEIGHBOURS = 20
RELAX = 1.5
SHARD_ROWS = 20_000
SAMPLE_ROWS = 5_000
LEAF_ROWS = 128
QUERY_ROWS = 20_000
ROUNDING = 1e-7


@dataclass
class Node:
    """Points within ``boundary`` of the vantage point lie in ``inner``; a leaf has rows instead."""

    point: np.ndarray | None = None
    boundary: float = 0.0
    inner: Node | None = None
    outer: Node | None = None
    rows: np.ndarray | None = None
    number: int = 0


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a coordinate that brings all of them to the length of the longest."""
    rest = np.sqrt(np.maximum(longest ** 2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])


def build(points: np.ndarray, rows: np.ndarray, leaf_rows: int, number: int = 1) -> Node:
    if len(rows) > leaf_rows:
        point = points[rows[len(rows) // 2]]
        away = np.linalg.norm(points[rows] - point, axis=1)
        boundary = float(np.median(away))
        inner = away <= boundary
        if not inner.all():
            return Node(point, boundary, build(points, rows[inner], leaf_rows, 2 * number),
                        build(points, rows[~inner], leaf_rows, 2 * number + 1))
    return Node(rows=np.sort(rows), number=number)


def leaves_within(root: Node, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf number): the leaf each point falls into, and all leaves that its reach touches."""
    found = []

    def descend(node: Node, at: np.ndarray) -> None:
        if node.rows is not None:
            found.append((at, np.full(len(at), node.number)))
        elif len(at):
            beyond = np.linalg.norm(points[at] - node.point, axis=1) - node.boundary
            descend(node.inner, at[(beyond <= 0) | (beyond <= reach[at])])
            descend(node.outer, at[(beyond > 0) | (-beyond <= reach[at])])

    descend(root, np.arange(len(points)))
    return np.concatenate([a for a, _ in found]), np.concatenate([n for _, n in found])


class Search:
    """Best ``wanted`` vectors of one shard for a block of queries, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, wanted: int, relax: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.longest, self.wanted, self.relax = longest, wanted, relax
        self.root = build(lengthened(self.vectors, longest), np.arange(len(ids)), LEAF_ROWS)

    def run(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores by query; ``least`` is a score that the wanted ones are known to reach."""
        self.queries, self.least = queries, least
        self.points = np.column_stack([queries, np.zeros(len(queries))])
        self.lengths = np.einsum("ij,ij->i", queries, queries) + self.longest ** 2
        self.best = np.full((len(queries), self.wanted), -1, dtype=np.int64)
        self.scores = np.full(self.best.shape, -np.inf)
        self.visit(self.root, np.arange(len(queries)))
        return self.best, self.scores

    def reach(self, at: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.lengths[at] - 2 * np.maximum(self.scores[at, -1], self.least[at]), 0))

    def visit(self, node: Node, at: np.ndarray) -> None:
        if not len(at):
            return
        if node.rows is not None:
            self.compare(node.rows, at)
            return
        beyond = np.linalg.norm(self.points[at] - node.point, axis=1) - node.boundary
        near = beyond <= 0
        self.visit(node.inner, at[near])
        self.visit(node.outer, at[~near])
        touched = np.abs(beyond) <= self.reach(at) / self.relax + ROUNDING
        self.visit(node.inner, at[~near & touched])
        self.visit(node.outer, at[near & touched])

    def compare(self, rows: np.ndarray, at: np.ndarray) -> None:
        scores = np.einsum("ij,kj->ik", self.queries[at], self.vectors[rows])
        better = scores.max(axis=1) >= self.scores[at, -1]
        at = at[better]
        scores = np.concatenate([self.scores[at], scores[better]], axis=1)
        ids = np.concatenate([self.best[at], np.broadcast_to(self.ids[rows], (len(at), len(rows)))], axis=1)
        order = np.lexsort((ids, -scores), axis=-1)[:, :self.wanted]
        self.best[at] = np.take_along_axis(ids, order, axis=1)
        self.scores[at] = np.take_along_axis(scores, order, axis=1)


def is_usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
                       relax: float = RELAX) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for each query, itself left out.

    Both tables have (vec_id, embedding). Columns: query_id, rank from 1,
    vec_id and score; ties go to the smaller vec_id. Rows whose vector is
    null, zero, not finite or of another length than most, or that have no
    vec_id, take no part. Repeated rows count once; other columns are ignored.

    Of equal vectors only the ``neighbours + 1`` smallest ids can ever be
    among the nearest, so the rest need no search; equal queries are searched
    once.
    """
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & is_usable(F.col("embedding")))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    result = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("embedding") == lengths[0]["n"])
    equal = W.partitionBy("embedding").orderBy("vec_id")
    rows = store(rows.distinct().withColumn("copy", F.row_number().over(equal))
                 .where(F.col("copy") <= neighbours + 1).drop("copy"), "vectors")
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    total, longest = rows.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    sample = matrix(bounded_sample(rows, "vec_id", SAMPLE_ROWS).toPandas()["embedding"])
    root = build(lengthened(sample, longest), np.arange(len(sample)), max(2, SHARD_ROWS * len(sample) // total))

    asked = queries.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & is_usable(F.col("embedding")) & (F.size("embedding") == lengths[0]["n"]))
    asked = asked.distinct()
    distinct = store(asked.groupBy("embedding").agg(F.min("vec_id").alias("query")), "queries")

    def home(batches):
        for batch in batches:
            if len(batch):
                points = lengthened(matrix(batch["embedding"]), longest)
                at, leaf = leaves_within(root, points, np.full(len(points), -1.0))
                yield batch.iloc[at].assign(shard=leaf)

    def touched(batches):
        for batch in batches:
            if len(batch):
                found = matrix(batch["embedding"])
                points = np.column_stack([found, np.zeros(len(found))])
                least = batch["least"].to_numpy(dtype=float)
                far = np.einsum("ij,ij->i", found, found) + longest ** 2 - 2 * least
                reach = np.where(np.isfinite(least), np.sqrt(np.maximum(far, 0)) / relax + ROUNDING, np.inf)
                at, leaf = leaves_within(root, points, reach)
                yield batch.iloc[at].assign(shard=leaf)

    def search(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or there.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        shard = Search(there["vec_id"].to_numpy(), matrix(there["embedding"]), longest, neighbours + 1, relax)
        ids, scores = shard.run(matrix(asking["embedding"]), asking["least"].to_numpy(dtype=float))
        found = np.isfinite(scores)
        return pd.DataFrame({"query": np.repeat(asking["query"].to_numpy(), found.sum(axis=1)),
                             "vec_id": ids[found], "score": scores[found]})

    dealt = store(rows.mapInPandas(home, "vec_id long, embedding array<float>, shard long"), "shards")

    def search_all(visits: DataFrame, name: str) -> DataFrame:
        """Search each visited shard, its queries in blocks of a bounded size."""
        blocks = 1 + (visits.groupBy("shard").count().agg(F.max("count")).first()[0] or 0) // QUERY_ROWS
        asking = visits.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)))
        there = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        return store(asking.groupBy("shard", "block").cogroup(there.groupBy("shard", "block"))
                     .applyInPandas(search, "query long, vec_id long, score double"), name)

    visit = "query long, embedding array<float>, least double, shard long"
    unknown = distinct.select("query", "embedding", F.lit(float("-inf")).alias("least"))
    near = unknown.mapInPandas(home, visit)
    first = search_all(store(near, "visits"), "near")
    known = first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    least = F.when(F.col("n") > neighbours, F.col("score")).otherwise(float("-inf"))
    wider = (distinct.join(known, "query", "left").select("query", "embedding", F.coalesce(least, F.lit(float("-inf"))).alias("least"))
             .mapInPandas(touched, visit).join(near.select("query", "shard"), ["query", "shard"], "left_anti")
             .select("query", "embedding", "least", "shard"))
    found = first.unionByName(search_all(store(wider, "visits"), "far"))
    best = W.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours + 1)
    named = asked.withColumnRenamed("vec_id", "query_id").join(distinct, "embedding").select("query_id", "query")
    rank = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (named.join(found, "query").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
