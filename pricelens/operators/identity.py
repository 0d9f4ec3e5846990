"""Grouping product pages that describe the same item (connected components).

Pages are nodes; a shared key (same manufacturer and title in one run, or the
same supplier code for their titles in one run) links them. Components are
found with alternating large-star and small-star steps on the page-key graph
(see ``connected_components``); each step is written to the checkpoint folder
to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import store


def page_keys(listings: DataFrame, skus: DataFrame) -> DataFrame:
    """(url, key) edges from listing rows and from supplier codes of their titles."""
    by_title = listings.select(
        "url", F.concat_ws("\u0001", F.lit("t"), F.col("run_date").cast("string"),
                           F.col("manufacturer"), F.col("title")).alias("key"))
    by_sku = (listings.select("run_date", "title", "url")
              .join(skus.where(F.col("sku").isNotNull()).select("run_date", "title", "sku"),
                    ["run_date", "title"])
              .select("url", F.concat_ws("\u0001", F.lit("s"), F.col("run_date").cast("string"),
                                         F.col("sku")).alias("key")))
    return by_title.unionByName(by_sku).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour (or itself)."""
    both = _both_ways(edges)
    low = both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least(F.col("a"), F.col("m")).alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(low, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of those neighbours."""
    smaller = _both_ways(edges).where(F.col("b") < F.col("a"))
    low = smaller.groupBy("a").agg(F.min("b").alias("m"))
    neighbours = (smaller.join(low, "a").where(F.col("b") != F.col("m"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return neighbours.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(a, label): for every node above its component's smallest, that smallest node.

    ``edges`` holds pairs (a, b) of any ordered type. Large-star and
    small-star steps alternate until the edge set no longer changes (Kiveris
    et al., 2014, "Connected Components in MapReduce and Beyond"); the graph
    is then one star per component around its smallest node, reached in a
    number of rounds that grows with the logarithm of the component size, not
    its diameter. Every step is an aggregate with map-side combining and a
    join on the node, so a node with a huge number of neighbours is spread
    over tasks (adaptive execution splits its skewed join partition).
    """
    current = store(edges.where(F.col("a") != F.col("b")).distinct(), "edges")
    while True:
        star = store(_small_star(store(_large_star(current), "edges")), "edges")
        same = (star.exceptAll(current).limit(1).count() == 0
                and current.exceptAll(star).limit(1).count() == 0)
        current = star
        if same:
            return current.groupBy("a").agg(F.min("b").alias("label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(url, group_id) where group_id is the smallest url of the url's component.

    Pages and keys become nodes of one graph; pages sort before keys, so a
    component's smallest node is a page.
    """
    nodes = edges.select(F.concat(F.lit("0"), F.col("url")).alias("a"),
                         F.concat(F.lit("1"), F.col("key")).alias("b"))
    labelled = (nodes.select("a").distinct().join(smallest_reachable(nodes), "a", "left")
                .select(F.expr("substring(a, 2)").alias("url"),
                        F.expr("substring(coalesce(label, a), 2)").alias("group_id")))
    return labelled


def product_identity_groups(listings: DataFrame, skus: DataFrame) -> DataFrame:
    groups = connected_components(page_keys(listings, skus))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "group_id").select("url", "group_id", "size")
