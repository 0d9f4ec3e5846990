"""Merkle manifest of a document table: one digest that vouches for every row, and a proof for each.

Documents become leaves of one tree for each source, and the sources' roots
leaves of a last tree. Sixteen consecutive nodes make their parent. Trees are
cut into aligned blocks, subtrees of ``BLOCK_LEVELS`` levels below their root.
A block is one row: its digests lie in van Emde Boas order, in which a
subtree's upper half comes first and each lower half lies together, split in
the same way. Block roots are the leaves of the next tier of blocks, so no
task ever holds more than one block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.ranking import row_number_by
from pricelens.session import store

FAN_OUT, BLOCK_LEVELS = 16, 3
BLOCK_NODES = FAN_OUT ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_size(levels: int) -> int:
    return (FAN_OUT ** levels - 1) // (FAN_OUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of a tree's nodes in van Emde Boas order, by their depth and their number at that depth."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    lower, within = levels - upper, FAN_OUT ** (depth - upper)
    return tree_size(upper) + index // within * tree_size(lower) + address(lower, depth - upper, index % within)


def lay_out(leaves: list[str], height: int) -> np.ndarray:
    """All digests of the tree over ``leaves``, in van Emde Boas order; the root comes first."""
    nodes = np.full(tree_size(height + 1), "", dtype="U64")
    for depth in range(height, -1, -1):
        nodes[address(height + 1, depth, np.arange(len(leaves)))] = leaves
        leaves = [digest("".join(leaves[i:i + FAN_OUT])) for i in range(0, len(leaves), FAN_OUT)]
    return nodes


def siblings(nodes: np.ndarray, height: int, leaf: int) -> Iterator[tuple[str, str]]:
    """Digests before and after the leaf's ancestor in its run of sixteen, from the leaf up to the root."""
    for depth in range(height, 0, -1):
        first = leaf - leaf % FAN_OUT
        run = nodes[address(height + 1, depth, np.arange(first, first + FAN_OUT))]
        yield "".join(run[:leaf - first]), "".join(run[leaf - first + 1:])
        leaf //= FAN_OUT


def read_layout(layout: str) -> np.ndarray:
    """The digests of a stored block; places without a node are written as blanks."""
    return np.char.strip(np.array([layout[i:i + 64] for i in range(0, len(layout), 64)]))


def layouts(leaves: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series(["".join(np.char.ljust(lay_out(list(x), h), 64)) for x, h in zip(leaves, height, strict=True)])


def block_paths(layout: pd.Series, height: pd.Series, leaves: pd.Series) -> pd.Series:
    """The siblings of every leaf of a block."""
    return pd.Series([[[{"before": b, "after": a} for b, a in siblings(nodes, h, i)] for i in range(len(x))]
                      for nodes, h, x in zip(map(read_layout, layout), height, leaves, strict=True)])


def block_proofs(layout: pd.Series, height: pd.Series, claimed: pd.Series, above: pd.Series) -> pd.Series:
    """For each leaf, the digest of all its siblings and the root that follows from the claimed leaf and them."""
    blocks = []
    for nodes, h, leaves, path in zip(map(read_layout, layout), height, claimed, above, strict=True):
        rest = [(step["before"], step["after"]) for step in path]
        rows = []
        for i, root in enumerate(leaves):
            steps = [*siblings(nodes, h, i), *rest]
            for before, after in steps:
                root = digest(before + root + after)
            rows.append({"proof": digest("".join(before + after for before, after in steps)), "root": root})
        blocks.append(rows)
    return pd.Series(blocks)


def height_of(total: Column) -> Column:
    """Levels above the leaves: a tree's last block ends at its root, all others have full height."""
    height = F.lit(BLOCK_LEVELS)
    for levels in range(BLOCK_LEVELS - 1, -1, -1):
        height = F.when(total <= FAN_OUT ** levels, levels).otherwise(height)
    return height


def build_tiers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Stored blocks over nodes (tree, at, digest, ...), tier by tier, and the root of every tree.

    ``at`` counts a tree's nodes from 0. Further columns stay with their leaf.
    """
    tiers, roots = [], None
    totals = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("total"))
    while True:
        members = F.array_sort(F.collect_list(F.struct("at", *[c for c in nodes.columns if c not in ("tree", "at")])))
        blocks = (nodes.groupBy("tree", F.floor(F.col("at") / BLOCK_NODES).alias("block"))
                  .agg(members.alias("members")).join(totals, "tree")
                  .withColumn("height", height_of(F.col("total")))
                  .withColumn("layout", F.pandas_udf(layouts, "string")(F.col("members.digest"), F.col("height"))))
        blocks = store(blocks, "blocks")
        tiers.append(blocks)
        root = F.substring("layout", 1, 64)
        done = blocks.where(F.col("total") <= BLOCK_NODES).select("tree", root.alias("root"))
        roots = done if roots is None else roots.unionByName(done)
        open_blocks = blocks.where(F.col("total") > BLOCK_NODES)
        if open_blocks.isEmpty():
            return tiers, roots
        nodes = open_blocks.select("tree", F.col("block").alias("at"), root.alias("digest"))
        totals = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("total"))


def with_paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks, each with the path from its root up; ``tops`` has that of every tree (tree, path)."""
    below = None
    for blocks in reversed(tiers):
        paths = blocks.where(F.col("total") <= BLOCK_NODES).select("tree", "block").join(tops, "tree")
        if below is not None:
            paths = paths.unionByName(below)
        blocks = blocks.join(paths, ["tree", "block"])
        below = leaf_paths(blocks).withColumnRenamed("at", "block")
    return blocks


def leaf_paths(blocks: DataFrame) -> DataFrame:
    """(tree, at, path) of every leaf of the blocks, up to the end of the block's own path."""
    own = F.pandas_udf(block_paths, f"array<{PATH}>")(F.col("layout"), F.col("height"), F.col("members.digest"))
    leaves = F.arrays_zip(F.col("members.at").alias("at"), own.alias("own"))
    each = blocks.select("tree", "path", F.explode(leaves).alias("x"))
    return each.select("tree", "x.at", F.concat("x.own", "path").alias("path"))


def leaf_of(text: Column) -> Column:
    """Digest of a row: every field as ``-`` if null, else as its length in bytes, ``:`` and its value."""
    fields = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
                             for f in fields]), 256)


def document_leaves(docs: DataFrame, claimed_text: Column) -> DataFrame:
    """(tree, at, digest, claimed, doc_id): leaves in their source's order, with the digest of the claimed text.

    A source's tree is named by the source behind a ``+``, that of rows without
    one by the empty text, so trees sort as sources do, null first.
    """
    tree = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_of(F.col("text")).alias("digest"),
                         leaf_of(claimed_text).alias("claimed"))
    return row_number_by(leaves, [F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("claimed")],
                         partition=["tree"], name="at").withColumn("at", F.col("at") - 1)


def verify_documents(docs: DataFrame, claimed_text: Column | None = None) -> DataFrame:
    """One row per document: its leaf in the manifest and whether the claimed text leads to the manifest's root.

    Columns: doc_id; leaf; subroot (of its source); root (of the table);
    proof_sha256 (digest of the siblings on the way to the root); folded_root
    (what follows from ``claimed_text`` and these siblings); verified. Without
    ``claimed_text`` the stored text is checked against itself. Leaves ascend
    by doc_id, rows without one first, repeated ones by digest. Rows may be
    null in any column. ``docs`` needs the columns doc_id, source, lang,
    n_chars and text; others are ignored.
    """
    text = F.col("text")
    leaves = document_leaves(docs.select(*FIELDS), text if claimed_text is None else claimed_text)
    tiers, subroots = build_tiers(leaves)
    subroots = store(subroots, "subroots")
    numbered = store(row_number_by(subroots, [F.col("tree")], name="at").select(
        F.lit("").alias("tree"), (F.col("at") - 1).alias("at"), F.col("root").alias("digest"),
        F.col("tree").alias("source")), "sources")
    last_tiers, last_root = build_tiers(numbered)
    nothing = last_root.select("tree", F.array().cast(PATH).alias("path"))
    root = F.lit((last_root.first() or {"root": None})["root"]).cast("string")
    sources = with_paths(last_tiers, nothing)
    names = numbered.select("at", F.col("source").alias("tree"))
    tops = store(leaf_paths(sources).select("at", "path").join(names, "at").drop("at"), "source_paths")
    check = F.pandas_udf(block_proofs, "array<struct<proof: string, root: string>>")
    proofs = check(F.col("layout"), F.col("height"), F.col("members.claimed"), F.col("path"))
    rows = with_paths(tiers, tops).select("tree", F.explode(F.arrays_zip("members", proofs.alias("proof"))).alias("x"))
    return (rows.join(subroots.withColumnRenamed("root", "subroot"), "tree")
            .select("x.members.doc_id", F.col("x.members.digest").alias("leaf"), "subroot", root.alias("root"),
                    F.col("x.proof.proof").alias("proof_sha256"), F.col("x.proof.root").alias("folded_root"),
                    (F.col("x.proof.root") == root).alias("verified")))
