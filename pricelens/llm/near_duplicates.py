"""Near-duplicate documents by SimHash, with links found through vantage-point trees.

Equal fingerprints are one node. A small tree learned from a sample of
fingerprints deals all of them out to shards by their Hamming distance to
vantage points; a fingerprint within the search radius outside a boundary is
copied to the inner side as well, so every close pair meets in some shard.
Inside a shard the same splitting goes on until a piece is small enough to
compare directly. Shards return only links to the smallest member of each
local group, which connected components then join across shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import bounded_sample
from pricelens.operators.identity import smallest_reachable
from pricelens.session import store

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHARD_ROWS = 20_000
SAMPLE_ROWS = 50_000
PIECE_ROWS = 256
BLOCK_HASHES = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if more than half of the shingles' hashes have it set.

    ASCII letters are lower-cased and words parted at ASCII white space. A
    text shorter than a shingle is one shingle; a text without words gets 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = (xxhash.xxh64_intdigest(s, HASH_SEED)
              for s in map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False)))
    set_bits, total = np.zeros(64, dtype=np.int64), len(words) - size + 1
    for start in range(0, total, BLOCK_HASHES):
        block = np.fromiter(islice(hashes, BLOCK_HASHES), dtype=np.uint64,
                            count=min(BLOCK_HASHES, total - start))
        bits = np.unpackbits(block.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big")


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint's 64 bits as a signed long."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return compute(text.cast("binary"))


def distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point).astype(np.int16)


def learn_tree(sample: np.ndarray, levels: int) -> tuple | None:
    """Nested (vantage point, boundary, inner, outer); None where there is nothing left to part."""
    if levels <= 0 or len(sample) < 2:
        return None
    point = sample[len(sample) // 2]
    away = distances(sample, point)
    boundary = int(np.median(away))
    inner = away <= boundary
    if inner.all():
        boundary = int(away.max()) - 1
        inner = away <= boundary
        if boundary < 0 or not inner.any():
            return None
    return (point, boundary, learn_tree(sample[inner], levels - 1), learn_tree(sample[~inner], levels - 1))


def shards_of(tree: tuple | None, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and shards: one shard for each row, and more for rows near a boundary."""
    rows, shards = [], []

    def descend(node: tuple | None, at: np.ndarray, shard: int) -> None:
        if node is None:
            rows.append(at)
            shards.append(np.full(len(at), shard, dtype=np.int64))
            return
        point, boundary, inner, outer = node
        away = distances(prints[at], point)
        descend(inner, at[away <= boundary + radius], 2 * shard)
        descend(outer, at[away > boundary], 2 * shard + 1)

    descend(tree, np.arange(len(prints)), 1)
    return np.concatenate(rows), np.concatenate(shards)


def smallest_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that links (a, b) reach from it."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        np.minimum.at(label, before, label)
        label = label[label]
        if np.array_equal(label, before):
            return label


def local_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first one that links within ``radius`` reach from it."""
    links_a, links_b = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]

    def compare(at: np.ndarray) -> None:
        for start in range(0, len(at), PIECE_ROWS):
            rows = at[start:start + PIECE_ROWS]
            rest = at[start:]
            i, j = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[rest][None]) <= radius)
            label = smallest_labels(len(rest), i, j)
            linked = np.flatnonzero(label != np.arange(len(rest)))
            links_a.append(rest[linked])
            links_b.append(rest[label[linked]])

    def part(at: np.ndarray) -> None:
        if len(at) > PIECE_ROWS:
            away = distances(prints[at], prints[at[len(at) // 2]])
            boundary = int(np.median(away))
            inner, outer = at[away <= boundary + radius], at[away > boundary]
            if max(len(inner), len(outer)) < 0.9 * len(at):
                part(inner)
                part(outer)
                return
        compare(at)

    part(np.arange(len(prints)))
    return smallest_labels(len(prints), np.concatenate(links_a), np.concatenate(links_b))


def close_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``radius`` bits.

    ``nodes`` has one row (node, print) for each distinct fingerprint. The
    tree is learned from at most ``SAMPLE_ROWS`` fingerprints; all of them go
    through it.
    """
    total = nodes.count()
    sample = bounded_sample(nodes, "print", min(SAMPLE_ROWS, max(1, total // 4)))
    seen = np.array([r[0] for r in sample.select("print").collect()], dtype=np.int64).view(np.uint64)
    tree = learn_tree(seen, max(0, int(np.ceil(np.log2(max(1, total / SHARD_ROWS)) / 0.75))))

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, shards = shards_of(tree, batch["print"].to_numpy().view(np.uint64), radius)
            yield batch.iloc[rows].assign(shard=shards)

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node", ignore_index=True)
        label = local_groups(shard["print"].to_numpy().view(np.uint64), radius)
        linked = label != np.arange(len(label))
        node = shard["node"].to_numpy()
        return pd.DataFrame({"a": node[linked], "b": node[label[linked]]})

    dealt = nodes.select("node", "print").mapInPandas(deal, "node long, print long, shard long")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; component_id is the smallest doc_id that links reach, itself
    included. Null and empty texts have fingerprint zero and link like any
    other. Rows without doc_id are kept and take the smallest doc_id of their
    group, null if it has none; they link only through equal fingerprints.
    Repeated rows stay repeated. Other columns are ignored.
    """
    prints = store(docs.select("doc_id", fingerprint_of(F.col("text"), shingle_words).alias("print")),
                   "fingerprints")
    nodes = store(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "nodes")
    labels = smallest_reachable(close_links(nodes.where("node is not null"), max_distance))
    groups = (nodes.join(labels.withColumnRenamed("a", "node"), "node", "left")
              .select("print", F.coalesce("label", "node").alias("component_id")))
    return (prints.join(groups, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that lead their near-duplicate group, with the columns of ``docs``.

    A document repeated under the same doc_id stays once. Documents without
    doc_id belong to no group and stay.
    """
    leaders = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(leaders, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
