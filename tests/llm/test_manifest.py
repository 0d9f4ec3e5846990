"""Merkle manifest against a plain-Python one, with a small fan-out per block forced by many leaves."""

import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import manifest


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def fold(nodes, own):
    """Root, and the runs' other nodes on the way from node ``own``."""
    others = []
    while len(nodes) > 1:
        first = own - own % 16
        others += [n for i, n in enumerate(nodes[first:first + 16]) if i != own - first]
        nodes = [h("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        own //= 16
    return nodes[0], others


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_addresses_are_a_permutation_with_whole_lower_halves(levels):
    places = [manifest.address(levels, d, np.arange(16 ** d)) for d in range(levels)]
    assert sorted(np.concatenate(places)) == list(range(manifest.tree_size(levels)))
    assert places[0][0] == 0
    if levels == 4:
        lower = [places[2][5], *places[3][80:96]]
        assert sorted(lower) == list(range(min(lower), min(lower) + 17))


def test_equals_plain_python(spark):
    rows = [(i, "big", "en", i % 7, f"Text {i}") for i in range(4200)]
    rows += [(9000 + i, None, None, None, None if i % 2 else "É X") for i in range(17)]
    rows += [(9100, "lone", "de", 1, "A"), (None, "odd", "de", 1, "A"), (9200, "odd", "de", 1, "A"), (9200, "odd", "de", 1, "A")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    docs = docs.withColumn("digest", F.lit("x")).withColumn("tree", F.lit(1))
    got = manifest.verify_documents(docs, changed).collect()

    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0] if row[0] is not None else -1, leaf(row), row))
    names = sorted(trees, key=lambda s: (s is not None, s))
    subroots = []
    for name in names:
        trees[name].sort(key=lambda x: x[:2])
        subroots.append(fold([x[1] for x in trees[name]], 0)[0])
    want = []
    for s, name in enumerate(names):
        root, above = fold(subroots, s)
        leaves = [x[1] for x in trees[name]]
        for i in range(0, len(leaves), 1 if len(leaves) < 100 else 97):
            row = trees[name][i][2]
            is_changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            claimed = leaf((*row[:4], row[4] and row[4].lower())) if is_changed else leaves[i]
            same = claimed == leaves[i]
            want.append((row[0], leaves[i], subroots[s], root, h("".join(fold(leaves, i)[1] + above)), same))
    found = {tuple(r[c] for c in ("doc_id", "leaf", "subroot", "root", "proof_sha256", "verified")) for r in got}
    assert len(got) == len(rows) and set(want) <= found
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.verify_documents(none).count() == 0
