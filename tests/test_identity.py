"""Connected components of product pages against a plain union-find."""

import random

from pricelens import jobs
from pricelens.operators import extract, identity


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for url, key in edges:
        find(url)
        find(("key", key))
        a, b = find(url), find(("key", key))
        if a != b:
            parent[a] = b
    members = {}
    for url, _ in edges:
        members.setdefault(find(url), set()).add(url)
    return {u: (min(m), len(m)) for m in members.values() for u in m}


def _groups(spark, edges):
    df = spark.createDataFrame(edges, "url string, key string")
    got = identity.connected_components(df)
    sizes = got.groupBy("group_id").count()
    return {r["url"]: (r["group_id"], r["count"]) for r in got.join(sizes, "group_id").collect()}


def test_long_chain_and_odd_shapes(spark):
    rng = random.Random(7)
    # Made-up page addresses: a chain of 60 pages in shuffled name order (each
    # neighbour pair shares one key), a star around one key, a repeated edge
    # and lone pages.
    names = [f"u{rng.randrange(10**6):06d}-{i}" for i in range(60)]
    edges = [(names[i], f"chain{i}") for i in range(60)] + \
            [(names[i + 1], f"chain{i}") for i in range(59)]
    edges += [(f"star{i}", "hub") for i in range(25)]
    edges += [("star3", "hub"), ("alone1", "k-alone1"), ("alone2", "k-alone2")]
    assert _groups(spark, edges) == _union_find(edges)


def test_identity_groups_match_union_find(spark, sf_dir):
    parsed, _ = jobs._parsed_all(spark, sf_dir, ["listing", "sku_search"])
    listings = extract.extract_listings(parsed)
    edges = identity.page_keys(listings, extract.extract_sku(parsed))
    want = _union_find([(r["url"], r["key"]) for r in edges.collect()])
    got = {r["url"]: (r["group_id"], r["size"])
           for r in jobs.product_identity_groups(spark, sf_dir).collect()}
    assert got == want
    assert listings.select("url").distinct().count() == len(got)
    assert any(size > 1 for _, size in got.values())
