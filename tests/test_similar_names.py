"""Name matching equals comparing all pairs, with repeated names, ties and odd names."""

import os
import random
import re

import pytest

from pricelens import jobs


def pieces(name):
    text = re.sub(r"[\W_]", "", (name or "").upper())
    return {text[i:i + 3] for i in range(len(text) - 2)}


def by_hand(titles, products):
    """All titles against all products in plain Python."""
    rows, known = [], [(i, sku, pieces(name)) for i, sku, name in products]
    for maker, title, sku in titles:
        own = pieces(title)
        scored = [(len(own & p) / len(own | p) if own and p else 0, -i, s) for i, s, p in known]
        best, neg_id, best_sku = max(scored, key=lambda x: x[:2])
        if best < 0.6:
            rows.append((maker, title, sku, "unknown", None, None, None))
        else:
            same = sku is not None and any(s == sku and score == best for score, _, s in scored)
            rows.append((maker, title, sku, "confirmed" if same else "replace", -neg_id, best_sku, best))
    return rows


def compare(got, want):
    got, want = (sorted(rows, key=lambda r: (r[0], r[1], str(r[2]))) for rows in (got, want))
    assert [r[:6] for r in got] == [r[:6] for r in want]
    assert [r[6] for r in got] == pytest.approx([r[6] for r in want])


def test_stored_tables(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    titles = [tuple(r) for r in jobs.attach_sku(spark, small).collect()]
    products = [(r["product_id"], r["sku"], r["name"]) for r in spark.read.parquet(f"{small}/products.parquet").collect()]
    compare([tuple(r) for r in jobs.sku_mapping_repair(spark, small).collect()], by_hand(titles, products))
