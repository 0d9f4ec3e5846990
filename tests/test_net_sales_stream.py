"""Net sales kept current batch by batch: equal to the whole ledger's, and each batch stores only its own rows."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pytest

from pricelens import schemas
from pricelens.operators import sales
from pricelens.streaming import ledger


@pytest.mark.parametrize("most_parts", [16, 2])
def test_batches_store_their_own_rows(spark, tmp_path, monkeypatch, most_parts):
    monkeypatch.setattr(ledger, "MOST_PARTS", most_parts)
    rng, day = random.Random(3), dt.datetime(2024, 1, 1)
    # Made-up ledger for the test: corrected operations, repeated and late lines, unknown types, partners and products.
    ops = [(rng.randrange(60), rng.choice([*sales.SALE_TYPES, *sales.RETURN_TYPES, 99]), rng.randrange(4), day,
            day + dt.timedelta(hours=i)) for i in range(160)]
    lines = [(rng.randrange(60), rng.randrange(1, 4), rng.randrange(6), rng.choice([None, Decimal(rng.randrange(1, 9))]),
              Decimal(rng.randrange(100, 900)) / 100) for _ in range(240)]
    products = spark.createDataFrame([(i, f"S{i}", f"name {i}") for i in range(5)], "product_id long, sku string, name string")
    types = spark.createDataFrame([(t,) for t in (*sales.SALE_TYPES, *sales.RETURN_TYPES)], "op_type_id int")
    partners = spark.createDataFrame([(i,) for i in range(3)], "partner_id long")

    def tables(part):
        return (spark.createDataFrame(ops[part], schemas.OPERATIONS),
                spark.createDataFrame(lines[part], schemas.OPERATION_LINES))

    state = ledger.NetSalesState(spark, str(tmp_path), products, types, partners)
    for i in range(4):
        for _ in range(2):  # the second time is a replay
            state.apply(ledger.ledger_feed(*tables(slice(i, None, 4))), i)
    got = sorted(map(tuple, state.net_sales().collect()))
    all_ops, all_lines = tables(slice(None))
    facts = sales.join_current(sales.current_operations(all_ops), sales.current_lines(all_lines), products, types, partners)
    whole = sales.net_sales(facts).select("product_id", "sku", "name", "net_qty", "net_revenue")
    assert got and got == sorted(map(tuple, whole.collect()))
    if most_parts == 16:
        stored = [p for p in Path(tmp_path).rglob("*.parquet") if not {"_commits"} & set(p.parts) and "net-" not in str(p)]
        assert spark.read.parquet(*[str(p) for p in stored if p.parent.name == "lines"]).count() == len(lines)
