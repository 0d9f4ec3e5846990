"""Batched operation upserts: same result for any batch size, restart or repeat."""

import datetime as dt
import os
import tempfile
import uuid
from decimal import Decimal

import pytest

from pricelens.operators import sales
from pricelens.plans import upserts
from pricelens.sources.tables import Sources

COLS = ["op_id", "op_type_id", "partner_id", "op_date", "entered_at"]


@pytest.fixture(scope="module")
def src(spark, data_root):
    return Sources(spark, os.path.join(data_root, "sf0.001"))


def _table(spark):
    root = os.path.join(tempfile.gettempdir(), f"pricelens-upsert-{uuid.uuid4().hex}")
    return upserts.VersionedTable(spark, root, upserts.OPERATIONS)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


@pytest.fixture(scope="module")
def chosen(src):
    return _rows(sales.current_operations(src.operations))


@pytest.mark.parametrize("days", [31, 120])
def test_any_commit_size_gives_the_chosen_versions(spark, src, chosen, days):
    got = upserts.upsert_operations(_table(spark), src.operations, days_per_commit=days)
    assert _rows(got) == chosen


def test_stop_and_restart_resumes_after_last_commit(spark, src, chosen):
    table = _table(spark)
    upserts.upsert_operations(table, src.operations, days_per_commit=31, stop_after=2)
    assert table.last_commit()["batch"] == 2
    got = upserts.upsert_operations(table, src.operations, days_per_commit=31)
    assert _rows(got) == chosen


def test_reapplying_a_batch_changes_nothing(spark, src, chosen):
    table = _table(spark)
    upserts.upsert_operations(table, src.operations, days_per_commit=120)
    upserts.write_day_batches(src.operations, table.last_commit()["version"])
    assert _rows(upserts.merged_operations(table)) == chosen


def test_batches_are_days_and_count_only_once_committed(spark, src, chosen):
    table = _table(spark)
    first = upserts.upsert_operations(table, src.operations, days_per_commit=120, stop_after=1)
    before, path = _rows(first), table.last_commit()["version"]
    upserts.write_day_batches(src.operations, path)
    assert _rows(upserts.merged_operations(table)) == before != chosen
    days = src.operations.selectExpr("to_date(entered_at)").distinct().count()
    assert spark.read.parquet(path).select("entered_on").distinct().count() == days


def test_offers_of_an_older_run_do_not_replace_newer_ones(spark):
    def run(price):
        return spark.createDataFrame([("m", "t", "s", price)], "manufacturer string, title string, shop string, "
                                                               "price decimal(12,2)")

    first, second = dt.date(2024, 9, 2), dt.date(2024, 9, 9)
    empty = spark.createDataFrame([], upserts.CURRENT_OFFERS)
    both = upserts.merge_offers(upserts.merge_offers(empty, run(Decimal(5)), first), run(Decimal(4)), second)
    expected = [("m", "t", "s", Decimal("4.00"), first, second, 2)]
    assert [tuple(r) for r in both.collect()] == expected
    for price, day in ((Decimal(5), first), (Decimal(4), second)):
        assert [tuple(r) for r in upserts.merge_offers(both, run(price), day).collect()] == expected
