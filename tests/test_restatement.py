"""Restated reports: the ledger as of each run, the rows that changed, and the partitions left alone."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens import jobs, session
from pricelens.operators import extract, known_sales, sales
from pricelens.plans import restatement, storage
from pricelens.plans.weekly import PriceWatch
from pricelens.settings import RunSettings
from pricelens.sources.tables import Sources

RUNS = [dt.date(2023, 12, 25), dt.date(2024, 1, 8), dt.date(2024, 9, 2), dt.date(2024, 9, 9), dt.date(2024, 9, 16)]


@pytest.fixture(scope="module")
def small(spark, data_root):
    session.apply_defaults(spark)
    return Sources(spark, os.path.join(data_root, "sf0.001"))


def test_sales_equal_one_ledger_per_run(spark, small):
    read_at = {day: dt.datetime.combine(day + dt.timedelta(days=7), dt.time()) for day in RUNS}
    tables = small.products, small.operation_types, small.partners
    got = known_sales.net_sales_as_read(small.operations, small.operation_lines, *tables, read_at)
    want = None
    for day, moment in read_at.items():
        known = small.operations.where(F.col("entered_at") < F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz"))
        facts = sales.join_sales(sales.ledger_load(known, small.operation_lines, small.products), *tables)
        runs = spark.createDataFrame([(day, day)], "run_date date, as_of date")
        one = sales.net_sales_as_of(facts, runs)
        want = one if want is None else want.unionByName(one)
    key = "run_date", "product_id", "net_qty", "net_revenue"
    assert sorted(got.select(*key).collect(), key=str) == sorted(want.select(*key).collect(), key=str)


def test_only_changed_partitions_are_rewritten(spark, small, tmp_path):
    settings = RunSettings(run_date=dt.date(2024, 9, 9))
    pw = PriceWatch(small, settings, None, session.store(extract.read_fetches(small.crawl_pages), "fetches"))
    new, schema, path = session.store(pw.report_table(), "reports"), jobs._report_schema(pw), str(tmp_path / "reports")
    first = new.orderBy("report_date", "manufacturer", "title").first()
    is_first = (F.col("report_date") == first["report_date"]) & (F.col("manufacturer") == first["manufacturer"])
    is_title = is_first & (F.col("title") == first["title"])
    own = pw.shops.own.name
    # The delivered version lacks one row, has one too many and another own price in a third.
    old = new.where(~is_title)
    extra = new.where(is_title).withColumn("title", F.lit("gone since"))
    other = old.where(is_first).orderBy("title").first()["title"]
    old = old.withColumn(own, F.when(is_first & (F.col("title") == other), F.lit(Decimal("0.01")).cast("decimal(12,2)"))
                         .otherwise(F.col(f"`{own}`"))).unionByName(extra)
    gone = extra.withColumn("manufacturer", F.lit("a: b/c"))
    storage.write_report(old.unionByName(gone), path)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if "report_date=" in d and f[0] not in "._"}

    before = files()
    changes = restatement.restate_reports(spark, path, schema, new, pw.shops).collect()
    assert {(r["manufacturer"], r["title"], r["change"], r["prices_changed"]) for r in changes} == {
        (first["manufacturer"], first["title"], "added", True), (first["manufacturer"], "gone since", "removed", True),
        (first["manufacturer"], other, "changed", True), ("a: b/c", "gone since", "removed", True)}
    part = f"report_date={first['report_date']}"
    assert {f.split("/reports/")[1].split("/")[0] for f in before - files()} == {part}
    assert len({os.path.dirname(f) for f in before - files()}) == 2
    stored = storage.read_report_table(spark, path, schema).select(new.columns)
    assert stored.exceptAll(new).isEmpty() and new.exceptAll(stored).isEmpty()
    assert restatement.restate_reports(spark, path, schema, new, pw.shops).isEmpty()
