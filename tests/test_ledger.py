"""Ledger queries: hand-made cases and a DuckDB comparison over the stored tables."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.operators import ledger_sql, sales
from pricelens.sources import pages_sql


def _ledger_cases(spark):
    # Made-up ledger: each row is one operation with one line (as_of 2024-06-15).
    rows = [
        (1, 50, 1, "2024-01-01 00:00:00", "K1", "10", "2.55"),
        (2, 64, 1, "2024-03-01 00:00:00", "K1", "2", "2.55"),
        (3, 45, 1, "2024-06-15 00:00:00", "K1", "1", "2.55"),
        (4, 50, 1, "2024-06-15 10:00:00", "K1", "100", "2.55"),
        (5, 50, 1, "2023-12-31 00:00:00", "K1", "100", "2.55"),
        (6, 73, 1, "2024-02-01 00:00:00", "K2", "3", "4.30"),
        (7, 99, 1, "2024-02-01 00:00:00", "K3", "5", "1.00"),
        (8, 50, 9, "2024-02-01 00:00:00", "K4", "5", "1.00"),
        (9, 50, 1, "2024-02-01 00:00:00", "K5", None, "1.00"),
    ]
    ops = spark.createDataFrame([(r[0], r[1], r[2], r[3]) for r in rows],
                                "op_id long, op_type_id int, partner_id long, d string").select(
        "op_id", "op_type_id", "partner_id", F.col("d").cast("timestamp_ntz").alias("op_date"),
        F.col("d").cast("timestamp_ntz").alias("entered_at"))
    pid = {"K1": 1, "K2": 2, "K3": 3, "K4": 4, "K5": 5}
    lines = spark.createDataFrame([(r[0], 1, pid[r[4]], r[5], r[6]) for r in rows],
                                  "op_id long, line_no int, product_id long, q string, p string"
                                  ).select("op_id", "line_no", "product_id",
                                           F.col("q").cast("decimal(12,3)").alias("qty"),
                                           F.col("p").cast("decimal(12,4)").alias("unit_net_price"))
    products = spark.createDataFrame([(v, k, k.lower()) for k, v in pid.items()],
                                     "product_id long, sku string, name string")
    types = spark.createDataFrame([(t,) for t in (45, 50, 61, 64, 67, 68, 73, 99)], "op_type_id int")
    partners = spark.createDataFrame([(1,)], "partner_id long")
    return ops, lines, products, types, partners


def test_year_to_date_cases(spark):
    ops, lines, products, types, partners = _ledger_cases(spark)
    ledger = sales.ledger_load(ops, lines, products)
    facts = sales.join_sales(ledger, products, types, partners)
    as_of = dt.date(2024, 6, 15)
    runs = spark.createDataFrame([(as_of, as_of)], "run_date date, as_of date")
    net = sales.net_sales_as_of(facts, runs)
    got = {r["sku"]: (r["net_qty"], r["net_revenue"]) for r in net.collect()}
    assert got == {"K1": (Decimal("9"), Decimal("22.95")), "K3": (Decimal("0"), Decimal("0")),
                   "K2": (Decimal("-3"), Decimal("-12.90")), "K5": (None, None)}
    revenue = {r["sku"]: r["revenue"] for r in sales.revenue_by_sku(net).collect()}
    assert revenue == {"K1": 22, "K3": 0, "K2": -12, "K5": None}


def test_corrected_version_wins_and_repeats_count_once(spark):
    rows = [(1, 50, 1, "2024-01-02 00:00:00", "2024-01-02 00:00:00"),
            (1, 50, 1, "2024-01-02 00:00:00", "2024-01-02 00:00:00"),
            (1, 64, 1, "2024-01-02 00:00:00", "2024-02-01 00:00:00")]
    ops = spark.createDataFrame(rows, "op_id long, op_type_id int, partner_id long, d string, e string"
                                ).select("op_id", "op_type_id", "partner_id",
                                         F.col("d").cast("timestamp_ntz").alias("op_date"),
                                         F.col("e").cast("timestamp_ntz").alias("entered_at"))
    lines = spark.createDataFrame([(1, 1, 7, Decimal("1.000"), Decimal("1.0000")),
                                   (1, 1, 7, Decimal("1.000"), Decimal("1.0000")),
                                   (2, 1, 7, Decimal("1.000"), Decimal("1.0000")),
                                   (1, 2, 8, Decimal("1.000"), Decimal("1.0000"))],
                                  "op_id long, line_no int, product_id long, qty decimal(12,3), "
                                  "unit_net_price decimal(12,4)")
    products = spark.createDataFrame([(7, "K7", "n")], "product_id long, sku string, name string")
    ledger = sales.ledger_load(ops, lines, products)
    op = ledger.operations.first()
    assert (op["op_type_id"], op["versions"], op["lines"]) == (64, 2, 1)
    reasons = sorted(r["reason"] for r in ledger.quarantine.collect())
    assert reasons == ["no_operation", "no_product"]


def _rows(df):
    return sorted(tuple(None if v is None else str(v) for v in r) for r in df)


def _duck(data_dir, names):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


LEDGER = ["operations", "operation_lines", "products", "partners", "operation_types"]


@pytest.mark.parametrize("job,sql", [
    ("ledger_load", ledger_sql.LEDGER_LOAD_SQL),
    ("join_sales", ledger_sql.SALES_FACTS_SQL),
    ("net_sales", ledger_sql.NET_SALES_SQL),
    ("weekly_net_sales", ledger_sql.WEEKLY_NET_SALES_SQL),
    ("ytd_net_sales", ledger_sql.YTD_NET_SALES_SQL),
    ("filter_year_to_date", ledger_sql.YEAR_TO_DATE_OPERATIONS_SQL),
    ("scan_warehouse", ledger_sql.WAREHOUSE_RANGE_SQL),
])
def test_ledger_jobs_match_sql(spark, sf_dir, job, sql):
    got = getattr(jobs, job)(spark, sf_dir)
    want = _duck(sf_dir, LEDGER).execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(want)


@pytest.mark.parametrize("job,sql", [
    ("refetch_queue", pages_sql.REFETCH_QUEUE_SQL),
    ("page_store_ingest", pages_sql.FETCH_VALIDATION_SQL),
])
def test_page_store_jobs_match_sql(spark, sf_dir, job, sql):
    got = getattr(jobs, job)(spark, sf_dir)
    con = _duck(sf_dir, ["crawl_pages"])
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(sql).fetchall()
    norm = [tuple(r[:-1]) + (None,) if "fetched" in got.columns[-1] else tuple(r) for r in want]
    got_rows = [tuple(r[:-1]) + (None,) if "fetched" in got.columns[-1] else tuple(r)
                for r in got.collect()]
    assert _rows(got_rows) == _rows(norm)


def test_scan_pages_matches_sql(spark, sf_dir):
    got = jobs.scan_pages(spark, sf_dir).select("page_id").collect()
    want = _duck(sf_dir, ["crawl_pages"]).execute(
        f"SELECT page_id FROM ({pages_sql.LATEST_USABLE_PAGES_SQL})").fetchall()
    assert sorted(r[0] for r in got) == sorted(r[0] for r in want)


def test_year_to_date_for_every_run_matches_one_filter_per_run(spark, sf_dir):
    from pricelens.sources.tables import Sources

    src = Sources(spark, sf_dir)
    ledger = sales.ledger_load(src.operations, src.operation_lines, src.products)
    facts = sales.join_sales(ledger, src.products, src.operation_types, src.partners)
    # Runs of the stored crawl plus made-up as-of dates: a new year's day, the
    # last day of a year and two runs sharing one as-of date.
    dates = [(r["run_date"], r["run_date"]) for r in
             src.crawl_pages.select("run_date").distinct().collect()]
    dates += [(dt.date(2024, 1, 1), dt.date(2024, 1, 1)), (dt.date(2023, 12, 31),
              dt.date(2023, 12, 31)), (dt.date(2030, 1, 1), dt.date(2024, 3, 1)),
              (dt.date(2030, 1, 2), dt.date(2024, 3, 1))]
    runs = spark.createDataFrame(dates, "run_date date, as_of date")
    got = sales.net_sales_as_of(facts, runs)
    want = None
    for run_date, as_of in dates:
        ops = sales.filter_year_to_date(ledger.operations, as_of).select("op_id")
        one = sales.net_sales(facts.join(ops, "op_id", "left_semi")).select(
            F.lit(run_date).alias("run_date"), "*")
        want = one if want is None else want.unionByName(one)
    assert _rows(got.collect()) == _rows(want.collect())
    assert got.count() > 0


def test_net_sales_reads_each_ledger_table_once(spark, sf_dir):
    plan = jobs.net_sales(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len(LEDGER)
