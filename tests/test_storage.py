"""Stored reports: reruns replace a whole day, resumed runs only add what is missing, CSV keeps every value."""

import csv
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from pricelens import jobs, session
from pricelens.plans import storage
from pricelens.plans.weekly import PriceWatch
from pricelens.settings import RunSettings
from pricelens.sources.tables import SchemaMismatch, Sources, read_table

DAY, OTHER = dt.date(2024, 9, 9), dt.date(2024, 9, 2)
SCHEMA = "report_date date, manufacturer string, title string"


def stored(spark, path):
    schema = spark.createDataFrame([], SCHEMA).schema
    return sorted(tuple(r[c] for c in ("report_date", "manufacturer", "title"))
                  for r in storage.read_report_table(spark, path, schema).collect())


def test_rerun_replaces_the_whole_day(spark, tmp_path):
    path = str(tmp_path / "report")
    first = [(DAY, "a", "x"), (DAY, "b", "y")]
    storage.replace_report(spark.createDataFrame([(OTHER, "b", "z")], SCHEMA), path, OTHER)
    storage.replace_report(spark.createDataFrame(first, SCHEMA), path, DAY)
    storage.replace_report(spark.createDataFrame(first[:1], SCHEMA), path, DAY)
    assert stored(spark, path) == [(OTHER, "b", "z"), (DAY, "a", "x")]


def test_rerun_without_rejects_leaves_none(spark, tmp_path):
    path = str(tmp_path / "rejects")
    rows = spark.createDataFrame([("page", "empty")], "kind string, reason string")
    storage.replace_day(rows, path, OTHER)
    storage.replace_day(rows, path, DAY)
    storage.replace_day(rows.limit(0), path, DAY)
    assert [r["report_date"] for r in spark.read.parquet(path).collect()] == [OTHER]


def test_csv_keeps_spaces_quotes_and_line_breaks(spark, tmp_path):
    path, text = str(tmp_path / "csv"), ' a "quoted" title, 5\\ '
    rows = spark.createDataFrame([(DAY, "a", text, "PR1 ", 1)],
                                 "report_date date, manufacturer string, title string, sku string, _rank int")
    storage.export_csv(rows, path)
    with open(glob.glob(f"{path}/*/*/*.csv")[0], newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["title", "sku"], [text, "PR1 "]]


def test_other_columns_or_types_in_any_file_fail_the_read(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = spark.createDataFrame([], "a long, b string").schema
    spark.createDataFrame([(1, "x")], schema).write.parquet(path)
    assert read_table(spark, path, schema).count() == 1
    spark.createDataFrame([(1, "x", 2)], "a long, b string, c int").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="undeclared column c"):
        read_table(spark, path, schema)


def test_resume_computes_missing_manufacturers_only(spark, sf_dir, monkeypatch):
    session.apply_defaults(spark)
    watch = PriceWatch.single_run(Sources(spark, sf_dir), RunSettings.from_session(spark))
    rows = session.materialize(watch.report_table())
    names = sorted(r[0] for r in rows.select("manufacturer").distinct().collect())
    path = session.new_work_dir(spark, "part_done")
    storage.write_report(rows.where(F.col("manufacturer") == names[0]), path)
    written = []
    write = storage.write_report
    monkeypatch.setattr(storage, "write_report", lambda found, to: (written.append(found), write(found, to)))
    result = jobs.resume_report_run(spark, sf_dir, path)
    assert sorted(r[0] for r in written[0].select("manufacturer").distinct().collect()) == names[1:]
    assert sorted(map(str, result.select("manufacturer", "title", "rank").collect())) == sorted(
        map(str, rows.select("manufacturer", "title", "rank").collect()))


def test_markup_is_read_only_where_needed(spark, sf_dir):
    plan = jobs.filter_manufacturers(spark, sf_dir)._jdf.queryExecution().toString()
    assert "MapInPandas" not in plan and "html" not in plan.split("== Physical Plan ==")[1].split("ReadSchema")[1]
