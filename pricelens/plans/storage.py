"""Report storage: partitioned report and rejects tables, delivery reads, restarts.

The report table is Parquet partitioned by ``report_date`` and
``manufacturer``; writes use dynamic partition overwrite, so a rerun replaces
exactly the partitions it writes and leaves other dates alone. Each finished
write also appends (report_date, manufacturer, rows) to a small manifest
table; a partition counts as finished only when the manifest lists it with
the row count actually stored, which lets an interrupted run resume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from pricelens.session import materialize


MANIFEST = "_manifest"
PARTITIONS = ["report_date", "manufacturer"]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is stored at ``path`` (reads footers only)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_partitioned(df: DataFrame, path: str, partitions=PARTITIONS) -> None:
    """Overwrite only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def write_report(report_rows: DataFrame, path: str) -> None:
    """Store report rows (with ``report_date``) and record each finished partition.

    The rows are materialized first so the stored data and the manifest's row
    counts come from one computation.
    """
    report_rows = materialize(report_rows)
    write_partitioned(report_rows, path)
    record_finished(report_rows, path)


def record_finished(report_rows: DataFrame, path: str) -> None:
    """Add the row count of each partition to the manifest."""
    counts = report_rows.groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    counts.withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(
        f"{path}/{MANIFEST}")


def read_report_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored report with declared types (partition values are not inferred)."""
    return spark.read.schema(schema).parquet(path)


def read_reports(spark: SparkSession, path: str, schema: T.StructType, day: dt.date) -> DataFrame:
    """One day's stored reports; only that date's partitions are listed and read."""
    return read_report_table(spark, path, schema).where(F.col("report_date") == F.lit(day))


def finished_partitions(spark: SparkSession, path: str, schema: T.StructType,
                        day: dt.date) -> DataFrame:
    """Manufacturers of ``day`` whose stored row count matches their manifest entry."""
    if not table_exists(spark, f"{path}/{MANIFEST}"):
        return spark.createDataFrame([], "manufacturer string")
    manifest = (spark.read.parquet(f"{path}/{MANIFEST}")
                .where(F.col("report_date") == F.lit(day))
                .groupBy("manufacturer").agg(F.max_by("rows", "written_at").alias("rows")))
    if not table_exists(spark, path):
        return spark.createDataFrame([], "manufacturer string")
    stored = (read_reports(spark, path, schema, day).groupBy("manufacturer")
              .agg(F.count(F.lit(1)).alias("stored")))
    return (manifest.join(stored, "manufacturer")
            .where(F.col("rows") == F.col("stored")).select("manufacturer"))


def replace_day(rows: DataFrame, path: str, day: dt.date, partitions: tuple[str, ...] = ()) -> None:
    """Store ``rows`` as all there is of ``day``: what an earlier run left for that date goes."""
    writer = (rows.drop("report_date").write.mode("overwrite")
              .option("partitionOverwriteMode", "static"))
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(f"{path}/report_date={day.isoformat()}")


def empty_partition(no_rows: DataFrame, path: str, day: dt.date, manufacturer: str) -> None:
    """Leave a report partition without rows, for a manufacturer that is no longer in the day's report."""
    escape = no_rows.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    (no_rows.drop(*PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path}/report_date={day.isoformat()}/manufacturer={escape(manufacturer)}"))


def replace_report(report_rows: DataFrame, path: str, day: dt.date) -> None:
    """Store a day's whole report and record its partitions as finished."""
    report_rows = materialize(report_rows)
    replace_day(report_rows, path, day, ("manufacturer",))
    record_finished(report_rows, path)


def export_csv(display_rows: DataFrame, path: str) -> None:
    """One CSV file with a header per (report_date, manufacturer) folder."""
    (display_rows.repartition(*PARTITIONS)
     .sortWithinPartitions(*PARTITIONS, "_rank")
     .drop("_rank")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy(*PARTITIONS).csv(path))


def with_present_shops(report_rows: DataFrame, aliased_offers: DataFrame,
                       shop_names: list[str]) -> DataFrame:
    """Blank the shop columns of shops with no offer row for the row's manufacturer."""
    present = (aliased_offers.groupBy("run_date", "manufacturer")
               .agg(F.collect_set("shop").alias("_present"))
               .withColumnRenamed("run_date", "report_date"))
    joined = report_rows.join(present, ["report_date", "manufacturer"], "left")
    for name in shop_names:
        joined = joined.withColumn(
            name, F.when(F.array_contains(F.col("_present"), F.lit(name)), F.col(f"`{name}`")))
    return joined.drop("_present")
