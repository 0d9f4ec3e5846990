"""Keyed tables kept current by merging batches, restartable after a stop.

Offers: each merge writes a new version of the table to a fresh folder and then
appends a commit row (batch number, batch end, version folder) to a commit
table. Readers and restarts use only committed versions, so a stop between
the two writes just repeats that batch into a new folder. Merges are
idempotent: applying a batch twice yields the same rows. Operations come in far
more batches, so each of theirs stores only its own rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.plans import storage
from pricelens.plans.storage import table_exists
from pricelens.operators.sales import VERSION_ORDER

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("batch_end", T.StringType()),
    T.StructField("version", T.StringType()),
])


class VersionedTable:
    """A table at ``root`` whose current state is its last committed version."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def commits(self) -> DataFrame:
        path = f"{self.root}/{COMMITS}"
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def last_commit(self):
        """(batch, batch_end, version) of the newest commit, or None (one row read)."""
        rows = self.commits().orderBy(F.col("batch").desc()).limit(1).collect()
        return rows[0] if rows else None

    def current(self) -> DataFrame:
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(last["version"])

    def commit(self, state: DataFrame, batch: int, batch_end: str) -> None:
        version = f"{self.root}/v-{batch:08d}-{uuid.uuid4().hex}"
        state.select(*[f.name for f in self.schema.fields]).write.parquet(version)
        self.record(batch, batch_end, version)

    def record(self, batch: int, batch_end: str, version: str) -> None:
        """Commit what was written to the folder ``version``."""
        row = self.spark.createDataFrame([(batch, batch_end, version)], COMMIT_SCHEMA)
        row.write.mode("append").parquet(f"{self.root}/{COMMITS}")


# -- current offers ---------------------------------------------------------

OFFER_KEY = ["manufacturer", "title", "shop"]
CURRENT_OFFERS = T.StructType([
    T.StructField("manufacturer", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("shop", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("first_seen", T.DateType()),
    T.StructField("last_seen", T.DateType()),
    T.StructField("runs_seen", T.IntegerType()),
])


def run_offers(offers: DataFrame) -> DataFrame:
    """One row per (manufacturer, title, shop) of one run: the lowest non-NULL price."""
    return offers.groupBy(*OFFER_KEY).agg(F.min("price").alias("price"))


def merge_offers(state: DataFrame, batch: DataFrame, run_date: dt.date) -> DataFrame:
    """Merge one run's offers: seen keys take the run's price; others keep their row.

    For keys seen in this run or a later one already, nothing changes, so a run
    can be applied again at any time.
    """
    r = F.lit(run_date)
    b = batch.select(*OFFER_KEY, F.col("price").alias("b_price"), F.lit(True).alias("seen"))
    merged = state.join(b, OFFER_KEY, "full")
    seen = F.coalesce(F.col("seen") & (F.col("last_seen").isNull() | (F.col("last_seen") < r)), F.lit(False))
    return merged.select(
        *OFFER_KEY,
        F.when(seen, F.col("b_price")).otherwise(F.col("price")).alias("price"),
        F.when(F.col("first_seen").isNull(), r).otherwise(F.col("first_seen")).alias("first_seen"),
        F.when(seen, r).otherwise(F.col("last_seen")).alias("last_seen"),
        (F.coalesce(F.col("runs_seen"), F.lit(0))
         + F.when(seen, F.lit(1)).otherwise(F.lit(0)))
        .cast("int").alias("runs_seen"))


def upsert_offers(table: VersionedTable, offers_by_run, run_dates: list[dt.date]) -> DataFrame:
    """Apply each run after the last committed one, in date order; return the final state.

    ``offers_by_run(run_date)`` returns that run's offer rows.
    """
    last = table.last_commit()
    done_until = dt.date.fromisoformat(last["batch_end"]) if last else None
    batch = last["batch"] if last else 0
    for run_date in sorted(run_dates):
        if done_until is not None and run_date <= done_until:
            continue
        state = merge_offers(table.current(), run_offers(offers_by_run(run_date)), run_date)
        batch += 1
        table.commit(state, batch, run_date.isoformat())
    return table.current()


# -- current operations -----------------------------------------------------

ENTERED_ON = "entered_on"
OPERATIONS = T.StructType([
    T.StructField("op_id", T.LongType()),
    T.StructField("op_type_id", T.IntegerType()),
    T.StructField("partner_id", T.LongType()),
    T.StructField("op_date", T.TimestampNTZType()),
    T.StructField("entered_at", T.TimestampNTZType()),
])


def merge_operations(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep, per op_id, the later version by (entered_at, op_type_id, op_date, partner_id)."""
    both = state.unionByName(batch.select(*state.columns))
    best = both.groupBy("op_id").agg(F.max(F.struct(*VERSION_ORDER)).alias("v"))
    return best.select("op_id", "v.op_type_id", "v.partner_id", "v.op_date", "v.entered_at")


def write_day_batches(operations: DataFrame, path: str) -> None:
    """Store each ``entered_at`` day's versions as one batch, a partition that replaces an earlier copy of itself."""
    day = operations.withColumn(ENTERED_ON, F.to_date("entered_at"))
    best = day.groupBy(ENTERED_ON, "op_id").agg(F.max(F.struct(*VERSION_ORDER)).alias("v"))
    storage.write_partitioned(best.select("op_id", "v.*", ENTERED_ON), path, [ENTERED_ON])


def merged_operations(table: VersionedTable) -> DataFrame:
    """The current row of every op_id over all committed day batches."""
    last = table.last_commit()
    if last is None:
        return table.current()
    stored = table.spark.read.schema(T.StructType([*OPERATIONS, T.StructField(ENTERED_ON, T.DateType())]))
    batches = stored.parquet(last["version"]).where(F.col(ENTERED_ON) <= F.lit(last["batch_end"]).cast("date"))
    return merge_operations(batches.select(OPERATIONS.names), table.spark.createDataFrame([], OPERATIONS))


def upsert_operations(table: VersionedTable, operations: DataFrame,
                      days_per_commit: int = 31, stop_after: int | None = None) -> DataFrame:
    """Merge operation versions in one batch per ``entered_at`` day, in day order.

    A batch stores its own rows only; readers merge the committed batches by
    op_id, so the cost of a batch does not grow with the table. One write
    lands the batches of ``days_per_commit`` days, and one commit row covers
    them. A restart resumes after the last committed day; ``stop_after`` stops
    after that many commits in this call. Only the first and the last day are
    read to the driver.
    """
    day = F.to_date("entered_at")
    bounds = operations.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return merged_operations(table)
    last = table.last_commit()
    batch = last["batch"] if last else 0
    start = (dt.date.fromisoformat(last["batch_end"]) + dt.timedelta(days=1)) if last else bounds["lo"]
    applied = 0
    while start <= bounds["hi"] and applied != stop_after:
        end = min(start + dt.timedelta(days=days_per_commit - 1), bounds["hi"])
        # A plain range on the stored column, so each scan skips row groups
        # outside its days instead of reading the whole table.
        lo = F.lit(dt.datetime.combine(start, dt.time())).cast(T.TimestampNTZType())
        hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast(
            T.TimestampNTZType())
        path = f"{table.root}/day_batches"
        write_day_batches(operations.where((F.col("entered_at") >= lo) & (F.col("entered_at") < hi)), path)
        batch += 1
        table.record(batch, end.isoformat(), path)
        applied += 1
        start = end + dt.timedelta(days=1)
    return merged_operations(table)
