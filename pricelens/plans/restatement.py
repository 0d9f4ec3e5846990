"""Bringing delivered reports up to date after late pages and late ledger entries.

A report is delivered a week after its run, from what was stored by then. What
arrives later changes it. Restating compares the stored reports with those made
from all rows and rewrites only the partitions in which a row changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import known_sales
from pricelens.plans import storage
from pricelens.plans.weekly import PriceWatch
from pricelens.session import store
from pricelens.settings import RunSettings, ShopDirectory
from pricelens.sources.tables import Sources

DELIVERED_AFTER = dt.timedelta(days=7)
KEY = ["report_date", "manufacturer", "title"]


def as_delivered(sources: Sources, settings: RunSettings, fetches: DataFrame, run_dates: list[dt.date]) -> PriceWatch:
    """All runs as their reports were made: without pages fetched and operations entered after delivery."""
    delivery = F.timestamp_seconds(F.unix_date(F.date_add("run_date", DELIVERED_AFTER.days)).cast("long") * 86400)
    runs = PriceWatch(sources, settings, None, fetches.where(F.col("fetched_at") < delivery))
    read_at = {day: dt.datetime.combine(day + DELIVERED_AFTER, dt.time()) for day in run_dates}
    runs.ytd = known_sales.net_sales_as_read(sources.operations, sources.operation_lines, sources.products,
                                             sources.operation_types, sources.partners, read_at)
    return runs


def changed_rows(old: DataFrame, new: DataFrame, shops: ShopDirectory) -> DataFrame:
    """One row per report row that only one side has or that differs in anything but its rank.

    Both sides meet in one aggregate by key, which also holds for keys that are null.
    """
    names = [s.name for s in shops.report_order]
    prices = F.struct(*[F.col(f"`{n}`") for n in names], "own_crawled")
    row = F.struct("revenue", "gap_pct", "sku", "cheapest_shops", prices.alias("prices"))
    sides = [df.select(*KEY, F.lit(side).alias("side"), row.alias("row")) for side, df in (("old", old), ("new", new))]
    both = sides[0].unionByName(sides[1]).groupBy(*KEY).agg(
        *[F.max(F.when(F.col("side") == side, F.col("row"))).alias(side) for side in ("old", "new")])
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return both.withColumn("change", change).where("change is not null").select(
        *KEY, "change", (~F.col("old.prices").eqNullSafe(F.col("new.prices"))).alias("prices_changed"),
        F.col("old.revenue").alias("old_revenue"), F.col("new.revenue").alias("new_revenue"),
        F.col("old.gap_pct").alias("old_gap_pct"), F.col("new.gap_pct").alias("new_gap_pct"))


def restate_reports(spark: SparkSession, path: str, schema: T.StructType, new: DataFrame,
                    shops: ShopDirectory) -> DataFrame:
    """Make the reports stored at ``path`` equal to ``new`` and return the rows that changed.

    Ranks follow from the other rows of their partition, so a partition without
    a changed row is already right and keeps its files.
    """
    old = storage.read_report_table(spark, path, schema)
    changes = store(changed_rows(old, new, shops), "restated")
    stale = changes.select(*storage.PARTITIONS).distinct()
    fresh = store(new.join(stale, storage.PARTITIONS, "left_semi"), "fresh_reports")
    storage.write_partitioned(fresh, path)
    storage.record_finished(fresh, path)
    vanished = stale.join(fresh.select(*storage.PARTITIONS).distinct(), storage.PARTITIONS, "left_anti")
    for row in vanished.toLocalIterator():
        storage.empty_partition(fresh.limit(0), path, row["report_date"], row["manufacturer"])
    return changes
