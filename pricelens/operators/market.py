"""Market views over all runs: how rivals' price level moves, and what the own shop does not sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.settings import ShopDirectory


def run_calendar(run_dates: list[dt.date], watchlist: DataFrame) -> DataFrame:
    """(run_date, manufacturer) for every run and active manufacturer."""
    days = F.array(*[F.lit(d) for d in sorted(run_dates)]).cast("array<date>")
    return watchlist.where("active").select("manufacturer", F.explode(days).alias("run_date"))


def market_price_index(wide: DataFrame, shops: ShopDirectory, watchlist: DataFrame,
                       run_dates: list[dt.date]) -> DataFrame:
    """Chained price index per manufacturer and run, of all rivals and of the own shop; the first run is 100.

    A run's link is the geometric mean of price / preceding price over the
    products and shops priced above 0 on both this run and the one before, so
    products and shops that come or go do not move the index. A run without
    such a pair keeps the level. ``run_dates`` are all runs, also those in
    which a manufacturer has no page. Each price looks one row back in its own
    (product, shop) series, and only sums per manufacturer follow.
    """
    days = sorted(run_dates)
    before = F.create_map(*[F.lit(d) for pair in zip(days[1:], days) for d in pair]) if len(days) > 1 else None
    entries = F.array(*[F.struct(F.lit(s.code).alias("shop"), F.lit(s.is_own).alias("is_own"),
                                 F.col(f"`{s.name}`").cast("double").alias("price")) for s in shops.shops])
    prices = (wide.select("run_date", "manufacturer", "title", F.explode(entries).alias("e"))
              .select("run_date", "manufacturer", "title", "e.*").where("price > 0"))
    series = Window.partitionBy("manufacturer", "title", "shop").orderBy("run_date")
    follows = F.lag("run_date").over(series) == (F.try_element_at(before, F.col("run_date")) if before is not None
                                                 else F.lit(None).cast("date"))
    steps = prices.withColumn("step", F.when(follows, F.ln(F.col("price") / F.lag("price").over(series))))
    links = steps.groupBy("run_date", "manufacturer").agg(*[
        f(F.when(F.col("is_own") == own, F.col("step"))).alias(f"{side}_{name}")
        for side, own in (("rival", False), ("own", True)) for name, f in (("link", F.avg), ("matches", F.count))])
    runs = Window.partitionBy("manufacturer").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    level = [F.lit(100.0) * F.exp(F.sum(F.coalesce(f"{side}_link", F.lit(0.0))).over(runs)) for side in ("rival", "own")]
    count = [F.coalesce(f"{side}_matches", F.lit(0)).cast("long") for side in ("rival", "own")]
    return run_calendar(days, watchlist).join(links, ["run_date", "manufacturer"], "left").select(
        "run_date", "manufacturer", level[0].alias("rival_index"), count[0].alias("rival_matches"),
        level[1].alias("own_index"), count[1].alias("own_matches"))


def assortment_gaps(reports: DataFrame, shops: ShopDirectory) -> DataFrame:
    """Products of the last run that rivals price and the own shop does not, and since which run.

    ``reports`` are the report rows of all runs. A product lacks an own price
    when neither the comparison site nor the own shop's page shows one. Runs
    without the product are passed over. One aggregate per product does it all.
    """
    own = F.coalesce("own_crawled", F.col(f"`{shops.own.name}`"))
    others = F.array_compact(F.array(*[F.col(f"`{s.name}`") for s in shops.shops if not s.is_own]))
    latest = F.max(F.struct("run_date", F.size(others).cast("long").alias("rivals"),
                            F.array_min(others).alias("lowest_price"), "sku", "revenue"))
    last_run = reports.agg(F.max("run_date").alias("last_run"))
    missing = F.collect_set(F.when(own.isNull(), F.col("run_date")))
    per_product = reports.groupBy("manufacturer", "title").agg(
        latest.alias("latest"), missing.alias("missing"), F.max(F.when(own.isNotNull(), F.col("run_date"))).alias("priced"))
    since = F.array_min(F.filter("missing", lambda day: F.col("priced").isNull() | (day > F.col("priced"))))
    return (per_product.join(F.broadcast(last_run), F.col("latest.run_date") == F.col("last_run"))
            .select("manufacturer", "title", since.alias("missing_since"), "latest.rivals", "latest.lowest_price",
                    "latest.sku", "latest.revenue")
            .where("missing_since is not null and rivals > 0"))
