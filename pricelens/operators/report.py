"""The wide comparison report and its presentations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import columns as C
from pricelens.operators import compare
from pricelens.operators.ranking import row_number_by, top_k
from pricelens.settings import ShopDirectory

PRODUCT = ["run_date", "manufacturer", "title"]


def assemble_report(wide: DataFrame, enriched: DataFrame, shops: ShopDirectory,
                    tie_rule: str = "shop_order") -> DataFrame:
    """One row per product: shop prices, gap, SKU, revenue, cheapest shops.

    ``wide`` is the price matrix with crawled prices; ``enriched`` carries
    (product, sku, revenue, refreshed). The gap uses crawled prices; the own
    shop's column and the cheapest-shop flags use the refreshed own price.
    """
    own_name = shops.own.name
    gapped = compare.with_gap(wide, shops, tie_rule=tie_rule)
    joined = gapped.join(enriched, PRODUCT, "left")
    refreshed = F.col("refreshed")
    cols = compare.price_columns(shops, own_price=refreshed)
    out = (joined.withColumn("cheapest_shops", compare.cheapest_shops(cols))
           .withColumn("own_crawled", F.col(f"`{own_name}`"))
           .withColumn(own_name, refreshed))
    names = [s.name for s in shops.report_order]
    return out.select(*PRODUCT, "sku", "revenue", "gap_pct", *[F.col(f"`{n}`") for n in names],
                      "own_crawled", "cheapest_shops")


def rank_report(report: DataFrame) -> DataFrame:
    """``rank``: position within (run, manufacturer) by revenue, missing last, then title."""
    return row_number_by(report, [F.col("revenue").desc_nulls_last(), F.col("title").asc()],
                         partition=["run_date", "manufacturer"], name="rank")


def report_columns(shops: ShopDirectory) -> list[str]:
    return ["manufacturer", "title", "rank", "sku", "revenue", "gap_pct",
            *[s.name for s in shops.report_order], "own_crawled", "cheapest_shops"]


def order_columns(report: DataFrame, shops: ShopDirectory) -> DataFrame:
    """Identifying and pinned columns first: SKU, revenue, gap, pinned shops, other shops."""
    present = set(report.columns)
    shop_cols = [s.name for s in shops.presentation_order if s.name in present]
    return report.select("manufacturer", "title", "sku", "revenue", "gap_pct",
                         *[F.col(f"`{n}`") for n in shop_cols], "own_crawled",
                         "cheapest_shops", "rank")


def sort_report(report: DataFrame) -> DataFrame:
    """Global position by manufacturer, revenue (missing last), title."""
    return row_number_by(report, [F.col("manufacturer").asc(), F.col("revenue").desc_nulls_last(),
                                  F.col("title").asc()], name="row_number")


def display_report(report: DataFrame, shops: ShopDirectory) -> DataFrame:
    """All-text presentation: formatted gap and revenue, ``Not found`` SKUs, joined shop list."""
    shop_cols = [s.name for s in shops.presentation_order]
    return report.select(
        "run_date", "manufacturer", F.col("rank").cast("string").alias("rank"), "title",
        F.coalesce(F.col("sku"), F.lit("Not found")).alias("sku"),
        C.format_revenue(F.col("revenue")).alias("revenue"),
        C.format_gap(F.col("gap_pct")).alias("gap"),
        *[C.format_money(F.col(f"`{n}`")).alias(n) for n in shop_cols],
        F.array_join(F.col("cheapest_shops"), ", ").alias("cheapest"),
        F.col("rank").alias("_rank"))


def dearer_bestsellers(report: DataFrame, k: int = 10) -> DataFrame:
    """Per manufacturer the ``k`` best sellers on which a rival undercuts the own shop."""
    dearer = report.where((F.col("gap_pct") < 0) & F.col("revenue").isNotNull())
    return top_k(dearer, k, [F.col("revenue").desc(), F.col("title").asc()],
                 partition=["run_date", "manufacturer"], name="pos", salt_col="title")


def position_counts(report: DataFrame, keys: list[str]) -> list:
    """Counting columns for products the own shop wins (gap>0), ties (=0) or loses (<0)."""
    return [
        F.count(F.when(F.col("gap_pct") > 0, F.lit(1))).alias("own_cheaper"),
        F.count(F.when(F.col("gap_pct") == 0, F.lit(1))).alias("tied"),
        F.count(F.when(F.col("gap_pct") < 0, F.lit(1))).alias("own_dearer"),
    ]


def manufacturer_net_sales(report: DataFrame) -> DataFrame:
    return report.groupBy("run_date", "manufacturer").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("sku").alias("with_sku"),
        F.count("revenue").alias("with_revenue"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"),
        *position_counts(report, []))


def revenue_at_risk(report: DataFrame) -> DataFrame:
    dearer = F.col("gap_pct") < 0
    other = F.col("gap_pct") >= 0
    out = report.groupBy("run_date", "manufacturer").agg(
        F.count(F.when(dearer, F.lit(1))).alias("dearer_titles"),
        F.coalesce(F.sum(F.when(dearer, F.col("revenue"))), F.lit(0)).cast("long")
        .alias("dearer_revenue"),
        F.count(F.when(other, F.lit(1))).alias("other_titles"),
        F.coalesce(F.sum(F.when(other, F.col("revenue"))), F.lit(0)).cast("long")
        .alias("other_revenue"),
        F.count(F.when(F.col("gap_pct").isNull(), F.lit(1))).alias("unknown_titles"))
    total = F.col("dearer_revenue") + F.col("other_revenue")
    return out.withColumn("share", F.when(total != 0, F.col("dearer_revenue").cast("double")
                                          / total.cast("double")))
