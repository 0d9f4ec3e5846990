"""Lookups that attach SKU, revenue and the refreshed own price to compared products.

In the original workflow each of these was one remote request per product;
here each is one equi-join against a table extracted from stored pages or
derived from the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.extract import latest_per_address
from pricelens.operators.offers import own_prices_by_key

PRODUCT = ["run_date", "manufacturer", "title"]


def _norm(c):
    """A SKU with white space stripped at both ends and upper-cased."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def sku_by_title(parsed: DataFrame) -> DataFrame:
    """At most one supplier code per (run, searched title): the latest fetch's."""
    rows = (parsed.where(F.col("kind") == "sku_search")
            .select("run_date", "kind", "lookup_key", "page_id", "fetched_at", "sku"))
    return (latest_per_address(rows, keys=("run_date", "kind", "lookup_key"))
            .select("run_date", F.col("lookup_key").alias("title"), "sku"))


def attach_sku(products: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each compared product with the code its title search returned (NULL if none)."""
    return products.join(sku_by_title(parsed), ["run_date", "title"], "left")


def _join_by_sku(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Left join by run and exact SKU. Rows without one match nothing and are spread by title, so they form no hot key."""
    left = rows.withColumn("_key", F.coalesce("sku", "title")).withColumn("_has_sku", F.col("sku").isNotNull())
    right = values.withColumnRenamed("sku", "_key").withColumn("_has_sku", F.lit(True))
    return left.join(right, ["run_date", "_key", "_has_sku"], "left").drop("_key", "_has_sku")


def attach_revenue(with_sku: DataFrame, revenue: DataFrame) -> DataFrame:
    """Truncated year-to-date revenue by exact SKU; NULL when unmatched."""
    return _join_by_sku(with_sku, revenue)


def refresh_own_price(with_sku: DataFrame, parsed: DataFrame) -> DataFrame:
    """The own shop's current price looked up by SKU (``refreshed``); no fallback."""
    by_sku = own_prices_by_key(parsed, "own_sku").select(
        "run_date", F.col("lookup_key").alias("sku"), F.col("price").alias("refreshed"))
    return _join_by_sku(with_sku, by_sku)


def unmatched_titles(with_sku: DataFrame, products: DataFrame) -> DataFrame:
    """Compared products without revenue because the SKU is missing or unknown.

    ``near_sku`` suggests the smallest ledger SKU equal after trimming and
    upper-casing both sides.
    """
    known = products.where(F.col("sku").isNotNull()).select("sku").distinct()
    missing = with_sku.where(F.col("sku").isNull()).withColumn("reason", F.lit("no_sku"))
    unknown = (with_sku.where(F.col("sku").isNotNull())
               .join(known, "sku", "left_anti").withColumn("reason", F.lit("unknown_sku")))
    near = (products.where(F.col("sku").isNotNull())
            .groupBy(_norm(F.col("sku")).alias("_norm")).agg(F.min("sku").alias("near_sku")))
    unknown = (unknown.withColumn("_norm", _norm(F.col("sku")))
               .join(near, "_norm", "left").drop("_norm"))
    cols = [*PRODUCT, "sku", "reason", "near_sku"]
    return unknown.select(*cols).unionByName(
        missing.withColumn("near_sku", F.lit(None).cast("string")).select(*cols))


def sku_conflicts(with_sku: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs held by several ledger products or attached to several compared titles."""
    held = (products.where(F.col("sku").isNotNull()).groupBy("sku")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.array_sort(F.collect_list("product_id")).alias("product_ids")))
    attached = (with_sku.where(F.col("sku").isNotNull()).groupBy("sku")
                .agg(F.count(F.lit(1)).alias("titles")))
    both = held.join(attached, "sku", "full")
    return (both.select(
        "sku", F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        F.coalesce("product_ids", F.array().cast("array<bigint>")).alias("product_ids"),
        F.coalesce("titles", F.lit(0)).cast("long").alias("titles"))
        .where((F.col("products") >= 2) | (F.col("titles") >= 2)))
