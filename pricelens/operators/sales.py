"""The sales ledger: current versions, sales facts and net sales.

Operations arrive as versions (corrections are new rows with a later
``entered_at``) plus exact repeats; lines repeat too. ``ledger_load`` keeps
one current row per operation and per line and quarantines lines that point
nowhere. Net sales are sale types minus return types, per product.

Both ledger tables are clustered on ``op_id`` once, and every later step
(line de-duplication, line counts, the line-operation join) reuses that
partitioning. Hot keys (one product on a tenth of all lines, one partner on a
sixth of all operations) only meet small dimension tables, which adaptive
execution broadcasts after measuring them, or splits as skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.session import materialize
from pricelens.settings import RETURN_TYPES, SALE_TYPES

VERSION_ORDER = ("entered_at", "op_type_id", "op_date", "partner_id")


@dataclass
class Ledger:
    operations: DataFrame      # one current row per op_id, with versions and lines
    lines: DataFrame           # one row per (op_id, line_no), both ends known
    quarantine: DataFrame      # lines with reason no_operation / no_product


def current_operations(operations: DataFrame) -> DataFrame:
    """Per op_id the version with the greatest (entered_at, op_type_id, op_date, partner_id).

    NULLs order lowest. ``versions`` counts distinct stored rows of the op_id.
    """
    best = F.max(F.struct(*VERSION_ORDER)).alias("v")
    distinct_rows = F.count_distinct(F.struct(*operations.columns)).cast("int").alias("versions")
    return (operations.groupBy("op_id").agg(best, distinct_rows)
            .select("op_id", "v.op_type_id", "v.partner_id", "v.op_date", "v.entered_at",
                    "versions"))


def current_lines(lines: DataFrame) -> DataFrame:
    """One row per (op_id, line_no): the first by (product_id, qty, unit_net_price)."""
    first = F.min(F.struct("product_id", "qty", "unit_net_price")).alias("l")
    return (lines.repartition("op_id").groupBy("op_id", "line_no").agg(first)
            .select("op_id", "line_no", "l.product_id", "l.qty", "l.unit_net_price"))


def ledger_load(operations: DataFrame, lines: DataFrame, products: DataFrame,
                keep: bool = False) -> Ledger:
    """Current operations and lines, and the quarantine of lines that point nowhere.

    Each current line is checked once and tagged with its reason (NULL when
    both ends are known); the current lines and the quarantine are the two
    halves of that one table. With ``keep`` the current operations and the
    tagged lines are stored first, so writing all three outputs runs each
    de-duplication shuffle once instead of once per output.
    """
    ops = current_operations(operations)
    if keep:
        ops = materialize(ops)
    dedup = current_lines(lines)
    known_op = ops.select("op_id", F.lit(True).alias("_op"))
    known_product = products.select("product_id").distinct().withColumn("_product", F.lit(True))
    reason = (F.when(F.col("_op").isNull(), F.lit("no_operation"))
              .when(F.col("_product").isNull(), F.lit("no_product")))
    tagged = (dedup.join(known_op, "op_id", "left").join(known_product, "product_id", "left")
              .select(*dedup.columns, reason.alias("reason")))
    if keep:
        tagged = materialize(tagged)
    good = tagged.where(F.col("reason").isNull()).select(*dedup.columns)
    quarantine = tagged.where(F.col("reason").isNotNull())
    counts = good.groupBy("op_id").agg(F.count(F.lit(1)).alias("lines"))
    summary = (ops.join(counts, "op_id", "left")
               .withColumn("lines", F.coalesce(F.col("lines"), F.lit(0)).cast("long")))
    return Ledger(summary, good, quarantine)


def join_current(operations: DataFrame, lines: DataFrame, products: DataFrame, operation_types: DataFrame,
                 partners: DataFrame) -> DataFrame:
    """Current lines with product and operation, for known types and partners only.

    Takes the results of ``current_operations`` and ``current_lines``. The
    joins drop lines that point nowhere, so no quarantine has to be worked out
    first and every ledger table is read once.
    """
    ops = (operations
           .join(operation_types.select("op_type_id"), "op_type_id", "left_semi")
           .join(partners.select("partner_id"), "partner_id", "left_semi")
           .select("op_id", "op_type_id", "partner_id", "op_date"))
    facts = lines.join(ops, "op_id").join(
        products.select("product_id", "sku", "name"), "product_id")
    return facts.select("op_id", "line_no", "product_id", "sku", "name", "op_type_id",
                        "partner_id", "op_date", "qty", "unit_net_price")


def join_sales(ledger: Ledger, products: DataFrame, operation_types: DataFrame,
               partners: DataFrame) -> DataFrame:
    """The sales facts of a loaded ledger."""
    return join_current(ledger.operations, ledger.lines, products, operation_types, partners)


def _signed_terms(sale_types=SALE_TYPES, return_types=RETURN_TYPES) -> dict:
    """The four conditional terms: sale/return quantity and revenue.

    A term is the value for a matching type and 0 otherwise, so a line of
    another type still gives its product a row and NULL values are skipped
    by the sums.
    """
    revenue = F.col("qty") * F.col("unit_net_price")
    sale = F.col("op_type_id").isin(list(sale_types))
    ret = F.col("op_type_id").isin(list(return_types))
    zero_q = F.lit(0).cast(T.DecimalType(12, 3))
    zero_r = F.lit(0).cast(T.DecimalType(25, 7))
    return {
        "p_qty": F.when(sale, F.col("qty")).otherwise(zero_q),
        "m_qty": F.when(ret, F.col("qty")).otherwise(zero_q),
        "p_rev": F.when(sale, revenue).otherwise(zero_r),
        "m_rev": F.when(ret, revenue).otherwise(zero_r),
    }


def _net(df: DataFrame) -> DataFrame:
    """Net = sales minus returns, exactly.

    Both sides are narrowed to 37 digits first: subtracting two 38-digit
    decimals would make Spark drop a decimal place to fit the result.
    """
    def diff(p, m, scale):
        narrow = T.DecimalType(37, scale)
        return (F.col(p).cast(narrow) - F.col(m).cast(narrow)).cast(T.DecimalType(38, scale))
    return (df.withColumn("net_qty", diff("p_qty", "m_qty", 3))
            .withColumn("net_revenue", diff("p_rev", "m_rev", 7)))


def net_sales(facts: DataFrame, sale_types=SALE_TYPES, return_types=RETURN_TYPES) -> DataFrame:
    """Net quantity and revenue per product over all facts given."""
    terms = _signed_terms(sale_types, return_types)
    sums = facts.groupBy("product_id").agg(
        F.first("sku").alias("sku"), F.first("name").alias("name"),
        *[F.sum(t).alias(k) for k, t in terms.items()])
    return _net(sums).select("product_id", "sku", "name", "net_qty", "net_revenue")


def weekly_net_sales(facts: DataFrame, sale_types=SALE_TYPES,
                     return_types=RETURN_TYPES) -> DataFrame:
    """Net quantity and revenue per product and calendar week (weeks start on Monday).

    The sales side of the weekly price watch: set next to a product's price
    history it shows whether a price move changed what the product sells.
    One aggregate, combined map-side per task before the shuffle.
    """
    terms = _signed_terms(sale_types, return_types)
    week = F.date_trunc("week", F.col("op_date")).cast(T.DateType()).alias("week_start")
    sums = (facts.where(F.col("op_date").isNotNull())
            .groupBy("product_id", week)
            .agg(F.first("sku").alias("sku"), F.first("name").alias("name"),
                 *[F.sum(t).alias(k) for k, t in terms.items()]))
    return _net(sums).select("product_id", "sku", "name", "week_start", "net_qty",
                             "net_revenue")


def filter_year_to_date(operations: DataFrame, as_of) -> DataFrame:
    """Operations from 1 January of the as-of year up to the as-of date at 00:00, inclusive."""
    start = F.lit(f"{as_of.year}-01-01 00:00:00").cast(T.TimestampNTZType())
    end = F.lit(f"{as_of.isoformat()} 00:00:00").cast(T.TimestampNTZType())
    return operations.where((F.col("op_date") >= start) & (F.col("op_date") <= end))


def net_sales_as_of(facts: DataFrame, as_of_dates: DataFrame,
                    sale_types=SALE_TYPES, return_types=RETURN_TYPES) -> DataFrame:
    """Year-to-date net sales per product for every run in ``as_of_dates(run_date, as_of)``.

    A run's window starts on 1 January of its as-of year and ends on the
    as-of day, of which only operations at exactly 00:00 count.

    1. Facts are summed per (product, day, at midnight).
    2. A calendar, one row per such day, names the earliest window end that
       covers it; daily sums are joined to it and summed per (product, end).
    3. A running sum per (product, year) over those ends gives each end's
       year-to-date total, which holds for all ends before the product's next
       one. So a product gets one row per run, and no daily row is copied once
       per run.
    """
    runs = as_of_dates.select("run_date", "as_of").distinct()
    ends = (runs.where(F.col("as_of").isNotNull()).select(F.col("as_of").alias("end")).distinct()
            .withColumn("year", F.year("end")))
    terms = _signed_terms(sale_types, return_types)
    daily = (facts.where(F.col("op_date").isNotNull())
             .withColumn("day", F.to_date("op_date"))
             .withColumn("at_midnight", F.col("op_date") == F.col("day").cast(T.TimestampNTZType()))
             .groupBy("product_id", "day", "at_midnight")
             .agg(F.first("sku").alias("sku"), F.first("name").alias("name"),
                  *[F.sum(t).alias(k) for k, t in terms.items()]))
    last_day = F.date_add("day", F.when(F.col("at_midnight"), 0).otherwise(1))
    calendar = (facts.select(F.to_date("op_date").alias("day")).distinct()
                .withColumn("at_midnight", F.explode(F.array(F.lit(True), F.lit(False))))
                .withColumn("year", F.year("day")).join(ends, "year").where(F.col("end") >= last_day)
                .groupBy("day", "at_midnight").agg(F.min("end").alias("end")))
    by_end = (daily.join(calendar, ["day", "at_midnight"])
              .groupBy("product_id", "end")
              .agg(F.first("sku").alias("sku"), F.first("name").alias("name"),
                   *[F.sum(k).alias(k) for k in terms]))
    year = Window.partitionBy("product_id", F.year("end")).orderBy("end")
    running = year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = by_end.select("product_id", "sku", "name", F.year("end").alias("year"),
                           F.col("end").alias("from_end"), F.lead("end").over(year).alias("next_end"),
                           *[F.sum(k).over(running).alias(k) for k in terms])
    holds = (F.col("end") >= F.col("from_end")) & (
        F.col("next_end").isNull() | (F.col("end") < F.col("next_end")))
    per_end = totals.join(ends, "year").where(holds).withColumnRenamed("end", "as_of")
    return _net(per_end.join(runs, "as_of")).select(
        "run_date", "product_id", "sku", "name", "net_qty", "net_revenue")


def revenue_by_sku(net: DataFrame) -> DataFrame:
    """Truncated sum of net revenue per (run, exact sku); NULL revenues are skipped."""
    return (net.where(F.col("sku").isNotNull())
            .groupBy("run_date", "sku")
            .agg(F.sum("net_revenue").cast(T.LongType()).alias("revenue")))
