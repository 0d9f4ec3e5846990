"""Year-to-date net sales of every run as the ledger stood when the run's report was made.

A version of an operation counts for the runs between two points: from the first
that is late enough for its date and its entry, until a later version replaces
it or the year ends. So it adds its lines to the first of these runs and takes
them off again after the last, and running sums give every run's total. The
work follows the ledger's size, not the number of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import sales

NTZ = T.TimestampNTZType()


def counted_from_to(operations: DataFrame, runs: dict[dt.date, dt.datetime]) -> DataFrame:
    """(op_id, op_type_id, partner_id, run_date, sign): +1 where a version starts to count, -1 where it ends.

    ``runs`` maps each run date to the moment its ledger was read; later runs
    were read later. An operation counts if it is dated in the run's year and
    not after its day began.
    """
    table = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(read.isoformat(sep=" ")).cast(NTZ).alias("read"))
                      for day, read in sorted(runs.items())])
    newer = Window.partitionBy("op_id").orderBy(*[F.col(c).asc_nulls_first() for c in sales.VERSION_ORDER])
    versions = operations.distinct().withColumn("replaced", F.lead("entered_at").over(newer))
    same_year = F.filter(table, lambda r: F.year(r["day"]) == F.year("op_date"))
    counted = F.filter("year_runs", lambda r: (r["day"].cast(NTZ) >= F.col("op_date"))
                       & (r["read"] > F.col("entered_at"))
                       & (F.col("replaced").isNull() | (r["read"] <= F.col("replaced"))))
    last = F.element_at("counted", -1)["day"]
    after = F.try_element_at(F.filter("year_runs", lambda r: r["day"] > F.col("last")), F.lit(1))["day"]
    event = F.array_compact(F.array(
        F.struct(F.element_at("counted", 1)["day"].alias("run_date"), F.lit(1).alias("sign")),
        F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("run_date"), F.lit(-1).alias("sign")))))
    return (versions.where("op_date is not null").withColumn("year_runs", same_year).withColumn("counted", counted)
            .where(F.size("counted") > 0).withColumn("last", last).withColumn("after", after)
            .select("op_id", "op_type_id", "partner_id", F.inline(event)))


def net_sales_as_read(operations: DataFrame, lines: DataFrame, products: DataFrame, operation_types: DataFrame,
                      partners: DataFrame, runs: dict[dt.date, dt.datetime]) -> DataFrame:
    """Year-to-date net quantity and revenue per run and product, from the operations entered by then."""
    events = (counted_from_to(operations, runs)
              .join(operation_types.select("op_type_id"), "op_type_id", "left_semi")
              .join(partners.select("partner_id"), "partner_id", "left_semi"))
    facts = (events.join(sales.current_lines(lines), "op_id")
             .join(products.select("product_id", "sku", "name"), "product_id"))
    terms = sales._signed_terms()
    added = F.col("sign") > 0
    changes = facts.groupBy("product_id", "run_date").agg(
        F.first("sku").alias("sku"), F.first("name").alias("name"), F.sum("sign").alias("rows"),
        *[F.sum(F.when(added, term).otherwise(-term)).alias(name) for name, term in terms.items()],
        *[F.sum(F.when(term.isNotNull(), F.col("sign"))).alias(f"{name}_n") for name, term in terms.items()])
    year = Window.partitionBy("product_id", F.year("run_date")).orderBy("run_date")
    so_far = year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = F.array(*[F.lit(day) for day in sorted(runs)]).cast("array<date>")
    held = F.filter(days, lambda day: (F.year(day) == F.year("run_date")) & (day >= F.col("run_date"))
                    & (F.col("next_run").isNull() | (day < F.col("next_run"))))
    totals = changes.select(
        "product_id", "sku", "name", "run_date", F.lead("run_date").over(year).alias("next_run"),
        F.sum("rows").over(so_far).alias("rows"),
        *[F.when(F.sum(f"{name}_n").over(so_far) > 0, F.sum(name).over(so_far)).alias(name) for name in terms])
    per_run = totals.where("rows > 0").withColumn("run_date", F.explode(held))
    return sales._net(per_run).select("run_date", "product_id", "sku", "name", "net_qty", "net_revenue")
