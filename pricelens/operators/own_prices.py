"""The own shop's price history from its stored price-API answers, and how sales respond to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import columns as C
from pricelens.operators import sales
from pricelens.schemas import MONEY
from pricelens.session import store


def read_answers(responses: DataFrame) -> DataFrame:
    """Every answer with its ``price``, or the ``reason`` why none can be read.

    A body must be one JSON object whose top-level ``price`` is a number or a
    plain decimal number as text.
    """
    # Inside brackets, anything after the object makes the whole text malformed or a longer list.
    body = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))

    def at(path, kind="variant"):
        return F.try_variant_get(body, path, kind)

    is_object = F.schema_of_variant(at("$[0]")).startswith("OBJECT") & at("$[1]").isNull()
    kind = F.schema_of_variant(at("$[0].price"))
    text = (F.when(kind == "DOUBLE", at("$[0].price", "double").try_cast(T.DecimalType(38, 18)).cast("string"))
            .when(kind.rlike("^(BIGINT|DECIMAL|STRING)"), at("$[0].price", "string")))
    reason = (F.when(~F.coalesce(F.col("status") == 200, F.lit(False)), "status")
              .when(~F.coalesce(is_object, F.lit(False)), "body")
              .when(F.col("price").isNull(), "price"))
    return responses.withColumn("price", C.to_money(text)).withColumn("reason", reason)


def own_price_timeline(answers: DataFrame) -> DataFrame:
    """One row per SKU and period of unchanged price, from readable answers in time order.

    The windows only look one row back and count, so a SKU's answers stream
    through its task and are never held together.
    """
    in_time = Window.partitionBy("sku").orderBy("fetched_at", "response_id")
    before = F.lag("price").over(in_time)
    periods = (answers.where(F.col("reason").isNull())
               .withColumn("starts", (~F.col("price").eqNullSafe(before)).cast("int"))
               .withColumn("period", F.sum("starts").over(in_time).cast("int"))
               .groupBy("sku", "period")
               .agg(F.min("fetched_at").alias("valid_from"), F.first("price").alias("price"),
                    F.count(F.lit(1)).alias("responses")))
    by_period = Window.partitionBy("sku").orderBy("period")
    return periods.select("sku", "period", "valid_from", F.lead("valid_from").over(by_period).alias("valid_to"),
                          "price", F.lag("price").over(by_period).alias("prev_price"), "responses")


def price_elasticity(timeline: DataFrame, products: DataFrame, facts: DataFrame) -> DataFrame:
    """Per own-price change: net quantity in the week before and after, and the response.

    The week of the change mixes both prices and is left out. Quantities are
    NULL for weeks that the sales facts do not cover in full. Sales are summed
    by SKU and week before they meet the price changes.
    """
    week = F.date_trunc("week", "op_date").cast("date").alias("week")
    signed = F.when(F.col("op_type_id").isin(list(sales.SALE_TYPES)), F.col("qty")).when(
        F.col("op_type_id").isin(list(sales.RETURN_TYPES)), -F.col("qty"))
    weekly = store(facts.groupBy("sku", week).agg(
        F.sum(signed).alias("qty"), F.min("op_date").alias("first"), F.max("op_date").alias("last")), "weekly")
    covered = weekly.agg(F.min("first").cast("date").alias("first"), F.max("last").cast("date").alias("last")).first()

    known = products.select("sku").distinct()
    changes = (timeline.where(F.col("prev_price").isNotNull()).join(known, "sku", "left_semi")
               .withColumn("changed_on", F.to_date("valid_from"))
               .withColumn("week", F.date_trunc("week", "changed_on").cast("date")))
    for name, days in (("qty_before", -7), ("qty_after", 7)):
        moved = weekly.select("sku", F.date_sub("week", days).alias("week"), F.col("qty").alias(name))
        start = F.date_add("week", days)
        whole = ((start >= F.lit(covered["first"]).cast("date"))
                 & (F.date_add(start, 6) <= F.lit(covered["last"]).cast("date")))
        changes = changes.join(moved, ["sku", "week"], "left").withColumn(
            name, F.when(whole, F.coalesce(name, F.lit(0))).cast(T.DecimalType(38, 3)))

    def relative(new, old):
        old, new = F.col(old).cast("double"), F.col(new).cast("double")
        return F.when(old > 0, (new - old) / old)

    return changes.select("sku", "period", "changed_on", F.col("prev_price").cast(MONEY), "price",
                          "qty_before", "qty_after",
                          (relative("qty_after", "qty_before") / relative("price", "prev_price")).alias("elasticity"))
