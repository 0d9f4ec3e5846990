"""Ordering helpers that stay distributed when one group holds most rows.

``Window.partitionBy(g).orderBy(...)`` puts a whole group in one task, and a
window without ``partitionBy`` puts the whole table in one task. These helpers
give the same numbers with a range-partitioned sort instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize

_LOCAL_BITS = 33


def row_number_by(df: DataFrame, order: list[Column], partition: list[str] | None = None,
                  name: str = "row_number") -> DataFrame:
    """1-based ``row_number()`` within ``partition`` (or over all rows) by ``order``.

    ``order`` must be a total order (end with unique key columns). Rows are
    range-partitioned and sorted, so even a group holding most of the table is
    spread over many tasks. Each row's position within its sorted task plus the
    count of the same group's rows in earlier tasks gives its number; the
    per-task counts form a table of at most (tasks + groups) rows.
    """
    partition = list(partition or [])
    keys = [F.col(c).asc_nulls_first() for c in partition] + list(order)
    # The range sort first samples its input, then reads it again: store the
    # input so its plan runs once, not once per pass.
    df = materialize(df)
    tagged = df.orderBy(*keys).withColumn("_rid", F.monotonically_increasing_id())
    # The ids must be read back identically by both branches below.
    tagged = materialize(tagged)
    tagged = tagged.withColumn("_task", F.shiftright(F.col("_rid"), _LOCAL_BITS))
    counts = tagged.groupBy("_task", *partition).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.partitionBy(*partition).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keys = ["_task", *partition]
    off = offsets.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
                         "_first", "_offset")
    cond = None
    for i, k in enumerate(keys):
        c = tagged[k].eqNullSafe(off[f"_o{i}"])
        cond = c if cond is None else cond & c
    joined = tagged.join(off, cond).drop(*[f"_o{i}" for i in range(len(keys))])
    number = (F.col("_offset") + F.col("_rid") - F.col("_first") + F.lit(1)).cast("int")
    return joined.withColumn(name, number).drop("_rid", "_task", "_first", "_offset")


def top_k(df: DataFrame, k: int, order: list[Column], partition: list[str],
          name: str = "pos", salt_col: str | None = None, salts: int | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), numbered 1..k.

    Two phases: rows are first cut to ``k`` per (group, salt), so a hot group
    is reduced across many tasks, then the survivors (at most k x salts per
    group) are ranked per group.
    """
    spark = df.sparkSession
    salts = salts or max(8, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    salt = F.pmod(F.xxhash64(*(salt_col and [salt_col] or df.columns)), F.lit(salts))
    first = Window.partitionBy(*partition, "_salt").orderBy(*order)
    reduced = (df.withColumn("_salt", salt)
               .withColumn("_r", F.row_number().over(first))
               .where(F.col("_r") <= k).drop("_r"))
    final = Window.partitionBy(*partition).orderBy(*order)
    return (reduced.withColumn(name, F.row_number().over(final))
            .where(F.col(name) <= k).drop("_salt"))
