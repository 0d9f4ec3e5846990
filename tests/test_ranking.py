"""Distributed numbering against Spark's window functions, with one hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelens.operators.ranking import row_number_by, top_k


def _data(spark):
    # Made-up rows: group "hot" holds most of them; values repeat to test ties.
    return spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(
            F.concat(F.lit("g"), (F.col("id") % 13).cast("string"))).alias("g"),
        (F.col("id") % 37).alias("v"), F.col("id"))


def test_row_number_matches_window(spark):
    df = _data(spark).repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = row_number_by(df, order, partition=["g"], name="rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.select("g", "id", "rn").exceptAll(want.select("g", "id", "rn")).count() == 0
    assert got.count() == df.count()


def test_global_row_number(spark):
    df = _data(spark).repartition(5)
    got = row_number_by(df, [F.col("v").asc(), F.col("id").asc()], name="rn")
    rows = got.orderBy("rn").collect()
    assert [r["rn"] for r in rows] == list(range(1, 3001))
    assert [(r["v"], r["id"]) for r in rows] == sorted((r["v"], r["id"]) for r in rows)


def test_top_k_matches_window(spark):
    df = _data(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k(df, 10, order, partition=["g"], name="pos", salt_col="id")
    want = (df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
            .where(F.col("pos") <= 10))
    assert got.select("g", "id", "pos").exceptAll(want.select("g", "id", "pos")).count() == 0
    assert got.count() == want.count()
