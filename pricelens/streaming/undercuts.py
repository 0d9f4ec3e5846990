"""A live list of product pages on which a rival is cheaper than the own shop.

Crawled pages and answers of the own shop's price API arrive on two streams,
in any order and however late. Each micro-batch stores only what it read from
its own rows, as one partition that a repeated batch replaces. The list is
worked out from the newest reading of every page, title search and SKU, so a
late row counts exactly if it is the newest, and a page leaves the list when a
newer price ends the undercut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelens import schemas
from pricelens.functions import columns as C
from pricelens.operators import extract
from pricelens.operators.own_prices import read_answers
from pricelens.plans import storage

PAGE_KINDS = ("listing", "offers", "sku_search")
ANSWER = "price_answer"
BATCH = "batch"
READINGS = T.StructType([
    *[schemas.PARSED_PAGE[name] for name in ("run_date", "kind", "url", "lookup_key", "page_id", "fetched_at", "cells",
                                             "offers", "sku")],
    T.StructField("price", schemas.MONEY),
])


def readings(pages: DataFrame, answers: DataFrame) -> DataFrame:
    """What both (streaming) tables say, in one table: usable pages and readable price answers.

    An answer has the SKU it was asked for as ``sku`` and its id as ``page_id``.
    """
    seen = extract.read_fetches(pages, PAGE_KINDS).withColumn("price", F.lit(None).cast(schemas.MONEY))
    told = read_answers(answers).where("reason is null").select(
        F.lit(ANSWER).alias("kind"), F.col("response_id").alias("page_id"), "fetched_at", "sku", "price")
    return seen.select(READINGS.names).unionByName(told, allowMissingColumns=True)


def start_readings(feed: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store each micro-batch's readings as its own partition of the table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        storage.write_partitioned(batch.withColumn(BATCH, F.lit(int(batch_id))), path, [BATCH])

    writer = (feed.writeStream.queryName("undercut_readings").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*READINGS, T.StructField(BATCH, T.LongType())])).parquet(path).drop(BATCH)


def lowest_rivals(stored: DataFrame, own_code: str) -> DataFrame:
    """(url, rival_price, rivals): the lowest readable rival price on each page's newest fetch, and who asks it."""
    newest = extract.latest_per_address(stored.where("kind = 'offers'").select("url", "fetched_at", "page_id", "offers"),
                                        keys=("url",))
    offers = F.transform("offers", lambda o: F.struct(C.parse_price(o["price_text"]).alias("price"),
                                                      C.parse_shop(o["onclick"]).alias("shop")))
    rivals = F.filter(offers, lambda o: o["price"].isNotNull() & (o["shop"] != own_code))
    lowest = F.array_min("rivals.price")
    at_lowest = F.filter("rivals", lambda o: o["price"] == F.col("rival_price"))
    return (newest.select("url", rivals.alias("rivals")).where(F.size("rivals") > 0).withColumn("rival_price", lowest)
            .select("url", "rival_price", F.array_sort(F.array_distinct(F.transform(at_lowest, lambda o: o["shop"])))
                    .alias("rivals")))


def page_skus(stored: DataFrame) -> DataFrame:
    """(url, sku): what the supplier's search returned for a page's listed title, from the latest run that has one."""
    per_run = stored.where(F.col("kind").isin("listing", "sku_search")).select(
        "run_date", "kind", "url", "lookup_key", "fetched_at", "page_id", "cells", "sku")
    newest = extract.latest_per_address(per_run)
    found = extract.extract_sku(newest).where("sku is not null").select("run_date", "title", "sku").distinct()
    listed = (newest.where("kind = 'listing'").select("run_date", F.explode("cells").alias("cell"))
              .select("run_date", C.strip_ws(F.col("cell.title")).alias("title"), F.col("cell.url").alias("url"))
              .where("url is not null").distinct())
    by_run = listed.join(found, ["run_date", "title"]).groupBy("url", "run_date").agg(F.min("sku").alias("sku"))
    return by_run.groupBy("url").agg(F.max_by("sku", "run_date").alias("sku"))


def undercuts(stored: DataFrame, own_code: str) -> DataFrame:
    """The pages on which a rival undercuts the own shop's latest price, and by how much in percent."""
    own = (stored.where(F.col("kind") == ANSWER).groupBy("sku")
           .agg(F.max_by("price", F.struct("fetched_at", "page_id")).alias("own_price")))
    rows = lowest_rivals(stored, own_code).join(page_skus(stored), "url").join(own, "sku")
    own_price, rival_price = F.col("own_price").cast("double"), F.col("rival_price").cast("double")
    excess = F.when(own_price != 0, (own_price - rival_price) / own_price * 100)
    return rows.where("own_price > rival_price").select("url", "sku", "own_price", "rival_price", "rivals",
                                                        excess.alias("excess_pct"))
