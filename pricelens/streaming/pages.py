"""Structured Streaming over arriving crawl pages.

Pages are read as they land (any order, no lateness bound, so no watermark).
Both queries keep their state in the streaming checkpoint and publish each
micro-batch's complete result as a new committed version of a table, so a
restart from the checkpoint neither loses nor double-counts anything, and a
replayed micro-batch rewrites the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens import schemas
from pricelens.functions import columns as C
from pricelens.functions import html as page_reader
from pricelens.operators.extract import is_usable
from pricelens.plans.upserts import VersionedTable


def parsed_offer_fetches(pages: DataFrame) -> DataFrame:
    """Every usable offers fetch of a (streaming) page feed, read to offer structs."""
    usable = pages.where(is_usable() & (F.col("kind") == "offers"))
    return usable.select(*page_reader.PASS_THROUGH, "html").mapInPandas(
        page_reader.read_page_batches, schemas.PARSED_PAGE)


def publish(table: VersionedTable):
    """``foreachBatch`` body: store the batch's complete result as a committed version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, int(batch_id), str(batch_id))
    return write


def _start(df: DataFrame, table: VersionedTable, checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("complete").queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(publish(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- latest rival prices per product page --------------------------------------

def latest_fetch_state(pages: DataFrame) -> DataFrame:
    """Per product page the newest usable fetch (by fetched_at, then page_id) and its offers."""
    parsed = parsed_offer_fetches(pages)
    return parsed.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "run_date", "offers")).alias("latest"))


def start_latest_offers(pages: DataFrame, table: VersionedTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    return _start(latest_fetch_state(pages), table, checkpoint, "latest_offers", available_now)


def latest_offers(state: DataFrame, own_code: str) -> DataFrame:
    """Readable rival offers of each page's newest fetch: lowest price per (url, shop)."""
    rows = state.select("url", F.col("latest.fetched_at").alias("fetched_at"),
                        F.col("latest.run_date").alias("run_date"),
                        F.explode("latest.offers").alias("o"))
    rows = rows.select("url", "fetched_at", "run_date",
                       C.parse_shop(F.col("o.onclick")).alias("shop"),
                       C.parse_price(F.col("o.price_text")).alias("price"))
    valid = rows.where(F.col("shop").isNotNull() & (F.col("shop") != F.lit(own_code))
                       & F.col("price").isNotNull())
    return (valid.groupBy("url", "shop")
            .agg(F.min("price").alias("price"), F.first("fetched_at").alias("fetched_at"),
                 F.first("run_date").alias("run_date")))


# -- reject counts -----------------------------------------------------------------

def reject_reasons(parsed: DataFrame, own_code: str) -> DataFrame:
    """One row per reject of each fetched offers page (same checks as the batch run)."""
    rows = parsed.select("run_date", F.size("offers").alias("n_tables"),
                         F.explode_outer("offers").alias("o"))
    shop = C.parse_shop(F.col("o.onclick"))
    price = C.parse_price(F.col("o.price_text"))
    reason = (F.when(F.col("n_tables") == 0, F.lit("no_offers"))
              .when(~F.col("o.has_link"), F.lit("no_link"))
              .when(shop.isNull(), F.lit("no_shop"))
              .when((shop != F.lit(own_code)) & price.isNull(), F.lit("bad_price")))
    return rows.select("run_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def reject_count_state(pages: DataFrame, own_code: str) -> DataFrame:
    return (reject_reasons(parsed_offer_fetches(pages), own_code)
            .groupBy("run_date", "reason").agg(F.count(F.lit(1)).alias("n")))


def start_reject_counts(pages: DataFrame, own_code: str, table: VersionedTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    return _start(reject_count_state(pages, own_code), table, checkpoint, "reject_counts",
                  available_now)


def page_feed(spark: SparkSession, landing: str, files_per_batch: int = 1000) -> DataFrame:
    """Crawl page files landing in ``landing``, read with the declared schema."""
    return (spark.readStream.schema(schemas.CRAWL_PAGES)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
