"""Page extraction: one Python pass over stored markup, then column expressions.

``read_pages`` is the only place where Python runs on executors. It reads
every usable page once, keeps the small extracted values and drops the markup
before any shuffle; choosing the latest fetch per address happens on those
small rows. All cleaning (trimming, number parsing, URL building) is built-in
expressions applied afterwards.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens import schemas
from pricelens.functions import columns as C
from pricelens.functions import html as page_reader
from pricelens.session import materialize

# Executors receive the reader by value, so they need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(page_reader)


def is_usable():
    """A fetch that returned a page: status 200 with markup."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def usable_pages(crawl_pages: DataFrame, kinds=None, run_dates=None) -> DataFrame:
    """Fetches that returned a page (status 200 with markup), optionally narrowed."""
    df = crawl_pages.where(is_usable())
    if kinds is not None:
        df = df.where(F.col("kind").isin(list(kinds)))
    if run_dates is not None:
        df = df.where(F.col("run_date").isin(list(run_dates)))
    return df


def latest_per_address(df: DataFrame, keys=("run_date", "kind", "url")) -> DataFrame:
    """Keep, per key, the row with the latest ``fetched_at`` (ties: greatest ``page_id``).

    A single aggregate with map-side partial aggregation; the struct ordering
    compares ``fetched_at`` first, then ``page_id``.
    """
    rest = [c for c in df.columns if c not in keys and c not in ("fetched_at", "page_id")]
    best = F.max(F.struct("fetched_at", "page_id", *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, "_best.fetched_at", "_best.page_id", *[f"_best.{c}" for c in rest])


def read_fetches(crawl_pages: DataFrame, kinds=None, run_dates=None) -> DataFrame:
    """Extracted content of every usable fetch, superseded ones included."""
    pages = usable_pages(crawl_pages, kinds, run_dates).select(*page_reader.PASS_THROUGH, "html")
    return pages.mapInPandas(page_reader.read_page_batches, schemas.PARSED_PAGE)


def read_pages(crawl_pages: DataFrame, kinds=None, run_dates=None,
               keep: bool = True) -> DataFrame:
    """Extracted content of the chosen usable fetch per (run_date, kind, url).

    The result is materialized (``keep``) because most jobs read listings,
    offers and own prices from it in several branches.
    """
    chosen = latest_per_address(read_fetches(crawl_pages, kinds, run_dates))
    return materialize(chosen) if keep else chosen


# -- listings ----------------------------------------------------------------

def listing_cells(parsed: DataFrame) -> DataFrame:
    """Every title cell of every listing page, with or without a link."""
    return (parsed.where(F.col("kind") == "listing")
            .select("run_date", F.col("lookup_key").alias("manufacturer"),
                    F.col("url").alias("page_url"), C.page_number(F.col("url")).alias("page_no"),
                    F.explode("cells").alias("cell"))
            .select("run_date", "manufacturer", "page_url", "page_no",
                    F.col("cell.pos").alias("pos"),
                    C.strip_ws(F.col("cell.title")).alias("title"),
                    F.col("cell.url").alias("url")))


def extract_listings(parsed: DataFrame) -> DataFrame:
    """Product rows (title, link) of search-result pages; cells without a link are skipped."""
    return (listing_cells(parsed).where(F.col("url").isNotNull())
            .select("run_date", "manufacturer", "page_no", "pos", "title", "url"))


def extract_page_count(parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Result-page count per run and manufacturer, from the first result page's pager."""
    first_pages = parsed.where(F.col("kind") == "listing").join(
        watchlist.select("manufacturer", F.col("listing_url").alias("url")), "url")
    digits = F.nullif(F.regexp_extract(F.col("pager_href"), r"page=([0-9]*)", 1), F.lit(""))
    count = F.coalesce(digits.try_cast(T.IntegerType()), F.lit(1))
    return first_pages.select("run_date", "manufacturer", count.alias("page_count"))


def expand_pages(page_counts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Address of every result page, page 1 being the listing address itself."""
    base = page_counts.join(watchlist.select("manufacturer", "listing_url"), "manufacturer")
    pages = base.select(
        "run_date", "manufacturer", "listing_url",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("page_count"), F.lit(1)))).alias("page_no"))
    url = F.when(F.col("page_no") == 1, F.col("listing_url")).otherwise(
        F.concat(F.col("listing_url"), F.lit("page="), F.col("page_no").cast("string")))
    return pages.select("run_date", "manufacturer", "page_no", url.alias("url"))


# -- offers ------------------------------------------------------------------

def offer_pages(parsed: DataFrame) -> DataFrame:
    """One row per chosen offers page with its offer-table count."""
    return (parsed.where(F.col("kind") == "offers")
            .select("run_date", "url", "page_id", "fetched_at", "offers",
                    F.size("offers").cast("long").alias("n_tables")))


def extract_offers(parsed: DataFrame) -> DataFrame:
    """Raw offers (handler, price text, link) with shop code and advertised price."""
    rows = (offer_pages(parsed)
            .select("run_date", "url", F.explode("offers").alias("o"))
            .select("run_date", "url", "o.pos", "o.has_link", "o.onclick", "o.price_text",
                    "o.href"))
    return rows.withColumn("shop", C.parse_shop(F.col("onclick"))).withColumn(
        "price", C.parse_price(F.col("price_text")))


# -- own prices and SKUs -----------------------------------------------------

def extract_own_price(parsed: DataFrame) -> DataFrame:
    """Own-shop price per page: which place matched and the value as money."""
    return (parsed.where(F.col("kind").isin("own_link", "own_search", "own_sku"))
            .select("run_date", "kind", "url", "lookup_key",
                    F.col("own_selector").alias("selector"),
                    C.to_money(F.col("own_raw_price")).alias("price")))


def extract_sku(parsed: DataFrame) -> DataFrame:
    """Supplier code returned for each title search, untrimmed."""
    return (parsed.where(F.col("kind") == "sku_search")
            .select("run_date", "url", F.col("lookup_key").alias("title"), "sku"))


def extraction_counts(parsed: DataFrame) -> DataFrame:
    """Title cells per listing page and offer tables per offers page."""
    return (parsed.where(F.col("kind").isin("listing", "offers"))
            .select("run_date", "kind", "url",
                    F.when(F.col("kind") == "listing", F.size("cells"))
                    .otherwise(F.size("offers")).cast("long").alias("n")))
