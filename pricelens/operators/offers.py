"""From extracted pages to offer rows: listings, rejects, own-shop prices, backfill.

Every operator is keyed by ``run_date`` so one plan can serve one run or all
runs; a single run is selected by filtering the parsed pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import columns as C
from pricelens.operators import extract as X
from pricelens.operators.extract import latest_per_address


def active_manufacturers(watchlist: DataFrame) -> DataFrame:
    return watchlist.where(F.col("active")).select("manufacturer")


def filter_manufacturers(parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Listing pages whose manufacturer (lookup key) is on the active watchlist, exactly."""
    return (parsed.where(F.col("kind") == "listing")
            .join(active_manufacturers(watchlist).withColumnRenamed("manufacturer", "lookup_key"),
                  "lookup_key", "left_semi"))


def union_listings(parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """All product rows of the active manufacturers' result pages, in page order.

    ``seq`` numbers rows within (run, manufacturer) by page number, then
    position. It is built from per-page counts: a running sum over the narrow
    page table gives each page's offset, so no task ever holds a whole
    manufacturer's rows.
    """
    pages = filter_manufacturers(parsed, watchlist).select(
        "run_date", F.col("lookup_key").alias("manufacturer"), F.col("url").alias("page_url"),
        C.page_number(F.col("url")).alias("page_no"),
        F.filter("cells", lambda c: c["url"].isNotNull()).alias("linked"))
    counts = pages.select("run_date", "manufacturer", "page_url", "page_no",
                          F.size("linked").alias("n"))
    earlier = (Window.partitionBy("run_date", "manufacturer").orderBy("page_no", "page_url")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    rows = (pages.join(offsets.select("run_date", "manufacturer", "page_url", "offset"),
                       ["run_date", "manufacturer", "page_url"])
            .select("run_date", "manufacturer", "page_no", "offset",
                    F.posexplode("linked").alias("i", "cell")))
    return rows.select(
        "run_date", "manufacturer",
        (F.col("offset") + F.col("i") + F.lit(1)).cast("int").alias("seq"),
        "page_no", F.col("cell.pos").alias("pos"),
        C.strip_ws(F.col("cell.title")).alias("title"), F.col("cell.url").alias("url"))


def listed_offer_rows(parsed: DataFrame, listings: DataFrame, own_code: str) -> DataFrame:
    """Offer rows of the offers pages named by listings, with a reject reason.

    A page without offer tables yields one row with reason ``no_offers``.
    Checks run in order: link missing, shop unreadable, and (for rival shops
    only) price unreadable. Rows with a NULL reason are valid offers.
    """
    listed_urls = listings.select("run_date", "url").distinct()
    pages = X.offer_pages(parsed).join(listed_urls, ["run_date", "url"], "left_semi")
    rows = pages.select("run_date", "url", "n_tables", F.explode_outer("offers").alias("o"))
    rows = rows.select("run_date", "url", "n_tables", "o.pos", "o.has_link", "o.onclick",
                       "o.price_text", "o.href")
    rows = rows.withColumn("shop", C.parse_shop(F.col("onclick"))).withColumn(
        "price", C.parse_price(F.col("price_text")))
    reason = (F.when(F.col("n_tables") == 0, F.lit("no_offers"))
              .when(~F.col("has_link"), F.lit("no_link"))
              .when(F.col("shop").isNull(), F.lit("no_shop"))
              .when((F.col("shop") != F.lit(own_code)) & F.col("price").isNull(),
                    F.lit("bad_price")))
    raw = (F.when(F.col("reason") == "no_shop", F.col("onclick"))
           .when(F.col("reason") == "bad_price", F.col("price_text")))
    return rows.withColumn("reason", reason).withColumn("raw", raw)


def split_rejects(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid offers, rejects) from ``listed_offer_rows``; together they cover every row."""
    valid = rows.where(F.col("reason").isNull()).drop("reason", "raw", "n_tables")
    rejects = rows.where(F.col("reason").isNotNull()).select(
        "run_date", "url", "pos", "reason", "raw")
    return valid, rejects


def join_listing_offers(listings: DataFrame, valid: DataFrame) -> DataFrame:
    """Each listing row paired with every valid offer of its product page."""
    return listings.drop("pos", "page_no").join(
        valid.select("run_date", "url", "pos", "shop", "price", "href"),
        ["run_date", "url"]).select(
        "run_date", "manufacturer", "seq", "pos", "title", "url", "shop", "price", "href")


def own_prices(parsed: DataFrame) -> DataFrame:
    """Own-shop prices per (run, kind, address) with their lookup key."""
    return X.extract_own_price(parsed)


def own_prices_by_key(parsed: DataFrame, kind: str) -> DataFrame:
    """At most one own price per (run, lookup key) for one page kind (latest fetch)."""
    rows = (parsed.where(F.col("kind") == kind)
            .select("run_date", "kind", "lookup_key", "page_id", "fetched_at",
                    C.to_money(F.col("own_raw_price")).alias("price")))
    return latest_per_address(rows, keys=("run_date", "kind", "lookup_key")).select(
        "run_date", "lookup_key", "price")


def resolve_own_offers(pairs: DataFrame, parsed: DataFrame, own_code: str) -> DataFrame:
    """Own-shop rows take the price of the own shop's linked page (NULL if none)."""
    linked = (X.extract_own_price(parsed).where(F.col("kind") == "own_link")
              .select(F.col("run_date").alias("_run"), F.col("url").alias("_href"),
                      F.col("price").alias("_linked")))
    cond = ((F.col("run_date") == F.col("_run")) & (F.col("href") == F.col("_href"))
            & (F.col("shop") == F.lit(own_code)))
    joined = pairs.join(linked, cond, "left")
    price = F.when(F.col("shop") == F.lit(own_code), F.col("_linked")).otherwise(F.col("price"))
    return joined.withColumn("price", price).select(*pairs.columns)


def backfill_own_offers(listings: DataFrame, parsed: DataFrame, own_code: str) -> DataFrame:
    """An own-shop row, priced by a title search, for products the own shop does not offer.

    Only product pages with at least one offer table qualify; the row is made
    even when the search gives no price.
    """
    # NULL-safe: an offer without a readable shop must count as "not own",
    # not turn the whole test into NULL.
    has_own = F.exists("offers", lambda o: C.parse_shop(o["onclick"]).eqNullSafe(F.lit(own_code)))
    pages = (X.offer_pages(parsed).where((F.col("n_tables") >= 1) & ~has_own)
             .select("run_date", "url"))
    rows = listings.join(pages, ["run_date", "url"], "left_semi")
    search = own_prices_by_key(parsed, "own_search").withColumnRenamed("lookup_key", "title")
    return (rows.join(search, ["run_date", "title"], "left")
            .select("run_date", "manufacturer", "seq", "title", "url",
                    F.lit(own_code).alias("shop"), "price"))


def collect_offers(parsed: DataFrame, watchlist: DataFrame, own_code: str):
    """Offer rows (title, shop, price) plus rejects for the runs in ``parsed``.

    Returns ``(offers, rejects, parts)`` where ``parts`` exposes the
    intermediate tables (listings, pairs, resolved, backfill) for reuse.
    """
    listings = union_listings(parsed, watchlist)
    rows = listed_offer_rows(parsed, listings, own_code)
    valid, rejects = split_rejects(rows)
    pairs = join_listing_offers(listings, valid)
    resolved = resolve_own_offers(pairs, parsed, own_code)
    backfill = backfill_own_offers(listings, parsed, own_code)
    offers = (resolved.select("run_date", "manufacturer", "title", "url", "shop", "price",
                              F.lit("page").alias("source"))
              .unionByName(backfill.select("run_date", "manufacturer", "title", "url", "shop",
                                           "price", F.lit("backfill").alias("source"))))
    parts = {"listings": listings, "rows": rows, "valid": valid, "pairs": pairs,
             "resolved": resolved, "backfill": backfill}
    return offers, rejects, parts
