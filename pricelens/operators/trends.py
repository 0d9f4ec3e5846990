"""Week-by-week analytics over the price matrix of every run, and crawl health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import columns as C
from pricelens.operators import compare
from pricelens.operators import extract as X
from pricelens.session import store
from pricelens.settings import ShopDirectory

PRODUCT = ["run_date", "manufacturer", "title"]


def long_prices(wide: DataFrame, shops: ShopDirectory, with_lowest: bool = False) -> DataFrame:
    """Unpivot the matrix to (product, shop, price) with the product's lowest price."""
    cols = compare.price_columns(shops)
    entries = F.array(*[F.struct(F.lit(s.name).alias("shop"), c.alias("price")) for s, c in cols])
    df = wide.select(*PRODUCT, compare.lowest_price(cols).alias("lowest"),
                     F.explode(entries).alias("e"))
    return df.select(*PRODUCT, "lowest", "e.shop", "e.price")


def cheapest_shop_share(wide: DataFrame, shops: ShopDirectory) -> DataFrame:
    """Per run and shop: products offered, products at the lowest price, and the share."""
    long = long_prices(wide, shops).where(F.col("price").isNotNull())
    return (long.groupBy("run_date", "shop")
            .agg(F.count(F.lit(1)).alias("offered"),
                 F.count(F.when(F.col("price") == F.col("lowest"), F.lit(1))).alias("cheapest"))
            .withColumn("share", F.col("cheapest").cast("double") / F.col("offered").cast("double")))


def shop_coverage(wide: DataFrame, shops: ShopDirectory) -> DataFrame:
    """Per run, manufacturer and shop: share of compared products the shop offers."""
    long = long_prices(wide, shops)
    return (long.groupBy("run_date", "manufacturer", "shop")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count("price").alias("offered"))
            .withColumn("coverage", F.col("offered").cast("double") / F.col("products").cast("double")))


def shop_price_index(wide: DataFrame, shops: ShopDirectory) -> DataFrame:
    """Each rival's mean price relative to the own shop (own = 100) over shared products."""
    own = F.col(f"`{shops.own.name}`")
    rivals = [s for s in shops.shops if not s.is_own]
    entries = F.array(*[F.struct(F.lit(s.name).alias("shop"), F.col(f"`{s.name}`").alias("price"))
                        for s in rivals])
    long = (wide.select("run_date", own.alias("own"), F.explode(entries).alias("e"))
            .select("run_date", "own", "e.shop", "e.price")
            .where(F.col("price").isNotNull() & F.col("own").isNotNull() & (F.col("own") > 0)))
    ratio = F.col("price").cast("double") / F.col("own").cast("double") * F.lit(100.0)
    return (long.groupBy("run_date", "shop")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(ratio).alias("index"),
                 F.count(F.when(F.col("price") < F.col("own"), F.lit(1))).alias("cheaper")))


def price_dispersion(wide: DataFrame, shops: ShopDirectory) -> DataFrame:
    """Per run and product: how many shops quote a price, the lowest and highest, and the spread.

    ``spread_pct`` is (highest - lowest) / lowest x 100 to two places, NULL
    when the lowest price is not positive. A wide spread marks a product
    whose market price is unsettled (or a shop's pricing error). Computed
    row by row on the price matrix, so it adds no shuffle.
    """
    cols = [c for _, c in compare.price_columns(shops)]
    prices = F.filter(F.array(*cols), lambda p: p.isNotNull())
    lowest = cols[0] if len(cols) == 1 else F.least(*cols)
    highest = cols[0] if len(cols) == 1 else F.greatest(*cols)
    spread = F.when(lowest > 0, F.bround((highest - lowest) / lowest * F.lit(100), 2))
    return wide.select(*PRODUCT, F.size(prices).alias("shops"), lowest.alias("lowest"),
                       highest.alias("highest"), spread.alias("spread_pct"))


def rival_undercut_depth(wide: DataFrame, shops: ShopDirectory,
                         accuracy: int = 10_000) -> DataFrame:
    """Per run and rival shop: how often and how deeply it undercuts the own shop.

    Over products priced by both, ``undercut_pct`` is (own - rival) / own x
    100 where the rival is cheaper. The median is a mergeable quantile sketch
    (``percentile_approx``), so a rival that prices most of the catalogue is
    still summarized without holding its products in one task.
    """
    own = F.col(f"`{shops.own.name}`")
    rivals = [s for s in shops.shops if not s.is_own]
    entries = F.array(*[F.struct(F.lit(s.name).alias("shop"), F.col(f"`{s.name}`").alias("price"))
                        for s in rivals])
    pairs = (wide.select("run_date", own.alias("own"), F.explode(entries).alias("e"))
             .select("run_date", "own", "e.shop", "e.price")
             .where(F.col("price").isNotNull() & F.col("own").isNotNull() & (F.col("own") > 0)))
    cut = ((F.col("own").cast("double") - F.col("price").cast("double"))
           / F.col("own").cast("double") * F.lit(100.0))
    under = F.when(F.col("price") < F.col("own"), cut)
    return (pairs.groupBy("run_date", "shop")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count(under).alias("undercuts"),
                 F.avg(under).alias("avg_undercut_pct"),
                 F.percentile_approx(under, 0.5, accuracy).alias("median_undercut_pct"),
                 F.max(under).alias("max_undercut_pct")))


def price_history(wide: DataFrame, shops: ShopDirectory) -> DataFrame:
    """Each observed price with the same shop's previous observed price for the product.

    The window holds one product-shop pair's runs, a handful of rows.
    """
    long = long_prices(wide, shops).where(F.col("price").isNotNull()).drop("lowest")
    w = Window.partitionBy("manufacturer", "title", "shop").orderBy("run_date")
    prev_price = F.lag("price").over(w)
    prev_run = F.lag("run_date").over(w)
    out = long.withColumn("prev_run", prev_run).withColumn("prev_price", prev_price)
    change = ((F.col("price").cast("double") - F.col("prev_price").cast("double"))
              / F.col("prev_price").cast("double") * F.lit(100.0))
    return out.withColumn("change_pct", F.when(F.col("prev_price") != 0, change))


def _run_predecessors(runs: DataFrame) -> DataFrame:
    """(run_date, prev_run) for consecutive runs; the run list is one row per week."""
    w = Window.orderBy("run_date")
    return (runs.select("run_date").distinct()
            .withColumn("prev_run", F.lag("run_date").over(w))
            .where(F.col("prev_run").isNotNull()))


def own_positions(wide: DataFrame, shops: ShopDirectory) -> DataFrame:
    cols = compare.price_columns(shops)
    lowest = compare.lowest_price(cols)
    own = F.col(f"`{shops.own.name}`")
    position = (F.when(own.isNull(), F.lit("absent"))
                .when(own == lowest, F.lit("cheapest")).otherwise(F.lit("dearer")))
    return wide.select(*PRODUCT, own.alias("own_price"), position.alias("position"))


def own_position_changes(wide: DataFrame, shops: ShopDirectory) -> DataFrame:
    """Products whose own-shop position differs from the previous run's.

    The narrow positions are stored first, so the price matrix is built once.
    """
    pos = store(own_positions(wide, shops), "positions")
    steps = _run_predecessors(pos.select("run_date"))
    cur = pos.join(steps, "run_date")
    prev = pos.select(F.col("run_date").alias("prev_run"), "manufacturer", "title",
                      F.col("position").alias("prev_position"),
                      F.col("own_price").alias("prev_own_price"))
    return (cur.join(prev, ["prev_run", "manufacturer", "title"])
            .where(F.col("position") != F.col("prev_position"))
            .select("manufacturer", "title", "run_date", "prev_position", "position",
                    "prev_own_price", "own_price"))


def gap_trend(gaps: DataFrame) -> DataFrame:
    return gaps.groupBy("run_date", "manufacturer").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("gap_pct").alias("with_gap"),
        F.count(F.when(F.col("gap_pct") > 0, F.lit(1))).alias("own_cheaper"),
        F.count(F.when(F.col("gap_pct") == 0, F.lit(1))).alias("tied"),
        F.count(F.when(F.col("gap_pct") < 0, F.lit(1))).alias("own_dearer"),
        F.avg("gap_pct").alias("mean_gap"))


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def gap_quantiles(gaps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate gap deciles and quartiles per manufacturer (rank error ~1/accuracy)."""
    rows = gaps.where(F.col("gap_pct").isNotNull())
    agg = rows.groupBy("run_date", "manufacturer").agg(
        F.percentile_approx("gap_pct", list(QUANTILES), accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"))
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return (agg.select("run_date", "manufacturer", "n",
                       F.explode(F.arrays_zip(ps.alias("p"), F.col("values").alias("value"))).alias("q"))
            .select("run_date", "manufacturer", F.col("q.p").alias("p"),
                    F.col("q.value").alias("value"), "n"))


def shop_reach_approx(offer_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct product pages per raw shop code (HyperLogLog++)."""
    return (offer_rows.where(F.col("shop").isNotNull()).groupBy("shop")
            .agg(F.approx_count_distinct("url", rsd).alias("products_approx")))


def rejects_summary(rejects: DataFrame, listings: DataFrame) -> DataFrame:
    """Rejects per run, manufacturer and reason."""
    owners = listings.select("run_date", "url", "manufacturer").distinct()
    return (rejects.join(owners, ["run_date", "url"], "left")
            .groupBy("run_date", "manufacturer", "reason").agg(F.count(F.lit(1)).alias("n")))


def listing_gaps(crawl_pages: DataFrame, parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Result pages a manufacturer's search promises but the crawl did not store, per run."""
    fetched = (crawl_pages.where(F.col("kind") == "listing")
               .select("run_date", F.col("lookup_key").alias("manufacturer")).distinct()
               .join(watchlist.select("manufacturer"), "manufacturer"))
    counts = X.extract_page_count(parsed, watchlist)
    promised = (fetched.join(counts, ["run_date", "manufacturer"], "left")
                .withColumn("page_count", F.coalesce("page_count", F.lit(1))))
    expected = X.expand_pages(promised, watchlist)
    stored = parsed.where(F.col("kind") == "listing").select("run_date", "url")
    return expected.join(stored, ["run_date", "url"], "left_anti").select(
        "run_date", "manufacturer", "page_no", "url")


def _late(fetched_at, run_date):
    """Fetched 7 days or more after the run day's 00:00 UTC."""
    deadline = F.timestamp_seconds(F.unix_date(F.date_add(run_date, 7)).cast("long") * 86400)
    return fetched_at >= deadline


def page_store_ingest(crawl_pages: DataFrame) -> DataFrame:
    """Every fetch with validity, reason, whether it is the chosen fetch, and lateness."""
    kinds = ["listing", "offers", "own_link", "own_search", "own_sku", "sku_search"]
    reason = (F.when(F.col("status") != 200, F.lit("status"))
              .when(F.col("html").isNull() | (F.length("html") == 0), F.lit("empty_html"))
              .when(~F.col("kind").isin(kinds), F.lit("kind"))
              .when(F.col("lookup_key") == "", F.lit("key")))
    checked = crawl_pages.select(
        "page_id", "run_date", "kind", "url", "lookup_key", "status", "fetched_at",
        reason.alias("reason"))
    checked = checked.withColumn("valid", F.col("reason").isNull())
    chosen_ids = (checked.where("valid")
                  .groupBy("run_date", "kind", "url")
                  .agg(F.max(F.struct("fetched_at", "page_id")).alias("b"))
                  .select(F.col("b.page_id").alias("page_id"), F.lit(True).alias("chosen")))
    return (checked.join(chosen_ids, "page_id", "left")
            .select("page_id", "run_date", "kind", "url", "lookup_key", "status", "valid",
                    "reason", F.coalesce("chosen", F.lit(False)).alias("chosen"),
                    _late(F.col("fetched_at"), F.col("run_date")).alias("late")))


def refetch_queue(crawl_pages: DataFrame) -> DataFrame:
    """Per (run, kind, address) without any usable fetch: attempts and the last fetch."""
    usable = X.is_usable()
    return (crawl_pages.groupBy("run_date", "kind", "url")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max(usable.cast("int")).alias("_any"),
                 F.max(F.struct("fetched_at", "page_id", "status", "lookup_key")).alias("last"))
            .where(F.col("_any") == 0)
            .select("run_date", "kind", F.col("last.lookup_key").alias("lookup_key"), "url",
                    "attempts", F.col("last.status").alias("last_status"),
                    F.col("last.fetched_at").alias("last_fetched_at")))


def scan_pages(crawl_pages: DataFrame) -> DataFrame:
    """The latest usable fetch per (run, kind, address), markup included.

    Superseded fetches are found on narrow columns and taken out with an anti
    join, so no markup is sorted or aggregated.
    """
    usable = X.usable_pages(crawl_pages)
    newest = Window.partitionBy("run_date", "kind", "url").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    superseded = (usable.select("run_date", "kind", "url", "fetched_at", "page_id")
                  .withColumn("age", F.row_number().over(newest)).where(F.col("age") > 1))
    return (usable.join(store(superseded.select("page_id"), "superseded"), "page_id", "left_anti")
            .select("run_date", "kind", "lookup_key", "page_id", "url", "fetched_at", "html"))


def lookup_requests(pairs: DataFrame, backfill: DataFrame, with_sku: DataFrame,
                    parsed: DataFrame, shops: ShopDirectory) -> DataFrame:
    """Own-shop lookups a run needs, and whether a usable page was stored for each."""
    own = shops.own_code
    by_link = (pairs.where(F.col("shop") == F.lit(own)).where(F.col("href").isNotNull())
               .select("run_date", F.lit("own_link").alias("kind"),
                       F.col("href").alias("lookup_key"), F.col("href").alias("url")))
    by_title = backfill.select("run_date", F.lit("own_search").alias("kind"),
                               F.col("title").alias("lookup_key"),
                               F.concat(F.lit(shops.own_search_prefix), F.col("title")).alias("url"))
    by_sku = (with_sku.where(F.col("sku").isNotNull())
              .select("run_date", F.lit("own_sku").alias("kind"), F.col("sku").alias("lookup_key"),
                      F.concat(F.lit(shops.own_sku_prefix), F.col("sku")).alias("url")))
    wanted = by_link.unionByName(by_title).unionByName(by_sku).distinct()
    stored = (parsed.where(F.col("kind").isin("own_link", "own_search", "own_sku"))
              .select("run_date", "kind", "url", F.lit(True).alias("stored")))
    return (wanted.join(stored, ["run_date", "kind", "url"], "left")
            .select("run_date", "kind", "lookup_key", "url",
                    F.coalesce("stored", F.lit(False)).alias("stored")))
