"""Ready-to-run jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds one ``<table>.parquet`` per stored table (crawl pages,
shops, watchlist and the ledger). Run parameters come from the session (see
``RunSettings.from_session``): ``pricelens.run_date`` (default the run of
2024-09-09), ``pricelens.as_of``, ``pricelens.on_duplicate``,
``pricelens.tie_rule`` and ``pricelens.delivery_date``. Jobs that store
tables write under a fresh folder of ``spark.checkpoint.dir`` unless
``pricelens.output_dir`` names one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens import session
from pricelens.operators import (
    compare,
    enrich,
    extract,
    identity,
    market,
    offers,
    own_prices,
    report,
    sales,
    similar_names,
    trends,
)
from pricelens.plans import restatement, storage, upserts
from pricelens.plans.weekly import PriceWatch
from pricelens.settings import RunSettings
from pricelens.sources.tables import Sources, scan_warehouse as _scan_warehouse


def _setup(spark: SparkSession, source_dir: str):
    session.apply_defaults(spark)
    return Sources(spark, source_dir), RunSettings.from_session(spark)


def _run(spark, source_dir) -> PriceWatch:
    src, settings = _setup(spark, source_dir)
    return PriceWatch.single_run(src, settings)


def _all_runs(spark, source_dir) -> PriceWatch:
    src, settings = _setup(spark, source_dir)
    return PriceWatch(src, settings, None)


def _output_dir(spark: SparkSession, name: str) -> str:
    base = spark.conf.get("pricelens.output_dir", None)
    if base:
        return f"{base.rstrip('/')}/{name}"
    return session.new_work_dir(spark, name)


def _one_run(df: DataFrame) -> DataFrame:
    return df.drop("run_date")


# -- pages ---------------------------------------------------------------------

def scan_pages(spark, source_dir):
    src, _ = _setup(spark, source_dir)
    return trends.scan_pages(src.crawl_pages)


def page_store_ingest(spark, source_dir):
    """Validate every fetch; store the quarantine and the chosen pages; return all fetches."""
    src, _ = _setup(spark, source_dir)
    checked = session.materialize(trends.page_store_ingest(src.crawl_pages))
    out = _output_dir(spark, "page_store")
    checked.where(~F.col("valid")).write.parquet(f"{out}/quarantine")
    others = session.store(checked.where(~F.col("chosen")).select("page_id"), "not_chosen")
    pages = src.crawl_pages.select("page_id", "run_date", "kind", "url", "lookup_key", "fetched_at", "html")
    pages.join(others, "page_id", "left_anti").write.partitionBy("run_date", "kind").parquet(f"{out}/pages")
    return checked


def refetch_queue(spark, source_dir):
    src, _ = _setup(spark, source_dir)
    return trends.refetch_queue(src.crawl_pages)


def _parsed_all(spark, source_dir, kinds=None):
    src, _ = _setup(spark, source_dir)
    return extract.read_pages(src.crawl_pages, kinds=kinds), src


def extract_listings(spark, source_dir):
    parsed, _ = _parsed_all(spark, source_dir, ["listing"])
    return extract.extract_listings(parsed)


def extract_page_count(spark, source_dir):
    parsed, src = _parsed_all(spark, source_dir, ["listing"])
    return extract.extract_page_count(parsed, src.watchlist)


def expand_pages(spark, source_dir):
    parsed, src = _parsed_all(spark, source_dir, ["listing"])
    return extract.expand_pages(extract.extract_page_count(parsed, src.watchlist), src.watchlist)


def extract_offers(spark, source_dir):
    parsed, _ = _parsed_all(spark, source_dir, ["offers"])
    return extract.extract_offers(parsed).select(
        "run_date", "url", "pos", "onclick", "price_text", "href")


def parse_shop(spark, source_dir):
    parsed, _ = _parsed_all(spark, source_dir, ["offers"])
    return extract.extract_offers(parsed).select("run_date", "url", "pos", "onclick", "shop")


def parse_price(spark, source_dir):
    parsed, _ = _parsed_all(spark, source_dir, ["offers"])
    return extract.extract_offers(parsed).select("run_date", "url", "pos", "price_text", "price")


def extract_own_price(spark, source_dir):
    parsed, _ = _parsed_all(spark, source_dir, ["own_link", "own_search", "own_sku"])
    return extract.extract_own_price(parsed)


def extract_sku(spark, source_dir):
    parsed, _ = _parsed_all(spark, source_dir, ["sku_search"])
    return extract.extract_sku(parsed)


def extraction_counts(spark, source_dir):
    parsed, _ = _parsed_all(spark, source_dir, ["listing", "offers"])
    return extract.extraction_counts(parsed)


def shop_reach_approx(spark, source_dir):
    parsed, _ = _parsed_all(spark, source_dir, ["offers"])
    return trends.shop_reach_approx(extract.extract_offers(parsed))


def product_identity_groups(spark, source_dir):
    parsed, _ = _parsed_all(spark, source_dir, ["listing", "sku_search"])
    return identity.product_identity_groups(extract.extract_listings(parsed),
                                            extract.extract_sku(parsed))


# -- one run: offers --------------------------------------------------------------

def filter_manufacturers(spark, source_dir):
    pw = _run(spark, source_dir)
    pages = extract.usable_pages(pw.sources.crawl_pages, ["listing"], pw.run_dates)
    latest = extract.latest_per_address(pages.select("run_date", "kind", "url", "fetched_at", "page_id", "lookup_key"))
    return offers.filter_manufacturers(latest, pw.sources.watchlist).select(
        "run_date", F.col("lookup_key").alias("manufacturer"), "url", "page_id")


def union_listings(spark, source_dir):
    pw = _run(spark, source_dir)
    return pw.part("listings")


def split_rejects(spark, source_dir):
    return _run(spark, source_dir).rejects


def join_listing_offers(spark, source_dir):
    return _one_run(_run(spark, source_dir).part("pairs"))


def resolve_own_offers(spark, source_dir):
    return _one_run(_run(spark, source_dir).part("resolved"))


def backfill_own_offers(spark, source_dir):
    return _one_run(_run(spark, source_dir).part("backfill"))


def collect_offers(spark, source_dir):
    """Offer rows of the run; its rejects are stored beside."""
    pw = _run(spark, source_dir)
    storage.replace_day(pw.rejects.drop("run_date"), _output_dir(spark, "rejects"), pw.settings.run_date)
    return _one_run(pw.offers)


def alias_shops(spark, source_dir):
    return _one_run(_run(spark, source_dir).aliased).select(
        "manufacturer", "title", "url", "shop_code", "shop", "price", "source")


def duplicate_offer_keys(spark, source_dir):
    return _one_run(compare.duplicate_offer_keys(_run(spark, source_dir).aliased))


def pivot_prices(spark, source_dir):
    return _one_run(_run(spark, source_dir).wide)


def cheapest_offer(spark, source_dir):
    pw = _run(spark, source_dir)
    return _one_run(compare.cheapest_offer(pw.wide, pw.shops))


def next_distinct_price(spark, source_dir):
    pw = _run(spark, source_dir)
    return _one_run(compare.next_distinct_price(pw.wide, pw.shops))


def price_gap(spark, source_dir):
    pw = _run(spark, source_dir)
    return _one_run(compare.price_gap(pw.wide, pw.shops, pw.settings.tie_rule))


def flag_cheapest(spark, source_dir):
    pw = _run(spark, source_dir)
    refreshed = pw.wide.join(pw.refreshed.select(*report.PRODUCT, "refreshed"), report.PRODUCT,
                             "left")
    return _one_run(compare.flag_cheapest(refreshed, pw.shops, F.col("refreshed")))


def attach_sku(spark, source_dir):
    return _one_run(_run(spark, source_dir).with_sku).select("manufacturer", "title", "sku")


def attach_revenue(spark, source_dir):
    pw = _run(spark, source_dir)
    return _one_run(pw.enriched).select("manufacturer", "title", "sku", "revenue")


def refresh_own_price(spark, source_dir):
    pw = _run(spark, source_dir)
    crawled = pw.wide.select(*report.PRODUCT, F.col(f"`{pw.shops.own.name}`").alias("crawled"))
    return _one_run(pw.refreshed.join(crawled, report.PRODUCT)).select(
        "manufacturer", "title", "sku", "crawled", "refreshed")


def refreshed_gap(spark, source_dir):
    pw = _run(spark, source_dir)
    both = pw.wide.join(pw.refreshed.select(*report.PRODUCT, "refreshed"), report.PRODUCT, "left")
    both = compare.with_gap(both, pw.shops, tie_rule=pw.settings.tie_rule, name="gap_crawled")
    both = compare.with_gap(both, pw.shops, own_price=F.col("refreshed"),
                            tie_rule=pw.settings.tie_rule, name="gap_refreshed")
    changed = ~F.col("gap_crawled").eqNullSafe(F.col("gap_refreshed"))
    return _one_run(both).select("manufacturer", "title", "gap_crawled", "gap_refreshed",
                                 changed.alias("changed"))


def own_price_discrepancy(spark, source_dir):
    pw = _run(spark, source_dir)
    own = pw.shops.own_code
    adv = pw.part("pairs").where(F.col("shop") == F.lit(own))
    linked = pw.part("resolved").where(F.col("shop") == F.lit(own)).select(
        "run_date", "manufacturer", "seq", "pos", F.col("price").alias("linked"))
    both = adv.join(linked, ["run_date", "manufacturer", "seq", "pos"])
    differs = ~F.col("advertised").eqNullSafe(F.col("linked"))
    return (_one_run(both.withColumnRenamed("price", "advertised"))
            .where(differs)
            .select("manufacturer", "seq", "pos", "title", "advertised", "linked",
                    (F.col("linked") - F.col("advertised")).cast(T.DecimalType(13, 2)).alias("diff")))


def unmatched_titles(spark, source_dir):
    pw = _run(spark, source_dir)
    return _one_run(enrich.unmatched_titles(pw.with_sku, pw.sources.products))


def sku_mapping_repair(spark, source_dir):
    """Each compared title's SKU checked against the ledger's product names, with a proposal where it is wrong."""
    pw = _run(spark, source_dir)
    return similar_names.sku_mapping_repair(pw.with_sku, pw.sources.products)


def sku_conflicts(spark, source_dir):
    pw = _run(spark, source_dir)
    return enrich.sku_conflicts(pw.with_sku, pw.sources.products)


def lookup_requests(spark, source_dir):
    pw = _run(spark, source_dir)
    return _one_run(trends.lookup_requests(pw.part("pairs"), pw.part("backfill"), pw.with_sku,
                                           pw.parsed.unionByName(pw.parsed_skus), pw.shops))


# -- one run: report ------------------------------------------------------------

def comparison_report(spark, source_dir):
    pw = _run(spark, source_dir)
    return pw.report_table().drop("report_date")


def order_columns(spark, source_dir):
    pw = _run(spark, source_dir)
    return report.order_columns(pw.report_table().drop("report_date"), pw.shops)


def sort_report(spark, source_dir):
    pw = _run(spark, source_dir)
    return report.sort_report(pw.unranked).select("row_number", "manufacturer", "title",
                                                  "revenue")


def dearer_bestsellers(spark, source_dir):
    pw = _run(spark, source_dir)
    return _one_run(report.dearer_bestsellers(pw.unranked)).select(
        "manufacturer", "pos", "title", "sku", "revenue", "gap_pct", "cheapest_shops")


def manufacturer_net_sales(spark, source_dir):
    return _one_run(report.manufacturer_net_sales(_run(spark, source_dir).unranked))


def revenue_at_risk(spark, source_dir):
    return _one_run(report.revenue_at_risk(_run(spark, source_dir).unranked))


def combined_report(spark, source_dir):
    pw = _run(spark, source_dir)
    names = [s.name for s in pw.shops.report_order]
    rows = storage.with_present_shops(pw.report_table(), pw.aliased, names)
    ranked = report.row_number_by(rows, [F.col("manufacturer").asc(), F.col("rank").asc()],
                                  name="row_number")
    return ranked.select("row_number", *[F.col(f"`{c}`") for c in
                                         report.report_columns(pw.shops)])


def report_display_export(spark, source_dir):
    """Text report; also written as one CSV per manufacturer and day."""
    pw = _run(spark, source_dir)
    shown = session.materialize(report.display_report(pw.report, pw.shops))
    storage.export_csv(shown.withColumnRenamed("run_date", "report_date"),
                       _output_dir(spark, "report_csv"))
    cols = ["manufacturer", "rank", "title", "sku", "revenue", "gap",
            *[s.name for s in pw.shops.presentation_order], "cheapest"]
    return shown.orderBy("manufacturer", "_rank").select(*[F.col(f"`{c}`") for c in cols])


def _report_schema(pw: PriceWatch) -> T.StructType:
    fields = [T.StructField("report_date", T.DateType()),
              T.StructField("manufacturer", T.StringType()),
              T.StructField("title", T.StringType()), T.StructField("rank", T.IntegerType()),
              T.StructField("sku", T.StringType()), T.StructField("revenue", T.LongType()),
              T.StructField("gap_pct", T.DoubleType())]
    fields += [T.StructField(s.name, T.DecimalType(12, 2)) for s in pw.shops.report_order]
    fields += [T.StructField("own_crawled", T.DecimalType(12, 2)),
               T.StructField("cheapest_shops", T.ArrayType(T.StringType()))]
    return T.StructType(fields)


def _stored_order(pw: PriceWatch) -> list[str]:
    return ["report_date", *report.report_columns(pw.shops)]


def weekly_price_report(spark, source_dir):
    """The weekly run: store the report and rejects of the run date, return the stored rows."""
    pw = _run(spark, source_dir)
    out = _output_dir(spark, "weekly")
    day = pw.settings.run_date
    storage.replace_report(pw.report_table(), f"{out}/report", day)
    storage.replace_day(pw.rejects.drop("run_date"), f"{out}/rejects", day)
    stored = storage.read_reports(spark, f"{out}/report", _report_schema(pw), pw.settings.run_date)
    return stored.select(*[F.col(f"`{c}`") for c in _stored_order(pw)])


def _store_all_reports(pw: PriceWatch, path: str) -> None:
    """Store the reports of all runs, date by date."""
    rows = session.materialize(pw.report_table())
    days = rows.select("report_date").distinct().orderBy("report_date").collect()
    for day in [r["report_date"] for r in days]:
        storage.write_report(rows.where(F.col("report_date") == F.lit(day)), path)


def write_report(spark, source_dir):
    """Store every run's report, rerun the delivery date, and read the whole table back."""
    pw = _all_runs(spark, source_dir)
    out = _output_dir(spark, "reports")
    _store_all_reports(pw, out)
    rerun = PriceWatch.single_run(pw.sources, pw.settings, pw.settings.delivery_date)
    storage.write_report(rerun.report_table(), out)
    stored = storage.read_report_table(spark, out, _report_schema(pw))
    return stored.select(*[F.col(f"`{c}`") for c in _stored_order(pw)])


def read_reports(spark, source_dir):
    """Store every run's reports, then select the delivery date's."""
    pw = _all_runs(spark, source_dir)
    out = _output_dir(spark, "reports")
    _store_all_reports(pw, out)
    stored = storage.read_reports(spark, out, _report_schema(pw), pw.settings.delivery_date)
    return stored.select("report_date", "manufacturer", "title", "rank", "sku", "revenue",
                         "gap_pct", F.col(f"`{pw.shops.own.name}`"), "own_crawled",
                         "cheapest_shops")


def resume_report_run(spark, source_dir, report_path: str):
    """Finish the run date's report in ``report_path``.

    The watchlist is cut down to manufacturers without a finished partition
    first, so only their pages are followed and only their rows computed.
    """
    pw = _run(spark, source_dir)
    day, schema = pw.settings.run_date, _report_schema(pw)
    done = session.store(storage.finished_partitions(spark, report_path, schema, day), "finished")
    pw.sources.overrides["watchlist"] = pw.sources.watchlist.join(done, "manufacturer", "left_anti")
    storage.write_report(pw.report_table(), report_path)
    stored = storage.read_reports(spark, report_path, schema, day)
    return stored.select(*[F.col(f"`{c}`") for c in _stored_order(pw)])


def _run_dates(src: Sources) -> list[dt.date]:
    return sorted(r["run_date"] for r in src.crawl_pages.select("run_date").distinct().collect())


def report_restatement(spark, source_dir):
    """Store every run's report as delivered, restate all from today's rows, and return what changed."""
    src, settings = _setup(spark, source_dir)
    fetches = session.store(extract.read_fetches(src.crawl_pages), "fetches")
    path = _output_dir(spark, "restated_reports")
    storage.write_report(restatement.as_delivered(src, settings, fetches, _run_dates(src)).report_table(), path)
    pw = PriceWatch(src, settings, None, fetches)
    changes = restatement.restate_reports(spark, path, _report_schema(pw), session.store(pw.report_table(), "reports"),
                                          pw.shops)
    return changes.withColumnRenamed("report_date", "run_date")


# -- all runs ---------------------------------------------------------------------

def market_price_index(spark, source_dir):
    pw = _all_runs(spark, source_dir)
    return market.market_price_index(pw.wide, pw.shops, pw.sources.watchlist, _run_dates(pw.sources))


def assortment_gaps(spark, source_dir):
    pw = _all_runs(spark, source_dir)
    return market.assortment_gaps(session.store(pw.unranked, "reports"), pw.shops)


def cheapest_shop_share(spark, source_dir):
    pw = _all_runs(spark, source_dir)
    return trends.cheapest_shop_share(pw.wide, pw.shops)


def shop_coverage(spark, source_dir):
    pw = _all_runs(spark, source_dir)
    return trends.shop_coverage(pw.wide, pw.shops)


def shop_price_index(spark, source_dir):
    pw = _run(spark, source_dir)
    return _one_run(trends.shop_price_index(pw.wide, pw.shops))


def rival_undercut_depth(spark, source_dir):
    pw = _all_runs(spark, source_dir)
    return trends.rival_undercut_depth(pw.wide, pw.shops)


def price_dispersion(spark, source_dir):
    pw = _all_runs(spark, source_dir)
    return trends.price_dispersion(pw.wide, pw.shops)


def price_history(spark, source_dir):
    pw = _all_runs(spark, source_dir)
    return trends.price_history(pw.wide, pw.shops).select(
        "manufacturer", "title", "shop", "run_date", "price", "prev_run", "prev_price",
        "change_pct")


def own_position_changes(spark, source_dir):
    pw = _all_runs(spark, source_dir)
    return trends.own_position_changes(pw.wide, pw.shops)


def gap_trend(spark, source_dir):
    pw = _all_runs(spark, source_dir)
    return trends.gap_trend(compare.price_gap(pw.wide, pw.shops, pw.settings.tie_rule))


def gap_quantiles(spark, source_dir):
    pw = _run(spark, source_dir)
    gaps = compare.price_gap(pw.wide, pw.shops, pw.settings.tie_rule)
    return _one_run(trends.gap_quantiles(gaps))


def rejects_summary(spark, source_dir):
    pw = _all_runs(spark, source_dir)
    return trends.rejects_summary(pw.rejects, pw.part("listings"))


def listing_gaps(spark, source_dir):
    src, _ = _setup(spark, source_dir)
    parsed = extract.read_pages(src.crawl_pages, kinds=["listing"])
    return trends.listing_gaps(src.crawl_pages, parsed, src.watchlist)


def offers_upsert_latest(spark, source_dir):
    """Merge each run's offers into a keyed current-offers table, run by run."""
    src, settings = _setup(spark, source_dir)
    pw = PriceWatch(src, settings, None)
    offers_all = session.materialize(pw.offers)
    run_dates = [r["run_date"] for r in
                 src.crawl_pages.select("run_date").distinct().collect()]
    table = upserts.VersionedTable(spark, _output_dir(spark, "current_offers"),
                                   upserts.CURRENT_OFFERS)

    def offers_of(run_date):
        return offers_all.where(F.col("run_date") == F.lit(run_date))

    return upserts.upsert_offers(table, offers_of, run_dates)


# -- own-shop price answers ----------------------------------------------------------

def own_price_timeline(spark, source_dir):
    """Periods of unchanged own price per SKU; answers without a readable price are stored beside."""
    src, _ = _setup(spark, source_dir)
    answers = own_prices.read_answers(src.table("own_price_responses"))
    answers.where(F.col("reason").isNotNull()).drop("price").write.mode("overwrite").parquet(
        _output_dir(spark, "unreadable_price_answers"))
    return own_prices.own_price_timeline(answers)


def price_elasticity_hint(spark, source_dir):
    """Net quantity sold in the weeks before and after each change of the own price."""
    src, _, facts = _facts(spark, source_dir)
    timeline = own_prices.own_price_timeline(own_prices.read_answers(src.table("own_price_responses")))
    return own_prices.price_elasticity(timeline, src.products, facts)


# -- ledger -------------------------------------------------------------------------

def _facts(spark, source_dir):
    src, settings = _setup(spark, source_dir)
    facts = sales.join_current(sales.current_operations(src.operations), sales.current_lines(src.operation_lines),
                               src.products, src.operation_types, src.partners)
    return src, settings, facts


def ledger_load(spark, source_dir):
    """Current ledger; stores current operations, current lines and the quarantine."""
    src, _ = _setup(spark, source_dir)
    ledger = sales.ledger_load(src.operations, src.operation_lines, src.products, keep=True)
    out = _output_dir(spark, "ledger")
    ledger.operations.write.parquet(f"{out}/operations")
    ledger.lines.write.parquet(f"{out}/lines")
    ledger.quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/operations").select(
        "op_id", "op_type_id", "partner_id", "op_date", "entered_at", "versions", "lines")


def join_sales(spark, source_dir):
    return _facts(spark, source_dir)[2]


def filter_year_to_date(spark, source_dir):
    src, settings = _setup(spark, source_dir)
    return sales.filter_year_to_date(sales.current_operations(src.operations), settings.sales_as_of).select(
        "op_id", "op_type_id", "partner_id", "op_date", "entered_at")


def net_sales(spark, source_dir):
    _, settings, facts = _facts(spark, source_dir)
    return sales.net_sales(facts, settings.sale_types, settings.return_types)


def weekly_net_sales(spark, source_dir):
    _, settings, facts = _facts(spark, source_dir)
    return sales.weekly_net_sales(facts, settings.sale_types, settings.return_types)


def ytd_net_sales(spark, source_dir):
    _, settings, facts = _facts(spark, source_dir)
    as_of = settings.sales_as_of
    runs = spark.createDataFrame([(as_of, as_of)], "run_date date, as_of date")
    net = sales.net_sales_as_of(facts, runs, settings.sale_types, settings.return_types)
    ranked = report.row_number_by(
        net, [F.col("net_revenue").desc_nulls_last(), F.col("product_id").asc()])
    return ranked.select("product_id", "sku", "name", "net_qty", "net_revenue", "row_number")


def scan_warehouse(spark, source_dir):
    """Operations of the year to date as stored; all ledger tables read with declared schemas."""
    src, settings = _setup(spark, source_dir)
    for name in ("operation_types", "partners", "products", "operation_lines"):
        src.table(name)
    as_of = settings.sales_as_of
    return _scan_warehouse(src, dt.datetime(as_of.year, 1, 1), dt.datetime.combine(as_of, dt.time()))


def operations_upsert(spark, source_dir):
    """Merge operation versions into a keyed table, a batch for each day; returns the final table."""
    src, _ = _setup(spark, source_dir)
    table = upserts.VersionedTable(spark, _output_dir(spark, "operations_current"),
                                   upserts.OPERATIONS)
    return upserts.upsert_operations(table, src.operations)
