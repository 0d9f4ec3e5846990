"""Every price-watch job on one small hand-made installation, with the rows worked out by hand.

Two weekly runs of one watched manufacturer. All pages, prices and sales are made up for the test.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal as D

import pytest

from pricelens import jobs, schemas

RUN, NEXT = dt.date(2024, 9, 9), dt.date(2024, 9, 16)
LIST, OWN = "https://c.example/acme?", "https://own.example"
SEARCH = f"{OWN}/lt/catalogsearch/result/?q="
M = "Acme Lab"


def listing(*cells, last=None):
    rows = "".join(f'<tr><td class="vp_list_title">{f"<a href={url}>{title}</a>" if url else title}</td></tr>'
                   for title, url in cells)
    pager = f'<a title="paskutinis puslapis" href="?page={last}">last</a>' if last else ""
    return f"<table>{rows}</table>{pager}"


def offers(*links):
    return "<p>offers</p>" + "".join(
        f'<table itemprop="offers"><tr><td></td><td></td><td>{link}</td></tr></table>' for link in links)


def offer(shop, price, href="/out"):
    return f"""<a onclick="clickShop('{shop}')" href="{href}">{price}</a>"""


def own_page(price):
    return ('<div class="product-info-main"><div><span><span data-price-amount="'
            f'{price}"></span></span></div></div>')


def sku_page(sku):
    return f'<table class="t_availability"><tr><th>Code</th></tr><tr><td><a>{sku}</a></td></tr></table>'


PAGES = [
    (RUN, "listing", LIST, M, listing(("Cream", "/p/1"), ("no link", None), (" Balm ", "/p/2"), last=3)),
    (RUN, "listing", LIST + "page=2", M, listing(("Gel", "/p/3"), ("Cream", "/p/1"))),
    (RUN, "listing", "https://c.example/zeta?", "Zeta", listing(("Soap", "/p/9"))),
    (RUN, "offers", "/p/1", "Cream", offers(offer("own", "10,00 €", OWN + "/cream"), offer("alpha", "9,00 €"))),
    (RUN, "offers", "/p/2", "Balm", offers(offer("alpha", "5,00 €"), offer("bravo", "n/a"), "no link",
                                           '<a onclick="go()" href="/out">1,00 €</a>')),
    (RUN, "offers", "/p/3", "Gel", offers()),
    (RUN, "own_link", OWN + "/cream", OWN + "/cream", own_page("9.5")),
    (RUN, "own_search", SEARCH + "Balm", "Balm", own_page("6.25")),
    (RUN, "own_sku", OWN + "/K1", "K1", own_page("8")),
    (RUN, "sku_search", "/s/1", "Cream", sku_page("K1")),
    (RUN, "sku_search", "/s/2", "Balm", sku_page("k2 ")),
    (NEXT, "listing", LIST, M, listing(("Cream", "/p/1"))),
    (NEXT, "offers", "/p/1", "Cream", offers(offer("alpha", "7,00 €"))),
]


@pytest.fixture(scope="module", autouse=True)
def few_tasks(spark):
    """A handful of rows needs no parallel tasks and no compiled plans."""
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.codegen.wholeStage": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("installation")
    fetched = dt.datetime(2024, 9, 9, 5)
    day = dt.datetime(2024, 3, 1)
    tables = {
        "crawl_pages": [(i, run, url, kind, key, fetched, 200, html)
                        for i, (run, kind, url, key, html) in enumerate(PAGES)],
        "shops": [("own", "Own Shop", True, 1, OWN), ("alpha", None, False, None, None),
                  ("bravo", "Bravo", False, 2, None)],
        "watchlist": [(M, LIST, True, RUN), ("Zeta", "https://c.example/zeta?", False, RUN)],
        "products": [(1, "K1", "Cream"), (2, "K2", "Balm"), (3, "K1", "Cream, old pack")],
        "partners": [(1, "Buyer", "shop", "LT")],
        "operation_types": [(50, "sale"), (64, "return")],
        "operations": [(1, 50, 1, day, day), (2, 64, 1, day, day)],
        "operation_lines": [(1, 1, 1, D(3), D("10.5")), (1, 2, 3, D(1), D("2.25")), (2, 1, 1, D(1), D("10.5"))],
    }

    def write(name):
        spark.createDataFrame(tables[name], schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write, tables))
    return str(root)


CREAM, BALM = (M, "Cream"), (M, "Balm")
EXPECTED = {
    "filter_manufacturers": ("manufacturer url", [(M, LIST), (M, LIST + "page=2")]),
    "union_listings": ("manufacturer seq page_no pos title url", [
        (M, 1, 1, 1, "Cream", "/p/1"), (M, 2, 1, 3, "Balm", "/p/2"),
        (M, 3, 2, 1, "Gel", "/p/3"), (M, 4, 2, 2, "Cream", "/p/1")]),
    "extract_page_count": ("run_date manufacturer page_count", [(RUN, M, 3), (RUN, "Zeta", 1), (NEXT, M, 1)]),
    "expand_pages": ("run_date manufacturer page_no url", [
        (RUN, M, 1, LIST), (RUN, M, 2, LIST + "page=2"), (RUN, M, 3, LIST + "page=3"),
        (RUN, "Zeta", 1, "https://c.example/zeta?"), (NEXT, M, 1, LIST)]),
    "listing_gaps": ("run_date manufacturer page_no url", [(RUN, M, 3, LIST + "page=3")]),
    "extraction_counts": ("run_date kind url n", [
        (RUN, "listing", LIST, 3), (RUN, "listing", LIST + "page=2", 2),
        (RUN, "listing", "https://c.example/zeta?", 1), (RUN, "offers", "/p/1", 2), (RUN, "offers", "/p/2", 4),
        (RUN, "offers", "/p/3", 0), (NEXT, "listing", LIST, 1), (NEXT, "offers", "/p/1", 1)]),
    "extract_offers": ("run_date url pos onclick price_text href", [
        (RUN, "/p/1", 1, "clickShop('own')", "10,00 €", OWN + "/cream"),
        (RUN, "/p/1", 2, "clickShop('alpha')", "9,00 €", "/out"),
        (RUN, "/p/2", 1, "clickShop('alpha')", "5,00 €", "/out"),
        (RUN, "/p/2", 2, "clickShop('bravo')", "n/a", "/out"), (RUN, "/p/2", 3, None, None, None),
        (RUN, "/p/2", 4, "go()", "1,00 €", "/out"), (NEXT, "/p/1", 1, "clickShop('alpha')", "7,00 €", "/out")]),
    "extract_own_price": ("kind lookup_key price", [
        ("own_link", OWN + "/cream", D("9.50")), ("own_search", "Balm", D("6.25")), ("own_sku", "K1", D("8.00"))]),
    "split_rejects": ("url pos reason raw", [
        ("/p/2", 2, "bad_price", "n/a"), ("/p/2", 3, "no_link", None), ("/p/2", 4, "no_shop", "go()"),
        ("/p/3", None, "no_offers", None)]),
    "rejects_summary": ("run_date manufacturer reason n", [
        (RUN, M, reason, 1) for reason in ("bad_price", "no_link", "no_offers", "no_shop")]),
    "join_listing_offers": ("seq pos title shop price", [
        (1, 1, "Cream", "own", D("10.00")), (1, 2, "Cream", "alpha", D("9.00")), (2, 1, "Balm", "alpha", D("5.00")),
        (4, 1, "Cream", "own", D("10.00")), (4, 2, "Cream", "alpha", D("9.00"))]),
    "resolve_own_offers": ("seq pos title shop price", [
        (1, 1, "Cream", "own", D("9.50")), (1, 2, "Cream", "alpha", D("9.00")), (2, 1, "Balm", "alpha", D("5.00")),
        (4, 1, "Cream", "own", D("9.50")), (4, 2, "Cream", "alpha", D("9.00"))]),
    "own_price_discrepancy": ("seq pos advertised linked diff", [
        (seq, 1, D("10.00"), D("9.50"), D("-0.50")) for seq in (1, 4)]),
    "backfill_own_offers": ("manufacturer seq title url shop price", [(M, 2, "Balm", "/p/2", "own", D("6.25"))]),
    "collect_offers": ("title shop price source", [
        ("Balm", "alpha", D("5.00"), "page"), ("Balm", "own", D("6.25"), "backfill"),
        *2 * [("Cream", "alpha", D("9.00"), "page")], *2 * [("Cream", "own", D("9.50"), "page")]]),
    "duplicate_offer_keys": ("title shop n min_price max_price urls", [
        ("Cream", "Own Shop", 2, D("9.50"), D("9.50"), 1), ("Cream", "alpha", 2, D("9.00"), D("9.00"), 1)]),
    "lookup_requests": ("kind lookup_key url stored", [
        ("own_link", OWN + "/cream", OWN + "/cream", True), ("own_search", "Balm", SEARCH + "Balm", True),
        ("own_sku", "K1", OWN + "/K1", True), ("own_sku", "k2 ", OWN + "/k2 ", False)]),
    "attach_sku": ("manufacturer title sku", [(*BALM, "k2 "), (*CREAM, "K1")]),
    "unmatched_titles": ("title sku reason near_sku", [("Balm", "k2 ", "unknown_sku", "K2")]),
    "sku_conflicts": ("sku products product_ids titles", [("K1", 2, [1, 3], 1)]),
    "attach_revenue": ("title sku revenue", [("Balm", "k2 ", None), ("Cream", "K1", 23)]),
    "refresh_own_price": ("title crawled refreshed", [("Balm", D("6.25"), None), ("Cream", D("9.50"), D("8.00"))]),
    "refreshed_gap": ("title gap_crawled gap_refreshed changed", [
        ("Balm", -20.0, None, True), ("Cream", -5.26, 12.5, True)]),
    "shop_price_index": ("shop pairs index cheaper", [("alpha", 2, pytest.approx(87.368421), 2)]),
    "shop_reach_approx": ("shop products_approx", [("alpha", 2), ("bravo", 1), ("own", 1)]),
    "gap_quantiles": ("manufacturer p value n", [
        (M, 0.1, -20.0, 2), (M, 0.25, -20.0, 2), (M, 0.5, -20.0, 2), (M, 0.75, -5.26, 2), (M, 0.9, -5.26, 2)]),
    "sort_report": ("row_number manufacturer title revenue", [(1, *CREAM, 23), (2, *BALM, None)]),
    "dearer_bestsellers": ("pos title sku revenue gap_pct cheapest_shops", [
        (1, "Cream", "K1", 23, -5.26, ["Own Shop"])]),
    "manufacturer_net_sales": ("titles with_sku with_revenue revenue own_cheaper tied own_dearer", [
        (2, 2, 1, 23, 0, 0, 2)]),
    "revenue_at_risk": ("dearer_titles dearer_revenue other_titles other_revenue unknown_titles share", [
        (2, 23, 0, 0, 0, 1.0)]),
    "combined_report": ("row_number title rank Bravo alpha", [
        (1, "Cream", 1, None, D("9.00")), (2, "Balm", 2, None, D("5.00"))]),
    "report_display_export": ("rank title sku cheapest", [("1", "Cream", "K1", "Own Shop"), ("2", "Balm", "k2 ", "alpha")]),
    "weekly_price_report": ("report_date title rank revenue gap_pct own_crawled", [
        (RUN, "Balm", 2, None, -20.0, D("6.25")), (RUN, "Cream", 1, 23, -5.26, D("9.50"))]),
    "write_report": ("report_date manufacturer title rank", [(RUN, *BALM, 2), (RUN, *CREAM, 1), (NEXT, *CREAM, 1)]),
    "read_reports": ("report_date manufacturer title rank", [(NEXT, *CREAM, 1)]),
    "offers_upsert_latest": ("title shop price first_seen last_seen runs_seen", [
        ("Balm", "alpha", D("5.00"), RUN, RUN, 1), ("Balm", "own", D("6.25"), RUN, RUN, 1),
        ("Cream", "alpha", D("7.00"), RUN, NEXT, 2), ("Cream", "own", None, RUN, NEXT, 2)]),
}


@pytest.fixture(scope="module")
def results(spark, source_dir):
    """Pending rows of every job; planning takes longer than the work, so jobs run side by side."""
    def rows_of(job):
        return getattr(jobs, job)(spark, source_dir).select(EXPECTED[job][0].split()).collect()

    with ThreadPoolExecutor(8) as pool:
        yield {job: pool.submit(rows_of, job) for job in EXPECTED}


@pytest.mark.parametrize("job", EXPECTED)
def test_rows_of(results, job):
    rows, expected = results[job].result(), EXPECTED[job][1]

    def order(row):
        return [str(value) for value in row]

    assert sorted(map(tuple, rows), key=order) == sorted(expected, key=order)


def test_identifying_and_pinned_columns_come_first(spark, source_dir):
    assert jobs.order_columns(spark, source_dir).columns == [
        "manufacturer", "title", "sku", "revenue", "gap_pct", "Own Shop", "Bravo", "alpha", "own_crawled",
        "cheapest_shops", "rank"]
