"""The live undercut list: equal to plain Python over all rows, whatever the order of arrival and with restarts."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricelens import jobs, schemas, session
from pricelens.operators import extract
from pricelens.settings import ShopDirectory
from pricelens.sources.tables import Sources
from pricelens.streaming import undercuts


@pytest.fixture(scope="module")
def small(spark, data_root):
    session.apply_defaults(spark)
    return Sources(spark, os.path.join(data_root, "sf0.001"))


def by_hand(small, own_code):
    """Newest page, its title's SKU and the last own price, looked up row by row."""
    offers = {}
    for r in extract.read_fetches(small.crawl_pages, ["offers"]).select("url", "fetched_at", "page_id", "offers").collect():
        offers[r["url"]] = max(offers.get(r["url"], ()), (r["fetched_at"], r["page_id"], r["offers"]), key=lambda x: x[:2])
    texts = {(o["onclick"], o["price_text"]) for _, _, found in offers.values() for o in found}
    rows = small.spark.createDataFrame(list(texts), "onclick string, price_text string")
    parsed = {(r[0], r[1]): (r[3], r[2]) for r in rows.select(
        "onclick", "price_text", undercuts.C.parse_shop(F.col("onclick")), undercuts.C.parse_price(F.col("price_text"))).collect()}
    skus = defaultdict(list)
    for r in jobs.extract_sku(small.spark, small.base).where("sku is not null").collect():
        skus[r["run_date"], r["title"]].append(r["sku"])
    of_page = defaultdict(list)
    for r in jobs.extract_listings(small.spark, small.base).collect():
        of_page[r["url"]] += [(r["run_date"], s) for s in skus[r["run_date"], r["title"]]]
    last = {}
    for r in jobs.own_price_timeline(small.spark, small.base).collect():
        last[r["sku"]] = max(last.get(r["sku"], (0,)), (r["period"], r["price"]))
    want = {}
    for url, (_, _, found) in offers.items():
        prices = [parsed[o["onclick"], o["price_text"]] for o in found]
        prices = [(p, s) for p, s in prices if p is not None and s not in (None, own_code)]
        if prices and of_page[url]:
            newest = max(day for day, _ in of_page[url])
            sku = min(s for day, s in of_page[url] if day == newest)
            low = min(prices)[0]
            if sku in last and last[sku][1] > low:
                want[url] = sku, last[sku][1], low, sorted({s for p, s in prices if p == low})
    return want


@pytest.mark.parametrize("newest_first", [True, False])
def test_any_order_and_restarts(spark, small, tmp_path, newest_first):
    own_code = ShopDirectory.from_table(small.shops).own_code
    answers = small.table("own_price_responses")
    middle = answers.agg(F.expr("percentile_approx(fetched_at, 0.7)")).first()[0]
    runs = small.crawl_pages.agg(F.expr("percentile_approx(fetched_at, 0.5)")).first()[0]
    for is_new in (newest_first, not newest_first):
        for name, table, cut in (("crawl_pages", small.crawl_pages, runs), ("own_price_responses", answers, middle)):
            part = table.where((F.col("fetched_at") > F.lit(cut)) == is_new)
            part.write.mode("append").parquet(str(tmp_path / name))
        pages, told = (spark.readStream.schema(schemas.TABLES[name]).parquet(str(tmp_path / name))
                       for name in ("crawl_pages", "own_price_responses"))
        undercuts.start_readings(undercuts.readings(pages, told), str(tmp_path / "readings"),
                                 str(tmp_path / "checkpoint")).awaitTermination()
    got = undercuts.undercuts(undercuts.read_readings(spark, str(tmp_path / "readings")), own_code).collect()
    want = by_hand(small, own_code)
    assert want and {r["url"]: (r["sku"], r["own_price"], r["rival_price"], r["rivals"]) for r in got} == want
    assert all(r["excess_pct"] > 0 for r in got) and len(got) == len(want)
