"""The flagship report against a plain-Python reading of the same rules.

Pages are collected (small test data) and every step (latest usable fetch,
listings and their order, offer checks, own-price lookups, backfill, price
matrix, gap, SKU, revenue, refreshed flags, rank) is recomputed in plain
Python, then compared with the Spark job row by row.
"""

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import duckdb
import pytest

from pricelens import jobs
from pricelens.functions import html as reader
from pricelens.operators import ledger_sql

RUN = dt.date(2024, 9, 9)
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
SHOP = re.compile(r"clickShop\('([^\n\r\u0085  ]+)'\)")
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def money(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    return Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def parse_price(text):
    if text is None:
        return None
    parts = text.split("€")
    if len(parts) < 2:
        return None
    return money(parts[-2].strip(WS).replace(",", ".").replace(" ", ""))


def parse_shop(onclick):
    m = SHOP.search(onclick) if onclick is not None else None
    return m.group(1) if m else None


def gap(own, ref):
    if own is None or ref is None or own == 0:
        return None
    g = (float(ref) - float(own)) / float(own) * 100.0
    return round(g * 100.0) / 100.0 + 0.0


def expected_report(spark, sf_dir):
    pages = [r.asDict() for r in spark.read.parquet(f"{sf_dir}/crawl_pages.parquet").collect()]
    chosen = {}
    for p in pages:
        if p["status"] != 200 or p["html"] is None or p["run_date"] != RUN:
            continue
        key = (p["kind"], p["url"])
        if key not in chosen or (p["fetched_at"], p["page_id"]) > (
                chosen[key]["fetched_at"], chosen[key]["page_id"]):
            chosen[key] = p
    shops = [r.asDict() for r in spark.read.parquet(f"{sf_dir}/shops.parquet").collect()]
    own = next(s["shop_code"] for s in shops if s["is_own"])
    name = {s["shop_code"]: s["display_name"] or s["shop_code"] for s in shops}
    active = {r["manufacturer"] for r in spark.read.parquet(f"{sf_dir}/watchlist.parquet").collect()
              if r["active"]}
    by_key = defaultdict(dict)
    for (kind, url), p in chosen.items():
        by_key[kind][p["lookup_key"]] = p
    own_link = {url: money(reader.read_own_price(p["html"])["raw_price"])
                for (kind, url), p in chosen.items() if kind == "own_link"}

    def own_by(kind, key):
        p = by_key[kind].get(key)
        return None if p is None else money(reader.read_own_price(p["html"])["raw_price"])

    listing_rows = []
    for (kind, url), p in chosen.items():
        if kind != "listing" or p["lookup_key"] not in active:
            continue
        m = re.search(r"page=([0-9]+)", url)
        page_no = int(m.group(1)) if m else 1
        for cell in reader.read_listing(p["html"])["cells"]:
            if cell["url"] is not None:
                listing_rows.append((p["lookup_key"], page_no, url, cell["pos"],
                                     cell["title"].strip(WS), cell["url"]))
    offers = []
    for m_, _page_no, _page_url, _pos, title, url in sorted(listing_rows):
        page = chosen.get(("offers", url))
        if page is None:
            continue
        tables = reader.read_offers(page["html"])
        if not tables:
            continue
        shops_here = [parse_shop(t["onclick"]) for t in tables]
        for t, shop in zip(tables, shops_here):
            if not t["has_link"] or shop is None:
                continue
            price = parse_price(t["price_text"])
            if shop == own:
                price = own_link.get(t["href"])
            elif price is None:
                continue
            offers.append((m_, title, shop, price))
        if own not in shops_here:
            offers.append((m_, title, own, own_by("own_search", title)))
    matrix = defaultdict(dict)
    for m_, title, shop, price in offers:
        cell = matrix[(m_, title)]
        if shop in name:
            old = cell.get(shop)
            cell[shop] = price if old is None else (old if price is None else min(old, price))
            cell.setdefault(shop, None)
    con = duckdb.connect()
    for t in ["operations", "operation_lines", "products", "partners", "operation_types"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    revenue_sum = defaultdict(lambda: None)
    for _pid, sku, _n, _q, rev, _rn in con.execute(ledger_sql.YTD_NET_SALES_SQL).fetchall():
        if sku is not None and rev is not None:
            revenue_sum[sku] = rev if revenue_sum[sku] is None else revenue_sum[sku] + rev
    out = {}
    for (m_, title), cell in matrix.items():
        prices = {c: cell.get(c) for c in name}
        known = {c: p for c, p in prices.items() if p is not None}
        lowest = min(known.values()) if known else None
        first = min((c for c, p in known.items() if p == lowest), default=None)
        nxt = min((p for p in known.values() if p > lowest), default=None) if known else None
        ref = nxt if first == own else lowest
        sku_page = by_key["sku_search"].get(title)
        sku = reader.read_sku(sku_page["html"]) if sku_page else None
        rev = revenue_sum[sku] if sku is not None else None
        revenue = int(rev) if rev is not None else None
        refreshed = own_by("own_sku", sku) if sku is not None else None
        flagged = dict(known)
        flagged.pop(own, None)
        if refreshed is not None:
            flagged[own] = refreshed
        low2 = min(flagged.values()) if flagged else None
        cheapest = sorted(name[c] for c, p in flagged.items() if p == low2)
        shop_cols = {name[c]: p for c, p in prices.items()}
        shop_cols[name[own]] = refreshed
        out[(m_, title)] = dict(sku=sku, revenue=revenue, gap_pct=gap(prices[own], ref),
                                own_crawled=prices[own], cheapest_shops=cheapest, **shop_cols)
    ranks = defaultdict(list)
    for (m_, title), row in out.items():
        ranks[m_].append((row["revenue"] is None, -(row["revenue"] or 0), title))
    for m_, items in ranks.items():
        for i, (_a, _b, title) in enumerate(sorted(items), 1):
            out[(m_, title)]["rank"] = i
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_report_matches_plain_python(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    want = expected_report(spark, sf_dir)
    got = {(r["manufacturer"], r["title"]): r.asDict()
           for r in jobs.comparison_report(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for col, value in row.items():
            assert got[key][col] == value, (key, col)
