"""Price comparison rules on hand-made offers: ties, NULLs, zero and rounding."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.operators import compare
from pricelens.settings import ShopDirectory

RUN = dt.date(2024, 9, 9)
# Made-up shops: raw codes sort alpha, bravo, own, wh_a, wh_b, zulu, and two
# aliases move wh_a and wh_b across the own shop in name order.
SHOPS = [("alpha", None, False, None), ("bravo", None, False, None), ("own", None, True, 1),
         ("wh_a", "charlie", False, None), ("wh_b", "delta", False, None),
         ("zulu", None, False, None)]

D = Decimal
MISSING = "-"
CASES = {
    # case: (alpha, own, wh_a), shop_order gap, zero gap, cheapest names
    "own_cheapest": ((D("12.00"), D("10.00"), D("11.00")), 10.0, 10.0, ["own"]),
    "own_dearer": ((D("8.00"), D("10.00"), D("9.00")), -20.0, -20.0, ["alpha"]),
    "tie_earlier": ((D("10.00"), D("10.00"), D("12.00")), 0.0, 0.0, ["alpha", "own"]),
    "tie_later": ((D("12.00"), D("10.00"), D("10.00")), 20.0, 0.0, ["charlie", "own"]),
    "tie_later_only": ((MISSING, D("10.00"), D("10.00")), None, 0.0, ["charlie", "own"]),
    "own_only": ((MISSING, D("10.00"), MISSING), None, None, ["own"]),
    "own_null": ((D("8.00"), None, D("9.00")), None, None, ["alpha"]),
    "all_null": ((MISSING, None, MISSING), None, None, []),
    "own_zero": ((D("5.00"), D("0.00"), MISSING), None, None, ["own"]),
    "thirds": ((D("2.00"), D("3.00"), MISSING), -33.33, -33.33, ["alpha"]),
    "half_even": ((D("33.00"), D("32.00"), MISSING), 3.12, 3.12, ["own"]),
    "tiny_negative": ((D("999.99"), D("1000.00"), MISSING), 0.0, 0.0, ["alpha"]),
}


@pytest.fixture(scope="module")
def shops(spark):
    df = spark.createDataFrame(SHOPS, "shop_code string, display_name string, is_own boolean, "
                                      "pin_rank int").withColumn("site", F.lit("https://own.example"))
    return ShopDirectory.from_table(df)


@pytest.fixture(scope="module")
def wide(spark, shops):
    rows = []
    for case, (prices, *_rest) in CASES.items():
        for code, price in zip(("alpha", "own", "wh_a"), prices):
            if price is not MISSING:
                rows.append((RUN, "m", case, code, price))
    offers = spark.createDataFrame(
        rows, "run_date date, manufacturer string, title string, shop string, price decimal(12,2)")
    return compare.pivot_prices(compare.alias_shops(offers, shops), shops)


@pytest.mark.parametrize("rule,index", [("shop_order", 1), ("zero", 2)])
def test_gap_rules(wide, shops, rule, index):
    got = {r["title"]: r["gap_pct"] for r in compare.price_gap(wide, shops, rule).collect()}
    assert got == {case: spec[index] for case, spec in CASES.items()}


def test_cheapest_shops(wide, shops):
    got = {r["title"]: r["cheapest_shops"] for r in compare.flag_cheapest(wide, shops).collect()}
    assert got == {case: spec[3] for case, spec in CASES.items()}


def test_cheapest_offer_uses_raw_code_order(wide, shops):
    got = {r["title"]: r["shop_code"] for r in compare.cheapest_offer(wide, shops).collect()}
    assert got["tie_later"] == "own"
    assert got["tie_earlier"] == "alpha"
    assert "all_null" not in got


def test_next_distinct_price_skips_ties(wide, shops):
    got = {r["title"]: r["next_price"] for r in compare.next_distinct_price(wide, shops).collect()}
    assert got["tie_later"] == Decimal("12.00")
    assert got["tie_later_only"] is None


def test_duplicate_rows_keep_lowest_or_fail(spark, shops):
    offers = spark.createDataFrame(
        [(RUN, "m", "t", "alpha", D("9.00")), (RUN, "m", "t", "alpha", D("8.00")),
         (RUN, "m", "t", "own", D("10.00"))],
        "run_date date, manufacturer string, title string, shop string, price decimal(12,2)")
    aliased = compare.alias_shops(offers, shops)
    assert compare.pivot_prices(aliased, shops).first()["alpha"] == D("8.00")
    with pytest.raises(Exception):
        compare.pivot_prices(aliased, shops, on_duplicate="error").collect()


def test_refreshed_own_price_changes_flags_not_gap(spark, wide, shops):
    refreshed = wide.where(F.col("title") == "own_cheapest").withColumn(
        "refreshed", F.lit(D("13.00")).cast("decimal(12,2)"))
    flags = compare.flag_cheapest(refreshed, shops, F.col("refreshed")).first()
    assert flags["cheapest_shops"] == ["charlie"]
    gap = compare.with_gap(refreshed, shops, own_price=F.col("refreshed")).first()["gap_pct"]
    assert gap == -15.38


def test_price_dispersion_matches_plain_python(wide, shops):
    from decimal import ROUND_HALF_EVEN

    from pricelens.operators import trends

    got = {r["title"]: (r["shops"], r["lowest"], r["highest"], r["spread_pct"])
           for r in trends.price_dispersion(wide, shops).collect()}
    want = {}
    for case, (prices, *_rest) in CASES.items():
        quoted = [p for p in prices if p is not MISSING and p is not None]
        lo, hi = (min(quoted), max(quoted)) if quoted else (None, None)
        spread = None
        if lo is not None and lo > 0:
            spread = ((hi - lo) / lo * 100).quantize(D("0.01"), rounding=ROUND_HALF_EVEN)
        want[case] = (len(quoted), lo, hi, spread)
    assert got == want
    assert got["all_null"] == (0, None, None, None)
    assert got["own_zero"][3] is None


def test_rival_undercut_depth_matches_plain_python(wide, shops):
    from pricelens.operators import trends

    got = {r["shop"]: r for r in trends.rival_undercut_depth(wide, shops).collect()}
    by_shop = {}
    for prices, *_rest in CASES.values():
        alpha, own, wh_a = prices
        for name, price in (("alpha", alpha), ("charlie", wh_a)):
            if price is MISSING or price is None or own is None or own <= 0:
                continue
            entry = by_shop.setdefault(name, {"pairs": 0, "cuts": []})
            entry["pairs"] += 1
            if price < own:
                entry["cuts"].append(float((own - price) / own * 100))
    assert set(got) == set(by_shop)
    for name, want in by_shop.items():
        row, cuts = got[name], sorted(want["cuts"])
        assert (row["pairs"], row["undercuts"]) == (want["pairs"], len(cuts))
        if cuts:
            assert abs(row["avg_undercut_pct"] - sum(cuts) / len(cuts)) < 1e-9
            assert abs(row["max_undercut_pct"] - cuts[-1]) < 1e-9
            # With fewer values than the sketch's accuracy the median is exact:
            # the smallest value with at least half of the values at or below it.
            lower_median = cuts[(len(cuts) + 1) // 2 - 1]
            assert abs(row["median_undercut_pct"] - lower_median) < 1e-9
        else:
            assert row["avg_undercut_pct"] is None
