"""Price index and assortment gaps against plain Python, on a few made-up products over four runs."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from pricelens.operators import market
from pricelens.settings import Shop, ShopDirectory

SHOPS = ShopDirectory((Shop("own", "own", True, 1, None), Shop("b", "B", False, None, None), Shop("c", "C", False, None, None)))
RUNS = [dt.date(2024, 9, d) for d in (2, 9, 16, 23)]


def made_up_prices(seed):
    """(run, maker, title) -> own, B and C price; about a third are missing, some are 0."""
    rng = random.Random(seed)
    return {(day, maker, f"t{i}"): tuple(Decimal(rng.choice([0, 2, 5, 8, 9])) if rng.random() < 0.65 else None for _ in "xyz")
            for day in RUNS for maker in ("m1", "m2") for i in range(12)
            if rng.random() < 0.8 and (maker, day) != ("m2", RUNS[1])}


def test_index(spark):
    prices = made_up_prices(1)
    wide = spark.createDataFrame([(*k, *v) for k, v in prices.items()],
                                 "run_date date, manufacturer string, title string, own decimal(12,2), B decimal(12,2), C decimal(12,2)")
    watched = spark.createDataFrame([("m1", True), ("m2", True), ("m3", True), ("m4", False)], "manufacturer string, active boolean")
    got = {(r["run_date"], r["manufacturer"]): tuple(r)[2:] for r in market.market_price_index(wide, SHOPS, watched, RUNS).collect()}
    assert len(got) == 12
    for maker in ("m1", "m2", "m3"):
        level = [100.0, 100.0]
        for n, day in enumerate(RUNS):
            row = []
            for side, shops in enumerate(((1, 2), (0,))):
                ratios = [p[s] / before[s] for (d, m, t), p in prices.items() if n and d == day and m == maker
                          for before in [prices.get((RUNS[n - 1], m, t))] if before for s in shops if p[s] and before[s]]
                if ratios:
                    level[side] *= math.exp(sum(math.log(r) for r in ratios) / len(ratios))
                row += [level[side], len(ratios)]
            assert got[day, maker] == pytest.approx(row)


def test_gaps(spark):
    prices = made_up_prices(2)
    rows = [(*k, *v, v[0], "sku", 5) for k, v in prices.items()]
    reports = spark.createDataFrame(rows, "run_date date, manufacturer string, title string, own decimal(12,2), B decimal(12,2), "
                                          "C decimal(12,2), own_crawled decimal(12,2), sku string, revenue long")
    want = set()
    for (day, maker, title), (own, *rivals) in prices.items():
        known = [p for p in rivals if p is not None]
        if day == RUNS[-1] and own is None and known:
            since = day
            for earlier in reversed(RUNS):
                row = prices.get((earlier, maker, title))
                if row and row[0] is not None:
                    break
                since = earlier if row else since
            want.add((maker, title, since, len(known), min(known), "sku", 5))
    assert want and {tuple(r) for r in market.assortment_gaps(reports, SHOPS).collect()} == want
