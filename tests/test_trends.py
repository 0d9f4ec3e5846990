"""Week-over-week analytics against plain Python over the collected price matrix."""

import pytest

from pricelens import jobs
from pricelens.operators import trends
from pricelens.plans.weekly import PriceWatch
from pricelens.settings import RunSettings
from pricelens.sources.tables import Sources


@pytest.fixture(scope="module")
def watch(spark, sf_dir):
    pw = PriceWatch(Sources(spark, sf_dir), RunSettings.from_session(spark), None)
    rows = pw.wide.collect()
    assert len({r["run_date"] for r in rows}) > 1
    return pw, rows


def _prices(row, shops):
    return {s.name: row[s.name] for s in shops.shops}


def test_cheapest_shop_share(watch):
    pw, rows = watch
    want = {}
    for r in rows:
        prices = _prices(r, pw.shops)
        quoted = [p for p in prices.values() if p is not None]
        for shop, p in prices.items():
            if p is None:
                continue
            entry = want.setdefault((r["run_date"], shop), [0, 0])
            entry[0] += 1
            entry[1] += p == min(quoted)
    got = {(r["run_date"], r["shop"]): [r["offered"], r["cheapest"]]
           for r in trends.cheapest_shop_share(pw.wide, pw.shops).collect()}
    assert got == want


def test_shop_coverage(watch):
    pw, rows = watch
    want = {}
    for r in rows:
        for shop, p in _prices(r, pw.shops).items():
            entry = want.setdefault((r["run_date"], r["manufacturer"], shop), [0, 0])
            entry[0] += 1
            entry[1] += p is not None
    got = {(r["run_date"], r["manufacturer"], r["shop"]): [r["products"], r["offered"]]
           for r in trends.shop_coverage(pw.wide, pw.shops).collect()}
    assert got == want


def test_own_position_changes(watch, spark, sf_dir):
    pw, rows = watch
    own = pw.shops.own.name

    def position(r):
        prices = _prices(r, pw.shops)
        if prices[own] is None:
            return "absent"
        return "cheapest" if prices[own] == min(p for p in prices.values() if p is not None) \
            else "dearer"

    runs = sorted({r["run_date"] for r in rows})
    by_run = {d: {(r["manufacturer"], r["title"]): r for r in rows if r["run_date"] == d}
              for d in runs}
    want = set()
    for prev, cur in zip(runs, runs[1:]):
        for key, r in by_run[cur].items():
            p = by_run[prev].get(key)
            if p is not None and position(p) != position(r):
                want.add((*key, cur, position(p), position(r), p[own], r[own]))
    got = {tuple(r) for r in jobs.own_position_changes(spark, sf_dir).collect()}
    assert got == want
    assert want


def test_price_history(watch):
    pw, rows = watch
    series = {}
    for r in rows:
        for shop, p in _prices(r, pw.shops).items():
            if p is not None:
                series.setdefault((r["manufacturer"], r["title"], shop), []).append(
                    (r["run_date"], p))
    want = {}
    for key, points in series.items():
        points.sort()
        prev = (None, None)
        for run_date, p in points:
            change = None
            if prev[1] is not None and prev[1] != 0:
                change = (float(p) - float(prev[1])) / float(prev[1]) * 100.0
            want[(*key, run_date)] = (p, prev[0], prev[1], change)
            prev = (run_date, p)
    got = {}
    for r in trends.price_history(pw.wide, pw.shops).collect():
        got[(r["manufacturer"], r["title"], r["shop"], r["run_date"])] = (
            r["price"], r["prev_run"], r["prev_price"], r["change_pct"])
    assert got.keys() == want.keys()
    for key, (price, prev_run, prev_price, change) in want.items():
        g = got[key]
        assert g[:3] == (price, prev_run, prev_price)
        assert (g[3] is None and change is None) or abs(g[3] - change) < 1e-9


def test_gap_trend(watch):
    from pricelens.operators import compare

    pw, _ = watch
    gaps = compare.price_gap(pw.wide, pw.shops, pw.settings.tie_rule)
    want = {}
    for r in gaps.collect():
        e = want.setdefault((r["run_date"], r["manufacturer"]), [0, 0, 0, 0, 0, []])
        e[0] += 1
        g = r["gap_pct"]
        if g is not None:
            e[1] += 1
            e[2] += g > 0
            e[3] += g == 0
            e[4] += g < 0
            e[5].append(g)
    got = {(r["run_date"], r["manufacturer"]): r for r in trends.gap_trend(gaps).collect()}
    assert got.keys() == want.keys()
    for key, (products, with_gap, cheaper, tied, dearer, values) in want.items():
        r = got[key]
        assert (r["products"], r["with_gap"], r["own_cheaper"], r["tied"], r["own_dearer"]) == (
            products, with_gap, cheaper, tied, dearer)
        mean = sum(values) / len(values) if values else None
        assert (r["mean_gap"] is None and mean is None) or abs(r["mean_gap"] - mean) < 1e-9
