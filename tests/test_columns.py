"""Column expressions: price text, shop handler, gap arithmetic and formatting."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.functions import columns as C

NBSP = "\u00a0"

PRICE_CASES = [
    ("12,49 €", Decimal("12.49")),
    ("15,99 € 12,49 €", Decimal("12.49")),
    (f"1{NBSP}234,50{NBSP}€", Decimal("1234.50")),
    ("12,49 € / vnt.", Decimal("12.49")),
    ("\n  12,49 €\n", Decimal("12.49")),
    ("12,49", None),
    ("€12,49", None),
    ("nuo 12,49 €", None),
    ("1.234,50 €", None),
    ("", None),
    (None, None),
    ("12,005 €", Decimal("12.00")),
    ("12,015 €", Decimal("12.02")),
]


def test_parse_price(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICE_CASES], "t string")
    got = [r[0] for r in df.select(C.parse_price(F.col("t"))).collect()]
    assert got == [p for _, p in PRICE_CASES]


def test_parse_shop(spark):
    cases = [("clickShop('alpha')", "alpha"), ("clickShop('a');track('b')", "a');track('b"),
             ("other()", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, e string")
    assert [r[0] for r in df.select(C.parse_shop(F.col("t"))).collect()] == [e for _, e in cases]


@pytest.mark.parametrize("own,ref,gap", [
    ("10.00", "11.00", 10.0), ("10.00", "8.00", -20.0), ("3.00", "2.00", -33.33),
    ("32.00", "33.00", 3.12), ("1000.00", "999.99", 0.0), ("10.00", "10.00", 0.0),
    ("0.00", "5.00", None), (None, "5.00", None), ("10.00", None, None),
])
def test_gap_pct(spark, own, ref, gap):
    df = spark.createDataFrame([(own, ref)], "own string, ref string").select(
        F.col("own").cast("decimal(12,2)").alias("own"), F.col("ref").cast("decimal(12,2)").alias("ref"))
    value = df.select(C.gap_pct(F.col("own"), F.col("ref"))).first()[0]
    assert value == gap
    if gap == 0.0:
        assert str(value) == "0.0"


def test_format_gap_and_revenue(spark):
    df = spark.createDataFrame([(10.0, 22), (-33.33, -12), (0.0, None), (None, 0),
                                (12345678.9, 5)], "g double, r long")
    got = df.select(C.format_gap(F.col("g")), C.format_revenue(F.col("r"))).collect()
    assert [tuple(r) for r in got] == [("10.0%", "22 €"), ("-33.33%", "-12 €"), ("0.0%", ""),
                                       ("", "0 €"), ("12345678.9%", "5 €")]


def test_strip_ws_removes_nbsp_and_newlines(spark):
    df = spark.createDataFrame([(f"\n {NBSP}Acme  Cream{NBSP}\t",)], "t string")
    assert df.select(C.strip_ws(F.col("t"))).first()[0] == "Acme  Cream"
