"""Own-price periods and sales response on made-up answers and sales."""

import datetime as dt
from decimal import Decimal as D

from pricelens import schemas
from pricelens.operators import own_prices


def answers(spark, rows):
    """Rows (sku, day of January 2024, status, body), numbered in order."""
    return own_prices.read_answers(spark.createDataFrame(
        [(i, sku, dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc), status, body)
         for i, (sku, day, status, body) in enumerate(rows)], schemas.OWN_PRICE_RESPONSES))


def test_only_whole_objects_with_a_plain_price_are_read(spark):
    cases = {
        '{"price": 9.5}': D("9.50"), '{"tier": [{"price": 1}], "price": "+2.345"}': D("2.34"), '{"price": 1e2}': D(100),
        '{"price": "1,5"}': "price", '{"price": true}': "price", '{"price": null}': "price", '{"a": 1}': "price",
        '{"price": 99999999999}': "price", '{"price": 9.5': "body", '{"price": 9.5} x': "body",
        '{"price": 1}, null': "body", '[{"price": 1}]': "body", "": "body", None: "body",
    }
    found = answers(spark, [("A", 1, 200, body) for body in cases] + [("A", 1, 404, '{"price": 1}')]).collect()
    assert [r["reason"] or r["price"] for r in found] == [*cases.values(), "status"]


def test_periods_and_response_of_sales(spark):
    rows = answers(spark, [
        ("A", 17, 200, '{"price": 12}'), ("A", 1, 200, '{"price": 10}'), ("A", 2, 500, None),
        ("A", 3, 200, '{"price": "10.00"}'), ("A", 30, 200, '{"price": 10}'), ("a", 5, 200, '{"price": 1}')])
    timeline = own_prices.own_price_timeline(rows)
    got = [(r["sku"], r["period"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["price"],
            r["prev_price"], r["responses"]) for r in timeline.orderBy("sku", "period").collect()]
    assert got == [("A", 1, 1, 17, D(10), None, 2), ("A", 2, 17, 30, D(12), D(10), 1),
                   ("A", 3, 30, None, D(10), D(12), 1), ("a", 1, 5, None, D(1), None, 1)]

    products = spark.createDataFrame([(1, "A", "x"), (2, "A", "y")], schemas.PRODUCTS)
    facts = spark.createDataFrame(
        [("A", 50, dt.datetime(2024, 1, 8), D(6)), ("A", 64, dt.datetime(2024, 1, 14, 23), D(1)),
         ("A", 1, dt.datetime(2024, 1, 9), D(50)), ("A", 50, dt.datetime(2024, 1, 17), D(9)),
         ("A", 50, dt.datetime(2024, 1, 22), D(4)), ("B", 50, dt.datetime(2024, 2, 3), D(7))],
        "sku string, op_type_id int, op_date timestamp_ntz, qty decimal(12,3)")
    changes = own_prices.price_elasticity(timeline, products, facts).orderBy("period").collect()
    assert [tuple(r)[:7] for r in changes] == [
        ("A", 2, dt.date(2024, 1, 17), D(10), D(12), D(5), D(4)),
        ("A", 3, dt.date(2024, 1, 30), D(12), D(10), D(4), None)]
    assert abs(changes[0]["elasticity"] + 1) < 1e-9 and changes[1]["elasticity"] is None
