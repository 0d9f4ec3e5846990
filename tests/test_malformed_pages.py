"""Pages whose markup is broken in ways that browsers accept; all of it is made up for the test."""

import time

from pyspark.sql import functions as F

from pricelens.functions import columns, html

OFFER = ('<table itemprop="offers"><tbody><tr><td>1</td><td>2</td><td>{}<a onclick="clickShop(\'x\')" '
         'href="/go">9,99 €</a></td></tr></tbody></table>')


def offers(page):
    _, elements = html.parse(page)
    return [e.attrs["href"] for e in elements if e.tag == "a" and e.parent.tag == "td" and "href" in e.attrs]


def test_stray_end_tag_stays_in_its_cell():
    assert offers("<div>" + OFFER.format("</div>") + "</div>") == ["/go"]


def test_quote_in_an_unquoted_value():
    _, elements = html.parse('<p data-n=5"><a title="x>y" href=\'/a\'>A</a></p>')
    assert [(e.tag, e.attrs.get("href")) for e in elements] == [("p", None), ("a", "/a")]


def test_titles_and_text_areas_hold_no_elements():
    for tag in ("title", "textarea"):
        assert offers(f"<{tag}>{OFFER.format('')}</{tag}>") == []


def test_unclosed_tags_read_in_linear_time():
    start = time.perf_counter()
    for part in ("<a ", "<a b='", '<a "', "<a b=c "):
        html.parse(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 4


def test_a_number_followed_by_a_line_break_is_none(spark):
    rows = spark.createDataFrame([("9.5",), ("9.5\n",)], "text string").select(columns.to_money(F.col("text")).alias("m"))
    assert [r["m"] is None for r in rows.collect()] == [False, True]
