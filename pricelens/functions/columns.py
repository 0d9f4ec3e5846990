"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.schemas import MONEY

# White space stripped from both ends of extracted text: Unicode White_Space
# plus the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
# A plain decimal number: optional sign, digits, at most one point.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The shop argument of the click handler, greedy within one line.
SHOP_PATTERN = r"clickShop\('(.+)'\)"
NBSP = "\u00a0"
EURO = "€"


def strip_ws(c: Column) -> Column:
    """Trim white space, including no-break spaces and line breaks, at both ends."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def to_money(text: Column) -> Column:
    """Read a plain decimal number and round it half-even to 2 places; NULL if not one."""
    exact = F.when(text.rlike(NUMBER_PATTERN), text).try_cast(T.DecimalType(38, 18))
    return F.bround(exact, 2).try_cast(MONEY)


def parse_shop(onclick: Column) -> Column:
    """Shop code from ``clickShop('…')``; NULL when absent or unmatched."""
    return F.nullif(F.regexp_extract(onclick, SHOP_PATTERN, 1), F.lit(""))


def parse_price(price_text: Column) -> Column:
    """Price from offer text such as ``15,99 € 12,49 €``: the part before the last euro sign.

    The piece is trimmed, decimal commas become points and no-break spaces are
    removed; anything that is then not a plain number gives NULL.
    """
    pieces = F.split(price_text, EURO, -1)
    piece = F.when(F.size(pieces) >= 2, F.element_at(pieces, -2))
    cleaned = F.replace(F.translate(strip_ws(piece), ",", "."), F.lit(NBSP), F.lit(""))
    return to_money(cleaned)


def page_number(url: Column) -> Column:
    """The integer after ``page=`` in an address, else 1."""
    digits = F.nullif(F.regexp_extract(url, r"page=([0-9]+)", 1), F.lit(""))
    return F.coalesce(digits.try_cast(T.IntegerType()), F.lit(1))


def gap_pct(own: Column, ref: Column) -> Column:
    """Percent by which ``ref`` exceeds ``own``, in doubles, rounded half-even to 2 places.

    NULL when either side is NULL or ``own`` is 0; a negative zero prints as 0.0.
    """
    own_d = own.cast("double")
    ref_d = ref.cast("double")
    g = (ref_d - own_d) / own_d * F.lit(100.0)
    rounded = F.rint(g * F.lit(100.0)) / F.lit(100.0)
    valid = own.isNotNull() & ref.isNotNull() & (own != F.lit(0))
    return F.when(valid, F.when(rounded == F.lit(0.0), F.lit(0.0)).otherwise(rounded))


def format_gap(gap: Column) -> Column:
    """Shortest round-trip decimal text plus ``%``; empty when missing."""
    return F.coalesce(F.concat(shortest_double(gap), F.lit("%")), F.lit(""))


def shortest_double(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double, never in exponent form.

    Spark prints doubles in their shortest round-trip form but switches to
    exponent notation outside [1e-3, 1e7); such values are re-expanded through
    an exact decimal.
    """
    text = x.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(x.cast(T.DecimalType(38, 10)).cast("string"), r"0+$", ""),
        r"\.$", ".0")
    return F.when(text.contains("E"), plain).otherwise(text)


def format_revenue(revenue: Column) -> Column:
    """Whole euros as ``22 €``; empty when missing."""
    return F.coalesce(F.concat(revenue.cast("string"), F.lit(" " + EURO)), F.lit(""))


def format_money(price: Column) -> Column:
    """Two decimals with a point; empty when missing."""
    return F.coalesce(price.cast(MONEY).cast("string"), F.lit(""))


def truncate_revenue(x: Column) -> Column:
    """Drop the fraction toward zero (22.95 gives 22, -12.90 gives -12)."""
    return x.cast(T.LongType())
