"""Declared schemas of the stored inputs and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

CRAWL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("lookup_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

SHOPS = T.StructType([
    T.StructField("shop_code", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("is_own", T.BooleanType()),
    T.StructField("pin_rank", T.IntegerType()),
    T.StructField("site", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("manufacturer", T.StringType()),
    T.StructField("listing_url", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_on", T.DateType()),
])

OPERATION_TYPES = T.StructType([
    T.StructField("op_type_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
])

PARTNERS = T.StructType([
    T.StructField("partner_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("partner_kind", T.StringType()),
    T.StructField("country", T.StringType()),
])

OPERATIONS = T.StructType([
    T.StructField("op_id", T.LongType()),
    T.StructField("op_type_id", T.IntegerType()),
    T.StructField("partner_id", T.LongType()),
    T.StructField("op_date", T.TimestampNTZType()),
    T.StructField("entered_at", T.TimestampNTZType()),
])

OPERATION_LINES = T.StructType([
    T.StructField("op_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.DecimalType(12, 3)),
    T.StructField("unit_net_price", T.DecimalType(12, 4)),
])

OWN_PRICE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "crawl_pages": CRAWL_PAGES,
    "shops": SHOPS,
    "watchlist": WATCHLIST,
    "operation_types": OPERATION_TYPES,
    "products": PRODUCTS,
    "partners": PARTNERS,
    "operations": OPERATIONS,
    "operation_lines": OPERATION_LINES,
    "own_price_responses": OWN_PRICE_RESPONSES,
}

# What one page read yields (see pricelens.functions.html); kept small so the
# shuffle after parsing never carries page markup.
PARSED_PAGE = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("lookup_key", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("cells", T.ArrayType(T.StructType([
        T.StructField("pos", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
    ]))),
    T.StructField("has_pager", T.BooleanType()),
    T.StructField("pager_href", T.StringType()),
    T.StructField("offers", T.ArrayType(T.StructType([
        T.StructField("pos", T.IntegerType()),
        T.StructField("has_link", T.BooleanType()),
        T.StructField("onclick", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("href", T.StringType()),
    ]))),
    T.StructField("own_selector", T.IntegerType()),
    T.StructField("own_raw_price", T.StringType()),
    T.StructField("sku", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])
