"""The price matrix and everything computed across one product's shop prices.

``pivot_prices`` makes one row per product with one column per known shop in
a single aggregate (map-side partial aggregation, one shuffle on the product
key). The cheapest shop, next distinct price, gap and cheapest-shop flags are
then plain row expressions over those columns: a product has at most one
column per shop, so no further shuffle or window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import columns as C
from pricelens.settings import ShopDirectory

PRODUCT = ["run_date", "manufacturer", "title"]


def alias_shops(offers: DataFrame, shops: ShopDirectory) -> DataFrame:
    """Keep the raw code as ``shop_code``; show ``shop`` under its display name."""
    name = F.coalesce(F.try_element_at(shops.alias_map(), F.col("shop_code")), F.col("shop_code"))
    return offers.withColumnRenamed("shop", "shop_code").withColumn("shop", name)


def duplicate_offer_keys(aliased: DataFrame) -> DataFrame:
    """(product, shop) groups with more than one offer row."""
    return (aliased.groupBy(*PRODUCT, "shop")
            .agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.count_distinct("url").alias("urls"))
            .where(F.col("n") > 1))


def pivot_prices(aliased: DataFrame, shops: ShopDirectory, on_duplicate: str = "min") -> DataFrame:
    """One row per product, one price column per known shop (lowest non-NULL price).

    Columns follow the report order: pinned shops by rank, then by name.
    Unknown shop codes are left out. With ``on_duplicate='error'`` a product
    with two rows from one shop fails the job.
    """
    order = shops.report_order
    aggs = [F.min(F.when(F.col("shop_code") == F.lit(s.code), F.col("price"))).alias(s.name)
            for s in order]
    if on_duplicate == "error":
        aggs += [F.count(F.when(F.col("shop_code") == F.lit(s.code), F.lit(1))).alias(f"_n{i}")
                 for i, s in enumerate(order)]
    elif on_duplicate != "min":
        raise ValueError(f"on_duplicate must be 'min' or 'error', not {on_duplicate!r}")
    wide = aliased.groupBy(*PRODUCT).agg(*aggs)
    if on_duplicate == "error":
        counts = [F.col(f"_n{i}") for i in range(len(order))]
        worst = F.greatest(*counts) if len(counts) > 1 else counts[0]
        wide = wide.withColumn(
            "_check", F.when(worst > 1, F.raise_error(F.concat(
                F.lit("repeated shop offer for product "), F.col("title"))))
        ).where(F.col("_check").isNull()).drop("_check", *[f"_n{i}" for i in range(len(order))])
    return wide


def _least(cols: list[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.least(*cols)


def price_columns(shops: ShopDirectory, own_price: Column | None = None) -> list[tuple]:
    """(shop, price column) for each known shop, sorted by raw code.

    ``own_price`` replaces the own shop's crawled column when given.
    """
    out = []
    for s in sorted(shops.shops, key=lambda s: s.code):
        col = own_price if (s.is_own and own_price is not None) else F.col(f"`{s.name}`")
        out.append((s, col))
    return out


def lowest_price(cols: list[tuple]) -> Column:
    return _least([c for _, c in cols])


def cheapest_code(cols: list[tuple], lowest: Column) -> Column:
    """Smallest raw code among shops at the lowest price (binary order)."""
    return F.coalesce(*[F.when(c == lowest, F.lit(s.code)) for s, c in cols], F.lit(None))


def next_price(cols: list[tuple], lowest: Column) -> Column:
    """Lowest price strictly above the lowest; NULL if none."""
    return _least([F.when(c > lowest, c) for _, c in cols])


def gap_reference(cols: list[tuple], shops: ShopDirectory, tie_rule: str = "shop_order") -> Column:
    """The price the own shop is measured against.

    ``shop_order``: the lowest price, unless the first raw code at that price
    is the own shop, in which case the next higher distinct price. ``zero``:
    the best rival price, so any tie gives a gap of 0.
    """
    lowest = lowest_price(cols)
    if tie_rule == "shop_order":
        return F.when(cheapest_code(cols, lowest) == F.lit(shops.own_code),
                      next_price(cols, lowest)).otherwise(lowest)
    if tie_rule == "zero":
        return _least([c for s, c in cols if not s.is_own])
    raise ValueError(f"tie_rule must be 'shop_order' or 'zero', not {tie_rule!r}")


def with_gap(wide: DataFrame, shops: ShopDirectory, own_price: Column | None = None,
             tie_rule: str = "shop_order", name: str = "gap_pct") -> DataFrame:
    cols = price_columns(shops, own_price)
    own = dict((s.code, c) for s, c in cols)[shops.own_code]
    return wide.withColumn(name, C.gap_pct(own, gap_reference(cols, shops, tie_rule)))


def cheapest_offer(wide: DataFrame, shops: ShopDirectory) -> DataFrame:
    cols = price_columns(shops)
    lowest = lowest_price(cols)
    code = cheapest_code(cols, lowest)
    return (wide.select(*PRODUCT, lowest.alias("price"), code.alias("shop_code"))
            .where(F.col("price").isNotNull())
            .withColumn("shop", F.coalesce(F.try_element_at(shops.alias_map(), F.col("shop_code")),
                                           F.col("shop_code")))
            .select(*PRODUCT, "shop_code", "shop", "price"))


def next_distinct_price(wide: DataFrame, shops: ShopDirectory) -> DataFrame:
    cols = price_columns(shops)
    lowest = lowest_price(cols)
    return (wide.select(*PRODUCT, lowest.alias("lowest"), next_price(cols, lowest).alias("next_price"))
            .where(F.col("lowest").isNotNull()))


def price_gap(wide: DataFrame, shops: ShopDirectory, tie_rule: str = "shop_order") -> DataFrame:
    """Own price, reference price and gap in percent (positive: own shop cheaper)."""
    cols = price_columns(shops)
    own = dict((s.code, c) for s, c in cols)[shops.own_code]
    ref = gap_reference(cols, shops, tie_rule)
    return wide.select(*PRODUCT, own.alias("own_price"), ref.alias("ref_price"),
                       C.gap_pct(own, ref).alias("gap_pct"))


def cheapest_shops(cols: list[tuple]) -> Column:
    """Names of every shop at the lowest price, ascending; empty if no price."""
    lowest = lowest_price(cols)
    names = F.array(*[F.when(c == lowest, F.lit(s.name)) for s, c in cols])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def flag_cheapest(wide: DataFrame, shops: ShopDirectory, own_price: Column | None = None) -> DataFrame:
    cols = price_columns(shops, own_price)
    return wide.select(*PRODUCT, lowest_price(cols).alias("lowest"),
                       cheapest_shops(cols).alias("cheapest_shops"))
