"""Run parameters and the shop directory."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ledger operation types counted as sales (added) and as returns (subtracted)
# in net quantity and net revenue; every other type adds 0.
SALE_TYPES = (50, 45, 61, 67, 68)
RETURN_TYPES = (64, 73)

# Own-shop lookup addresses, relative to the own shop's site.
OWN_SEARCH_PATH = "/lt/catalogsearch/result/?q="
OWN_SKU_PATH = "/"

# Largest shop table accepted; the shop list becomes report columns, so it is
# read to the driver and must stay a small dimension.
MAX_SHOPS = 10_000

PAGE_KINDS = ("listing", "offers", "own_link", "own_search", "own_sku", "sku_search")
OWN_KINDS = ("own_link", "own_search", "own_sku")


def _conf_date(spark: SparkSession, key: str, default: str) -> dt.date:
    return dt.date.fromisoformat(spark.conf.get(key, default))


@dataclass(frozen=True)
class RunSettings:
    """Parameters of a weekly run.

    ``run_date`` selects the crawl run, ``as_of`` the end of the year-to-date
    sales window (the run date unless set). ``on_duplicate`` decides what a
    repeated (product, shop) offer does: ``min`` keeps the lowest price,
    ``error`` fails the job. ``tie_rule`` picks the gap reference when the own
    shop ties for the lowest price (see ``operators.compare.price_gap``).
    """

    run_date: dt.date = dt.date(2024, 9, 9)
    as_of: dt.date | None = None
    on_duplicate: str = "min"
    tie_rule: str = "shop_order"
    delivery_date: dt.date = dt.date(2024, 9, 16)
    sale_types: tuple = SALE_TYPES
    return_types: tuple = RETURN_TYPES

    @property
    def sales_as_of(self) -> dt.date:
        return self.as_of or self.run_date

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RunSettings":
        """Read ``pricelens.run_date``, ``pricelens.as_of`` and friends from the session."""
        run_date = _conf_date(spark, "pricelens.run_date", "2024-09-09")
        as_of = spark.conf.get("pricelens.as_of", None)
        return cls(
            run_date=run_date,
            as_of=dt.date.fromisoformat(as_of) if as_of else None,
            on_duplicate=spark.conf.get("pricelens.on_duplicate", "min"),
            tie_rule=spark.conf.get("pricelens.tie_rule", "shop_order"),
            delivery_date=_conf_date(spark, "pricelens.delivery_date", "2024-09-16"),
        )


@dataclass(frozen=True)
class Shop:
    code: str
    name: str
    is_own: bool
    pin_rank: int | None
    site: str | None


@dataclass(frozen=True)
class ShopDirectory:
    """The shop dimension, read once: codes, display names, pins, own shop."""

    shops: tuple = field(default_factory=tuple)

    @classmethod
    def from_table(cls, shops: DataFrame) -> "ShopDirectory":
        rows = shops.limit(MAX_SHOPS + 1).collect()
        if len(rows) > MAX_SHOPS:
            raise ValueError(f"shop table exceeds {MAX_SHOPS} rows; it must be a small dimension")
        items = tuple(
            Shop(r["shop_code"], r["display_name"] if r["display_name"] is not None
                 else r["shop_code"], bool(r["is_own"]), r["pin_rank"], r["site"])
            for r in rows
        )
        return cls(items)

    @property
    def own(self) -> Shop:
        owns = [s for s in self.shops if s.is_own]
        if len(owns) != 1:
            raise ValueError("exactly one shop must be marked as own")
        return owns[0]

    @property
    def own_code(self) -> str:
        return self.own.code

    @property
    def codes(self) -> list[str]:
        return sorted(s.code for s in self.shops)

    def name_of(self, code: str) -> str:
        return {s.code: s.name for s in self.shops}[code]

    @property
    def report_order(self) -> list[Shop]:
        """Pinned shops by rank, then the others by display name."""
        pinned = sorted((s for s in self.shops if s.pin_rank is not None),
                        key=lambda s: (s.pin_rank, s.code))
        rest = sorted((s for s in self.shops if s.pin_rank is None),
                      key=lambda s: (s.name, s.code))
        return pinned + rest

    @property
    def presentation_order(self) -> list[Shop]:
        """Pinned shops by rank, then the others by raw code."""
        pinned = sorted((s for s in self.shops if s.pin_rank is not None),
                        key=lambda s: (s.pin_rank, s.code))
        rest = sorted((s for s in self.shops if s.pin_rank is None), key=lambda s: s.code)
        return pinned + rest

    def alias_map(self):
        """Literal map from raw code to display name, for ``alias_shops``."""
        pairs = []
        for s in self.shops:
            pairs += [F.lit(s.code), F.lit(s.name)]
        return F.create_map(*pairs) if pairs else F.create_map()

    @property
    def own_search_prefix(self) -> str:
        return (self.own.site or "").rstrip("/") + OWN_SEARCH_PATH

    @property
    def own_sku_prefix(self) -> str:
        return (self.own.site or "").rstrip("/") + OWN_SKU_PATH
