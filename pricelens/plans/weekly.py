"""The weekly price-watch run as one lazily built plan.

``PriceWatch`` wires the operators together for a set of crawl runs (one run
or all of them). Each intermediate table is built once per instance and
shared by the jobs that need it; the parsed pages are materialized because
every branch starts from them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import compare, enrich, extract, offers, report, sales
from pricelens.session import materialize
from pricelens.settings import RunSettings, ShopDirectory
from pricelens.sources.tables import Sources

OFFER_KINDS = ("listing", "offers", "own_link", "own_search")
SKU_KINDS = ("own_sku", "sku_search")


class PriceWatch:
    """Tables of the price-watch runs in ``run_dates`` (all runs when None)."""

    def __init__(self, sources: Sources, settings: RunSettings,
                 run_dates: list[dt.date] | None = None, fetches: DataFrame | None = None):
        """``fetches`` are pages already read (``extract.read_fetches``), to share them between runs."""
        self.fetches = fetches
        self.sources = sources
        self.settings = settings
        self.run_dates = run_dates
        self.spark = sources.spark

    @classmethod
    def single_run(cls, sources: Sources, settings: RunSettings, run_date=None) -> "PriceWatch":
        return cls(sources, settings, [run_date or settings.run_date])

    # -- inputs ------------------------------------------------------------
    @cached_property
    def shops(self) -> ShopDirectory:
        return ShopDirectory.from_table(self.sources.shops)

    def _pages(self, kinds: tuple[str, ...]) -> DataFrame:
        if self.fetches is None:
            return extract.read_pages(self.sources.crawl_pages, kinds, self.run_dates)
        fetches = self.fetches.where(F.col("kind").isin(list(kinds)))
        if self.run_dates is not None:
            fetches = fetches.where(F.col("run_date").isin(list(self.run_dates)))
        return materialize(extract.latest_per_address(fetches))

    @cached_property
    def parsed(self) -> DataFrame:
        """Pages that offers are made from."""
        return self._pages(OFFER_KINDS)

    @cached_property
    def parsed_skus(self) -> DataFrame:
        """Supplier searches and own-shop pages looked up by SKU."""
        return self._pages(SKU_KINDS)

    @cached_property
    def runs(self) -> DataFrame:
        """(run_date, as_of) of the runs covered; as_of defaults to the run date."""
        if self.run_dates is not None:
            as_of = self.settings.as_of
            rows = [(d, as_of or d) for d in self.run_dates]
            schema = T.StructType([T.StructField("run_date", T.DateType()),
                                   T.StructField("as_of", T.DateType())])
            return self.spark.createDataFrame(rows, schema)
        return (self.sources.crawl_pages.select("run_date").distinct()
                .withColumn("as_of", F.col("run_date")))

    # -- offers --------------------------------------------------------------
    @cached_property
    def _collected(self):
        return offers.collect_offers(self.parsed, self.sources.watchlist, self.shops.own_code)

    @property
    def offers(self) -> DataFrame:
        return self._collected[0]

    @property
    def rejects(self) -> DataFrame:
        return self._collected[1]

    def part(self, name: str) -> DataFrame:
        return self._collected[2][name]

    @cached_property
    def aliased(self) -> DataFrame:
        return compare.alias_shops(self.offers, self.shops)

    @cached_property
    def wide(self) -> DataFrame:
        return compare.pivot_prices(self.aliased, self.shops, self.settings.on_duplicate)

    # -- ledger ------------------------------------------------------------
    @cached_property
    def facts(self) -> DataFrame:
        s = self.sources
        return sales.join_current(sales.current_operations(s.operations), sales.current_lines(s.operation_lines),
                                  s.products, s.operation_types, s.partners)

    @cached_property
    def ytd(self) -> DataFrame:
        return sales.net_sales_as_of(self.facts, self.runs, self.settings.sale_types,
                                     self.settings.return_types)

    # -- enrichment and report ----------------------------------------------
    @cached_property
    def with_sku(self) -> DataFrame:
        return enrich.attach_sku(self.wide.select(*report.PRODUCT), self.parsed_skus)

    @cached_property
    def refreshed(self) -> DataFrame:
        """Products with SKU and the own shop's price looked up by SKU (no sales needed)."""
        return enrich.refresh_own_price(self.with_sku, self.parsed_skus)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.attach_revenue(self.refreshed, sales.revenue_by_sku(self.ytd))

    @cached_property
    def unranked(self) -> DataFrame:
        """Report rows without ``rank``, for jobs that order or aggregate them otherwise."""
        return report.assemble_report(self.wide, self.enriched, self.shops,
                                      self.settings.tie_rule)

    @cached_property
    def report(self) -> DataFrame:
        return report.rank_report(self.unranked)

    def report_table(self) -> DataFrame:
        """Report rows in stored form: ``report_date`` first, then the report columns."""
        cols = report.report_columns(self.shops)
        return self.report.select(F.col("run_date").alias("report_date"),
                                  *[F.col(f"`{c}`") for c in cols])
