"""Reading the stored tables with declared schemas."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens import schemas


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def _same_type(declared: T.DataType, stored: T.DataType) -> bool:
    return declared == stored


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               check: bool = True) -> DataFrame:
    """Read a Parquet table with its declared schema.

    The merged schema of all files is compared first (metadata only, no data
    is read), so a file with other types or further columns fails, and so does
    a table without a declared column.
    """
    if check:
        stored = spark.read.option("mergeSchema", True).parquet(path).schema
        stored_types = {f.name: f.dataType for f in stored.fields}
        problems = []
        for f in schema.fields:
            if f.name not in stored_types:
                problems.append(f"missing column {f.name}")
            elif not _same_type(f.dataType, stored_types[f.name]):
                problems.append(
                    f"column {f.name} is {stored_types[f.name].simpleString()}, "
                    f"declared {f.dataType.simpleString()}")
        declared = set(schema.fieldNames())
        problems += [f"undeclared column {name}" for name in stored_types if name not in declared]
        if problems:
            raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


@dataclass
class Sources:
    """The stored inputs of one installation: crawl pages, shops, watchlist, ledger.

    ``base`` is a folder holding one ``<table>.parquet`` per table; a table can
    also be supplied directly through ``overrides``.
    """

    spark: SparkSession
    base: str
    overrides: dict = field(default_factory=dict)
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, f"{self.base.rstrip('/')}/{name}.parquet", schemas.TABLES[name])
        return self._cache[name]

    @property
    def crawl_pages(self) -> DataFrame:
        return self.table("crawl_pages")

    @property
    def shops(self) -> DataFrame:
        return self.table("shops")

    @property
    def watchlist(self) -> DataFrame:
        return self.table("watchlist")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def partners(self) -> DataFrame:
        return self.table("partners")

    @property
    def operation_types(self) -> DataFrame:
        return self.table("operation_types")

    @property
    def operations(self) -> DataFrame:
        return self.table("operations")

    @property
    def operation_lines(self) -> DataFrame:
        return self.table("operation_lines")


def scan_warehouse(sources: Sources, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Operations whose ``op_date`` lies in ``[start, end]``, rows as stored.

    Bounds are wall-clock (TIMESTAMP_NTZ) literals, so no time zone shift
    applies, and the range reaches the Parquet reader as pushed filters.
    Every version and exact repeat is kept; NULL dates are out.
    """
    lo = F.lit(start.isoformat(sep=" ")).cast(T.TimestampNTZType())
    hi = F.lit(end.isoformat(sep=" ")).cast(T.TimestampNTZType())
    return sources.operations.where((F.col("op_date") >= lo) & (F.col("op_date") <= hi))
