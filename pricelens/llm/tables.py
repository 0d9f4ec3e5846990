"""Reading the corpus tables and splitting labelled rows into training and held-out parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows chosen by the hash of ``key``, the same ones on every run.

    A threshold on the hash thins large tables out first, so that the tasks
    together pass on about twice as many rows, however many tasks there are.
    """
    share = min(1.0, 2 * limit / max(1, rows.count()))
    return (rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
            .orderBy(F.xxhash64(key), key).limit(limit))


def training_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows of (doc_id, ...) to learn from, held-out ones excluded."""
    return bounded_sample(rows.where(~held_out(F.col("doc_id"))), "doc_id", limit)
