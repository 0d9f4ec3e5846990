"""The corpus pipeline: filter, de-duplicate, decontaminate and pack documents for training.

Each stage works on all documents its predecessor kept. Its result is written
as Parquet and read again, so a lost executor or a stopped run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontaminate, language, near_duplicates, packing, toxicity
from pricelens.llm.queries import tokenizer_file
from pricelens.llm.tables import read_table
from pricelens.session import store


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = toxicity.fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < toxicity.TOXIC_AT)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the corpus labels name.

    A text goes if the network is surer that it is in none of them than it is
    for labelled texts. Close relatives of a learned language can stay. Without
    labels to learn from, all texts with a letter stay.
    """
    net, limit = language.fit_known_languages(docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.unknown_score_of(F.col("text"), net) < limit)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_one_per_group(docs, near_duplicates.near_duplicate_groups(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark; those without doc_id stay."""
    found = decontaminate.contaminated(docs, read_table(spark, source_dir, "benchmark"))
    return docs.join(store(found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences: a row for each piece of a document, with its token ids."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, source_dir), name)
    return docs
