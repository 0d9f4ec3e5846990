"""Ready-to-run corpus jobs: each reads its tables from a folder and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm import (
    alignment,
    chat,
    decontaminate,
    html_text,
    language,
    language_model,
    licenses,
    near_duplicates,
    packing,
    toxicity,
    vector_search,
    warc,
)
from pricelens.llm.tables import read_table


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that state one."""
    docs = read_table(spark, source_dir, "documents")
    return language.identify_languages(docs, language.fit_language(docs))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return toxicity.score_toxicity(docs, model)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, source_dir, "pages")
    return html_text.extract_main_text(pages, html_text.fit_weights(pages))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and its similarity."""
    return decontaminate.contaminated(read_table(spark, source_dir, "documents"),
                                      read_table(spark, source_dir, "benchmark"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.scan_licenses(read_table(spark, source_dir, "documents"))


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The longest form of every logged conversation, rendered for training."""
    return chat.format_chats(read_table(spark, source_dir, "conversations"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every web page as read back from the web archives it was written to."""
    records = warc.archive_pages(read_table(spark, source_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file())
    return packing.with_checksums(pieces)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, source_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document's tokens line up under a byte-level vocabulary and one of pieces."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = alignment.Vocabularies.read(os.path.join(folder, "byte_bpe_50k.json"),
                                               os.path.join(folder, "piece_bpe_32k.model"))
    return alignment.align_tokens(read_table(spark, source_dir, "documents"), vocabularies)


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of the corpus."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return language_model.score_texts(read_table(spark, source_dir, "documents"), vocabulary)
