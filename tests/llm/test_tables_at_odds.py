"""Every corpus operator on null, empty, repeated and missing rows, with clashing extra columns."""

import os

import pytest
from pyspark.sql import functions as F

from pricelens.llm import (
    chat,
    decontaminate,
    html_text,
    language,
    licenses,
    near_duplicates,
    packing,
    toxicity,
    vector_search,
    warc,
)

LONG = "word and other words " * 40_000
# Made-up texts for the test.
DOCS = [(1, None, None), (2, "", "en"), (3, "  \n\t ", None), (4, "...!?", "en"), (5, LONG, "en"),
        (6, "the cat sat on the mat today", "en"), (6, "the cat sat on the mat today", "en"),
        (7, "der Hund lag auf dem Sofa heute", "de"), (None, "the cat sat on the mat today", None)]
CLASHES = ["score", "print", "node", "words", "ids", "shard", "label", "held_out", "item", "at", "h"]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(DOCS, "doc_id long, text string, lang string")
    return frame.select("*", *[F.lit("x").alias(c) for c in CLASHES])


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "The cat sat on the mat, today!"), (2, None), (3, "too short")],
                                 "item_id long, text string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(6, 0), (7, None), (None, 1)], "doc_id long, toxic int")


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_per_document_operators_keep_every_row(docs, labels):
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == len(DOCS) and all(0 <= r["score"] < 0.3 for r in scored)
    found = language.identify_languages(docs, language.fit_language(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["lang_pred"] == "und") for r in found) == sorted(
        (d or 0, not any(map(str.isalpha, t or ""))) for d, t, _ in DOCS)


def test_near_duplicates_keep_every_row_and_one_leader(docs):
    groups = near_duplicates.near_duplicate_groups(docs)
    rows = groups.collect()
    assert len(rows) == len(DOCS)
    zero = [r for r in rows if r["fingerprint"] == "0" * 16]
    assert {r["doc_id"] for r in zero} == {1, 2, 3} and {r["component_id"] for r in zero} == {1}
    kept = near_duplicates.keep_one_per_group(docs, groups)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7]


def test_decontamination(docs, items):
    rows = decontaminate.contaminated(docs, items).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in rows) == [(0, 1), (6, 1)]


def test_packing_covers_every_row(docs):
    pieces = packing.pack_documents(docs, tokenizer(), sequence_tokens=64).toPandas()
    assert pieces[pieces["start"] == 0]["doc_id"].isna().sum() == 1
    assert (pieces["start"] == 0).sum() == len(DOCS)
    assert pieces[pieces["doc_id"].isin([1, 2, 3])]["doc_tokens"].tolist() == [1, 1, 1]


def test_licenses(docs, spark):
    assert licenses.scan_licenses(docs).count() == 0
    rows = spark.createDataFrame([(1, "x Released under the MIT License. y"), (None, "Licensed under CC BY-NC 4.0.")],
                                 "doc_id long, text string")
    assert {(r["doc_id"], r["license"], r["first_word"]) for r in licenses.scan_licenses(rows).collect()} == {
        (1, "MIT", 1), (None, "CC-BY-NC-4.0", 0)}


def test_empty_tables(spark, docs, items, labels):
    none = docs.limit(0)
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0
    assert language.identify_languages(none, language.fit_language(none)).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert decontaminate.contaminated(none, items).count() == 0
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0
    assert packing.pack_documents(none, tokenizer()).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_main_text(pages, html_text.fit_weights(pages)).count() == 0
    assert warc.archive_pages(pages).count() == 0
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest_neighbours(vectors, vectors).count() == 0
