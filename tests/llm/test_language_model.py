"""The language model: a proper distribution, word counts as in plain Python, better than them on held-out texts."""

import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens import session
from pricelens.llm import attention, language_model

SYLLABLES = [["ka", "lo", "mi", "ren", "to"], ["ich", "ung", "ver", "sch", "au"]]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up_texts(n):
    """Made-up prose for the test: each text draws its words from one of two sets of syllables."""
    rng = random.Random(4)
    return [" ".join("".join(rng.choices(SYLLABLES[i % 2], k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 120)))
            for i in range(n)]


def test_windows_make_every_id_a_target_once():
    ids = [np.arange(n, dtype=np.int32) for n in (1, 31, 32, 33, 200)]
    start = attention.start_of_text(500)
    seen = [(shown, wanted) for shown, wanted in attention.windows([(start, x) for x in ids], 500)]
    assert np.concatenate([w[w >= 0] for _, w in seen]).tolist() == np.concatenate(ids).tolist()
    for shown, wanted in seen:
        before = shown[:, attention.CONTEXT:][wanted > 0]
        assert (before == wanted[wanted > 0] - 1).all()


def test_next_subwords_add_up_to_one(vocabulary):
    ranks = language_model.read_ranks(vocabulary)
    words = [(b"the", 50), (b"then", 7), (b"theatre", 5), (b"cat", 9)]
    scorer = language_model.build_model(ranks, words, 10, [(b"the cat then the theatre", True, True)] * 20, 20).scorer
    every = np.arange(len(ranks) + 1, dtype=np.int32)
    for known in ([], [b"the"], [b"cat", b"the"], [b"unheard-of"]):
        ids, nodes, _ = scorer.look_up(known) if known else (np.empty(0, int), np.empty(0, int), None)
        node = int(nodes[-1]) if known else language_model.UNSEEN
        context = np.append(scorer.start, ids)[-len(scorer.start):].astype(np.int32)
        after = np.array([scorer.model.steps.get(node << 20 | int(i), language_model.UNSEEN) for i in every])
        chance = scorer.chances([(context, every[i:i + 1]) for i in every], np.full(len(every), node), after)
        assert chance.min() > 0 and chance.sum() == pytest.approx(1, abs=1e-3)


def test_long_texts_are_scored_in_parts(vocabulary, monkeypatch):
    ranks = language_model.read_ranks(vocabulary)
    text = " ".join(made_up_texts(30)).encode()
    model = language_model.build_model(ranks, list(Counter(text.split()).items()), 1, [(text[:2000], True, False)], 20)
    whole = model.scorer.score([text, b"", text])
    monkeypatch.setattr(language_model, "BYTES_AT_ONCE", 500)
    monkeypatch.setattr(language_model, "TOKENS_AT_ONCE", 300)
    parts = language_model.TextScorer(model).score([text, None, text])
    assert parts["n_words"].tolist() == whole["n_words"].tolist() == [len(text.split()), 0, len(text.split())]
    assert np.allclose(parts["score"], whole["score"], rtol=0.01)
    assert whole["score"][0] == pytest.approx(whole["score"][2])


def test_network_learns_from_every_text(spark, vocabulary):
    texts = made_up_texts(1500) + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    words = Counter(w for t in texts for w in (t or "").encode().split())
    model = language_model.build_model(language_model.read_ranks(vocabulary), list(words.items()), len(texts))
    scorer, some = model.scorer, [t.encode() for t in texts[:200]]
    before = scorer.score(some)["score"].sum()
    ids = sum(len(language_model.ids_of(scorer.encoding, w)) * n for w, n in words.items()) + len(texts)
    assert [tasks for _, tasks in language_model.rounds_of(5)] == [1, 4]
    network = language_model.learn_from(docs, spark.sparkContext.broadcast(model), model.network, 5)
    assert network.learned == ids
    scorer.follow(network.model)
    assert scorer.score(some)["score"].sum() > before


def test_counts_and_held_out_texts(spark, vocabulary):
    texts = made_up_texts(700) + [None, "", " \t\n", "UPPER upper Éa éa", "a\x0bb\x0cc d"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "ka lo")], "doc_id long, text string")
    docs = docs.withColumn("word", F.lit("x")).withColumn("row", F.lit(1))
    got = language_model.score_texts(docs, vocabulary, known_words=250).collect()

    def words_of(text):
        return (text or "").encode().lower().split()

    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    learned = [words_of(t) for t, held in zip(texts, held_out) if not held] + [[b"ka", b"lo"]]
    counts = Counter(w for words in learned for w in [*words, None])
    total = sum(counts.values())
    assert len(got) == len(texts) + 1
    for r in got:
        tokens = [*words_of("ka lo" if r["doc_id"] is None else texts[r["doc_id"]]), None]
        assert r["held_out"] == (r["doc_id"] is not None and held_out[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert r["score"] < 0
    unseen = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_texts_reach_python_in_small_batches(spark, vocabulary, monkeypatch):
    key, rows = "spark.sql.execution.arrow.maxRecordsPerBatch", {}
    own = spark.conf.get(key)

    def watched(table, name):
        rows[name] = int(spark.conf.get(key))
        return session.store(table, name)

    monkeypatch.setattr(language_model, "store", watched)
    docs = spark.createDataFrame(list(enumerate(made_up_texts(50))), "doc_id long, text string")
    spark.conf.set(key, "10000")
    try:
        assert language_model.score_texts(docs, vocabulary).count() == 50
        assert rows["learned"] <= 1000 and rows["scored"] <= 1000
        assert spark.conf.get(key) == "10000"
    finally:
        spark.conf.set(key, own)


def test_batches_of_long_texts_hold_few_rows(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.assign(n=len(batch))[["n"]]

    texts = spark.range(0, 100, 1, 1).selectExpr("repeat('long text ', 100000) text")
    with session.small_batches(spark):
        assert max(r["n"] for r in texts.mapInPandas(sizes, "n long").collect()) < 20


def test_empty_table(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(none, vocabulary).count() == 0
