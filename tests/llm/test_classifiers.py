"""Held-out accuracy of the language and toxicity models on made-up texts."""

import random
import zlib

import pytest

from pricelens.llm import language, toxicity

WORDS = {"en": "the and with house water morning street over never".split(),
         "de": "der und mit haus wasser morgen straße über niemals".split()}
INSULTS = ["fool", "Dimwit", "b0zo"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    found = []
    for doc in range(600):
        lang, toxic = rng.choice(["en", "de"]), int(rng.random() < 0.3)
        words = [rng.choice(WORDS[lang]) + rng.choice(["", "s", "er"]) for _ in range(rng.randint(10, 60))]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        found.append((doc, " ".join(words), lang, toxic))
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_language(docs, rows):
    found = {r["doc_id"]: r for r in language.identify_languages(docs, language.fit_language(docs)).collect()}
    assert all(found[i]["held_out"] == is_held_out(i) for i, *_ in rows)
    unseen = [found[i]["lang_pred"] == lang for i, _, lang, _ in rows if is_held_out(i)]
    assert sum(unseen) / len(unseen) > 0.95


def test_toxicity(docs, rows):
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()}
    unseen = [found[i] == toxic for i, _, _, toxic in rows if is_held_out(i)]
    assert sum(unseen) / len(unseen) > 0.95


def test_folding_and_exceptions():
    model = toxicity.ToxicityModel({"idio": 5.0, "tras": 5.0}, ("trash can",), [0.0, 1.0, 0.0])
    assert model.hits("An 1D10T, аn іdiоt!")[0] == 10
    assert model.hits("Put it in the trash can. Trash!")[0] == 5
    assert model.hits("tidiot") == (0.0, 0.0) and model.hits(None) == (0.0, 0.0)
