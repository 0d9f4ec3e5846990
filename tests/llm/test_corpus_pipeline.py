"""Stages of the corpus pipeline on made-up texts."""

import random

import corpus_pipeline

WORDS = {"en": "the and with house water morning street over never children bread market".split(),
         "de": "der und mit haus wasser morgen straße über niemals kinder brot markt".split()}
RUSSIAN = "Сегодня утром мы пошли на рынок, чтобы купить хлеб и молоко. Погода была хорошая, дети играли во дворе."
POLISH = "Dziś rano poszliśmy na targ, żeby kupić chleb i mleko. Pogoda była ładna, a dzieci bawiły się na podwórku."


def test_texts_in_unlearned_languages_go(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(5, 80))), lang)
            for i, lang in enumerate(rng.choices(["en", "de"], k=800))]
    docs = spark.createDataFrame([*rows, (1000, RUSSIAN, None), (1001, POLISH, None), (1002, None, "en"),
                                  (1003, "...", "en")], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(800))


def test_without_labels_all_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat", None), (2, None, None), (3, "12 + 3!", None),
                                  (4, "Кошка", None), (5, "", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4]
