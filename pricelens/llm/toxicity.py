"""Toxicity scores from a weighted lexicon matched with an Aho-Corasick automaton.

Text is folded first (look-alike letters and digits to plain letters), so
``1d10t`` matches ``idiot``. The lexicon holds word beginnings that labelled
toxic texts use far more often than clean ones, each with its log-odds as
weight. A text's summed weight, also divided by its length in words, gives a
probability. Hits inside an exception phrase do not count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import held_out, training_sample

# Characters written in place of a plain letter: digits and signs, then
# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "а": "a", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
}
# Harmless phrases that contain a word often used as an insult.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "circus clown",
              "dumb bell", "losing streak")
SEPARATORS = str.maketrans({c: " " for c in "\t\n\r\x0b\x0c.,;:!?\"'()[]{}<>/\\|*_-+=~#%&"})
PREFIX_LENGTHS = (4, 5, 6, 8, 12)
TOXIC_AT = 0.3


def fold(text: str) -> str:
    """Lower-case words parted by single spaces, look-alike characters replaced."""
    text = text.lower()
    for sign, letter in LOOKALIKES.items():
        if sign in text:
            text = text.replace(sign, letter)
    if text.isascii():
        words = text.translate(SEPARATORS).split()
    else:
        for sign in SEPARATORS:
            if chr(sign) in text:
                text = text.replace(chr(sign), " ")
        words = text.split()
    return f" {' '.join(words)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word beginning, exception phrases and the logistic curve over the hits."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: np.ndarray

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("weights", "exceptions", "curve")}

    @cached_property
    def automaton(self):
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            folded = fold(phrase)
            found.add_word(folded, (len(folded), None))
        if len(found):
            found.make_automaton()
        return found

    def hits(self, text: str | None) -> tuple[float, float]:
        """Lexicon weight found in a text: in all, and per hundred words."""
        folded = fold(text or "")
        if not len(self.automaton):
            return 0.0, 0.0
        hits, harmless = {}, []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        if harmless:
            hits = {s: w for s, w in hits.items() if not any(a <= s < b for a, b in harmless)}
        total = sum(hits.values())
        return total, 100 * total / max(1, folded.count(" ") - 1)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return logistic(features([self.hits(t) for t in texts]) @ self.curve)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def features(hits: list[tuple[float, float]]) -> np.ndarray:
    """A constant and the logarithms of both measures of the hits."""
    found = np.array(hits, dtype=float).reshape(-1, 2)
    return np.column_stack([np.ones(len(found)), np.log1p(found)])


def learn_weights(texts: Iterable[str], toxic: np.ndarray) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log-odds.

    Occurrences count once per preceding word, so that copies of one text
    weigh no more than the text itself. A term must differ from chance by a
    likelihood ratio that allows for the number of terms tried.
    """
    words, before, label = [], [], []
    for text, is_toxic in zip(texts, toxic, strict=True):
        found = fold(text).split()
        words += found
        before += ["", *found[:-1]]
        label.append(np.full(len(found), is_toxic, dtype=bool))
    if not words:
        return {}
    seen = pd.DataFrame({"word": words, "before": before, "toxic": np.concatenate(label)})
    seen = seen.drop_duplicates()
    share = float(seen["toxic"].mean())
    if not 0 < share < 1:
        return {}
    counts = seen.groupby("word")["toxic"].agg(["sum", "size"]).reset_index()
    weights: dict[str, float] = {}
    for length in PREFIX_LENGTHS:
        terms = counts[counts["word"].str.len() >= length]
        terms = terms.groupby(terms["word"].str[:length])[["sum", "size"]].sum()
        bad, total = terms["sum"].to_numpy(float), terms["size"].to_numpy(float)
        good = total - bad
        odds = np.log((bad + 0.5) / share) - np.log((good + 0.5) / (1 - share))
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = 2 * (np.where(bad > 0, bad * np.log(bad / (total * share)), 0)
                         + np.where(good > 0, good * np.log(good / (total * (1 - share))), 0))
        chosen = (odds > 3) & (ratio > 2 * (np.log(len(counts)) + 3))
        for term, weight in zip(terms.index[chosen], odds[chosen], strict=True):
            if not any(term[:n] in weights for n in PREFIX_LENGTHS if n < length):
                weights[term] = float(weight)
    return weights


def fit_curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps with a small ridge."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ beta)
        slope = x.T @ (x * (p * (1 - p))[:, None]) + 0.05 * np.eye(len(beta))
        beta += np.linalg.solve(slope, x.T @ (toxic - p) - 0.05 * beta)
    return beta


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000,
                 exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents outside the held-out part.

    Without labelled rows of both kinds every text gets the same low score.
    """
    chosen = training_sample(labels.where("toxic is not null").select("doc_id", "toxic"), sample_rows)
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas())
    toxic = rows["toxic"].to_numpy(dtype=float)
    weights = learn_weights(rows["text"], toxic > 0)
    if not weights:
        return ToxicityModel({}, exceptions, np.array([-2.0, 0.0, 0.0]))
    model = ToxicityModel(weights, exceptions, np.zeros(3))
    return replace(model, curve=fit_curve(features([model.hits(t) for t in rows["text"]]), toxic))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from a score of 0.3).

    Null and empty texts get the score of a text without hits. Repeated rows
    are scored alike; other columns are ignored.
    """
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int")))
