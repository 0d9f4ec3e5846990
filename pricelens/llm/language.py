"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows;
the strongest response of each filter feeds a softmax over the languages. The
network is trained in numpy. A document's probabilities are the mean over all
its windows, weighted by their bytes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import held_out, training_sample

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
BATCH_WINDOWS = 64
# A text is in no learned language if the network is so sure of it, or surer where labelled texts ask for more.
REJECT_AT = 0.9
# Letters for texts in invented languages: Latin ones, and ranges of other scripts.
VOWELS, CONSONANTS = "aeiouyäöüåıõ", "bcdfghjklmnpqrstvwxzšžłçğş"
SCRIPTS = ((0xDF, 0x180), (0x3B1, 0x3CA), (0x430, 0x450), (0x561, 0x587), (0x5D0, 0x5EB), (0x620, 0x64B),
           (0x905, 0x93A), (0xE01, 0xE31), (0x3041, 0x3097), (0x4E00, 0x9FA6), (0xAC00, 0xD7A4))


def windows_of(data: bytes, length: int = WINDOW) -> np.ndarray:
    """All bytes as rows of ``length``; the last row is filled up with zeros."""
    rows = -(-len(data) // length)
    return np.frombuffer(data.ljust(rows * length, b"\0"), dtype=np.uint8).reshape(rows, length)


@dataclass
class ByteNetwork:
    """``tables[w][j]`` holds every filter's weight for each byte at offset j of width w."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("languages", "tables", "output", "bias")}

    @cached_property
    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """By width, one table for each two neighbouring bytes, a last odd byte having its own."""
        pairs = {}
        for width, table in self.tables.items():
            pairs[width] = [(table[j][:, None] + table[j + 1][None]).reshape(1 << 16, -1)
                            if j + 1 < width else table[j] for j in range(0, width, 2)]
        return pairs

    def responses(self, columns: np.ndarray, width: int) -> np.ndarray:
        """Filter responses by position, window and filter; ``columns`` has a window in each column."""
        span = len(columns) - width + 1
        total = self.tables[width][0][columns[:span]]
        for j in range(1, width):
            total += self.tables[width][j][columns[j:j + span]]
        return total

    def hidden(self, windows: np.ndarray) -> np.ndarray:
        """The strongest response of each filter, looked up two bytes at a time."""
        single = windows.T.astype(np.intp)
        double = single[:-1] * 256 + single[1:]
        best = []
        for width, tables in self.pair_tables.items():
            span = len(single) - width + 1
            total = None
            for k, table in enumerate(tables):
                codes = double if 2 * k + 1 < width else single
                found = np.take(table, codes[2 * k:2 * k + span], axis=0, mode="clip")
                total = found if total is None else np.add(total, found, out=total)
            best.append(total.max(axis=0))
        return np.maximum(np.concatenate(best, axis=1), 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([softmax(self.hidden(windows[i:i + BATCH_WINDOWS]) @ self.output + self.bias)
                               for i in range(0, len(windows), BATCH_WINDOWS)])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str],
          epochs: int = 8, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Adam over mini-batches; the gradient of max pooling reaches only the strongest position."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(languages,
                      {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                      np.zeros(len(languages), dtype=np.float32))
    weights = [*net.tables.values(), net.output, net.bias]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(windows)), -(-len(windows) // 64)):
            x, y, step = windows[rows], labels[rows], step + 1
            best, peaks = [], []
            for width in WIDTHS:
                found = net.responses(x.T, width)
                at = found.argmax(axis=0)
                best.append(np.take_along_axis(found, at[None], axis=0)[0])
                peaks.append(at)
            hidden = np.maximum(np.concatenate(best, axis=1), 0)
            error = softmax(hidden @ net.output + net.bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.output.T) * (hidden > 0)
            slopes = []
            for k, width in enumerate(WIDTHS):
                slope = np.zeros_like(net.tables[width])
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):
                    seen = np.take_along_axis(x, peaks[k] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(axis=0)]
            for w, m, s, g in zip(weights, means, squares, slopes, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit_language(docs: DataFrame, sample_rows: int = 3000, windows_per_text: int = 4) -> ByteNetwork | None:
    """Train on at most ``sample_rows`` documents with a language, held-out ones excluded.

    ``windows_per_text`` windows are taken evenly from each training text, so
    that a few long texts do not outweigh the others. Without any labelled
    text there is nothing to learn and the result is None.
    """
    rows = training_sample(docs.where("lang is not null and length(text) > 0")
                           .select("doc_id", "lang", "text"), sample_rows).toPandas()
    if rows.empty:
        return None
    return train_on(rows["text"], rows["lang"], windows_per_text)


def train_on(texts: pd.Series, langs: pd.Series, windows_per_text: int) -> ByteNetwork:
    codes, languages = pd.factorize(langs, sort=True)
    found, labels = [], []
    for text, code in zip(texts, codes, strict=True):
        windows = windows_of(text.encode())
        chosen = np.unique(np.linspace(0, len(windows) - 1, windows_per_text).astype(int))
        found.append(windows[chosen])
        labels.append(np.full(len(chosen), code))
    return train(np.concatenate(found), np.concatenate(labels), list(languages))


def in_invented_language(text: str, rng: np.random.Generator) -> str:
    """The text with its letters exchanged: vowels and consonants among themselves, or for another script."""
    letters = sorted({c for c in text.lower() if c.isalpha()})
    if rng.random() < 0.6:
        vowels, consonants = (rng.permutation(list(group)) for group in (VOWELS, CONSONANTS))
        new = [str((group := vowels if unicodedata.normalize("NFD", c)[0] in "aeiouy" else consonants)[i % len(group)])
               for i, c in enumerate(letters)]
    else:
        new = list(map(chr, rng.integers(*SCRIPTS[rng.integers(len(SCRIPTS))], len(letters))))
    pairs = dict(zip(letters, new, strict=True))
    return text.translate({ord(k): v for k, v in pairs.items()}
                          | {ord(k.upper()): v.upper() for k, v in pairs.items() if k.upper() != k and len(k.upper()) == 1})


def sample_of_each_language(docs: DataFrame, sample_rows: int) -> pd.DataFrame:
    """About ``sample_rows`` labelled texts, in equal parts by language as far as there are enough."""
    rows = (docs.where(F.col("lang").isNotNull() & (F.col("lang") != UNKNOWN) & F.col("text").rlike(r"\p{L}"))
            .where(~held_out(F.col("doc_id"))).select("doc_id", "lang", "text"))
    counts = rows.groupBy("lang").count()
    each = sample_rows / max(1, counts.count())
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return (rows.join(F.broadcast(counts), "lang").where(chance * F.col("count") < each)
            .select("doc_id", "lang", "text").toPandas().sort_values(["doc_id", "text"], ignore_index=True))


def fit_known_languages(docs: DataFrame, sample_rows: int = 3000,
                        windows_per_text: int = 4) -> tuple[ByteNetwork | None, float]:
    """A network that also knows ``und``, learned from texts in invented languages, and the limit for its score.

    Every fifth text of a language is not trained on but sets the limit, which
    lies well above the scores of 99 in 100 of them. Without any labelled text
    the network is None.
    """
    rows = sample_of_each_language(docs, sample_rows)
    if rows.empty:
        return None, REJECT_AT
    tested = rows.groupby("lang").cumcount() % 5 == 4
    learned, rng = rows[~tested], np.random.default_rng(3)
    invented = pd.Series([in_invented_language(t[:WINDOW * windows_per_text], rng) for t in learned["text"]])
    net = train_on(pd.concat([learned["text"], invented]),
                   pd.concat([learned["lang"], pd.Series([UNKNOWN] * len(invented))]), windows_per_text)
    scores = [unknown_score(t, net) for t in rows["text"][tested]]
    usual = float(np.quantile(scores, 0.99)) if scores else 0.0
    return net, 1 - (1 - REJECT_AT) * (1 - usual)


def mean_probabilities(text: str, net: ByteNetwork) -> np.ndarray:
    """Each language's probability over a whole text."""
    data = text.encode()
    windows = windows_of(data)
    shares = np.full(len(windows), WINDOW)
    shares[-1] -= windows.size - len(data)
    return shares @ net.probabilities(windows) / len(data)


def unknown_score(text: str | None, net: ByteNetwork) -> float:
    """How sure the network is that a text is in no learned language; 1 for texts without letters."""
    if not text or not any(map(str.isalpha, text)):
        return 1.0
    return float(mean_probabilities(text, net)[net.languages.index(UNKNOWN)])


def unknown_score_of(text: Column, net: ByteNetwork) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([unknown_score(t, net) for t in texts], dtype=float)

    return score(text)


def identify(text: str | None, net: ByteNetwork | None) -> tuple[str, float]:
    """The likeliest language of a whole text and its probability."""
    if net is None or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    mean = mean_probabilities(text, net)
    best = int(mean.argmax())
    return net.languages[best], float(min(1.0, mean[best]))


def language_of(text: Column, net: ByteNetwork | None) -> Column:
    """Struct of lang_pred and score for each text."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([identify(t, net) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score.

    Texts that are null or hold no letter get ``und`` with score 0. Repeated
    rows are judged alike; other columns are ignored.
    """
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_of(F.col("text"), net).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
