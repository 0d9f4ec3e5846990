"""Probability of whole texts under a language model learned from the corpus.

Words of every training text are counted with Spark. The most frequent ones
form a tree of subwords that knows how often each continues in which way. A
small causal self-attention network (see ``attention``), which learns from
every training text, gives each subword's probability from the ones before it.
It stands in where the tree has seen little, and it alone decides which word
begins next. Texts are scored in parallel; words too rare for the tree meet
their counts in a join.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm import attention
from pricelens.session import small_batches, store

KNOWN_WORDS = 300_000
#: Words that one task learns from; every round of learning has so many times the tasks of the one before.
WORDS_A_LEARNER, GROWTH = 4_000_000, 8
#: A corpus of fewer subwords is gone over again until the network has seen so many.
ENOUGH_IDS = 3_000_000
NUMBERS_AT_ONCE = 8192
REMEMBERED_WORDS = 600_000
#: Results, with their rare words, leave the task after so many texts.
TEXTS_AT_ONCE = 1000
TOKENS_AT_ONCE, BYTES_AT_ONCE = 200_000, 1 << 20
ROOT, UNSEEN = 1, 0
#: How words are cut before their subwords are looked up; belongs to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def held_out(doc_id: Column) -> Column:
    """True for the seventh of documents that the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts: ASCII letters lower-cased, parted at ASCII white space."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.split(F.translate("text", upper, upper.lower()), r"[\x20\x09-\x0D]+")
    return (texts.select(F.explode(words).alias("word")).where("word != ''")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def frequent_words(counts: DataFrame, limit: int) -> tuple[int, list[tuple[bytes, int]]]:
    """The smallest count for which at most ``limit`` words are as frequent, and these words.

    Words are first tallied by the size of their count, a few hundred rows, so
    no more than ``limit`` words reach the driver.
    """
    size = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("n")).orderBy(
            F.desc("size")).collect():
        total += row["words"]
        if total > limit:
            break
        least = row["n"]
    if least is None:
        return 1 << 62, []
    rows = counts.where(F.col("n") >= least).select("word", "n").toPandas()
    rows = rows.sort_values(["n", "word"], ascending=[False, True])
    return least, [(word.encode(), int(n)) for word, n in zip(rows["word"], rows["n"], strict=True)]


@dataclass
class LanguageModel:
    """What tasks need to score texts; built once, then used in every worker process."""

    ranks: dict[bytes, int]
    network: attention.Training
    words: list[bytes]          # the known words, with their counts, subword ids and tree nodes
    counts: array
    ids: array
    nodes: array
    bounds: array
    steps: dict[int, int]       # subword tree: node and next id -> node
    passed: np.ndarray          # node -> how many words of the corpus begin like this
    ended: np.ndarray           # node -> how many words are exactly this
    branches: np.ndarray        # node -> in how many ways they go on or end

    @cached_property
    def scorer(self) -> TextScorer:
        return TextScorer(self)


def subwords(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids_of(encoding: tiktoken.Encoding, word: bytes) -> list[int]:
    """Ids of a word with the space before it."""
    return encoding.encode_ordinary(" " + word.decode("utf-8", "replace"))


def read_ranks(vocabulary_file: str) -> dict[bytes, int]:
    with open(vocabulary_file, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def build_model(ranks: dict[bytes, int], words: list[tuple[bytes, int]], texts: int,
                pieces: Iterable[tuple[bytes, bool, bool]] = (), rounds: int = 1) -> LanguageModel:
    """Model of ``words`` with their counts over ``texts`` texts.

    Its network starts from these counts and learns ``rounds`` times from the
    given (piece, begins, ends); ``learn_from`` teaches it a whole corpus.
    """
    encoding, end = subwords(ranks), len(ranks)
    steps, passed, ended, branches = {}, [0, 0], [0, 0], [0, 0]
    totals = np.zeros(end + 1)
    totals[end] = texts
    # Number 0 is no word, so that the arrays are never empty.
    all_ids, nodes, bounds = array("i", [0]), array("i", [0]), array("q", [0, 1])
    for word, n in words:
        node = ROOT
        for i in ids_of(encoding, word):
            totals[i] += n
            place = node << 20 | i
            if place not in steps:
                steps[place] = len(passed)
                branches[node] += 1
                for values in (passed, ended, branches):
                    values.append(0)
            node = steps[place]
            passed[node] += n
            all_ids.append(i)
            nodes.append(node)
        bounds.append(len(all_ids))
        ended[node] += n
        branches[node] += 1
    start = attention.start_of_text(end + 1)
    samples = []
    for piece, begins, ends in pieces:
        ids = [i for word in piece.lower().split() for i in ids_of(encoding, word)]
        samples.append((start if begins else np.full_like(start, end + 1),
                        np.array(ids + [end] * ends, dtype=np.int32)))
    passed, ended, branches = (np.array(values, dtype=float) for values in (passed, ended, branches))
    network = attention.Training(totals)
    for _ in range(rounds if samples else 0):
        network.learn(samples)
    return LanguageModel(ranks, network, [word for word, _ in words], array("d", [0, *[n for _, n in words]]), all_ids,
                         nodes, bounds, steps, passed, ended, branches)


class TextScorer:
    """Scores texts in one worker process; what it works out for a word is remembered."""

    def __init__(self, model: LanguageModel):
        self.model, self.encoding, self.end = model, subwords(model.ranks), len(model.ranks)
        begins = np.zeros(self.end + 1, dtype=bool)
        begins[[i for piece, i in model.ranks.items() if piece[:1] == b" "]] = True
        begins[self.end] = True
        self.begins = begins
        self.follow(model.network.model)
        self.start = attention.start_of_text(self.end + 1)
        self.forget()

    def follow(self, network: attention.Model) -> None:
        """Let this network judge from now on."""
        self.network = attention.Scorer(network, self.begins)

    def forget(self) -> None:
        """Start from the model's known words alone."""
        known = self.model
        self.numbers = {}  # frees the old ones before as many are made anew
        self.numbers = {word: number for number, word in enumerate(known.words, 1)}
        self.ids, self.nodes, self.bounds, self.counts = known.ids[:], known.nodes[:], known.bounds[:], known.counts[:]

    def learn(self, words: Iterable[bytes]) -> None:
        for word in words:
            self.numbers[word] = len(self.counts)
            node = ROOT
            for i in ids_of(self.encoding, word):
                node = self.model.steps.get(node << 20 | i, UNSEEN)
                self.ids.append(i)
                self.nodes.append(node)
            self.bounds.append(len(self.ids))
            self.counts.append(0)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Subword ids and tree nodes of the words in turn, and each word's count."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        found = list(map(self.numbers.get, words))
        if None in found:
            self.learn({word for word, number in zip(words, found, strict=True) if number is None})
            found = list(map(self.numbers.__getitem__, words))
        numbers = np.array(found, dtype=np.int64)
        bounds = np.frombuffer(self.bounds, dtype=np.int64)
        sizes = bounds[numbers + 1] - bounds[numbers]
        places = np.arange(sizes.sum()) + np.repeat(bounds[numbers] - np.cumsum(sizes) + sizes, sizes)
        return (np.frombuffer(self.ids, dtype=np.int32)[places], np.frombuffer(self.nodes, dtype=np.int32)[places],
                np.frombuffer(self.counts)[numbers])

    def pieces(self, texts: Iterable[bytes | None]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        """The texts' subword ids, each part with the ids before it, in lists of bounded size."""
        found, size = [], 0
        for text in texts:
            context = self.start
            for part, is_last in parts_of(text or b""):
                ids = self.look_up(part.lower().split())[0]
                if is_last:
                    ids = np.append(ids, np.int32(self.end))
                if len(ids):
                    found.append((context, ids))
                    context = np.append(context, ids)[-len(context):]
                    size += len(ids)
                if size > TOKENS_AT_ONCE:
                    yield found
                    found, size = [], 0
        if found:
            yield found

    def chances(self, pieces: list[tuple[np.ndarray, np.ndarray]], before: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Probability of every id of the pieces, given the tree node ``before`` it and the one it leads to.

        Counts of the tree decide as far as they go. The network has as much
        say as twice the ways in which the tree goes on, and the choice of the
        next word is always its own.
        """
        ids = np.concatenate([ids for _, ids in pieces])
        own, begin = self.network.chances(pieces)
        held = 2 * self.model.branches[before] + 0.5
        counted = np.where(self.begins[ids], self.model.ended[before] * own / begin, self.model.passed[nodes])
        return (counted + held * own) / (self.model.passed[before] + held)

    def score(self, texts: Iterable[bytes | None]) -> pd.DataFrame:
        """Per text: words, known words, sum of log10(count + 1) over these, log10 probability, other words."""
        rows, waiting, size = [], [], 0

        def settle() -> None:
            pieces = [(context, ids) for _, context, ids, _, _ in waiting]
            before, nodes = (np.concatenate([part[i] for part in waiting]) for i in (3, 4))
            logs = np.log10(self.chances(pieces, before, nodes).astype(float))
            owner = np.repeat([part[0] for part in waiting], [len(ids) for _, ids in pieces])
            for row, total in enumerate(np.bincount(owner, weights=logs)):
                rows[row][3] += total

        for text in texts:
            row = [0, 0, 0.0, 0.0, []]
            rows.append(row)
            context, node = self.start, UNSEEN
            for part, is_last in parts_of(text or b""):
                words = part.lower().split()
                ids, nodes, counts = self.look_up(words)
                row[0] += len(words)
                row[1] += int((counts > 0).sum())
                row[2] += float(np.log10(counts + 1).sum())
                row[4] += [words[i].decode("utf-8", "replace") for i in np.flatnonzero(counts == 0)]
                if is_last:
                    ids, nodes = np.append(ids, np.int32(self.end)), np.append(nodes, np.int32(UNSEEN))
                if len(ids):
                    waiting.append((len(rows) - 1, context, ids, np.append(np.int32(node), nodes[:-1]), nodes))
                    context, node = np.append(context, ids)[-len(context):], nodes[-1]
                    size += len(ids)
                if size > TOKENS_AT_ONCE:
                    settle()
                    waiting, size = [], 0
        if waiting:
            settle()
        return pd.DataFrame(rows, columns=["n_words", "n_known", "log_counts", "score", "others"])


def parts_of(text: bytes) -> Iterator[tuple[bytes, bool]]:
    """The text in parts of bounded size, cut at white space, and whether each is the last."""
    at = 0
    while len(text) - at > BYTES_AT_ONCE and (cut := SPACE.search(text, at + BYTES_AT_ONCE)):
        yield text[at:cut.start()], False
        at = cut.start()
    yield text[at:], True


#: What a learner passes on: its numbers from place ``at`` on, and from how many ids it learned.
LEARNED = "at long, ids long, numbers binary"


def rounds_of(learners: int) -> list[tuple[float, int]]:
    """Rounds of learning: up to which share of the texts each goes, and its number of tasks."""
    rounds, done, size = [], 0, 1
    while done < learners:
        # What would be left for a small last round joins this one.
        size = size if done + size * 2 < learners else learners - done
        done += size
        rounds.append((done / learners, size))
        size *= GROWTH
    return rounds


def learn_from(texts: DataFrame, model: Broadcast[LanguageModel], network: attention.Training,
               learners: int) -> attention.Training:
    """The network after it has learned from every text, from those of a small corpus repeatedly.

    The tasks of a round all start from the same network, and the mean of
    what they arrive at starts the next round. The first round is one task's
    work, so that later ones share a direction. ``learners`` tasks take part in all.
    """
    spark = texts.sparkSession
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    texts = texts.select(F.col("text").cast("binary").alias("text"), place.alias("place"))
    begin = 0.0
    for end, tasks in rounds_of(learners):
        start = spark.sparkContext.broadcast(network)

        def learn(batches: Iterable[pd.DataFrame], start: Broadcast = start) -> Iterator[pd.DataFrame]:
            own, scorer, kept = deepcopy(start.value), model.value.scorer, []
            for pieces in scorer.pieces(text for batch in batches for text in batch["text"]):
                own.learn(pieces)
                kept = kept + pieces if own.learned < ENOUGH_IDS else []
            if ids := own.learned - start.value.learned:
                for _ in range(ENOUGH_IDS // own.learned if kept else 0):
                    own.learn(kept)
                numbers = own.numbers()
                for at in range(0, len(numbers), NUMBERS_AT_ONCE):
                    some = numbers[at:at + NUMBERS_AT_ONCE].tobytes()
                    yield pd.DataFrame({"at": [at], "ids": [ids], "numbers": [some]})

        some = texts.where((F.col("place") >= begin) & (F.col("place") < end)).select("text")
        # Few tasks must not read the whole table for their small share of it.
        some = some if end == 1 else store(some, "lesson")
        found = store(some.coalesce(tasks).mapInPandas(learn, LEARNED), "learned")
        means = found.groupBy("at").applyInPandas(mean_numbers, LEARNED).toPandas().sort_values("at")
        if len(means):
            network.go_on_from(np.frombuffer(b"".join(means["numbers"]), dtype=np.float32),
                               network.learned + int(means["ids"].iloc[0]))
        start.unpersist()
        begin = end
    return network


def mean_numbers(found: pd.DataFrame) -> pd.DataFrame:
    """Mean of several learners' numbers at one place, weighted by the ids that each learned from."""
    ids = found["ids"].sum()
    mean = sum(np.frombuffer(numbers, dtype=np.float32) * np.float32(own / ids)
               for numbers, own in zip(found["numbers"], found["ids"], strict=True))
    return pd.DataFrame({"at": found["at"][:1], "ids": [ids], "numbers": [mean.tobytes()]})


def score_texts(docs: DataFrame, vocabulary_file: str, known_words: int = KNOWN_WORDS) -> DataFrame:
    """One row per document with its log10 probability under a model of the corpus.

    Columns: doc_id; held_out (not learned from); n_tokens (words and one end);
    n_known (tokens that occur in the documents learned from); train_tokens
    (all tokens of these); base_score (log10 probability by smoothed word
    counts alone); score (log10 probability by the model).

    ``vocabulary_file`` holds a byte-level vocabulary as ranks. The model keeps
    the counts of the ``known_words`` most frequent words. Its network and all
    word counts learn from every document that is not held out. Null texts count as empty ones. Rows
    without doc_id are learned from and scored, repeated rows each. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    learned = docs.where(~held_out(F.col("doc_id")))
    counts = store(count_words(learned), "word_counts")
    texts = learned.count()
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = sums[0] + texts, sums[1] + (texts > 0)
    least, words = frequent_words(counts, known_words)
    known = build_model(read_ranks(vocabulary_file), words, texts)
    model, network = spark.sparkContext.broadcast(known), known.network
    del known, words  # the broadcast copy is enough
    with small_batches(spark):
        network = learn_from(learned, model, network, -(-tokens // WORDS_A_LEARNER))
    network = spark.sparkContext.broadcast(network.model)

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 33
        scorer = model.value.scorer
        scorer.follow(network.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[at:at + TEXTS_AT_ONCE]
                yield scorer.score(some["text"]).assign(doc_id=some["doc_id"].astype("Int64").to_numpy(),
                                                        row=row + np.arange(len(some)))
                row += len(some)

    with small_batches(spark):
        scored = store(docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(
            score, "row long, doc_id long, n_words long, n_known long, log_counts double, score double, "
                   "others array<string>"), "scored")
    rare = (scored.select("row", F.explode("others").alias("word"))
            .join(counts.where(F.col("n") < least), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")))
    n_tokens = F.col("n_words") + 1
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0)) + float(np.log10(texts + 1))
    return scored.drop("others").join(rare, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("rare", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * float(np.log10(tokens + distinct + 1))).alias("base_score"), "score")
