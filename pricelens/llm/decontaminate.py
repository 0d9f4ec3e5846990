"""Benchmark passages in documents, found and verified with DataFrame operations only.

An index holds the rarest word shingles of every benchmark item, enough of them
that no passage above the wanted similarity can miss all. Where a document
shares an indexed shingle, the item is laid over it: the words below it are a
window as long as the item. The exact weighted similarity of their shingles
then decides. A document shorter than the item is one window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pricelens.session import store

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column) -> Column:
    """All runs of five words as strings; none for shorter texts."""
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                       lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " "))


def weight_of(shingles: Column) -> Column:
    """Letters of all shingles: long words tell more than short ones."""
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + F.length(s))


def index_of(items: DataFrame) -> DataFrame:
    """(h, item, n_words, offsets): shingles that make up over a third of each item's weight, and where it has them.

    Two texts at similarity 0.8 share over two thirds of either one's weight,
    so they share one of these shingles. Each distinct shingle counts once,
    those of the fewest items first: phrases that many items hold name few.
    """
    each = (items.select("item", "n_words", "weight", F.posexplode(shingles_of(F.col("words"))).alias("offset", "s"))
            .groupBy("item", "n_words", "weight", "s").agg(F.sort_array(F.collect_list("offset")).alias("offsets")))
    common = each.groupBy("s").agg(F.count("*").alias("n_items"))
    order = W.partitionBy("item").orderBy("n_items", F.xxhash64("s"), "s")
    before = F.sum(F.length("s")).over(order) - F.length("s")
    return (each.join(common, "s").withColumn("before", before).where("before * 3 <= weight")
            .select(F.xxhash64("s").alias("h"), "item", "n_words", "offsets"))


def windows_near(docs: DataFrame, index: DataFrame) -> DataFrame:
    """(doc_id, item, first_word, window): the words under an item wherever a document shares an indexed shingle."""
    shingles = F.transform(
        F.when(F.size("words") >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size("words") - SHINGLE_WORDS + 1)),
        lambda i: F.xxhash64(F.array_join(F.slice("words", i, SHINGLE_WORDS), " ")))
    found = (docs.select("doc_id", words_of(F.col("text")).alias("words"))
             .select("doc_id", "words", F.posexplode(shingles).alias("at", "h"))
             .join(F.broadcast(index), "h"))
    firsts = F.array_distinct(F.transform("offsets", lambda offset: F.greatest(
        F.lit(0), F.least(F.col("at") - offset, F.size("words") - F.col("n_words")))))
    windows = F.transform(firsts, lambda first: F.struct(
        first.alias("first_word"), F.array_join(F.slice("words", first + 1, F.col("n_words")), " ").alias("window")))
    return found.select("doc_id", "item", F.inline(windows))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, similarity, first_word.

    Similarity is twice the shared weight over the sum of both weights, of the
    distinct five-word shingles of the item and of the passage that lies under
    it where the document shares one of its indexed shingles. Pairs from 0.8
    are returned, with the first word of the most similar passage. Case and
    punctuation do not matter. Null texts and items of fewer than five words
    never match. Repeated rows give one result row; other columns are ignored.
    The index is broadcast in slices of a bounded number of rows, one scan for
    each.
    """
    texts = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    named = store(texts.withColumn("item", F.sha2(F.array_join("words", " "), 256)), "benchmark_items")
    items = store(named.dropDuplicates(["item"]).withColumn("n_words", F.size("words"))
                  .withColumn("shingles", F.array_distinct(shingles_of(F.col("words"))))
                  .withColumn("weight", weight_of(F.col("shingles"))), "items")
    index = store(index_of(items), "index")
    slices = 1 + index.count() // BROADCAST_ROWS
    parts = [windows_near(docs, index.where(F.pmod("h", F.lit(slices)) == i)) for i in range(slices)]
    hits = store(reduce(DataFrame.unionByName, parts).distinct(), "windows")

    window_shingles = F.array_distinct(shingles_of(F.split("window", " ")))
    pairs = (hits.select("item", "window").distinct().withColumn("window_shingles", window_shingles)
             .join(items.select("item", "shingles", "weight"), "item"))
    shared = weight_of(F.array_intersect("window_shingles", "shingles"))
    matched = (pairs.withColumn("similarity", 2 * shared / (F.col("weight") + weight_of(F.col("window_shingles"))))
               .where(F.col("similarity") >= MIN_SIMILARITY).select("item", "window", "similarity"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back")))
    return (hits.join(matched, ["item", "window"]).groupBy("doc_id", "item").agg(best.alias("best"))
            .join(named.select("item", "item_id").distinct(), "item")
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word")))
