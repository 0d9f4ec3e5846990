"""Benchmark passages in documents against exact weighted similarity of all aligned windows."""

import random
import re

from pricelens.llm import decontaminate


def weighted(words):
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def similarity(a, b):
    total = sum(map(len, a)) + sum(map(len, b))
    return 2 * sum(map(len, a & b)) / total if total else 0


def brute(docs, items):
    found = {}
    for doc, text in docs:
        words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
        for item, passage in items:
            wanted = [w for w in re.split(r"[\W_]+", passage.lower()) if w]
            last = max(0, len(words) - len(wanted))
            windows = {min(max(0, i - j), last) for j in range(len(wanted) - 4) for i in range(len(words) - 4)
                       if wanted[j:j + 5] == words[i:i + 5]}
            best = max((similarity(weighted(wanted), weighted(words[i:i + len(wanted)])) for i in windows), default=0)
            if best >= 0.8:
                found[doc, item] = round(best, 9)
    return found


def test_exact_and_changed_passages(spark):
    rng = random.Random(1)
    def text(n): return [rng.choice("abcdefghijklmnop") * rng.randint(1, 6) + rng.choice("xyz") for _ in range(n)]
    items = [(i, text(rng.randint(12, 50))) for i in range(20)]
    docs = []
    for doc in range(60):
        passage = list(items[doc % 20][1])
        for _ in range(doc // 20):
            passage[rng.randrange(len(passage))] = "changed"
        docs.append((doc, ", ".join([*text(rng.randint(0, 80)), *passage, *text(rng.randint(0, 80))]).title()))
    items = [(i, " ".join(words) + ".") for i, words in items]
    rows = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in rows}
    expected = brute(docs, items)
    assert len(expected) > 25 and found == expected


def test_documents_shorter_than_the_item(spark):
    words = [f"{chr(97 + i % 26)}word{i}" for i in range(40)]
    docs = [(1, " ".join(words[:37]) + "."), (2, "(" + " ".join(words[3:]) + ")"), (3, " ".join(words[:20])),
            (4, " ".join(words[:37] + ["other"] * 9)), (5, " ".join(words[1:-1]))]
    items = [(1, " ".join(words)), (2, " ".join(words[:37]))]
    rows = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in rows}
    assert {(1, 1), (2, 1), (5, 1)} <= set(found) and found == brute(docs, items)


def test_items_with_repeated_phrases(spark):
    rng = random.Random(4)
    def text(n): return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]
    items, docs = [], []
    for i in range(60):
        phrase = text(7)
        item = [*phrase, *text(12), *phrase, *text(9), *phrase, *text(rng.randint(3, 20))]
        changed = list(item)
        changed[rng.choice([0, len(item) - 1])] = "changed"
        items.append((i, " ".join(item)))
        docs.append((i, " ".join([*text(rng.randint(0, 30)), *changed, *text(rng.randint(0, 30))])))
    rows = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in rows}
    # Another shared shingle than the indexed ones can lay the item over a passage that is a little more similar.
    best = brute(docs, items)
    assert {(i, i) for i in range(60)} <= set(found) == set(best)
    assert all(best[pair] - 0.01 < share <= best[pair] for pair, share in found.items())


def test_index_in_slices_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "so the quick brown fox jumps over the lazy dog again")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "The quick brown fox jumps over the lazy dog")], "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 1)
    assert [tuple(r) for r in decontaminate.contaminated(docs, items).collect()] == [(1, 1, 1.0, 1)]
