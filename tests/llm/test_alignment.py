"""Token alignment against whole-text tokenizing and a search of all pairs of ends."""

import os
import random
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import alignment

LETTERS = alignment.byte_alphabet()


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_common_ends_equal_all_pairs():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (sorted(rng.sample(range(60), rng.randrange(40))) for _ in range(2))
        assert alignment.common_ends(a, b) == [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x == y]


def by_hand(text, first, second):
    """Tokens of the whole text at once: (ids, ends) of both sides, or None."""
    if not text:
        return None
    encoded = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(map(LETTERS.__getitem__, t))) for i, t in zip(encoded.ids, encoded.tokens)]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
          else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return None
    return a, b


def test_equals_whole_texts(spark, files):
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    rng = random.Random(5)
    letters = "  \n\t\r aeés'1²,.漢ß́"
    # Made-up texts for the test: odd white space, marks, special tokens as plain text.
    texts = ["The cat sat, uncharacteristically.", "", None, " ", "\n", "a<|endoftext|>b </s> <0x41>", "x ▁ y",
             "naïve\x00 text", "word " * 3000, *["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(150)]]
    texts += texts[:5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit("x"))
    got = {r["doc_id"]: r for r in alignment.align_tokens(docs, alignment.Vocabularies.read(*files)).collect()}
    assert len(got) == len(texts)

    links, shown = defaultdict(list), {}
    for d, text in enumerate(texts):
        sides = by_hand(text, first, second)
        if sides is None:
            assert tuple(got[d])[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        ends = []
        for side in sides:
            at, end_of = 0, {}
            for k, (i, token) in enumerate(side):
                at += len(token)
                end_of[at] = k
            ends.append(end_of)
        parts, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            next_i, next_j = ends[0][end] + 1, ends[1][end] + 1
            parts.append(",".join(str(x) for x, _ in sides[0][i:next_i]) + "|" + ",".join(str(x) for x, _ in sides[1][j:next_j]))
            links[d].append((sides[0][next_i - 1][0], sides[1][next_j - 1][0]))
            i, j = next_i, next_j
        shown[d] = len(sides[0]), len(sides[1]), sha256(";".join(parts).encode()).hexdigest()
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(shown) > 100
    for d, (n_a, n_b, digest) in shown.items():
        n = len(links[d])
        assert tuple(got[d]) == (d, n_a, n_b, n, n, sum(counts[p] == best[p[1]] for p in links[d]),
                                 sum(counts[p] for p in links[d]), digest)


def test_empty_table(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(none, alignment.Vocabularies.read(*files)).count() == 0


def test_remembered_stretches_need_little_memory(files):
    aligner = alignment.Vocabularies.read(*files).aligner
    rng = random.Random(7)
    words = {"".join(rng.choices("etaoinshr", k=9)) for _ in range(20_000)}
    tracemalloc.start()
    aligner.align([" ".join(words)])
    used, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert used / len(words) * alignment.REMEMBERED < 120_000_000
