"""SimHash groups against comparing all pairs of fingerprints."""

import random

import numpy as np
import xxhash

from pricelens.llm import near_duplicates as nd


def plain_fingerprint(text, size=3):
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def test_fingerprint_matches_the_definition():
    for text in ("", " \n", "One", "one TWO", "ÀB c d à b e", "a b c d e f g " * 50):
        assert nd.fingerprint(text.encode()) == plain_fingerprint(text)


def test_fingerprint_does_not_depend_on_block_size(monkeypatch):
    text = " ".join(str(i) for i in range(1000)).encode()
    whole = nd.fingerprint(text)
    monkeypatch.setattr(nd, "BLOCK_HASHES", 7)
    assert nd.fingerprint(text) == whole


def brute_groups(prints, radius):
    label = {p: p for p in prints}

    def find(p):
        while label[p] != p:
            p = label[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= radius:
                label[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_links_across_shards_join_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(nd, "SHARD_ROWS", 60)
    monkeypatch.setattr(nd, "PIECE_ROWS", 16)
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(10):
            prints.add(base)
            base ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    prints = sorted(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, print long")
    label = {r["a"]: r["label"] for r in nd.smallest_reachable(nd.close_links(nodes, 2)).collect()}
    expected = brute_groups(prints, 2)
    assert {p: prints[label.get(i, i)] for i, p in enumerate(prints)} == expected
