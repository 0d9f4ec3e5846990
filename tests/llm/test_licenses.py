"""Licence notices in short made-up documents: the right licence and version, once for each passage."""

import random

import numpy as np
import pytest

from pricelens.llm import licenses

KNOWN = [licenses.Notice.of(*n) for n in licenses.NOTICES]
GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
       "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
       "any later version. It comes without any warranty.")
TEXTS = [
    (GNU.format("General", "2"), ["GPL-2.0-or-later"]),
    (GNU.format("General", "3"), ["GPL-3.0-or-later"]),
    (GNU.format("Lesser General", "2.1"), ["LGPL-2.1-or-later"]),
    (GNU.format("Lesser General", "3"), ["LGPL-3.0-or-later"]),
    (GNU.format("Affero General", "3"), ["AGPL-3.0-or-later"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("The tool is licensed under the GNU General Public License, version 2 or later.", ["GPL-2.0-or-later"]),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
]


def test_right_licence_once_for_each_passage(spark):
    docs = spark.createDataFrame([(i, f"Some words before. {t} And after.") for i, (t, _) in enumerate(TEXTS)],
                                 "doc_id long, text string")
    found = [[] for _ in TEXTS]
    for row in licenses.scan_licenses(docs).collect():
        found[row["doc_id"]].append(row["license"])
    assert [sorted(f) for f in found] == [wanted for _, wanted in TEXTS]


@pytest.mark.parametrize("number", range(len(licenses.NOTICES)))
def test_every_notice_is_found_as_its_own_licence(number):
    name, text = licenses.NOTICES[number]
    hashes = licenses.shingle_hashes(licenses.words_of(text))
    rows = licenses.find_notices(hashes, np.array([0, len(hashes)]), KNOWN)
    assert [KNOWN[k].license for _, k, _, _ in rows] == [name]


def exact_rows(words):
    """The best notice of each passage, with the containment of every window worked out."""
    hashes, rows = licenses.shingle_hashes(words), []
    for k, notice in enumerate(KNOWN):
        size, wanted, taken = len(notice.shingles), set(notice.shingles.tolist()), []
        shares = [(len(wanted & set(hashes[at:at + size].tolist())) / len(wanted), -at)
                  for at in range(max(1, len(hashes) - size + 1))]
        for share, at in sorted(shares, reverse=True):
            if share >= licenses.MIN_CONTAINMENT and all(abs(at - other) >= size for other in taken):
                taken.append(at)
                rows.append((0, k, -at, share))
    return {(KNOWN[k].license, at, round(share, 9)) for _, k, at, share in
            licenses.best_of_passages(rows, [len(n.shingles) + licenses.SHINGLE_WORDS - 1 for n in KNOWN])}


def test_cut_notices_in_any_order_equal_exact_containment():
    rng, texts = random.Random(3), [[], [b"one"], [b"a"] * 9]
    for _, notice in licenses.NOTICES:
        words, cut = licenses.words_of(notice), rng.randint(0, 4)
        around = [[b"w%d" % rng.randrange(99) for _ in range(n)] for n in rng.choice([(0, 0), (5, 0), (0, 7), (60, 50)])]
        texts.append(around[0] + words[:len(words) - cut] + around[1])
    expected = {i: exact_rows(words) for i, words in enumerate(texts)}
    assert sum(map(len, expected.values())) > 80
    for _ in range(3):
        order = rng.sample(range(len(texts)), len(texts))
        size, found = rng.choice([1, 7, len(texts)]), {i: set() for i in order}
        for first in range(0, len(order), size):
            batch = order[first:first + size]
            parts = [licenses.shingle_hashes(texts[i]) for i in batch]
            starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            for doc, k, at, share in licenses.find_notices(np.concatenate(parts), starts, KNOWN):
                found[batch[doc]].add((KNOWN[k].license, at, round(float(share), 9)))
        assert found == expected
