"""Licence notices in documents, retrieved with MinHash and verified by shingle containment.

Texts are read as windows of words, one starting at every word and each as
long as a known notice and inside one document; a document shorter than the
notice is one window. A window becomes a candidate for the notice if one of
their MinHash bands agrees. Candidates count if they hold enough of the
notice's five-word shingles.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pricelens.llm.license_notices import NOTICES

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 8
WORDS_AT_ONCE = 500_000
COLUMNS = "doc_id long, license string, notice int, first_word long, last_word long, containment double"

PUNCTUATION = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


def collision_probability(containment: float, bands: int = BANDS) -> float:
    """Chance that a window holding this share of a notice's shingles becomes a candidate.

    Two sets of one size that share the part c have a Jaccard similarity of
    c / (2 - c), which is the chance that one band, a single minimum, agrees.
    """
    return 1 - (1 - containment / (2 - containment)) ** bands


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(PUNCTUATION).split()


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for the five words from each word on."""
    codes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    count = max(0, len(codes) - SHINGLE_WORDS + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        total = (total ^ codes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def permuted(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The hashes under each band's permutation."""
    for factor in np.random.default_rng(11).integers(1, 1 << 62, BANDS).astype(np.uint64):
        mixed = hashes * (factor << np.uint64(1) | np.uint64(1))
        yield mixed ^ mixed >> np.uint64(32)


@dataclass
class Notice:
    license: str
    shingles: np.ndarray
    minima: list[np.uint64]

    @classmethod
    def of(cls, name: str, text: str) -> Notice:
        shingles = shingle_hashes(words_of(text))
        if not len(shingles):
            raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words: {text!r}")
        return cls(name, shingles, [p.min() for p in permuted(shingles)])


def window_minima(values: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """For each size, the smallest of so many values from each position on, by doubling spans."""
    found, span, current = {}, 1, values
    for size in sizes:
        while 2 * span <= size:
            current = np.minimum(current[:-span], current[span:])
            span *= 2
        count = len(values) - size + 1
        found[size] = np.minimum(current[:count], current[size - span:size - span + count])
    return found


def candidates(hashes: np.ndarray, starts: np.ndarray, notices: list[Notice]) -> list[np.ndarray]:
    """For each notice, the positions of windows that agree with it in some band.

    ``starts`` holds the borders of the joined documents: no window crosses one.
    """
    lengths = np.diff(starts)
    filled = np.flatnonzero(lengths)
    sizes = sorted({len(n.shingles) for n in notices if len(n.shingles) <= len(hashes)})
    hits: list[list[np.ndarray]] = [[] for _ in notices]
    for band, values in enumerate(permuted(hashes)):
        minima = window_minima(values, sizes)
        whole = np.minimum.reduceat(values, starts[filled]) if len(filled) else values
        for k, notice in enumerate(notices):
            size, wanted = len(notice.shingles), notice.minima[band]
            if size in minima:
                at = np.flatnonzero(minima[size] == wanted)
                hits[k].append(at[at + size <= starts[np.searchsorted(starts, at, side="right")]])
            hits[k].append(starts[filled[(whole == wanted) & (lengths[filled] < size)]])
    return [np.unique(np.concatenate(h)).astype(np.int64) for h in hits]


def find_notices(hashes: np.ndarray, starts: np.ndarray, notices: list[Notice]) -> list[tuple]:
    """(document, notice, first shingle in it, containment) over joined documents: the best notice of each passage."""
    rows = []
    for k, (notice, positions) in enumerate(zip(notices, candidates(hashes, starts, notices), strict=True)):
        size, wanted = len(notice.shingles), np.unique(notice.shingles)
        scored = []
        for at in positions.tolist():
            doc = int(np.searchsorted(starts, at, side="right")) - 1
            window = hashes[at:min(at + size, int(starts[doc + 1]))]
            share = np.isin(wanted, window).mean()
            if share >= MIN_CONTAINMENT:
                scored.append((-share, doc, at))
        taken: set[tuple[int, int]] = set()
        for share, doc, at in sorted(scored):
            if not any((doc, near) in taken for near in range(at - size + 1, at + size)):
                taken.add((doc, at))
                rows.append((doc, k, at - int(starts[doc]), -share))
    return best_of_passages(rows, [len(n.shingles) + SHINGLE_WORDS - 1 for n in notices])


def best_of_passages(rows: list[tuple], words: list[int]) -> list[tuple]:
    """Of notices that share over half the words of the shorter one, the one with the highest containment.

    The longer notice is kept where two are held alike, as it says more.
    """
    kept: dict[int, list[tuple]] = {}
    for row in sorted(rows, key=lambda r: (-r[3], -words[r[1]], r[1], r[2])):
        doc, k, at, _ = row
        others = kept.setdefault(doc, [])
        if all(2 * (min(at + words[k], first + words[other]) - max(at, first)) <= min(words[k], words[other])
               for _, other, first, _ in others):
            others.append(row)
    return [row for rows_of_doc in kept.values() for row in rows_of_doc]


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row per passage of a document that states a licence, with the notice it resembles most.

    Columns: doc_id, license, notice (its number in ``notices``), first_word,
    last_word and containment, the share of the notice's shingles in the
    passage, 0.8 or more. The passage ends with the document if the notice is
    longer than that. Null, empty and very short texts give no rows; the
    occurrences of repeated rows are returned for each. Other columns are
    ignored.
    """
    known = [Notice.of(name, text) for name, text in notices]

    def found_in(ids: list, parts: list[np.ndarray]) -> pd.DataFrame:
        starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        rows = [(ids[doc], known[k].license, k, first,
                 min(first + len(known[k].shingles), len(parts[doc])) + SHINGLE_WORDS - 2, share)
                for doc, k, first, share in find_notices(np.concatenate(parts), starts, known)]
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")])
        return frame.astype({"doc_id": "Int64"})

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, parts, total = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id if pd.notna(doc_id) else None)
                parts.append(shingle_hashes(words_of(text)))
                total += len(parts[-1])
                if total >= WORDS_AT_ONCE:
                    yield found_in(ids, parts)
                    ids, parts, total = [], [], 0
            if parts:
                yield found_in(ids, parts)

    return docs.select("doc_id", "text").mapInPandas(scan, COLUMNS)
