"""How the tokens of two tokenizers line up in every text.

Both vocabularies cut the same bytes. Where a token of each ends at the same
place, a group of both ends. Common ends are found by a galloping search: for
each end of one list the other is searched in steps that double, then by
halves. Texts are aligned in stretches that no token of either vocabulary
crosses; new ones are aligned many at a time, and workers remember them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from hashlib import sha256
from itertools import chain, compress, count, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.session import store

#: Stretches that a worker remembers; all workers of an executor share its memory.
REMEMBERED = 300_000
TEXTS_AT_ONCE = 200
ALIGNED = ["row", "doc_id", "n_a", "n_b", "groups_sha256", "links"]
SPACE_MARK = "▁"
#: How the byte-level vocabulary's tokenizer cuts words before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A token of either vocabulary never holds other characters before a space or a line break.
STRETCHES, ODD_SPACE = re.compile(r"[ \n]*[^ \n]+|[ \n]+"), re.compile(r"[^\S \n]")
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")


def first_from(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Index of the first end at or after each wanted one, from its start on, in doubling steps and then by halves."""
    ends = np.append(ends, np.iinfo(np.int64).max)
    low = high = start
    step = 1
    while (before := ends[high] < wanted).any():
        low, high = np.where(before, high + 1, low), np.where(before, np.minimum(high + step, len(ends) - 1), high)
        step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        before = ends[middle] < wanted
        low, high = np.where(before, middle + 1, low), np.where(before, high, middle)
    return low


def common_ends(a: Sequence[int], b: Sequence[int], start: Sequence[int] | None = None) -> list[tuple[int, int]]:
    """Index pairs (i, j) with ``a[i] == b[j]``, for strictly ascending ends; j is sought from ``start[i]`` on."""
    a, b = np.asarray(a, dtype=np.int64), np.asarray(b, dtype=np.int64)
    j = first_from(b, a, np.zeros(len(a), dtype=np.int64) if start is None else np.asarray(start))
    i = np.flatnonzero(np.append(b, -1)[j] == a)
    return list(zip(i.tolist(), j[i].tolist(), strict=True))


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {**{chr(b): b for b in shown}, **{chr(256 + i): b for i, b in enumerate(others)}}


class Vocabularies:
    """Both vocabularies, from the bytes of their files; opened once in every process."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.byte_level, self.pieces = byte_level, pieces

    @classmethod
    def read(cls, byte_level_file: str, pieces_file: str) -> Vocabularies:
        with open(byte_level_file, "rb") as first, open(pieces_file, "rb") as second:
            return cls(first.read(), second.read())

    def __reduce__(self):
        return Vocabularies, (self.byte_level, self.pieces)

    @cached_property
    def aligner(self) -> Aligner:
        return Aligner(self)


class Aligner:
    """Aligns texts in one worker process and remembers frequent stretches."""

    def __init__(self, vocabularies: Vocabularies):
        letters = byte_alphabet()
        tokenizer = Tokenizer.from_str(vocabularies.byte_level.decode())
        special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in tokenizer.get_vocab().items()
                 if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = {i: token for token, i in ranks.items()}
        self.second = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))]
        self.first_sizes = np.array([len(self.first_bytes.get(i, b"")) for i in range(max(self.first_bytes) + 1)])
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        self.space = self.second.piece_to_id(SPACE_MARK)
        # A token's code is even within a group and odd at its end; the second vocabulary's codes follow the first's.
        self.second_codes = 2 * len(self.first_sizes)
        self.shown = [b"%d%c" % (i, mark) for i in range(self.second_codes // 2) for mark in b",|"]
        self.shown += [b"%d%c" % (i, mark) for i in range(len(self.second_bytes)) for mark in b",;"]
        self.forget()

    def forget(self) -> None:
        """Start anew, with number 0 for all stretches that a vocabulary does not give back."""
        self.numbers: dict[str, int] = {}
        self.codes, self.bounds = array("i"), array("q", [0, 0])

    def second_ids(self, stretches: list[str]) -> list[list[int]]:
        """Pieces of stretches as they are within a text: the tokenizer itself puts a space before what it is given."""
        found = self.second.encode([s.removeprefix(" ") for s in stretches], num_threads=1)
        return [ids or [self.space] if s.startswith(" ") else ids[1:] for s, ids in zip(stretches, found, strict=True)]

    def given_back(self, a: Iterable[int], b: Iterable[int], text: str) -> bool:
        """Whether the tokens of both sides join to the text's bytes."""
        return (b"".join(map(self.first_bytes.__getitem__, a)) == text.encode()
                == b"".join(map(self.second_bytes.__getitem__, b)))

    def learn(self, stretches: list[str]) -> None:
        """Remember the codes of new stretches: of each group, the first vocabulary's tokens and then the second's."""
        a, b = list(map(self.first.encode_ordinary, stretches)), self.second_ids(stretches)
        if not self.given_back(chain.from_iterable(a), chain.from_iterable(b), "".join(stretches)):
            self.numbers.update(dict.fromkeys(stretches, 0))
            same = list(map(self.given_back, a, b, stretches))
            stretches, a, b = (list(compress(side, same)) for side in (stretches, a, b))
        if not stretches:
            return
        self.numbers.update(zip(stretches, count(len(self.bounds) - 1)))
        a_sizes, b_sizes = (np.fromiter(map(len, side), np.int64, len(side)) for side in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        start = np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
        i, j = np.array(common_ends(a_ends, b_ends, start)).T
        a_last, b_last = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        a_last[i] = b_last[j] = 1
        codes = np.empty(len(a) + len(b), dtype=np.int32)
        codes[np.arange(len(a)) + np.append(0, j + 1)[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        codes[np.arange(len(b)) + (i + 1)[np.cumsum(b_last) - b_last]] = self.second_codes + 2 * b + b_last
        self.bounds.frombytes((len(self.codes) + np.cumsum(a_sizes + b_sizes)).tobytes())
        self.codes.frombytes(codes.tobytes())

    def stretches(self, text: str | None) -> list[str]:
        if not text or SPACE_MARK in text:
            return []
        text = " " + text
        return BOUNDARY.split(text) if ODD_SPACE.search(text) else STRETCHES.findall(text)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text: its tokens under both vocabularies, digest of the groups, pairs of tokens that end together."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        split = list(map(self.stretches, texts))
        self.learn(list(set().union(*split).difference(self.numbers)))
        found = [list(map(self.numbers.__getitem__, stretches)) for stretches in split]
        found = [[] if 0 in numbers else numbers for numbers in found]
        numbers = np.fromiter(chain.from_iterable(found), np.int64)
        bounds = np.frombuffer(self.bounds, dtype=np.int64)
        sizes = bounds[numbers + 1] - bounds[numbers]
        ends = np.append(0, np.cumsum(sizes))
        codes = np.frombuffer(self.codes, dtype=np.int32)[np.arange(ends[-1]) + np.repeat(bounds[numbers] - ends[:-1], sizes)]
        ends = ends[np.cumsum([0, *map(len, found)])]

        is_first, is_last = codes < self.second_codes, codes % 2 == 1
        n_first, n_links = (np.append(0, np.cumsum(chosen))[ends] for chosen in (is_first, is_first & is_last))
        a, b = codes[is_first & is_last].astype(np.int64), codes[~is_first & is_last].astype(np.int64)
        shown = [b"".join(map(self.shown.__getitem__, codes[x:y].tolist())) for x, y in pairwise(ends)]
        return [pa.array(np.diff(n_first)), pa.array(np.diff(ends - n_first)),
                pa.array([sha256(groups[:-1]).hexdigest() if groups else "" for groups in shown], pa.string()),
                pa.ListArray.from_arrays(n_links.astype(np.int32), a // 2 << 32 | (b - self.second_codes) // 2)]


def align_tokens(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """One row per document: how its tokens under both vocabularies line up, and how usual its links are.

    The first vocabulary is byte-level, the second one of pieces that puts a
    space before a text, so both see a space and the text. A link is a pair of
    tokens, one of each, that end at the same byte. Columns: doc_id; n_a and
    n_b (tokens); n_groups; n_links; n_best (links whose pair is linked as
    often in the whole corpus as any pair with the same second token);
    count_sum (over links, how often their pair is linked); groups_sha256
    (digest of ``a1,a2|b1;a3|b2``, the ids of each group). Texts that are null,
    empty or that a vocabulary does not give back byte by byte have no tokens:
    zeros, and an empty digest. Repeated rows count each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = shared.value.aligner.align(part.column("text").to_pylist())
                rows = pa.array(np.arange(row, row + part.num_rows))
                yield pa.RecordBatch.from_arrays([rows, part.column("doc_id"), *found], names=ALIGNED)
                row += part.num_rows

    aligned = store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "row long, doc_id long, n_a long, n_b long, groups_sha256 string, links array<long>"), "aligned")
    links = aligned.select("row", F.explode("links").alias("pair"))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    pairs = links.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    most = F.max("n").over(Window.partitionBy(second))
    pairs = store(pairs.select("pair", "n", (F.col("n") == most).alias("is_best")), "pairs")
    usual = (links.join(pairs, "pair").groupBy("row")
             .agg(F.count_if("is_best").alias("n_best"), F.sum("n").alias("count_sum")))
    n_links = F.size("links").cast("long")
    return aligned.join(usual, "row", "left").select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256")
