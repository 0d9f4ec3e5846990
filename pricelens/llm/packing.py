"""Packing documents into training sequences along a space-filling curve.

Each document's token ids are hashed into a count vector, projected to three
dimensions and given the key of its cell on a Hilbert curve. Documents are
range-sorted by that key, and neighbours along the curve share sequences. A
document is cut where a sequence is full; what is left at the end of a
partition goes into sequences whose lengths are powers of two. No sequence
needs padding.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricelens.session import store

SEQUENCE_TOKENS = 4096
END_ID = 2
BUCKETS, DIMENSIONS, BITS = 256, 3, 10
KNOWN_WORDS = 750_000
TEXTS_AT_ONCE = 1000
#: Marks that can end a word. An apostrophe can belong to what follows it.
END_MARKS = string.punctuation.replace("'", "")
SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")
#: How byte-level models write these letters.
BYTE_LETTERS = {code: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
                for code in range(ord("ß"), ord("ÿ") + 1)} | {code: chr(code) for code in range(128)}
SAMPLE_WORDS = ("a", "some", "words", "uncharacteristically", "größe", "àéîõüÿ", "señor")


class WordCoder:
    """Token ids of texts, as bytes of 32-bit or 16-bit numbers.

    A text's ids are those of its words in turn, so each distinct word is
    encoded once and remembered. That holds only for tokenizers that drop
    white space; others raise an error. Where the tokenizer ignores case and
    parts letters from punctuation, ``Word...`` needs no encoding beside
    ``word`` and ``...``. Where it hands small Latin letters to its model as they
    are, byte by byte, words of them skip its other steps.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        if self.ids("some words\n here") != self.ids("some") + self.ids("words") + self.ids("here"):
            raise ValueError("this tokenizer does not drop white space, so its words cannot be encoded one by one")
        self.model = self.tokenizer.model
        self.keeps_letters = all(self.letter_ids(w) == array(self.code, self.ids(w)).tobytes() for w in SAMPLE_WORDS)
        self.ignores_case = self.ids("Any WORD") == self.ids("any word")
        self.parts_marks = all(self.ids(f"word{m}") == self.ids("word") + self.ids(m) for m in (*END_MARKS, END_MARKS))

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def letter_ids(self, word: str) -> bytes:
        """Ids of a word of small letters, straight from the tokenizer's model."""
        found = self.model.tokenize(word if word.isascii() else word.translate(BYTE_LETTERS))
        return array(self.code, [token.id for token in found]).tobytes()

    def words_of(self, text: str) -> list[str]:
        if self.ignores_case:
            data = text.encode()
            # Capitals matter in special tokens, and before the accents U+0300 to U+037F that can join them.
            if not any(part in data for part in (b"<|", b"\xcc", b"\xcd")):
                text = data.lower().decode()
        return text.replace("\n", " ").split(" ")

    def unknown(self, words: set[str]) -> set[str]:
        """The words not remembered; those last used before the memory was renewed are taken over."""
        again = self.before.keys() & words
        self.known.update((word, self.before[word]) for word in again)
        return words - again

    def learn(self, words: set[str]) -> None:
        words = self.unknown(words)
        # Some letters turn into a letter and an accent, which would join the mark.
        marked = {}
        for word in words if self.parts_marks else ():
            letters = word.rstrip(END_MARKS)
            # Some letters turn into a letter and an accent, which would join the mark.
            if len(letters) < len(word) and unicodedata.normalize("NFC", letters).lower().isalpha():
                marked[word] = letters, word[len(letters):]
        parts = set(chain.from_iterable(marked.values()))
        new = list((words - marked.keys()) | self.unknown(parts.difference(self.known)))
        if self.keeps_letters:
            plain = set(filter(SMALL_LETTERS.fullmatch, new))
            self.known.update(zip(plain, map(self.letter_ids, plain), strict=True))
            new = [word for word in new if word not in plain]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[word] = array(self.code, found.ids).tobytes()
        for word, (letters, marks) in marked.items():
            self.known[word] = self.known[letters] + self.known[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.words_of(text) for text in texts]
        if len(self.known) > KNOWN_WORDS // 2:
            self.before, self.known = self.known, {}
        self.learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def coder_for(definition: str) -> WordCoder:
    """One coder for each worker process, so that tasks share the words already seen."""
    return WordCoder(definition)


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates (Skilling, 2004).

    Coordinates are undone from the coarsest bit down (each set bit mirrors
    the finer ones, each clear bit swaps them with the first axis), then
    Gray-decoded and interleaved.
    """
    axes = [column.copy() for column in cells.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for i, axis in enumerate(axes):
            is_set = (axis >> bit) & 1 == 1
            swap = np.where(is_set, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(is_set, finer, swap)
            if i:
                axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ flips) >> bit) & 1
    return key


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert key of each document's hashed token counts, projected to a few dimensions."""
    projection = np.random.default_rng(7).normal(size=(BUCKETS, DIMENSIONS))
    counts = np.array([np.bincount((ids * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS)
                       for ids in documents], dtype=float).reshape(-1, BUCKETS)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    spread = 1 / (1 + np.exp(-1.7 * counts @ projection))
    return hilbert_key(np.minimum(spread * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS)


def encode_documents(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """(doc_id, curve_key, ids): token ids as little-endian bytes, ``end_id`` last."""

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = coder_for(definition)
        end = array(coder.code, [end_id]).tobytes()
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                ids = [found + end for found in coder.encode([t or "" for t in part["text"]])]
                keys = curve_keys([np.frombuffer(x, dtype=coder.code).astype(np.uint32) for x in ids])
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "curve_key": keys, "ids": ids})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, curve_key long, ids binary")


def fill_sequences(documents: Iterable[tuple[object, np.ndarray]], size: int) -> Iterator[list[tuple]]:
    """Full sequences of ``size`` ids as lists of (doc_id, start, ids, doc_tokens); power-of-two rests last."""
    pieces, room = [], size
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            part = ids[start:start + room]
            pieces.append((doc_id, start, part, len(ids)))
            start, room = start + len(part), room - len(part)
            if not room:
                yield pieces
                pieces, room = [], size
    left = size - room
    while left:
        wanted = 1 << (left.bit_length() - 1)
        left -= wanted
        sequence = []
        while wanted:
            doc_id, start, part, total = pieces.pop(0)
            sequence.append((doc_id, start, part[:wanted], total))
            if len(part) > wanted:
                pieces.insert(0, (doc_id, start + wanted, part[wanted:], total))
            wanted -= min(wanted, len(part))
        yield sequence


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens (with ``end_id``),
    sequence_id and offset in the sequence. ``sequence_tokens`` is a power of
    two. Null and empty texts consist of ``end_id`` alone. Repeated rows are
    packed each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    code = "H" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "I"
    encoded = store(encode_documents(docs, definition, end_id), "tokens")

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        documents = ((doc_id if pd.notna(doc_id) else None, np.frombuffer(ids, dtype=code))
                     for batch in batches for doc_id, ids in zip(batch["doc_id"], batch["ids"], strict=True))
        rows = []
        for number, sequence in enumerate(fill_sequences(documents, sequence_tokens)):
            offset = 0
            for doc_id, start, ids, total in sequence:
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, first + number, offset))
                offset += len(ids)
            if len(rows) >= TEXTS_AT_ONCE:
                yield as_frame(rows)
                rows = []
        yield as_frame(rows)

    return (encoded.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
            .select("doc_id", "ids").mapInPandas(pack, PIECES))


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def as_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[field.split()[0] for field in PIECES.split(", ")])
    return frame.astype({"doc_id": "Int64"})


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
