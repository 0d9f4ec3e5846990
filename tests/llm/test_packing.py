"""Packing: the curve visits neighbouring cells, and sequences give back every document's ids."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelens.llm import packing


@pytest.mark.parametrize("dimensions", [2, 3])
def test_curve_visits_every_cell_and_moves_one_step(dimensions):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * dimensions), axis=-1).reshape(-1, dimensions)
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_are_full_or_powers_of_two():
    documents = [(i, np.arange(n)) for i, n in enumerate((3, 70, 1, 0, 16, 9))]
    lengths = [sum(len(p[2]) for p in s) for s in packing.fill_sequences(documents, 16)]
    assert lengths == [16, 16, 16, 16, 16, 16, 2, 1]


def test_plain_words_go_straight_to_the_model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        coder = packing.WordCoder(file.read())
    tokenizer, encoded = coder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, words, **options):
            encoded.extend(words)
            return tokenizer.encode_batch_fast(words, **options)

    coder.tokenizer = Watched()
    text = "Größe### Größe*** und señorita, uncharacteristically déjàvu. x2 ªb µm ÷ ñÿþðæøå don't"
    (ids,) = coder.encode([text])
    assert np.frombuffer(ids, dtype=coder.code).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert set(encoded) == {"###", "***", ",", ".", "x2", "ªb", "µm", "÷", "don't"}


def test_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Tabs\tand odd spaces,  it's  fine.", "É é <|endoftext|>x İ ß ΑΣ", "", "a " * 500, "1234 ...!? ''s"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, path, sequence_tokens=64).toPandas()
    for doc_id, text in enumerate(texts):
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(b, dtype="<u4") for b in own["ids"]]).tolist()
        assert ids == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]
        assert set(own["doc_tokens"]) == {len(ids)}
    by_sequence = pieces.sort_values("offset").groupby("sequence_id")
    assert all((s["length"].cumsum() - s["length"] == s["offset"]).all() for _, s in by_sequence)
    assert all(n & (n - 1) == 0 for n in by_sequence["length"].sum())


def test_words_are_encoded_as_whole_texts_are(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        coder = packing.WordCoder(file.read())
    texts = ["Word, word. WORD; it'S? It's! don'T.. a.b, (x), y).", "J\u030c, E\u0301. \u212a, \u0130! \u03a3\u03a3.", "<|ENDOFTEXT|>. A",
             "<|endoftext|>, B", "3, x3, \u00aa, \u01c5. \u00df!  \n\n ,", "\u00c9t\u00e9, \u0415\u0301.", "", "s, 's, 'S,", "\u0958, \u0958."]
    monkeypatch.setattr(packing, "KNOWN_WORDS", 20)
    for text, found in zip(texts * 3, [ids for _ in range(3) for ids in coder.encode(texts)], strict=True):
        assert np.frombuffer(found, dtype=coder.code).tolist() == coder.ids(text)


def test_tokenizers_that_keep_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with pytest.raises(ValueError, match="white space"):
        packing.WordCoder(definition)
