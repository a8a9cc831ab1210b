"""The byte-level codec against the tokenizer's own library, on made-up and odd texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kestrel.llm import word_codes
from kestrel.llm.byte_pairs import ByteVocabulary, encode_bytes, unknown_letters

PARTS = ["ab", "aaa", " ", "  ", "\n", "the", "ing", "é", "日本", "😀", "1", "12", "_", "-", "'s", "'LL", " ", "\x1c", "\u0085",
         "՘", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(count):
    rng = random.Random(7)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(count)]
    letters = ["".join(rng.choices("etaoin shr", k=60)) for _ in range(count)]
    return ["", " ", "a" * 20000, " " * 5000 + "x", every, *mixed, *letters, *["".join(rng.choices(every, k=20)) for _ in range(count)]]


def test_ids_and_texts_equal_the_library(spark, definition, monkeypatch):
    monkeypatch.setattr(word_codes, "KEPT_BYTES", 1 << 16)
    library = Tokenizer.from_file(definition)
    texts = [*odd_texts(700), None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, "again", "again"])], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in encode_bytes(docs, "doc_id", "text", definition).collect()}
    assert len(got) == len(texts) + 2
    for i, want in enumerate(library.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert got[i].ids == want.ids and got[i].n_tokens == len(want.ids)
        assert got[i].decoded == (texts[i] or "") == library.decode(want.ids, skip_special_tokens=False)
    assert encode_bytes(docs.limit(0), "doc_id", "text", definition).count() == 0


def test_backtracking_equals_plain_merging(definition):
    with open(definition, encoding="utf-8") as file:
        text = file.read()
    vocabulary = ByteVocabulary(text, unknown_letters(Tokenizer.from_str(text)))
    rng = random.Random(3)

    def merged(word):
        parts = [vocabulary.ids[c] for c in word]
        while ranks := [(r, i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := vocabulary.merges.get(a << 32 | b)) is not None]:
            at = min(ranks)[1]
            parts[at:at + 2] = [vocabulary.ids[vocabulary.text[parts[at]] + vocabulary.text[parts[at + 1]]]]
        return parts

    for _ in range(3000):
        word = "".join(rng.choices(rng.choice(["ab", "etaoinshr", "\xe3\x81\x82\x80", "0 -_a"]), k=rng.randint(1, 40)))
        assert vocabulary.encode(word) == merged(word)


def test_ids_that_end_inside_a_character(definition):
    with open(definition, encoding="utf-8") as file:
        vocabulary = ByteVocabulary(file.read())
    ids = vocabulary.encode("é".encode().decode("latin-1")) + vocabulary.encode("\xe3")
    assert vocabulary.decode(pa.array(ids, pa.int32()), np.array([0, len(ids) - 1, len(ids)])).to_pylist() == ["é", "�"]
