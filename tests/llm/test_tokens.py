"""Packing plans and token ids.  All texts are made up for the tests."""

import collections
import random

import pytest
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.tokens import ByteEncoder


def test_exact_fills_never_cost_a_sequence():
    r = random.Random(7)
    for pieces in (50, 400, 3000):
        for most in (64, 40, 200):
            counts = collections.Counter(min(256, int(r.expovariate(1 / most)) + 1) for _ in range(pieces))
            best_fit = sum(times for times, _ in packing._plan(counts, 256, 0))
            assert sum(times for times, _ in packing.packing_plan(counts, 256)) <= best_fit


def test_ids_equal_those_of_the_tokenizer_file():
    tokenizer, encoder = Tokenizer.from_file(packing.standard_tokenizer()), ByteEncoder.of(packing.standard_tokenizer())
    r = random.Random(5)
    letters = "aB's  \n\t\r1é 　ñ.!?—😀‍漢\x00\x1c"
    texts = ["".join(r.choice(letters) for _ in range(r.randrange(60))) for _ in range(500)]
    for text in [*texts, "a<|endoftext|> b", ""]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert b"".join(encoder.bytes[i] for i in encoder.encode_plain("é<|endoftext|>")).decode() == "é<|endoftext|>"


def test_other_tokenizer_files_are_refused():
    with pytest.raises(ValueError):
        ByteEncoder(packing.standard_tokenizer().replace("byte_bpe_50k", "word_bpe_49k"))


def test_packing_keeps_large_and_missing_ids(spark):
    docs = spark.createDataFrame([(2**60 + 1, "a"), (None, "b"), (5, "c"), (5, "c")], "doc_id long, text string")
    got = packing.pack_documents(docs, packing.standard_tokenizer(), size=8)
    assert sorted((r["doc_id"] or 0 for r in got.collect())) == [0, 5, 5, 2**60 + 1]
    assert packing.pack_documents(docs.limit(0), packing.standard_tokenizer()).count() == 0
