"""Token ids and decoded texts against the tokenizer library that defines them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayline.llm import byte_bpe, queries

# Texts made up for the test.
TEXTS = [
    None, "", " ", "plain words", "it's 12,345  dogs\n\n\tand 東京 🙂 naïve", "<|endoftext|>", "one<|endoftext|> two <|endoftext",
    "x" * 3000, "ab" * 5000 + " end", " " * 900 + "y", "é​  z", "plain words",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.ByteBpe:
    with open(queries.tokenizer_file(), encoding="utf-8") as f:
        return byte_bpe.ByteBpe(f.read())


def test_columns_match_the_library(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "ids long, text string")
    file = queries.tokenizer_file()
    coded = docs.withColumn("_t", byte_bpe.token_ids(F.col("text"), file)).withColumn("back", byte_bpe.text_of_tokens(F.col("_t"), file))
    for row in coded.collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["_t"], "<u4").tolist() == expected
        assert row.back == library.decode(expected, skip_special_tokens=False) == (row.text or "")
    empty = docs.where("false")
    assert empty.select(byte_bpe.token_ids(F.col("text"), file)).collect() == []


def test_random_texts_match_the_library(vocabulary, library):
    rng = random.Random(3)
    pieces = ["a", "b", "th", "ing", " ", "  ", "\n", "'s", "'LL", "7", "é", "東", "🙂", "...", "\x1c", "\x85", "<|endoftext|>"]
    for _ in range(1500):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(50)))
        assert np.frombuffer(vocabulary.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_words_join_like_short_ones(vocabulary):
    rng = random.Random(4)
    for _ in range(200):
        parts = [vocabulary.byte_ids[rng.choice(b"abcdethinos")] for _ in range(rng.randrange(1, 300))]
        assert vocabulary.short_word(list(parts)) == vocabulary.long_word(list(parts))


def test_sections_change_nothing(vocabulary, monkeypatch):
    text = "some words, and  more\n\n words 東京 " * 50
    whole = vocabulary.encode(text)
    monkeypatch.setattr(byte_bpe, "SECTION", 7)
    assert vocabulary.encode(text) == whole and vocabulary.decode(whole) == text


def test_broken_and_unknown_ids_decode(vocabulary):
    broken = vocabulary.byte_ids[0xE6].to_bytes(4, "little") + (10**6).to_bytes(4, "little")
    assert vocabulary.decode(broken) == "�"


def test_round_trip_of_a_folder(spark, odd_dir, library):
    found = {r.doc_id: r for r in queries.token_round_trip(spark, odd_dir).collect()}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    assert len(found) == len(docs)
    for doc in docs:
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids, "<u4")
        row, digest = found[doc.doc_id], lambda b: hashlib.sha256(b).hexdigest()
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(ids.tobytes()))
        assert row.decoded_sha256 == digest((doc.text or "").encode())
