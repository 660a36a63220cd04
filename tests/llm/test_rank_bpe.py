"""Rank-array BPE against the library that defines the vocabulary format."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mendframe.llm import rank_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made-up odd texts: other scripts, marks, white space of many kinds, special tokens written out, long words.
PARTS = ["a", "the", " ", "  ", "\n", "'s", "'", "<|endoftext|>", "<|end", "é", "漢字", "1", "²", "!?", "　", "\x85", "\x1c", "😀", "𝒜", "xyz" * 100]


def test_ids_and_texts_equal_the_library(path):
    known, library = rank_bpe.vocabulary(path), Tokenizer.from_file(path)
    random.seed(5)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 12))) for _ in range(3000)]
    for text, wanted in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = np.frombuffer(known.encode(text), "<u4")
        assert ids.tolist() == wanted.ids, text
        assert known.decode(ids) == library.decode(wanted.ids, skip_special_tokens=False) == text


def test_every_kind_of_character_is_cut_as_in_the_library(path):
    known, library = rank_bpe.vocabulary(path), Tokenizer.from_file(path)
    texts = [f"a{c}1 {c}.{c}{c} " for c in map(chr, [*range(0x3100), *range(0x3100, 0x110000, 211)]) if not "\ud800" <= c <= "\udfff"]
    for text, wanted in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(known.encode(text), "<u4").tolist() == wanted.ids, text


def test_scanned_array_and_queue_merge_alike(path):
    known = rank_bpe.vocabulary(path)
    random.seed(6)
    for letters in ("ab", "etaoin shrdlu", "aé漢"):
        word = "".join(random.choices(letters, k=700)).encode()
        assert known.merge(word) == known.merge_long(word)
    assert len(known.merge_long(b"x" * 200_000)) < 200_000


def test_broken_bytes_decode_as_in_the_library(path):
    known, library = rank_bpe.vocabulary(path), Tokenizer.from_file(path)
    for ids in ([162], [162, 100, 64], [50256, 0]):
        assert known.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_digests_of_odd_rows(spark, path):
    texts = [None, "", " \n", "one two", "one two", "<|endoftext|> a", "漢字 😀" * 9000]
    rows = [(i, text, "t", "f") for i, text in enumerate(texts)]
    # Extra columns carry names that the operator uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, found string").repartition(3)
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in rank_bpe.round_trip_digests(docs, path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        wanted = (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert tuple(found[i]) == wanted
    decoded = docs.select("text", rank_bpe.decode(rank_bpe.encode(F.col("text"), path), path).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in decoded)
    assert rank_bpe.round_trip_digests(docs.limit(0), path).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        rank_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
