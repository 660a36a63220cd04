"""Corpus operators on small rows made up here, compared with brute force, libraries or round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from mendframe.llm import byte_bpe, licenses, lm_score, packing, quality, simhash, token_counts, url_filter, vector_search

# Odd texts: null, empty, blanks only, one word, repeats, marks, other scripts, a long one.
ODD = [None, "", "  \n", "one", "one", "It's a\n\ntest, isn't  it?", "İ ß 漢字 😀\u0085x", "<|endoftext|> a </s>", "a b c " * 3000]
SCHEMA = "doc_id long, text string, lang string, _rules string, quality string, length string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, None, "r", "q", "l") for i, text in enumerate(ODD)], SCHEMA).repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_license_places_and_spans(spark):
    text = "Mit License. x\nReleased under the MIT License. Licensed under the Apache License, Version 2.0."
    found = by_id(licenses.scan_licenses(spark.createDataFrame([(1, text), (2, None), (3, "a licence of the mit")], "doc_id long, text string")))
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (3, 0, 11, "apache,mit")
    assert found[1].labels == "apache,mit" and found[1].score == 1.0
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].labels, found[2].score) == (0, 0, None, "", 0.0)
    assert found[3].labels == ""
    repeated = licenses.scan_text(b"x mit license " * 50_000, licenses._automaton())
    assert repeated[1:4] == (50_000, 1, 149_998)


def test_license_automaton_finds_every_long_template_passage():
    automaton = licenses._automaton()
    random.seed(1)
    for label, template in licenses.TEMPLATES:
        words = template.encode().translate(licenses.TO_WORDS).split()
        start = random.randrange(len(words) - 2)
        passage = words[start : start + random.randint(3, len(words) - start)]
        found = automaton.matches([automaton.ids[w] for w in passage], 0)
        assert any(n == len(passage) and automaton.labels[t] == label for t, _, _, n in found)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Mozilla Public License, Version 2.0.", "mpl"),
        ("Licensed under CC BY 4.0.", "cc-by"),
        ("Licensed under the GNU Lesser General Public License, version 3.", "gpl,lgpl"),
        ("Licensed under the Invented License, Version 2.0.", ""),
        ("Neither the name of Foo nor the names of its contributors may be used to endorse or promote products derived "
         "from this software without specific prior written permission.", "bsd"),
    ],
)
def test_license_notices_are_told_by_name_or_own_words(text, labels):
    assert licenses.scan_text(text.encode(), licenses._automaton())[5] == labels


def test_whole_license_texts_get_their_own_label_and_those_of_phrases():
    for name in licenses.TEXTS:
        found = licenses.scan_text(f"Some words before. {licenses.license_text(name)}".encode(), licenses._automaton())
        # Phrases count wherever they stand, also within another licence's text.
        own = {name.split("-")[0], *filter(None, found[4].split(","))}
        assert (name, found[5], found[6]) == (name, ",".join(sorted(own)), 1.0)


@pytest.mark.parametrize("hot_rows", [1, 100_000])
def test_url_rules_longest_wins(spark, hot_rows):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, verdict string")
    urls = ["http://A.Example.NET/en/1?q", "http://example.net/fr/", "http://net", "http://xnet/", None, "no scheme", "http://example.net/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("own"))
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, hot_rows).collect()}
    assert len(found) == len(urls)
    assert found[0] == ("a.example.net", "example.net/en/", "allow")
    assert found[1] == found[6] == ("example.net", "net/", "block")
    assert found[2] == ("net", None, "allow") and found[3] == ("xnet", None, "allow")
    assert found[4] == found[5] == ("", None, "allow")
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_url_rules_of_a_long_list(spark):
    rules = spark.range(3000).selectExpr("concat('h', id, '.org/', if(id % 2 = 0, 'a/b/', '')) as rule", "'block' as verdict")
    pages = spark.range(6000).selectExpr("id as page_id", "concat('https://www.h', id, '.org/a/', if(id % 4 = 0, 'c/d/e', 'b/')) as url")
    blocked = {r.page_id for r in url_filter.judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == {i for i in range(3000) if i % 4}


@pytest.mark.parametrize("range_bytes", [1 << 20, 5000])
def test_language_model_base_and_probabilities(docs, monkeypatch, range_bytes):
    monkeypatch.setattr(lm_score, "RANGE_BYTES", range_bytes)
    found = by_id(lm_score.score_documents(docs))
    tokens = {i: [*(text or "").encode().lower().split(), None] for i, text in enumerate(ODD)}
    counts = Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for t in own)
    total = sum(counts.values()) + len(counts) + 1
    for i, own in tokens.items():
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / total) for t in own))
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert found[i].score < 0


def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = by_id(token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")))
    assert [found[i].n_tokens for i in range(len(ODD))] == [len(model.encode(text or "")) for text in ODD]


def test_token_counts_of_texts_with_word_starts_written_out():
    model, pieces = token_counts._model(tokenizer("piece_bpe_32k.model"))
    random.seed(9)
    texts = ["".join(random.choices(["▁", " ", "a", "the", "漢", "\n", "x▁y", "</s>"], k=random.randint(0, 9))) for _ in range(5000)]
    assert token_counts.count_texts([t.encode() for t in texts], model, pieces) == list(map(len, model.encode(texts)))


def test_byte_bpe_digests_equal_the_library(docs):
    path = tokenizer("byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    found = by_id(byte_bpe.round_trip_digests(docs, path))
    for i, text in enumerate(ODD):
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(t).hexdigest() for t in (" ".join(map(str, ids)).encode(), (text or "").encode())]
        assert tuple(found[i]) == (i, len(ids), *digests)


def test_packing_exchanges_pieces_until_nothing_is_gained(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    lengths = np.random.default_rng(2).integers(1, 65, 1500)
    rows = packing.pack_pieces(spark.createDataFrame(list(enumerate(lengths.tolist())), "doc_id long, length long"), 64).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths.tolist()))
    ends = {}
    for sequence, offset, length in sorted((r.sequence_id, r.offset, r.length) for r in rows):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    apart = sum(len(packing.best_fit(lengths[i : i + 100], 64)[2]) for i in range(0, 1500, 100))
    assert max(ends.values()) <= 64 and len(ends) < apart and len(ends) <= packing.lower_bound(lengths, 64) * 1.03


def test_byte_bpe_equals_the_library_and_decodes(docs):
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    path = tokenizer("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    ids = docs.select("doc_id", byte_bpe.encode(F.col("text"), path).alias("ids"))
    found = by_id(ids.select("*", byte_bpe.decode(F.col("ids"), path).alias("decoded")))
    for i, text in enumerate(ODD):
        assert found[i].ids == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
    random.seed(5)
    parts = ["'", "s", "ve", "ll", " ", "\n", "1", "é", "漢", "!", "a", "\t"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(3000)] + ["ab" * 500]
    got = byte_bpe.encode_texts([t.encode() for t in texts], byte_bpe._merger(path))
    assert [g.tolist() for g in got] == [library.encode_ordinary(t) for t in texts]


def test_byte_bpe_offsets_decode_any_span(docs):
    path = tokenizer("byte_bpe_50k.tiktoken")
    tokens = docs.select("doc_id", byte_bpe.encode_with_offsets(F.col("text"), path).alias("tokens"))
    spans = [(0, 0), (0, 5), (2, 9), (3, 4), (7, 5000)]
    found = by_id(tokens.select("*", *[byte_bpe.decode_span(F.col("tokens"), F.lit(a), F.lit(b), path).alias(f"s{a}_{b}") for a, b in spans]))
    names = {rank: token for token, rank in byte_bpe.read_ranks(path).items()}
    for i, text in enumerate(ODD):
        raw = (text or "").encode()
        assert [bytes(found[i][f"s{a}_{b}"]) for a, b in spans] == [raw[a:b] for a, b in spans]
        assert all(raw.startswith(names[token], at) for token, at in zip(found[i].tokens.ids, found[i].tokens.offsets, strict=True))


def test_quality_keeps_clean_and_drops_symbol_noise(spark):
    random.seed(3)
    words = ["lorem", "ipsum", "dolor", "sit", "amet", "magna", "aliqua", "tempor"]
    clean = [" ".join(random.choices(words, k=80)) for _ in range(40)]
    noise = [" ### ".join(random.choices(words, k=80)) + "$$$" for _ in range(10)]
    rows = [*enumerate(clean), *enumerate(noise, 100), (200, None), (201, "x y z " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("trusted", F.lit("own"))
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    found = by_id(docs.select("doc_id", quality.judge_quality(docs, labels).alias("quality")))
    assert all(found[i].quality.kept for i in range(40)) and not any(found[i].quality.kept for i in (*range(100, 110), 200, 201))
    assert found[201].quality.n_repeat_words == 120 and found[200].quality.n_words == 0
    assert by_id(docs.select("doc_id", quality.judge_quality(docs, labels.limit(0)).alias("quality")))[0].quality.kept


def test_packing_is_gapless_whole_and_meets_the_bound(spark, docs):
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 64).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 64
    assert {r.doc_id for r in rows} == set(range(len(ODD)))
    lengths = np.random.default_rng(1).integers(1, 65, 500)
    _, _, room = packing.best_fit(lengths, 64)
    assert packing.lower_bound(lengths, 64) <= len(room) <= packing.lower_bound(lengths, 64) * 1.1
    assert packing.lower_bound(np.full(10, 33), 64) == 10
    assert packing.pack_documents(docs.limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def test_tokenizing_does_not_walk_through_all_known_words():
    class Known(dict):
        def keys(self):
            raise AssertionError("lists every known word")

    model, _ = packing._tokenizer(tokenizer("word_bpe_49k.json"))
    known = Known()
    texts = ["Some words, and ünlike ones.".encode(), b"", b"more words."]
    for _ in range(2):
        for text, ids in zip(texts, packing.token_ids(texts, model, known), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == model.encode(text.decode(), add_special_tokens=False).ids


def test_near_duplicate_groups_equal_brute_force(spark, docs):
    random.seed(6)
    base = random.choices([f"v{i}" for i in range(200)], k=300)
    near = [" ".join([*base[:i], f"n{i}", *base[i + 1 :]]) for i in range(0, 300, 5)]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(near, 100)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in simhash.near_duplicates(every).collect()}
    prints = {i: row.fingerprint & ((1 << 64) - 1) for i, row in rows.items()}
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: row.component_id for i, row in rows.items()} == component
    assert {r.doc_id for r in simhash.one_per_group(every).collect()} == set(component.values())


def test_bit_sliced_comparison_finds_all_close_pairs():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 30, dtype=np.uint64).repeat(10) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    firsts = np.repeat([0, 130], [130, 170])
    for radius in range(4):
        found = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, firsts, radius) for i, j in zip(a, b, strict=True)}
        assert found == {(i, j) for i in range(300) for j in range(firsts[i], i) if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_top_k_counts_repeated_ids_once(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP_ROWS", 40)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-50, 50, 4).tolist()) for i in range(60)]
    # Ids 0 to 9 stand twice with the same vector, 10 to 19 with another one.
    rows += rows[:10] + [(i, rng.integers(-50, 50, 4).tolist()) for i in range(10, 20)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(vectors, vectors).collect()}
    want = {}
    for query in range(60):
        best = {}
        for a, v in rows:
            for b, w in rows:
                if a == query != b:
                    best[b] = max(best.get(b, -(10**9)), int(np.dot(v, w)))
        want |= {(query, rank): pair for rank, pair in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5], 1)}
    assert found == want


def test_top_k_equals_brute_force_with_ties(spark, monkeypatch):
    # Several groups and blocks, as large tables have.
    monkeypatch.setattr(vector_search, "GROUP_ROWS", 50)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 2)
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(0, 0.2, (150, 8)), np.tile(rng.normal(0, 0.2, 8), (40, 1))]).round(4)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [float("nan")] * 8), (502, [None] * 8), (503, []), (504, [9.0])]
    whole = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = sorted(map(tuple, vector_search.top_k(whole, whole.where("vec_id % 50 = 0")).collect()))
    v = np.floor(256 * vectors).astype(int)
    expected = []
    for q in range(0, 190, 50):
        best = sorted((-int(v[i] @ v[q]), i) for i in range(190) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert found == expected
