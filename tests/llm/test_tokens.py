"""Encoding, token index, token counts and packing against the tokenizer
library and brute force."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm import packing, token_counts, wavelet
from ledgerlens.llm.tokens import TextEncoder, Vocabulary, vocabulary_path

TEXTS = [None, "", " ", "one two", "one two", "Line one.\nLine two.\n\nLine  three.", "<|endoftext|> don't", "日本語 é́ x",
         "word " * 3000, "\0a \1b", "a\tb \n c", "x" * 5000]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(spark, request):
    return Vocabulary(spark, vocabulary_path(request.param))


def library_ids(vocabulary, text, end=None):
    ids = vocabulary.encoder().library.encode(text or "", add_special_tokens=False).ids
    return np.array(ids + ([] if end is None else [end]), "<u4")


def test_encoder_equals_the_library(vocabulary):
    chance = random.Random(4)
    signs = [*"abB1'. \n\t-é́\x1c\0", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "  "]
    texts = ["".join(chance.choices(signs, k=chance.randint(0, 12))) for _ in range(5000)]
    encoder = TextEncoder(vocabulary._definition.value, word_memo=50)
    for start in range(0, len(texts), 500):
        part = texts[start:start + 500]
        assert encoder.encode(part) == [library_ids(vocabulary, t).tobytes() for t in part]


def test_wavelet_matrix_answers_like_the_sequence():
    ids = np.random.default_rng(1).integers(0, 70, 3000).astype("<u4")
    matrix = wavelet.WaveletMatrix.build(ids, 7)
    assert (matrix.tokens() == ids).all()
    for position in (0, 1, 511, 512, 513, 2999):
        assert matrix.access(position) == ids[position]
    for token in (0, 5, 69, 100):
        places = np.flatnonzero(ids == token)
        assert [matrix.rank(token, e) for e in (0, 700, 3000)] == [(places < e).sum() for e in (0, 700, 3000)]
        assert matrix.ranks_at(token, np.arange(3001)).tolist() == [(places < e).sum() for e in range(3001)]
        assert [matrix.select(token, i) for i in range(len(places))] == places.tolist()
    assert len(wavelet.WaveletMatrix.build(ids[:0], 7).tokens()) == 0


def test_token_index_round_trip(spark, documents, vocabulary, scratch_dir):
    rows = [(i * 7 % 50, TEXTS[i % len(TEXTS)]) for i in range(40)]
    path = scratch_dir + "/index"
    wavelet.write_token_index(documents(rows), vocabulary, path, end_id=2, shard_tokens=2000)
    found = {r.doc_id: r for r in wavelet.read_documents(spark, path).collect()}
    start = 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids, r = library_ids(vocabulary, text, 2), found[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token = int(library_ids(vocabulary, "one two")[0])
    counted = wavelet.find_token(spark, path, token).collect()
    assert sum(r.n for r in counted) == sum((library_ids(vocabulary, t) == token).sum() for _, t in rows)
    holders = {d for d, t in rows if token in library_ids(vocabulary, t)}
    assert {d for r in counted for d in r.doc_ids} == holders
    in_parts = wavelet.find_token(spark, path, token, most=1).collect()
    found = {d: n for r in in_parts for d, n in zip(r.doc_ids, r.counts)}
    assert found == {d: (library_ids(vocabulary, t) == token).sum() for d, t in rows if d in holders}


def test_token_counts_and_their_cache(spark, documents, vocabulary, scratch_dir):
    cache = scratch_dir + "/cache"
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "one two"), (None, "one two")]
    for part in (rows[:4], rows):  # the second run finds some texts in the cache
        counted = token_counts.count_document_tokens(documents(part), vocabulary, cache, limit=100).collect()
        expected = [(d, len((t or "").encode()), len(library_ids(vocabulary, t))) for d, t in part]
        assert sorted(map(str, ((r.doc_id, r.n_bytes, r.n_tokens) for r in counted))) == sorted(map(str, expected))
        assert all(r.over_limit == (r.n_tokens > 100) for r in counted)
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_packing_keeps_every_token_once(spark, documents, vocabulary):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(60)]
    pieces = packing.pack_documents(documents(rows), vocabulary, capacity=64, block_tokens=5000).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
        assert zlib.crc32(bytes(p.ids)) == p.ids_crc32 and len(p.ids) == 4 * p.length > 0
    for doc_id, text in rows:
        own = sorted(docs[doc_id], key=lambda p: p.start)
        ids = library_ids(vocabulary, text, 0)
        assert b"".join(bytes(p.ids) for p in own) == ids.tobytes()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        place = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == place
            place += p.length
        assert place <= 64


def test_chosen_cuts_cost_least():
    chance = np.random.default_rng(3)
    for _ in range(30):
        places = np.unique(np.append(chance.integers(0, 60, 12), [0, 60, *range(0, 60, 15)]))
        costs = chance.integers(0, 5, len(places))
        costs[0] = 0
        best = {0: 0}
        for j in range(1, len(places)):
            lengths = places[j] - places[:j]
            pads = np.where(lengths & (lengths - 1) == 0, 0, 16 - lengths)
            best[j] = min(best[i] + pads[i] + 3 + costs[j] for i in range(j) if lengths[i] <= 16)
        cuts = packing.choose_cuts(places, costs, 16, 3)
        total = sum((0 if n & (n - 1) == 0 else 16 - n) + 3 for n in np.diff(cuts)) + sum(costs[np.isin(places, cuts)])
        assert total == best[len(places) - 1]


def test_empty_tables(spark, documents, vocabulary, scratch_dir):
    none = documents([(1, "x")]).where("false")
    assert packing.pack_documents(none, vocabulary).count() == 0
    assert token_counts.count_document_tokens(none, vocabulary, scratch_dir + "/c").count() == 0
    wavelet.write_token_index(none, vocabulary, scratch_dir + "/i")
    assert wavelet.read_documents(spark, scratch_dir + "/i").count() == 0
