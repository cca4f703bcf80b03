"""The FM-index and benchmark search against plain scans."""

import random
import re

import numpy as np
import pytest

from ledgerlens.llm import contamination
from ledgerlens.llm.fm_index import FmIndex, suffix_order


def copied_texts(chance, letters, n):
    """Made-up texts of which many are equal or share long parts."""
    made = []
    for _ in range(n):
        text = chance.choices(letters, k=chance.randrange(60))
        if made and chance.random() < 0.5:
            text = chance.choice(made) + text[:chance.randrange(4)]
        made.append(text)
    return made


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefghijklmnopqrstuvwxyz"])
def test_every_phrase_is_found_everywhere(letters):
    chance = random.Random(len(letters))
    texts = copied_texts(chance, letters, 60) + [[]]
    index = FmIndex.build([[w.encode() for w in t] for t in texts])
    everything = [w for t in texts for w in (*t, "|")]
    phrases = [chance.choices(letters, k=chance.randrange(1, 7)) for _ in range(100)] + [[*letters[:1], "absent"]]
    numbers = {w.decode(): i for i, w in enumerate(index.words.to_pylist(), 1)}
    lengths = np.array([len(p) for p in phrases])
    rows = np.array([[0] * (6 - len(p)) + [numbers.get(w, 0) for w in p] for p in phrases])
    found = sorted((int(p), int(x)) for part in index.search(rows, lengths) for p, x in zip(*part))
    assert found == [(i, x) for i, p in enumerate(phrases) for x in range(len(everything)) if everything[x:x + len(p)] == p]


def test_suffixes_are_sorted():
    ids = np.array([2, 1, 0, 2, 1, 0, 0, 1, 2, 1, 2, 0])
    ends = {p: i for i, p in enumerate(np.flatnonzero(ids == 0).tolist())}

    def suffix(start):
        return [(0, ends[i]) if i in ends else (1, ids[i]) for i in range(start, len(ids))]

    assert suffix_order(ids).tolist() == sorted(range(len(ids)), key=suffix)


def plain_search(docs, items, width):
    def words(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    expected = []
    for key, text in docs:
        found, hit, held = words(text), set(), set()
        for item, passage in items:
            sought = words(passage)
            n = min(width, len(sought))
            for i in range(len(sought) - n + 1 if n else 0):
                for x in range(len(found)):
                    if found[x:x + n] == sought[i:i + n]:
                        hit |= set(range(x, x + n))
                        held.add("" if item is None else str(item))
        expected.append((key, len(found), sorted(hit), sorted(held)))
    return expected


@pytest.mark.parametrize("shard_words, pass_bytes", [(1 << 20, 2_000_000), (50, 300)])
def test_benchmark_passages_are_found(spark, documents, tmp_path, monkeypatch, shard_words, pass_bytes):
    monkeypatch.setattr(contamination, "PASS_BYTES", pass_bytes)
    chance = random.Random(3)
    word = lambda: "".join(chance.choices("ab1é", k=2))
    sentence = lambda n: " ".join(word() for _ in range(n))
    items = [(i, sentence(chance.randrange(8, 30))) for i in range(12)]
    items += [(12, items[3][1]), (3, items[3][1]), (13, "Short  ONE"), (14, ""), (15, None), (16, "--- !"), (None, "nobody's own item")]
    docs = [(1, None), (2, ""), (3, "?!"), (4, "a short-one, and short one"), (4, "short ones"), (None, "Nobody's own item"), (6, "x " * 3000)]
    for i in range(40):
        passage = chance.choice(items[:12])[1].split()
        start = chance.randrange(5)
        docs.append((100 + i // 2, f"{sentence(9)}\n{', '.join(passage[start:start + 14]).replace('a', 'A')} {sentence(3)}"))
    docs += docs[-2:]
    path = str(tmp_path / "index")
    contamination.write_index(documents(docs), path, shard_words)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.search_index(spark, path, table, width=10).collect()
    rows = [(r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r.items) for r in found]
    assert sorted(rows, key=str) == sorted(plain_search(docs, items, 10), key=str)
    assert sum(bool(r.items) for r in found) > 20


def test_no_items_and_no_documents(spark, documents, tmp_path):
    none = spark.createDataFrame([], "item_id long, text string")
    contamination.write_index(documents([(1, "some words")]), str(tmp_path / "one"))
    row = contamination.hit_digests(contamination.search_index(spark, str(tmp_path / "one"), none)).first()
    assert (row.doc_id, row.n_words, row.n_hit, row.n_items, row.contaminated) == (1, 2, 0, 0, False)
    contamination.write_index(documents([]), str(tmp_path / "none"))
    assert contamination.search_index(spark, str(tmp_path / "none"), none).count() == 0
