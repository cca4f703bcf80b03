"""Periodic runs against a brute-force search."""

import hashlib
import random

import numpy as np
import pytest

from ledgerlens.llm import periodic


def plain_runs(words, shortest=24):
    """Every stretch that keeps a period, its neighbours excluded, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(shortest, 3 * period):
                    found.setdefault((start, i + period - start), period)  # smaller periods come first
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(chance, letters, pieces):
    """Made-up text of repeated phrases, some broken by one word."""
    words = []
    for _ in range(pieces):
        phrase = chance.choices(letters, k=chance.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 40]))
        part = phrase * chance.randrange(1, 6) + phrase[:chance.randrange(len(phrase))]
        if chance.random() < 0.3:
            part[chance.randrange(len(part))] = "odd"
        words += part
    return words


@pytest.mark.parametrize("shortest", [3, 10, 24, 25, 26, 40])
def test_all_runs_are_found(shortest):
    chance = random.Random(shortest)
    docs = [repetitive(chance, "ab" if i % 3 else "abcdefghijklmnop", chance.randrange(8)) for i in range(150)]
    names = {w: i for i, w in enumerate(sorted({w for d in docs for w in d}))}
    numbers = np.array([names[w] for d in docs for w in d], np.int64)
    found = periodic.find_runs(numbers, np.array([len(d) for d in docs]), shortest)
    assert found == [plain_runs(d, shortest) for d in docs]
    assert sum(map(len, found)) > 50


def test_runs_of_documents(spark, documents):
    chance = random.Random(1)
    texts = [None, "", " \n ", "one", "same " * 23, "same\t" * 24, "Same same " * 12, "é x y " * 30, "a b c " * 30_000,
             *(" ".join(repetitive(chance, "abcdefg", 6)) for _ in range(20))]
    rows = [(i // 2, t) for i, t in enumerate(texts)] + [(None, "x y " * 20)] * 2
    found = periodic.find_periodic_runs(documents(rows)).collect()
    assert len(found) == len(rows)
    expected = []
    for key, text in rows:
        words = [w for w in (text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
        runs = plain_runs(words) if len(words) < 90_000 else [(0, 90_000, 3)]
        expected.append((key, len(words), runs, plain_collapsed(words, runs)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=str) == sorted(expected, key=str)


def test_the_run_that_repeats_most(spark, documents):
    text = " ".join(["a b c"] * 10 + ["z"] + ["d"] * 24 + ["y"] + ["e"] * 24)
    row = periodic.run_digests(periodic.find_periodic_runs(documents([(7, text)]))).first()
    lines = "0,30,3\n31,24,1\n56,24,1\n"
    assert tuple(row) == (7, 3, 31, 24, 1, 24_000, hashlib.sha256(lines.encode()).hexdigest(),
                          hashlib.sha256(b"a b c z d y e").hexdigest())
    empty = periodic.run_digests(periodic.find_periodic_runs(documents([(8, None)]))).first()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(empty) == (8, 0, None, None, None, None, nothing, nothing)
    assert periodic.find_periodic_runs(documents([])).count() == 0
