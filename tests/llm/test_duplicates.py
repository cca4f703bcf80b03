"""SimHash groups, vector links and top-k search against brute force."""

import random

import numpy as np
import pytest
import xxhash

from ledgerlens.llm import simhash, topk, vector_graph


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    root = dict(zip(ids, ids))
    while True:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            return root


@pytest.fixture(scope="module")
def copied_texts():
    chance = random.Random(2)
    word = lambda: "".join(chance.choices("abcdefg", k=4))
    base = [" ".join(word() for _ in range(300)) for _ in range(6)]
    texts = [None, "", " É one", "A b", "a\tB", "x " * 5]
    for text in base:
        for _ in range(12):
            words = text.split()
            words[chance.randrange(300)] = word()
            texts.append(" ".join(words))
        texts.append(text)
    return [(i * 13 % 997, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block_rows", [4096, 5])
def test_simhash_groups(documents, copied_texts, block_rows):
    rows = copied_texts + copied_texts[-3:]
    prints = {d: plain_fingerprint(t) for d, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = smallest_reachable(prints, links)
    found = simhash.near_duplicate_groups(documents(rows), block_rows=block_rows).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", roots[r.doc_id])


def test_one_document_of_each_group_stays(documents, copied_texts):
    docs = documents(copied_texts + copied_texts[-1:] + [(None, "nobody knows me")])
    groups = simhash.near_duplicate_groups(docs).where("doc_id is not null")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.where("doc_id is not null").collect())
    assert ids == sorted(r.component_id for r in groups.select("component_id").distinct().collect())
    assert kept.where("doc_id is null").count() == 1


def test_texts_decide_what_is_dropped_not_ids(documents):
    one, two, three = (" ".join(f"{w}{i}" for i in range(50)) for w in "abc")
    rows = [(1, one), (2, one), (2, two), (3, three), (3, None), (None, two), (None, "left alone"), (None, "left alone")]
    kept = simhash.drop_near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(1, one), (2, two), (3, three), (3, ""), (0, "left alone")])


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_find_all_close_pairs(radius):
    chance = np.random.default_rng(radius)
    prints = chance.integers(0, 1 << 63, 200).astype(np.uint64)
    for i in range(100):
        flips = chance.choice(64, chance.integers(0, 8), replace=False)
        prints[i + 100] = prints[i] ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0))
    planes = simhash.BitPlanes(prints, 200)
    for shift in (1, 63, 64, 100):
        expected = [i for i in range(200 - shift) if (int(prints[i]) ^ int(prints[i + shift])).bit_count() <= radius]
        assert planes.close(shift, np.ones(200 - shift, bool), radius).tolist() == expected


def test_top_inner_products(spark):
    chance = np.random.default_rng(5)
    vectors = chance.integers(-9, 9, (700, 6)).tolist()
    vectors[10] = vectors[11] = vectors[0]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (902, [5]), (None, [1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    found = topk.top_inner_products(table.where("vec_id % 100 = 0"), table, k=10, shard_rows=64, query_block=3)
    usable = [(i, v + [0] * (6 - len(v))) for i, v in rows[:700] + [(902, [5])]]
    expected = {(q, n + 1, i, s) for q, v in usable if q % 100 == 0 for n, (s, i) in enumerate(
        sorted(((int(np.dot(v, w)), i) for i, w in usable if i != q), key=lambda x: (-x[0], x[1]))[:10])}
    assert {tuple(r) for r in found.collect()} == expected
    assert topk.top_inner_products(table.where("vec_id = 0"), table.where("vec_id < 4"), k=10).count() == 3
    assert topk.top_inner_products(table.where("false"), table).count() == 0


def test_scaling_to_integers(spark):
    table = spark.createDataFrame([(1, [0.5, -0.0001]), (2, [float("nan")]), (3, None), (4, [None, 1.0])],
                                  "vec_id long, e array<float>")
    assert {r.vec_id: r.vector for r in topk.scaled_to_integers(table, "e").collect()} == {1: [512, -1], 2: None, 3: None, 4: None}


@pytest.mark.parametrize("shard_rows", [1000, 60])
def test_vector_links(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_graph, "BLOCK_ROWS", 3 * shard_rows)
    chance = np.random.default_rng(8)
    base = chance.normal(size=(150, 24))
    near = base[:40].repeat(5, axis=0) + chance.normal(size=(200, 24)) * 0.15
    crowd = base[50] + chance.normal(size=(120, 24)) * 0.2
    vectors = np.concatenate([base, near, crowd, base[:5] * 3, base[5:7]]).tolist()
    rows = [(i * 7, v) for i, v in enumerate(vectors)]
    odd = [(1, None), (2, [0.0] * 24), (3, [float("inf")] * 24), (4, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    found = {r.vec_id: r for r in vector_graph.near_duplicate_vectors(table, threshold=0.9, overlap=3).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    np.fill_diagonal(links, False)
    pairs = [(rows[a][0], rows[b][0]) for a, b in np.argwhere(links) if a < b]
    roots = smallest_reachable([r[0] for r in rows], pairs)
    counts = dict(zip((r[0] for r in rows), links.sum(1)))
    assert set(found) == {r[0] for r in rows + odd}
    assert all(found[i].n_links <= counts[i] for i in counts)
    assert sum(found[i].n_links for i in counts) >= 0.95 * links.sum()
    assert sum(found[i].component_id == roots[i] for i in counts) >= 0.95 * len(counts)
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in found.items() if i < 5 and i)
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert vector_graph.near_duplicate_vectors(table.where("false")).count() == 0


def test_recall_is_measured_or_said_to_be_unknown(spark):
    # Made-up vectors: pairs of close ones among many that are far from all others.
    chance = np.random.default_rng(4)
    far = chance.normal(size=(1500, 64))
    close = far[:40] + chance.normal(size=(40, 64)) * 0.01
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*far, *close])]
    points = spark.createDataFrame(rows, "id long, vector array<double>, copies long")
    counts = spark.createDataFrame([(i, 1) for i in (*range(30), *range(1500, 1530))], "id long, n long")
    assert vector_graph.audited_recall(points, counts, 0.9) == pytest.approx(0.75)
    assert vector_graph.audited_recall(points.where("id < 1500"), counts, 0.9) is None
    assert vector_graph.audited_recall(points.where("false"), counts, 0.9) is None
