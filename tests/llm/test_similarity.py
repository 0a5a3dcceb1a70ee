"""Near-duplicate documents and vectors, components and nearest vectors, against brute force on small tables."""

import math
import random

import numpy as np
import pytest
import xxhash

from spendlens.llm import neighbours, simhash, vector_links
from spendlens.llm.components import components


def groups(nodes, pairs):
    """{node: smallest node reachable}"""
    parent = {x: x for x in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in nodes}


def plain_fingerprint(text):
    words = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1200)]
    links = [*path, *star, (5, 5), (3, 4), (4, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if x[0] != x[1]]
    assert found == groups({x for pair in real for x in pair}, real)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("tree_size", [simhash.TREE_SIZE, 3])
def test_document_groups_equal_brute_force(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    rng = random.Random(2)
    base = [[f"w{rng.randint(0, 500)}" for _ in range(150)] for _ in range(8)]
    rows = []
    for i in range(160):
        words = rng.choice(base).copy()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "Changed"
        rows.append((i * 3, " ".join(words)))
    rows += [(1, None), (2, ""), (4, "one"), (5, "ONE"), (7, "É a b"), (8, "word " * 5000)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups(prints, near)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {x: (prints[x], expected[x]) for x in prints}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (2, "A B C D", None), (2, "A B C D", None), (None, "a b c d", "n"), (9, "other words here", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


def vectors():
    """Random vectors with near copies, equal ones and odd ones."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(60):
        base = rng.normal(size=16)
        for copy in range(rng.integers(1, 6)):
            noisy = base + rng.normal(size=16) * 0.04 * copy
            rows.append((len(rows) * 2, [float(x) for x in noisy.astype(np.float32)], i % 3))
    rows += [(1001 + i, rows[0][1], 0) for i in range(30)]
    rows += [(2001, None, 0), (2003, [0.0] * 16, 0), (2005, [math.nan] * 16, 0), (2007, [None] + [1.0] * 15, 0), (2009, rows[0][1], None)]
    return rows


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector) and any(vector)


@pytest.mark.parametrize("part_size", [vector_links.PART_SIZE, 4])
def test_vector_links_equal_brute_force(spark, monkeypatch, part_size):
    monkeypatch.setattr(vector_links, "PART_SIZE", part_size)
    rows = vectors()
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows if usable(v) and label is not None}
    labels = {i: label for i, _, label in rows}
    near = [(a, b) for a in unit for b in unit if a != b and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    expected = groups(labels, near)
    found = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    result = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    assert result == {i: (sum(a == i for a, _ in near), expected[i], expected[i] == i) for i in labels}


def test_nearest_vectors_find_nearly_all(spark):
    rows = [(i, v) for i, v, _ in vectors()]
    known = {i: np.array(v, float) for i, v in rows if usable(v)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect()
    hits = total = 0
    for query in [i for i in known if i % 10 == 0]:
        order = sorted((i for i in known if i != query), key=lambda i: (-round(float(known[i] @ known[query]), 9), i))[:5]
        own = [r for r in found if r.query_id == query]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - known[r.vec_id] @ known[query]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(order))
        total += 5
    assert hits >= 0.95 * total
    few = table.where("vec_id in (0, 2, 2001)")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest(few, few, k=5).orderBy("query_id").collect()] == [(0, 2), (2, 0)]
    assert neighbours.nearest(table.limit(0), table.limit(0), k=5).count() == 0


def test_vectors_that_repeat_an_id_are_linked_each_for_itself(spark):
    a, b, c = [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 1.0, 0.0]
    rows = [(7, a, 1), (7, b, 1), (9, a, 1), (8, c, 1)]
    found = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == [(7, 2, 7, True), (7, 2, 7, True), (8, 0, 8, True), (9, 2, 7, False)]
    assert vector_links.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_nearest_vectors_have_the_length_of_the_query(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 1.0, 1.0]), (4, [3.0, 0.0, 0.0]), (5, [9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, neighbours.nearest(table, table, k=3).collect())) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0), (3, 1, 4, 3.0), (4, 1, 3, 3.0)]


def test_nearest_vectors_of_many_shards_take_a_bounded_number_of_tasks(spark, monkeypatch):
    """Neither the tasks nor the copies sent to them may grow with queries times vectors."""
    for shards, queries in ((1, 1), (7, 2_565), (147, 60_000), (1_831, 750_000)):
        groups, parts = neighbours.search_grid(shards, queries)
        assert groups <= max(48, shards / 8 + 1) and parts <= max(48, queries / 65_536 + 1)

    monkeypatch.setattr(neighbours, "SHARD_SIZE", 4)
    monkeypatch.setattr(neighbours, "TASKS", 6)
    table = spark.createDataFrame([(i, [float(i % 37), float(i % 11), 1.0 + i]) for i in range(400)], "vec_id long, embedding array<double>")
    values = {r.vec_id: r.embedding for r in table.collect()}
    found = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(table, table.where("vec_id % 10 = 0"), k=5).collect()}
    for query in range(0, 400, 10):
        scores = {i: sum(a * b for a, b in zip(values[query], v, strict=True)) for i, v in values.items() if i != query}
        assert [found[query, rank] for rank in range(1, 6)] == sorted(scores, key=lambda i: (-scores[i], i))[:5]
