"""Benchmark contamination, benchmark-like resampling and whitening, against plain versions on small tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import contamination, resampling, whitening

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(text):
    lower = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


# ---------------------------------------------------------------- contamination


def plain_contamination(docs, items, size):
    windows = {}
    for item_id, text in items:
        found = words(text)
        for i in range(max(1, len(found) - size + 1) if found else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        found, hit, ids = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= owners
        ids = sorted(str(x) for x in ids if x is not None)
        out.append((doc_id, len(found), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


def contaminated(spark, docs, items, size=10):
    found = contamination.contaminated_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), size)
    return sorted((tuple(r)[:6] for r in found.collect()), key=repr)


def test_contamination_equals_plain_search(spark):
    rng = random.Random(3)
    vocabulary = [*"abcdefgh", "é", "É", "x1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 4, 9])))) for i in range(30)]
    items += [(30, None), (None, "a b c d e"), (4, "h g f e d c"), (31, "never seen words here"), (32, "a a a a a a")]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(60)]
    docs += [(70, None), (71, ""), (72, "..."), (None, "A b C d e"), (3, "H-g f E d c"), (3, "H-g f E d c"), (73, "a " * 3_000)]
    assert contaminated(spark, docs, items, size=4) == plain_contamination(docs, items, 4)


def test_contamination_of_empty_tables(spark):
    assert contaminated(spark, [], [(1, "a b")]) == []
    assert contaminated(spark, [(1, "a b")], []) == plain_contamination([(1, "a b")], [], 10)


def test_near_matches_are_found_where_words_between_were_changed(spark):
    item = "the quick brown fox jumps over one very lazy dog"
    docs = [(1, item), (2, item.replace("over", "across")), (3, "nothing of it"), (4, "quick " + "x " * 100 + "fox brown")]
    filler = [(10 + i, "the over one very lazy dog jumps") for i in range(5)]
    found = contamination.contaminated_documents(spark.createDataFrame(docs + filler, DOCS), spark.createDataFrame([(1, item)], ITEMS))
    near = {r.doc_id: (r.n_near_items, r.contaminated) for r in found.collect()}
    assert [near[i] for i in (1, 2, 3, 4)] == [(1, True), (1, False), (0, False), (0, False)]


def test_further_columns_with_the_names_of_results_change_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c")], DOCS).withColumns({x: F.lit("-") for x in ("n_words", "place", "word", "version", "weight", "score")})
    items = spark.createDataFrame([(1, "b c")], ITEMS).withColumn("words", F.lit(1))
    assert contamination.contaminated_documents(docs, items).first().n_hit == 2
    assert resampling.resample(docs, items).first().n_features == 5


# ---------------------------------------------------------------- resampling


def plain_sample(docs, target, percent, least):
    def features(text):
        found = words(text)
        return [zlib.crc32(" ".join(x).encode()) % 10_000 for n in (1, 2) for x in zip(*(found[i:] for i in range(n)))]

    ours, theirs = (Counter(b for _, text in rows for b in features(text)) for rows in (docs, target))
    s, t = ours.total(), theirs.total()
    rows = []
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * (s + 10_000) / ((ours[b] + 1) * (t + 10_000)))) for b in features(text)]
        weight = sum(gains) // len(gains) if gains else 0
        if doc_id is None:
            rows.append((None, len(gains), weight, None, None))
            continue
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(gains), weight, score, len(words(text)) >= least))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = able[: len(able) * percent // 100]
    ranks = {id(r): i + 1 for i, r in enumerate(drawn)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=repr)


def sampled(spark, docs, target, **options):
    found = resampling.resample(spark.createDataFrame(docs, DOCS), spark.createDataFrame(target, ITEMS), **options)
    return sorted(map(tuple, found.collect()), key=repr)


@pytest.mark.parametrize("ranges", [2, resampling.RANGES])
def test_sample_equals_plain_version(spark, monkeypatch, ranges):
    monkeypatch.setattr(resampling, "RANGES", ranges)
    rng = random.Random(5)
    docs = [(rng.randrange(10**12), " ".join(rng.choices(["a", "B", "c-d", "é", "É"], k=rng.randint(0, 30)))) for _ in range(300)]
    docs += [(5, None), (6, ""), (None, "a b c d e f"), (2**63 - 1, "long " * 9_000), (-(2**63) + 1, "a b c d e f g")]
    target = [(1, "a a b"), (2, None), (3, "c d é")]
    assert sampled(spark, docs, target, percent=25, least_words=6) == plain_sample(docs, target, 25, 6)


def test_ties_go_to_the_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(resampling, "noise", lambda *_: F.lit(0).cast("long"))
    docs = [(i, "a b c") for i in range(100)]
    found = resampling.resample(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, "a")], ITEMS), percent=30, least_words=1)
    assert sorted((r.rank, r.doc_id) for r in found.collect() if r.rank) == [(i + 1, i) for i in range(30)]


def test_samples_of_repeated_rows_and_empty_tables(spark):
    same = [(1, "a b c")] * 4
    assert [r[4] for r in sampled(spark, same, [], percent=50, least_words=1)] in ([1, 2, None, None], [None, None, 1, 2])
    assert sampled(spark, [], [(1, "a")]) == []


# ---------------------------------------------------------------- whitening


def test_whitened_vectors_equal_plain_version(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6))).round(3).tolist()
    rows = [(i, x) for i, x in enumerate(data)] + [(100, data[0]), (100, data[1]), (None, data[2])]
    odd = [(200, None), (201, []), (202, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (203, [math.nan] * 6), (204, [math.inf] * 6), (205, [1.0] * 5), (206, [1e30] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("x", F.lit(1))
    found = whitening.whiten(table, components=4).collect()
    assert Counter(r.vec_id for r in found) == Counter(i for i, _ in rows for _ in range(4))

    x = np.floor(np.array([v for _, v in rows]) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - total / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    deviation = ((n * x - total) ** 2).sum(axis=1)
    ids = [i for i, _ in rows]
    for r in found:
        assert r.n == n == 80 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
        places = [at for at, i in enumerate(ids) if i == r.vec_id]
        assert any(r.deviation == deviation[at] and abs(r.whitened) == pytest.approx(abs(white[at, r.component - 1]), abs=1e-9) for at in places)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert {(r.n, r.deviation, r.whitened, r.explained) for r in whitening.whiten(same).collect()} == {(1, 0, None, 0.0)}
    flat = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted((r.component, r.whitened is None) for r in whitening.whiten(flat).collect()) == [(1, False)] * 2 + [(2, True)] * 2
    assert whitening.whiten(same.limit(0)).count() == 0


def test_squares_of_large_numbers_stay_exact(spark):
    far = spark.createDataFrame([(1, [1e9, -1e9]), (2, [3.0, 5.0]), (3, [-1e9, 7.0])], "vec_id long, embedding array<double>")
    x = [[int(v * 64) + 1_000_000 for v in row] for row in ([1e9, -1e9], [3.0, 5.0], [-1e9, 7.0])]
    total = [sum(column) for column in zip(*x)]
    exact = [sum((3 * v - t) ** 2 for v, t in zip(row, total)) for row in x]
    found = {r.vec_id: r.deviation for r in whitening.whiten(far).collect()}
    assert found == {i + 1: d if d < 2**63 else None for i, d in enumerate(exact)}
