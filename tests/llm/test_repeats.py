"""Removal of repeated passages against a brute-force version that compares every window with every earlier one."""

import hashlib
import random

import pytest

from spendlens.llm import repeats

WINDOW = 20


def brute_force(rows):
    """(doc_id, text) in any order, doc_ids distinct -> {doc_id: (n_words, n_removed, sha256)}"""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in gone]
        out[doc_id] = len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()
    return out


def corpus(seed):
    """Random words with copied passages at all offsets, whole copies and texts that repeat themselves."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passages = [[rng.choice(words) for _ in range(n)] for n in (19, 20, 21, 33, 60)]
    rows = []
    for doc_id in range(120):
        text = [rng.choice(words) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(text))
            text[at:at] = rng.choice(passages)
        rows.append((doc_id * 7, " ".join(text)))
    rows += [(2000 + i, rows[3][1]) for i in range(40)]
    rows += [(3000, " ".join(["same"] * 90)), (3001, " ".join(["same"] * 30)), (3002, None), (3003, ""), (3004, " \t\n ")]
    rows += [(3005, "a b " * 3000), (3006, "  no break\n" * 12)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_summary_equals_brute_force(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeats.repeat_summary(docs).collect()}
    assert found == brute_force(rows)


def test_small_slices_find_the_same(spark, monkeypatch):
    rows = corpus(3)
    monkeypatch.setattr(repeats, "SLICE_BYTES", 500)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeats.repeat_summary(docs).collect()}
    assert found == brute_force(rows)


def test_every_pair_of_offsets_shares_an_aligned_anchor():
    for i in range(repeats.PERIOD):
        for j in range(repeats.PERIOD):
            assert any((i + k) % repeats.PERIOD in repeats.COVER and (j + k) % repeats.PERIOD in repeats.COVER for k in range(repeats.PERIOD))


def test_documents_keep_their_other_columns(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [
        (1, f"first\n{passage}", "x", 1, 5),
        (2, f"{passage} second  text", None, 2, 6),
        (3, passage, "gone", 3, 7),
        (None, passage, "no id", 4, 8),
        (4, "clean\n\ntext", "y", 5, 9),
        (5, None, "z", 6, 10),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts string, version int, whole long")
    out = repeats.remove_repeats(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=lambda r: r[3]) == [
        (1, f"first\n{passage}", "x", 1, 5),
        (2, "second text", None, 2, 6),
        (None, passage, "no id", 4, 8),
        (4, "clean\n\ntext", "y", 5, 9),
        (5, None, "z", 6, 10),
    ]


def test_repeated_ids_and_empty_table(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, passage), (1, passage), (1, f"{passage} more"), (2, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = sorted((r.doc_id, r.n_words, r.n_removed) for r in repeats.repeat_summary(docs).collect())
    assert counts[-1] == (2, 25, 25)
    assert counts[:-1] in ([(1, 25, 0), (1, 25, 0), (1, 26, 25)], [(1, 25, 25), (1, 25, 25), (1, 26, 0)])  # one text keeps the passage
    assert repeats.repeat_summary(docs.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_equal_rows_keep_the_first_place(spark, parts):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, f"{passage} {passage}"), (1, f"{passage} {passage}"), (2, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in repeats.repeat_summary(docs).collect()) == [(1, 50, 25), (1, 50, 25), (2, 25, 25)]
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == [(1, passage), (1, passage)]
