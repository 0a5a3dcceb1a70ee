"""Encoding, token shards and packing, against the tokenizer applied to whole texts."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm import packing, token_shards, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    made = Tokenizer.from_file(TOKENIZER)
    made.encode_special_tokens = True
    return made


def odd_texts(n=4000):
    """Made-up strings of characters at which a tokenizer may cut."""
    rng = random.Random(5)
    letters = list("ab  \n\t\r'_.s1<|>") + ["\x1c", "\x85", " ", " ", "　", "​", "́", "é", "漢", "²", "'re", "<|endoftext|>", "😀"]
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    texts = odd_texts()
    encoder = tokens.WordEncoder(TOKENIZER)
    for text, ids in zip(texts, encoder.ids(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_full_cache_changes_nothing(monkeypatch):
    texts = odd_texts(300)
    expected = tokens.WordEncoder(TOKENIZER).ids(texts)
    monkeypatch.setattr(tokens, "MAX_CACHED", 20)
    encoder = tokens.WordEncoder(TOKENIZER)
    assert [encoder.ids([text])[0] for text in texts] == expected


def documents(spark):
    rows = [(i * 3, text) for i, text in enumerate(odd_texts(200))]
    rows += [(5, None), (7, ""), (8, "word " * 5000), (8, "again"), (-4, "first")]
    random.Random(1).shuffle(rows)
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_shards_give_back_all_ids_in_order(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_CHARS", 300)
    rows, docs = documents(spark)
    token_shards.write_token_shards(docs, f"{tmp_path}/out", TOKENIZER, end_id=2)
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_shards.token_summary(spark, f"{tmp_path}/out").collect()), key=lambda r: r[1]) == expected
    assert token_shards.document_ids(spark, f"{tmp_path}/out", -4) == [[*tokenizer.encode("first").ids, 2]]
    assert len(token_shards.document_ids(spark, f"{tmp_path}/out", 8)) == 2
    assert token_shards.document_ids(spark, f"{tmp_path}/out", 1) == []


def test_shards_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_shards.write_token_shards(docs, f"{tmp_path}/out", TOKENIZER, end_id=2)
    assert token_shards.token_summary(spark, f"{tmp_path}/out").count() == 0


def test_packing_places_every_id_once(spark, tokenizer):
    capacity = 64
    rows, docs = documents(spark)
    packed = packing.pack_documents(docs, TOKENIZER, end_id=0, capacity=capacity).collect()
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    total = sum(r.length for r in packed)
    assert len(sequences) <= -(-total // capacity) + 1
    for doc_id, text in rows:
        if doc_id == 8:  # two rows with this id
            continue
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // capacity)))
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces]
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == capacity for r in pieces[1:])
    assert packing.pack_documents(docs.limit(0), TOKENIZER, end_id=0).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plans_hold_all_pieces_in_few_sequences(seed):
    rng = random.Random(seed)
    capacity = 100
    counts = Counter(min(capacity, int(rng.lognormvariate(3, 1)) + 1) for _ in range(3000))
    plan = packing.plan_sequences(counts, capacity)
    used = Counter()
    for times, filling in plan:
        assert sum(n * length for length, n in filling.items()) <= capacity
        for length, n in filling.items():
            used[length] += n * times
    assert used == counts
    least = max(-(-sum(n * k for n, k in counts.items()) // capacity), sum(k for n, k in counts.items() if 2 * n > capacity))
    assert sum(times for times, _ in plan) <= least + 2


def test_the_search_beats_best_fit():
    left = Counter({50: 1, 30: 2, 25: 1, 20: 1})
    assert sum(packing.complete_bin(left, sorted(left, reverse=True), 60)) == 60
    assert sum(packing.complete_bin(Counter({6: 1, 5: 2}), [6, 5], 10)) == 10


@pytest.mark.parametrize("copies", [1, 2, 1000])
def test_a_fuller_sequence_is_given_up_for_fewer_sequences(copies):
    counts = Counter({length: n * copies for length, n in {1249: 1, 840: 1, 819: 3, 778: 1, 410: 1, 389: 1}.items()})
    plan = packing.plan_sequences(counts, 2048)
    assert sum(times for times, _ in plan) == 3 * copies
    assert sum((Counter({length: n * times for length, n in filling.items()}) for times, filling in plan), Counter()) == counts


def fewest_sequences(pieces, capacity):
    """By trying every sequence for every piece."""
    best = len(pieces)

    def place(at, sequences):
        nonlocal best
        if len(sequences) >= best:
            return
        if at == len(pieces):
            best = len(sequences)
            return
        for i, used in enumerate(sequences):
            if used + pieces[at] <= capacity and used not in sequences[:i]:
                place(at + 1, [*sequences[:i], used + pieces[at], *sequences[i + 1 :]])
        place(at + 1, [*sequences, pieces[at]])

    place(0, [])
    return best


def test_small_plans_are_the_best_possible():
    rng = random.Random(7)
    for _ in range(300):
        pieces = sorted((rng.randint(3, 24) for _ in range(rng.randint(1, 10))), reverse=True)
        best = fewest_sequences(pieces, 30)
        assert packing.least_sequences(Counter(pieces), 30) <= best
        assert sum(times for times, _ in packing.plan_sequences(Counter(pieces), 30)) == best, pieces
