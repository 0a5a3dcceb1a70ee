"""Language identification, toxicity and SentencePiece encoding, on small made-up tables."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spendlens.llm import languages, pieces, toxicity

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

WORDS = {
    "en": "the and with that which there would their house street morning water people thought".split(),
    "de": "der und mit dass welche dort haus straße morgen wasser leute gedacht nicht über".split(),
    "fr": "le et avec que laquelle maison rue matin eau gens pensé où était être".split(),
    "es": "el y con que cual casa calle mañana agua gente pensado está donde niño".split(),
}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        language = rng.choice(list(WORDS))
        declared = language if i < 300 else None
        rows.append((i, " ".join(rng.choices(WORDS[language], k=20)), declared, f"h{i % 7}.example.{language}", language))
    rows += [(900, None, "en", None, ""), (901, "", None, None, ""), (902, "123 !!", "fr", "x.fr", ""), (903, "le et avec", "xx-YY", None, "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, language string")
    found = languages.identify(docs.withColumnRenamed("language", "truth"), F.col("text"), F.col("declared"), F.col("host"))
    for row in found.collect():
        assert row.accepted == (row.doc_id < 900 or row.doc_id == 903)
        if row.accepted:
            assert row.language == row.truth
    empty = languages.identify(docs.limit(0), F.col("text"), F.col("declared"), F.col("host"))
    assert empty.count() == 0 and empty.columns.count("language") == 1


def test_texts_in_other_languages_are_refused(spark):
    rng = random.Random(4)
    known = [(i, " ".join(rng.choices(WORDS[x], k=rng.randint(3, 60))), x if i < 600 else None) for i, x in enumerate(rng.choices(list(WORDS), k=1_000))]
    others = [
        "Мы живём в большом городе и каждый день ездим на работу на метро.",
        "私たちは大きな都市に住んでいて、毎日地下鉄で仕事に行きます。",
        "Wij wonen in een grote stad en gaan elke dag met de metro naar ons werk omdat de files erg lang zijn.",
        "xqzv kjwp bvnm qwrt zxcv plmk jhgf wqxz vbkj mnpq rtzx",
    ]
    rows = known + [(2_000 + i, text, None) for i, text in enumerate(others)] + [(3_000, "over there " * 20_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string")
    found = {r.doc_id: r.accepted for r in languages.identify(docs, F.col("text"), F.col("declared"), F.lit(None).cast("string")).collect()}
    assert not any(found[2_000 + i] for i in range(len(others)))
    assert np.mean([found[i] for i in range(600, 1_000)]) >= 0.99


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(i, f"some text {i % 2}") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 % 2, i % 2) for i in range(20)], "doc_id long, quality int, toxic int")
    assert toxicity.classify(docs.limit(0), labels).count() == 0
    for unusable in (labels.withColumn("doc_id", F.col("doc_id") + 100), labels.withColumn("quality", F.lit(None).cast("int")), labels.withColumn("toxic", F.lit(1))):
        assert {(r.quality, r.toxic, r.is_toxic) for r in toxicity.classify(docs, unusable).collect()} == {(None, None, None)}
    same = toxicity.classify(docs, labels.withColumn("quality", F.lit(0))).collect()
    assert len(same) == 20 and all(0 <= r.toxic <= 1 for r in same)


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(600):
        words = rng.choices([w for x in WORDS.values() for w in x], k=30)
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(["scoundrel", "scoundrels", "villainous"])  # made-up insults
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 3 > 0), int(toxic)))
    docs += [(1000, None), (1001, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame([*labels[:400], (1001, None, None), (5000, 1, 1)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.is_toxic for r in toxicity.classify(table, known).collect()}
    assert len(found) == 602 and not found[1000] and not found[1001]
    assert np.mean([found[i] == bool(toxic) for i, _, toxic in labels[400:]]) > 0.97
    assert {r.is_toxic for r in toxicity.classify(table, known.limit(0)).collect()} == {None}


def test_pieces_equal_the_reference_and_decode_back(spark):
    rng = random.Random(3)
    letters = list("ab  \n\t'_.s1<|>") + ["▁", "\x00", "é", "漢", "\U0001f600", "the", " of", "ing"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 20))) for _ in range(3000)] + ["", " ", "  ", "word " * 3000]
    with open(MODEL, "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    reference = SentencePieceProcessor(model_file=MODEL)
    ids = encoder.ids(texts)
    for text, found in zip(texts, ids, strict=True):
        assert np.frombuffer(found, "<u4").tolist() == reference.encode(text), repr(text)
    assert encoder.decode(ids) == [text.replace(pieces.MARK, " ") for text in texts]
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "a  b"), (3, "")], "doc_id long, text string")
    rows = pieces.encode_pieces(docs, MODEL).collect()
    assert len(rows) == 4 and all(r.restored for r in rows)
    assert pieces.encode_pieces(docs.limit(0), MODEL).count() == 0


def test_ids_come_from_the_rebuilt_tokenizer(monkeypatch):
    texts = ["the house by the water", "straße, morning", "thought 12 times"]
    with open(MODEL, "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    monkeypatch.setattr(encoder, "corrections", lambda words, found: {})
    expected = SentencePieceProcessor(model_file=MODEL).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.ids(texts)] == expected


def test_a_unigram_model_is_rebuilt():
    model = pieces.PieceModel(
        [("<unk>", 0.0, pieces.UNKNOWN), ("▁a", -1.0, 1), ("b", -2.0, 1), ("▁ab", -2.5, 1), ("▁", -5.0, 1)], kind=pieces.UNIGRAM
    )
    made = pieces.build_tokenizer(model)
    assert made.encode(" ab  a ").ids == [3, 1]
