"""The corpus pipeline on a small table. All texts are made up."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = {
    "en": "the and with that which there would their house street morning water people thought".split(),
    "de": "der und mit dass welche dort haus straße morgen wasser leute gedacht nicht über".split(),
}


def test_pipeline_packs_what_its_stages_keep(spark, scratch):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS[x], k=200)) for x in ("en", "de") * 20]
    shared = texts[0][: texts[0].index(" ", 400)]
    rows = [(i, text, "en" if i % 2 == 0 else "de") for i, text in enumerate(texts)]
    rows += [(100, texts[3], "de"), (101, "Мы живём в большом городе и каждый день ездим на работу.", None), (102, None, "en")]
    rows += [(103, f"{texts[2]} {shared} write to a.b@example.com", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"source": F.lit("s"), "n_chars": F.length("text")})
    docs.write.parquet(f"{scratch}/documents.parquet")

    known = corpus_pipeline.known_languages(spark, docs, scratch)
    assert known.columns == docs.columns and {r.doc_id for r in known.collect()} == {r[0] for r in rows} - {101, 102}
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {r[0] for r in rows} - {100, 101, 102}
    assert all(r.offset + r.length <= 2048 for r in packed)
    lengths = {r.doc_id: r.length for r in packed}
    assert lengths[103] < 40 < lengths[2]  # only the words behind the repeated passages are left
