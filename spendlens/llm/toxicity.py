"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after the other, and each model also sees the
probabilities of the categories before it. In training these come from models
that did not see the document (out-of-fold predictions), as they will be for new
documents.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.staging import bounded_sample, staged

#: Labelled documents used for training, at most.
TRAINING_DOCS = 20_000
#: A word stands for its first letters, cut at these lengths, so that inflected and compound forms count together.
STEMS = (4, 5, 6)
#: Stems known to the models: those whose presence depends most on a category (chi-squared), at most and at least.
VOCABULARY, LEAST_CHI_SQUARED = 4_000, 15.0
FOLDS = 3


@dataclass
class Chain:
    words: CountVectorizerModel
    categories: list[str]
    models: list[LogisticRegressionModel]
    threshold: float  # for the last category

    def score(self, docs: DataFrame) -> DataFrame:
        """`docs` (doc_id, text) with the probability of each category, in columns of their names."""
        rows = self.words.transform(docs.select("doc_id", _stems("text").alias("stems"))).select("doc_id", "words")
        for i, (category, model) in enumerate(zip(self.categories, self.models, strict=True)):
            rows = _predicted(_with_earlier(rows, self.categories[:i]), model, category)
        return rows.select("doc_id", *self.categories)


def _stems(text: str) -> Column:
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\pL+"), F.lit(0))

    def cut(length: int) -> Column:
        return F.transform(words, lambda word: F.substring(word, 1, length))

    return F.array_distinct(F.concat(*map(cut, STEMS)))


def _with_earlier(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["words", *earlier], outputCol="features").transform(rows)


def _predicted(rows: DataFrame, model: LogisticRegressionModel, category: str) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn(category, vector_to_array("chance")[1]).drop("features", "chance", "raw", "guess")


def _telling_stems(split: DataFrame, labels: list[str]) -> list[str]:
    """The stems whose presence in a document depends most on one of `labels`."""
    totals = split.agg(F.count("*").alias("n"), *(F.sum(x).alias(x) for x in labels)).first()
    found = split.select(F.explode("stems").alias("stem"), *labels).groupBy("stem").agg(F.count("*").alias("n"), *(F.sum(x).alias(x) for x in labels))

    def chi_squared(label: str) -> Column:
        n, yes, both, here = F.lit(float(totals.n or 0)), F.lit(totals[label]), F.col(label), F.col("n")
        return F.try_divide(n * F.pow(both * n - here * yes, F.lit(2.0)), here * (n - here) * yes * (n - yes))

    score = F.greatest(*(F.coalesce(chi_squared(x), F.lit(0.0)) for x in labels), F.lit(0.0))
    best = found.select("stem", score.alias("score")).where(F.col("score") >= LEAST_CHI_SQUARED).orderBy(F.desc("score"), "stem")
    return [row.stem for row in best.limit(VOCABULARY).collect()]


def _complete(categories: Iterable[str]) -> str:
    return " and ".join(f"{x} in (0, 1)" for x in categories)


def train(labelled: DataFrame, categories: list[str]) -> Chain:
    """A chain over `categories`, columns of `labelled` (doc_id, text, ...) that hold 0 or 1; rows with a null are left out."""
    known = labelled.where(_complete(categories))
    split = staged(known.select("doc_id", _stems("text").alias("stems"), *(F.col(x).cast("double").alias(f"is_{x}") for x in categories)), "labelled")
    known_stems = _telling_stems(split, [f"is_{x}" for x in categories])
    counts = CountVectorizerModel.from_vocabulary(known_stems or ["-"], inputCol="stems", outputCol="words").setBinary(True)
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")
    rows = staged(counts.transform(split).select("doc_id", "words", fold, *(f"is_{x}" for x in categories)), "features")

    models = []
    for i, category in enumerate(categories):
        learner = LogisticRegression(
            featuresCol="features", labelCol=f"is_{category}", probabilityCol="chance", rawPredictionCol="raw", predictionCol="guess", regParam=0.001, maxIter=15, standardization=False
        )
        features = _with_earlier(rows, categories[:i])
        models.append(learner.fit(features))
        parts = [_predicted(features.where(F.col("fold") == n), learner.fit(features.where(F.col("fold") != n)), category) for n in range(FOLDS)]
        rows = staged(reduce(DataFrame.union, parts), "out-of-fold")
    return Chain(counts, categories, models, _best_threshold(rows, categories[-1]))


def _best_threshold(rows: DataFrame, category: str) -> float:
    """The probability that separates the category best (by F1) among out-of-fold predictions."""
    steps = rows.groupBy(F.floor(F.col(category) * 100).alias("step")).agg(F.sum(f"is_{category}").alias("yes"), F.count("*").alias("n"))
    counts = {row.step: (row.yes, row.n) for row in steps.collect()}  # 101 steps at most
    wanted = sum(yes for yes, _ in counts.values())

    def f1(least: int) -> float:
        found = [x for step, x in counts.items() if step >= least]
        return 2 * sum(yes for yes, _ in found) / (sum(n for _, n in found) + wanted)

    best = max(map(f1, range(1, 100)))
    equal = [step for step in range(1, 100) if f1(step) == best]
    return equal[len(equal) // 2] / 100


def classify(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic")) -> DataFrame:
    """A row for each row of `docs`: doc_id, the probability of each category, and is_<last category>, by the threshold that was best in training.

    `labels` has doc_id and the categories as 0 or 1. Up to TRAINING_DOCS of its
    rows train the chain. Null and empty texts have no words, which gives them the
    categories' base rates. Without labels of both values among `docs` all is null.
    """
    sample = bounded_sample(labels.where(f"doc_id is not null and {categories[-1]} is not null"), TRAINING_DOCS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", *categories)), "doc_id").where(_complete(categories))
    if labelled.agg(F.count_distinct(categories[-1])).first()[0] < 2:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(x) for x in categories), F.lit(None).cast("boolean").alias(f"is_{categories[-1]}"))
    chain = train(labelled, list(categories))
    return chain.score(docs).withColumn(f"is_{categories[-1]}", F.col(categories[-1]) >= chain.threshold)
