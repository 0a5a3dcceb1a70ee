"""Language identification that weighs the text against what else is known about a document.

Four kinds of evidence are combined as independent given the language:

- the text: likelihoods of its letter triples under a model of each language;
- the declared language, such as the `lang` attribute of a page's markup;
- the address suffix, where a country uses one language;
- the host's other documents. Their languages are counted by grouped
  aggregation; a host with few documents leans on its domain's, and that on all.

A text in none of the languages still has a likeliest one. It is refused when its
letters fit that one worse than nearly all texts do that trained the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.staging import bounded_sample, in_small_batches, staged
from spendlens.llm.tokens import text_slices

LANGUAGES = ("de", "en", "es", "fr")
#: Country suffixes whose sites mostly use one of the languages.
SUFFIXES = {"de": "de", "at": "de", "uk": "en", "us": "en", "au": "en", "ie": "en", "es": "es", "mx": "es", "ar": "es", "cl": "es", "fr": "fr"}
#: Documents with a declared language that train the letter model.
TRAINING_DOCS = 20_000
TRIPLES = 1 << 15
#: A text counts as this many independent triples at most: its letters depend on each other.
MOST_EVIDENCE = 60
#: Probability that a declared language, or the one of an address suffix, is right.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
#: Documents that the wider group counts as, when a host's languages are estimated.
SMOOTHING = 20.0
ACCEPT = 0.5
#: The part of the training texts that fit their language too badly, and how much worse than these other texts may fit.
MISFITS, TOLERANCE = 0.002, 1.25


@dataclass
class LetterModel:
    """Log probabilities (triples by languages) and how far below the expected one a text's mean may lie, by its length class."""

    chances: np.ndarray
    least_fit: np.ndarray

    @property
    def expected(self) -> np.ndarray:
        """The mean log probability of a language's own triples."""
        return (np.exp(self.chances) * self.chances).sum(axis=0)


def _length_class(triples: np.ndarray) -> np.ndarray:
    """0 for no triples, and a class for each fourfold length, up to 1,024 and more."""
    return np.searchsorted([1, 4, 16, 64, 256, 1024], triples, side="right")


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number below TRIPLES for each three bytes in a row, and where each text's end; white space counts as one letter."""
    texts = pc.utf8_lower(pc.replace_substring_regex(pc.fill_null(texts.cast(pa.string()), ""), r"[\s\d[:punct:]]+", " "))
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8).astype(np.uint32)
    codes = (letters[:-2] * 1_009 + letters[1:-1] * 131 + letters[2:]) % TRIPLES if len(letters) > 2 else letters[:0]
    return codes, np.minimum(np.cumsum(lengths), len(codes))


def letter_model(docs: DataFrame) -> LetterModel:
    """The model of all languages, from up to TRAINING_DOCS of `docs` (text, declared)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            declared = batch.column(1)
            for at, language in enumerate(LANGUAGES):
                codes, _ = _triples(batch.column(0).filter(pc.equal(declared, language)))
                counts = np.bincount(codes, minlength=TRIPLES)
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), at)), pa.array(some), pa.array(counts[some])], names=["language", "triple", "n"])

    known = docs.where(F.col("declared").isin(*LANGUAGES) & F.col("text").isNotNull()).select("text", "declared")
    known = staged(bounded_sample(known, TRAINING_DOCS), "language-sample")
    rows = known.mapInArrow(count, "language long, triple long, n long").groupBy("language", "triple").agg(F.sum("n").alias("n")).collect()
    counts = np.full((TRIPLES, len(LANGUAGES)), 0.5)
    for row in rows:  # at most TRIPLES for each language
        counts[row.triple, row.language] += row.n
    model = LetterModel(np.log(counts / counts.sum(axis=0)).astype(np.float32), np.full(7, -np.inf))
    total, expected = counts.sum(axis=0), model.expected

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How far each text's mean lies below the expected one under a model that has not seen the text."""
        for batch in text_slices(batches):
            languages, (codes, ends) = [LANGUAGES.index(x) for x in batch.column(1).to_pylist()], _triples(batch.column(0))
            sizes, gaps = np.diff(ends, prepend=0), []
            for language, own in zip(languages, np.split(codes, ends[:-1]), strict=True):
                seen, times = np.unique(own, return_counts=True)
                others = np.maximum(counts[seen, language] - times, 0.5) / (total[language] - len(own) + 1)
                gaps.append(float(np.log(others) @ times) / max(len(own), 1) - expected[language])
            yield pa.RecordBatch.from_arrays([pa.array(_length_class(sizes), pa.int64()), pa.array(gaps, pa.float64())], names=["class", "gap"])

    worst = known.mapInArrow(fit, "class long, gap double").groupBy("class").agg(F.percentile_approx("gap", MISFITS, 100_000).alias("gap"))
    worst = {row["class"]: min(row.gap, 0.0) * TOLERANCE for row in worst.collect()}
    model.least_fit[1:] = [worst.get(i, min(worst.values(), default=-np.inf)) for i in range(1, 7)]
    return model


def _text_fit(texts: pa.Array, model: LetterModel) -> tuple[np.ndarray, np.ndarray]:
    """The mean log probability of each text's triples for each language, and their number; zeros for a text without letters."""
    parts = text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])])
    found = [(np.zeros((0, len(LANGUAGES))), np.zeros(0, np.int64)), *(_slice_fit(part.column(0), model.chances) for part in parts)]
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _slice_fit(texts: pa.Array, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, ends = _triples(texts)
    starts = np.append(0, ends[:-1])
    sizes, means = ends - starts, np.zeros((len(ends), len(LANGUAGES)))
    if len(filled := np.flatnonzero(sizes)):
        sums = np.stack([np.add.reduceat(chances[:, i][codes], starts[filled], dtype=np.float64) for i in range(len(LANGUAGES))], axis=1)
        means[filled] = sums / sizes[filled, None]
    return means, sizes


def _stated_evidence(values: list[str | None], right: float) -> np.ndarray:
    """Log likelihoods of a stated language; zeros where none or another is stated."""
    table = {name: np.where(np.arange(len(LANGUAGES)) == i, np.log(right), np.log((1 - right) / (len(LANGUAGES) - 1))) for i, name in enumerate(LANGUAGES)}
    none = np.zeros(len(LANGUAGES))
    return np.array([table.get(x, none) for x in values]).reshape(-1, len(LANGUAGES))


def _posterior(fit: tuple[np.ndarray, np.ndarray], declared: pa.Array, suffix: pa.Array, prior: np.ndarray | float) -> np.ndarray:
    means, sizes = fit
    total = means * np.minimum(sizes, MOST_EVIDENCE)[:, None] + _stated_evidence(declared.to_pylist(), DECLARED_RIGHT)
    total += _stated_evidence([SUFFIXES.get(x) for x in suffix.to_pylist()], SUFFIX_RIGHT) + np.log(prior)
    total = np.exp(total - total.max(axis=1, keepdims=True, initial=-np.inf)) if len(total) else total
    return total / total.sum(axis=1, keepdims=True)


def host_priors(docs: DataFrame, model: LetterModel) -> DataFrame:
    """(host, prior): the share of each language among a host's documents (text, declared, host, suffix)."""

    @F.arrow_udf("int")
    def likeliest(texts: pa.Array, declared: pa.Array, suffix: pa.Array) -> pa.Array:
        return pa.array(_posterior(_text_fit(texts, model), declared, suffix, 1.0).argmax(axis=1), pa.int32())

    guessed = docs.where("host is not null").select("host", "suffix", likeliest("text", "declared", "suffix").alias("language"))
    ones = [F.sum((F.col("language") == i).cast("double")) for i in range(len(LANGUAGES))]
    hosts = staged(guessed.groupBy("host", "suffix").agg(F.array(*ones).alias("n")), "hosts")
    sums = F.array(*(F.sum(F.col("n")[i]) for i in range(len(LANGUAGES))))

    def smoothed(counts: str, wider: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, wider, lambda n, share: (n + SMOOTHING * share) / (total + SMOOTHING))

    even = F.array(*(F.lit(1 / len(LANGUAGES)) for _ in LANGUAGES))
    overall = hosts.agg(sums.alias("all")).select(smoothed("all", even).alias("overall"))
    suffixes = hosts.groupBy("suffix").agg(sums.alias("all")).crossJoin(F.broadcast(overall))  # one row on the right
    suffixes = suffixes.select(F.col("suffix").alias("own_suffix"), smoothed("all", F.col("overall")).alias("wider"))
    joined = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("own_suffix")))
    return staged(joined.select("host", smoothed("n", F.col("wider")).alias("prior")), "host-priors")


def identify(docs: DataFrame, text: Column, declared: Column, host: Column) -> DataFrame:
    """`docs` with `language`, its `probability`, and `accepted`: whether the text has letters that fit the language, which is likely enough.

    `declared` may hold a regional form such as en-GB. Null evidence counts for
    no language; a null text has no letters and is not accepted. Columns named
    like the three new ones are replaced.
    """
    named = in_small_batches(docs).select(
        F.struct("*").alias("whole"),
        text.alias("text"),
        F.lower(F.substring_index(F.trim(declared), "-", 1)).alias("declared"),
        F.lower(host).alias("host"),
        F.when(host.contains("."), F.lower(F.substring_index(host, ".", -1))).alias("suffix"),
    )
    model = letter_model(named)
    priors = host_priors(named, model)

    @F.arrow_udf("language string, probability double, accepted boolean")
    def judged(texts: pa.Array, declared: pa.Array, suffix: pa.Array, prior: pa.Array) -> pa.Array:
        even = [1 / len(LANGUAGES)] * len(LANGUAGES)
        shares = np.array([x or even for x in prior.to_pylist()]).reshape(-1, len(LANGUAGES))
        fit = _text_fit(texts, model)
        posterior = _posterior(fit, declared, suffix, shares)
        best, letters = posterior.argmax(axis=1), pc.match_substring_regex(pc.fill_null(texts.cast(pa.string()), ""), r"\pL")
        likely = posterior.max(axis=1, initial=0)
        gap = fit[0][np.arange(len(best)), best] - model.expected[best]
        accepted = letters.to_numpy(zero_copy_only=False) & (likely >= ACCEPT) & (gap >= model.least_fit[_length_class(fit[1])])
        return pa.StructArray.from_arrays([pa.array([LANGUAGES[i] for i in best], pa.string()), pa.array(likely), pa.array(accepted)], names=["language", "probability", "accepted"])

    rows = named.join(priors, "host", "left").withColumn("found", judged("text", "declared", "suffix", "prior"))
    new = ("language", "probability", "accepted")
    return rows.select(*(F.col("whole")[x].alias(x) for x in docs.columns if x not in new), *(F.col("found")[x].alias(x) for x in new))
