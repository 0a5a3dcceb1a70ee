"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Four kinds have a fixed definition, the base spans: `email`, `ip`, `card` and
`phone`. They are always reported. Where numbers stand side by side, a base
pattern runs over several of them and its match fails the length or checksum
test. Narrower patterns then propose spans inside the text that base spans
leave; these, and `iban`, count only from a score of ACCEPT on.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.staging import in_small_batches
from spendlens.llm.tokens import text_slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match starts where a run of digits does: an earlier match always ends at the end of one.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

ONE_CARD = re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7})(?![0-9])")
ONE_PHONE = re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")

#: Kind, pattern, score of the pattern alone, words nearby that support it.
PROPOSALS = (
    ("card", ONE_CARD, 0.2, re.compile(r"card|visa|master|amex|credit|debit|karte|carte|tarjeta", re.I)),
    ("phone", ONE_PHONE, 0.5, re.compile(r"phone|call|tel|mobile|fax|anruf|appel|llama", re.I)),
    ("iban", IBAN, 0.2, re.compile(r"iban|account|bank|konto|compte|cuenta", re.I)),
)
CHECKSUM_SCORE, CONTEXT_SCORE, CONTEXT_CHARS = 0.4, 0.2, 40
ACCEPT = 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    base: bool


def luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number's check digits fit, letters counting from A = 10."""
    return int("".join(str(int(x, 36)) for x in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of `[A-Za-z0-9._%+-]+@` and DOMAIN, found from each @ outwards, which takes linear time."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at + 1)):
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """All spans of the base kinds, by kind, then start."""
    spans = [Span("email", *x, 1.0, True) for x in _emails(text)] if "@" in text else []
    for found in IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x[-3:]) <= 255 for x in found[0].split(".")):
            spans.append(Span("ip", *found.span(), 1.0, True))
    for found in CARD.finditer(text):
        if len(found[0]) >= 13 and 13 <= len(number := _digits(found[0])) <= 19 and luhn(number):
            spans.append(Span("card", *found.span(), 1.0, True))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 9 <= len(_digits(found[0])) <= 15:
                spans.append(Span("phone", *found.span(), 1.0, True))
    return spans


def _taken(spans: list[Span]) -> tuple[list[int], list[int]]:
    """The starts of `spans` in order, and for each the furthest end up to it."""
    order = sorted((x.start, x.end) for x in spans)
    return [start for start, _ in order], list(accumulate((end for _, end in order), max))


def find_spans(text: str) -> list[Span]:
    """Base spans and accepted proposals that overlap none of them, by kind, then start. An empty text has none."""
    spans = base_spans(text)
    for kind, pattern, score, words in PROPOSALS:
        if kind == "phone" and "+" not in text:
            continue
        starts, ends = _taken(spans)  # matches of one pattern don't overlap each other
        for found in pattern.finditer(text):
            start, end = found.span()
            if (before := bisect_left(starts, end)) and ends[before - 1] > start:
                continue
            own = score
            if kind == "card" and luhn(_digits(found[0])) or kind == "iban" and mod97(found[0].replace(" ", "")):
                own += CHECKSUM_SCORE
            elif kind != "phone":
                continue
            if words.search(text, max(0, start - CONTEXT_CHARS), start) or words.search(text, end, end + CONTEXT_CHARS):
                own += CONTEXT_SCORE
            if own >= ACCEPT:
                spans.append(Span(kind, start, end, round(own, 2), False))
    return sorted(spans, key=lambda x: (KINDS.index(x.kind), x.start))


def _listed(spans: Iterable[Span]) -> str:
    return ",".join(f"{x.kind}:{x.start}:{x.end}" for x in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """The personal data of every text, a row for each row of `docs`.

    Columns: doc_id; n_email, n_ip, n_card, n_phone (base spans); base_sha256
    (of the base spans as text); spans (all spans, `kind:start:end` in code
    points, comma-joined); n_added and lowest_score of the spans the proposals
    added. A null text counts as empty and has no spans.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [find_spans(text or "") for text in batch.column(1).to_pylist()]
            base = [[x for x in spans if x.base] for spans in rows]
            added = [[x.score for x in spans if not x.base] for spans in rows]
            counts = {f"n_{kind}": pa.array([sum(x.kind == kind for x in spans) for spans in base], pa.int64()) for kind in BASE_KINDS}
            columns = {"doc_id": batch.column(0)} | counts | {
                "base_sha256": pa.array([hashlib.sha256(_listed(x).encode()).hexdigest() for x in base]),
                "spans": pa.array(map(_listed, rows), pa.string()),
                "n_added": pa.array(map(len, added), pa.int64()),
                "lowest_score": pa.array([min(x, default=None) for x in added], pa.float64()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
        "base_sha256 string, spans string, n_added long, lowest_score double",
    )


def redact(text: str) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans share the first one's."""
    parts, done = [], 0
    for span in sorted(find_spans(text), key=lambda x: x.start):
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]]) if done else text


def redact_documents(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in `text` replaced; all other columns and texts stay as they are."""

    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(redact, na_action="ignore")

    return in_small_batches(docs).withColumn("text", redacted("text"))
