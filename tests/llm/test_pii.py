"""Personal data, against the base patterns searched as they are. All names, numbers and addresses here are made up."""

import random
import re

from spendlens.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            if kind == "ip" and max(map(int, found[0].split("."))) > 255:
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and pii.luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            yield kind, *found.span()


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", "@", ".", "x@y.zz", "1", "22", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+", "+1 (555) 010-9999", " ", "-", "é", "%", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        assert [x[:3] for x in pii.base_spans(text)] == list(plain_spans(text)), repr(text)


def test_luhn_and_mod97():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    assert pii.mod97("GB82WEST12345698765432") and not pii.mod97("GB83WEST12345698765432")


def test_proposals_find_what_lies_between_other_numbers():
    text = "call +1 (555) 010-9999 4111111111111111 now, IBAN GB82 WEST 1234 5698 7654 32."
    assert [(x.kind, text[x.start : x.end], x.base) for x in pii.find_spans(text)] == [
        ("card", "4111111111111111", False),
        ("phone", "+1 (555) 010-9999", False),
        ("iban", "GB82 WEST 1234 5698 7654 32", False),
    ]
    assert pii.redact(text) == "call <PHONE> <CARD> now, IBAN <IBAN>."
    assert pii.find_spans("order 4111111111111112 of 1234567890123") == []


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1 " * 200_000, "+1" + " " * 300_000, "a@" * 150_000, "1." * 150_000):
        pii.find_spans(text)


def test_addresses_with_very_many_zeros():
    assert [x[:3] for x in pii.find_spans("0" * 5_000 + ".1.1.1 0.0.0.0256")] == [("ip", 0, 5_006)]


def test_many_matches_take_linear_time():
    lines = "card 4111111111111111 and 4111111111111111\n" * 40_000  # made-up numbers
    assert len(pii.find_spans(lines)) == 80_000


def test_tables(spark):
    rows = [(1, "mail x.y@example.com", "k"), (2, None, None), (3, "", "e"), (3, "10.0.0.1 é 10.0.0.2", "r"), (None, "plain", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {(r.doc_id, r.spans) for r in pii.scan_documents(docs).collect()}
    assert found == {(1, "email:5:20"), (2, ""), (3, ""), (3, "ip:0:8,ip:11:19"), (None, "")}
    redacted = pii.redact_documents(docs)
    assert redacted.columns == docs.columns
    assert sorted(map(tuple, redacted.collect()), key=str) == sorted(
        [(1, "mail <EMAIL>", "k"), (2, None, None), (3, "", "e"), (3, "<IP> é <IP>", "r"), (None, "plain", "n")], key=str
    )
    assert pii.scan_documents(docs.limit(0)).count() == 0
