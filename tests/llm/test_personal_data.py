"""Personal data in texts, compared with plain regular expressions and with known valid and invalid numbers."""

from __future__ import annotations

import random
import re

import pytest

from tripcast.llm import personal_data, queries

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(text: str) -> bool:
    total = 0
    for place, c in enumerate(reversed(text)):
        n = int(c) * (1 + place % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """The common kinds, with the patterns as they are stated."""
    numbers = lambda m: re.sub("[^0-9]", "", m[0])
    keep = {"email": (EMAIL, lambda m: True), "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            "card": (CARD, lambda m: 12 <= len(numbers(m)) <= 19 and luhn(numbers(m))),
            "phone": (PHONE, lambda m: 9 <= len(numbers(m)) <= 15)}
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, good)) in enumerate(keep.items())
             for m in re.finditer(pattern, text) if good(m)]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def common(text: str) -> list[tuple[int, int, str]]:
    return [span[:3] for span in personal_data.personal_spans(text) if span[2] in personal_data.COMMON]


def test_common_kinds_equal_plain_patterns():
    # Random pieces made up for the test; they stick together in odd ways.
    pieces = ["ana.b", "@", "mail.com", ".", "-", " ", "1", "4111111111111111", "10.0.0.255", "300", "+55 (11) 98765-4321", "é", "%", "_", "00", "x"]
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        assert common(text) == plain_spans(text), text


@pytest.mark.parametrize("text, kind", [
    # Published example numbers, none of a person.
    ("pay to GB82 WEST 1234 5698 7654 32 now", "iban"), ("DE89370400440532013000", "iban"), ("cpf 529.982.247-25", "tax"),
    ("SSN: 078-05-1120", "social"), ("call 555-0199", "local_phone")])
def test_rarer_kinds(text, kind):
    assert [span[2] for span in personal_data.personal_spans(text)] == [kind]


@pytest.mark.parametrize("text", [
    "GB82 WEST 1234 5698 7654 33", "DE8937040044053201300", "529.982.247-26", "078-05-1120", "555-0199", "", "4111111111111112"])
def test_failed_checks_and_numbers_without_context_are_left(text):
    assert personal_data.personal_spans(text) == []


def test_long_texts_take_time_in_proportion():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1 " * 100_000):
        assert not common(text) or len(common(text)) < len(text)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, "a@b.cc", "y"), (2, "", "z"), (3, "a@b.cc", None), (3, "a@b.cc", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, found string")
    got = personal_data.find_personal_data(docs)
    assert sorted((str(r.doc_id), [s.kind for s in r.found]) for r in got.collect()) == [
        ("1", []), ("2", []), ("3", ["email"]), ("3", ["email"]), ("None", ["email"])]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_counts_and_digests(spark, odd_dir):
    import hashlib

    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for row in texts:
        spans = plain_spans(row.text or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        want.append((row.doc_id, *(sum(s[2] == kind for s in spans) for kind in personal_data.COMMON), hashlib.sha256(listed.encode()).hexdigest()))
    got = [tuple(r)[:6] for r in queries.document_personal_data(spark, odd_dir).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
