"""Licence notices in lines, within lines and over several lines, compared with a search over all windows."""

from __future__ import annotations

import random
import re
import textwrap

import pytest
from tripcast.llm import licences

WORDS = "river stone paper garden window music silver answer winter bridge letter forest".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def words(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def pairs(some: list[str]) -> set:
    return set(zip(some, some[1:]))


def best_window(text: str, template: str) -> float:
    """The highest Dice coefficient of any window of the template's length."""
    own, all_words = words(template), words(text)
    dice = lambda a, b: 2 * len(a & b) / (len(a) + len(b))
    return max(dice(pairs(all_words[i:i + len(own)]), pairs(own)) for i in range(max(1, len(all_words) - len(own) + 1)))


def test_every_notice_is_found_within_a_line_and_wrapped(spark):
    texts = []
    for i, (_, notice, _) in enumerate(licences.NOTICES):
        texts.append(f"{prose(i, 300)} {notice} {prose(i + 1, 40)}")
        texts.append(f"{prose(i, 20)}\n" + "\n".join(textwrap.wrap(f"{prose(i + 2, 5)} {notice} {prose(i, 9)}", 50)))
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    best = {(r.doc_id, r.licence): r.dice for r in found}
    for i, (licence, _, _) in enumerate(licences.NOTICES):
        for doc_id in (2 * i, 2 * i + 1):
            assert best[doc_id, licence] == pytest.approx(1.0)
            assert {name for found_in, name in best if found_in == doc_id} == {licence}


def test_changed_words_give_the_dice_of_the_best_window(spark):
    rng, notice = random.Random(5), next(text for _, text, _ in licences.NOTICES if text.startswith("Permission is hereby"))
    texts = []
    for changes in range(0, 30, 2):
        changed = notice.split(" ")
        for at in rng.sample(range(len(changed)), changes):
            changed[at] = rng.choice(WORDS)
        texts.append(f"{prose(changes, 700)} {' '.join(changed)} {prose(changes + 1, 200)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.dice for r in licences.find_licences(docs).collect() if r.licence == "MIT"}
    want = {i: dice for i, text in enumerate(texts) if (dice := best_window(text, notice)) >= 0.8}
    assert len(want) > 3 and len(want) < len(texts)
    assert got == pytest.approx(want)


def test_odd_rows_and_own_templates(spark):
    own = spark.createDataFrame([("house", "Free for use within the house of the owner"), ("none", ""), ("null", None)], "licence string, text string")
    rows = [(1, None), (2, ""), (3, "x: free for use within the house of the owner"), (3, "x: free for use within the house of the owner"), (4, "house")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS licence", "1 AS words", "2 AS pairs")
    assert [tuple(r)[:2] for r in licences.find_licences(docs, own).collect()] == [(3, "house")]
    assert licences.find_licences(docs.limit(0)).count() == 0
    assert licences.find_licences(docs, own.limit(0)).count() == 0
