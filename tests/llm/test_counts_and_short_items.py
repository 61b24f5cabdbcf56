"""Credential counts, test items of a few words, and toxicity scores that do not grow with repetition."""

from __future__ import annotations

import hashlib
import re

from tripcast.llm import credentials, decontamination, queries, toxicity

CREDENTIALS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}


def test_credential_counts_and_digests_equal_plain_patterns(spark, odd_dir):
    want = []
    for row in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect():
        found = sorted((m.start(), i, m.end()) for i, (pattern, good) in enumerate(CREDENTIALS.values())
                       for m in re.finditer(pattern, row.text or "") if good(m))
        listed = ",".join(f"{credentials.KINDS[i]}:{start}:{end}" for start, i, end in found)
        want.append((row.doc_id, *(sum(f[1] == i for f in found) for i in range(3)), hashlib.sha256(listed.encode()).hexdigest()))
    got = [tuple(r)[:5] for r in queries.document_credentials(spark, odd_dir).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert any(row[1] for row in want)


def test_items_of_few_words_are_found(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([(1, f"{filler} quick brown foxes jump {filler}"), (2, filler), (3, "foxes quick jump brown")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Quick brown foxes jump"), (8, "brown foxes"), (9, None)], "item_id long, text string")
    found = decontamination.find_test_items(docs, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (1, 8)]


def test_repeating_a_telling_word_stops_counting(spark):
    rows = [(f"plain words number {i}", 0) for i in range(60)] + [(f"awful words number {i}", 1) for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    docs = spark.createDataFrame([("awful " * n,) for n in (1, 3, 50)] + [("plain",), (None,)], "text string")
    scores = [r.p_toxic for r in toxicity.score(docs, labelled, ["toxic"]).collect()]
    assert scores[0] < scores[1] == scores[2]
    assert max(scores[3:]) < 0.5 < scores[0]
