"""Operators over documents, on small tables made up for the tests."""

import random

import pytest

from tripcast.llm import credentials, decontamination, licences, near_duplicates, scoring, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, group_id string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 7))) for _ in range(n))


def documents(spark, texts):
    """The texts as documents, with a repeated row and columns that clash with those of the operators."""
    rows = [(i, t, None if i % 3 else "en", "hub", None if t is None else len(t), "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def overlap(a: str, b: str) -> float:
    one, two = ({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} for w in (a.split(), b.split()))
    return len(one & two) / len(one | two)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    texts = []
    for seed in range(6):
        words = prose(seed, 120).split()
        texts += [" ".join(words), " ".join(words[:-3]), " ".join([*words[:60], "changed", *words[61:]]), " ".join(words[40:])]
    texts += [texts[0]] * 30 + [None, "", "  ", "one", "one", "one two"]
    group = {i: i for i in range(len(texts))}
    for i, text in enumerate(texts):
        for j in range(i):
            if (text or "").split() and (texts[j] or "").split() and overlap(text, texts[j]) >= 0.8:
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    got = near_duplicates.group_near_duplicates(documents(spark, texts), small=2, rounds=1).collect()
    assert {r.doc_id: r.group_id for r in got} == group and len(got) == len(texts)


def test_every_link_of_a_large_group_is_counted(spark, monkeypatch):
    words = prose(7, 150).split()
    texts = [" ".join([*words[:i], "changed", *words[i + 1:150 - i % 7]]) for i in range(0, 120, 3)] + [" ".join(words)] * 3
    kinds = sorted(set(texts))
    links = {t: sum(overlap(t, other) >= 0.87 for other in kinds if other != t) for t in kinds}
    assert 0 < min(links.values()) < max(links.values())
    for size in (near_duplicates.GROUP_BYTES, 20_000):
        monkeypatch.setattr(near_duplicates, "GROUP_BYTES", size)
        got = near_duplicates.group_near_duplicates(documents(spark, texts), threshold=0.87).collect()
        assert {r.doc_id: r.n_links for r in got} == {i: links[t] for i, t in enumerate(texts)}


def test_items_are_found_whole_but_not_by_their_words_alone(spark):
    items = [prose(50, 20), prose(51, 40), prose(52, 12)]
    shuffled = items[1].split()
    random.Random(1).shuffle(shuffled)
    texts = [prose(1, 300) + " " + items[0].upper() + " " + prose(2, 50), items[1], " ".join(shuffled), prose(3, 900), None, "", items[2] + " x"]
    table = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (1, items[1])], "item_id long, text string")
    got = decontamination.find_test_items(documents(spark, texts), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (1, 1), (6, 2)]
    assert decontamination.find_test_items(documents(spark, texts), table.limit(0)).count() == 0


def test_weak_credentials_are_reported_beside_their_complement_only(spark):
    # Credentials made up for the test.
    key, secret = "AKIA" + "Q7" * 8, "Ab3/" * 10
    texts = [f"é {key} then {secret}", secret, f"see https://made.example and password = 'longenough1'",
             "https://made.example", f"{key}{' .' * 400}{secret}", "token: short", None]
    got = {r.doc_id: r for r in credentials.find_credentials(documents(spark, texts))
           .select("doc_id", credentials.listed("spans").alias("spans")).collect()}
    assert got[0].spans == "access:2:22,secret:28:68" and got[4].spans == "access:0:20"
    assert got[2].spans == "endpoint:4:24,assign:29:52" and [got[i].spans for i in (1, 3, 5, 6)] == [""] * 4
    clean = credentials.redact_credentials(documents(spark, texts), "#")
    assert clean.columns == documents(spark, texts).columns
    assert {r.doc_id: r.text for r in clean.collect()} == {**dict(enumerate(texts)), 0: "é # then #", 2: "see https://made.example and #'",
                                                          4: f"#{' .' * 400}{secret}"}


def test_shards_are_equal_in_bytes_even_with_one_source_and_many_copies(spark):
    texts = [prose(i, 5 + i % 40) for i in range(300)] + ["copy of a text"] * 200 + [None, ""]
    docs = documents(spark, texts)
    got = sharding.assign_shards(docs, 3_000, cell_rows=10).collect()
    assert sorted(r.doc_id for r in got) == sorted([0, *range(len(texts))])
    shards = {}
    for row in got:
        shards.setdefault(row.shard, []).append(row)
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert len(shards) & (len(shards) - 1) == 0 and max(sizes) <= 3_000 and max(sizes) - min(sizes) < 600
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    assert sharding.assign_shards(docs.limit(0), 10).count() == 0


def test_licence_notices_are_found_in_lines_of_any_text(spark):
    texts = [prose(1, 500) + "\nReleased under the MIT licence.", "RELEASED UNDER THE MIT LICENSE", prose(2, 90) + " license", None, "",
             "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."]
    got = {(r.doc_id, r.licence): r.dice for r in licences.find_licences(documents(spark, texts), threshold=0.7).collect()}
    assert got == {(0, "MIT"): 0.75, (1, "MIT"): 1.0, (5, "CC-BY-NC-4.0"): 1.0, (5, "Apache-2.0"): 1.0}


def test_the_chain_learns_both_categories_and_scores_held_out_texts(spark):
    # Made-up insults mark the toxic texts.
    def made(i):
        bad = i % 3 == 0
        return i, prose(i, 60) + (" you zorgface snibbler " if bad else " ") + prose(-i, 30), int(i % 5 == 0), int(bad)
    rows = [made(i) for i in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string, low int, toxic int")
    texts = [made(i)[1] for i in range(1000, 1060)] + [None, ""]
    got = {r.doc_id: r for r in toxicity.score(documents(spark, texts), known, ["low", "toxic"]).collect()}
    right = sum((got[i].p_toxic > 0.5) == ((1000 + i) % 3 == 0) for i in range(60))
    assert right >= 57 and got[60].p_toxic < 0.5 and got[60].text is None
    empty = toxicity.score(documents(spark, texts), known.limit(0), ["low", "toxic"]).first()
    assert empty.p_toxic == pytest.approx(0.5)


def test_toxicity_reads_long_batches_in_small_blocks(spark, monkeypatch):
    found = toxicity.document_parts

    def watched(texts, kept=None):
        assert texts.nbytes < 2 << 20
        return found(texts, kept)

    monkeypatch.setattr(toxicity, "document_parts", watched)
    docs = documents(spark, ["some words " * 10_000] * 40).coalesce(1)
    known = spark.createDataFrame([(0, "fine words", 0)], "doc_id long, text string, toxic int")
    assert toxicity.score(docs, known, ["toxic"]).where("p_toxic is null").count() == 0


def test_near_duplicates_cut_long_batches_in_small_blocks(spark, monkeypatch):
    found = near_duplicates.ngram_sets

    def watched(texts):
        assert texts.nbytes < 2 << 20
        return found(texts)

    monkeypatch.setattr(near_duplicates, "ngram_sets", watched)
    docs = documents(spark, ["some words " * 10_000] * 40).coalesce(1)
    assert near_duplicates.sketches(docs).count() == docs.count()
    assert near_duplicates.ngram_rows(docs.withColumnRenamed("doc_id", "id")).count() == docs.count()


def test_near_duplicates_get_long_texts_in_small_batches(spark, monkeypatch):
    from pyspark.sql import functions as F
    cut = near_duplicates.blocks

    def watched(batches, **options):
        for batch in batches:
            assert batch.nbytes < 8 << 20
            yield from cut([batch], **options)

    monkeypatch.setattr(near_duplicates, "blocks", watched)
    docs = spark.range(0, 200, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 10_000).alias("text"))
    assert near_duplicates.group_near_duplicates(docs).where("group_id = 0").count() == 200


def test_word_counts_and_baseline_are_exact(spark):
    texts = ["The cat\x0b the", "the dog", None, "cat"]
    docs = documents(spark, texts).where("doc_id > 0 or source = 'hub'").distinct()
    from pyspark.sql import functions as F
    got = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") < 2).collect()}
    # Training tokens: the (3), cat, dog, end (2).
    assert got[0].train_tokens == 7 and [got[i].n_tokens for i in range(4)] == [4, 3, 1, 2]
    from math import log10
    assert got[3].base_score == pytest.approx(log10(2 / 12) + log10(3 / 12)) and got[3].n_known == 2
    assert all(r.score < 0 for r in got.values())
    assert scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_the_model_learns_from_texts_outside_the_sample(spark):
    from pyspark.sql import functions as F
    rng, kinds = random.Random(2), prose(3, 90).split()
    texts = [" ".join(kinds[(first + i) % 90] for i in range(300)) for first in rng.choices(range(90), k=60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2, "doc_id")
    score = scoring.score_texts(docs, F.lit(True), sample_words=0).agg(F.sum("score")).first()[0]
    # With weights and classes that have learnt nothing the sum is -37,531.
    assert score > -37_450


def test_long_texts_are_scored_in_small_blocks(spark, monkeypatch):
    from pyspark.sql import functions as F
    cut = scoring.words

    def watched(texts):
        assert texts.nbytes < 2 << 20
        return cut(texts)

    monkeypatch.setattr(scoring, "words", watched)
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 10_000).alias("text"))
    assert {r.n_tokens for r in scoring.score_texts(docs, F.col("doc_id") < 1, sample_words=0).collect()} == {20_001}


def test_slopes_of_the_attention_model_equal_differences():
    import numpy as np
    model = scoring.Attention()
    rng = np.random.default_rng(1)
    model.weights = {n: w.astype(np.float64) for n, w in model.weights.items()}
    at, read = scoring.windows(rng.integers(0, scoring.CLASSES, 70), np.array([0, 30, 30, 70]))
    target = np.where(at >= 0, rng.integers(0, scoring.CLASSES, at.shape), -1)
    assert sorted(at[at >= 0]) == list(range(70))

    def loss():
        row, slot = np.nonzero(target >= 0)
        return -model.forward(read)[0][row, slot, target[row, slot]].mean()
    for name, slope in model.slopes(read, target).items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = model.weights[name][place]
        values = []
        for step in (1e-4, -1e-4):
            model.weights[name][place] = before + step
            values.append(loss())
        model.weights[name][place] = before
        assert slope[place] == pytest.approx((values[0] - values[1]) / 2e-4, rel=1e-2), name
