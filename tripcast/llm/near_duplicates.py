"""Group documents whose sets of word n-grams overlap: a Jaccard join with candidate pruning.

1. Each text becomes the set of its runs of five words.  Texts with equal sets form one
   class, and one text of each class goes on.
2. Texts that share a band of MinHash values meet in a bucket and are candidates.
3. The MinHash values of a candidate pair are compared in small steps.  After each step the
   posterior probability that the similarity reaches the threshold follows from the number
   of equal values; a pair is dropped once it is below ``tolerance``.  The rest is
   verified on the whole sets.
4. Classes joined by links form a group, named after its smallest document id.
5. Within each group all texts are compared, which gives the number of links of each.

A bucket of up to ``small`` texts gives all its pairs.  A larger one is not expanded: in each
round its texts are compared with one of them, the leader, which then leaves the bucket.  Pairs
already in one group need no comparison, so a bucket of copies is settled after few rounds.
What is open after ``rounds`` rounds are texts that share much, such as a common passage, without being near copies.
They are compared on their whole sets, in blocks, and each block gives only the groups that its links form.

The links of a group are counted in blocks of texts of limited size.  Every two blocks meet in a row of
their own, so the work on a large group is spread over tasks, and only counts leave them, not pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.storage import in_small_batches, stored
from tripcast.llm.text_blocks import blocks, mixed, word_hashes, words

NGRAM = 5
BANDS, ROWS = 32, 6
VALUES = BANDS * ROWS
STEP = 16
#: Size of a block of texts of one group, where a text counts as its n-grams and ``TEXT_BYTES``.
GROUP_BYTES, TEXT_BYTES = 1 << 20, 2048
#: Texts are cut into n-grams in blocks of this size, as their words and hashes take many times as much.
CUT_BYTES = 1 << 20


def ngram_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word n-grams; a shorter text is one n-gram."""
    found = words(texts)
    hashes = word_hashes(found.vocabulary)[found.codes] if len(found.codes) else np.empty(0, np.uint64)
    rolled = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(NGRAM, np.uint64)])
    for i in range(NGRAM):
        rolled = rolled * np.uint64(0x100000001B3) + padded[i:i + len(hashes)]
    rolled = mixed(rolled)
    sets = []
    for a, b in zip(found.starts[:-1], found.starts[1:]):
        if b - a < NGRAM:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for k in range(a, b):
                short = mixed(short + hashes[k:k + 1])
            sets.append(short)
        else:
            sets.append(np.unique(rolled[a:b - NGRAM + 1]))
    return sets


def minhash(ngrams: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``VALUES`` hash functions."""
    factors, shifts = multipliers()
    values = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    low = (ngrams >> np.uint64(32)).astype(np.uint32)
    for part in np.array_split(low, len(low) // 512 + 1):
        hashed = part[:, None] * factors + shifts
        hashed ^= hashed >> np.uint32(15)
        np.minimum(values, hashed.min(axis=0, initial=0xFFFFFFFF), out=values)
    return values


@cache
def multipliers() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    return rng.integers(0, 1 << 31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, VALUES, np.uint32)


@cache
def fewest_equal(threshold: float, tolerance: float) -> list[int]:
    """After each step, the fewest equal values with which a pair stays.

    The prior of the similarity is uniform; the posterior after m of n equal values is
    then a Beta(m + 1, n - m + 1) distribution.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    fewest = []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            density = np.exp(m * np.log(grid / threshold) + (n - m) * np.log((1 - grid) / (1 - threshold)))
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                break
        fewest.append(m)
    return fewest


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the n-gram set, and one hash per band; no row for texts without words."""
    def run(batches):
        weights = mixed(np.arange(1, ROWS + 1).astype(np.uint64))
        places = mixed(np.arange(BANDS).astype(np.uint64) + np.uint64(99))
        for block in blocks(batches, limit=CUT_BYTES):
            sets = ngram_sets(block.column("text"))
            full = np.array([len(s) > 0 for s in sets], bool)
            values = np.array([minhash(s) for s in sets if len(s)], np.uint64).reshape(-1, BANDS, ROWS)
            bands = mixed((values * weights).sum(axis=2, dtype=np.uint64) + places).view(np.int64)
            wholes = np.array([mixed(s).sum(dtype=np.uint64) ^ np.uint64(len(s)) for s in sets if len(s)], np.uint64)
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id").filter(pa.array(full)), pa.array(wholes.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))],
                ["doc_id", "whole", "bands"])

    return docs.mapInArrow(run, "doc_id long, whole long, bands array<long>")


def ngram_rows(docs: DataFrame) -> DataFrame:
    """``id``, 16 bits of each MinHash value, and 32 bits of each n-gram hash, as bytes."""
    def run(batches):
        for block in blocks(batches, limit=CUT_BYTES):
            sets = ngram_sets(block.column("text"))
            yield pa.RecordBatch.from_arrays([
                block.column("id"), pa.array([minhash(s).astype(np.uint16).tobytes() for s in sets], pa.binary()),
                pa.array([(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets], pa.binary())],
                ["id", "values", "ngrams"])

    return docs.mapInArrow(run, "id long, values binary, ngrams binary")


def verified(pairs: DataFrame, ngrams: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """The pairs (a, b) whose similarity reaches the threshold, with it."""
    fewest = fewest_equal(threshold, tolerance)

    def run(batches):
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, VALUES) for c in ("v", "w"))
            alive, equal = np.arange(len(batch)), np.zeros(len(batch), int)
            for step, least in enumerate(fewest):
                part = slice(step * STEP, (step + 1) * STEP)
                equal[alive] += (one[alive, part] == two[alive, part]).sum(axis=1)
                alive = alive[equal[alive] >= least]
            similar = np.zeros(len(batch))
            for k in alive:
                x, y = (np.frombuffer(batch.column(c)[k].as_buffer(), np.uint32) for c in ("x", "y"))
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar[k] = both / (len(x) + len(y) - both)
            reached = pa.array(similar >= threshold)
            yield pa.RecordBatch.from_arrays([c.filter(reached) for c in (batch.column("a"), batch.column("b"), pa.array(similar))],
                                             ["a", "b", "similarity"])

    one = ngrams.select(F.col("id").alias("a"), F.col("values").alias("v"), F.col("ngrams").alias("x"))
    two = ngrams.select(F.col("id").alias("b"), F.col("values").alias("w"), F.col("ngrams").alias("y"))
    return pairs.join(one, "a").join(two, "b").mapInArrow(run, "a long, b long, similarity double")


def grouped(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (smallest id that links lead to) of every text with a link."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("group")))
    while True:
        near = both.join(groups, both.b == groups.id).groupBy(F.col("a").alias("id")).agg(F.min("group").alias("near"))
        closer = groups.join(near, "id").select("id", "group", F.least("group", "near").alias("new"))
        jump = groups.select(F.col("id").alias("new"), F.col("group").alias("far"))
        closer = stored(closer.join(jump, "new").select("id", "group", F.least("new", "far").alias("new")))
        moved = closer.where(F.col("new") < F.col("group")).limit(1).count()
        groups = closer.select("id", F.col("new").alias("group"))
        if not moved:
            return groups


def shared_ngrams(one: list[np.ndarray], two: list[np.ndarray], width: int = 2048) -> np.ndarray:
    """How many n-grams each set of ``one`` shares with each set of ``two``."""
    flat = [np.concatenate(sets) for sets in (one, two)]
    common = np.intersect1d(*flat)
    places = []
    for sets, ngrams in zip((one, two), flat):
        at = np.searchsorted(common, ngrams)
        hit = at < len(common)
        hit[hit] = common[at[hit]] == ngrams[hit]
        at, owner = at[hit], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit]
        order = np.argsort(at, kind="stable")
        places.append((len(sets), at[order], owner[order]))
    shared = np.zeros((len(one), len(two)), np.float32)
    for first in range(0, len(common), width):
        held = []
        for n, at, owner in places:
            part = slice(*np.searchsorted(at, [first, first + width]))
            held.append(np.zeros((n, min(width, len(common) - first)), np.float32))
            held[-1][owner[part], at[part] - first] = 1
        shared += held[0] @ held[1].T
    return shared


def linked_in_blocks(groups: DataFrame, ngrams: DataFrame, threshold: float, found: Callable[[list[np.ndarray], np.ndarray], tuple],
                     schema: str) -> DataFrame:
    """Compares all texts of each group, block by block.

    ``found`` gets the ids of one or two blocks and which texts of the first are linked to which of the last; it
    returns two columns.
    """
    def run(batches):
        for batch in batches:
            for row in batch.column("blocks"):
                held = [block.values for block in row.values]
                sets = [[np.frombuffer(x.as_buffer(), np.uint32) for x in texts.field("ngrams")] for texts in held]
                shared = shared_ngrams(sets[0], sets[-1])
                one, two = (np.array([len(s) for s in part]) for part in (sets[0], sets[-1]))
                linked = shared / (one[:, None] + two - shared) >= threshold
                if len(held) == 1:
                    np.fill_diagonal(linked, False)
                columns = found([np.asarray(texts.field("id")) for texts in held], linked)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], [c.split()[0] for c in schema.split(", ")])

    texts = groups.join(ngrams.select("id", "ngrams"), "id")
    large = (texts.groupBy("group").agg(F.ceil(F.sum(F.octet_length("ngrams") + TEXT_BYTES) / GROUP_BYTES).cast("int").alias("parts"))
             .where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    blocks_of = (texts.join(large, "group", "left")
                 .groupBy("group", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).cast("int").alias("block"))
                 .agg(F.collect_list(F.struct("id", "ngrams")).alias("texts")))
    met = blocks_of.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.groupBy("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list("texts").alias("blocks"), F.count("*").alias("n"))
    # A block without texts leaves the other one alone; only a block that meets itself is compared alone.
    return met.where("n = 2 or low = high").select("blocks").mapInArrow(run, schema)


def link_counts(groups: DataFrame, ngrams: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``n_links``, the number of texts of the same group whose similarity reaches the threshold."""
    def count(names: list[np.ndarray], linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(names), np.concatenate([linked.sum(axis=1 - k) for k in range(len(names))])

    found = linked_in_blocks(groups, ngrams, threshold, count, "id long, n long")
    return found.groupBy("id").agg(F.sum("n").alias("n_links"))


def links_of_open_texts(entries: DataFrame, ngrams: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect what is similar among texts that share buckets, at most one a text and block."""
    def connect(names: list[np.ndarray], linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        none = np.iinfo(np.int64).max
        labels, before = [names[0].copy(), names[-1].copy()], None
        while before is None or any((a != b).any() for a, b in zip(labels, before)):
            before = [side.copy() for side in labels]
            labels[0] = np.minimum(labels[0], np.where(linked, labels[1], none).min(axis=1))
            labels[1] = np.minimum(labels[1], np.where(linked.T, labels[0], none).min(axis=1))
        both, first = np.concatenate([names[0], names[-1]]), np.concatenate(labels)
        return first[first < both], both[first < both]

    first = entries.groupBy("bucket").agg(F.min("id").alias("a"))
    together = grouped(entries.join(first, "bucket").where("a < id").select("a", F.col("id").alias("b")))
    return linked_in_blocks(together, ngrams, threshold, connect, "a long, b long")


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4,
                          small: int = 8, rounds: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``group_id``, ``n_links``.

    ``group_id`` is the smallest document id of the group; a document without copies is its own
    group.  ``n_links`` counts the different texts of the group that are similar to this one;
    texts with equal n-gram sets count once and share it.  Texts that are null, empty or white space
    have no n-grams and are alone in their groups.  Rows without an id are left out, and
    repeated rows give one row.
    """
    docs = in_small_batches(docs).select("doc_id", "text").where("doc_id is not null")
    sketched = stored(sketches(docs))
    classes = sketched.groupBy("whole").agg(F.min("doc_id").alias("id"))
    members = stored(sketched.join(classes, "whole").select("doc_id", "id").distinct())
    texts = sketched.join(members.where("doc_id = id").select("id"), F.col("doc_id") == F.col("id")).select("id", "bands")
    entries = texts.select("id", F.explode("bands").alias("bucket")).distinct()
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    entries = stored(entries.join(sizes, "bucket"))
    ngrams = stored(ngram_rows(docs.join(entries.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                        .select(F.col("doc_id").alias("id"), "text").dropDuplicates(["id"])))

    def pairs_within(rows: DataFrame) -> DataFrame:
        one, two = rows.alias("one"), rows.alias("two")
        crossing = (F.col("one.bucket") == F.col("two.bucket")) & (F.col("one.id") < F.col("two.id"))
        return one.join(two, crossing).select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct()

    check = lambda pairs: verified(pairs, ngrams, threshold, tolerance)
    links = stored(check(pairs_within(entries.where(F.col("size") <= small))).select("a", "b"))
    open_entries = entries.where(F.col("size") > small).select("bucket", "id")
    groups = grouped(links)
    for turn in range(rounds + 1):
        placed = open_entries.join(groups, "id", "left").select("bucket", "id", F.coalesce("group", "id").alias("group"))
        split = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                             F.min(F.struct(F.xxhash64("id", F.lit(turn // 2)), "id", "group")).alias("leader"))
        unsettled = stored(placed.join(split.where("low < high"), "bucket"))
        if unsettled.isEmpty():
            break
        if turn == rounds:
            found = links_of_open_texts(unsettled.select("bucket", "id"), ngrams, threshold)
        else:
            found = check(unsettled.where("group <> leader.group")
                          .select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).distinct())
            open_entries = unsettled.where("id <> leader.id").select("bucket", "id")
        links = stored(links.union(found.select("a", "b")).distinct())
        groups = grouped(links)

    degree = link_counts(groups, ngrams, threshold)
    found = (members.join(groups, "id", "left").join(degree, "id", "left")
             .select("doc_id", F.coalesce("group", "id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return (docs.select("doc_id").distinct().join(found.groupBy("doc_id").agg(F.min("group_id").alias("group_id"), F.max("n_links").alias("n_links")), "doc_id", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
