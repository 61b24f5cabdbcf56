"""Toxicity by a chain of linear classifiers.

The categories are predicted in order.  Each model is linear in counts of word parts
and in the probabilities of the earlier categories.  While training, a document gets
those probabilities from models that did not see it (out of fold), so later models
learn from predictions as good as the ones they will meet.

Only word parts that point to a category carry weight, and no weight is negative: long
clean passages do not hide a toxic one.  The models are fitted on at most
``sample_size`` labelled documents; every document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.llm.storage import in_small_batches
from tripcast.llm.text_blocks import blocks, blocks_with_texts, mixed, raw, words

BUCKETS = 1 << 20
PART = 5
FEATURES = 20_000
FOLDS = 3
#: Texts are read in blocks of this size: the parts of a block take about a hundred times its bytes.
READ_BYTES = 1 << 20
#: How many occurrences of a part count in one document.
MOST = 3


def word_parts(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of five bytes of each word with its surrounding spaces: (word, part)."""
    data, offsets = raw(vocabulary)
    sizes = np.diff(offsets) + 1
    spaced = np.full(int(sizes.sum()) + PART, 32, np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spaced[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), np.diff(offsets)) + 1] = data
    n = len(owner)
    value, inside = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(PART):
        letters = spaced[i:i + n]
        value = value * np.uint64(257) + letters
        if 0 < i < PART - 1:
            inside &= letters != 32
    return owner[inside], (mixed(value[inside]) % np.uint64(BUCKETS)).astype(np.int64)


def document_parts(texts: pa.Array, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, part) pairs of some texts with their counts.

    With ``kept``, a sorted list of parts, other parts are left out and a part is named by its place in the list.
    """
    found = words(texts)
    owner, part = word_parts(found.vocabulary)
    if kept is not None:
        at = np.searchsorted(kept, part)
        hit = at < len(kept)
        hit[hit] = kept[at[hit]] == part[hit]
        owner, part = owner[hit], at[hit]
    order = np.searchsorted(owner, np.arange(len(found.vocabulary) + 1))
    sizes = np.diff(order)[found.codes]
    document = np.repeat(np.repeat(np.arange(len(texts)), np.diff(found.starts)), sizes)
    at = np.arange(len(document)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(order[found.codes], sizes)
    keys, counts = np.unique(document * BUCKETS + part[at], return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, counts


def telling_parts(sample: DataFrame, categories: Sequence[str]) -> np.ndarray:
    """The word parts that are far more frequent in documents of some category."""
    def count(batches):
        for block in blocks(batches, limit=READ_BYTES):
            document, part, _ = document_parts(block.column("text"))
            flags = [np.asarray(block.column(c))[document] for c in categories]
            found, place, n = np.unique(part, return_inverse=True, return_counts=True)
            sums = [np.bincount(place, f, len(found)).astype(np.int64) for f in flags]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (found, n, *sums)],
                                             ["part", "n", *(f"c{i}" for i in range(len(sums)))])

    names = [f"c{i}" for i in range(len(categories))]
    counts = sample.mapInArrow(count, ", ".join(f"{c} long" for c in ("part", "n", *names)))
    total = sample.agg(F.count("*").alias("n"), *(F.sum(c).cast("double").alias(n) for c, n in zip(categories, names))).first()
    counts = counts.groupBy("part").agg(*(F.sum(c).alias(c) for c in ("n", *names))).where("n >= 4")
    lifts = []
    for name in names:
        share = F.col(name) / max(total[name] or 0, 1)
        other = (F.col("n") - F.col(name) + 0.5) / max(total["n"] - (total[name] or 0), 1)
        lifts.append(F.when((F.col(name) >= 3) & (share > 5 * other), (share - other) / F.sqrt(other)).otherwise(0.0))
    lift = F.greatest(*lifts, F.lit(0.0))
    best = counts.withColumn("lift", lift).where("lift > 0").orderBy(F.desc("lift"), "part").limit(FEATURES)
    return np.sort(np.array([r.part for r in best.select("part").collect()], np.int64))


def fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, dense: np.ndarray, target: np.ndarray,
        width: int, steps: int = 300) -> np.ndarray:
    """Logistic regression by scaled gradient steps; only the bias may be negative."""
    n = len(target)
    model = np.zeros(width + dense.shape[1] + 1)
    squares = np.full(len(model), 1e-6)
    for _ in range(steps if n else 0):
        margin = np.bincount(rows, model[columns] * values, n) + dense @ model[width:-1] + model[-1]
        error = (sigmoid(margin) - target) / max(n, 1)
        slope = np.concatenate([np.bincount(columns, error[rows] * values, width), error @ dense, [error.sum()]])
        slope[:-1] += 1e-5 * model[:-1]
        squares += slope ** 2
        model -= 0.3 * slope / np.sqrt(squares)
        model[:-1] = np.maximum(model[:-1], 0)
    return model


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def train_chain(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, targets: np.ndarray,
                width: int, fold: np.ndarray) -> list[np.ndarray]:
    """One model per column of ``targets``; each later one also sees the earlier probabilities of unseen folds."""
    n = len(targets)
    earlier, models = np.zeros((n, 0)), []
    for target in targets.T:
        models.append(fit(rows, columns, values, earlier, target, width))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            learn = fold != k
            place = np.cumsum(learn) - 1
            use = learn[rows]
            model = fit(place[rows[use]], columns[use], values[use], earlier[learn], target[learn], width)
            margin = np.bincount(rows, model[columns] * values, n) + earlier @ model[width:-1] + model[-1]
            unseen[~learn] = sigmoid(margin)[~learn]
        earlier = np.column_stack([earlier, unseen])
    return models


def score(docs: DataFrame, labelled: DataFrame, categories: Sequence[str], sample_size: int = 12_000) -> DataFrame:
    """``docs`` with a probability column ``p_<category>`` for each category, in chain order.

    ``labelled`` holds ``text`` and a 0/1 column per category; rows with a null label are
    not learned from.  A null or empty text has no word parts and gets the base rates.
    Without labelled rows every probability is one half.  Columns of the same names are replaced.
    """
    known = in_small_batches(labelled).select("text", *(F.col(c).cast("int").alias(c) for c in categories)).dropna(subset=list(categories))
    sample = known.withColumn("text", F.coalesce("text", F.lit("")))
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    total = sample.count()
    if total > sample_size:
        sample = sample.where(share < int(1_000_000 * sample_size / total))
    parts = telling_parts(sample, categories)

    def encode(batches):
        for block in blocks(batches, limit=READ_BYTES):
            document, part, count = document_parts(block.column("text"), parts)
            cuts = np.searchsorted(document, np.arange(len(block) + 1))
            pairs = np.column_stack([part, np.minimum(count, MOST)]).astype(np.int32)
            yield pa.RecordBatch.from_pandas(pd.DataFrame(
                {"found": [pairs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]}
                | {c: np.asarray(block.column(c)) for c in categories}), preserve_index=False)

    schema = "found binary, " + ", ".join(f"`{c}` int" for c in categories)
    rows = sample.mapInArrow(encode, schema).toPandas().sort_values(["found", *categories])
    pairs = [np.frombuffer(x, np.int32).reshape(-1, 2) for x in rows["found"]]
    flat = np.concatenate([*pairs, np.zeros((0, 2), np.int32)])
    owner = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    # Copies share a fold, so no model predicts a text that it has learned from.
    fold = pd.factorize(rows["found"])[0] % FOLDS
    models = train_chain(owner, flat[:, 0], flat[:, 1], rows[list(categories)].to_numpy(float), len(parts), fold)
    weights = np.column_stack([m[:len(parts)] for m in models]).astype(np.float32)
    ends = [m[len(parts):] for m in models]
    names = [f"p_{c}" for c in categories]
    docs = docs.drop(*names)

    def predict(batches):
        for block, texts in blocks_with_texts(batches, READ_BYTES):
            document, part, count = document_parts(block.column("text"), parts)
            probabilities = np.zeros((len(block), 0))
            for k, end in enumerate(ends):
                sums = np.bincount(document, weights[part, k] * np.minimum(count, MOST), len(block))
                margin = sums + probabilities @ end[:-1] + end[-1]
                probabilities = np.column_stack([probabilities, sigmoid(margin)])
            columns = [texts if n == "text" else c for n, c in zip(block.schema.names, block.columns)]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(p) for p in probabilities.T)],
                                             [*block.schema.names, *names])

    fields = [*docs.schema.fields, *(T.StructField(n, T.DoubleType()) for n in names)]
    return docs.mapInArrow(predict, T.StructType(fields))
