"""Score texts with a small causal self-attention model over subword ids.

Texts are cut into words and each word into subwords once; the ids are stored, and everything else is learnt and scored
from them.  Ids that keep similar company form a class.  The model reads the classes of the ids so far and predicts the
next one; the probability of an id is that of its class times its share in the class, taken from the counts.

The company of ids is counted over all training texts.  The weights are first fitted on a sample, which gives a common
start; then the slopes of all windows of all training texts are summed, and the model is set by these sums.

Texts are read in windows of 32 ids that overlap by half.  Each id is scored once,
in the second half of a window, so it is predicted from at least 16 earlier ids where there are any.

A word that was met before is often surer as a whole than in parts, so the probability of each word is a mixture
of its smoothed frequency, its share in the text so far, and what the model gives to its ids.  Words that the
training texts lack are one event of the smoothed frequencies, as they are in the baseline.

The baseline is the smoothed frequency of whole words.  For both, the counts of frequent words (their number
is bounded, as each has a fixed share of all words) go to the tasks; those of the
rest are joined.  The end of a text counts as a word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.storage import in_small_batches, stored
from tripcast.llm.text_blocks import Words, blocks, raw_bytes, strings, words
from tripcast.llm.tokenization import joined

HALF, WIDTH, CLASSES = 16, 32, 64
END = 50256
FREQUENT = 1 / 1_000_000
#: Texts are cut, and their ids read, in blocks of this size.
CODED_BYTES = 1 << 20
#: Windows that the model reads at once; their arrays stay in the cache of a core.
AT_ONCE = 64
#: Words whose ids a task keeps from one block to the next.
KNOWN_WORDS = 100_000
#: What a byte-level tokenizer takes apart before it looks for subwords.
PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space other than single spaces between words.
UNSAFE = re.compile(r"[^\S ]|  |^ | $")
#: Shares of the whole-word frequencies and of the text so far in the probability of a word.
WHOLE, EARLIER = 0.6, 0.25


class Subwords:
    """A byte-level tokenizer applied to words, each with a space before it; the definition is that of the tokenizers library."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        made = [model["vocab"][pair.replace(" ", "") if isinstance(pair, str) else "".join(pair)] for pair in model["merges"]]
        if made != sorted(set(made)):
            raise ValueError("the ids of the tokenizer must be in the order of its merges")
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if i != END}
        self.tokenizer = tiktoken.Encoding("subwords", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        #: Which ids begin a word: those with the space before it, and the end.
        self.begins = np.zeros(END + 1, bool)
        self.begins[[END, *(i for token, i in ranks.items() if token[:1] == b" ")]] = True

    def word_ids(self, vocabulary: pa.Array) -> pa.Array:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        listed = vocabulary.to_pylist()
        new = [word for word in listed if word not in self.known]
        for first in range(0, len(new), 500):
            some = new[first:first + 500]
            self.known.update(zip(some, self.cut(some)))
        return pa.array([self.known[word] for word in listed], pa.large_binary())

    def cut(self, some: list[str]) -> list[bytes]:
        """The ids of each word.  The tokenizer cuts before each space, so words are encoded in one go unless they hold other white space."""
        if len(some) > 1 and UNSAFE.search(" ".join(some)):
            return [ids for word in some for ids in self.cut([word])]
        ids = np.array(self.tokenizer.encode_ordinary("".join(" " + word for word in some)), "<u4")
        data, at = ids.tobytes(), [0] if len(some) == 1 else (np.flatnonzero(self.begins[ids]) * 4).tolist()
        return [data[a:b] for a, b in zip(at, [*at[1:], len(data)])]


def coded_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``ids`` (little-endian, 16 bits each) in place of ``text``; rows without a text have none."""
    def encode(batches):
        subwords = Subwords(definition)
        for block in blocks(batches, limit=CODED_BYTES):
            found = words(block.column("text"))
            data, offsets = raw_bytes(joined(subwords.word_ids(found.vocabulary).take(pa.array(found.codes)), found.starts))
            ids = strings(data.view("<u4").astype("<u2").view(np.uint8), offsets // 2, pa.large_binary())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("learnt"), ids.cast(pa.binary())],
                                             ["doc_id", "learnt", "ids"])

    return docs.select("doc_id", "learnt", "text").mapInArrow(encode, "doc_id long, learnt boolean, ids binary")


def id_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of coded texts, the ids of each, every text followed by the end, and where texts begin."""
    for batch in batches:
        data, offsets = raw_bytes(batch.column("ids").cast(pa.large_binary()))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CODED_BYTES, "right")) - 1)
            starts = (offsets[first:last + 1] - offsets[first]) // 2
            ids = data[offsets[first]:offsets[last]].view("<u2").astype(np.int32)
            yield batch.slice(first, last - first), np.insert(ids, starts[1:], END), starts + np.arange(len(starts))
            first = last


def coded_words(ids: np.ndarray, starts: np.ndarray, begins: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of coded texts, each as the bytes of its ids, and where they begin; ``begins`` tells which ids begin one."""
    at = np.flatnonzero(begins[ids])
    coded = strings(ids.astype("<u2").view(np.uint8), np.append(at, len(ids)) * 2, pa.large_binary()).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(at, starts)), at


def windows(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ids each window predicts (-1: none), and the classes it reads.

    The class read at a position is that of the id before it; ``CLASSES`` stands for the
    beginning of a text and ``CLASSES + 1`` for nothing.
    """
    sizes = np.diff(starts)
    count = -(-sizes // HALF)
    text = np.repeat(np.arange(len(sizes)), count)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * HALF
    inside = first[:, None] + np.arange(-HALF, HALF)
    at = starts[text][:, None] + inside
    there = (inside >= 0) & (inside < sizes[text][:, None])
    read = np.where(there, np.where(inside == 0, CLASSES, classes[np.clip(at - 1, 0, max(len(classes) - 1, 0))]), CLASSES + 1)
    return np.where(there, at, -1)[:, HALF:], read


def shares_so_far(found: Words) -> np.ndarray:
    """For each word, its share among the words before it in its text."""
    text = np.repeat(np.arange(len(found.starts) - 1), np.diff(found.starts))
    order = np.lexsort((found.codes, text))
    same = text[order] * np.int64(len(found.vocabulary) + 1) + found.codes[order]
    place = np.arange(len(order))
    begins = np.concatenate([[True], same[1:] != same[:-1]])[:len(order)]
    met = np.empty(len(order))
    met[order] = place - np.maximum.accumulate(np.where(begins, place, 0))
    return met / np.maximum(place - found.starts[text], 1)


class Attention:
    """One layer of causal self-attention that predicts the next class.

    How much the last class looks at an earlier one is the softmax of a weight of the two classes (``pairs``) and one of the two
    places (``places``).  What it sees there is a distribution of the next class (``values``, as logarithms, by last, next and
    earlier class); the last class sees itself as the class ``ITSELF``.  The exponential of a sum is a product, so the earlier
    classes of a window are first summed by place, in one product of matrices.
    """

    ITSELF, SIZE = CLASSES + 2, CLASSES + 3

    def __init__(self):
        self.weights = {"pairs": np.zeros((CLASSES + 1, self.SIZE), np.float32), "places": np.zeros((HALF, 2 * HALF), np.float32),
                        "values": np.full((CLASSES + 1, CLASSES, self.SIZE), -np.log(CLASSES), np.float32)}
        self.earlier = np.tril(np.ones((2 * HALF, 2 * HALF), np.float32), -1)[HALF:]
        self.own = np.arange(HALF), np.arange(HALF, 2 * HALF)
        self.single = np.eye(self.SIZE, dtype=np.float32)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exponentials of the weights: of places, of pairs, and of pairs with values by last and next class."""
        w = self.weights
        pairs, values = np.exp(w["pairs"]), np.exp(w["values"] + w["pairs"][:, None]).reshape(-1, self.SIZE)
        pairs[:, CLASSES + 1] = values[:, CLASSES + 1] = 0
        return np.exp(w["places"]), pairs, values

    def forward(self, read: np.ndarray, wanted: np.ndarray | None = None, tables=None):
        """Log probabilities of the wanted class of each window and slot, or of all classes, and what led to them."""
        if wanted is None:
            each = [self.forward(read, np.full((len(read), HALF), k), tables)[0] for k in range(CLASSES)]
            return np.stack(each, axis=2), None
        places, pairs, values = tables or self.tables()
        read = read.T
        met = ((places * self.earlier) @ self.single[read].reshape(2 * HALF, -1)).reshape(HALF, -1, self.SIZE)
        met[:, :, self.ITSELF] = places[self.own][:, None]
        met = met.reshape(-1, self.SIZE)
        last = np.minimum(read[HALF:], CLASSES).ravel()
        looks, sees = pairs[last], values[last * CLASSES + wanted.T.ravel()]
        whole, part = np.einsum("ij,ij->i", met, looks), np.einsum("ij,ij->i", met, sees)
        return np.log(part / whole).reshape(HALF, -1).T, (looks, whole, sees, part)

    def no_sums(self) -> dict[str, np.ndarray]:
        """Sums over no windows: how much was looked at by pair and place, and how much explains the next class by value and place."""
        return {"pairs": np.zeros((CLASSES + 1, self.SIZE)), "places": np.zeros((HALF, 2 * HALF)),
                "values": np.zeros(((CLASSES + 1) * CLASSES, self.SIZE)), "explained": np.zeros((HALF, 2 * HALF))}

    def add_sums(self, sums: dict[str, np.ndarray], read: np.ndarray, target: np.ndarray, group: int = 256) -> None:
        """Add those of some windows; targets of -1 do not count."""
        if len(read) > group:
            for first in range(0, len(read), group):
                self.add_sums(sums, read[first:first + group], target[first:first + group])
            return
        tables = self.tables()
        near = (tables[0] * (self.earlier + self.single[:2 * HALF, :2 * HALF][HALF:]))[:, None]
        wanted = np.maximum(target, 0)
        earlier = np.repeat(read[None], HALF, axis=0)
        earlier[self.own[0], :, self.own[1]] = self.ITSELF
        looked, explained = np.empty((2, *earlier.shape), near.dtype)
        for first in range(0, len(read), AT_ONCE):
            now = slice(first, first + AT_ONCE)
            looks, whole, sees, part = self.forward(read[now], wanted[now], tables)[1]
            at = earlier[:, now] + (np.arange(len(whole)) * self.SIZE).reshape(HALF, -1, 1)
            counted = target[now].T.ravel() >= 0
            for shares, rows, total in ((looked, looks, whole), (explained, sees, part)):
                share = rows.ravel().take(at)
                share *= (counted / total).astype(near.dtype).reshape(HALF, -1, 1)
                np.multiply(share, near, out=shares[:, now])
        last = np.minimum(read.T[HALF:], CLASSES)
        for name, place, shares, row in (("pairs", "places", looked, last), ("values", "explained", explained, last * CLASSES + wanted.T)):
            sums[place] += shares.sum(axis=1)
            cell = earlier + row[:, :, None] * self.SIZE
            sums[name] += np.bincount(cell.ravel(), shares.ravel(), sums[name].size).reshape(sums[name].shape)

    def slopes(self, read: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss; targets of -1 do not count."""
        sums = self.no_sums()
        self.add_sums(sums, read, target)
        values, count = sums["values"].reshape(self.weights["values"].shape), max((target >= 0).sum(), 1)
        return {"values": -values / count, "pairs": (sums["pairs"] - values.sum(axis=1)) / count,
                "places": (sums["places"] - sums["explained"]) / count}

    def update(self, sums: dict[str, np.ndarray], prior: float = 20.0) -> None:
        """Set the values to the shares that the sums give, and move the other weights until both kinds of sums agree."""
        w = self.weights
        values = sums["values"].reshape(w["values"].shape)
        usual = values.sum(axis=2, keepdims=True) + 0.1
        usual /= usual.sum(axis=1, keepdims=True)
        explained = values.sum(axis=1)
        w["values"] = np.log((values + prior * usual) / (explained[:, None] + prior)).astype(np.float32)
        for name, more in (("pairs", explained), ("places", sums["explained"])):
            w[name] = np.clip(w[name] + 0.7 * np.log((more + 0.5) / (sums[name] + 0.5)), -20, 20).astype(np.float32)

    def train(self, read: np.ndarray, target: np.ndarray, rounds: int = 15) -> None:
        for _ in range(rounds if len(read) else 0):
            sums = self.no_sums()
            self.add_sums(sums, read, target)
            self.update(sums)


def count_company(training: DataFrame, column: np.ndarray, wide: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each id follows or precedes each frequent one in all texts: places (id * wide + column) and counts."""
    def count(batches):
        for _, ids, _ in id_blocks(batches):
            ids = np.insert(ids, 0, END)
            places, n = np.unique(np.concatenate([ids[1:] * wide + column[ids[:-1]], ids[:-1] * wide + wide // 2 + column[ids[1:]]]),
                                  return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(n, pa.int64())], ["place", "n"])

    found = training.select("ids").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    return found.column("place").to_numpy(), found.column("n").to_numpy()


def train_on_all(model: Attention, training: DataFrame, classes: np.ndarray) -> None:
    """Update the model by the sums over every window of the texts."""
    names = list(model.no_sums())

    def learn(batches):
        sums = model.no_sums()
        for _, ids, starts in id_blocks(batches):
            of = classes[ids]
            at, read = windows(of, starts)
            model.add_sums(sums, read, np.where(at >= 0, of[at], -1))
        flat = np.concatenate([sums[name].ravel() for name in names])
        met = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(flat[met])], ["place", "total"])

    found = training.select("ids").mapInArrow(learn, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums, at = model.no_sums(), 0
    flat = np.zeros(sum(x.size for x in sums.values()))
    flat[found.column("place").to_numpy()] = found.column("total").to_numpy()
    for name in names:
        sums[name] = flat[at:at + sums[name].size].reshape(sums[name].shape)
        at += sums[name].size
    if found.num_rows:
        model.update(sums)


def id_classes(training: DataFrame, counts: np.ndarray, common: int = 256) -> np.ndarray:
    """Classes of ids by the frequent ids before and after them (k-means); rare ids share the last but one, the end has the last."""
    size = len(counts)
    column = np.full(size, common)
    top = np.argsort(-counts, kind="stable")[:common]
    column[top] = np.arange(common)
    wide = 2 * (common + 1)
    met = np.flatnonzero((counts > 3) & (np.arange(size) != END))
    row = np.full(size, -1)
    row[met] = np.arange(len(met))
    places, n = count_company(training, column, wide)
    kept = row[places // wide] >= 0
    company = np.zeros((len(met), wide), np.float32)
    company[row[places[kept] // wide], places[kept] % wide] = np.sqrt(n[kept])
    company /= np.linalg.norm(company, axis=1, keepdims=True) + 1e-9
    weight = np.sqrt(counts[met])
    groups = CLASSES - 2
    classes = np.full(size, CLASSES - 2)
    classes[END] = CLASSES - 1
    if len(met) >= groups:
        centres = company[np.argsort(-counts[met], kind="stable")[:groups]]
        for _ in range(12):
            nearest = (company @ centres.T).argmax(axis=1)
            centres = np.eye(groups, dtype=np.float32)[nearest].T @ (company * weight[:, None])
            centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
        classes[met] = nearest
    return classes


def score_texts(docs: DataFrame, learn_from: Column, tokenizer_path: str | None = None, sample_words: int = 400_000) -> DataFrame:
    """Scores of every row of ``docs``, learning from the rows where ``learn_from`` holds.

    Returns ``doc_id``, ``learnt``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in the
    training texts), ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.

    Counts, classes and weights come from all training texts; the weights start from a fit on texts of about
    ``sample_words`` words, chosen by hash.  A null or empty text is the end alone.  Repeated rows are scored
    and learnt from each time.  Without training texts all words are unknown.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = in_small_batches(docs).withColumn("learnt", F.coalesce(learn_from, F.lit(False)))
    coded = stored(coded_texts(docs, definition), "coded-texts")
    training = coded.where("learnt")
    begins = Subwords(definition).begins

    def count_words(batches):
        for _, ids, starts in id_blocks(batches):
            found, _ = coded_words(ids, starts, begins)
            yield pa.RecordBatch.from_arrays([found.vocabulary.cast(pa.binary()), pa.array(np.bincount(found.codes))], ["word", "n"])

    counts = stored(training.select("ids").mapInArrow(count_words, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).first()
    n_train, kinds = total.n or 0, total.kinds

    def count_ids(batches):
        for batch in batches:
            data, offsets = raw_bytes(batch.column("word").cast(pa.large_binary()))
            n = np.bincount(data.view("<u2"), np.repeat(np.asarray(batch.column("n")), np.diff(offsets) // 2)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["id", "n"])

    id_counts = np.zeros(END + 1)
    for r in counts.mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        id_counts[r.id] = r.n
    frequent = counts.where(F.col("n") >= max(FREQUENT * n_train, 2)).select("word", "n").toArrow()
    frequent_words = frequent.column("word").combine_chunks().cast(pa.large_binary())
    frequent_counts = np.append(np.asarray(frequent.column("n"), np.int64), 0)

    classes = id_classes(training, id_counts)
    share = sample_words / max(n_train, 1)
    sample = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(share, 1) * 1_000_000)).select("ids").toArrow()
    parts = [windows(classes[ids], starts) + (classes[ids],) for _, ids, starts in id_blocks(sample.to_batches())]
    model = Attention()
    if parts:
        model.train(np.concatenate([read for _, read, _ in parts]), np.concatenate([np.where(at >= 0, of[at], -1) for at, _, of in parts]))
    train_on_all(model, training, classes)
    in_class = np.bincount(classes, id_counts + 1, CLASSES)
    id_share = np.log((id_counts + 1) / in_class[classes])

    def score(batches):
        tables = model.tables()
        for block, ids, starts in id_blocks(batches):
            found, word_starts = coded_words(ids, starts, begins)
            of = classes[ids]
            at, read = windows(of, starts)
            chance = id_share[ids]
            for part in range(0, len(at), AT_ONCE):
                there = at[part:part + AT_ONCE]
                met = there >= 0
                chance[there[met]] += model.forward(read[part:part + AT_ONCE], of[there], tables)[0][met]
            known = pc.fill_null(pc.index_in(found.vocabulary, value_set=frequent_words), -1).to_numpy()
            n = frequent_counts[known][found.codes]
            settled = n > 0
            spelled = np.exp(np.maximum(np.add.reduceat(chance, word_starts), -700))
            parts = (1 - WHOLE - EARLIER) * spelled + EARLIER * shares_so_far(found)
            mixture = np.where(settled, np.log10(WHOLE * (n + 1) / (n_train + kinds + 1) + parts), 0)
            base = np.where(settled, np.log10((n + 1) / (n_train + kinds + 1)), 0)
            first = found.starts[:-1]
            rare = np.insert(np.cumsum(~settled), 0, 0)[found.starts]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("learnt"), pa.array(np.diff(found.starts)),
                 pa.array(np.add.reduceat(settled, first, dtype=np.int64)), pa.array(np.add.reduceat(base, first)),
                 pa.array(np.add.reduceat(mixture, first)),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.StructArray.from_arrays(
                     [found.vocabulary.take(pa.array(found.codes[~settled])).cast(pa.binary()), pa.array(parts[~settled].astype(np.float32))],
                     ["word", "parts"]))],
                ["doc_id", "learnt", "n_tokens", "sure", "base", "score", "rare"])

    schema = "doc_id long, learnt boolean, n_tokens long, sure long, base double, score double, rare array<struct<word:binary,parts:float>>"
    scored = stored(coded.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    log_share = lambda n: F.log10((n + 1) / F.lit(float(n_train + kinds + 1)))
    n = F.coalesce("n", F.lit(0))
    mixture = F.log10(WHOLE * (n + 1) / F.lit(float(n_train + kinds + 1)) + F.col("parts"))
    met = (scored.select("row", F.inline("rare")).join(counts, "word", "left")
           .groupBy("row").agg(F.count("n").alias("met"), F.sum(log_share(n)).alias("rare_base"), F.sum(mixture).alias("rare_score")))
    return scored.join(met, "row", "left").select(
        "doc_id", "learnt", "n_tokens", (F.col("sure") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))
