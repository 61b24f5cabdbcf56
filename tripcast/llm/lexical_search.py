"""Rank texts for queries by the terms they share, exactly, without scoring every text.

An index is a table of parts.  A part holds some documents, and for each of their terms the posting list: the documents
that hold it, in order of id, and how often.  A search gives every part all queries.

Within a part the posting lists that a query names carry a sparse table, which tells the posting with the greatest
impact between any two places of a list.  For an interval of documents the greatest impacts of all terms add up to a
bound of the scores in it.  The search takes the intervals with the highest bounds first.  Each is split at a document
with a greatest impact, which is scored; both sides go on with bounds of their own.  An interval ends when its
bound cannot reach the best documents that are known, which a task keeps from one part to the next.

Scores are whole numbers: a term's weight falls with the number of documents that hold it, and its impact grows with its
occurrences in a document and falls with the length of the document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.storage import stored
from tripcast.llm.text_blocks import blocks, word_hashes, words

#: Every ASCII byte that is no letter or digit separates terms; A-Z are folded.
SEPARATED = np.arange(256, dtype=np.uint8)
SEPARATED[[i for i in range(128) if not chr(i).isalnum()]] = 32
SEPARATED[65:91] += 32
#: Query terms that are searched together.
BLOCK_TERMS = 50_000
#: Blocks of queries that one task takes through its parts of the index.
TASK_BLOCKS = 8
#: Intervals of one query that are split at a time.
SPLIT = 16

INDEX = "docs binary, sizes binary, terms binary, starts binary, places binary, times binary, n_docs long, n_terms long"


def index_documents(docs: DataFrame) -> DataFrame:
    """The index of the texts in ``docs``, one row for each part; write it before searching.

    Documents without a term or without ``doc_id`` are left out.  Repeated rows count as documents of their own.
    """
    def run(batches):
        for block in blocks(batches):
            found = words(block.column("text"), SEPARATED)
            sizes = np.diff(found.starts)
            order = np.argsort(block.column("doc_id").to_numpy(), kind="stable")
            order = order[sizes[order] > 0]
            if not len(order):
                continue
            place = np.full(len(sizes), -1)
            place[order] = np.arange(len(order))
            hashes = word_hashes(found.vocabulary)
            terms, codes = np.unique(hashes, return_inverse=True)
            keys, times = np.unique(codes[found.codes] * len(order) + np.repeat(place, sizes), return_counts=True)
            starts = np.searchsorted(keys, np.arange(len(terms) + 1) * len(order))
            columns = (block.column("doc_id").to_numpy()[order], sizes[order], terms, starts, (keys % len(order)).astype(np.int32),
                       times.astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(pa.array([c.tobytes()], pa.binary()) for c in columns),
                                              pa.array([len(order)]), pa.array([int(sizes.sum())])],
                                             [column.split()[0] for column in INDEX.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(run, INDEX)


def term_documents(index: DataFrame) -> DataFrame:
    """``term`` (hash) and ``df``, the number of documents that hold it."""
    def run(batches):
        for batch in batches:
            for terms, starts in zip(batch.column("terms"), batch.column("starts")):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms.as_buffer(), np.int64)),
                                                  pa.array(np.diff(np.frombuffer(starts.as_buffer(), np.int64)))], ["term", "n"])

    return index.select("terms", "starts").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))


def query_terms(queries: DataFrame) -> DataFrame:
    """``query``, ``term`` (hash) and ``times`` for each term of each query."""
    def run(batches):
        for block in blocks(batches):
            found = words(block.column("text"), SEPARATED)
            query = np.repeat(block.column("query").to_numpy(), np.diff(found.starts))
            pairs, times = np.unique(np.stack([query, word_hashes(found.vocabulary).view(np.int64)[found.codes]]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(times)], ["query", "term", "times"])

    return queries.select("query", "text").mapInArrow(run, "query long, term long, times long")


class Best(NamedTuple):
    """The best documents of each query so far: scores, falling, and ids; a score of 0 stands for none."""

    scores: np.ndarray
    docs: np.ndarray

    def with_found(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> "Best":
        n, k = self.scores.shape
        query = np.concatenate([np.repeat(np.arange(n), k), query])
        doc, score = np.concatenate([self.docs.ravel(), doc]), np.concatenate([self.scores.ravel(), score])
        order = np.lexsort((doc, -score, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
        return Best(score[order].reshape(n, k), doc[order].reshape(n, k))


class Part:
    """The posting lists of one part for the terms of some queries, side by side, with their sparse table."""

    def __init__(self, row: dict, terms: np.ndarray, n_docs: int, n_terms: int):
        read = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
        self.docs, sizes, starts = read("docs"), read("sizes"), read("starts")
        held = read("terms", np.uint64)
        at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
        met = held[at] == terms
        counts = np.where(met, starts[at + 1] - starts[at], 0)
        rows = np.repeat(starts[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        place, times = read("places", np.int32)[rows].astype(np.int64), read("times", np.int32)[rows].astype(np.int64)
        length = 100 - 25 + 25 * sizes * n_docs // n_terms
        self.impact = np.append(1_000_000_000 * times // (1_000 * times + 12 * length[place]), 0)
        self.keys = np.repeat(np.arange(len(terms)), counts) * len(self.docs) + place
        self.greatest = [np.arange(len(rows), dtype=np.int32)]
        step = 1
        while 2 * step <= counts.max(initial=0):
            one, two = self.greatest[-1][:-step], self.greatest[-1][step:]
            self.greatest.append(np.where(self.impact[one] >= self.impact[two], one, two))
            step *= 2

    def peak(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The posting with the greatest impact from ``first`` to before ``last``; the closing 0 where there is none."""
        size = last - first
        level = np.frexp(np.maximum(size, 1).astype(float))[1] - 1
        peaks = np.full(len(size), len(self.keys))
        for k in np.unique(level[size > 0]):
            some = np.flatnonzero((level == k) & (size > 0))
            one, two = self.greatest[k][first[some]], self.greatest[k][last[some] - (1 << k)]
            peaks[some] = np.where(self.impact[one] >= self.impact[two], one, two)
        return peaks


class Queries(NamedTuple):
    """Terms (places in a list of all) and weights of each query, one after the other, and where they begin."""

    terms: np.ndarray
    weights: np.ndarray
    starts: np.ndarray


def search_part(part: Part, queries: Queries, best: Best) -> Best:
    """``best`` with the documents of one part."""
    many = len(part.docs)

    def expand(query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = queries.starts[query + 1] - queries.starts[query]
        begins = np.cumsum(sizes) - sizes
        return begins, np.repeat(np.arange(len(query)), sizes), np.repeat(queries.starts[query] - begins, sizes) + np.arange(sizes.sum())

    def bounded(query, low, high, begins, term, first, last):
        """Intervals with their bounds, and the document with the greatest impact that counts most."""
        peaks = part.peak(first, last)
        share = queries.weights[term] * part.impact[peaks]
        bound = np.add.reduceat(share, begins)
        order = np.lexsort((share, np.repeat(np.arange(len(query)), np.diff(np.append(begins, len(share))))))
        top = peaks[order[np.append(begins[1:], len(share)) - 1]]
        some = bound > 0
        return np.stack([query, low, high, bound, np.append(part.keys, 0)[top] % many])[:, some]

    query = np.flatnonzero(np.diff(queries.starts))
    if not len(query) or not len(part.keys):
        return best
    begins, _, term = expand(query)
    first = np.searchsorted(part.keys, queries.terms[term] * many)
    last = np.searchsorted(part.keys, (queries.terms[term] + 1) * many)
    open_ones = bounded(query, np.zeros_like(query), np.full_like(query, many), begins, term, first, last)
    while open_ones.shape[1]:
        query, low, high, bound, middle = open_ones
        least, doc = best.scores[query, -1], best.docs[query, -1]
        useful = (bound > least) | ((bound == least) & (part.docs[low] < doc))
        open_ones = open_ones[:, useful]
        open_ones = open_ones[:, np.lexsort((open_ones[1], -open_ones[3], open_ones[0]))]
        turn = np.arange(open_ones.shape[1]) - np.searchsorted(open_ones[0], open_ones[0]) < SPLIT
        query, low, high, bound, middle = open_ones[:, turn]
        if not len(query):
            break
        begins, which, term = expand(query)
        key = queries.terms[term] * many
        first, at, last = (np.searchsorted(part.keys, key + x[which]) for x in (low, middle, high))
        hit = np.append(part.keys, -1)[at] == key + middle[which]
        score = np.add.reduceat(queries.weights[term] * part.impact[at] * hit, begins)
        best = best.with_found(query, part.docs[middle], score)
        open_ones = np.concatenate([open_ones[:, ~turn], bounded(query, low, middle, begins, term, first, at),
                                    bounded(query, middle + 1, high, begins, term, at + hit, last)], axis=1)
    return best


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of each row of ``queries``: its columns, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``index`` is a written table made by :func:`index_documents`.  Equal scores are ranked by id.  A query
    without a term that a document holds gives no row, and neither does a null text.  Repeated queries are
    answered each on its own.  Columns of ``queries`` that are called like the new ones are replaced.
    """
    queries = stored(queries.drop("rank", "doc_id", "score").withColumn("query", F.monotonically_increasing_id()), "queries")
    total = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = total.docs or 0, total.terms or 1
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    weighted = stored(query_terms(queries).join(term_documents(index), "term").select(
        "query", "term", (weight * F.col("times")).cast("long").alias("weight")).where("weight > 0"), "query-terms")
    parts = -(-weighted.count() // BLOCK_TERMS)
    # Each block of queries meets each part of the index once.
    grouped = (weighted.groupBy(F.pmod(F.xxhash64("query"), F.lit(max(parts, 1))).alias("block"))
               .agg(F.array_sort(F.collect_list(F.struct("query", "term", "weight"))).alias("asked")))
    # A task for each pair of partitions: few blocks in many partitions would give many tasks.
    grouped = stored(grouped, "query-blocks").coalesce(-(-parts // TASK_BLOCKS) or 1)

    def run(batches):
        known: dict[int, tuple] = {}
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_buffer() for name in ("docs", "sizes", "terms", "starts", "places", "times")}
                block = batch.column("block")[i].as_py()
                if block not in known:
                    asked = batch.column("asked")[i].values
                    names, begins = np.unique(np.asarray(asked.field("query")), return_index=True)
                    terms, codes = np.unique(np.asarray(asked.field("term")).view(np.uint64), return_inverse=True)
                    known[block] = (names, terms, Queries(codes, np.asarray(asked.field("weight")), np.append(begins, len(codes))),
                                    Best(*np.zeros((2, len(names), k), np.int64)))
                names, terms, own, best = known[block]
                known[block] = names, terms, own, search_part(Part(row, terms, n_docs, n_terms), own, best)
        for names, _, _, best in known.values():
            some = best.scores > 0
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, some.sum(axis=1))), pa.array(best.docs[some]), pa.array(best.scores[some])],
                                             ["query", "doc_id", "score"])

    found = index.drop("n_docs", "n_terms").crossJoin(grouped).mapInArrow(run, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return queries.join(ranked, "query").drop("query")
