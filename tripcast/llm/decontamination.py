"""Find test items that occur in training texts.

The test items form an inverted index with BM25 weights.  Every stretch of words of
every document is a query.  Items lie in blocks of similar size, and for each word the
index keeps its largest weight in each block (block-max WAND): sums of those maxima bound
what any item of a block can score in a stretch, so only stretches whose bound reaches
the block's lowest threshold are scored exactly.  An item is retrieved when it reaches
``threshold`` of the score that its own text gets.

A retrieved item counts only if its question and its answer are both there: of the
word triples of each part (or the whole part, if it has fewer words), at least ``overlap`` occur in the stretch.  The answer is the
last sentence of an item if both parts have five words or more, otherwise the last third
of its words.

Each pass over the documents uses one shard of at most ``shard_items`` items, which
bounds what is sent to the tasks; more items take more passes.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.text_blocks import LETTERS, Words, blocks, words

K1, B = 1.2, 0.75
BLOCK_ITEMS = 5
#: Up to this many words an item must also occur as a whole.
SHORT = 6


def runs(codes: np.ndarray, size: int) -> set[tuple[int, ...]]:
    return {tuple(codes[i:i + size].tolist()) for i in range(len(codes) - size + 1)} if size else set()


def triples(codes: np.ndarray) -> set[tuple[int, ...]]:
    """The word triples of a part; a shorter part is one run."""
    return runs(codes, min(3, len(codes)))


def share_there(part: set[tuple[int, ...]], there: list[set]) -> float:
    """The share of a part's runs that a stretch holds, given its runs of each length."""
    return len(part & there[len(next(iter(part)))]) / len(part) if part else 1.0


class ItemIndex:
    """BM25 postings of some items, with the largest weight of each word in each block."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        items = sorted(items, key=lambda item: (len(item[1].split()), item[0]))
        self.ids = [i for i, _ in items]
        found = words(pa.array([text for _, text in items], pa.large_string()), LETTERS)
        self.terms = found.vocabulary
        lengths = np.diff(found.starts)
        owner = np.repeat(np.arange(len(items)), lengths)
        keys, counts = np.unique(found.codes * np.int64(len(items)) + owner, return_counts=True)
        term, item = keys // len(items), keys % len(items)
        frequency = np.bincount(term, minlength=len(self.terms))
        idf = np.log(1 + (len(items) - frequency + 0.5) / (frequency + 0.5))
        norm = K1 * (1 - B + B * lengths / max(lengths.sum() / max(len(items), 1), 1))
        self.item, self.weight = item, idf[term] * counts * (K1 + 1) / (counts + norm[item])
        self.posting = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.needed = threshold * np.bincount(item, self.weight, len(items))
        self.blocks = [(a, min(a + BLOCK_ITEMS, len(items))) for a in range(0, len(items), BLOCK_ITEMS)]
        self.most = np.zeros((len(self.terms), len(self.blocks)))
        np.maximum.at(self.most, (term, item // BLOCK_ITEMS), self.weight)
        self.lengths = lengths
        self.parts = []
        for k, (_, text) in enumerate(items):
            codes = found.codes[found.starts[k]:found.starts[k + 1]]
            last = len(re.split(r"(?<=[.!?])\s+", text.strip())[-1].split())
            answer = last if 5 <= last < len(codes) - 5 else -(-len(codes) // 3)
            # The parts of a short item are single words or pairs, which mean little unless they stand together.
            together = triples(codes) if len(codes) <= SHORT else set()
            self.parts.append((triples(codes[:len(codes) - answer]), triples(codes[len(codes) - answer:]), together))

    def search(self, found: Words, overlap: float):
        """(document, item, score, question overlap, answer overlap) of each stretch that holds an item."""
        known = pc.fill_null(pc.index_in(found.vocabulary, value_set=self.terms), -1).to_numpy()
        codes = known[found.codes] if len(found.codes) else np.empty(0, np.int32)
        most = np.vstack([self.most, np.zeros(len(self.blocks))])
        for b, (first, last) in enumerate(self.blocks):
            sums = np.concatenate([[0.0], np.cumsum(most[codes, b])])
            size = int(self.lengths[last - 1])
            wanted = self.needed[first:last][self.lengths[first:last] > 0]
            if not len(wanted) or not size:
                continue
            ends = np.minimum(np.arange(len(codes)) + size, len(codes))
            starts = np.flatnonzero(sums[ends] - sums[:-1] >= wanted.min() - 1e-6)
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []:
                document = np.searchsorted(found.starts, run[[0, -1]], "right") - 1
                for d in range(document[0], min(document[-1] + 2, len(found.starts) - 1)):
                    a, z = max(run[0], found.starts[d]), min(run[-1] + size, found.starts[d + 1])
                    if a < z:
                        yield from ((d, *hit) for hit in self.score(codes[a:z], first, last, overlap))

    def score(self, stretch: np.ndarray, first: int, last: int, overlap: float):
        terms = np.unique(stretch[stretch >= 0])
        at = np.concatenate([np.arange(self.posting[t], self.posting[t + 1]) for t in terms] or [np.empty(0, int)])
        at = at[(self.item[at] >= first) & (self.item[at] < last)]
        scores = np.bincount(self.item[at] - first, self.weight[at], last - first)
        reached = np.flatnonzero((scores >= self.needed[first:last] - 1e-9) & (self.lengths[first:last] > 0))
        there = [runs(stretch, size) for size in range(4)] if len(reached) else []
        for k in reached:
            question, answer, together = (share_there(part, there) for part in self.parts[first + k])
            if min(question, answer, together) >= overlap:
                yield self.ids[first + k], float(scores[k]), question, answer


def find_test_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6,
                    shard_items: int = 1_000) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the test item.

    ``score``, ``question_overlap`` and ``answer_overlap`` are those of the best stretch.
    Documents and items with null or empty texts, and rows without an id, match nothing.
    Repeated rows give one pair.  Items with equal texts are all reported.
    """
    items = items.select("item_id", "text").dropna().distinct()
    docs = docs.select("doc_id", "text").dropna()
    shards = max(1, -(-items.count() // shard_items))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def one_pass(shard: int) -> DataFrame:
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        index = ItemIndex([tuple(r) for r in mine.collect()], threshold)

        def search(batches):
            for block in blocks(batches):
                found = list(index.search(words(block.column("text"), LETTERS), overlap)) if index.ids else []
                ids = block.column("doc_id")
                columns = list(zip(*found)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                     *(pa.array(c, pa.float64()) for c in columns[2:])],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.mapInArrow(search, schema)

    hits = reduce(DataFrame.unionAll, map(one_pass, range(shards)))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return hits.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
