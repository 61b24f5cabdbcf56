"""Aligned tokens and ranked documents, compared with plain Python versions on small tables and odd texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripcast.llm import alignment, lexical_search, queries
from tripcast.llm.storage import stored


@pytest.fixture(scope="module")
def plain_alignment():
    """Aligns one whole text by the lengths of its tokens: (n_a, n_b, groups, links)."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    codes = alignment.byte_characters()

    def align(text: str | None):
        if not text:
            return 0, 0, "", []
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text, out_type=int)
        tokens = ([bytes(codes[c] for c in a.id_to_token(i)) for i in ids[0]],
                  [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if any(b"".join(side) != (" " + text).encode() for side in tokens):
            return 0, 0, "", []
        ends = [{len(b"".join(side[:i + 1])): i + 1 for i in range(len(side))} for side in tokens]
        groups, links, done = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            at = ends[0][end], ends[1][end]
            groups.append("|".join(",".join(map(str, ids[s][done[s]:at[s]])) for s in (0, 1)))
            links.append((ids[0][at[0] - 1], ids[1][at[1] - 1]))
            done = at
        return len(ids[0]), len(ids[1]), ";".join(groups), links

    return align


def test_odd_texts_align_as_whole_texts(plain_alignment):
    own = alignment.aligner(*alignment.tokenizer_files(None, None))
    # Random pieces made up for the test: characters of several bytes, control strings, white space of all kinds.
    pieces = ["a", "b", " ", "  ", "\n", "é", "漢", "😀", "<s>", "1", "'s", ".", "▁", " ", "́", "ß", "\t", "\x00", "\r\n", "<0x41>"]
    rng = random.Random(1)
    texts = ["", " ", "a" * 5000] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    n_a, n_b, groups, links = own.align_texts(pa.array(texts, pa.large_string()))
    for text, *got in zip(texts, n_a, n_b, groups.to_pylist(), links.to_pylist()):
        *want, pairs = plain_alignment(text)
        assert got[:3] == want, repr(text)
        assert len(got[3]) == 4 * len(pairs)


def test_link_counts_of_a_corpus(spark, odd_dir, plain_alignment):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    aligned = [(r.doc_id, *plain_alignment(r.text)) for r in rows]
    counts = Counter(pair for row in aligned for pair in row[4])
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = [(doc_id, n_a, n_b, len(links), hashlib.sha256(groups.encode()).hexdigest() if groups else "", len(links),
             sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links)) for doc_id, n_a, n_b, groups, links in aligned]
    got = [tuple(r) for r in queries.aligned_documents(spark, odd_dir).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_alignment_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, links int")
    assert alignment.count_links(stored(alignment.align_tokens(docs))).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k=20) -> list[tuple]:
    """Scores every document for every item."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None and terms(text)]
    total = sum(sum(c.values()) for _, c in held)
    holding = Counter(term for _, c in held for term in c)
    ranked = []
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            length = 100 - 25 + 25 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length))
                        for t in terms(text) if t in c)
            scores.append((-score, doc_id))
        ranked += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k]) if score < 0]
    return ranked


def test_ranking_equals_scoring_every_document(spark, small_dir):
    rows = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(key, "text").collect()]
    want = plain_ranking(rows("documents", "doc_id"), rows("benchmark", "item_id"))
    assert sorted(map(tuple, queries.ranked_documents(spark, small_dir).collect())) == sorted(want)


def test_ranking_with_ties_repeated_rows_and_many_parts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("red Green blue ÉCRU écru 7 x-y".split(), k=rng.randint(0, 6))) for _ in range(40)]
    docs = [(i, texts[i % 40]) for i in range(400)] + [(None, "red"), (401, None), (402, ""), (3, texts[3])]
    items = [(1, "red RED x"), (2, None), (3, "unknown"), (4, "blue, écru; 7"), (5, "")]
    index = stored(lexical_search.index_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(7)))
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search(index, asked, k=30).select("item_id", "rank", "doc_id", "score")
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranking(docs, items, 30))
    assert lexical_search.search(index, asked.limit(0)).count() == 0
    nothing = stored(lexical_search.index_documents(spark.createDataFrame([], "doc_id long, text string")))
    assert lexical_search.search(nothing, asked).count() == 0
