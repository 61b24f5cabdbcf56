"""Align the tokens of a byte-level tokenizer (A) with those of a sentencepiece model (B) on the same texts.

Both tokenizers tell which characters a token covers.  These spans are coarse cuts: where a character is divided
over several tokens, their ends follow from the bytes that the tokens stand for.  A and B tokens that end at one
byte are linked, and these common ends divide a text into groups.

Neither tokenizer joins characters across the beginning of a word, so each distinct word is aligned once and
texts are put together from their words.  Tokenizers for which this does not hold are refused.

The tokens of a link end together, so the bytes of one are the end of the bytes of the other.  The number of
possible links therefore has a bound that depends on the two vocabularies alone, and the counts of
all links of a corpus are small enough to be sent to every task.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripcast.llm.text_blocks import blocks, raw, raw_bytes, strings
from tripcast.llm.tokenization import joined

#: Texts are aligned in blocks of this size: a token takes many times the space of its characters.
ALIGNED_BYTES = 1 << 20
#: How many words are encoded as one text.
RUN = 1_000
#: Size of the aligned words that a Python worker keeps from one block to the next.
KEPT_BYTES = 32 << 20


class Words(NamedTuple):
    """Groups, links and numbers of tokens of some words, and which words their tokens give back."""

    groups: pa.Array
    links: pa.Array
    n_a: np.ndarray
    n_b: np.ndarray
    right: np.ndarray

    @classmethod
    def merged(cls, parts: list[Words]) -> Words:
        return cls(*(pa.concat_arrays(column) if isinstance(column[0], pa.Array) else np.concatenate(column) for column in zip(*parts)))


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts and words begin: at single spaces between printable characters."""
    inside = np.zeros(len(data), bool)
    plain = (data > 32) & (data < 127)
    before, space, after = data[:-2], data[1:-1] == 32, data[2:]
    inside[1:-1] = space & ((plain[:-2] & (after > 32)) | ((before > 127) & plain[2:]))
    inside[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.append(np.flatnonzero(inside), len(data))


class Aligner:
    """Two tokenizers with the bytes of their tokens."""

    def __init__(self, definition: str, pieces: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        codes = byte_characters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        a = [bytes(codes[c] for c in name) if all(c in codes for c in name) else name.encode() for name in names]
        ids = range(self.b.get_piece_size())
        b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
             else self.b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        if any(" " in self.b.id_to_piece(i).replace("▁", " ").lstrip(" ") for i in ids):
            raise ValueError("no token may hold a space after another character")
        self.tokens = [pa.array(tokens, pa.large_binary()) for tokens in (a, b)]
        self.lengths = [pc.binary_length(tokens).to_numpy() for tokens in self.tokens]
        self.names = [pa.array(map(str, range(len(tokens))), pa.large_string()) for tokens in (a, b)]
        self.pairs = possible_links(a, b)
        self.forget()

    def forget(self) -> None:
        self.words, self.known = pa.array([], pa.large_string()), None

    def token_ends(self, which: int, ids: np.ndarray, spans: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The byte after each token: from its characters, or from its bytes where a character is divided."""
        first, last = spans[:, 0], spans[:, 1]
        whole = (last > first) & (last <= np.append(first[1:], last[-1:]))
        total = np.concatenate([[0], np.cumsum(self.lengths[which][ids])])
        ends = np.concatenate([[0], chars[last]])
        cut = np.maximum.accumulate(np.concatenate([[0], np.where(whole, np.arange(1, len(ids) + 1), 0)]))
        return (ends[cut] + total - total[cut])[1:]

    def tokenize(self, which: int, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of tokens, ids and spans of characters.  B puts a space before each text itself, so it gets the rest."""
        parts = []
        # A few texts at a time: what the tokenizers return takes far more memory than the arrays.
        for first in range(0, len(texts), 8):
            some = texts[first:first + 8]
            if which:
                found = [(t["ids"], t["offsets"]) for t in self.b.encode([text[1:] for text in some], return_type="offset_mapping", num_threads=1)]
            else:
                found = [(t.ids, t.offsets) for t in self.a.encode_batch(some, add_special_tokens=False)]
            sizes = [len(ids) for ids, _ in found]
            parts.append((np.array(sizes), np.fromiter(chain.from_iterable(ids for ids, _ in found), np.int64, sum(sizes)),
                          np.fromiter(chain.from_iterable(pair for _, spans in found for pair in spans), np.int64, 2 * sum(sizes)).reshape(-1, 2)))
        return tuple(map(np.concatenate, zip(*parts)))

    def align_words(self, words: pa.Array, apart: bool = False) -> Words:
        """Aligns words, each of which begins with a space.

        Many words are encoded as one text.  Where its tokens do not give it back, its words are tried one by one.
        """
        data, offsets = raw(words)
        begins = offsets[:-1]
        if not apart:
            begins = begins[~np.isin(begins, word_starts(data, offsets[[0, -1]])[1:-1]) | (np.arange(len(words)) % RUN == 0)]
        whole = strings(data, np.append(begins, len(data)))
        texts = whole.to_pylist()
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        right, ids, ends = np.ones(len(texts), bool), [], []
        for which, shift in enumerate((0, 1)):
            n, flat, span = self.tokenize(which, texts)
            starts = np.concatenate([[0], np.cumsum(n)])
            ids.append(flat)
            span = span + np.repeat(np.searchsorted(chars, begins), n)[:, None] + shift
            span[starts[:-1][n > 0], 0] -= shift
            right &= pc.equal(joined(self.tokens[which].take(pa.array(ids[which])), starts), whole.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
            ends.append(span)
        if not right.all():
            return self.align_rest(words, right[np.searchsorted(begins, offsets[:-1], "right") - 1], apart)
        ends = [self.token_ends(which, ids[which], ends[which], chars) for which in (0, 1)]
        both, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        links = np.searchsorted(self.pairs, ids[0][last[0]] * len(self.tokens[1]) + ids[1][last[1]]).astype("<i4")
        groups = pc.binary_join_element_wise(*(
            in_runs(self.names[which].take(pa.array(ids[which])), np.append(0, last[which] + 1), ",") for which in (0, 1)), large("|"))
        starts = np.searchsorted(both, offsets, "right")
        return Words(in_runs(groups, starts, ";"), strings(links.view(np.uint8), starts * 4, pa.large_binary()),
                     *(np.diff(np.searchsorted(of_side, offsets, "right")) for of_side in ends), np.ones(len(words), bool))

    def align_rest(self, words: pa.Array, right: np.ndarray, apart: bool) -> Words:
        """Aligns the words in texts that came back; the others one by one, or not at all if that was tried."""
        parts = [self.align_words(words.filter(pa.array(right)))] if right.any() else []
        wrong = int((~right).sum())
        parts.append(Words(pa.array([""] * wrong, pa.large_string()), pa.array([b""] * wrong, pa.large_binary()),
                           *np.zeros((2, wrong), np.int64), np.zeros(wrong, bool))
                     if apart else self.align_words(words.filter(pa.array(~right)), apart=True))
        order = np.argsort(np.concatenate([np.flatnonzero(right), np.flatnonzero(~right)]))
        found = Words.merged(parts)
        return Words(found.groups.take(pa.array(order)), found.links.take(pa.array(order)), *(values[order] for values in found[2:]))

    def remembered(self, words: pa.Array) -> np.ndarray:
        """Where the words stand among the known ones, after aligning those that are new."""
        if self.known and self.words.nbytes + self.known.groups.nbytes + self.known.links.nbytes > KEPT_BYTES:
            self.forget()
        at = pc.index_in(words, value_set=self.words)
        new = at.is_null()
        places = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        if at.null_count:
            places[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(at.null_count)
            fresh = words.filter(new)
            aligned = self.align_words(fresh)
            self.words = pa.concat_arrays([self.words, fresh])
            self.known = Words.merged([self.known, aligned]) if self.known else aligned
        return places

    def align_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Numbers of A and B tokens, groups and links (places in ``pairs``, 32 bits each) of each text."""
        filled = pc.binary_length(texts).to_numpy() > 0
        data, offsets = raw(pc.if_else(pa.array(filled), pc.binary_join_element_wise(large(""), texts, large(" ")), large("")))
        if not len(data):
            return *np.zeros((2, len(texts)), np.int64), pa.array([""] * len(texts), pa.large_string()), pa.array([b""] * len(texts), pa.large_binary())
        starts = word_starts(data, offsets)
        coded = strings(data, starts).dictionary_encode()
        codes = self.remembered(coded.dictionary)[coded.indices.to_numpy()]
        found = self.known
        first = np.searchsorted(starts, offsets)
        n_a, n_b, wrong = (np.diff(np.concatenate([[0], np.cumsum(values[codes])])[first]) for values in (found.n_a, found.n_b, ~found.right))
        good = filled & (wrong == 0)
        groups = in_runs(found.groups.take(pa.array(codes)), first, ";")
        links = joined(found.links.take(pa.array(codes)), first)
        return (n_a * good, n_b * good, pc.if_else(pa.array(good), groups, large("")),
                pc.if_else(pa.array(good), links, pa.scalar(b"", pa.large_binary())))


def large(text: str) -> pa.Scalar:
    return pa.scalar(text, pa.large_string())


def in_runs(texts: pa.Array, starts: np.ndarray, between: str) -> pa.Array:
    """The texts from each start to the next as one text."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), texts), large(between))


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """``a id * number of B tokens + b id`` of all pairs of which one ends with the other, sorted."""
    ids = [defaultdict(list), defaultdict(list)]
    for held, tokens in zip(ids, (a, b)):
        for i, token in enumerate(tokens):
            held[token].append(i)
    pairs = {i * len(b) + j for j, token in enumerate(b) for k in range(len(token)) for i in ids[0].get(token[k:], ())}
    pairs |= {i * len(b) + j for i, token in enumerate(a) for k in range(len(token)) for j in ids[1].get(token[k:], ())}
    return np.sort(np.fromiter(pairs, np.int64, len(pairs)))


@lru_cache(maxsize=1)
def aligner(definition: str, pieces: bytes) -> Aligner:
    return Aligner(definition, pieces)


def tokenizer_files(byte_tokenizer: str | None, piece_model: str | None) -> tuple[str, bytes]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return definition, file.read()


def align_tokens(docs: DataFrame, byte_tokenizer: str | None = None, piece_model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``groups`` and ``links`` for each row of ``docs``.

    ``groups`` reads ``a1,a2|b1;a3|b2``: ids of A, ids of B.  ``links`` holds a 32-bit number for each link, for
    :func:`count_links`.  Null and empty texts, and texts that the tokens do not give back byte by byte, have no
    tokens.  Repeated rows stay, other columns are ignored, and long texts are aligned whole.  By default the
    files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    definition, pieces = tokenizer_files(byte_tokenizer, piece_model)

    def align(batches):
        own = aligner(definition, pieces)
        for block in blocks(batches, limit=ALIGNED_BYTES):
            n_a, n_b, groups, links = own.align_texts(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(n_a), pa.array(n_b), groups.cast(pa.string()),
                                              links.cast(pa.binary())], ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, groups string, links binary")


def count_links(aligned: DataFrame, byte_tokenizer: str | None = None, piece_model: str | None = None) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    The count of a pair of ids is the number of times it is linked in all texts.  ``n_best`` counts the links whose pair
    is the most frequent one of its B id, ties included; ``count_sum`` adds up the counts of the links.
    ``aligned`` is read twice, so it should be a written table.
    """
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in few_rows(batches):
            n = np.bincount(link_numbers(batch)[0], minlength=len(total))
            n[:len(total)] += total
            total = n
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["link", "n"])

    # At most one row for each possible link, a number that the vocabularies bound.
    found = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    met, n = (np.asarray(found.column(c), np.int64) for c in ("link", "n"))
    counts = np.zeros(met.max(initial=-1) + 1, np.int64)
    counts[met] = n
    own = aligner(*tokenizer_files(byte_tokenizer, piece_model))
    b = own.pairs[:len(counts)] % len(own.tokens[1])
    highest = np.zeros(b.max(initial=-1) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    best = counts == highest[b]
    schema = T.StructType([f for f in aligned.schema.fields if f.name != "links"]).add("n_links", "long").add(
        "n_best", "long").add("count_sum", "long")

    def rank(batches):
        for batch in few_rows(batches):
            links, offsets = link_numbers(batch)
            sums = [np.diff(np.concatenate([[0], np.cumsum(values)])[offsets]) for values in (best[links], counts[links])]
            kept = [name for name in batch.schema.names if name != "links"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *map(pa.array, (np.diff(offsets), *sums))],
                                             names=schema.names)

    return aligned.select(*schema.names[:-3], "links").mapInArrow(rank, schema)


def few_rows(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Slices of the batches: a link takes several numbers of 64 bits while it is counted."""
    for batch in batches:
        yield from (batch.slice(first, rows) for first in range(0, len(batch), rows))


def link_numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The links of all rows, and where each row's begin."""
    data, offsets = raw_bytes(batch.column("links").cast(pa.large_binary()))
    return data.view("<i4"), offsets // 4
