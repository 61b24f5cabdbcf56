"""Arrow helpers for tasks that read many texts: bounded blocks, and words as codes.

A block is a slice of an Arrow batch with a limited number of text bytes, so the
memory a task needs does not depend on how many rows Spark puts into a batch.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20

#: Byte tables: white space (tab to carriage return) to a space, and also A-Z to a-z.
SPACED = np.arange(256, dtype=np.uint8)
SPACED[9:14] = 32
FOLDED = SPACED.copy()
FOLDED[65:91] += 32
#: As FOLDED, and ASCII punctuation to a space.
LETTERS = np.where(np.isin(FOLDED, np.frombuffer(string.punctuation.encode(), np.uint8)), 32, FOLDED).astype(np.uint8)


class Words(NamedTuple):
    """Words of some texts: distinct words, a code per word, and where texts begin."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array without nulls, and the n + 1 offsets of its texts."""
    return raw_bytes(texts.cast(pa.large_string()))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``raw``, for arrays with 64-bit offsets."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray, kind=None) -> pa.Array:
    """The array whose texts lie between the offsets of these bytes."""
    return pa.Array.from_buffers(kind or pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices with at most ``limit`` bytes of text, or one row; null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        # Only the slice at hand is converted: a batch can be many times larger.
        sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            part = batch.slice(first, last - first)
            yield part.set_column(at, column, pc.fill_null(part.column(at), "").cast(pa.large_string()))
            first = last


def blocks_with_texts(batches: Iterable[pa.RecordBatch],
                      limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The blocks, each with its texts as they came, nulls included."""
    for batch in batches:
        at = 0
        for block in blocks([batch], limit=limit):
            yield block, batch.column("text").slice(at, len(block))
            at += len(block)


def words(texts: pa.Array, table: np.ndarray = FOLDED) -> Words:
    """Words between white space, after mapping every byte through ``table``."""
    data, offsets = raw(texts)
    lists = pc.split_pattern(strings(table[data], offsets), " ")
    coded = lists.flatten().dictionary_encode()
    codes, starts = coded.indices.to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    kept = pc.binary_length(coded.dictionary).to_numpy() > 0 if len(codes) else np.empty(0, bool)
    if not kept.all():
        full = kept[codes]
        codes, starts = codes[full], np.concatenate([[0], np.cumsum(full)])[starts]
    return Words(coded.dictionary, codes, starts.astype(np.int64))


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every process."""
    data, offsets = raw(vocabulary)
    longest = int(np.diff(offsets).max(initial=0))
    if not longest:
        return np.zeros(len(vocabulary), np.uint64)
    powers = np.cumprod(np.full(longest, 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[place])])
    return mixed(sums[offsets[1:]] - sums[offsets[:-1]])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
