"""Encode texts to token ids and decode them, with the work on shared passages done once.

A rolling hash of the last 32 bytes marks cuts where it falls below a bound, and texts are divided at the
spaces on both sides of each cut, so equal passages give equal pieces wherever they stand.  Each distinct piece
of a block of texts is put together once, from the ids of its words; each distinct word is encoded on its own.
No word is divided, and the tokenizer drops white space and never joins words across it (checked when it is
loaded), so the ids equal those of the whole text.

Documents that begin alike are sent to the same tasks, so that copies meet; large
groups of copies are split by adaptive execution.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tripcast.llm.text_blocks import SPACED, blocks_with_texts, raw, raw_bytes, strings, words

WINDOW = 32
MEAN_CHUNK = 1024
#: Words whose ids a Python worker keeps from one block to the next.
KEPT_WORDS = 300_000
#: Texts are encoded in blocks of this size.
ENCODED_BYTES = 2 << 20


def chunk_starts(data: np.ndarray, offsets: np.ndarray, mean: int = MEAN_CHUNK) -> np.ndarray:
    """Where pieces begin: at each text, and at the spaces on both sides of each cut."""
    gear = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
    rolled = gear[data]
    for step in (1, 2, 4, 8, 16):
        earlier = rolled[:-step] << np.uint32(step)
        rolled[step:] += earlier
    cuts = np.flatnonzero(rolled < np.uint32((1 << 32) // mean))
    text = np.searchsorted(offsets, cuts, "right") - 1
    inside = cuts - offsets[text] >= WINDOW
    cuts, text = cuts[inside], text[inside]
    spaces = np.flatnonzero(data == 32)
    edges = np.concatenate([[-1], spaces, [len(data)]])
    at = np.searchsorted(spaces, cuts, "right")
    left, right = edges[at] + 1, edges[at + 1] + 1
    left = left[left > offsets[text]]
    right = right[right < offsets[text + 1]]
    return np.unique(np.concatenate([offsets, left, right]))


class Codec:
    """A tokenizer that drops white space, with a bounded store of encoded words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        both, one, two = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("ab \n cd", "ab", "cd"))
        if both != one + two:
            raise ValueError("the tokenizer must drop white space between words")
        size = self.tokenizer.get_vocab_size()
        self.tokens = pa.array([self.tokenizer.id_to_token(i) or "" for i in range(size)], pa.large_string())
        self.known: dict[str, bytes] = {}

    def word_ids(self, vocabulary: pa.Array) -> pa.Array:
        """The ids of each word as bytes (little-endian, 32 bits each)."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        listed = vocabulary.to_pylist()
        new = [word for word in listed if word not in self.known]
        for word, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, "<u4").tobytes()
        return pa.array([self.known[word] for word in listed], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as bytes."""
        data, offsets = raw(texts)
        data = SPACED[data]
        starts = chunk_starts(data, offsets) if len(data) else offsets[:1]
        pieces = strings(data, starts).dictionary_encode()
        found = words(pieces.dictionary, SPACED)
        ids = joined(self.word_ids(found.vocabulary).take(pa.array(found.codes)), found.starts)
        return joined(ids.take(pieces.indices), np.searchsorted(starts, offsets))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each row of ids, special tokens included."""
        data, offsets = raw_bytes(ids)
        flat, offsets = data.view("<u4"), offsets // 4
        if self.tokenizer.decoder is not None:
            rows = [flat[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
            return pa.array(self.tokenizer.decode_batch(rows, skip_special_tokens=False), pa.large_string())
        tokens = pa.LargeListArray.from_arrays(pa.array(offsets), self.tokens.take(pa.array(flat)))
        return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))


def joined(parts: pa.Array, starts: np.ndarray) -> pa.Array:
    """Neighbouring byte strings of a fresh array as one byte string per row."""
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[starts] if len(parts) else np.zeros(len(starts), np.int64)
    return strings(np.frombuffer(parts.buffers()[2] or b"", np.uint8), offsets, pa.large_binary())


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON text; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (token ids, little-endian unsigned 32-bit) and ``decoded``.

    ``decoded`` is the text made from the ids again.  A null text counts as an empty one
    and gives no ids.  Repeated rows stay.  Columns that are already called ``ids`` or
    ``decoded`` are replaced.
    """
    definition = tokenizer_definition(tokenizer_path)
    docs = docs.drop("ids", "decoded")
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def run(batches):
        own = codec(definition)
        for block, texts in blocks_with_texts(batches, ENCODED_BYTES):
            ids = own.encode(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(texts if n == "text" else c for n, c in zip(block.schema.names, block.columns)),
                 ids.cast(pa.binary()), own.decode(ids).cast(pa.string())],
                [*block.schema.names, "ids", "decoded"])

    near = (docs.withColumn("_beginning", F.xxhash64(F.substring("text", 1, 256)))
            .hint("rebalance", F.col("_beginning")).drop("_beginning"))
    return near.mapInArrow(run, schema)
