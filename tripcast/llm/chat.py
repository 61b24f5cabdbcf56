"""Format conversations for training, with a loss mask over the assistant's tokens.

A conversation is rendered as a whole and encoded once, with the characters that each token
covers.  The places of the assistant's texts are sorted, and so are the tokens: binary
search gives the run of tokens of each text, which are the tokens to learn from.

Each turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line break.  The marks are
tokens of their own, so no token crosses from a mark into a text.  Inside roles and
texts ``<|`` gets a backslash, and so does every longer run ``<\\|``; taking one
backslash away restores the original.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tripcast.llm.text_blocks import blocks

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
SCHEMA = ("conv_id long, formatted string, ids array<int>, loss_mask array<boolean>, "
          "loss_spans array<struct<start:int,end:int>>")
READ_SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long"
#: Texts are formatted in blocks of this size: tokens with their places take many times the space.
FORMATTED_BYTES = 1 << 20


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made from."""
    turns = (turn.split(SEP) for turn in formatted.removesuffix("\n").split(END + "\n") if turn)
    return [(unescape(role.removeprefix(START)), unescape(text.removesuffix(END))) for role, text in turns]


@lru_cache(maxsize=2)
def marked_tokenizer(definition: str) -> Tokenizer:
    """A byte-level tokenizer to which the marks are added."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (START, SEP, END)])
    return tokenizer


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and where the assistant's texts lie in it."""
    parts, places, at = [], [], 0
    for turn in turns:
        head, text = f"{START}{escape(turn['role'] or '')}{SEP}", escape(turn["text"] or "")
        parts += [head, text, END, "\n"]
        if turn["role"] == "assistant" and text:
            places.append((at + len(head), at + len(head) + len(text)))
        at += len(head) + len(text) + len(END) + 1
    return "".join(parts), places


def mask(offsets: np.ndarray, places: list[tuple[int, int]]) -> tuple[np.ndarray, list[dict]]:
    """Which tokens lie in the given places, and the characters they cover, one span per place."""
    kept, spans = np.zeros(len(offsets), bool), []
    starts, ends = offsets[:, 0], offsets[:, 1]
    for a, z in places:
        first, last = np.searchsorted(ends, a, "right"), np.searchsorted(starts, z, "left")
        kept[first:last] = True
        spans.append({"start": int(starts[first]), "end": int(ends[last - 1])})
    return kept, spans


def formatted_batches(batches: Iterable[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Formats conversations, given as ``conv_id``, ``turns`` and a ``text`` that tells their size."""
    tokenizer = marked_tokenizer(definition)
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for block in blocks(batches, limit=FORMATTED_BYTES):
        rendered = [render(turns) for turns in block.column("turns").to_pylist()]
        rows = {"formatted": [], "ids": [], "loss_mask": [], "loss_spans": []}
        for text, places in rendered:
            coded = tokenizer.encode(text, add_special_tokens=False)
            kept, spans = mask(np.fromiter(chain.from_iterable(coded.offsets), np.int64).reshape(-1, 2), places)
            for column, value in zip(rows.values(), (text, np.array(coded.ids, np.int32), kept, spans)):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [block.column("conv_id"), pa.array(rows["formatted"], pa.string()), pa.array(rows["ids"], pa.list_(pa.int32())),
             pa.array(rows["loss_mask"], pa.list_(pa.bool_())), pa.array(rows["loss_spans"], spans_type)], ["conv_id", *rows])


def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What formatted conversations hold."""
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for block in blocks(batches, "formatted", FORMATTED_BYTES):
        texts = block.column("formatted").to_pylist()
        turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts]
        loss = ["".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                for text, spans in zip(texts, block.column("loss_spans").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [block.column("conv_id"), pa.array(turns, turns_type), pa.array(loss, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["conv_id", "turns", "loss_text", "formatted_chars"])


def whole_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its ordered ``turns``, and a ``text`` as long as all of them."""
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", "turns", F.array_join(F.transform("turns", lambda t: F.coalesce(t.text, F.lit(""))), "").alias("text")))


def tokenizer_text(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def format_conversations(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per conversation: ``formatted``, ``ids``, ``loss_mask`` (per token) and ``loss_spans``.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  Rows are taken in order of turn, then
    role, then text; repeated rows are repeated turns.  A null role or text counts as empty, and
    rows without ``conv_id`` form one conversation.  A conversation is formatted whole, however long.
    By default the tokenizer is ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``; it must be a byte-level one.
    """
    definition = tokenizer_text(tokenizer_path)
    return whole_conversations(turns).mapInArrow(lambda batches: formatted_batches(batches, definition), SCHEMA)


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold: ``turns``, and ``loss_text``, all text under the mask."""
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(read_batches, READ_SCHEMA)


def round_trip(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """As ``read_back`` of ``format_conversations``, block by block in one pass: nothing formatted is kept."""
    definition = tokenizer_text(tokenizer_path)
    return whole_conversations(turns).mapInArrow(lambda batches: read_batches(formatted_batches(batches, definition)), READ_SCHEMA)
