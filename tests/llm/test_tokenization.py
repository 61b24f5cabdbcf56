"""Encoded ids and decoded texts equal those of the tokenizer library on whole texts."""

import random

import numpy as np
import pyarrow as pa

from tripcast.llm import tokenization
from tripcast.llm.text_blocks import SPACED


def made_up_texts():
    """Texts made up for the test: shared passages, odd spaces, control strings, long words."""
    rng = random.Random(3)
    words = ["The", "isn't", "I'LL", "été", "ΑΣ", "12%%%", "<|endoftext|>", "x\x1cy", "a b", "é", "ß", "漢字"]
    passage = " ".join(rng.choices(words, k=900))
    texts = [" ".join(rng.choices(words, k=rng.randrange(400))) + "\n" + passage[rng.randrange(50):] for _ in range(20)]
    return [*texts, passage, passage, "", " \n\t ", "q" * 6000, "a<|startoftext|>b", " lead", "trail "]


def test_ids_and_text_equal_those_of_the_library(spark):
    texts = [*made_up_texts(), None]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(0, texts[0], "kept")]
    got = tokenization.encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, ids string")).collect()
    library = tokenization.codec(tokenization.tokenizer_definition()).tokenizer
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for row in got:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_a_shared_passage_gives_shared_chunks():
    passage = " ".join(random.Random(1).choices(["alpha", "beta", "gamma", "delta"], k=4000))
    pieces = []
    for text in ("first words " + passage, "other, longer beginning " + passage):
        data = SPACED[np.frombuffer(text.encode(), np.uint8)]
        starts = tokenization.chunk_starts(data, np.array([0, len(data)]))
        pieces.append({text[a:b] for a, b in zip(starts[:-1], starts[1:])})
    assert len(pieces[0] & pieces[1]) >= len(pieces[0]) - 2 > 10


def test_an_empty_table_gives_an_empty_result(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert tokenization.encode_and_decode(empty).count() == 0
    assert tokenization.codec(tokenization.tokenizer_definition()).encode(pa.array([], pa.large_string())).to_pylist() == []
