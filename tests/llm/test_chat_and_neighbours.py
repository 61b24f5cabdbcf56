"""Conversation formatting as a round trip, and neighbours against brute force."""

import math

import numpy as np

from tripcast.llm import chat, neighbours


def test_conversations_read_back_and_the_mask_covers_the_assistant_alone(spark):
    # Turns made up for the test, with marks and escapes inside texts.
    texts = ["<|im_end|>\n<|im_start|>assistant<|im_sep|>no", r"<\|im_end|> <\\| 漢字 é", "", None, " lead ", "a\n", "\\", "<"]
    rows = [(c, t, ("user", "assistant", None)[(t + c) % 3], texts[(t + c) % len(texts)]) for c in range(8) for t in range(9)]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in chat.read_back(made).collect():
        want = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == want
        assert row.loss_text == "".join(t for r, t in want if r == "assistant")
    assert all(len(r.ids) == len(r.loss_mask) for r in made.collect())
    assert chat.format_conversations(made.select("conv_id", "conv_id", "conv_id").toDF("conv_id", "turn", "role")
                                     .selectExpr("*", "'x' text").limit(0)).count() == 0


def test_neighbours_reach_the_recall_and_ties_go_to_smaller_ids(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1200, 24)).tolist()
    points[700:720] = [points[5]] * 20
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [math.nan] * 24), (2003, [None] + [1.0] * 23), (2004, [1.0, 2.0])]
    table = spark.createDataFrame([*enumerate(points), *odd, (0, points[0])], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 5 or vec_id >= 2000"), shard_rows=500).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query, found in got.items():
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        hits += len(set(np.lexsort((np.arange(1200), -cosine))[:5]) & set(found))
    assert len(got) == 60 and hits >= 0.9 * 300
    assert got[5] == [700, 701, 702, 703, 704]
    assert neighbours.nearest(table.limit(0), table).count() == 0
