"""Divide documents into shards of equal bytes with a k-d tree over their metadata.

All documents form one node.  Each node is split at the median of its bytes along its widest
metadata dimension, until the leaves reach the target size; the leaves are the shards.
A median is found from counts: the bytes of each range of keys are summed, then those within the
range that holds the median, and so on.  Only one row per node returns to the driver.

A key is the place in the dimension, then a hash of the text, then one of the id.  A
source or a group of copies that outweighs a shard can therefore be divided, and copies
otherwise stay together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.storage import stored

#: Bits of each of the three parts of a key, and of the ranges counted at once.
PART, DIGIT = 20, 12
#: A median is close enough if the range that holds it has this share of the node's bytes.
CLOSE = 0.0005


def place(dimension: str, kind: str) -> Column:
    """Where a value lies in its dimension, from 0 to 2^20 - 1; numbers on a logarithmic scale."""
    if kind in ("string", "binary"):
        return F.shiftright(F.crc32(F.coalesce(F.col(dimension).cast("binary"), F.lit("").cast("binary"))), 32 - PART)
    size = F.log2(1 + F.greatest(F.coalesce(F.col(dimension).cast("double"), F.lit(0.0)), F.lit(0.0)))
    return F.least(F.floor(size * (1 << PART) / 64), F.lit((1 << PART) - 1)).cast("long")


def medians(rows: DataFrame, nodes: int) -> tuple[list[int], list[int]]:
    """For each node, its widest dimension and the key at which its bytes are halved."""
    count = len(rows.schema["places"].metadata["dimensions"])
    spread = [(F.max(F.col("places")[i]) - F.min(F.col("places")[i])).alias(f"d{i}") for i in range(count)]
    axes, half = [0] * nodes, [0.0] * nodes
    for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect():
        axes[r.node] = max(range(count), key=lambda i: (r[f"d{i}"], -i))
        half[r.node] = r.bytes / 2
    whole = [2 * h for h in half]
    keyed = rows.select("node", "size", key(axes).alias("key"))
    low, before = [0] * nodes, [0.0] * nodes
    for shift in range(3 * PART - DIGIT, -1, -DIGIT):
        inside = F.shiftright("key", shift + DIGIT) == F.shiftright(F.get(F.lit(low), F.col("node")), shift + DIGIT)
        ranges = (keyed.where(inside).groupBy("node", F.shiftright("key", shift).alias("range"))
                  .agg(F.sum("size").alias("bytes")))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("range")) + F.get(F.lit(before), F.col("node"))
        found = (ranges.withColumn("upto", upto).where(F.col("upto") >= F.get(F.lit(half), F.col("node")))
                 .groupBy("node").agg(F.min(F.struct("range", "upto", "bytes")).alias("at")).collect())
        for r in found:
            low[r.node], before[r.node] = r["at"].range << shift, r["at"].upto - r["at"].bytes
        if all(r["at"].bytes <= CLOSE * whole[r.node] for r in found):
            break
    return axes, low


def key(axes: list[int]) -> Column:
    """The key of a row along the dimension of its node."""
    along = F.get("places", F.get(F.lit(axes), F.col("node")))
    return F.shiftleft(along.cast("long"), 2 * PART).bitwiseOR(F.col("tie"))


def assign_shards(docs: DataFrame, target_bytes: int, dimensions: Sequence[str] = ("source", "lang", "n_chars"),
                  cell_rows: int = 200_000) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the bytes of the text plus one; a null text has none.  ``slot`` numbers the
    rows of a shard from 0.  It is counted in cells of about ``cell_rows`` rows, so no task
    sorts a whole shard.  Null metadata counts as empty or 0.  Repeated rows are all kept.
    An empty table gives an empty result.
    """
    kinds = dict(docs.dtypes)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    low_bits = F.lit((1 << PART) - 1)
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.array(*(place(d, kinds[d]) for d in dimensions)).alias("places"))
    tie = F.shiftleft(F.col("text_crc32").bitwiseAND(low_bits), PART).bitwiseOR(
        F.xxhash64("doc_id", "text_crc32").bitwiseAND(low_bits))
    rows = stored(rows.withColumn("tie", tie), "shards").withMetadata("places", {"dimensions": list(dimensions)})
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    depth = max(0, math.ceil(math.log2(max(total.bytes or 0, 1) / target_bytes)))
    rows = rows.withColumn("node", F.lit(0))
    for level in range(depth):
        axes, low = medians(rows, 1 << level)
        beyond = key(axes) > F.get(F.lit(low), F.col("node"))
        rows = rows.withColumn("node", F.col("node") * 2 + beyond.cast("int"))

    cells = 1 + total.rows // (cell_rows << depth)
    rows = rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"),
                       F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)).alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
             .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("inside", inside).join(first, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("inside") - 1).alias("slot")))
