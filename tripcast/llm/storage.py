"""Intermediate tables of jobs that read a result more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripcast.session import scratch_path

#: Bytes of a batch of rows on its way to Python or back.
BATCH_BYTES = 4 << 20


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after telling its session to send rows to Python in batches of at most ``BATCH_BYTES``, or one row.

    Both sides hold whole batches outside the heap, and ten thousand long texts, Spark's usual batch, take tens of
    MB several times over in each task.
    """
    setting, conf = "spark.sql.execution.arrow.maxBytesPerBatch", df.sparkSession.conf
    size = conf.get(setting)
    if not size.removesuffix("b").isdigit() or not 0 < int(size.removesuffix("b")) <= BATCH_BYTES:
        conf.set(setting, BATCH_BYTES)
    return df


def stored(df: DataFrame, name: str = "corpus") -> DataFrame:
    """``df`` written to the shared scratch folder and read back, so that later steps do not repeat it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
