"""A Parquet table that grows batch by batch yet stays in few folders.

Folders are merged like the digits of a binary counter.  After ``n`` batches the table lies in one folder per binary one
of ``n``; the next batch is merged with the folders of all trailing ones into the folder of the first zero.  So there are
at most about ``log2(n)`` folders, and a row is rewritten as often.

The folder that a batch writes is never one that the committed number of batches refers to.  Until :func:`commit`
stores the next number, readers see the table as before, and a batch that stopped halfway is simply written again.
A reader may go on reading the files it has listed while one further batch is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.session import path_exists


def full_levels(batches: int) -> list[int]:
    """The folders in use after that many batches."""
    return [level for level in range(batches.bit_length()) if batches >> level & 1]


def next_level(batches: int) -> int:
    """The folder that the next batch is merged into; the full ones below it go into it, too."""
    return next(level for level in range(batches.bit_length() + 1) if not batches >> level & 1)


def committed(spark: SparkSession, path: str) -> int:
    """How many batches are complete under ``path``."""
    if not path_exists(spark, f"{path}/batches"):
        return 0
    numbers = (spark.read.schema("batches long").option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true")
               .parquet(f"{path}/batches"))
    return numbers.agg(F.max("batches")).first()[0] or 0


def commit(spark: SparkSession, path: str, batches: int) -> None:
    """Make the first ``batches`` batches visible.  The number before stays in place until this one is written."""
    number = spark.range(1).select(F.lit(batches).cast("long").alias("batches"))
    number.coalesce(1).write.mode("overwrite").parquet(f"{path}/batches/{'even' if batches % 2 == 0 else 'odd'}")


class GrowingTable:
    """Rows of one schema under ``path``; ``merge`` reduces rows of several batches, for instance to one per key."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def _levels(self, levels: list[int]) -> DataFrame:
        if not levels:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/level-{level}" for level in levels))

    def read(self, batches: int) -> DataFrame:
        """The merged rows of the first ``batches`` batches."""
        return self.merge(self._levels(full_levels(batches)))

    def write_next(self, rows: DataFrame, batches: int) -> None:
        """Write the batch that follows the first ``batches``; it counts once the next number is committed."""
        level = next_level(batches)
        merged = self.merge(self._levels(list(range(level))).unionByName(rows.select(*self.schema.names)))
        merged.write.mode("overwrite").parquet(f"{self.path}/level-{level}")
