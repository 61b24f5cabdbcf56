"""Streaming reads of appended tables and the bookkeeping folders of a stream job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripcast.session import scratch_path
from tripcast.sources.tables import conform


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``, whether it is a file or a folder.

    The file stream source requires a folder or a glob; a one-character class
    around the last character turns a plain path into a glob without widening
    what it matches.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of the Parquet files appended under ``path``, conformed."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(stream_glob(path)), schema)


def run_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh output and checkpoint folders for one run of a stream job."""
    root = scratch_path(spark, name)
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")
