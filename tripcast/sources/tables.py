"""Typed scans of the source tables and fetch logs.

Sources are read with Spark's native readers so that filters and column
selections reach the scan.  Every table is conformed to its declared schema
(column order and types) right after the read; values are never trimmed,
case-folded or normalised.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``);
the fetch logs may additionally have appended parts in other folders, which
:class:`TripTables` reads together.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, paths: str | Sequence[str],
                       schema: T.StructType) -> DataFrame:
    """Read one or more Parquet paths of a table and conform them."""
    if isinstance(paths, str):
        paths = [paths]
    return conform(spark.read.parquet(*paths), schema)


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str]) -> tuple[int, int]:
    """Least and greatest value of the split column, computed by the database."""
    bounds = (spark.read.format("jdbc").options(**properties)
              .option("url", url)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .load().first())
    lo, hi = bounds[0], bounds[1]
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    split_column: str, num_partitions: int = 8,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in parallel id ranges and conform it.

    The id range is split into ``num_partitions`` stripes, each read by its own
    task; rows outside the bounds still land in the first or last stripe, so
    nothing is lost when the bounds are stale.
    """
    properties = dict(properties or {})
    if lower_bound is None or upper_bound is None:
        lower_bound, upper_bound = jdbc_bounds(spark, url, table, split_column, properties)
    df = (spark.read.format("jdbc").options(**properties)
          .option("url", url).option("dbtable", table)
          .option("partitionColumn", split_column)
          .option("lowerBound", str(lower_bound))
          .option("upperBound", str(max(upper_bound, lower_bound + 1)))
          .option("numPartitions", str(num_partitions))
          .option("preferTimestampNTZ", "true")
          .load())
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, schema)


def scan_people(spark: SparkSession, path: str | None = None, *, jdbc_url: str | None = None,
                jdbc_table: str = "pessoas", num_partitions: int = 8,
                properties: dict[str, str] | None = None) -> DataFrame:
    """The travellers table with its declared schema, from Parquet or JDBC."""
    if jdbc_url:
        return read_jdbc_table(spark, jdbc_url, jdbc_table, schemas.PESSOAS, "cod_pessoa",
                               num_partitions, properties=properties)
    return read_parquet_table(spark, path, schemas.PESSOAS)


def scan_trips(spark: SparkSession, path: str | None = None, *, jdbc_url: str | None = None,
               jdbc_table: str = "rotas", num_partitions: int = 8,
               properties: dict[str, str] | None = None) -> DataFrame:
    """The planned-trips table with its declared schema, no date filter."""
    if jdbc_url:
        return read_jdbc_table(spark, jdbc_url, jdbc_table, schemas.ROTAS, "cod_rota",
                               num_partitions, properties=properties)
    return read_parquet_table(spark, path, schemas.ROTAS)


class TripTables:
    """The five tables of one data folder, read lazily with declared schemas.

    ``extra_log_paths`` lets appended fetch-log parts (written by the
    acquisition step) be read together with the stored logs.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 extra_log_paths: dict[str, Sequence[str]] | None = None):
        self.spark = spark
        self.folder = folder
        self.extra = {k: list(v) for k, v in (extra_log_paths or {}).items()}

    def reading(self, name: str, path: str) -> "TripTables":
        """The same tables, with the rows at ``path`` read as part of the table ``name``."""
        known = self.extra.get(name, [])
        return self if path in known else TripTables(self.spark, self.folder, self.extra | {name: [*known, path]})

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_parquet_table(self.spark, [self.path(name), *self.extra.get(name, [])], schema)

    def pessoas(self) -> DataFrame:
        return self._read("pessoas", schemas.PESSOAS)

    def rotas(self) -> DataFrame:
        return self._read("rotas", schemas.ROTAS)

    def directions_raw(self) -> DataFrame:
        return self._read("directions_raw", schemas.DIRECTIONS_RAW)

    def forecast_raw(self) -> DataFrame:
        return self._read("forecast_raw", schemas.FORECAST_RAW)

    def translations(self) -> DataFrame:
        return self._read("translations", schemas.TRANSLATIONS)
