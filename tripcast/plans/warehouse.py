"""The warehouse side of the daily job: CSV output, typed load and merge.

The daily result is written as CSV part files (one per partition, each with
a header line) and loaded into a typed table with the 20 output columns.
The CSV dialect round-trips every value exactly:

* a field is quoted only when it needs to be (delimiter, quote, line break,
  leading or trailing space), quotes are doubled inside quotes;
* NULL is an empty, unquoted field and the empty string is ``""``, so the two
  stay distinct;
* ``data_partida`` is written with microseconds; doubles use the shortest
  representation that parses back to the same value.

A load reads with the declared schema in fail-fast mode: a line with the
wrong number of fields or a value that does not parse fails the whole job,
and the target table is only committed when every line was read.  Because a
field may hold a line break, each CSV file is read by one task; the writer
produces one file per partition, so the load is as parallel as the write.

The warehouse table is a folder of versions (``version=000001`` and so on).
Each replacement writes a new version; Spark's output committer writes the
``_SUCCESS`` marker only after every file of the version is in place, and
readers use the newest version that has it.  Readers therefore see the old
or the new table, never a mix, and a job stopped half way leaves an
uncommitted folder that readers ignore and the next run skips over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import schemas
from tripcast.session import path_exists, scratch_path, written

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# On read an unquoted empty field is NULL (it comes back as the NUL marker)
# and a quoted empty field is the empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "enforceSchema": "false",
}

VERSION_PREFIX = "version="


OUTPUT_ORDER = ["cod_pessoa", "cod_rota"]


def sorted_output(result: DataFrame) -> DataFrame:
    """The daily result ordered by traveller, then trip (NULL first).

    A global sort: Spark range-partitions on the keys, so the work stays
    parallel and part ``i`` holds keys before part ``i + 1``; reading the
    parts in name order gives the rows in order.
    """
    return result.select(*schemas.OUTPUT_COLUMNS).orderBy(*OUTPUT_ORDER)


def write_daily_csv(result: DataFrame, path: str, ordered: bool = False, mode: str = "errorifexists") -> None:
    """Write the 20-column daily result as CSV part files under ``path``.

    ``ordered`` writes the parts in traveller and trip order (:func:`sorted_output`).
    ``mode`` is the save mode; ``overwrite`` replaces an earlier run.
    """
    rows = sorted_output(result) if ordered else result.select(*schemas.OUTPUT_COLUMNS)
    rows.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of the daily CSV; evaluating it fails on a malformed line."""
    return spark.read.schema(schemas.DAILY_RESULT).options(**CSV_READ_OPTIONS).csv(path)


#: The daily result with its departure date, by which the files are kept apart.
RESULT_BY_DAY = T.StructType([*schemas.DAILY_RESULT.fields, T.StructField("dia", T.DateType())])


def export_days(result: DataFrame, rotas: DataFrame, path: str) -> None:
    """Write a run's result partitioned by departure date, replacing exactly the days of its trips.

    The days of a run are the departure dates of ``rotas``; trips without departure form a day of their own.  Files of
    other days are not touched.  A day that has trips but no result loses its rows: its files are replaced by an
    empty one.  Running again after a stop gives the same state.
    """
    spark = result.sparkSession
    rows = written(result.select(*schemas.OUTPUT_COLUMNS, F.to_date("data_partida").alias("dia")), "export")
    (rows.hint("rebalance", F.col("dia")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dia").parquet(path))
    days, filled = (df.select(F.coalesce(F.to_date(day).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")).alias("dia")).distinct()
                    for df, day in ((rotas, "data_rota"), (rows, "data_partida")))
    for row in days.join(filled, "dia", "left_anti").collect():
        if path_exists(spark, f"{path}/dia={row.dia}"):
            spark.createDataFrame([], schemas.DAILY_RESULT).write.mode("overwrite").parquet(f"{path}/dia={row.dia}")


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The exported rows with their ``dia``; a filter on it reads only the files of those days."""
    return spark.read.schema(RESULT_BY_DAY).parquet(path)


class WarehouseTable:
    """A table at ``root`` whose contents are replaced atomically, version by version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system, through the session's Hadoop configuration
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _version_numbers(self, committed_only: bool) -> list[int]:
        fs, root = self._fs_path(self.root)
        if not fs.exists(root):
            return []
        numbers = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
                continue
            digits = name[len(VERSION_PREFIX):]
            if not digits.isdigit():
                continue
            if committed_only and not fs.exists(
                    self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                        status.getPath(), "_SUCCESS")):
                continue
            numbers.append(int(digits))
        return sorted(numbers)

    def _version_path(self, number: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{number:06d}"

    # -- reading and replacing
    def current_version(self) -> int | None:
        committed = self._version_numbers(committed_only=True)
        return committed[-1] if committed else None

    def read(self) -> DataFrame:
        """The newest committed version, empty with the declared schema if none."""
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], schemas.DAILY_RESULT)
        return self.spark.read.schema(schemas.DAILY_RESULT).parquet(self._version_path(version))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version and return the committed table."""
        existing = self._version_numbers(committed_only=False)
        number = (existing[-1] if existing else 0) + 1
        rows.select(*schemas.OUTPUT_COLUMNS).write.parquet(self._version_path(number))
        return self.spark.read.schema(schemas.DAILY_RESULT).parquet(self._version_path(number))


def load_daily_csv(spark: SparkSession, csv_path: str, table: WarehouseTable) -> DataFrame:
    """Load the daily CSV into ``table`` as its new version; fails on a malformed line."""
    return table.replace(read_daily_csv(spark, csv_path))


#: Trip ids are looked up in bitmaps of up to this many ranges of 32,768 ids (4 KB each).
MOST_ID_RANGES = 16_384


def merge_day(day: DataFrame, history: DataFrame) -> DataFrame:
    """Every row of the day, plus every historical row of a trip the day lacks.

    All historical rows of a trip that occurs in the day are replaced, even
    when the day has fewer rows for it; merging the same day twice gives the
    same table.  The history is filtered where it is read: the trip ids of the
    day go to all tasks as bitmaps, one for each range of ids.  Ids so
    scattered that the bitmaps would not fit are joined instead, which
    shuffles the history.
    """
    day, history = (df.select(*schemas.OUTPUT_COLUMNS) for df in (day, history))
    numbered = day.where(F.col("cod_rota").isNotNull()).select(F.bitmap_bucket_number("cod_rota").alias("faixa"), "cod_rota")
    if numbered.select("faixa").distinct().limit(MOST_ID_RANGES + 1).count() > MOST_ID_RANGES:
        kept = history.join(day.select("cod_rota").distinct(), "cod_rota", "left_anti")
    else:
        trips = numbered.groupBy("faixa").agg(F.bitmap_construct_agg(F.bitmap_bit_position("cod_rota")).alias("viagens"))
        place = F.bitmap_bit_position("cod_rota")
        byte = F.conv(F.hex(F.substring("viagens", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        kept = (history.withColumn("faixa", F.bitmap_bucket_number("cod_rota")).join(F.broadcast(trips), "faixa", "left")
                .where(F.coalesce(F.getbit(byte, (place % 8).cast("int")), F.lit(0)) == 0))
    return day.unionByName(kept.select(*schemas.OUTPUT_COLUMNS))


def upsert_day(day: DataFrame, table: WarehouseTable) -> DataFrame:
    """Merge the day into the table's current version and commit the result.

    The merge reads the day twice, so it is written once first.
    """
    path = scratch_path(table.spark, "day")
    day.select(*schemas.OUTPUT_COLUMNS).write.parquet(path)
    stored = table.spark.read.schema(schemas.DAILY_RESULT).parquet(path)
    return table.replace(merge_day(stored, table.read()))
