"""The current response per key while a fetch log streams in.

The successes of each micro-batch are merged into a table of few folders (:mod:`tripcast.sources.growing`), reduced to one
row per key, the latest.  Reading the table takes, per key, the greatest ``(obtido_em, id_resposta)``.  That
maximum does not depend on order or repetition, so late rows, rows written twice and a micro-batch that runs again after a
restart change nothing, and the stream keeps no state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripcast import schemas
from tripcast.operators import lookup
from tripcast.sources import growing


def current_table(spark: SparkSession, table_path: str, keys: Sequence[str], schema: T.StructType) -> growing.GrowingTable:
    """The table that holds one row per key, its latest response."""
    def latest(rows: DataFrame) -> DataFrame:
        return lookup.latest_success(rows.withColumn("erro", F.lit(None).cast("string")), keys)

    return growing.GrowingTable(spark, table_path.rstrip("/"), schema, latest)


def upsert_current_stream(log: DataFrame, keys: Sequence[str], table_path: str,
                          checkpoint_path: str, available_now: bool = False,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining the keyed table of current responses at ``table_path``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = current_table(batch.sparkSession, table_path, keys, _current_schema(log.schema, keys))
        batches = growing.committed(table.spark, table.path)
        # The merge picks the latest response of each key: picking it here, too, would sort all payloads twice in a task.
        table.write_next(batch.where(F.col("erro").isNull()), batches)
        growing.commit(table.spark, table.path, batches + 1)

    writer = log.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_current(spark: SparkSession, table_path: str, keys: Sequence[str],
                 schema) -> DataFrame:
    """The keyed table: one row per key with its current response."""
    table = current_table(spark, table_path, keys, schema)
    return table.read(growing.committed(spark, table.path))


def _current_schema(log_schema: T.StructType, keys: Sequence[str]) -> T.StructType:
    fields = {f.name: f for f in log_schema.fields}
    return T.StructType([fields[c] for c in [*keys, "id_resposta", "obtido_em", "payload"]])


# Row layouts of the two keyed tables: the key, then the current response.
DIRECTIONS_CURRENT = _current_schema(schemas.DIRECTIONS_RAW, schemas.DIRECTIONS_KEY)
FORECAST_CURRENT = _current_schema(schemas.FORECAST_RAW, schemas.POINT)
