"""Trip streams: enrichment and pending directions requests as trips arrive.

Trips are the only input that grows with traffic, so they are the stream;
travellers, the fetch logs and the dictionary are static for a run.  The
static side is reduced once, before the stream starts, to a table keyed by
request key (routable leg groups with both slot arrays, or the keys already
answered) and written to the shared checkpoint folder, so each micro-batch
joins a small, already-decoded table instead of re-parsing the logs.

Output is exactly once across restarts: a batch that was running when the job
stopped is re-run from the same offsets.  The enrichment writes through the file
sink, which commits the files of a batch once; pending keys go to one folder per
batch, which a re-run overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripcast import schemas
from tripcast.operators import routes
from tripcast.plans.enrichment import TripInputs, TripPlan
from tripcast.session import scratch_path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage of a static input that every micro-batch would otherwise
    recompute from the raw logs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def prepared_groups(static: TripInputs) -> DataFrame:
    """Routable leg groups of every chosen route with both slot arrays, materialised."""
    return materialise(TripPlan(static).groups_with_slots(), "routable-groups")


def enrich_trip_stream(trips: DataFrame, static: TripInputs, output_path: str,
                       checkpoint_path: str, available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the enrichment of a trip stream; rows are appended to ``output_path``.

    ``static`` supplies travellers, fetch logs and dictionary (its ``rotas``
    is ignored).  Each trip's rows depend only on that trip and the static
    inputs, so the result does not depend on batching and, once the stream is
    drained, equals the daily batch result.
    """
    groups = prepared_groups(static)
    inputs = TripInputs(static.pessoas, trips, static.directions_raw, static.forecast_raw,
                        static.translations)
    enriched = TripPlan(inputs, prepared_groups=groups).enriched
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    writer = _trigger(writer, available_now, processing_time)
    return writer.start(output_path)


def answered_keys(directions_raw: DataFrame) -> DataFrame:
    """Distinct request keys with at least one successful response, materialised."""
    keys = (directions_raw.where(F.col("erro").isNull())
            .select(*schemas.DIRECTIONS_KEY).distinct())
    return materialise(keys, "answered-keys")


def pending_request_stream(trips: DataFrame, pessoas: DataFrame, directions_raw: DataFrame,
                           output_path: str, checkpoint_path: str,
                           available_now: bool = False,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start emitting each request key that trips need and the log cannot answer.

    Each batch is reduced to its distinct keys, with partial aggregation before the shuffle, and
    keys that earlier batches emitted are left out.  A key is thus emitted once however many
    trips, batches or restarts carry it, and a busy key reaches no task as raw trips.
    """
    answered = answered_keys(directions_raw)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keys = (routes.requested_keys(routes.trips_with_people(batch, pessoas))
                .where(F.col("origem").isNotNull() & F.col("destino").isNotNull())
                .join(answered, schemas.DIRECTIONS_KEY, "left_anti"))
        if batch_id > 0:
            layout = T.StructType([*PENDING_KEYS.fields, T.StructField("batch_id", T.LongType())])
            emitted = batch.sparkSession.read.schema(layout).parquet(output_path).where(F.col("batch_id") < batch_id)
            keys = keys.join(emitted, schemas.DIRECTIONS_KEY, "left_anti")
        keys.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch_id={batch_id}")

    writer = trips.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    return _trigger(writer, available_now, processing_time).start()


PENDING_KEYS = T.StructType([f for f in schemas.DIRECTIONS_RAW.fields
                             if f.name in schemas.DIRECTIONS_KEY])


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def read_output(spark: SparkSession, output_path: str, schema) -> DataFrame:
    """Committed rows of a stream's output folder, in the declared column order."""
    return spark.read.schema(schema).parquet(output_path).select(*schema.names)
