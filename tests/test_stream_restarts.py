"""Streams stopped after their first micro-batch and restarted from the checkpoint.

The input is split into several files and read one file per micro-batch.  A
first run is stopped once a batch has been committed (possibly in the middle
of the next one); a second run on the same checkpoint drains the rest.  The
accumulated output must equal the batch result, every row exactly once.
"""

from __future__ import annotations

import os
import tempfile
import time

import oracle
import pytest
from tripcast import schemas
from tripcast.operators import lookup
from tripcast.plans import queries
from tripcast.plans.enrichment import TripInputs
from tripcast.sources import growing
from tripcast.sources.tables import TripTables
from tripcast.streaming import logs as log_streams
from tripcast.streaming import trips as trip_streams
from tripcast.streaming.sources import read_stream

PARTS = 4


def _split(df, folder):
    df.repartition(PARTS).write.parquet(folder)
    return folder


def _stop_after_first_batch(query, timeout_s=120):
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        progress = query.lastProgress
        if progress is not None and progress.get("numInputRows", 0) > 0:
            break
        time.sleep(0.2)
    query.stop()


def _run_twice(start):
    first = start(available_now=False, processing_time="200 milliseconds")
    _stop_after_first_batch(first)
    second = start(available_now=True, processing_time=None)
    second.awaitTermination()
    assert any(p["numInputRows"] > 0 for p in second.recentProgress), "the first run left no work"


def test_trip_enrichment_stream_survives_a_restart(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-restart-")
    tables = TripTables(spark, small_dir)
    parts = _split(tables.rotas(), os.path.join(folder, "rotas"))
    static = TripInputs.from_tables(tables)
    output, checkpoint = os.path.join(folder, "out"), os.path.join(folder, "ckpt")

    def start(available_now, processing_time):
        trips = read_stream(spark, parts, schemas.ROTAS, max_files_per_trigger=1)
        return trip_streams.enrich_trip_stream(trips, static, output, checkpoint,
                                               available_now=available_now,
                                               processing_time=processing_time)

    _run_twice(start)
    got = oracle.spark_rows(trip_streams.read_output(spark, output, schemas.DAILY_RESULT))
    want = oracle.spark_rows(queries.trip_enrichment(spark, small_dir))
    assert got == want


def test_pending_requests_stream_emits_each_key_once_across_a_restart(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-restart-")
    tables = TripTables(spark, small_dir)
    parts = _split(tables.rotas(), os.path.join(folder, "rotas"))
    output, checkpoint = os.path.join(folder, "out"), os.path.join(folder, "ckpt")

    def start(available_now, processing_time):
        trips = read_stream(spark, parts, schemas.ROTAS, max_files_per_trigger=1)
        return trip_streams.pending_request_stream(trips, tables.pessoas(), tables.directions_raw(),
                                                   output, checkpoint,
                                                   available_now=available_now,
                                                   processing_time=processing_time)

    _run_twice(start)
    got = oracle.spark_rows(trip_streams.read_output(spark, output, trip_streams.PENDING_KEYS))
    want = oracle.spark_rows(queries.directions_acquisition(spark, small_dir))
    assert got == want


@pytest.mark.parametrize("log_name, keys, layout, latest", [
    ("directions_raw", schemas.DIRECTIONS_KEY, log_streams.DIRECTIONS_CURRENT, lookup.chosen_directions),
    ("forecast_raw", schemas.POINT, log_streams.FORECAST_CURRENT, lookup.chosen_forecasts),
])
def test_log_streams_keep_the_current_response_across_a_restart(spark, data_dir, log_name, keys, layout, latest):
    folder = tempfile.mkdtemp(prefix="stream-restart-")
    tables = TripTables(spark, data_dir)
    log_table = getattr(tables, log_name)()
    parts = _split(log_table, os.path.join(folder, "log"))
    table, checkpoint = os.path.join(folder, "current"), os.path.join(folder, "ckpt")

    def start(available_now, processing_time):
        log = read_stream(spark, parts, log_table.schema, max_files_per_trigger=1)
        return log_streams.upsert_current_stream(log, keys, table, checkpoint,
                                                 available_now=available_now,
                                                 processing_time=processing_time)

    _run_twice(start)
    got = oracle.spark_rows(log_streams.read_current(spark, table, keys, layout))
    want = oracle.spark_rows(latest(log_table))
    assert got == want


def test_a_micro_batch_of_a_log_is_reduced_once(spark, small_dir, monkeypatch):
    plans, write_next = [], growing.GrowingTable.write_next

    def watched(table, rows, batches):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write_next(table, rows, batches)

    monkeypatch.setattr(growing.GrowingTable, "write_next", watched)
    got = oracle.spark_rows(queries.forecast_log_stream(spark, small_dir))
    assert got == oracle.spark_rows(lookup.chosen_forecasts(TripTables(spark, small_dir).forecast_raw()))
    # The merge that follows is the only step that groups the payloads.
    assert plans and not any("Aggregate" in plan for plan in plans)
