"""The daily job writes every table once, and a rerun replaces it; odd forecast times are left out."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

import oracle
from pyspark.sql import functions as F
from tripcast import schemas, session
from tripcast.functions import payloads
from tripcast.operators import lookup
from tripcast.plans import daily, quality, queries, reports
from tripcast.plans.enrichment import TripInputs, TripPlan


def test_a_rerun_replaces_every_table(spark, small_dir, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="daily-run-"), "run")
    daily.run_daily(queries.tables(spark, odd_dir), path)
    counts = {r.tabela: r.linhas for r in daily.run_daily(queries.tables(spark, small_dir), path, mode="overwrite").collect()}
    jobs = {"resultado": queries.trip_enrichment, "transito": queries.route_summary, "clima": queries.trip_weather,
            "excluidas": queries.unroutable_trips, "textos_ilegiveis": queries.unparsed_route_texts, "resumo": queries.run_summary}
    assert sorted(os.listdir(path)) == sorted(jobs)
    assert counts == {name: job(spark, small_dir).count() for name, job in jobs.items()}
    assert oracle.spark_rows(spark.read.parquet(f"{path}/transito")) == oracle.spark_rows(queries.route_summary(spark, small_dir))


def test_all_tables_come_from_one_join_of_the_trips(spark, odd_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(daily, "written", lambda df, name: stored.append(session.written(df, name)) or stored[-1])
    path = os.path.join(tempfile.mkdtemp(prefix="daily-run-"), "run")
    tables = queries.tables(spark, odd_dir)
    daily.run_daily(tables, path)
    assert len(stored) == 1
    for name, job in {"transito": queries.route_summary, "excluidas": queries.unroutable_trips, "resumo": queries.run_summary}.items():
        assert oracle.spark_rows(spark.read.parquet(f"{path}/{name}")) == oracle.spark_rows(job(spark, odd_dir))
    run = daily.JoinedRun(TripPlan(TripInputs.from_tables(tables)))
    for rows in (run.route_summary(), run.unroutable_trips(), run.run_summary()):
        assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_the_log_of_routes_is_shuffled_once_for_states_and_groups(spark, small_dir):
    # As in a join with trips, which drops keys with a NULL.
    keys = reports.key_groups(queries.plan_for(spark, small_dir)).where(
        "origem IS NOT NULL AND destino IS NOT NULL AND modo IS NOT NULL")
    keys.collect()
    assert "ReusedExchange" in keys._jdf.queryExecution().executedPlan().toString()


def test_one_row_per_key_decides_responses_and_states(spark, data_dir):
    log = queries.tables(spark, data_dir).directions_raw()
    rows = lookup.deciding_rows(log, schemas.DIRECTIONS_KEY)
    state = lambda log: oracle.spark_rows(quality.route_catalog(log).select(*schemas.DIRECTIONS_KEY, "estado"))
    assert rows.count() == log.select(*schemas.DIRECTIONS_KEY).distinct().count()
    assert state(rows) == state(log)
    assert oracle.spark_rows(lookup.chosen_directions(rows)) == oracle.spark_rows(lookup.chosen_directions(log))


def test_unreadable_texts_decode_each_response_once(spark, small_dir):
    plan = queries.unparsed_route_texts(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == plan.count("Relation [") == 1


def test_ties_at_the_origin_equal_a_scan_of_all_slots(spark):
    start = datetime(2024, 3, 4)
    series = [[0, 180, 360, 540], [0, 180, 400], [360, 0, 180], [60, 60, 240], [120], [], None]
    points = spark.createDataFrame(
        [(i, minutes and [{"dt": 1709510400 + 60 * m, "slot_pos": j} for j, m in enumerate(minutes)]) for i, minutes in enumerate(series)],
        "serie int, slots_origem array<struct<dt: bigint, slot_pos: int, slot_time: timestamp_ntz, temperatura: double, descricao: string>>")
    first, step = payloads.series_step(F.col("slots_origem"))
    points = points.withColumns({"slots_origem_inicio_us": first, "slots_origem_passo_us": step})
    targets = [-90, 0, 60, 90, 91, 150, 270, 290, 630, None]
    trips = spark.createDataFrame([(m, None if m is None else start + timedelta(minutes=m)) for m in targets], "alvo int, data_rota timestamp_ntz")
    rows = payloads.with_nearest_slot(points.crossJoin(trips), "slot_origem", "slots_origem", F.col("data_rota"))
    for r in rows.select("serie", "alvo", reports.tied_at_origin().alias("empate")).collect():
        gaps = [abs(m - r.alvo) for m in series[r.serie] or []] if r.alvo is not None else []
        assert r.empate == (gaps.count(min(gaps, default=0)) > 1), r


def test_a_time_in_milliseconds_is_left_out(spark):
    # Forecast body made up for the test: the second slot has its time in milliseconds.
    slots = [{"dt": t, "main": {"temp": 20.5}, "weather": []} for t in (1709521200, 1709521200000, 1709532000)]
    rows = spark.createDataFrame([(json.dumps({"list": slots}),)], "payload string")
    decoded = rows.select(payloads.forecast_slots(F.col("payload")).alias("slots")).first().slots
    assert [(s.slot_pos, s.dt) for s in decoded] == [(0, 1709521200), (2, 1709532000)]
