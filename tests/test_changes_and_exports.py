"""Schedules, changed results and the export by day, compared with plain Python on small tables."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import oracle
import pytest
from pyspark.sql import functions as F
from tripcast import schemas
from tripcast.plans import changes, queries, schedule, warehouse
from tripcast.plans.enrichment import TripInputs, TripPlan

START = datetime(2024, 3, 4, 22, 30)


def test_conflicts_with_ties_and_trips_of_no_length(spark, monkeypatch):
    rng = random.Random(4)
    trips = [(rng.choice([1, 1, 1, 2, 3]), i, START + timedelta(minutes=rng.randint(0, 400))) for i in range(300)]
    trips = [(who, i, start, start + timedelta(minutes=rng.choice([0, 0, 5, 60, 130]))) for who, i, start in trips]
    spans = spark.createDataFrame([(who, i, "driving", s, e) for who, i, s, e in trips],
                                  "cod_pessoa long, cod_rota long, modo string, data_partida timestamp_ntz, data_chegada timestamp_ntz")
    monkeypatch.setattr(schedule, "trip_spans", lambda plan: spans)
    collide = lambda a, b: a[1] != b[1] and a[0] == b[0] and (a[2] <= b[2] < a[3] or b[2] <= a[2] < b[3])
    want = {a[1]: n for a in trips if (n := sum(collide(a, b) for b in trips))}
    assert {r.cod_rota: r.conflitos for r in schedule.schedule_conflicts(None).collect()} == want
    hours = schedule.trips_under_way(None).collect()
    assert sum(r.partidas for r in hours) == len(trips)
    floor = lambda t: t.replace(minute=0)
    assert {r.hora: r.viagens for r in hours} == Counter(
        floor(s) + timedelta(hours=h) for _, _, s, e in trips for h in range(9) if h == 0 or floor(s) + timedelta(hours=h) < e)


def results_by_trip(inputs: TripInputs) -> dict[int, set]:
    found = defaultdict(set)
    for row in TripPlan(inputs).enriched.collect():
        found[row.cod_rota].add(tuple(row))
    return found


@pytest.mark.parametrize("moment", ["2024-03-04 03:00:02 UTC", queries.SECOND_RUN, "2030-01-01 00:00:00 UTC"])
def test_result_changes_equal_two_whole_runs(spark, data_dir, moment):
    inputs = TripInputs.from_tables(queries.tables(spark, data_dir))
    before = results_by_trip(changes.as_of(inputs, F.lit(moment).cast("timestamp")))
    after = results_by_trip(inputs)
    part = lambda rows, columns: {tuple(row[schemas.OUTPUT_COLUMNS.index(c)] for c in columns) for row in rows}
    want = []
    for trip in before.keys() | after.keys():
        old, new = before.get(trip, set()), after.get(trip, set())
        if old != new:
            want.append((trip, "nova" if not old else "removida" if not new else "alterada",
                         part(old, changes.ROUTE) != part(new, changes.ROUTE), part(old, changes.WEATHER) != part(new, changes.WEATHER)))
    assert sorted(map(tuple, queries.result_changes(spark, data_dir, moment).collect())) == sorted(want)


def files(path: str) -> dict[str, set]:
    return {day: set(os.listdir(f"{path}/{day}")) for day in os.listdir(path) if day.startswith("dia=")}


def test_an_export_replaces_exactly_its_days(spark, small_dir, tmp_path):
    path, plan = str(tmp_path / "export"), queries.plan_for(spark, small_dir)
    rotas = plan.inputs.rotas
    warehouse.export_days(plan.enriched, rotas, path)
    counts = lambda: {r.dia: r.n for r in warehouse.read_days(spark, path).groupBy("dia").agg(F.count("*").alias("n")).collect()}
    first, kept = counts(), files(path)
    assert sum(first.values()) == plan.enriched.count() and None in first
    one, other = sorted(day for day in first if day)[1:3]

    warehouse.export_days(plan.enriched.where(F.to_date("data_partida") == one), rotas.where(F.to_date("data_rota") == one), path)
    assert counts() == first
    assert {day for day, names in files(path).items() if names != kept[day]} == {f"dia={one}"}

    # The trips of one day are still planned but no longer have a result; neither have those without departure.
    emptied = rotas.where((F.to_date("data_rota") == other) | F.col("data_rota").isNull())
    warehouse.export_days(plan.enriched.limit(0), emptied, path)
    assert counts() == {day: n for day, n in first.items() if day not in (other, None)}
    assert oracle.spark_rows(warehouse.read_days(spark, path).drop("dia")) == oracle.spark_rows(
        plan.enriched.where((F.to_date("data_partida") != other) & F.col("data_partida").isNotNull()))
