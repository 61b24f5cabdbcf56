"""Nearest-slot matching: the arithmetic path for regular series agrees with a scan."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from tripcast.functions import payloads
from tripcast.operators import weather
from tripcast.plans import queries

EPOCH = dt.datetime(1970, 1, 1)


def _series(start_s, step_s, n):
    return [(i, start_s + i * step_s, float(i), f"c{i}") for i in range(n)]


def _brute(slots, target):
    if target is None or not slots:
        return None
    t_us = (target - EPOCH) // dt.timedelta(microseconds=1)
    best = min(slots, key=lambda s: (abs(s[1] * 1_000_000 - t_us), s[0]))
    return best[0], abs(best[1] * 1_000_000 - t_us)


def test_regular_and_scanned_series_match_brute_force(spark):
    start = 1_700_000_000
    series = {
        1: _series(start, 10800, 40),      # regular, 3-hour step
        2: _series(start, 10800, 1),       # a single slot
        3: _series(start, 3600, 2),        # two slots
        4: list(reversed(_series(start, 10800, 5))),              # newest first
        5: _series(start, 10800, 3) + [(3, start + 5 * 10800, 3.0, "c3")],  # a hole
        6: [],                             # no slots
    }
    rows, want = [], {}
    base = EPOCH + dt.timedelta(seconds=start)
    offsets = [-7200, 0, 1, 5399, 5400, 5401, 10800, 16200, 16200.5, 1800, 1799.999999,
               40 * 10800, 50 * 10800, None]
    for point, slots in series.items():
        slots = [(pos, d, t, c) for pos, (_, d, t, c) in enumerate(slots)]
        payload_slots = [{"slot_pos": p, "dt": d, "slot_time": EPOCH + dt.timedelta(seconds=d),
                          "temperatura": t, "descricao": c} for p, d, t, c in slots]
        for k, off in enumerate(offsets):
            target = None if off is None else base + dt.timedelta(seconds=off)
            rows.append((point, k, payload_slots, target))
            want[(point, k)] = _brute(slots, target)
    df = spark.createDataFrame(
        rows, "point int, k int, slots array<struct<slot_pos:int,dt:bigint,slot_time:timestamp_ntz,"
              "temperatura:double,descricao:string>>, alvo timestamp_ntz")
    first_us, step_us = payloads.series_step(F.col("slots"))
    df = df.withColumn("slots_inicio_us", first_us).withColumn("slots_passo_us", step_us)
    regular = {r.point: r.slots_passo_us is not None
               for r in df.select("point", "slots_passo_us").distinct().collect()}
    assert regular == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}
    picked = payloads.with_nearest_slot(df, "slot", "slots", F.col("alvo"))
    scanned = payloads.with_nearest_slot(df.drop("slots_passo_us"), "slot", "slots", F.col("alvo"))
    for frame in (picked, scanned):
        got = {(r.point, r.k): (None if r.slot is None else (r.slot.slot_pos, r.slot.gap_us))
               for r in frame.select("point", "k", "slot").collect()}
        assert got == want


def test_slot_series_marks_regular_series(spark):
    # Made-up forecast bodies: one regular series, one stored newest first.
    regular = '{"list": [{"dt": 100, "main": {"temp": 1.0}, "weather": [{"description": "a"}]},' \
              ' {"dt": 200, "main": {"temp": 2.0}, "weather": [{"description": "b"}]}]}'
    reversed_ = '{"list": [{"dt": 200, "main": {"temp": 2.0}, "weather": []},' \
                ' {"dt": 100, "main": {"temp": 1.0}}]}'
    chosen = spark.createDataFrame([(1.0, 1.0, regular), (2.0, 2.0, reversed_)],
                                   "latitude double, longitude double, payload string")
    got = {r.latitude: (r.slots_inicio_us, r.slots_passo_us)
           for r in weather.slot_series(chosen).collect()}
    assert got == {1.0: (100_000_000, 100_000_000), 2.0: (200_000_000, None)}


def test_the_step_of_a_long_series_is_found_in_linear_time(spark):
    slots = F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda i: F.struct((i * 60).cast("bigint").alias("dt")))
    df = spark.range(1).select(F.when(F.col("id") == 0, slots).alias("slots"))
    began = time.monotonic()
    assert tuple(df.select(*payloads.series_step(F.col("slots"))).first()) == (60_000_000, 60_000_000)
    assert time.monotonic() - began < 20


def test_the_zone_conversion_is_not_repeated_for_each_slot(spark, small_dir):
    plan = queries.local_time_matching(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the departure and once for the arrival.
    assert plan.count("convert_timezone(") == 2


def test_the_texts_of_a_leg_are_read_once(spark):
    # A made-up route: one leg with two steps.
    steps = ", ".join(f'{{"start_location": {{"lat": {i}.0, "lng": 0.0}}}}' for i in range(2))
    body = f'[{{"legs": [{{"distance": {{"text": "1,5 km"}}, "duration": {{"text": "2 minutos"}}, "steps": [{steps}]}}]}}]'
    df = spark.createDataFrame([(body,)], "payload string")
    found = df.select(payloads.first_route_steps(payloads.directions_routes(F.col("payload"))).alias("steps"))
    assert [tuple(s) for s in found.first().steps] == [(0, 0, 0.0, 0.0, 1.5, 2), (0, 1, 1.0, 0.0, 1.5, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The pass over the steps lies outside of the one that reads the texts.
    assert plan.index("start_location.lat") > plan.rindex("regexp_extract_all")
