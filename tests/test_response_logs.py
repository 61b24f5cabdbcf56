"""Compaction of the fetch logs over several batches, with stops and repeats, and the age of responses."""

from __future__ import annotations

import os

import oracle
import pytest
from pyspark.sql import functions as F
from tripcast.plans import queries, response_logs
from tripcast.plans.enrichment import TripInputs, TripPlan
from tripcast.sources import growing


def test_folders_are_merged_like_a_binary_counter():
    for batches in range(200):
        level = growing.next_level(batches)
        assert level not in growing.full_levels(batches)
        assert set(growing.full_levels(batches + 1)) == set(growing.full_levels(batches)) - set(range(level)) | {level}


def ids(df):
    return sorted(r.id_resposta for r in df.select("id_resposta").collect())


def test_batches_stops_and_repeats_keep_every_response_once(spark, odd_dir, tmp_path, monkeypatch):
    tables = queries.tables(spark, odd_dir)
    whole = {"directions_raw": tables.directions_raw(), "forecast_raw": tables.forecast_raw()}
    logs = response_logs.CompactLogs(spark, str(tmp_path / "logs"))
    part = lambda n: [df.where(F.pmod(F.xxhash64("id_resposta"), F.lit(5)) == n) for df in whole.values()]
    for n in range(5):
        if n == 3:
            before = oracle.spark_rows(response_logs.kept_responses(logs))
            with monkeypatch.context() as stopped:
                stopped.setattr(growing, "commit", lambda *_: (_ for _ in ()).throw(InterruptedError))
                with pytest.raises(InterruptedError):
                    logs.add(*part(n))
            assert oracle.spark_rows(response_logs.kept_responses(logs)) == before
        logs.add(*part(n))
    logs.add(*part(1))

    assert oracle.spark_rows(response_logs.kept_responses(logs)) == oracle.spark_rows(queries.log_compaction(spark, odd_dir))
    for name, log in whole.items():
        everything = logs.current(name).unionByName(logs.archived(name))
        assert ids(everything) == ids(log.select("id_resposta").distinct())
        assert oracle.spark_rows(everything) == oracle.spark_rows(log.dropDuplicates(["id_resposta"]))
        assert len(os.listdir(tmp_path / "logs" / name / "archive")) <= 3

    compact = TripPlan(TripInputs(tables.pessoas(), tables.rotas(), logs.current("directions_raw"), logs.current("forecast_raw"),
                                  tables.translations()))
    assert oracle.spark_rows(compact.enriched) == oracle.spark_rows(queries.trip_enrichment(spark, odd_dir))


def test_a_response_of_exactly_the_given_age_is_not_stale(spark, small_dir):
    some = queries.directions_lookup(spark, small_dir).where("obtido_em IS NOT NULL").agg(F.max("obtido_em").alias("t"))
    moment = some.select(F.date_format(F.col("t") + F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first().t
    stale = queries.stale_responses(spark, small_dir, 3600, moment).where("tabela = 'directions_raw'")
    older = queries.directions_lookup(spark, small_dir).join(some, F.col("obtido_em") < F.col("t"))
    assert ids(stale) == ids(older)
