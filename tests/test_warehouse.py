"""CSV output, typed load and merge of the warehouse table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.plans import warehouse


def _row(cod_rota, nome="Ana", distancia=1.5, tempo=10, temp=21.25, cond="céu limpo"):
    return (1, cod_rota, nome, "F", 30, "Carro", "A", "B",
            dt.datetime(2024, 3, 1, 8, 30, 15, 123456), "trabalho",
            -23.5, -46.6, -23.6, -46.7, distancia, tempo, temp, cond, None, None)


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.DAILY_RESULT)


def _folder():
    return tempfile.mkdtemp(prefix="tripcast-warehouse-test-")


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up names that stress the CSV dialect.
    rows = [_row(1, nome='Silva, "Ana"'), _row(2, nome=""), _row(3, nome=None),
            _row(4, nome="  espaços  "), _row(5, nome="linha\nquebrada"),
            _row(6, distancia=0.1 + 0.2, temp=None, cond=""), _row(7, nome="João")]
    csv_path = os.path.join(_folder(), "daily")
    warehouse.write_daily_csv(_frame(spark, rows), csv_path)
    table = warehouse.WarehouseTable(spark, os.path.join(_folder(), "table"))
    loaded = warehouse.load_daily_csv(spark, csv_path, table)
    assert loaded.schema == schemas.DAILY_RESULT
    assert sorted(map(tuple, loaded.collect())) == sorted(rows, key=lambda r: r[1])


@pytest.mark.parametrize("bad_line", [
    "1,99,Ana,F,30,Carro,A,B,2024-03-01T08:30:15.000000,x,1.0,2.0,3.0,4.0,5.0,6,7.0,c,8.0",
    "1,99,Ana,F,trinta,Carro,A,B,2024-03-01T08:30:15.000000,x,1.0,2.0,3.0,4.0,5.0,6,7.0,c,8.0,d",
])
def test_malformed_line_fails_the_load(spark, bad_line):
    csv_path = os.path.join(_folder(), "daily")
    warehouse.write_daily_csv(_frame(spark, [_row(1)]), csv_path)
    with open(os.path.join(csv_path, "part-bad.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(schemas.OUTPUT_COLUMNS) + "\n" + bad_line + "\n")
    table = warehouse.WarehouseTable(spark, os.path.join(_folder(), "table"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.load_daily_csv(spark, csv_path, table).collect()
    assert table.current_version() is None


def test_upsert_replaces_whole_trips_and_is_idempotent(spark):
    history = [_row(1, distancia=1.0), _row(1, distancia=2.0), _row(2, temp=-99.0), _row(9)]
    day = [_row(1, distancia=1.0, temp=30.0), _row(2), _row(3)]
    table = warehouse.WarehouseTable(spark, os.path.join(_folder(), "table"))
    table.replace(_frame(spark, history))
    first = sorted(map(tuple, warehouse.upsert_day(_frame(spark, day), table).collect()))
    assert first == sorted(day + [_row(9)])
    second = sorted(map(tuple, warehouse.upsert_day(_frame(spark, day), table).collect()))
    assert second == first
    assert table.current_version() == 3


@pytest.mark.parametrize("most_ranges", [0, warehouse.MOST_ID_RANGES])
def test_merge_finds_every_trip_id(spark, monkeypatch, most_ranges):
    monkeypatch.setattr(warehouse, "MOST_ID_RANGES", most_ranges)
    ids = [None, 0, 1, 7, 8, 9, 32_767, 32_768, 32_769, -1, -32_768, -32_769, 2 ** 62, -2 ** 62]
    merged = warehouse.merge_day(_frame(spark, [_row(i, nome="novo") for i in ids[::2]]), _frame(spark, [_row(i) for i in ids * 2]))
    got = sorted(((r.cod_rota, r.nome) for r in merged.collect()), key=repr)
    assert got == sorted([(i, "novo") for i in ids[::2]] + [(i, "Ana") for i in [None, *ids[1::2]] * 2], key=repr)


def test_merge_does_not_shuffle_the_history(spark):
    day, history = (spark.range(n).select(*(F.col("id").cast(f.dataType).alias(f.name) if f.name == "cod_rota"
                                            else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DAILY_RESULT)) for n in (10, 20))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = warehouse.merge_day(day, history)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_uncommitted_version_is_ignored(spark):
    root = os.path.join(_folder(), "table")
    table = warehouse.WarehouseTable(spark, root)
    table.replace(_frame(spark, [_row(1)]))
    os.makedirs(os.path.join(root, "version=000002"))
    assert table.current_version() == 1
    assert [r.cod_rota for r in table.read().collect()] == [1]
    table.replace(_frame(spark, [_row(2)]))
    assert table.current_version() == 3
