"""The SQL views of a run and the ordered CSV export."""

from __future__ import annotations

import csv
import glob
import os
import tempfile
from collections import Counter

import oracle
from tripcast.plans import queries, warehouse
from tripcast.plans.enrichment import register_views

# Trips per purpose that leave in the rain; a question a SQL user would ask of the views.
RAINY_DEPARTURES = """
SELECT finalidade_rota, count(DISTINCT cod_rota) AS viagens
FROM rotas LEFT SEMI JOIN clima USING (cod_rota)
WHERE cod_rota IN (SELECT cod_rota FROM clima WHERE condicao_clima_origem LIKE '%chuva%')
GROUP BY finalidade_rota
"""


def test_views_hold_the_route_summary_and_the_weather(spark, data_dir):
    register_views(queries.plan_for(spark, data_dir))
    assert oracle.spark_rows(spark.table("transito")) == oracle.spark_rows(queries.route_summary(spark, data_dir))
    weather = queries.trip_weather(spark, data_dir)
    assert oracle.spark_rows(spark.table("clima")) == oracle.spark_rows(weather)
    rainy = {r.cod_rota for r in weather.collect() if "chuva" in (r.condicao_clima_origem or "")}
    purposes = {(r.cod_rota, r.finalidade_rota) for r in queries.scan_trips(spark, data_dir).collect() if r.cod_rota in rainy}
    want = Counter(purpose for _, purpose in purposes)
    assert {r.finalidade_rota: r.viagens for r in spark.sql(RAINY_DEPARTURES).collect()} == want


def test_ordered_csv_parts_read_in_order(spark, data_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="ordered-csv-"), "daily")
    result = queries.trip_enrichment(spark, data_dir)
    warehouse.write_daily_csv(result, path, ordered=True)
    keys = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as f:
            rows = list(csv.reader(f))
        keys += [(int(r[0]), int(r[1])) for r in rows[1:]]
    assert len(keys) == result.count()
    assert keys == sorted(keys)
