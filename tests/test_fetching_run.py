"""A daily run that fetches: later requests depend on earlier answers, and every table uses them."""

from __future__ import annotations

import json
import os

import oracle
from tripcast.plans import daily, queries, reports
from tripcast.plans.acquisition import Services
from tripcast.plans.enrichment import TripInputs, TripPlan


def share(origem: str, destino: str) -> int:
    """Which of three answers a request gets."""
    return sum(map(ord, origem + destino)) % 3


def made_up_services(folder: str) -> Services:
    """Services whose answers are made up for this test.  They are nested, as tasks cannot import the test."""
    start, last = {"lat": 1.25, "lng": 2.5}, {"lat": 3.75, "lng": 4.5}

    def directions(origem, destino, modo, language, region):
        assert (language, region) == ("pt-BR", "BR")
        answer = sum(map(ord, origem + destino)) % 3
        if answer == 0:
            raise ConnectionError("refused")
        leg = {"distance": {"text": "12 km"}, "duration": {"text": "pouco" if answer == 1 else "30 minutos"}}
        return json.dumps([{"legs": [leg | {"steps": [{"start_location": start}, {"start_location": last}]}]}])

    def forecast(latitude, longitude, units):
        assert units == "metric"
        if latitude != start["lat"]:
            raise TimeoutError
        return json.dumps({"list": [{"dt": 1709640000, "main": {"temp": 20.5}, "weather": [{"description": "made-up sky"}]}]})

    def translate(descricao):
        if descricao != "made-up sky":
            raise LookupError
        return "céu inventado"

    return Services(folder, directions, forecast, translate)


def test_all_tables_use_what_the_run_fetched(spark, odd_dir, tmp_path):
    tables, path, answers = queries.tables(spark, odd_dir), str(tmp_path / "run"), str(tmp_path / "answers")
    before = {r.tabela: r.linhas for r in daily.run_daily(tables, path).collect()}
    pending = {tuple(r) for r in reports.pending_directions(queries.plan_for(spark, odd_dir)).collect()}
    refused = {key for key in pending if share(*key[:2]) == 0}
    assert refused and refused != pending

    services = made_up_services(answers)
    after = {r.tabela: r.linhas for r in daily.run_daily(tables, path, services=services).collect()}
    log = spark.read.parquet(f"{answers}/directions_raw")
    assert {(r.origem, r.destino, r.modo) for r in log.where("erro = 'ConnectionError'").collect()} == refused

    fetched = tables
    for name in ("directions_raw", "forecast_raw", "translations"):
        fetched = fetched.reading(name, f"{answers}/{name}")
    plan = TripPlan(TripInputs.from_tables(fetched))
    new = plan.enriched.where("origem_latitude = 1.25")
    assert new.count() == after["resultado"] - before["resultado"] > 0
    dated = new.where("data_partida IS NOT NULL")
    assert {r[0] for r in dated.select("condicao_clima_origem").distinct().collect()} == {"céu inventado"}
    read = lambda name: spark.read.parquet(f"{path}/{name}")
    assert oracle.spark_rows(read("transito")) == oracle.spark_rows(plan.route_summary)
    assert read("clima").where("condicao_clima_origem = 'céu inventado'").count() == dated.count()
    assert after["excluidas"] < before["excluidas"]
    assert read("textos_ilegiveis").where("texto = 'pouco'").count() == 1
    assert oracle.spark_rows(read("resumo")) == oracle.spark_rows(reports.run_summary(plan))

    # A second run asks again only for what was refused, and replaces every table.
    asked = log.count()
    again = {r.tabela: r.linhas for r in daily.run_daily(tables, path, services=services).collect()}
    assert again == after
    assert spark.read.parquet(f"{answers}/directions_raw").count() == asked + len(refused)
    assert sorted(os.listdir(path)) == sorted(after)
