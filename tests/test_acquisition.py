"""Pending requests are asked for once, failures are recorded, and a second run asks only for the rest."""

from __future__ import annotations

from collections import Counter

import pytest

from tripcast.plans import acquisition, reports
from tripcast.plans.enrichment import TripInputs, TripPlan
from tripcast.sources.tables import TripTables


def keys_of(df):
    return Counter(tuple(row) for row in df.collect())


@pytest.mark.parametrize("log, pending_of", [
    ("directions_raw", reports.pending_directions), ("forecast_raw", reports.pending_forecasts)])
def test_each_pending_key_is_asked_for_once(spark, small_dir, tmp_path, log, pending_of):
    calls, answers = str(tmp_path / "calls"), str(tmp_path / "log")

    def pending(*appended):
        inputs = TripInputs.from_tables(TripTables(spark, small_dir))
        rows = getattr(inputs, log).where("id_resposta % 3 > 0")
        for path in appended:
            rows = rows.unionByName(spark.read.parquet(path))
        setattr(inputs, log, rows)
        return pending_of(TripPlan(inputs))

    def service(**key):
        with open(calls, "a", encoding="utf-8") as file:
            file.write(repr(tuple(key.values())) + "\n")
        if len(repr(key)) % 3 == 0:
            # The credential is made up for this test.
            raise ConnectionError("refused for key=made-up-credential")
        return "[]"

    wanted = keys_of(pending())
    assert wanted
    acquisition.fetch_responses(pending(), service, answers, tasks=2, commits=2)
    with open(calls, encoding="utf-8") as file:
        assert Counter(file.read().splitlines()) == Counter(map(repr, wanted))
    stored = spark.read.parquet(answers)
    assert stored.count() == len(wanted) == stored.select("id_resposta").distinct().count()
    failed = stored.where("erro is not null")
    assert {(row.erro, row.payload) for row in failed.collect()} == {("ConnectionError", None)}
    assert keys_of(pending(answers)) == keys_of(failed.select(*pending().columns))


def test_new_translations_are_added_and_failures_stay_pending(spark, tmp_path):
    def translate(text):
        if text == "haze":
            raise TimeoutError
        return text.upper()

    path = str(tmp_path / "dictionary")
    spark.createDataFrame([("mist", "névoa")], "descricao string, traducao string").write.parquet(path)
    pending = spark.createDataFrame([("haze",), ("light rain",)], "descricao string")
    acquisition.add_translations(pending, translate, path)
    assert keys_of(spark.read.parquet(path)) == Counter([("mist", "névoa"), ("light rain", "LIGHT RAIN")])
