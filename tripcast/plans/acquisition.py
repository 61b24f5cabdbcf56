"""Fetching what the stored responses lack, through a function that the caller supplies.

The library ships no service client.  A caller passes a function of the request key, which
each task calls once for each of its keys; credentials stay inside that function.  Answers
are appended in several commits, so a job that is stopped and started again asks only for
what is still pending.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.plans import reports
from tripcast.plans.enrichment import TripInputs, TripPlan
from tripcast.session import path_exists, scratch_path
from tripcast.sources.tables import TripTables

#: What the services are asked for besides the request key: Portuguese texts for Brazil, and metric units.
DIRECTIONS_OPTIONS = {"language": "pt-BR", "region": "BR"}
FORECAST_OPTIONS = {"units": "metric"}


@dataclass(frozen=True)
class Services:
    """The caller's functions for what is missing, and the folder that keeps all responses from run to run.

    ``directions(origem, destino, modo, language, region)`` and ``forecast(latitude, longitude, units)`` return
    response bodies, ``translate(descricao)`` returns Portuguese.  A step without a function is left out.
    """

    folder: str
    directions: Callable[..., str] | None = None
    forecast: Callable[..., str] | None = None
    translate: Callable[[str], str] | None = None


def _append_answers(pending: DataFrame, ask: Callable[[dict], dict | None], layout: pa.Schema, schema: str,
                    path: str, tasks: int, commits: int) -> None:
    """Append the row that ``ask`` makes of each pending row; rows for which it gives None are left out."""
    spark, keys = pending.sparkSession, pending.columns
    # Written first: the list must not change while the answers are appended.
    listed_path = scratch_path(spark, "pending-requests")
    pending.write.parquet(listed_path)
    listed = spark.read.schema(pending.schema).parquet(listed_path)

    def run(batches):
        for batch in batches:
            answers = [row for row in map(ask, batch.to_pylist()) if row is not None]
            yield pa.RecordBatch.from_pylist(answers, schema=layout)

    for part in range(commits):
        share = listed.where(F.pmod(F.xxhash64(*keys), F.lit(commits)) == part).repartition(tasks, *keys)
        share.mapInArrow(run, schema).write.mode("append").parquet(path)


def fetch_responses(pending: DataFrame, call: Callable[..., str], log_path: str, tasks: int = 8, commits: int = 4,
                    options: dict[str, str] | None = None) -> None:
    """Ask for each pending request key once and append the responses to the fetch log at ``log_path``.

    ``pending`` holds the distinct keys (``reports.pending_directions`` or ``pending_forecasts``).
    ``call`` takes the key columns and ``options`` by name and returns the response body.  When it raises, the row gets the
    name of the exception as ``erro`` and no payload: messages may hold credentials and are
    not stored.  At most ``tasks`` calls run at a time.
    """
    def ask(key: dict) -> dict:
        try:
            body, error = call(**key, **(options or {})), None
        except Exception as problem:
            body, error = None, type(problem).__name__
        return key | {"id_resposta": uuid.uuid4().int >> 65, "obtido_em": datetime.now(timezone.utc),
                      "payload": body, "erro": error}

    kinds = {"string": pa.string(), "double": pa.float64()}
    layout = pa.schema([("id_resposta", pa.int64()), *((name, kinds[kind]) for name, kind in pending.dtypes),
                        ("obtido_em", pa.timestamp("us", "UTC")), ("payload", pa.string()), ("erro", pa.string())])
    key_columns = ", ".join(f"{name} {kind}" for name, kind in pending.dtypes)
    schema = f"id_resposta long, {key_columns}, obtido_em timestamp, payload string, erro string"
    _append_answers(pending, ask, layout, schema, log_path, tasks, commits)


def add_translations(pending: DataFrame, translate: Callable[[str], str], path: str, tasks: int = 2) -> None:
    """Translate each pending description once and append the new pairs to the dictionary at ``path``.

    Existing entries do not change.  A description whose translation fails stays pending.
    """
    def ask(row: dict) -> dict | None:
        try:
            return row | {"traducao": translate(row["descricao"])}
        except Exception:
            return None

    layout = pa.schema([("descricao", pa.string()), ("traducao", pa.string())])
    _append_answers(pending, ask, layout, "descricao string, traducao string", path, tasks, commits=1)


def fetch_missing(tables: TripTables, services: Services) -> TripTables:
    """Ask for what the trips need and the tables lack; returns the tables with all fetched responses.

    Each step sees the answers of those before it: forecasts are asked for at the endpoints of routes that were just
    fetched, translations for the descriptions that new forecasts bring.  Responses of earlier runs in the same
    folder count as stored.  A failed call is logged, or stays pending for translations, and the run goes on.
    """
    def part(name: str) -> str:
        return f"{services.folder.rstrip('/')}/{name}"

    for name in ("directions_raw", "forecast_raw", "translations"):
        if path_exists(tables.spark, part(name)):
            tables = tables.reading(name, part(name))
    plan = lambda: TripPlan(TripInputs.from_tables(tables))
    if services.directions:
        fetch_responses(reports.pending_directions(plan()), services.directions, part("directions_raw"), options=DIRECTIONS_OPTIONS)
        tables = tables.reading("directions_raw", part("directions_raw"))
    if services.forecast:
        fetch_responses(reports.pending_forecasts(plan()), services.forecast, part("forecast_raw"), options=FORECAST_OPTIONS)
        tables = tables.reading("forecast_raw", part("forecast_raw"))
    if services.translate:
        add_translations(reports.pending_translations(plan()), services.translate, part("translations"))
        tables = tables.reading("translations", part("translations"))
    return tables
