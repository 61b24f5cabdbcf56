"""What fetching again changed: results of trips, and forecasts of one place and time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import payloads
from tripcast.plans.enrichment import TripInputs, TripPlan
from tripcast.session import written

ROUTE = ["distancia_rota", "tempo_rota", "origem_latitude", "origem_longitude", "destino_latitude", "destino_longitude"]
WEATHER = ["temperatura_origem", "condicao_clima_origem", "temperatura_destino", "condicao_clima_destino"]
DAY_US = 86_400_000_000


def as_of(inputs: TripInputs, moment: Column) -> TripInputs:
    """The inputs with only the responses received before ``moment``."""
    return replace(inputs, directions_raw=inputs.directions_raw.where(F.col("obtido_em") < moment),
                   forecast_raw=inputs.forecast_raw.where(F.col("obtido_em") < moment))


def replaced(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose chosen response is another one than before, or new."""
    earlier = before.select(*keys, F.col("id_resposta").alias("anterior"))
    return (after.join(earlier, list(keys), "left").where(~F.col("id_resposta").eqNullSafe(F.col("anterior"))).select(*keys))


def affected_requests(before: TripPlan, after: TripPlan) -> DataFrame:
    """Request keys whose route was replaced, or an endpoint's forecast."""
    points = written(replaced(before.chosen_forecasts, after.chosen_forecasts, schemas.POINT), "replaced-forecasts")
    touched = replaced(before.chosen_directions, after.chosen_directions, schemas.DIRECTIONS_KEY)
    for end in ("origem", "destino"):
        at_end = points.select(*(F.col(c).alias(f"{end}_{c}") for c in schemas.POINT))
        touched = touched.union(after.endpoints.join(at_end, at_end.columns, "left_semi").select(*schemas.DIRECTIONS_KEY))
    return touched.distinct()


def result_changes(inputs: TripInputs, moment: Column) -> DataFrame:
    """Trips whose result differs from what the responses received before ``moment`` gave.

    ``mudanca`` is ``nova``, ``removida`` or ``alterada``.  Results are compared as sets of rows.  Only trips whose
    route or forecasts were replaced are worked out, once with the earlier and once with all responses.
    """
    earlier = as_of(inputs, moment)
    requests = written(affected_requests(TripPlan(earlier), TripPlan(inputs)), "affected-requests")

    def results(side: TripInputs, after: bool) -> DataFrame:
        plan = TripPlan(replace(side, directions_raw=side.directions_raw.join(requests, schemas.DIRECTIONS_KEY, "left_semi")))
        return plan.enriched.select("cod_rota", F.struct(*ROUTE).alias("rota"), F.struct(*WEATHER).alias("clima"), F.lit(after).alias("depois"))

    both = results(earlier, False).union(results(inputs, True))
    rows = lambda after: F.array_sort(F.collect_set(F.when(F.col("depois") == after, F.struct("rota", "clima"))))
    compared = both.groupBy("cod_rota").agg(rows(False).alias("antes"), rows(True).alias("agora")).where("antes <> agora")
    part = lambda side, field: F.array_sort(F.array_distinct(F.transform(side, lambda row: row[field])))
    kind = F.when(F.size("antes") == 0, "nova").when(F.size("agora") == 0, "removida").otherwise("alterada")
    return compared.select("cod_rota", kind.alias("mudanca"), (part("antes", "rota") != part("agora", "rota")).alias("rota_mudou"),
                           (part("antes", "clima") != part("agora", "clima")).alias("clima_mudou"))


def forecast_revisions(forecast_raw: DataFrame) -> DataFrame:
    """How forecasts of one place and time differ from one response to the next, per whole days of lead time.

    Every successful response counts once.  Responses that hold a slot of the same point and time form a
    chain in order of receipt, and each link of the chain is a revision.
    """
    responses = forecast_raw.where("erro IS NULL").dropDuplicates(["id_resposta"])
    slots = responses.select(*schemas.POINT, "obtido_em", "id_resposta", payloads.forecast_slots(F.col("payload")).alias("slots"))
    slots = slots.withColumn("horas", F.transform("slots", lambda s: s.dt))
    first = F.filter("slots", lambda s, i: F.array_position("horas", s.dt) == i + 1)
    rows = slots.select(*schemas.POINT, "obtido_em", "id_resposta", F.inline(first))
    chain = Window.partitionBy(*schemas.POINT, "dt").orderBy("obtido_em", "id_resposta")
    seen = F.struct("temperatura", "descricao")
    revisions = rows.select("dt", "obtido_em", seen.alias("antes"), F.lead(seen).over(chain).alias("depois")).where("depois IS NOT NULL")
    lead_time = F.floor((F.col("dt") * 1_000_000 - F.unix_micros("obtido_em")) / DAY_US).cast("int")
    return revisions.groupBy(lead_time.alias("antecedencia_dias")).agg(
        F.count("*").alias("revisoes"), F.avg(F.abs(F.col("depois.temperatura") - F.col("antes.temperatura"))).alias("variacao_media"),
        F.count_if(~F.col("antes.descricao").eqNullSafe(F.col("depois.descricao"))).alias("condicoes_alteradas"))
