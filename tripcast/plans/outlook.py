"""Planning ahead: the weather on every used route for every departure that the forecasts cover, and better departures."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import payloads
from tripcast.operators import routes, weather
from tripcast.plans.enrichment import TripPlan

#: Parts of forecast descriptions that mark weather to stay away from.
SEVERE = ("thunderstorm", "heavy", "extreme", "squall", "tornado")


def forecast_departures(plan: TripPlan) -> DataFrame:
    """Each routable leg group with every forecast time of its origin as departure, and the slots used at both ends.

    The work grows with the number of routes, not of trips: both series of slots are joined to a route once, the
    origin's gives the rows, and the destination's slot is picked inside each row.
    """
    groups = weather.with_slot_arrays(routes.routable_groups(plan.requested_endpoints), plan.slot_series)
    times = F.transform("slots_origem", lambda s: s.slot_time)
    # Of slots that share a time, the first in list order stands for it.
    first = F.filter("slots_origem", lambda s, i: F.array_position("horas", s.slot_time) == i + 1)
    rows = groups.withColumn("horas", times).withColumn("slot_origem", F.explode(first)).drop("horas", "slots_origem")
    rows = rows.withColumn("data_partida", F.col("slot_origem.slot_time"))
    rows = rows.withColumn("data_chegada", payloads.plus_minutes(F.col("data_partida"), F.col("tempo_rota")))
    return payloads.with_nearest_slot(rows, "slot_destino", "slots_destino", F.col("data_chegada"))


def route_outlook(plan: TripPlan) -> DataFrame:
    """Weather at both ends of each routable leg group when leaving at each forecast time of its origin."""
    return plan.with_weather(forecast_departures(plan)).select(
        *schemas.DIRECTIONS_KEY, "distancia_rota", "tempo_rota", "data_partida", "data_chegada", "temperatura_origem",
        "condicao_clima_origem", "temperatura_destino", "condicao_clima_destino")


def departure_advice(plan: TripPlan, avoid: Sequence[str] = SEVERE) -> DataFrame:
    """For trips into severe weather at either end, the nearest departure with good weather at both ends.

    Good departures are listed once per leg group, at most one per forecast slot; each trip then picks from the list of its
    route.  ``nova_partida`` is NULL when there is none.  Trips outside the forecasts give no row.
    """
    def severe(slot: str) -> Column:
        text = F.lower(F.col(f"{slot}.descricao"))
        return reduce(or_, (F.contains(text, F.lit(part.lower())) for part in avoid), F.lit(False))

    group = [*schemas.TRIP_KEY, "distancia_rota", "tempo_rota"]
    good = [F.col(f"{slot}.descricao").isNotNull() & ~severe(slot) for slot in ("slot_origem", "slot_destino")]
    reached = payloads.within_slots(F.col("slots_destino"), F.col("data_chegada"))
    alternatives = (routes.as_trip_key(forecast_departures(plan)).where(good[0] & good[1] & reached)
                    .groupBy(*group).agg(F.collect_list("data_partida").alias("boas")))

    covered = (payloads.within_slots(F.col("slots_origem"), F.col("data_rota"))
               & payloads.within_slots(F.col("slots_destino"), F.col("data_chegada")))
    bad = F.coalesce(severe("slot_origem"), F.lit(False)) | F.coalesce(severe("slot_destino"), F.lit(False))
    planned = plan.matched_rows.where(covered & bad).drop("slots_origem", "slots_destino").join(alternatives, group, "left")
    away = lambda t: F.abs(payloads.epoch_micros(t) - payloads.epoch_micros(F.col("data_rota")))
    nearest = F.array_min(F.transform("boas", lambda t: F.struct(away(t).alias("gap"), t.alias("partida"))))
    return plan.with_weather(planned.withColumn("nova_partida", nearest["partida"])).select(
        "cod_rota", "distancia_rota", "tempo_rota", F.col("data_rota").alias("data_partida"), "condicao_clima_origem",
        "condicao_clima_destino", "nova_partida")
