"""Trips as spans of time: which of a traveller's trips collide, and how many trips are on the road.

Neither job compares trips in pairs or repeats a trip for every hour it lasts.  Both count departures and arrivals
per moment and add them up in time order.  The sums of a traveller are taken per hour first and then within the hour,
so a traveller with a large share of all trips is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import payloads
from tripcast.operators import routes
from tripcast.plans.enrichment import TripPlan

HOUR_US = 3_600_000_000


def trip_spans(plan: TripPlan) -> DataFrame:
    """One row per trip with a known arrival; a trip with several leg groups lasts as long as the longest."""
    longest = (routes.routable_groups(plan.endpoints).groupBy(*schemas.DIRECTIONS_KEY)
               .agg(F.max("tempo_rota").alias("minutos")).where("minutos IS NOT NULL"))
    arrival = payloads.plus_minutes(F.col("data_rota"), F.col("minutos"))
    return (plan.trips.where("data_rota IS NOT NULL").join(routes.as_trip_key(longest), schemas.TRIP_KEY)
            .select("cod_pessoa", "cod_rota", "modo", F.col("data_rota").alias("data_partida"), arrival.alias("data_chegada")))


def hour_number(micros: Column) -> Column:
    """Whole hours since 1970-01-01 00:00."""
    return F.floor(micros / HOUR_US)


def moments(spans: DataFrame) -> DataFrame:
    """Departures and arrivals of each traveller up to every moment at which a trip begins or ends.

    ``antes`` counts departures before the moment, ``partidas`` those at it, ``chegadas`` all arrivals up to and including
    it, and ``instantaneas`` the trips that begin and end at it.
    """
    start, end = (payloads.epoch_micros(F.col(c)) for c in ("data_partida", "data_chegada"))
    event = lambda at, departs, arrives: F.struct(at.alias("momento"), F.lit(departs).alias("partidas"), F.lit(arrives).alias("chegadas"),
                                                  F.when(start == end, arrives).otherwise(0).alias("instantaneas"))
    counted = ["partidas", "chegadas", "instantaneas"]
    events = spans.select("cod_pessoa", F.inline(F.array(event(start, 1, 0), event(end, 0, 1))))
    by_moment = (events.groupBy("cod_pessoa", "momento").agg(*(F.sum(c).alias(c) for c in counted))
                 .withColumn("hora", hour_number(F.col("momento"))))
    earlier = Window.partitionBy("cod_pessoa").orderBy("hora").rowsBetween(Window.unboundedPreceding, -1)
    hours = (by_moment.groupBy("cod_pessoa", "hora").agg(F.sum("partidas").alias("p"), F.sum("chegadas").alias("c"))
             .select("cod_pessoa", "hora", F.coalesce(F.sum("p").over(earlier), F.lit(0)).alias("p"),
                     F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("c")))
    so_far = Window.partitionBy("cod_pessoa", "hora").orderBy("momento").rowsBetween(Window.unboundedPreceding, 0)
    return by_moment.join(hours, ["cod_pessoa", "hora"]).select(
        "cod_pessoa", "momento", (F.col("p") + F.sum("partidas").over(so_far) - F.col("partidas")).alias("antes"), "partidas",
        (F.col("c") + F.sum("chegadas").over(so_far)).alias("chegadas"), "instantaneas")


def schedule_conflicts(plan: TripPlan) -> DataFrame:
    """Trips that another trip of the same traveller makes impossible, with the number of such trips.

    Two trips conflict when one departs at or after the other's departure and before its arrival.  For a trip these are the
    trips that depart before it arrives, less those that are over when it departs.
    """
    spans = trip_spans(plan)
    known = moments(spans)
    at = lambda column, name: known.select("cod_pessoa", F.col("momento").alias(column), F.struct(
        "antes", "partidas", "chegadas", "instantaneas").alias(name))
    rows = (spans.withColumns({"inicio": payloads.epoch_micros(F.col("data_partida")), "fim": payloads.epoch_micros(F.col("data_chegada"))})
            .join(at("inicio", "na_partida"), ["cod_pessoa", "inicio"]).join(at("fim", "na_chegada"), ["cod_pessoa", "fim"]))
    over = F.col("na_partida.chegadas")
    # Trips of 0 minutes at the departure count as arrived by then, yet they conflict with a trip that lasts longer.
    lasting = F.col("na_chegada.antes") - over + F.col("na_partida.instantaneas") - 1
    momentary = F.col("na_partida.antes") + F.col("na_partida.partidas") - over
    return (rows.withColumn("conflitos", F.when(F.col("inicio") < F.col("fim"), lasting).otherwise(momentary))
            .where("conflitos > 0").select("cod_pessoa", "cod_rota", "data_partida", "data_chegada", "conflitos"))


def trips_under_way(plan: TripPlan) -> DataFrame:
    """Trips on the road and departures per clock hour and travel mode.

    A trip adds one in the hour of its departure and takes it away after the last hour that it touches.
    """
    start, end = (payloads.epoch_micros(F.col(c)) for c in ("data_partida", "data_chegada"))
    first, last = hour_number(start), hour_number(F.greatest(start, end - 1))
    change = lambda hour, trips, departures: F.struct(hour.alias("hora"), F.lit(trips).alias("saldo"), F.lit(departures).alias("partidas"))
    changes = (trip_spans(plan).select("modo", F.inline(F.array(change(first, 1, 1), change(last + 1, -1, 0))))
               .groupBy("modo", "hora").agg(F.sum("saldo").alias("saldo"), F.sum("partidas").alias("partidas")))
    # At most one row for each hour and mode is left here.
    in_order = Window.partitionBy("modo").orderBy("hora")
    loads = changes.select("modo", "hora", "partidas", F.sum("saldo").over(in_order).alias("viagens"), F.lead("hora").over(in_order).alias("ate"))
    hours = loads.where("viagens > 0").select("modo", "viagens", "partidas", F.posexplode(F.sequence("hora", F.col("ate") - 1)).alias("passo", "hora"))
    return hours.select(payloads.naive_from_epoch_seconds(F.col("hora") * 3600).alias("hora"), "modo", "viagens",
                        F.when(F.col("passo") == 0, F.col("partidas")).otherwise(0).alias("partidas"))
