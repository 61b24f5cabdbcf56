"""Trips on the map: how many pass through each cell, and routes whose measures cannot be true."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions.geography import cell_edge, great_circle_km
from tripcast.operators import routes
from tripcast.plans.enrichment import TripPlan


def traffic_map(plan: TripPlan, cell_size: float = 0.25) -> DataFrame:
    """Trips that pass each map cell, and trips that begin there, per departure date and travel mode.

    A trip passes a cell when a step of its route starts in it, and counts there once.  Trips are counted per request and
    day before they meet the cells of their route, so the work grows with requests and days, not with trips times steps.
    """
    loads = (plan.trips.groupBy(*schemas.TRIP_KEY, F.to_date("data_rota").alias("dia"))
             .agg(F.count("*").alias("n")))
    steps = routes.flatten_route(plan.chosen_directions).where(
        F.col("distancia").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = steps.groupBy(*schemas.DIRECTIONS_KEY, cell_edge(F.col("latitude"), cell_size).alias("celula_latitude"),
                          cell_edge(F.col("longitude"), cell_size).alias("celula_longitude")).agg(F.min("step_pos").alias("entrada"))
    begins = F.col("entrada") == F.min("entrada").over(Window.partitionBy(*schemas.DIRECTIONS_KEY))
    passing = loads.join(routes.as_trip_key(cells.withColumn("inicio", begins)), schemas.TRIP_KEY)
    return passing.groupBy("dia", "celula_latitude", "celula_longitude", "modo").agg(
        F.sum("n").alias("viagens"), F.sum(F.when(F.col("inicio"), F.col("n")).otherwise(0)).alias("partidas"))


def implausible_routes(plan: TripPlan, max_speed: float = 200.0) -> DataFrame:
    """Leg groups shorter than the straight line between their ends, or faster than ``max_speed`` km/h.

    Each row names the first reason that applies (``curta``, then ``rapida``) and how many trips use the route.
    """
    line = great_circle_km(*(F.col(f"{end}_{axis}") for end in ("origem", "destino") for axis in ("latitude", "longitude")))
    reason = (F.when(F.col("distancia_rota") < F.col("linha_reta_km"), "curta")
              .when(F.col("distancia_rota") * 60 > F.col("tempo_rota") * F.lit(max_speed), "rapida"))
    found = (routes.routable_groups(plan.endpoints).withColumn("linha_reta_km", line)
             .withColumn("motivo", reason).where("motivo IS NOT NULL"))
    trips = plan.trips.groupBy(*schemas.TRIP_KEY).agg(F.count("*").alias("viagens"))
    return routes.as_trip_key(found).join(trips, schemas.TRIP_KEY).select(
        F.col("origem_rota").alias("origem"), F.col("destino_rota").alias("destino"), "modo", "distancia_rota", "tempo_rota",
        "linha_reta_km", "motivo", "viagens")
