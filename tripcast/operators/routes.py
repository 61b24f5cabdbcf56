"""Trips, request keys and the route measures decoded from directions responses.

A trip's request key is ``(origem_rota, destino_rota, modo)``: the place texts
exactly as typed and the travel mode of its traveller.  Routes are decoded
once per distinct key (never per trip) and only then joined back to trips, so
the cost of decoding grows with the number of distinct requests, and the big
trip table is shuffled once, on its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import payloads

DRIVING_VEHICLES = ["Carro", "Moto"]

SUMMARY_COLUMNS = ["cod_rota", "data_rota", "distancia_rota", "tempo_rota",
                   "origem_latitude", "origem_longitude", "destino_latitude", "destino_longitude"]


def travel_mode(vehicle: Column) -> Column:
    """``driving`` for exactly ``Carro`` or ``Moto``; ``transit`` otherwise, NULL included."""
    return F.when(vehicle.isin(*DRIVING_VEHICLES), F.lit("driving")).otherwise(F.lit("transit"))


def people_modes(pessoas: DataFrame) -> DataFrame:
    """Each traveller with the travel mode of their preferred vehicle."""
    return pessoas.select("cod_pessoa", "veiculo_de_preferencia",
                          travel_mode(F.col("veiculo_de_preferencia")).alias("modo"))


def trips_with_people(rotas: DataFrame, pessoas: DataFrame) -> DataFrame:
    """Inner join of trips and travellers with the trip's travel mode.

    Trips with a NULL or unknown traveller drop out.  Columns: the six trip
    columns, the traveller's four attributes and ``modo``.
    """
    people = pessoas.select("cod_pessoa", "nome", "sexo", "idade", "veiculo_de_preferencia")
    joined = rotas.join(people, "cod_pessoa", "inner")
    return joined.select(
        "cod_rota", "cod_pessoa", "origem_rota", "destino_rota", "data_rota", "finalidade_rota",
        "nome", "sexo", "idade", "veiculo_de_preferencia",
        travel_mode(F.col("veiculo_de_preferencia")).alias("modo"),
    )


def as_trip_key(df: DataFrame) -> DataFrame:
    """Rename a log's ``origem``/``destino`` to the trip-side key names."""
    return df.withColumnRenamed("origem", "origem_rota").withColumnRenamed("destino", "destino_rota")


def requested_keys(trips: DataFrame) -> DataFrame:
    """Distinct request keys of trips, named as in the directions log."""
    return (trips.select(F.col("origem_rota").alias("origem"),
                         F.col("destino_rota").alias("destino"), "modo")
            .distinct())


def route_step_lists(chosen: DataFrame) -> DataFrame:
    """Per key with a chosen payload: the ordered step array of its first route."""
    return chosen.where(F.col("payload").isNotNull()).select(
        *schemas.DIRECTIONS_KEY,
        payloads.first_route_steps(payloads.directions_routes(F.col("payload"))).alias("steps"),
    )


def flatten_route(chosen: DataFrame) -> DataFrame:
    """One row per step of each key's first route, with its leg's measures."""
    steps = route_step_lists(chosen)
    # inline_outer rather than inline: the optimizer would otherwise add a
    # ``size(steps) > 0`` filter that decodes every payload a second time.
    exploded = steps.select(*schemas.DIRECTIONS_KEY, F.inline_outer("steps"))
    return exploded.where(F.col("step_pos").isNotNull())


def route_endpoints(chosen: DataFrame) -> DataFrame:
    """First and last step start of each (distance, minutes) group of each key.

    Groups are formed by the leg totals, two NULLs being equal; they are never
    summed.  The destination is the start of the group's last step.  Keys
    without steps give no row.  The step rows come out of the per-key choice
    already partitioned by key, so this grouping adds no shuffle.
    """
    steps = flatten_route(chosen)
    point = F.struct("latitude", "longitude")
    grouped = steps.groupBy(*schemas.DIRECTIONS_KEY, "distancia", "tempo").agg(
        F.min_by(point, "step_pos").alias("first"),
        F.max_by(point, "step_pos").alias("last"),
    )
    return grouped.select(
        *schemas.DIRECTIONS_KEY,
        F.col("distancia").alias("distancia_rota"),
        F.col("tempo").alias("tempo_rota"),
        F.col("first.latitude").alias("origem_latitude"),
        F.col("first.longitude").alias("origem_longitude"),
        F.col("last.latitude").alias("destino_latitude"),
        F.col("last.longitude").alias("destino_longitude"),
    )


def route_summary(trips: DataFrame, endpoints: DataFrame) -> DataFrame:
    """One row per trip and leg group; a trip without steps keeps one NULL row."""
    joined = trips.join(as_trip_key(endpoints), schemas.TRIP_KEY, "left")
    return joined.select(*SUMMARY_COLUMNS)


def routable_groups(endpoints: DataFrame) -> DataFrame:
    """Leg groups with a distance: the only ones that reach the output."""
    return endpoints.where(F.col("distancia_rota").isNotNull())


def with_route(trips: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each trip with its key's ordered step array, empty when there is none."""
    steps = route_step_lists(chosen).select(
        *schemas.DIRECTIONS_KEY,
        F.transform("steps", lambda s: F.struct(
            s["latitude"].alias("latitude"), s["longitude"].alias("longitude"),
            s["distancia"].alias("distancia"), s["tempo"].alias("tempo"))).alias("dados_rota"))
    joined = trips.join(as_trip_key(steps), schemas.TRIP_KEY, "left")
    empty = F.array().cast(f"array<{schemas.STEP.simpleString()}>")
    return joined.select(
        "cod_rota", "origem_rota", "destino_rota", "data_rota",
        F.coalesce("dados_rota", empty).alias("dados_rota"),
    )


def explode_steps(routed: DataFrame) -> DataFrame:
    """One row per trip and step; a trip with no steps keeps one row of NULLs."""
    exploded = routed.select(
        "cod_rota", "origem_rota", "destino_rota", "data_rota",
        F.posexplode_outer("dados_rota").alias("step_pos", "step"),
    )
    return exploded.select(
        "cod_rota", "origem_rota", "destino_rota", "data_rota",
        F.col("step_pos").cast("int").alias("step_pos"),
        F.col("step.latitude").alias("latitude"),
        F.col("step.longitude").alias("longitude"),
        F.col("step.distancia").alias("distancia"),
        F.col("step.tempo").alias("tempo"),
    )
