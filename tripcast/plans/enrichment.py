"""The daily enrichment plan: trips, routes and weather as one DataFrame plan.

Data flow (every arrow is a DataFrame operator, no Python in the plan apart
from the optional fetch step)::

    rotas ⋈ pessoas                       -> trips with travel mode
    directions log -> latest success/key  -> steps -> leg groups (route_endpoints)
    forecast log   -> latest success/point -> slot arrays
    leg groups ⋈ slot arrays (both ends)  -> per key and group, small
    trips ⋈ that on the request key       -> nearest slots -> translation -> 20 columns

The trip table, the only one that grows with the number of trips, is joined
twice (traveller, request key); everything derived from the logs is
proportional to distinct requests and points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import payloads
from tripcast.operators import lookup, routes, weather


@dataclass
class TripInputs:
    """The five inputs of one run, already conformed to their schemas."""

    pessoas: DataFrame
    rotas: DataFrame
    directions_raw: DataFrame
    forecast_raw: DataFrame
    translations: DataFrame

    @classmethod
    def from_tables(cls, tables) -> "TripInputs":
        return cls(tables.pessoas(), tables.rotas(), tables.directions_raw(),
                   tables.forecast_raw(), tables.translations())


class TripPlan:
    """Lazily built intermediate DataFrames of one run, shared by all queries."""

    def __init__(self, inputs: TripInputs, prepared_groups: DataFrame | None = None):
        """``prepared_groups`` is an already materialised result of
        :meth:`groups_with_slots` (routable groups with slot arrays), which a
        streaming job computes once and reuses for every micro-batch."""
        self.inputs = inputs
        self.prepared_groups = prepared_groups

    # ---- trips and routes
    @cached_property
    def trips(self) -> DataFrame:
        return routes.trips_with_people(self.inputs.rotas, self.inputs.pessoas)

    @cached_property
    def chosen_directions(self) -> DataFrame:
        return lookup.chosen_directions(self.inputs.directions_raw)

    @cached_property
    def directions_lookup(self) -> DataFrame:
        return lookup.resolve(routes.requested_keys(self.trips), self.chosen_directions,
                              schemas.DIRECTIONS_KEY)

    @cached_property
    def endpoints(self) -> DataFrame:
        """Leg groups of every chosen route in the log (joined to trips later)."""
        return routes.route_endpoints(self.chosen_directions)

    @cached_property
    def requested_endpoints(self) -> DataFrame:
        """Leg groups of the keys that trips of known travellers request."""
        return routes.route_endpoints(self.directions_lookup)

    @cached_property
    def route_summary(self) -> DataFrame:
        return routes.route_summary(self.trips, self.endpoints)

    @cached_property
    def routable_summary(self) -> DataFrame:
        return self.route_summary.where(F.col("distancia_rota").isNotNull())

    # ---- forecasts
    @cached_property
    def chosen_forecasts(self) -> DataFrame:
        return lookup.chosen_forecasts(self.inputs.forecast_raw)

    @cached_property
    def slot_series(self) -> DataFrame:
        return weather.slot_series(self.chosen_forecasts)

    @cached_property
    def forecast_points(self) -> DataFrame:
        """Distinct endpoint points of routable groups used by trips."""
        used = routes.routable_groups(self.endpoints).join(
            routes.requested_keys(self.trips), schemas.DIRECTIONS_KEY, "left_semi")
        return weather.endpoint_points(used)

    @cached_property
    def forecast_lookup(self) -> DataFrame:
        return lookup.resolve(self.forecast_points, self.chosen_forecasts, schemas.POINT)

    # ---- weather
    def groups_with_slots(self, routable_only: bool = True) -> DataFrame:
        if routable_only and self.prepared_groups is not None:
            return self.prepared_groups
        groups = routes.routable_groups(self.endpoints) if routable_only else self.endpoints
        return weather.with_slot_arrays(groups, self.slot_series)

    def matched(self, zone: str | None = None, groups: DataFrame | None = None) -> DataFrame:
        """Routable trip rows with both slot arrays and the picked slots.

        ``groups`` replaces :meth:`groups_with_slots` when a job needs more columns per group.
        """
        groups = self.groups_with_slots() if groups is None else groups
        rows = self.trips.join(routes.as_trip_key(groups), schemas.TRIP_KEY, "inner")
        return weather.pick_slots(rows, zone=zone)

    @cached_property
    def matched_rows(self) -> DataFrame:
        return self.matched()

    def with_weather(self, rows: DataFrame, ends: Sequence[str] = ("origem", "destino")) -> DataFrame:
        return weather.weather_columns(rows, self.inputs.translations, ends)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrichment_columns(self.with_weather(self.matched_rows))


def enrichment_columns(df: DataFrame) -> DataFrame:
    """The 20 output columns, in warehouse order."""
    return df.select(
        "cod_pessoa", "cod_rota", "nome", "sexo", "idade", "veiculo_de_preferencia",
        "origem_rota", "destino_rota", F.col("data_rota").alias("data_partida"),
        "finalidade_rota", "origem_latitude", "origem_longitude", "destino_latitude",
        "destino_longitude", "distancia_rota", "tempo_rota", "temperatura_origem",
        "condicao_clima_origem", "temperatura_destino", "condicao_clima_destino",
    )


WEATHER_COLUMNS = ["cod_rota", "distancia_rota", "tempo_rota", "temperatura_origem",
                   "condicao_clima_origem", "temperatura_destino", "condicao_clima_destino"]


def enrich_trips(pessoas: DataFrame, rotas: DataFrame, directions_raw: DataFrame,
                 forecast_raw: DataFrame, translations: DataFrame) -> DataFrame:
    """The 20-column daily result from the five inputs."""
    return TripPlan(TripInputs(pessoas, rotas, directions_raw, forecast_raw,
                               translations)).enriched


def trip_weather(plan: TripPlan, zone: str | None = None,
                 tolerance_s: float | None = None) -> DataFrame:
    """Weather at both ends of each routable route-summary row.

    ``zone`` reads departures as local time in that zone; ``tolerance_s``
    blanks an end whose picked slot lies farther than that many seconds from
    its target (the slot choice itself is unchanged).
    """
    rows = plan.matched(zone) if zone is not None else plan.matched_rows
    if tolerance_s is not None:
        limit_us = F.lit(float(tolerance_s) * 1_000_000)
        for end in ("slot_origem", "slot_destino"):
            rows = rows.withColumn(end, F.when(F.col(f"{end}.gap_us") <= limit_us, F.col(end)))
    return plan.with_weather(rows).select(*WEATHER_COLUMNS)


def legacy_rows(plan: TripPlan) -> DataFrame:
    """The legacy row multiplication of earlier output: for each trip, every routable group
    paired with the weather computed for every group of the same trip.

    Pairs are formed per request key (groups of one route), then trips are
    joined once, so the pairing never touches the trip table.
    """
    groups = plan.endpoints
    route_side = routes.routable_groups(groups)
    weather_side = weather.with_slot_arrays(groups, plan.slot_series).select(
        *schemas.DIRECTIONS_KEY,
        F.col("tempo_rota").alias("b_tempo"),
        *[f"slots_{end}{part}" for end in ("origem", "destino")
          for part in ("", "_inicio_us", "_passo_us")])
    pairs = route_side.join(weather_side, schemas.DIRECTIONS_KEY, "inner")
    rows = plan.trips.join(routes.as_trip_key(pairs), schemas.TRIP_KEY, "inner")
    arrival_target = F.col("b_tempo")
    rows = payloads.with_nearest_slot(rows, "slot_origem", "slots_origem", F.col("data_rota"))
    rows = payloads.with_nearest_slot(rows, "slot_destino", "slots_destino",
                                      payloads.plus_minutes(F.col("data_rota"), arrival_target))
    return enrichment_columns(plan.with_weather(rows))


# Names of the temporary views that expose a run to SQL.
VIEW_NAMES = ("pessoas", "rotas", "transito", "clima")


def register_views(plan: TripPlan) -> None:
    """Expose a run to ``spark.sql``: the two source tables, the route summary
    (``transito``, one row per trip and leg group) and the weather at both
    ends of its routable rows (``clima``)."""
    plan.inputs.pessoas.createOrReplaceTempView("pessoas")
    plan.inputs.rotas.createOrReplaceTempView("rotas")
    plan.route_summary.createOrReplaceTempView("transito")
    trip_weather(plan).createOrReplaceTempView("clima")
