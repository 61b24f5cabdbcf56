"""Summaries over trips and the enriched output: dashboards, sizing, quarantines.

All are grouped aggregations with map-side partial aggregation; distinct
counts are exact unless the name says approximate, in which case HyperLogLog++
or the Greenwald-Khanna quantile sketch is used with a stated error.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import payloads
from tripcast.operators import lookup, routes, weather
from tripcast.plans import quality
from tripcast.plans.enrichment import TripPlan

# Relative standard error of the HyperLogLog++ sketches: 1%, so a 5% bound
# holds with a wide margin.
APPROX_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def _key_struct():
    return F.struct("origem_rota", "destino_rota", "modo")


# ------------------------------------------------------------------- trips only

def departures_by_origin_day(rotas: DataFrame) -> DataFrame:
    """Trips and distinct travellers per origin text and departure date."""
    return (rotas.where(F.col("data_rota").isNotNull())
            .groupBy("origem_rota", F.to_date("data_rota").alias("dia"))
            .agg(F.count(F.lit(1)).alias("viagens"),
                 F.count_distinct("cod_pessoa").alias("viajantes")))


def requests_per_origin(trips: DataFrame) -> DataFrame:
    """Per origin text: trips of known travellers and distinct requests they need."""
    return trips.groupBy("origem_rota").agg(
        F.count(F.lit(1)).alias("viagens"),
        F.count_distinct(F.struct("destino_rota", "modo")).alias("chaves"))


def route_popularity_topk(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` request keys with most trips; ties by key, code-point order, NULL first.

    Counts are aggregated per key first; only the per-key counts go through
    the top-k (per-partition heaps, then a merge of ``k`` rows per partition).
    """
    counts = trips.groupBy("origem_rota", "destino_rota", "modo").agg(
        F.count(F.lit(1)).alias("viagens"))
    order = [F.col("viagens").desc(), F.col("origem_rota").asc_nulls_first(),
             F.col("destino_rota").asc_nulls_first(), F.col("modo").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("posicao", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("posicao").cast("int").alias("posicao"),
                         "origem_rota", "destino_rota", "modo", "viagens")


def approx_distinct_requests(trips: DataFrame) -> DataFrame:
    """Trips of known travellers and the estimated number of distinct request keys."""
    return trips.agg(
        F.count(F.lit(1)).alias("viagens"),
        F.approx_count_distinct(_key_struct(), APPROX_RSD).cast("double").alias("chaves_estimadas"))


# ------------------------------------------------------------------- route groups

def trips_with_routes(plan: TripPlan) -> DataFrame:
    """Trips joined to the routable leg groups of their request key."""
    groups = routes.as_trip_key(routes.routable_groups(plan.endpoints))
    joined = plan.trips.join(groups, schemas.TRIP_KEY, "inner")
    return joined.select(
        "cod_rota", "cod_pessoa", "data_rota", "modo", "distancia_rota", "tempo_rota",
        "origem_latitude", "origem_longitude", "destino_latitude", "destino_longitude")


def travel_time_by_mode(plan: TripPlan) -> DataFrame:
    """Distance and minute statistics per travel mode over routable leg groups."""
    return trips_with_routes(plan).groupBy("modo").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.avg("distancia_rota").alias("distancia_media"),
        F.avg("tempo_rota").alias("tempo_medio"),
        F.min("tempo_rota").alias("tempo_min"),
        F.max("tempo_rota").alias("tempo_max"))


def travel_minutes_quantiles(plan: TripPlan) -> DataFrame:
    """Approximate median, 90th and 99th percentile of travel minutes per mode."""
    rows = trips_with_routes(plan).where(F.col("tempo_rota").isNotNull())
    q = F.percentile_approx("tempo_rota", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("modo").agg(F.count(F.lit(1)).alias("linhas"), q.alias("q")).select(
        "modo", "linhas",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


def multi_leg_routes(plan: TripPlan) -> DataFrame:
    """Requested keys whose chosen route has steps in two or more legs."""
    steps = routes.flatten_route(plan.directions_lookup)
    legs = steps.groupBy(*schemas.DIRECTIONS_KEY).agg(
        F.count_distinct("leg_pos").cast("int").alias("trechos")).where(F.col("trechos") >= 2)
    groups = plan.requested_endpoints.groupBy(*schemas.DIRECTIONS_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("grupos"),
        F.count("distancia_rota").cast("int").alias("grupos_com_distancia"))
    trips = plan.trips.groupBy(
        F.col("origem_rota").alias("origem"), F.col("destino_rota").alias("destino"), "modo"
    ).agg(F.count(F.lit(1)).alias("viagens"))
    return (legs.join(groups, schemas.DIRECTIONS_KEY, "inner")
            .join(trips, schemas.DIRECTIONS_KEY, "inner")
            .select(*schemas.DIRECTIONS_KEY, "trechos", "grupos", "grupos_com_distancia", "viagens"))


# ------------------------------------------------------------------- output rows

def trip_metrics(enriched: DataFrame) -> DataFrame:
    """Trips, rows and means per vehicle, purpose and origin condition."""
    return enriched.groupBy("veiculo_de_preferencia", "finalidade_rota", "condicao_clima_origem").agg(
        F.count_distinct("cod_rota").alias("viagens"),
        F.count(F.lit(1)).alias("linhas"),
        F.avg("distancia_rota").alias("distancia_media"),
        F.avg("tempo_rota").alias("tempo_medio"),
        F.avg("temperatura_origem").alias("temperatura_origem_media"),
        F.avg("temperatura_destino").alias("temperatura_destino_media"))


def condition_matrix(enriched: DataFrame) -> DataFrame:
    """How often each origin condition meets each destination condition."""
    return enriched.groupBy("condicao_clima_origem", "condicao_clima_destino").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct("cod_rota").alias("viagens"))


def daily_condition_counts(enriched: DataFrame) -> DataFrame:
    """Output trips and mean origin temperature per departure date and condition."""
    return (enriched.where(F.col("data_partida").isNotNull())
            .groupBy(F.to_date("data_partida").alias("dia"), "condicao_clima_origem")
            .agg(F.count_distinct("cod_rota").alias("viagens"),
                 F.avg("temperatura_origem").alias("temperatura_media")))


def approx_travellers_by_condition(enriched: DataFrame) -> DataFrame:
    """Rows and estimated distinct travellers per origin condition."""
    return enriched.groupBy("condicao_clima_origem").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.approx_count_distinct("cod_pessoa", APPROX_RSD).cast("double").alias("viajantes_estimados"))


def traveller_profile(plan: TripPlan) -> DataFrame:
    """Per traveller with trips: trips planned, trips in the output, mean measures.

    Every trip with a routable leg group reaches the output, so no forecast is read.
    """
    planned = plan.inputs.rotas.where(F.col("cod_pessoa").isNotNull()).groupBy("cod_pessoa").agg(
        F.count(F.lit(1)).alias("viagens"))
    output = trips_with_routes(plan).groupBy("cod_pessoa").agg(
        F.count_distinct("cod_rota").alias("viagens_com_rota"),
        F.avg("distancia_rota").alias("distancia_media"),
        F.avg("tempo_rota").alias("tempo_medio"))
    people = plan.inputs.pessoas.select("cod_pessoa").join(planned, "cod_pessoa", "inner")
    return people.join(output, "cod_pessoa", "left").select(
        "cod_pessoa", "viagens",
        F.coalesce("viagens_com_rota", F.lit(0)).cast("bigint").alias("viagens_com_rota"),
        "distancia_media", "tempo_medio")


# ------------------------------------------------------------------- quarantines

def key_status(plan: TripPlan) -> DataFrame:
    """Per key in the directions log: catalog state and whether a group has a distance."""
    catalog = quality.route_catalog(plan.inputs.directions_raw).select(
        *schemas.DIRECTIONS_KEY, "estado")
    routable = (routes.routable_groups(plan.endpoints).select(*schemas.DIRECTIONS_KEY).distinct()
                .withColumn("com_distancia", F.lit(True)))
    return catalog.join(routable, schemas.DIRECTIONS_KEY, "left")


def exclusion_reason() -> Column:
    """Why a trip gives no output row; NULL when it gives one."""
    return (F.when(F.col("modo").isNull(), F.lit("sem_pessoa"))
            .when(F.col("estado").isNull(), F.lit("nao_buscada"))
            .when(F.col("estado") == "erro", F.lit("falha"))
            .when(F.col("estado") != "ok", F.col("estado"))
            .when(F.col("com_distancia").isNull(), F.lit("sem_distancia")))


def trips_with_modes(plan: TripPlan) -> DataFrame:
    """Every trip with its request key; the mode is NULL without a known traveller."""
    people = routes.people_modes(plan.inputs.pessoas).select("cod_pessoa", "modo")
    return plan.inputs.rotas.join(people, "cod_pessoa", "left").select(
        "cod_rota", "data_rota", *schemas.TRIP_KEY)


def unroutable_trips(plan: TripPlan) -> DataFrame:
    """Every trip that gives no output row, with the first reason that excludes it."""
    joined = trips_with_modes(plan).join(routes.as_trip_key(key_status(plan)), schemas.TRIP_KEY, "left")
    return joined.select("cod_rota", exclusion_reason().alias("motivo")).where(F.col("motivo").isNotNull())


def missing_forecast(plan: TripPlan) -> DataFrame:
    """Per routable row and end without a temperature: why the weather is missing.

    The state of both points joins the leg groups, so trips are joined once and give both ends.
    """
    status = quality.forecast_status(plan.inputs.forecast_raw)
    groups = plan.groups_with_slots()
    for end in ("origem", "destino"):
        point = [f"{end}_latitude", f"{end}_longitude"]
        groups = groups.join(status.select(F.col("latitude").alias(point[0]), F.col("longitude").alias(point[1]),
                                           F.col("estado").alias(f"estado_{end}")), point, "left")

    def at_end(end: str, target: str) -> Column:
        state = F.col(f"estado_{end}")
        reason = (F.when(F.col(target).isNull(), F.lit("sem_horario"))
                  .when(F.col(f"{end}_latitude").isNull() | F.col(f"{end}_longitude").isNull(), F.lit("sem_ponto"))
                  .when(state.isNull(), F.lit("sem_resposta"))
                  .when(state == "erro", F.lit("falha"))
                  .when(state != "ok", state)
                  .otherwise(F.lit("sem_temperatura")))
        return F.struct(F.lit(end).alias("ponta"), reason.alias("motivo"),
                        F.col(f"slot_{end}.temperatura").isNull().alias("falta"))

    ends = F.array(at_end("origem", "data_rota"), at_end("destino", "data_chegada"))
    rows = plan.matched(groups=groups).select("cod_rota", "distancia_rota", "tempo_rota", F.inline_outer(ends))
    return rows.where("falta").drop("falta")


# ------------------------------------------------------------------- matching

def arrival_time(plan: TripPlan) -> DataFrame:
    """Departure and arrival of each routable leg group."""
    rows = plan.routable_summary
    return rows.select("cod_rota", "distancia_rota", "tempo_rota",
                       F.col("data_rota").alias("data_partida"),
                       payloads.plus_minutes(F.col("data_rota"), F.col("tempo_rota"))
                       .alias("data_chegada"))


def nearest_at(plan: TripPlan, end: str) -> DataFrame:
    """The picked slot at ``origem`` (departure) or ``destino`` (arrival)."""
    slot = "slot_origem" if end == "origem" else "slot_destino"
    return plan.matched_rows.select(
        "cod_rota", "distancia_rota", "tempo_rota",
        F.col(f"{slot}.slot_pos").cast("int").alias("slot_pos"),
        F.col(f"{slot}.slot_time").alias("slot_time"),
        F.col(f"{slot}.temperatura").alias("temperatura"),
        F.col(f"{slot}.descricao").alias("descricao"))


def with_end_weather(plan: TripPlan, end: str) -> DataFrame:
    """Temperature and translated condition at one end of each routable group."""
    cols = ["cod_rota", "distancia_rota", "tempo_rota", f"temperatura_{end}",
            f"condicao_clima_{end}"]
    return plan.with_weather(plan.matched_rows, [end]).select(*cols)


def slot_time_gap(plan: TripPlan) -> DataFrame:
    """Seconds between the picked slot and its target at each end."""
    return plan.matched_rows.select(
        "cod_rota", "distancia_rota", "tempo_rota",
        (F.col("slot_origem.gap_us") / F.lit(1_000_000.0)).alias("gap_origem_s"),
        (F.col("slot_destino.gap_us") / F.lit(1_000_000.0)).alias("gap_destino_s"))


def forecast_coverage(plan: TripPlan) -> DataFrame:
    """Whether departure and arrival lie within the slot span used at each end."""
    rows = plan.matched_rows

    return rows.select(
        "cod_rota", "distancia_rota", "tempo_rota",
        payloads.within_slots(F.col("slots_origem"), F.col("data_rota")).alias("origem_coberta"),
        payloads.within_slots(F.col("slots_destino"), F.col("data_chegada")).alias("destino_coberta"))


def forecast_refresh_due(plan: TripPlan) -> DataFrame:
    """Points whose chosen forecast ends before the latest target that uses it.

    Only the latest departure of each request key matters, so trips are reduced to it first.
    """
    latest = plan.trips.groupBy(*schemas.TRIP_KEY).agg(F.max("data_rota").alias("partida"))
    used = latest.join(routes.as_trip_key(routes.routable_groups(plan.endpoints)), schemas.TRIP_KEY, "inner")

    def at_end(end: str, target: Column) -> Column:
        return F.struct(F.col(f"{end}_latitude").alias("latitude"), F.col(f"{end}_longitude").alias("longitude"),
                        target.alias("alvo"))

    arrival = payloads.plus_minutes(F.col("partida"), F.col("tempo_rota"))
    targets = (used.select(F.inline_outer(F.array(at_end("origem", F.col("partida")), at_end("destino", arrival))))
               .where(F.col("alvo").isNotNull())
               .groupBy(*schemas.POINT).agg(F.max("alvo").alias("alvo_max")))
    last_slot = plan.slot_series.select(
        *schemas.POINT, F.array_max(F.transform("slots", lambda s: s["slot_time"])).alias("slot_max"))
    chosen = plan.chosen_forecasts.select(*schemas.POINT, "obtido_em").join(last_slot, schemas.POINT, "left")
    known = targets.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    joined = known.join(chosen, schemas.POINT, "left")
    return joined.where(F.col("slot_max").isNull() | (F.col("alvo_max") > F.col("slot_max"))) \
        .select(*schemas.POINT, "alvo_max", "slot_max", "obtido_em")


def key_groups(plan: TripPlan, routable_only: bool = False) -> DataFrame:
    """Per key in the directions log its state and leg groups; a key without groups has one row.

    ``primeiro`` marks one group of each key, a routable one if there is any, and ``com_distancia`` keys with such a group.
    """
    # State and groups both follow from one row per key, so the log is read and shuffled once for the two.
    plan = TripPlan(replace(plan.inputs, directions_raw=lookup.deciding_rows(plan.inputs.directions_raw, schemas.DIRECTIONS_KEY)))
    key = Window.partitionBy(*schemas.DIRECTIONS_KEY)
    order = [F.col("distancia_rota").asc_nulls_last(), F.col("tempo_rota")]
    groups = (routes.routable_groups(plan.endpoints) if routable_only else plan.endpoints).select(
        "*", (F.row_number().over(key.orderBy(*order)) == 1).alias("primeiro"),
        F.when(F.count("distancia_rota").over(key) > 0, F.lit(True)).alias("com_distancia"))
    states = quality.route_catalog(plan.inputs.directions_raw).select(*schemas.DIRECTIONS_KEY, "estado")
    return states.join(groups, schemas.DIRECTIONS_KEY, "left")


def tied_at_origin() -> Column:
    """Whether two or more slots of the origin are equally near to the departure."""
    gap, step = F.col("slot_origem.gap_us"), F.col("slots_origem_passo_us")
    tied = payloads.slots_at_gap(F.col("slots_origem"), F.col("data_rota"), gap) >= 2
    # Slots that rise by one step tie only half a step away, so hardly any trip needs the scan of all slots.
    return F.when(gap * 2 != step, F.lit(False)).otherwise(F.coalesce(tied, F.lit(False)))


def run_summary(plan: TripPlan) -> DataFrame:
    """One row accounting for every trip of the run and the ends without weather.

    Trips are joined once, to the state of their key and its leg groups.  One group of each key is
    marked, so marked rows and rows without a group count the trips.
    """
    keys = weather.with_slot_arrays(key_groups(plan, routable_only=True), plan.slot_series)
    rows = weather.pick_slots(trips_with_modes(plan).join(routes.as_trip_key(keys), schemas.TRIP_KEY, "left"))
    return summary_of(rows.select("slot_origem", "slot_destino", F.coalesce("primeiro", F.lit(True)).alias("primeiro"),
                                  exclusion_reason().alias("motivo"), tied_at_origin().alias("empate")))


def summary_of(rows: DataFrame) -> DataFrame:
    """The run summary from one row for each trip and routable leg group, and one for each trip without any."""
    motivo, output = F.col("motivo"), F.col("motivo").isNull()
    return rows.agg(
        F.count_if("primeiro").alias("viagens"),
        F.count_if(motivo == "sem_pessoa").alias("sem_pessoa"),
        F.count_if(motivo.isin("nao_buscada", "falha", "invalido", "sem_rota", "sem_passos")).alias("sem_rota"),
        F.count_if(motivo == "sem_distancia").alias("sem_distancia"),
        F.count_if(output).alias("linhas_saida"),
        F.count_if(output & F.col("primeiro")).alias("viagens_saida"),
        F.count_if(output & F.col("slot_origem.temperatura").isNull()).alias("clima_origem_nulo"),
        F.count_if(output & F.col("slot_destino.temperatura").isNull()).alias("clima_destino_nulo"),
        F.count_if(output & F.col("empate")).alias("empates_origem"),
    )


# ------------------------------------------------------------------- acquisition lists

def pending_directions(plan: TripPlan) -> DataFrame:
    """Request keys of known travellers' trips with no stored success."""
    keys = routes.requested_keys(plan.trips).where(
        F.col("origem").isNotNull() & F.col("destino").isNotNull())
    answered = plan.inputs.directions_raw.where(F.col("erro").isNull()).select(
        *schemas.DIRECTIONS_KEY)
    return keys.join(answered, schemas.DIRECTIONS_KEY, "left_anti")


def pending_forecasts(plan: TripPlan) -> DataFrame:
    """Endpoint points of routable groups used by trips with no stored success."""
    answered = plan.inputs.forecast_raw.where(F.col("erro").isNull()).select(*schemas.POINT)
    return plan.forecast_points.join(answered, schemas.POINT, "left_anti")


def chosen_descriptions(plan: TripPlan) -> DataFrame:
    """Distinct descriptions of the slots picked at either end of routable groups."""
    both = F.array("slot_origem.descricao", "slot_destino.descricao")
    return (plan.matched_rows.select(F.explode_outer(both).alias("descricao"))
            .where(F.col("descricao").isNotNull()).distinct())


def pending_translations(plan: TripPlan) -> DataFrame:
    """Chosen descriptions that the dictionary lacks, compared byte for byte."""
    known = weather.translation_dictionary(plan.inputs.translations).select("descricao")
    return chosen_descriptions(plan).join(known, "descricao", "left_anti")


def forecast_slot_spacing(plan: TripPlan) -> DataFrame:
    """Per endpoint point with a chosen forecast: how its slots are spaced.

    Slots are taken in stored list order, as the matching reads them.  The
    spacing of consecutive slots shows holes in a series (which widen the
    gap of the nearest slot) and slots out of time order (a non-positive
    step).  One row per point, computed inside the row on the slot array.
    """
    slots = payloads.forecast_slots(F.col("payload"))
    chosen = plan.forecast_lookup.where(F.col("payload").isNotNull()).select(
        *schemas.POINT, F.transform(slots, lambda s: s["dt"]).alias("dts"),
        F.transform(slots, lambda s: s["slot_time"]).alias("times"))
    steps = F.transform(
        F.slice("dts", F.lit(2), F.greatest(F.size("dts") - 1, F.lit(0))),
        lambda d, i: d - F.element_at("dts", i + 1))
    return chosen.select(
        *schemas.POINT,
        F.size("dts").alias("slots"),
        F.try_element_at("times", F.lit(1)).alias("primeiro_slot"),
        F.try_element_at("times", F.lit(-1)).alias("ultimo_slot"),
        F.array_min(steps).alias("menor_passo_s"),
        F.array_max(steps).alias("maior_passo_s"),
        F.size(F.filter(steps, lambda x: x <= 0)).alias("fora_de_ordem"),
    )
