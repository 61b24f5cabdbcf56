"""Every job of the library as a function of ``(spark, data_dir)``.

``data_dir`` is a folder with one Parquet table per name: ``pessoas``,
``rotas``, ``directions_raw``, ``forecast_raw`` and ``translations``.  Each
function reads what it needs and returns a lazy DataFrame; nothing is
collected.  Parameterised jobs take their parameters as keyword arguments
with the documented defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.operators import routes, weather
from tripcast.plans import changes, daily, enrichment, outlook, quality, reports, response_logs, schedule, traffic, warehouse
from tripcast.plans.enrichment import TripInputs, TripPlan
from tripcast.session import scratch_path
from tripcast.sources.tables import TripTables
from tripcast.streaming import logs as log_streams
from tripcast.streaming import trips as trip_streams
from tripcast.streaming.sources import read_stream, run_folders

DEFAULT_ZONE = "America/Sao_Paulo"
DEFAULT_TOLERANCE_S = 5400
SECOND_RUN = "2024-03-05 03:00:00 UTC"


def tables(spark: SparkSession, data_dir: str) -> TripTables:
    return TripTables(spark, data_dir)


def plan_for(spark: SparkSession, data_dir: str) -> TripPlan:
    return TripPlan(TripInputs.from_tables(tables(spark, data_dir)))


# ------------------------------------------------------------------- sources

def scan_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The travellers table with its declared schema."""
    return tables(spark, data_dir).pessoas()


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned-trips table with its declared schema, no date filter."""
    return tables(spark, data_dir).rotas()


# ------------------------------------------------------------------- trips and routes

def travel_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel mode of every traveller."""
    return routes.people_modes(tables(spark, data_dir).pessoas())


def trips_with_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of known travellers with their attributes and travel mode."""
    return plan_for(spark, data_dir).trips


def directions_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested key with the stored directions response used for it."""
    return plan_for(spark, data_dir).directions_lookup


def flatten_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered steps of each requested key's chosen route."""
    return routes.flatten_route(plan_for(spark, data_dir).directions_lookup)


def route_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last step start of each leg group of each requested key."""
    return plan_for(spark, data_dir).requested_endpoints


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip of a known traveller and leg group (``transito``)."""
    return plan_for(spark, data_dir).route_summary


def with_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip of a known traveller with its ordered step array."""
    plan = plan_for(spark, data_dir)
    return routes.with_route(plan.trips, plan.chosen_directions).select("cod_rota", "dados_rota")


def explode_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip and step; trips without steps keep one NULL row."""
    plan = plan_for(spark, data_dir)
    return routes.explode_steps(routes.with_route(plan.trips, plan.chosen_directions))


def trips_with_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips joined to their routable leg groups."""
    return reports.trips_with_routes(plan_for(spark, data_dir))


def multi_leg_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested keys whose chosen route spans several legs."""
    return reports.multi_leg_routes(plan_for(spark, data_dir))


# ------------------------------------------------------------------- text rules

def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of every distinct leg duration text, by the standard rule."""
    return quality.duration_values(tables(spark, data_dir).directions_raw())


def duration_with_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of every distinct leg duration text, also accepting ``h`` and ``min``."""
    return quality.duration_values(tables(spark, data_dir).directions_raw(), abbreviations=True)


def distance_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of every distinct leg distance text, by the standard rule."""
    return quality.distance_values(tables(spark, data_dir).directions_raw())


def unit_aware_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres of every distinct leg distance text, honouring the unit."""
    return quality.unit_aware_distances(tables(spark, data_dir).directions_raw())


def unparsed_route_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg texts the standard rules cannot read."""
    return quality.unparsed_route_texts(tables(spark, data_dir).directions_raw())


# ------------------------------------------------------------------- forecasts

def forecast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each endpoint point of routable groups with its chosen forecast response."""
    return plan_for(spark, data_dir).forecast_lookup


def decode_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots of each chosen forecast, in stored order."""
    return weather.decode_forecast(plan_for(spark, data_dir).forecast_lookup)


def arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure and arrival of each routable leg group."""
    return reports.arrival_time(plan_for(spark, data_dir))


def nearest_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin slot nearest to departure of each routable leg group."""
    return reports.nearest_at(plan_for(spark, data_dir), "origem")


def nearest_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination slot nearest to arrival of each routable leg group."""
    return reports.nearest_at(plan_for(spark, data_dir), "destino")


def translate_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese condition of every distinct description of the chosen forecasts."""
    plan = plan_for(spark, data_dir)
    descriptions = weather.decode_forecast(plan.forecast_lookup).where(
        F.col("descricao").isNotNull())
    return weather.translate_conditions(descriptions, plan.inputs.translations)


def with_origin_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and translated condition at the origin at departure."""
    return reports.with_end_weather(plan_for(spark, data_dir), "origem")


def with_destination_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and translated condition at the destination at arrival."""
    return reports.with_end_weather(plan_for(spark, data_dir), "destino")


def trip_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather at both ends of each routable route-summary row (``clima``)."""
    return enrichment.trip_weather(plan_for(spark, data_dir))


def missing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why an end of a routable leg group has no weather."""
    return reports.missing_forecast(plan_for(spark, data_dir))


def slot_time_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between the picked slot and the target at each end."""
    return reports.slot_time_gap(plan_for(spark, data_dir))


def nearest_with_tolerance(spark: SparkSession, data_dir: str,
                           tolerancia_s: float = DEFAULT_TOLERANCE_S) -> DataFrame:
    """Weather at both ends, blank where the nearest slot is beyond the tolerance."""
    return enrichment.trip_weather(plan_for(spark, data_dir), tolerance_s=tolerancia_s)


def local_time_matching(spark: SparkSession, data_dir: str, zona: str = DEFAULT_ZONE) -> DataFrame:
    """Weather at both ends with departures read as local time in ``zona``."""
    return enrichment.trip_weather(plan_for(spark, data_dir), zone=zona)


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether departure and arrival lie within the slot span used at each end."""
    return reports.forecast_coverage(plan_for(spark, data_dir))


def forecast_slot_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot count, span and spacing of consecutive slots of each used forecast."""
    return reports.forecast_slot_spacing(plan_for(spark, data_dir))


def forecast_refresh_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points whose chosen forecast ends before their latest target."""
    return reports.forecast_refresh_due(plan_for(spark, data_dir))


# ------------------------------------------------------------------- output

def trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20-column daily result."""
    return plan_for(spark, data_dir).enriched


def trip_enrichment_reference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20-column result with the legacy pairing of leg groups, to compare with earlier output."""
    return enrichment.legacy_rows(plan_for(spark, data_dir))


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard means per vehicle, purpose and origin condition."""
    return reports.trip_metrics(plan_for(spark, data_dir).enriched)


def condition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin condition against destination condition in the output."""
    return reports.condition_matrix(plan_for(spark, data_dir).enriched)


def daily_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output trips per departure date and origin condition."""
    return reports.daily_condition_counts(plan_for(spark, data_dir).enriched)


def approx_travellers_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct travellers per origin condition in the output."""
    return reports.approx_travellers_by_condition(plan_for(spark, data_dir).enriched)


def traveller_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traveller: trips planned, trips in the output and their mean measures."""
    return reports.traveller_profile(plan_for(spark, data_dir))


def unroutable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips without output rows and the first reason for each."""
    return reports.unroutable_trips(plan_for(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row account of a daily run."""
    return reports.run_summary(plan_for(spark, data_dir))


# ------------------------------------------------------------------- sizing

def route_popularity_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 request keys used by most trips."""
    return reports.route_popularity_topk(plan_for(spark, data_dir).trips)


def requests_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and distinct requests per origin text."""
    return reports.requests_per_origin(plan_for(spark, data_dir).trips)


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct directions requests."""
    return reports.approx_distinct_requests(plan_for(spark, data_dir).trips)


def departures_by_origin_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per origin text and departure date."""
    return reports.departures_by_origin_day(tables(spark, data_dir).rotas())


def travel_time_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and minute statistics per travel mode."""
    return reports.travel_time_by_mode(plan_for(spark, data_dir))


def travel_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of travel minutes per travel mode."""
    return reports.travel_minutes_quantiles(plan_for(spark, data_dir))


# ------------------------------------------------------------------- schedules and changes

def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that another trip of the same traveller makes impossible."""
    return schedule.schedule_conflicts(plan_for(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips on the road and departures per clock hour and travel mode."""
    return schedule.trips_under_way(plan_for(spark, data_dir))


def route_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather at both ends of each used route for every departure that the forecasts cover."""
    return outlook.route_outlook(plan_for(spark, data_dir))


def result_changes(spark: SparkSession, data_dir: str, corte: str = SECOND_RUN) -> DataFrame:
    """Trips whose result differs from the one that the responses received before ``corte`` gave."""
    return changes.result_changes(TripInputs.from_tables(tables(spark, data_dir)), F.lit(corte).cast("timestamp"))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How forecasts change from one fetch to the next, per days of lead time."""
    return changes.forecast_revisions(tables(spark, data_dir).forecast_raw())


# ------------------------------------------------------------------- audits

def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared keys and widths."""
    t = tables(spark, data_dir)
    return quality.constraint_audit(t.pessoas(), t.rotas())


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place texts that only differ in case, spacing or accent form."""
    return quality.place_name_variants(tables(spark, data_dir).rotas())


def vehicle_mode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct vehicle text with its mode, travellers and trips."""
    t = tables(spark, data_dir)
    return quality.vehicle_mode_audit(t.pessoas(), t.rotas())


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every request key in the directions log."""
    return quality.route_catalog(tables(spark, data_dir).directions_raw())


def forecast_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every point in the forecast log."""
    return quality.forecast_catalog(tables(spark, data_dir).forecast_raw())


def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure summary of both fetch logs."""
    t = tables(spark, data_dir)
    return quality.fetch_errors(t.directions_raw(), t.forecast_raw())


def duplicate_response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response ids written more than once."""
    t = tables(spark, data_dir)
    return quality.duplicate_response_rows(t.directions_raw(), t.forecast_raw())


# ------------------------------------------------------------------- acquisition lists

def directions_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request keys that still need a directions fetch."""
    return reports.pending_directions(plan_for(spark, data_dir))


def forecast_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint points that still need a forecast fetch."""
    return reports.pending_forecasts(plan_for(spark, data_dir))


def translation_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen weather descriptions that the dictionary lacks."""
    return reports.pending_translations(plan_for(spark, data_dir))


# ------------------------------------------------------------------- upkeep and planning

def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both fetch logs into a fresh folder: the responses kept, as read back."""
    t = tables(spark, data_dir)
    logs = response_logs.CompactLogs(spark, scratch_path(spark, "compact-logs"))
    logs.add(t.directions_raw(), t.forecast_raw())
    return response_logs.kept_responses(logs)


def stale_responses(spark: SparkSession, data_dir: str, idade_max_s: int = 86400, agora: str | None = None) -> DataFrame:
    """Requests and points in use whose stored response is older than a day, to fetch them again."""
    now = None if agora is None else F.lit(agora).cast("timestamp")
    return response_logs.stale_responses(plan_for(spark, data_dir), idade_max_s, now)


def traffic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that pass each cell of the map, per departure date and travel mode."""
    return traffic.traffic_map(plan_for(spark, data_dir))


def implausible_routes(spark: SparkSession, data_dir: str, velocidade_max: float = 200.0) -> DataFrame:
    """Routes shorter than the straight line or faster than any vehicle, with the trips that use them."""
    return traffic.implausible_routes(plan_for(spark, data_dir), velocidade_max)


def departure_advice(spark: SparkSession, data_dir: str, evitar: Sequence[str] = outlook.SEVERE) -> DataFrame:
    """Better departure times for trips that head into severe weather."""
    return outlook.departure_advice(plan_for(spark, data_dir), evitar)


# ------------------------------------------------------------------- warehouse

def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily job over stored responses, into a fresh folder: rows per written table."""
    return daily.run_daily(tables(spark, data_dir), scratch_path(spark, "daily-run"))


def daily_export_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily result by departure date into a fresh folder: rows per date, as read back."""
    path = scratch_path(spark, "daily-export")
    warehouse.export_days(trip_enrichment(spark, data_dir), tables(spark, data_dir).rotas(), path)
    return warehouse.read_days(spark, path).groupBy("dia").agg(F.count("*").alias("linhas"))


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily result as CSV, then load it into a fresh typed warehouse table."""
    csv_path = scratch_path(spark, "daily-csv")
    warehouse.write_daily_csv(trip_enrichment(spark, data_dir), csv_path)
    table = warehouse.WarehouseTable(spark, scratch_path(spark, "warehouse"))
    return warehouse.load_daily_csv(spark, csv_path, table)


# ------------------------------------------------------------------- streams
# Each job runs its stream until every file present at start is processed
# (an available-now trigger) and returns the committed result.

def trip_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily result built by streaming the trips through the enrichment."""
    t = tables(spark, data_dir)
    static = TripInputs.from_tables(t)
    output, checkpoint = run_folders(spark, "trip-enrichment-stream")
    query = trip_streams.enrich_trip_stream(read_stream(spark, t.path("rotas"), schemas.ROTAS),
                                            static, output, checkpoint, available_now=True)
    query.awaitTermination()
    return trip_streams.read_output(spark, output, schemas.DAILY_RESULT)


def pending_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request keys still lacking a stored success, emitted once as trips stream in."""
    t = tables(spark, data_dir)
    output, checkpoint = run_folders(spark, "pending-requests-stream")
    query = trip_streams.pending_request_stream(
        read_stream(spark, t.path("rotas"), schemas.ROTAS), t.pessoas(), t.directions_raw(),
        output, checkpoint, available_now=True)
    query.awaitTermination()
    return trip_streams.read_output(spark, output, trip_streams.PENDING_KEYS)


def _current_from_stream(spark: SparkSession, path: str, log_schema, keys, layout,
                         name: str) -> DataFrame:
    table, checkpoint = run_folders(spark, name)
    query = log_streams.upsert_current_stream(read_stream(spark, path, log_schema), keys,
                                              table, checkpoint, available_now=True)
    query.awaitTermination()
    return log_streams.read_current(spark, table, keys, layout)


def directions_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current directions response per request key, maintained from the streamed log."""
    return _current_from_stream(spark, tables(spark, data_dir).path("directions_raw"),
                                schemas.DIRECTIONS_RAW, schemas.DIRECTIONS_KEY,
                                log_streams.DIRECTIONS_CURRENT, "directions-log-stream")


def forecast_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecast response per point, maintained from the streamed log."""
    return _current_from_stream(spark, tables(spark, data_dir).path("forecast_raw"),
                                schemas.FORECAST_RAW, schemas.POINT,
                                log_streams.FORECAST_CURRENT, "forecast-log-stream")
