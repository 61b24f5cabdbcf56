"""The daily job: one call that writes the result of a run and its side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.operators import routes, weather
from tripcast.plans import enrichment, quality, reports, warehouse
from tripcast.plans.acquisition import Services, fetch_missing
from tripcast.plans.enrichment import TripInputs, TripPlan
from tripcast.session import written
from tripcast.sources.tables import TripTables


class JoinedRun:
    """The tables of a run, all read from one stored join of its trips.

    The stored rows are those of every trip and leg group, routable or not, with the traveller, the state of the
    request key and the picked slots.  A trip without leg groups has one row.  ``primeiro`` marks one row of each trip.
    """

    def __init__(self, plan: TripPlan):
        self.plan = plan
        people = plan.inputs.pessoas.select("cod_pessoa", "nome", "sexo", "idade", "veiculo_de_preferencia",
                                            routes.travel_mode(F.col("veiculo_de_preferencia")).alias("modo"))
        keys = weather.with_slot_arrays(reports.key_groups(plan), plan.slot_series)
        trips = plan.inputs.rotas.join(people, "cod_pessoa", "left")
        rows = weather.pick_slots(trips.join(routes.as_trip_key(keys), schemas.TRIP_KEY, "left"))
        picked = [F.struct(f"slot_{end}.temperatura", f"slot_{end}.descricao").alias(f"slot_{end}") for end in ("origem", "destino")]
        self.rows = written(rows.select(
            *trips.columns, "distancia_rota", "tempo_rota", "origem_latitude", "origem_longitude", "destino_latitude",
            "destino_longitude", F.coalesce("primeiro", F.lit(True)).alias("primeiro"), reports.exclusion_reason().alias("motivo"),
            reports.tied_at_origin().alias("empate"), *picked), "joined-trips")

    def enriched(self) -> DataFrame:
        return enrichment.enrichment_columns(self.plan.with_weather(self.rows.where(F.col("distancia_rota").isNotNull())))

    def route_summary(self) -> DataFrame:
        return self.rows.where(F.col("modo").isNotNull()).select(*routes.SUMMARY_COLUMNS)

    def unroutable_trips(self) -> DataFrame:
        return self.rows.where(F.col("primeiro") & F.col("motivo").isNotNull()).select("cod_rota", "motivo")

    def run_summary(self) -> DataFrame:
        # Groups without a distance give no output; each trip keeps its first row.
        return reports.summary_of(self.rows.where(F.col("primeiro") | F.col("distancia_rota").isNotNull()))


def run_daily(tables: TripTables, path: str, mode: str = "overwrite", ordered: bool = False,
              services: Services | None = None) -> DataFrame:
    """Write all tables of a run under ``path`` and return ``tabela`` and ``linhas`` of each.

    ``resultado`` is the daily result as CSV, in traveller and trip order.  The others are Parquet:
    ``transito`` (route summary) and ``clima`` (weather), in trip order if ``ordered``; ``excluidas`` (trips
    without output, with the reason), ``textos_ilegiveis`` (route texts that could not be
    read) and ``resumo`` (the run summary).

    With ``services`` the run first fetches missing routes, then forecasts, then translations, and every table uses
    them.  Each table replaces that of an earlier run on the same path, unless ``mode``, one of Spark's
    save modes, says otherwise.
    """
    if services:
        tables = fetch_missing(tables, services)
    run = JoinedRun(TripPlan(TripInputs.from_tables(tables)))
    spark = tables.spark
    warehouse.write_daily_csv(run.enriched(), f"{path}/resultado", ordered=True, mode=mode)
    result = warehouse.read_daily_csv(spark, f"{path}/resultado")
    # The result holds the weather already: it is not matched again.
    by_trip = {"transito": run.route_summary(), "clima": result.select(*enrichment.WEATHER_COLUMNS)}
    side = {name: rows.orderBy("cod_rota") if ordered else rows for name, rows in by_trip.items()} | {
        "excluidas": run.unroutable_trips(),
        "textos_ilegiveis": quality.unparsed_route_texts(tables.directions_raw()),
        "resumo": run.run_summary(),
    }
    written = {"resultado": result}
    for name, rows in side.items():
        rows.write.mode(mode).parquet(f"{path}/{name}")
        written[name] = spark.read.schema(rows.schema).parquet(f"{path}/{name}")
    counts = [rows.agg(F.count("*").alias("linhas")).select(F.lit(name).alias("tabela"), "linhas") for name, rows in written.items()]
    total = counts[0]
    for count in counts[1:]:
        total = total.unionAll(count)
    return total
