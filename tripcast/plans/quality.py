"""Data-quality views: fetch-log catalogs, error summaries, constraint checks,
quarantines of trips and texts that do not reach the output.

Each view is one or two aggregations over a source table or a fetch log, with
partial aggregation before every shuffle, so a hot key never concentrates
raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import payloads
from tripcast.functions.text import (
    distance_value,
    duration_minutes,
    duration_minutes_with_abbreviations,
    place_normal_form,
    unit_aware_km,
)
from tripcast.operators import routes

# The chosen response of a key computed inside a wider aggregation: the
# latest success (receive time, then response id).
CHOSEN_SUCCESS = ("max_by(struct(id_resposta, obtido_em, payload), struct(obtido_em, id_resposta))"
                  " FILTER (WHERE erro IS NULL)")


def _log_summary(log: DataFrame, keys: list[str]) -> DataFrame:
    return log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("erro").isNotNull()).alias("falhas"),
        F.count_if(F.col("erro").isNull()).alias("sucessos"),
        F.expr(CHOSEN_SUCCESS).alias("escolhida"),
    )


# ----------------------------------------------------------------- directions log

def route_catalog(directions_raw: DataFrame) -> DataFrame:
    """Per request key in the log: fetch counts and the state of its chosen response."""
    summary = _log_summary(directions_raw, schemas.DIRECTIONS_KEY)
    payload = F.col("escolhida.payload")
    n_routes = F.json_array_length(payload)
    first = F.get(payloads.directions_routes(payload), 0)
    legs = F.coalesce(first["legs"], F.array())
    n_steps = F.aggregate(F.transform(legs, lambda leg: F.size(F.coalesce(leg["steps"], F.array()))),
                          F.lit(0), lambda acc, x: acc + x)
    staged = summary.select(
        *schemas.DIRECTIONS_KEY, "linhas", "falhas", "sucessos",
        n_routes.alias("rotas_"),
        F.when(first.isNotNull(), F.size(legs)).alias("trechos_"),
        F.when(first.isNotNull(), n_steps).alias("passos_"),
        first.isNull().alias("sem_primeira"),
        payload.alias("payload_"),
    )
    n_routes = F.col("rotas_")
    estado = (F.when(F.col("sucessos") == 0, F.lit("erro"))
              .when(n_routes.isNull(), F.lit("invalido"))
              .when(n_routes == 0, F.lit("sem_rota"))
              .when(F.col("sem_primeira") | (F.col("passos_") == 0), F.lit("sem_passos"))
              .otherwise(F.lit("ok")))
    return staged.select(
        *schemas.DIRECTIONS_KEY,
        "linhas", "falhas", estado.alias("estado"),
        F.when(F.col("sucessos") > 0, n_routes).cast("int").alias("rotas"),
        F.when(F.col("sucessos") > 0, F.col("trechos_")).cast("int").alias("trechos"),
        F.when(F.col("sucessos") > 0, F.col("passos_")).cast("int").alias("passos"),
    )


def route_legs(directions_raw: DataFrame) -> DataFrame:
    """Every leg of every route of every log row whose payload is a JSON array."""
    routes_col = payloads.directions_routes(F.col("payload"))
    legs = F.flatten(F.transform(F.coalesce(routes_col, F.array()),
                                 lambda r: F.coalesce(r["legs"], F.array())))
    # Any other payload has no legs.  posexplode_outer rather than explode: the optimizer would otherwise add a
    # ``size(legs) > 0`` filter that decodes every payload a second time.
    rows = directions_raw.select(F.posexplode_outer(legs).alias("pos", "leg")).where(F.col("pos").isNotNull())
    return rows.select(F.col("leg.distance.text").alias("distance_text"),
                       F.col("leg.duration.text").alias("duration_text"))


def distance_texts(directions_raw: DataFrame) -> DataFrame:
    return (route_legs(directions_raw).select("distance_text")
            .where(F.col("distance_text").isNotNull()).distinct())


def duration_texts(directions_raw: DataFrame) -> DataFrame:
    return (route_legs(directions_raw).select("duration_text")
            .where(F.col("duration_text").isNotNull()).distinct())


def distance_values(directions_raw: DataFrame) -> DataFrame:
    """Each distinct distance text with the number the standard rule reads."""
    return distance_texts(directions_raw).select(
        "distance_text", distance_value(F.col("distance_text")).alias("distancia"))


def unit_aware_distances(directions_raw: DataFrame) -> DataFrame:
    """Each distinct distance text in kilometres, honouring ``km`` and ``m``."""
    return distance_texts(directions_raw).select(
        "distance_text", unit_aware_km(F.col("distance_text")).alias("km"))


def duration_values(directions_raw: DataFrame, abbreviations: bool = False) -> DataFrame:
    """Each distinct duration text with its travel minutes."""
    fn = duration_minutes_with_abbreviations if abbreviations else duration_minutes
    return duration_texts(directions_raw).select(
        "duration_text", fn(F.col("duration_text")).alias("minutos"))


def unparsed_route_texts(directions_raw: DataFrame) -> DataFrame:
    """Leg texts the standard rules cannot read, with how many legs carry them."""
    minutes = duration_minutes(F.col("duration_text"))
    text = lambda field, column, unread: F.struct(
        F.lit(field).alias("campo"), F.col(column).alias("texto"), unread.alias("ilegivel"))
    # Both texts of a leg come from one pass over the log.
    texts = route_legs(directions_raw).select(F.inline(F.array(
        text("distancia", "distance_text", distance_value(F.col("distance_text")).isNull()),
        text("duracao", "duration_text", minutes.isNull() | (minutes == 0)))))
    return texts.where("ilegivel").groupBy("campo", "texto").agg(F.count(F.lit(1)).alias("trechos"))


# ------------------------------------------------------------------- forecast log

def forecast_catalog(forecast_raw: DataFrame) -> DataFrame:
    """Per point in the log: fetch counts, chosen-response state and slot span."""
    summary = _log_summary(forecast_raw, schemas.POINT)
    payload = F.col("escolhida.payload")
    staged = summary.select(
        *schemas.POINT, "linhas", "falhas", "sucessos",
        payloads.is_json_object(payload).alias("objeto"),
        payloads.forecast_list(payload).isNull().alias("sem_lista"),
        payloads.forecast_slots(payload).alias("slots"),
    )
    estado = (F.when(F.col("sucessos") == 0, F.lit("erro"))
              .when(~F.coalesce(F.col("objeto"), F.lit(False)), F.lit("invalido"))
              .when(F.col("sem_lista"), F.lit("sem_lista"))
              .when(F.size("slots") == 0, F.lit("lista_vazia"))
              .otherwise(F.lit("ok")))
    ok = estado == "ok"
    times = F.transform("slots", lambda s: s["slot_time"])
    return staged.select(
        *schemas.POINT, "linhas", "falhas", estado.alias("estado"),
        F.when(ok, F.size("slots")).cast("int").alias("slots"),
        F.when(ok, F.array_min(times)).alias("primeiro_slot"),
        F.when(ok, F.array_max(times)).alias("ultimo_slot"),
    )


def forecast_status(forecast_raw: DataFrame) -> DataFrame:
    """Per point in the log: ``estado`` as in :func:`forecast_catalog`."""
    return forecast_catalog(forecast_raw).select(*schemas.POINT, "estado")


# ------------------------------------------------------------------------ both logs

def _errors_of(log: DataFrame, keys: list[str], table: str) -> DataFrame:
    failed = (log.where(F.col("erro").isNotNull())
              .groupBy("erro", *keys).agg(F.count(F.lit(1)).alias("n")))
    recovered = log.where(F.col("erro").isNull()).select(*keys).distinct() \
        .withColumn("recuperada", F.lit(True))
    joined = failed.join(recovered, keys, "left")
    return joined.groupBy("erro").agg(
        F.sum("n").alias("linhas"),
        F.count(F.lit(1)).alias("chaves"),
        F.count_if(F.col("recuperada").isNotNull()).alias("recuperadas"),
    ).select(F.lit(table).alias("tabela"), "erro", "linhas", "chaves", "recuperadas")


def fetch_errors(directions_raw: DataFrame, forecast_raw: DataFrame) -> DataFrame:
    """Per log and error text: rows, distinct keys and keys that later succeeded."""
    return (_errors_of(directions_raw, schemas.DIRECTIONS_KEY, "directions_raw")
            .unionByName(_errors_of(forecast_raw, schemas.POINT, "forecast_raw")))


def duplicate_response_rows(directions_raw: DataFrame, forecast_raw: DataFrame) -> DataFrame:
    """Response ids written more than once in either log."""
    def dupes(log: DataFrame, table: str) -> DataFrame:
        return (log.groupBy("id_resposta").agg(F.count(F.lit(1)).alias("copias"))
                .where(F.col("copias") > 1)
                .select(F.lit(table).alias("tabela"), "id_resposta", "copias"))
    return dupes(directions_raw, "directions_raw").unionByName(dupes(forecast_raw, "forecast_raw"))


# --------------------------------------------------------------------- source tables

def _duplicates(df: DataFrame, key: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("v")))


def _too_long(c: str, width: int) -> Column:
    return F.count_if(F.length(F.col(c)) > width)


def constraint_audit(pessoas: DataFrame, rotas: DataFrame) -> DataFrame:
    """Violations per declared rule: primary keys, the foreign key, column widths."""
    widths_p = schemas.DECLARED_WIDTHS["pessoas"]
    widths_r = schemas.DECLARED_WIDTHS["rotas"]
    people = pessoas.agg(
        F.count_if(F.col("cod_pessoa").isNull()).alias("pk_pessoas_nula"),
        _too_long("nome", widths_p["nome"]).alias("largura_nome"),
        _too_long("sexo", widths_p["sexo"]).alias("largura_sexo"),
        _too_long("veiculo_de_preferencia", widths_p["veiculo_de_preferencia"]).alias("largura_veiculo"),
    )
    trips = rotas.agg(
        F.count_if(F.col("cod_rota").isNull()).alias("pk_rotas_nula"),
        _too_long("origem_rota", widths_r["origem_rota"]).alias("largura_origem"),
        _too_long("destino_rota", widths_r["destino_rota"]).alias("largura_destino"),
        _too_long("finalidade_rota", widths_r["finalidade_rota"]).alias("largura_finalidade"),
    )
    orphans = (rotas.where(F.col("cod_pessoa").isNotNull()).select("cod_pessoa")
               .join(pessoas.select("cod_pessoa"), "cod_pessoa", "left_anti")
               .agg(F.count(F.lit(1)).alias("fk_rotas_orfa")))

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
        return df.selectExpr(f"stack({len(names)}, {pairs}) AS (regra, violacoes)")

    return (rows(people, ["pk_pessoas_nula", "largura_nome", "largura_sexo", "largura_veiculo"])
            .unionByName(rows(trips, ["pk_rotas_nula", "largura_origem", "largura_destino",
                                      "largura_finalidade"]))
            .unionByName(rows(orphans, ["fk_rotas_orfa"]))
            .unionByName(rows(_duplicates(pessoas, "cod_pessoa")
                              .withColumnRenamed("v", "pk_pessoas_duplicada"),
                              ["pk_pessoas_duplicada"]))
            .unionByName(rows(_duplicates(rotas, "cod_rota")
                              .withColumnRenamed("v", "pk_rotas_duplicada"),
                              ["pk_rotas_duplicada"])))


def place_name_variants(rotas: DataFrame) -> DataFrame:
    """Normal forms of place texts shared by two or more distinct texts.

    The normal form is computed once per distinct text (a pandas UDF over an already de-duplicated
    column).  Trips are counted per pair of texts first, so a busy place is joined as few rows.
    """
    pairs = rotas.groupBy("origem_rota", "destino_rota").agg(F.count(F.lit(1)).alias("n"))
    texts = (pairs.select(F.explode_outer(F.array("origem_rota", "destino_rota")).alias("texto"))
             .where(F.col("texto").isNotNull()).distinct()
             .withColumn("forma", place_normal_form(F.col("texto"))))
    variants = (texts.groupBy("forma")
                .agg(F.array_sort(F.collect_list("texto")).alias("variantes"))
                .where(F.size("variantes") >= 2))
    for end in ("origem", "destino"):
        form = texts.select(F.col("texto").alias(f"{end}_rota"), F.col("forma").alias(f"forma_{end}"))
        pairs = pairs.join(form, f"{end}_rota", "left")
    # A trip between two spellings of one place counts once.
    forms = F.array_distinct(F.array("forma_origem", "forma_destino"))
    counts = pairs.select(F.explode_outer(forms).alias("forma"), "n").groupBy("forma").agg(F.sum("n").alias("viagens"))
    return variants.join(counts, "forma", "inner").select("forma", "variantes", "viagens")


def vehicle_mode_audit(pessoas: DataFrame, rotas: DataFrame) -> DataFrame:
    """Per distinct vehicle text: its travel mode, travellers and their trips."""
    trips_per_person = rotas.where(F.col("cod_pessoa").isNotNull()).groupBy("cod_pessoa") \
        .agg(F.count(F.lit(1)).alias("n"))
    people = pessoas.select("cod_pessoa", "veiculo_de_preferencia") \
        .join(trips_per_person, "cod_pessoa", "left")
    return people.groupBy("veiculo_de_preferencia").agg(
        F.count(F.lit(1)).alias("pessoas"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("viagens"),
    ).select("veiculo_de_preferencia",
             routes.travel_mode(F.col("veiculo_de_preferencia")).alias("modo"),
             "pessoas", "viagens")
