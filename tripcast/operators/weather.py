"""Forecast series, nearest-slot matching and condition translation.

Each point keeps its chosen forecast as one array of slots, with the first
slot time and the step of a series whose times rise by one fixed step.
Route groups are equi-joined to those arrays on the exact coordinates that
were requested, and the slot nearest to a target time is then picked inside
the row: by arithmetic on the first slot and step for a regular series, by
a scan of the integer gaps otherwise (ties to the earlier list position).
A nearest as-of join with no row multiplication, no window and no sort.
Popular points are handled by the join strategy (broadcast when small,
skew splitting otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import payloads


def slot_series(chosen: DataFrame) -> DataFrame:
    """Per point with a chosen payload: its ordered slot array (``slots``).

    ``slots_inicio_us`` and ``slots_passo_us`` describe a series whose times
    rise by one fixed step (the step is NULL otherwise), computed once per
    point so that trips on regular series are matched by arithmetic.
    """
    series = chosen.where(F.col("payload").isNotNull()).select(
        *schemas.POINT, payloads.forecast_slots(F.col("payload")).alias("slots"))
    first_us, step_us = payloads.series_step(F.col("slots"))
    return series.select(*schemas.POINT, "slots", first_us.alias("slots_inicio_us"),
                         step_us.alias("slots_passo_us"))


def decode_forecast(chosen: DataFrame) -> DataFrame:
    """One row per slot with a time: position, epoch second, naive time, values."""
    series = slot_series(chosen)
    exploded = series.select(*schemas.POINT, F.inline_outer("slots"))
    return exploded.where(F.col("slot_pos").isNotNull()).select(
        *schemas.POINT, F.col("slot_pos").cast("int").alias("slot_pos"), "dt", "slot_time",
        "temperatura", "descricao")


def endpoint_points(groups: DataFrame) -> DataFrame:
    """Distinct non-NULL origin and destination points of route groups."""
    origins = groups.select(F.col("origem_latitude").alias("latitude"),
                            F.col("origem_longitude").alias("longitude"))
    destinations = groups.select(F.col("destino_latitude").alias("latitude"),
                                 F.col("destino_longitude").alias("longitude"))
    return (origins.unionByName(destinations)
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .distinct())


def with_slot_arrays(groups: DataFrame, series: DataFrame) -> DataFrame:
    """Attach the origin point's and the destination point's slot arrays.

    Left joins on the exact coordinates: a point without a chosen forecast
    gets a NULL array.  Run on route groups (one row per key and leg group),
    this join is proportional to distinct requests, not to trips.
    """
    def end(prefix: str, out: str) -> DataFrame:
        return series.select(F.col("latitude").alias(f"{prefix}_latitude"),
                             F.col("longitude").alias(f"{prefix}_longitude"),
                             F.col("slots").alias(out),
                             F.col("slots_inicio_us").alias(f"{out}_inicio_us"),
                             F.col("slots_passo_us").alias(f"{out}_passo_us"))

    origin, destination = end("origem", "slots_origem"), end("destino", "slots_destino")
    return (groups
            .join(origin, ["origem_latitude", "origem_longitude"], "left")
            .join(destination, ["destino_latitude", "destino_longitude"], "left"))


def pick_slots(df: DataFrame, departure: str = "data_rota", minutes: str = "tempo_rota",
               zone: str | None = None) -> DataFrame:
    """Add ``data_chegada``, ``slot_origem`` and ``slot_destino``.

    The origin target is the departure, the destination target the departure
    plus the travel minutes.  With ``zone`` the departure is first read as
    local time in that zone and converted to UTC, as forecast slots are UTC.
    """
    arrival = payloads.plus_minutes(F.col(departure), F.col(minutes))
    origin_target = F.col(departure)
    if zone is not None:
        origin_target = payloads.local_to_utc(origin_target, zone)
    destination_target = payloads.plus_minutes(origin_target, F.col(minutes))
    rows = df.withColumn("data_chegada", arrival)
    rows = payloads.with_nearest_slot(rows, "slot_origem", "slots_origem", origin_target)
    return payloads.with_nearest_slot(rows, "slot_destino", "slots_destino", destination_target)


def translation_dictionary(translations: DataFrame) -> DataFrame:
    """The dictionary as ``(descricao, traducao)``, one row per description."""
    return translations.select("descricao", "traducao")


def translate(df: DataFrame, translations: DataFrame, description: str, out: str) -> DataFrame:
    """Add ``out``: the byte-equal dictionary translation, else the text itself."""
    dictionary = translation_dictionary(translations).select(
        F.col("descricao").alias(description), F.col("traducao").alias(f"_{out}"))
    return (df.join(dictionary, description, "left")
            .withColumn(out, F.coalesce(F.col(f"_{out}"), F.col(description)))
            .drop(f"_{out}"))


def translate_conditions(descriptions: DataFrame, translations: DataFrame) -> DataFrame:
    """Per distinct description: the Portuguese condition and whether it was translated."""
    dictionary = translation_dictionary(translations).withColumn("traduzida", F.lit(True))
    joined = descriptions.select("descricao").distinct().join(dictionary, "descricao", "left")
    return joined.select(
        "descricao",
        F.coalesce("traducao", "descricao").alias("condicao"),
        F.coalesce("traduzida", F.lit(False)).alias("traduzida"),
    )


def weather_columns(df: DataFrame, translations: DataFrame,
                    ends: Sequence[str] = ("origem", "destino")) -> DataFrame:
    """Temperature and translated condition at the given ends from the picked slots."""
    for end in ends:
        df = (df.withColumn(f"temperatura_{end}", F.col(f"slot_{end}.temperatura"))
              .withColumn(f"_desc_{end}", F.col(f"slot_{end}.descricao")))
    for end in ends:
        df = translate(df, translations, f"_desc_{end}", f"condicao_clima_{end}")
    return df.drop(*(f"_desc_{end}" for end in ends))
