"""Declared schemas of the source tables, the fetch logs and the output table."""

from __future__ import annotations

from pyspark.sql import types as T

PESSOAS = T.StructType([
    T.StructField("cod_pessoa", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("idade", T.LongType()),
    T.StructField("veiculo_de_preferencia", T.StringType()),
])

ROTAS = T.StructType([
    T.StructField("cod_rota", T.LongType()),
    T.StructField("cod_pessoa", T.LongType()),
    T.StructField("origem_rota", T.StringType()),
    T.StructField("destino_rota", T.StringType()),
    T.StructField("data_rota", T.TimestampNTZType()),
    T.StructField("finalidade_rota", T.StringType()),
])

DIRECTIONS_RAW = T.StructType([
    T.StructField("id_resposta", T.LongType()),
    T.StructField("origem", T.StringType()),
    T.StructField("destino", T.StringType()),
    T.StructField("modo", T.StringType()),
    T.StructField("obtido_em", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("erro", T.StringType()),
])

FORECAST_RAW = T.StructType([
    T.StructField("id_resposta", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("obtido_em", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("erro", T.StringType()),
])

TRANSLATIONS = T.StructType([
    T.StructField("descricao", T.StringType()),
    T.StructField("traducao", T.StringType()),
])

# The 20 output columns, in the order the warehouse table declares them.
DAILY_RESULT = T.StructType([
    T.StructField("cod_pessoa", T.LongType()),
    T.StructField("cod_rota", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("idade", T.LongType()),
    T.StructField("veiculo_de_preferencia", T.StringType()),
    T.StructField("origem_rota", T.StringType()),
    T.StructField("destino_rota", T.StringType()),
    T.StructField("data_partida", T.TimestampNTZType()),
    T.StructField("finalidade_rota", T.StringType()),
    T.StructField("origem_latitude", T.DoubleType()),
    T.StructField("origem_longitude", T.DoubleType()),
    T.StructField("destino_latitude", T.DoubleType()),
    T.StructField("destino_longitude", T.DoubleType()),
    T.StructField("distancia_rota", T.DoubleType()),
    T.StructField("tempo_rota", T.IntegerType()),
    T.StructField("temperatura_origem", T.DoubleType()),
    T.StructField("condicao_clima_origem", T.StringType()),
    T.StructField("temperatura_destino", T.DoubleType()),
    T.StructField("condicao_clima_destino", T.StringType()),
])

OUTPUT_COLUMNS = [f.name for f in DAILY_RESULT.fields]

# Declared VARCHAR widths of the source database.
DECLARED_WIDTHS = {
    "pessoas": {"nome": 255, "sexo": 10, "veiculo_de_preferencia": 50},
    "rotas": {"origem_rota": 255, "destino_rota": 255, "finalidade_rota": 255},
}

# Only the fields the job reads from a directions response: a list of routes,
# each with legs that carry distance and duration texts and step start points.
DIRECTIONS_PAYLOAD = (
    "array<struct<legs: array<struct<"
    "distance: struct<text: string>, "
    "duration: struct<text: string>, "
    "steps: array<struct<start_location: struct<lat: double, lng: double>>>>>>>"
)

# Only the fields the job reads from a forecast response: three-hour slots with
# an epoch second, a temperature and a list of condition descriptions.
FORECAST_PAYLOAD = (
    "struct<list: array<struct<"
    "dt: bigint, "
    "main: struct<temp: double>, "
    "weather: array<struct<description: string>>>>>"
)

STEP = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("distancia", T.DoubleType()),
    T.StructField("tempo", T.IntegerType()),
])

DIRECTIONS_KEY = ["origem", "destino", "modo"]
TRIP_KEY = ["origem_rota", "destino_rota", "modo"]
POINT = ["latitude", "longitude"]
