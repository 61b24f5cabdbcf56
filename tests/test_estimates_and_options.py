"""Queries that estimate, take options, or normalise text, checked by brute force.

The brute-force versions read the tables (or an exactly checked query) into
Python and compute the answer row by row, independently of the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
import regex

import oracle
from tripcast.functions.text import duration_minutes_with_abbreviations
from tripcast.plans import queries
from tripcast.plans import sql as reference_sql


def _table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


# ------------------------------------------------------------------ estimates

def test_approx_distinct_requests_within_five_percent(spark, data_dir):
    got = queries.approx_distinct_requests(spark, data_dir).collect()
    want = oracle.duck(data_dir).sql(reference_sql.load("approx_distinct_requests")).fetchall()
    assert len(got) == len(want) == 1
    (viagens, estimate), (want_viagens, target) = got[0], want[0]
    assert viagens == want_viagens
    assert abs(estimate - target) <= 0.05 * target


def test_travel_minutes_quantiles_rank_bound(spark, data_dir):
    values = defaultdict(list)
    for r in queries.trips_with_routes(spark, data_dir).select("modo", "tempo_rota").collect():
        if r.tempo_rota is not None:
            values[r.modo].append(r.tempo_rota)
    got = {r.modo: r for r in queries.travel_minutes_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for modo, xs in values.items():
        xs.sort()
        n = len(xs)
        row = got[modo]
        assert row.linhas == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (modo, q, v)
            first, last = ranks[0], ranks[-1]
            distance = max(0.0, first - q * n, q * n - last)
            assert distance <= 0.01 * n + 1e-9, (modo, q, v, first, last, n)


# ------------------------------------------------------------------ duration with abbreviations

def test_duration_with_abbreviations_examples(spark):
    examples = {"1 h 5 min": 65, "1 hora 5 min": 65, "2 horas": 120, "2h30min": 150,
                "3 hab": 0, "1 H": 0, "1 dia 2 h": 1560, "10 mins": 0, "45 min": 45,
                "": 0, None: None}
    df = spark.createDataFrame([(k,) for k in examples], "t string")
    got = {r.t: r.m for r in df.select("t", duration_minutes_with_abbreviations(df.t).alias("m")).collect()}
    assert got == examples


_UNITS = {"dia": 1440, "hora": 60, "minuto": 1, "h": 60, "min": 1}
_ABBREVIATED = regex.compile(
    r"([0-9]+)[\t\n\x0b\x0c\r \x85\p{Z}]*(dia|hora|minuto|h(?!\p{L})|min(?!\p{L}))")


def _abbreviated_minutes(text):
    return sum(int(m.group(1)) * _UNITS[m.group(2)] for m in _ABBREVIATED.finditer(text))


def _leg_texts(data_dir, field):
    import json
    texts = set()
    for row in _table(data_dir, "directions_raw"):
        try:
            body = json.loads(row["payload"]) if row["payload"] is not None else None
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for route in body:
            legs = route.get("legs") if isinstance(route, dict) else None
            for leg in legs if isinstance(legs, list) else []:
                value = leg.get(field) if isinstance(leg, dict) else None
                text = value.get("text") if isinstance(value, dict) else None
                if isinstance(text, str):
                    texts.add(text)
    return texts


def test_duration_with_abbreviations_over_the_log(spark, data_dir):
    got = {r.duration_text: r.minutos
           for r in queries.duration_with_abbreviations(spark, data_dir).collect()}
    want = {t: _abbreviated_minutes(t) for t in _leg_texts(data_dir, "duration")}
    assert got == want


# ------------------------------------------------------------------ place name variants

def _normal(text):
    text = unicodedata.normalize("NFC", text).lower()
    text = regex.sub(r"\s+", " ", text)
    text = text.replace(" -", "-").replace("- ", "-")
    return text.strip(" ")


def test_place_name_variants_brute_force(spark, data_dir):
    rotas = _table(data_dir, "rotas")
    texts = {t for r in rotas for t in (r["origem_rota"], r["destino_rota"]) if t is not None}
    by_form = defaultdict(set)
    for t in texts:
        by_form[_normal(t)].add(t)
    want = {}
    for form, variants in by_form.items():
        if len(variants) >= 2:
            trips = sum(1 for r in rotas if r["origem_rota"] in variants or r["destino_rota"] in variants)
            want[form] = (tuple(sorted(variants)), trips)
    got = {r.forma: (tuple(r.variantes), r.viagens)
           for r in queries.place_name_variants(spark, data_dir).collect()}
    assert got == want


def test_place_name_variants_on_built_rows(spark, tmp_path):
    # Made-up place texts: one place written four ways (a combining accent,
    # capitals with a double space, a no-break space with a trailing space),
    # one written with and without spaces around the dash, one written once.
    sao_paulo = ["S\u00e3o Paulo", "Sa\u0303o Paulo", "S\u00c3O  PAULO", "S\u00e3o\u00a0Paulo "]
    rows = [(1, 1, sao_paulo[0], "Rio - Centro", dt.datetime(2024, 1, 1, 8), "x"),
            (2, 1, sao_paulo[2], "Rio-Centro", dt.datetime(2024, 1, 1, 9), "x"),
            (3, 1, sao_paulo[3], "Campinas", dt.datetime(2024, 1, 1, 9), "x"),
            (4, 2, "Campinas", None, None, None),
            (5, 2, sao_paulo[1], "Campinas", dt.datetime(2024, 1, 2, 8), "y")]
    spark.createDataFrame(rows, "cod_rota bigint, cod_pessoa bigint, origem_rota string, "
                                "destino_rota string, data_rota timestamp_ntz, "
                                "finalidade_rota string").write.parquet(str(tmp_path / "rotas.parquet"))
    got = {r.forma: (r.variantes, r.viagens)
           for r in queries.place_name_variants(spark, str(tmp_path)).collect()}
    assert got == {
        "s\u00e3o paulo": (sorted(sao_paulo), 4),
        "rio-centro": (["Rio - Centro", "Rio-Centro"], 2),
    }


# ------------------------------------------------------------------ local time matching

def test_local_time_matching_in_utc_is_trip_weather(spark, data_dir):
    got = oracle.spark_rows(queries.local_time_matching(spark, data_dir, zona="UTC"))
    want = oracle.spark_rows(queries.trip_weather(spark, data_dir))
    assert got == want


def _local_to_utc_us(ts, zone):
    return (ts.replace(tzinfo=zone, fold=0) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) \
        // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("zona", ["America/Sao_Paulo", "Asia/Kolkata"])
def test_local_time_matching_brute_force(spark, data_dir, zona):
    zone = ZoneInfo(zona)
    slots = defaultdict(list)
    for s in queries.decode_forecast(spark, data_dir).collect():
        slots[(s.latitude, s.longitude)].append((s.slot_pos, s.dt, s.temperatura, s.descricao))
    words = {r["descricao"]: r["traducao"] for r in _table(data_dir, "translations")}

    def pick(point, target_us):
        if target_us is None or point not in slots:
            return None, None
        best = min(slots[point], key=lambda s: (abs(s[1] * 1_000_000 - target_us), s[0]))
        return best[2], words.get(best[3], best[3])

    want = []
    for r in queries.route_summary(spark, data_dir).collect():
        if r.distancia_rota is None:
            continue
        origin_us = None if r.data_rota is None else _local_to_utc_us(r.data_rota, zone)
        dest_us = None if origin_us is None or r.tempo_rota is None \
            else origin_us + r.tempo_rota * 60_000_000
        want.append((r.cod_rota, r.distancia_rota, r.tempo_rota,
                     *pick((r.origem_latitude, r.origem_longitude), origin_us),
                     *pick((r.destino_latitude, r.destino_longitude), dest_us)))
    got = oracle.spark_rows(queries.local_time_matching(spark, data_dir, zona=zona))
    want = sorted((tuple(oracle._norm(v) for v in row) for row in want), key=oracle._key)
    assert oracle.close(got, want), oracle.diff(got, want)
