"""Each query with reference SQL returns exactly what DuckDB computes from that SQL.

The SQL is written independently of the Spark plans (JSON walked by index,
choices by ``row_number``), so agreement on the regular and the odd tables
checks the plans, not a copy of them.
"""

from __future__ import annotations

import pytest

import oracle
from tripcast.plans import queries
from tripcast.plans import sql as reference_sql

EXACT = sorted(reference_sql.load_all())


@pytest.fixture(scope="module")
def duck_by_dir():
    cons = {}

    def get(data_dir):
        if data_dir not in cons:
            cons[data_dir] = oracle.duck(data_dir)
        return cons[data_dir]
    return get


@pytest.mark.parametrize("name", EXACT)
def test_query_matches_reference_sql(spark, data_dir, duck_by_dir, name):
    got = oracle.spark_rows(getattr(queries, name)(spark, data_dir))
    want = oracle.duck_rows(duck_by_dir(data_dir), reference_sql.load(name))
    if not oracle.close(got, want):
        only_spark, only_duck = oracle.diff(got, want)
        pytest.fail(f"{name}: {len(got)} vs {len(want)} rows; "
                    f"only in Spark {only_spark}; only in SQL {only_duck}")


def test_every_reference_file_names_a_query():
    for name in reference_sql.names():
        assert hasattr(queries, name), name
