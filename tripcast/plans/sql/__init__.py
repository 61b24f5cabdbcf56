"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is the final SELECT of one query; ``_shared.sql``
holds the common definitions (trips, chosen responses, decoded steps and
slots, picked slots) and is prepended to every file.  All of it reads views
named after the tables: ``pessoas``, ``rotas``, ``directions_raw``,
``forecast_raw`` and ``translations``.  The test suite runs them with DuckDB
and compares the results with the Spark queries of the same name.
"""

from __future__ import annotations

from importlib import resources

SHARED = "_shared.sql"

# Queries that estimate: their file states the exact target, which the
# estimate may miss by the stated relative error, so they are compared with
# a tolerance and left out of the exact set.
APPROXIMATE = frozenset({"approx_distinct_requests", "approx_travellers_by_condition"})


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def load(name: str) -> str:
    """The complete SQL of one query: shared definitions, then its SELECT."""
    return _read(SHARED) + "\n" + _read(f"{name}.sql")


def names() -> list[str]:
    return sorted(e.name[:-4] for e in resources.files(__package__).iterdir()
                  if e.name.endswith(".sql") and not e.name.startswith("_"))


def load_all() -> dict[str, str]:
    """SQL of every query whose result it states exactly."""
    return {name: load(name) for name in names() if name not in APPROXIMATE}
