"""Choice of the response used for each request key in an append-only fetch log.

The logs are written at least once: the same request may be fetched again a
day later, fail and then succeed, or be written twice.  The response used for
a key is its latest success: among rows with ``erro`` NULL, the one with the
latest ``obtido_em``, ties broken by the largest ``id_resposta``.  The choice
is one hash aggregation per key with partial aggregation on the map side, so
every map task ships at most one candidate per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schemas


def latest_success(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with a success: ``keys, id_resposta, obtido_em, payload``."""
    chosen = (log.where(F.col("erro").isNull())
              .groupBy(*keys)
              .agg(F.max_by(F.struct("id_resposta", "obtido_em", "payload"),
                            F.struct("obtido_em", "id_resposta")).alias("c")))
    return chosen.select(*keys, "c.id_resposta", "c.obtido_em", "c.payload")


def deciding_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The log with one row per key: its latest success, or its latest failure if it has no success.

    The response used for a key and its state are the same as with the whole log.
    """
    order = F.struct(F.col("erro").isNull(), "obtido_em", "id_resposta")
    row = F.struct(*(c for c in log.columns if c not in keys))
    return log.groupBy(*keys).agg(F.max_by(row, order).alias("c")).select(*keys, "c.*")


def chosen_directions(directions_raw: DataFrame) -> DataFrame:
    """Latest successful directions response per (origem, destino, modo)."""
    return latest_success(directions_raw, schemas.DIRECTIONS_KEY)


def chosen_forecasts(forecast_raw: DataFrame) -> DataFrame:
    """Latest successful forecast response per (latitude, longitude)."""
    return latest_success(forecast_raw, schemas.POINT)


def resolve(requests: DataFrame, chosen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct request keys with their chosen response, NULL when there is none."""
    return requests.select(*keys).distinct().join(chosen, list(keys), "left")
