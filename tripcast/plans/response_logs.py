"""Upkeep of the fetch logs: keep them small, and find responses that are due to be fetched again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.plans.enrichment import TripPlan
from tripcast.sources import growing
from tripcast.sources.tables import conform

#: Schema and request key of each fetch log.
LOGS = {
    "directions_raw": (schemas.DIRECTIONS_RAW, schemas.DIRECTIONS_KEY),
    "forecast_raw": (schemas.FORECAST_RAW, schemas.POINT),
}


class CompactLogs:
    """Both fetch logs under one folder, each as one response per request and an archive of all others.

    Kept is the response that the daily jobs use, the latest success; a request that only failed keeps its latest failure,
    so it still counts as tried.  :meth:`add` takes new rows of the logs in any order and may be repeated with the same
    rows: every response stays exactly once, in the log or in the archive.  Both logs change together, when the number of
    batches is committed.  The log is rewritten at each batch, in turn in one of two folders; the archive, which holds the
    history, is merged in growing folders, so neither the files nor the work of a batch grow with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _kept_path(self, name: str, batches: int) -> str:
        return f"{self.path}/{name}/kept-{'even' if batches % 2 == 0 else 'odd'}"

    def _kept(self, name: str, batches: int) -> DataFrame:
        schema = LOGS[name][0]
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._kept_path(name, batches))

    def _archive(self, name: str) -> growing.GrowingTable:
        return growing.GrowingTable(self.spark, f"{self.path}/{name}/archive", LOGS[name][0],
                                    lambda rows: rows.dropDuplicates(["id_resposta"]))

    def add(self, directions_raw: DataFrame, forecast_raw: DataFrame) -> None:
        """Take in new rows of both logs."""
        batches = growing.committed(self.spark, self.path)
        for name, new in (("directions_raw", directions_raw), ("forecast_raw", forecast_raw)):
            schema, keys = LOGS[name]
            rows = self._kept(name, batches).unionByName(conform(new, schema))
            # Only ids travel to choose the responses; their bodies are read once they are chosen.
            best = F.max(F.struct(F.col("erro").isNull(), "obtido_em", "id_resposta")).alias("best")
            chosen = rows.groupBy(*keys).agg(best).select("best.id_resposta")
            (rows.join(chosen, "id_resposta", "left_semi").select(*schema.names).dropDuplicates(["id_resposta"])
             .write.mode("overwrite").parquet(self._kept_path(name, batches + 1)))
            self._archive(name).write_next(rows.join(chosen, "id_resposta", "left_anti"), batches)
        growing.commit(self.spark, self.path, batches + 1)

    def current(self, name: str) -> DataFrame:
        """The compacted log ``directions_raw`` or ``forecast_raw``, for use in place of the whole one."""
        return self._kept(name, growing.committed(self.spark, self.path))

    def archived(self, name: str) -> DataFrame:
        """All other responses of the log, each once."""
        return self._archive(name).read(growing.committed(self.spark, self.path))


def kept_responses(logs: CompactLogs) -> DataFrame:
    """Which response each compacted log keeps: ``tabela`` and ``id_resposta``."""
    directions, forecasts = (logs.current(name).select(F.lit(name).alias("tabela"), "id_resposta") for name in LOGS)
    return directions.unionByName(forecasts)


def stale_responses(plan: TripPlan, max_age_s: int = 86400, now: Column | None = None) -> DataFrame:
    """Requests and points that trips need and whose response is older than ``max_age_s`` seconds.

    ``now`` is by default the latest time at which either log received anything, failures included.
    """
    if now is None:
        received = plan.inputs.directions_raw.select("obtido_em").unionByName(plan.inputs.forecast_raw.select("obtido_em"))
        now = received.agg(F.max("obtido_em")).scalar()
    columns = [*schemas.DIRECTIONS_KEY, *schemas.POINT, "id_resposta", "obtido_em"]
    routes_used = plan.directions_lookup.drop("payload").withColumn("tabela", F.lit("directions_raw"))
    points_used = plan.forecast_lookup.drop("payload").withColumn("tabela", F.lit("forecast_raw"))
    used = routes_used.unionByName(points_used, allowMissingColumns=True).select("tabela", *columns)
    return used.where(F.col("obtido_em") < now - F.make_dt_interval(secs=F.lit(max_age_s)))
