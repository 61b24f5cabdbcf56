"""tripcast: enrich planned trips with route and weather data on Spark.

The library reads travellers (``pessoas``), their planned trips (``rotas``) and
the stored responses of a directions service and a forecast service, and
produces one analysis-ready row per routable trip and leg group with distance,
travel minutes, endpoint coordinates and the translated forecast at departure
and arrival.  Every step after the fetch is a DataFrame plan: joins, grouping,
higher-order array functions and native string functions.
"""

__all__ = ["schemas", "session"]
