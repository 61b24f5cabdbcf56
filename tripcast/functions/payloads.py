"""Decoding of stored service responses and time arithmetic on naive timestamps.

Responses are kept as JSON text in the fetch logs.  They are decoded with
``from_json`` into typed arrays and walked with higher-order functions
(``transform``, ``filter``, ``array_min``), so a route or a forecast series is
processed inside one row with no explode and no shuffle.

Time values from the sources are ``timestamp_ntz`` wall-clock values.  All
arithmetic here is done on day-time intervals or on integer microseconds
since ``1970-01-01 00:00:00``, which is independent of the session time zone
and of daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions.text import distance_value, duration_minutes



def epoch_ntz() -> Column:
    """The naive timestamp 1970-01-01 00:00:00."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


# --------------------------------------------------------------------------- time

def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a naive timestamp (integer arithmetic)."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def naive_from_epoch_seconds(dt: Column) -> Column:
    """Epoch seconds read as naive UTC wall-clock time (no zone shift)."""
    return epoch_ntz() + F.make_dt_interval(secs=dt.cast("decimal(18,6)"))


def plus_minutes(ts: Column, minutes: Column) -> Column:
    """Wall-clock addition of whole minutes; NULL in gives NULL out."""
    return ts + F.make_dt_interval(mins=minutes.cast("int"))


def local_to_utc(ts: Column, zone: str) -> Column:
    """A naive local wall-clock time in ``zone`` expressed as naive UTC time.

    Times that do not exist (spring-forward gap) or occur twice (fall-back
    overlap) take the offset in force before the transition.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)


# --------------------------------------------------------------------- directions

def directions_routes(payload: Column) -> Column:
    """The route list of a directions body; NULL unless it is a JSON array."""
    parsed = F.from_json(payload, schemas.DIRECTIONS_PAYLOAD)
    return F.when(is_json_array(payload), parsed)


def is_json_array(payload: Column) -> Column:
    """True for a complete, valid JSON array (empty arrays included)."""
    return F.json_array_length(payload).isNotNull()


def is_json_object(payload: Column) -> Column:
    """True for a complete, valid JSON object."""
    return F.json_object_keys(payload).isNotNull()


def first_route_steps(routes: Column) -> Column:
    """Ordered steps of the first route, each with its leg's measures.

    Returns ``array<struct<leg_pos, step_pos, latitude, longitude, distancia,
    tempo>>``.  Legs without steps (missing or empty ``steps``) contribute
    nothing; alternative routes are ignored; no route gives an empty array.
    """
    route = F.get(routes, 0)
    legs = F.coalesce(route["legs"], F.array())
    # The texts are read in a pass of their own, once per leg and not once per step.
    measured = F.transform(legs, lambda leg: F.struct(
        F.coalesce(leg["steps"], F.array()).alias("steps"),
        distance_value(leg["distance"]["text"]).alias("distancia"),
        duration_minutes(leg["duration"]["text"]).alias("tempo"),
    ))
    per_leg = F.transform(
        measured,
        lambda leg, li: F.transform(
            leg["steps"],
            lambda step: F.struct(
                li.alias("leg_pos"),
                step["start_location"]["lat"].alias("latitude"),
                step["start_location"]["lng"].alias("longitude"),
                leg["distancia"].alias("distancia"),
                leg["tempo"].alias("tempo"),
            ),
        ),
    )
    flat = F.flatten(per_leg)
    return F.transform(
        flat,
        lambda s, i: F.struct(
            s["leg_pos"].alias("leg_pos"),
            i.alias("step_pos"),
            s["latitude"].alias("latitude"),
            s["longitude"].alias("longitude"),
            s["distancia"].alias("distancia"),
            s["tempo"].alias("tempo"),
        ),
    )


# ----------------------------------------------------------------------- forecast

#: Epoch seconds of the first and last second of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def usable_time(dt: Column) -> Column:
    """``dt`` if it lies in the range of timestamps, else NULL."""
    return F.when(dt.between(FIRST_SECOND, LAST_SECOND), dt)


def forecast_list(payload: Column) -> Column:
    """The slot list of a forecast body; NULL unless the body is a JSON object."""
    parsed = F.from_json(payload, schemas.FORECAST_PAYLOAD)
    return F.when(is_json_object(payload), parsed["list"])


def forecast_slots(payload: Column) -> Column:
    """Slots with a possible time, in stored list order.

    ``array<struct<slot_pos, dt, slot_time, temperatura, descricao>>``;
    ``slot_pos`` is the position in the list as stored, counting elements that
    are then dropped for lacking ``dt``.  The description is the first
    weather entry's.
    """
    decoded = F.transform(
        F.coalesce(forecast_list(payload), F.array()),
        lambda e, i: F.struct(
            i.alias("slot_pos"),
            usable_time(e["dt"]).alias("dt"),
            naive_from_epoch_seconds(usable_time(e["dt"])).alias("slot_time"),
            e["main"]["temp"].alias("temperatura"),
            F.get(e["weather"], 0)["description"].alias("descricao"),
        ),
    )
    return F.filter(decoded, lambda s: s["dt"].isNotNull())


def slot_gaps(slots: Column, target_us: Column) -> Column:
    """Absolute gap in microseconds from each slot to ``target_us``, in list order.

    An array of plain integers, so the least gap is found with a primitive
    comparison; NULL target gives NULL gaps.
    """
    return F.transform(slots, lambda s: F.abs(s["dt"] * F.lit(1000000) - target_us))


def slot_at_least_gap(slots: Column, gaps: Column) -> Column:
    """The slot at the least of ``gaps``, the first in list order on a tie.

    The result carries the slot fields plus ``gap_us``; no slot or no gap
    (NULL target) gives NULL.
    """
    best = F.array_min(gaps)
    chosen = F.element_at(slots, F.array_position(gaps, best).cast("int"))
    return F.when(best.isNotNull(), F.struct(
        best.alias("gap_us"),
        chosen["slot_pos"].alias("slot_pos"),
        chosen["slot_time"].alias("slot_time"),
        chosen["temperatura"].alias("temperatura"),
        chosen["descricao"].alias("descricao"),
    ))


def series_step(slots: Column) -> tuple[Column, Column]:
    """``(first_us, step_us)`` of a slot series whose times rise by one fixed step.

    ``step_us`` is NULL unless every consecutive pair of slot times, in list
    order, differs by the same positive number of seconds (a single slot
    counts as regular with a step of one microsecond).  Computed once per
    forecast point, it lets the nearest slot be found by arithmetic.
    """
    dts = F.transform(slots, lambda s: s["dt"])
    n = F.size(dts)
    # Two slices side by side: looking up ``dts`` for each element would build it anew each time.
    others = F.greatest(n - 1, F.lit(0))
    steps = F.zip_with(F.slice(dts, F.lit(2), others), F.slice(dts, F.lit(1), others), lambda later, earlier: later - earlier)
    lo, hi = F.array_min(steps), F.array_max(steps)
    step_us = (F.when(n == 1, F.lit(1).cast("bigint"))
               .when((n >= 2) & (lo > 0) & (lo == hi), lo * F.lit(1000000)))
    first_us = F.get(dts, 0) * F.lit(1000000)
    return first_us, step_us


def _regular_index(n: Column, first_us: Column, step_us: Column, target_us: Column) -> Column:
    """0-based index of the nearest slot of a regular series; ties to the earlier slot."""
    x = target_us - first_us
    rest = x % step_us
    inner = ((x - rest) / step_us).cast("int") + F.when(rest * 2 > step_us, 1).otherwise(0)
    return (F.when(x <= 0, F.lit(0))
            .when(x >= (n - 1).cast("bigint") * step_us, n - 1)
            .otherwise(inner))


def with_nearest_slot(df: DataFrame, out: str, slots: str, target: Column) -> DataFrame:
    """Add ``out``: the nearest slot of array column ``slots`` to ``target``.

    When ``<slots>_passo_us`` and ``<slots>_inicio_us`` (from
    :func:`series_step`) are columns of ``df``, a regular series is matched
    by arithmetic on its first slot and step; any other series is scanned.
    The target's microseconds, the scan's gap array and the chosen 1-based index
    are columns of their own, so the optimizer keeps each in a separate projection: a row
    computes them once (a zone conversion in ``target`` is not repeated for each
    slot), and every field of the chosen slot is read by index.
    """
    aim, gaps, index = f"_{out}_alvo", f"_{out}_gaps", f"_{out}_index"
    step_col, first_col = f"{slots}_passo_us", f"{slots}_inicio_us"
    regular = (F.col(step_col).isNotNull() if step_col in df.columns and first_col in df.columns
               else F.lit(False))
    target_us = F.col(aim)
    scanned = F.array_position(F.col(gaps), F.array_min(F.col(gaps))).cast("int")
    if step_col in df.columns and first_col in df.columns:
        by_step = _regular_index(F.size(slots), F.col(first_col), F.col(step_col), target_us) + 1
        chosen_index = F.when(regular, by_step).otherwise(scanned)
    else:
        chosen_index = scanned
    chosen = F.element_at(F.col(slots), F.col(index))
    return (df.withColumn(aim, epoch_micros(target))
            .withColumn(gaps, F.when(~regular, slot_gaps(F.col(slots), target_us)))
            .withColumn(index, chosen_index)
            .withColumn(out, F.when(F.col(index) > 0, F.struct(
                F.abs(chosen["dt"] * F.lit(1000000) - target_us).alias("gap_us"),
                chosen["slot_pos"].alias("slot_pos"),
                chosen["slot_time"].alias("slot_time"),
                chosen["temperatura"].alias("temperatura"),
                chosen["descricao"].alias("descricao"),
            )))
            .drop(aim, gaps, index))


def slots_at_gap(slots: Column, target: Column, gap_us: Column) -> Column:
    """How many slots lie exactly ``gap_us`` microseconds from ``target``."""
    target_us = epoch_micros(target)
    return F.size(F.filter(
        slots, lambda s: F.abs(s["dt"] * F.lit(1000000) - target_us) == gap_us))


def within_slots(slots: Column, target: Column) -> Column:
    """Whether ``target`` lies between the first and last slot time; NULL without a target or slots."""
    times = F.transform(slots, lambda s: s["slot_time"])
    lo, hi = F.array_min(times), F.array_max(times)
    return F.when(target.isNotNull() & lo.isNotNull(), (target >= lo) & (target <= hi))
