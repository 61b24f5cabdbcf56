"""Column functions that read the Portuguese texts of directions responses.

All of them are native Spark expressions (regular expressions and
higher-order array functions), so they run inside the JVM and can be used in
any projection, including lambdas over arrays of legs.  The one exception is
:func:`place_normal_form`, which needs Unicode NFC normalisation that Spark
does not offer; it is an Arrow-batched pandas UDF meant to be applied to
distinct place texts only.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A number followed by optional Unicode white space and a lower-case unit word.
# ``(?U)`` makes ``\s`` match every Unicode space, U+00A0 included; the digits
# stay ASCII.  Plurals match by prefix (``horas`` starts with ``hora``).
DURATION_PATTERN = r"(?U)([0-9]+)\s*(dia|hora|minuto)"

# The same, but also accepting ``h`` and ``min`` when no letter follows them.
DURATION_PATTERN_WITH_ABBREVIATIONS = (
    r"(?U)([0-9]+)\s*(dia|hora|minuto|h(?!\p{L})|min(?!\p{L}))"
)

# Minutes per unit word: day, hour, minute, and the abbreviations h and min.
UNIT_MINUTES = {"dia": 1440, "hora": 60, "minuto": 1, "h": 60, "min": 1}


def _weighted_sum(text: Column, pattern: str) -> Column:
    numbers = F.regexp_extract_all(text, F.lit(pattern), 1)
    units = F.regexp_extract_all(text, F.lit(pattern), 2)
    weights = F.create_map(*[x for unit, mins in UNIT_MINUTES.items()
                             for x in (F.lit(unit), F.lit(mins).cast("bigint"))])
    terms = F.zip_with(
        numbers, units,
        lambda n, u: F.try_multiply(n.try_cast("bigint"), F.element_at(weights, u)),
    )
    total = F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x))
    return F.when(text.isNull(), F.lit(None)).otherwise(total.try_cast("int"))


def duration_minutes(text: Column) -> Column:
    """Travel minutes of a duration text: days x 1440 + hours x 60 + minutes.

    Every run of ASCII digits followed by optional white space and a unit word
    counts, and repeats add up.  Capitals and abbreviations match nothing, and
    a text with no match gives 0; NULL gives NULL.
    """
    return _weighted_sum(text, DURATION_PATTERN)


def duration_minutes_with_abbreviations(text: Column) -> Column:
    """Like :func:`duration_minutes`, also counting ``h`` and ``min``."""
    return _weighted_sum(text, DURATION_PATTERN_WITH_ABBREVIATIONS)


def distance_value(text: Column) -> Column:
    """Distance number of a distance text, the unit dropped.

    Keeps ASCII digits and commas, reads the comma as the decimal point, so
    ``1.234,5 km`` is 1234.5 and ``850 m`` is 850.  An empty result or more
    than one decimal point gives NULL.
    """
    digits = F.regexp_replace(text, r"[^0-9,]", "")
    return F.replace(digits, F.lit(","), F.lit(".")).try_cast("double")


def distance_unit(text: Column) -> Column:
    """The last white-space separated word of a distance text."""
    return F.regexp_extract(text, r"(?U)(\S+)\s*$", 1)


def unit_aware_km(text: Column) -> Column:
    """Distance in kilometres: the number for ``km``, divided by 1000 for ``m``."""
    value = distance_value(text)
    unit = distance_unit(text)
    return (F.when(unit == "km", value)
            .when(unit == "m", value / F.lit(1000.0))
            .otherwise(F.lit(None).cast("double")))


_SPACE_RUN = re.compile(r"\s+")
_DASH_SPACES = re.compile(r" ?- ?")


def normal_place(text: str | None) -> str | None:
    """NFC, full lower case, one space per white-space run, no space around '-'."""
    if text is None:
        return None
    text = unicodedata.normalize("NFC", text).lower()
    text = _DASH_SPACES.sub("-", _SPACE_RUN.sub(" ", text))
    return text.strip(" ")


def _normalise_batch(texts: pd.Series) -> pd.Series:
    return texts.map(normal_place, na_action="ignore")


def place_normal_form(texts: Column) -> Column:
    """Vectorised (Arrow-batched) :func:`normal_place` over a column of place texts."""
    return F.pandas_udf(_normalise_batch, T.StringType())(texts)


# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to run the UDF above.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
