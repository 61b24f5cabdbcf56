"""Find credentials in texts with DataFrame functions only.

Three kinds of span are reported wherever they occur: assignments of a value to a name such
as ``password`` (``assign``), access key ids (``access``) and long hexadecimal strings (``hex``).

Two more kinds say little on their own: a string of 40 letters and digits may be the secret
of an access key (``secret``), and an address (``endpoint``) may be where a credential is
used.  They are reported only when a complementary part stands within ``reach`` characters
in the same text: an access key id beside a secret, any credential beside an endpoint.  An
interval join on the positions finds those pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.storage import stored

#: In the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "secret", "endpoint")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
SECRET = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"\bhttps?://[A-Za-z0-9.-]+(?::[0-9]+)?"
SPANS = "array<struct<start:int,kind:int,end:int>>"


def spans(text: str, pattern: str, kind: str) -> Column:
    """Code-point spans of the matches: what lies between matches gives the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(F.col(text), pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state, pair):
        first = state.at + F.char_length(pair["gap"])
        last = first + F.coalesce(F.char_length(pair["match"]), F.lit(0))
        span = F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), last.alias("end"))
        keep = pair["match"].isNotNull()
        if kind == "assign":
            keep &= F.char_length(F.regexp_extract(pair["match"], ASSIGN, 2)) >= 8
        return F.struct(last.alias("at"), F.when(keep, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    return F.when(F.col(text).rlike(pattern), F.aggregate(pairs, start, add, lambda s: s.spans)).otherwise(F.array().cast(SPANS))


def listed(column: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def with_spans(docs: DataFrame, reach: int, keep: Sequence[str] = ("*",)) -> DataFrame:
    """``doc`` (the columns ``keep``), ``base`` and ``spans`` for each row of ``docs``."""
    texts = docs.select(F.struct(*keep).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, SECRET, ENDPOINT)))
    parts = texts.select("doc", *(spans("text", p, k).alias(k) for k, p in patterns.items()))
    # The row numbers serve as join keys, so they are written once and read back.
    parts = stored(parts.select(F.monotonically_increasing_id().alias("row"), "doc",
                                F.array_sort(F.concat("assign", "access", "hex")).alias("base"),
                                F.concat("secret", "endpoint").alias("weak")), "credentials")

    both = parts.where((F.size("base") > 0) & (F.size("weak") > 0))
    strong = both.select("row", F.explode("base").alias("by")).withColumn(
        "cell", F.explode(F.sequence(F.floor((F.col("by.start") - reach) / reach), F.floor((F.col("by.end") + reach) / reach))))
    # A weak span, too, stands in every cell that it touches.
    weak = both.select("row", F.explode("weak").alias("span")).withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("span.start") / reach), F.floor(F.col("span.end") / reach))))
    near = (F.col("by.start") <= F.col("span.end") + reach) & (F.col("span.start") <= F.col("by.end") + reach)
    complements = (F.col("span.kind") == KINDS.index("endpoint")) | (F.col("by.kind") == KINDS.index("access"))
    linked = (weak.alias("w").join(strong.alias("s"), (F.col("w.row") == F.col("s.row")) & (F.col("w.cell") == F.col("s.cell"))
                                   & near & complements, "left_semi")
              .groupBy("row").agg(F.collect_set("span").alias("linked")))
    spans_of = F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(SPANS))))
    return parts.join(linked, "row", "left").select("doc", "base", spans_of.alias("spans"))


def find_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """``doc_id``, ``base`` (spans of the first three kinds) and ``spans`` (all that are reported).

    One row for each row of ``docs``, repeated rows included.  A null or empty text has no
    spans.  Spans are sorted by start, then kind; ends are exclusive.
    """
    return with_spans(docs.select("doc_id", "text"), reach, keep=("doc_id",)).select("doc.doc_id", "base", "spans")


def redact_credentials(docs: DataFrame, mark: str = "[credential]", reach: int = 300) -> DataFrame:
    """``docs`` with ``mark`` in place of every credential; addresses stay readable.

    All rows and columns are kept, and texts without credentials, null ones included, stay as they are.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.col("doc.text")

    def cut(state, span):
        before = F.substring(text, state.at + 1, span.start - state.at)
        return F.when(span.start >= state.at, F.struct(span.end.alias("at"), F.concat(state.parts, F.array(before, F.lit(mark))).alias("parts"))
                      ).otherwise(F.struct(F.greatest(state.at, span.end).alias("at"), state.parts.alias("parts")))

    secret = F.filter("spans", lambda s: s.kind != KINDS.index("endpoint"))
    rest = lambda s: F.concat(F.array_join(s.parts, ""), F.substring(text, s.at + 1, F.char_length(text)))
    clean = F.when(F.size(secret) > 0, F.aggregate(secret, start, cut, rest)).otherwise(text)
    found = with_spans(docs, reach)
    return found.select(*(clean.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
