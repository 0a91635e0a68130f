"""Spans of regular-expression matches as column expressions, without Python on the executors.

A span is a struct of ``kind`` (its number), ``start``, ``end`` (code points, end exclusive) and ``value``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def matches(text: Column, pattern: str, kind: int, needs: str) -> Column:
    """Spans of the leftmost matches of ``pattern`` that don't overlap.

    Only texts that match ``needs``, a cheap pattern, are searched. A match begins
    where the text before it ends: the texts between matches and the matches before give its place.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(values.alias("value"), F.slice(between, 1, F.size(values)).alias("before"))
    state = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["before"])
        end = start + F.char_length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(pairs, state, add, lambda state: state["spans"])
    return F.when(text.rlike(needs), found).otherwise(no_spans())


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def written(spans: Column, names: list[str]) -> Column:
    """Spans in their order as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(n) for n in names])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def masked(text: Column, spans: Column, names: list[str]) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans, the first counts."""
    kinds = F.array(*[F.lit(f"<{n.upper()}>") for n in names])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        new = F.struct(s["end"].alias("at"), F.concat(state["done"], between, F.get(kinds, s["kind"])).alias("done"))
        return F.when(s["start"] >= state["at"], new).otherwise(state)

    whole = F.aggregate(ordered, state, add, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
