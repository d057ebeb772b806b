"""Places of pattern matches in texts, with built-in functions only.

A span is a struct of ``start``, ``rank`` (the order of its kind), ``kind``, ``end`` and
``match``. Places count characters (code points); the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,rank:int,kind:string,end:int,match:string>>"


def find_spans(text: Column, pattern: str | Column, kind: str, rank: int, where: Column | None = None) -> Column:
    """All leftmost matches of ``pattern`` that don't overlap, in order.

    ``where`` is a cheap test that texts with a match pass. The matches and the text
    between them give the places: each match begins after all that was before it.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    found = F.aggregate(pairs, begin, step, lambda s: s["found"])
    test = F.regexp_like(text, pattern) if where is None else where
    return F.when(test, found).otherwise(F.array().cast(SPAN))


def merged(*spans: Column) -> Column:
    """Spans of several kinds by start, then by rank."""
    return F.sort_array(F.concat(*spans))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        more = F.concat(state["parts"], F.array(before, F.concat(F.lit("<"), s["kind"], F.lit(">"))))
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), more.alias("parts"))).otherwise(state)

    end = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, end)).otherwise(text)
