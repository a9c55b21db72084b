"""Column expressions on whole texts that built-in functions lack, made of built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Blank, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = " \t\n\x0b\x0c\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a missing text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \x09-\x0D]+"))


def runs(tokens: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` array elements; none if there are fewer."""

    def hashed(single: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(single) - size)
        return F.transform(places, lambda i: F.xxhash64(*[F.get(single, i + k) for k in range(size)]))

    return F.when(F.size(tokens) < size, F.array().cast("array<bigint>")).otherwise(
        bind(F.transform(tokens, lambda word: F.xxhash64(word)), hashed)
    )


def spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost matches of a Java regular expression that don't overlap.

    Gives an array of ``start, end, value``: places in code points, the end exclusive,
    and the text of a group.  Built-in functions return only the matched texts, so each
    match is taken with the gap before it, and the lengths are added up.
    """
    # The end of the text counts as a last, empty match; else the search for one would
    # start anew at every character after the last true match.
    with_gap = rf"(?s)(.*?)(?:({pattern})|\z)"
    part = lambda group: F.regexp_extract_all(text, F.lit(with_gap), F.lit(group))
    parts = F.arrays_zip(part(1).alias("gap"), part(2).alias("hit"), part(value_group + 2).alias("value"))
    span = "struct<start:int,end:int,value:string>"
    none = F.array().cast(f"array<{span}>")

    def add(found: Column, x: Column) -> Column:
        start = found["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        new = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")).cast(span)
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(new)).alias("spans")).cast(f"struct<at:int,spans:array<{span}>>")

    initial = F.struct(F.lit(0).alias("at"), none.alias("spans")).cast(f"struct<at:int,spans:array<{span}>>")
    return F.when(text.rlike(pattern), F.filter(F.aggregate(parts, initial, add, lambda found: found["spans"]), lambda s: s["end"] > s["start"])).otherwise(none)


def listed(found: Column) -> Column:
    """Spans with a ``kind`` as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
