"""Editing texts at given stretches of characters, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An array grows by copying, so long ones are put together from short ones.
_BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, however often ``use`` repeats it for elements of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def running(items: Column, state: Column, after: Callable[[Column, Column], Column],
            result: Callable[[Column, Column], Column], kind: str) -> Column:
    """``result(state, item)`` of type ``kind`` for each item, the state being what ``after`` made of the items before."""
    none = F.array().cast(f"array<{kind}>")

    def add(done: Column, item: Column) -> Column:
        return F.struct(after(done["state"], item).alias("state"),
                        F.array_append(done["results"], result(done["state"], item)).alias("results"))

    def over(items: Column) -> Column:
        def block(done: Column, i: Column) -> Column:
            part = F.aggregate(F.slice(items, i * _BLOCK + 1, F.lit(_BLOCK)), F.struct(done["state"].alias("state"), none.alias("results")), add)
            return bound(part, lambda p: F.struct(p["state"].alias("state"), F.array_append(done["blocks"], p["results"]).alias("blocks")))

        first = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("blocks"))
        blocks = F.sequence(F.lit(0), (F.size(items) / _BLOCK).cast("int"))
        return F.flatten(F.aggregate(blocks, first, block, lambda done: done["blocks"]))

    return bound(items, over)


def located(text: Column, pattern: str, before: int = 0) -> Column:
    """Every match of ``pattern``, in order, as a struct.

    ``start`` and ``end`` count characters, the end exclusive; ``text`` is the
    match and ``before`` up to that many characters between the last match and this one.
    """
    def step(hit: Column, gap: Column) -> Column:
        return F.struct(hit.alias("text"), F.length(gap).alias("gap"), F.length(hit).alias("size"),
                        (F.right(gap, F.lit(before)) if before else F.lit("")).alias("before"))

    def span(at: Column, one: Column) -> Column:
        start = at + one["gap"]
        return F.struct(start.alias("start"), (start + one["size"]).alias("end"), one["text"].alias("text"), one["before"].alias("before"))

    gaps = F.split(text, pattern, -1)
    steps = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                  lambda hits: F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), step))
    return running(steps, F.lit(0), lambda at, one: at + one["gap"] + one["size"], span,
                   "struct<start:int,end:int,text:string,before:string>")


def apart(spans: Column) -> Column:
    """Sorted ``spans`` with overlapping ones joined; each keeps the ``kind`` of its first."""
    # A span that starts before the furthest end so far belongs to the one before.
    reached = running(spans, F.lit(0), lambda end, s: F.greatest(end, s["end"]), lambda end, s: F.struct(
        s["start"].alias("start"), end.alias("reached"), s["kind"].alias("kind")), "struct<start:int,reached:int,kind:string>")
    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    return bound(F.filter(reached, lambda s: s["start"] >= s["reached"]), lambda firsts: F.transform(firsts, lambda s, i: F.struct(
        s["start"].alias("start"), F.coalesce(F.get(firsts, i + 1)["reached"], last).alias("end"), s["kind"].alias("kind"))))


def replace_spans(text: Column, spans: Column, replacement: str | None = None) -> Column:
    """``text`` with each span replaced.

    ``spans`` is an array of structs with ``start`` and ``end`` (characters from
    0, end exclusive), in order and without overlaps.  ``replacement`` is the
    text to put there; if None, each span's own field ``replacement``.
    """
    def edited(spans: Column) -> Column:
        def end_before(i: Column) -> Column:
            return F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))

        def block(number: Column) -> Column:
            first = number * _BLOCK
            own = F.slice(spans, first + 1, F.lit(_BLOCK))
            at = end_before(first)
            # Finding a character takes as long as the text before it, so a block's part is cut out first.
            part = F.substring(text, at + 1, end_before(F.least(first + _BLOCK, F.size(spans))) - at)

            def piece(part: Column, span: Column, i: Column) -> Column:
                before = end_before(first + i)
                put = span["replacement"] if replacement is None else F.lit(replacement)
                return F.concat(F.substring(part, before - at + 1, span["start"] - before), put)

            return bound(part, lambda p: F.array_join(F.transform(own, lambda span, i: piece(p, span, i)), ""))

        blocks = F.transform(F.sequence(F.lit(0), ((F.size(spans) - 1) / _BLOCK).cast("int")), block)
        rest = F.substring(text, F.element_at(spans, -1)["end"] + 1, F.length(text))
        return F.when(F.size(spans) > 0, F.concat(F.array_join(blocks, ""), rest)).otherwise(text)

    return bound(spans, edited)
