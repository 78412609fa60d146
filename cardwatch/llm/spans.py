"""Places of a pattern in a text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A private-use character; where a text has it, its neighbour stands in while the text is searched.
_MARK, _OTHER = "\ue000", "\ue001"
_FOUND = "struct<start:int,end:int,found:string,before:string>"
# Characters before a match that are given with it.
CONTEXT = 40
# Items whose results are gathered before they are joined to the others.
_BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it occurs."""
    return F.get(F.transform(F.array(value), use), 0)


def scan(items: Column, begin: Column, step: Callable, emit: Callable, kind: str) -> Column:
    """Go through an array with a state: ``state``, the last one, and ``out``, what ``emit`` gave for each item.

    ``step(state, item)`` is the next state and ``emit(state, item)`` the
    item's result of type ``kind``, from the state before it.  Adding to an
    array copies it, so results are gathered in blocks: long arrays then cost
    little more for each item than short ones.
    """

    def add(done: Column, item: Column) -> Column:
        out = F.concat(done["out"], F.array(emit(done["state"], item).cast(kind)))
        return F.struct(step(done["state"], item).alias("state"), out.alias("out"))

    def run(items: Column) -> Column:
        def block(done: Column, first: Column) -> Column:
            start = F.struct(done["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
            joined = lambda own: F.struct(own["state"].alias("state"), F.concat(done["out"], F.array(own["out"])).alias("out"))
            return F.aggregate(F.slice(items, first, _BLOCK), start, add, joined)

        start = F.struct(begin.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK))
        return F.aggregate(firsts, start, block, lambda done: F.struct(done["state"].alias("state"), F.flatten(done["out"]).alias("out")))

    return bound(items, run)


def find_all(text: Column, pattern: Column | str) -> Column:
    """All matches from left to right, not overlapping: ``start`` and ``end`` in characters, ``found`` and ``before``.

    The matches are put between marks, at which the text is split; the
    lengths of the parts give the places.  ``before`` has the 40 characters
    ahead of the match.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_OTHER)), pattern, F.lit(f"{_MARK}$0{_MARK}"))
    begin = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"))

    def step(state: Column, part: Column) -> Column:
        before = F.right(F.concat(state["before"], F.right(part, F.lit(CONTEXT))), F.lit(CONTEXT))
        return F.struct((state["at"] + F.length(part)).alias("at"), (~state["inside"]).alias("inside"), before.alias("before"))

    def span(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        found = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("found"), state["before"].alias("before"))
        return F.when(state["inside"], found)

    return F.filter(scan(F.split(marked, _MARK), begin, step, span, _FOUND)["out"], lambda found: found.isNotNull())


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span (``start``, ``end``, ``kind``; ordered by start) replaced by its kind, as in ``[email]``.

    Spans that overlap become one, named by the first.  A part of the text is
    found by counting its characters from the start, so each block of spans
    first cuts out the part of the text that it lies in.
    """
    piece = "struct<from:int,start:int,kind:string>"
    step = lambda at, span: F.greatest(at, span["end"])
    gap = lambda at, span: F.when(
        span["start"] >= at, F.struct(at.alias("from"), span["start"].alias("start"), span["kind"].alias("kind"))
    )

    def rebuilt(scanned: Column) -> Column:
        def block(own: Column) -> Column:
            begin = F.get(own, 0)["from"]
            near = F.substr(text, begin + 1, F.element_at(own, -1)["start"] - begin)
            put = lambda near: F.array_join(
                F.transform(
                    own,
                    lambda p: F.concat(F.substr(near, p["from"] - begin + 1, p["start"] - p["from"]), F.lit("["), p["kind"], F.lit("]")),
                ),
                "",
            )
            return bound(near, put)

        pieces = F.filter(scanned["out"], lambda p: p.isNotNull())
        firsts = lambda pieces: F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), F.lit(_BLOCK))
        blocks = bound(pieces, lambda pieces: F.transform(firsts(pieces), lambda first: F.slice(pieces, first, _BLOCK)))
        rest = F.substr(text, scanned["state"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks, block), ""), rest)

    return bound(scan(spans, F.lit(0), step, gap, piece), rebuilt)
