"""Spans of a text that match a pattern, with positions in characters, as column expressions.

Matches are the leftmost, non-overlapping ones of a regular expression.  The text is cut at
them, and positions are running sums of the pieces' lengths.  Everything stays in Spark's own
functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN, _CLOSE, _OTHER = "\x01", "\x02", "\x03"
_BLOCK = 64
_CONTEXT = 40

SPAN = "struct<kind:string,start:long,end:long,text:string,before:string,after:string>"


@dataclass(frozen=True)
class Pattern:
    """A kind of span: a regular expression, and text that every match contains, to skip other texts."""
    kind: str
    regex: str
    contains: str = ""


def markable(text: str | Column) -> Column:
    """The text, a missing one empty, without the two characters that mark matches."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), _OPEN + _CLOSE, _OTHER * 2)


def cut(text: Column, pattern: Pattern) -> Column:
    """The text cut at the matches: every second piece is one; null where there is none."""
    marked = F.regexp_replace(text, F.lit(pattern.regex), F.lit(f"{_OPEN}$0{_CLOSE}"))
    pieces = F.split(marked, f"[{_OPEN}{_CLOSE}]")
    return F.when(F.contains(text, F.lit(pattern.contains)), pieces) if pattern.contains else pieces


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, length: total + length)


def offsets(pieces: Column) -> Column:
    """Where each piece starts: whole blocks of pieces before it, then the pieces of its block."""
    lengths = F.transform(pieces, lambda piece: F.length(piece).cast("long"))
    last_block = F.floor((F.size(pieces) - 1) / _BLOCK).cast("int")
    sums = F.transform(F.sequence(F.lit(0), last_block),
                       lambda block: _total(F.slice(lengths, block * _BLOCK + 1, F.lit(_BLOCK))))
    starts = F.transform(sums, lambda _, block: _total(F.slice(sums, F.lit(1), block)))
    return F.transform(lengths, lambda _, i: starts[F.floor(i / _BLOCK).cast("int")] + _total(
        F.slice(lengths, F.floor(i / _BLOCK).cast("int") * _BLOCK + 1, i % _BLOCK)))


def matches(pieces: Column, starts: Column, kind: str) -> Column:
    """The matches among the pieces of a text as an array of spans; empty where there is none."""
    def span(piece: Column, i: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), starts[i].alias("start"),
                        (starts[i] + F.length(piece)).alias("end"), piece.alias("text"),
                        F.when(i % 2 == 1, F.right(pieces[i - 1], F.lit(_CONTEXT))).alias("before"),
                        F.when(i % 2 == 1, F.left(pieces[i + 1], F.lit(1))).alias("after"))

    found = F.filter(F.transform(pieces, span), lambda _, i: i % 2 == 1)
    return F.coalesce(found, F.array().cast(f"array<{SPAN}>"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
