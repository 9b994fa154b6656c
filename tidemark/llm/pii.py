"""Finds personal data in texts: patterns propose spans, checksums confirm them, nearby words raise their score.

Kinds with a strict form (``email``, ``ip``, ``card``, ``phone``) are always
reported once they pass their test. Looser kinds (``iban``, ``ssn``,
``local_phone``) are reported only when their checksum or a word close before
them lifts the score to ``min_score``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.text import let

MARK = "\x01"  # stands around proposed spans; the same character in a text is read as \x02
CONTEXT = 40  # characters before a span that are searched for context words


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a text pass the Luhn test: every second one from the right is doubled."""
    digits = F.split(F.reverse(_digits(value)), "")

    def weighed(digit: Column, at: Column) -> Column:
        doubled = digit.cast("int") * F.when(at % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.filter(digits, lambda d: d != ""), weighed), F.lit(0), lambda a, b: a + b) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number passes the mod-97 test: its first four characters move to the end, letters count from 10."""
    plain = F.upper(F.regexp_replace(value, "[^0-9A-Za-z]", ""))
    moved = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        letter = code >= 65
        return (rest * F.when(letter, 100).otherwise(10) + F.when(letter, code - 55).otherwise(code - 48)) % 97

    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), step) == 1


def _n_digits(value: Column, least: int, most: int) -> Column:
    return F.length(_digits(value)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` is a regular expression without capturing groups whose quantifiers
    never give back what they took, so long runs cost linear time. ``hint`` is a
    fixed text without which nothing can match.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    hint: str | None = None


BASE_KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda s: F.lit(True),
        0.9,
        "mail|contact|write",
        "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda s: s.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
        0.6,
        "ip|host|server|address",
        ".",
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda s: _n_digits(s, 16, 19) & passes_luhn(s), 0.8, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: _n_digits(s, 8, 15), 0.7, "phone|tel|call|mobile", "+"),
)

MORE_KINDS = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+\b", passes_mod97, 0.9, "iban|account|bank"),
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", lambda s: ~s.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security"),
    Kind("local_phone", r"\b\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}\b", lambda s: F.lit(True), 0.3, "phone|tel|call|mobile"),
)


def _spans_of(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind with start, end and score, in order of start."""
    parts = F.split(F.regexp_replace(text, f"({kind.pattern})", f"{MARK}$1{MARK}"), MARK)
    empty = F.array().cast("array<struct<order:int,start:bigint,end:bigint,kind:string,score:double>>")

    def locate(parts: Column) -> Column:
        # Pieces alternate between plain text and proposals; running lengths give the offsets.
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("starts"))
        add = lambda so_far, part: F.struct(
            (so_far["at"] + F.length(part)).alias("at"), F.concat(so_far["starts"], F.array(so_far["at"])).alias("starts")
        )

        def span(part: Column, begin: Column) -> Column:
            before = F.lower(F.substring(text, F.greatest(begin - CONTEXT + 1, F.lit(1)).cast("int"), F.least(begin, F.lit(CONTEXT)).cast("int")))
            score = F.least(F.lit(kind.score) + F.when(before.rlike(kind.context), 0.3).otherwise(0.0), F.lit(1.0))
            return F.struct(
                F.lit(order).alias("order"),
                begin.alias("start"),
                (begin + F.length(part)).alias("end"),
                F.lit(kind.name).alias("kind"),
                score.alias("score"),
            )

        found = lambda starts: F.transform(
            F.filter(
                F.transform(parts, lambda part, i: F.struct(part.alias("part"), F.get(starts, i).alias("begin"), i.alias("i"))),
                lambda x: (x["i"] % 2 == 1) & kind.confirmed(x["part"]),
            ),
            lambda x: span(x["part"], x["begin"]),
        )
        return let(F.aggregate(parts, start, add, lambda so_far: so_far["starts"]), found)

    located = let(parts, lambda p: F.when(F.size(p) > 1, locate(p)).otherwise(empty))
    return F.when(F.contains(text, F.lit(kind.hint)), located).otherwise(empty) if kind.hint else located


def find_spans(text: Column, min_score: float = 0.5) -> Column:
    """All personal data in a text as an array of ``order, start, end, kind, score``.

    Offsets count code points; the end is exclusive. Spans are sorted by kind in
    the order of ``BASE_KINDS`` and ``MORE_KINDS``, then by start. Spans of one
    kind never overlap, those of different kinds may. Null and empty texts have none.
    """
    safe = F.translate(F.coalesce(text, F.lit("")), MARK, "\x02")

    def search(text: Column) -> Column:
        base = [_spans_of(text, kind, i) for i, kind in enumerate(BASE_KINDS)]
        more = [
            F.filter(_spans_of(text, kind, i), lambda s: s["score"] >= min_score)
            for i, kind in enumerate(MORE_KINDS, len(BASE_KINDS))
        ]
        return F.concat(*base, *more)

    return let(safe, search)


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
