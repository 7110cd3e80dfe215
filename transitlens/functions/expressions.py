"""Column expressions shared by the reports.

All are native Spark expressions: they run inside whole-stage code generation
and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.functions.calendar import PEAK_PERIODS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def peak_class(period: Column | str) -> Column:
    """'Peak' for AM and PM Peak; anything else, null included, is 'Off Peak'."""
    return F.when(_col(period).isin(list(PEAK_PERIODS)), F.lit("Peak")).otherwise(
        F.lit("Off Peak")
    )


def clock_hour(ts: Column | str) -> Column:
    """Hour 0-23 of a wall-clock (time-zone free) timestamp."""
    return F.hour(_col(ts))


def hh24(ts: Column | str) -> Column:
    """Two-digit clock hour '00'..'23' of a wall-clock timestamp."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def as_key(c: Column | str) -> Column:
    """A station or route key as text, so keys of different kinds share a column."""
    return _col(c).cast("string")


def rounded_ratio(n: Column | str, d: Column | str, places: int = 2) -> Column:
    """``n / d`` rounded half up (away from zero) to ``places`` decimals, exactly.

    Both inputs are integers. The quotient is formed with integer arithmetic
    only, so a tie such as 57/200 = 0.285 always rounds up, which floating
    point division followed by rounding does not guarantee. Null when ``d`` is
    zero or null, or ``n`` is null.
    """
    n, d = _col(n).cast("long"), _col(d).cast("long")
    scale = 10**places
    num = F.abs(n) * (2 * scale) + F.abs(d)
    den = F.abs(d) * 2
    units = (num - F.pmod(num, den)) / den
    sign = F.when((n < 0) != (d < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(d != 0, sign * units / F.lit(float(scale)))


def ratio(n: Column | str, d: Column | str) -> Column:
    """Unrounded ``n / d`` as a double; null when ``d`` is zero or null."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double"))


def slice_text(s: Column | str, pos: Column | int, length: Column | int) -> Column:
    """1-based substring; a length below 1 gives null rather than an empty string."""
    pos = pos if isinstance(pos, Column) else F.lit(pos)
    length = length if isinstance(length, Column) else F.lit(length)
    return F.when(length >= 1, F.substr(_col(s), pos, length))


def position_of(s: Column | str, sub: str) -> Column:
    """1-based position of the first ``sub`` in ``s``; 0 when absent."""
    return F.instr(_col(s), sub)


def text_length(s: Column | str) -> Column:
    return F.length(_col(s))


# Route-code recovery from a free-text route description. The rules are tried
# in order and the first whose pattern matches decides, even when its piece is
# null. Patterns are case-sensitive prefixes or substrings.
ROUTE_RULES = (
    (1, "starts with '#'", "characters 2 up to just before the first '-'"),
    (2, "starts with 'Route #'", "characters 8 up to just before the first '-'"),
    (3, "starts with 'Route '", "from the first space to the end, space included"),
    (4, "contains ':'", "everything before the first ':'"),
    (5, "contains '-'", "everything before the first '-'"),
)


def _rule_matches(desc: Column) -> list[tuple[int, Column, Column]]:
    dash = position_of(desc, "-")
    space = position_of(desc, " ")
    colon = position_of(desc, ":")
    return [
        (1, desc.startswith("#"), slice_text(desc, 2, dash - 2)),
        (2, desc.startswith("Route #"), slice_text(desc, 8, dash - 8)),
        (3, desc.startswith("Route "), slice_text(desc, space, text_length(desc) - space + 1)),
        (4, desc.contains(":"), slice_text(desc, 1, colon - 1)),
        (5, desc.contains("-"), slice_text(desc, 1, dash - 1)),
    ]


def route_from_description(desc: Column | str) -> Column:
    """The route code a description yields by the recovery rules, untrimmed."""
    desc = _col(desc)
    expr = None
    for _, matches, piece in _rule_matches(desc):
        expr = F.when(matches, piece) if expr is None else expr.when(matches, piece)
    return expr


def recover_route_code(
    code: Column | str, desc: Column | str, *, trim: bool = False
) -> Column:
    """The given route code, or when it is null the one recovered from the description.

    Nothing is trimmed unless ``trim`` is set: 'Route 70' recovers ' 70'.
    """
    recovered = route_from_description(desc)
    if trim:
        recovered = F.trim(recovered)
    return F.coalesce(_col(code), recovered)


def recovery_rule(code: Column | str, desc: Column | str) -> Column:
    """Which rule decides a row's code: 0 when the code is given, 1-5 for the
    first matching description rule, 6 when none matches; null when both the
    code and the description are null."""
    code, desc = _col(code), _col(desc)
    expr = F.when(code.isNotNull(), F.lit(0))
    for number, matches, _ in _rule_matches(desc):
        expr = expr.when(matches, F.lit(number))
    return expr.when(desc.isNotNull(), F.lit(6))
