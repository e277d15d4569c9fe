"""Date parsing for text dates exported in several layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits other than 0000: there is no year zero in the calendar.
_YEAR = r"([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])"
# Accepted layouts, tried in this order; the first that parses wins. Each is paired with the
# exact shape it must have, so padding, one-digit fields and two-digit years never parse.
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    ("yyyy-MM-dd", rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}$"),
    ("dd/MM/yyyy", rf"^[0-9]{{2}}/[0-9]{{2}}/{_YEAR}$"),
    ("dd-MM-yyyy", rf"^[0-9]{{2}}-[0-9]{{2}}-{_YEAR}$"),
    ("yyyy/MM/dd", rf"^{_YEAR}/[0-9]{{2}}/[0-9]{{2}}$"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_one(c: Column, layout: str, shape: str) -> Column:
    # try_to_date gives null instead of raising under ANSI mode; the shape guard makes the
    # accepted text exact (four-digit year, two-digit month and day, nothing around it).
    return F.when(c.rlike(shape), F.try_to_date(c, layout))


def parse_date(c: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """Parse untrimmed text as a date under the first matching layout, else null.

    Day comes before month in the ``dd`` layouts, so ``09/01/1973`` is 9 January. Impossible
    calendar dates (``31/02/1990``, ``00/00/0000``) give null. Each layout is guarded by a
    precompiled shape test, so at most one parse runs per value; this measured faster than
    rewriting the text to one layout first.
    """
    c = _col(c)
    return F.coalesce(*[_parse_one(c, layout, shape) for layout, shape in layouts])


def date_layout(c: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """Name the layout a raw date value uses: ``null``, ``blank``, a layout pattern, or ``invalid``."""
    c = _col(c)
    blank = F.upper(F.trim(c)).isin("", "NULL")
    expr = F.when(c.isNull(), F.lit("null")).when(blank, F.lit("blank"))
    for layout, shape in layouts:
        expr = expr.when(_parse_one(c, layout, shape).isNotNull(), F.lit(layout))
    return expr.otherwise(F.lit("invalid"))


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Whole years completed from ``start`` to ``end`` (negative when ``end`` precedes ``start``, null without either).

    A 29 February birthday is reached on 1 March in non-leap years: the anniversary is
    ``start + n years`` computed as calendar arithmetic, so it never lands on a missing day.
    """
    start, end = _col(start), _col(end)
    years = F.year(end) - F.year(start)
    # Compare (month, day) pairs: the anniversary in the end year has not come yet when the
    # end's month-day precedes the start's month-day. A 29 Feb start compares as 02-29, so
    # on 28 Feb of a non-leap year it is not yet reached and on 1 March it is.
    end_md = F.month(end) * 100 + F.dayofmonth(end)
    start_md = F.month(start) * 100 + F.dayofmonth(start)
    forward = years - F.when(end_md < start_md, 1).otherwise(0)
    backward = years + F.when(end_md > start_md, 1).otherwise(0)
    return F.when(end >= start, forward).when(end < start, F.least(backward, F.lit(-1))).cast("int")
