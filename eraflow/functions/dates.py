"""Column expressions for the text dates and blank values of delivered records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layout of the clinical exports, used for reading and for writing eras.
DATE_FORMAT = "yyyyMMdd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Parse a text date that is exactly how ``fmt`` writes a real day.

    Anything else (padding, other separators, letters, impossible days such as
    "20100230") gives NULL; the text is not trimmed first.
    """
    c = _col(text)
    if fmt == DATE_FORMAT:
        return F.when(c.rlike(r"\A[0-9]{8}\z"), F.try_to_date(c, fmt))
    day = F.try_to_date(c, fmt)
    return F.when(F.date_format(day, fmt) == c, day)


def blank_to_null(text: str | Column) -> Column:
    """Empty text becomes NULL; any other text, white space included, is kept."""
    c = _col(text)
    return F.when(c != F.lit(""), c)


def condition_end(start: Column, end: Column) -> Column:
    """A missing condition end date becomes the day after the start."""
    return F.coalesce(end, F.date_add(start, 1))


def exposure_end(start: Column, end: Column, days_supply: Column) -> Column:
    """End of an exposure: the given end, else start plus the days supply, else
    the day after the start. A supply of 0 gives a zero-length exposure."""
    return F.coalesce(end, F.date_add(start, days_supply), F.date_add(start, 1))


def exposure_end_source(end_text: Column, days_supply: Column) -> Column:
    """Label of the rule that produced :func:`exposure_end`."""
    return (
        F.when(end_text.isNotNull(), F.lit("given"))
        .when(days_supply.isNotNull(), F.lit("supply"))
        .otherwise(F.lit("default"))
    )


def format_date(d: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Render a date in the export layout."""
    return F.date_format(_col(d), fmt)
