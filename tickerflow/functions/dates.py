"""Parsing date text from providers into zone-less timestamps and dates.

Providers send dates as 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS'. A plain cast would
also accept other shapes ('2024-01', '2024-01-02T03:04'), so each parser first
checks the exact shape and then converts with a cast that returns NULL on an
impossible date. Strict parsers raise on bad text; lenient ones give NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(text: Column, parsed: Column, what: str) -> Column:
    """``parsed``, raising where the text is present but did not parse."""
    failure = F.raise_error(F.concat(F.lit(f"not a {what}: '"), text, F.lit("'")))
    return F.when(text.isNotNull(), F.coalesce(parsed, failure))


def report_timestamp(c: Column | str, lenient: bool = False) -> Column:
    """Report date text as ``timestamp_ntz``: a bare date gives midnight.

    NULL stays NULL. Text in neither shape, or naming an impossible date, raises
    unless ``lenient`` is set, in which case it gives NULL.
    """
    text = _col(c)
    parsed = F.when(
        text.rlike(DATE_SHAPE) | text.rlike(DATETIME_SHAPE), text.try_cast("timestamp_ntz")
    )
    return parsed if lenient else _strict(text, parsed, "report date")


def text_date(c: Column | str, lenient: bool = False) -> Column:
    """'YYYY-MM-DD' text as a ``date``; other text raises unless ``lenient``."""
    text = _col(c)
    parsed = F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))
    return parsed if lenient else _strict(text, parsed, "date")


def midnight_timestamp(c: Column | str, lenient: bool = False) -> Column:
    """'YYYY-MM-DD' text as a zone-less timestamp at 00:00:00.

    This is the key that lets daily prices join report timestamps exactly.
    """
    return text_date(c, lenient).cast("timestamp_ntz")


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal.

    ``F.lit`` of a Python datetime makes a session-time-zone timestamp, whose
    comparison with a zone-less column shifts by the zone offset; going through
    ISO text keeps the wall-clock value exact in any zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    """A date literal, independent of the session and machine time zones."""
    return F.lit(value.isoformat()).cast("date")
