"""Date expressions that do not depend on the session time zone.

Source timestamps are instants. Every job compares their UTC calendar date,
whatever ``spark.sql.session.timeZone`` says, so the date is computed from the
microseconds since the epoch with integer arithmetic (exact, and kept inside
whole-stage codegen).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(col) -> Column:
    """UTC calendar date of a timestamp column; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def today_utc() -> _dt.date:
    """The run date used when a job is given no ``as_of``."""
    return _dt.datetime.now(_dt.timezone.utc).date()


def month_end(col) -> Column:
    return F.last_day(F.col(col) if isinstance(col, str) else col)


def quarter_end(col) -> Column:
    """Last day of the calendar quarter holding the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.last_day(F.add_months(F.trunc(c, "quarter"), 2))
