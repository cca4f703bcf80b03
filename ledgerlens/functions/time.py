"""UTC calendar buckets of Unix seconds.

The bucket is computed from the day number ``floor(seconds / 86400)``, so it
does not depend on the session time zone, and a NULL time gives a NULL
bucket.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600
MONTH_FORMAT = "yyyy.MM"
DAY_FORMAT = "yyyy-MM-dd"
# Text form of a contract's creation time in the export.
CREATION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day_number(ts) -> Column:
    """Days since 1970-01-01 (UTC) of Unix seconds."""
    return F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("int")


def epoch_date(ts) -> Column:
    """UTC calendar date of Unix seconds."""
    return F.date_from_unix_date(epoch_day_number(ts))


def epoch_month(ts) -> Column:
    """UTC month of Unix seconds as text such as ``2016.03``."""
    return F.date_format(epoch_date(ts), MONTH_FORMAT)


def epoch_day(ts) -> Column:
    """UTC day of Unix seconds as text such as ``2016-03-08``."""
    return F.date_format(epoch_date(ts), DAY_FORMAT)


def epoch_year(ts) -> Column:
    return F.year(epoch_date(ts))


def epoch_weekday(ts) -> Column:
    """ISO weekday of Unix seconds in UTC: 1 is Monday, 7 is Sunday."""
    return (F.weekday(epoch_date(ts)) + F.lit(1)).cast("int")


def epoch_hour(ts) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.floor(F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def day_bound(day: str) -> int:
    """Unix seconds of the UTC midnight that starts ``day`` (``yyyy-MM-dd``)."""
    d = _dt.date.fromisoformat(day)
    return (d - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def instant(text: str) -> int:
    """Unix seconds of a UTC instant written ``yyyy-MM-dd HH:mm:ss``."""
    t = _dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=_dt.timezone.utc)
    return int(t.timestamp())


def date_bound_seconds(text) -> Column:
    """Unix seconds of the UTC midnight that starts a ``yyyy-MM-dd`` text."""
    return F.unix_date(F.to_date(_col(text), DAY_FORMAT)).cast("long") * F.lit(SECONDS_PER_DAY)


def creation_month(text) -> Column:
    """Month ``yyyy.MM`` of a creation time text ``yyyy-MM-dd HH:mm:ss UTC``.

    NULL when the text does not parse.  The month is read from the text
    itself once it parses, so the session time zone plays no part.
    """
    c = _col(text)
    parsed = F.try_to_timestamp(c, F.lit(CREATION_TIME_FORMAT))
    return F.when(parsed.isNotNull(),
                  F.concat(F.substring(c, 1, 4), F.lit("."), F.substring(c, 6, 2)))
