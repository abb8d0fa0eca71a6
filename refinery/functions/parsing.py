"""Parsing of delivered text and UTC calendar arithmetic, as built-in Spark expressions.

All functions return :class:`pyspark.sql.Column` expressions, so they stay inside whole-stage
codegen. Results never depend on ``spark.sql.session.timeZone``: times in the feeds are zone-less
text meant as UTC, and calendar days and hours are UTC days and hours.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a time: yyyy-MM-dd HH:mm:ss, blank or T between date and time,
# optional fraction digits.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"

# Text accepted as a number: an optionally signed plain decimal, no exponent, no grouping.
PLAIN_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: str | Column) -> Column:
    """Timestamp from text in ``TIMESTAMP_TEXT_PATTERN``, read as UTC; anything else is NULL.

    Impossible calendar dates (``2024-02-30``) are NULL too. Appending ``Z`` pins the zone, so the
    session time zone does not matter.
    """
    text = _as_column(c).cast("string")
    return F.when(
        text.rlike(TIMESTAMP_TEXT_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_plain_double(c: str | Column) -> Column:
    """Double from plain decimal text; junk such as ``n/a``, ``1,5``, ``<LOD`` or ``12.5.1`` is NULL."""
    text = _as_column(c).cast("string")
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_as_column(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_as_column(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def month_start(d: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_as_column(d), "month")



def utc_literal(moment: datetime | str) -> Column:
    """A timestamp literal for a ``datetime`` (naive values are taken as UTC) or ISO text."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = (moment - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
