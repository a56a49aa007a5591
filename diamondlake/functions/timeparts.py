"""Time helpers that do not depend on the session time zone.

Instants are stored as timestamps (UTC). Calendar parts in UTC are computed
from epoch arithmetic, so a job gives the same dates and hours whatever
``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / _SECONDS_PER_DAY).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "MM")


def utc_hour(ts) -> Column:
    """UTC hour (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def parse_utc(text, formats: list[str]) -> Column:
    """Read text as an instant in UTC, trying each pattern in turn; unreadable gives null.

    Patterns without a zone are read as UTC by appending an explicit offset,
    so the session time zone never changes the result.
    """
    s = _c(text)
    tries = []
    for fmt in formats:
        if fmt.endswith("X") or fmt.endswith("Z") or "'Z'" in fmt:
            tries.append(F.try_to_timestamp(s, F.lit(fmt)))
        else:
            tries.append(F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit(fmt + " Z")))
    return F.coalesce(*tries)


def epoch_ms_to_ts(c) -> Column:
    return F.timestamp_millis(_c(c))
