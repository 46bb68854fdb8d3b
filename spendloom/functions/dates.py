"""Date expressions evaluated in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(timedelta(days=1) // MICROSECOND)
    return F.date_from_unix_date(
        ((epoch_micros - F.pmod(epoch_micros, micros_per_day)) / micros_per_day).cast(
            "int"
        )
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as an index that increases by one each month."""
    date = utc_date(timestamp)
    return F.year(date) * 12 + F.month(date) - 1


def last_day_of(month_index: Column) -> Column:
    """Return the last date of the month for an index from :func:`utc_month`."""
    return F.last_day(
        F.make_date((month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1))
    )
