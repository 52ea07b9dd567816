"""Time expressions in the carrier's business zone (fixed UTC-3).

Event times are instants (``TimestampType``); business dates are local dates.  These
expressions never depend on the session time zone: local dates come from epoch seconds,
and local texts are parsed with an explicit offset appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlake import LOCAL_OFFSET, LOCAL_OFFSET_SECONDS
from freightlake.functions.text import col_

DAY_SECONDS = 86400


def local_date(ts) -> Column:
    """Local (UTC-3) calendar date of an instant."""
    secs = F.unix_seconds(col_(ts)) + F.lit(LOCAL_OFFSET_SECONDS)
    return F.date_from_unix_date(F.floor(secs / DAY_SECONDS).cast("int"))


def on_local_dates(ts, start: dt.date, end: dt.date) -> Column:
    """Whether an instant falls on the local dates ``start..end``.

    Both bounds are constants compared with the instant itself, so Parquet can skip row
    groups outside them; a comparison of ``local_date`` reads everything.
    """
    midnight = dt.datetime.combine(start, dt.time(), dt.timezone(dt.timedelta(seconds=LOCAL_OFFSET_SECONDS)))
    after = midnight + (end - start) + dt.timedelta(days=1)
    return (col_(ts) >= F.lit(midnight)) & (col_(ts) < F.lit(after))


def local_time_of_day(ts) -> Column:
    """Local HH:mm:ss of an instant."""
    secs = F.pmod(F.unix_seconds(col_(ts)) + F.lit(LOCAL_OFFSET_SECONDS), F.lit(DAY_SECONDS))
    return F.when(
        col_(ts).isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            (secs / 3600).cast("int"),
            ((secs % 3600) / 60).cast("int"),
            (secs % 60).cast("int"),
        ),
    )


def parse_local(text, pattern: str) -> Column:
    """Parse a zoneless local text with ``pattern`` as UTC-3 wall time; failure is NULL."""
    t = F.trim(col_(text))
    return F.try_to_timestamp(F.concat(t, F.lit(" " + LOCAL_OFFSET)), F.lit(pattern + " XXX"))


def parse_iso_offset(text) -> Column:
    """Parse ISO-8601 text that carries an offset or Z; failure is NULL."""
    t = F.trim(col_(text))
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def date_local_start(d) -> Column:
    """Instant of local midnight starting a date."""
    return F.timestamp_seconds(
        F.unix_date(col_(d)).cast("long") * DAY_SECONDS - F.lit(LOCAL_OFFSET_SECONDS)
    )


def date_local_end(d) -> Column:
    """Instant of 23:59:59.999 local time on a date."""
    return F.timestamp_micros(
        (F.unix_date(col_(d)).cast("long") * DAY_SECONDS - F.lit(LOCAL_OFFSET_SECONDS) + DAY_SECONDS) * 1_000_000
        - 1000
    )


def first_of_month(d) -> Column:
    return F.trunc(col_(d), "month")


def micros(ts) -> Column:
    """Instant as epoch microseconds (NULL stays NULL); handy for ordering keys."""
    return F.unix_micros(col_(ts))


def ntz_micros(c) -> Column:
    """A zoneless timestamp as microseconds since 1970-01-01 00:00 (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_(c))


def micros_to_ntz(c) -> Column:
    return F.timestamp_add("MICROSECOND", col_(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
