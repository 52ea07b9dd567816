"""Business calendar and the roll-back to the latest business day.

The calendar is generated on the executors from a date range (``sequence`` + ``explode``);
Easter comes from the anonymous Gregorian computus as column arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightlake.functions.times import local_date

# Fixed national holidays as (month, day, first year it applies, name).
FIXED_HOLIDAYS = [
    (1, 1, None, "Confraternização Universal"),
    (4, 21, None, "Tiradentes"),
    (5, 1, None, "Dia do Trabalho"),
    (9, 7, None, "Independência do Brasil"),
    (10, 12, None, "Nossa Senhora Aparecida"),
    (11, 2, None, "Finados"),
    (11, 15, None, "Proclamação da República"),
    (11, 20, 2024, "Consciência Negra"),
    (12, 25, None, "Natal"),
]

# Movable days as (offset from Easter Sunday, national holiday?, name).  The optional days
# (Carnival, Corpus Christi) are not national holidays but are not business days either.
EASTER_DAYS = [
    (-2, True, "Sexta-feira Santa"),
    (-48, False, "Carnaval (segunda-feira)"),
    (-47, False, "Carnaval (terça-feira)"),
    (60, False, "Corpus Christi"),
]


def easter_sunday(year: Column) -> Column:
    """Easter Sunday of ``year`` (Gregorian), as a date column."""
    y = year
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = (h + l_ - 7 * m + 114) % 31 + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


CALENDAR_START = dt.date(2019, 12, 1)
CALENDAR_END = dt.date(2032, 12, 31)


def dim_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per date in ``start..end``: ISO parts, holiday and optional-day flags and
    ``business_day`` (false on weekends, holidays and optional days)."""
    return describe_days(spark.range(1).select(F.lit(start).alias("first"), F.lit(end).alias("last")))


def calendar_covering(table: DataFrame, *instants: str) -> DataFrame:
    """The calendar of all local dates that the ``instants`` columns of ``table`` hold, and of
    the month before them, so that every date has a business day at or before it."""
    bounds = [b for c in instants for b in (F.min(local_date(c)), F.max(local_date(c)))]
    span = table.agg(F.array_compact(F.array(*bounds)).alias("dates")).filter(F.size("dates") > 0)
    return describe_days(span.select(F.date_sub(F.array_min("dates"), 31).alias("first"), F.array_max("dates").alias("last")))


def describe_days(span: DataFrame) -> DataFrame:
    """The calendar rows of one (first, last) range."""
    days = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("date"))
    year = F.year("date")
    fixed = F.lit(False)
    for month, day, since, _name in FIXED_HOLIDAYS:
        hit = (F.month("date") == month) & (F.dayofmonth("date") == day)
        if since is not None:
            hit = hit & (year >= since)
        fixed = fixed | hit
    easter = easter_sunday(year)
    national_movable = F.lit(False)
    optional = F.lit(False)
    for offset, national, _name in EASTER_DAYS:
        hit = F.col("date") == F.date_add(easter, offset)
        if national:
            national_movable = national_movable | hit
        else:
            optional = optional | hit
    weekday = F.dayofweek("date")  # 1 = Sunday, 7 = Saturday
    return days.select(
        "date",
        year.alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("iso_week"),
        (((weekday + 5) % 7) + 1).alias("iso_weekday"),
        weekday.isin(1, 7).alias("weekend"),
        (fixed | national_movable).alias("national_holiday"),
        optional.alias("optional_day"),
        (~(weekday.isin(1, 7) | fixed | national_movable | optional)).alias("business_day"),
    )


def roll_back_to_business_day(df: DataFrame, date_col: str, calendar: DataFrame, out_col: str = "business_day") -> DataFrame:
    """Add ``out_col``: the latest business day on or before ``date_col``.

    The calendar is a bounded rule table (one row per day of its range), so the per-day
    mapping (date -> latest business day) is computed once and broadcast; the fact side
    is never shuffled for it.
    """
    w = calendar.select(
        "date",
        F.max(F.when(F.col("business_day"), F.col("date")))
        .over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias(out_col),
    )
    return df.join(F.broadcast(w), df[date_col] == w["date"], "left").drop(w["date"])
