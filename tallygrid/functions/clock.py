"""UTC hour and day bucketing based on epoch time, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

DEFAULT_LATENESS_MINUTES = 10


def period_index(instant: str | Column, period_micros: int) -> Column:
    """Return the index of the period containing ``instant``, counted from the Unix epoch."""
    micros = unix_micros(instant)
    period_start = micros - pmod(micros, lit(period_micros))
    return call_function("div", period_start, lit(period_micros))


def hour_number(instant: str | Column) -> Column:
    return period_index(instant, HOUR_MICROS)


def hour_start(hour_index: Column) -> Column:
    """Return the start timestamp of the hour with the given :func:`hour_number`."""
    return timestamp_micros(hour_index * HOUR_MICROS)


def utc_day(instant: str | Column) -> Column:
    return date_from_unix_date(period_index(instant, DAY_MICROS).cast("int"))


def event_time_violation(
    event_time: str, lateness_minutes: int = DEFAULT_LATENESS_MINUTES
) -> Column:
    """Return ``'undated'`` or ``'late'`` for rows ineligible for event-time windows, else null.

    Lateness is measured against the row's own ``batch_time``. Unlike a watermark, this check
    does not depend on which rows were processed earlier.
    """
    delay = unix_micros("batch_time") - unix_micros(event_time)
    return when(delay.isNull(), "undated").when(
        delay > lateness_minutes * MINUTE_MICROS, "late"
    )
