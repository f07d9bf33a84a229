"""UTC date and time arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.functions.numbers import integer_divide

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def period_start(epoch_ms: Column, period_ms: int) -> Column:
    """Round a time in epoch ms down to the start of its period."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(period_ms))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    day_start_ms = period_start(F.unix_millis(timestamp), DAY_MS)
    return F.date_from_unix_date(integer_divide(day_start_ms, DAY_MS).cast("int"))
