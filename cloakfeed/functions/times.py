"""UTC time arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
YEAR_10000_MS = 253_402_300_800_000

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_epoch_ms(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch milliseconds."""
    return ((timestamp - F.expr(_EPOCH)).cast("decimal(18,6)") * 1000).cast("long")


def from_epoch_ms(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MILLISECOND", epoch_ms, F.expr(_EPOCH))


def processing_time_ms() -> Column:
    """Return the processing time of the query or micro-batch in epoch milliseconds."""
    return F.unix_millis(F.current_timestamp())


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def utc_date(epoch_ms: Column) -> Column:
    """Return the UTC date of ``epoch_ms``."""
    return F.date_from_unix_date((floor_to(epoch_ms, DAY_MS) / DAY_MS).cast("int"))


def hour_of_day(epoch_ms: Column) -> Column:
    """Return the UTC hour of ``epoch_ms``, from 0 to 23."""
    return (F.pmod(epoch_ms, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def hour_folder(epoch_ms: Column) -> Column:
    """Return the partition path ``year=yyyy/month=MM/day=dd/hour=HH`` for ``epoch_ms``."""

    def format_partition(name: str, value: Column, width: int) -> Column:
        return F.concat(F.lit(f"{name}="), F.lpad(value.cast("string"), width, "0"))

    date = utc_date(epoch_ms)
    return F.concat(
        format_partition("year", F.year(date), 4),
        format_partition("/month", F.month(date), 2),
        format_partition("/day", F.dayofmonth(date), 2),
        format_partition("/hour", hour_of_day(epoch_ms), 2),
    )
