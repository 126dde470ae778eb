"""Calendar quarter utilities. Timestamps are interpreted in UTC regardless of the session time zone.

A *quarter index* is the number of quarters since year 0, so consecutive quarters differ by one, even across years.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTERS = ("1T", "2T", "3T", "4T")
FIRST_YEAR, LAST_YEAR = 1000, 9999
SECONDS_PER_DAY = 86_400

_PERIOD_IN_NAME = "([1-4]T) ?([0-9]{4})"
_VALID_PERIOD_IN_NAME = "([1-4]T) ?([1-9][0-9]{3})"


def has_valid_period() -> Column:
    """Return whether ``ano`` is a four-digit year and ``trimestre`` exactly matches a quarter label.

    There are 36,000 valid periods, which bounds the size of any table or group with one row per period.
    """
    return F.col("ano").between(FIRST_YEAR, LAST_YEAR) & F.col("trimestre").isin(
        *QUARTERS
    )


def quarter_index() -> Column:
    """Return the quarter index of each row. Assumes the period is valid."""
    return (
        F.col("ano").cast("bigint") * 4
        + F.array_position(F.lit(list(QUARTERS)), F.col("trimestre"))
        - 1
    )


def period_columns(index: Column, prefix: str = "") -> list[Column]:
    """Convert a quarter index to ``ano`` and ``trimestre`` columns."""
    return [
        F.floor(index / 4).cast("int").alias(f"{prefix}ano"),
        F.concat((index % 4 + 1).cast("string"), F.lit("T")).alias(
            f"{prefix}trimestre"
        ),
    ]


def quarter_start(index: Column) -> Column:
    """Return the start timestamp of a quarter."""
    first_day = F.add_months(
        F.make_date(F.lit(0), F.lit(1), F.lit(1)), (index * 3).cast("int")
    )
    return from_epoch_day(F.unix_date(first_day))


def to_epoch_day(timestamp: Column) -> Column:
    """Convert a timestamp to days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)


def from_epoch_day(epoch_day: Column) -> Column:
    """Convert days since 1970-01-01 to a timestamp at midnight UTC."""
    return F.timestamp_seconds(epoch_day.cast("bigint") * SECONDS_PER_DAY)


def add_days(timestamp: Column, days: int) -> Column:
    """Add fixed 24-hour days to a timestamp, ignoring daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + days * SECONDS_PER_DAY * 1_000_000
    )


def month_index_at(timestamp: Column) -> Column:
    """Convert a timestamp to months since January of year 0."""
    day = F.date_from_unix_date(to_epoch_day(timestamp).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def quarter_index_at(timestamp: Column) -> Column:
    """Return the index of the quarter containing a timestamp."""
    return F.floor(month_index_at(timestamp) / 3)


def parse_period_from_name(file_name: Column) -> tuple[Column, Column]:
    """Parse the year and quarter from a name like ``2T2023.csv`` or ``2T 2023.csv``. Both are null if not found."""
    return _extract_first_period(file_name, _PERIOD_IN_NAME)


def parse_valid_period_from_name(file_name: Column) -> tuple[Column, Column]:
    """Like :func:`parse_period_from_name`, but skip years before 1000."""
    return _extract_first_period(file_name, _VALID_PERIOD_IN_NAME)


def _extract_first_period(file_name: Column, pattern: str) -> tuple[Column, Column]:
    year = F.regexp_extract(file_name, pattern, 2).try_cast("int")
    quarter = F.nullif(F.regexp_extract(file_name, pattern, 1), F.lit(""))
    return year, quarter
