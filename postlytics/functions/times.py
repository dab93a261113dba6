"""Time expressions based on epoch seconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    date_from_unix_date,
    floor,
    lit,
    regexp_like,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The platform's timestamp format, e.g. "Tue Jun 24 18:05:09 +0000 2025".
_CREATED_AT_PATTERN = (
    r"\A[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}\z"
)


def parse_created_at(created_at: Column | str) -> Column:
    """Parse ``created_at`` to epoch seconds, or null if it is not a valid timestamp in the platform's format.

    The weekday is not validated. The UTC offset is applied manually because Spark's parser rejects
    offsets beyond 18 hours.
    """

    def substr(start: int, length: int) -> Column:
        return substring(created_at, start, length)

    local_ts = try_to_timestamp(
        concat(substr(5, 16), substr(27, 4), lit("Z")), lit("MMM dd HH:mm:ss yyyyX")
    )
    abs_offset = (
        substr(22, 2).try_cast("int") * HOUR + substr(24, 2).try_cast("int") * MINUTE
    )
    offset = (
        when(contains(created_at, lit("+0000")), 0)
        .when(substr(21, 1) == "-", -abs_offset)
        .otherwise(abs_offset)
    )
    return when(
        regexp_like(created_at, lit(_CREATED_AT_PATTERN)),
        unix_seconds(local_ts) - offset,
    )


def period_index(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length, epoch-aligned period that contains ``epoch_seconds``."""
    return floor(epoch_seconds / period_seconds)


def period_start(period: Column, period_seconds: int) -> Column:
    """Return the start timestamp for a period index."""
    return timestamp_seconds(period * period_seconds)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_index(epoch_seconds, DAY).cast("int"))
