"""Column expressions over post times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlens.functions.common import as_col

# Post time text: 'YYYY-MM-DD HH:MM:SS' then an offset '+HH:MM' or '-HH:MM'.
DATETIME_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"
DATETIME_NO_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"


def parse_datetime(col, require_offset: bool = True) -> Column:
    """Lenient parse of post time text into a UTC timestamp.

    Accepts ``YYYY-MM-DD HH:MM:SS+HH:MM`` (any offset); with
    ``require_offset=False`` a missing offset means UTC. Junk, impossible dates,
    empty text and null give null, never an error.
    """
    c = as_col(col)
    text = F.when(c.rlike(DATETIME_WITH_OFFSET), c)
    if not require_offset:
        text = text.when(c.rlike(DATETIME_NO_OFFSET), F.concat(c, F.lit("+00:00")))
    return F.try_to_timestamp(text, F.lit(DATETIME_PATTERN))


def strict_datetime(col) -> Column:
    """Post time text as a UTC timestamp; text that can't be read raises an error that names it.

    Null and empty text are no error and give null.
    """
    c = as_col(col)
    refused = F.raise_error(F.concat(F.lit("unreadable post time: "), c)).cast("timestamp")
    return F.when(c != "", F.coalesce(parse_datetime(c), refused))


def post_time(event_time="event_time", datetime="Datetime") -> Column:
    """Time of a post: its event time, else its Datetime text read with its offset."""
    return F.coalesce(as_col(event_time), parse_datetime(datetime))


def to_millis_precision(col) -> Column:
    """Cut a timestamp to millisecond precision."""
    return F.date_trunc("millisecond", as_col(col))


def timestamp_text(col) -> Column:
    """Timestamp as 'YYYY-MM-DD HH:MM:SS', with '.ffffff' only when the fraction is non-zero."""
    full = F.date_format(as_col(col), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def window_end(ts, size: str) -> Column:
    """End of the epoch-aligned, half-open tumbling window of ``size`` holding ``ts``."""
    return F.window(as_col(ts), size).end
