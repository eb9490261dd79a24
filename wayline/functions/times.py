"""Trip time parsing and calendar fields.

Trip times arrive as text: ``yyyy-MM-dd HH:mm:ss``, optionally with ``T``
instead of the space, a fraction of up to six digits and a ``+HH:MM`` /
``-HH:MM`` offset. The offset is subtracted, so every parsed value is UTC wall
time held as ``timestamp_ntz``; the session time zone never matters. Any other
text, and impossible dates or times (Feb 30, month 13, second 60), give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?([+-]\d{2}:\d{2})?\z"
)

# Marks a text the pattern rewrote; a time text can never start with it.
_MATCHED = "\u0001"


def parse_trip_datetime(text: Column) -> Column:
    """Parse trip time text into a UTC ``timestamp_ntz`` (NULL when invalid).

    One regular-expression pass: a valid text is rewritten to
    ``<marker>yyyy-MM-dd HH:mm:ss|<fraction>|<offset>`` and the parts are cut
    out by position.
    """
    rewritten = F.regexp_replace(text, DATETIME_PATTERN, _MATCHED + "$1 $2|$3|$4")
    valid = rewritten != text
    body = F.substr(rewritten, F.lit(2))

    def part(pos: int, length: int) -> Column:
        return F.substring(body, pos, length).try_cast("int")

    fraction = F.substring_index(F.substring_index(body, "|", 2), "|", -1)
    offset = F.substring_index(body, "|", -1)
    seconds = F.concat(F.substring(body, 18, 2), fraction)
    local = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        seconds.try_cast("decimal(8,6)"),
    )
    off_hours = F.substring(offset, 2, 2).try_cast("int")
    off_minutes = F.substring(offset, 5, 2).try_cast("int")
    shift = F.make_dt_interval(F.lit(0), off_hours, off_minutes, F.lit(0))
    utc = (
        F.when(offset == F.lit(""), local)
        .when((off_hours > 23) | (off_minutes > 59), F.lit(None))
        .when(F.substring(offset, 1, 1) == "+", local - shift)
        .otherwise(local + shift)
    )
    # make_timestamp accepts second 60 as the next minute; the feed does not.
    return F.when(valid & (part(18, 2) < 60), utc).cast("timestamp_ntz")


def time_of_day(datetime: Column) -> Column:
    """'Morning' for hours 5-11, 'Afternoon' for 12-18, else (and NULL) 'Night'."""
    hour = F.hour(datetime)
    return (
        F.when(hour.between(5, 11), F.lit("Morning"))
        .when(hour.between(12, 18), F.lit("Afternoon"))
        .otherwise(F.lit("Night"))
    )


def week_start(datetime: Column) -> Column:
    """The Monday on or before the trip's date (NULL for a NULL time)."""
    return F.trunc(F.to_date(datetime), "week")


def calendar_fields(datetime: Column) -> dict[str, Column]:
    """Hour, full English weekday and month names, and week of a trip time."""
    return {
        "hour": F.hour(datetime).cast("int"),
        "day_of_week": F.date_format(datetime, "EEEE"),
        "month": F.date_format(datetime, "MMMM"),
        "week": week_start(datetime),
    }
