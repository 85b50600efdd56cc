"""Event-time parsing and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: date, 'T' or one space, time, optional fraction,
# optional zone 'Z' or a signed hh:mm offset.
ISO_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def parse_event_time(c: Column) -> Column:
    """ISO-8601 text to a UTC timestamp cut to the second; anything else null.

    No zone means UTC. The fraction is dropped before the zone is applied,
    which equals truncating the instant because offsets are whole minutes.
    Impossible dates and times give null (``try_to_timestamp``).
    """
    ok = c.rlike(ISO_TIME)
    zone = F.regexp_extract(c, ISO_TIME, 3)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    text = F.concat(F.regexp_extract(c, ISO_TIME, 1), F.lit(" "),
                    F.regexp_extract(c, ISO_TIME, 2), offset)
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def format_event_time(c: Column) -> Column:
    """The first 19 characters of a serialised time, for display."""
    return F.substring(c, 1, 19)
