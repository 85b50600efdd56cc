"""Plain-Python helpers shared by the brute-force tests."""

import datetime as dt
import re

ISO = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\Z")


def parse_time(text):
    m = ISO.match(text) if text is not None else None
    if not m:
        return None
    try:
        local = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
        zone = m.group(3)
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            hours, minutes = int(zone[1:3]), int(zone[4:6])
            if hours > 18 or minutes > 59:
                return None
            local -= sign * dt.timedelta(hours=hours, minutes=minutes)
        return local
    except ValueError:
        return None
