"""Video id from a requested page URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUERY = r"^[^?#]*\?([^#]*)"
PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"


def video_id_from_url(url: Column) -> Column:
    """The first ``v`` query parameter with a non-blank value, decoded
    (percent escapes, ``+`` as space); otherwise the text after the last
    ``/`` of the path, which is empty for a path ending in ``/``."""
    query = F.regexp_extract(url, QUERY, 1)
    params = F.split(query, "&")
    v_values = F.filter(
        params,
        lambda p: (F.substring_index(p, "=", 1) == "v") & p.contains("=")
        & (F.length(p) > 2),
    )
    raw = F.substring(F.try_element_at(v_values, F.lit(1)), 3, 1 << 30)
    decoded = F.coalesce(F.try_url_decode(raw), raw)
    path = F.regexp_extract(url, PATH, 1)
    last_segment = F.substring_index(path, "/", -1)
    return F.when(url.isNotNull(), F.coalesce(decoded, last_segment))
