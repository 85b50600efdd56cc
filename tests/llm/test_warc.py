"""Archives hold every page; split, chunked and repeated payloads read back exactly."""

import hashlib
import random

from modsift.llm import warc
from modsift.session import scratch_path

SCHEMA = "page_id BIGINT, url STRING, html STRING, length INT"


def round_trip(spark, rows):
    folder = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder)
    return warc.read_archives(spark, folder).collect()


def test_round_trip_of_odd_pages(spark):
    rng = random.Random(3)
    # Made-up pages: multi-byte text cut by segments, record-like text, repeats, nulls.
    long = "".join(rng.choice("añ漢😀\r\n ") for _ in range(60_000))
    shared = "x" * 1000
    rows = [(1, "http://a/1", long, 0), (2, None, None, 0), (3, "http://a/3", "", 0),
            (4, "http://a/4\r\nContent-Length: 1", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc", 0),
            (5, "u", shared, 0), (6, "u", shared, 0), (7, "u", shared, 0),
            (8, "u", "y" * 999, 0), (9, "u", "y" * 999, 0), (10, "u", long, 0)]
    got = {r.page: r for r in round_trip(spark, rows)}
    assert len(got) == len(rows)
    for page, _, html, _ in rows:
        body = (html or "").encode()
        found = got[page]
        assert (found.length, found.digest, found.intact) == (len(body), hashlib.sha1(body).hexdigest(), True)
        original = {1: 10, 5: 7, 6: 7}.get(page)
        assert (found.type, found.refers_to) == ("revisit" if original else "response", original)
        assert found.payload is None if original else bytes(found.payload) == body


def test_missing_ids_and_repeated_rows(spark):
    text = "z" * 2000
    got = round_trip(spark, [(None, "u", text, 0), (4, "u", text, 0), (4, "u", text, 0)])
    assert sorted((r.page or 0, r.type, r.refers_to or 0) for r in got) == [
        (0, "revisit", 4), (4, "response", 0), (4, "response", 0)]


def test_lost_segment_is_reported(spark):
    folder = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([(1, "u", "ab" * 40_000, 0)], SCHEMA), folder)
    records = spark.read.text(folder, wholetext=True).first()[0].split("WARC/1.1\r\n")
    assert len(records) == 4                       # an empty start and three segments
    cut = scratch_path(spark, "archives")
    spark.createDataFrame([("WARC/1.1\r\n" + records[1] + "WARC/1.1\r\n" + records[3],)], "value STRING").write.text(cut)
    assert [r.intact for r in warc.read_archives(spark, cut).collect()] == [False]


def test_no_pages(spark):
    assert round_trip(spark, []) == []
