"""Topic decoding and per-user profiles against Python's strict JSON reader."""

import json
import os
from collections import defaultdict

import pytest

from modsift.plans import topic_reports as TR
from modsift.sources.tables import read_table
from tests_support import parse_time


def decode(value):
    """(malformed, fields) of one value, read strictly."""
    if value is None:
        return True, {}
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return True, {}
    if not isinstance(obj, dict):
        return True, {}
    fields = {k: obj.get(k) if isinstance(obj.get(k), str) else None
              for k in ("author", "datetime", "raw_comment", "clean_comment")}
    label = obj.get("label")
    ok = isinstance(label, int) and not isinstance(label, bool) and -2**31 <= label < 2**31
    fields["label"] = label if ok else None
    return False, fields


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def records(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    seen = {}
    for r in read_table(spark, base, "scored_messages").collect():
        seen.setdefault((r.topic, r.partition, r.offset), r.value)
    return base, {k: decode(v) for k, v in seen.items()}


def test_decode_scored_messages(spark, records):
    base, recs = records
    want = {(k[1], k[2]): (m, f.get("author"), f.get("datetime"), f.get("raw_comment"),
                           f.get("clean_comment"), f.get("label")) for k, (m, f) in recs.items()}
    got = {(r.partition, r.offset): (r.malformed, r.author, r.datetime, r.raw_comment, r.clean_comment, r.label)
           for r in TR.decode_scored_messages(spark, base).collect()}
    assert got == want


def test_user_sentiment_profile(spark, records):
    base, recs = records
    acc = defaultdict(lambda: [0, 0, 0, []])
    for malformed, f in recs.values():
        if malformed or f["label"] not in (0, 1, 2):
            continue
        a = acc[f["author"]]
        a[f["label"]] += 1
        t = parse_time(f["datetime"])
        if t is not None:
            a[3].append(t)
    want = {u: (a[0], a[1], a[2], min(a[3]) if a[3] else None, max(a[3]) if a[3] else None) for u, a in acc.items()}
    got = {r.user: (r.clean, r.offensive, r.hate, r.first_time, r.last_time)
           for r in TR.user_sentiment_profile(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_scored_topic(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    table = read_table(spark, base, "scored_messages").collect()
    copies, first_seen, want = defaultdict(int), {}, {}
    for r in table:
        copies[r.topic, r.partition, r.offset] += 1
    order = lambda r: (r.timestamp, r.partition, r.offset)
    unique = {(r.topic, r.partition, r.offset): r for r in table}
    resent = defaultdict(int)
    for r in sorted(unique.values(), key=order):
        if not decode(r.value)[0] and first_seen.setdefault((r.topic, bytes(r.value)), r) is not r:
            resent[r.topic, r.partition] += 1
    for key in {k[:2] for k in unique}:
        own = [r for k, r in unique.items() if k[:2] == key]
        offsets, times = [r.offset for r in own], [r.timestamp for r in own]
        want[key] = (len(own), sum(copies[(*key, o)] for o in offsets) - len(own), max(offsets) - min(offsets) + 1 - len(own),
                     sum(decode(r.value)[0] for r in own), resent[key], min(times), max(times))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in TR.audit_scored_topic(spark, base).collect()} == want
