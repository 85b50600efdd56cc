"""Page jobs against plain-Python computations over the test tables."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from modsift.plans import comment_pages as CP
from modsift.sources import pages as P
from modsift.sources.tables import read_table
from tests_support import parse_time

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def elements(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    rows = []
    for page in read_table(spark, base, "comment_pages").collect():
        for pos, item in enumerate(page["items"] or []):
            if item is None:
                continue
            snip = item.snippet.topLevelComment.snippet if item.snippet and item.snippet.topLevelComment else None
            rows.append({
                "page_id": page.page_id, "fetched_at": page.fetched_at.replace(tzinfo=None), "pos": pos,
                "id": item.id, "video": item.snippet.videoId if item.snippet else None,
                "user": snip.authorDisplayName if snip else None,
                "comment": snip.textDisplay if snip else None,
                "updated": snip.updatedAt if snip else None,
            })
    return base, rows


def latest_versions(rows):
    best, count = {}, defaultdict(int)
    for r in rows:
        if r["id"] is None:
            continue
        count[r["id"]] += 1
        key = (r["fetched_at"], r["page_id"], r["pos"])
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r)
    return {k: (v[1], count[k]) for k, v in best.items()}


def test_upsert_comments(spark, elements):
    base, rows = elements
    want = {k: (r["video"], r["user"], r["comment"], r["updated"], parse_time(r["updated"]), r["page_id"], n)
            for k, (r, n) in latest_versions(rows).items()}
    got = {r.comment_id: (r.video_id, r.user, r.comment, r.datetime, r.timestamp, r.page_id, r.fetch_count)
           for r in CP.upsert_comments(spark, base).collect()}
    assert got == want


def test_video_summary_and_latest(spark, elements):
    base, rows = elements
    latest = latest_versions(rows)
    per_video = defaultdict(list)
    for r, _ in latest.values():
        if r["video"] is not None:
            per_video[r["video"]].append(r)
    pages = defaultdict(set)
    for r in rows:
        if r["video"] is not None:
            pages[r["video"]].add(r["page_id"])
    want = {}
    for v, rs in per_video.items():
        times = [t for t in (parse_time(r["updated"]) for r in rs) if t is not None]
        want[v] = (len(rs), len({r["user"] for r in rs if r["user"] is not None}),
                   min(times) if times else None, max(times) if times else None, len(pages[v]))
    got = {r.video_id: (r.comments, r.authors, r.first_time, r.last_time, r.pages)
           for r in CP.video_comment_summary(spark, base).collect()}
    assert got == want
    newest = {}
    for v, rs in per_video.items():
        ordered = sorted(rs, key=lambda r: (parse_time(r["updated"]) is None,
                                            -(parse_time(r["updated"]) or dt.datetime(1970, 1, 1)).timestamp(),
                                            r["id"]))
        for rank, r in enumerate(ordered[:20], start=1):
            newest[(v, rank)] = r["id"]
    got_latest = {(r.video_id, r.rank): r.comment_id for r in CP.latest_comments_per_video(spark, base).collect()}
    assert got_latest == newest


def versions(rows):
    """Runs of equal texts over the ordered fetches of each comment."""
    by_id = defaultdict(list)
    for r in rows:
        if r["id"] is not None:
            by_id[r["id"]].append(r)
    for key, fetches in by_id.items():
        runs = []
        for r in sorted(fetches, key=lambda r: (r["fetched_at"], r["page_id"], r["pos"])):
            if runs and runs[-1][-1]["comment"] == r["comment"]:
                runs[-1].append(r)
            else:
                runs.append([r])
        ends = [run[0]["fetched_at"] for run in runs[1:]] + [None]
        for number, (run, end) in enumerate(zip(runs, ends), 1):
            first = run[0]
            yield (key, number, first["user"], first["comment"], first["updated"], first["fetched_at"], end, len(run))


def test_comment_edit_history(spark, elements):
    base, rows = elements
    assert sorted(map(tuple, CP.comment_edit_history(spark, base).collect()), key=str) == sorted(versions(rows), key=str)


def test_text_changed_back(spark, elements):
    """Made up for the test: one comment fetched five times, some pages given twice."""
    base, _ = elements
    schema = read_table(spark, base, "comment_pages").schema
    snippet = lambda text: ("v", 0, ("c", ("u", None, text, None, None, 0)))
    pages = [(k, "", None, dt.datetime(2022, 1, k), None, [("c", snippet(text))])
             for k, text in enumerate(["a", "a", None, None, "a"], 1)]
    found = P.comment_edit_history(spark.createDataFrame(pages[::-1] + pages[:2], schema)).collect()
    assert sorted((r.version, r.comment, r.valid_from.day, r.valid_to and r.valid_to.day, r.fetches) for r in found) == [
        (1, "a", 1, 3, 2), (2, None, 3, 5, 2), (3, "a", 5, None, 1)]
