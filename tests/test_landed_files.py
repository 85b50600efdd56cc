"""Comments from JSON documents and the corpus from CSV files."""

import csv
import io
import json
import tempfile

from modsift.plans import comment_pages as CP
from modsift.plans import corpus_text


def page(page_id, *comments, **more):
    items = [None if c is None else {"id": c[0], "snippet": {"videoId": "v1", "topLevelComment": {"snippet": {
        "authorDisplayName": "An", "textDisplay": c[1], "updatedAt": "2022-01-01T00:00:00Z", "likeCount": 3}}}}
        for c in comments]
    return {"page_id": page_id, "fetched_at": "2022-05-01T10:00:00.123456Z", "items": items, **more}


def test_page_documents(spark):
    landed, store = tempfile.mkdtemp(prefix="json-"), tempfile.mkdtemp(prefix="store-")
    documents = {
        "one.json": json.dumps(page(1, ("a", "tab\t, \"quote\" \n🙂"), None, ("b", None)), indent=2),
        "two.json": "\x1e".join([json.dumps(page(2, ("c", ""), nextPageToken="n", unknown={"x": [1]})), json.dumps(page(3)),
                                 json.dumps({"items": page(4, ("d", "no page id"))["items"]})]),
        # made up for the test: cut off, not an object, two values, not JSON
        "bad.json": "\x1e".join(['{"page_id": 5, "items": [', "[1]", '{"page_id": 6} {"page_id": 7}', "hello"]),
    }
    for name, text in documents.items():
        with open(f"{landed}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    load = lambda: sorted(((r.page_id, r.item_pos, r.comment_id, r.comment, r.next_page_token)
                           for r in CP.load_page_documents(spark, landed, store).collect()), key=str)
    first = load()
    assert first == [(1, 0, "a", "tab\t, \"quote\" \n🙂", None), (1, 2, "b", None, None), (2, 0, "c", "", "n"),
                     (None, 0, "d", "no page id", None)]
    quarantined = {r.value for r in spark.read.parquet(f"{store}/quarantine").collect()}
    assert quarantined == set(documents["bad.json"].split("\x1e"))
    assert load() == first                                       # nothing new, nothing twice
    with open(f"{landed}/late.json", "w", encoding="utf-8") as file:
        json.dump(page(9, ("z", "late")), file)
    assert load() == sorted([*first, (9, 0, "z", "late", None)], key=str)


def test_corpus_csv_keeps_texts(spark):
    texts = ["plain", " edges ", "a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf\r", "back\\slash\\", "\ttab", "nan", "NA",
             "null", "", None, "#hash", "🙂, é", "x" * 50_000, ",", '""', "\\\"", "'"]
    folder = tempfile.mkdtemp(prefix="csv-")

    def write(split, header, rows):
        out = io.StringIO()
        for row in [header, *rows]:
            out.write(",".join('""' if v == "" else "" if v is None else '"' + v.replace('"', '""') + '"'
                               if any(c in v for c in ',"\r\n') else v for v in row) + "\n")
        with open(f"{folder}/{split}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(out.getvalue())

    write("train", ["sample_id", "free_text", "label_id"], [[str(k), t, str(k % 3)] for k, t in enumerate(texts)])
    write("dev", ["label_id", "sample_id", "free_text"], [["1", str(100 + k), t] for k, t in enumerate(texts)])
    bad = [["200", "no label", None], ["201", "word", "clean"], ["202", "one", "1", "too many"], ["203"]]
    write("test", ["sample_id", "free_text", "label_id"], [["204", "good", "2"], *bad])
    out = tempfile.mkdtemp(prefix="imported-") + "/new"
    found = {r.sample_id: (r.split, r.free_text, r.label_id) for r in corpus_text.import_corpus_csv(spark, folder, out).collect()}
    assert found == {**{k: ("train", t, k % 3) for k, t in enumerate(texts)},
                     **{100 + k: ("dev", t, 1) for k, t in enumerate(texts)}, 204: ("test", "good", 2)}
    rejects = [next(csv.reader([r.record])) for r in spark.read.parquet(f"{out}/rejects").collect()]
    assert sorted(rejects) == sorted([v or "" for v in row] for row in bad)
