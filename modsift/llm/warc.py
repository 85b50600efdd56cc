"""Write pages as WARC archives and read archives back, whatever was split.

Writing: each page becomes an HTTP response with a chunked body. A response
longer than SEGMENT bytes is split into a first record and continuations. Of
pages with equal payloads of some size only one is stored; the others become
revisit records that name it.

Reading: continuation records are grouped by the id of the record they continue
and ordered by segment number, wherever they lie. The total length is verified,
then the chunked framing is decoded. Only split records are shuffled.

A null page is stored as an empty payload. If several rows hold the largest id
of their payload, all of them are responses. A row without an id never stands
for others, unless no row of its payload has one.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from modsift.llm.common import let, read_documents, stored
from modsift.session import scratch_path

SEGMENT = 32 * 1024         # bytes of a response in one record
CHUNK = 8 * 1024            # bytes in one chunk of the transfer framing
REVISIT_FROM = 1000         # bytes a payload needs to be worth a revisit record
RECORDS_PER_FILE = 2000     # bounds an archive to 64 MB
NEW_LINE = "\r\n"


def _bytes(text: str) -> Column:
    return F.lit(text).cast("binary")


def _slices(data: Column, size: int) -> Column:
    """The parts of binary data, ``size`` bytes each; empty data has one empty part."""
    count = F.greatest(F.ceil(F.octet_length(data) / size), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _joined(parts: Column) -> Column:
    return F.aggregate(parts, _bytes(""), lambda done, part: F.concat(done, part))


def _chunked(payload: Column) -> Column:
    framed = F.transform(F.filter(_slices(payload, CHUNK), lambda c: F.octet_length(c) > 0), lambda c: F.concat(
        F.lower(F.hex(F.octet_length(c))).cast("binary"), _bytes(NEW_LINE), c, _bytes(NEW_LINE)))
    return F.concat(_joined(framed), _bytes("0" + 2 * NEW_LINE))


def _header(*fields: tuple[str, Column | str]) -> Column:
    """WARC header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"))
             for name, value in fields]
    return F.concat_ws(NEW_LINE, F.lit("WARC/1.1"), *lines)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> None:
    """Write every page as WARC records into files in ``folder``."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    digests = pages.select(F.col(page_id).alias("page"), F.sha1(payload).alias("digest"),
                           F.octet_length(payload).alias("size"))
    shared = stored(digests.filter(F.col("size") >= REVISIT_FROM).groupBy("digest").agg(
        F.max("page").alias("original"), F.count("*").alias("n")).filter("n > 1")
        .select(F.col("digest").alias("shared_digest"), "original"), "shared-payloads")
    rows = pages.select(
        F.col(page_id).alias("page"), F.regexp_replace(F.col(url), r"[\r\n]", "").alias("url"),
        payload.alias("payload"), F.sha1(payload).alias("digest"), F.expr("uuid()").alias("uuid"))
    rows = rows.join(shared, F.col("digest") == F.col("shared_digest"), "left")
    revisit = F.col("shared_digest").isNotNull() & ~F.col("page").eqNullSafe(F.col("original"))
    status = "HTTP/1.1 200 OK" + NEW_LINE + "Content-Type: text/html; charset=utf-8" + NEW_LINE
    response = F.concat(_bytes(status + "Transfer-Encoding: chunked" + 2 * NEW_LINE), _chunked(F.col("payload")))
    length_only = F.concat(F.lit(status + "Content-Length: "), F.octet_length("payload"),
                           F.lit(2 * NEW_LINE)).cast("binary")
    rows = rows.select(
        "page", "url", "digest", F.concat(F.lit("<urn:uuid:"), "uuid", F.lit(">")).alias("record"),
        revisit.alias("revisit"), F.when(revisit, F.col("original")).alias("refers_to"),
        F.when(revisit, length_only).otherwise(response).alias("block"))
    parts = rows.select("*", F.octet_length("block").alias("total"), F.posexplode(
        F.when(F.col("revisit"), F.array("block")).otherwise(_slices(F.col("block"), SEGMENT))).alias("at", "part"))
    split, first = F.col("total") > SEGMENT, F.col("at") == 0
    last = (F.col("at") + 1) * SEGMENT >= F.col("total")
    header = _header(
        ("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(first, F.col("record")).otherwise(
            F.concat(F.substring("record", 1, 45), F.lit("-"), F.col("at") + 1, F.lit(">")))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        ("WARC-Profile", F.when(F.col("revisit"), F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Segment-Number", F.when(split & ~F.col("revisit"), F.col("at") + 1)),
        ("WARC-Segment-Origin-ID", F.when(~first, F.col("record"))),
        ("WARC-Segment-Total-Length", F.when(~first & last, F.col("total"))),
        ("Page-ID", F.when(first, F.col("page"))),
        ("Refers-To-Page-ID", F.when(first, F.col("refers_to"))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("part")))
    # A record ends with two line ends, which is what separates lines of this text file.
    record = F.concat(header.cast("binary"), _bytes(2 * NEW_LINE), F.col("part")).cast("string")
    (parts.select(record.alias("value")).write.option("lineSep", 2 * NEW_LINE)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


FIELDS = {"WARC-Type": "type", "WARC-Record-ID": "record", "WARC-Payload-Digest": "digest",
          "WARC-Segment-Number": "segment", "WARC-Segment-Origin-ID": "origin",
          "WARC-Segment-Total-Length": "total", "Page-ID": "page", "Refers-To-Page-ID": "refers_to"}
NUMBERS = {"segment", "total", "page", "refers_to"}
RECORDS = pa.schema([(name, pa.int64() if name in NUMBERS else pa.string()) for name in FIELDS.values()]
                    + [("block", pa.binary())])


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(NEW_LINE)[1:]
        header = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        length = int(header["content-length"])
        found = {column: header.get(name.lower()) for name, column in FIELDS.items()}
        yield {k: int(v) if k in NUMBERS and v is not None else v for k, v in found.items()} | {
            "block": data[end + 4:end + 4 + length]}
        at = data.find(b"WARC/", end + 4 + length)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows = list(parse_archive(content.as_py()))
            for at in range(0, len(rows), 500):
                yield pa.RecordBatch.from_pylist(rows[at:at + 500], RECORDS)


def http_payload(block: bytes | None) -> bytes | None:
    """The body of an HTTP response, its chunked framing removed."""
    if block is None:
        return None
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16) if end > at else 0
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


@F.pandas_udf(BinaryType())
def payload_of(blocks: pd.Series) -> pd.Series:
    return blocks.map(http_payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Captures in a folder of archives: page, type, refers_to, digest, payload, intact.

    ``intact`` is false when segments are missing or the payload does not match
    its digest. For revisits, ``payload`` is null and ``length`` comes from the
    stored HTTP header.
    """
    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        _parse, ", ".join(f"{f.name} {'BIGINT' if f.name in NUMBERS else 'BINARY' if f.name == 'block' else 'STRING'}"
                          for f in RECORDS))
    columns = ["type", "page", "refers_to", "digest"]
    whole = records.filter("segment IS NULL").select(*columns, "block", F.lit(True).alias("complete"))
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    parts = (records.filter("segment IS NOT NULL")
             .groupBy(F.coalesce("origin", "record").alias("record"))
             .agg(*[first(name) for name in columns], F.max("total").alias("total"),
                  F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
             .withColumn("block", _joined(F.transform("parts", lambda p: p["block"])))
             .select(*columns, "block", F.coalesce(
                 F.octet_length("block") == F.col("total"), F.lit(False)).alias("complete")))
    read = whole.union(parts)
    revisit = F.col("type") == "revisit"
    read = read.withColumn("payload", payload_of(F.when(~revisit, F.col("block"))))
    stated = F.regexp_extract(F.col("block").cast("string"), r"Content-Length: (\d+)", 1)
    sha1 = F.regexp_replace("digest", "^sha1:", "")
    return read.select(
        "page", "type", "refers_to", "payload",
        F.when(revisit, stated.try_cast("long")).otherwise(F.octet_length("payload")).cast("long").alias("length"),
        F.when(revisit, sha1).otherwise(F.sha1("payload")).alias("digest"),
        (F.col("complete") & (revisit | (F.sha1("payload") == sha1))).alias("intact"))


def archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and report what the archives hold."""
    folder = scratch_path(spark, "archives")
    write_archives(read_documents(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        F.col("page").alias("page_id"), F.col("length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to", "intact")
