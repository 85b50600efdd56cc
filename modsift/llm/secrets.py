"""Find credentials in texts by their form and by how badly they compress.

Three patterns catch assignments of passwords and tokens, cloud access keys and
long hexadecimal strings. On top, any long string near a word such as "key" or
"login" is weighed by compression: a zstandard compressor primed with common
identifiers compresses the surrounding text with and without the string. Names,
paths and placeholders repeat their surroundings or the identifiers and add few
bytes; random strings add nearly their own length and are reported as ``novel``.
Such a span runs to the string's true end, and on over parts joined by dots and
over directly following lines of the same kind, as in tokens and key files.

Spans count code points, end exclusive. Null and empty texts hold nothing.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from modsift.llm.common import read_documents

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()))
KINDS = ("assign", "access", "hex", "novel")

# Words that make a string after them worth weighing.
CUE_WORDS = ("password", "passwd", "secret", "token", "api", "key", "credential", "auth", "bearer", "login")
CUE = re.compile(rf"(?<![a-z])({'|'.join(CUE_WORDS)})(?![a-z])", re.IGNORECASE | re.ASCII)
REACH = 48                  # code points after the cue in which a string may start
AROUND = 512                # code points of context on either side
STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
PIECE = 64                  # long strings are weighed in pieces of so many code points
MIN_BITS = 6.0              # added bits for each character
KEY_FILE = re.compile(r"BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----(?:\s|\\[rn])*")
RUN = re.compile(r"[A-Za-z0-9+/_=-]*")
PART = re.compile(r"\.[A-Za-z0-9+/_=-]+")
LINE = re.compile(r"""(?:\r?\n|(?:\\r)?\\n)[\x20\t]*(?!-----)([A-Za-z0-9+/_=-]+)(?=[\x20\t]*(?:[\r\n\\"']|\Z))""")
LAST_LINE = re.compile(r"(?:\s|\\[rn])*-----END")

# Common names in code and configuration.
IDENTIFIERS = """
access account address admin application argument array attribute authorization base64 body boolean
bucket buffer cache callback changeme char class client cluster code column config connection const
container content context controller cookie count create credentials data database date debug default
delete description development directory document domain element email enabled encoding endpoint
environment error event example exception export factory false field file filename filter format
function get group handler hash header host http https identifier image import index information input
instance integer interface item iterator json key label language length level library list listener
localhost location logger login manager message method model module name namespace null number object
offset option order output package parameter parent password path pattern payload placeholder point
port position private process production profile project property protocol provider public query
random record reference region register repository request resource response result return role route
schema script secret section select separator sequence server service session setting signature size
source start state static status storage stream string structure system table target template test
text thread time timestamp title token total transaction type undefined update upload url user username
utility value variable vector version view window worker xxxxxxxxxxxxxxxx your_api_key_here
0123456789abcdef abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 1234567890
"""

_compressor: zstandard.ZstdCompressor | None = None


def _compressed_size(text: str) -> int:
    global _compressor
    if _compressor is None:
        primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        _compressor = zstandard.ZstdCompressor(level=9, dict_data=primer)
    return len(_compressor.compress(text.encode("utf-8", "surrogatepass")))


def added_bits(string: str, around: str) -> float:
    """Compressed bits that a string adds to its surroundings, per character."""
    return 8 * (_compressed_size(around + string) - _compressed_size(around)) / len(string)


def _mixed(string: str) -> bool:
    return bool(re.search("[0-9]", string) and re.search("[A-Za-z]", string))


def _is_novel(text: str, start: int, end: int, upto: int, whole: int) -> bool:
    """Whether the string, or a piece of a long one that begins before ``upto``, is random.

    Its surroundings leave out what follows of the same secret, up to ``whole``.
    """
    around = text[max(0, start - AROUND):start] + text[whole:whole + AROUND]
    pieces = [text[start:end]] if end - start <= AROUND else (
        text[(low := min(at, end - PIECE)):low + PIECE] for at in range(start, upto, PIECE))
    return any(_mixed(piece) and added_bits(piece, around) >= MIN_BITS for piece in pieces)


def _whole(text: str, start: int, end: int) -> int:
    """Where a secret ends that goes on after dots or on the next lines."""
    while part := PART.match(text, end):
        end = part.end()
    width = end - start
    while line := LINE.match(text, end):
        string = line[1]
        if len(string) > width or not (_mixed(string) or string.endswith("=") or LAST_LINE.match(text, line.end())):
            break
        end, width = line.end(1), len(string)
    return end


def scan(text: str | None) -> list[dict]:
    """All spans found in one text, by start and then by kind."""
    if not text:
        return []
    lower = text.lower()
    found = []
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken = list(found)
    if any(word in lower for word in CUE_WORDS):
        keys = {m.end() for m in KEY_FILE.finditer(text)} if "PRIVATE KEY-----" in text else ()
        seen, done = set(), 0                          # done: where the last novel span ends
        run_end = whole = 0                            # of the latest string, and of what goes on from it
        for cue in CUE.finditer(text):
            at, last = cue.end(), cue.end() + REACH
            while m := STRING.search(text, max(at, done), last + 16):
                start = m.start()
                if start > last:
                    break
                fresh = start >= run_end               # else an earlier cue has weighed the later pieces
                if fresh:
                    run_end = RUN.match(text, start).end()
                    if run_end > whole:
                        whole = _whole(text, start, run_end)
                at = end = run_end
                if start in seen:
                    continue
                seen.add(start)
                upto = end if fresh else min(end, start + AROUND)
                if start in keys or _is_novel(text, start, end, upto, whole):
                    covered = max((b for a, _, b in taken if a < end and start < b), default=start)
                    if covered == start or whole > max(end, covered):
                        found.append((covered, 3, whole))
                    done = whole
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    return texts.map(scan, na_action=None)


def masked(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by a mark; overlapping spans share one."""
    begin = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("upto"))
    cut = F.aggregate(spans, begin, lambda acc, s: F.when(s["start"] < acc["upto"], F.struct(
        acc["out"].alias("out"), F.greatest(acc["upto"], s["end"]).alias("upto"))).otherwise(F.struct(
            F.concat(acc["out"], F.substring(text, acc["upto"].cast("int") + 1, (s["start"] - acc["upto"]).cast("int")),
                     F.lit(mark)).alias("out"), s["end"].alias("upto"))))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(cut["out"], F.substring(text, cut["upto"].cast("int") + 1, F.length(text))))


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts and spans."""
    found = read_documents(spark, base_dir).select("doc_id", secret_spans("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All documents, their secrets masked and n_chars counted anew."""
    spans = docs.withColumn("_spans", secret_spans("text"))
    text = masked(F.col("text"), F.col("_spans"))
    return spans.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length(text)).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).withColumn("text", text).drop("_spans")
