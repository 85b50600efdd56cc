"""Find test-set passages in training documents and take them out.

A test item is cut into windows of 13 words (a shorter item is one window).
Any window of L words holds a whole block of (L + 1) // 2 words that starts at a
multiple of that length in the document, so only those aligned blocks are
looked up, in a hash table of the blocks of all test windows. Each hit is then
compared word by word. The hash table is broadcast in parts of bounded size, so
a test set of any size is searched completely.

Words are runs of digits, a-z and letters beyond ASCII, after lower-casing A-Z.
Null or empty texts have no words and no hits. A test item without an id still
marks words but is not counted. Rows that repeat a doc_id are judged by their
own text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.llm.common import ascii_lower, covered_length, let, read_documents, split_words, stored

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
MAX_BROADCAST_BLOCKS = 400_000     # about 60 MB in memory
MIN_SHARE = 20                     # contaminated from one word in this many


def words_of(text: Column) -> Column:
    return split_words(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD)


def _block(length: int) -> int:
    return (length + 1) // 2


def test_blocks(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of every item, once for each block of words inside it."""
    words = items.select(F.col(item_id).cast("string").alias("item_id"),
                         words_of(F.col(text)).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    windows = words.select("item_id", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda i: F.slice("words", i, F.least(F.size("words"), F.lit(WINDOW))))).alias("window"))
    block = F.floor((F.col("length") + 1) / 2).cast("int")
    return windows.select("item_id", "length", "window", F.explode(
        F.sequence(F.lit(0), F.col("length") - block)).alias("shift")).select(
        "*", F.xxhash64(F.slice("window", F.col("shift") + 1, block)).alias("block_hash")).distinct()


def _aligned_blocks(words: Column, length: int) -> Column:
    """The document's aligned blocks, each with the words a window around it can cover."""
    block, reach = _block(length), length - _block(length)

    def at(i: Column) -> Column:
        first = F.greatest(i * block - reach, F.lit(0))
        return F.struct(
            F.xxhash64(F.slice(words, i * block + 1, block)).alias("hash"),
            (i * block).alias("at"), first.alias("first"),
            F.slice(words, first + 1, 2 * length).alias("around"))

    blocks = F.floor(F.size(words) / block).cast("int")
    return F.when(blocks > 0, F.transform(F.sequence(F.lit(0), blocks - 1), at))


def find_hits(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Word spans [start, end) of ``docs`` (key, text) that repeat a test window."""
    lengths = sorted(r[0] for r in blocks.select("length").distinct().collect())   # 13 at most
    parts = max(1, -(-blocks.count() // MAX_BROADCAST_BLOCKS))
    found = []
    for length in lengths:
        scanned = docs.select("key", F.inline(let(
            words_of(F.col("text")), lambda w: _aligned_blocks(w, length))))
        for part in range(parts):
            table = blocks.filter((F.col("length") == length) & (F.pmod("block_hash", F.lit(parts)) == part))
            start = F.col("at") - F.col("shift")
            found.append(
                scanned.join(F.broadcast(table), F.col("hash") == F.col("block_hash"))
                .filter((start >= 0) & (F.slice(
                    "around", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == F.col("window")))
                .select("key", "item_id", start.cast("long").alias("start"),
                        (start + length).cast("long").alias("end")))
    if not found:
        return docs.select("key", F.lit(None).cast("string").alias("item_id"),
                           F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end")).limit(0)
    return reduce(DataFrame.union, found)


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Per document: key, words, hit words, spans and ids of the items found."""
    keyed = docs.select(
        F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash")).alias("key"),
        F.col(text).alias("text"))
    hits = find_hits(keyed, stored(test_blocks(items), "test-blocks"))
    by_doc = stored(hits.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids")), "test-hits")
    return (keyed.select("key", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
            .join(by_doc.withColumnRenamed("key", "hit_key"), F.col("key").eqNullSafe(F.col("hit_key")), "left")
            .select("key", "n_words",
                    F.coalesce(covered_length(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (MIN_SHARE * F.col("n_hit") >= F.col("n_words"))))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words inside the spans and the separators after them."""
    word, gap = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pieces = F.regexp_extract_all(text, F.lit(f"{word}+{gap}*"), F.lit(0))
    left = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (s["start"] <= i) & (i < s["end"])))
    return F.concat(F.regexp_extract(text, f"^{gap}*", 0), F.array_join(left, ""))


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats the test set, and which items."""
    found = contamination(read_documents(spark, base_dir), read_documents(spark, base_dir, "benchmark"))
    return found.select(
        F.col("key.id").alias("doc_id"), "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that do not repeat the test set, with their columns unchanged."""
    flagged = contamination(docs, items).filter("contaminated").select("key").distinct()
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    flagged = stored(flagged.select(F.col("key").alias("hit_key")), "contaminated")
    return docs.join(flagged, key.eqNullSafe(F.col("hit_key")), "left_anti")
