"""Pack tokenised documents into training sequences of several context sizes.

Ids that fill whole windows of the largest context are cut off first. What is
left of a document goes to the smallest context that holds it. Each context is
packed in turn, from the largest: a window opens with the longest piece left,
its gap is filled with the longest pieces of shorter contexts that fit, and the
last piece is cut to fill it exactly. Sequences are therefore full, except for
the last one of each task. At the end, sequences are dealt to training steps so
that every step gets the same mix of contexts and the same number of ids.

Each task packs its own documents, a bounded buffer at a time, so nothing is
shuffled but one small table of counts. Null texts are packed as empty ones
(the end id alone); repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modsift.llm.common import read_documents, stored
from modsift.llm.tokens import byte_tokenizer

CONTEXTS = (256, 512, 1024)
END_ID = 0
BUFFER_IDS = 1 << 20        # ids a task holds before it packs them
STEP_IDS = 1 << 19          # ids in one training step

PIECE_FIELDS = [
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("context", pa.int64()), ("task", pa.int64()), ("context_index", pa.int64()),
]
PIECE_SCHEMA = ", ".join(f"`{name}` BIGINT" for name, _ in PIECE_FIELDS)


class Packer:
    """Packs the documents of one task; ``rows`` collects the placed pieces."""

    def __init__(self, task: int, contexts: tuple[int, ...], with_ids: bool):
        self.task, self.contexts, self.with_ids = task, sorted(contexts), with_ids
        self.sequences = 0
        self.in_context = dict.fromkeys(self.contexts, 0)
        self.buffered = 0
        self.docs: list[tuple[int | None, np.ndarray]] = []
        self.waiting: list[tuple[int, int, int]] = []      # (length, document, start), ascending
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids))
        self.buffered += len(ids)
        largest, at = self.contexts[-1], 0
        while len(ids) - at >= largest:
            self._emit([(largest, len(self.docs) - 1, at)], largest)
            at += largest
        if at < len(ids):
            insort(self.waiting, (len(ids) - at, len(self.docs) - 1, at))

    def _emit(self, pieces: list[tuple[int, int, int]], context: int) -> None:
        sequence, offset = (self.task << 33) + self.sequences, 0
        for length, doc, start in pieces:
            doc_id, ids = self.docs[doc]
            body = ids[start:start + length].tobytes()
            self.rows.append((
                doc_id, start, length, zlib.crc32(body), len(ids), sequence, offset,
                context, self.task, self.in_context[context], *([body] if self.with_ids else [])))
            offset += length
        self.sequences += 1
        self.in_context[context] += 1

    def pack(self, last: bool = False) -> None:
        """Pack what waits; a window that can't be filled yet waits for more documents."""
        while self.waiting:
            longest = self.waiting[-1][0]
            context = next(c for c in self.contexts if longest <= c)
            if sum(w[0] for w in self.waiting[-context:]) < context and not last:
                break                                      # too little is left to fill it
            pieces, gap = [], context
            while gap and self.waiting:
                fits = bisect_right(self.waiting, (gap, len(self.docs), 0))
                if fits:
                    piece = self.waiting.pop(fits - 1)
                else:                                      # cut the shortest piece to fill the gap
                    length, doc, start = self.waiting.pop(0)
                    piece = (gap, doc, start)
                    insort(self.waiting, (length - gap, doc, start + gap))
                pieces.append(piece)
                gap -= piece[0]
            self._emit(pieces, context)
        kept = sorted({doc for _, doc, _ in self.waiting})
        place = {doc: k for k, doc in enumerate(kept)}
        self.docs = [self.docs[doc] for doc in kept]
        self.waiting = sorted((length, place[doc], start) for length, doc, start in self.waiting)
        self.buffered = 0

    def take(self) -> pa.RecordBatch:
        fields = PIECE_FIELDS + ([("ids", pa.binary())] if self.with_ids else [])
        columns = list(zip(*self.rows)) or [[] for _ in fields]
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, (_, kind) in zip(columns, fields)], [n for n, _ in fields])


def pack(docs: DataFrame, tokenizer_file: str, contexts: tuple[int, ...] = CONTEXTS,
         with_ids: bool = True) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their places in sequences.

    With ``with_ids``, each piece carries its ids as little-endian unsigned
    32-bit numbers. The tokenizer must be a byte-level BPE.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()                                # one vocabulary, shipped to the tasks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(model)
        packer = Packer(TaskContext.get().partitionId(), contexts, with_ids)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc_id.as_py(), np.array(
                    [*tokenizer.encode(text.as_py() or ""), END_ID], dtype="<u4"))
                if packer.buffered >= BUFFER_IDS:
                    packer.pack()
                    yield packer.take()
        packer.pack(last=True)
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA + (", ids BINARY" if with_ids else ""))


def with_steps(pieces: DataFrame, step_ids: int = STEP_IDS) -> DataFrame:
    """Deal sequences to training steps of about ``step_ids`` ids.

    The sequences of each context are spread evenly over all steps, so steps
    differ by at most one sequence of each context. ``pieces`` is read twice.
    """
    counts = pieces.groupBy("task", "context").agg(
        (F.max("context_index") + 1).alias("n"), F.sum("length").alias("ids"))
    every = Window.partitionBy(F.lit(0))                   # a row for each task and context
    before = Window.partitionBy("context").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "task", "context", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("context")).alias("in_all"),
        F.greatest(F.lit(1), F.round(F.sum("ids").over(every) / step_ids)).cast("long").alias("steps"))
    return pieces.join(counts, ["task", "context"]).withColumn("step", F.floor(
        (F.col("before") + F.col("context_index")) * F.col("steps") / F.col("in_all"))).drop(
        "before", "in_all", "steps", "context_index", "task")


def pack_table(docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """Packed pieces of ``docs`` with their training steps."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_steps(stored(pack(docs, path, with_ids=with_ids), "packed-pieces"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 ids."""
    return pack_table(read_documents(spark, base_dir)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step")
