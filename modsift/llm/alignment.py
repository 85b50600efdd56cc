"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cover the same bytes, a byte-level BPE (A) and a SentencePiece
BPE with byte fallback (B). Where a token of A and a token of B end at the same
byte, the text can be cut: a dictionary from each token end to its place in the
id list is made for either side, and the sorted ends found in both cut the two
lists into groups. Every A token of a group is linked with every B token of it.

Neither tokenizer joins anything across a single space before a word, so texts
are split there and every distinct unit is aligned once. How many documents
link a pair of ids is counted over all documents. Each block of documents sends
every pair it holds once, and gets its count back, so that frequent pairs cost a
row for a block, not for a document.

Null and empty texts, and texts that a tokenizer does not give back byte for
byte, have no tokens: all their numbers are zero and ``groups`` is empty. Rows
that repeat a doc_id, and rows without one, are documents of their own.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from modsift.llm.common import read_documents, stored
from modsift.llm.tokens import byte_tokenizer

# A unit starts at a single space before a word. \x1C-\x1F are white space to
# Python but not to the tokenizers.
UNITS = re.compile(r" +[^ ]*(?: (?![\S\x1C-\x1F]) *[^ ]*)*")
REMEMBERED = 1 << 19          # units that a worker keeps between blocks
TOGETHER = 4096               # new units aligned as one text
BLOCK_UNITS = 1 << 20         # units in a block of documents
MANY_LINKS = 4096             # links of a group that are listed one by one

NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def common_ends(sizes_a: Iterable[int], sizes_b: Iterable[int]) -> tuple[np.ndarray, ...]:
    """Where tokens of both lists end: the byte, and the tokens of A and of B up to it."""
    ends_a, ends_b = (dict(zip(accumulate(sizes), count(1))) for sizes in (sizes_a, sizes_b))
    ends = sorted(ends_a.keys() & ends_b.keys())
    return tuple(np.array(x, np.int64) for x in (
        ends, [*map(ends_a.__getitem__, ends)], [*map(ends_b.__getitem__, ends)]))


class Aligner:
    """Aligned units of text, each made once. ``place`` has a unit's number."""

    def __init__(self, byte_model: str, piece_model: bytes):
        self.a = byte_tokenizer(byte_model)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_b = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        most = max(len(self.bytes_b), *self.a.entries) + 1
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(most)]
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.waiting: list[str] = []                         # numbered, not aligned yet
        self.shown: list[str] = []
        self.parts = [(np.zeros((0, 5), np.int64), *[np.zeros(0, np.int64)] * 3)]

    def units(self, text: str) -> list[int]:
        """Numbers of the units of a text, in order."""
        found = UNITS.findall(" " + text)
        for unit in found:
            if unit not in self.place:
                self.place[unit] = len(self.place)
                self.waiting.append(unit)
        if len(self.waiting) >= TOGETHER:
            self.learn()
        return list(map(self.place.__getitem__, found))

    def learn(self) -> None:
        """Align waiting units, as one text up to a unit that ends in white space."""
        start = 0
        for k, unit in enumerate(self.waiting, 1):
            if k == len(self.waiting) or unit[-1].isspace():
                self._align(self.waiting[start:k])
                start = k
        self.waiting = []

    def _align(self, units: list[str]) -> None:
        text, first = "".join(units), len(self.shown)
        ids_a = self.a.encode(text, special=False)        # their names are plain text
        ids_b = self.b.encode(text[1:])                      # B adds the space
        parts_a, parts_b = [self.a.entries[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        if not b"".join(parts_a) == b"".join(parts_b) == text.encode():
            if len(units) > 1:                               # find the unit that is given back changed
                self._align(units[:len(units) // 2])
                self._align(units[len(units) // 2:])
            else:
                self.shown.append("")
                self.parts.append((np.array([[0, 0, 0, 0, 1]]), *[np.zeros(0, np.int64)] * 3))
            return
        ends, ends_a, ends_b = common_ends(map(len, parts_a), map(len, parts_b))
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        unit_ends = np.cumsum([len(unit.encode()) for unit in units])
        group_unit = np.searchsorted(unit_ends, ends)
        size_a, size_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)

        # Ids as text: those of A, then those of B, group by group.
        marks = [np.zeros(len(ids), np.int64) for ids in (ids_a, ids_b)]
        marks[0][ends_a - 1], marks[1][ends_b - 1] = 1, 2
        order = np.argsort(np.concatenate([2 * np.repeat(np.arange(len(ends)), size_a),
                                           2 * np.repeat(np.arange(len(ends)), size_b) + 1]), kind="stable")
        most = len(self.written) // 3
        written = list(map(self.written.__getitem__, np.concatenate(
            [ids_a + most * marks[0], ids_b + most * marks[1]])[order].tolist()))
        until = (ends_a + ends_b)[np.searchsorted(ends, unit_ends)].tolist()
        self.shown += ["".join(written[a:b]) for a, b in zip([0, *until], until)]

        links = size_a * size_b
        numbers = np.zeros((len(units), 5), np.int64)
        for column, values in enumerate((size_a, size_b, np.ones_like(size_a), links)):
            np.add.at(numbers[:, column], group_unit, values)
        few = np.flatnonzero(links <= MANY_LINKS)
        group = np.repeat(few, links[few])
        inside = np.arange(len(group)) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
        pairs = [ids_a[(ends_a - size_a)[group] + inside // size_b[group]] << 32
                 | ids_b[(ends_b - size_b)[group] + inside % size_b[group]]]
        owner, times = [group_unit[group]], [np.ones(len(group), np.int64)]
        for k in np.flatnonzero(links > MANY_LINKS):         # distinct ids suffice
            a, often_a = np.unique(ids_a[ends_a[k] - size_a[k]:ends_a[k]], return_counts=True)
            b, often_b = np.unique(ids_b[ends_b[k] - size_b[k]:ends_b[k]], return_counts=True)
            pairs.append((a[:, None] << 32 | b).ravel())
            times.append((often_a[:, None] * often_b).ravel())
            owner.append(np.full(len(pairs[-1]), group_unit[k]))
        order = np.argsort(np.concatenate(owner), kind="stable")
        self.parts.append((numbers, np.concatenate(owner)[order] + first, *(
            np.concatenate(values)[order] for values in (pairs, times))))

    def tables(self) -> tuple[np.ndarray, ...]:
        """Numbers of each unit (NUMBERS, and 1 if changed), and its pairs (unit, pair, times)."""
        if self.waiting:
            self.learn()
        self.parts = [tuple(map(np.concatenate, zip(*self.parts)))]
        return self.parts[0]


@lru_cache(maxsize=1)
def aligner(byte_model: str, piece_model: bytes) -> Aligner:
    """The aligner that tasks of one worker share."""
    return Aligner(byte_model, piece_model)


def distinct(owner: np.ndarray, value: np.ndarray, weight: np.ndarray | int = 1) -> tuple[np.ndarray, ...]:
    """Each (owner, value) once, with the sum of its weights."""
    key = owner << 32 | value
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    total = np.add.reduceat(np.broadcast_to(weight, len(key))[order], first) if len(key) else key
    return key[first] >> 32, key[first] & (2 ** 32 - 1), total


def block_rows(known: Aligner, docs: list[int | None], units: list[list[int]], block: int,
               with_groups: bool) -> pa.RecordBatch:
    """A row for each document, with its distinct pairs as steps through the block's sorted pairs.

    The first row also has those pairs, and how many of the documents hold each.
    """
    numbers, owner, pairs, times = known.tables()
    doc, unit, often = distinct(np.repeat(np.arange(len(docs)), list(map(len, units))),
                                np.array(list(chain.from_iterable(units)), np.int64))
    total = np.zeros((len(docs), 5), np.int64)
    for column in range(5):
        total[:, column] = np.bincount(doc, numbers[unit, column] * often, len(docs))
    changed = total[:, 4] > 0
    total[changed] = 0
    doc, unit, often = (x[~changed[doc]] for x in (doc, unit, often))

    until = np.searchsorted(owner, np.arange(len(numbers) + 1))
    sizes = until[unit + 1] - until[unit]
    at = np.arange(sizes.sum()) + np.repeat(until[unit] - np.cumsum(sizes) + sizes, sizes)
    held = np.unique(pairs[at])
    doc, pair, linked = distinct(np.repeat(doc, sizes), np.searchsorted(held, pairs)[at],
                                 times[at] * np.repeat(often, sizes))
    offsets = pa.array(np.searchsorted(doc, np.arange(len(docs) + 1)), pa.int32())
    steps = np.diff(pair, prepend=0)
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    steps[starts] = pair[starts]

    digests, groups = [], []
    for k, own in enumerate(units):
        text = "" if changed[k] else "".join(map(known.shown.__getitem__, own))[:-1]
        digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
        if with_groups:
            groups.append(text)
    once = [None] * (len(docs) - 1)
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(docs), pa.int64()), pa.array(docs, pa.int64()), *map(pa.array, total[:, :4].T),
         pa.array(digests), pa.ListArray.from_arrays(offsets, pa.array(steps, pa.int32())),
         pa.ListArray.from_arrays(offsets, pa.array(linked, pa.int64())),
         pa.array([held, *once], pa.list_(pa.int64())),
         pa.array([np.bincount(pair, minlength=len(held)), *once], pa.list_(pa.int64())),
         *([pa.array(groups)] if with_groups else [])],
        ["block", "doc_id", *NUMBERS, "groups_sha256", "steps", "times", "pairs", "docs", *["groups"] * with_groups])


def add_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the pairs of one block of documents."""
    order = np.argsort(counts["pair"].to_numpy())
    total, highest = (counts[k].to_numpy()[order] for k in ("total", "highest"))
    steps = docs["steps"].combine_chunks()
    sizes = steps.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(docs)), sizes)
    pair = np.cumsum(steps.flatten().to_numpy().astype(np.int64))
    before = np.r_[0, pair][np.cumsum(sizes) - sizes]        # steps start anew in each document
    pair -= before[owner]
    times = docs["times"].combine_chunks().flatten().to_numpy()
    sums = [np.zeros(len(docs), np.int64) for _ in range(2)]
    np.add.at(sums[0], owner, times * (total == highest)[pair])
    np.add.at(sums[1], owner, times * total[pair])
    return docs.drop_columns(["block", "steps", "times"]).append_column(
        "n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def align(docs: DataFrame, byte_model_file: str, piece_model_file: str, with_groups: bool = False) -> DataFrame:
    """Token groups and links of each document (doc_id, text).

    Returns doc_id; n_a, n_b, n_groups and n_links, the numbers of tokens,
    groups and links; groups_sha256, a digest of the groups, which
    ``with_groups`` adds as text (``a1,a2|b1;a3|b2``); n_best, the links whose pair
    is in the most documents that any pair with its A id is in; and
    count_sum, the documents with the pair, summed over links.
    """
    with open(byte_model_file, encoding="utf-8") as file:
        byte_model = file.read()
    with open(piece_model_file, "rb") as file:
        piece_model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = aligner(byte_model, piece_model), count(TaskContext.get().partitionId() << 32)
        ids: list[int | None] = []
        units: list[list[int]] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if held >= BLOCK_UNITS:
                    yield block_rows(known, ids, units, next(number), with_groups)
                    ids, units, held = [], [], 0
                if not ids and len(known.place) > REMEMBERED:
                    known.forget()
                text = text.as_py()
                ids.append(doc_id.as_py())
                units.append(known.units(text) if text else [])
                held += len(units[-1]) + 1
        if ids:
            yield block_rows(known, ids, units, next(number), with_groups)

    numbers = ", ".join(f"{name} BIGINT" for name in NUMBERS)
    groups = ", groups STRING" if with_groups else ""
    aligned = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"block BIGINT, doc_id BIGINT, {numbers}, groups_sha256 STRING, steps ARRAY<INT>, "
             f"times ARRAY<BIGINT>, pairs ARRAY<BIGINT>, docs ARRAY<BIGINT>{groups}"), "aligned-documents")
    in_block = aligned.filter("pairs IS NOT NULL").select(
        "block", F.explode(F.arrays_zip("pairs", "docs")).alias("p")).select("block", "p.pairs", "p.docs").toDF(
        "block", "pair", "docs")
    # An A id has at most as many pairs as B has ids.
    totals = in_block.groupBy("pair").agg(F.sum("docs").alias("total")).withColumn(
        "highest", F.max("total").over(Window.partitionBy(F.shiftright("pair", 32))))
    counts = in_block.select("block", "pair").join(totals, "pair")
    return aligned.drop("pairs", "docs").groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        add_counts, f"doc_id BIGINT, {numbers}, groups_sha256 STRING{groups}, n_best BIGINT, count_sum BIGINT")


def alignment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment of all documents between the two tokenizers in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(read_documents(spark, base_dir), os.path.join(folder, "byte_bpe_50k.json"),
                 os.path.join(folder, "piece_bpe_32k.model"))
