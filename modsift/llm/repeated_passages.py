"""Find passages that repeat, and remove them where an earlier document holds them.

A byte goes when a string of LENGTH bytes over it also starts in a document with
a smaller doc_id. The strings are found as maximal repeats:

1. Texts are written once, compressed, in chunks of about CHUNK bytes.
2. Every string of LENGTH bytes has an anchor, the smallest hash of its parts of
   PART bytes. Equal strings have equal anchors, and neighbours mostly share one.
   Chunks send each of their anchors once; those that occur twice come back.
3. The stretches of text around repeated anchors meet, grouped by anchor. Each task
   sorts their suffixes, scans the common-prefix lengths with a stack for intervals
   of suffixes that share LENGTH bytes or more, and keeps an interval if the bytes to
   the left differ. It is a maximal repeat, with all its places in all documents.
4. Strings around an anchor with more than FREQUENT places are grouped one by one
   instead, by an aggregate that combines before it shuffles.

Stretches end where the anchor changes, so a passage longer than one comes out as
several overlapping repeats, each with all its places. Together they cover it. Text
that repeats itself every 35 bytes or less keeps one anchor for long; it is cut every
MAX_STARTS strings, so there the places of one string may be spread over several repeats.

Null texts are empty. Rows without doc_id come first in the order, so nothing is
removed from them. Rows that share a doc_id never remove each other's bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.llm.common import read_documents, stored

LENGTH, PART = 50, 24
CHUNK = 1 << 20                # bytes of text that are handled together
MAX_STARTS = 64                # strings of one stretch
TASK_ANCHORS = 1_000_000       # anchors compared in one task
TASK_STRETCHES = 200_000       # stretches that meet in one task
ROUNDS = 64                    # in which a task sorts them, to save memory
FREQUENT = 20_000              # places of an anchor from which its strings are grouped one by one

U64 = np.uint64
FACTOR = U64(0x9E3779B97F4A7C15)
FIRST = -(2 ** 63)             # stands for a missing doc_id
PLACE = np.dtype([("doc", "<i8"), ("row", "<i4"), ("start", "<i4")])
CHUNKS = "chunk BIGINT, n_bytes BIGINT, docs BINARY, sizes BINARY, data BINARY"
STRETCHES = "task BIGINT, chunk BIGINT, n INT, n_places INT, size BIGINT, packed BINARY"
REPEATS = "passage BINARY, chunk BIGINT, doc BIGINT, row INT, start INT, length INT, least BIGINT"


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"BIGINT": pa.int64(), "INT": pa.int32(), "BINARY": pa.binary(), "STRING": pa.string()}
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _join_spans(chunk: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans, with those of one text joined that overlap or touch."""
    if not len(chunk):
        return chunk, row, start, end
    order = np.lexsort((start, row, chunk))
    chunk, row, start, end = (a[order].astype(np.int64) for a in (chunk, row, start, end))
    text = np.cumsum(np.r_[True, (chunk[1:] != chunk[:-1]) | (row[1:] != row[:-1])])
    reach = np.maximum.accumulate(end + (text << 32)) - (text << 32)           # within each text
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (start[1:] > reach[:-1])])
    return chunk[first], row[first], start[first], reach[np.r_[first[1:] - 1, len(end) - 1]]


def _span_rows(chunk: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Removable spans as rows of REPEATS, with 0 for what is no longer needed."""
    chunk, row, start, end = _join_spans(chunk, row, start, end)
    none = np.zeros(len(chunk), np.int64)
    return _batch(REPEATS, [pa.nulls(len(chunk), pa.binary()), chunk, none, row.astype(np.int32),
                            start.astype(np.int32), (end - start).astype(np.int32), none])


def _compress(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()


def anchors(data: bytes) -> np.ndarray:
    """The anchor of the string of LENGTH bytes at each position."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64)
    eight = _words(np.frombuffer(data, np.uint8))
    parts = len(data) - PART + 1
    least = np.zeros(parts, U64)
    for k in range(0, PART, 8):
        least = (least ^ (least >> U64(31)) ^ eight[k:k + parts]) * FACTOR
    least = (least ^ (least >> U64(32))) * FACTOR
    width, done = LENGTH - PART + 1, 1
    while done < width:                                    # minimum over a growing window
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return (least >> U64(16)).view(np.int64)               # 48 bits; a chance match only costs a comparison


def _pack(found: np.ndarray) -> bytes:
    return found.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    found = np.zeros((len(packed) // 6, 8), np.uint8)
    found[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return found.view("<i8").ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        docs, texts, size = [], [], 0
        for k, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
            docs.append(doc)
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1])
            if size >= CHUNK or k == batch.num_rows - 1:
                data = _compress(b"".join(texts))
                yield _batch(CHUNKS, [[number], [size], [np.array(docs, "<i8").tobytes()],
                                      [np.array([len(t) for t in texts], "<i8").tobytes()], [data]])
                docs, texts, size, number = [], [], 0, number + 1


def _texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Each chunk with its number, doc_ids, text sizes, bytes, and the columns that follow."""
    for chunk, size, docs, sizes, data, *more in zip(*batch.columns):
        text = pa.decompress(data.as_py(), size.as_py(), codec="zstd", asbytes=True) if size.as_py() else b""
        yield (chunk.as_py(), np.frombuffer(docs.as_py(), "<i8"), np.frombuffer(sizes.as_py(), "<i8"), text,
               *(column.as_py() for column in more))


def _cut_stretches(data: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first start and number of starts of each stretch; none crosses texts."""
    at = anchors(data)
    ends = np.cumsum(sizes)
    begin = _ranges(ends - sizes, np.maximum(sizes - LENGTH + 1, 0))      # starts of whole strings
    if not len(begin):
        return at[:0], begin, begin
    at = at[begin]
    new = np.r_[True, (at[1:] != at[:-1]) | (begin[1:] != begin[:-1] + 1)]
    run = np.flatnonzero(new)
    new |= (np.arange(len(at)) - run[np.cumsum(new) - 1]) % MAX_STARTS == 0
    first = np.flatnonzero(new)
    return at[first], begin[first], np.diff(np.r_[first, len(at)])


def _anchor_rows(groups: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, _, sizes, data in _texts(batch):
            anchor, count = np.unique(_cut_stretches(data, sizes)[0], return_counts=True)
            task = anchor % groups
            order = np.argsort(task, kind="stable")
            tasks, first = np.unique(task[order], return_index=True)
            parts = list(zip(first, np.r_[first[1:], len(order)])) if len(order) else []
            yield _batch("task BIGINT, chunk BIGINT, anchors BINARY, counts BINARY", [
                tasks, [chunk] * len(tasks), [_pack(anchor[order[a:b]]) for a, b in parts],
                [count[order[a:b]].astype("<u4").tobytes() for a, b in parts]])


def _repeated(rows: pa.Table, frequent: int) -> pa.Table:
    """For each chunk, its anchors that occur twice or more, and the frequent ones apart."""
    anchor = _unpack(b"".join(rows["anchors"].to_pylist()))
    count = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4")
    sizes = np.array([len(a.as_py()) // 6 for a in rows["anchors"]])
    _, group = np.unique(anchor, return_inverse=True)
    total = np.bincount(group, weights=count)[group]
    found = []
    for chunk, end, size in zip(rows["chunk"].to_pylist(), np.cumsum(sizes), sizes):
        own, places = anchor[end - size:end], total[end - size:end]
        usual, often = own[(places > 1) & (places <= frequent)], own[places > frequent]
        if len(usual) or len(often):
            found.append((chunk, int(count[end - size:end][(places > 1) & (places <= frequent)].sum()),
                          _pack(usual), _pack(often) or None))
    return pa.Table.from_batches([_batch(
        "chunk BIGINT, n BIGINT, usual BINARY, often BINARY", list(zip(*found)) or [[]] * 4)])


def _stretches(groups: int, removable: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around wanted anchors, once a chunk, with its places. Around frequent
    anchors every string of LENGTH bytes is apart, in any task. If only removable places are wanted,
    those that a smaller doc_id of the chunk settles travel as joined spans."""
    for batch in batches:
        for chunk, docs, sizes, data, usual, often in _texts(batch):
            anchor, begin, count = _cut_stretches(data, sizes)
            often = np.isin(anchor, _unpack(b"".join(often)))
            keep = np.isin(anchor, _unpack(b"".join(usual)))
            single = _ranges(begin[often], count[often])
            task = np.r_[anchor[keep] % groups, single % groups]
            turn = np.r_[anchor[keep] // groups % ROUNDS, np.full(len(single), ROUNDS)]
            begin, count = np.r_[begin[keep], single], np.r_[count[keep], np.ones(len(single), int)]
            ends = np.cumsum(sizes)
            row = np.searchsorted(ends, begin, "right")
            start = begin - (ends - sizes)[row]
            seen: dict[tuple, list[int]] = {}
            for k, (low, high, last) in enumerate(zip(
                    begin.tolist(), (begin + count + LENGTH - 1).tolist(), (turn == ROUNDS).tolist())):
                seen.setdefault((last, data[low:high]), []).append(k)
            by_task: dict[int, list] = {}
            known: list[int] = []
            doc_of = docs[row].tolist() if len(single) else []
            for (last, text), places in seen.items():
                if last and removable and len(places) > 1:
                    least = min(doc_of[k] for k in places)
                    known += [k for k in places if doc_of[k] > least]
                    places = [k for k in places if doc_of[k] == least]
                by_task.setdefault(int(task[places[0]]), []).append((text, places))
            rows = []
            for number, found in by_task.items():
                places = np.array([k for _, own in found for k in own])
                raw = b"".join([
                    np.array([len(text) for text, _ in found], "<i4").tobytes(),
                    np.array([len(own) for _, own in found], "<i4").tobytes(),
                    np.array([turn[own[0]] for _, own in found], "<i4").tobytes(),
                    docs[row[places]].astype("<i8").tobytes(), row[places].astype("<i4").tobytes(),
                    start[places].astype("<i4").tobytes(), *(text for text, _ in found)])
                rows.append((number, chunk, len(found), len(places), len(raw), _compress(raw)))
            if known:
                _, of, low, high = _join_spans(np.zeros(len(known), int), row[known], start[known], start[known] + LENGTH)
                raw = b"".join([np.array([0, len(of), ROUNDS + 1], "<i4").tobytes(), (high - low).astype("<i8").tobytes(),
                                of.astype("<i4").tobytes(), low.astype("<i4").tobytes()])
                rows.append((chunk % groups, chunk, 1, len(of), len(raw), _compress(raw)))
            yield _batch(STRETCHES, list(zip(*rows)) or [[]] * 6)


def _unpacked(rows: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of a task: texts, numbers of places, rounds, then all places and their chunks."""
    texts, counts, turns, places, chunks = [], [], [], [], []
    for _, chunk, n, m, size, packed in zip(*(column.to_pylist() for column in rows.columns)):
        raw = pa.decompress(packed, size, codec="zstd", asbytes=True)
        lengths, count, turn = np.frombuffer(raw, "<i4", 3 * n).reshape(3, n)
        own, at = np.empty(m, PLACE), 12 * n
        for name, width in (("doc", 8), ("row", 4), ("start", 4)):
            own[name] = np.frombuffer(raw, f"<i{width}", m, at)
            at += width * m
        ends = at + np.cumsum(lengths)
        texts += [raw[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
        counts.append(count), turns.append(turn), places.append(own), chunks.append(np.full(m, chunk))
    return texts, *(np.concatenate(parts) for parts in (counts, turns, places, chunks))


def intervals(prefix: list[int], left: np.ndarray) -> list[tuple[int, int, int]]:
    """Maximal repeats (first, last, length) of a suffix array.

    ``prefix[i]`` is the length that suffixes i - 1 and i share, and ``left`` the byte before
    each. Intervals of suffixes that share LENGTH bytes or more count if those bytes differ."""
    change = np.maximum.accumulate(np.where(np.r_[False, left[1:] != left[:-1]], np.arange(len(left)), 0)).tolist()
    found, stack = [], []                                  # open intervals: (length, first)
    for i, shared in enumerate([*prefix[1:], 0], 1):
        first = i - 1
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            if change[i - 1] > first:
                found.append((first, i - 1, length))
        if shared >= LENGTH and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))
    return found


def maximal_repeats(texts: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Repeats among different texts, of which each occurs ``copies`` times.

    Returns the length and number of members of each repeat, and the text and
    position of every member."""
    sizes = np.array([len(t) for t in texts])
    base = np.cumsum(sizes) - sizes
    width = LENGTH + MAX_STARTS + 7
    data = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
    count = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), count)
    inside = _ranges(np.zeros(len(texts), int), count)
    begin = base[owner] + inside
    eight = _words(data)
    mixed = np.zeros(len(begin), U64)
    for k in [*range(0, LENGTH - 8, 8), LENGTH - 8]:       # together they cover LENGTH bytes
        mixed = (mixed ^ (mixed >> U64(29)) ^ eight[begin + k]) * FACTOR
    left = np.where(inside > 0, data[begin - 1].astype(np.int64), 256 + owner)   # a text's start differs from all
    # Only strings that several suffixes begin with, after different bytes, can start a maximal repeat.
    order = np.argsort(mixed, kind="stable")
    first = np.flatnonzero(np.r_[True, mixed[order][1:] != mixed[order][:-1]])
    differ = np.minimum.reduceat(left[order], first) != np.maximum.reduceat(left[order], first)
    order = order[np.repeat(differ, np.diff(np.r_[first, len(order)]))]
    alone = copies > 1                                     # texts that occur twice are repeats themselves
    lengths, members, who, where = [], [], [], []
    if len(order):
        rest = sizes[owner[order]] - inside[order]
        suffixes = np.lib.stride_tricks.sliding_window_view(data, width)[begin[order]]
        suffixes[np.arange(width) >= rest[:, None]] = 0
        ranks = np.lexsort((rest, suffixes.view(f"S{width}").ravel()))
        order, rest, suffixes = order[ranks], rest[ranks], suffixes[ranks]
        unlike = suffixes[1:] != suffixes[:-1]
        shared = np.where(unlike.any(axis=1), unlike.argmax(axis=1), width)
        shared = np.r_[0, np.minimum(shared, np.minimum(rest[1:], rest[:-1]))]
        whole = (inside[order] == 0) & (np.maximum(shared, np.r_[shared[1:], 0]) == rest)
        alone[owner[order[whole]]] = False                 # the interval found below holds more places
        found = np.array(intervals(shared.tolist(), left[order]), int).reshape(-1, 3)
        if len(found):
            size = found[:, 1] - found[:, 0] + 1
            suffix = order[_ranges(found[:, 0], size)]
            lengths, members, who, where = found[:, 2], size, owner[suffix], inside[suffix]
    single = np.flatnonzero(alone)
    return tuple(np.r_[a, b].astype(int) for a, b in (
        (lengths, sizes[single]), (members, np.ones(len(single))), (who, single), (where, np.zeros(len(single)))))


def _repeats(rows: pa.Table, removable: bool) -> pa.Table:
    """All places of the maximal repeats in a task's stretches, or only the removable ones.
    Strings around frequent anchors pass through, without ``least``."""
    texts, counts, turns, places, chunks = _unpacked(rows)
    turn_of_place = np.repeat(turns, counts)
    found = []
    for turn in np.unique(turns):
        own, at = np.flatnonzero(turns == turn), turn_of_place == turn
        if turn > ROUNDS:                                  # spans, with their lengths in place of doc_ids
            span = places[at]
            found.append(_span_rows(chunks[at], span["row"], span["start"], span["start"] + span["doc"]))
            continue
        part = [texts[k] for k in own], counts[own], places[at], chunks[at]
        found.append(_repeats_of_round(*part, removable) if turn < ROUNDS else _strings(*part))
    return pa.Table.from_batches(found)


def _strings(texts: list[bytes], sizes: np.ndarray, places: np.ndarray, chunk: np.ndarray) -> pa.RecordBatch:
    passage = pa.array(texts, pa.binary()).take(pa.array(np.repeat(np.arange(len(texts)), sizes)))
    return _batch(REPEATS, [passage, chunk, places["doc"], places["row"], places["start"],
                            np.full(len(places), LENGTH, np.int32), pa.nulls(len(places), pa.int64())])


def _repeats_of_round(passages: list[bytes], sizes: np.ndarray, places: np.ndarray, chunk: np.ndarray,
                      removable: bool) -> pa.RecordBatch:
    texts: dict[bytes, int] = {}
    text = np.array([texts.setdefault(passage, len(texts)) for passage in passages])
    order = np.argsort(np.repeat(text, sizes), kind="stable")
    places, chunk = places[order], chunk[order]
    copies = np.bincount(text, weights=sizes).astype(int)
    begin = np.cumsum(copies) - copies
    length, members, who, where = maximal_repeats(list(texts), copies)
    if not len(length):
        return _batch(REPEATS, [[]] * 7)
    first = np.cumsum(members) - members
    least = np.minimum.reduceat(np.minimum.reduceat(places["doc"], begin)[who], first)
    repeat = np.repeat(np.arange(len(length)), members)
    if removable:                                          # join a text's repeats before its places are listed
        value, rank = np.unique(least, return_inverse=True)
        some = np.maximum.reduceat(places["doc"], begin)[who] > least[repeat]
        who, rank, where, end = _join_spans(
            who[some], rank[repeat[some]], where[some], where[some] + length[repeat[some]])
        place, member = _ranges(begin[who], copies[who]), np.repeat(np.arange(len(who)), copies[who])
        keep = places["doc"][place] > value[rank[member]]
        place, member = place[keep], member[keep]
        found = places[place]
        return _span_rows(chunk[place], found["row"], found["start"] + where[member], found["start"] + end[member])
    place, member = _ranges(begin[who], copies[who]), np.repeat(np.arange(len(who)), copies[who])
    repeat = repeat[member]
    names = list(texts)
    strings = [names[who[f]][where[f]:where[f] + n] for f, n in zip(first, length)]
    passage = [strings[k] for k in repeat]
    found = places[place]
    return _batch(REPEATS, [
        passage, chunk[place], found["doc"], found["row"], (found["start"] + where[member]).astype(np.int32),
        length[repeat].astype(np.int32), least[repeat]])


def _chunked(docs: DataFrame) -> DataFrame:
    return stored(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST)), "text").mapInArrow(
        _chunks, CHUNKS), "text-chunks")


def _find(chunks: DataFrame, removable: bool) -> DataFrame:
    """Places of all maximal repeats, or only of those that an earlier document holds."""
    frequent = FREQUENT

    def repeated(rows: pa.Table) -> pa.Table:
        return _repeated(rows, frequent)

    def repeats(rows: pa.Table) -> pa.Table:
        return _repeats(rows, removable)

    size = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    compared = chunks.mapInArrow(partial(_anchor_rows, size // (16 * TASK_ANCHORS) + 1),
                                 "task BIGINT, chunk BIGINT, anchors BINARY, counts BINARY")
    wanted = stored(compared.groupBy("task").applyInArrow(
        repeated, "chunk BIGINT, n BIGINT, usual BINARY, often BINARY"), "repeated-anchors")
    total, often = wanted.agg(F.sum("n"), F.count("often")).first()

    own = wanted.groupBy("chunk").agg(F.collect_list("usual").alias("usual"), F.collect_list("often").alias("often"))
    found = chunks.join(own, "chunk").select(*chunks.columns, "usual", "often").mapInArrow(
        partial(_stretches, (total or 0) // TASK_STRETCHES + 1, removable), STRETCHES).groupBy("task").applyInArrow(repeats, REPEATS)
    if not often:
        return found
    found = stored(found, "repeats")
    strings = found.filter("least IS NULL").drop("least")
    first = strings.groupBy("passage").agg(F.min("doc").alias("least"), F.count("doc").alias("n")).filter("n > 1")
    shared = strings.join(first.drop("n"), "passage").select(*found.columns)
    return found.filter("least IS NOT NULL").unionByName(shared.filter("doc > least") if removable else shared)


def repeat_groups(docs: DataFrame) -> DataFrame:
    """Every maximal repeat: ``passage`` and one row for each of its places
    (doc_id, start in bytes). Repeats within one document are included."""
    return _find(_chunked(docs), False).select(
        "passage", "length", F.when(F.col("doc") != FIRST, F.col("doc")).alias("doc_id"), "start").distinct()


def _cut(with_text: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING, kept BINARY"
    for batch in batches:
        for _, docs, sizes, data, spans in _texts(batch):
            rows, at = [], 0
            own: dict[int, list] = {}
            for span in spans or []:
                own.setdefault(span["row"], []).append((span["start"], span["end"]))
            for row, (doc, size) in enumerate(zip(docs.tolist(), sizes.tolist())):
                text, kept, done, removed, runs = data[at:at + size], [], 0, 0, 0
                at += size
                end = -1
                for start, stop in sorted(own.get(row, ())):
                    if start > end:
                        kept.append(text[done:start])
                        runs, end = runs + 1, start
                    removed += max(stop - end, 0)
                    done = end = max(end, stop)
                left = b"".join([*kept, text[done:]])
                rows.append((None if doc == FIRST else doc, size, removed, runs, hashlib.sha256(left).hexdigest(),
                             left if with_text else None))
            yield _batch(schema, list(zip(*rows)))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join spans before they are shuffled."""
    for batch in batches:
        chunk, row, start, length = (batch.column(k).to_numpy().astype(np.int64) for k in range(4))
        chunk, row, start, end = _join_spans(chunk, row, start, start + length)
        yield _batch("chunk BIGINT, row INT, start INT, end INT", [
            chunk, row.astype(np.int32), start.astype(np.int32), end.astype(np.int32)])


def without_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Every document with the bytes that are left: counts, digest and, if asked for, ``kept``."""
    chunks = _chunked(docs)
    spans = _find(chunks, True).select("chunk", "row", "start", "length").mapInArrow(
        _merged, "chunk BIGINT, row INT, start INT, end INT")
    by_chunk = stored(spans.groupBy("chunk").agg(F.collect_list(F.struct("row", "start", "end")).alias("spans")),
                      "repeated-spans")
    return chunks.join(by_chunk, "chunk", "left").select(*chunks.columns, "spans").mapInArrow(
        partial(_cut, with_text),
        "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING, kept BINARY")


def repeat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones."""
    return without_repeats(read_documents(spark, base_dir), with_text=False).drop("kept")
