"""Every id of every document lies in exactly one piece of one gapless sequence."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from modsift.llm import packing


def test_pieces_restore_all_documents(documents, tokenizer_file):
    rng = random.Random(2)
    words = ["the", " cat", "\n\n", "  ", "漢字", "don't", "2024", "é", "<|endoftext|>", "\t", "😀", "..."]
    texts = {i: "".join(rng.choices(words, k=rng.choice([3, 40, 700, 3000]))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "a" * 5000}
    pieces = packing.pack_table(documents(list(texts.items())), tokenizer_file, with_ids=True).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length * 4 == len(p.ids) and zlib.crc32(p.ids) == p.ids_crc32
    for doc_id, text in texts.items():
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert {p.doc_tokens for p in own} == {len(ids)}
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    partial = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        size = sum(p.length for p in own)
        assert size <= own[0].context <= 1024
        partial += size < own[0].context
    assert partial <= documents([]).sparkSession.sparkContext.defaultParallelism      # one for each task


def test_steps_are_balanced(documents, tokenizer_file):
    rows = [(i, "word " * (i % 900)) for i in range(300)]
    packed = packing.with_steps(packing.pack(documents(rows), tokenizer_file, with_ids=False), step_ids=8192)
    sequences = {(r.step, r.context, r.sequence_id) for r in packed.collect()}
    steps = {s for s, _, _ in sequences}
    for context in packing.CONTEXTS:
        counts = [sum((s, c) == (step, context) for s, c, _ in sequences) for step in steps]
        assert max(counts) - min(counts) <= 1


def test_no_documents(documents, tokenizer_file):
    assert packing.pack_table(documents([]), tokenizer_file).collect() == []
