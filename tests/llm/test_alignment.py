"""Token alignment against whole texts encoded and compared token by token."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from modsift.llm import alignment
from modsift.llm.tokens import byte_characters

TEXTS = [
    "The quick brown fox, isn't it?", "The quick brown fox jumps", None, "", " ", "a  b   c", "tail  ", "\n x\t\ty \n\n  z",
    "café naïve 日本語 \U0001f600‍\U0001f468", "a▁b", "<|endoftext|> <s> <0x41>", "x\x1c y\x1d \x85 z  q",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40, "é ́", "\x00 zero", "word " * 300, "  lead", "9 99 999 9999 1,000.5",
]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected(rows, models):
    a, b = Tokenizer.from_file(models[0]), SentencePieceProcessor(model_file=models[1])
    a.encode_special_tokens = True
    letters = byte_characters()
    entries = {i: t for t, i in a.get_vocab().items()}
    documents = []
    for doc_id, text in rows:
        groups, ids = [], ([], [])
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            bytes_a = [bytes(letters[c] for c in entries[i]) for i in ids_a]
            bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i)
                       else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                ids, i, j, at_a, at_b, first = (ids_a, ids_b), 0, 0, 0, 0, (0, 0)
                while i < len(ids_a) or j < len(ids_b):
                    if at_a <= at_b:
                        at_a, i = at_a + len(bytes_a[i]), i + 1
                    else:
                        at_b, j = at_b + len(bytes_b[j]), j + 1
                    if at_a == at_b:
                        groups.append((ids_a[first[0]:i], ids_b[first[1]:j]))
                        first = i, j
        documents.append((doc_id, ids, groups, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    held = Counter(pair for *_, links in documents for pair in set(links))
    highest = Counter()
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    for doc_id, (ids_a, ids_b), groups, links in documents:
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (doc_id, len(ids_a), len(ids_b), len(groups), len(links),
               hashlib.sha256(shown.encode()).hexdigest() if shown else "", shown,
               sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links))


@pytest.mark.parametrize("block_units", [1 << 20, 3])
def test_equals_whole_text_alignment(documents, models, monkeypatch, block_units):
    monkeypatch.setattr(alignment, "BLOCK_UNITS", block_units)
    rows = [*enumerate(TEXTS), (0, TEXTS[1]), (None, TEXTS[0])]
    found = alignment.align(documents(rows), *models, with_groups=True)
    assert found.columns == ["doc_id", *alignment.NUMBERS, "groups_sha256", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows, models), key=str)


def test_no_documents(documents, models):
    assert alignment.align(documents([(1, "x")]).limit(0), *models).collect() == []
