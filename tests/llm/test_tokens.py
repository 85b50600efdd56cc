"""The fast encoder against the tokenizer itself."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modsift.llm.tokens import LONG_SPACE, byte_tokenizer

PARTS = ["a", "the", "'s", "'", " ", "  ", "\n", "\t", "9", "é", "日本", "\u2028", "\x1c", "\x85", "!?", "\U0001f468\u200d",
         "<|endoftext|>", "Word", "\x00"]


def test_equals_tokenizer(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    own, fast = Tokenizer.from_str(model), byte_tokenizer(model)

    def same(text):
        for special in (True, False):
            own.encode_special_tokens = not special
            assert fast.encode(text, special) == own.encode(text, add_special_tokens=False).ids

    settings(max_examples=300, deadline=None)(given(st.lists(st.sampled_from(PARTS)).map("".join))(same))()
    settings(max_examples=300, deadline=None)(given(st.text())(same))()
    for text in ("a" + " " * 200 * LONG_SPACE + "b", "a" * 300_000, "ab \n" * 50_000):
        same(text)
