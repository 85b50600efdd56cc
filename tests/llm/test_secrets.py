"""Base patterns equal plain searches; random strings near cue words are found."""

import random
import re
import string

from modsift.llm import secrets

# All credentials here are made up for the test.
NOVEL = "login bearer qZ8vT3nLx0RkW7mB2yHs5dJc"
PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}


def plain_spans(text):
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        flags = re.IGNORECASE | re.ASCII if kind == "assign" else 0
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "", flags)
                  if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_patterns_match_plain_search():
    rng = random.Random(8)
    parts = ["password", "Api_Key", "API", "key", " ", ":", "=", '"', "AKIA", "ABCDEFGH12345678", "deadbeef01234567",
             "89abcdef", "😀", "x", "\n", "to", "token", "-_-", "ſecret"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        found = [(s["kind"], s["start"], s["end"]) for s in secrets.scan(text) if s["kind"] != "novel"]
        assert found == plain_spans(text), text


def test_novel_strings_and_masks(documents):
    rows = [(1, NOVEL + " rest"), (2, "the login configuration_directory_name1 is here"), (3, None), (4, ""),
            (5, "😀 password=hunter2secret, then AKIA" + "Z" * 16), (5, "no secret")]
    masked = secrets.mask_secrets(documents(rows))
    assert masked.columns == documents(rows).columns
    got = [(r.doc_id, r.text) for r in masked.collect()]
    assert got == [(1, "login bearer [SECRET] rest"), rows[1], (3, None), (4, ""),
                   (5, "😀 [SECRET], then [SECRET]"), rows[5]]
    assert secrets.mask_secrets(documents([])).collect() == []


def test_long_secrets_are_found_to_their_end():
    rng = random.Random(3)
    some = lambda n: "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=n))
    lines = "\n".join([*(some(64) for _ in range(24)), some(20) + "=="])
    cases = [("login bearer ", some(2000), " and more text"), ("auth ", ".".join(some(n) for n in (36, 700, 43)), " rest"),
             ("-----BEGIN PRIVATE KEY-----\n", lines, "\n-----END PRIVATE KEY-----\nplain text"),
             ('{"key": "-----BEGIN PRIVATE KEY-----\\', "n" + lines.replace("\n", "\\n"), '\\n-----END PRIVATE KEY-----"}'),
             ("bearer ", some(40), "\nreturn\n")]
    for before, secret, after in cases:
        found = secrets.scan(before + secret + after)
        hidden = {i for s in found for i in range(s["start"], s["end"])}
        wanted = set(range(len(before), len(before) + len(secret)))
        assert len(wanted - hidden) <= 1 and not hidden - wanted, (before, found)


def test_long_strings_of_names_stay_and_take_linear_time():
    assert secrets.scan("key-" * 20_000) == []
