"""Personal data: plain patterns against plain regular expressions, and disguised identifiers.

All addresses and numbers here are invented or reserved for examples.
"""

import random
import re

from pressroom.llm.personal_data import KINDS, find_personal_data, find_spans, plain_spans
from tests.llm.odd_rows import documents, rows_of

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        odd = sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
        return 12 <= len(digits) <= 19 and odd % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _expected(text):
    return sorted((*m.span(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(kind, m[0]))


def test_plain_spans_match_the_patterns():
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "@@", ".", "-", "+", "%", "1", "22", "255", "256", "1.2.3.4", "+1", "(", ") ", " ", "  ",
             "4111 1111 1111 1111", "x@y.z", "+44 20 7946 0958", "é", "\n", "0004"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert sorted(plain_spans(text)) == _expected(text), text


def test_disguised_identifiers():
    for text, kind, source in (
            ("write to jane dot doe at example dot org now", "email", "jane dot doe at example dot org"),
            ("write to jane at example.com", "email", "jane at example.com"),
            ("his jane at example dot com works", "email", "jane at example dot com"),
            ("jane.doe [at] example (dot) org!", "email", "jane.doe [at] example (dot) org"),
            ("mail jаne@exаmple.org", "email", "jаne@exаmple.org"),
            ("call plus four four two zero seven nine four six zero nine five eight.", "phone",
             "plus four four two zero seven nine four six zero nine five eight"),
            ("host one nine two dot zero dot two dot one is up", "ip", "one nine two dot zero dot two dot one"),
            ("host 192.0.two.1 is up", "ip", "192.0.two.1"),
            ("call plus four nine 171 2345678 now", "phone", "plus four nine 171 2345678"),
            ("card 4111 1111 one one one one 1111", "card", "4111 1111 one one one one 1111"),
            ("host １９２.0.2.1 up", "ip", "１９２.0.2.1")):
        assert source in [text[a:b] for a, b, k, plain in find_spans(text) if k == kind], text
    for text in ("meet me at the dot", "one two three", "at noon dot", "Привет, как дела?", "look at this",
                 "a rate at 3.5 percent", "we met at 9.30am.",
                 "available at www.example.com", "look at github.com", "met at example.org", "write to us at example.com",
                 "the mail server runs at example.org/status", "contact forms at www dot example dot org"):
        assert find_spans(text) == []


def test_disguised_identifiers_that_reach_beyond_plain_ones():
    for text, plain, whole in (("mail jаne@example.org", "ne@example.org", "jаne@example.org"),
                               ("jane dot doe@example.org", "doe@example.org", "jane dot doe@example.org")):
        assert {(text[a:b], p) for a, b, _, p in find_spans(text)} == {(plain, True), (whole, False)}
    assert [x[3] for x in find_spans("jane@example.org or one two")] == [True]


def test_plain_spans_stay_and_long_texts_end(spark):
    texts = [None, "", "a@b.co " * 3, "a" * 300_000 + "@", "1" * 300_000, "1." * 100_000, "+1" * 100_000,
             "a@b.co and c at d dot org", "jаn@b.co"]
    found = rows_of(find_personal_data(documents(spark, list(enumerate(texts)))))
    for i, text in enumerate(texts):
        plain = [(s.start, s.end, s.kind) for s in found[i].found if s.plain]
        assert sorted(plain) == _expected(text or "") if len(text or "") < 1000 else True
        assert plain == sorted(plain, key=lambda s: (s[0], KINDS.index(s[2])))
    assert find_personal_data(documents(spark, [])).count() == 0
