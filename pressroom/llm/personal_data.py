"""Personal data in texts: plain identifiers, and disguised ones found through a readable copy.

Four kinds are searched as written: e-mail addresses, IPv4 addresses, payment card numbers
(checked by Luhn's rule) and international phone numbers. For disguised ones, transducers rewrite
a text: look-alike letters and digits become plain ones, invisible characters go, spelled digits
become digits, and "at" and "dot" become their signs. The same searches run over the rewritten
text, and what they find maps back to the characters that it came from.

Defined results: spans count characters from 0 with an exclusive end. A null or empty text has
none. Plain spans never change; a disguised identifier is listed as well, unless a plain one
covers all of it. Prose is full of "at" before a site's name, so a bare "at" makes an address only
with further evidence: a disguised dot, or a word about contact shortly before it. Repeated ids
each get a row.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: from inside it the outcome is the same.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
                      "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo"))
#: Full-width forms lie at a fixed distance from ASCII.
FULL_WIDTH = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
INVISIBLE = "­​‌‍⁠﻿"
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
               "six": "6", "seven": "7", "eight": "8", "nine": "9"}

_CHARS = LOOKALIKES | FULL_WIDTH | dict.fromkeys(INVISIBLE, "")
_ODD_CHAR = re.compile(f"[{''.join(map(re.escape, _CHARS))}]")
_WORD = "|".join(DIGIT_WORDS)
_DIGIT = rf"(?:{_WORD})(?![^\W\d_])"
# Digit words in a row become one number, so what parts them goes too.
_SPELLED = re.compile(rf"(?<![^\W\d_])(?:({_WORD})(?![^\W\d_])(?:[ -]+(?={_DIGIT}))?|plus[ -]+(?=[0-9]|{_DIGIT}))", re.I)
# A run of spaces is tried from its start only. "at 3.5" or "at 9.30am" is a number, no domain.
_SIGN = re.compile(
    r"(?:(?<! ) ++)?[\[({] *(?:(at)|(dot)) *[\])}] *"
    r"|(?<! ) ++(?:(at) ++(?![0-9]+\.[0-9]+[a-z]*\b(?![.-][a-z0-9]))"
    r"(?=[a-z0-9-]+(?: +dot +| *[\[({] *dot *[\])}] *|\.)[a-z0-9-])|(dot) ++)", re.I)

_BARE_AT = re.compile(r" +at +", re.I)
_CONTACT = re.compile(r"\b(?:e-?mails?|mail|contact|write|reach|message|address|ask|send|forward|reply|cc)\b", re.I)
#: How far before an address a word about contact counts, in characters.
NEARBY = 60
NOT_NAMES = frozenset("available everyone her here him it me online out someone support them there us you".split())


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the identifiers written plainly, leftmost first within a kind."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                found.append((start, done, "email"))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return found


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """(start, end, replacement) of every disguise, in order and without overlaps."""
    out = [] if text.isascii() else [(*m.span(), _CHARS[m[0]]) for m in _ODD_CHAR.finditer(text)]
    out += [(*m.span(), DIGIT_WORDS[m[1].lower()] if m[1] else "+") for m in _SPELLED.finditer(text)]
    lower = text.lower()
    if "dot" in lower or "at" in lower:
        out += [(*m.span(), "@" if m[1] or m[3] else ".") for m in _SIGN.finditer(text)]
    out.sort()
    kept, end = [], 0
    for x in out:
        if x[0] >= end:
            kept.append(x)
            end = x[1]
    return kept


def _is_address(text: str, start: int, end: int) -> bool:
    """Whether a disguised e-mail address is one, and not a site's name after a bare "at"."""
    parts = _BARE_AT.split(text[start:end], maxsplit=1)
    if len(parts) < 2:
        return True
    local, domain = parts
    if re.match(r"www\b", domain, re.I) or text.startswith("/", end):
        return False
    if not domain.replace(".", "").replace("-", "").isalnum() or " " in local:
        return True
    return local.lower() not in NOT_NAMES and bool(_CONTACT.search(text[max(0, start - NEARBY):start]))


def disguised_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of identifiers that only the rewritten text shows."""
    changes = _rewrites(text)
    if not changes:
        return []
    # Pieces of the rewritten text: where each starts, where its source starts and ends, if copied.
    pieces, starts, sources, size, done = [], [], [], 0, 0

    def add(start: int, end: int, piece: str, copied: bool) -> None:
        nonlocal size
        if piece:
            pieces.append(piece)
            starts.append(size)
            sources.append((start, end, copied))
            size += len(piece)

    for start, end, piece in changes:
        add(done, start, text[done:start], True)
        add(start, end, piece, False)
        done = end
    add(done, len(text), text[done:], True)

    found = []
    for start, end, kind in plain_spans("".join(pieces)):
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        first, last = sources[i], sources[j]
        source = (first[0] + (start - starts[i]) * first[2],
                  last[0] + end - starts[j] if last[2] else last[1])
        if (i != j or not first[2]) and (kind != "email" or _is_address(text, *source)):
            found.append((*source, kind))
    return found


def find_spans(text: str | None) -> list[tuple[int, int, str, bool]]:
    """All spans of a text by start, then kind: (start, end, kind, whether written plainly)."""
    if not text:
        return []
    plain = plain_spans(text)
    more = [x for x in disguised_spans(text) if not any(start <= x[0] and x[1] <= end for start, end, _ in plain)]
    return sorted([(*x, True) for x in plain] + [(*x, False) for x in more],
                  key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()),
                               ("plain", pa.bool_())]))
    for batch in batches:
        spans = [[dict(zip(("start", "end", "kind", "plain"), x)) for x in find_spans(text.as_py())]
                 for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "found"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the spans ``found`` in its whole text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _find, f"doc_id {kind}, found array<struct<start: long, end: long, kind: string, plain: boolean>>")
