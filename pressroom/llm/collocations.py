"""Phrases of several words that occur together far more often than their parts suggest.

Every phrase is a pair of shorter ones: its beginning and its end, which overlap in all but the
first and the last word. Words are counted first, then pairs of words, then pairs of frequent
pairs, and so on; each round reads the texts once and looks only at places where both parts are
frequent.

Pairs are counted by direct addresses. The most frequent parts are numbered by language and
frequency, which lays out their pairs as a square of tiles; a tile with many occurrences is
counted in one dense array. Pairs in sparse tiles, or with a part that has no number, are sorted
and counted as coordinates. Both give exact counts, which Spark adds up over all tasks. The table
of numbered parts (``RANKED`` of them) and the bit table of frequent parts (``TABLE_BITS``) have a
fixed size. With very many frequent parts the bit table holds back fewer pairs; the counts stay
the same.

Defined results: a null text is empty; texts without a language form the language ``und``;
repeated rows count each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressroom.llm.shingles import BYTE_VALUES, mix, word_hashes
from pressroom.llm.storage import settle

NO_LANGUAGE = "und"
#: Numbered parts, parts along the side of a tile, and a tile's share of cells from which on it is dense.
RANKED, SIDE, DENSE = 1 << 15, 1 << 10, 1 / 8
#: Size of the table that tells whether a part may be frequent; a power of two.
TABLE_BITS = 1 << 26
#: Bytes of text split at once, and words counted at once.
SLICE, CHUNK = 1 << 22, 1 << 22
#: Each language's best phrases are first chosen in this many parts.
PARTS = 64

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_VALUE = np.where(_GAP, np.uint64(0), BYTE_VALUES)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_PAIR = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Parts:
    """The frequent phrases of one length, as the next round needs them."""

    hashes: np.ndarray  # of the numbered ones, ascending
    numbers: np.ndarray
    by_number: np.ndarray  # their hashes
    table: np.ndarray  # bits


@dataclass(frozen=True)
class Words:
    """The words of some texts in order."""

    raw: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray  # the piece of text in which each word stands
    text: np.ndarray  # and the text
    hashes: np.ndarray


def split_words(texts: list[bytes], languages: np.ndarray) -> Words:
    """The words of ``texts``; equal words of different ``languages`` have different hashes."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    gap = np.concatenate([[True], _GAP[raw]])
    start, stop = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
    hashes = word_hashes(raw, start, _VALUE) if len(start) else np.empty(0, np.uint64)
    return Words(raw, start, stop, np.cumsum(_BREAK[raw])[start], text, mix(hashes ^ languages[text]))


def _word_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """The words of texts in groups of about ``SLICE`` bytes, with the language of each text."""
    keys: dict[str, int] = {}
    for batch in batches:
        texts, names = batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()
        for name in set(names) - keys.keys():
            keys[name] = int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "big")
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            languages = np.array([keys[n] for n in names[a:b]], np.uint64)
            yield split_words(texts.slice(a, b - a).to_pylist(), languages), names[a:b]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and in rows without a word all occurrences of each language."""
    for words, names in _word_groups(batches):
        hashes, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
        size = words.stop[first] - words.start[first]
        offset = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(words.start[first] - offset[:-1], size) + np.arange(offset[-1])
        text = pa.LargeStringArray.from_buffers(
            len(first), pa.py_buffer(offset.astype(np.int64)), pa.py_buffer(_LOWER[words.raw[at]])).cast(pa.string())
        lang = pa.array(names, pa.string())
        yield pa.RecordBatch.from_arrays(
            [lang.take(pa.array(words.text[first])), text, pa.array(hashes.view(np.int64)), pa.array(counts)],
            names=["lang", "word", "part", "n"])
        every = np.bincount(words.text, minlength=len(names))
        yield pa.RecordBatch.from_arrays(
            [lang, pa.nulls(len(names), pa.string()), pa.array(np.zeros(len(names), np.int64)), pa.array(every)],
            names=["lang", "word", "part", "n"])


def join_parts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of the phrase that begins with ``left`` and ends with ``right``."""
    return mix(left * _PAIR + right)


def count_pairs(hashes: np.ndarray, at: np.ndarray, parts: Parts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each pair of neighbours ``hashes[i], hashes[i + 1]`` occurs, for ``i`` in ``at``:
    first and second parts, and counts. A pair may come more than once."""
    place = np.searchsorted(parts.hashes, hashes)
    place[place == len(parts.hashes)] = 0
    number = (np.where(parts.hashes[place] == hashes, parts.numbers[place], -1) if len(parts.hashes)
              else np.full(len(hashes), -1))
    a, b = number[at], number[at + 1]
    width = -(-RANKED // SIDE)
    tile = np.where((a >= 0) & (b >= 0), a // SIDE * width + b // SIDE, width * width)
    filled = np.bincount(tile, minlength=width * width + 1)[:-1]
    out = []
    for t in np.flatnonzero(filled >= DENSE * SIDE * SIDE):
        inside = tile == t
        cells = np.bincount(a[inside] % SIDE * SIDE + b[inside] % SIDE, minlength=SIDE * SIDE)
        used = np.flatnonzero(cells)
        out.append((parts.by_number[t // width * SIDE + used // SIDE],
                    parts.by_number[t % width * SIDE + used % SIDE], cells[used]))
    sparse = at[np.append(filled < DENSE * SIDE * SIDE, True)[tile]]
    _, first, counts = np.unique(join_parts(hashes[sparse], hashes[sparse + 1]), return_index=True, return_counts=True)
    out.append((hashes[sparse[first]], hashes[sparse[first] + 1], counts))
    return tuple(np.concatenate(x) for x in zip(*out))


def _count_phrases(length: int, parts: Parts):
    """Counts the phrases of ``length`` words whose beginning and end may be frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            sizes = np.cumsum([0, *(len(h) for h, _ in waiting)])
            left, right, n = count_pairs(np.concatenate([h for h, _ in waiting]),
                                         np.concatenate([at + s for (_, at), s in zip(waiting, sizes)]), parts)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)),
                                               pa.array(n)], names=["left", "right", "n"])

        for words, _ in _word_groups(batches):
            hashes, piece = words.hashes, words.piece
            for _ in range(length - 2):
                hashes = join_parts(hashes[:-1], hashes[1:])
            bit = hashes & np.uint64(TABLE_BITS - 1)
            known = (parts.table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[length - 1:] == piece[:len(piece) - length + 1]))
            if len(at):
                waiting.append((hashes, at))
            if sum(len(h) for h, _ in waiting) >= CHUNK:
                yield counted()
        if waiting:
            yield counted()

    return count


def _name_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(join_parts(left, right).view(np.int64)), *batch.columns],
                                         names=["part", "left", "right", "n"])


def _as_parts(phrases: DataFrame) -> Parts:
    """What the next round needs of the frequent ``phrases``, whatever their number."""
    best = (phrases.orderBy(F.desc("n"), "part").limit(RANKED).orderBy("lang", F.desc("n"), "part")
            .select("part").toArrow()["part"].to_numpy().view(np.uint64))
    order = np.argsort(best)
    place = F.col("part").bitwiseAND(F.lit(TABLE_BITS - 1)) + 1
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in (phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()):
        table[(row.bucket - 1) * len(row.bits):][:len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return Parts(best[order], order, best, table)


def _longer(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Frequent phrases with one word more: their text, last word and the counts of all their
    beginnings (``heads``) and ends (``tails``), shortest first."""
    side = lambda end, *names: phrases.select(F.col("part").alias(end), *(F.col(x).alias(f"{end}_{x}") for x in names))
    return (counts.join(side("left", "lang", "phrase", "heads"), "left").join(side("right", "last", "tails"), "right")
            .select("part", "left", "right", F.col("left_lang").alias("lang"),
                    F.concat_ws(" ", "left_phrase", "right_last").alias("phrase"), F.col("right_last").alias("last"),
                    F.array_append("left_heads", F.col("n")).alias("heads"),
                    F.array_append("right_tails", F.col("n")).alias("tails"), "n"))


def _lowest_cut(length: int) -> Column:
    """Score, place and both counts of the cut with the lowest score."""
    cuts = [f"""struct(cast(n as decimal(20)) * 2000000 div (cast(heads[{k - 1}] as decimal(20)) + tails[{length - k - 1}])
                as score, {k} as k, heads[{k - 1}] as l, tails[{length - k - 1}] as r)""" for k in range(1, length)]
    return F.expr(f"array_min(array({', '.join(cuts)}))")


def find_collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000,
                      covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of the two parts of its weakest cut, all words ``n`` of the language and
    ``score``, twice ``a`` over ``l + r`` in millionths.

    A phrase has 2 to ``longest`` words and occurs ``least`` times or more. One that occurs in
    ``covered`` percent of its places inside the same longer phrase is left out.
    """
    texts = docs.select(F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit(NO_LANGUAGE)))
    counted = settle(texts.mapInArrow(_count_words, "lang string, word string, part long, n long")
                     .groupBy("lang", "word", "part").agg(F.sum("n").alias("n"))
                     .where((F.col("n") >= least) | F.col("word").isNull()), "frequent-words")
    totals = counted.where("word is null").select("lang", F.col("n").alias("all_words"))
    phrases = counted.where("word is not null").select(
        "part", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"),
        F.array("n").alias("heads"), F.array("n").alias("tails"), "n")
    found = None
    for length in range(2, longest + 1):
        counts = (texts.mapInArrow(_count_phrases(length, _as_parts(phrases)), "left long, right long, n long")
                  .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                  .mapInArrow(_name_phrases, "part long, left long, right long, n long"))
        shorter, phrases = phrases, settle(_longer(phrases, settle(counts, "phrase-counts")), "frequent-phrases")
        if length > 2:
            found = _uncovered(shorter, phrases, covered, length - 1, found)
    found = _uncovered(phrases, None, covered, longest, found)

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    nth = lambda *by: F.row_number().over(Window.partitionBy("lang", *by).orderBy(*order))
    part = F.pmod("part", F.lit(PARTS))
    return (found.withColumn("in_part", part).withColumn("nth", nth("in_part")).where(F.col("nth") <= top)
            .withColumn("rank", nth().cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score"))


def _uncovered(phrases: DataFrame, longer: DataFrame | None, covered: int, length: int,
               others: DataFrame | None) -> DataFrame:
    """``others`` and the ``phrases`` of ``length`` words that stand on their own."""
    if longer is not None:
        inside = (longer.select(F.explode(F.array_distinct(F.array("left", "right"))).alias("part"), F.col("n").alias("within"))
                  .groupBy("part").agg(F.max("within").alias("within")))
        phrases = phrases.join(inside, "part", "left").where(
            F.coalesce(F.lit(100) * F.col("within") < F.lit(covered) * F.col("n"), F.lit(True)))
    new = phrases.withColumn("cut", _lowest_cut(length)).select(
        "part", "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    return new if others is None else others.unionByName(new)
