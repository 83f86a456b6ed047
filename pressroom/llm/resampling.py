"""Drawing documents that look like a target text collection.

A document's features are its runs of one to three words, hashed into buckets by CRC-32. A bucket
gains by how much more often it occurs in the target than in all documents. A document's weight is
the sum of its features' gains. With Gumbel noise on the weights, the highest scores are a sample
without replacement in proportion to the exponential of the weights.

CRC-32 is linear: the checksum of a run is the XOR of one contribution per byte, which depends on
the byte and its distance from the run's end, and of a constant for the run's length. The
contributions of all runs of a group of texts are looked up in a table and folded at once. Runs
longer than the table are folded in blocks, and each block is moved on by the zeros that follow it.

The counts cover all documents and the whole target; what the driver holds is one number for each
bucket. Defined results: a null text is empty and has a weight of 0; a null id draws noise as an
empty one; repeated rows have equal scores and each take a place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.storage import settle, with_positions

BUCKETS = 10_000
LONGEST = 3  # words in a feature
#: Distances from the end in the table; longer runs are folded in blocks of this size.
REACH = 64
#: Bytes of text looked at together.
SLICE = 1 << 19

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _after_zeros() -> np.ndarray:
    """For 1, 2, 4, ... zero bytes: what each byte of a checksum's state becomes after them."""
    single = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        single = np.where(single & 1, (single >> 1) ^ np.uint32(0xEDB88320), single >> 1)
    # One zero byte moves the state down by a byte and adds the table's entry for the lowest.
    steps = [np.stack([single] + [np.arange(256, dtype=np.uint32) << 8 * i for i in range(3)])]
    for _ in range(47):
        steps.append(_advance(steps[-1], steps[-1]))
    return np.stack(steps)


def _advance(step: np.ndarray, state: np.ndarray) -> np.ndarray:
    return (step[0][state & 255] ^ step[1][state >> 8 & 255] ^ step[2][state >> 16 & 255] ^ step[3][state >> 24])


_ZEROS = _after_zeros()


def after_zeros(state: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Each checksum state after ``count`` further zero bytes."""
    state = state.copy()
    for bit in range(int(count.max(initial=0)).bit_length()):
        moved = np.flatnonzero(count >> bit & 1)
        state[moved] = _advance(_ZEROS[bit], state[moved])
    return state


def _contributions() -> np.ndarray:
    """The contribution of each byte (columns) by its distance from the end (rows)."""
    rows = [_ZEROS[0][0]]
    while len(rows) < REACH:
        rows.append(_advance(_ZEROS[0], rows[-1]))
    return np.stack(rows)


_TABLE = _contributions().ravel()
#: The checksum of so many zero bytes.
_LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(4 * REACH)], np.uint32)


def _length_constant(size: np.ndarray) -> np.ndarray:
    if size.max(initial=0) < len(_LENGTHS):
        return _LENGTHS[size]
    return ~after_zeros(np.full(len(size), 0xFFFFFFFF, np.uint32), size)


def checksums(raw: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span of ``raw``; spans may overlap, and none is empty."""
    blocks = -(-size // REACH)
    if len(blocks) and blocks.max() > 1:
        # The first block takes what is left over, so that all others are full.
        first = np.cumsum(blocks) - blocks
        owner = np.repeat(np.arange(len(size)), blocks)
        nth = np.arange(len(owner)) - first[owner]
        rest = (size - (blocks - 1) * REACH)[owner]
        begin = start[owner] + np.where(nth > 0, rest + (nth - 1) * REACH, 0)
        folded = _fold(raw, begin, np.where(nth > 0, REACH, rest))
        folded = np.bitwise_xor.reduceat(after_zeros(folded, (blocks[owner] - 1 - nth) * REACH), first)
    else:
        folded = _fold(raw, start, size)
    return folded ^ _length_constant(size)


def _fold(raw: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The contributions of all bytes of every span, none longer than the table."""
    if not len(size):
        return np.empty(0, np.uint32)
    stop = np.cumsum(size, dtype=np.int32)
    place = np.arange(stop[-1], dtype=np.int32)
    from_end = np.repeat(stop - 1, size) - place
    byte = raw[place + np.repeat((start - stop + size).astype(np.int32), size)]
    return np.bitwise_xor.reduceat(_TABLE[from_end << 8 | byte], stop - size)


def feature_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it is from, and the number of words of each text."""
    raw = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    word = np.concatenate([[False], _WORD[raw]])
    start, stop = np.flatnonzero(~word[:-1] & word[1:]), np.flatnonzero(word[:-1] & ~word[1:])
    size = stop - start
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
    # The words alone, each followed by one space.
    kept = word[1:].copy()
    kept[stop] = True
    joined = np.where(_WORD[raw], _LOWER[raw], 0x20).astype(np.uint8)[kept]
    begin = np.cumsum(size + 1) - size - 1
    end = begin + size
    buckets, owner = [], []
    for n in range(LONGEST):
        whole = np.flatnonzero(text[:len(text) - n] == text[n:]) if len(text) > n else np.empty(0, np.int64)
        buckets.append(checksums(joined, begin[whole], end[whole + n] - begin[whole]) % BUCKETS)
        owner.append(text[whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owner), np.bincount(text, minlength=len(texts))


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in groups of about ``SLICE`` bytes, each with the place of its first text."""
    texts = texts.cast(pa.binary())
    group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield a, texts.slice(a, b - a).to_pylist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, texts in _groups(batch.column(0)):
            counts += np.bincount(feature_buckets(texts)[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""
    rows = (texts.select(F.coalesce("text", F.lit(""))).mapInArrow(_count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is likelier in the target, rounded down."""
    s, t = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([np.floor(1000 * log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(source.tolist(), target.tolist())]).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in _groups(batch.column(1)):
                bucket, text, words = feature_buckets(texts)
                # Whole numbers below 2 ** 53 add up exactly as doubles.
                weight = np.bincount(text, gains[bucket], minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(words),
                     pa.array(np.bincount(text, minlength=len(texts))), pa.array(weight.astype(np.int64))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        sums, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Every document with its ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank``.

    Drawn are ``percent`` of the documents with at least ``least_words`` words, the highest scores
    first and of equal ones the smaller id.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                      .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    weighed = weigh(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    scored = settle(weighed.select("doc_id", "n_features", "weight", (F.col("weight") + gumbel).alias("score"),
                                   (F.col("n_words") >= least_words).alias("eligible")), "document-weights")
    drawn = scored.where("eligible").count() * percent // 100
    placed = with_positions(settle(scored.orderBy(F.desc("eligible"), F.desc("score"), "doc_id"), "ranked-documents"))
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))
