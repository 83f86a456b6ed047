"""Importance resampling against zlib's checksums and a plain computation."""

import hashlib
import re
import zlib
from math import floor, log

import numpy as np

from pressroom.llm.resampling import checksums, resample
from tests.llm.odd_rows import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_checksums_equal_zlib():
    rng = np.random.default_rng(2)
    raw = rng.integers(0, 256, 300_000).astype(np.uint8)
    for longest in (40, 700, 200_000):
        size = np.concatenate([rng.integers(1, longest, 50), [1, 63, 64, 65, 128, 129]])
        start = rng.integers(0, len(raw) - size)
        assert checksums(raw, start, size).tolist() == [zlib.crc32(raw[a:a + n].tobytes()) for a, n in zip(start, size)]


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs], len(words)


def _expected(rows, target, percent):
    s, t = np.zeros(10_000, int), np.zeros(10_000, int)
    for counts, texts in ((s, [r[1] for r in rows]), (t, target)):
        for text in texts:
            np.add.at(counts, _features(text)[0], 1)
    gain = [floor(1000 * log((b + 1) * (s.sum() + 10_000) / ((a + 1) * (t.sum() + 10_000)))) for a, b in zip(s, t)]
    out, fit = [], []
    for i, text in rows:
        buckets, n_words = _features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        out.append((i, len(buckets), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))))
        fit += [(-out[-1][3], i)] * (n_words >= 20)
    drawn = {i: rank for rank, (_, i) in enumerate(sorted(fit)[:percent * len(fit) // 100], 1)}
    return sorted((*row, drawn.get(row[0], 0)) for row in out)


def test_matches_plain_computation(spark):
    rng = np.random.default_rng(7)
    words = ["Alpha", "beta", "Ä", "naïve", "x-ray", "don't", "42", "_", "z" * 90, "\x00", " ", "日本"]
    draw = lambda n: " ".join(rng.choice(words, n))
    rows = [(i, draw(rng.integers(0, 60))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "--- ..."), (503, draw(40_000)), (504, "q" * 100_000 + " end")]
    target = [draw(30) + " beta beta beta" for _ in range(20)] + [None]
    found = resample(documents(spark, rows), documents(spark, list(enumerate(target))), percent=30).collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"] or 0) for r in found) == _expected(rows, target, 30)
    assert resample(documents(spark, []), documents(spark, [])).count() == 0


def test_repeated_rows_each_take_a_place(spark):
    rows = [(1, "word " * 30)] * 4 + [(None, "word " * 30)]
    found = resample(documents(spark, rows), documents(spark, rows), percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4, 5]
