"""Collocations against counts over every phrase, in plain Python."""

import random
import re
from collections import Counter

import numpy as np

from pressroom.llm import collocations
from pressroom.llm.collocations import Parts, count_pairs, find_collocations
from tests.llm.odd_rows import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, least, top):
    counts, total = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        total[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {q for p, n in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if (q := (p[0], *p[i:j])) != p and 100 * n >= 80 * frequent[q]}
    best = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in covered:
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k in range(1, len(words))
                                 for l, r in [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])])
            best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, found in best.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1))


def test_matches_plain_counts(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "a", "new", "york", "city", "naïve", "Ünder", "x1", "-", "a" * 50] + [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    draw = lambda n: "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x1c "])
                             for w in rng.choices(vocabulary, weights, k=n))
    rows = [(i, draw(rng.randint(0, 80)) + rng.choice(["", " New York City hall", "of the of the of the"]),
             rng.choice(["en", "de", None, "und"]), None) for i in range(300)]
    rows += [(900, None, "en", None), (901, "", "fr", None), (902, "...", "en", None), (903, draw(30_000), "en", None),
             (904, "same old words here " * 40, "xx", None)] + rows[:5]
    for least, top in ((30, 2000), (5, 40)):
        found = find_collocations(documents(spark, rows), least=least, top=top)
        assert sorted(map(tuple, found.collect())) == _expected(rows, least, top)
    assert find_collocations(documents(spark, [])).count() == 0


def test_dense_and_sparse_tiles_agree():
    rng = np.random.default_rng(1)
    names = rng.integers(1, 1 << 63, 3000, dtype=np.uint64)
    hashes = names[np.minimum(rng.geometric(0.02, 400_000), 2999)]
    at = np.arange(0, len(hashes) - 1, 1)
    ranked = names[:2500]
    order = np.argsort(ranked)
    table = np.zeros(1, np.uint8)
    expected = Counter(zip(hashes[:-1].tolist(), hashes[1:].tolist()))
    for parts in (Parts(ranked[order], order, ranked, table), Parts(ranked[:0], order[:0], ranked[:0], table)):
        got = Counter()
        for a, b, n in zip(*(x.tolist() for x in count_pairs(hashes, at, parts))):
            got[a, b] += n
        assert got == expected
    assert len(at) > collocations.DENSE * collocations.SIDE ** 2  # so a tile was dense
