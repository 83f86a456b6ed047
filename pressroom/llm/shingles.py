"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240607)
#: A random value for each byte after folding A-Z to lower case; blanks count nothing.
BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES[_BLANK] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Multipliers by place in a shingle, so that order counts.
_PLACES = _RNG.integers(1 << 62, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
#: Powers up to this one are kept between calls, by their base.
_KEPT = 1 << 19
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]))


def _first_powers(base: np.uint64, n: int) -> np.ndarray:
    if n > _KEPT:
        return _powers(base, n)
    if int(base) not in _POWERS:
        _POWERS[int(base)] = _powers(base, _KEPT)
    return _POWERS[int(base)][:n]


def word_hashes(raw: np.ndarray, start: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A hash of each word of ``raw`` (``start`` holds their first places), from the value of each
    of its bytes. What stands between words must have the value 0."""
    # A polynomial in the word's bytes, moved to start at power 0.
    return mix(np.add.reduceat(values[raw] * _first_powers(_STEP, len(raw)), start)
               * _first_powers(_INVERSE, len(raw))[start])


def sort_each(values: np.ndarray, sizes: np.ndarray) -> None:
    """Sort every run of ``values`` in place; ``sizes`` are the lengths of the runs."""
    end = np.cumsum(sizes)
    for a, b in zip((end - sizes).tolist(), end.tolist()):
        values[a:b].sort()


def shingle_sets(texts: list[bytes], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text in ascending order, text after text, and how many
    each text has.

    A word is a run of bytes other than blanks, with A-Z in lower case. A text with fewer than
    ``words`` words has its whole sequence as its one shingle; one without words has none.
    """
    raw = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    blank = _BLANK[raw]
    start = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    text_end = np.cumsum([len(t) + 1 for t in texts])
    if not len(start):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    word = word_hashes(raw, start)
    last = np.searchsorted(start, text_end)
    first = np.concatenate([[0], last[:-1]])
    count = last - first
    shingle = word * _PLACES[0]
    for i in range(1, words):
        shingle[:-i] += word[i:] * _PLACES[i]
    # A short text's one shingle ends with the text.
    for i in np.flatnonzero((count > 0) & (count < words)):
        shingle[first[i]] = (word[first[i]:last[i]] * _PLACES[:count[i]]).sum(dtype=np.uint64)
    size = np.where(count < words, np.minimum(count, 1), count - words + 1)
    number = np.arange(len(word)) - np.repeat(first, count)
    shingle = mix(shingle[number < np.repeat(size, count)])
    sort_each(shingle, size)
    new = np.concatenate([[True], shingle[1:] != shingle[:-1]])
    begin = np.cumsum(size) - size
    new[begin[size > 0]] = True
    total = np.concatenate([[0], np.cumsum(new)])
    return shingle[new], total[begin + size] - total[begin]
