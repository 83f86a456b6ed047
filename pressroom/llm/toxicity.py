"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. Each window of a
text is compressed with both, and the bytes that the toxic dictionary saves over the ordinary one
say how much the window reads like toxic text; a saving weighs more in a short window, which a
known word then fills. A document's two heaviest windows give its score through a table
calibrated on labelled documents.

A window is one word, so a single insult in a long text counts fully. Short windows would drown
in zstandard's fixed cost per block; every window and every dictionary entry therefore starts
with the same frame, so that a known word and its frame compress as one match. zstandard's own
trainer packs what is frequent, which is the same in both classes. The entries are chosen here by
contrast instead: word beginnings found in a fair share of toxic texts and hardly in others, and
against them the usual word beginnings of ordinary text.

The model is fitted on at most ``max_toxic`` and ``max_ordinary`` labelled documents. Defined
results: a null or empty text scores as a text without any toxic window; without labelled
documents of both kinds every score is 0; each row is scored by its own text, and a label counts for
every row with its id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.storage import settle

FRAME = b"<text-window-16>"
WINDOW = 40  # characters; longer words are several windows
CACHED_WINDOWS = 200_000
TEXTS = 200  # looked at together
TOP = 12  # heavier windows count as this


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    scores: list[float]  # by twice the heaviest window and the next one


def windows(text: str) -> set[str]:
    words = set(text.lower().split())
    return {w[i:i + WINDOW] for w in words for i in range(0, len(w), WINDOW)} if any(
        len(w) > WINDOW for w in words) else words


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(4, min(len(word), 12) + 1)] + [f"{word} "] * (len(word) > 2)


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update({b for w in windows(text) for b in _beginnings(w)})
    pieces = list(counts[0] | counts[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(pieces, pa.string()), pa.array([counts[1][p] for p in pieces], pa.int64()),
         pa.array([counts[0][p] for p in pieces], pa.int64())], names=["piece", "toxic", "ordinary"])


class _Saving:
    """What the toxic dictionary saves on a window, remembered for repeated windows."""

    def __init__(self, model: ToxicityModel):
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=16, chain_log=17, search_log=12, target_length=64, min_match=4,
            strategy=zstandard.STRATEGY_BTLAZY2, write_checksum=0, write_content_size=0, write_dict_id=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        self.known: dict[str, float] = {}
        self.compressors = []
        for content in (model.ordinary, model.toxic):
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=settings))

    def learn(self, new: list[str]) -> None:
        framed = [FRAME + w.encode() + b" " for w in new]
        sizes = np.fromiter(map(len, framed), np.uint64, len(framed))
        segments = np.stack([np.cumsum(sizes) - sizes, sizes], axis=1).tobytes()
        packed = zstandard.BufferWithSegments(b"".join(framed), segments)
        usual, toxic = (c.multi_compress_to_buffer(packed, threads=1) for c in self.compressors)
        saved = np.array([len(usual[i]) - len(toxic[i]) for i in range(len(new))])
        weight = np.clip(saved * np.sqrt(TOP / (sizes.astype(float) - len(FRAME))), 0, TOP)
        self.known.update(zip(new, weight.tolist()))

    def levels(self, texts: list[str]) -> list[int]:
        """Twice the heaviest window and the next one of each text, from 0 to ``3 * TOP``."""
        split = [windows(t) for t in texts]
        if len(self.known) > CACHED_WINDOWS:
            self.known.clear()
        if new := list(set().union(*split).difference(self.known)):
            self.learn(new)
        top = [(*nlargest(2, map(self.known.__getitem__, words)), 0, 0) for words in split]
        return [round(2 * best + second) for best, second, *_ in top]


def _savings(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """The first column of ``rows`` (``text`` being the second) with the text's ``level``."""
    name = rows.columns[0]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saving = _Saving(model)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                levels = saving.levels([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(levels, pa.int32())],
                                                 names=[name, "level"])

    return rows.mapInArrow(measure, f"{name} {rows.schema[0].dataType.simpleString()}, level int")


def _rising(rates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The closest rates that never fall (pool adjacent violators)."""
    pools: list[list[float]] = []
    for rate, count in zip(rates, counts):
        pools.append([rate, count, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, j) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.concatenate([[rate] * size for rate, _, size in pools])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 1200, max_ordinary: int = 2400,
                 min_share: float = 0.02, contrast: float = 60.0) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    A toxic entry occurs in at least ``min_share`` of the toxic texts, and ``contrast`` times as
    often there as in ordinary ones.
    """
    docs = docs.select("doc_id", "text")
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select(
        F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    draw = [F.xxhash64("id"), "id"]
    picked = (marked.where("toxic = 1").orderBy(*draw).limit(max_toxic)
              .unionByName(marked.where("toxic = 0").orderBy(*draw).limit(max_ordinary)))
    sample = settle(docs.where("text is not null").join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
                    .select("toxic", "text").repartition(16), "toxicity-sample")
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(FRAME, FRAME, [0.0] * (3 * TOP + 1))
    counts = settle(sample.mapInArrow(_count_beginnings, "piece string, toxic long, ordinary long")
                    .groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
                    "toxicity-counts")
    telling = {row.piece: row.toxic for row in counts.where(
        (F.col("toxic") >= max(3, min_share * sizes[1]))
        & (F.col("toxic") / sizes[1] > contrast * (F.col("ordinary") + 0.5) / sizes[0])).collect()}
    entries = [p for p in telling if not any(
        q != p and q.startswith(p) and n >= 0.8 * telling[p] for q, n in telling.items())]
    usual = [row.piece for row in counts.where("length(piece) = 4 and piece not like '% '")
             .orderBy(F.desc("ordinary"), "piece").limit(1000).collect()]
    # The most frequent entries come last, where matches are cheapest.
    content = lambda pieces: b"".join(FRAME + p.encode() for p in reversed(pieces)) or FRAME
    model = ToxicityModel(content(sorted(entries, key=lambda p: (-telling[p], p))), content(usual), [])

    seen = np.zeros((2, 3 * TOP + 1))
    for row in _savings(sample, model).groupBy("toxic", "level").count().collect():
        seen[row.toxic, row.level] += row["count"]
    total = seen.sum(axis=0)
    # Levels that the sample lacks lean on their neighbours; the ends on none and full.
    rates = (seen[1] + 1e-3 * np.linspace(0, 1, len(total))) / (total + 1e-3)
    return ToxicityModel(model.toxic, model.ordinary, _rising(rates, total + 1e-3).tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` with its ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on)."""
    table = F.array(*map(F.lit, model.scores))
    scored = _savings(docs.select("doc_id", "text"), model).select(
        "doc_id", F.get(table, F.col("level")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic. Rows are kept or left out as they are
    scored, so no text moves."""
    model = fit_toxicity(docs, labels)
    toxic, text = np.array(model.scores) >= 0.5, docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saving = _Saving(model)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                levels = saving.levels([t or "" for t in part.column(text).to_pylist()])
                yield part.filter(pa.array(~toxic[levels]))

    return docs.mapInArrow(keep, docs.schema)
