"""Language identification by the nearest centroid.

A text becomes a vector of its three-byte sequences (letters only, folded to lower case), hashed
to a fixed length, damped and weighted by how rare each sequence is among the training texts.
Every language has a few centroids, found by clustering its training texts. A text gets the
language of the most similar centroid; one that is far from all of them is marked as rejected.

The model is fitted on at most ``per_lang`` labelled texts of each language, picked by a hash of
their id. Defined results: a text without any letter is ``und`` with a score of 0; rows that repeat an
id are each judged by their own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressroom.llm.storage import settle

UNKNOWN = "und"
BITS = 12
SIZE = 1 << BITS
#: Texts counted together, and bytes looked at together.
GROUP, SLICE = 64, 1 << 22
#: Parts of a language that each pick training texts.
PARTS = 16

_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # of each sequence
    centroids: np.ndarray  # one row each, of length 1
    owner: np.ndarray  # the language of each centroid


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def sequence_counts(texts: list[bytes]) -> np.ndarray:
    """Damped counts of the hashed three-byte sequences, one row per text."""
    sizes = np.array([len(t) + 2 for t in texts])
    raw = _FOLD[np.frombuffer(b"".join(t + b"  " for t in texts) + b"  ", np.uint8)]
    ends = np.cumsum(sizes)
    counts = np.zeros(len(texts) * SIZE)
    for start in range(0, int(ends[-1]), SLICE):
        stop = min(start + SLICE, int(ends[-1]))
        part = raw[start:stop + 2].astype(np.uint32)
        code = (part[:-2] | part[1:-1] << 8 | part[2:] << 16) * np.uint32(2654435761) >> (32 - BITS)
        owner = np.repeat(np.arange(len(texts)), np.diff(np.clip(np.append(0, ends), start, stop)))
        counts += np.bincount(owner * SIZE + code, minlength=len(counts))
    return np.log1p(counts).reshape(len(texts), SIZE).astype(np.float32)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means, started from texts that are far apart."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[[(vectors @ centroids.T).max(axis=1).argmin()]]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.vstack([_unit(vectors[nearest == i].mean(axis=0, keepdims=True))
                               if (nearest == i).any() else centroids[[i]] for i in range(len(centroids))])
    return centroids


def fit_languages(labelled: DataFrame, per_lang: int = 400, clusters: int = 3) -> LanguageModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``lang``); rows without text or language are left out."""
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    # Each language is dealt into parts that pick first, so that no task ranks all rows of a common one.
    drawn = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = rows.select("doc_id", F.col("lang").alias("of")).withColumn("part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(PARTS)))
    for keys in (["of", "part"], ["of"]):
        ids = (ids.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*drawn)))
               .where(F.col("nth") <= per_lang).drop("nth"))
    picked = ids.select(F.col("doc_id").alias("id")).distinct()
    # At most per_lang ids of each language.
    sample = settle(rows.join(F.broadcast(picked), F.col("doc_id") == F.col("id"), "left_semi")
                    .select("lang", "text"), "language-sample")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = [t.encode() for t in group["text"]]
        vectors = np.vstack([sequence_counts(texts[i:i + GROUP]) for i in range(0, len(texts), GROUP)])
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "texts": [len(texts)],
                             "having": [(vectors > 0).sum(axis=0).astype(float)],
                             "centroids": [_cluster(_unit(vectors), clusters).ravel().astype(float)]})

    fitted = sorted(sample.groupBy("lang").applyInPandas(
        fit, "lang string, texts long, having array<double>, centroids array<double>").collect())
    if not fitted:
        return LanguageModel([], np.ones(SIZE), np.zeros((0, SIZE)), np.zeros(0, int))
    having = np.sum([row.having for row in fitted], axis=0)
    weights = np.log((1 + sum(row.texts for row in fitted)) / (1 + having)) + 0.1
    parts = [np.reshape(row.centroids, (-1, SIZE)) for row in fitted]
    return LanguageModel([row.lang for row in fitted], weights.astype(np.float32),
                         _unit(np.vstack(parts) * weights).astype(np.float32),
                         np.repeat(np.arange(len(parts)), [len(p) for p in parts]))


def identify_languages(docs: DataFrame, model: LanguageModel, min_similarity: float = 0.2) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``."""
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), GROUP):
                part = batch.slice(at, GROUP)
                known = part.column(2).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
                names, scores = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if known.any():
                    texts = [part.column(1)[int(i)].as_py().encode() for i in np.flatnonzero(known)]
                    near = _unit(sequence_counts(texts) * model.weights) @ model.centroids.T
                    names[known] = np.array(model.languages, object)[model.owner[near.argmax(axis=1)]]
                    scores[known] = np.clip(near.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores),
                     pa.array(scores < min_similarity)], names=["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
            .mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, rejected boolean"))
