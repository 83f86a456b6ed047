"""Approximate search against all inner products."""

import os

import numpy as np
from pyspark.sql import functions as F

from pressroom.llm.graph_search import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, score int, shard int"


def _expected(vectors, k, every):
    """For each query the best (-product, id) among all others."""
    out = {}
    for q in (i for i in vectors if i % every == 0):
        out[q] = sorted((-float(vectors[q] @ v), i) for i, v in vectors.items()
                        if i != q and len(v) == len(vectors[q]))[:k]
    return out


def test_small_shards_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (v * rng.uniform(0.2, 3)).tolist()) for i, v in enumerate(rng.integers(-4, 5, (300, 5)) / 4) if v.any()]
    rows += [(1000 + i, [0.5, 0.25, 0.0, 0.0, 1.0]) for i in range(150)]  # copies, so many ties
    odd = [(3000, None), (3005, [1.0, None, 0.0, 0.0, 0.0]), (3010, [float("nan")] * 5), (3015, [float("inf")] * 5),
           (3020, [0.0] * 5), (3025, []), (None, [1.0] * 5)]
    rows += [(3030, [1.0, 2.0]), (3031, [1.0, -2.0]), (3035, [1.0])]
    table = spark.createDataFrame([(*r, 1, 2, 3) for r in rows + odd + rows[:30]], SCHEMA)
    found = nearest(table, F.col("vec_id") % 5 == 0, k=7, shard_rows=130, width=160).collect()
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    expected = [(q, n, i, -s) for q, best in _expected(vectors, 7, 5).items() for n, (s, i) in enumerate(best, 1)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(found)] == [e[:3] for e in sorted(expected)]
    assert np.allclose([r.score for r in sorted(found)], [e[3] for e in sorted(expected)], atol=1e-12)
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_recall_over_whole_table(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rng = np.random.default_rng(5)
    random = spark.createDataFrame(list(enumerate(rng.normal(size=(6000, 24)).tolist())), "vec_id long, embedding array<double>")
    for vectors in (table, random):
        rows = dict(vectors.select("vec_id", "embedding").where("embedding is not null").collect())
        expected = {(q, i) for q, best in _expected({i: np.array(v) for i, v in rows.items()}, 20, 20).items() for _, i in best}
        found = {(r.query_id, r.vec_id) for r in nearest(vectors, F.col("vec_id") % 20 == 0, shard_rows=3000).collect()}
        assert len(found) == len(expected) and len(found & expected) >= 0.9 * len(expected)
