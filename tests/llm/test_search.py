"""Top-k search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from pressroom.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score int, shard int"


def _expected(rows, k):
    usable = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows
              if v is not None and None not in v and np.isfinite(v).all()}
    out = []
    for q in (i for i in usable if i % 5 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:k]
        out += [(q, n, i, -score) for n, (score, i) in enumerate(best, 1)]
    return sorted(out)


def test_matches_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 6)).round(1))]
    rows += [(2000 + i, [0.5, 0.25, 0.0, 0.0, 0.0, 1.0]) for i in range(600)]  # ties
    rows += [(3000, None), (3005, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3010, [float("nan")] * 6), (3015, [float("inf")] * 6),
             (3020, [1.0, 2.0]), (3021, [1.0, -2.0]), (3025, [1.0]), (3030, [])]
    for k, shard, block in ((5, 200, 100), (3, 10_000, 10_000)):
        found = top_k(spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA), F.col("vec_id") % 5 == 0,
                      k=k, shard_rows=shard, block_rows=block)
        assert sorted(map(tuple, found.collect())) == _expected(rows, k)
    assert top_k(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_repeated_query_rows_are_asked_once(spark):
    rows = [(0, [1.0])] * 2 + [(0, [2.0])] + [(i, [float(i)]) for i in range(1, 5)] + [(4, [4.0])]
    found = top_k(spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA), F.col("vec_id") == 0, k=5, scale=1)
    assert sorted((r["rank"], r.vec_id, r.score) for r in found.collect()) == [(1, 4, 4), (2, 4, 4), (3, 3, 3), (4, 2, 2), (5, 1, 1)]
