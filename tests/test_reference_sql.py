"""Each job against its reference SQL, on the smallest sample and on the odd sample (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from compare import same_rows
from conftest import data_dir, duck
from pressroom import jobs
from pressroom.plans import cleansing_sql, extracts_sql, feed_checks_sql, reports_sql, warehouse_sql
from pressroom.streaming import streams_sql

MODULES = [cleansing_sql, warehouse_sql, reports_sql, feed_checks_sql, extracts_sql, streams_sql]

CASES = sorted(
    (name[:-4].lower(), sql)
    for m in MODULES for name, sql in vars(m).items()
    if name.endswith("_SQL") and isinstance(sql, str) and hasattr(jobs, name[:-4].lower())
)


@pytest.fixture(scope="module")
def connections():
    return {ds: duck(ds) for ds in ["sf0.001", "odd"]}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, connections, dataset, job, sql):
    got = [tuple(r) for r in getattr(jobs, job)(spark, data_dir(dataset)).collect()]
    want = connections[dataset].execute(sql).fetchall()
    ok, msg = same_rows(got, want, rel=1e-9, abs_tol=1e-9)
    assert ok, msg
