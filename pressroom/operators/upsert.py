"""Replacing upsert on plain Parquet tables.

Parquet has no MERGE; the upsert is a null-safe anti join of the stored rows against the
incoming keys plus the incoming rows. A key present in the incoming rows therefore has its
values replaced, not added to; new keys are inserted; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.schemas import FACT_KEYS


def untouched(target: DataFrame, source: DataFrame, keys: Sequence[str] = tuple(FACT_KEYS),
              how: str = "left_anti") -> DataFrame:
    """Stored rows whose key the source does not hold (with ``how="left_semi"``: those whose key it holds)."""
    incoming = source.select(*[F.col(k).alias(f"__in_{k}") for k in keys])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(incoming[f"__in_{k}"])
        cond = c if cond is None else cond & c
    return target.join(incoming, cond, how)


def fact_upsert(target: DataFrame, source: DataFrame,
                keys: Sequence[str] = tuple(FACT_KEYS)) -> DataFrame:
    """Stored rows whose key the source does not touch, followed by all source rows."""
    return untouched(target, source, keys).unionByName(source)
