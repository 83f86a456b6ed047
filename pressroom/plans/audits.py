"""Audits of the star: constraints that gate a load, and reported checks.

Parquet enforces no keys, so the warehouse's primary, unique, not-null, foreign-key and flag
rules are counted here. ``constraint_violations`` is the gate every load passes before it is
published; the other audits are reported, never enforced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators.audits import (
    count_duplicated,
    count_orphans,
    count_where,
    labelled_counts,
    outside_ranges,
    unpivot_counts,
)
from pressroom.plans.star import Star
from pressroom.schemas import FACT_KEYS

RANGES = {"discount": (0, 1), "humidity": (0, 100), "gross_margin_pct": (-100, 100)}


# Gate rule of each fact foreign key, by the column of ``orphan_key_audit`` that counts it.
FACT_FK_RULES = {"bad_time_fk": "fact_time_fk", "bad_dc_fk": "fact_dc_fk",
                 "bad_product_fk": "fact_product_fk", "bad_channel_fk": "fact_channel_fk",
                 "bad_vendor_fk": "fact_vendor_fk"}


def enforce_constraints(star: Star) -> DataFrame:
    """One row per rule with the number of violating rows; all are 0 for a correct load.

    For a uniqueness rule the violating rows are those whose key occurs more than once,
    NULLs comparing equal. A NULL fact key is a foreign-key violation except for the
    vendor, which may be NULL. The five fact foreign keys are checked in one pass over the
    fact (``orphan_key_audit``) rather than one anti join, and one fact scan, per key.
    """
    t, dc, a = star.dim_time, star.dim_dc, star.dim_author
    p, v, c, f = star.dim_product, star.dim_vendor, star.dim_channel, star.fact
    rules = {
        "time_id_unique": count_duplicated(t, ["time_id"]),
        "dt_unique": count_duplicated(t, ["dt"]),
        "dt_not_null": count_where(t, F.col("dt").isNull()),
        "is_weekend_y_n": count_where(t, F.col("is_weekend").isNotNull()
                                      & ~F.col("is_weekend").isin("Y", "N")),
        "dc_id_unique": count_duplicated(dc, ["dc_id"]),
        "author_id_unique": count_duplicated(a, ["author_id"]),
        "product_id_unique": count_duplicated(p, ["product_id"]),
        "product_author_fk": count_orphans(p, "author_id", a, null_is_orphan=False),
        "vendor_id_unique": count_duplicated(v, ["vendor_id"]),
        "channel_id_unique": count_duplicated(c, ["channel_id"]),
        "channel_code_unique": count_duplicated(c, ["channel_code"]),
        "channel_code_not_null": count_where(c, F.col("channel_code").isNull()),
        "fact_keys_not_null": count_where(f, F.col("time_id").isNull() | F.col("dc_id").isNull()
                                          | F.col("product_id").isNull()
                                          | F.col("channel_id").isNull()),
        "fact_grain_unique": count_duplicated(f, FACT_KEYS),
    }
    fks = orphan_key_audit(star).select(*[F.col(c).alias(r) for c, r in FACT_FK_RULES.items()])
    return labelled_counts(rules, "rule").unionByName(
        unpivot_counts(fks, list(FACT_FK_RULES.values()), "rule", "violations"))


def constraint_violations(star: Star) -> dict[str, int]:
    """The constraint counts as a small dict on the driver, for the load gate."""
    return {r["rule"]: int(r["violations"]) for r in enforce_constraints(star).collect()}


def null_key_audit(fact: DataFrame) -> DataFrame:
    """Fact rows missing each required key; 0 on an empty fact."""
    return fact.agg(*[
        F.count_if(F.col(k).isNull()).cast("bigint").alias(f"null_{k}")
        for k in ["time_id", "dc_id", "product_id", "channel_id"]
    ])


def orphan_key_audit(star: Star) -> DataFrame:
    """Fact rows whose key has no member, in one pass over the fact.

    Each dimension contributes its distinct keys with a marker, joined to the fact by a left
    join; distinct keys keep a damaged dimension with repeated keys from multiplying rows.
    A NULL key counts as bad, except the vendor, which may be NULL.
    """
    f = star.fact.select("time_id", "dc_id", "product_id", "channel_id", "vendor_id")
    dims = {"time_id": star.dim_time, "dc_id": star.dim_dc, "product_id": star.dim_product,
            "channel_id": star.dim_channel, "vendor_id": star.dim_vendor}
    for key, dim in dims.items():
        hits = dim.select(key).where(F.col(key).isNotNull()).distinct() \
                  .withColumn(f"__hit_{key}", F.lit(True))
        f = f.join(hits, on=key, how="left")
    names = {"time_id": "bad_time_fk", "dc_id": "bad_dc_fk", "product_id": "bad_product_fk",
             "channel_id": "bad_channel_fk", "vendor_id": "bad_vendor_fk"}
    aggs = []
    for key, name in names.items():
        missing = F.col(f"__hit_{key}").isNull()
        if key == "vendor_id":
            missing = missing & F.col(key).isNotNull()
        aggs.append(F.count_if(missing).cast("bigint").alias(name))
    return f.agg(*aggs)


def range_check_audit(fact: DataFrame) -> DataFrame:
    """Non-NULL fact values outside their documented closed ranges; reported only."""
    return outside_ranges(fact, RANGES, label="check")


def warehouse_row_counts(star: Star) -> DataFrame:
    """Row count of each of the seven star tables."""
    parts = {name: df.agg(F.count(F.lit(1)).alias("violations"))
             for name, df in star.tables().items()}
    return labelled_counts(parts, "table_name").withColumnRenamed("violations", "row_count")


def _measure_sums(df: DataFrame, measures: list[str], name: str) -> DataFrame:
    totals = df.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(38,4)").alias(m)
                      for m in measures])
    rows = [F.struct(F.lit(m).alias("measure"), F.col(m).alias(name)) for m in measures]
    return totals.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def reconciliation(feed_rows: DataFrame, rejected_rows: DataFrame, fact: DataFrame,
                   measures: list[str]) -> DataFrame:
    """Per summed measure: feed total, rejected total, fact total and the difference, which
    is 0 when nothing was lost or counted twice. NULLs count as 0."""
    out = (_measure_sums(feed_rows, measures, "feed_total")
           .join(_measure_sums(rejected_rows, measures, "rejected_total"), "measure")
           .join(_measure_sums(fact, measures, "fact_total"), "measure"))
    diff = F.col("feed_total") - F.col("rejected_total") - F.col("fact_total")
    return out.withColumn("difference", diff.cast("decimal(38,4)"))
