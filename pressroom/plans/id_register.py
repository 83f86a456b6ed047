"""The lasting register of surrogate ids.

Reports and exports quote the ids of dates, products and channels, so an id must keep its meaning
for good: when a day is applied again, when the whole star is reloaded, and when no current line
holds the member any longer. A load takes the ids of its new members from the register and gives
those that it lacks the next free ones. Each version of the star stores the register as it stood
before its publication; the next load goes on from the newest one.

Editions and product types share one row of ids, since both are products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.operators.members import assign_surrogate_keys, max_id

REGISTER = "id_register"
REGISTER_SCHEMA = "kind string, code string, id bigint, first_batch date"

#: Kind and code by which the register knows the members of each dimension.
CODES = {
    "dim_time": (F.lit, "date", "CAST(dt AS string)", "time_id"),
    "dim_channel": (F.lit, "channel", "channel_code", "channel_id"),
    "dim_product": (F.expr, "IF(edid IS NULL, 'type', 'edition')", "COALESCE(edid, typ)", "product_id"),
}


def coded(members: DataFrame, dimension: str, *more: str) -> DataFrame:
    """``kind`` and ``code`` of a dimension's members, and the columns ``more``."""
    make, kind, code, _ = CODES[dimension]
    return members.select(make(kind).alias("kind"), F.expr(code).alias("code"), *more)


def give_ids(new: DataFrame, existing: DataFrame, dimension: str, key: Sequence[str],
             register: DataFrame | None) -> DataFrame:
    """The ``new`` members with their ids: the registered one, else the next free one."""
    make, kind, code, id_col = CODES[dimension]
    if register is None:
        return assign_surrogate_keys(new, key, id_col, max_id(existing, id_col))
    kinds = ["edition", "type"] if dimension == "dim_product" else [kind]
    ids = register.where(F.col("kind").isin(kinds)).select(
        F.col("kind").alias("__kind"), F.col("code").alias("__code"), F.col("id").alias(id_col))
    same = (make(kind) == F.col("__kind")) & (F.expr(code) == F.col("__code"))
    known = new.join(ids, same).drop("__kind", "__code")
    return known.unionByName(assign_surrogate_keys(new.join(ids, same, "left_anti"), key, id_col, max_id(ids, id_col)))


def grow_register(register: DataFrame | None, dimensions: dict[str, DataFrame], batch: Column,
                  batches: DataFrame | None = None) -> DataFrame:
    """``register`` and the members of ``dimensions`` (as stored) that it lacks.

    They came with ``batch``, or with the batch that ``batches`` (``kind``, ``code``,
    ``first_batch``) names.
    """
    members = None
    for name, df in dimensions.items():
        part = coded(df.withColumn("id", F.col(CODES[name][3])), name, "id")
        members = part if members is None else members.unionByName(part)
    if register is not None:
        members = members.join(register, ["kind", "code"], "left_anti")
    if batches is None:
        members = members.withColumn("first_batch", batch.cast("date"))
    else:
        members = members.join(batches, ["kind", "code"], "left").withColumn("first_batch", F.col("first_batch").cast("date"))
    return members if register is None else register.unionByName(members)
