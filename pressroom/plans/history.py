"""What the insert-only dimensions leave out: later versions of their members, and metadata that
arrived only after an edition was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressroom.functions.dates import utc_date
from pressroom.operators.members import earliest_per_key
from pressroom.plans.feed_checks import member_rows

FILLED = {"title": "publication_title", "category": "publication_cat", "language": "publication_lang",
          "author_id": "author_id"}


def dimension_history(realigned: DataFrame) -> DataFrame:
    """Every version of stations, vendors, authors and editions with its period of validity.

    ``realigned`` holds the metadata lines of all file loads. At each load time a member has the
    attributes of its earliest line there; a version lasts as long as they stay the same.
    """
    at_load = earliest_per_key(member_rows(realigned), ["kind", "id", "load_time"], ["attrs"], ["file_name", "row_num"])
    by_time = Window.partitionBy("kind", "id").orderBy("load_time")
    is_new = (F.row_number().over(by_time) == 1) | ~F.col("attrs").eqNullSafe(F.lag("attrs").over(by_time))
    starts = at_load.withColumn("is_new", is_new).where("is_new")
    return starts.select("kind", "id", F.row_number().over(by_time).alias("version"), F.col("load_time").alias("valid_from"),
                         F.lead("load_time").over(by_time).alias("valid_to"), F.col("attrs").alias("attributes"))


def late_metadata(register: DataFrame, realigned: DataFrame) -> DataFrame:
    """Editions that no metadata described when they entered the star, with what their earliest
    line says by now. ``register`` tells with which day's batch each edition came."""
    editions = register.where("kind = 'edition'").select(F.col("code").alias("edid"), F.col("first_batch").alias("filed_on"))
    lines = realigned.select("load_time", "file_name", "row_num", F.col("publication_ed").alias("edid"),
                             utc_date("load_time").alias("described_on"), *[F.col(c).alias(a) for a, c in FILLED.items()])
    described = earliest_per_key(lines.where("edid is not null"), ["edid"], [*FILLED, "described_on"])
    return editions.join(described, "edid").where("described_on > filed_on").select("edid", *FILLED, "filed_on", "described_on")


def fill_products(products: DataFrame, late: DataFrame) -> DataFrame:
    """The product dimension with the attributes in ``late``; all else, ids included, stays."""
    news = late.select("edid", F.struct(*FILLED).alias("late"))
    value = lambda a: F.when(F.col("late").isNotNull(), F.col(f"late.{a}")).otherwise(F.col(a)).alias(a)
    return products.join(news, "edid", "left").select("product_id", "edid", "typ", *map(value, FILLED))
