"""The star: six dimensions and the fact, as stored and as reports read it."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressroom.schemas import GRAIN, GRAIN_IDS, MEASURES

TABLE_SCHEMAS = {
    "dim_time": "time_id bigint, dt date, day_no int, month_no int, year_no int, "
                "quarter_no int, is_weekend string",
    "dim_dc": "dc_id string, name string, region string, mgr string",
    "dim_author": "author_id string, first_name string, last_name string, country string, "
                  "primary_genre string",
    "dim_product": "product_id bigint, edid string, typ string, title string, "
                   "category string, language string, author_id string",
    "dim_vendor": "vendor_id string, vendor_name string, vendor_score decimal(18,4)",
    "dim_channel": "channel_id bigint, channel_code string, channel_name string",
    "fact_production_sales":
        "fact_id string, time_id bigint, dc_id string, product_id bigint, channel_id bigint, "
        "vendor_id string, printrun bigint, binding_cost decimal(28,4), "
        "units_sold decimal(28,4), unit_price double, discount double, "
        "revenue decimal(28,4), returns_count bigint, temperature double, humidity double, "
        "vendor_score double, gross_margin_pct double, load_ts timestamp, year_no int, month_no int",
}

REJECTED_SCHEMA = (
    "file_name string, load_time timestamp, row_num bigint, dateid_raw string, "
    "reading_dt date, stncode string, pd bigint, bc decimal(18,4), "
    "units_sold decimal(18,4), rv bigint, rev decimal(18,4), tmp decimal(18,4), "
    "hmd decimal(18,4), vscr decimal(18,4), typ string, notes string, reason string"
)


@dataclass(frozen=True)
class Star:
    """The seven tables of one published load."""

    dim_time: DataFrame
    dim_dc: DataFrame
    dim_author: DataFrame
    dim_product: DataFrame
    dim_vendor: DataFrame
    dim_channel: DataFrame
    fact_production_sales: DataFrame

    @property
    def fact(self) -> DataFrame:
        return self.fact_production_sales

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **tables: DataFrame) -> "Star":
        return Star(**{**self.tables(), **tables})


_SCHEMAS: dict[str, StructType] = {}


def table_schema(spark: SparkSession, name: str) -> StructType:
    """The stored schema of a star table (parsed once per process)."""
    if name not in _SCHEMAS:
        _SCHEMAS[name] = spark.createDataFrame([], TABLE_SCHEMAS[name]).schema
    return _SCHEMAS[name]


def conform_to(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table's columns in its stored order and types."""
    schema = table_schema(df.sparkSession, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_star(spark: SparkSession) -> Star:
    return Star(**{name: spark.createDataFrame([], table_schema(spark, name))
                   for name in TABLE_SCHEMAS})


def fact_id(dt: Column) -> Column:
    """A hash of a fact row's date ``dt`` and its other lasting ids."""
    ids = [dt, *[F.col(c) for c in GRAIN_IDS if c != "dt"]]
    return F.md5(F.concat_ws("|", *[F.coalesce(F.concat(F.lit("v:"), c.cast("string")), F.lit("n")) for c in ids]))


def fact_by_grain(star: Star) -> DataFrame:
    """The fact with its natural grain (date, DC, edition or type, channel code, vendor).

    Dimensions are far smaller than the fact; the planner broadcasts them when their
    measured size allows and falls back to a shuffle join otherwise.
    """
    fact = star.fact
    t = star.dim_time.select("time_id", "dt")
    p = star.dim_product.select("product_id", "edid", "typ")
    c = star.dim_channel.select("channel_id", "channel_code")
    out = fact.join(t, "time_id").join(p, "product_id").join(c, "channel_id")
    return out.select(*GRAIN, *MEASURES, "load_ts")
