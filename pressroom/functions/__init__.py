"""Column expressions shared by the jobs; all are built from ``pyspark.sql.functions``."""

from pressroom.functions.dates import (
    SENTINEL_DATE,
    mixed_date,
    utc_date,
    warehouse_date,
)
from pressroom.functions.numbers import (
    guarded_decimal,
)
from pressroom.functions.text import (
    empty_to_null,
    strip_bom,
    trim_spaces,
)

__all__ = [
    "SENTINEL_DATE",
    "empty_to_null",
    "guarded_decimal",
    "mixed_date",
    "strip_bom",
    "trim_spaces",
    "utc_date",
    "warehouse_date",
]
