"""Guarded numeric reads of text: a value is taken only when its text has the expected shape.

A bare ``try_cast`` would also accept ``1e3`` or ``.5``; the feeds' rules do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressroom.functions.text import _col

DECIMAL = "decimal(18,4)"

# Optional minus, digits, optional fraction of at least one digit.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Whole numbers may be written with zeros after the point.
WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?\z"
# Units as the warehouse reads them: a trailing dot is allowed ("12.").
WAREHOUSE_UNITS = r"^-?[0-9]+\.?[0-9]*\z"
# Units as the extracts read them, after trimming.
EXTRACT_UNITS = r"^-?[0-9]+(\.[0-9]*)?\z"


def guarded_decimal(c: Column | str, pattern: str = PLAIN_DECIMAL, default=None,
                    dtype: str = DECIMAL) -> Column:
    """The text as a decimal when it matches ``pattern`` and fits ``dtype``, else ``default``."""
    c = _col(c)
    value = F.when(c.rlike(pattern), c.try_cast(dtype))
    if default is not None:
        value = F.coalesce(value, F.lit(default).cast(dtype))
    return value
