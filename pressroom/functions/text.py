"""Text expressions: byte-order marks, blanks and space trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: Column | str) -> Column:
    """Remove one leading U+FEFF; anything else is left untouched."""
    return F.regexp_replace(_col(c), "^﻿", "")


def empty_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL, as the feeds' host database treated it."""
    c = _col(c)
    return F.when(c != "", c)


def trim_spaces(c: Column | str) -> Column:
    """Trim spaces (only spaces) at both ends; a blank result becomes NULL."""
    return empty_to_null(F.trim(_col(c)))


def replace_literal(c: Column | str, bad: str, good: str) -> Column:
    """Replace every occurrence of ``bad`` with ``good``, literally (no pattern)."""
    return F.replace(_col(c), F.lit(bad), F.lit(good))
