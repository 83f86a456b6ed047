"""Small documents made up for the tests, odd ones included."""

from pyspark.sql import DataFrame, SparkSession

#: Columns whose names the operators also use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word long, class string, root int, row string, slot int, id long, file string, toxic int, digest string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, lang, source) rows."""
    full = [(*row, *(None,) * (4 - len(row)))[:4] for row in rows]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, "x", 2, "y", 3, 4, "f", 1, "d") for r in full], SCHEMA).repartition(3)


def rows_of(df: DataFrame, key: str = "doc_id") -> dict:
    """The rows of a result by their key, which must be unique."""
    rows = df.collect()
    out = {row[key]: row for row in rows}
    assert len(out) == len(rows)
    return out
