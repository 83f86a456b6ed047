"""Current lines of a feed: the latest load of every file, each line once.

A file may land again under the same name; its latest load replaces the earlier ones. Lines
equal in all columns count once. Few lines of a feed have copies, so whole lines do not move to be
compared: only a hash of each line's file, load time and id does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators.marks import marked, marks

LINE = ["file_name", "load_time", "row_num"]


def latest_loads(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, file_name, load_time)`` of each file's latest load, one row per file."""
    keys = [*by, "file_name"]
    return df.groupBy(*keys).agg(F.max("load_time").alias("load_time"))


def latest_lines(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines of the latest load of each file, with their copies: enough for what copies cannot change.

    The files are far fewer than their lines, so every executor gets the list of their latest loads
    and no line moves.
    """
    return df.join(F.broadcast(latest_loads(df, by)), on=[*by, "file_name", "load_time"], how="left_semi")


def current_lines(df: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None
                  ) -> DataFrame:
    """Lines of the latest load of each file, copies removed.

    ``by`` names batch columns: the latest load is then taken within each batch, as an
    incremental load sees only its own batch. With ``columns`` only these are read and moved,
    beside the file, load time and line id that tell a line from its copies.

    Lines that may have a copy are compared in full; all others stay where they lie.
    """
    keys = [*by, "file_name", "load_time"]
    if columns is not None:
        df = df.select(*dict.fromkeys([*keys, "row_num", *columns]))
    kept = latest_lines(df, by)
    line = F.xxhash64(*LINE)
    repeated = df.groupBy(line.alias("line")).count().where("count > 1")
    single, suspects = marked(kept, line, marks(repeated, "line"))
    return single.unionByName(suspects.distinct())
