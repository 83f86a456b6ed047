"""Versioned, all-or-nothing publishing of the star on plain Parquet.

Every load writes all of its tables into a new version directory and only then writes the
version's manifest. Readers and restarts take the newest version that has a manifest, so a
load that stops part-way is never seen: readers keep the previously published star. A
version directory is never overwritten, and nothing is deleted.

Layout under the store root::

    v000001/dim_time/ ... v000001/fact_production_sales/year_no=.../month_no=.../ v000001/_MANIFEST
    v000002/...

The manifest is a small JSON document written last; it records the load time stamp, the
batches applied so far and anything else a restart needs.
"""

from __future__ import annotations

import json
import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pressroom.operators.upsert import untouched
from pressroom.plans.facts import margin_pct
from pressroom.plans.id_register import REGISTER, REGISTER_SCHEMA
from pressroom.plans.star import REJECTED_SCHEMA, Star, conform_to, fact_id, table_schema
from pressroom.schemas import FACT_KEYS, FACT_PARTS, STAR_TABLES

#: So many grains fit into the memory of every executor.
FEW_GRAINS = 1_000_000
MANIFEST, CLAIM = "_MANIFEST", "_CLAIM"
_VERSION = re.compile(r"^v(\d{6})$")


class LoadRejected(RuntimeError):
    """The constraint gate found violations; the load was not published."""

    def __init__(self, violations: dict[str, int]):
        self.violations = violations
        super().__init__(f"load rejected by constraints: {violations}")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, where loads are published."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for the warehouse")
    return root.rstrip("/")


class _Fs:
    """Thin access to the Hadoop file system that holds the store (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._path(path)))

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self._path(path))]

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self._path(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def write_whole(self, path: str, text: str) -> None:
        """Write the file under another name and move it into place, so it is never seen half done."""
        self.write_text(f"{path}.part", text)
        if not self.fs.rename(self._path(f"{path}.part"), self._path(path)):
            raise OSError(f"could not move {path} into place")

    def claim(self, path: str) -> bool:
        """Create an empty file; False if it is there already."""
        try:
            self.write_text(path, "")
        except Py4JJavaError:
            if self.exists(path):
                return False
            raise
        return True

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def stamp(self, path: str) -> tuple[int, int]:
        """Total size and latest modification time of a file or directory tree."""
        p = self._path(path)
        summary = self.fs.getContentSummary(p)
        files = self.fs.listFiles(p, True)
        latest = 0
        while files.hasNext():
            latest = max(latest, files.next().getModificationTime())
        return int(summary.getLength()), int(latest)


class WarehouseStore:
    """Published versions of the star under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def _versions(self) -> list[int]:
        found = (_VERSION.match(name) for name in self._fs.children(self.root))
        return sorted(int(m.group(1)) for m in found if m)

    def _dir(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def latest(self) -> tuple[int, dict] | None:
        """Newest complete version and its manifest; incomplete versions are ignored."""
        for version in reversed(self._versions()):
            marker = f"{self._dir(version)}/{MANIFEST}"
            if self._fs.exists(marker) and (text := self._fs.read_text(marker)):
                return version, json.loads(text)
        return None

    def manifest(self, version: int) -> dict:
        return json.loads(self._fs.read_text(f"{self._dir(version)}/{MANIFEST}"))

    def read(self, version: int, fact_parts: dict[str, int] | None = None) -> Star:
        """The star of a version; its fact is assembled from the months its manifest names
        (``fact_parts``: month as ``year-month`` -> version holding that month's rows)."""
        base = self._dir(version)
        if fact_parts is None:
            fact_parts = self.manifest(version)["fact_parts"]
        kept = self.manifest(version).get("tables", {}) if self._fs.exists(f"{base}/{MANIFEST}") else {}
        tables = {name: self.spark.read.parquet(f"{self._dir(kept.get(name, version))}/{name}")
                  for name in STAR_TABLES if name != "fact_production_sales"}
        return Star(**tables, fact_production_sales=self.read_fact(fact_parts))

    def read_fact(self, fact_parts: dict[str, int]) -> DataFrame:
        """Union of months kept by different versions; each group is read with its own base
        path, so a filter on ``year_no`` and ``month_no`` still prunes partitions."""
        by_version: dict[int, list[str]] = {}
        for month, version in sorted(fact_parts.items()):
            by_version.setdefault(int(version), []).append(month)
        out = None
        for version, months in sorted(by_version.items()):
            base = f"{self._dir(version)}/fact_production_sales"
            part = self.spark.read.option("basePath", base).parquet(
                *[f"{base}/year_no={y}/month_no={m}" for y, m in (month.split("-") for month in months)])
            part = conform_to(_with_derived(part), "fact_production_sales")
            out = part if out is None else out.unionByName(part)
        if out is None:
            out = self.spark.createDataFrame(
                [], table_schema(self.spark, "fact_production_sales"))
        return out

    def read_staged(self, version: int, name: str) -> DataFrame:
        """An intermediate table the load kept (for example its cleaned feeds)."""
        return self.spark.read.parquet(f"{self._dir(version)}/_staging/{name}")

    def register(self) -> DataFrame | None:
        """The newest complete register of surrogate ids, that of an unpublished load included."""
        for version in reversed(self._versions()):
            path = f"{self._dir(version)}/_staging/{REGISTER}"
            if self._fs.exists(f"{path}/_SUCCESS"):
                return self.spark.read.schema(REGISTER_SCHEMA).parquet(path)
        return None

    def replayed_loads(self, version: int | None) -> list[int]:
        """The versions whose loads, one after another, made up a star replayed by landing day."""
        loads = []
        while version is not None:
            manifest = self.manifest(version)
            loads.append(manifest.get("loaded_by", version))
            version = manifest["before"]
        return loads[::-1]

    def read_rejected(self, version: int) -> DataFrame:
        path = f"{self._dir(version)}/rejected_daily"
        return self.spark.read.schema(REJECTED_SCHEMA).parquet(path)

    def begin(self) -> "Version":
        """Reserve the next version directory for a load (never one that already exists).

        The claim file is created exclusively, so of two loads that start together one takes
        the next number.
        """
        number = max(self._versions(), default=0) + 1
        while not self._fs.claim(f"{self._dir(number)}/{CLAIM}"):
            number += 1
        return Version(self, number)


def _new_table(df: DataFrame) -> DataFrameWriter:
    """Writes a table that must not exist yet. Zstandard halves the hash ids, which Snappy leaves as they are."""
    return df.write.mode("errorifexists").option("compression", "zstd")


def _fact_writer(df: DataFrame) -> DataFrameWriter:
    """Writes fact rows without what ``_with_derived`` can tell from the rest: their ids, and the mean
    margin where it is that of the summed measures, as it is for a grain of one line."""
    margin = F.col("gross_margin_pct")
    stored = df.drop("fact_id").withColumn("gross_margin_pct", F.when(~margin.eqNullSafe(_summed_margin()), margin))
    return _new_table(stored.sortWithinPartitions(*FACT_PARTS, "time_id")).partitionBy(*FACT_PARTS)


def _summed_margin() -> Column:
    return margin_pct(F.col("revenue"), F.col("binding_cost"))


def _with_derived(stored: DataFrame) -> DataFrame:
    """Fact rows as stored, with their ids and all margins. A grain without any margin has no revenue
    either, so the margin of its sums is NULL too."""
    return stored.withColumns({
        "fact_id": fact_id(F.make_date("year_no", "month_no", F.col("time_id") % 100)),
        "gross_margin_pct": F.coalesce("gross_margin_pct", _summed_margin())})


class Version:
    """One load being written; it becomes visible only when ``publish`` writes its manifest."""

    def __init__(self, store: WarehouseStore, number: int):
        self.store = store
        self.number = number
        self.base = store._dir(number)
        self._written: set[str] = set()

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write one of the version's star tables ahead of ``publish`` and read it back, so
        later tables of the same load read it instead of recomputing it."""
        _new_table(conform_to(df, name)).parquet(f"{self.base}/{name}")
        self._written.add(name)
        return self.store.spark.read.parquet(f"{self.base}/{name}")

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate table of this load and read it back, cutting the lineage so
        later steps read stored rows instead of recomputing them."""
        path = f"{self.base}/_staging/{name}"
        _new_table(df).parquet(path)
        return self.store.spark.read.parquet(path)

    def publish(self, star: Star, rejected: DataFrame, manifest: dict, gate=None,
                carried: dict[str, int] | None = None, stored: DataFrame | None = None) -> tuple[int, Star]:
        """Write every table, check the written star, then mark the version complete.

        The fact holds only the months this load rewrote; ``carried`` names the other months
        and the earlier versions that keep them, so an incremental load writes the months it
        touches, not the whole fact; its rows should come with each month in few partitions, since
        they are written as they lie. Rows of ``stored``, the fact so far in these months, are kept
        unless the load replaces their grain. ``gate`` receives the star as written
        (read back from storage, so the check does not recompute the load) and returns
        violation counts; any non-zero count stops the load before the manifest is written,
        so nothing is published.
        """
        for name, df in star.tables().items():
            if name in self._written:
                continue
            df = conform_to(df, name)
            if name == "fact_production_sales":
                _fact_writer(df).parquet(f"{self.base}/{name}")
            else:
                _new_table(df).parquet(f"{self.base}/{name}")
        _new_table(rejected).parquet(f"{self.base}/rejected_daily")
        fact = f"{self.base}/fact_production_sales"
        if stored is not None:
            self._keep_untouched(stored, fact)
        months = [f"{year.split('=')[1]}-{month.split('=')[1]}"
                  for year in self.store._fs.children(fact) if year.startswith("year_no=")
                  for month in self.store._fs.children(f"{fact}/{year}") if month.startswith("month_no=")]
        parts = {**(carried or {}), **{m: self.number for m in months}}
        written = self.store.read(self.number, parts)
        if gate is not None:
            # Months carried from earlier versions passed the gate when they were written, and
            # dimensions only grow, so their keys still resolve; the grain includes the date,
            # so no grain spans two months. Checking the rewritten months is enough.
            rewritten = written.replace(
                fact_production_sales=self.store.read_fact({m: self.number for m in months}))
            violations = {k: v for k, v in gate(rewritten).items() if v}
            if violations:
                raise LoadRejected(violations)
        manifest = {**manifest, "fact_parts": parts}
        self.store._fs.write_whole(f"{self.base}/{MANIFEST}", json.dumps(manifest, sort_keys=True))
        return self.number, written

    def _keep_untouched(self, stored: DataFrame, fact: str) -> None:
        """Add the stored rows whose grain is not among the rows written to ``fact``.

        Replaced grains are found by their keys alone. Unless they are very many, the stored rows
        then need no shuffle and keep their order by month.
        """
        new = self.store.spark.read.schema(table_schema(self.store.spark, "fact_production_sales")).parquet(fact)
        replaced = self.stage("replaced_grains", untouched(stored.select(*FACT_KEYS), new, how="left_semi"))
        if replaced.count() <= FEW_GRAINS:
            kept = untouched(stored, F.broadcast(replaced))
        else:
            kept = untouched(stored, replaced).hint("rebalance", *FACT_PARTS)
        _fact_writer(kept).mode("append").parquet(fact)

    def publish_with(self, earlier: int, name: str, df: DataFrame, manifest: dict) -> tuple[int, Star]:
        """Publish a star that differs from that of version ``earlier`` in the one dimension ``name``.

        Only this table is written; the manifest names the versions that hold the others.
        """
        self.write_table(name, df)
        before = self.store.manifest(earlier)
        tables = {t: before.get("tables", {}).get(t, earlier) for t in STAR_TABLES if t != "fact_production_sales"}
        manifest = {**before, **manifest, "fact_parts": before["fact_parts"], "tables": {**tables, name: self.number},
                    "loaded_by": before.get("loaded_by", earlier)}
        self.store._fs.write_whole(f"{self.base}/{MANIFEST}", json.dumps(manifest, sort_keys=True))
        return self.number, self.store.read(self.number)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _Fs(spark, path).exists(path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; an existing file is never replaced."""
    _Fs(spark, path).write_text(path, text)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    return _Fs(spark, path).children(path)


def input_stamp(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """Size and modification time of each input path, to tell data sets apart."""
    fs = _Fs(spark, paths[0])
    return [(p, *fs.stamp(p)) for p in paths]
