"""Warehouse loads: full, incremental, replayed by landing day, and resumable.

All loads share one engine, ``load_batches``. It cleans the given feed lines, finds the
dimension members they introduce, conforms and rolls the lines up to the fact grain, and
upserts the result into an existing star:

- dimensions are insert-only: an existing member keeps its id and attributes, and ids come from
  a lasting register, so no id ever changes its meaning;
- a grain present in the load gets all eleven measures and ``load_ts`` replaced, never
  added to; other stored grains stay as they are.

When the lines carry a batch column (``by=["batch"]``), the engine applies many batches in
one Spark job with the same result as applying them one after another: current lines and
cleansing means are taken per batch, a batch sees only the members known after its own
inserts, and each grain keeps the roll-up of the last batch that produced it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.dates import utc_date
from pressroom.operators.members import literal_row, new_members
from pressroom.plans.audits import constraint_violations
from pressroom.plans.cleansing import clean_daily, clean_meta, clean_sales, realign_meta
from pressroom.plans.dimensions import (
    apply_channel_names,
    author_members,
    channel_members,
    dc_members,
    product_members,
    time_members,
    vendor_members,
)
from pressroom.plans.facts import (
    assign_vendor,
    conform_daily,
    conform_sales,
    latest_batch_per_grain,
    margin_pct,
    roll_up,
    sales_revenue,
    split_by_dc,
    with_keys,
)
from pressroom.plans.id_register import REGISTER, coded, give_ids, grow_register
from pressroom.plans.star import Star, conform_to, empty_star, fact_by_grain, fact_id
from pressroom.plans.store import WarehouseStore
from pressroom.schemas import GRAIN_IDS, MEASURES, UNKNOWN_CHANNEL, UNKNOWN_DC, UNKNOWN_VENDOR
from pressroom.sources.current import current_lines
from pressroom.sources.tables import Feeds

BATCH = "batch"
#: Columns of cleaned sales that neither a dimension nor the fact takes, so a load does not store them.
SALES_ONLY = ["sale_num", "datestamp_raw", "curr"]


@dataclass(frozen=True)
class Cleaned:
    """The cleaned feeds of one load (with the batch column when there is one)."""

    daily: DataFrame
    sales: DataFrame
    realigned: DataFrame
    meta: DataFrame


@dataclass(frozen=True)
class Load:
    """Result of applying feed lines to a star (lazy until written)."""

    star: Star  # its fact holds the grains of this load only
    stored: DataFrame  # fact rows of the touched months before it
    rejected: DataFrame
    conformed: DataFrame
    cleaned: Cleaned
    touched_months: list[str]


def _keep(name: str, df: DataFrame) -> DataFrame:
    return df


def _each(write, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply ``write(name, df)`` to independent tables, submitting their Spark jobs together.

    Small tables leave most task slots idle one at a time; concurrent jobs of one session
    share the executors, so the writes overlap instead of queueing.
    """
    if write is _keep or len(tables) < 2:
        return {name: write(name, df) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(write, name, df) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def clean_feeds(feeds: Feeds, by: Sequence[str] = (), stage=_keep) -> Cleaned:
    """Current lines of each feed (per batch), cleansed by the warehouse's rules.

    ``stage(name, df)`` may store each cleaned feed and return the stored table, so that the
    dimensions and the fact read cleaned rows instead of repeating the cleansing.
    """
    kept = _each(stage, {
        "realigned_meta": realign_meta(current_lines(feeds.meta, by), by),
        "clean_daily": clean_daily(current_lines(feeds.daily, by), by),
        "clean_sales": clean_sales(current_lines(feeds.sales, by), by).drop(*SALES_ONLY),
    })
    return Cleaned(
        daily=kept["clean_daily"],
        sales=kept["clean_sales"],
        realigned=kept["realigned_meta"],
        meta=clean_meta(kept["realigned_meta"], by),
    )


def _with_seed(candidates: DataFrame, row: dict, key: str, by: Sequence[str],
               first: Column | None) -> DataFrame:
    """Add a seeded member unless a real one with that key exists.

    The seed joins the candidates as one more row with a lower priority, and one row per key
    is kept by a grouped ``min``; in a multi-batch load a real member that first appears
    after the seed's batch loses to the seed, as it would when loading batch by batch.
    """
    attrs = [c for c in candidates.columns if c not in (key, "first_batch")]
    seed = literal_row(candidates.sparkSession, row, candidates.select(key, *attrs).schema)
    order = ["first_batch", "__seed"] if by else ["__seed"]
    if by:
        seed = seed.withColumn("first_batch", first)
    both = candidates.withColumn("__seed", F.lit(0)).unionByName(seed.withColumn("__seed", F.lit(1)))
    pick = F.min(F.struct(*order, *attrs)).alias("__m")
    out = both.groupBy(key).agg(pick).select(key, *[F.col(f"__m.{c}").alias(c) for c in attrs],
                                             *([F.col("__m.first_batch").alias("first_batch")]
                                               if by else []))
    return out


def seeded_dcs(meta: DataFrame, by: Sequence[str] = (), first: Column | None = None) -> DataFrame:
    """The DCs of cleaned metadata, and the unknown one."""
    return _with_seed(dc_members(meta, by), UNKNOWN_DC, "dc_id", by, first)


def seeded_vendors(realigned: DataFrame, by: Sequence[str] = (), first: Column | None = None) -> DataFrame:
    """The vendors of realigned metadata, and the unknown one."""
    return _with_seed(vendor_members(realigned, by), UNKNOWN_VENDOR, "vendor_id", by, first)


def seeded_channels(sales: DataFrame, by: Sequence[str] = (), first: Column | None = None) -> DataFrame:
    """The channels of cleaned sales, each named by its code, and the unknown one if none is called so."""
    return _with_seed(channel_members(sales, by), UNKNOWN_CHANNEL, "channel_code", by, first)


def _as_of(existing: DataFrame, new: DataFrame, by: Sequence[str], batch_type) -> DataFrame:
    """Members visible to the load: existing ones (always known) and new ones with their batch."""
    if not by:
        return existing.unionByName(new)
    return existing.withColumn("first_batch", F.lit(None).cast(batch_type)).unionByName(new)


def with_ids(rows: DataFrame, products: DataFrame, channels: DataFrame) -> DataFrame:
    """Conformed or roll-up rows with the surrogate ids of their product and channel."""
    p = products.select("product_id", F.col("edid").alias("__edid"), F.col("typ").alias("__typ"))
    on_product = rows["edid"].eqNullSafe(p["__edid"]) & rows["typ"].eqNullSafe(p["__typ"])
    out = rows.join(p, on_product, "inner").drop("__edid", "__typ")
    return out.join(channels.select("channel_id", "channel_code"), "channel_code", "inner")


def fact_rows(rolled: DataFrame) -> DataFrame:
    """Roll-up rows (see ``with_ids``) with their date's id, a hash of their lasting ids and the partition month."""
    d = F.col("dt")
    return rolled.withColumns({
        "time_id": (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint"),
        "year_no": F.year(d),
        "month_no": F.month(d),
        "fact_id": fact_id(d),
    })


def load_batches(existing: Star, feeds: Feeds, by: Sequence[str] = (),
                 load_ts: Column | None = None, stage=_keep, write_table=_keep,
                 register: DataFrame | None = None, landed_meta: DataFrame | None = None) -> Load:
    """Apply feed lines to ``existing`` with insert-only dimensions and a replacing upsert.

    Without ``by`` the lines form one batch stamped ``load_ts``. With ``by=["batch"]`` each
    batch is stamped with its latest ``load_time`` and batches apply in batch order.
    ``stage`` stores intermediate tables (see ``clean_feeds``) and ``write_table`` the final
    dimensions, which the fact then reads. ``register`` holds all ids given so far (if any) and ``landed_meta`` the realigned metadata of all batches so far, for the new
    editions of a load with ``by``. The returned fact holds the grains of this load, and ``stored``
    what the star holds so far of the months it touches (``touched_months``); publishing merges them.
    Other months are unchanged.
    """
    by = list(by)
    cleaned = clean_feeds(feeds, by, stage)
    daily, sales, realigned, meta = cleaned.daily, cleaned.sales, cleaned.realigned, cleaned.meta

    first = None
    batch_type = None
    if by:
        batch_type = feeds.daily.schema[by[0]].dataType
        batches = (feeds.daily.select(*by, "load_time")
                   .unionByName(feeds.sales.select(*by, "load_time"))
                   .unionByName(feeds.meta.select(*by, "load_time")))
        stamps = batches.groupBy(*by).agg(F.max("load_time").alias("load_ts"))
        first = batches.agg(F.min(by[0])).scalar()

    # Candidate members of this load, then the ones the star does not have yet.
    dc_c = seeded_dcs(meta, by, first)
    vendor_c = seeded_vendors(realigned, by, first)
    channel_c = apply_channel_names(seeded_channels(sales, by, first), feeds.dictionary)

    time_c = time_members(daily, sales, by)
    product_c = product_members(sales, daily, realigned, by, landed_meta)
    stamp = load_ts if load_ts is not None else F.current_timestamp()

    new_time = new_members(time_c, existing.dim_time, ["dt"])
    new_dc = new_members(dc_c, existing.dim_dc, ["dc_id"])
    new_author = new_members(author_members(realigned, by), existing.dim_author, ["author_id"])
    new_vendor = new_members(vendor_c, existing.dim_vendor, ["vendor_id"])
    new_channel = give_ids(new_members(channel_c, existing.dim_channel, ["channel_code"]),
                           existing.dim_channel, "dim_channel", ["channel_code"], register)
    new_product = give_ids(new_members(product_c, existing.dim_product, ["edid", "typ"]),
                           existing.dim_product, "dim_product", ["edid", "typ"], register)

    def grown(name: str, new: DataFrame) -> DataFrame:
        old = getattr(existing, name)
        return conform_to(old, name).unionByName(conform_to(new, name))

    # Each dimension is written once; the fact below reads the stored dimensions.
    dims = _each(write_table, {
        "dim_time": grown("dim_time", new_time),
        "dim_dc": grown("dim_dc", new_dc),
        "dim_author": grown("dim_author", new_author),
        "dim_vendor": grown("dim_vendor", new_vendor),
        "dim_channel": grown("dim_channel", new_channel),
        "dim_product": grown("dim_product", new_product),
    })

    # The register is stored before anything is published.
    in_days = bool(by) and batch_type.typeName() == "date"
    came = [coded(c, name, "first_batch") for name, c in
            {"dim_time": time_c, "dim_channel": channel_c, "dim_product": product_c}.items()] if in_days else []
    grown_register = grow_register(
        register, {name: dims[name] for name in ("dim_time", "dim_channel", "dim_product")}, utc_date(stamp),
        came[0].unionByName(came[1]).unionByName(came[2]) if in_days else None)

    if by:
        # A line of batch d sees the members known after batch d: keep the new vendors and
        # DCs with the batch that first named them.
        staged = _each(stage, {
            "new_dim_vendor": new_vendor.select("vendor_id", "vendor_score", "first_batch"),
            "new_dim_dc": new_dc.select("dc_id", "first_batch"),
            REGISTER: grown_register,
        })
        new_vendor, new_dc = staged["new_dim_vendor"], staged["new_dim_dc"]
        vendors = _as_of(existing.dim_vendor.select("vendor_id", "vendor_score"), new_vendor,
                         by, batch_type)
        dcs = _as_of(existing.dim_dc.select("dc_id"), new_dc, by, batch_type)
    else:
        stage(REGISTER, grown_register)
        vendors = dims["dim_vendor"].select("vendor_id", "vendor_score")
        dcs = dims["dim_dc"].select("dc_id")

    accepted, rejected = split_by_dc(assign_vendor(daily, vendors, by), dcs, by)
    conformed = conform_daily(accepted, by).unionByName(
        conform_sales(assign_vendor(sales, vendors, by), by))
    # One shuffle by date serves the roll-up, the choice of the last batch and the monthly files:
    # ranges of the grain's columns keep each grain, and nearly each month, in one place.
    # The margin and the revenue of priced lines follow from other measures, so they are taken after the shuffle.
    moved = [m for m in MEASURES if m not in ("revenue", "gross_margin_pct")]
    lines = with_ids(with_keys(conformed), dims["dim_product"], dims["dim_channel"]).select(
        *by, *GRAIN_IDS, *moved, F.when(F.col("unit_price").isNull(), F.col("revenue")).alias("unpriced_revenue")
    ).repartitionByRange(*GRAIN_IDS)
    lines = lines.withColumn("revenue", F.coalesce("unpriced_revenue", sales_revenue(F.col("units_sold"), F.col("unit_price"))))
    rolled = roll_up(lines.withColumn("gross_margin_pct", margin_pct(F.col("revenue"), F.col("binding_cost"))),
                     [*by, *GRAIN_IDS])
    if by:
        rolled = latest_batch_per_grain(rolled, by[0], GRAIN_IDS).join(F.broadcast(stamps), on=by, how="inner").drop(*by)
    else:
        rolled = rolled.withColumn("load_ts", stamp)

    # Months the load can touch: those of its cleaned dates (a small list). Only these parts of
    # the stored fact are read and rewritten; the others stay where they are.
    touched = sorted((r[0].year, r[0].month) for r in daily.select(F.trunc("reading_dt", "month"))
                     .union(sales.select(F.trunc("sale_dt", "month"))).distinct().collect())
    stored = conform_to(existing.fact, "fact_production_sales") \
        .where((F.col("year_no") * 12 + F.col("month_no")).isin([12 * y + m for y, m in touched]))
    star = Star(**dims, fact_production_sales=conform_to(fact_rows(rolled), "fact_production_sales"))
    rejected = rejected.select(*[c for c in rejected.columns if c not in by])
    return Load(star=star, stored=stored, rejected=rejected, conformed=conformed, cleaned=cleaned,
                touched_months=[f"{y}-{m}" for y, m in touched])


def _carried(store: WarehouseStore, version: int | None, touched: list[str]) -> dict[str, int]:
    """Months of a published version that a load leaves untouched."""
    if version is None:
        return {}
    parts = store.manifest(version).get("fact_parts", {})
    return {month: v for month, v in parts.items() if month not in touched}


def latest_load_time(feeds: Feeds) -> Column:
    """Default load stamp: the latest landing time among the feeds, so reruns agree."""
    times = (feeds.daily.select("load_time").unionByName(feeds.sales.select("load_time"))
             .unionByName(feeds.meta.select("load_time")))
    return times.agg(F.max("load_time")).scalar()


def build_warehouse(store: WarehouseStore, feeds: Feeds, load_ts=None, input_key: str = "",
                    gate=constraint_violations) -> tuple[int, Star]:
    """Full load into an empty star, published as one version once ``gate`` finds no violations.

    ``input_key`` names the input data set in the manifest, so later readers can tell
    which input a published star holds.
    """
    spark = feeds.daily.sparkSession
    stamp = F.lit(load_ts).cast("timestamp") if load_ts is not None else latest_load_time(feeds)
    version = store.begin()
    load = load_batches(empty_star(spark), feeds, load_ts=stamp, stage=version.stage,
                        write_table=version.write_table, register=store.register())
    return version.publish(load.star, load.rejected, {"kind": "full", "input": input_key}, gate=gate)


def incremental_load(store: WarehouseStore, batch: Feeds, load_ts=None,
                     manifest: dict | None = None) -> tuple[int, Star]:
    """Apply one later batch onto the latest published star and publish the result."""
    latest = store.latest()
    if latest is None:
        raise ValueError("no published star to load onto; run a full load first")
    existing = store.read(latest[0])
    stamp = F.lit(load_ts).cast("timestamp") if load_ts is not None else latest_load_time(batch)
    version = store.begin()
    load = load_batches(existing, batch, load_ts=stamp, stage=version.stage,
                        write_table=version.write_table, register=store.register())
    info = {"kind": "incremental", **(manifest or {})}
    return version.publish(load.star, load.rejected, info, gate=constraint_violations, stored=load.stored,
                           carried=_carried(store, latest[0], load.touched_months))


def load_day(col: str = "load_time") -> Column:
    """The UTC landing day of a line, used as the batch of a replay."""
    return utc_date(col)


def _day_range(feeds: Feeds, after: _dt.date | None, through: _dt.date) -> Feeds:
    """Lines that landed on days in (after, through], filtered on the stored load time so the
    scan can skip row groups."""
    hi = _dt.datetime.combine(through + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)

    def cut(df: DataFrame) -> DataFrame:
        cond = F.col("load_time") < F.lit(hi)
        if after is not None:
            lo = _dt.datetime.combine(after + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)
            cond = cond & (F.col("load_time") >= F.lit(lo))
        return df.where(cond).withColumn(BATCH, load_day())

    return feeds.map(cut)


def landing_days(feeds: Feeds) -> list[tuple[_dt.date, int]]:
    """UTC landing days of the three feeds with their line counts, in order (one small row
    per day)."""
    days = (feeds.daily.select(load_day().alias("d"))
            .unionByName(feeds.sales.select(load_day().alias("d")))
            .unionByName(feeds.meta.select(load_day().alias("d")))
            .groupBy("d").count())
    return sorted((r["d"], r["count"]) for r in days.collect())


def plan_commits(days: list[_dt.date], days_per_commit: int | None = None) -> list[list[_dt.date]]:
    """Group landing days into commits: all days but the newest together, or ``days_per_commit``
    at a time, then the newest day alone, since more of its lines may still land."""
    complete, step = days[:-1], days_per_commit or max(1, len(days))
    return [complete[i:i + step] for i in range(0, len(complete), step)] + [days[-1:]] * bool(days)


def replay_by_load_day(store: WarehouseStore, feeds: Feeds, days_per_commit: int | None = None,
                       stop_after: int | None = None, repeat_last: bool = False) -> tuple[int, Star]:
    """Apply the feeds landing day by landing day, resuming after the last committed day.

    Days are applied strictly in order; ``plan_commits`` groups them. Each commit applies its
    days in one Spark job with per-day semantics and publishes a new version whose manifest
    records the last day applied. A restart continues with the next day, so at most one commit's
    work is repeated. If a day's number of lines has changed since its commit, the whole day is
    applied again onto the version before it, and so it is with ``repeat_last``. ``stop_after`` ends
    the run after that many commits.
    """
    spark = feeds.daily.sparkSession
    lines = dict(landing_days(feeds))
    done, result = None, None
    latest = store.latest()
    if latest is not None and latest[1].get("kind") == "replay":
        version, manifest = latest
        if "completes" in manifest:
            # Days apply to the star as replayed, without the readings added to it afterwards.
            version = manifest["completes"]
            manifest = store.manifest(version)
        done = _dt.date.fromisoformat(manifest["applied_through"])
        if repeat_last or lines.get(done) != manifest["last_day_lines"]:
            version = manifest["before"]
            done = _dt.date.fromisoformat(store.manifest(version)["applied_through"]) if version else None
        result = (version, store.read(version)) if version else None
    planned = plan_commits([d for d in sorted(lines) if done is None or d > done], days_per_commit)
    for days in planned[:stop_after]:
        existing = store.read(result[0]) if result else empty_star(spark)
        version = store.begin()
        # New editions may have been described on any earlier day.
        landed = realign_meta(_day_range(feeds, None, days[-1]).meta, [BATCH])
        load = load_batches(existing, _day_range(feeds, done, days[-1]), by=[BATCH],
                            stage=version.stage, write_table=version.write_table,
                            register=store.register(), landed_meta=landed)
        manifest = {"kind": "replay", "applied_through": days[-1].isoformat(),
                    "last_day_lines": lines[days[-1]], "before": result[0] if result else None}
        carried = _carried(store, result[0] if result else None, load.touched_months)
        result = version.publish(load.star, load.rejected, manifest, gate=constraint_violations,
                                 carried=carried, stored=load.stored if result else None)
        done = days[-1]
    if result is None:
        raise ValueError("no feed lines to replay")
    return result


def published_fact(star: Star) -> DataFrame:
    """The fact in its natural grain, as the load jobs return it."""
    return fact_by_grain(star)


def resume_load(store: WarehouseStore, feeds: Feeds, input_key: str, load_ts=None
                ) -> tuple[int, Star]:
    """Publish one complete full load of ``feeds``, whatever happened to earlier attempts.

    A run that stopped part-way left a version without a manifest, which readers and this
    function ignore. If the newest complete version already holds a full load of the same
    input, it is returned as is; otherwise a fresh full load is written, so the published
    star always equals one uninterrupted load and no measure is ever added twice.
    """
    latest = store.latest()
    if latest is not None and latest[1].get("kind") == "full" \
            and latest[1].get("input") == input_key:
        return latest[0], store.read(latest[0])
    spark = feeds.daily.sparkSession
    stamp = F.lit(load_ts).cast("timestamp") if load_ts is not None else latest_load_time(feeds)
    version = store.begin()
    load = load_batches(empty_star(spark), feeds, load_ts=stamp, stage=version.stage,
                        write_table=version.write_table, register=store.register())
    return version.publish(load.star, load.rejected, {"kind": "full", "input": input_key},
                           gate=constraint_violations)


def split_at(feeds: Feeds, cut: _dt.datetime) -> tuple[Feeds, Feeds]:
    """Lines that landed up to ``cut`` (the first load) and after it (the later batch)."""
    ts = F.lit(cut).cast("timestamp")
    return (feeds.map(lambda df: df.where(F.col("load_time") <= ts)),
            feeds.map(lambda df: df.where(F.col("load_time") > ts)))


def middle_load_time(feeds: Feeds) -> _dt.datetime:
    """Midpoint between the first and last landing time, a default cut for a two-step load."""
    times = (feeds.daily.select("load_time").unionByName(feeds.sales.select("load_time"))
             .unionByName(feeds.meta.select("load_time")))
    row = times.agg(F.min(F.unix_micros("load_time")).alias("lo"),
                    F.max(F.unix_micros("load_time")).alias("hi")).first()
    mid = (row["lo"] + row["hi"]) // 2
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=mid)
