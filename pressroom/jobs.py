"""Jobs: one function per warehouse job or report, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as Parquet (``daily_feed``, ``sales_feed``, ``meta_feed``,
``landing_lines``, ``data_dictionary``, ``exchange_rates``). Jobs that need the warehouse read the star published
for that input: the first such job loads it into the store under the session's checkpoint
folder (``spark.checkpoint.dir``), and later jobs reuse the published version. Jobs that
write files (staging tables, extracts, quarantine, report copies) write them into a new
folder of their own under the same root; nothing is overwritten or deleted.

Every job returns a ``DataFrame``; nothing is collected to the driver beyond small
control values (landing days, a cut time, constraint counts).
"""

from __future__ import annotations

import functools
import hashlib
import logging
import pathlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators.ordering import preview_rows
from pressroom.plans import audits, code_spellings, comparisons, extracts, feed_checks, history, landed_files, month_close, rejected_readings, reports
from pressroom.plans.cleansing import clean_daily as _clean_daily
from pressroom.plans.cleansing import clean_meta as _clean_meta
from pressroom.plans.cleansing import clean_sales as _clean_sales
from pressroom.plans.cleansing import realign_meta
from pressroom.plans.dimensions import vendor_lookup
from pressroom.plans.facts import (
    assign_vendor,
    conform_daily as _conform_daily,
    conform_sales as _conform_sales,
    fact_rollup as _fact_rollup,
    split_by_dc,
    vendor_line_counts,
)
from pressroom.plans.id_register import give_ids
from pressroom.plans.star import Star, empty_star, fact_by_grain
from pressroom.plans.store import WarehouseStore, input_stamp, path_exists, work_root
from pressroom.plans.warehouse import (
    build_warehouse as _build,
    incremental_load,
    middle_load_time,
    replay_by_load_day,
    resume_load,
    seeded_channels,
    seeded_dcs,
    seeded_vendors,
    split_at,
)
from pressroom.schemas import SUMMED
from pressroom.sources import landing
from pressroom.sources.current import current_lines, latest_lines, latest_loads
from pressroom.sources.tables import FEED_TABLES, INPUT_TABLES, read_feeds, read_table, table_path
from pressroom.streaming import ingest, totals
from pressroom.streaming import warehouse as stream_warehouse
from pressroom.streaming.common import is_one_file

log = logging.getLogger(__name__)


# --- inputs, stores and output folders ---------------------------------------------------

@functools.cache
def logic_key() -> str:
    """A short key of this library's code, so a store built by other code is not reused."""
    package = pathlib.Path(__file__).resolve().parent
    digest = hashlib.sha256()
    for path in sorted(package.rglob("*.py")):
        digest.update(str(path.relative_to(package)).encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def data_key(spark: SparkSession, data_dir: str) -> str:
    """A short key of the input data set (path, sizes, modification times) and the code."""
    stamps = input_stamp(spark, [table_path(data_dir, t) for t in INPUT_TABLES])
    return hashlib.sha256(repr((stamps, logic_key())).encode()).hexdigest()[:16]


def _root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/pressroom"


def _store(spark: SparkSession, data_dir: str, kind: str = "warehouse") -> WarehouseStore:
    return WarehouseStore(spark, f"{_root(spark)}/{kind}/{data_key(spark, data_dir)}")


def _output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A new folder for one run of a job's written output."""
    return f"{_root(spark)}/outputs/{data_key(spark, data_dir)}/{job}/{uuid.uuid4().hex}"


def _current(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None
             ) -> DataFrame:
    return current_lines(read_table(spark, data_dir, name), columns=columns)


def published(spark: SparkSession, data_dir: str) -> tuple[WarehouseStore, int, Star]:
    """The star published for this input, loading it first if there is none yet."""
    store = _store(spark, data_dir)
    latest = store.latest()
    if latest is not None:
        return store, latest[0], store.read(latest[0])
    version, star = _build(store, read_feeds(spark, data_dir), input_key=data_key(spark, data_dir))
    return store, version, star


def _star(spark: SparkSession, data_dir: str) -> Star:
    return published(spark, data_dir)[2]


# --- cleansing --------------------------------------------------------------------------

def clean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily readings cleansed by the warehouse's rules."""
    return _clean_daily(_current(spark, data_dir, "daily_feed"))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales lines cleansed by the warehouse's rules."""
    return _clean_sales(_current(spark, data_dir, "sales_feed"))


def realign_meta_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current metadata lines with spilled addresses rejoined and later fields moved back."""
    return realign_meta(_current(spark, data_dir, "meta_feed"))


def clean_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realigned metadata with station ids and names cleansed."""
    return _clean_meta(realign_meta_feed(spark, data_dir))


# --- landing and staging ----------------------------------------------------------------

def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every landed line with its file and load time; log one row per file load.

    The log is appended to a store-wide table; a file load already logged is not logged
    again, so rerunning the landing never doubles the log.
    """
    lines, loads = landing.land_raw_files(read_table(spark, data_dir, "landing_lines"))
    lines.write.mode("errorifexists").parquet(
        f"{_output_dir(spark, data_dir, 'land_raw_files')}/stage_raw_files")
    log_path = f"{_root(spark)}/landing/{data_key(spark, data_dir)}/etl_file_loads"
    if path_exists(spark, log_path):
        known = spark.read.parquet(log_path).select("file_name", "load_time")
        fresh = loads.join(known, ["file_name", "load_time"], "left_anti")
    else:
        fresh = loads
    fresh.write.mode("append").parquet(log_path)
    return loads


def _stage(spark: SparkSession, data_dir: str, job: str, df: DataFrame) -> DataFrame:
    path = f"{_output_dir(spark, data_dir, job)}/staging"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stage_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed daily files into the daily staging table."""
    rows = landing.stage_daily_feed(read_table(spark, data_dir, "landing_lines"))
    return _stage(spark, data_dir, "stage_daily_feed", rows)


def stage_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed sales files into the sales staging table."""
    rows = landing.stage_sales_feed(read_table(spark, data_dir, "landing_lines"))
    return _stage(spark, data_dir, "stage_sales_feed", rows)


def stage_meta_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed metadata files into the metadata staging table, realigned."""
    rows = landing.stage_meta_feed(read_table(spark, data_dir, "landing_lines"))
    return _stage(spark, data_dir, "stage_meta_feed", rows)


# --- feed checks ------------------------------------------------------------------------

FEED_NAMES = {"daily_feed": "stg_daily", "sales_feed": "stg_sales", "meta_feed": "stg_meta"}


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three staging tables (current lines of each feed)."""
    return feed_checks.staging_row_counts(
        {label: _current(spark, data_dir, name, []) for name, label in FEED_NAMES.items()})


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that occur more than once within one file load."""
    return feed_checks.duplicate_line_audit(
        {name: read_table(spark, data_dir, name) for name in FEED_NAMES})


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-NULL count of every column of the five input tables."""
    return feed_checks.column_profile({name: read_table(spark, data_dir, name)
                                       for name in INPUT_TABLES})


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file's header against the columns that staging expects by position."""
    return feed_checks.check_file_headers(read_table(spark, data_dir, "landing_lines"))


def length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than the declared staging sizes; reported only."""
    return feed_checks.length_audit({
        "daily_feed": _current(spark, data_dir, "daily_feed"),
        "sales_feed": _current(spark, data_dir, "sales_feed"),
        "meta_feed": realign_meta_feed(spark, data_dir),
    })


def negative_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative values per numeric feed column before and after cleansing."""
    daily = _current(spark, data_dir, "daily_feed")
    sales = _current(spark, data_dir, "sales_feed")
    return feed_checks.negative_value_count(daily, sales, _clean_daily(daily),
                                            _clean_sales(sales))


def validate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: current lines the cleansing repaired or defaulted, with reasons."""
    rows = feed_checks.validate_feed_lines(_current(spark, data_dir, "daily_feed"),
                                           _current(spark, data_dir, "sales_feed"))
    path = f"{_output_dir(spark, data_dir, 'validate_feed_lines')}/quarantine"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def date_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose date means different days under the day-first and month-first rules."""
    return feed_checks.date_rule_disagreement(
        _current(spark, data_dir, "daily_feed", ["dateid_raw"]),
        _current(spark, data_dir, "sales_feed", ["datestamp_raw"]))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and landing day, lines that arrived 30 or more days after their date."""
    return feed_checks.late_arrival_report(clean_daily(spark, data_dir),
                                           clean_sales(spark, data_dir))


def resent_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed more than once, with how many lines changed."""
    return feed_checks.resent_file_report(
        {name: read_table(spark, data_dir, name)
         for name in ["daily_feed", "sales_feed", "meta_feed", "landing_lines"]})


def sale_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale numbers carried by more than one current sales line."""
    return feed_checks.sale_number_collisions(_current(spark, data_dir, "sales_feed"))


def editions_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold editions that no metadata line describes."""
    return feed_checks.editions_without_metadata(clean_sales(spark, data_dir),
                                                 realign_meta_feed(spark, data_dir))


def unknown_dc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily DC codes that the metadata does not describe, which the load rejects."""
    return feed_checks.unknown_dc_codes(clean_daily(spark, data_dir), load_dim_dc(spark, data_dir))


def edition_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition: lines, units, revenue by currency, channels, first and last sale."""
    return feed_checks.edition_sales_summary(clean_sales(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net-of-discount revenue per edition and currency."""
    return feed_checks.net_revenue(clean_sales(spark, data_dir))


def revenue_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net revenue per edition in pounds, at the exchange rate of the sale date."""
    return feed_checks.revenue_in_one_currency(clean_sales(spark, data_dir),
                                               read_table(spark, data_dir, "exchange_rates"))


def ignored_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata lines whose attribute changes the insert-only dimensions drop."""
    return feed_checks.ignored_dimension_changes(realign_meta_feed(spark, data_dir))


def approx_editions_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct editions per channel, from mergeable HLL sketches."""
    return feed_checks.approx_editions_per_channel(clean_sales(spark, data_dir))


def approx_hot_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editions taking at least one percent of all units sold."""
    return feed_checks.approx_hot_editions(clean_sales(spark, data_dir))


# --- dimensions -------------------------------------------------------------------------

def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension of the published load."""
    return _star(spark, data_dir).dim_time


def load_dim_dc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DC dimension of the published load, with the seeded unknown DC."""
    return _star(spark, data_dir).dim_dc


def load_dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author dimension of the published load."""
    return _star(spark, data_dir).dim_author


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension of the published load: sold editions and daily types."""
    return _star(spark, data_dir).dim_product


def load_dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor dimension of the published load, with the seeded unknown vendor."""
    return _star(spark, data_dir).dim_vendor


def load_dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels as loaded from sales codes, each named by its code (before dictionary names);
    the unknown channel has a name of its own only if no sale carries its code. Writes this dimension
    alone, with the ids that the star has or will have for it."""
    channels = give_ids(seeded_channels(clean_sales(spark, data_dir)), empty_star(spark).dim_channel,
                        "dim_channel", ["channel_code"], _store(spark, data_dir).register())
    return _stage(spark, data_dir, "load_dim_channel", channels.select("channel_id", "channel_code", "channel_name"))


def channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with their readable names from the data dictionary."""
    return _star(spark, data_dir).dim_channel.select("channel_code", "channel_name")


# --- vendor matching, conforming and the roll-up ----------------------------------------

def _vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendors that the star holds, straight from the metadata: matching needs no loaded fact."""
    return seeded_vendors(realign_meta_feed(spark, data_dir))


def _vendored(spark: SparkSession, data_dir: str):
    vendors = _vendors(spark, data_dir)
    daily = assign_vendor(clean_daily(spark, data_dir), vendors)
    sales = assign_vendor(clean_sales(spark, data_dir), vendors)
    return daily, sales


def vendor_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned feed line with the one vendor its score points to."""
    daily, sales = _vendored(spark, data_dir)
    cols = ["file_name", "row_num", "vscr", "vendor_id"]
    return daily.select(F.lit("daily").alias("feed"), *cols).unionByName(
        sales.select(F.lit("sales").alias("feed"), *cols))


def unmatched_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed vendor scores that no vendor has, with the number of lines of each feed."""
    scores = (clean_daily(spark, data_dir).select("vscr", F.lit(1).alias("d"), F.lit(0).alias("s"))
              .unionByName(clean_sales(spark, data_dir)
                           .select("vscr", F.lit(0).alias("d"), F.lit(1).alias("s"))))
    known = vendor_lookup(_vendors(spark, data_dir)).select(F.col("vendor_score").alias("vscr"))
    # Lines are counted per score before the scores meet the vendors.
    return (scores.groupBy("vscr")
            .agg(F.sum("d").cast("bigint").alias("daily_lines"),
                 F.sum("s").cast("bigint").alias("sales_lines"))
            .join(known, "vscr", "left_anti"))


def vendor_scorecard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor the cleaned daily and sales lines matched to it by score; the unknown
    vendor holds the lines whose score matched no vendor."""
    return vendor_line_counts(clean_daily(spark, data_dir), clean_sales(spark, data_dir),
                              _vendors(spark, data_dir))


def _conformed(spark: SparkSession, data_dir: str):
    daily, sales = _vendored(spark, data_dir)
    accepted, rejected = split_by_dc(daily, seeded_dcs(clean_meta(spark, data_dir)))
    return _conform_daily(accepted), _conform_sales(sales), rejected


def conform_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted daily readings in fact shape."""
    return _conformed(spark, data_dir)[0]


def conform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines in fact shape."""
    return _conformed(spark, data_dir)[1]


def fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows rolled up to the fact grain."""
    daily, sales, _ = _conformed(spark, data_dir)
    return _fact_rollup(daily.unionByName(sales))


# --- loads ------------------------------------------------------------------------------

def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of the input into a new published version; returns its fact by grain."""
    store = _store(spark, data_dir)
    _, star = _build(store, read_feeds(spark, data_dir), input_key=data_key(spark, data_dir))
    return fact_by_grain(star)


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines landed up to the midpoint time, then the later lines as a batch."""
    feeds = read_feeds(spark, data_dir)
    cut = middle_load_time(feeds)
    first, later = split_at(feeds, cut)
    store = WarehouseStore(spark, f"{_root(spark)}/incremental/{data_key(spark, data_dir)}/"
                                  f"{uuid.uuid4().hex}")
    _build(store, first, input_key=data_key(spark, data_dir))
    _, star = incremental_load(store, later)
    return fact_by_grain(star)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the load of this input, ignoring any attempt that stopped part-way."""
    store = _store(spark, data_dir, "resumable")
    _, star = resume_load(store, read_feeds(spark, data_dir), data_key(spark, data_dir))
    return fact_by_grain(star)


def replay_batches_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star landing day by landing day, resuming after the last applied day."""
    store = _store(spark, data_dir, "replay")
    _, star = replay_by_load_day(store, read_feeds(spark, data_dir))
    return fact_by_grain(star)


def fact_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed measures of the cleaned feeds, the rejected lines and the published fact."""
    store, version, star = published(spark, data_dir)
    none = F.lit("unknown")
    daily = store.read_staged(version, "clean_daily").withColumn("vendor_id", none)
    sales = store.read_staged(version, "clean_sales").withColumn("vendor_id", none)
    rejected = store.read_rejected(version).withColumn("vendor_id", none)
    feed_rows = _conform_daily(daily).unionByName(_conform_sales(sales))
    return audits.reconciliation(feed_rows, _conform_daily(rejected), star.fact, SUMMED)


# --- star audits ------------------------------------------------------------------------

def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seven star tables."""
    return audits.warehouse_row_counts(_star(spark, data_dir))


def null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows missing a required key."""
    return audits.null_key_audit(_star(spark, data_dir).fact)


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose keys point to no dimension member."""
    return audits.orphan_key_audit(_star(spark, data_dir))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per constraint rule of the published star (the load gate's counts)."""
    return audits.enforce_constraints(_star(spark, data_dir))


def range_check_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact values outside their documented ranges; reported, never enforced."""
    return audits.range_check_audit(_star(spark, data_dir).fact)


# --- reports ----------------------------------------------------------------------------

def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact denormalised with its dimensions' attributes."""
    return reports.star_join(_star(spark, data_dir))


def top_editions_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five editions by mean gross margin per region, first quarter of 2024."""
    return reports.top_editions_by_margin(_star(spark, data_dir))


def vendor_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly binding cost per vendor with a twelve-row rolling mean."""
    return reports.vendor_cost_trend(_star(spark, data_dir))


def vendor_cost_trend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly binding cost per vendor with a twelve-calendar-month rolling mean."""
    return reports.vendor_cost_trend_calendar(_star(spark, data_dir))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of an edition's units."""
    return reports.channel_mix(_star(spark, data_dir))


def author_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with total revenue above 50,000 and their mean discount."""
    return reports.author_performance(_star(spark, data_dir))


def hot_dcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """DCs with a return rate above 5% and a mean margin below 15%."""
    return reports.hot_dcs(_star(spark, data_dir))


def weighted_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin amount and revenue-weighted margin per DC and month."""
    return reports.weighted_margin(_star(spark, data_dir))


def weighted_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue-weighted discount per author."""
    return reports.weighted_discount(_star(spark, data_dir))


def production_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print run, cost, temperature and humidity by month, DC and product."""
    return reports.production_summary(_star(spark, data_dir))


def returns_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate by month, DC and product."""
    return reports.returns_quality(_star(spark, data_dir))


def dc_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of each DC."""
    return reports.dc_monthly_kpis(_star(spark, data_dir))


def margin_percentiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of gross margin per region."""
    return reports.margin_percentiles_by_region(_star(spark, data_dir))


REPORTS = {
    "top_editions_by_margin": reports.top_editions_by_margin,
    "vendor_cost_trend": reports.vendor_cost_trend,
    "channel_mix": reports.channel_mix,
    "author_performance": reports.author_performance,
    "hot_dcs": reports.hot_dcs,
}


def warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, verify, then report: the warehouse's run order, with each step's row count.

    The constraints and both key audits must find nothing before the load is published and any
    report runs. Reports are written beside the published version.
    """
    store = _store(spark, data_dir)
    steps = []

    def done(name: str, rows: int) -> None:
        steps.append((name, rows))
        log.info("%s: %d rows", name, rows)

    def verify(loaded: Star) -> dict[str, int]:
        done("build_warehouse", fact_by_grain(loaded).count())
        found = audits.constraint_violations(loaded)
        done("enforce_constraints", len(found))
        for name, df in (("null_key_audit", audits.null_key_audit(loaded.fact)),
                         ("orphan_key_audit", audits.orphan_key_audit(loaded))):
            rows = df.collect()
            found |= {f"{name}.{column}": n for row in rows for column, n in row.asDict().items()}
            done(name, len(rows))
        return found

    version, star = _build(store, read_feeds(spark, data_dir), input_key=data_key(spark, data_dir), gate=verify)
    out_dir = f"{store.root}/reports/v{version:06d}/{uuid.uuid4().hex}"
    for name, report in REPORTS.items():
        path = f"{out_dir}/{name}"
        report(star).write.mode("errorifexists").parquet(path)
        done(name, spark.read.parquet(path).count())
    return spark.createDataFrame(
        [(i + 1, name, n) for i, (name, n) in enumerate(steps)],
        "step_no int, step string, row_count bigint")


# --- extracts ---------------------------------------------------------------------------

def daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable daily extract, written as CSV with lines without a date set aside."""
    rows, aside = extracts.daily_extract(_current(spark, data_dir, "daily_feed"))
    out = _output_dir(spark, data_dir, "daily_extract")
    extracts.write_extract(rows, extracts.DAILY_HEADERS, f"{out}/csv")
    aside.write.mode("errorifexists").parquet(f"{out}/set_aside")
    return rows


def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable sales extract, written as CSV with lines without a date set aside."""
    rows, aside = extracts.sales_extract(_current(spark, data_dir, "sales_feed"))
    out = _output_dir(spark, data_dir, "sales_extract")
    extracts.write_extract(rows, extracts.SALES_HEADERS, f"{out}/csv")
    aside.write.mode("errorifexists").parquet(f"{out}/set_aside")
    return rows


def _dated_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The sales extract's dated lines with only the feed columns that a trend needs."""
    return extracts.dated_sales(_current(spark, data_dir, "sales_feed", ["datestamp_raw", *columns]))


def daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per sale date from the sales extract."""
    return extracts.daily_units(_dated_sales(spark, data_dir, "tqty"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sale date from the sales extract."""
    return extracts.daily_revenue(_dated_sales(spark, data_dir, "tqty", "uprice"))


def units_by_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with sale dates as rows and channels CH001 to CH010 as columns."""
    return extracts.units_by_channel_pivot(_dated_sales(spark, data_dir, "tqty", "chnl"))


# --- streams ----------------------------------------------------------------------------

#: To be raised when stored stream state no longer fits the code.
STREAM_STATE = 1


def _stream_root(spark: SparkSession, data_dir: str, job: str, tables: list[str]) -> str:
    """The folder of a stream's state, the same for as long as its input only grows.

    A table kept as a folder grows by files and is known by its place; one kept as a single file
    can only be replaced, so its size and time count too.
    """
    inputs = [input_stamp(spark, [table_path(data_dir, t)]) if is_one_file(spark, data_dir, t)
              else table_path(data_dir, t) for t in tables]
    return f"{_root(spark)}/streams/{hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]}/{job}-{STREAM_STATE}"


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed files as a stream; per file load, the number of data lines staged."""
    staged = ingest.ingest_landing(spark, data_dir, _stream_root(spark, data_dir, "ingest", ["landing_lines"]))
    return ingest.staged_line_counts(staged)


def stream_daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running units and revenue per sale date from the sales stream, late lines apart."""
    return totals.running_sales_totals(spark, data_dir,
                                       _stream_root(spark, data_dir, "sales_totals", ["sales_feed"]))


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the star current from the feed streams, one landing day at a time. All that the tables
    hold has landed, so their last day counts as complete."""
    root = _stream_root(spark, data_dir, "fact_upsert", FEED_TABLES)
    store = WarehouseStore(spark, f"{root}/warehouse")
    _, star = stream_warehouse.stream_fact_upsert(spark, data_dir, root, store, input_closed=True)
    return fact_by_grain(star)


def units_by_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with sale dates as rows and product types as columns."""
    return extracts.units_by_type_pivot(_dated_sales(spark, data_dir, "tqty", "typ"))


def channel_date_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with channels as rows and the last fourteen sale dates as columns."""
    return extracts.channel_date_matrix(_dated_sales(spark, data_dir, "tqty", "chnl"))


def dc_return_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and three-month return rate of each DC."""
    return reports.dc_return_trend(_star(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts, cost, revenue and mean margin per vendor."""
    return reports.vendor_scorecard(_star(spark, data_dir))


def currency_mix_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and unconverted revenue per channel and currency."""
    return feed_checks.currency_mix_by_channel(clean_sales(spark, data_dir))


def metadata_after_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editions whose metadata landed only after their first sale."""
    realigned = realign_meta(read_table(spark, data_dir, "meta_feed"))
    return feed_checks.metadata_after_first_sale(read_table(spark, data_dir, "sales_feed"),
                                                 realigned)


# --- whole runs from landed files ---------------------------------------------------------

def load_landed_files(spark: SparkSession, data_dir: str, load_ts=None) -> DataFrame:
    """Check, stage, cleanse and load landed CSV files into a star of their own; file loads with a
    wrong header are set aside, and each file's latest accepted load counts."""
    landing_lines = read_table(spark, data_dir, "landing_lines")
    land_raw_files(spark, data_dir)
    out = _output_dir(spark, data_dir, "load_landed_files")
    admitted, aside = landed_files.admit_loads(landing_lines)
    admitted.write.mode("errorifexists").parquet(f"{out}/admitted")
    aside.write.mode("errorifexists").parquet(f"{out}/set_aside")
    feeds = landed_files.landed_feeds(landing_lines, spark.read.parquet(f"{out}/admitted"),
                                      read_table(spark, data_dir, "data_dictionary"))
    names = iter(["stg_daily", "stg_sales", "stg_meta"])

    def staged(df: DataFrame) -> DataFrame:
        path = f"{out}/{next(names)}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    store = _store(spark, data_dir, "landed")
    return fact_by_grain(_build(store, feeds.map(staged), load_ts, data_key(spark, data_dir))[1])


def extracts_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysts' run over CSV files: both readable extracts, and sales by date, channel and type."""
    out = _output_dir(spark, data_dir, "extracts_from_files")
    lines = read_table(spark, data_dir, "landing_lines").where(F.col("file_name").rlike("^(daily|sales)_"))
    latest = latest_loads(lines)
    landed_files.write_files(lines.join(latest, ["file_name", "load_time"], "left_semi"), f"{out}/files")
    feeds = {feed: landed_files.read_files(spark, f"{out}/files", feed) for feed in ("daily", "sales")}
    rows = {}
    for feed, extract, headers in (("daily", extracts.daily_extract, extracts.DAILY_HEADERS),
                                   ("sales", extracts.sales_extract, extracts.SALES_HEADERS)):
        for row in preview_rows(feeds[feed], ["file_name", "row_num"]).collect():
            log.info("%s: %s", feed, row)
        rows[feed], aside = extract(feeds[feed])
        extracts.write_extract(rows[feed], headers, f"{out}/{feed}_csv")
        aside.write.mode("errorifexists").parquet(f"{out}/{feed}_set_aside")
    return landed_files.summarise_sales(rows["sales"])


# --- history, ids and comparisons ---------------------------------------------------------

def _all_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The realigned metadata lines of all file loads."""
    return realign_meta(read_table(spark, data_dir, "meta_feed"))


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of stations, vendors, authors and editions, written as a history table."""
    path = f"{_output_dir(spark, data_dir, 'dimension_history')}/history"
    history.dimension_history(_all_meta(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fill_missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give editions sold before their metadata arrived their title and author, in a new version of
    the day-by-day star; only the product dimension is written."""
    store = _store(spark, data_dir, "replay")
    version, star = replay_by_load_day(store, read_feeds(spark, data_dir))
    late = history.late_metadata(store.register(), _all_meta(spark, data_dir))
    filled = history.fill_products(star.dim_product, late)
    if not filled.exceptAll(star.dim_product.select(filled.columns)).isEmpty():
        store.begin().publish_with(version, "dim_product", filled, {})
    return late


def retry_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add readings that the day-by-day load rejected for an unknown DC and that later metadata
    describes, in a new version of its star; returns the fact grains that this changes."""
    store = _store(spark, data_dir, "replay")
    return rejected_readings.retry_rejected(store, *replay_by_load_day(store, read_feeds(spark, data_dir)))


def reload_keeping_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landing days, apply the last one again and reload the whole star, with every id
    as first published; returns the register of ids."""
    store = WarehouseStore(spark, f"{_root(spark)}/reload/{data_key(spark, data_dir)}/{uuid.uuid4().hex}")
    feeds = read_feeds(spark, data_dir)
    replay_by_load_day(store, feeds)
    replay_by_load_day(store, feeds, repeat_last=True)
    _build(store, feeds, input_key=data_key(spark, data_dir))
    return store.register()


def incremental_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact grains that a load in two steps leaves different from a full load."""
    return comparisons.fact_differences(incremental_warehouse_load(spark, data_dir), fact_by_grain(_star(spark, data_dir)),
                                        "stale", "missing", "gap", "different")


def withdraw_file(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Publish the star as if a file (by default the sales file that landed last) had never landed,
    and return the fact grains that this changes."""
    feeds = read_feeds(spark, data_dir)
    if file_name is None:
        file_name = feeds.sales.agg(F.max(F.struct("load_time", "file_name")).alias("last")).first()["last"]["file_name"]
    store = WarehouseStore(spark, f"{_root(spark)}/withdrawn/{data_key(spark, data_dir)}/{uuid.uuid4().hex}")
    _, before = _build(store, feeds, input_key=data_key(spark, data_dir))
    _, after = _build(store, feeds.map(lambda df: df.where(F.col("file_name") != file_name)))
    return comparisons.fact_differences(fact_by_grain(before), fact_by_grain(after), "removed", "added", "change", "changed")


def vendor_match_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendors guessed from scores against those of the purchase ledger."""
    return comparisons.vendor_match_check(*_vendored(spark, data_dir), read_table(spark, data_dir, "line_vendors"))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five business reports as CSV files in reading order; returns the place of every row."""
    star, out = _star(spark, data_dir), _output_dir(spark, data_dir, "publish_reports")
    printed = [reports.print_report(report(star), name, out) for name, report in REPORTS.items()]
    return functools.reduce(DataFrame.unionByName, printed)


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's sales as reported when it was closed, and as they stand now."""
    return month_close.month_close_restatement(read_table(spark, data_dir, "sales_feed"))


def merge_code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star with one spelling per DC, edition and channel code, into a store of its own, and
    return the codes that this changes; readings that stay rejected are stored with their reason."""
    store = WarehouseStore(spark, f"{_root(spark)}/merged-codes/{data_key(spark, data_dir)}/{uuid.uuid4().hex}")
    _, merged = _build(store, code_spellings.merge_codes(read_feeds(spark, data_dir)), input_key=data_key(spark, data_dir))
    # A line's copies spell its codes alike, so they may stay.
    return code_spellings.spelling_effects(
        latest_lines(read_table(spark, data_dir, "daily_feed")), latest_lines(read_table(spark, data_dir, "sales_feed")),
        fact_by_grain(_star(spark, data_dir)), fact_by_grain(merged))
