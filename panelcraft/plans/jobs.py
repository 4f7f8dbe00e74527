"""Runnable jobs: each takes a session and the folder holding the input tables.

``root`` holds one Parquet file per table (``raw_milk_production.parquet``
and so on). Jobs that store outputs write below ``session.job_dir`` under
their own name and return what they stored, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.values import parsed_number
from panelcraft.operators import clean, discovery, forecast, ingest, order_stats, quality, reports, revisions
from panelcraft.operators.align import latest_period as latest_rows
from panelcraft.operators.clusters import cluster_rows
from panelcraft.operators.sketches import ProfileStore
from panelcraft.plans import build, dairy
from panelcraft.plans.refresh import MartStore, build_marts
from panelcraft.session import job_dir, scratch_path, scratch_table
from panelcraft.sources import archive
from panelcraft.sources import csv as csv_io
from panelcraft.sources import json as json_io
from panelcraft.sources.layers import write_table, write_tables
from panelcraft.sources.tables import RAW_COLUMNS, RAW_TABLES, read_raw_tables, read_table

# States laid side by side by the pivot report: the large area and the first
# three monthly reporters.
PIVOT_STATES = ("KV", "AA00000", "AA00001", "AA00002")
# Spec whose series the CSV writer job exports (monthly milk production).
PRODUCTION_SPEC_ID = 101
# Names of the exported marts.
MART_EXPORT_NAMES = {
    "build_trends_mart": "mart_state_production_trends",
    "build_ranking_mart": "mart_productivity_ranking",
    "build_consolidation_mart": "mart_herd_consolidation",
}


# Inputs ------------------------------------------------------------------
#
# A job whose intermediate feeds several consumers (a size check, moments,
# medians, a join, ranks) stores that intermediate once under its own job
# folder and reads it back, instead of recomputing it from the raw tables for
# every consumer.

def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _staged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return dairy.stage_all(read_raw_tables(spark, root))


def _panel(spark: SparkSession, root: str) -> DataFrame:
    s = _staged(spark, root)
    return dairy.monthly_panel(s["stage_production"], s["stage_yield"], s["stage_inventory"])


def _stored(df: DataFrame, job: str, name: str) -> DataFrame:
    return scratch_table(df, f"{job}-{name}")


def _stored_panel(spark: SparkSession, root: str, job: str) -> DataFrame:
    return _stored(_panel(spark, root), job, "align_monthly")


def _stored_annual(spark: SparkSession, root: str, job: str) -> DataFrame:
    return _stored(dairy.annual_panel(_panel(spark, root)), job, "annual_panel")


def _annual(spark: SparkSession, root: str) -> DataFrame:
    return dairy.annual_panel(_panel(spark, root))


def _eligible(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    annual = _annual(spark, root) if job is None else _stored_annual(spark, root, job)
    return dairy.eligible_peers(annual)


def _with_benchmark(spark: SparkSession, root: str, job: str) -> DataFrame:
    eligible = _eligible(spark, root, job)
    return dairy.attach_benchmark(eligible, _stored_benchmark(eligible, job))


def _stored_benchmark(eligible: DataFrame, job: str) -> DataFrame:
    # Few rows, but each computed from all peers: stored before it is counted and joined.
    return _stored(dairy.peer_benchmark(eligible), job, "peer_benchmark")


def _herds(spark: SparkSession, root: str, annual: DataFrame | None = None) -> DataFrame:
    s = _staged(spark, root)
    if annual is None:
        annual = dairy.annual_panel(dairy.monthly_panel(s["stage_production"], s["stage_yield"],
                                                        s["stage_inventory"]))
    return dairy.herd_counts(s["stage_herds"], annual)


def _trends(spark: SparkSession, root: str, job: str) -> DataFrame:
    # The panel is stored so the series-length check of ``auto`` reads it cheaply.
    return dairy.trends_mart(_stored_panel(spark, root, job), method="auto")


def _ranking(spark: SparkSession, root: str, job: str) -> DataFrame:
    return _ranked(_stored_annual(spark, root, job), job)


def _ranked(annual: DataFrame, job: str) -> DataFrame:
    return dairy.ranking_mart(annual, _stored_benchmark(dairy.eligible_peers(annual), job))


def _national() -> Column:
    # On the code itself, so that the filter reaches the scans of all series.
    return F.col("state_alpha") == F.lit(dairy.NATIONAL)


def _national_herds(spark: SparkSession, root: str, national_months: DataFrame) -> DataFrame:
    return _herds(spark, root, dairy.annual_panel(national_months)).where(_national())


def _stored_herds(spark: SparkSession, root: str, job: str) -> DataFrame:
    return _stored(_herds(spark, root), job, "herd_size")


def _consolidation(spark: SparkSession, root: str, job: str) -> DataFrame:
    return dairy.consolidation_mart(_stored_herds(spark, root, job), method="auto")


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return ingest.union_geo_levels(read_table(spark, root, "landed_state_pull"),
                                   read_table(spark, root, "landed_national_pull"))


def _specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "series_specs")


def productivity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The yearly productivity ranking, without the checks that its build runs."""
    return _ranking(spark, root, "productivity_ranking")


# Cleaning and staging ----------------------------------------------------

def parse_measure(spark: SparkSession, root: str) -> DataFrame:
    """Raw production rows with the text measure parsed to milk_production_lb."""
    return clean.parse_measure(_raw(spark, root, "raw_milk_production"), "value", "milk_production_lb")


def parse_period(spark: SparkSession, root: str) -> DataFrame:
    """Raw inventory rows with month number and month date."""
    return clean.parse_period(_raw(spark, root, "raw_cow_inventory"))


def flag_rollup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw herd rows with national-total and residual flags."""
    return clean.flag_rollup_rows(_raw(spark, root, "raw_licensed_herds"))


def filter_grain(spark: SparkSession, root: str) -> DataFrame:
    """Raw production rows of true months only."""
    return clean.filter_grain(_raw(spark, root, "raw_milk_production"), "monthly")


def _stage_view(spark: SparkSession, root: str, raw_name: str) -> DataFrame:
    staged = dairy.stage_all({raw_name: _raw(spark, root, raw_name)})
    name, df = next(iter(staged.items()))
    df.createOrReplaceTempView(name)
    return spark.table(name)


def stage_production(spark: SparkSession, root: str) -> DataFrame:
    """Staged monthly production, also exposed as the view ``stage_production``."""
    return _stage_view(spark, root, "raw_milk_production")


def stage_yield(spark: SparkSession, root: str) -> DataFrame:
    """Staged monthly yield, also exposed as the view ``stage_yield``."""
    return _stage_view(spark, root, "raw_milk_per_cow")


def stage_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Staged monthly inventory, also exposed as the view ``stage_inventory``."""
    return _stage_view(spark, root, "raw_cow_inventory")


def stage_herds(spark: SparkSession, root: str) -> DataFrame:
    """Staged yearly herd counts, also exposed as the view ``stage_herds``."""
    return _stage_view(spark, root, "raw_licensed_herds")


# Alignment and rollup ----------------------------------------------------

def key_spine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct state-month keys and descriptors of the three monthly series."""
    s = _staged(spark, root)
    return dairy.key_spine(s["stage_production"], s["stage_yield"], s["stage_inventory"])


def align_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The monthly panel."""
    return _panel(spark, root)


def annual_rollup(spark: SparkSession, root: str) -> DataFrame:
    """State-year totals of the monthly panel."""
    return dairy.annual_rollup(_panel(spark, root))


def period_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Months reported per state-year."""
    return dairy.period_completeness(_panel(spark, root))


def annual_panel(spark: SparkSession, root: str) -> DataFrame:
    """The annual panel, stored as an intermediate table."""
    return _stored_annual(spark, root, "annual_panel")


def herd_size(spark: SparkSession, root: str) -> DataFrame:
    """Herd counts with average inventory and cows per herd."""
    return _herds(spark, root)


# Peers -------------------------------------------------------------------

def eligible_peers(spark: SparkSession, root: str) -> DataFrame:
    """Annual-panel rows that may act as peers."""
    return _eligible(spark, root)


def peer_moments(spark: SparkSession, root: str) -> DataFrame:
    """Peer count, mean and sample standard deviation per year."""
    return dairy.peer_moments(_eligible(spark, root))


def peer_median_mad(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and MAD of annual yield per year."""
    return dairy.peer_median_mad(_eligible(spark, root, "peer_median_mad"))


def peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The yearly benchmark, stored as an intermediate table."""
    bench = dairy.peer_benchmark(_eligible(spark, root, "peer_benchmark"))
    return _stored(bench, "peer_benchmark", "peer_benchmark")


def peer_benchmark_by_group(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark of annual yield per year and region."""
    return dairy.peer_benchmark_by_group(_eligible(spark, root, "peer_benchmark_by_group"), _raw(spark, root, "area_regions"))


def peer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The latest year's peers in five groups of similar herd size, yield and season, found from the data."""
    annual = _stored_annual(spark, root, "peer_clusters")
    peers = dairy.eligible_peers(annual)
    year = F.lit(peers.agg(F.max("year")).head()[0])
    yields = peers.where(F.col("year") == year).groupBy("state_alpha").agg(
        F.max("annual_milk_per_cow_lb").alias("annual_milk_per_cow_lb"))
    sizes = _herds(spark, root, annual).where((F.col("year") == year) & (F.col("cows_per_herd") > 0)).groupBy("state_alpha").agg(
        F.ln(F.max("cows_per_herd")).alias("ln_herd_size"))
    months = _staged(spark, root)["stage_production"].where(F.col("year") == year).groupBy("state_alpha", "month_num").agg(
        F.max("milk_production_lb").alias("lb")).where("lb IS NOT NULL")
    seasons = months.groupBy("state_alpha").agg(
        F.count(F.lit(1)).alias("n"), F.try_divide(F.sum(F.when(F.col("month_num").between(4, 6), F.col("lb"))), F.sum("lb")).alias(
            "spring_share")).where("n = 12").drop("n")
    measures = ["ln_herd_size", "annual_milk_per_cow_lb", "spring_share"]
    return cluster_rows(sizes.join(yields, "state_alpha").join(seasons, "state_alpha"), "state_alpha", measures).select(
        "state_alpha", "cluster", *measures)


def attach_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Eligible peers joined to their year's benchmark."""
    return _with_benchmark(spark, root, "attach_benchmark")


_PEER_KEY = (*dairy.GEO, "year", "annual_milk_per_cow_lb")


def zscore(spark: SparkSession, root: str) -> DataFrame:
    """Classical z-score of each peer."""
    return dairy.scored_peers(_with_benchmark(spark, root, "zscore")).select(*_PEER_KEY, "per_cow_zscore")


def modified_zscore(spark: SparkSession, root: str) -> DataFrame:
    """MAD-based modified z-score of each peer."""
    return dairy.scored_peers(_with_benchmark(spark, root, "modified_zscore")).select(*_PEER_KEY, "per_cow_modified_zscore")


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Outlier flag of each peer from its classical z-score."""
    return dairy.scored_peers(_with_benchmark(spark, root, "flag_outliers")).select(
        *_PEER_KEY, "per_cow_zscore", "is_productivity_outlier")


def peer_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each peer within its year, highest yield first."""
    ranked = order_stats.rank_and_percentile(_with_benchmark(spark, root, "peer_rank"), dairy.PEER_GROUP,
                                             "annual_milk_per_cow_lb", "productivity_rank", None)
    return ranked.select(*_PEER_KEY, "productivity_rank")


def peer_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Percentile of each peer within its year."""
    ranked = order_stats.rank_and_percentile(_with_benchmark(spark, root, "peer_percentile"),
                                             dairy.PEER_GROUP, "annual_milk_per_cow_lb", None, "per_cow_percentile")
    return ranked.select(*_PEER_KEY, "per_cow_percentile")


# Trends ------------------------------------------------------------------

def yoy_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly panel with year-over-year change of production and yield."""
    return dairy.yoy_monthly(_stored_panel(spark, root, "yoy_monthly"), method="auto")


def trailing_12m(spark: SparkSession, root: str) -> DataFrame:
    """Monthly panel with trailing twelve-row sums."""
    return dairy.trailing_12m(_stored_panel(spark, root, "trailing_12m"), method="auto")


def yoy_annual(spark: SparkSession, root: str) -> DataFrame:
    """Herd counts with change against the previous row."""
    return dairy.yoy_annual(_stored_herds(spark, root, "yoy_annual"), method="auto")


def baseline_index(spark: SparkSession, root: str) -> DataFrame:
    """Herd counts indexed to each state's first row."""
    return dairy.baseline_index(_stored_herds(spark, root, "baseline_index"), method="auto")


# Marts -------------------------------------------------------------------

def build_trends_mart(spark: SparkSession, root: str) -> DataFrame:
    """Stored trends mart, after storing the panel and running the checks."""
    raw = read_raw_tables(spark, root)
    monthly_raw = {k: raw[k] for k in RAW_TABLES[:3]}
    return build.build_trends_mart(spark, monthly_raw, job_dir(spark, "build_trends_mart", root)).tables[
        "build_trends_mart"]


def build_ranking_mart(spark: SparkSession, root: str) -> DataFrame:
    """Stored ranking mart, after storing the panels and benchmark and running the checks."""
    raw = read_raw_tables(spark, root)
    monthly_raw = {k: raw[k] for k in RAW_TABLES[:3]}
    return build.build_ranking_mart(spark, monthly_raw, job_dir(spark, "build_ranking_mart", root)).tables[
        "build_ranking_mart"]


def build_consolidation_mart(spark: SparkSession, root: str) -> DataFrame:
    """Stored consolidation mart, after storing the annual panel and herd counts."""
    raw = read_raw_tables(spark, root)
    return build.build_consolidation_mart(spark, raw, job_dir(spark, "build_consolidation_mart", root)).tables[
        "build_consolidation_mart"]


def full_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish every layer; one row per relation with its check tally."""
    result = build.full_build(spark, read_raw_tables(spark, root), job_dir(spark, "full_build", root))
    per_relation = result.checks.groupBy("relation").agg(
        F.count(F.lit(1)).alias("checks_run"), F.count_if(F.col("status") == "fail").alias("checks_failed"))
    return result.listing.join(per_relation, "relation", "left").select(
        "layer", "relation", "is_view", "n_rows",
        F.coalesce("checks_run", F.lit(0)).alias("checks_run"),
        F.coalesce("checks_failed", F.lit(0)).alias("checks_failed"))


def gated_build(spark: SparkSession, root: str) -> DataFrame:
    """Build every layer, but publish nothing that rests on a relation with a failed check."""
    return build.gated_build(spark, read_raw_tables(spark, root), job_dir(spark, "gated_build", root))


def publish_layers(spark: SparkSession, root: str) -> DataFrame:
    """Publish all layers; one row per relation: layer, relation, is_view, n_rows."""
    result = build.full_build(spark, read_raw_tables(spark, root), job_dir(spark, "publish_layers", root))
    return result.listing


# Checks ------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Ranking rows whose z-score is NULL."""
    return quality.check_not_null(_ranking(spark, root, "check_not_null"), "per_cow_zscore")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark years occurring more than once."""
    return quality.check_unique(dairy.peer_benchmark(_eligible(spark, root, "check_unique")), "year")


def check_unique_grain(spark: SparkSession, root: str) -> DataFrame:
    """Repeated state-months of staged production."""
    return quality.check_unique_grain(_staged(spark, root)["stage_production"], ("state_alpha", "month_date"))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Unit labels of staged production other than LB."""
    return quality.check_accepted_values(_staged(spark, root)["stage_production"], "unit_desc",
                                         (dairy.UNITS["stage_production"],))


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Consolidation rows with herd size outside 0..5000."""
    mart = _consolidation(spark, root, "check_accepted_range")
    return quality.check_accepted_range(mart, "cows_per_herd", 0, dairy.HERD_SIZE_MAX)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Monthly-panel state codes missing from staged production."""
    s = _staged(spark, root)
    panel = dairy.monthly_panel(s["stage_production"], s["stage_yield"], s["stage_inventory"])
    return quality.check_relationships(panel, "state_alpha", s["stage_production"], "state_alpha")


def check_yield_band(spark: SparkSession, root: str) -> DataFrame:
    """State-months with yield outside 1200..2600 lb per cow."""
    return dairy.check_yield_band(_panel(spark, root))


def check_herd_size(spark: SparkSession, root: str) -> DataFrame:
    """State-years with herd size not positive or above 5000."""
    return dairy.check_herd_size(_consolidation(spark, root, "check_herd_size"))


def check_total_reconciles(spark: SparkSession, root: str) -> DataFrame:
    """Months whose state production leaves 90-100% of the national figure."""
    return dairy.check_total_reconciles(_panel(spark, root))


def state_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """State production against the national figure, per month."""
    return dairy.state_coverage_by_month(_panel(spark, root))


def monthly_production(spark: SparkSession, root: str) -> DataFrame:
    """One production figure per state and month, whatever rows repeat in the survey."""
    return dairy.monthly_production(stage_production(spark, root))


def quarterly_production(spark: SparkSession, root: str) -> DataFrame:
    """Production per state and quarter, also of states that report by quarter only."""
    return dairy.quarterly_production(_raw(spark, root, "raw_milk_production"))


def forecast_production(spark: SparkSession, root: str) -> DataFrame:
    """Each state's production forecast for the latest twelve months, beside the published figures."""
    return forecast.seasonal_forecast(_staged(spark, root)["stage_production"], "state_alpha", "month_date",
                                      "milk_production_lb", forecast_out="forecast_lb", actual_out="actual_lb")


def yoy_same_month(spark: SparkSession, root: str) -> DataFrame:
    """Production and yield of each state against the same calendar month a year earlier."""
    s = _staged(spark, root)
    return dairy.yoy_same_month(s["stage_production"], s["stage_yield"])


def monthly_from_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Monthly production estimated for every state with quarterly figures, most of which publish no months."""
    return dairy.monthly_from_quarters(quarterly_production(spark, root), stage_production(spark, root))


def series_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Straight pieces of each state's share of national production, and the shifts between them."""
    return dairy.series_breaks(stage_production(spark, root))


def estimate_suppressed(spark: SparkSession, root: str) -> DataFrame:
    """Estimates for withheld and missing months, so that each state's months add up to its published year.

    The states' share of the nation with these estimates is stored beside them as ``coverage``.
    """
    spec = _specs(spark, root).where(F.col("spec_id") == PRODUCTION_SPEC_ID)
    figures = scratch_table(dairy.landed_production(_landed(spark, root), spec), "landed-production")
    out = job_dir(spark, "estimate_suppressed", root)
    estimates = write_table(dairy.estimate_suppressed(figures), f"{out}/estimates")
    write_table(dairy.filled_coverage(figures, estimates), f"{out}/coverage")
    return estimates


def growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much of each state's yearly change in production comes from more cows and how much from better yield."""
    s = _staged(spark, root)
    return dairy.growth_drivers(s["stage_production"], s["stage_inventory"])


def state_share_of_national(spark: SparkSession, root: str) -> DataFrame:
    """Each state's monthly production as a share of the national figure, ranked per month."""
    return dairy.state_share_of_national(
        scratch_table(monthly_production(spark, root), "monthly-production"))


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean production per state and calendar month, indexed to the state's mean month."""
    return dairy.seasonal_profile(monthly_production(spark, root))


def check_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tally of every declared check and business rule over a full build."""
    return build.full_build(spark, read_raw_tables(spark, root), job_dir(spark, "check_summary", root)).checks


# Reports -----------------------------------------------------------------

def latest_period(spark: SparkSession, root: str) -> DataFrame:
    """Consolidation rows of the latest year with a herd figure."""
    mart = _consolidation(spark, root, "latest_period")
    return latest_rows(mart, "year", F.col("licensed_herds").isNotNull())


def consolidation_movers(spark: SparkSession, root: str) -> DataFrame:
    """Real states of the latest herd year, steepest consolidation first."""
    return reports.consolidation_movers(_consolidation(spark, root, "consolidation_movers"))


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One-row national headline."""
    panel = _stored(_panel(spark, root).where(_national()), "kpi_snapshot", "national_months")
    herds = _stored(_national_herds(spark, root, panel), "kpi_snapshot", "national_herds")
    return reports.kpi_snapshot(dairy.trends_mart(panel, method="auto"),
                                dairy.consolidation_mart(herds, method="auto"))


def list_entities(spark: SparkSession, root: str) -> DataFrame:
    """Sorted non-national state codes of the monthly series."""
    return reports.list_entities(key_spine(spark, root))


def pivot_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly production of the chosen states side by side."""
    return reports.pivot_series(_panel(spark, root), PIVOT_STATES, "milk_production_lb")


def latest_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The latest ranked year in rank order."""
    return reports.latest_leaderboard(_ranking(spark, root, "latest_leaderboard"))


def national_series(spark: SparkSession, root: str) -> DataFrame:
    """National herds and herd size by year."""
    return reports.national_series(_national_herds(spark, root, _panel(spark, root).where(_national())))


def labelled_report(spark: SparkSession, root: str) -> DataFrame:
    """Trends mart with display labels."""
    return reports.labelled_report(_trends(spark, root, "labelled_report"))


# Ingest and export -------------------------------------------------------

def union_geo_levels(spark: SparkSession, root: str) -> DataFrame:
    """State-level and national-level pulls appended."""
    return _landed(spark, root)


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """The state pull trimmed to the nine raw columns."""
    return ingest.conform_columns(read_table(spark, root, "landed_state_pull"), RAW_COLUMNS,
                                  build.ingest_aliases())


def extract_series(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows of each wanted series."""
    return ingest.extract_series(_landed(spark, root), _specs(spark, root))


def match_drifted_labels(spark: SparkSession, root: str) -> DataFrame:
    """Closest landed label for each spec without rows."""
    return ingest.match_drifted_labels(_landed(spark, root), _specs(spark, root))


def audit_extract_volume(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows per spec and level, with empty and oversized marks."""
    return ingest.audit_extract_volume(_landed(spark, root), _specs(spark, root))


def profile_extract(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each raw series table."""
    raw = read_raw_tables(spark, root)
    return ingest.profile_extract({name.removeprefix("raw_"): df for name, df in raw.items()})


def write_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Extracted production rows written as a headed raw CSV, read back in order."""
    rows = ingest.extract_series(_landed(spark, root), _specs(spark, root)).where(
        F.col("spec_id") == F.lit(PRODUCTION_SPEC_ID))
    raw = ingest.conform_columns(rows.drop("spec_id", "series_name"), RAW_COLUMNS, build.ingest_aliases())
    return csv_io.write_raw_csv(raw, f"{job_dir(spark, 'write_raw_csv', root)}/raw_milk_production")


def ingest_landed_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Landed pulls turned into raw series tables; the written rows, read back."""
    result = build.ingest_landed_pulls(
        spark, read_table(spark, root, "landed_state_pull"), read_table(spark, root, "landed_national_pull"),
        _specs(spark, root), job_dir(spark, "ingest_landed_pulls", root))
    return result.tables["raw"]


def load_archived_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Archived CSV pulls with differing headers, stored as one raw table."""
    rows = archive.load_archived_pulls(_raw(spark, root, "archived_pulls"), build.ingest_aliases())
    return write_table(rows, f"{job_dir(spark, 'load_archived_pulls', root)}/raw/archived_pulls")


_FIGURE = ("series_name", "state_alpha", "year", "reference_period_desc")
# Series name of each stored raw table in the pulls' specs.
_STORED_SERIES = {
    "raw_milk_production": "milk_production_monthly",
    "raw_milk_per_cow": "milk_per_cow_monthly",
    "raw_cow_inventory": "milk_cow_inventory_monthly",
    "raw_licensed_herds": "licensed_herds_annual",
}


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published version of each landed figure with the time it was valid."""
    return revisions.version_history(build.resolved_rows(_landed(spark, root), _specs(spark, root)), _FIGURE, "value", "load_time")


def compare_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the landed pulls and the stored series as added, revised, withdrawn or unchanged."""
    stored = ingest.union_geo_levels(*[_raw(spark, root, table).withColumn("series_name", F.lit(series))
                                       for table, series in _STORED_SERIES.items()])
    landed = build.resolved_rows(_landed(spark, root), _specs(spark, root))
    return revisions.compare_versions(stored, landed, _FIGURE, "value", "load_time")


def profile_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of each series after every month's pull, from one small stored profile a pull."""
    store = ProfileStore(spark, f"{job_dir(spark, 'profile_sketches', root)}/profiles")
    store.create(build.resolved_rows(_landed(spark, root), _specs(spark, root)),
                 F.col("load_time"), F.col("state_alpha"), parsed_number("value"))
    return store.totals()


def discover_rules(spark: SparkSession, root: str) -> DataFrame:
    """Keys and column dependencies that the raw tables keep to but for 1 % of their rows: candidates for checks."""
    tables = read_raw_tables(spark, root)
    # The searches are independent and each has many short steps, so they run side by side.
    with ThreadPoolExecutor(len(tables)) as pool:
        found = pool.map(lambda name: discovery.discover_rules(tables[name].select(*RAW_COLUMNS), name), tables)
        return ingest.union_geo_levels(*found)


def _published_tables(spark: SparkSession, root: str, as_of: str | None = None) -> dict[str, DataFrame]:
    """The four raw tables as the landed pulls have them, or had them at the time ``as_of``."""
    landed = _landed(spark, root)
    if as_of is not None:
        landed = landed.where(F.col("load_time") <= F.lit(as_of).cast("timestamp_ntz"))
    rows = scratch_table(revisions.latest_rows(build.resolved_rows(landed, _specs(spark, root)), _FIGURE, "load_time"), "published")
    return {table: rows.where(F.col("series_name") == series).select(*RAW_COLUMNS) for table, series in _STORED_SERIES.items()}


def refresh_build(spark: SparkSession, root: str) -> DataFrame:
    """The marts of the raw tables brought up to date with the landed pulls; what changed per state and year.

    Every call begins with new marts of its own, so its result is always the same.
    """
    store = MartStore(spark, scratch_path(spark, "refresh_build"))
    store.create(read_raw_tables(spark, root))
    return store.refresh(_published_tables(spark, root))


def build_as_of(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """The trends mart from the figures published by ``as_of``; all three marts are stored, current ones stay."""
    marts = build_marts(_published_tables(spark, root, as_of))
    out = f"{job_dir(spark, 'build_as_of', root)}/{as_of.replace(' ', 'T').replace(':', '-')}"
    return write_tables({f"{out}/{name}": mart for name, mart in marts.items()})[f"{out}/build_trends_mart"]


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Trends mart exported as JSON Lines and read back."""
    return json_io.export_json(_trends(spark, root, "export_json"),
                               f"{job_dir(spark, 'export_json', root)}/{MART_EXPORT_NAMES['build_trends_mart']}")


def export_marts_json(spark: SparkSession, root: str) -> DataFrame:
    """The three marts exported as JSON Lines; rows written per mart."""
    out = job_dir(spark, "export_marts_json", root)
    panel = _stored_panel(spark, root, "export_marts_json")
    annual = _stored(dairy.annual_panel(panel), "export_marts_json", "annual_panel")
    herds = _stored(_herds(spark, root, annual), "export_marts_json", "herd_size")
    marts = {"build_trends_mart": dairy.trends_mart(panel, method="auto"),
             "build_ranking_mart": _ranked(annual, "export_marts_json"),
             "build_consolidation_mart": dairy.consolidation_mart(herds, method="auto")}
    counts = None
    for key, mart in marts.items():
        name = MART_EXPORT_NAMES[key]
        back = json_io.export_json(mart, f"{out}/{name}")
        row = back.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("mart"), "rows_written")
        counts = row if counts is None else counts.unionByName(row)
    return counts
