"""The dairy survey as one configuration of the panel operators.

Raw series -> staged series -> monthly panel -> annual panel -> benchmark ->
marts. Functions here are lazy compositions; ``plans.build`` materializes
them. Column names and thresholds of the survey live here, not in the
operators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions.values import month_number
from panelcraft.operators import align, breaks, clean, disaggregate, ingest, order_stats, peers, quality, reports, rollup, trends
from panelcraft.operators.quality import Rule

GEO = ("state_alpha", "state_name", "state_fips")
SPINE_COLUMNS = ("state_alpha", "state_name", "state_fips", "month_date", "month_num", "year", "is_us_total")
MONTH_KEYS = ("state_alpha", "month_date")
ANNUAL_KEYS = (*GEO, "year", "is_us_total")
PEER_GROUP = ("year",)
# State code of the national totals.
NATIONAL = "US"

# Staged measure of each raw series.
MEASURES = {
    "raw_milk_production": "milk_production_lb",
    "raw_milk_per_cow": "milk_per_cow_lb",
    "raw_cow_inventory": "milk_cow_head",
    "raw_licensed_herds": "licensed_herds",
}

# Staged relation name of each raw series.
STAGED = {
    "raw_milk_production": "stage_production",
    "raw_milk_per_cow": "stage_yield",
    "raw_cow_inventory": "stage_inventory",
    "raw_licensed_herds": "stage_herds",
}

# Expected unit label of each staged series.
UNITS = {"stage_production": "LB", "stage_yield": "LB / HEAD", "stage_inventory": "HEAD",
         "stage_herds": "OPERATIONS"}

# Business-rule bands: monthly yield in lb per cow, herd size in cows per
# herd, and the share of national production the reporting states cover.
YIELD_BAND = (1200, 2600)
HERD_SIZE_MAX = 5000
COVERAGE_BAND = (0.90, 1.00)
# Peer count a benchmark year is expected to have.
PEER_COUNT_BAND = (20, 30)

BENCHMARK_NAMES = {
    "count": "n_states",
    "mean": "mean_milk_per_cow_lb",
    "stddev": "stddev_milk_per_cow_lb",
    "median": "median_milk_per_cow_lb",
    "mad": "mad_milk_per_cow_lb",
}
BENCHMARK_COLUMNS = ("year", *BENCHMARK_NAMES.values())

PANEL_COLUMNS = (*SPINE_COLUMNS, "milk_production_lb", "milk_per_cow_lb", "milk_cow_head")
ANNUAL_COLUMNS = (*ANNUAL_KEYS, "annual_production_lb", "annual_milk_per_cow_lb", "avg_milk_cow_head",
                  "months_reported", "is_complete_year")
HERD_COLUMNS = (*GEO, "year", "is_us_total", "is_other_states", "licensed_herds", "avg_milk_cow_head",
                "cows_per_herd")
TRENDS_COLUMNS = (*PANEL_COLUMNS, "production_lb_yoy", "production_yoy_pct", "per_cow_lb_yoy",
                  "per_cow_yoy_pct", "rolling_12m_production_lb", "rolling_12m_milk_per_cow_lb")
PEER_COLUMNS = (*GEO, "year", "annual_milk_per_cow_lb", "annual_production_lb", "avg_milk_cow_head",
                *BENCHMARK_NAMES.values())
RANKING_COLUMNS = (*PEER_COLUMNS, "per_cow_zscore", "per_cow_modified_zscore", "productivity_rank",
                   "per_cow_percentile", "is_productivity_outlier")
CONSOLIDATION_COLUMNS = (*HERD_COLUMNS, "licensed_herds_yoy", "licensed_herds_yoy_pct",
                         "cows_per_herd_yoy_pct", "herds_index_2015")


# Staging -----------------------------------------------------------------

def stage_production(raw: DataFrame) -> DataFrame:
    """Monthly milk production in lb."""
    return clean.stage_monthly(raw, "milk_production_lb")


def stage_yield(raw: DataFrame) -> DataFrame:
    """Monthly milk per cow in lb."""
    return clean.stage_monthly(raw, "milk_per_cow_lb")


def stage_inventory(raw: DataFrame) -> DataFrame:
    """Monthly average milk-cow inventory in head."""
    return clean.stage_monthly(raw, "milk_cow_head")


def stage_herds(raw: DataFrame) -> DataFrame:
    """Yearly licensed-herd counts."""
    return clean.stage_annual(raw, "licensed_herds")


def stage_all(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged relations by name, for whichever raw series are given."""
    stagers = {"raw_milk_production": stage_production, "raw_milk_per_cow": stage_yield,
               "raw_cow_inventory": stage_inventory, "raw_licensed_herds": stage_herds}
    return {STAGED[name]: stagers[name](df) for name, df in raw.items() if name in stagers}


# Intermediates -----------------------------------------------------------

def key_spine(production: DataFrame, yields: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct state-month keys and descriptors found in any monthly series."""
    return align.key_spine(align.cluster([production, yields, inventory], MONTH_KEYS), SPINE_COLUMNS)


def monthly_panel(production: DataFrame, yields: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every spine row with production, yield and inventory attached (NULL when missing).

    Each series is partitioned by (state, month) once; the spine's distinct
    and the three joins reuse that layout, and the work spreads over every
    state-month rather than over the few states.
    """
    production, yields, inventory = align.cluster([production, yields, inventory], MONTH_KEYS)
    spine = align.key_spine([production, yields, inventory], SPINE_COLUMNS)
    panel = align.align_series(
        spine,
        [(production, "milk_production_lb"), (yields, "milk_per_cow_lb"), (inventory, "milk_cow_head")],
        MONTH_KEYS,
    )
    return align.pick(panel, PANEL_COLUMNS)


ANNUAL_SUMS = {"annual_production_lb": "milk_production_lb", "annual_milk_per_cow_lb": "milk_per_cow_lb"}
ANNUAL_MEANS = {"avg_milk_cow_head": "milk_cow_head"}


def annual_rollup(panel: DataFrame) -> DataFrame:
    """State-years: total production, summed monthly yield, average inventory."""
    return rollup.annual_rollup(panel, ANNUAL_KEYS, ANNUAL_SUMS, ANNUAL_MEANS)


def period_completeness(panel: DataFrame) -> DataFrame:
    """Rows per state-year and whether there are exactly twelve."""
    return rollup.period_completeness(panel, ANNUAL_KEYS)


def annual_panel(panel: DataFrame) -> DataFrame:
    """Annual rollup and completeness of each state-year, in one aggregate."""
    return align.pick(rollup.rollup_with_completeness(panel, ANNUAL_KEYS, ANNUAL_SUMS, ANNUAL_MEANS),
                      ANNUAL_COLUMNS)


def eligible_peers(annual: DataFrame) -> DataFrame:
    """Non-national, complete state-years with a known annual yield."""
    return peers.eligible_peers(annual, "annual_milk_per_cow_lb")


def peer_moments(eligible: DataFrame) -> DataFrame:
    n = BENCHMARK_NAMES
    return peers.peer_moments(eligible, PEER_GROUP, "annual_milk_per_cow_lb", n["count"], n["mean"], n["stddev"])


def peer_median_mad(eligible: DataFrame, method: str = "auto") -> DataFrame:
    n = BENCHMARK_NAMES
    return peers.peer_median_mad(eligible, PEER_GROUP, "annual_milk_per_cow_lb", n["median"], n["mad"],
                                 method=method)


def peer_benchmark(eligible: DataFrame, method: str = "auto") -> DataFrame:
    """One row per year with peers: count, mean, sample stddev, median, MAD of annual yield."""
    return peers.peer_benchmark(eligible, PEER_GROUP, "annual_milk_per_cow_lb", BENCHMARK_NAMES, method=method)


def peer_benchmark_by_group(eligible: DataFrame, regions: DataFrame, by: Sequence[str] = ("year", "region_name"),
                            method: str = "auto") -> DataFrame:
    """The benchmark per year and region; peers without a region form a group of their own.

    ``regions`` is (state_alpha, region_name); where a state repeats, its least region counts.
    """
    one_each = regions.groupBy("state_alpha").agg(F.min("region_name").alias("region_name"))
    placed = align.attach_lookup(eligible, one_each, ["state_alpha"], how="left")
    return peers.peer_benchmark(placed, by, "annual_milk_per_cow_lb", BENCHMARK_NAMES, method=method)


def quarterly_production(raw: DataFrame) -> DataFrame:
    """Production per state and quarter, with its share of the national figure."""
    parsed = clean.parse_measure(raw, "value", "_lb")
    return rollup.quarterly_figures(parsed, "state_alpha", "year", "reference_period_desc", "_lb", NATIONAL, "production_lb")


def monthly_from_quarters(quarterly: DataFrame, staged: DataFrame) -> DataFrame:
    """Monthly production estimated from each state's quarters, beside the published figure if there is one.

    The nation's months lend their season; a state's own months play no part.
    """
    actual = staged.groupBy(*MONTH_KEYS).agg(F.max("milk_production_lb").alias("actual_lb"))
    nation = actual.where((F.col("state_alpha") == NATIONAL) & (F.col("actual_lb") > 0)).collect()
    estimates = disaggregate.monthly_from_quarters(
        quarterly.where(F.col("state_alpha") != NATIONAL), "state_alpha", "production_lb",
        {r["month_date"]: r["actual_lb"] for r in nation}, "month_date", "estimate_lb")
    # The published figures grow with the survey, so they are never broadcast, however small their files look.
    return estimates.join(actual.hint("merge"), list(MONTH_KEYS), "left").select(*MONTH_KEYS, "estimate_lb", "actual_lb")


def landed_production(landed: DataFrame, spec: DataFrame) -> DataFrame:
    """(state_alpha, year, month_num, lb): the latest landed production figures, month 0 for whole years.

    ``spec`` is the one row that describes the monthly series; the yearly
    figures differ from it in their frequency alone. A code gives NULL.
    """
    both = spec.drop("freq_desc", "min_year").withColumn("freq_desc", F.explode(F.array(F.lit("MONTHLY"), F.lit("ANNUAL")))).withColumn(
        "min_year", F.lit(0))
    rows = clean.parse_measure(ingest.extract_series(landed, both), "Value", "lb")
    rows = rows.withColumn("month_num", F.when(F.col("freq_desc") == "MONTHLY", month_number("reference_period_desc")).when(
        F.col("reference_period_desc") == "YEAR", 0))
    latest = F.max(F.struct("load_time", "lb"))
    return rows.where("month_num IS NOT NULL").groupBy("state_alpha", "year", "month_num").agg(latest.alias("_latest")).select(
        "state_alpha", "year", "month_num", "_latest.lb")


def estimate_suppressed(figures: DataFrame) -> DataFrame:
    """Production of the months that a state's published year lacks."""
    found = disaggregate.open_months(figures, "state_alpha", NATIONAL, "lb")
    return found.select("state_alpha", F.make_date("year", "month_num", F.lit(1)).alias("month_date"), "is_suppressed", "open_lb", "estimate_lb")


def filled_coverage(figures: DataFrame, estimates: DataFrame) -> DataFrame:
    """The states' share of national production per month, estimates included."""
    known = figures.where("month_num > 0 AND lb IS NOT NULL").select(
        "state_alpha", F.make_date("year", "month_num", F.lit(1)).alias("month_date"), F.col("lb").alias("milk_production_lb"))
    filled = known.unionByName(estimates.select("state_alpha", "month_date", F.col("estimate_lb").alias("milk_production_lb")))
    return state_coverage_by_month(filled.withColumn("is_us_total", F.col("state_alpha") == NATIONAL))


def yoy_same_month(production: DataFrame, yields: DataFrame) -> DataFrame:
    """Production and yield against the same calendar month a year earlier."""
    both = align.pick(production, (*MONTH_KEYS, "milk_production_lb")).unionByName(
        align.pick(yields, (*MONTH_KEYS, "milk_per_cow_lb")), allowMissingColumns=True)
    return trends.calendar_changes(both, *MONTH_KEYS, MONTHLY_CHANGES)


def series_breaks(production: DataFrame) -> DataFrame:
    """Where a state's share of national production shifts or changes its trend."""
    known = production.groupBy(*MONTH_KEYS).agg(F.max("milk_production_lb").alias("lb")).where("lb > 0")
    # One row for each month of the calendar.
    nation = F.broadcast(known.where(F.col("state_alpha") == NATIONAL).select("month_date", F.col("lb").alias("us_lb")))
    shares = known.where(F.col("state_alpha") != NATIONAL).join(nation, "month_date").withColumn("share", F.col("lb") / F.col("us_lb"))
    return breaks.series_breaks(shares, "state_alpha", "month_date", "share")


def growth_drivers(production: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each state's yearly change in production split into herd growth and yield growth.

    Both parts weigh the other factor at the mean of the two years, so they add
    up to the change. A year counts only if all twelve months are known.
    """
    both = align.pick(production, (*MONTH_KEYS, "milk_production_lb")).unionByName(
        align.pick(inventory, (*MONTH_KEYS, "milk_cow_head")), allowMissingColumns=True)
    months = both.groupBy(*MONTH_KEYS).agg(F.max("milk_production_lb").alias("p"), F.max("milk_cow_head").alias("c"))
    whole = lambda of, column: F.when(F.count(column) == 12, of(column))
    years = months.groupBy("state_alpha", F.year("month_date").alias("year")).agg(
        whole(F.sum, "p").alias("p"), whole(F.avg, "c").alias("c"))
    before = Window.partitionBy("state_alpha").orderBy("year").rangeBetween(-1, -1)
    pairs = years.select("*", F.max("p").over(before).alias("p0"), F.max("c").over(before).alias("c0"))
    # One row for each year of the calendar; the nation's growth needs no inventory.
    nation = F.broadcast(years.where(F.col("state_alpha") == NATIONAL).select((F.col("year") + 1).alias("year"), F.col("p").alias("us_p0")))
    known = pairs.where("p IS NOT NULL AND p0 IS NOT NULL AND c > 0 AND c0 > 0").join(nation, "year", "left")
    return known.selectExpr(
        "state_alpha", "year", "p - p0 AS production_change_lb", "(c - c0) * (p / c + p0 / c0) / 2 AS herd_effect_lb",
        "(p / c - p0 / c0) * (c + c0) / 2 AS yield_effect_lb", "try_divide(p - p0, us_p0) AS national_growth_part")


def attach_benchmark(eligible: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each eligible peer with its year's benchmark; years without one drop out."""
    joined = peers.attach_benchmark(eligible, benchmark.select(*BENCHMARK_COLUMNS), PEER_GROUP)
    return align.pick(joined, PEER_COLUMNS)


def herd_counts(herds: DataFrame, annual: DataFrame) -> DataFrame:
    """Staged herds with average inventory attached and cows per herd."""
    joined = align.attach_ratio(herds, annual, ("state_alpha", "year"), "avg_milk_cow_head",
                                "cows_per_herd", "avg_milk_cow_head", "licensed_herds")
    return align.pick(joined, HERD_COLUMNS)


# Marts -------------------------------------------------------------------

# Order of repeated periods within a state's series: the remaining columns.
MONTH_TIEBREAK = ("state_name", "state_fips", "month_num", "year", "is_us_total",
                  "milk_production_lb", "milk_per_cow_lb", "milk_cow_head")
YEAR_TIEBREAK = ("state_name", "state_fips", "is_us_total", "is_other_states", "licensed_herds",
                 "avg_milk_cow_head", "cows_per_herd")

MONTHLY_CHANGES = {
    "milk_production_lb": ("production_lb_yoy", "production_yoy_pct"),
    "milk_per_cow_lb": ("per_cow_lb_yoy", "per_cow_yoy_pct"),
}
MONTHLY_SUMS = {
    "milk_production_lb": "rolling_12m_production_lb",
    "milk_per_cow_lb": "rolling_12m_milk_per_cow_lb",
}


def yoy_monthly(panel: DataFrame, method: str = "window") -> DataFrame:
    return trends.yoy_monthly(panel, "state_alpha", "month_date", MONTHLY_CHANGES, MONTH_TIEBREAK, method)


def trailing_12m(panel: DataFrame, method: str = "window") -> DataFrame:
    return trends.trailing_sum(panel, "state_alpha", "month_date", MONTHLY_SUMS, n=12,
                               tiebreak=MONTH_TIEBREAK, method=method)


def trends_mart(panel: DataFrame, method: str = "window") -> DataFrame:
    """Monthly panel with year-over-year change and trailing twelve-row sums.

    ``method`` picks how each state's series is ordered (see ``trends``);
    ``auto`` checks the longest series first.
    """
    marked = trends.positional_changes(panel, "state_alpha", "month_date", lags=MONTHLY_CHANGES, offset=12,
                                       sums=MONTHLY_SUMS, n=12, tiebreak=MONTH_TIEBREAK, method=method)
    return align.pick(marked, TRENDS_COLUMNS)


def scored_peers(with_benchmark: DataFrame) -> DataFrame:
    """z-score, modified z-score and outlier flag of each peer."""
    n = BENCHMARK_NAMES
    scored = peers.zscore(with_benchmark, "annual_milk_per_cow_lb", n["mean"], n["stddev"], "per_cow_zscore")
    scored = peers.modified_zscore(scored, "annual_milk_per_cow_lb", n["median"], n["mad"],
                                   "per_cow_modified_zscore")
    return peers.flag_outliers(scored, "per_cow_zscore", "is_productivity_outlier")


def ranking_mart(annual: DataFrame, benchmark: DataFrame | None = None, method: str = "auto") -> DataFrame:
    """Eligible peers scored, ranked and flagged against their year's benchmark.

    ``benchmark`` defaults to the one computed from the same peers; tests and
    callers may supply their own.
    """
    eligible = eligible_peers(annual)
    method = order_stats.choose_method(eligible, PEER_GROUP, method)
    if benchmark is None:
        benchmark = peer_benchmark(eligible, method=method)
    scored = scored_peers(attach_benchmark(eligible, benchmark))
    ranked = order_stats.rank_and_percentile(
        scored, PEER_GROUP, "annual_milk_per_cow_lb", "productivity_rank", "per_cow_percentile", method=method)
    return align.pick(ranked, RANKING_COLUMNS)


HERD_CHANGES = {
    "licensed_herds": ("licensed_herds_yoy", "licensed_herds_yoy_pct"),
    "cows_per_herd": (None, "cows_per_herd_yoy_pct"),
}


def yoy_annual(herd: DataFrame, method: str = "window") -> DataFrame:
    return trends.yoy_annual(herd, "state_alpha", "year", HERD_CHANGES, YEAR_TIEBREAK, method)


def baseline_index(herd: DataFrame, method: str = "window") -> DataFrame:
    return trends.baseline_index(herd, "state_alpha", "year", "licensed_herds", "herds_index_2015",
                                 tiebreak=YEAR_TIEBREAK, method=method)


def consolidation_mart(herd: DataFrame, method: str = "window") -> DataFrame:
    """Herd counts with year-over-year change and index to each state's first row."""
    marked = trends.positional_changes(herd, "state_alpha", "year", lags=HERD_CHANGES, offset=1,
                                       firsts={"licensed_herds": "herds_index_2015"},
                                       tiebreak=YEAR_TIEBREAK, method=method)
    return align.pick(marked, CONSOLIDATION_COLUMNS)


# Checks ------------------------------------------------------------------

def _not_null(relation: str, *columns: str) -> list[Rule]:
    return [Rule(relation, "not_null", (c,)) for c in columns]


def _grain(relation: str, *columns: str) -> Rule:
    return Rule(relation, "unique_combination", tuple(columns))


def declared_rules() -> list[Rule]:
    """The column and grain checks declared for every layer (66 rules)."""
    rules: list[Rule] = []
    for raw in MEASURES:
        rules += _not_null(raw, "year", "state_alpha")
        rules.append(_grain(raw, "state_alpha", "year", "reference_period_desc"))
    for staged in ("stage_production", "stage_yield", "stage_inventory"):
        rules += _not_null(staged, "month_date", "state_alpha", "is_us_total")
        rules.append(Rule(staged, "accepted_values", ("unit_desc",), values=(UNITS[staged],)))
        rules.append(_grain(staged, "state_alpha", "month_date"))
    rules += _not_null("stage_herds", "year", "state_alpha", "is_us_total")
    rules.append(Rule("stage_herds", "accepted_values", ("unit_desc",), values=(UNITS["stage_herds"],)))
    rules.append(_grain("stage_herds", "state_alpha", "year"))
    rules += _not_null("align_monthly", "state_alpha", "month_date", "is_us_total")
    rules.append(Rule("align_monthly", "relationships", ("state_alpha",), parent="stage_production",
                      parent_field="state_alpha"))
    rules.append(_grain("align_monthly", "state_alpha", "month_date"))
    rules += _not_null("annual_panel", "state_alpha", "year", "is_complete_year")
    rules.append(Rule("annual_panel", "accepted_range", ("months_reported",), lo=1, hi=12))
    rules.append(_grain("annual_panel", "state_alpha", "year"))
    rules += _not_null("peer_benchmark", "year", "mean_milk_per_cow_lb")
    rules.append(Rule("peer_benchmark", "unique", ("year",)))
    rules.append(Rule("peer_benchmark", "accepted_range", ("n_states",),
                      lo=PEER_COUNT_BAND[0], hi=PEER_COUNT_BAND[1]))
    rules += _not_null("herd_size", "state_alpha", "year")
    rules.append(Rule("herd_size", "relationships", ("state_alpha",), parent="stage_herds",
                      parent_field="state_alpha"))
    rules.append(_grain("herd_size", "state_alpha", "year"))
    rules += _not_null("build_trends_mart", "state_alpha", "month_date", "is_us_total")
    rules.append(Rule("build_trends_mart", "relationships", ("state_alpha",), parent="align_monthly",
                      parent_field="state_alpha"))
    rules.append(_grain("build_trends_mart", "state_alpha", "month_date"))
    rules += _not_null("build_ranking_mart", "state_alpha", "year", "annual_milk_per_cow_lb", "per_cow_zscore")
    rules.append(Rule("build_ranking_mart", "relationships", ("year",), parent="peer_benchmark",
                      parent_field="year"))
    rules.append(Rule("build_ranking_mart", "accepted_range", ("per_cow_percentile",), lo=0, hi=1))
    rules.append(_grain("build_ranking_mart", "state_alpha", "year"))
    rules += _not_null("build_consolidation_mart", "state_alpha", "year")
    rules.append(Rule("build_consolidation_mart", "accepted_range", ("cows_per_herd",), lo=0,
                      hi=HERD_SIZE_MAX, where="cows_per_herd is not null"))
    rules.append(_grain("build_consolidation_mart", "state_alpha", "year"))
    return rules


def check_yield_band(mart: DataFrame) -> DataFrame:
    """State-months (national included) with monthly yield outside the band."""
    return quality.check_band(mart, "milk_per_cow_lb", *YIELD_BAND,
                              keep=("state_alpha", "month_date", "milk_per_cow_lb"))


def check_herd_size(mart: DataFrame) -> DataFrame:
    """State-years whose herd size is not positive or exceeds the ceiling."""
    return quality.check_positive_below(mart, "cows_per_herd", HERD_SIZE_MAX,
                                        keep=("state_alpha", "year", "licensed_herds", "avg_milk_cow_head",
                                              "cows_per_herd"))


def state_coverage_by_month(panel: DataFrame) -> DataFrame:
    """Summed state production against the national figure, per month."""
    return reports.state_coverage(panel, *COVERAGE_BAND)


def monthly_production(staged: DataFrame) -> DataFrame:
    """One production figure per state and month, the largest where rows repeat or names vary."""
    keys = ["state_alpha", "year", "month_num", "month_date", "is_us_total", "is_other_states"]
    return staged.where("milk_production_lb IS NOT NULL").groupBy(*keys).agg(
        F.min("state_name").alias("state_name"), F.min("state_fips").alias("state_fips"),
        F.max("milk_production_lb").alias("milk_production_lb"))


def state_share_of_national(panel: DataFrame, method: str = "auto") -> DataFrame:
    """Each state's monthly production as a share of the national figure, ranked per month."""
    return reports.share_of_total(panel, method=method)


def seasonal_profile(panel: DataFrame) -> DataFrame:
    """Mean production per state and calendar month, indexed to the state's mean month."""
    return reports.seasonal_profile(panel)


def check_total_reconciles(panel: DataFrame) -> DataFrame:
    """Months where the states' share of national production leaves the band."""
    return quality.check_total_reconciles(panel, *COVERAGE_BAND)


def business_rules() -> list[Rule]:
    """The three rules on results: yield band, herd size, national reconciliation."""
    return [
        Rule("build_trends_mart", "rule", ("milk_per_cow_lb",), name="check_yield_band",
             violations=lambda r: check_yield_band(r["build_trends_mart"])),
        Rule("build_consolidation_mart", "rule", ("cows_per_herd",), name="check_herd_size",
             violations=lambda r: check_herd_size(r["build_consolidation_mart"])),
        Rule("align_monthly", "rule", ("milk_production_lb",), name="check_total_reconciles",
             violations=lambda r: check_total_reconciles(r["align_monthly"])),
    ]


def rules_for(relations: Mapping[str, DataFrame]) -> list[Rule]:
    """Declared and business rules whose relations (and parents) are all present."""
    def present(rule: Rule) -> bool:
        return rule.relation in relations and (rule.parent is None or rule.parent in relations)
    return [r for r in declared_rules() + business_rules() if present(r)]
