"""Materializing builds: each layer is stored, read back and checked.

Storing a layer cuts the lineage, so the marts and the checks read the
panels once from storage instead of recomputing them from the raw tables,
and a lost executor only recomputes the step it was running. Every output
lives at a fixed path below ``out`` and is overwritten whole, so a rerun
after a stop replaces partial outputs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelcraft.operators import ingest, quality
from panelcraft.plans import dairy
from panelcraft.session import scratch_path, scratch_table
from panelcraft.sources.csv import read_raw_csv, write_csv
from panelcraft.sources.layers import LAYERS, VIEW_LAYERS, publish_layers, write_table, write_tables
from panelcraft.sources.tables import RAW_COLUMNS, RAW_SCHEMA, RAW_TABLES


@dataclass
class BuildResult:
    """Stored relations (read back), the check tally, and the publication listing."""

    tables: dict[str, DataFrame]
    checks: DataFrame
    listing: DataFrame | None = None
    extras: dict[str, DataFrame] = field(default_factory=dict)


def run_checks(relations: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Evaluate every rule that applies to ``relations``; store and return the tally."""
    return write_table(quality.check_summary(dairy.rules_for(relations), relations), f"{out}/checks")


def expose_staging(spark: SparkSession, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage each raw series and expose it as a temporary view named after it."""
    staged = dairy.stage_all(raw)
    for name, df in staged.items():
        df.createOrReplaceTempView(name)
    return {name: spark.table(name) for name in staged}


def _monthly(staged: Mapping[str, DataFrame]) -> DataFrame:
    return dairy.monthly_panel(staged["stage_production"], staged["stage_yield"], staged["stage_inventory"])


def build_trends_mart(spark: SparkSession, raw: Mapping[str, DataFrame], out: str) -> BuildResult:
    """Staging views -> stored monthly panel -> stored trends mart -> checks."""
    staged = expose_staging(spark, raw)
    panel = write_table(_monthly(staged), f"{out}/intermediate/align_monthly")
    mart = write_table(dairy.trends_mart(panel, method="auto"), f"{out}/marts/build_trends_mart")
    tables = {"align_monthly": panel, "build_trends_mart": mart}
    return BuildResult(tables, run_checks({**raw, **staged, **tables}, out))


def build_ranking_mart(spark: SparkSession, raw: Mapping[str, DataFrame], out: str,
                       benchmark: DataFrame | None = None, method: str = "auto") -> BuildResult:
    """Monthly panel, annual panel and benchmark stored, then the ranking mart, then checks.

    A supplied ``benchmark`` replaces the computed one.
    """
    staged = expose_staging(spark, raw)
    panel = write_table(_monthly(staged), f"{out}/intermediate/align_monthly")
    annual = write_table(dairy.annual_panel(panel), f"{out}/intermediate/annual_panel")
    if benchmark is None:
        benchmark = dairy.peer_benchmark(dairy.eligible_peers(annual), method=method)
    benchmark = write_table(benchmark, f"{out}/intermediate/peer_benchmark")
    mart = write_table(dairy.ranking_mart(annual, benchmark, method=method), f"{out}/marts/build_ranking_mart")
    tables = {"align_monthly": panel, "annual_panel": annual, "peer_benchmark": benchmark,
              "build_ranking_mart": mart}
    return BuildResult(tables, run_checks({**raw, **staged, **tables}, out))


def build_consolidation_mart(spark: SparkSession, raw: Mapping[str, DataFrame], out: str) -> BuildResult:
    """Annual panel and herd counts stored, then the consolidation mart, then checks."""
    staged = expose_staging(spark, raw)
    panel = write_table(_monthly(staged), f"{out}/intermediate/align_monthly")
    annual = write_table(dairy.annual_panel(panel), f"{out}/intermediate/annual_panel")
    herds = write_table(dairy.herd_counts(staged["stage_herds"], annual), f"{out}/intermediate/herd_size")
    mart = write_table(dairy.consolidation_mart(herds, method="auto"), f"{out}/marts/build_consolidation_mart")
    tables = {"align_monthly": panel, "annual_panel": annual, "herd_size": herds,
              "build_consolidation_mart": mart}
    return BuildResult(tables, run_checks({**raw, **staged, **tables}, out))


def full_build(spark: SparkSession, raw: Mapping[str, DataFrame], out: str, method: str = "auto") -> BuildResult:
    """Rebuild and publish every layer, run all declared checks and rules, tally them.

    Layers are published in dependency order, each from the stored previous
    layer. Failed checks are reported only; ``guarded_build`` stops on them.
    """
    raw_t, listing_raw = publish_layers(spark, {"raw": raw}, out)
    staged, listing_stage = publish_layers(spark, {"staging": dairy.stage_all(raw_t)}, out)
    panel_t, listing_panel = publish_layers(spark, {"intermediate": {"align_monthly": _monthly(staged)}}, out)
    panel = panel_t["align_monthly"]
    annual_t, listing_annual = publish_layers(spark, {"intermediate": {"annual_panel": dairy.annual_panel(panel)}}, out)
    annual = annual_t["annual_panel"]
    mid, listing_mid = publish_layers(spark, {"intermediate": {
        "peer_benchmark": dairy.peer_benchmark(dairy.eligible_peers(annual), method=method),
        "herd_size": dairy.herd_counts(staged["stage_herds"], annual),
    }}, out)
    upstream = {**raw_t, **staged, "align_monthly": panel, "annual_panel": annual, **mid}
    marts, listing_marts = publish_layers(spark, {"marts": {
        "build_trends_mart": dairy.trends_mart(panel, method=method),
        "build_ranking_mart": dairy.ranking_mart(annual, mid["peer_benchmark"], method=method),
        "build_consolidation_mart": dairy.consolidation_mart(mid["herd_size"], method=method),
    }}, out)
    relations = {**upstream, **marts}
    checks = run_checks(relations, out)
    listing = listing_raw
    for part in (listing_stage, listing_panel, listing_annual, listing_mid, listing_marts):
        listing = listing.unionByName(part)
    return BuildResult(relations, checks, listing)


def guarded_build(spark: SparkSession, raw: Mapping[str, DataFrame], out: str, method: str = "auto") -> BuildResult:
    """A full build that replaces what ``out`` holds only if every check passes.

    Everything is built and checked in a folder of its own first. A failed
    check raises ``PublicationBlocked`` and leaves ``out`` as it was.
    """
    trial = full_build(spark, raw, scratch_path(spark, "trial-build"), method=method)
    layers = {layer: {} for layer in LAYERS}
    for row in trial.listing.select("layer", "relation").collect():
        layers[row.layer][row.relation] = trial.tables[row.relation]
    stored_raw, _ = publish_layers(spark, {"raw": layers.pop("raw")}, out,
                                   checks=trial.checks, stop_on_failure=True)
    tables, _ = publish_layers(spark, {**layers, "staging": dairy.stage_all(stored_raw)}, out)
    return BuildResult({**stored_raw, **tables}, write_table(trial.checks, f"{out}/checks"), trial.listing)


# Each relation of a full build: its layer, what it rests on, and how it is made of that.
BUILD_STEPS = [
    {name: ("raw", (), None) for name in RAW_TABLES},
    {staged: ("staging", (name,), lambda r, name=name, staged=staged: dairy.stage_all({name: r[name]})[staged])
     for name, staged in dairy.STAGED.items()},
    {"align_monthly": ("intermediate", ("stage_production", "stage_yield", "stage_inventory"), lambda r: _monthly(r))},
    {"annual_panel": ("intermediate", ("align_monthly",), lambda r: dairy.annual_panel(r["align_monthly"])),
     "build_trends_mart": ("marts", ("align_monthly",), lambda r: dairy.trends_mart(r["align_monthly"], method="auto"))},
    {"peer_benchmark": ("intermediate", ("annual_panel",),
                        lambda r: dairy.peer_benchmark(dairy.eligible_peers(r["annual_panel"]))),
     "herd_size": ("intermediate", ("annual_panel", "stage_herds"),
                   lambda r: dairy.herd_counts(r["stage_herds"], r["annual_panel"]))},
    {"build_ranking_mart": ("marts", ("annual_panel", "peer_benchmark"),
                            lambda r: dairy.ranking_mart(r["annual_panel"], r["peer_benchmark"])),
     "build_consolidation_mart": ("marts", ("herd_size",), lambda r: dairy.consolidation_mart(r["herd_size"], method="auto"))},
]


def gated_build(spark: SparkSession, raw: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Build in dependency order and publish only what passes its checks and rests on what passed.

    Returns (relation, status, rules_failed, n_rows); status is published,
    failed or skipped. What ``out`` held under a failed or skipped relation
    stays. Repeated keys are no fault here, as the survey repeats rows. Every
    relation is stored in a folder of this call, checked and then published;
    later ones and the staging views read that folder, which no later build
    replaces.
    """
    trial = scratch_path(spark, "gated-build")
    passed: dict[str, DataFrame] = {}
    report = []
    for step in BUILD_STEPS:
        ready = {name: make(passed) if make else raw[name] for name, (_, parents, make) in step.items()
                 if all(p in passed for p in parents)}
        report += [(name, "skipped", None, None) for name in step if name not in ready]
        if not ready:
            continue
        paths = {name: f"{trial}/{name}" for name in ready if step[name][0] not in VIEW_LAYERS}
        stored = write_tables({path: ready[name] for name, path in paths.items()})
        ready |= {name: stored[path] for name, path in paths.items()}
        known = {**passed, **ready}
        rules = [r for r in dairy.rules_for(known) if r.relation in ready and r.kind != "unique_combination"]
        failed = {r.relation: r.n for r in quality.check_summary(rules, known).where("status = 'fail'").groupBy(
            "relation").agg(F.count(F.lit(1)).alias("n")).collect()}
        report += [(name, "failed", n, None) for name, n in failed.items()]
        good = {name: df for name, df in ready.items() if name not in failed}
        if good:
            layers = {layer: {n: df for n, df in good.items() if step[n][0] == layer} for layer in LAYERS}
            _, listing = publish_layers(spark, layers, out)
            report += [(r.relation, "published", 0, r.n_rows) for r in listing.collect()]
            passed |= good
    return spark.createDataFrame(report, "relation string, status string, rules_failed bigint, n_rows bigint")


def resolved_rows(landed: DataFrame, specs: DataFrame) -> DataFrame:
    """The landed rows of every wanted series under its resolved label: series_name, load_time, raw columns.

    Labels are resolved over the kinds of rows there are, found by one scan and
    stored, so the landed rows are read once more only: to extract them.
    """
    kinds = scratch_table(ingest.landed_kinds(landed), "landed-kinds")
    resolved = scratch_table(ingest.resolve_specs(specs, ingest.match_drifted_labels(kinds, specs)), "resolved-specs")
    return ingest.conform_columns(ingest.extract_series(landed, resolved),
                                  ("series_name", "load_time", *RAW_COLUMNS), ingest_aliases())


def ingest_landed_pulls(spark: SparkSession, state_pull: DataFrame, national_pull: DataFrame,
                        specs: DataFrame, out: str) -> BuildResult:
    """Landed bulk pulls -> one raw CSV table per wanted series.

    Steps: audit rows per spec and level; resolve drifted labels; extract the
    rows of every spec with its resolved label; write the raw tables (one
    folder per series, sorted by year, state and period label as text);
    report specs left without rows; profile each written series. Audit and
    empty statuses are reported, not fatal.
    """
    landed = ingest.union_geo_levels(state_pull, national_pull)
    audit = write_table(ingest.audit_extract_volume(landed, specs), f"{out}/ingest/audit")
    drift = write_table(ingest.match_drifted_labels(landed, specs, audit=audit), f"{out}/ingest/drifted_labels")
    resolved = ingest.resolve_specs(specs, drift)
    extracted = ingest.extract_series(landed, resolved)
    conformed = ingest.conform_columns(
        extracted.drop("spec_id"), ("series_name", *RAW_COLUMNS), ingest_aliases())
    write_csv(conformed, f"{out}/raw", ("year", "state_alpha", "reference_period_desc"), ("series_name",))
    schema = StructType([*RAW_SCHEMA.fields, StructField("series_name", StringType())])
    written = read_raw_csv(spark, f"{out}/raw", schema, by_header=False).select("series_name", *RAW_COLUMNS)
    # The stored profile carries the row count of every written series, so
    # the empty-spec report reads it instead of parsing the CSV again.
    profile = write_table(profile_written(written), f"{out}/ingest/profile")
    counts = profile.where("kind = 'year'").groupBy("series_name").agg(F.sum("n_rows").alias("rows_written"))
    report = specs.select("spec_id", "series_name", "short_desc").join(counts, "series_name", "left").select(
        "spec_id", "series_name", "short_desc", F.coalesce("rows_written", F.lit(0)).alias("rows_written"))
    empty = write_table(report.where(F.col("rows_written") == 0), f"{out}/ingest/empty_specs")
    return BuildResult({"raw": written}, audit, None,
                       {"audit": audit, "drifted_labels": drift, "empty_specs": empty, "profile": profile})


def ingest_aliases() -> dict[str, tuple[str, ...]]:
    """Header names the publisher uses for the raw columns, in order of preference."""
    return {"state_fips": ("state_fips_code", "state_fips"), "value": ("Value", "value", "VALUE")}


def profile_written(written: DataFrame) -> DataFrame:
    """(series_name, kind, value, n_rows): how many rows of a series have each year, state, period and label.

    One row for each value, so no task gathers all the states of a series.
    """
    kinds = {"year": "year", "state": "state_alpha", "period": "reference_period_desc", "label": "short_desc"}
    values = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).cast("string").alias("value")) for k, c in kinds.items()])
    return written.select("series_name", F.inline(values)).groupBy("series_name", "kind", "value").agg(
        F.count(F.lit(1)).alias("n_rows"))
