"""Stored marts that a new pull brings up to date without a full rebuild.

The three marts lie in one folder, partitioned by year and by a hash of the
state. A refresh finds the state-years whose published figures differ, builds
anew only what rests on them, and replaces only partitions with a changed row.

A refresh first stores all it will change and then notes in a journal that it
is planned; only after that it touches the marts. If it stops before the note,
nothing has happened and the next refresh begins again. If it stops later, the
next refresh first replaces the planned partitions once more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators.align import broadcast_if_small, join_null_safe
from panelcraft.operators.revisions import changed_groups, compare_rows
from panelcraft.plans import dairy
from panelcraft.session import scratch_table
from panelcraft.sources.layers import write_table, write_tables

MARTS = ("build_trends_mart", "build_ranking_mart", "build_consolidation_mart")
PARTITIONS = ("year", "part")
GROUP = ("state_alpha", "year")


def _panel(staged: Mapping[str, DataFrame]) -> DataFrame:
    return dairy.monthly_panel(staged["stage_production"], staged["stage_yield"], staged["stage_inventory"])


def _state_marts(panel: DataFrame, staged_herds: DataFrame) -> dict[str, DataFrame]:
    """The marts in which a state's rows rest on its own figures alone, over a stored monthly panel."""
    herds = scratch_table(dairy.herd_counts(staged_herds, dairy.annual_panel(panel)), "herds")
    return {"build_trends_mart": dairy.trends_mart(panel, method="auto"),
            "build_consolidation_mart": dairy.consolidation_mart(herds, method="auto")}


def _ranking(panel: DataFrame) -> DataFrame:
    """The mart in which a year's rows rest on that year's figures of all states."""
    return dairy.ranking_mart(scratch_table(dairy.annual_panel(panel), "annual-panel"))


def build_marts(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The three marts over the four raw tables."""
    staged = dairy.stage_all(raw)
    panel = scratch_table(_panel(staged), "panel")
    return _state_marts(panel, staged["stage_herds"]) | {"build_ranking_mart": _ranking(panel)}


@dataclass
class MartStore:
    """The marts below ``path``; ``parts`` is the number of partitions of a year and must not change later."""

    spark: SparkSession
    path: str
    parts: int = 8

    def _placed(self, df: DataFrame) -> DataFrame:
        part: Column = F.pmod(F.hash("state_alpha"), F.lit(self.parts))
        return df.withColumn("part", part)

    def raw(self, number: int) -> dict[str, DataFrame]:
        """The raw tables of one refresh; those of number 0 are what the store began with."""
        return {name: self.spark.read.parquet(f"{self.path}/raw/{number}/{name}") for name in dairy.MEASURES}

    def mart(self, name: str) -> DataFrame:
        """One stored mart as it is now."""
        stored = self.spark.read.parquet(f"{self.path}/marts/{name}")
        columns = {"build_trends_mart": dairy.TRENDS_COLUMNS, "build_ranking_mart": dairy.RANKING_COLUMNS,
                   "build_consolidation_mart": dairy.CONSOLIDATION_COLUMNS}[name]
        return stored.select(*columns)

    def _note(self, number: int, step: str) -> None:
        self.spark.range(1).select(F.lit(number).alias("number"), F.lit(step).alias("step")).write.mode("append").parquet(f"{self.path}/journal")

    def _last(self) -> tuple[int, bool]:
        """The number of the last planned refresh, and whether it was carried out."""
        steps = self.spark.read.schema("number int, step string").parquet(f"{self.path}/journal").groupBy("number").agg(
            F.bool_or(F.col("step") == "done").alias("done"))
        last = steps.orderBy(F.desc("number")).head()
        return last["number"], last["done"]

    def create(self, raw: Mapping[str, DataFrame]) -> None:
        """Store the marts over ``raw`` whole, with the raw tables they rest on."""
        stored = write_tables({f"{self.path}/raw/0/{name}": raw[name] for name in dairy.MEASURES})
        marts = build_marts(dict(zip(dairy.MEASURES, stored.values())))
        for name, mart in marts.items():
            self._placed(mart).repartition(*PARTITIONS).write.mode("overwrite").partitionBy(*PARTITIONS).parquet(f"{self.path}/marts/{name}")
        self._note(0, "done")

    def refresh(self, raw: Mapping[str, DataFrame]) -> DataFrame:
        """Bring the marts to the state of ``raw``.

        Returns (relation, state_alpha, year, n_rows, change) for every
        state-year that a mart held before or holds now.
        """
        last, done = self._last()
        if not done:
            self._swap(last)
        number = last + 1
        write_tables({f"{self.path}/raw/{number}/{name}": raw[name] for name in dairy.MEASURES})
        before, after = dairy.stage_all(self.raw(last)), dairy.stage_all(self.raw(number))
        changed = scratch_table(_changed_figures(before, after), "changed-figures")
        states = scratch_table(changed.select("state_alpha").distinct(), "changed-states")
        # Herd counts have no part in the ranking.
        years = broadcast_if_small(scratch_table(changed.where("relation <> 'stage_herds'").select("year").distinct(), "changed-years"))

        # A month's rows rest on its state and year alone, so one panel of all that either needs serves every mart.
        panel = scratch_table(_panel({name: _of_either(df, states, years) for name, df in after.items()}), "panel")
        herds = join_null_safe(after["stage_herds"], states, ["state_alpha"], "left_semi")
        of_states = join_null_safe(panel, states, ["state_alpha"], "left_semi")
        anew = {name: (mart, states, ["state_alpha"]) for name, mart in _state_marts(of_states, herds).items()}
        anew["build_ranking_mart"] = (_ranking(join_null_safe(panel, years, ["year"], "left_semi")), years, ["year"])
        reports = [self._plan(number, name, *anew[name]) for name in MARTS]
        report = write_table(reports[0].unionByName(reports[1]).unionByName(reports[2]), f"{self.path}/changes/{number}/report")
        self._note(number, "planned")
        self._swap(number)
        return report

    def _plan(self, number: int, name: str, mart: DataFrame, scope: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Store the new contents of every partition with a changed row; ``scope`` says which rows ``mart`` replaces."""
        mart = scratch_table(mart, "rebuilt")
        stored = self.mart(name)
        untouched = join_null_safe(stored, scope, keys, "left_anti")
        compared = compare_rows(join_null_safe(stored, scope, keys, "left_semi"), mart, GROUP)
        same = untouched.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_rows"), F.lit("unchanged").alias("change"))
        report = scratch_table(compared.unionByName(same).select(F.lit(name).alias("relation"), "*"), "changed-rows")
        partitions = write_table(self._placed(report.where("change <> 'unchanged'")).select(*PARTITIONS).distinct(),
                                 f"{self.path}/changes/{number}/partitions/{name}")
        write_table(join_null_safe(self._placed(untouched.unionByName(mart)), partitions, PARTITIONS, "left_semi"),
                    f"{self.path}/changes/{number}/marts/{name}")
        return report

    def _swap(self, number: int) -> None:
        """Replace the planned partitions; doing it twice gives the same."""
        for name in MARTS:
            rows = self.spark.read.parquet(f"{self.path}/changes/{number}/marts/{name}")
            partitions = self.spark.read.parquet(f"{self.path}/changes/{number}/partitions/{name}")
            target = f"{self.path}/marts/{name}"
            rows.repartition(*PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(target)
            # A partition that lost its last row is no part of the rows above and gets an empty file.
            for lost in join_null_safe(partitions, rows.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti").collect():
                year = "__HIVE_DEFAULT_PARTITION__" if lost["year"] is None else lost["year"]
                rows.limit(0).drop(*PARTITIONS).write.mode("overwrite").parquet(f"{target}/year={year}/part={lost['part']}")
        self._note(number, "done")


def _of_either(df: DataFrame, states: DataFrame, years: DataFrame) -> DataFrame:
    """The rows of any of ``states`` or ``years``, each row once."""
    marked = join_null_safe(join_null_safe(df, states.withColumn("_state", F.lit(True)), ["state_alpha"], "left"),
                            years.withColumn("_year", F.lit(True)), ["year"], "left")
    return marked.where("_state OR _year").drop("_state", "_year")


def _changed_figures(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """(relation, state_alpha, year) wherever staged rows differ in anything but their labels."""
    found = None
    for name in before:
        columns = [c for c in before[name].columns if c not in ("short_desc", "unit_desc")]
        part = changed_groups(before[name].select(*columns), after[name].select(*columns), GROUP).select(F.lit(name).alias("relation"), *GROUP)
        found = part if found is None else found.unionByName(part)
    return found
