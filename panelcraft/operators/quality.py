"""Data-quality checks. Each check returns its violations; empty means pass.

``check_summary`` evaluates a whole rule set and tallies violations per rule.
Row rules of one relation (not-null, accepted values, ranges) share a single
aggregate pass; grain and relationship rules need one shuffle each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.values import quoted
from panelcraft.operators.reports import state_coverage


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_out: str = "n_rows") -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_out)).where(F.col(count_out) > 1))


def check_unique_grain(df: DataFrame, columns: Sequence[str], count_out: str = "n_rows") -> DataFrame:
    """Key combinations carried by more than one row; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_out)).where(F.col(count_out) > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence, count_out: str = "n_rows") -> DataFrame:
    """Distinct non-NULL values outside ``values``, with row counts. Comparison is exact."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_out)))


def check_accepted_range(df: DataFrame, column: str, lo=None, hi=None, where: Column | None = None) -> DataFrame:
    """Rows outside the inclusive bounds, after an optional filter. NULL passes."""
    scoped = df if where is None else df.where(where)
    return scoped.where(_outside(F.col(column), lo, hi))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key is missing from the parent; one row per child row."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti").select(column))


def check_band(df: DataFrame, column: str, lo, hi, keep: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside the inclusive band, projected to ``keep``."""
    return df.where(F.col(column).isNotNull() & _outside(F.col(column), lo, hi)).select(*keep)


def check_positive_below(df: DataFrame, column: str, hi, keep: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` is not positive or exceeds ``hi``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ((c <= 0) | (c > hi))).select(*keep)


def check_total_reconciles(panel: DataFrame, lo: float = 0.90, hi: float = 1.00, **names) -> DataFrame:
    """Periods where the summed entities leave the band around the national total."""
    coverage = state_coverage(panel, lo=lo, hi=hi, **names)
    return coverage.where(~F.col("in_band")).drop("in_band")


def _outside(c: Column, lo, hi) -> Column:
    cond = None
    if lo is not None:
        cond = c < F.lit(lo)
    if hi is not None:
        above = c > F.lit(hi)
        cond = above if cond is None else (cond | above)
    if cond is None:
        raise ValueError("a range needs a lower or an upper bound")
    return cond


@dataclass(frozen=True)
class Rule:
    """One declared check on a named relation.

    kind is ``not_null``, ``unique``, ``unique_combination``,
    ``accepted_values``, ``accepted_range``, ``relationships`` or ``rule`` (a
    business rule given as a function of the relations returning violations).
    """

    relation: str
    kind: str
    columns: tuple[str, ...] = ()
    values: tuple = ()
    lo: float | None = None
    hi: float | None = None
    where: str | None = None
    parent: str | None = None
    parent_field: str | None = None
    name: str | None = None
    violations: Callable[[Mapping[str, DataFrame]], DataFrame] | None = field(default=None, compare=False)

    @property
    def label(self) -> str:
        return self.name or self.kind


def rule_violations(rule: Rule, relations: Mapping[str, DataFrame]) -> DataFrame:
    """The violation rows of one rule."""
    df = relations[rule.relation]
    if rule.kind == "not_null":
        return check_not_null(df, rule.columns[0])
    if rule.kind == "unique":
        return check_unique(df, rule.columns[0])
    if rule.kind == "unique_combination":
        return check_unique_grain(df, rule.columns)
    if rule.kind == "accepted_values":
        return check_accepted_values(df, rule.columns[0], rule.values)
    if rule.kind == "accepted_range":
        where = F.expr(rule.where) if rule.where else None
        return check_accepted_range(df, rule.columns[0], rule.lo, rule.hi, where)
    if rule.kind == "relationships":
        return check_relationships(df, rule.columns[0], relations[rule.parent], rule.parent_field)
    if rule.kind == "rule":
        return rule.violations(relations)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def _row_condition(rule: Rule) -> str:
    """SQL condition true on a row that violates a not-null or range rule."""
    c = quoted(rule.columns[0])
    if rule.kind == "not_null":
        return f"{c} IS NULL"
    bounds = []
    if rule.lo is not None:
        bounds.append(f"{c} < {_literal(rule.lo)}")
    if rule.hi is not None:
        bounds.append(f"{c} > {_literal(rule.hi)}")
    if not bounds:
        raise ValueError("a range needs a lower or an upper bound")
    cond = " OR ".join(bounds)
    if rule.where:
        cond = f"({rule.where}) AND ({cond})"
    return f"coalesce({cond}, false)"


def _tally_rows(members: list[tuple[int, Rule]]) -> str:
    """One SQL expression turning the ``_v<i>`` counts into tally rows."""
    rows = ", ".join(
        f"named_struct('rule_id', {i}, 'relation', {_literal(r.relation)}, 'check', {_literal(r.label)}, "
        f"'columns', {_literal(', '.join(r.columns))}, 'violations', CAST(coalesce(_v{i}, 0) AS BIGINT))"
        for i, r in members)
    return f"inline(array({rows}))"


def _relation_pass(df: DataFrame, grain: tuple[int, Rule] | None, rows: list[tuple[int, Rule]],
                   values: list[tuple[int, Rule]]) -> list[DataFrame]:
    """All row rules and the grain rule of one relation in one scan.

    With a grain, rows are grouped by it once; each group carries its row
    count and its per-rule violation counts, and one global aggregate sums
    them. Value-list rules count distinct offending values, so they are
    counted in a plain aggregate of their own. Expressions are built as SQL
    text, one JVM call each.
    """
    tallies = []
    if grain is not None:
        gid, grule = grain
        keys = list(grule.columns)
        per_group = df.groupBy(*keys).agg(
            F.expr("count(1) AS _n"), *[F.expr(f"count_if({_row_condition(r)}) AS _v{i}") for i, r in rows])
        repeated = "_n > 1" + (f" AND {quoted(keys[0])} IS NOT NULL" if grule.kind == "unique" else "")
        totals = per_group.agg(F.expr(f"count_if({repeated}) AS _v{gid}"),
                               *[F.expr(f"sum(_v{i}) AS _v{i}") for i, _ in rows])
        tallies.append(totals.selectExpr(_tally_rows([grain, *rows])))
    elif rows:
        totals = df.agg(*[F.expr(f"count_if({_row_condition(r)}) AS _v{i}") for i, r in rows])
        tallies.append(totals.selectExpr(_tally_rows(rows)))
    if values:
        def bad(r: Rule) -> str:
            c = quoted(r.columns[0])
            listed = ", ".join(_literal(v) for v in r.values)
            return f"count(DISTINCT CASE WHEN {c} IS NOT NULL AND NOT {c} IN ({listed}) THEN {c} END)"
        totals = df.agg(*[F.expr(f"{bad(r)} AS _v{i}") for i, r in values])
        tallies.append(totals.selectExpr(_tally_rows(values)))
    return tallies


def check_summary(rules: Sequence[Rule], relations: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule: rule_id, relation, check, columns, violations, status.

    The violation count is the number of rows the rule's check returns (for
    value lists and grains, the distinct offending values or keys). Each
    relation is scanned once for its row and grain rules; relationship and
    business rules add one job each. The parts form a single plan, so Spark
    runs their stages side by side.
    """
    parts: list[DataFrame] = []
    per_relation: dict[str, dict] = {}
    for rule_id, rule in enumerate(rules, start=1):
        slot = per_relation.setdefault(rule.relation, {"grain": None, "rows": [], "values": []})
        if rule.kind in ("not_null", "accepted_range"):
            slot["rows"].append((rule_id, rule))
        elif rule.kind == "accepted_values":
            slot["values"].append((rule_id, rule))
        elif rule.kind in ("unique", "unique_combination") and slot["grain"] is None:
            slot["grain"] = (rule_id, rule)
        else:
            count = rule_violations(rule, relations).agg(F.expr(f"count(1) AS _v{rule_id}"))
            parts.append(count.selectExpr(_tally_rows([(rule_id, rule)])))
    for relation, slot in per_relation.items():
        parts += _relation_pass(relations[relation], slot["grain"], slot["rows"], slot["values"])
    tally = parts[0]
    for part in parts[1:]:
        tally = tally.union(part)
    return tally.selectExpr("*", "CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status").orderBy("rule_id")
