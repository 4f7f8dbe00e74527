"""Reports over the panel and marts: coverage, shares, seasonality, latest-period views,
headline figures, pivots, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.labels import month_label, signed_percent_label, weight_label
from panelcraft.functions.values import ratio
from panelcraft.operators import order_stats
from panelcraft.operators.align import broadcast_if_small, join_null_safe, latest_period


def state_coverage(
    panel: DataFrame, lo: float = 0.90, hi: float = 1.00, period: str = "month_date",
    measure: str = "milk_production_lb", national: str = "is_us_total",
    parts_out: str = "states_production_lb", total_out: str = "us_production_lb",
    ratio_out: str = "coverage_ratio", flag_out: str = "in_band",
) -> DataFrame:
    """Per period, the summed non-national measure against each national row.

    Periods lacking either side are absent. The ratio is NULL for a zero
    national figure, and a NULL ratio is out of band. The sum is partially
    aggregated before the shuffle; periods are few, so the join is small.
    """
    present = panel.where(F.col(measure).isNotNull())
    parts = (present.where(F.col(national) == F.lit(False)).groupBy(period)
             .agg(F.sum(measure).alias(parts_out)))
    totals = present.where(F.col(national) == F.lit(True)).select(period, F.col(measure).alias(total_out))
    joined = parts.join(totals, on=period, how="inner")
    with_ratio = joined.withColumn(ratio_out, ratio(parts_out, total_out))
    return with_ratio.withColumn(
        flag_out, F.coalesce(F.col(ratio_out).between(lo, hi), F.lit(False))
    ).select(period, parts_out, total_out, ratio_out, flag_out)


def share_of_total(
    panel: DataFrame, period: str = "month_date", measure: str = "milk_production_lb",
    national: str = "is_us_total", columns: Sequence[str] = ("state_alpha", "state_name", "state_fips", "year"),
    total_out: str = "us_production_lb", share_out: str = "share_of_national", rank_out: str = "share_rank",
    method: str = "auto",
) -> DataFrame:
    """Each non-national row's measure as a fraction of its period's national figure, ranked.

    The national figure of a period is its largest national value, so a
    repeated national row never multiplies the entity rows. Periods without a
    positive national figure and rows without a measure are absent. Rank is
    highest share first within the period, ties sharing a rank and leaving
    gaps. The per-period totals are one row per period; they are broadcast
    only after a row-count check. The rank spreads a period holding a large
    share of all rows over many tasks (``order_stats``).
    """
    present = panel.where(F.col(measure).isNotNull())
    totals = (present.where(F.col(national) == F.lit(True)).groupBy(period)
              .agg(F.max(measure).alias(total_out)).where(F.col(total_out) > 0))
    parts = present.where(F.col(national) == F.lit(False)).select(*columns, period, measure)
    joined = parts.join(broadcast_if_small(totals), on=period, how="inner")
    shares = joined.withColumn(share_out, F.col(measure) / F.col(total_out))
    ranked = order_stats.rank_and_percentile(shares, [period], share_out, rank_out, None, method=method)
    return ranked.select(*columns, period, measure, total_out, share_out, rank_out)


def seasonal_profile(
    panel: DataFrame, entity: str = "state_alpha", season: str = "month_num",
    measure: str = "milk_production_lb", count_out: str = "n_months", mean_out: str = "avg_production_lb",
    index_out: str = "seasonal_index", base: float = 100.0,
) -> DataFrame:
    """Mean measure per entity and calendar month, indexed to the entity's mean month.

    ``index_out`` is ``base`` x the calendar month's mean / the mean of all
    the entity's rows with a measure (NULL for a zero mean). Both means come
    from one partially aggregated (entity, month) table, so the input is read
    and shuffled once whatever the share of rows one entity holds.
    """
    by_month = (panel.where(F.col(measure).isNotNull()).groupBy(entity, season)
                .agg(F.count(measure).alias(count_out), F.sum(measure).alias("_total")))
    by_entity = by_month.groupBy(entity).agg((F.sum("_total") / F.sum(count_out)).alias("_entity_mean"))
    joined = join_null_safe(by_month, by_entity, [entity], "inner")
    mean = F.col("_total") / F.col(count_out)
    return joined.select(
        entity, season, count_out, mean.alias(mean_out),
        ratio(F.lit(base) * mean, F.col("_entity_mean")).alias(index_out),
    )


def real_entities(df: DataFrame, flags: Sequence[str] = ("is_us_total", "is_other_states")) -> Column:
    cond = None
    for flag in flags:
        c = F.col(flag) == F.lit(False)
        cond = c if cond is None else cond & c
    return cond


def consolidation_movers(mart: DataFrame, period: str = "year", measure: str = "licensed_herds",
                         index: str = "herds_index_2015",
                         columns: Sequence[str] = ("state_alpha", "state_name", "year", "licensed_herds",
                                                   "cows_per_herd", "herds_index_2015")) -> DataFrame:
    """Real entities of the latest period with a figure, lowest index first.

    The latest period is chosen before rollup rows are removed, so a period
    with only a national figure gives an empty report.
    """
    latest = latest_period(mart, period, F.col(measure).isNotNull())
    return latest.where(real_entities(latest)).select(*columns).orderBy(F.col(index).asc_nulls_last())


def kpi_snapshot(trends: DataFrame, consolidation: DataFrame) -> DataFrame:
    """One-row national headline from the latest trailing month and herd year.

    Each side is picked by one global aggregate (``min_by`` over whole rows,
    partially aggregated on every partition), so a NULL field of the picked
    row stays NULL instead of falling back to an older value. Rows tied on
    the latest period are resolved by their field values, smallest first with
    NULLs first. No row when either side is missing.
    """
    t_fields = ("rolling_12m_production_lb", "rolling_12m_milk_per_cow_lb", "production_yoy_pct")
    h_fields = ("licensed_herds", "licensed_herds_yoy_pct")
    t_type = ("struct<month_date:date,rolling_12m_production_lb:double,"
              "rolling_12m_milk_per_cow_lb:double,production_yoy_pct:double>")
    h_type = "struct<herds_year:int,licensed_herds:double,licensed_herds_yoy_pct:double>"
    t_key_type = "struct<_p:int,rolling_12m_production_lb:double,rolling_12m_milk_per_cow_lb:double,production_yoy_pct:double>"
    h_key_type = "struct<_p:int,licensed_herds:double,licensed_herds_yoy_pct:double>"
    monthly = trends.where(F.col("is_us_total") & F.col("rolling_12m_production_lb").isNotNull()).select(
        F.struct((-F.unix_date("month_date")).alias("_p"), *t_fields).alias("_t_key"),
        F.lit(None).cast(h_key_type).alias("_h_key"),
        F.struct("month_date", *t_fields).alias("_t"),
        F.lit(None).cast(h_type).alias("_h"),
    )
    yearly = consolidation.where(F.col("is_us_total") & F.col("licensed_herds").isNotNull()).select(
        F.lit(None).cast(t_key_type).alias("_t_key"),
        F.struct((-F.col("year")).alias("_p"), *h_fields).alias("_h_key"),
        F.lit(None).cast(t_type).alias("_t"),
        F.struct(F.col("year").alias("herds_year"), *h_fields).alias("_h"),
    )
    latest = monthly.unionByName(yearly).agg(
        F.min_by("_t", "_t_key").alias("t"), F.min_by("_h", "_h_key").alias("h")
    )
    return latest.where(F.col("t").isNotNull() & F.col("h").isNotNull()).select("t.*", "h.*")


def list_entities(trends: DataFrame, entity: str = "state_alpha", national: str = "is_us_total") -> DataFrame:
    """Sorted distinct non-national entity codes."""
    return (trends.where(F.col(national) == F.lit(False)).select(entity).distinct()
            .orderBy(F.col(entity).asc_nulls_last()))


def pivot_series(trends: DataFrame, entities: Sequence[str], measure: str, period: str = "month_date",
                 entity: str = "state_alpha", national: str = "is_us_total") -> DataFrame:
    """One row per period, one column per chosen entity (greatest value if several).

    The value list is given to ``pivot``, so no pass discovers it and every
    chosen entity gets a column even without rows.
    """
    chosen = trends.where((F.col(national) == F.lit(False)) & F.col(entity).isin(*entities))
    wide = chosen.groupBy(period).pivot(entity, list(entities)).agg(F.max(measure))
    return wide.select(period, *[F.col(f"`{e}`") for e in entities]).orderBy(period)


def latest_leaderboard(ranking: DataFrame, period: str = "year",
                       columns: Sequence[str] = ("state_alpha", "state_name", "year", "productivity_rank",
                                                 "annual_milk_per_cow_lb", "mean_milk_per_cow_lb",
                                                 "per_cow_zscore", "is_productivity_outlier")) -> DataFrame:
    """The latest period's entities in rank order."""
    return latest_period(ranking, period).select(*columns).orderBy(
        F.col("productivity_rank").asc_nulls_last(), F.col("state_alpha").asc_nulls_last())


def national_series(consolidation: DataFrame) -> DataFrame:
    """National herds and herd size by year, where herds are known."""
    return (consolidation.where(F.col("is_us_total") & F.col("licensed_herds").isNotNull())
            .select("year", "licensed_herds", "cows_per_herd").orderBy("year"))


def labelled_report(trends: DataFrame) -> DataFrame:
    """Display labels for the trends mart: weights, signed percentages, months."""
    return trends.select(
        "state_alpha", "state_name", "month_date",
        weight_label("milk_production_lb").alias("production_label"),
        weight_label("rolling_12m_production_lb").alias("rolling_label"),
        signed_percent_label("production_yoy_pct").alias("yoy_label"),
        month_label("month_date").alias("month_label"),
    )
