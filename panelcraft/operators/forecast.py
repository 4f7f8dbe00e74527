"""Seasonal forecasts of monthly series."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.operators.align import join_null_safe

HISTORY_MONTHS = 36
LEAST_MONTHS = 24


def seasonal_forecast(monthly: DataFrame, entity: str, month: str, measure: str, cutoff: datetime.date | None = None,
                      forecast_out: str = "forecast", actual_out: str = "actual") -> DataFrame:
    """Twelve months from ``cutoff`` on, forecast from the three years before it.

    Each entity with at least 24 values above 0 in these years gets a level of
    the logarithm for each calendar month and one straight trend, measured
    within calendar months so that the season does not tilt it. ``cutoff`` is the first of a month, by default 11 months before
    the latest one. Where rows repeat, the greatest value counts. The actual
    value is NULL where there is none.
    """
    if cutoff is None:
        cutoff = monthly.agg(F.add_months(F.max(month), -11)).first()[0]
    start = F.lit(cutoff).cast("date")
    values = monthly.groupBy(entity, month).agg(F.max(measure).alias(actual_out))
    known = values.where((F.col(month) < start) & (F.col(month) >= F.add_months(start, -HISTORY_MONTHS)) & (F.col(actual_out) > 0))
    t, log = F.months_between(month, start), F.ln(actual_out)
    seasons = known.groupBy(entity, F.month(month).alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(t).alias("_t"), F.avg(log).alias("_log"),
        F.covar_pop(t, log).alias("_both"), F.var_pop(t).alias("_spread"))
    # A short history may have no calendar month twice and so no trend; it has too few values for a forecast.
    mean = lambda c: F.sum(F.col(c) * F.col("_n")) / F.sum("_n")
    fitted = seasons.groupBy(entity).agg(
        F.sum("_n").alias("_n"), F.try_divide(mean("_both"), mean("_spread")).alias("_slope"), mean("_t").alias("_t"), mean("_log").alias("_log"),
        F.map_from_entries(F.collect_list(F.struct("_month", F.struct("_t", "_log")))).alias("_seasons"),
    ).where(F.col("_n") >= LEAST_MONTHS)
    ahead = fitted.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(11)))).withColumn(
        month, F.add_months(start, F.col("_ahead")))
    # A calendar month without values in these years takes the mean of all.
    near = F.coalesce(F.try_element_at("_seasons", F.month(month)), F.struct("_t", "_log"))
    guess = F.exp(near["_log"] + F.col("_slope") * (F.col("_ahead") - near["_t"]))
    # The values grow with the input, so they are never broadcast, however small their files look.
    return join_null_safe(ahead.select(entity, month, guess.alias(forecast_out)), values.hint("merge"), [entity, month], "left")
