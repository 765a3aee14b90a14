"""Forecast one year of monthly values for related time series as level * growth * seasonality.

Individual series are noisy, so each determines only its own level and part of its seasonality.
Growth is estimated across all series, and seasonality is pooled across series sharing a key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio
from salesmart.operators.aggregates import totals

YEAR, MONTH = "calendar_year", "month_number"

_MONTHS = range(1, 13)


def forecast_year(
    monthly_df: DataFrame, keys: Sequence[str], measure: str, year: int
) -> DataFrame:
    """Return a `forecast` for each month of `year` and each series with data in earlier years.

    `monthly_df` has one row per series, year and month, so it scales with dimension cardinality
    rather than sales volume. Rows from `year` onward are ignored. Null keys form their own group,
    and null measures are treated as 0.
    """
    history_df = monthly_df.where(F.col(YEAR) < year)
    period_rows = totals(history_df, [YEAR, MONTH], [measure]).collect()
    period_totals = {(y, m): float(total or 0) for y, m, total in period_rows}
    growth = _yearly_growth(period_totals)

    def growth_adjusted_mean(month: int) -> Column:
        """Return the month and its mean scaled to `year`, which is null if it has no history."""
        exposure = sum(
            growth ** (y - year) for y, m in sorted(period_totals) if m == month
        )
        month_total = F.coalesce(
            F.sum(F.when(F.col(MONTH) == month, F.col(measure))), F.lit(0)
        )
        return F.struct(
            F.lit(month).alias(MONTH), ratio(month_total, F.lit(exposure)).alias("own")
        )

    series_window = Window.partitionBy(*keys)
    baseline_df = (
        history_df.groupBy(*keys)
        .agg(F.array(*map(growth_adjusted_mean, _MONTHS)).alias("months"))
        .select(*keys, F.inline("months"))
        .withColumn(
            "own", F.coalesce("own", F.avg("own").over(series_window), F.lit(0.0))
        )
    )
    seasonal_shares = [
        _seasonal_share(group_keys) for group_keys in ([], *zip(keys), keys)
    ]
    forecast = (
        F.sum("own").over(series_window) * sum(seasonal_shares) / len(seasonal_shares)
    )
    return baseline_df.select(
        *keys, F.lit(year).alias(YEAR), MONTH, forecast.alias("forecast")
    )


def _yearly_growth(period_totals: dict[tuple[int, int], float]) -> float:
    """Return the year-over-year growth factor for matching months, or 1 if none are comparable."""
    comparable_periods = [
        (y, m) for y, m in sorted(period_totals) if (y - 1, m) in period_totals
    ]
    current_total = sum(period_totals[y, m] for y, m in comparable_periods)
    prior_total = sum(period_totals[y - 1, m] for y, m in comparable_periods)
    return current_total / prior_total if min(current_total, prior_total) > 0 else 1.0


def _seasonal_share(group_keys: Sequence[str]) -> Column:
    """Return each month's share of its group's annual total. Net returns are clipped to 0."""
    clipped_sum = F.sum(F.greatest("own", F.lit(0.0)))
    annual_total = clipped_sum.over(Window.partitionBy(*group_keys, F.lit(0)))
    share = ratio(
        clipped_sum.over(Window.partitionBy(*group_keys, MONTH)), annual_total
    )
    return F.coalesce(share, F.lit(1 / len(_MONTHS)))
