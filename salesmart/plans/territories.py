"""Territory analyses: monthly revenue trends and yearly target attainment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import percent, rounded_percent
from salesmart.operators.aggregates import max_row_per_key, totals
from salesmart.operators.frames import cast_decimals_to_double
from salesmart.schema import TARGETS, TERRITORY_GROUP
from salesmart.sources.warehouse import load_star_schema


def territory_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue per territory group month over month and year over year.

    A month without sales has no row, and comparisons with it are null.
    """
    star = load_star_schema(spark, data_dir)
    month_columns = ["calendar_year", "month_number"]
    daily_sales = star.attach(
        star.totals("sales_territory_key", "order_date_key"),
        *month_columns,
        how="inner",
    )
    monthly_sales = totals(
        star.attach(daily_sales, TERRITORY_GROUP),
        [TERRITORY_GROUP, *month_columns],
        ["total_sales"],
    )

    month_index = 12 * F.col("calendar_year") + F.col("month_number")
    month_window = Window.partitionBy(TERRITORY_GROUP).orderBy(month_index)
    ytd_window = Window.partitionBy(TERRITORY_GROUP, "calendar_year").orderBy(
        "month_number"
    )

    def lag_sales(n_months: int) -> Column:
        return F.first("total_sales").over(
            month_window.rangeBetween(-n_months, -n_months)
        )

    with_comparisons = monthly_sales.withColumns(
        {
            "previous_month_sales": lag_sales(1),
            "last_year_sales": lag_sales(12),
            "year_to_date_sales": F.sum("total_sales").over(ytd_window),
        }
    )
    last_year_sales = F.col("last_year_sales")
    yoy_growth = F.when(
        last_year_sales > 0,
        percent(F.col("total_sales") - last_year_sales, last_year_sales),
    )
    return cast_decimals_to_double(
        with_comparisons.withColumn("growth_pct", yoy_growth)
    )


def territory_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per territory and year with its most recently entered target.

    The result includes both targets without sales and sales without a target.
    """
    star = load_star_schema(spark, data_dir)
    join_keys = ["sales_territory_key", "calendar_year"]
    daily_sales = star.attach(
        star.totals("sales_territory_key", "order_date_key"), "calendar_year"
    )
    yearly_sales = totals(
        daily_sales.dropna(subset=join_keys), join_keys, ["total_sales"]
    )
    targets = star[TARGETS].select(
        *join_keys, "target_row", F.col("sales_amount_quote").alias("target_sales")
    )
    latest_targets = max_row_per_key(
        targets.dropna(subset=join_keys), join_keys, ["target_row"]
    )

    actual_sales = F.coalesce("total_sales", F.lit(0))
    return cast_decimals_to_double(
        star.attach(
            yearly_sales.join(latest_targets, join_keys, "full"),
            "sales_territory_region",
        ).select(
            *join_keys,
            "sales_territory_region",
            "target_sales",
            actual_sales.alias("total_sales"),
            rounded_percent(actual_sales, "target_sales").alias("attainment_pct"),
        )
    )
