"""Revenue forecasts for inventory and marketing planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio
from salesmart.ml.forecasting import MONTH, YEAR, forecast_year
from salesmart.operators.aggregates import totals
from salesmart.operators.frames import materialize
from salesmart.schema import CATEGORY_NAME, TERRITORY_GROUP
from salesmart.sources.files import resolve_output_folder
from salesmart.sources.tables import TableSet
from salesmart.sources.warehouse import load_star_schema

SERIES_KEYS = (TERRITORY_GROUP, CATEGORY_NAME)


def sales_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast monthly revenue per territory group and category, and backtest on the latest year.

    Uses the highest revision of each order line, provided its date is in the date dimension.
    Months without sales have zero revenue. The `sales_forecast` table set contains `backtest`
    (returned), the latest year forecast from earlier years; `errors`, the backtest error against
    a seasonal naive baseline; and `next_year`, the forecast based on all years.
    """
    input_cols = [
        "product_key",
        "order_date_key",
        "sales_territory_key",
        "sales_amount",
    ]
    lines = (
        load_star_schema(spark, data_dir)
        .current(*input_cols)
        .sales_with(*SERIES_KEYS, YEAR, MONTH)
    )
    dated_lines = lines.where(F.isnotnull(YEAR))
    monthly = materialize(
        totals(dated_lines, [*SERIES_KEYS, YEAR, MONTH], ["sales_amount"])
    )
    latest_year = monthly.agg(F.coalesce(F.max(YEAR), F.lit(0))).first()[0]

    def forecast(year: int) -> DataFrame:
        predictions = forecast_year(monthly, SERIES_KEYS, "sales_amount", year)
        return predictions.withColumn("forecast_sales", F.round("forecast", 4)).drop(
            "forecast"
        )

    tables = TableSet(
        spark,
        f"{resolve_output_folder(spark, 'sales_forecast', output_dir)}/sales_forecast",
    )
    with tables.writer() as write:
        backtest = write(
            "backtest", _align_with_actuals(forecast(latest_year), monthly, latest_year)
        )
        write("errors", _compute_error_metrics(backtest))
        write("next_year", forecast(latest_year + 1))
    return backtest


def _align_with_actuals(
    forecasts: DataFrame, actuals: DataFrame, year: int
) -> DataFrame:
    def sum_sales_for_year(target_year: int) -> Column:
        total_sales = F.sum(F.when(F.col(YEAR) == target_year, F.col("sales_amount")))
        return F.coalesce(total_sales.cast("double"), F.lit(0.0))

    return (
        forecasts.unionByName(actuals, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS, F.lit(year).alias("held_out_year"), MONTH)
        .agg(
            sum_sales_for_year(year).alias("total_sales"),
            sum_sales_for_year(year - 1).alias("last_year_sales"),
            F.max("forecast_sales").alias("forecast_sales"),
        )
        .where(F.isnotnull("forecast_sales"))
        .withColumnRenamed("held_out_year", YEAR)
    )


def _compute_error_metrics(backtest: DataFrame) -> DataFrame:
    model_error, baseline_error = (
        F.sum(F.abs(F.col(prediction_col) - F.col("total_sales")))
        for prediction_col in ("forecast_sales", "last_year_sales")
    )
    return backtest.agg(
        model_error.alias("forecast_error"),
        baseline_error.alias("last_year_error"),
        ratio(model_error, baseline_error).alias("relative_error"),
    )
