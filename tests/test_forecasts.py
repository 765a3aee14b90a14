import pytest

from salesmart.ml.forecasting import forecast_year
from salesmart.operators.frames import create_small_df
from salesmart.plans.forecasts import sales_forecast
from salesmart.plans.forecasts_sql import HELD_OUT_MONTHS
from salesmart.sources.tables import TableSet
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.made_up import write_test_warehouse

MONTHLY_SCHEMA = "shop string, calendar_year int, month_number int, sold double"


def test_forecast_beats_seasonal_naive_baseline(spark, shop, tmp_path):
    backtest = sales_forecast(spark, shop, str(tmp_path))
    assert_matches_sql(backtest.drop("forecast_sales"), HELD_OUT_MONTHS, shop)
    pdf = backtest.toPandas()
    errors = (
        pdf[["forecast_sales", "last_year_sales"]]
        .sub(pdf.total_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales <= 0.95 * errors.last_year_sales

    output_tables = TableSet(spark, f"{tmp_path}/sales_forecast")
    assert output_tables.read("errors").first()[:2] == pytest.approx(tuple(errors))
    next_year = output_tables.read("next_year").toPandas()
    assert set(next_year.calendar_year) == {pdf.calendar_year.max() + 1}
    assert len(next_year) >= len(pdf)


def test_forecast_covers_twelve_months_for_every_edge_case_series(spark, awkward_shop):
    backtest = sales_forecast(spark, awkward_shop).where("abs(forecast_sales) < 1e9")
    assert_matches_sql(backtest.drop("forecast_sales"), HELD_OUT_MONTHS, awkward_shop)


def test_forecast_extrapolates_trend_and_seasonality_without_lookahead(spark):
    def make_monthly_rows(year: int, factor: float) -> list[tuple]:
        sizes = ((None, 1), ("large", 50))
        return [
            (name, year, m, factor * size * m)
            for name, size in sizes
            for m in range(1, 13)
        ]

    rows = [
        *make_monthly_rows(2021, 1.0),
        *make_monthly_rows(2022, 2.0),
        *make_monthly_rows(2023, -77.0),
    ]
    actual = to_sorted_rows(
        forecast_year(
            create_small_df(spark, rows, MONTHLY_SCHEMA), ["shop"], "sold", 2023
        )
    )
    assert actual == [
        (*key, pytest.approx(sales)) for *key, sales in make_monthly_rows(2023, 4.0)
    ]


def test_backtest_is_empty_without_prior_years(spark, tiny_shop, tmp_path):
    assert sales_forecast(spark, tiny_shop).isEmpty()
    assert sales_forecast(spark, write_test_warehouse(tmp_path)).isEmpty()
