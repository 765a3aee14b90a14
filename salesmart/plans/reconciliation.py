"""Measure how duplicates, superseded revisions and invalid order lines affect the sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import profit
from salesmart.operators.aggregates import totals
from salesmart.operators.frames import (
    cast_decimals_to_double,
    materialize_and_clean_up,
    materialize,
    union_all,
)
from salesmart.operators.quarantine import OUTCOME, is_accepted
from salesmart.plans.maintenance import validate_latest_revisions
from salesmart.schema import (
    CATEGORY_NAME,
    INCOME,
    LINE_REVISION_KEY,
    OCCUPATION,
    PRODUCT_NAME,
    SALES_KEYS,
    SUBCATEGORY_NAME,
    TERRITORY_GROUP,
)
from salesmart.session import map_concurrently
from salesmart.sources.warehouse import load_star_schema
from salesmart.star import StarSchema

_REVENUE_COLUMNS = ("total_sales", "clean_sales", "failed_sales")
_PROFIT_COLUMNS = ("profit_margin", "clean_profit")
_MEASURES = (*_REVENUE_COLUMNS, "extra_sales", "n_extra", *_PROFIT_COLUMNS)
_PRODUCT_LEVELS = ("product", "category", "subcategory")


def clean_sales_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report totals over clean order lines with the totals over all rows.

    Reports and groups match `sales_questions_report`. Each group's `total_sales` is split into
    `clean_sales` (latest revisions that pass the `clean_sales` job's validation), `failed_sales`
    (latest revisions that fail it) and `extra_sales` (duplicates and superseded revisions).
    """
    star = load_star_schema(spark, data_dir)
    return materialize_and_clean_up(
        spark, lambda: _build_reconciliation_reports(_with_measure_contributions(star))
    )


def _build_reconciliation_reports(star: StarSchema) -> DataFrame:
    by_product, by_territory, by_customer = map_concurrently(
        star.sales.sparkSession,
        lambda keys: materialize(totals(star.sales_with(*keys), keys, _MEASURES)),
        [["product_key"], ["sales_territory_key"], ["customer_key", CATEGORY_NAME]],
    )
    by_income, by_occupation = (
        star.attach_customers(by_customer, column, measures=_MEASURES)
        for column in (INCOME, OCCUPATION)
    )
    report_specs = {
        "product": (star.attach(by_product, PRODUCT_NAME), PRODUCT_NAME),
        "category": (
            star.attach(by_product, CATEGORY_NAME, how="inner"),
            CATEGORY_NAME,
        ),
        "subcategory": (
            star.attach(by_product, SUBCATEGORY_NAME, how="inner"),
            SUBCATEGORY_NAME,
        ),
        "territory": (star.attach(by_territory, TERRITORY_GROUP), TERRITORY_GROUP),
        "income": (by_income, INCOME),
        "occupation": (by_occupation, OCCUPATION),
        "income_category": (by_income, INCOME),
    }
    return cast_decimals_to_double(
        union_all(_build_report(name, *spec) for name, spec in report_specs.items())
    )


def _with_measure_contributions(star: StarSchema) -> StarSchema:
    """Return the star schema with its sales replaced by each row's contribution to the measures.

    Every row is first counted as extra, then an offsetting row per order line subtracts the latest
    revision. This avoids joining the rows back to their order lines. `n_extra` distinguishes groups
    with no extra amounts from groups whose extra amounts sum to 0.
    """
    amount_columns = ["sales_amount", "total_product_cost"]
    projected_star = star.with_sales(
        star.sales.select(*LINE_REVISION_KEY, *SALES_KEYS, *amount_columns)
    )
    latest_revisions = materialize(
        validate_latest_revisions(projected_star).select(
            *SALES_KEYS, *amount_columns, OUTCOME
        )
    )
    amount = F.col("sales_amount")
    has_amount = F.isnotnull("sales_amount").cast("int")
    all_row_measures = {
        "total_sales": amount,
        "profit_margin": profit(),
        "extra_sales": amount,
        "n_extra": has_amount,
    }
    latest_revision_measures = {
        "clean_sales": F.when(is_accepted(), amount),
        "clean_profit": F.when(is_accepted(), profit()),
        "failed_sales": F.when(~is_accepted(), amount),
        "extra_sales": -amount,
        "n_extra": -has_amount,
    }
    contributions = projected_star.sales.withColumns(all_row_measures).unionByName(
        latest_revisions.withColumns(latest_revision_measures), allowMissingColumns=True
    )
    return star.with_sales(contributions.select(*SALES_KEYS, *_MEASURES))


def _build_report(name: str, df: DataFrame, group_column: str) -> DataFrame:
    category = (
        F.col(CATEGORY_NAME)
        if name == "income_category"
        else F.lit(None).cast("string")
    )
    keys = [
        F.col(group_column).cast("string").alias("group_name"),
        category.alias("category_name"),
    ]
    include_profit = F.lit(name in _PRODUCT_LEVELS)
    return totals(df, keys, _MEASURES).select(
        F.lit(name).alias("report"),
        "group_name",
        "category_name",
        *_REVENUE_COLUMNS,
        F.when(F.col("n_extra") > 0, F.col("extra_sales")).alias("extra_sales"),
        *(
            F.when(include_profit, F.col(measure)).alias(measure)
            for measure in _PROFIT_COLUMNS
        ),
    )
