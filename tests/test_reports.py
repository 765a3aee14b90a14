"""Test reports and audits against hand-computed values and properties SQL cannot express."""

import re
from collections import Counter

import numpy as np
import pytest

from salesmart.plans import (
    audits,
    estimates,
    exploration,
    products,
    questions,
    wide_tables,
)
from salesmart.plans.wide_tables_sql import SALES_WITH_HIERARCHY, STAR_JOIN
from salesmart.schema import CATEGORIES, PRODUCTS, SALES_KEYS
from tests.compare import get_physical_plan, to_sorted_rows, run_sql
from tests.made_up import TINY_DIMENSIONS, TINY_SALES, write_test_warehouse

BY_INCOME_AND_CATEGORY = [
    (None, None, 50),
    (40000, "Apparel", 30),
    (40000, "Cycles", 100),
    (70000, None, 20),
    (70000, "Cycles", 200),
]


@pytest.mark.parametrize(
    ("job", "rows_in_order"),
    [
        (
            questions.product_performance,
            [
                ("Alpha Silver", 200, 50),
                ("Alpha Black", 100, 40),
                (None, 50, 20),
                ("Beta Cap", 30, 18),
                ("Loose Part", 20, None),
            ],
        ),
        (questions.category_performance, [("Cycles", 300, 90), ("Apparel", 30, 18)]),
        (questions.subcategory_performance, [("Trail", 300, 90), ("Hats", 30, 18)]),
        (questions.territory_sales, [("West", 370), ("NA", 30)]),
        (questions.income_sales, [(70000, 220), (40000, 130), (None, 50)]),
        (questions.occupation_sales, [("Clerk", 220), ("Engineer", 130), (None, 50)]),
        (questions.income_category_sales, BY_INCOME_AND_CATEGORY),
        (
            questions.income_category_sales_fanout,
            [
                (i, c, s * (2 if c == "Cycles" else 1), s)
                for i, c, s in BY_INCOME_AND_CATEGORY
            ],
        ),
        (exploration.region_ranking, [("Land", "Coast", 370), ("NA", "NA", 30)]),
        (audits.star_quality_audit, [(8, 8, True, 1, 2, 0, 1, 0, 0, 1)]),
    ],
)
def test_reports_match_hand_computed_rows(spark, tiny_shop, job, rows_in_order):
    assert job(spark, tiny_shop).collect() == rows_in_order


def test_daily_sales_are_sorted_by_date_with_nulls_first(spark, small_shop):
    first_date, *dates = [
        row.full_date for row in exploration.daily_sales(spark, small_shop).collect()
    ]
    assert first_date is None
    assert dates == sorted(dates)


def test_revenue_share_includes_unmatched_sales_in_total(spark, tiny_shop):
    assert questions.revenue_share(spark, tiny_shop, ["Alpha%"]).collect() == [
        (300, 400, 75)
    ]
    assert questions.revenue_share(spark, tiny_shop, ["Omega%"]).collect() == [
        (None, 400, None)
    ]


def test_subcategory_performance_includes_orphan_subcategories(spark, tmp_path):
    warehouse = write_test_warehouse(
        tmp_path, TINY_SALES, {CATEGORIES: [(1, "Cycles")]}
    )
    assert [
        row[0] for row in questions.category_performance(spark, warehouse).collect()
    ] == ["Cycles"]
    assert questions.subcategory_performance(spark, warehouse).count() == 2


def test_unsold_products_inflate_only_fanout_totals(spark, tmp_path):
    products_with_unsold = [*TINY_DIMENSIONS[PRODUCTS], (5, 20, "New")]
    warehouse = write_test_warehouse(
        tmp_path, TINY_SALES, {PRODUCTS: products_with_unsold}
    )
    assert (
        questions.income_category_sales(spark, warehouse).collect()
        == BY_INCOME_AND_CATEGORY
    )
    fanout = to_sorted_rows(products.subcategory_fanout(spark, warehouse))
    assert fanout == [(10, 2, 3, 6, 300, 600), (20, 2, 3, 6, 30, 60)]


@pytest.mark.parametrize(
    "job",
    [questions.product_performance, questions.territory_sales, exploration.color_sales],
)
def test_reports_reconcile_with_total_revenue(spark, awkward_shop, job):
    total_revenue = exploration.control_totals(spark, awkward_shop).first().sales_amount
    subtotals = [row.total_sales or 0 for row in job(spark, awkward_shop).collect()]
    assert sum(subtotals) == pytest.approx(total_revenue)


def test_report_prunes_unused_columns(spark, shop):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(questions.income_sales(spark, shop)),
    )
    assert sorted(read_schemas) == [
        "customer_key:bigint,sales_amount:decimal(18,4)",
        "customer_key:bigint,yearly_income:int",
    ]


def test_filters_are_pushed_down_to_scan(spark, shop):
    assert re.search(
        r"PushedFilters: .*StringStartsWith",
        get_physical_plan(products.product_family_sales(spark, shop)),
    )
    assert re.search(
        r"PushedFilters: .*IsNull",
        get_physical_plan(audits.incomplete_sales(spark, shop)),
    )


@pytest.mark.parametrize(
    "job", [questions.top_products, questions.income_category_sales]
)
def test_no_broadcast_is_forced(spark, shop, no_broadcast, job):
    assert "Broadcast" not in get_physical_plan(job(spark, shop))


def test_preview_is_subset_of_wide_table(spark, awkward_shop, tiny_shop):
    preview_df = wide_tables.limit_preview(spark, awkward_shop)
    wide_table = run_sql(
        f"SELECT {', '.join(preview_df.columns)} FROM ({STAR_JOIN})", awkward_shop
    )
    preview_counts = Counter(to_sorted_rows(preview_df))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(to_sorted_rows(wide_table))
    assert wide_tables.limit_preview(spark, tiny_shop).count() == len(TINY_SALES)


@pytest.fixture(params=["shop", "awkward_shop"])
def any_shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_are_within_five_percent(spark, any_shop):
    exact_counts = run_sql(
        f"""
        SELECT english_product_category_name, period, count(*), count(DISTINCT customer_key),
               count(DISTINCT sales_order_number)
        FROM (SELECT *, unnest([coalesce(calendar_year::VARCHAR, 'unknown'), 'all']) AS period
              FROM ({SALES_WITH_HIERARCHY}) LEFT JOIN dim_date ON order_date_key = date_key)
        GROUP BY ALL
        """,
        any_shop,
    )
    assert to_sorted_rows(estimates.approx_distinct_customers(spark, any_shop)) == [
        (*row[:3], *(pytest.approx(n, rel=0.05, abs=2) for n in row[3:]))
        for row in to_sorted_rows(exact_counts)
    ]


def test_approx_quantiles_are_within_rank_error(spark, any_shop):
    sales = run_sql(SALES_WITH_HIERARCHY, any_shop).to_pylist()
    actual = estimates.approx_measure_quantiles(spark, any_shop).collect()
    assert len(actual) == 5 * len(
        {sale["english_product_category_name"] for sale in sales}
    )
    for category, column, n, *estimated in actual:
        raw_values = [
            sale[column]
            for sale in sales
            if sale["english_product_category_name"] == category
        ]
        values = np.sort([float(value) for value in raw_values if value is not None])
        assert n == len(values)
        for quantile, value in zip(estimates.QUANTILES.values(), estimated):
            min_rank = values.searchsorted(value) + 1
            max_rank = values.searchsorted(value, "right")
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * n + 1) <= quantile * n <= max_rank + (0.001 * n + 1)
            )


def test_hot_keys_are_detected_with_approximate_row_counts(spark, any_shop):
    sales = run_sql("FROM fact_internet_sales", any_shop)
    exact_counts = Counter(
        (key, value)
        for key in SALES_KEYS
        for value in sales[key].drop_null().to_pylist()
    )
    hot_keys = {
        row[:2]: row for row in estimates.approx_hot_keys(spark, any_shop).collect()
    }
    assert {key for key, n in exact_counts.items() if n >= 0.01 * len(sales)} <= set(
        hot_keys
    )
    for key, row in hot_keys.items():
        assert row.total_rows == len(sales)
        assert exact_counts[key] >= 0.005 * len(sales)
        assert row.n_rows == pytest.approx(exact_counts[key], abs=0.001 * len(sales))
