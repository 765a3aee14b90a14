"""Check that each job with a reference SQL query matches DuckDB's result for that query."""

import importlib
import importlib.util
import re

import pytest

from salesmart.cli import get_batch_jobs
from tests.compare import assert_matches_sql, get_physical_plan
from tests.made_up import write_test_warehouse

JOBS = get_batch_jobs()


def get_job_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.mark.parametrize(
    "name",
    [
        "csv_scan",
        "schema_report",
        "star_join",
        "star_quality_audit",
        "sales_questions_report",
        "revenue_share",
        "category_transitions",
        "sales_upsert",
        "naive_bayes",
        "star_refresh",
        "delivery_orphan_keys",
        "products_bought_together",
    ],
)
def test_matches_sql_on_sample_data(spark, shop, name):
    assert_matches_sql(JOBS[name](spark, shop), get_job_sql(name), shop)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_shop, name):
    result = JOBS[name](spark, awkward_shop)
    assert_matches_sql(result, get_job_sql(name), awkward_shop)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize(
    "name",
    [
        "star_join",
        "star_quality_audit",
        "join_row_check",
        "repeated_customer_keys",
        "revenue_share",
        "income_category_sales_fanout",
        "hierarchy_rollup",
        "subcategory_peer_sales",
        "segment_cube",
        "customer_revenue_concentration",
        "income_spend_per_customer",
        "category_transitions",
        "csv_scan",
        "csv_rejects",
        "clean_sales",
        "sales_upsert",
        "customer_upsert",
        "clean_sales_questions",
        "products_bought_together",
    ],
)
def test_matches_sql_without_broadcast(
    spark, awkward_shop, no_broadcast, many_partitions, name
):
    assert_matches_sql(JOBS[name](spark, awkward_shop), get_job_sql(name), awkward_shop)


@pytest.mark.parametrize(
    "name",
    [
        "star_quality_audit",
        "join_row_check",
        "key_null_counts",
        "describe_measures",
        "describe_examples",
        "revenue_share",
        "customer_revenue_concentration",
        "assemble_features",
        "load_catalog",
        "key_types",
        "clean_sales",
        "sales_upsert",
        "monthly_summary_refresh",
        "clean_sales_questions",
        "products_bought_together",
    ],
)
def test_matches_sql_without_sales_or_csv_lines(spark, tmp_path, name):
    empty_warehouse = write_test_warehouse(tmp_path)
    assert_matches_sql(
        JOBS[name](spark, empty_warehouse), get_job_sql(name), empty_warehouse
    )
