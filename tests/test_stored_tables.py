"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from salesmart.operators.frames import create_small_df
from salesmart.operators.merge import select_newer_versions
from salesmart.operators.quarantine import accepted, quarantined
from salesmart.plans import maintenance, maintenance_sql, questions, wide_tables
from salesmart.plans.wide_tables_sql import WIDE_SALES
from salesmart.schema import CUSTOMERS, ORDER_LINE_KEY, PRODUCTS, SALES, STAR_TABLES
from salesmart.sources import tables
from salesmart.sources.tables import MergeTable, SnapshotTable, TableSet
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
)
from tests.made_up import make_csv_lines, sale, write_test_warehouse


class SimulatedCrash(Exception):
    pass


def stop(*_):
    raise SimulatedCrash


def test_wide_table_has_no_duplicate_columns(spark, awkward_shop, tmp_path):
    for _ in range(2):
        wide_tables.star_join(spark, awkward_shop, str(tmp_path))
    wide_df = SnapshotTable(spark, f"{tmp_path}/wide_sales").read()
    assert_matches_sql(wide_df, WIDE_SALES, awkward_shop)
    n_sales = spark.read.parquet(f"{awkward_shop}/{SALES.name}.parquet").count()
    counts_df = SnapshotTable(spark, f"{tmp_path}/wide_sales_counts").read()
    assert to_sorted_rows(counts_df) == [(n_sales, wide_df.count(), False)]


@pytest.mark.parametrize(
    ("key", "problem"), [("customer_key", "string"), ("id", "missing")]
)
def test_star_join_rejects_invalid_join_keys(spark, tmp_path, key, problem):
    warehouse = write_test_warehouse(tmp_path, [sale(1)])
    customers_df = spark.range(1).select(F.lit("100").alias(key))
    customers_df.write.parquet(
        f"{warehouse}/{CUSTOMERS.name}.parquet", mode="overwrite"
    )
    with pytest.raises(
        ValueError, match=f"customer_key is bigint in the rows and {problem}"
    ):
        wide_tables.star_join(spark, warehouse)


def test_rerun_overwrites_all_reports(spark, tiny_shop, tmp_path):
    questions.sales_questions_report(spark, tiny_shop, str(tmp_path))
    questions.sales_questions_report(
        spark, write_test_warehouse(tmp_path / "in", [sale(1)]), str(tmp_path)
    )
    reports = TableSet(spark, f"{tmp_path}/sales_questions")
    assert to_sorted_rows(reports.read("product")) == [("Alpha Black", 100, 40)]
    assert to_sorted_rows(reports.read("income_category")) == [(40000, "Cycles", 100)]


def test_clean_sales_reconciles_row_counts(spark, tmp_path):
    sales = [
        *[sale(1, revision=2, sales_amount=-5)] * 2,
        *[sale(1, revision=1)] * 3,
        sale(2, revision=1),
        sale(2, revision=2, sales_amount=None, product_key=-1, customer_key=None),
        sale(3, sales_amount=0),
    ]
    clean_df = maintenance.clean_sales(
        spark, write_test_warehouse(tmp_path / "in", sales), str(tmp_path)
    )
    assert to_sorted_rows(clean_df.select("sales_order_number", "sales_amount")) == [
        (1, -5),
        (3, 0),
    ]
    stored_df = SnapshotTable(spark, f"{tmp_path}/current_sales").read()
    assert to_sorted_rows(
        quarantined(stored_df).select("sales_order_number", "failed_checks")
    ) == [(2, "missing_sales_amount,unknown_product_key,missing_customer_key")]
    assert SnapshotTable(spark, f"{tmp_path}/row_account").read().first().asDict() == {
        "n_input": 8,
        "n_kept": 2,
        "n_quarantined": 1,
        "n_superseded": 2,
        "n_copies": 3,
    }

    clean_warehouse = write_test_warehouse(
        tmp_path / "again", accepted(stored_df).toArrow().to_pylist()
    )
    assert_same_rows(maintenance.clean_sales(spark, clean_warehouse), clean_df)


def test_sales_upsert_recovers_from_crash_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    header = "SalesOrderNumber,SalesOrderLineNumber,RevisionNumber,SalesAmount"
    lines = make_csv_lines(
        1, SALES.dataset, header, "4,1,1,41", "5,1,,50", "6,1,1,$5", day=2
    )
    lines += make_csv_lines(
        2, SALES.dataset, header, "1,1,3,", "2,1,1,20", "4,1,1,42", "4,1,1,43"
    )
    sales = [sale(1), sale(1, revision=2), sale(2), sale(3)]
    warehouse = write_test_warehouse(tmp_path / "in", sales, lines=lines)
    table = MergeTable(spark, f"{tmp_path}/sales", ORDER_LINE_KEY)
    columns = ["sales_order_number", "revision_number", "sales_amount"]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MergeTable, "merge", stop)
        maintenance.sales_upsert(spark, warehouse, str(tmp_path))
    assert to_sorted_rows(table.read().select(columns)) == [
        (1, 2, 100),
        (2, 1, 100),
        (3, 1, 100),
    ]

    merged_df = maintenance.sales_upsert(spark, warehouse, str(tmp_path))
    assert to_sorted_rows(merged_df.select(*columns, "action")) == [
        (1, 3, None, "updated"),
        (2, 1, 100, "kept"),
        (3, 1, 100, "kept"),
        (4, 1, 42, "inserted"),
    ]
    staged_df = SnapshotTable(spark, f"{tmp_path}/delivered_{SALES.name}").read()
    assert to_sorted_rows(quarantined(staged_df).select("line_text", "reason")) == [
        ("5,1,,50", "missing_key"),
        ("6,1,1,$5", "bad_value"),
    ]

    after_first_merge = table.read().toArrow()
    assert to_sorted_rows(table.read().select(columns)) == to_sorted_rows(
        merged_df.select(columns)
    )
    rerun_df = maintenance.sales_upsert(spark, warehouse, str(tmp_path))
    assert {row.action for row in rerun_df.collect()} == {"kept"}
    assert_same_rows(table.read(), after_first_merge)


def test_customer_upsert_recovers_from_crash_and_is_idempotent(
    spark, awkward_shop, tmp_path, monkeypatch
):
    table = MergeTable(spark, f"{tmp_path}/customers", ["customer_key"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MergeTable, "merge", stop)
        maintenance.customer_upsert(spark, awkward_shop, str(tmp_path))
    assert_matches_sql(table.read(), "FROM dim_customer", awkward_shop)

    expected_sql = f"SELECT * EXCLUDE (action) FROM ({maintenance_sql.CUSTOMER_UPSERT})"
    for _ in range(2):
        maintenance.customer_upsert(spark, awkward_shop, str(tmp_path))
        assert_matches_sql(table.read(), expected_sql, awkward_shop)


def test_monthly_summary_resumes_after_crash(spark, tmp_path, monkeypatch):
    sales = [sale(year, loaded_at=datetime(year, 1, 1)) for year in (2020, 2021, 2022)]
    sales.append(sale(1, loaded_at=datetime(2020, 12, 31, 23, 59, 59, 999999)))
    warehouse = write_test_warehouse(tmp_path / "in", sales)
    summary = TableSet(spark, f"{tmp_path}/monthly_summary")
    original_monthly_totals = maintenance.monthly_totals
    batch_sizes = []

    def crash_on_second_batch(star):
        batch_sizes.append(star.sales.count())
        return stop() if len(batch_sizes) == 2 else original_monthly_totals(star)

    monkeypatch.setattr(maintenance, "monthly_totals", crash_on_second_batch)
    with pytest.raises(SimulatedCrash):
        maintenance.monthly_summary_refresh(spark, warehouse, str(tmp_path))
    assert maintenance.applied_batches(summary) == {2020: 2}

    for _ in range(2):
        result_df = maintenance.monthly_summary_refresh(spark, warehouse, str(tmp_path))
        assert to_sorted_rows(result_df) == [(2020, 1, "Cycles", 4, 400, 160)]
    assert maintenance.applied_batches(summary) == {2020: 2, 2021: 1, 2022: 1}
    assert batch_sizes == [2, 1, 1, 1]


def test_monthly_summary_includes_new_rows_for_processed_year(spark, tmp_path):
    sales = [sale(1), sale(2, loaded_at=datetime(2021, 3, 1))]
    output = tmp_path / "output"
    maintenance.monthly_summary_refresh(
        spark, write_test_warehouse(tmp_path / "march", sales), str(output)
    )

    updated_warehouse = write_test_warehouse(
        tmp_path / "june", [*sales, sale(3, loaded_at=datetime(2021, 6, 1))]
    )
    for _ in range(2):
        result_df = maintenance.monthly_summary_refresh(
            spark, updated_warehouse, str(output)
        )
        assert_matches_sql(
            result_df, maintenance_sql.MONTHLY_SUMMARY_REFRESH, updated_warehouse
        )
        assert len(list(output.rglob("_COMMITTED"))) == 3


def test_star_refresh_is_atomic(spark, tmp_path, monkeypatch):
    header = (
        "SalesOrderNumber,SalesOrderLineNumber,RevisionNumber,ProductKey,SalesAmount"
    )
    lines = make_csv_lines(
        1, SALES.dataset, header, "1,1,2,9,70", "3,1,1,1,30", "4,1,,1,5"
    )
    lines += make_csv_lines(
        2, PRODUCTS.dataset, "ProductKey,ProductSubcategoryKey", "9,20", "1,", ",10"
    )
    warehouse = write_test_warehouse(
        tmp_path / "in", [sale(1), sale(2), sale(2)], lines=lines
    )
    star = TableSet(spark, f"{tmp_path}/star")
    original_write_merged = tables._write_merged

    def read_star_tables() -> dict:
        return {table: to_sorted_rows(star.read(table.name)) for table in STAR_TABLES}

    def crash_on_products_write(previous_path, *args, **kwargs):
        if previous_path.endswith(PRODUCTS.name):
            stop()
        original_write_merged(previous_path, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "_write_merged", crash_on_products_write)
        maintenance.star_refresh(spark, warehouse, str(tmp_path))
    assert [row[:3] for row in read_star_tables()[SALES]] == [(1, 1, 1), (2, 1, 1)]

    assert to_sorted_rows(
        maintenance.star_refresh(spark, warehouse, str(tmp_path))
    ) == [
        (None, None, None, None, 1, 30, None),
        (None, "Apparel", None, None, 1, 70, None),
        (2020, None, "West", "Engineer", 1, 100, 40),
    ]
    report = to_sorted_rows(SnapshotTable(spark, f"{tmp_path}/merge_report").read())
    assert {(SALES.name, 1, 1, 1, 1), (PRODUCTS.name, 1, 1, 3, 1)} < set(report)

    after_first_merge = read_star_tables()
    maintenance.star_refresh(spark, warehouse, str(tmp_path))
    assert read_star_tables() == after_first_merge


@pytest.fixture
def sales_shuffles(monkeypatch) -> list[str]:
    """Record the Exchange nodes that shuffle full-width sales rows in any Parquet write."""
    recorded_shuffles = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plan_nodes = get_physical_plan(writer._df).split("\n\n")
        shuffles = [node for node in plan_nodes if ") Exchange\n" in node]
        recorded_shuffles.extend(node for node in shuffles if "tax_amt" in node)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return recorded_shuffles


def write_dataset_with_one_correction(path) -> str:
    header = "SalesOrderNumber,SalesOrderLineNumber,RevisionNumber,SalesAmount"
    lines = make_csv_lines(1, SALES.dataset, header, "1,1,2,7")
    return write_test_warehouse(path, [sale(1), sale(2)], lines=lines)


def test_star_refresh_shuffles_sales_once_per_write(
    spark, tmp_path, no_broadcast, sales_shuffles
):
    result_df = maintenance.star_refresh(
        spark, write_dataset_with_one_correction(tmp_path)
    )
    assert_matches_sql(result_df, maintenance_sql.STAR_REFRESH, str(tmp_path))
    assert len(sales_shuffles) == 2


def test_upsert_returns_actions_without_extra_shuffle(
    spark, tmp_path, no_broadcast, sales_shuffles
):
    warehouse = write_dataset_with_one_correction(tmp_path / "in")
    merged_df = maintenance.sales_upsert(spark, warehouse, str(tmp_path))
    assert_matches_sql(merged_df, maintenance_sql.SALES_UPSERT, warehouse)
    assert len(sales_shuffles) == 2
    assert "Exchange" not in get_physical_plan(merged_df)
    assert (
        MergeTable(spark, f"{tmp_path}/sales", ORDER_LINE_KEY).read().columns
        == SALES.schema.names
    )


@pytest.fixture
def scans_of(spark, monkeypatch, settings):
    """Return a function that counts Parquet scans by path or filter across writes and collects."""
    settings("spark.sql.maxMetadataStringLength", "2000")
    df_class = type(spark.range(0))
    plan_nodes = []
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def spy_write(writer, *args, **kwargs):
        plan_nodes.extend(get_physical_plan(writer._df).split("\n\n"))
        original_write(writer, *args, **kwargs)

    def spy_collect(df):
        plan_nodes.extend(get_physical_plan(df).split("\n\n"))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(df_class, "collect", spy_collect)
    return lambda text: sum(
        ") Scan parquet" in node and text in node for node in plan_nodes
    )


def test_upsert_scans_target_once_to_compare_revisions(
    spark, tmp_path, no_broadcast, scans_of
):
    maintenance.sales_upsert(
        spark, write_dataset_with_one_correction(tmp_path / "in"), str(tmp_path)
    )
    # One scan compares revisions; the other rewrites the file containing the updated order line.
    assert scans_of("/sales/commit=0000000000") == 2
    assert scans_of(f"/delivered_{SALES.name}/") == 1


def test_small_upsert_does_not_shuffle_target(spark, tmp_path, many_partitions):
    header = "SalesOrderNumber,SalesOrderLineNumber,RevisionNumber"
    lines = make_csv_lines(1, SALES.dataset, header, "1,1,2", "799,1,2", "800,1,1")
    table = MergeTable(spark, f"{tmp_path}/sales", ORDER_LINE_KEY)

    def get_unchanged_orders_by_file() -> list:
        unchanged_df = table.read().where(
            ~F.col("sales_order_number").isin(1, 799, 800)
        )
        by_file_df = unchanged_df.groupBy("_metadata.file_name").agg(
            F.collect_list("sales_order_number")
        )
        return sorted(sorted(orders) for _, orders in by_file_df.collect())

    initial_warehouse = write_test_warehouse(tmp_path / "first", map(sale, range(800)))
    maintenance.sales_upsert(spark, initial_warehouse, str(tmp_path))
    initial_layout = get_unchanged_orders_by_file()
    initial_files = set(table.read().inputFiles())
    maintenance.sales_upsert(
        spark, write_test_warehouse(tmp_path / "next", lines=lines), str(tmp_path)
    )
    assert get_unchanged_orders_by_file() == initial_layout
    assert len(initial_files - set(table.read().inputFiles())) == 2
    assert table.read().count() == 801


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_upsert_handles_null_keys_duplicates_and_empty_input(
    spark, tmp_path, settings, many_partitions, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    header = "SalesOrderNumber,SalesOrderLineNumber,RevisionNumber"

    def upsert(
        name: str, sales: list, *csv_rows: str, target: str = "table"
    ) -> list[tuple]:
        warehouse = write_test_warehouse(
            tmp_path / name,
            sales,
            lines=make_csv_lines(1, SALES.dataset, header, *csv_rows),
        )
        merged_df = maintenance.sales_upsert(spark, warehouse, str(tmp_path / target))
        return to_sorted_rows(
            merged_df.select("sales_order_number", "revision_number", "action")
        )

    # Synthetic order lines, one with a null order number.
    sales = [sale(None), sale(1), sale(1), sale(2, revision=None), sale(3)]
    assert upsert("first", sales, ",1,2", "1,1,2", "1,1,2", "2,1,5", "4,1,1") == [
        (None, 1, "kept"),
        (1, 2, "updated"),
        (2, None, "kept"),
        (3, 1, "kept"),
        (4, 1, "inserted"),
    ]
    assert upsert("second", [], "1,1,3", "3,1,2", "4,1,1") == [
        (None, 1, "kept"),
        (1, 3, "updated"),
        (2, None, "kept"),
        (3, 2, "updated"),
        (4, 1, "kept"),
    ]
    assert upsert("nothing", [], target="empty") == []
    assert upsert("one", [], "1,1,1", target="empty") == [(1, 1, "inserted")]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_incoming_version_must_exceed_all_stored_versions(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    stored_df = create_small_df(
        spark, [(1, 1), (1, 3), (2, None), (2, 1), (None, 9)], "k int, v int"
    )
    incoming_df = create_small_df(
        spark, [(1, 2), (2, 2), (3, 1), (None, 1)], "k int, v int"
    )
    newer_df = select_newer_versions(stored_df, incoming_df, ["k"], "v")
    assert newer_df.sort("k").collect() == [(None, 1, None), (2, 2, (1,)), (3, 1, None)]


def test_star_refresh_scans_csv_headers_once(spark, tmp_path, no_broadcast, scans_of):
    # Synthetic files: one with a duplicate key and a null key, one with no header, one with no rows.
    header = "CustomerKey,EnglishOccupation"
    lines = make_csv_lines(
        1, CUSTOMERS.dataset, header, "100,Baker", "", "100,Pilot", ",Clerk"
    )
    lines += make_csv_lines(2, PRODUCTS.dataset, "1,20", first=2)
    lines += make_csv_lines(3, SALES.dataset, "SalesOrderNumber")
    warehouse = write_test_warehouse(
        tmp_path / "in", [sale(1), sale(1), sale(2, customer_key=None)], lines=lines
    )

    result_df = maintenance.star_refresh(spark, warehouse, str(tmp_path))
    assert to_sorted_rows(result_df) == [
        (2020, "Cycles", "West", None, 1, 100, 40),
        (2020, "Cycles", "West", "Pilot", 1, 100, 40),
    ]
    report = to_sorted_rows(SnapshotTable(spark, f"{tmp_path}/merge_report").read())
    assert {(CUSTOMERS.name, 0, 1, 1, 1), (PRODUCTS.name, 0, 0, 4, 1)} < set(report)
    assert scans_of(" EqualTo(line_number,1)") == 1
