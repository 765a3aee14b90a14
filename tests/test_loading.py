"""Tests for load job output and CSV ingestion. All lines are synthetic; some are malformed."""

import re
from datetime import date

import pytest
from pyspark.sql.types import StructType

from salesmart.operators.quarantine import accepted, quarantined
from salesmart.plans import loading, questions
from salesmart.sources.csv_files import read_csv_lines, read_csv_table
from salesmart.sources.delivery import Delivery, open_delivery
from salesmart.sources.tables import SnapshotTable, TableSet
from tests.compare import get_physical_plan, to_sorted_rows
from tests.made_up import make_csv_lines, write_test_warehouse


def test_csv_scan_stores_valid_rows_and_quarantines_invalid_lines(spark, tmp_path):
    lines = make_csv_lines(
        1,
        "FactInternetSales",
        "SalesAmount,CustomerKey",
        ".75,7",
        "$5,NA",
        "",
        "1",
        "2,NA",
    )
    input_path = write_test_warehouse(tmp_path / "in", lines=lines)
    for _ in range(2):
        loading.csv_scan(spark, input_path, str(tmp_path))
    stored_df = SnapshotTable(spark, f"{tmp_path}/delivered_sales").read()
    assert to_sorted_rows(
        accepted(stored_df).select("line_number", "sales_amount", "customer_key")
    ) == [(2, 0.75, 7)]
    quarantined_df = quarantined(stored_df).select(
        "line_number", "reason", "column_name", "line_text"
    )
    assert to_sorted_rows(quarantined_df) == [
        (3, "bad_value", "sales_amount", "$5,NA"),
        (5, "malformed", None, "1"),
        (6, "bad_value", "customer_key", "2,NA"),
    ]


def test_load_catalog_matches_columns_by_name_and_infers_types(spark, tmp_path):
    lines = make_csv_lines(
        1, "Calls", "CallID,Day,Grade", "1,2025-01-01,1", "2,2025-01-02"
    )
    lines += make_csv_lines(
        2, "Calls", '"Grade","CallID","Note"', '".75","3","NA"', '".75","3","NA"'
    )
    input_path = write_test_warehouse(tmp_path / "in", lines=lines)
    for _ in range(2):
        summary_df = loading.load_catalog(spark, input_path, str(tmp_path))
    assert to_sorted_rows(summary_df) == [("Calls", 2, 4, 3, 1)]

    catalog = TableSet(spark, f"{tmp_path}/catalog")
    calls_df = catalog.read("dataset_Calls")
    assert (
        calls_df.schema.simpleString()
        == "struct<call_i_d:int,grade:double,day:date,note:string>"
    )
    assert to_sorted_rows(calls_df) == [
        (1, 1.0, date(2025, 1, 1), None),
        *[(3, 0.75, None, "NA")] * 2,
    ]
    malformed_df = catalog.read("malformed_lines").select(
        "file_id", "line_number", "line_text"
    )
    assert to_sorted_rows(malformed_df) == [(1, 3, "2,2025-01-02")]


def test_load_catalog_preserves_all_lines_and_values(spark, awkward_shop, tmp_path):
    summary = loading.load_catalog(spark, awkward_shop, str(tmp_path)).collect()
    catalog = TableSet(spark, f"{tmp_path}/catalog")
    assert catalog.read("malformed_lines").count() == sum(
        row.n_malformed for row in summary
    )
    tables = {}
    for row in summary:
        if row.n_columns:
            tables[row.dataset_name] = catalog.read(
                f"dataset_{row.dataset_name}"
            ).toArrow()
            assert tables[row.dataset_name].shape == (row.n_rows, row.n_columns)
    for column in loading.schema_report(spark, awkward_shop).collect():
        assert (
            len(tables[column.dataset_name][column.column_name].drop_null())
            == column.n_values
        )


def test_delivery_with_multiple_datasets_is_scanned_once(spark, tmp_path, monkeypatch):
    lines = [
        line for n in range(5) for line in make_csv_lines(n, f"Set{n}", "Key", "1", "2")
    ]
    lines_df = open_delivery(spark, write_test_warehouse(tmp_path, lines=lines)).lines
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    instrumented_delivery = Delivery(lines_df.mapInArrow(count_rows, lines_df.schema))
    monkeypatch.setattr(loading, "open_delivery", lambda *_: instrumented_delivery)
    assert loading.load_catalog(spark, str(tmp_path)).count() == 5
    assert n_read.value == len(lines)
    dataset_df = Delivery(lines_df).by_dataset().only("Set1").lines
    assert re.search(
        r"PartitionFilters: \[.*dataset_hash#\w+ = ", get_physical_plan(dataset_df)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "2000")
    raw_lines = [
        "Key,Text",
        *(f"{n},{'x' * (n % 30)}" if n % 50 else "" for n in range(1000)),
    ]
    (tmp_path / "Parts").mkdir()
    (tmp_path / "Parts" / "a.csv").write_text("\ufeff" + "\r\n".join(raw_lines))
    (tmp_path / "Parts" / "b.csv").write_text("Text,Key\ny,1\n")
    (tmp_path / "Single.csv").write_text("Key\n")
    (tmp_path / "notes.txt").write_text("no dataset")

    lines = (
        read_csv_lines(spark, str(tmp_path)).orderBy("file_id", "line_number").collect()
    )
    assert [
        (line.dataset_name, line.line_number, line.line_text) for line in lines
    ] == [
        *(("Parts", number, text) for number, text in enumerate(raw_lines, start=1)),
        ("Parts", 1, "Text,Key"),
        ("Parts", 2, "y,1"),
        ("Single", 1, "Key"),
    ]
    assert to_sorted_rows(loading.load_catalog(spark, str(tmp_path))) == [
        ("Parts", 2, 2, 981, 0),
        ("Single", 1, 1, 0, 0),
    ]


def test_read_csv_table_supports_inferred_and_explicit_schemas(spark, tmp_path):
    path = tmp_path / "Targets.csv"
    path.write_text(
        '"RowID",Share,Region,DateKey\n"1",.75,NA,31/01/2025\n"",1,"A, ""B""",\n'
    )
    inferred_df = read_csv_table(spark, str(path))
    assert inferred_df.columns == ["row_i_d", "share", "region", "date_key"]
    assert inferred_df.collect() == [
        (1, 0.75, "NA", "31/01/2025"),
        (None, 1.0, 'A, "B"', None),
    ]

    schema = StructType.fromDDL(
        "RowID bigint, Share double, Region string, DateKey date"
    )
    explicit_df = read_csv_table(
        spark, str(path), schema, keep_acronyms=True, dateFormat="dd/MM/yyyy"
    )
    assert explicit_df.select("row_id", "date_key").first() == (1, date(2025, 1, 31))


def test_reports_run_on_csv_directory(spark, tmp_path):
    (tmp_path / "FactInternetSales.csv").write_text(
        "SalesOrderNumber,ProductKey,SalesAmount,TotalProductCost\nA1,1,0.1,0\nA2,1,0.2,0.1\n"
    )
    (tmp_path / "DimProduct.csv").write_text(
        'ProductKey,EnglishProductName\n1,"Tent, Duo"\n'
    )
    assert questions.top_products(spark, str(tmp_path)).collect() == [
        (1, "Tent, Duo", 0.3, 0.2)
    ]
    with pytest.raises(FileNotFoundError, match="DimProduct(Subc|C)ategory.csv"):
        questions.category_performance(spark, str(tmp_path))
