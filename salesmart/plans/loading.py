"""Ingestion and pre-load validation of CSV deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions.csv_fields import INFERRED_TYPES
from salesmart.operators.frames import (
    cast_decimals_to_double,
    materialize,
    create_small_df,
    union_all,
)
from salesmart.operators.joins import lookup
from salesmart.operators.quarantine import OUTCOME_PARTITION_COLUMNS, accepted
from salesmart.schema import (
    FOREIGN_KEYS,
    SALES,
    SALES_KEYS,
    SALES_FOREIGN_KEYS,
    STAR_TABLES,
    TableSpec,
    get_join_keys,
)
from salesmart.sources.delivery import (
    FILE_KEY,
    Delivery,
    delivered_columns,
    open_delivery,
)
from salesmart.sources.files import resolve_output_folder
from salesmart.sources.tables import SnapshotTable, TableSet
from salesmart.sources.warehouse import load_star_schema

# Exceeding this many column names indicates that data lines were parsed as headers.
MAX_CATALOG_COLUMNS = 100_000


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a delivery's sales files using the sales table schema.

    Writes every data line to `delivered_sales`, either accepted or quarantined with its reason and
    raw text. Returns the accepted rows with their file ID and line number, including duplicates.
    """
    table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, 'csv_scan', output_dir)}/delivered_sales"
    )
    lines = table.replace(
        open_delivery(spark, data_dir).parse(SALES), OUTCOME_PARTITION_COLUMNS
    )
    return cast_decimals_to_double(
        accepted(lines).select("file_id", "line_number", *delivered_columns(SALES))
    )


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a delivery's invalid lines to `rejected_lines` as a report for the sender.

    `reason` is 'malformed', or 'bad_value' with the leftmost invalid column in `column_name`. Only
    star schema datasets are validated, because the others have no declared types.
    """
    delivery = open_delivery(spark, data_dir)
    columns = [
        "file_id",
        "line_number",
        "dataset_name",
        "reason",
        "column_name",
        "line_text",
    ]
    rejected = delivery.rejects(STAR_TABLES).select(*columns)
    output = resolve_output_folder(spark, "csv_rejects", output_dir)
    return SnapshotTable(spark, f"{output}/rejected_lines").replace(rejected)


def load_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each delivered dataset, declared or not, into a table with an inferred schema.

    The `catalog` table set contains `dataset_<name>` for each dataset, `malformed_lines` and
    `line_account`. Returns `line_account`.
    """
    delivery = open_delivery(spark, data_dir).by_dataset()
    profile = materialize(delivery.field_profile())
    schemas = _build_schemas(delivery.inferred_columns(profile))
    tables = {
        f"dataset_{name}": delivery.read(name, schema)
        for name, schema in schemas.items()
    }
    tables["malformed_lines"] = delivery.malformed_lines()
    tables["line_account"] = _count_files_and_lines(delivery, profile, schemas)
    catalog = TableSet(
        spark, f"{resolve_output_folder(spark, 'load_catalog', output_dir)}/catalog"
    )
    return catalog.replace(tables)["line_account"]


def _build_schemas(columns: DataFrame) -> dict[str, StructType]:
    rows = columns.orderBy("ordinal", "column_name").take(MAX_CATALOG_COLUMNS + 1)
    if len(rows) > MAX_CATALOG_COLUMNS:
        raise ValueError(
            f"the headers name more than {MAX_CATALOG_COLUMNS} different columns"
        )
    schemas: dict[str, StructType] = {}
    for row in rows:
        schema = schemas.setdefault(row.dataset_name, StructType())
        schema.add(row.column_name, INFERRED_TYPES[row.data_type])
    return schemas


def _count_files_and_lines(
    delivery: Delivery, profile: DataFrame, schemas: dict[str, StructType]
) -> DataFrame:
    """Count files and lines per dataset, using the profile to avoid rescanning the raw text."""
    counts_by_width = profile.where(F.coalesce("position", F.lit(0)) == 0)
    headers = delivery.headers().select(*FILE_KEY, F.col("width").alias("header_width"))
    all_files = delivery.lines.select(*FILE_KEY).distinct()
    file_stats = lookup(
        lookup(all_files, headers, FILE_KEY), counts_by_width, FILE_KEY
    ).fillna(0, "n_lines")
    n_rows = F.sum(
        F.when(F.col("width") == F.col("header_width"), F.col("n_lines")).otherwise(0)
    )
    counts = file_stats.groupBy("dataset_name").agg(
        F.count_distinct("file_id").alias("n_files"),
        n_rows.alias("n_rows"),
        (F.sum("n_lines") - n_rows).alias("n_malformed"),
    )
    column_counts = create_small_df(
        profile.sparkSession,
        [(name, len(schema)) for name, schema in schemas.items()],
        "dataset_name string, n_columns int",
    )
    return (
        lookup(counts, column_counts, "dataset_name")
        .fillna(0, "n_columns")
        .select("dataset_name", "n_files", "n_columns", "n_rows", "n_malformed")
    )


def snake_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the delivered column names map to snake case.

    `collides` is true if another name in the same dataset maps to the same snake-case name, in
    which case a load would treat both as one column.
    """
    column_key = ["dataset_name", "column_name"]
    name_mappings = (
        open_delivery(spark, data_dir)
        .header_columns()
        .groupBy(*column_key, "original_name")
        .agg(F.count_distinct("file_id").alias("n_files"))
    )
    collisions = name_mappings.groupBy(*column_key).agg(
        (F.count("*") > 1).alias("collides")
    )
    return lookup(name_mappings, collisions, column_key).select(
        "dataset_name", "original_name", "column_name", "n_files", "collides"
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of every delivered dataset, with types inferred from all their values."""
    return open_delivery(spark, data_dir).inferred_columns()


def key_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files with a missing or misnamed join key column before they load with null keys."""
    return key_presence_report(open_delivery(spark, data_dir))


def key_presence_report(delivery: Delivery) -> DataFrame:
    """Return one row per star schema file and join key, with a presence flag and line count."""
    delivery = _select_star_datasets(delivery)
    expected_keys = create_small_df(
        delivery.lines.sparkSession,
        [(table.dataset, key) for table in STAR_TABLES for key in get_join_keys(table)],
        "dataset_name string, column_name string",
    )
    is_present = F.coalesce(
        F.array_contains("columns", F.col("column_name")), F.lit(False)
    )
    return (
        lookup(delivery.files(), delivery.headers(), FILE_KEY)
        .join(expected_keys, "dataset_name")
        .select(
            "dataset_name",
            "file_id",
            "column_name",
            is_present.alias("present"),
            "n_lines",
        )
    )


def key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect join keys whose inferred types differ between the two datasets."""
    keys = sorted({key for table in STAR_TABLES for key in get_join_keys(table)})
    return key_type_report(
        _select_star_datasets(open_delivery(spark, data_dir)).inferred_types(keys)
    )


def key_type_report(types: DataFrame) -> DataFrame:
    """Return one row per foreign key, comparing the inferred `data_type` on both sides.

    Non-numeric keys are treated as strings, and missing keys have a null type.
    """
    inferred_type = F.col("data_type")
    key_type = F.when(
        inferred_type.isin("int", "bigint", "double"), inferred_type
    ).otherwise("string")

    def get_key_type(table: TableSpec, key: str) -> Column:
        is_key = (F.col("dataset_name") == table.dataset) & (
            F.col("column_name") == key
        )
        return F.max(F.when(is_key, key_type))

    type_pairs = [
        F.struct(
            F.lit(fk.left.dataset).alias("left_dataset"),
            F.lit(fk.right.dataset).alias("right_dataset"),
            get_key_type(fk.left, fk.left_key).alias("left_type"),
            get_key_type(fk.right, fk.right_key).alias("right_type"),
        )
        for fk in FOREIGN_KEYS
    ]
    same_type = F.coalesce(F.col("left_type") == F.col("right_type"), F.lit(False))
    return (
        types.agg(F.array(*type_pairs).alias("links"))
        .select(F.inline("links"))
        .withColumn("same_type", same_type)
    )


def delivery_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the delivered sales that would still be orphaned after the merge.

    Returns one row per key column and orphan value, with its line and file counts. Rejected sales
    and dimension lines are ignored, and no table is modified.
    """
    star = load_star_schema(spark, data_dir)
    datasets = [SALES.dataset, *(fk.right.dataset for fk in SALES_FOREIGN_KEYS)]
    delivery = open_delivery(spark, data_dir).only(*datasets).by_dataset()
    join_keys = ["column_name", "key_value"]
    dimension_keys = union_all(
        dimension.select(F.lit(fk.left_key), fk.right_key).toDF(*join_keys)
        for fk in SALES_FOREIGN_KEYS
        for dimension in (star[fk.right], accepted(delivery.parse(fk.right)))
    )
    referenced_keys = (
        accepted(delivery.parse(SALES))
        .unpivot("file_id", list(SALES_KEYS), *join_keys)
        .dropna(subset="key_value")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_rows"), F.count_distinct("file_id").alias("n_files"))
    )
    return lookup(referenced_keys, dimension_keys.distinct(), join_keys, "left_anti")


def _select_star_datasets(delivery: Delivery) -> Delivery:
    return delivery.only(*(table.dataset for table in STAR_TABLES))
