"""Read-only data quality audits of the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import concat_matching_names
from salesmart.operators import quality
from salesmart.operators.aggregates import count_copies, profile
from salesmart.operators.frames import (
    cast_decimals_to_double,
    create_small_df,
    union_all,
)
from salesmart.operators.joins import balanced_lookup, lookup, with_measured_size
from salesmart.schema import (
    CUSTOMERS,
    LINE_REVISION_KEY,
    FOREIGN_KEYS,
    PROFILED_MEASURES,
    REQUIRED_COLUMNS,
    SALES_FOREIGN_KEYS,
    STAR_TABLES,
    get_join_keys,
)
from salesmart.sources.warehouse import load_star_schema
from salesmart.star import StarSchema


def key_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every join key column of the star schema."""
    return key_null_report(load_star_schema(spark, data_dir))


def key_null_report(star: StarSchema) -> DataFrame:
    """Return null counts per table and join key column, scanning each table once."""
    return union_all(
        quality.null_counts(star[table], get_join_keys(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in STAR_TABLES
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-null foreign key values that have no matching dimension row.

    Checks all six foreign keys. Returns one row per referencing table, column and orphan value,
    with the number of affected rows.
    """
    star = load_star_schema(spark, data_dir)
    return union_all(
        quality.find_orphan_keys(star[fk.left], star.dimension(fk), fk.left_key).select(
            F.lit(fk.left.name).alias("table_name"),
            F.lit(fk.left_key).alias("column_name"),
            F.col(fk.left_key).alias("key_value"),
            "n_rows",
        )
        for fk in FOREIGN_KEYS
    )


def join_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the row count through the four joins of the wide table to locate any fan-out.

    `preserved` is false for a step that matches duplicate dimension keys. `unmatched_rows` counts
    the step's input rows with a null or orphan key.
    """
    star = load_star_schema(spark, data_dir)
    table_names = create_small_df(
        spark,
        [(fk.left_key, fk.right.name) for fk in SALES_FOREIGN_KEYS],
        "key string, table_name string",
    )
    return lookup(
        quality.audit_join_steps(star.sales, star.sales_dimensions()),
        table_names,
        "key",
    ).select(
        "step", "table_name", "rows_before", "rows_after", "unmatched_rows", "preserved"
    )


def star_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row data quality summary of the wide table.

    Counts the rows before and after the joins, the groups of identical joined rows
    (`duplicate_groups`), their redundant copies (`extra_rows`), and the joined rows with a null
    key or amount.
    """
    star = load_star_schema(spark, data_dir)
    # The line revision key identifies each distinct stored row, so other columns need no comparison.
    sales = star.sales.select(*LINE_REVISION_KEY, *REQUIRED_COLUMNS)
    return quality.join_audit(sales, star.sales_dimensions(), REQUIRED_COLUMNS)


def joined_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the wide sales table, including dimension columns."""
    wide = load_star_schema(spark, data_dir).wide_presence()
    return quality.null_counts(wide, wide.columns)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate groups and redundant rows in each table of the star schema."""
    star = load_star_schema(spark, data_dir)
    return union_all(
        quality.duplicate_summary(star[table]).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in STAR_TABLES
    )


def repeated_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales rows and how much each overstates revenue.

    `extra_sales` is the total amount of the redundant copies. Different revisions of an order line
    are not duplicates.
    """
    sales = load_star_schema(spark, data_dir).sales
    sales_lines = sales.select(
        *LINE_REVISION_KEY, "product_key", "customer_key", "sales_amount"
    )
    duplicates = count_copies(sales_lines).where(F.col("n_copies") > 1)
    extra_sales = (F.col("n_copies") - 1) * F.col("sales_amount")
    return cast_decimals_to_double(duplicates.withColumn("extra_sales", extra_sales))


def repeated_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer keys and the join fan-out they cause.

    `n_versions` counts distinct rows per key: 1 means exact duplicates, more means conflicting
    records. `extra_rows` and `extra_sales` are the rows and revenue added by joining on that key.
    """
    star = load_star_schema(spark, data_dir)
    duplicate_keys = with_measured_size(
        quality.find_duplicate_keys(star[CUSTOMERS], "customer_key")
    )
    affected_sales = balanced_lookup(
        star.sales, duplicate_keys, "customer_key", "left_semi"
    )
    customer_totals = affected_sales.groupBy("customer_key").agg(
        F.count("*").alias("n_sales"), F.sum("sales_amount").alias("total_sales")
    )
    extra_matches = F.col("n_rows") - 1
    return cast_decimals_to_double(
        lookup(duplicate_keys, customer_totals, "customer_key")
        .fillna(0, "n_sales")
        .select(
            "customer_key",
            "n_rows",
            "n_versions",
            "n_sales",
            (extra_matches * F.col("n_sales")).alias("extra_rows"),
            (extra_matches * F.col("total_sales")).alias("extra_sales"),
        )
    )


def incomplete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with a null key or amount so they can be corrected.

    `missing_columns` is a comma-separated list of the null columns.
    """
    sales = load_star_schema(spark, data_dir).sales.select(
        *LINE_REVISION_KEY, *REQUIRED_COLUMNS
    )
    missing_columns = concat_matching_names(
        {column: F.isnull(column) for column in REQUIRED_COLUMNS}
    )
    incomplete = sales.where(quality.any_null(REQUIRED_COLUMNS))
    return cast_decimals_to_double(
        incomplete.withColumn("missing_columns", missing_columns)
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics to sanity-check quantity, price, amount, tax and freight.

    Nulls are ignored per column, and `stddev` is the sample standard deviation.
    """
    return profile(load_star_schema(spark, data_dir).sales.groupBy(), PROFILED_MEASURES)


def sales_amount_outliers(
    spark: SparkSession, data_dir: str, max_deviations: float = 3.0
) -> DataFrame:
    """Find outlier sales amounts by z-score within each product subcategory.

    A sale is an outlier if it is more than `max_deviations` sample standard deviations above or
    below the mean. Subcategories whose amounts are all equal have no outliers.
    """
    subcategory_col = "product_subcategory_key"
    star = load_star_schema(spark, data_dir).having("sales_amount")
    sales = cast_decimals_to_double(
        star.sales_with(subcategory_col, how="inner").select(
            *LINE_REVISION_KEY, "product_key", subcategory_col, "sales_amount"
        )
    )
    subcategory_stats = sales.groupBy(subcategory_col).agg(
        F.avg("sales_amount").alias("mean"),
        F.stddev_samp("sales_amount").alias("stddev"),
        # Floating-point error can give equal amounts a tiny nonzero stddev, so compare min and max.
        (F.min("sales_amount") < F.max("sales_amount")).alias("varies"),
    )
    subcategory_stats = with_measured_size(subcategory_stats.where("varies"))
    z_score = F.try_divide(F.col("sales_amount") - F.col("mean"), "stddev")
    return (
        balanced_lookup(sales, subcategory_stats, subcategory_col, "inner")
        .select(*sales.columns, z_score.alias("z_score"))
        .where(F.abs("z_score") > max_deviations)
    )
