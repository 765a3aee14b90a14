"""Cleaning, upsert and refresh jobs for stored tables. All are safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import concat_matching_names
from salesmart.operators.aggregates import (
    count_copies,
    count_rows,
    max_row_per_key,
    min_row_per_key,
    totals,
)
from salesmart.operators.frames import cast_decimals_to_double, materialize, union_all
from salesmart.operators.joins import HotKeys, balanced_lookup, lookup
from salesmart.operators.merge import select_newer_versions
from salesmart.operators.quality import count_matches, match_count
from salesmart.operators.quarantine import (
    OUTCOME_PARTITION_COLUMNS,
    OUTCOME,
    accepted,
    is_accepted,
    outcome,
    quarantined,
)
from salesmart.schema import (
    CATEGORY_NAME,
    CUSTOMERS,
    LINE_REVISION_KEY,
    OCCUPATION,
    ORDER_LINE_KEY,
    SALES,
    SALES_KEYS,
    STAR_TABLES,
    TERRITORY_GROUP,
    TableSpec,
    get_merge_keys,
)
from salesmart.session import map_concurrently
from salesmart.sources.delivery import (
    ARRIVAL_ORDER,
    Delivery,
    delivered_columns,
    open_delivery,
)
from salesmart.sources.files import resolve_output_folder
from salesmart.sources.tables import (
    STORED_IN,
    MergeTable,
    SnapshotTable,
    TableSet,
    cluster_by_keys,
    source_file_checksum,
)
from salesmart.sources.warehouse import load_star_schema
from salesmart.star import REVENUE_AND_PROFIT, StarSchema, revenue_and_profit

MONTHLY_SUMMARY_KEYS = ("calendar_year", "month_number", CATEGORY_NAME)


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate sales to the latest revision of each order line and quarantine invalid lines.

    Writes valid and invalid lines to `current_sales`, distinguished by `outcome`, and returns the
    valid ones. `row_account` reconciles the input and output row counts.
    """
    star = load_star_schema(spark, data_dir)
    output = resolve_output_folder(spark, "clean_sales", output_dir)
    table = SnapshotTable(spark, f"{output}/current_sales")
    validated = table.replace(
        validate_latest_revisions(star), OUTCOME_PARTITION_COLUMNS
    )
    SnapshotTable(spark, f"{output}/row_account").replace(
        _reconcile_row_counts(star.sales, validated)
    )
    return cast_decimals_to_double(
        accepted(validated).drop("order_date", "loaded_at", "failed_checks")
    )


def validate_latest_revisions(star: StarSchema) -> DataFrame:
    """Return the highest revision of each order line with its `failed_checks` and `outcome`.

    A line is valid if it has a sales amount and all four foreign keys exist in their dimensions.
    There is no fallback to an earlier revision.
    """
    current_sales = star.current().sales
    failure_conditions = {"missing_sales_amount": F.isnull("sales_amount")}
    for key in SALES_KEYS:
        failure_conditions[f"missing_{key}"] = F.isnull(key)
        failure_conditions[f"unknown_{key}"] = (
            F.isnotnull(key) & match_count(key).isNull()
        )
    return (
        count_matches(current_sales, star.sales_dimensions(), probe=star.sales)
        .select(
            *current_sales.columns,
            concat_matching_names(failure_conditions).alias("failed_checks"),
        )
        .select("*", outcome(F.col("failed_checks") == ""))
    )


def _reconcile_row_counts(sales: DataFrame, validated: DataFrame) -> DataFrame:
    revisions = count_copies(sales.select(*LINE_REVISION_KEY)).select("n_copies")
    combined = revisions.unionByName(
        validated.select(OUTCOME), allowMissingColumns=True
    )
    n_input = F.coalesce(F.sum("n_copies"), F.lit(0))
    return combined.agg(
        n_input.alias("n_input"),
        F.count_if(is_accepted()).alias("n_kept"),
        F.count_if(~is_accepted()).alias("n_quarantined"),
        (F.count("n_copies") - F.count(OUTCOME)).alias("n_superseded"),
        (n_input - F.count("n_copies")).alias("n_copies"),
    )


def sales_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery into the `sales` table, which has one row per order line.

    The first run initializes the table with the highest revision of each order line in the star
    schema. Delivered lines are deduplicated by highest revision, with ties broken by earliest
    arrival. A stored row is updated only by a strictly higher revision. `action` records this
    merge's effect on each row.
    """
    output = resolve_output_folder(spark, "sales_upsert", output_dir)
    table = MergeTable(spark, f"{output}/sales", ORDER_LINE_KEY)
    target = table.ensure(
        lambda: _range_partition_current_sales(load_star_schema(spark, data_dir))
    )
    lines = _stage_dataset(open_delivery(spark, data_dir), SALES, output)
    return cast_decimals_to_double(
        _merge_changes(table, _build_sales_changes(target, lines)).drop("loaded_at")
    )


def customer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery into the `customers` table.

    The first run initializes the table from the customer dimension. The last delivered line for a
    key replaces all rows with that key. Other rows are unchanged, including those with duplicate
    or null keys. `action` records this merge's effect on each row.
    """
    output = resolve_output_folder(spark, "customer_upsert", output_dir)
    key = get_merge_keys(CUSTOMERS)
    table = MergeTable(spark, f"{output}/customers", key, keys_repeat=True)
    target = table.start_with(lambda: load_star_schema(spark, data_dir)[CUSTOMERS])
    lines = _stage_dataset(open_delivery(spark, data_dir), CUSTOMERS, output)
    return _merge_changes(table, _build_dimension_changes(target, lines, key))


def star_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a delivery into all seven tables of the stored `star`, and publish them as one version.

    The first run initializes the tables from `data_dir`, with one row per order line. Sales are
    merged as in `sales_upsert`, and every dimension as in `customer_upsert`. `merge_report` counts
    each table's inserted, updated and unchanged rows, and its quarantined lines.

    Returns the refreshed row count, revenue and profit per year, category, territory group and
    occupation. Duplicate customer keys fan out, so a sale counts once per matching customer row.
    """
    output = resolve_output_folder(spark, "star_refresh", output_dir)
    merge_keys = {table.name: get_merge_keys(table) for table in STAR_TABLES}
    tables = TableSet(spark, f"{output}/star")
    if not tables.exists():
        initial_star = load_star_schema(spark, data_dir)
        dimensions = {
            t.name: cluster_by_keys(initial_star[t], merge_keys[t.name])
            for t in STAR_TABLES
            if t != SALES
        }
        tables.replace(
            {SALES.name: _range_partition_current_sales(initial_star), **dimensions}
        )
    delivery = (
        open_delivery(spark, data_dir)
        .only(*(t.dataset for t in STAR_TABLES))
        .by_dataset()
    )
    # Load the headers up front so the concurrent per-table jobs don't each scan all the lines.
    delivery.headers()

    def prepare_changes(table: TableSpec) -> tuple[DataFrame, DataFrame]:
        target = tables.read(table.name)
        lines = _stage_dataset(delivery, table, output)
        if table == SALES:
            return lines, materialize(_build_sales_changes(target, lines))
        return lines, materialize(
            _build_dimension_changes(target, lines, merge_keys[table.name])
        )

    prepared = dict(
        zip(merge_keys, map_concurrently(spark, prepare_changes, STAR_TABLES))
    )
    changes = {name: df for name, (_, df) in prepared.items()}
    merged = tables.merge(changes, merge_keys, unique=[SALES.name])
    report = union_all(
        _compute_merge_metrics(name, *prepared[name], merged[name])
        for name in merge_keys
    )
    SnapshotTable(spark, f"{output}/merge_report").replace(report)
    return cast_decimals_to_double(
        _segment_totals(StarSchema(lambda table: merged[table.name]))
    )


def _range_partition_current_sales(star: StarSchema) -> DataFrame:
    """Deduplicate and range-partition sales, in one shuffle unless the order number is skewed."""
    if HotKeys(star.sales).salts(ORDER_LINE_KEY[0]):
        return cluster_by_keys(star.current().sales, ORDER_LINE_KEY)
    return (
        star.with_sales(star.sales.repartitionByRange(*ORDER_LINE_KEY)).current().sales
    )


def _compute_merge_metrics(
    table_name: str, lines: DataFrame, changes: DataFrame, merged: DataFrame
) -> DataFrame:
    def count_action(action: str) -> Column:
        return F.count_if(F.col("action") == action)

    rejected = quarantined(lines).select(F.lit("rejected").alias("action"))
    stored = merged.select(F.lit("stored").alias("action"))
    return union_all([changes.select("action"), rejected, stored]).agg(
        F.lit(table_name).alias("table_name"),
        count_action("inserted").alias("n_inserted"),
        count_action("updated").alias("n_updated"),
        (
            count_action("stored") - count_action("inserted") - count_action("updated")
        ).alias("n_kept"),
        count_action("rejected").alias("n_rejected"),
    )


def _segment_totals(star: StarSchema) -> DataFrame:
    group_keys = ["calendar_year", CATEGORY_NAME, TERRITORY_GROUP]
    measures = {"n_rows": F.lit(1), **revenue_and_profit()}
    # Pre-aggregating by customer and these keys would add a shuffle and eliminate few rows.
    sales = star.sales_with(*group_keys).withColumns(measures)
    with_occupation = star.attach_customers(
        sales, OCCUPATION, measures=list(measures), single_sales=True
    )
    return totals(with_occupation, [*group_keys, OCCUPATION], list(measures))


def _stage_dataset(delivery: Delivery, table: TableSpec, output: str) -> DataFrame:
    """Stage a dataset's lines partitioned by outcome, quarantining those with a missing key."""
    required_keys = LINE_REVISION_KEY if table == SALES else get_merge_keys(table)
    parsed = delivery.parse(table, required_keys)
    staging_table = SnapshotTable(
        parsed.sparkSession, f"{output}/delivered_{table.name}"
    )
    return staging_table.replace(parsed, OUTCOME_PARTITION_COLUMNS).select(
        *ARRIVAL_ORDER, *delivered_columns(table), OUTCOME
    )


def _build_sales_changes(target: DataFrame, lines: DataFrame) -> DataFrame:
    precedence = [-F.col("revision_number").cast("bigint"), *ARRIVAL_ORDER]
    deduplicated = min_row_per_key(accepted(lines), ORDER_LINE_KEY, precedence)
    target_revisions = target.select(*LINE_REVISION_KEY, source_file_checksum())
    newer_revisions = select_newer_versions(
        target_revisions, deduplicated, ORDER_LINE_KEY, "revision_number"
    )
    changes = newer_revisions.withColumnRenamed("delivered_at", "loaded_at")
    return changes.select(
        *target.columns,
        _upsert_action(F.isnotnull("replaced")),
        f"replaced.{STORED_IN}",
    )


def _build_dimension_changes(
    target: DataFrame, lines: DataFrame, key: Sequence[str]
) -> DataFrame:
    deduplicated = max_row_per_key(accepted(lines), key, ARRIVAL_ORDER)
    matched_keys = balanced_lookup(
        target.select(*key), deduplicated.select(*key), key, "left_semi"
    )
    changes = lookup(deduplicated, count_rows(matched_keys, key, "n_stored"), key)
    return changes.select(*target.columns, _upsert_action(F.isnotnull("n_stored")))


def _upsert_action(is_matched: Column) -> Column:
    return F.when(is_matched, "updated").otherwise("inserted").alias("action")


def _merge_changes(table: MergeTable, changes: DataFrame) -> DataFrame:
    merged = table.merge(materialize(changes), ["action"])
    return merged.withColumn("action", F.coalesce("action", F.lit("kept")))


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the `monthly_summary` of revenue and profit per month and category.

    Each load year is one batch. New batches are applied oldest first, and their late-arriving rows
    update earlier months. Alongside `summary`, `batch_totals` stores each batch's partial
    aggregates and row count. A batch's aggregates are recomputed and replaced only if its row
    count has changed, as happens while the year is still in progress.
    """
    star = load_star_schema(spark, data_dir)
    output = resolve_output_folder(spark, "monthly_summary_refresh", output_dir)
    tables = TableSet(spark, f"{output}/monthly_summary")
    applied_row_counts = applied_batches(tables)
    for year, n_rows in sorted(count_rows(star.sales, [F.year("loaded_at")]).collect()):
        if applied_row_counts.get(year) != n_rows:
            batch_totals = monthly_totals(star.where(_is_loaded_in_year(year)))
            _apply_batch(
                tables,
                year,
                batch_totals.withColumn("batch_rows", F.lit(n_rows).cast("long")),
            )
    return cast_decimals_to_double(
        tables.read("summary") if tables.exists() else monthly_totals(star)
    )


def applied_batches(monthly_summary: TableSet) -> dict[int, int]:
    """Return the row count for each load year already applied to the stored summary."""
    if not monthly_summary.exists():
        return {}
    batches = monthly_summary.read("batch_totals").select("load_year", "batch_rows")
    return dict(batches.distinct().collect())


def _apply_batch(tables: TableSet, year: int, batch_totals: DataFrame) -> None:
    all_batches = batch_totals.withColumn("load_year", F.lit(year))
    if tables.exists():
        all_batches = all_batches.unionByName(
            tables.read("batch_totals").where(F.col("load_year") != year)
        )
    with tables.writer() as write:
        stored = write("batch_totals", all_batches)
        write(
            "summary",
            totals(stored, MONTHLY_SUMMARY_KEYS, ["n_rows", *REVENUE_AND_PROFIT]),
        )


def monthly_totals(star: StarSchema) -> DataFrame:
    """Aggregate row count, revenue and profit by order month and category (null if unknown)."""
    measures = {"n_rows": F.lit(1), **revenue_and_profit()}
    return totals(
        star.sales_with(*MONTHLY_SUMMARY_KEYS), MONTHLY_SUMMARY_KEYS, measures
    )


def _is_loaded_in_year(year: int) -> Column:
    # Unlike year(loaded_at), a range predicate is pushed down to skip other years' row groups.
    start, end = (
        F.lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1)
    )
    return (F.col("loaded_at") >= start) & (F.col("loaded_at") < end)
