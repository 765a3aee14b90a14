"""Parse a delivery of CSV files line by line so that every line can be accounted for.

Line 1 of a file is its header, and empty lines are skipped. A data line is malformed if its quoting
is invalid, its file has no readable header, or its field count differs from the header's.
Fields are resolved by the snake-case name in their own file's header, never by position. If a
header has duplicate names, the first occurrence is used.

Lines are joined to their header, so a whole file never has to be processed in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions import csv_fields
from salesmart.functions.text import snake_case
from salesmart.operators.aggregates import aggregate_per_column
from salesmart.operators.frames import materialize, repartition_to_cores
from salesmart.operators.joins import balanced_lookup, lookup, with_measured_size
from salesmart.operators.quality import any_null
from salesmart.operators.quarantine import outcome
from salesmart.schema import TableSpec
from salesmart.sources import files
from salesmart.sources.csv_files import read_csv_lines

LINES_TABLE = "extract_lines"
LINES_SCHEMA = (
    "file_id bigint, line_number bigint, dataset_name string, delivered_at timestamp_ntz, "
    "line_text string"
)
FILE_KEY = ("file_id", "dataset_name")
# The order in which lines were delivered.
ARRIVAL_ORDER = ("delivered_at", "file_id", "line_number")

# Dataset names come from the data, so partition folders use their hashes instead.
_PARTITION_COL = "dataset_hash"
_IS_HEADER = "line_number = 1 AND line_text != ''"
_IS_DATA = "line_number != 1 AND line_text != ''"


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """The delivery in `<folder>/extract_lines.parquet`, or else in the CSV files of the folder."""
    path = f"{folder}/{LINES_TABLE}.parquet"
    if files.exists(spark, path):
        return Delivery(spark.read.schema(LINES_SCHEMA).parquet(path))
    return Delivery(read_csv_lines(spark, folder))


def delivered_columns(table: TableSpec) -> list[str]:
    """Return the columns sent by the source system. `loaded_at` is added during ingestion."""
    return [column for column in table.columns if column != "loaded_at"]


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", csv_fields.split_fields("line_text"))


def _field(index: int) -> str:
    """Return the SQL expression for the `index`-th column requested from `Delivery._split`."""
    return f"get(fields, positions[{index}])"


def _common_type_mask(field: str) -> Column:
    return F.bit_and(csv_fields.compatible_type_mask(field))


def _evaluate_once(*columns: Column) -> Column:
    # Predicate pushdown inlines projected expressions into the filter, which would parse each
    # line repeatedly. Spark does not push a filter on a generator's output below the generator.
    return F.inline(F.array(F.struct(*columns)))


class Delivery:
    """CSV files from multiple datasets, represented as one `LINES_SCHEMA` row per line."""

    def __init__(
        self, lines: DataFrame, find_headers: Callable[[], DataFrame] | None = None
    ):
        self._stored = lines
        self.lines = lines.drop(_PARTITION_COL)
        # Finding the header lines requires a scan, so the result is cached and shared by subsets.
        self._header_lines = find_headers or cache(
            lambda: with_measured_size(self.lines.where(_IS_HEADER))
        )

    def only(self, *datasets: str) -> Delivery:
        """Return a delivery filtered to the given datasets."""
        dataset_filter = F.col("dataset_name").isin(*datasets)
        lines = self._stored.where(dataset_filter)
        if _PARTITION_COL in lines.columns:
            lines = lines.where(
                F.col(_PARTITION_COL).isin(
                    [F.xxhash64(F.lit(name)) for name in datasets]
                )
            )
        return Delivery(lines, lambda: self._header_lines().where(dataset_filter))

    def by_dataset(self) -> Delivery:
        """Materialize the lines in one scan, partitioned by dataset to enable partition pruning."""
        hashed_df = self.lines.withColumn(_PARTITION_COL, F.xxhash64("dataset_name"))
        return Delivery(materialize(hashed_df, [_PARTITION_COL]))

    def files(self) -> DataFrame:
        """Return one row per file, with its data line count as `n_lines`."""
        return self.lines.groupBy(*FILE_KEY).agg(
            F.count_if(F.expr(_IS_DATA)).alias("n_lines")
        )

    def headers(self) -> DataFrame:
        """Return one row per header with its `width`, original `names` and snake-case `columns`."""
        names = csv_fields.split_header("line_text").alias("names")
        headers_df = self._header_lines().select(*FILE_KEY, _evaluate_once(names))
        return headers_df.withColumns(
            {
                "width": F.array_size("names"),
                "columns": F.transform("names", snake_case),
            }
        )

    def header_columns(self) -> DataFrame:
        """Return one row per non-empty header name, with its zero-based `position`."""
        exploded_columns = F.posexplode_outer("columns").alias(
            "position", "column_name"
        )
        return (
            self.headers()
            .select("*", exploded_columns)
            .where(F.col("column_name").isNotNull())
            .select(
                *FILE_KEY,
                "width",
                "position",
                "column_name",
                F.get("names", "position").alias("original_name"),
            )
        )

    def field_profile(self) -> DataFrame:
        """Profile the data lines by file, `width` (field count) and field `position`.

        Returns `n_lines`, `n_values` and a bitmask of the `types` compatible with all values. Lines
        with invalid quoting have a null width and position. No header join is needed, so raw lines
        are not shuffled.
        """
        fields_df = _with_fields(self._data_lines()).select(
            *FILE_KEY,
            F.array_size("fields").alias("width"),
            F.posexplode_outer("fields").alias("position", "field"),
        )
        return fields_df.groupBy(*FILE_KEY, "width", "position").agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("field") != "").alias("n_values"),
            _common_type_mask("field").alias("types"),
        )

    def inferred_columns(self, profile: DataFrame | None = None) -> DataFrame:
        """Return the `ordinal`, narrowest `data_type` and `n_values` per dataset and column.

        Inference uses every well-formed line. Pass a materialized `field_profile` to skip the scan.
        """
        profile = self.field_profile() if profile is None else profile
        first_positions = (
            self.header_columns()
            .groupBy(*FILE_KEY, "width", "column_name")
            .agg(F.min("position").alias("position"))
        )
        return (
            lookup(first_positions, profile, [*FILE_KEY, "width", "position"])
            .groupBy("dataset_name", "column_name")
            .agg(
                (F.min("position") + 1).alias("ordinal"),
                csv_fields.narrowest_type(F.bit_and("types")).alias("data_type"),
                F.coalesce(F.sum("n_values"), F.lit(0)).alias("n_values"),
            )
        )

    def inferred_types(self, columns: Sequence[str]) -> DataFrame:
        """Infer the `data_type` of `columns` in each dataset that has them, skipping other fields."""
        aggregations = {
            name: {"types": _common_type_mask(_field(i))}
            for i, name in enumerate(columns)
        }
        well_formed_df = self._split(columns).where("well_formed")
        type_masks = aggregate_per_column(
            well_formed_df.groupBy("dataset_name"), aggregations
        )
        join_keys = ["dataset_name", "column_name"]
        columns_df = (
            self.header_columns()
            .where(F.col("column_name").isin(*columns))
            .select(*join_keys)
        )
        return lookup(columns_df.distinct(), type_masks, join_keys).select(
            *join_keys, csv_fields.narrowest_type(F.col("types")).alias("data_type")
        )

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines in their raw form."""
        return self._split([]).where(~F.col("well_formed")).select(*self.lines.columns)

    def read(self, dataset: str, schema: StructType) -> DataFrame:
        """Read a dataset's well-formed lines using a schema that was inferred from them."""
        lines = self.only(dataset)._split(schema.names).where("well_formed")
        typed_columns = [
            csv_fields.cast_inferred_field(_field(index), field.dataType).alias(
                field.name
            )
            for index, field in enumerate(schema)
        ]
        return lines.select(*typed_columns)

    def parse(
        self, table: TableSpec, required_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Parse every data line of a table's dataset using the table's declared schema.

        Missing columns are null and unknown ones are ignored. A line's `outcome` is 'quarantined'
        with the `reason` 'malformed', 'bad_value', or 'missing_key' (a null in `required_columns`).
        Quarantined lines retain their `line_text`, and `column_name` identifies the leftmost
        invalid value.
        """
        columns = delivered_columns(table)
        raw_fields = {}
        parsed_values = {}
        error_positions = []
        for index, name in enumerate(columns):
            field = f"{name}_field"
            raw_fields[field] = F.expr(_field(index))
            parsed_values[name] = csv_fields.parse_field(
                field, table.schema[name].dataType
            )
            error_positions.append(
                F.expr(
                    f"if({name} IS NULL AND {field} != '', positions[{index}], NULL)"
                )
            )
        first_error_index = (
            F.array_position("positions", F.least(*error_positions)).cast("int") - 1
        )
        invalid_column = F.when(
            F.col("well_formed"), F.get(F.lit(columns), first_error_index)
        )
        reason = (
            F.when(~F.col("well_formed"), "malformed")
            .when(F.isnotnull("column_name"), "bad_value")
            .when(any_null(required_columns), "missing_key")
        )
        return (
            self.only(table.dataset)
            ._split(columns)
            .withColumns(raw_fields)
            .withColumns(parsed_values)
            .withColumn("column_name", invalid_column)
            .select("*", _evaluate_once(reason.alias("reason")))
            .select(
                *ARRIVAL_ORDER,
                "dataset_name",
                *columns,
                "reason",
                "column_name",
                F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
                outcome(F.isnull("reason")),
            )
        )

    def rejects(self, tables: Sequence[TableSpec]) -> DataFrame:
        """Return the lines that `parse` quarantines for any of `tables`, using a single scan."""
        declared_types = {
            f"{table.dataset}.{name}": table.schema[name].dataType
            for table in tables
            for name in delivered_columns(table)
        }
        distinct_types = list(dict.fromkeys(declared_types.values()))
        entries = ", ".join(
            f"'{name}', {distinct_types.index(dtype)}"
            for name, dtype in declared_types.items()
        )
        type_indices_sql = f"""
            transform(columns, (name, index) ->
                CASE WHEN array_position(columns, name) = index + 1
                     THEN map({entries})[dataset_name || '.' || name] END)
        """
        lines = self.only(*(table.dataset for table in tables))._with_header(
            "columns", F.expr(type_indices_sql).alias("types")
        )

        well_formed = F.col("well_formed")
        position = F.col("position")
        parse_failures = (
            F.when(
                F.get("types", position) == i,
                csv_fields.parse_field("field", dtype).isNull(),
            )
            for i, dtype in enumerate(distinct_types)
        )
        fields = F.posexplode_outer(F.when(well_formed, F.col("fields"))).alias(
            "position", "field"
        )
        reason = F.when(well_formed, "bad_value").otherwise("malformed").alias("reason")
        return (
            lines.select("*", fields)
            .where(
                position.isNull() | (F.col("field") != "") & F.coalesce(*parse_failures)
            )
            .groupBy(*self.lines.columns, reason)
            .agg(F.min_by(F.get("columns", position), position).alias("column_name"))
        )

    def _data_lines(self) -> DataFrame:
        return repartition_to_cores(self.lines.where(_IS_DATA))

    def _split(self, columns: Sequence[str]) -> DataFrame:
        """Return the lines from `_with_header` with the field `positions` of `columns`."""
        requested_columns = F.lit(list(columns)).cast("array<string>")
        positions = F.transform(
            requested_columns, lambda name: F.array_position("columns", name) - 1
        )
        return self._with_header(positions.cast("array<int>").alias("positions"))

    def _with_header(self, *header_columns: Column | str) -> DataFrame:
        """Join data lines to their header, adding `fields`, `well_formed` and `header_columns`."""
        headers_df = self.headers().select(*FILE_KEY, "width", *header_columns)
        lines = balanced_lookup(
            self._data_lines(), headers_df, FILE_KEY, probe=self.lines
        )
        well_formed = F.expr(
            "coalesce(array_size(fields) = width, false) AS well_formed"
        )
        return _with_fields(lines).select("*", _evaluate_once(well_formed))
