"""Read CSV files directly into a DataFrame, or as numbered lines for strict validation."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators.frames import materialize, rename_to_snake_case, union_all
from salesmart.operators.joins import lookup, with_measured_size
from salesmart.sources import files

_RECURSIVE_CSV_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    keep_acronyms: bool = False,
    **options: str,
) -> DataFrame:
    """Read well-formed CSV files that share a header, and rename the columns to snake case.

    Without a `schema`, types are inferred at the cost of an extra scan. `options` are passed to
    Spark's CSV reader. Use `Delivery` for files that may be malformed or have different headers.
    """
    csv_options = {"header": "true", "escape": '"', "inferSchema": "true", **options}
    return rename_to_snake_case(
        spark.read.options(**csv_options).csv(path, schema), keep_acronyms
    )


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<folder>/<Dataset>.csv` and `<folder>/<Dataset>/*.csv` as numbered lines."""
    reader = spark.read.options(**_RECURSIVE_CSV_OPTIONS)
    dataset_dfs = [
        _with_file_metadata(
            reader.text(path), posixpath.basename(path).removesuffix(".csv")
        )
        for path in files.glob_paths(spark, folder, "[!_.]*")
    ]
    if not dataset_dfs:
        raise FileNotFoundError(f"there are no files in {folder}")
    return number_lines(union_all(dataset_dfs))


def stream_csv_text(
    spark: SparkSession, folder: str, dataset: str, **options: str
) -> DataFrame:
    """Stream one dataset's CSV files as raw lines. Apply `number_lines` to each micro-batch."""
    return _with_file_metadata(
        spark.readStream.options(**_RECURSIVE_CSV_OPTIONS, **options).text(folder),
        dataset,
    )


def _with_file_metadata(text_df: DataFrame, dataset: str) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.lit(dataset).alias("dataset_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
        F.col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, even when the file is split across tasks.

    Lines get consecutive IDs within each file block, then are offset by the line count of the
    preceding blocks. The IDs are materialized first because a rescan may split files differently.
    """
    block_key = ["file_id", "block_start"]
    lines = materialize(text_df.withColumn("id", F.monotonically_increasing_id()))
    block_stats = lines.groupBy(*block_key).agg(
        F.max("id").alias("last_id"), F.count("*").alias("n_lines")
    )
    last_line_number = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_key, (last_line_number - F.col("last_id")).alias("shift")
    )
    return lookup(lines, with_measured_size(offsets), block_key, "inner").select(
        "file_id",
        (F.col("id") + F.col("shift")).alias("line_number"),
        "dataset_name",
        "delivered_at",
        "line_text",
    )
