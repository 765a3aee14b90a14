"""General-purpose DataFrame utilities."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from salesmart.functions.text import snake_case_name
from salesmart.session import default_settings
from salesmart.sources.files import create_scratch_folder, short_lived_scratch

# Both thresholds refer to on-disk size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table across the available cores before expensive per-row work.

    Spark scans a few megabytes with only one or two tasks. A table large enough to use all cores is
    returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    n_splits = math.ceil(size_bytes / _MIN_SPLIT_BYTES)
    return df.repartition(n_partitions) if n_partitions > 2 * n_splits else df


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a scratch table in the shared folder and read it back, computing it only once.

    The table survives executor loss and gives the optimizer an accurate size for join planning.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate files.

    Shuffle files are deleted after each step, and scratch tables once the result is written. Other
    DataFrames created by `compute` must not be used afterwards.
    """
    path = f"{create_scratch_folder(spark)}/rows"
    with short_lived_scratch(), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within a `with` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def for_many_jobs(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for concurrent jobs, preserving its partitioning and order.

    Because of data locality, a single cached partition would schedule every job on one executor.
    In that case it is materialized to the shared folder, which all executors can read equally.
    """
    with cached(df):
        yield materialize(df).coalesce(1) if df.rdd.getNumPartitions() == 1 else df


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that collides with no column in `dfs`, with any suffix."""
    return "_" * (1 + max((len(name) for df in dfs for name in df.columns), default=0))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a DDL schema and a few driver-side rows, such as model weights."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct)
    # Unlike a list, an Arrow table gives Spark size statistics and needs no Python workers.
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), struct.names), struct
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double for use in charts and notebooks."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def rename_to_snake_case(df: DataFrame, keep_acronyms: bool = False) -> DataFrame:
    """Rename all columns to snake_case, raising ValueError if the new names collide."""
    names = [snake_case_name(name, keep_acronyms) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"several columns would be named {collisions}")
    return df.toDF(*names)
