"""Load a star schema from a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import MONEY, TableSpec
from salesmart.sources import files
from salesmart.sources.csv_files import read_csv_table
from salesmart.star import StarSchema


def load_star_schema(
    spark: SparkSession, folder: str, stored_types: bool = False
) -> StarSchema:
    """Load each table from `<folder>/<table>.parquet`, falling back to `<folder>/<Dataset>.csv`.

    Parquet tables are read with their declared schemas, which saves a Spark job per table. Set
    `stored_types` to infer the schemas from the files instead, as schema validation requires.
    """

    def load_table(table: TableSpec) -> DataFrame:
        parquet_path = f"{folder}/{table.name}.parquet"
        csv_path = f"{folder}/{table.dataset}.csv"
        if files.exists(spark, parquet_path):
            reader = spark.read if stored_types else spark.read.schema(table.schema)
            return reader.parquet(parquet_path)
        if files.exists(spark, csv_path):
            return _cast_money_to_decimal(read_csv_table(spark, csv_path), table)
        raise FileNotFoundError(f"neither {parquet_path} nor {csv_path} exists")

    return StarSchema(load_table)


def _cast_money_to_decimal(df: DataFrame, table: TableSpec) -> DataFrame:
    money_columns = {
        field.name for field in table.schema if field.dataType == MONEY
    } & set(df.columns)
    return df.withColumns({name: F.col(name).cast(MONEY) for name in money_columns})
