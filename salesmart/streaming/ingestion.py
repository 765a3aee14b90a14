"""Append-only streaming jobs for ingestion, enrichment and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.ml.model import CategoryModel
from salesmart.operators.frames import cast_decimals_to_double
from salesmart.operators.quarantine import OUTCOME_PARTITION_COLUMNS, is_accepted
from salesmart.schema import (
    CATEGORY_NAME,
    LINE_REVISION_KEY,
    PRODUCT_NAME,
    SALES,
    SALES_KEYS,
    TERRITORY_GROUP,
)
from salesmart.sources.csv_files import number_lines
from salesmart.sources.delivery import Delivery
from salesmart.sources.tables import AppendTable, TotalsTable
from salesmart.star import StarSchema
from salesmart.streaming.job import StatefulStreamJob, StreamJob, deduplicate_stream


class CsvIngest(StreamJob):
    """Parse incoming sales files into typed rows and count accepted and rejected lines per file.

    The input is either `stream_csv_text` or a stream of numbered lines in which no file spans
    batches. `delivered_sales` stores both accepted and quarantined rows, distinguished by `outcome`.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.lines = AppendTable(spark, f"{output_dir}/delivered_sales")
        self.accounts = AppendTable(spark, f"{output_dir}/file_accounts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(F.col("dataset_name") == SALES.dataset)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def parse_batch() -> DataFrame:
            lines_df = (
                batch_df
                if "line_number" in batch_df.columns
                else number_lines(batch_df)
            )
            return Delivery(lines_df).parse(SALES)

        parsed_df = self.lines.append(batch_id, parse_batch, OUTCOME_PARTITION_COLUMNS)
        # Include the batch's file IDs so that files with no data lines still get a summary row.
        all_files_df = parsed_df.unionByName(
            batch_df.select("file_id"), allowMissingColumns=True
        )
        file_stats_df = all_files_df.groupBy("file_id").agg(
            F.count_if(is_accepted()).alias("n_accepted"),
            F.count_if(~is_accepted()).alias("n_rejected"),
            F.sum(F.when(is_accepted(), F.col("sales_amount"))).alias("total_sales"),
        )
        self.accounts.append(batch_id, lambda: file_stats_df)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.accounts.read())


class SalesEnrichment(StatefulStreamJob):
    """Deduplicate incoming sales and enrich them with product, category, territory group and date."""

    _ADDED = (PRODUCT_NAME, CATEGORY_NAME, TERRITORY_GROUP, "full_date")

    def __init__(self, spark: SparkSession, output_dir: str, star: StarSchema):
        super().__init__(spark, output_dir)
        self.star = star
        self.sales = AppendTable(spark, f"{output_dir}/enriched_sales")
        self._crowded: bool | None = None

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select(*LINE_REVISION_KEY, *SALES_KEYS, "sales_amount")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def enrich_batch() -> DataFrame:
            star = self.star.with_sales(batch_df)
            if self._crowded is None:
                # The dimensions are static, so check them on the first batch and reuse the result.
                self._crowded = star.is_crowded(*self._ADDED)
            sales_df = star.sales_with(*self._ADDED, crowded=self._crowded)
            return sales_df.select(
                *LINE_REVISION_KEY, "customer_key", "sales_amount", *self._ADDED
            )

        self.sales.append(batch_id, enrich_batch)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.sales.read())


class SalesScoring(StreamJob):
    """Predict each sale's category with a saved model and count correct predictions per month."""

    _KEYS = ("load_month", "predicted_category")

    def __init__(
        self, spark: SparkSession, output_dir: str, star: StarSchema, model_dir: str
    ):
        super().__init__(spark, output_dir)
        self.star = star
        self.model = CategoryModel.load(spark, model_dir)
        self.predictions = AppendTable(spark, f"{output_dir}/predictions")
        self.hits = TotalsTable(spark, f"{output_dir}/monthly_hits", self._KEYS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = self.predictions.append(
            batch_id, lambda: self._predict(batch_df)
        )
        metrics_df = predictions_df.groupBy(*self._KEYS).agg(
            F.count("*").alias("n_rows"),
            F.count("category").alias("n_labeled"),
            F.count_if(F.col("category") == F.col("predicted_category")).alias(
                "n_correct"
            ),
        )
        self.hits.add(batch_id, lambda: metrics_df)

    def result(self) -> DataFrame:
        return self.hits.read()

    def _predict(self, batch_df: DataFrame) -> DataFrame:
        sales_df = self.star.with_sales(batch_df).sales_with(CATEGORY_NAME)
        features_df = sales_df.select(
            *LINE_REVISION_KEY,
            F.substring(F.col("loaded_at").cast("date").cast("string"), 1, 7).alias(
                "load_month"
            ),
            F.col(CATEGORY_NAME).alias("category"),
            *self.model.features,
        )
        return self.model.score(features_df).drop(*self.model.features)
