"""A fitted classifier bundled with the preprocessing and metadata needed for inference."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.ml.examples import is_usable
from salesmart.operators.frames import materialize
from salesmart.sources import files
from salesmart.sources.tables import CommitLog

# Maximum number of predictions to precompute and broadcast as a lookup table.
_MAX_TABULATED_CELLS = 100_000


@dataclass(frozen=True)
class CategoryModel:
    """A model that predicts one of `categories` from the `features` columns."""

    pipeline: PipelineModel
    features: list[str]
    categories: list[str]
    parameters: dict

    @property
    def classifier(self) -> Transformer:
        """The final pipeline stage, for inspecting coefficients or feature importances."""
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_category` and its `probability`; null if a feature is null or negative.

        The probability is also null if the classifier gives none.
        """
        is_valid = is_usable(self.features)
        # Zero-fill invalid rows instead of filtering them out to avoid a second scan.
        features_df = df.select(
            F.struct("*").alias("row"),
            is_valid.alias("usable"),
            *(
                F.when(is_valid, F.col(name)).otherwise(0.0).alias(name)
                for name in self.features
            ),
        )
        predicted_category = F.get(
            F.lit(self.categories), F.col("prediction").cast("int")
        )
        return self._predict(features_df).select(
            "row.*",
            F.when(F.col("usable"), predicted_category).alias("predicted_category"),
            F.when(F.col("usable"), F.col("probability")).alias("probability"),
        )

    def _predict(self, df: DataFrame) -> DataFrame:
        """Predict once per bin combination for small bucketized models, otherwise once per row."""
        first_stage, *other_stages = self.pipeline.stages
        if (
            not isinstance(first_stage, Bucketizer)
            or _n_cells(first_stage) > _MAX_TABULATED_CELLS
        ):
            return _with_top_probability(self.pipeline.transform(df))
        bin_cols = first_stage.getOutputCols()
        cells_df = PipelineModel(other_stages).transform(
            _all_cells(df.sparkSession, first_stage)
        )
        lookup_df = _with_top_probability(cells_df).select(
            *bin_cols, "prediction", "probability"
        )
        # Materialize the lookup table, or the model stays in the plan and is shipped to every task.
        return first_stage.transform(df).join(
            F.broadcast(materialize(lookup_df)), bin_cols, "left"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. The previous version stays current until this one is committed."""
        metadata = {
            name: value for name, value in vars(self).items() if name != "pipeline"
        }
        metadata_json = json.dumps(metadata, indent=2, default=str)
        with CommitLog(spark, path).commit() as version_dir:
            self.pipeline.save(f"{version_dir}/pipeline")
            files.write_text(spark, f"{version_dir}/model.json", metadata_json)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        """Load the latest committed model from `path`."""
        version_dir = CommitLog(spark, path).latest()
        metadata = json.loads(files.read_text(spark, f"{version_dir}/model.json"))
        return cls(PipelineModel.load(f"{version_dir}/pipeline"), **metadata)


def _with_top_probability(scored_df: DataFrame) -> DataFrame:
    probability = F.lit(None).cast("double")
    if "probability" in scored_df.columns:
        probability = F.array_max(vector_to_array(F.col("probability")))
    return scored_df.withColumn("probability", probability)


def _n_cells(bucketizer: Bucketizer) -> int:
    return math.prod(len(splits) - 1 for splits in bucketizer.getSplitsArray())


def _all_cells(spark: SparkSession, bucketizer: Bucketizer) -> DataFrame:
    bins, stride = [], 1
    for name, splits in zip(bucketizer.getOutputCols(), bucketizer.getSplitsArray()):
        bins.append(
            (F.floor(F.col("id") / stride) % (len(splits) - 1))
            .cast("double")
            .alias(name)
        )
        stride *= len(splits) - 1
    return spark.range(stride).select(*bins)
