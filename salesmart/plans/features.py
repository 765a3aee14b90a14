"""Feature preparation for the category classifiers, with each stage exposed for inspection."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.ml.examples import (
    FEATURES,
    category_counts,
    is_held_out,
    label,
    select_usable_examples,
    build_assembler,
)
from salesmart.operators.aggregates import profile
from salesmart.operators.frames import cast_decimals_to_double, create_small_df
from salesmart.schema import CATEGORY_NAME, LINE_REVISION_KEY, TERRITORY_GROUP
from salesmart.sources.warehouse import load_star_schema


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw modelling columns for sales of known products, including unusable rows."""
    star = load_star_schema(spark, data_dir)
    known_product_star = star.with_sales(
        star.sales_with("product_subcategory_key", how="inner")
    )
    sales = known_product_star.sales_with(TERRITORY_GROUP, CATEGORY_NAME)
    return cast_decimals_to_double(
        sales.select("customer_key", TERRITORY_GROUP, *FEATURES, CATEGORY_NAME)
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's label index, assigned by descending frequency starting at 0."""
    counts = category_counts(select_usable_examples(load_star_schema(spark, data_dir)))
    return create_small_df(
        spark,
        [(name, float(index), n) for index, (name, n) in enumerate(counts.items())],
        f"{CATEGORY_NAME} string, label double, n_examples bigint",
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's label and feature vector, expanded to one column per feature."""
    assembled = with_label_and_features(
        select_usable_examples(load_star_schema(spark, data_dir))
    )
    feature_cols = [
        F.col("values")[index].alias(f"feature_{index}")
        for index in range(len(FEATURES))
    ]
    return assembled.withColumn("values", vector_to_array(F.col("features"))).select(
        *LINE_REVISION_KEY, "label", *feature_cols
    )


def with_label_and_features(examples: DataFrame) -> DataFrame:
    """Add the `label` and `features` columns that MLlib classifiers expect."""
    labeled = examples.select("*", label(list(category_counts(examples))))
    return build_assembler(FEATURES).transform(labeled)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split examples 80/20 by order line. The split is stable when rows are reordered or added."""
    split = F.when(is_held_out(), "test").otherwise("train")
    examples = select_usable_examples(load_star_schema(spark, data_dir))
    return examples.select(*LINE_REVISION_KEY, "category", split.alias("split"))


def describe_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature per category and overall. The overall rows have a null category."""
    examples = select_usable_examples(load_star_schema(spark, data_dir))
    exploded = examples.withColumn(
        "category", F.explode(F.array("category", F.lit(None)))
    )
    # An all-null row guarantees the overall rows on empty input without affecting any statistic.
    padded = exploded.unionByName(
        spark.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    return profile(padded.groupBy("category"), FEATURES, "feature")
