import pytest
from pyspark.sql import functions as F

from salesmart.ml.examples import split
from salesmart.operators.frames import materialize, create_small_df
from salesmart.operators.joins import (
    HotKeys,
    balanced_lookup,
    is_broadcastable,
    lookup,
    with_measured_size,
)
from salesmart.schema import CATEGORY_NAME, PRODUCTS
from salesmart.sources.warehouse import load_star_schema
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_rows

N_ROWS = 24_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows are identical and a third have a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 5).when(bucket == 1, F.col("id") % 1100)
    value = F.when(bucket == 1, F.col("id"))
    return spark.range(N_ROWS, numPartitions=16).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture(scope="module")
def dimension(spark):
    rows = [(key, f"name {key}") for key in range(1000)] + [
        (5, "again"),
        (None, "no key"),
    ]
    return create_small_df(spark, rows, "key bigint, name string")


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, dimension, no_broadcast, how):
    salted_df = balanced_lookup(skewed, dimension, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, skewed.join(dimension, "key", how))


def test_salting_distributes_duplicates_and_null_keys(
    skewed, dimension, no_broadcast, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    assert largest_partition_share(lookup(skewed, dimension, "key")) >= 0.5
    assert largest_partition_share(balanced_lookup(skewed, dimension, "key")) < 0.3


def test_uniform_keys_do_not_replicate_dimension_rows(spark, dimension, no_broadcast):
    uniform_df = spark.range(N_ROWS).selectExpr("id % 100 AS key")
    assert HotKeys(uniform_df).salts("key") == {}
    assert "Generate" not in get_physical_plan(
        balanced_lookup(uniform_df, dimension, "key")
    )


def test_salt_count_scales_with_hot_key_frequency(spark):
    key_expr = (
        "CASE WHEN id % 10 < 4 THEN -1 WHEN id % 10 = 4 THEN -2 ELSE id END AS key"
    )
    assert HotKeys(spark.range(N_ROWS).selectExpr(key_expr)).salts("key") == {
        -1: 8,
        -2: 2,
    }


def test_hot_key_in_single_input_partition_is_distributed(
    spark, dimension, no_broadcast, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    df = spark.range(N_ROWS, numPartitions=1).withColumn("key", F.least("id", F.lit(7)))
    joined_df = balanced_lookup(df, dimension, "key", spread_by=["id"])
    assert joined_df.count() == N_ROWS + 1
    assert largest_partition_share(joined_df) < 0.4


def test_split_measures_sales_key_skew_once(
    spark, tiny_shop, no_broadcast, monkeypatch
):
    original_measure = HotKeys._measure
    measured_keys = []

    def measure_spy(hot_keys, key):
        measured_keys.append((key, "sales_amount" in hot_keys.rows.columns))
        return original_measure(hot_keys, key)

    monkeypatch.setattr(HotKeys, "_measure", measure_spy)
    split(load_star_schema(spark, tiny_shop))
    assert measured_keys.count(("product_key", True)) == 1


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salting_handles_dimension_side_skew(spark, no_broadcast, settings, how):
    settings("spark.sql.adaptive.enabled", "false")
    df = create_small_df(
        spark, [(5, 1), (5, 1), (7000, 2), (-1, 3), (None, 4)], "key bigint, x int"
    )
    # Key 5 fills six of the eight partitions, so some salt values have no matching dimension row.
    dimension = spark.range(8000, numPartitions=8).selectExpr(
        "if(id < 6000, 5, id) AS key", "id"
    )
    joined_df = balanced_lookup(df, dimension, "key", how, keys_repeat=True)
    assert_same_rows(joined_df, df.join(dimension, "key", how))
    assert largest_partition_share(lookup(df, dimension, "key", how)) > 0.99
    assert largest_partition_share(joined_df) <= 0.51


def test_salted_partitioning_is_deterministic_across_task_retries(
    skewed, dimension, no_broadcast, settings
):
    """A task retried after executor loss may read its rows in a different order."""
    settings("spark.sql.adaptive.enabled", "false")

    def join_and_tag_partition(df):
        return balanced_lookup(df, dimension, "key").withColumn(
            "at", F.spark_partition_id()
        )

    assert_same_rows(
        join_and_tag_partition(skewed.sortWithinPartitions(F.rand(3))),
        join_and_tag_partition(skewed),
    )


def test_small_dimension_is_broadcast_without_salting(skewed, dimension):
    plan = get_physical_plan(balanced_lookup(skewed, dimension, "key"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_derived_df_is_broadcastable_only_if_measured_size_is_small(spark, settings):
    large_df = materialize(
        spark.range(200_000).select("id", F.xxhash64("id").alias("noise"))
    )
    settings("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert not is_broadcastable(large_df.where("id < 10"))
    assert is_broadcastable(with_measured_size(large_df.where("id < 10")))
    assert not is_broadcastable(with_measured_size(large_df.where("id >= 10")))


def test_small_input_avoids_shuffling_large_dimension(spark, settings):
    large_df = materialize(
        spark.range(200_000).select("id", F.xxhash64("id").alias("noise"))
    )
    small_df = create_small_df(spark, [(3,), (3,), (-1,), (None,)], "id bigint")
    settings("spark.sql.autoBroadcastJoinThreshold", "100k")
    joined_df = balanced_lookup(small_df, large_df, "id")
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, small_df.join(large_df, "id", "left"))


def test_lookup_rejects_duplicate_column_names(dimension):
    with pytest.raises(ValueError, match="name"):
        lookup(dimension, dimension, "key")


def test_lookup_rejects_join_types_incompatible_with_salting(skewed, dimension):
    with pytest.raises(ValueError, match="full"):
        balanced_lookup(skewed, dimension, "key", "full")


def test_star_schema_joins_only_required_tables(spark, tiny_shop):
    sales_df = load_star_schema(spark, tiny_shop).sales_with(CATEGORY_NAME)
    assert sorted(path.rsplit("/", 1)[1] for path in sales_df.inputFiles()) == [
        "dim_product.parquet",
        "dim_product_category.parquet",
        "dim_product_subcategory.parquet",
        "fact_internet_sales.parquet",
    ]
    counts = to_sorted_rows(sales_df.groupBy(CATEGORY_NAME).count())
    assert counts == [(None, 2), ("Apparel", 3), ("Cycles", 3)]


def test_star_schema_rejects_column_without_join_path(spark, tiny_shop):
    star = load_star_schema(spark, tiny_shop)
    with pytest.raises(ValueError, match="no link"):
        star.attach(star[PRODUCTS], "yearly_income")


def test_salting_avoids_name_collisions_with_input_columns(spark, no_broadcast):
    df = spark.range(1000).selectExpr(
        "id % 2 AS key", "'mine' AS _salt", "'too' AS _found"
    )
    dimension = spark.range(2).selectExpr("id AS key", "id + 1 AS salt")
    joined_df = balanced_lookup(df, dimension, "key")
    assert (
        sorted(joined_df.collect())
        == [(0, "mine", "too", 1)] * 500 + [(1, "mine", "too", 2)] * 500
    )


def test_presence_flags_are_joined_without_shuffling_values(
    spark, awkward_shop, no_broadcast
):
    star = load_star_schema(spark, awkward_shop)
    flags_df = star.wide_presence()
    wide_df = star.wide()
    shuffles = [
        node
        for node in get_physical_plan(flags_df).split("\n\n")
        if ") Exchange\n" in node
    ]
    assert shuffles
    assert not any("email_address" in node or "freight" in node for node in shuffles)
    expected = [F.when(F.isnotnull(name), True).alias(name) for name in wide_df.columns]
    assert_same_rows(flags_df, wide_df.select(*expected))
