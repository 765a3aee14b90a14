"""Compare the skew-resistant operators with naive reference implementations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import aggregates, quality, sequences, sketches
from salesmart.operators.frames import (
    materialize,
    repartition_to_cores,
    rename_to_snake_case,
    create_small_df,
)
from salesmart.operators.ranking import top_k
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_rows


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: 50% in one group, 10% with a null key, and many ties per amount."""
    group_key = F.when(F.col("id") % 2 == 0, 40).when(
        F.col("id") % 10 != 1, F.col("id") % 97
    )
    amount = (F.pmod(F.xxhash64("id"), F.lit(7)) - 2).cast("decimal(18,4)")
    return materialize(
        spark.range(3000).select("id", group_key.alias("g"), amount.alias("amount"))
    )


@pytest.mark.parametrize("keys", [[], ["g"]])
@pytest.mark.parametrize("n_blocks", ["1", "23"])
def test_running_totals_match_window_sum(
    events, settings, many_partitions, keys, n_blocks
):
    settings("spark.sql.shuffle.partitions", n_blocks)
    order_by = [F.desc("amount"), "id"]
    window = Window.partitionBy(*keys)
    total = F.sum("amount")
    expected_df = events.select(
        "*", total.over(window.orderBy(*order_by)), total.over(window)
    )
    assert to_sorted_rows(
        sequences.with_running_totals(events, keys, order_by, ["amount"])
    ) == to_sorted_rows(expected_df)


def test_lag_crosses_block_boundaries(events, settings, many_partitions):
    settings("spark.sql.shuffle.partitions", "23")
    order_by = ["amount", "id"]
    expected_df = events.withColumn(
        "before", F.lag("id").over(Window.partitionBy("g").orderBy(*order_by))
    )
    assert_same_rows(
        sequences.with_lag(events, ["g"], order_by, "id", "before"), expected_df
    )


def test_large_group_is_split_into_blocks(spark, events, many_partitions):
    result = sequences.with_running_totals(events, ["g"], ["amount", "id"], ["amount"])
    block_sizes_df = (
        spark.read.parquet(*result.inputFiles()).groupBy("_block", "g").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 3000 / 5


def test_is_median_value_yields_exact_median(events, many_partitions):
    frequencies_df = aggregates.count_rows(events, ["g", "amount"], "n")
    cumulative_df = sequences.with_running_totals(
        frequencies_df, ["g"], ["amount"], ["n"]
    )
    median_values_by_group = cumulative_df.where(
        sequences.is_median_value("n")
    ).groupBy("g")
    actual_df = median_values_by_group.agg(
        F.avg("amount").cast("double").alias("median")
    )
    assert_same_rows(
        actual_df, events.groupBy("g").agg(F.median("amount").alias("median"))
    )


def test_top_k_limits_each_group_before_shuffle(events):
    top_df = top_k(events, [F.desc("amount"), "id"], 3, within=["g"])
    assert "row_number(), 3, Partial" in get_physical_plan(top_df)
    group_counts, expected = Counter(), []
    for row in sorted(events.collect(), key=lambda row: (-row.amount, row.id)):
        group_counts[row.g] += 1
        if group_counts[row.g] <= 3:
            expected.append((*row, group_counts[row.g]))
    assert to_sorted_rows(top_df) == sorted(expected)


def test_global_top_k_avoids_full_sort(events):
    top_df = top_k(events, [F.desc("id")], 2)
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert [(row.id, row.rank) for row in top_df.collect()] == [(2999, 1), (2998, 2)]


def test_min_and_max_row_per_key_return_entire_rows(spark):
    df = create_small_df(
        spark, [(1, 1, "a"), (1, 2, None), (2, 1, "b")], "k int, v int, x string"
    )
    assert to_sorted_rows(aggregates.max_row_per_key(df, ["k"], ["v"])) == [
        (1, 2, None),
        (2, 1, "b"),
    ]
    assert to_sorted_rows(aggregates.min_row_per_key(df, ["k"], ["v"])) == [
        (1, 1, "a"),
        (2, 1, "b"),
    ]


def test_profile_returns_null_for_undefined_statistics(spark):
    df = create_small_df(
        spark, [(1, 5, None), (3, None, None)], "two int, one int, none int"
    )
    assert to_sorted_rows(aggregates.profile(df.groupBy(), df.columns)) == [
        ("none", 0, None, None, None, None),
        ("one", 1, 5.0, None, 5.0, 5.0),
        ("two", 2, 2.0, 2**0.5, 1.0, 3.0),
    ]


def test_join_audits_match_actual_join(spark):
    sales = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 2),
        (2, 1),
        (3, None),
        (None, 1),
        (9, 9),
        (9, 9),
    ]
    sales_df = create_small_df(spark, sales, "a int, b int")
    dim_a_rows = [
        (1, "x"),
        (1, "x"),
        (1, "y"),
        (2, None),
        (2, "z"),
        (3, "x"),
        (None, "x"),
    ]
    dimensions = {
        "a": create_small_df(spark, dim_a_rows, "a int, a_name string"),
        "b": create_small_df(
            spark, [(1, None), (1, None), (2, "p"), (2, "q")], "b int, b_name string"
        ),
    }
    first_join_df = sales_df.join(dimensions["a"], "a", "left")
    row_counts = Counter(first_join_df.join(dimensions["b"], "b", "left").collect())
    n_joined = sum(row_counts.values())

    assert quality.join_audit(sales_df, dimensions, ["a"]).first().asDict() == {
        "rows_before": len(sales),
        "rows_after": n_joined,
        "preserved": False,
        "duplicate_groups": sum(n > 1 for n in row_counts.values()),
        "extra_rows": n_joined - len(row_counts),
        "null_a": sum(n for row, n in row_counts.items() if row.a is None),
    }
    assert to_sorted_rows(quality.audit_join_steps(sales_df, dimensions)) == [
        ("a", 1, len(sales), first_join_df.count(), 3, False),
        ("b", 2, first_join_df.count(), n_joined, 3, False),
    ]


def test_repartitions_only_tables_with_too_few_splits(spark):
    def make_table(n_rows: int):
        return materialize(
            spark.range(n_rows, numPartitions=1).select(F.xxhash64("id").alias("x"))
        )

    cores = spark.sparkContext.defaultParallelism
    tiny_df = make_table(10)
    small_df = make_table(300_000)
    large_df = make_table(cores * 300_000)
    assert repartition_to_cores(tiny_df) is tiny_df
    assert repartition_to_cores(small_df).rdd.getNumPartitions() > 2 or cores <= 2
    assert repartition_to_cores(large_df) is large_df


def test_rename_to_snake_case_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="sales_amount"):
        rename_to_snake_case(
            create_small_df(spark, [], "SalesAmount int, sales_amount int")
        )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    def estimate(df) -> int:
        sketches_df = sketches.build_distinct_sketches(df, [], ["id"])
        return sketches_df.agg(sketches.estimate_distinct_count("id")).first()[0]

    unique_df = spark.range(300_000, numPartitions=1)
    assert estimate(unique_df) == pytest.approx(300_000, rel=0.05)
    assert estimate(unique_df.union(unique_df).repartition(7)) == estimate(unique_df)
    assert estimate(create_small_df(spark, [(None,)], "id bigint")) == 0


def test_quantile_estimates_are_input_values_within_rank_error(spark, many_partitions):
    n = 600_000
    square = (F.col("id") * 7919 % n) ** 2
    df = spark.range(n).select(square.alias("x"), F.lit(None).cast("int").alias("none"))
    quantiles = {"low": 0.25, "high": 0.99}
    null_stats, x_stats = to_sorted_rows(
        sketches.estimate_quantiles(df, [], ["x", "none"], quantiles)
    )
    assert null_stats == ("none", 0, None, None)
    assert x_stats[1] == n
    ranks = np.sqrt(x_stats[2:])
    assert (ranks == ranks.round()).all()
    assert ranks == pytest.approx(
        [quantile * n for quantile in quantiles.values()], abs=0.001 * n
    )


def test_frequent_values_stay_within_error_bounds_on_long_tail_data(
    spark, many_partitions
):
    n = 500_000
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 330, -1)
        .when(bucket < 340, -2)
        .when(bucket < 344, -3)
        .when(bucket < 500, None)
        .otherwise(F.col("id"))
    )
    df = spark.range(n).select(
        key.alias("key"), F.lit(None).cast("bigint").alias("none")
    )
    assert to_sorted_rows(sketches.find_frequent_values(df, df.columns, 0.01)) == [
        ("key", -2, pytest.approx(0.01 * n, abs=0.001 * n), n),
        ("key", -1, pytest.approx(0.33 * n, abs=0.001 * n), n),
    ]
    assert sketches.find_frequent_values(df.limit(0), df.columns, 0.01).count() == 0
