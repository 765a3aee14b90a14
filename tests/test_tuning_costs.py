"""Tests that tuning avoids recomputation and does not block small jobs unnecessarily."""

import threading

import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from salesmart import session
from salesmart.ml import classifiers, examples, training
from salesmart.plans import classification
from salesmart.sources.warehouse import load_star_schema
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def counted(spark, model_shop, monkeypatch):
    """Yield a training set forced to use the large-dataset code path."""
    monkeypatch.setattr(training, "MIN_ROWS_TO_COUNT", 0)
    with training.TrainingSet(
        examples.split(load_star_schema(spark, model_shop)).train
    ) as training_set:
        yield training_set


def test_cached_split_preserves_rows_and_folds_and_unpersists_on_exit(
    spark, awkward_shop
):
    def add_fold_columns(df):
        seeds = (examples.SEED, 7)
        return df.withColumns(
            {
                f"fold_{seed}": examples.fold_number(3, seed, df.columns)
                for seed in seeds
            }
        )

    star = load_star_schema(spark, awkward_shop)
    with examples.cached_split(star) as splits:
        for actual_df, expected_df in zip(
            map(add_fold_columns, splits), map(add_fold_columns, examples.split(star))
        ):
            assert "InMemoryTableScan" in get_physical_plan(actual_df)
            assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
    assert "InMemoryTableScan" not in get_physical_plan(splits.test.select("category"))


def test_oversized_job_runs_exclusively_and_releases_budget_on_failure():
    budget = session.MemoryBudget(10)
    started = threading.Event()

    def run_small_job():
        with budget.holding(1):
            started.set()

    with pytest.raises(ValueError), budget.holding(11):
        threading.Thread(target=run_small_job, daemon=True).start()
        assert not started.wait(0.2)
        raise ValueError
    assert started.wait(60)


def test_prediction_lookup_uses_broadcast_join_without_model_in_plan(counted):
    model = counted.fit(classifiers.random_forest(2, 2))
    plan = get_physical_plan(model.score(counted.examples))
    assert "BroadcastHashJoin" in plan
    assert "rawPrediction" not in plan
