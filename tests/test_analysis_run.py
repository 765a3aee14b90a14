from pathlib import Path

import pytest

from salesmart.ml.model import CategoryModel
from salesmart.plans import classification
from salesmart.plans.analysis_run import sales_analysis_run
from salesmart.plans.analysis_run_sql import SUMMARY_METRICS
from salesmart.schema import STAR_TABLES
from salesmart.sources.tables import TableSet
from tests.compare import assert_matches_sql

EXPECTED_OUTPUTS = {
    "delivered": [table.name for table in STAR_TABLES],
    "delivery_audit": ["schemas", "key_presence", "key_types", "key_nulls"],
    "wide_sales": ["rows", "audit", "measures"],
    "sales_questions": [
        "product",
        "revenue_share",
        "category",
        "subcategory",
        "territory",
        "income",
        "occupation",
        "income_category",
    ],
    "model_comparison": [
        "metrics",
        "confusion_matrix",
        "feature_importances",
        "example_counts",
    ],
    "tuning": ["candidates", "metrics"],
}


def find_commit_markers(output_dir: Path) -> set[Path]:
    return set(output_dir.rglob("_COMMITTED"))


def test_interrupted_run_resumes_without_rerunning_committed_steps(
    spark, model_shop, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(classification, "tune_forest", simulate_failure)
        sales_analysis_run(spark, model_shop, str(tmp_path))
    before = find_commit_markers(tmp_path)

    summary = sales_analysis_run(spark, model_shop, str(tmp_path))
    after = find_commit_markers(tmp_path)
    assert sorted(path.parts[-3] for path in after - before) == [
        "summary",
        "tuned_model",
        "tuning",
    ]
    assert_matches_sql(summary.drop("tuned_accuracy"), SUMMARY_METRICS, model_shop)
    assert summary.first().tuned_accuracy >= 0.7
    for step, names in EXPECTED_OUTPUTS.items():
        assert all(
            TableSet(spark, f"{tmp_path}/{step}").read(name).take(1) for name in names
        )
    assert CategoryModel.load(spark, f"{tmp_path}/tuned_model").categories

    rerun_summary = sales_analysis_run(
        spark, str(tmp_path / "no longer there"), str(tmp_path)
    )
    assert rerun_summary.collect() == summary.collect()
    assert find_commit_markers(tmp_path) == after


def test_run_without_usable_examples_still_produces_summary(
    spark, awkward_shop, tmp_path, caplog
):
    summary = sales_analysis_run(spark, awkward_shop, str(tmp_path))
    assert_matches_sql(summary.drop("tuned_accuracy"), SUMMARY_METRICS, awkward_shop)
    assert summary.select("n_examples", "tuned_accuracy").collect() == [(0, None)]
    assert "tuning: left out" in caplog.text
