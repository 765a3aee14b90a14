"""End-to-end analysis pipeline, from a CSV delivery to reports and a tuned model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import profit, rounded_percent
from salesmart.functions.text import like_any
from salesmart.ml.examples import Split, split, select_usable_examples
from salesmart.ml.training import InsufficientDataError, TrainingSet
from salesmart.ml.tuning import ForestGrid
from salesmart.operators.aggregates import count_rows, profile
from salesmart.operators.frames import cast_decimals_to_double
from salesmart.operators.quality import join_audit
from salesmart.operators.quarantine import OUTCOME_PARTITION_COLUMNS, accepted
from salesmart.plans import audits, classification, loading, questions
from salesmart.schema import (
    PRODUCT_NAME,
    PROFILED_MEASURES,
    REQUIRED_COLUMNS,
    STAR_TABLES,
)
from salesmart.session import map_concurrently
from salesmart.sources.delivery import Delivery, delivered_columns, open_delivery
from salesmart.sources.files import resolve_output_folder
from salesmart.sources.tables import SnapshotTable, TableSet
from salesmart.star import StarSchema

_log = logging.getLogger(__name__)


def sales_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ForestGrid = classification.SIZE_GRID,
) -> DataFrame:
    """Load, audit and join a delivery, build the sales reports, and train and tune the models.

    Returns one row of summary metrics. `output_dir` must be specific to this delivery: a rerun
    reuses completed outputs there and runs only the remaining steps. A delivery with too few
    training examples still produces audits and reports, with a null `tuned_accuracy`.
    """
    output = resolve_output_folder(spark, "sales_analysis_run", output_dir)
    return AnalysisRun(spark, data_dir, output, grid).run()


class AnalysisRun:
    """Resumable pipeline. Each step writes a table set named after it, or is skipped if it exists."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str, grid: ForestGrid
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output = output
        self.grid = grid
        self._held = ExitStack()

    def run(self) -> DataFrame:
        """Run any incomplete steps and return the `summary` table."""
        self._step("delivered", self._load)
        reporting_steps = {
            "delivery_audit": self._audit_delivery,
            "wide_sales": self._join,
            "sales_questions": self._answer_questions,
        }
        model_steps = {"model_comparison": self._compare_models, "tuning": self._tune}
        with self._held:
            map_concurrently(self.spark, self._steps, [reporting_steps, model_steps])
        return SnapshotTable(self.spark, f"{self.output}/summary").ensure(self._summary)

    def tables(self, step: str) -> TableSet:
        """Return the output tables of a step."""
        return TableSet(self.spark, f"{self.output}/{step}")

    def _steps(self, steps: Mapping[str, Callable[[TableSet], None]]) -> None:
        for name, step_fn in steps.items():
            self._step(name, step_fn)

    def _step(self, name: str, step_fn: Callable[[TableSet], None]) -> None:
        tables = self.tables(name)
        if tables.exists():
            _log.info("%s: kept from an earlier run", name)
            return
        try:
            step_fn(tables)
        except InsufficientDataError as exc:
            _log.warning("%s: left out, because %s", name, exc)
        else:
            _log.info("%s: stored", name)

    @cached_property
    def _delivery(self) -> Delivery:
        datasets = [table.dataset for table in STAR_TABLES]
        return open_delivery(self.spark, self.data_dir).only(*datasets).by_dataset()

    @cached_property
    def _star(self) -> StarSchema:
        parsed_tables = self.tables("delivered")
        return StarSchema(
            lambda table: accepted(parsed_tables.read(table.name)).select(
                delivered_columns(table)
            )
        )

    @cached_property
    def _split(self) -> Split:
        return split(self._star)

    @cached_property
    def _training(self) -> TrainingSet:
        """Training set shared by both model steps, joined and counted once and cached for the run."""
        training = self._held.enter_context(TrainingSet(self._split.train))
        self._held.callback(delattr, self, "_training")
        return training

    def _load(self, tables: TableSet) -> None:
        parsed = {table.name: self._delivery.parse(table) for table in STAR_TABLES}
        tables.replace(parsed, OUTCOME_PARTITION_COLUMNS)

    def _audit_delivery(self, tables: TableSet) -> None:
        with tables.writer() as write:
            schemas = write("schemas", self._delivery.inferred_columns())
            write("key_presence", loading.key_presence_report(self._delivery))
            write("key_types", loading.key_type_report(schemas))
            write("key_nulls", audits.key_null_report(self._star))

    def _join(self, tables: TableSet) -> None:
        star = self._star
        with tables.writer() as write:
            wide = write("rows", star.wide())
            write(
                "audit",
                join_audit(star.sales, star.sales_dimensions(), REQUIRED_COLUMNS),
            )
            write("measures", profile(wide.groupBy(), PROFILED_MEASURES))

    def _answer_questions(self, tables: TableSet) -> None:
        revenue_share = questions.compute_family_revenue_share(self._star)
        tables.replace(
            {**questions.build_all_reports(self._star), "revenue_share": revenue_share}
        )

    def _compare_models(self, tables: TableSet) -> None:
        model_dir = f"{self.output}/best_model"
        training, test = self._training, self._split.test
        tables.replace(
            classification.build_comparison_tables(
                self._star, training, test, model_dir
            )
        )

    def _tune(self, tables: TableSet) -> None:
        model_dir = f"{self.output}/tuned_model"
        training, test = self._training, self._split.test
        tables.replace(
            classification.build_tuning_tables(training, test, self.grid, model_dir)
        )

    def _summary(self) -> DataFrame:
        def read_metric(step: str, table: str, column: str) -> Column:
            tables = self.tables(step)
            return (
                tables.read(table).select(column).scalar()
                if tables.exists()
                else F.lit(None)
            )

        amount = F.col("sales_amount")
        top_family_amount = F.when(
            like_any(PRODUCT_NAME, questions.TOP_FAMILY_PATTERNS), amount
        )
        totals = (
            self.tables("wide_sales")
            .read("rows")
            .agg(
                F.count("*").alias("n_star_rows"),
                F.sum(amount).alias("total_sales"),
                F.sum(profit()).alias("profit_margin"),
                rounded_percent(F.sum(top_family_amount), F.sum(amount)).alias(
                    "share_pct"
                ),
            )
        )
        return cast_decimals_to_double(totals).select(
            read_metric("wide_sales", "audit", "rows_before").alias("n_sales"),
            "*",
            count_rows(select_usable_examples(self._star), [])
            .scalar()
            .alias("n_examples"),
            read_metric("tuning", "metrics", "accuracy")
            .cast("double")
            .alias("tuned_accuracy"),
        )
