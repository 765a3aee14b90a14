"""Run a batch or streaming job from the command line."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart import plans
from salesmart.ml import classifiers
from salesmart.schema import SALES
from salesmart.session import build_session
from salesmart.sources.csv_files import stream_csv_text
from salesmart.sources.tables import SnapshotTable
from salesmart.sources.warehouse import load_star_schema
from salesmart.streaming import ingestion, totals
from salesmart.streaming.job import StreamJob, stream_sales

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "csv_ingest": ingestion.CsvIngest,
    "star_join": ingestion.SalesEnrichment,
    "score": ingestion.SalesScoring,
    "top_products": totals.TopProducts,
    "territory_daily_sales": totals.TerritoryDailySales,
    "revised_category_sales": totals.RevisedCategorySales,
    "quality_monitor": totals.QualityMonitor,
}

# Maps each CLI option to the batch job parameter it sets.
_JOB_OPTIONS = {
    "model": "model_dir",
    "classifier": "classifier",
    "patterns": "patterns",
    "k": "k",
    "bin_width": "bin_width",
    "max_search_rows": "grid",
}


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `salesmart.plans` functions that take `(spark, data_dir)`, by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if inspect.isfunction(member) and not name.startswith("_"):
                if _get_parameter_names(member)[:2] == ["spark", "data_dir"]:
                    jobs[name] = member
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    run_job = _run_batch if options.command == "run" else _run_stream
    try:
        result = run_job(build_session(options.master), options)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc
    result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="a Spark master, unless spark-submit has chosen one"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")

    batch = subparsers.add_parser("run", parents=[common], help="run a batch job")
    batch.add_argument("job", choices=get_batch_jobs(), metavar="job")
    batch.add_argument("data_dir", help="the folder of the star, or of the delivery")
    batch.add_argument(
        "--output", help="where to store the result and the job's tables"
    )
    job_options = batch.add_argument_group("options of some jobs")
    job_options.add_argument(
        "--model", help="a stored model to score with, or to challenge"
    )
    job_options.add_argument(
        "--classifier", metavar="CLASS", help="one of MLlib's, such as LinearSVC"
    )
    job_options.add_argument(
        "--param",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of that classifier, such as maxIter=20; may be repeated",
    )
    job_options.add_argument(
        "--patterns", nargs="+", metavar="LIKE", help="patterns of product names"
    )
    job_options.add_argument(
        "--k", type=int, help="the number of leaders or of segments"
    )
    job_options.add_argument(
        "--bin-width", type=int, help="the width of a bin of amounts"
    )
    job_options.add_argument(
        "--max-search-rows",
        type=int,
        metavar="N",
        help="examples to tune on; 0 for all",
    )

    stream = subparsers.add_parser(
        "stream", parents=[common], help="run a streaming job"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "landing_dir", help="where sales land: CSV for csv_ingest, else Parquet"
    )
    stream.add_argument(
        "--output", required=True, help="where to keep the tables and the progress"
    )
    stream.add_argument(
        "--star", help="the folder of the dimensions; all but csv_ingest need it"
    )
    stream.add_argument("--model", help="the stored model that the score job applies")
    stream.add_argument(
        "--batch-size", metavar="BYTES", help="the most input to take per batch"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    return parser


def _list_jobs() -> None:
    for command, jobs in (("run", get_batch_jobs()), ("stream", STREAM_JOBS)):
        for name, job in jobs.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = get_batch_jobs()[options.job]
    result = job(spark, options.data_dir, **_build_job_kwargs(job, options))
    if not options.output:
        return result
    return SnapshotTable(spark, f"{options.output}/results/{options.job}").replace(
        result
    )


def _build_job_kwargs(job: Callable, options: argparse.Namespace) -> dict:
    """Build the job's keyword arguments from CLI options, exiting on any it does not support."""
    job_params = inspect.signature(job).parameters
    kwargs = {"output_dir": options.output} if "output_dir" in job_params else {}
    for option, param_name in _JOB_OPTIONS.items():
        if getattr(options, option) is not None:
            if param_name not in job_params:
                raise SystemExit(
                    f"the {options.job} job takes no --{option.replace('_', '-')}"
                )
            kwargs[param_name] = getattr(options, option)
    if options.param and not options.classifier:
        raise SystemExit("--param needs --classifier")
    if options.classifier:
        try:
            kwargs["classifier"] = classifiers.create_classifier(
                options.classifier, **dict(options.param)
            )
        except (TypeError, ValueError) as exc:
            raise SystemExit(str(exc)) from exc
    if options.max_search_rows is not None:
        row_limit = options.max_search_rows or None
        kwargs["grid"] = dataclasses.replace(
            job_params["grid"].default, max_search_rows=row_limit
        )
    return kwargs


def _parameter(assignment: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, decoding the value as JSON and falling back to the raw string."""
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    def require_option(option: str) -> str:
        if not getattr(options, option):
            raise SystemExit(f"the {options.job} job needs --{option}")
        return getattr(options, option)

    job_class = STREAM_JOBS[options.job]
    kwargs = {}
    if "star" in _get_parameter_names(job_class):
        kwargs["star"] = load_star_schema(spark, require_option("star"))
    if "model_dir" in _get_parameter_names(job_class):
        kwargs["model_dir"] = require_option("model")
    job = job_class(spark, options.output, **kwargs)

    reader_options = (
        {"maxBytesPerTrigger": options.batch_size} if options.batch_size else {}
    )
    if job_class is ingestion.CsvIngest:
        stream = stream_csv_text(
            spark, options.landing_dir, SALES.dataset, **reader_options
        )
    else:
        stream = stream_sales(spark, options.landing_dir, **reader_options)
    if not options.every:
        return job.catch_up(stream)
    job.start(stream, processingTime=options.every).awaitTermination()
    return job.result()


def _get_parameter_names(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)
