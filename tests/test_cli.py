from pathlib import Path

import pytest

from salesmart.cli import STREAM_JOBS, get_batch_jobs, main
from salesmart.schema import SALES
from salesmart.sources.tables import SnapshotTable
from tests.compare import to_sorted_rows
from tests.made_up import sale, write_rows


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(get_batch_jobs()) + len(STREAM_JOBS)
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in (*get_batch_jobs(), *STREAM_JOBS) if f"`{name}`" not in readme
    ] == []


def test_batch_job_prints_and_saves_result(spark, tiny_shop, tmp_path, capsys):
    main(["run", "territory_sales", tiny_shop, "--output", str(tmp_path)])
    assert "West" in capsys.readouterr().out
    result_df = SnapshotTable(spark, f"{tmp_path}/results/territory_sales").read()
    assert to_sorted_rows(result_df) == [("NA", 30), ("West", 370)]


def test_options_are_passed_to_job(spark, tiny_shop, tmp_path):
    def run_job(job: str, *options: str) -> list[tuple]:
        main(["run", job, tiny_shop, "--output", str(tmp_path), *options])
        return to_sorted_rows(SnapshotTable(spark, f"{tmp_path}/results/{job}").read())

    assert run_job("top_products", "--k", "1") == [(1, "Alpha Silver", 200, 50)]
    assert run_job("revenue_share", "--patterns", "Beta%", "Loose%") == [
        (50, 400, 12.5)
    ]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--k", "3"], "takes no --k"),
        (["--param", "maxIter=3"], "needs --classifier"),
        (["--classifier", "Oracle"], "no classifier named Oracle"),
        (["--classifier", "LinearSVC", "--param", "depth=3"], "depth"),
    ],
)
def test_invalid_options_are_rejected(spark, tiny_shop, options, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", "confusion_matrix", tiny_shop, *options])


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="fact_internet_sales.parquet"):
        main(["run", "territory_sales", str(tmp_path)])


def test_streaming_job_processes_only_new_files(spark, tiny_shop, tmp_path):
    command = ["stream", "territory_daily_sales", str(tmp_path / "landing")]
    command += ["--output", str(tmp_path / "output")]
    with pytest.raises(SystemExit, match="--star"):
        main(command)
    for order in (1, 2):
        write_rows(tmp_path / "landing" / f"{order}.parquet", SALES, [sale(order)])
        main([*command, "--star", tiny_shop, "--batch-size", "1000000"])
    daily_sales = SnapshotTable(spark, f"{tmp_path}/output/daily_sales").read()
    assert to_sorted_rows(daily_sales.select("n_rows", "total_sales")) == [(2, 200)]
