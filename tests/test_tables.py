import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from salesmart.operators.frames import (
    materialize_and_clean_up,
    materialize,
    create_small_df,
)
from salesmart.sources import files
from salesmart.sources.tables import (
    AppendTable,
    MergeTable,
    SnapshotTable,
    TableSet,
    TotalsTable,
)
from tests.compare import get_physical_plan, to_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "k int, v bigint")


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose write fails after some tasks have succeeded."""
    value = F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("stopped"))
    return spark.range(8, numPartitions=8).select(
        F.expr("int(id) AS k"), value.alias("v")
    )


def never():
    raise AssertionError("finished work was computed again")


def test_snapshot_replace_is_atomic(spark, tmp_path, pairs, failing):
    table = SnapshotTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(pairs((1, 1), (2, 2)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing)
    assert to_sorted_rows(table.ensure(never)) == [(1, 1), (2, 2)]
    table.replace(table.read().where("k = 2"))
    assert to_sorted_rows(table.read()) == [(2, 2)]


def test_snapshot_replace_preserves_unrelated_files(spark, tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        SnapshotTable(spark, str(tmp_path)).replace(pairs((1, 1)))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path / "nothing")).read()


def test_empty_partitioned_table_preserves_schema(spark, tmp_path, pairs):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(pairs(), ["v"])
    assert table.read().dtypes == [("k", "int"), ("v", "bigint")]
    assert table.read().count() == 0


def test_table_set_replace_is_atomic(spark, tmp_path, pairs, failing):
    tables = TableSet(spark, str(tmp_path))
    tables.replace({"a": pairs((1, 1)), "b": pairs((2, 2))})
    with pytest.raises(Exception, match="stopped"):
        tables.replace({"a": pairs((9, 9)), "b": failing})
    assert to_sorted_rows(tables.read("a")) == [(1, 1)]


def test_table_names_do_not_allow_path_traversal(spark, tmp_path, pairs):
    names = ["../../up", "_hidden", "a*", "a-2a-", ""]
    tables = TableSet(spark, str(tmp_path / "set"))
    tables.replace({name: pairs((index, 0)) for index, name in enumerate(names)})
    assert [tables.read(name).first().k for name in names] == list(range(len(names)))
    assert [path.name for path in tmp_path.iterdir()] == ["set"]


def test_append_is_idempotent_per_batch(spark, tmp_path, pairs, failing):
    table = AppendTable(spark, str(tmp_path / "with space"))
    table.append(1, lambda: pairs((1, 1)), ["v"])
    with pytest.raises(Exception, match="stopped"):
        table.append(11, lambda: failing, ["v"])
    table.append(11, lambda: pairs((2, 2)), ["v"])
    table.append(12, pairs, ["v"])
    assert to_sorted_rows(table.append(1, never)) == [(1, 1)]
    assert to_sorted_rows(table.read()) == [(1, 1), (2, 2)]


def test_totals_apply_out_of_order_batches_exactly_once(
    spark, tmp_path, pairs, failing
):
    table = TotalsTable(spark, str(tmp_path), ["k"])
    table.add(2023, lambda: pairs((1, 10), (None, 1), (2, None)))
    with pytest.raises(Exception, match="stopped"):
        table.add(2022, lambda: failing)
    assert table.applied_batches() == [2023]
    table.add(2022, lambda: pairs((1, 5), (None, 1)))
    table.add(2023, never)
    assert table.applied_batches() == [2023, 2022]
    assert to_sorted_rows(table.read()) == [(None, 2), (1, 15), (2, None)]


def test_merge_replaces_all_rows_with_matching_key(spark, tmp_path, pairs):
    table = MergeTable(spark, str(tmp_path / "with space"), ["k"])
    table.start_with(lambda: pairs((1, 1), (1, 2), (2, 2), (None, 0)))
    table.merge(pairs((1, 10), (3, 30)))
    table.merge(pairs((4, 40)))
    table.merge(pairs((4, None)))
    table.merge(pairs())
    assert to_sorted_rows(table.start_with(never)) == [
        (None, 0),
        (1, 10),
        (2, 2),
        (3, 30),
        (4, None),
    ]


def test_merge_rewrites_only_affected_files_and_read_is_scan_only(
    spark, tmp_path, pairs, no_broadcast, many_partitions
):
    table = MergeTable(spark, str(tmp_path), ["k"])
    initial_files = set(
        table.start_with(lambda: pairs(*((k, 0) for k in range(800)))).inputFiles()
    )
    for key in range(797, 803):
        table.merge(pairs((key, 1)))
    assert to_sorted_rows(table.read()) == [
        (key, int(key >= 797)) for key in range(803)
    ]
    assert (
        len(initial_files & set(table.read().inputFiles()))
        == len(initial_files) - 1
        > 0
    )
    assert not re.search("Exchange|Join", get_physical_plan(table.read()))


def test_materialize_writes_to_shared_folder(spark, pairs):
    shared_dir = files.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(pairs((1, 1))).inputFiles())


def test_scratch_context_removes_only_its_own_folders(spark):
    outer_dir = files.create_scratch_folder(spark)
    with files.short_lived_scratch():
        inner_dir = files.create_scratch_folder(spark)
        assert files.exists(spark, inner_dir)
    assert not files.exists(spark, inner_dir)
    assert files.exists(spark, outer_dir)


def test_materialize_and_clean_up_removes_only_intermediate_files(spark):
    input_df = materialize(spark.range(10))
    intermediate_dfs = []

    def count_remainders():
        intermediate_dfs.append(
            materialize(input_df.groupBy(input_df.id % 3).count().select("count"))
        )
        return intermediate_dfs[0].groupBy().sum("count").toDF("n")

    original_conf = spark.conf.getAll
    assert materialize_and_clean_up(spark, count_remainders).collect() == [(10,)]
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )
    assert input_df.count() == 10
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    def make_fake_session(conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        files.get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///a/"})
        )
        == "hdfs:///a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(make_fake_session({}))
