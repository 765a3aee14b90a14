"""Parquet tables with atomic commits.

Every write goes to a new folder of plain Parquet files and becomes visible only once a commit
marker is added to it. A job that fails midway therefore leaves the table unchanged. Files are never
overwritten, renamed or deleted, which also makes the tables safe on object stores. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from salesmart.operators.aggregates import totals
from salesmart.operators.frames import materialize
from salesmart.operators.joins import balanced_lookup, lookup
from salesmart.operators.merge import upsert_rows, upsert_range_partitioned
from salesmart.session import map_concurrently
from salesmart.sources import files

STORED_IN = "_stored_in"

_MARKER = "_COMMITTED"
_SCHEMA = "_schema.json"
# Manifest of the files from earlier commits that a merged version still references.
_KEPT_FILES = "_kept_files.json"
# Commit folder names are partition values, which orders a table's rows by commit.
_COMMIT_NAME = re.compile(r"commit=(?P<sequence>\d+)_(?P<label>[^_]+)_\w+")


class CommitLog:
    """The completed commits under a path, oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folders(self, label: int | str = "*") -> list[str]:
        """List the folders of completed commits, optionally filtered by label."""
        markers = files.glob_paths(
            self.spark, self.path, f"commit=*_{label}_*/{_MARKER}"
        )
        return [posixpath.dirname(marker) for marker in markers]

    def exists(self) -> bool:
        """Return whether any commit has completed."""
        return self._last_finished() is not None

    def latest(self) -> str:
        """Return the folder of the latest completed commit."""
        folder = self._last_finished()
        if folder is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return folder

    @contextmanager
    def commit(self, label: int | str = "all") -> Iterator[str]:
        """Yield a new folder to write to, and mark it as committed if the block succeeds."""
        previous = self._last_finished()
        sequence = int(_parse_commit_name(previous)["sequence"]) + 1 if previous else 0
        folder = f"{self.path}/commit={sequence:010d}_{label}_{uuid.uuid4().hex[:12]}"
        yield folder
        files.write_text(self.spark, f"{folder}/{_MARKER}", "")

    def _last_finished(self) -> str | None:
        # Searching newest first normally checks just one marker, regardless of history length.
        newest_first = reversed(files.glob_paths(self.spark, self.path, "commit=*"))
        committed = (
            path
            for path in newest_first
            if files.exists(self.spark, f"{path}/{_MARKER}")
        )
        return next(committed, None)


class SnapshotTable(CommitLog):
    """A table that is fully replaced on each write."""

    def read(self) -> DataFrame:
        return _read(self.spark, self.latest())

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Commit `df` as the new snapshot and return it read back from storage."""
        with self.commit() as folder:
            return _write(df, folder, partition_by)

    def ensure(
        self, compute: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table, computing and writing it first if it does not exist."""
        return self.read() if self.exists() else self.replace(compute(), partition_by)


class TableSet(CommitLog):
    """Named tables that are replaced in one atomic commit, so readers never see a partial update."""

    def read(self, name: str) -> DataFrame:
        return _read(self.spark, f"{self.latest()}/{_encode_folder_name(name)}")

    @contextmanager
    def writer(self) -> Iterator[Callable[..., DataFrame]]:
        """Yield `write(name, rows, partition_by)`. The written tables replace the set on success."""
        with self.commit() as folder:

            def write(
                name: str, rows: DataFrame, partition_by: Sequence[str] = ()
            ) -> DataFrame:
                return _write(
                    rows, f"{folder}/{_encode_folder_name(name)}", partition_by
                )

            yield write

    def replace(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Replace the whole set by writing `tables` concurrently, and return the written tables."""
        with self.writer() as write:
            written_dfs = map_concurrently(
                self.spark, lambda name: write(name, tables[name], partition_by), tables
            )
        return dict(zip(tables, written_dfs))

    def merge(
        self,
        changes: Mapping[str, DataFrame],
        keys: Mapping[str, Sequence[str]],
        unique: Collection[str] = (),
    ) -> dict[str, DataFrame]:
        """Upsert into every table in the set, as in `MergeTable.merge`, in one atomic commit.

        Existing rows may have duplicate keys, except in the tables listed in `unique`.
        """
        previous = self.latest()
        with self.commit() as folder:

            def merge_table(name: str) -> None:
                old_folder, new_folder = (
                    f"{commit}/{_encode_folder_name(name)}"
                    for commit in (previous, folder)
                )
                _write_merged(
                    old_folder,
                    changes[name],
                    keys[name],
                    new_folder,
                    keys_repeat=name not in unique,
                )

            map_concurrently(self.spark, merge_table, changes)
        return {name: self.read(name) for name in changes}


class AppendTable(CommitLog):
    """An append-only table whose writes are idempotent by batch ID."""

    def read(self) -> DataFrame:
        schema = _read_stored_schema(self.spark, self.latest()).add(
            "commit", StringType()
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*self.folders()).drop("commit")

    def last_batch(self) -> DataFrame:
        """Read the most recently committed batch."""
        return _read(self.spark, self.latest())

    def append(
        self,
        batch_id: int,
        compute: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute and append a batch unless it is already committed, and return its stored rows."""
        batch_folders = self.folders(batch_id)
        if batch_folders:
            return _read(self.spark, batch_folders[0])
        batch_df = compute()
        with self.commit(batch_id) as folder:
            _write(batch_df, folder, partition_by)
        return _read(self.spark, folder)


class TotalsTable(SnapshotTable):
    """Running totals per key. Batches can arrive in any order and are applied at most once.

    The totals and the batch ID are committed atomically, so they stay consistent after a failure.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def applied_batches(self) -> list[int]:
        """Return the IDs of the batches included in the totals, in commit order."""
        return [int(_parse_commit_name(folder)["label"]) for folder in self.folders()]

    def add(self, batch_id: int, compute: Callable[[], DataFrame]) -> None:
        """Add the batch's non-key columns to the totals, unless it has already been applied."""
        if self.folders(batch_id):
            return
        df = compute()
        if self.exists():
            df = self.read().unionByName(df)
        measures = [column for column in df.columns if column not in self.keys]
        with self.commit(batch_id) as folder:
            _write(totals(df, self.keys, measures), folder)


class MergeTable(SnapshotTable):
    """A large copy-on-write table whose upserts rewrite only the files containing changed keys.

    Files are range-partitioned by key, so updates to recent orders touch few of them. Each version
    lists the earlier files it retains, so reads are plain scans regardless of the merge history.
    Set `keys_repeat` if existing rows may have duplicate keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        keys_repeat: bool = False,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.keys_repeat = keys_repeat

    def start_with(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, initializing it from `compute` if it does not exist."""
        return self.ensure(lambda: cluster_by_keys(compute(), self.keys))

    def merge(self, changes: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
        """Upsert `changes`, replacing all matching rows. Its keys must be unique and non-null.

        Returns the merged table plus the `notes` columns of `changes`, which are null in all other
        rows. These are stored in the rewritten files to avoid a join, but `read` omits them.

        If existing keys are unique, `changes` may include the `source_file_checksum` of each row
        being replaced (null for inserts). This avoids scanning the table for those keys again.
        """
        previous = self.latest()
        with self.commit() as folder:
            return _write_merged(
                previous, changes, self.keys, folder, self.keys_repeat, notes
            )


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by `keys`, splitting hot keys by source partition ID to limit skew."""
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.repartitionByRange(*keys, "_origin").drop("_origin")


def source_file_checksum() -> Column:
    """Return the CRC32 checksum of each row's source file name.

    It is much cheaper to shuffle than the name. Files that collide are rewritten together.
    """
    return F.crc32(F.col("_metadata.file_name").cast("binary")).alias(STORED_IN)


def _file_name_checksum(path: str) -> int:
    return zlib.crc32(posixpath.basename(path).encode())


def _parse_commit_name(folder: str) -> re.Match:
    return _COMMIT_NAME.fullmatch(posixpath.basename(folder))


def _encode_folder_name(name: str) -> str:
    """Encode a table name, which may come from the data, as a safe, collision-free folder name."""
    return (
        re.sub(r"^_|[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", name) or "-"
    )


def _write(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    df.write.parquet(folder, partitionBy=list(partition_by))
    files.write_text(df.sparkSession, f"{folder}/{_SCHEMA}", df.schema.json())
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _read_stored_schema(spark: SparkSession, folder: str) -> StructType:
    return StructType.fromJson(
        json.loads(files.read_text(spark, f"{folder}/{_SCHEMA}"))
    )


def _read(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(_read_stored_schema(spark, folder))
    return reader.parquet(folder, *_kept_files(spark, folder))


def _kept_files(spark: SparkSession, folder: str) -> list[str]:
    if not files.exists(spark, f"{folder}/{_KEPT_FILES}"):
        return []
    table_root = folder[: folder.rindex("/commit=")]
    return [
        table_root + path
        for path in json.loads(files.read_text(spark, f"{folder}/{_KEPT_FILES}"))
    ]


def _write_merged(
    previous: str,
    changes: DataFrame,
    keys: Sequence[str],
    folder: str,
    keys_repeat: bool,
    notes: Sequence[str] = (),
) -> DataFrame:
    """Rewrite the files of `previous` that contain changed keys, and list the rest in a manifest."""
    spark = changes.sparkSession
    target_df = _read(spark, previous)
    if STORED_IN in changes.columns:
        matched_keys = changes.where(F.isnotnull(STORED_IN)).select(*keys, STORED_IN)
    else:
        join_fn = balanced_lookup if keys_repeat else lookup
        matched_keys = join_fn(
            target_df.select(*keys, source_file_checksum()),
            changes.select(*keys),
            keys,
            "left_semi",
        )
    if not keys_repeat:
        # The rewrite reuses these keys and needs accurate size statistics for planning.
        matched_keys = materialize(matched_keys)
    touched_checksums = {
        row[STORED_IN] for row in matched_keys.select(STORED_IN).distinct().collect()
    }

    paths = [
        *files.glob_paths(spark, previous, "part-*"),
        *_kept_files(spark, previous),
    ]
    touched_paths = [
        path for path in paths if _file_name_checksum(path) in touched_checksums
    ]
    retained_paths = sorted(set(paths) - set(touched_paths))

    def read_files(file_paths: Sequence[str]) -> DataFrame:
        df = (
            spark.read.schema(target_df.schema).parquet(*file_paths)
            if file_paths
            else target_df.limit(0)
        )
        null_columns = (
            F.lit(None).cast(changes.schema[name].dataType).alias(name)
            for name in notes
        )
        return df.select("*", *null_columns)

    touched_df = read_files(touched_paths)
    changes = changes.to(touched_df.schema)
    if keys_repeat:
        merged_df = cluster_by_keys(
            upsert_rows(touched_df, changes, keys, keys_repeat), keys
        )
    else:
        merged_df = upsert_range_partitioned(
            touched_df, changes, keys, matched_keys.select(*keys)
        )
    merged_df.write.parquet(folder)
    relative_paths = [path[path.rindex("/commit=") :] for path in retained_paths]
    files.write_text(spark, f"{folder}/{_SCHEMA}", target_df.schema.json())
    files.write_text(spark, f"{folder}/{_KEPT_FILES}", json.dumps(relative_paths))
    return (
        spark.read.schema(merged_df.schema)
        .parquet(folder)
        .unionByName(read_files(retained_paths))
    )
