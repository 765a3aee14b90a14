"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.frames import cached
from salesmart.schema import SALES
from salesmart.session import default_settings
from salesmart.sources.files import short_lived_scratch

# State grows with the data, so keep it on executor disk in RocksDB, with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_sales(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream sales from the Parquet files in `input_dir`, passing `options` to the file source."""
    reader = spark.readStream.schema(SALES.schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(input_dir)


class StreamJob(ABC):
    """Base class for a streaming query that writes to tables under `output_dir`.

    Spark checkpoints a batch's offsets before running it and replays an interrupted batch with the
    same ID on restart. Table writes are idempotent per batch ID, which gives exactly-once
    semantics even when a batch writes to multiple tables.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .foreachBatch(self._run_batch)
        )
        with default_settings(self.spark, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, then stop and return `result()`."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            self.process(batch_df, batch_id)


class StatefulStreamJob(StreamJob):
    """Base class for stateful jobs, e.g. using `deduplicate_stream` or `build_version_changelog`."""

    output_mode = "update"

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store. Force evaluation even if the batch was
        # already written, and cache it to avoid evaluating it twice.
        with cached(batch_df):
            batch_df.count()
            super()._run_batch(batch_df, batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. The aggregation emits every row updated by a batch. A row is
    new if it has not been seen in a batch with a different start time.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new.alias("_new"))
        .where("_new")
        .drop("_new")
    )


def build_version_changelog(
    stream_df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Emit each row that becomes the highest version of its key with `sign` 1, and retract the
    row it supersedes with `sign` -1.

    The state for a key holds one entry per distinct version and batch in which it arrived.
    Duplicates within a batch are combined before the shuffle.
    """
    row = F.struct(version_col, *stream_df.drop(*keys, version_col).columns).alias(
        "row"
    )
    timestamped_df = stream_df.select(
        *keys, F.struct(row, F.current_timestamp().alias("at")).alias("seen")
    )
    prior_entries = F.filter("seen", lambda entry: entry.at != F.current_timestamp())
    current = F.array_max("seen.row")
    previous = F.array_max(prior_entries.row)

    def with_sign(record: Column, sign: int) -> Column:
        return record.withField("sign", F.lit(sign))

    return (
        timestamped_df.groupBy(*keys)
        .agg(F.collect_set("seen").alias("seen"))
        .where(previous.isNull() | (current[version_col] > previous[version_col]))
        .select(
            *keys,
            F.inline(
                F.array_compact(F.array(with_sign(current, 1), with_sign(previous, -1)))
            ),
        )
    )
