"""Shared streaming utilities: the file source, checkpointing and replay-safe micro-batch processing."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rulesieve.session import session_settings
from rulesieve.sinks.keyed import KeyedTable
from rulesieve.sinks.partitioned import PartitionedTable
from rulesieve.sources.tables import Columns, to_ddl_schema
from rulesieve.storage import is_file, read_text

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# By default, Spark ignores new files whose timestamp is more than a week older than the newest file's.
_MAX_FILE_AGE = "36500d"
# There is no watermark, so state is never evicted. Unless the session overrides these settings, state is kept
# in RocksDB rather than on the heap, and each micro-batch checkpoints only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    columns: Columns,
    files_per_increment: int = 10_000,
) -> DataFrame:
    """Stream Parquet data from a folder or a single file. A backlog is split across multiple micro-batches."""
    options = {"maxFilesPerTrigger": files_per_increment, "maxFileAge": _MAX_FILE_AGE}
    reader = spark.readStream.schema(to_ddl_schema(columns)).options(**options)
    # The file source accepts only folders and globs, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{location[:-1]}[{location[-1]}]" if is_file(spark, location) else location
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the micro-batch where it first appears. Use with :meth:`StreamRunner.for_each`.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines them before
    the shuffle. A row is new if all its occurrences have the same micro-batch timestamp, which is stable on replay.
    """
    timestamped_df = stream_df.withColumn("seen_at", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries with a given checkpoint location and trigger interval.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    """

    progress_folder: str
    interval: str | None = None

    def appending(
        self, stream_df: DataFrame, table: PartitionedTable
    ) -> StreamingQuery:
        """Append each micro-batch to ``table`` exactly once, even if it is replayed."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a fresh stream never shares commit markers with an old one.
            query_id = json.loads(
                read_text(table.spark, f"{self.progress_folder}/metadata")
            )["id"]
            table.append_once(batch_df, query_id, batch_id)

        return self.for_each(stream_df, append_batch)

    def for_each(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each micro-batch's new or changed rows and its ID. A restart may replay a batch."""
        # Spark disables AQE for stateful streams, but ``batch_fn`` runs ordinary batch jobs, so restore the setting.
        batch_settings = {
            _AQE_ENABLED_KEY: stream_df.sparkSession.conf.get(_AQE_ENABLED_KEY)
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # Consuming every row also commits the stream's state, even when ``batch_fn`` is a no-op.
                batch_df.count()
                with session_settings(batch_df.sparkSession, batch_settings):
                    batch_fn(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        with session_settings(
            stream_df.sparkSession, _get_state_settings(stream_df.sparkSession)
        ):
            return self._configured(
                stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
            ).start()

    def upserting(self, stream_df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert each micro-batch's changed rows into ``table``, which skips batches it has already applied."""
        return self.for_each(
            stream_df, lambda batch_df, batch_id: table.merge(batch_id, batch_df)
        )

    def _configured(self, writer: DataStreamWriter) -> DataStreamWriter:
        writer = writer.option("checkpointLocation", self.progress_folder)
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    return {
        key: spark.conf.get(key, default) for key, default in _STATE_SETTINGS.items()
    }
