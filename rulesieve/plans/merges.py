"""Keyed tables that are updated by incremental upserts instead of full rebuilds."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rulesieve.functions.calendar import date_slot, time_slot
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.operators.label_reports import aggregate_phone_totals
from rulesieve.operators.labelling import build_hit_rows, with_rule_hit
from rulesieve.operators.rules import RuleSet
from rulesieve.sinks.keyed import KeyedTable, VersionedTable
from rulesieve.sinks.partitioned import iter_partition_batches, get_distinct_partitions
from rulesieve.sources import selections
from rulesieve.sources.tables import PARTITION_COLUMNS, RESULT_COLUMNS, to_ddl_schema
from rulesieve.storage import materialize, release_materialized

log = logging.getLogger(__name__)

# Deduplication keeps each message's greatest record, comparing these columns in order.
_DEDUP_ORDER = ("file_no", "msg", "event_time", "mobile_id", "the_date")
_PARTITION_SCHEMA = "the_date string, file_no string"


@dataclass(frozen=True)
class LatestResults:
    """Results deduplicated to the most recently delivered record for each message.

    A message whose latest record has no hit is kept as a tombstone, so that merging an older
    batch afterwards cannot restore a stale hit.
    """

    table: KeyedTable

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> LatestResults:
        schema = f"row_key string, {to_ddl_schema(RESULT_COLUMNS)}, msg string, event_time string"
        read_filter = "rule_hit != '' AND date_slot IS NOT NULL"
        return cls(
            KeyedTable.create(
                spark,
                name,
                schema,
                ["row_key"],
                shown=read_filter,
                hidden=("msg", "event_time"),
            )
        )

    def merge(self, messages: DataFrame, rules: RuleSet) -> None:
        """Upsert messages in any order, labelling and writing only records that are new or supersede stored ones."""
        record = struct(*_DEDUP_ORDER)
        latest_df = messages.groupBy("row_key").agg(F.max(record).alias("copy"))
        version = self.table.latest_version() + 1
        if version > 0:
            stored_df = self.table.current(
                messages.select("row_key").distinct()
            ).select("row_key", record.alias("stored"))
            latest_df = latest_df.join(stored_df, "row_key", "left").filter(
                "stored IS NULL OR copy > stored"
            )
        upserts_df = materialize(latest_df.select("row_key", "copy.*"))
        slot_columns = {
            "time_slot": time_slot("event_time"),
            "date_slot": date_slot("the_date"),
        }
        labelled_df = with_rule_hit(ensure_parallelism(upserts_df), rules).withColumns(
            slot_columns
        )
        self.table.merge(
            version, labelled_df.select("row_key", *RESULT_COLUMNS, *self.table.hidden)
        )
        release_materialized(upserts_df)


@dataclass(frozen=True)
class PhoneProfiles:
    """Running totals per phone and label, with a log of the processed partitions.

    A merge writes the new log version first, but it only takes effect once the totals with the same version
    are committed. If a run is interrupted, each partition is therefore either both counted and logged, or neither.
    """

    table: KeyedTable
    merged: VersionedTable

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> PhoneProfiles:
        schema = "mobile_id string, label string, hits bigint, weekend_hits bigint, first_day date, last_day date"
        return cls(
            KeyedTable.create(spark, name, schema, ["mobile_id", "label"]),
            VersionedTable.create(spark, f"{name}_merged", _PARTITION_SCHEMA),
        )

    def merge_hits(self, hits: DataFrame) -> None:
        """Add unprocessed partitions of stored hit rows to the totals."""
        self._merge(hits, lambda df: df)

    def merge_messages(self, messages: DataFrame, rules: RuleSet) -> None:
        """Label unprocessed source partitions and add their hits to the totals."""
        self._merge(messages, lambda df: build_hit_rows(ensure_parallelism(df), rules))

    def _merge(
        self, source_df: DataFrame, to_hits: Callable[[DataFrame], DataFrame]
    ) -> None:
        partitions_df = get_distinct_partitions(source_df)
        for batch in iter_partition_batches(
            partitions_df.dropna().join(
                self._counted(), list(PARTITION_COLUMNS), "left_anti"
            )
        ):
            log.info("%d partitions are new to %s", len(batch), self.table.name)
            batch_df = source_df.filter(selections.partitions(batch))
            version = self.table.latest_version() + 1
            totals_df = materialize(aggregate_phone_totals(to_hits(batch_df)))
            combined_df = (
                totals_df.unionByName(
                    self.table.current(totals_df.select(*self.table.key))
                )
                if version
                else totals_df
            )
            updated_df = combined_df.groupBy(*self.table.key).agg(
                F.sum("hits").alias("hits"),
                F.sum("weekend_hits").alias("weekend_hits"),
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
            )
            # Empty partitions are not logged as processed, so a later run can still pick them up.
            self.merged.keep_only(version - 1, version - 1)
            self.merged.write(
                version,
                self._counted().union(batch_df.select(*PARTITION_COLUMNS)).distinct(),
            )
            self.table.merge(version, updated_df)
            release_materialized(totals_df)
        release_materialized(partitions_df)

    def _counted(self) -> DataFrame:
        return (
            self.merged.read()
            .filter(col("version") == self.table.latest_version())
            .drop("version")
        )
