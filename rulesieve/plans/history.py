"""Labelling runs with rollback support. Overwritten rows are backed up because they often cannot be recomputed."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    regexp_replace,
    when,
)

from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.operators.labelling import build_hit_rows
from rulesieve.operators.rules import RuleSet
from rulesieve.plans.labelling import report_selection
from rulesieve.sinks.keyed import VersionedTable
from rulesieve.sinks.partitioned import PartitionedTable, get_or_create_result_table
from rulesieve.sources.tables import PARTITION_COLUMNS
from rulesieve.storage import materialize, release_materialized

log = logging.getLogger(__name__)


def replaced_rows_table_name(target: PartitionedTable) -> str:
    """Return the name of the backup table for overwritten rows. Its ``file_no`` is prefixed with ``<run_id>:``."""
    return f"{target.name}_replaced"


@dataclass(frozen=True)
class RunHistory:
    """Run history for one target table, stored in companion catalog tables. Other writes are not tracked."""

    target: PartitionedTable
    replaced: PartitionedTable
    written: VersionedTable
    undone: VersionedTable

    @classmethod
    def of(cls, target: PartitionedTable) -> RunHistory:
        spark = target.spark
        return cls(
            target,
            get_or_create_result_table(spark, replaced_rows_table_name(target)),
            VersionedTable.create(
                spark, f"{target.name}_runs", "the_date string, file_no string"
            ),
            VersionedTable.create(
                spark, f"{target.name}_undone", "undone_at timestamp"
            ),
        )

    def label(self, source: DataFrame, selection: Column, rules: RuleSet) -> int:
        """Label the selected messages, overwrite the partitions that have hits, and return the run ID.

        Existing rows are backed up first, so even an interrupted run can be rolled back.
        """
        selected = source.filter(selection)
        report_selection(selected)
        hits = materialize(build_hit_rows(ensure_parallelism(selected), rules))
        partitions = materialize(hits.select(*PARTITION_COLUMNS).distinct())
        self.target.refuse_too_many(partitions.count())

        run_id = (self.written.read().agg(F.max("version")).first()[0] or 0) + 1
        backup_rows = self.target.read_listed(partitions).withColumn(
            "file_no", _run_prefixed_file_no(lit(run_id))
        )
        self.replaced.replace_where(
            col("file_no").startswith(f"{run_id}:"), backup_rows
        )
        # An all-null sentinel row records the run even if it writes no partitions.
        sentinel = create_literal_df(
            self.target.spark, [(None, None)], "the_date string, file_no string"
        )
        self.written.write(run_id, partitions.union(sentinel).hint("rebalance"))
        self.target.overwrite_partitions(hits)
        release_materialized(hits, partitions)
        log.info("run %d wrote to %s", run_id, self.target.name)
        return run_id

    def undo(self, run_id: int) -> None:
        """Roll back the partitions a run wrote, except those overwritten by a later run that is still active.

        Each partition is restored from the backup of the earliest undone run after its latest active run, so runs
        can be undone in any order. The run is marked as undone last, so an interrupted rollback is safe to retry.
        """
        version = col("version")
        write_log = self.written.read()
        if write_log.filter(version == run_id).isEmpty():
            raise ValueError(f"{self.target.name} has no recorded run {run_id}")
        if not self.undone.read().filter(version == run_id).isEmpty():
            return
        keys = list(PARTITION_COLUMNS)
        writes = write_log.join(
            write_log.filter(version == run_id).select(*keys), keys, "left_semi"
        )
        is_active = col("undone_at").isNull() & (version != run_id)
        by_partition = writes.join(self.undone.read(), "version", "left").groupBy(*keys)
        latest_active = by_partition.agg(
            F.max(when(is_active, version).otherwise(0)).alias("standing")
        )
        undone_writes = writes.join(
            latest_active.filter(col("standing") < run_id), keys
        ).filter(version > col("standing"))
        restore_points = materialize(
            undone_writes.groupBy(*keys).agg(F.min(version).alias("version"))
        )

        backup_rows = self.replaced.read_listed(
            restore_points.withColumn("file_no", _run_prefixed_file_no(version))
        )
        self.target.replace_listed(
            restore_points,
            backup_rows.withColumn("file_no", regexp_replace("file_no", r"\A\d+:", "")),
        )
        self.undone.write(
            run_id,
            self.target.spark.range(1).select(current_timestamp().alias("undone_at")),
        )
        release_materialized(restore_points)


def _run_prefixed_file_no(run_id: Column) -> Column:
    return concat(run_id.cast("string"), lit(":"), "file_no")
