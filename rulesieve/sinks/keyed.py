"""Merge-on-read tables with one current row per key, supporting upserts and deletes.

Rewriting a large table for every small merge would cost as much as rebuilding it. Instead, each merge writes
its changes as one partition of ``<name>_changes``, and the view ``<name>`` applies them on top of ``<name>_base``.
Only the changes are ever sorted or shuffled. Merges are atomic: each writes only new partitions and commits
by recording its version in a table property.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from rulesieve.operators.distribution import (
    LookupSize,
    lookup_join,
    get_shuffle_partitions,
)
from rulesieve.sinks.catalog import PARTITIONS_PER_STATEMENT, quote_table_name
from rulesieve.storage import materialize, release_materialized

_STATE_PROPERTY = "rulesieve.merges"
_STORAGE_CLAUSE = "USING ORC OPTIONS (partitionOverwriteMode 'dynamic')"
# A base table without day partitions needs a full rewrite, so defer it until changes reach this fraction of its rows.
_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class VersionedTable:
    """A table with atomic, versioned writes. Writing an existing version overwrites its rows."""

    spark: SparkSession
    name: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema: str) -> VersionedTable:
        columns = f"{schema}, version BIGINT"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_table_name(name)} ({columns}) {_STORAGE_CLAUSE} PARTITIONED BY (version)"
        )
        return cls(spark, name)

    def read(self) -> DataFrame:
        return _refresh_and_read(self.spark, self.name)

    def write(self, version: int, rows: DataFrame) -> None:
        """Write ``rows`` as one version. An empty DataFrame creates no version."""
        _insert(self.spark, self.name, rows.withColumn("version", lit(version)))

    def keep_only(self, first: int, last: int) -> None:
        """Drop the versions outside the inclusive range ``first`` to ``last``."""
        partitions = _list_partitions(self.spark, self.name)
        _drop_partitions(
            self.spark,
            self.name,
            [spec for spec in partitions if not first <= spec["version"] <= last],
        )


class _MergeState(NamedTuple):
    """The last committed version, the earliest change version still needed, and the last version written to the base."""

    version: int = -1
    first_change: int = 0
    folded: int = -1


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer keyed table. After ``max_versions`` merges, the next merge compacts their changes.

    ``day`` optionally names a key column of day numbers. If set, the base table is partitioned by it, and lookups
    and compactions read only the affected days. Otherwise the base table is bucketed by key. Keys must not be null.
    """

    name: str
    key: tuple[str, ...]
    changes: VersionedTable
    shown: str = "true"
    hidden: tuple[str, ...] = ()
    day: str | None = None
    max_versions: int = 16

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: str,
        key: Sequence[str],
        **options: object,
    ) -> KeyedTable:
        """Get or create the table. The view excludes ``hidden`` columns and filters rows by the ``shown`` predicate."""
        changes = VersionedTable.create(
            spark, f"{name}_changes", f"{schema}, deleted BOOLEAN"
        )
        table = cls(name, tuple(key), changes, **options)
        bucketed_layout = f"(version) CLUSTERED BY ({', '.join(key)}) INTO {get_shuffle_partitions(spark)} BUCKETS"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_table_name(table.base)} ({schema}, deleted BOOLEAN, version BIGINT) "
            f"{_STORAGE_CLAUSE} PARTITIONED BY {f'({table.day}, version)' if table.day else bucketed_layout}"
        )
        table._publish(table._state())
        return table

    @property
    def base(self) -> str:
        return f"{self.name}_base"

    @property
    def spark(self) -> SparkSession:
        return self.changes.spark

    def read(self) -> DataFrame:
        """Read the table's public view."""
        return self.spark.table(quote_table_name(self.name))

    def latest_version(self) -> int:
        """Return the version of the last merge, even if it changed nothing, or -1 if there has been none."""
        return self._state().version

    def current(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which has a subset of the key columns. Ignores ``shown``."""
        state = self._state()
        source_dfs = [self._base_rows(state), self._change_rows(state)]
        if self.day in keys_df.columns:
            day_filter = self._on_days_of(keys_df)
            source_dfs = [df.filter(day_filter) for df in source_dfs]
        lookup_size = LookupSize.of(keys_df)
        base_df, changes_df = (
            lookup_join(df, keys_df, keys_df.columns, "left_semi", lookup_size)
            for df in source_dfs
        )
        return (
            self._newest(changes_df.unionByName(base_df))
            .filter(~col("deleted"))
            .select(*self._columns)
        )

    def merge(
        self, version: int, upserts_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> None:
        """Apply upserts and deletes as ``version``. Do nothing if that version is already committed."""
        state = self._state()
        if version <= state.version:
            return
        self._drop_unused(state)
        changes_df = upserts_df.withColumn("deleted", lit(False))
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.select(*self.key, lit(True).alias("deleted")), True
            )
        if state.version >= 0 and version - state.first_change < self.max_versions:
            self.changes.write(version, changes_df.hint("rebalance"))
            state = state._replace(version=version)
        else:
            state = self._fold(state, version, changes_df)
        serialized_state = " ".join(map(str, state))
        self.spark.sql(
            f"ALTER TABLE {quote_table_name(self.base)} SET TBLPROPERTIES ('{_STATE_PROPERTY}' = '{serialized_state}')"
        )
        self._publish(state)
        self._drop_unused(state)

    def _fold(
        self, state: _MergeState, version: int, changes_df: DataFrame
    ) -> _MergeState:
        all_changes_df = changes_df.withColumn("version", lit(version)).unionByName(
            self._change_rows(state)
        )
        pending_df = materialize(self._newest(all_changes_df))
        base_df = self._base_rows(state)
        if (
            not self.day
            and state.folded >= 0
            and pending_df.count() < _COMPACTION_THRESHOLD * base_df.count()
        ):
            self.changes.write(version, pending_df)
            state = _MergeState(version, version, state.folded)
        else:
            base_df = (
                base_df.filter(self._on_days_of(pending_df)) if self.day else base_df
            )
            unchanged_df = base_df.filter(~col("deleted")).join(
                pending_df, list(self.key), "left_anti"
            )
            # Retain tombstones until the next compaction, so a fully deleted day still gets a superseding version.
            repartitioned_df = (
                pending_df.hint("rebalance", self.day)
                if self.day
                else pending_df.repartition(*self.key)
            )
            _insert(
                self.spark,
                self.base,
                unchanged_df.unionByName(repartitioned_df).withColumn(
                    "version", lit(version)
                ),
            )
            state = _MergeState(version, version + 1, version)
        release_materialized(pending_df)
        return state

    def _publish(self, state: _MergeState) -> None:
        visible_columns = ", ".join(
            name for name in self._columns if name not in self.hidden
        )
        changes_subquery = f"(SELECT * FROM {quote_table_name(self.changes.name)} WHERE {self._live_changes(state)})"
        command = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(quote_table_name(self.name))
            else "CREATE VIEW"
        )
        self.spark.sql(f"""
            {command} {quote_table_name(self.name)} AS
            SELECT {visible_columns}
            FROM (SELECT * FROM {quote_table_name(self.base)} WHERE {self._live_base(state)}) AS base
            ANTI JOIN {changes_subquery} AS changed ON {" AND ".join(f"base.{name} = changed.{name}" for name in self.key)}
            WHERE NOT deleted AND ({self.shown})
            UNION ALL
            SELECT {visible_columns}
            FROM (
              SELECT *, row_number() OVER (PARTITION BY {", ".join(self.key)} ORDER BY version DESC) AS age
              FROM {changes_subquery}
            )
            WHERE age = 1 AND NOT deleted AND ({self.shown})
            """)

    def _drop_unused(self, state: _MergeState) -> None:
        """Drop superseded partitions and uncommitted partitions left by an interrupted merge."""
        self.changes.keep_only(state.first_change, state.version)
        partitions = _list_partitions(self.spark, self.base)
        compacted_days = self._last_folded_days(state)
        candidates = (
            spec
            for spec in partitions
            if spec["version"] > state.folded or spec.get(self.day) in compacted_days
        )
        _drop_partitions(
            self.spark,
            self.base,
            [spec for spec in candidates if spec["version"] != state.folded],
        )

    def _state(self) -> _MergeState:
        properties = dict(
            self.spark.sql(
                f"SHOW TBLPROPERTIES {quote_table_name(self.base)}"
            ).collect()
        )
        return _MergeState(*map(int, properties.get(_STATE_PROPERTY, "").split()))

    def _last_folded_days(self, state: _MergeState) -> set[int | None]:
        return {
            spec.get(self.day)
            for spec in _list_partitions(self.spark, self.base)
            if spec["version"] == state.folded
        }

    def _live_base(self, state: _MergeState) -> str:
        if not self.day:
            return f"version = {state.folded}"
        replaced_predicate = _in_predicate(
            self.day, sorted(self._last_folded_days(state))
        )
        return f"version = {state.folded} OR version < {state.folded} AND NOT {replaced_predicate}"

    def _live_changes(self, state: _MergeState) -> str:
        return f"version >= {state.first_change} AND version <= {state.version}"

    def _base_rows(self, state: _MergeState) -> DataFrame:
        return _refresh_and_read(self.spark, self.base).filter(self._live_base(state))

    def _change_rows(self, state: _MergeState) -> DataFrame:
        return self.changes.read().filter(self._live_changes(state))

    def _on_days_of(self, rows: DataFrame) -> Column:
        """Build a filter for the days in ``rows``. Collecting them is safe because days have low cardinality."""
        return expr(
            _in_predicate(
                self.day, [day for (day,) in rows.select(self.day).distinct().collect()]
            )
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("version"))
        )
        return (
            changes_df.withColumn("age", version_rank)
            .filter(col("age") == 1)
            .drop("age")
        )

    @property
    def _columns(self) -> list[str]:
        return (
            self.spark.table(quote_table_name(self.changes.name))
            .drop("deleted", "version")
            .columns
        )


def _in_predicate(column: str, values: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(map(str, values))})" if values else "false"


def _refresh_and_read(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(quote_table_name(table))
    return spark.table(quote_table_name(table))


def _insert(spark: SparkSession, table: str, rows: DataFrame) -> None:
    rows.select(*spark.table(quote_table_name(table)).columns).write.insertInto(
        quote_table_name(table), overwrite=True
    )
    spark.catalog.refreshTable(quote_table_name(table))


def _list_partitions(spark: SparkSession, table: str) -> list[dict[str, int]]:
    """Collect a table's partition specs. Assumes it retains only a few versions (per day, if partitioned by day)."""
    split_paths = (
        name.split("/")
        for (name,) in spark.sql(f"SHOW PARTITIONS {quote_table_name(table)}").collect()
    )
    return [
        {column: int(value) for column, value in (part.split("=") for part in parts)}
        for parts in split_paths
    ]


def _drop_partitions(
    spark: SparkSession, table: str, partitions: Sequence[dict[str, int]]
) -> None:
    clauses = (
        ", ".join(f"{column} = {value}" for column, value in spec.items())
        for spec in partitions
    )
    for batch in batched(clauses, PARTITIONS_PER_STATEMENT):
        spark.sql(
            f"ALTER TABLE {quote_table_name(table)} DROP IF EXISTS {', '.join(f'PARTITION ({clause})' for clause in batch)}"
        )
