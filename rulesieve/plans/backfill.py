"""Resumable labelling backfills and audits of randomly sampled days."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched, takewhile

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.bounds import collect_at_most
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.operators.labelling import build_hit_rows
from rulesieve.operators.rules import RuleSet
from rulesieve.sinks.partitioned import PartitionedTable
from rulesieve.sources import selections
from rulesieve.storage import exists, materialize, release_materialized

log = logging.getLogger(__name__)

# Default date range (inclusive) from which audits sample days.
AUDIT_PERIOD = (date(2020, 1, 2), date(2022, 1, 1))
DAYS_PER_STEP = 31
MAX_DAYS = 100_000


class BackfillError(RuntimeError):
    """Raised when a day cannot be labelled. All earlier days have completed."""

    def __init__(self, day: str) -> None:
        super().__init__(f"the backfill failed on {day}")
        self.day = day


@dataclass(frozen=True)
class BackfillCheckpoint:
    """Tracks a backfill's completed days in a shared directory so that any later process can resume it."""

    spark: SparkSession
    folder: str

    def read(self) -> set[str]:
        if not exists(self.spark, self.folder):
            return set()
        return _collect_distinct_dates(
            self.spark.read.schema("the_date string").parquet(self.folder)
        )

    def add(self, days: Sequence[str]) -> None:
        create_literal_df(self.spark, zip(days), "the_date string").coalesce(
            1
        ).write.parquet(self.folder, mode="append")


def backfill(
    source: DataFrame,
    days: DataFrame,
    rules: RuleSet,
    target: PartitionedTable,
    checkpoint: BackfillCheckpoint | None = None,
    days_per_step: int = DAYS_PER_STEP,
    is_ready: Callable[[str], bool] = lambda day: True,
) -> Counter[str]:
    """Label every load batch of each ``the_date`` in ``days``, skipping days already recorded in ``checkpoint``.

    Each step labels multiple days in one Spark job and splits the write as the partition count requires.
    If reading or labelling fails, the step is bisected until the first failing day is isolated.
    A day also fails if ``is_ready`` returns false, e.g. because upstream has not finalized it. On failure,
    earlier days are kept and BackfillError identifies the failing day. Returns the hit rows written per day.
    """
    hits_per_day: Counter[str] = Counter()

    def label_days(step_days: Sequence[str]) -> None:
        try:
            hits = materialize(
                build_hit_rows(
                    ensure_parallelism(source.filter(selections.days(step_days))), rules
                )
            )
        except AnalysisException:
            raise
        except (PySparkException, Py4JJavaError) as error:
            if len(step_days) == 1:
                raise BackfillError(step_days[0]) from error
            log.warning(
                "labelling %s through %s failed; trying it in halves",
                step_days[0],
                step_days[-1],
            )
            hits = None
        if hits is None:
            label_days(step_days[: len(step_days) // 2])
            label_days(step_days[len(step_days) // 2 :])
            return
        write_stats = target.overwrite_partitions(hits, any_number=True)
        log.info(
            "wrote %d rows for %s through %s to %s",
            write_stats.rows,
            step_days[0],
            step_days[-1],
            target.name,
        )
        hits_per_day.update(dict(hits.groupBy("the_date").count().collect()))
        release_materialized(hits)
        if checkpoint:
            checkpoint.add(step_days)

    pending_days = sorted(
        _collect_distinct_dates(days) - (checkpoint.read() if checkpoint else set())
    )
    ready_days = list(takewhile(is_ready, pending_days))
    for day_batch in batched(ready_days, days_per_step):
        label_days(day_batch)
    if len(ready_days) < len(pending_days):
        raise BackfillError(pending_days[len(ready_days)])
    return hits_per_day


def audit_sampled_days(
    source: DataFrame, samples: DataFrame, rules: RuleSet, target: PartitionedTable
) -> DataFrame:
    """Label each distinct sampled day once, and return every sample with its ``hit_rows`` and ``target_rows``."""
    hits_per_day = backfill(source, samples, rules, target)
    hit_counts = create_literal_df(
        source.sparkSession, hits_per_day.items(), "the_date string, hit_rows bigint"
    )
    target_rows = target.read(selections.days(_collect_distinct_dates(samples)))
    target_counts = target_rows.groupBy("the_date").agg(count("*").alias("target_rows"))
    report = samples.join(hit_counts, "the_date", "left").join(
        target_counts, "the_date", "left"
    )
    return report.fillna(0).select(*samples.columns, "hit_rows", "target_rows")


def _collect_distinct_dates(days: DataFrame) -> set[str]:
    return {
        day
        for (day,) in collect_at_most(
            days.select("the_date").distinct(), MAX_DAYS, "days"
        )
    }
