"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. The rates minimise relative entropy to a
uniform rate, subject to each source's token target and the copy limit. They have the form
``min(limit, uniform * exp(tilt * size))``, where the tilts, one per source, minimise the convex dual.
This affects the fewest documents: a source is upsampled or downsampled mostly through its long documents.

A rate is rounded up if the document's hash is below its fractional part. The resulting deviation from each
source's target is corrected by flipping a few borderline rounding decisions. Text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    nullifzero,
    pmod,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from rulesieve.llm.frames import (
    join_lookup_null_safe,
    uniform,
    unnest_input_columns,
    word_count,
    nest_input_columns,
)
from rulesieve.operators.bounds import collect_at_most
from rulesieve.storage import materialize, release_materialized

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

MAX_SOURCES = 1_000_000
_TOLERANCE = 1e-6
_MAX_STEPS = 200
# Rounding error over n documents grows as sqrt(n), and so does the number of borderline rows needed to correct it.
_BORDERLINE_ROWS_PER_SQRT = 20
_BORDERLINE_ROWS_PER_BUCKET = 200


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, the sampling ``rate`` and the number of ``copies``.

    A budget of ``total_share`` times the corpus size is split among sources by ``weights``: either a mapping
    (missing sources get weight 0) or a function of all sources in code point order, null last. Targets are capped at
    ``max_copies`` times the source size and any excess is redistributed. ``size`` defaults to the ``text`` word count.

    Null is treated as a separate source. Documents of null or zero size get no copies. Rounding is deterministic
    given ``doc_id`` and ``seed``. Duplicate rows count as separate documents, and rows with the same
    source, size and id (including nulls) get the same number of copies.
    """
    if total_share <= 0 or max_copies < 1:
        raise ValueError("total_share must be positive, and max_copies at least 1")
    size = (
        word_count(col("text"))
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    rows = nest_input_columns(
        documents,
        source=col("source").cast("string"),
        size=size,
        draw=uniform(seed, "doc_id"),
    )
    metadata = materialize(rows.drop("row"))
    size_counts = materialize(
        metadata.groupBy("source", "size").agg(count("*").alias("documents"))
    )

    dual = _DualProblem(size_counts, min(total_share, max_copies), max_copies)
    source_weights = (
        weights(dual.sources)
        if callable(weights)
        else [weights.get(source, 0) for source in dual.sources]
    )
    targets = capped_targets(
        np.array(source_weights, float),
        max_copies * dual.sizes,
        total_share * dual.sizes.sum(),
    )
    tilts = dual.solve(targets)
    corrections = _compute_rounding_corrections(
        dual.rated(metadata, tilts, target=targets, documents=dual.documents)
    )
    release_materialized(metadata, size_counts)

    with_rates = dual.rated(rows, tilts, source_size=dual.sizes, target=targets)
    copies = (_stochastic_round() + zeroifnull("change")).cast("int")
    plan = join_lookup_null_safe(
        with_rates, corrections, ["source", "size", "draw"]
    ).withColumn("copies", copies)
    return unnest_input_columns(plan, "size", "source_size", "target", "rate", "copies")


def mix(
    documents: DataFrame,
    weights: Weights,
    size: Column | None = None,
    **settings: float,
) -> DataFrame:
    """Return the resampled corpus, with one unmodified row for each copy assigned by :func:`plan_mix`."""
    size = word_count(col("text")) if size is None else size
    rows = nest_input_columns(
        documents, doc_id=col("doc_id"), source=col("source"), size=size
    )
    plan = plan_mix(rows, weights, size=col("size"), **settings)
    return unnest_input_columns(
        plan.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def capped_targets(weights: np.ndarray, caps: np.ndarray, total: float) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no target exceeds its cap."""
    if len(weights) != len(caps) or not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("every source needs a finite weight that is not negative")
    targets = np.zeros(len(weights))
    nonzero = np.flatnonzero(weights)
    order = nonzero[np.argsort(caps[nonzero] / weights[nonzero], kind="stable")]
    for source, remaining_weight in zip(
        order, np.cumsum(weights[order][::-1])[::-1], strict=True
    ):
        targets[source] = min(caps[source], total * weights[source] / remaining_weight)
        total -= targets[source]
    return targets


class _DualProblem:
    """The dual problem over document counts by source and size. The driver holds only one tilt per source."""

    def __init__(
        self, size_counts: DataFrame, uniform_rate: float, max_copies: int
    ) -> None:
        self.cells = size_counts
        self.uniform_rate = uniform_rate
        self.max_copies = max_copies
        size = col("size")
        totals = size_counts.groupBy("source").agg(
            F.sum("documents"),
            F.sum(size * col("documents")),
            coalesce(F.min(nullifzero(size)), lit(1)),
            F.max(size) + 1,
        )
        stats = sorted(
            collect_at_most(totals, MAX_SOURCES, "sources"),
            key=lambda row: (row[0] is None, row[0]),
        )
        self.sources = [row[0] for row in stats]
        counts = np.array([row[1:] for row in stats], np.int64)
        self.documents, self.sizes, self.shortest, self.longest = counts.reshape(
            -1, 4
        ).T

    def rated(
        self, df: DataFrame, tilts: np.ndarray, **per_source: np.ndarray
    ) -> DataFrame:
        """Add the sampling ``rate`` for ``tilts`` and any ``per_source`` columns. Requires ``source`` and ``size``."""
        columns = {
            "named": pa.array(self.sources, pa.string()),
            "tilt": tilts,
            **per_source,
        }
        lookup = broadcast(self.cells.sparkSession.createDataFrame(pa.table(columns)))
        rate = least(
            self.uniform_rate * exp(col("tilt") * col("size")),
            lit(float(self.max_copies)),
        )
        joined = df.join(lookup, col("source").eqNullSafe(col("named")))
        return joined.withColumn(
            "rate", when(col("size") > 0, rate).otherwise(0.0)
        ).drop("named", "tilt")

    def solve(self, targets: np.ndarray) -> np.ndarray:
        """Find the tilts by Newton's method. The gradient is expected tokens minus targets; the Hessian is diagonal.

        The root is bracketed by the tilts that would give the shortest and the longest document the mean rate.
        The copy limit can push a step outside this bracket, in which case the solver falls back to bisection.
        """
        capped = targets >= self.max_copies * self.sizes
        empty = targets <= 0
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            log_ratio = np.where(
                capped | empty, 0.0, np.log(targets / self.sizes / self.uniform_rate)
            )
            low, high = np.sort(
                [log_ratio / self.shortest, log_ratio / self.longest], axis=0
            )
            tilts = log_ratio / self.longest
            for _ in range(_MAX_STEPS):
                expected, hessian = self._moments(tilts)
                unconverged = ~(capped | empty) & (
                    np.abs(expected - targets) > _TOLERANCE * targets
                )
                if not unconverged.any():
                    return np.select([empty, capped], [-math.inf, math.inf], tilts)
                low, high = np.where(expected < targets, tilts, low), np.where(
                    expected > targets, tilts, high
                )
                # The log of the token count is nearly linear in the tilt, so stepping in log space needs fewer passes.
                step = tilts - np.log(expected / targets) * expected / hessian
                step = np.where(
                    (low < step) & (step < high),
                    step,
                    np.sign(log_ratio) * np.sqrt(low * high),
                )
                tilts = np.where(unconverged, step, tilts)
        raise ArithmeticError("the rates of the mix did not converge")

    def _moments(self, tilts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens = col("rate") * col("size") * col("documents")
        slope = when(col("rate") < self.max_copies, tokens * col("size")).otherwise(0.0)
        by_source = self.rated(self.cells, tilts, number=np.arange(len(tilts))).groupBy(
            "number"
        )
        sums = (
            by_source.agg(F.sum(tokens).alias("taken"), F.sum(slope).alias("hessian"))
            .toArrow()
            .sort_by("number")
        )
        return sums["taken"].to_numpy(), sums["hessian"].to_numpy()


def _stochastic_round() -> Column:
    return floor("rate") + (col("draw") < col("rate") % 1).cast("int")


def _compute_rounding_corrections(rates: DataFrame) -> DataFrame:
    """Return the borderline rows to flip. Each source's shortfall is split across hash buckets of bounded size.

    Bucket 0 is processed last to correct the residual error from the other buckets.
    """
    num_candidates = _BORDERLINE_ROWS_PER_SQRT * sqrt("documents")
    fraction = col("rate") % 1
    num_buckets = ceil(num_candidates / _BORDERLINE_ROWS_PER_BUCKET)
    borderline = rates.filter(
        (fraction > 0)
        & (2 * F.abs(col("draw") - fraction) < num_candidates / col("documents"))
    )
    bucket = pmod(xxhash64("draw"), num_buckets).alias("lane")
    is_up = (col("draw") < fraction).alias("is_up")
    bucketed = materialize(
        borderline.groupBy(
            "source", "size", "draw", num_buckets.alias("lanes"), bucket, is_up
        ).count()
    )

    def compute_flips(
        candidates: DataFrame, residuals: DataFrame, bucket_count: Column
    ) -> DataFrame:
        shortfalls = materialize(
            residuals.groupBy("source").agg(F.sum("shortfall").alias("shortfall"))
        )
        allocated = join_lookup_null_safe(
            candidates, shortfalls, ["source"]
        ).withColumn("shortfall", col("shortfall") / bucket_count)
        schema = "source string, size bigint, draw double, count bigint, change bigint"
        return materialize(
            allocated.groupBy("source", "lane").applyInArrow(
                _select_rounding_flips, schema
            )
        )

    shortfall = (first("target") - F.sum(_stochastic_round() * col("size"))).alias(
        "shortfall"
    )
    residuals = materialize(rates.groupBy("source").agg(shortfall))
    initial_flips = compute_flips(
        bucketed.filter("lane > 0"), residuals, col("lanes") - 1
    )
    final_flips = compute_flips(
        bucketed.filter("lane = 0"),
        residuals.union(initial_flips.selectExpr("source", "-change * count * size")),
        lit(1),
    )
    return initial_flips.union(final_flips).drop("count")


def _select_rounding_flips(calls: pa.Table) -> pa.Table:
    """Return the borderline rows of one bucket whose rounding should flip, with the ``change`` in their copy count.

    Greedily applies the flip that minimises the absolute shortfall until no flip reduces it.
    """
    calls = calls.sort_by([("size", "ascending"), ("draw", "ascending")])
    directions = np.where(calls["is_up"], -1, 1)
    shortfall = calls["shortfall"][0].as_py()
    tokens = calls["size"].to_numpy() * calls["count"].to_numpy()
    changes = np.zeros(len(calls), np.int64)
    while (residuals := np.abs(shortfall - directions * tokens)).min() < abs(shortfall):
        best = residuals.argmin()
        shortfall -= directions[best] * tokens[best]
        changes[best] += directions[best]
        directions[best] *= -1
    corrections = calls.select(["source", "size", "draw", "count"]).append_column(
        "change", pa.array(changes)
    )
    return corrections.filter(changes != 0)
