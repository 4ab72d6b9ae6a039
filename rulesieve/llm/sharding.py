"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only DataFrame functions.

Rows are ordered by a hashed key. Each pass counts the exact bytes and rows between candidate boundaries
(probes), and refines only the bins that are too large for one task or where a splitter is not yet within
tolerance. The counts then determine the shard and first slot of each key range, so the full rows are
shuffled only once and no shard has to be processed by a single task.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from rulesieve.llm.frames import unnest_input_columns, nest_input_columns
from rulesieve.operators.distribution import get_shuffle_partitions
from rulesieve.storage import materialize, release_materialized

_GROUP_BITS, _MEMBER_BITS = 36, 26
_KEY_BITS = _GROUP_BITS + _MEMBER_BITS
_PROBES_PER_PASS = 4_096
# Cap the range count to bound the histogram and its broadcast. At the cap, ranges may exceed ``range_bytes``.
_MAX_RANGES = 100_000


class _Bin(NamedTuple):
    """A histogram bin covering the keys in ``[low, low + 2 ** bits)``."""

    low: int
    bits: int
    bytes: int
    rows: int
    divisible: bool

    def exceeds(self, limits: tuple[float, float]) -> bool:
        return self.bytes > limits[0] or self.rows > limits[1]


@dataclass
class _Placement:
    low: int
    shard: int
    range_id: int
    first_slot: int


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    group: Column | None = None,
    tolerance: float = 0.001,
    range_bytes: int = 512 * 1024 * 1024,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus one), ``shard`` and ``slot`` (a contiguous 0-based index per shard).

    Rows are ordered pseudo-randomly by ``doc_id``. Rows with the same ``group`` are adjacent, and are split
    only when a shard boundary must fall inside the group. Each boundary is within ``tolerance`` times the
    shard size in bytes of its ideal offset, or otherwise at the nearest document boundary.

    A null text has size 1. Rows with a null id are assigned by their text. Duplicate rows get adjacent slots
    in one shard, unless there are too many for one task, in which case they are split like a group. With fewer
    documents than shards, some shards are empty. The result is partitioned into sorted ranges, each belonging
    to one shard and holding at most about ``range_bytes``.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive, and tolerance not negative")
    size = zeroifnull(octet_length("text")).cast("bigint") + 1
    keyed_df = nest_input_columns(documents, key=_sort_key(group, seed), size=size)
    bins, bin_expr, limits = _build_histogram(
        keyed_df, num_shards, tolerance, range_bytes
    )
    if skewed_bin_starts := [
        bin_.low for bin_ in bins if bin_.rows > 1 and bin_.exceeds(limits)
    ]:
        keyed_df = _disambiguate_keys(keyed_df, bin_expr.isin(skewed_bin_starts))
        bins, bin_expr, limits = _build_histogram(
            keyed_df, num_shards, tolerance, range_bytes
        )

    placements = list(_assign_bins(bins, num_shards, limits))
    schema = "array<struct<low: bigint, shard: int, range_id: int, first_slot: bigint>>"
    placements_array = from_json(
        lit(json.dumps([asdict(placement) for placement in placements])), schema
    )
    placements_df = documents.sparkSession.range(0, 1, 1, 1).select(
        inline(placements_array)
    )
    num_ranges = placements[-1].range_id + 1 if placements else 1
    partitioned_df = (
        keyed_df.withColumn("low", bin_expr)
        .join(broadcast(placements_df), "low")
        .repartitionById(num_ranges, "range_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("range_id").orderBy("key", "row.doc_id", "size")
    )
    return unnest_input_columns(
        partitioned_df.withColumn("slot", col("first_slot") + row_number - 1),
        "size",
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, with one Parquet file per sorted range."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _sort_key(group: Column | None, seed: int) -> Column:
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    if group is None:
        return shiftrightunsigned(row_hash, 64 - _KEY_BITS)
    group_hash = shiftrightunsigned(xxhash64(lit(seed), group), 64 - _GROUP_BITS)
    return shiftleft(group_hash, _MEMBER_BITS) + shiftrightunsigned(
        row_hash, 64 - _MEMBER_BITS
    )


def _disambiguate_keys(df: DataFrame, is_skewed: Column) -> DataFrame:
    """Salt skewed keys. The salt depends on row order, so it is materialized to stay stable across retries."""
    salt = shiftrightunsigned(
        xxhash64(monotonically_increasing_id()), 64 - _MEMBER_BITS
    )
    salted_df = materialize(
        df.filter(is_skewed).withColumn("key", col("key").bitwiseXOR(salt))
    )
    return df.filter(~is_skewed).union(salted_df)


def _build_histogram(
    df: DataFrame, num_shards: int, tolerance: float, range_bytes: int
) -> tuple[list[_Bin], Column, tuple[float, float]]:
    """Return the final bins in key order, a key-to-bin expression, and the (byte, row) limits per range."""
    sizes_df = materialize(df.select("key", "size"))
    agg_exprs = [zeroifnull(F.sum("size")), count("*"), F.min("key") < F.max("key")]
    root_bin = _Bin(0, _KEY_BITS, *sizes_df.agg(*agg_exprs).first())
    num_ranges = min(
        max(
            math.ceil(root_bin.bytes / range_bytes),
            get_shuffle_partitions(sizes_df.sparkSession),
        ),
        _MAX_RANGES,
    )
    limits = (root_bin.bytes / num_ranges, 2 * root_bin.rows / num_ranges)

    bins = [root_bin] if root_bin.rows else []
    bin_expr = lit(0).cast("bigint")
    while bins_to_split := _find_bins_to_split(bins, num_shards, tolerance, limits):
        num_probes = max(
            _PROBES_PER_PASS, 2 * sum(bin_.bytes for bin_ in bins_to_split) / limits[0]
        )
        # Only bins from the latest pass can need splitting, so they all have the same width.
        (bits,) = {bin_.bits for bin_ in bins_to_split}
        finer_bits = max(
            bits - max(math.ceil(math.log2(num_probes / len(bins_to_split))), 1), 0
        )
        needs_split = expr(
            f"{_bin_start(bits)} IN ({', '.join(f'{bin_.low}L' for bin_ in bins_to_split)})"
        )
        bin_stats = (
            sizes_df.filter(needs_split)
            .groupBy(expr(_bin_start(finer_bits)))
            .agg(*agg_exprs)
            .collect()
        )
        bins = sorted(
            [
                *(set(bins) - bins_to_split),
                *(_Bin(low, finer_bits, *stats) for low, *stats in bin_stats),
            ]
        )
        bin_expr = when(needs_split, expr(_bin_start(finer_bits))).otherwise(bin_expr)
    release_materialized(sizes_df)
    return bins, bin_expr, limits


def _bin_start(bits: int) -> str:
    return f"shiftleft(shiftright(key, {bits}), {bits})"


def _find_bins_to_split(
    bins: list[_Bin], num_shards: int, tolerance: float, limits: tuple[float, float]
) -> set[_Bin]:
    candidates = {bin_ for bin_ in bins if bin_.exceeds(limits)}
    byte_offsets = [0, *accumulate(bin_.bytes for bin_ in bins)]
    shard_bytes = byte_offsets[-1] / num_shards
    for splitter in range(1, num_shards if bins else 0):
        target_offset = splitter * shard_bytes
        index = bisect_right(byte_offsets, target_offset) - 1
        if (
            min(
                target_offset - byte_offsets[index],
                byte_offsets[index + 1] - target_offset,
            )
            > tolerance * shard_bytes
        ):
            candidates.add(bins[index])
    return {bin_ for bin_ in candidates if bin_.divisible}


def _assign_bins(
    bins: list[_Bin], num_shards: int, limits: tuple[float, float]
) -> Iterator[_Placement]:
    """Assign each bin to the shard containing its byte midpoint, and merge adjacent bins into ranges."""
    total_bytes = sum(bin_.bytes for bin_ in bins)
    byte_offset = 0
    shard = -1
    range_id = -1
    first_slot = 0
    range_bytes = 0
    range_rows = 0
    for bin_ in bins:
        target_shard = (2 * byte_offset + bin_.bytes) * num_shards // (2 * total_bytes)
        if (
            target_shard != shard
            or range_bytes + bin_.bytes > limits[0]
            or range_rows + bin_.rows > limits[1]
        ):
            first_slot = first_slot + range_rows if target_shard == shard else 0
            shard = target_shard
            range_id = range_id + 1
            range_bytes = 0
            range_rows = 0
        yield _Placement(bin_.low, shard, range_id, first_slot)
        byte_offset = byte_offset + bin_.bytes
        range_bytes = range_bytes + bin_.bytes
        range_rows = range_rows + bin_.rows
