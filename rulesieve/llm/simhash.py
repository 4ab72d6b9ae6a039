"""SimHash near-duplicate text detection, using an inverted index of fingerprint bytes with a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions. The
index maps each (position, byte) to a posting list of fingerprints. Pairs that co-occur in at least
``8 - d`` lists become candidates, and their Hamming distance is then verified.

Keying on a single byte would put 1/256 of the corpus in every posting list, so the index is sharded by a few
more bytes. A near-duplicate pair matches in ``k`` of the first ``d + k`` positions, so it shares at least one shard.
"""

from __future__ import annotations

import math
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from rulesieve.llm.batches import concat_ranges, slice_by_weight
from rulesieve.llm.frames import (
    join_lookup_null_safe,
    unnest_input_columns,
    words,
    nest_input_columns,
)
from rulesieve.llm.linking import RESIDENT, UnionFind, tiles, with_component_ids
from rulesieve.operators.distribution import (
    ensure_parallelism,
    lookup_join,
    get_shuffle_partitions,
)
from rulesieve.storage import materialize

_FINGERPRINT_BYTES = 8
_EXPECTED_POSTING_LIST_LENGTH = 4
_HASHES_PER_STEP = 250_000
_PAIRS_PER_STEP = 1_000_000


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the text's 64-bit SimHash ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than one shingle
    is treated as a single shingle. Null texts and texts with no words get fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_shingle(start: Column) -> Column:
        return xxhash64(
            concat_ws(
                " ", *(get("words", start + offset) for offset in range(shingle_words))
            )
        )

    words_df = nest_input_columns(
        documents,
        words=words(translate("text", string.ascii_uppercase, string.ascii_lowercase)),
    )
    starts = sequence(lit(0), greatest(size("words") - shingle_words, lit(0)))
    hashes = when(size("words") > 0, transform(starts, hash_shingle))
    # Passing the hashes through a generator prunes the words column before rows are buffered for the Python worker.
    hashed_df = words_df.select("row", explode(array(hashes)).alias("hashes"))
    return unnest_input_columns(
        hashed_df.withColumn(
            "fingerprint", arrow_udf(_majority_bits, "bigint")("hashes")
        ),
        "fingerprint",
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    part_rows: int = 5_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's smallest id) for each row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null texts and texts with no
    words have fingerprint zero and are matched normally. Duplicate rows are preserved. Null ids are skipped
    when choosing ``component_id``, which is null only if all ids in the component are. Other columns are ignored.
    ``part_rows`` controls the task size and does not affect the result.
    """
    grouped_df = _with_group_representatives(
        _materialize_fingerprints(documents, shingle_words), max_distance, part_rows
    )
    return grouped_df.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    part_rows: int = 5_000,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns.

    Null ids sort last. If several rows tie on id, including exact duplicates, only one is kept.
    Texts are shuffled only if the set of rows to drop is too large to broadcast.
    """
    grouped_df = _with_group_representatives(
        _materialize_fingerprints(documents, shingle_words), max_distance, part_rows
    )
    counts_df = grouped_df.groupBy(
        "identity", (col("identity") == col("leader")).alias("leads")
    ).count()
    duplicates_df = materialize(counts_df.filter("NOT leads OR count > 1"))
    keyed_df = nest_input_columns(documents, identity=_row_key())
    tied_keys_df = duplicates_df.filter("leads").select("identity")
    deduped_df = lookup_join(
        keyed_df, duplicates_df.select("identity"), ["identity"], "left_anti"
    )
    if not tied_keys_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            lookup_join(
                keyed_df, tied_keys_df, ["identity"], "left_semi"
            ).dropDuplicates(["identity"])
        )
    return unnest_input_columns(deduped_df)


def _row_key() -> Column:
    """Build the deduplication key, which sorts preferred rows first."""
    return struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    texts_df = ensure_parallelism(
        documents.select(_row_key().alias("identity"), "text")
    )
    return materialize(with_fingerprints(texts_df, shingle_words).drop("text"))


def _with_group_representatives(
    df: DataFrame, max_distance: int, part_rows: int
) -> DataFrame:
    """Add ``leader``, the smallest ``identity`` in each row's group. Identical fingerprints share one node."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"shared bytes are guaranteed only for distances from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    by_fingerprint = df.groupBy(col("fingerprint").alias("node"))
    nodes = materialize(
        by_fingerprint.agg(
            F.min("identity").alias("first_id"), F.count("*").alias("copies")
        )
    )
    labelled_df = with_component_ids(nodes, _links(nodes, max_distance, part_rows))
    duplicates_df = labelled_df.filter("linked OR copies > 1").select(
        col("node").alias("fingerprint"), "component_id"
    )
    joined_df = join_lookup_null_safe(df, materialize(duplicates_df), ["fingerprint"])
    return joined_df.withColumn("leader", coalesce("component_id", "identity"))


def _links(nodes: DataFrame, max_distance: int, part_rows: int) -> DataFrame:
    """Return edges connecting all matching fingerprints, as one spanning forest per index tile."""
    node_count = nodes.count()
    masks = shard_masks(node_count, max_distance)
    num_buckets = max(
        math.ceil(2 * node_count / part_rows),
        get_shuffle_partitions(nodes.sparkSession),
    )
    entries_df = nodes.select(
        "node", explode(lit(masks).cast("array<bigint>")).alias("mask")
    )
    bucket = pmod(xxhash64(col("node").bitwiseAND(col("mask"))), lit(num_buckets))
    entries_df = entries_df.withColumns(
        {"cell": struct("mask", bucket.alias("bucket")), "role": lit(RESIDENT)}
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        fingerprints = tile["node"].to_numpy()
        roots = fingerprints[
            link_shard(
                fingerprints.view(np.uint64), tile["mask"][0].as_py(), max_distance
            ).roots
        ]
        return pa.table({"node": fingerprints, "root": roots}).filter(
            fingerprints != roots
        )

    tiled_df = tiles(entries_df, part_rows).select("tile", "node", "mask")
    return tiled_df.groupBy("tile").applyInArrow(
        find_tile_edges, "node bigint, root bigint"
    )


def shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the byte masks that shard the index. Larger inputs use more bytes to keep posting lists short."""
    required_bytes = (
        math.ceil(
            math.log(max(num_fingerprints / _EXPECTED_POSTING_LIST_LENGTH, 1), 256)
        )
        - 1
    )
    mask_bytes = min(max(required_bytes, 1), _FINGERPRINT_BYTES - max_distance - 1)
    return [
        sum(0xFF << 8 * i for i in positions)
        for positions in combinations(range(max_distance + mask_bytes), mask_bytes)
    ]


def link_shard(fingerprints: np.ndarray, mask: int, max_distance: int) -> UnionFind:
    """Union the fingerprints that are equal under ``mask`` and within Hamming distance ``max_distance``."""
    count = len(fingerprints)
    forest = UnionFind(len(fingerprints))
    byte_masks = [
        0xFF << 8 * i for i in range(_FINGERPRINT_BYTES) if not mask >> 8 * i & 0xFF
    ]
    index = [
        _PostingLists(fingerprints & np.uint64(mask | byte_mask))
        for byte_mask in byte_masks
    ]
    for probes in slice_by_weight(
        sum(postings.later for postings in index), _PAIRS_PER_STEP
    ):
        pairs, match_counts = np.unique(
            np.concatenate([postings.pairs(probes) for postings in index]),
            return_counts=True,
        )
        left, right = np.divmod(
            pairs[match_counts >= len(byte_masks) - max_distance], count
        )
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        forest.link(left[is_match], right[is_match])
    return forest


class _PostingLists:
    """Posting lists for one byte position: fingerprint indices grouped by key."""

    def __init__(self, keys: np.ndarray) -> None:
        self.members = np.argsort(keys, kind="stable")
        self.place = np.argsort(self.members)
        self.later = np.searchsorted(keys[self.members], keys, "right") - self.place - 1

    def pairs(self, probes: slice) -> np.ndarray:
        """Pair each probe with every later member of its posting list, encoded as ``probe * count + member``."""
        candidates = self.members[
            concat_ranges(self.place[probes] + 1, self.later[probes])
        ]
        return (
            np.repeat(
                np.arange(probes.start, probes.stop) * len(self.members),
                self.later[probes],
            )
            + candidates
        )


def _majority_bits(shingles: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each row's hashes, using byte histograms to count eight bits at a time."""
    counts = shingles.value_lengths().fill_null(0).to_numpy()
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    fingerprints = np.zeros((len(counts), _FINGERPRINT_BYTES), np.uint8)
    for span in slice_by_weight(counts + 256, _HASHES_PER_STEP):
        hashes = (
            shingles[span]
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(-1, _FINGERPRINT_BYTES)
        )
        bins = np.arange(len(counts[span]) + 1) * 256
        first_bin = np.repeat(bins[:-1], counts[span])
        for i in range(_FINGERPRINT_BYTES):
            bit_counts = (
                np.bincount(first_bin + hashes[:, i], minlength=bins[-1]).reshape(
                    -1, 256
                )
                @ byte_to_bits
            )
            fingerprints[span, i] = np.packbits(
                2 * bit_counts > counts[span, None], axis=1
            )[:, 0]
    return pa.array(fingerprints.view(np.int64).ravel())
