"""Pack tokenized documents into sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let ``N(g)`` be the number of open sequences with a gap (remaining capacity) of ``g`` tokens. Each piece is placed
to minimise the sum of ``N(g) ** 2``. This keeps every gap size available, so later pieces tend to fit exactly.
Since the input is finite, opening a sequence becomes a last resort once there is enough capacity for all tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from rulesieve.llm.batches import SMALL_BATCH_CONF, concat_ranges, iter_text_slices
from rulesieve.llm.frames import (
    join_lookup_null_safe,
    unnest_input_columns,
    nest_input_columns,
)
from rulesieve.llm.tokens import distribute_tokenizer
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.session import session_settings
from rulesieve.storage import materialize

ID_TYPE = np.dtype("<u4")

_SEQUENCE_BITS = 32
_FALLBACK_PENALTY = 1e15


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only ``end_id``.
    Duplicate rows and null ids are processed like any other row. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = distribute_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_text_slices(batch["text"]):
                yield _build_piece_batch(
                    batch["doc_id"][span],
                    *get_encoder().ids(batch["text"][span]),
                    capacity,
                    end_id,
                )

    texts = ensure_parallelism(documents.select("doc_id", "text"))
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary",
    )


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``. Sequences are filled contiguously from offset 0.

    Pieces are hash-partitioned so that each task sees the full length distribution, then packed in descending
    order of length. Ties go to the fullest sequence. Rows whose length is null, below 1 or
    above ``capacity`` cannot be packed and get nulls.

    Only lengths are sent to the packer. The full rows, including any token ids, are joined to the placements.
    """
    length = when(
        col("length").between(1, capacity), col("length").cast("bigint")
    ).otherwise(0)
    with session_settings(pieces.sparkSession, SMALL_BATCH_CONF):
        rows = materialize(
            nest_input_columns(
                pieces, length=length, serial=monotonically_increasing_id()
            )
        )
    num_tasks = max(math.ceil(rows.count() / pieces_per_task), 1)
    assigned = rows.drop("row").withColumn(
        "task", pmod(xxhash64("serial"), lit(num_tasks)).cast("int")
    )
    assigned = join_lookup_null_safe(
        assigned,
        materialize(assigned.groupBy("task").agg(F.sum("length").alias("tokens"))),
        ["task"],
    )
    ordered = assigned.repartitionById(num_tasks, "task").sortWithinPartitions(
        desc("length"), "serial"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            task = batch["task"][0].as_py()
            tokens = batch["tokens"][0].as_py()
            packer = packer or SumOfSquaresPacker(
                capacity, tokens, first_id=task << _SEQUENCE_BITS
            )
            placements = [
                packer.place(length) if length else (None, None)
                for length in batch["length"].to_pylist()
            ]
            for name, values in zip(
                ("sequence_id", "offset"), zip(*placements, strict=True), strict=True
            ):
                batch = batch.append_column(name, pa.array(values, pa.int64()))
            yield batch

    schema = (
        ordered.schema.toNullable()
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    placements = ordered.mapInArrow(pack_partition, schema).select(
        "serial", "sequence_id", "offset"
    )
    return unnest_input_columns(
        rows.join(placements.hint("merge"), "serial"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    members = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), members
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )


class SumOfSquaresPacker:
    """Packs one task's pieces, indexing open sequences by gap. ``tokens`` is the total length of the pieces."""

    def __init__(self, capacity: int, tokens: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._without_room = tokens
        self._next_id = first_id
        self._open: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the objective from adding or removing a sequence at each gap. Full and unopened ones are excluded.
        self._arriving = np.ones(capacity + 1)
        self._leaving = np.full(capacity + 1, np.inf)
        self._arriving[0] = self._leaving[capacity] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece so as to minimise the sum of squares, and return its sequence id and offset."""
        gap = length + int((self._leaving[length:] + self._arriving[:-length]).argmin())
        if gap == self._capacity:
            sequence_id = self._start_sequence()
        else:
            sequence_id = self._open[gap].pop()
            self._recount(gap)
        if gap > length:
            self._open[gap - length].append(sequence_id)
            self._recount(gap - length)
        return sequence_id, self._capacity - gap

    def _start_sequence(self) -> int:
        self._next_id += 1
        self._without_room -= self._capacity
        if self._without_room <= 0:
            self._leaving[self._capacity] = _FALLBACK_PENALTY
        return self._next_id - 1

    def _recount(self, gap: int) -> None:
        count = len(self._open[gap])
        self._arriving[gap], self._leaving[gap] = 2 * count + 1, (
            1 - 2 * count if count else np.inf
        )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.RecordBatch:
    terminated_ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
    offsets = offsets + np.arange(len(offsets))
    counts = (np.diff(offsets) + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * capacity, len(terminated_ids)
    )
    buffers = [
        None,
        pa.py_buffer((piece_offsets * ID_TYPE.itemsize).astype(np.int32)),
        pa.py_buffer(terminated_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
