"""Array helpers for executor-side code that processes Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024
# An executor holds several off-heap copies of each batch it sends to Python, so cap batches at about two slices.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 15 // 8)
}


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, sized to keep a task's intermediate arrays small.

    Workers are reused across tasks and Arrow's memory pool retains freed memory, so it is released before and after.
    """
    pa.default_memory_pool().release_unused()
    yield from slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, SLICE_BYTES
    )
    pa.default_memory_pool().release_unused()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each one. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and the index of each word's source text."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integer codes below ``len(values)``, with one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
