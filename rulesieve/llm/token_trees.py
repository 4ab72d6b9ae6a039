"""Incremental token counting that applies edits without retokenizing the whole document.

Each document has a segment tree. Its leaves are short runs of pre-tokens, and each node stores the code point
and token counts of its subtree. An edit is located by descending the tree. Only the affected leaves, with one
character of context on either side, are re-encoded, and their ancestors' sums are updated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rulesieve.llm.batches import lengths_to_offsets, concat_ranges, iter_text_slices
from rulesieve.llm.frames import (
    join_lookup_null_safe,
    unnest_input_columns,
    nest_input_columns,
)
from rulesieve.llm.tokens import SegmentEncoder, distribute_tokenizer
from rulesieve.storage import materialize

EDITS_TYPE = "array<struct<start: bigint, deleted: bigint, inserted: string>>"
TREE_TYPE = "struct<chars: array<int>, tokens: array<int>, checksum: bigint>"

_RESULTS = f"text string, tree {TREE_TYPE}, tokens_before bigint, n_tokens bigint, reencoded_chars bigint"

Leaf = tuple[int, int]


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    tree: Column | None = None,
    edits: Column | None = None,
    leaf_segments: int = 16,
) -> DataFrame:
    """Apply ``edits`` to ``text``, and add ``tree``, ``tokens_before``, ``n_tokens`` and ``reencoded_chars``.

    Persist the result and pass its ``tree`` with the next edits. A row is fully encoded only if its tree is
    missing or was built for a different text or tokenizer. Counts always match a full tokenization.

    An edit replaces ``deleted`` code points at ``start``, a 0-based offset into the original text, with
    ``inserted``. It is clamped to the text bounds and to the end of the previous edit; edits at the same offset
    apply in input order. An edit with a null start is ignored, and other nulls mean nothing deleted or inserted.
    A null text is treated as empty and stays null unless edited. Rows are processed independently, with no shuffle.
    """
    get_encoder = distribute_tokenizer(documents.sparkSession, tokenizer_path)
    nested_df = nest_input_columns(
        documents,
        text=make_valid_utf8("text"),
        tree=lit(tree).cast(TREE_TYPE),
        edits=lit(edits).cast(EDITS_TYPE),
    ).withColumn("row", col("row").withField("text", lit("")))
    result_schema = StructType.fromDDL(_RESULTS)
    arrow_schema = to_arrow_schema(result_schema)

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = IncrementalTokenCounter(get_encoder(), leaf_segments)
        for batch in batches:
            for span in iter_text_slices(batch["text"]):
                updated = counter.update(
                    *(
                        batch[name][span].to_pylist()
                        for name in ("text", "tree", "edits")
                    )
                )
                yield pa.RecordBatch.from_pylist(updated, arrow_schema).add_column(
                    0, "row", batch["row"][span]
                )

    return unnest_input_columns(
        nested_df.mapInArrow(
            update_batches, StructType([nested_df.schema["row"], *result_schema])
        ),
        *result_schema.names,
    )


def with_edits(documents: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add ``edits``: each document's entries in the edit log (doc_id, start, deleted, inserted), or null if none."""
    sorted_edits = array_sort(
        collect_list(struct("start", "deleted", "inserted"))
    ).alias("edits")
    edits_df = materialize(
        edit_log.where("doc_id IS NOT NULL")
        .distinct()
        .groupBy("doc_id")
        .agg(sorted_edits)
    )
    return unnest_input_columns(
        join_lookup_null_safe(
            nest_input_columns(documents, doc_id=col("doc_id")), edits_df, ["doc_id"]
        ),
        "edits",
    )


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``, leaves last."""

    chars: list[int] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)
    checksum: int = 0

    def build(self, leaves: Sequence[Leaf]) -> SegmentTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + list(leaves) + [(0, 0)] * (width - len(leaves))
        self.chars, self.tokens = map(list, zip(*nodes, strict=True))
        for sums in (self.chars, self.tokens):
            for node in range(width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return self

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text bounds."""
        position = max(min(position, self.chars[1] - 1), 0)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def replace(self, changes: Sequence[tuple[range, list[Leaf]]]) -> None:
        """Replace ranges of leaves in place, or rebuild the tree if the new leaves do not fit."""
        if all(len(new) <= len(old) for old, new in changes):
            for old, new in changes:
                for node, leaf in zip_longest(old, new, fillvalue=(0, 0)):
                    self._set(node, *leaf)
            return
        nodes = list(zip(self.chars, self.tokens, strict=True))
        for old, new in reversed(changes):
            nodes[old.start : old.stop] = new
        self.build([leaf for leaf in nodes[len(self.chars) // 2 :] if leaf[0]])

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


@dataclass
class _Region:
    """A range of leaves affected by edits, with its offsets in the original text and its replacement text."""

    leaves: range
    begin: int
    end: int
    text: str


class IncrementalTokenCounter:
    """Builds and updates segment trees, batching the texts or regions of many documents into one tokenizer call."""

    def __init__(self, encoder: SegmentEncoder, leaf_segments: int) -> None:
        self._encoder = encoder
        self._leaf_segments = leaf_segments

    def update(
        self,
        texts: list[str | None],
        stored_trees: list[dict | None],
        edits: list[list[dict] | None],
    ) -> list[dict]:
        trees = self._trees([text or "" for text in texts], stored_trees)
        edited_regions = [
            list(_iter_edited_regions(text or "", *rest))
            for text, *rest in zip(texts, trees, edits, strict=True)
        ]
        new_leaves = self._leaves(
            [region.text for regions in edited_regions for region in regions]
        )
        results = []
        for text, tree, regions in zip(texts, trees, edited_regions, strict=True):
            result = {"text": text, "tokens_before": tree.tokens[1]}
            if regions:
                tree.replace([(region.leaves, next(new_leaves)) for region in regions])
                result["text"] = _apply_replacements(
                    text or "",
                    [(region.begin, region.end, region.text) for region in regions],
                )
            tree.checksum = self._checksum(result["text"] or "")
            reencoded_chars = sum(len(region.text) for region in regions)
            results.append(
                result
                | {
                    "tree": vars(tree),
                    "n_tokens": tree.tokens[1],
                    "reencoded_chars": reencoded_chars,
                }
            )
        return results

    def _trees(
        self, texts: list[str], stored_trees: list[dict | None]
    ) -> list[SegmentTree]:
        pairs = zip(texts, stored_trees, strict=True)
        valid_trees = [
            tree if tree and tree["checksum"] == self._checksum(text) else None
            for text, tree in pairs
        ]
        leaves = self._leaves(
            [text for text, tree in zip(texts, valid_trees, strict=True) if not tree]
        )
        return [
            SegmentTree(**tree) if tree else SegmentTree().build(next(leaves))
            for tree in valid_trees
        ]

    def _leaves(self, texts: list[str]) -> Iterator[list[Leaf]]:
        """Build each text's leaves. The last holds the remainder, so a leaf splits only once it doubles in size."""
        text_bounds, char_bounds, token_bounds = self._encoder.segments(
            pa.array(texts, pa.large_string())
        )
        counts = np.maximum(np.diff(text_bounds) // self._leaf_segments, 1)
        starts = np.repeat(
            text_bounds[:-1], counts
        ) + self._leaf_segments * concat_ranges(np.zeros_like(counts), counts)
        leaf_bounds = np.append(starts, text_bounds[-1])
        leaves = list(
            zip(
                np.diff(char_bounds[leaf_bounds]).tolist(),
                np.diff(token_bounds[leaf_bounds]).tolist(),
                strict=True,
            )
        )
        return (
            leaves[start:end] for start, end in pairwise(lengths_to_offsets(counts))
        )

    def _checksum(self, text: str) -> int:
        return zlib.crc32(text.encode(), self._encoder.checksum)


def _iter_edited_regions(
    text: str, tree: SegmentTree, edits: list[dict] | None
) -> Iterator[_Region]:
    """Yield the regions to re-encode.

    A leaf boundary stays valid if the characters on both sides are unchanged, so regions end at such boundaries.
    """
    edit_groups, cursor, last_leaf = [], 0, 0
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), len(text))
        cursor = min(max(edit["start"] + (edit["deleted"] or 0), start), len(text))
        leaf_before = tree.leaf_at(start - 1)
        leaf_after = tree.leaf_at(cursor)
        if leaf_before[0] > last_leaf:
            edit_groups.append([])
        edit_groups[-1].append(
            (leaf_before, leaf_after, start, cursor, edit["inserted"] or "")
        )
        last_leaf = leaf_after[0]
    for group in edit_groups:
        (first_leaf, region_start), (last_leaf, last_leaf_start) = (
            group[0][0],
            group[-1][1],
        )
        region_end = last_leaf_start + tree.chars[last_leaf]
        replacements = [
            (start - region_start, stop - region_start, inserted)
            for _, _, start, stop, inserted in group
        ]
        yield _Region(
            range(first_leaf, last_leaf + 1),
            region_start,
            region_end,
            _apply_replacements(text[region_start:region_end], replacements),
        )


def _apply_replacements(text: str, replacements: Sequence[tuple[int, int, str]]) -> str:
    parts, cursor = [], 0
    for start, stop, inserted in replacements:
        parts += [text[cursor:start], inserted]
        cursor = stop
    return "".join([*parts, text[cursor:]])
