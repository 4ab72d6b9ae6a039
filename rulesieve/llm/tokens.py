"""Tokenize long texts by splitting them into segments and caching the encoding of each distinct segment.

A segment is a word with its leading whitespace, or the full stop or comma that follows it. Tokenizers with
regex pre-tokenization, such as byte-level and end-of-word BPE, never merge across these boundaries.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rulesieve.llm.batches import lengths_to_offsets, concat_ranges, get_utf8_buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SEGMENTS_PER_CALL = 2_000
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" [{_PLAIN_LETTERS}]+")
_VALIDATION_TEXT = (
    "It's  1984, we'd say, e.g.:\n\n\tdéjà vu\u00a0 (again)...  \r\n中文 text "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def distribute_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], SegmentEncoder]:
    """Broadcast a ``tokenizers`` JSON file and return a function that tasks call to get their encoder.

    Raises ValueError if the tokenizer produces tokens that span segments.
    """
    validation_encoder = SegmentEncoder(Tokenizer.from_file(path).to_str())
    if (
        validation_encoder.ids(pa.array([_VALIDATION_TEXT]))[0].tolist()
        != validation_encoder.tokenizer.encode(
            _VALIDATION_TEXT, add_special_tokens=False
        ).ids
    ):
        raise ValueError(f"{path} does not tokenize each word on its own")
    broadcast = spark.sparkContext.broadcast(
        {"definition": validation_encoder.tokenizer.to_str()}
    )

    def get_encoder() -> SegmentEncoder:
        # Workers reuse their copy of a broadcast value, so the encoder's cache persists across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = SegmentEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Segments(NamedTuple):
    """Offsets for a batch of texts: ``first`` delimits each text's segments, the other fields delimit each segment."""

    first: np.ndarray
    char_bounds: np.ndarray
    token_bounds: np.ndarray


class SegmentEncoder:
    """A tokenizer that caches about ``remembered`` segments. Token ids match those from encoding the full text."""

    def __init__(self, definition: str, remembered: int = 650_000) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self._remembered = remembered
        self.checksum = zlib.crc32(definition.encode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._plain_spelling = _plain_spelling(self.tokenizer)
        self._forget()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts have no tokens."""
        _, text_bounds, _, slots = self._cut(texts)
        starts, lengths = self._extents(slots)
        return (
            np.frombuffer(self._ids, np.uint32)[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[text_bounds],
        )

    def segments(self, texts: pa.Array) -> Segments:
        """Return the code point and token offsets of every segment."""
        data, text_bounds, byte_bounds, slots = self._cut(texts)
        continuation_bytes = np.searchsorted(
            np.flatnonzero(data & 0xC0 == 0x80), byte_bounds
        )
        return Segments(
            text_bounds,
            byte_bounds - continuation_bytes,
            lengths_to_offsets(self._extents(slots)[1]),
        )

    def _cut(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data, text_byte_bounds = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == 32) | (data[1:] - 9 < 5)) & (data[:-1] > 32)
        # Characters with these lead bytes may be Unicode whitespace. Skipping a split is always safe.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= data[:-3] - 0xE1 > 2
        is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
            data[:-1] - ord("a") < 26
        )
        is_boundary[text_byte_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, *map(pa.py_buffer, (bounds, data))],
        )
        dict_encoded = pc.dictionary_encode(segments)
        slots = self._slots_of(dict_encoded.dictionary)
        return (
            data,
            np.searchsorted(bounds, text_byte_bounds),
            bounds,
            slots[dict_encoded.indices.to_numpy()],
        )

    def _slots_of(self, distinct_segments: pa.Array) -> np.ndarray:
        """Return each segment's cache slot, encoding any misses. An array uses far less memory here than a dict."""
        if len(self._known) > self._remembered:
            self._forget()
        match_indices = pc.index_in(self._known, distinct_segments)
        slots = np.full(len(distinct_segments), -1)
        slots[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        cache_misses = distinct_segments.filter(slots < 0)
        slots[slots < 0] = len(self._known) + np.arange(len(cache_misses))
        self._known = pa.concat_arrays([self._known, cache_misses])
        for start in range(0, len(cache_misses), _SEGMENTS_PER_CALL):
            segments = cache_misses.slice(start, _SEGMENTS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            for ids in self._encode(
                [segment.decode(errors="replace") for segment in segments]
            ):
                self._ids.fromlist(ids)
                self._bounds.append(len(self._ids))
        return slots

    def _encode(self, segments: list[str]) -> Iterator[list[int]]:
        """Encode segments. Plain words skip normalisation and pre-tokenization, which would triple their cost."""
        char_map = self._plain_spelling
        tokenize = self.tokenizer.model.tokenize
        plain_mask = [
            bool(char_map and _PLAIN_WORD.fullmatch(segment)) for segment in segments
        ]
        fallback_segments = [
            segment
            for segment, is_plain in zip(segments, plain_mask, strict=True)
            if not is_plain
        ]
        encodings = iter(
            self.tokenizer.encode_batch_fast(
                fallback_segments, add_special_tokens=False
            )
        )
        for segment, is_plain in zip(segments, plain_mask, strict=True):
            yield (
                [token.id for token in tokenize(segment.translate(char_map))]
                if is_plain
                else next(encodings).ids
            )

    def _extents(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.frombuffer(self._bounds, np.int64)
        starts = bounds[slots]
        return starts, bounds[slots + 1] - starts

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._bounds = array("I"), array("q", [0])


def _plain_spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the space and Latin letters to their pre-token form, or return ``{}`` if no per-character mapping works."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    word = f" {_PLAIN_LETTERS}"
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        set(token.content) <= set(word) for token in added_tokens
    ):
        return {}
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _PLAIN_LETTERS}
    char_map[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix("a")
    return char_map if pre_tokenize(word) == [word.translate(char_map)] else {}
