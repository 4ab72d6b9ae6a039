"""Build MLlib feature vectors and training examples from texts and label sets.

Feature hashing maps tokens to fixed-size vectors, so model size does not grow with the training data.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    explode,
    lit,
    lower,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from rulesieve.functions.literals import literal_array
from rulesieve.operators.bounds import collect_at_most

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEATURE_BITS = 12
# Multiplicative hashing: a prime near 2^32 divided by the golden ratio.
_HASH_FACTOR = np.uint32(2_654_435_761)
_VECTOR_TYPE = to_arrow_type(VectorUDT())

FEATURE_COUNT = 2**_FEATURE_BITS
MAX_LABELS = 2_000
# The class for unlabelled messages. Its index is always 0.
NO_LABEL = ""


def with_text_features(messages: DataFrame) -> DataFrame:
    """Add binary ``features`` from the hashed character unigrams and bigrams of ``msg``, with digits normalized to 0.

    MLlib's tokenizers allocate a string per token, which costs more than the rest of training combined.
    This UDF instead vectorizes the hashing over the code points of a whole batch.
    """

    @arrow_udf(VectorUDT())
    def hash_char_ngrams(texts: pa.Array) -> pa.Array:
        num_rows = len(texts)
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        )
        char_row_ids = np.repeat(np.arange(num_rows), pc.utf8_length(texts).to_numpy())
        same_row_mask = char_row_ids[:-1] == char_row_ids[1:]
        tokens = np.concatenate(
            [
                code_points,
                (code_points[:-1] * _HASH_FACTOR + code_points[1:])[same_row_mask],
            ]
        )
        token_row_ids = np.concatenate([char_row_ids, char_row_ids[1:][same_row_mask]])
        flat_indices = np.sort(
            token_row_ids * FEATURE_COUNT
            + (tokens * _HASH_FACTOR >> 32 - _FEATURE_BITS)
        )
        flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
        offsets = np.searchsorted(
            flat_indices, np.arange(num_rows + 1) * FEATURE_COUNT
        ).astype("int32")
        indices = pa.ListArray.from_arrays(
            offsets, (flat_indices % FEATURE_COUNT).astype("int32")
        )
        return _sparse_vectors(
            FEATURE_COUNT,
            indices,
            pa.ListArray.from_arrays(offsets, np.ones(len(flat_indices))),
        )

    return messages.withColumn(
        "features", hash_char_ngrams(regexp_replace(lower("msg"), r"\p{Nd}", "0"))
    )


def with_token_features(df: DataFrame) -> DataFrame:
    """Add a binary ``features`` vector by hashing each row's ``tokens``."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    ).transform(df)


def sparse_vector(size: int, indices: Column | str, values: Column | str) -> Column:
    """Build a sparse vector column from arrays of ascending ``indices`` and their ``values``."""

    @arrow_udf(VectorUDT())
    def assemble_vectors(batch_indices: pa.Array, batch_values: pa.Array) -> pa.Array:
        return _sparse_vectors(size, batch_indices, batch_values)

    return assemble_vectors(indices, values)


def collect_distinct_labels(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct labels in an array column into a sorted list."""
    labels_df = df.select(explode(column)).distinct()
    return sorted(
        label for (label,) in collect_at_most(labels_df, MAX_LABELS, "labels to learn")
    )


def build_training_examples(
    messages: DataFrame, column: str, classes: Sequence[str]
) -> DataFrame:
    """Return one row per message and label in the array ``column``, with ``features`` and the class index as ``label``."""
    class_names = when(F.size(column) > 0, col(column)).otherwise(array(lit(NO_LABEL)))
    examples_df = with_text_features(messages).select(
        "features", explode(class_names).alias("name")
    )
    return examples_df.select(
        "features",
        (array_position(literal_array(classes), col("name")) - 1.0).alias("label"),
    )


def _sparse_vectors(size: int, indices: pa.Array, values: pa.Array) -> pa.Array:
    num_rows = len(indices)
    fields = {
        "type": np.zeros(num_rows, "int8"),
        "size": np.full(num_rows, size, "int32"),
    }
    fields |= {"indices": indices, "values": values}
    return pa.record_batch(fields, schema=pa.schema(_VECTOR_TYPE)).to_struct_array()
