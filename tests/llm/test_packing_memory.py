"""Test that tokenization and packing keep Python worker memory usage low."""

import tracemalloc

import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rulesieve.llm import packing, queries
from rulesieve.llm.tokens import SegmentEncoder, resolve_tokenizer_path
from tests.helpers import get_executed_plan, rows


def test_token_ids_bypass_python_packer(spark):
    packed_df = packing.pack(
        spark.range(4).select(lit(2).alias("length"), lit(bytes(8)).alias("ids")), 4
    )
    (packer_node,) = (
        line
        for line in get_executed_plan(packed_df).splitlines()
        if "MapInArrow" in line
    )
    assert "row#" not in packer_node
    assert rows(packed_df, "ids", "offset") == {(bytes(8), 0): 2, (bytes(8), 2): 2}


def test_memory_per_cached_segment_is_bounded():
    encoder = SegmentEncoder(
        Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER)).to_str()
    )
    texts = pa.array([" ".join(map(str, range(50_000)))])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.ids(texts)
    python_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 60 * 50_000
