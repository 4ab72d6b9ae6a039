"""Tests for shard balance, slot assignment and the physical plan of the histogram sort."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet
import pytest
from pyspark.sql.functions import col, spark_partition_id

from rulesieve.llm import queries, sharding
from tests.helpers import get_executed_plan, read_records, rows
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_records,
    generate_prose,
    with_clashing_columns,
)


def check_splitters_and_slots(assigned_rows, num_shards, tolerance=0.001):
    slots, sizes = defaultdict(list), [0] * num_shards
    for row in assigned_rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    shard_bytes = sum(sizes) / num_shards
    bytes_by_doc_id = Counter()
    for row in assigned_rows:
        bytes_by_doc_id[row.doc_id] += row.size
    max_error = max(tolerance * shard_bytes, max(bytes_by_doc_id.values()) / 2)
    assert all(
        abs(cumulative_bytes - i * shard_bytes) <= max_error
        for i, cumulative_bytes in enumerate(accumulate(sizes), 1)
    )


def test_query_balances_bytes_with_one_shuffle_and_no_python_udfs(spark, medium_dir):
    result = queries.byte_balanced_shards(spark, medium_dir)
    plan = get_executed_plan(result)
    assert plan.count(" Exchange ") == 1
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas", "RDD"))
    assigned_rows = result.collect()
    encoded = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(medium_dir, "documents")
    }
    digests = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    )
    assert sorted(row[:3] for row in assigned_rows) == digests
    check_splitters_and_slots(assigned_rows, 8)


def test_skewed_group_is_split_across_partitions(spark):
    records = [(i, generate_prose(i if i % 3 else 0, 30)) for i in range(6_000)]
    result = sharding.assign_shards(
        documents(spark, records), 5, group=col("text"), range_bytes=40_000
    )
    assigned_rows = result.withColumn("task", spark_partition_id()).collect()
    check_splitters_and_slots(assigned_rows, 5)
    assert max(Counter(row.task for row in assigned_rows).values()) < 300
    sorted_rows = sorted(assigned_rows, key=lambda row: (row.shard, row.slot))
    duplicate_positions = [
        position for position, row in enumerate(sorted_rows) if row.doc_id % 3 == 0
    ]
    assert duplicate_positions[-1] - duplicate_positions[0] == 1_999


@pytest.mark.parametrize(("doc_id", "group"), [(7, None), (None, "text")])
def test_heavily_duplicated_rows_are_split_across_partitions(spark, doc_id, group):
    records = [
        (i, generate_prose(i, 30)) if i % 3 else (doc_id, generate_prose(0, 30))
        for i in range(3_000)
    ]
    df = with_clashing_columns(documents(spark, records))
    result = sharding.assign_shards(df, 5, group and col(group), range_bytes=20_000)
    assigned_rows = result.withColumn("partition", spark_partition_id()).collect()
    assert Counter(row[:2] for row in assigned_rows) == Counter(records)
    assert preserves_extra_columns(assigned_rows)
    assert max(Counter(row.partition for row in assigned_rows).values()) < 150
    for shard in range(5):
        shard_rows = [row for row in assigned_rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            sum(row.size for row in assigned_rows) / 5, rel=0.003
        )


def test_result_is_independent_of_input_partitioning(spark):
    df = documents(spark, make_edge_case_records())
    assert rows(sharding.assign_shards(df.coalesce(1), 4)) == rows(
        sharding.assign_shards(df.repartition(7), 4)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    df = with_clashing_columns(
        documents(spark, make_edge_case_records()), "Shard", "size"
    )
    assigned_rows = sharding.assign_shards(df, 3).collect()
    assert Counter(tuple(row[:4]) for row in assigned_rows) == Counter(
        make_edge_case_records()
    )
    assert all(row.size == len((row.text or "").encode()) + 1 for row in assigned_rows)
    assert preserves_extra_columns(assigned_rows)
    check_splitters_and_slots(assigned_rows, 3)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_documents_than_shards(spark, count):
    assigned_rows = sharding.assign_shards(
        documents(spark, [(i, None) for i in range(count)]), 8
    ).collect()
    assert [row.slot for row in assigned_rows] == [0] * count


def test_output_files_contain_consecutive_slots(spark, tmp_path):
    assigned_df = sharding.assign_shards(
        documents(spark, [(i, generate_prose(i)) for i in range(300)]), 2
    )
    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), *assigned_df.columns
    ) == rows(assigned_df)
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pyarrow.parquet.read_table(file)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))
