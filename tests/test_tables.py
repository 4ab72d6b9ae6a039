"""Tests for write semantics and failure recovery of partitioned and unpartitioned tables."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from rulesieve import storage
from rulesieve.operators.bounds import LimitExceeded
from rulesieve.plans.maintenance import compact, get_file_layout
from rulesieve.sinks.catalog import create_table_like, replace_table
from rulesieve.sinks.partitioned import PartitionedTable, get_or_create_result_table
from rulesieve.sources import selections
from rulesieve.storage import (
    exists,
    materialize,
    release_materialized,
    get_shared_folder,
    write_text,
)
from tests.helpers import (
    get_data_file_mtimes,
    make_df,
    make_hit,
    get_executed_plan,
    rows,
)

EXISTING_ROWS = [
    make_hit("a", "2021-01-01", "f1"),
    make_hit("b", "2021-01-02", "f1"),
    make_hit("c", "2021-01-01", "f2"),
]


def hits(spark, records):
    return make_df(spark, "master_hits", records)


def read_mobile_ids(table):
    return "".join(
        sorted(mobile_id for (mobile_id,) in rows(table.read(), "mobile_id").elements())
    )


@pytest.fixture
def table(spark, workspace):
    hits_table = get_or_create_result_table(
        spark, workspace.table("hits"), rows_per_file=10, max_partitions=3
    )
    hits_table.append(hits(spark, EXISTING_ROWS))
    return hits_table


def test_overwrite_is_idempotent_and_preserves_other_partitions(spark, table):
    untouched_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(table).items()
        if "2021-01-02" not in path
    }
    for _ in range(2):
        assert table.overwrite_partitions(
            hits(spark, [make_hit("x", "2021-01-02", "f1")] * 2)
        ) == (1, 2)
    assert read_mobile_ids(table) == "acxx"
    assert untouched_mtimes.items() < get_data_file_mtimes(table).items()


def test_replace_where_drops_stale_partitions(spark, table):
    table.replace_where(
        selections.upload("f1"), hits(spark, [make_hit("x", "2021-01-03", "f1")])
    )
    assert read_mobile_ids(table) == "cx"
    assert rows(table.partitions()) == Counter(
        [("2021-01-01", "f2"), ("2021-01-03", "f1")]
    )


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table):
    mtimes_before = get_data_file_mtimes(table)
    with pytest.raises(PySparkException, match="lost"):
        failing_df = hits(spark, EXISTING_ROWS[:1]).withColumn(
            "rule_hit", raise_error("lost").cast("string")
        )
        table.replace_where(selections.upload("f1"), failing_df)
    with pytest.raises(LimitExceeded):
        table.overwrite_partitions(
            hits(spark, [*EXISTING_ROWS, make_hit("x", "2021-01-03")])
        )
    with pytest.raises(ValueError, match="partitioned table"):
        replace_table(hits(spark, []), table.name)
    assert get_data_file_mtimes(table) == mtimes_before


def test_partition_of_identical_rows_is_written_by_multiple_tasks(spark, table):
    table.overwrite_partitions(hits(spark, [make_hit("hot")] * 95).repartition(16))
    rows_per_file = rows(
        table.read(selections.days(["2021-11-11"])), "_metadata.file_name"
    )
    assert rows_per_file.total() == 95
    assert max(rows_per_file.values()) <= 10
    assert len({name.split("-")[1] for (name,) in rows_per_file}) > 2


def test_skewed_partition_is_split_across_tasks_even_if_it_fits_one_file(
    spark, workspace
):
    table = get_or_create_result_table(spark, workspace.table("peak"))
    table.append(
        spark.range(600_000, numPartitions=6).withColumns(
            {name: lit("x") for name in table.columns}
        )
    )
    (layout,) = get_file_layout(table).collect()
    assert layout.row_count == 600_000
    assert layout.file_count == min(3, spark.sparkContext.defaultParallelism)


def test_create_table_like_copies_partitioning_without_data(spark, workspace, table):
    create_table_like(spark, workspace.table("clone"), table.name)
    clone = PartitionedTable(spark, workspace.table("clone"))
    clone.append(hits(spark, EXISTING_ROWS[:1]))
    assert rows(clone.partitions()) == Counter([("2021-01-01", "f1")])


def test_compaction_minimizes_file_count_and_preserves_rows(spark, table):
    untouched_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(table).items()
        if "2021-01-01" in path
    }
    for _ in range(3):
        table.append(
            hits(
                spark,
                [
                    make_hit(None),
                    make_hit(""),
                    *[make_hit("hot")] * 9,
                    EXISTING_ROWS[1],
                ],
            )
        )
    original_rows = rows(table.read())
    assert rows(compact(table)) == Counter([("2021-01-02", "f1"), ("2021-11-11", "f1")])
    assert rows(table.read()) == original_rows
    assert rows(get_file_layout(table), "row_count", "file_count") == Counter(
        [(1, 1), (1, 1), (4, 1), (33, 4)]
    )
    assert untouched_mtimes.items() < get_data_file_mtimes(table).items()
    assert compact(table).isEmpty()


def test_compaction_recovers_from_interrupted_file_swap(spark, table, monkeypatch):
    table.append(hits(spark, EXISTING_ROWS[:1]))

    def drop_partition_and_fail(target_table, *_, **__):
        spark.sql(
            f"ALTER TABLE {target_table.name} DROP PARTITION (the_date = '2021-01-01', file_no = 'f1')"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "insert", drop_partition_and_fail)
        compact(table)
    with pytest.raises(RuntimeError, match="compaction"):
        table.overwrite_partitions(hits(spark, EXISTING_ROWS[:1]))
    compact(table)
    assert read_mobile_ids(table) == "aabc"


def test_replace_read_and_compact_work_above_per_statement_partition_limit(
    spark, table
):
    records = [
        make_hit(mobile_id, f"2021-02-0{day}", file_no)
        for day, mobile_id in enumerate("wxyz", 1)
        for file_no in ("f1", "")
    ]
    assert table.replace_where(col("file_no") != "f2", hits(spark, records)) == (8, 8)
    table.append(hits(spark, records))
    assert compact(table).count() == 8
    assert read_mobile_ids(table) == "cwwwwxxxxyyyyzzzz"
    assert table.read_listed(hits(spark, records[:5])).count() == 10


def test_partition_filter_is_pushed_down_as_range_predicate(table):
    filtered_df = table.read(selections.dates_matching("02$"))
    assert "the_date" in get_executed_plan(filtered_df).split(">= 2021-01-02)")[0][-20:]
    assert rows(filtered_df, "mobile_id") == {("b",): 1}


def test_interrupted_append_completes_on_retry_without_duplicates(
    spark, table, monkeypatch
):
    original_move = storage.move
    move_outcomes = iter([True, True, False])

    def fail_on_third_move(*args):
        if not next(move_outcomes):
            raise InterruptedError
        original_move(*args)

    batch_df = hits(
        spark,
        [
            make_hit("x", "2021-01-01", "f1"),
            make_hit("y", "2021-01-05", "a/b=%41"),
            make_hit("z", "2021-01-05", ""),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", fail_on_third_move)
        table.append_once(batch_df, "stream", 0)
    for _ in range(2):
        table.append_once(batch_df, "stream", 0)
    assert rows(table.read()) == rows(hits(spark, EXISTING_ROWS)) + rows(batch_df)
    table.append_once(hits(spark, []), "stream", 1)
    assert not exists(spark, f"{table.folder}/_increments/stream/0")


def test_write_to_table_with_file_sink_log_is_rejected(spark, table):
    write_text(spark, f"{table.folder}/_spark_metadata/0", "v1")
    with pytest.raises(RuntimeError, match="file sink"):
        table.overwrite_partitions(hits(spark, EXISTING_ROWS))


def test_replace_table_preserves_rows_on_failure_and_rejects_self_overwrite(
    spark, workspace
):
    name = workspace.table("whole")
    replace_table(spark.range(3), name)
    with pytest.raises(PySparkException, match="lost"):
        replace_table(
            spark.range(3).select(raise_error("lost").cast("bigint").alias("id")), name
        )
    spark.sql(f"CREATE VIEW {name}_view AS SELECT * FROM {name} WHERE id > 0")
    for source in (name.upper(), f"{name}_view"):
        with pytest.raises(ValueError, match="read from it"):
            replace_table(spark.table(source), name)
    assert spark.table(name).count() == 3
    assert replace_table(spark.range(5, numPartitions=5), name).count() == 5
    assert len(spark.table(name).inputFiles()) == 1


def test_release_materialized_deletes_only_intermediate_results(spark, workspace):
    spark.range(3).write.parquet(workspace.path("input"))
    input_df = spark.read.parquet(workspace.path("input"))
    materialized_df = materialize(input_df)
    files = input_df.inputFiles()[0], materialized_df.inputFiles()[0]
    release_materialized(input_df, materialized_df)
    assert [exists(spark, file) for file in files] == [True, False]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert folder == spark.conf.get("spark.checkpoint.dir")
    assert {folder in path for path in materialize(spark.range(3)).inputFiles()} == {
        True
    }


def test_write_text_never_overwrites_existing_file(spark, workspace):
    for _ in range(2):
        write_text(spark, workspace.path("note"), "first")
    with pytest.raises(FileExistsError):
        write_text(spark, workspace.path("note"), "second")
