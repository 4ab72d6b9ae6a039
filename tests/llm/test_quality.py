"""Test quality counts against a pure-Python reference, and check the adaptive per-group thresholds."""

import re
from collections import Counter

from rulesieve.llm import quality, queries
from tests.helpers import read_records, rows
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_records,
    generate_prose,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def generate_code_like_text(seed):
    return generate_prose(seed).replace(" ", "* ")


def test_query_matches_reference_counts_and_labels(spark, medium_dir):
    result_df = queries.quality_verdicts(spark, medium_dir)
    expected = Counter(
        reference_counts(row["doc_id"], row["text"])
        for row in read_records(medium_dir, "documents")
    )
    assert rows(result_df, *BASE_COLUMNS) == expected
    is_good = {
        row["doc_id"]: bool(row["quality"])
        for row in read_records(medium_dir, "labels")
    }
    verdicts = result_df.collect()
    assert not any(row.kept for row in verdicts if row.base_failed)
    outcomes = Counter(
        (is_good[row.doc_id], row.kept)
        for row in verdicts
        if row.doc_id in is_good and not row.base_failed
    )
    assert outcomes.keys() == {(True, True), (False, False)}


def test_outlier_thresholds_depend_on_source(spark):
    records = [(i, generate_prose(i), "aa", "web") for i in range(300)]
    records += [(300 + i, generate_code_like_text(i), "aa", None) for i in range(60)]
    records += [
        (400, generate_code_like_text(0), "aa", "web"),
        (401, generate_code_like_text(0), "aa", "rare"),
        (402, generate_code_like_text(0), "rare", None),
    ]
    rejected_df = quality.quality_report(documents(spark, records)).filter("NOT kept")
    assert rows(rejected_df, "doc_id", "failed_rules").keys() == {
        (400, "symbols"),
        (401, "symbols"),
        (402, "symbols"),
    }


def test_sparse_signals_use_per_source_tail_thresholds(spark):
    percents = {
        "tidy": [0] * 160 + [1, 2, 3, 4] * 10 + [35],
        "lyrics": [0] * 160 + [10, 20, 30, 35] * 10 + [90] * 5,
    }
    records = [
        ("aa", source, False, 100, 500, 0, 100, n, min(n, 40))
        for source in percents
        for n in percents[source]
    ]
    counts_df = spark.createDataFrame(
        records, [*quality.GROUP_COLUMNS, "base_failed", *quality.COUNT_COLUMNS]
    )
    rejected_df = quality.apply_thresholds(
        counts_df, quality.thresholds(quality.build_signal_sketches(counts_df))
    ).filter("NOT kept")
    assert rows(rejected_df, "source", "n_dup_lines", "failed_rules") == {
        ("tidy", 35, "duplicate_lines,repetition"): 1,
        ("lyrics", 90, "duplicate_lines"): 5,
    }


def test_merged_batch_sketches_give_same_thresholds_as_full_dataset(spark):
    counts_df = quality.with_quality_counts(
        documents(spark, [(i, generate_prose(i)) for i in range(200)])
    )
    merged_df = quality.build_signal_sketches(counts_df.filter("doc_id < 70")).union(
        quality.build_signal_sketches(counts_df.filter("doc_id >= 70"))
    )
    assert (
        quality.thresholds(merged_df).collect()
        == quality.thresholds(quality.build_signal_sketches(counts_df)).collect()
    )


def test_large_group_thresholds_are_deterministic_across_partition_counts(spark):
    count_exprs = (
        f"100 + pmod(xxhash64(id, '{name}'), 9000) AS {name}"
        for name in quality.COUNT_COLUMNS
    )
    counts_df = spark.range(100_000).selectExpr(
        "'aa' AS lang", "'web' AS source", "false AS base_failed", *count_exprs
    )
    first, second = (
        quality.thresholds(
            quality.build_signal_sketches(counts_df.repartition(n_partitions))
        ).collect()
        for n_partitions in (1, 7)
    )
    assert first == second != []


def test_handles_edge_cases_and_clashing_columns(spark, as_if_large):
    repetition_cases = [
        (70, "a a a a"),
        (71, "a b c\n \n \na b c\r\na b c\nx"),
        (72, "p q"),
        (73, "r p q r"),
        (74, "r p q r"),
    ]
    df = with_clashing_columns(
        documents(spark, make_edge_case_records() + repetition_cases),
        "kept",
        "n_words",
        "base_failed",
    )
    report_df = quality.quality_report(df)
    assert rows(report_df, *BASE_COLUMNS) == Counter(
        reference_counts(*record[:2])
        for record in make_edge_case_records() + repetition_cases
    )
    filtered_df = quality.drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert rows(filtered_df, "doc_id") == rows(
        report_df.filter("NOT base_failed"), "doc_id"
    )
    assert preserves_extra_columns(filtered_df.collect())


def test_handles_no_documents_to_fit_thresholds(spark):
    assert quality.quality_report(documents(spark, [])).collect() == []
    assert rows(quality.quality_report(documents(spark, [(1, "short")])), "kept") == {
        (False,): 1
    }
