"""Test that all operators handle invalid UTF-8 and recover from the loss of shuffle outputs and cached blocks."""

import pytest
from pyspark.sql.functions import col, concat, lit, unhex

from rulesieve.llm import (
    cross_entropy,
    language,
    mixing,
    quality,
    queries,
    sharding,
    simhash,
    token_trees,
)
from rulesieve.llm.html import extraction
from rulesieve.llm.tokens import resolve_tokenizer_path
from tests.helpers import rows
from tests.llm.corpora import documents, generate_prose

OPERATORS = {
    "simhash": simhash.near_duplicate_groups,
    "mixing": lambda docs: mixing.plan_mix(docs, {"web": 1}, 0.7),
    "sharding": lambda docs: sharding.assign_shards(docs, 3),
    "token counts": lambda docs: token_trees.count_tokens(
        docs, resolve_tokenizer_path("byte_bpe_50k.json")
    ).drop("tree"),
    "language": lambda docs: language.predict_language(
        docs, language.fit_language_model(docs)
    ),
    "packing": queries.packing_manifest,
    "scoring": lambda docs: cross_entropy.score(
        docs, cross_entropy.fit_models(docs, col("doc_id") < 9)
    ),
    "quality": quality.quality_report,
    "extraction": lambda docs: extraction.extract(
        docs.withColumnRenamed("text", "html"),
        extraction.fit_extractor([("<p>a", "a")], trees=2),
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_for_invalid_utf8_are_unchanged_after_executor_loss(spark, name):
    # Each synthetic text ends with a truncated UTF-8 sequence.
    malformed_text = concat("text", unhex(lit("20E4B8")).cast("string"))
    docs = documents(
        spark, [(i, generate_prose(i % 15)) for i in range(20)]
    ).withColumn("text", malformed_text)
    result = OPERATORS[name](docs.repartition(3)).drop("text", "html")
    rows_before = rows(result)

    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert rows_before.total() == 20
    assert rows(result) == rows_before
