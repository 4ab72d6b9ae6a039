"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rulesieve.llm import packing, queries
from rulesieve.llm.tokens import resolve_tokenizer_path
from rulesieve.storage import materialize
from tests.helpers import rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_records,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def iter_stage_outputs(spark, docs_df):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        yield docs_df


def test_every_stage_takes_effect_and_filters_preserve_clean_documents(spark, tmp_path):
    languages = list(SYLLABLES) * 30
    clean = [
        (i, generate_prose(i, 60 + 9 * i, lang), lang, f"s{i % 4}")
        for i, lang in enumerate(languages)
    ]
    unidentifiable = [(100, None), (101, "12 34 " * 60)]
    low_quality = [
        (110, generate_prose(110, 10)),
        (111, generate_prose(111, 20) * 9),
        (112, generate_prose(112, 300).replace(" ", "## ")),
    ]
    duplicates = [(120, clean[0][1]), (121, clean[87][1] + " ka"), clean[5]]
    docs_df = documents(spark, clean + unidentifiable + low_quality + duplicates)
    identified_df, filtered_df, deduplicated_df, mixed_df, packed_df = (
        iter_stage_outputs(spark, docs_df)
    )

    def count_ids(records):
        return Counter(record[:1] for record in records)

    assert rows(identified_df, "doc_id") == count_ids(clean + low_quality + duplicates)
    assert rows(filtered_df, "doc_id") == count_ids(clean + duplicates)
    assert rows(deduplicated_df) == Counter(clean)
    sample_counts = rows(mixed_df)
    assert sample_counts.keys() < set(clean) and set(sample_counts.values()) == {1, 2}
    n_words = sum(len(split_words(record[1])) for record in sample_counts.elements())
    assert n_words == pytest.approx(
        1.5 * sum(len(split_words(record[1])) for record in clean), rel=0.01
    )
    assert rows(packed_df.filter("piece = 0"), "doc_id") == count_ids(
        sample_counts.elements()
    )

    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    chunk_columns = ("doc_id", "piece", "length", "ids_crc32")
    assert rows(corpus_pipeline.run(spark, str(tmp_path)), *chunk_columns) == rows(
        packed_df, *chunk_columns
    )


def test_packing_stage_preserves_all_tokens(spark):
    texts = {
        doc_id: generate_prose(doc_id, n_words)
        for doc_id, n_words in enumerate([10, 80, 3_000])
    }
    packed_df = materialize(
        corpus_pipeline.pack_sequences(spark, documents(spark, texts.items()), "unused")
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, packing.ID_TYPE)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for row in packed_df.orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in texts.items():
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            queries.END_OF_DOCUMENT,
        ]


@pytest.mark.parametrize("listed", [make_edge_case_records(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_each_filtering_stage_returns_only_input_rows(spark, stage, listed):
    docs_df = with_clashing_columns(
        documents(spark, listed), "kept", "score", "size", "copies", "fingerprint"
    )
    result_df = stage(spark, docs_df, "unused")
    assert result_df.dtypes == docs_df.dtypes
    output_rows = rows(result_df)
    assert output_rows.keys() <= rows(docs_df).keys()
    assert bool(output_rows) == bool(listed)
