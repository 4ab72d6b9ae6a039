"""Small test corpora. All texts are synthetic, including the low-quality and corrupted ones."""

import random
import re

import duckdb
from pyspark.sql.functions import create_map, lit

from rulesieve.functions.literals import create_literal_df
from rulesieve.queries.equivalent_sql import load_equivalent_sql
from rulesieve.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "bb": "sch ein ung ber lich keit ö ä pf tz".split(),
    "cc": "ло ми ра ст во не ка ди".split(),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row key id low lane salt ways key_hash lookup_key identity words hashes counts limits guess task serial tokens "
    "documents extra range_id first_slot node cell digest gram known rest corpus"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, num_words=80, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice("         \n") for word in words).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "123 456 !!!",
    "ÄÖ äö İ ß ΑΣ no\u00a0break\u2028here\u0085too \x1c \u3000 wide\x00nul",
    "emoji 😀 and 中文 and e\u0301 \u0301accent it's <|endoftext|> 'll",
    "x" * 30_000,
    generate_prose("long", 30_000),
]


def documents(spark, records):
    """Build a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing fields use defaults."""
    defaults = (None, None, "aa", "web")
    return create_literal_df(
        spark,
        ((*record, *defaults[len(record) :]) for record in records),
        DOCUMENT_SCHEMA,
    )


def make_edge_case_records():
    """Return records covering nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    regular = [
        (100 + index, generate_prose(index), "aa", f"s{index % 3}")
        for index in range(30)
    ]
    edge_cases = [
        (index, text, "aa", "s0") for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    nulls = [
        (None, generate_prose("a"), "aa", "s1"),
        (None, None, None, None),
        (50, generate_prose("b"), None, None),
    ]
    return [
        *regular,
        *edge_cases,
        *nulls,
        regular[0],
        regular[0],
        (60, *regular[1][1:]),
        (102, generate_prose("c"), "aa", "s2"),
    ]


def with_clashing_columns(df, *extra_names):
    """Add columns that collide with internal or output names, one whose name needs escaping, and an unhashable map."""
    extra_columns = [
        lit("mine").alias(name)
        for name in dict.fromkeys([*INTERNAL_COLUMN_NAMES, *extra_names, "a.b `c`"])
    ]
    return df.select(
        "*", *extra_columns, create_map(lit("k"), lit(1)).alias("properties")
    )


def preserves_extra_columns(rows):
    return all(
        row[name] == "mine"
        for row in rows
        for name in [*INTERNAL_COLUMN_NAMES, "a.b `c`"]
    )


def run_corpus_sql(query, data_dir):
    """Run a corpus query's equivalent SQL in DuckDB and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(load_equivalent_sql(query)).to_arrow_table().to_pylist()
