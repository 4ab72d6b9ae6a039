"""Parity between native Spark regex matching and Python's ``re.search``."""

import random
import re
import warnings

import pytest

from rulesieve.functions.literals import create_literal_df
from rulesieve.functions.matching import found, screen_of, with_match_columns
from rulesieve.functions.patterns import (
    dialect_differences,
    get_compile_error,
    split_alternatives,
    with_rlike_semantics,
)
from tests.helpers import get_executed_plan

# Synthetic texts on which the Python and Java regex dialects tend to disagree.
TEXTS = [
    *(
        "",
        "\n",
        "\r",
        "a\rb",
        "a\nb",
        "a\u2028b",
        "a\x85b",
        "a\r\n",
        "a\n",
        "a\x1cb",
        "a\u3000b",
        "a\u00a0b",
        "a\vb",
    ),
    *(
        "１２３",
        "a_b",
        "a²",
        "e\u0301",
        "É",
        "😀a",
        "a😀b",
        "[",
        "&",
        "a{,3}",
        "aaab",
        "{",
        "a b",
        "${x}",
        "it's",
        "\\",
    ),
    *(
        "CARD ENDİNG",
        "card endıng",
        "paſt due",
        "PAST DUE",
        "\u212aey",
        "ΟΔΟΣ",
        "您属于红码",
        "若您属于红码",
        "|属于",
    ),
]
PATTERNS = [
    *(
        ".",
        "a.b",
        "(?s)a.b",
        "a$",
        r"a\Z",
        "(?m)^b",
        "(?m)a$",
        "(?m)^$",
        r"a\sb",
        r"a\Sb",
        r"a[\s]b",
    ),
    *(r"a\vb", r"\d{3}", r"\D$", r"[\d_]"),
    *(
        r"(?a)\d",
        r"^\w+$",
        r"\W",
        r"[^\W]$",
        r"a\b",
        r"a\B",
        "[[]",
        "[a&&b]",
        "^a{,3}b",
        "{",
        "[]a]",
        "(?<!😀)a",
    ),
    *(
        "(?<=.)a",
        r"(?<=\U0001F600)a",
        "(?P<x>a)(?P=x)",
        r"(a)\1",
        r"\141",
        r"\N{DIGIT THREE}",
        "(?x) a \\  b # note",
    ),
    *(
        "a(?#note)b",
        r"\$\{x\}",
        "it's",
        r"\\",
        "(?i)card ending",
        "(?i)past due",
        "(?i)key",
        "(?i)é",
        "(?i)οδοσ",
    ),
    *(
        "(?i:past) DUE",
        "(?<![或若])[您|你]属于",
        r"^[\u4e00-\u9fa5]+?码",
        "a|",
        "|",
        "(?:aa|红)+?[b码]",
        "a++b",
        "(?>a+)b",
    ),
]


def find_regex_mismatches(spark, patterns, texts):
    df = with_match_columns(
        create_literal_df(spark, zip(texts), "msg string"), patterns
    )
    results = df.selectExpr(
        "msg", f"array({', '.join(map(found, patterns))})"
    ).collect()
    with warnings.catch_warnings(action="ignore"):
        return [
            (pattern, text)
            for text, match_flags in results
            for pattern, is_match in zip(patterns, match_flags, strict=True)
            if is_match != bool(re.search(pattern, text))
        ]


def generate_random_pattern(rng, depth=0):
    def generate_atom():
        if depth < 2 and rng.random() < 0.25:
            return (
                rng.choice(["(", "(?:", "(?i:", "(?=", "(?!"])
                + generate_random_pattern(rng, depth + 1)
                + ")"
            )
        return rng.choice(
            [
                *"abks码码1 .^$",
                "[a码]",
                "[^b]",
                r"\d",
                r"\s",
                r"\w",
                r"\b",
                "(?<!a)",
                "(?<=[码😀])",
            ]
        )

    def generate_branch():
        return "".join(
            generate_atom() + rng.choice([""] * 8 + ["?", "*", "+?", "{,2}"])
            for _ in range(rng.randint(1, 3))
        )

    return "|".join(generate_branch() for _ in range(rng.choice([1, 1, 2])))


def test_dialect_specific_constructs_match_python(spark):
    assert find_regex_mismatches(spark, PATTERNS, TEXTS) == []


def test_random_patterns_match_python_on_random_texts(spark):
    rng = random.Random(1)
    candidate_patterns = (
        rng.choice(["", "", "(?i)"]) + generate_random_pattern(rng) for _ in range(500)
    )
    texts = [
        "".join(rng.choices("aAbkKsſ码1１ \n\r😀", k=rng.randrange(7)))
        for _ in range(300)
    ]
    assert (
        find_regex_mismatches(
            spark,
            [
                pattern
                for pattern in candidate_patterns
                if not get_compile_error(pattern)
            ],
            texts,
        )
        == []
    )


def test_long_texts_are_searched_without_truncation(spark):
    texts = ["闲聊" * 50_000 + suffix for suffix in ("尾号1234", "尾号")]
    patterns = [
        r"尾号\d{4}",
        r"^[\u4e00-\u9fa5]*?\d",
        r"^.*\d$",
        r"^(?:闲|聊)+尾号\d",
        r"^(.\d?)*$",
    ]
    assert find_regex_mismatches(spark, patterns, texts) == []


@pytest.mark.parametrize(
    ("pattern", "words", "decides"),
    [
        ("借款|贷款", ("借款", "贷款"), True),
        (r"尾号\d{4}", ("尾号",), False),
        (r"\d(?:入账|存入)", ("入账", "存入"), False),
        ("(?i)OVERDUE", ("overdue",), False),
        (r"逾期|\d", (), False),
        ("(?:逾期)?.", (), False),
        ("(?!逾期).", (), False),
    ],
)
def test_prefilter_contains_only_required_literals(pattern, words, decides):
    assert (screen_of(pattern).words, screen_of(pattern).decides) == (words, decides)


def test_splits_only_top_level_alternations():
    assert split_alternatives(r"(?i)a(b|c)|[x|y]|p\|q||a") == (
        "(?i)",
        ["a(b|c)", "[x|y]", r"p\|q", "", "a"],
    )


def test_reports_dialect_differences_by_name():
    assert dialect_differences(r"(?i)\d.{,2}") == [
        "case_folding",
        "line_ends",
        "open_lower_bound",
        "unicode_classes",
    ]
    assert dialect_differences(r"借款|[a-z]+\.") == []


def test_conditional_groups_work_without_java_support(spark):
    assert (
        find_regex_mismatches(
            spark,
            ["^(a)?(?(1)b|c)", "(x)?(?(1)y|z)b"],
            ["ab", "ac", "c", "b", "", "xyb", "zb"],
        )
        == []
    )


def test_repeated_fixed_width_group_runs_in_jvm_on_long_texts(spark):
    patterns = [r"\d{1,3}(?:,\d{3})+元", r"^1(,[0-9]{3})*?元"]
    texts = ["1" + ",000" * 100_000 + "元", "1,00元"]
    assert find_regex_mismatches(spark, patterns, texts) == []
    matches_df = with_match_columns(
        spark.range(1).selectExpr("string(id) AS msg"), patterns
    ).selectExpr(*map(found, patterns))
    assert "Python" not in get_executed_plan(matches_df)


def test_python_rlike_emulation_matches_spark(spark):
    patterns = [*PATTERNS[:19], "(?i)é", r"\r$", "(?m)\r$"]
    texts = [*TEXTS, "a\r", "a\u2029", "a\n\n", "a\r\nb"]
    conditions = ", ".join(found(pattern, python_reading=False) for pattern in patterns)
    df = with_match_columns(
        create_literal_df(spark, zip(texts), "msg string"), patterns
    )
    for text, match_flags in df.selectExpr("msg", f"array({conditions})").collect():
        assert match_flags == [
            bool(re.search(with_rlike_semantics(pattern), text)) for pattern in patterns
        ]
