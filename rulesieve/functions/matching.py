"""Native SQL predicates for matching patterns against the ``msg`` column.

Most rules do not match most messages, and a substring search is much cheaper than a regex. Each
pattern is therefore prefiltered on its required literals, and a pattern that is only an
alternation of literals skips the regex engine entirely. The few patterns that Java cannot
evaluate on every input fall back to a Python UDF.

Predicates are built as SQL strings because a rule table generates hundreds of them, and Spark parses
one long expression much faster than Python can assemble it from Column objects.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, pandas_udf, when

from rulesieve.functions.literals import sql_literal
from rulesieve.functions.patterns import (
    RegexToken,
    split_branches,
    decode_literal,
    has_conditional_group,
    may_overflow_java_stack,
    pieces,
    to_java,
    with_rlike_semantics,
)

_LOWER_CASE_MSG = "lower_case_msg"
# In case-insensitive mode these letters also match the long s and Turkish i's, which lower-casing does not normalize.
_SPECIAL_CASE_FOLD_LETTERS = "isIS"


class Prefilter(NamedTuple):
    """Substring check: a match requires one of ``words`` in ``column``. If ``decides`` is set, that is sufficient."""

    words: tuple[str, ...]
    column: str
    decides: bool

    @property
    def condition(self) -> str:
        return any_of(
            [f"contains({self.column}, {sql_literal(word)})" for word in self.words]
        )


def with_match_columns(messages: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Add the helper columns referenced by these patterns' predicates. Spark prunes the unused ones."""
    udf_columns = {
        _match_column_name(variant): _python_match(
            variant, build_prefilter_condition(pattern)
        )
        for pattern in filter(_needs_python, patterns)
        for variant in (pattern, with_rlike_semantics(pattern))
    }
    return messages.withColumn(_LOWER_CASE_MSG, lower("msg")).withColumns(udf_columns)


def found(*patterns: str, python_reading: bool = True) -> str:
    """Build a predicate that all patterns match. Requires :func:`with_match_columns`; a null ``msg`` never matches.

    If ``python_reading`` is false, the patterns use plain SQL ``RLIKE`` semantics.
    """
    regex_conditions = (
        _build_rlike_expr(pattern, python_reading)
        for pattern in get_residual_patterns(*patterns)
    )
    return (
        f"({' AND '.join([build_prefilter_condition(*patterns), *regex_conditions])})"
    )


def build_prefilter_condition(*patterns: str) -> str:
    """Build the cheap substring predicate that a message must pass before any regex is evaluated."""
    prefilters = sorted(
        (prefilter for prefilter in map(screen_of, patterns) if prefilter.words),
        key=lambda p: _prefilter_cost(p.words),
    )
    return (
        " AND ".join(dict.fromkeys(prefilter.condition for prefilter in prefilters))
        or "true"
    )


def get_residual_patterns(*patterns: str) -> list[str]:
    """Return the patterns that still need regex evaluation after prefiltering."""
    # A message containing a newline-free literal always matches the pattern ".".
    implies_dot_match = any(
        prefilter.words and "\n" not in "".join(prefilter.words)
        for prefilter in map(screen_of, patterns)
    )
    remaining = (
        pattern for pattern in dict.fromkeys(patterns) if not screen_of(pattern).decides
    )
    return [
        pattern for pattern in remaining if not (pattern == "." and implies_dot_match)
    ]


def first_match(pattern: str) -> str:
    """Build a SQL struct of the leftmost match's ``start`` (1-based, in code points) and ``text``. Assumes a match.

    The start is derived from the prefix length because ``regexp_instr`` counts an emoji as two characters.
    """
    if _needs_python(pattern):
        return _match_column_name(pattern)
    java_pattern = to_java(pattern)
    prefix_expr, match_expr = (
        f"regexp_extract(msg, {sql_literal(regex)}, 0)"
        for regex in (rf"\A(?s:.*?)(?={java_pattern})", java_pattern)
    )
    return f"named_struct('start', length({prefix_expr}) + 1, 'text', {match_expr})"


def any_of(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree, which stays shallow even with thousands of conditions."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({any_of(conditions[:middle])} OR {any_of(conditions[middle:])})"


@lru_cache(maxsize=4096)
def screen_of(pattern: str) -> Prefilter:
    """Return the cheapest prefilter for a pattern. ``words`` is empty if the pattern has no required literals."""
    tokens = pieces(pattern)
    if any("i" in token.flags for token in tokens):
        return Prefilter(
            _extract_required_literals(tokens, 0, _lower_case_character),
            _LOWER_CASE_MSG,
            False,
        )
    literals = _extract_required_literals(tokens, 0, _exact_character)
    is_literal_only = all(
        _exact_character(token)
        for branch in split_branches(tokens, 0)
        for token in branch
    )
    return Prefilter(literals, "msg", bool(literals) and is_literal_only)


@lru_cache(maxsize=4096)
def _needs_python(pattern: str) -> bool:
    return has_conditional_group(pattern) or may_overflow_java_stack(pattern)


def _build_rlike_expr(pattern: str, python_reading: bool) -> str:
    if _needs_python(pattern):
        return f"{_match_column_name(pattern if python_reading else with_rlike_semantics(pattern))}.start > 0"
    return f"msg RLIKE {sql_literal(to_java(pattern, python_reading))}"


def _match_column_name(pattern: str) -> str:
    return f"match_{hashlib.sha256(pattern.encode()).hexdigest()[:16]}"


def _python_match(pattern: str, prefilter_condition: str) -> Column:
    """UDF fallback for :func:`first_match`, with start 0 for no match. Only texts passing the prefilter reach Python."""

    @pandas_udf("start int, text string")
    def search(texts: pd.Series) -> pd.DataFrame:
        matches = (
            re.search(pattern, text) if isinstance(text, str) else None
            for text in texts
        )
        spans = [
            (match.start() + 1, match.group()) if match else (0, "")
            for match in matches
        ]
        return pd.DataFrame(spans, columns=["start", "text"])

    return search(when(expr(prefilter_condition), col("msg")))


def _extract_required_literals(
    tokens: Sequence[RegexToken], depth: int, to_char: Callable[[RegexToken], str]
) -> tuple[str, ...]:
    branch_literals = [
        min(
            filter(None, _iter_literal_candidates(branch, depth, to_char)),
            key=_prefilter_cost,
            default=(),
        )
        for branch in split_branches(tokens, depth)
    ]
    return (
        tuple(
            dict.fromkeys(
                literal for literals in branch_literals for literal in literals
            )
        )
        if all(branch_literals)
        else ()
    )


def _iter_literal_candidates(
    branch: Sequence[RegexToken], depth: int, to_char: Callable[[RegexToken], str]
) -> Iterator[tuple[str, ...]]:
    """Yield a branch's prefilter candidates: each required literal substring and each required group's literals."""
    literal, group_start = "", 0
    for index, token in enumerate(branch):
        if token.depth > depth:
            continue
        is_quantified = index + 1 < len(branch) and branch[index + 1].kind == "repeat"
        if to_char(token) and not is_quantified:
            literal += to_char(token)
            continue
        if literal:
            yield (literal,)
        if (
            token.kind == "close"
            and not is_quantified
            and branch[group_start].kind in ("group", "capture")
        ):
            yield _extract_required_literals(
                branch[group_start + 1 : index], depth + 1, to_char
            )
        literal, group_start = "", index
    if literal:
        yield (literal,)


def _prefilter_cost(words: Sequence[str]) -> tuple[bool, int, int]:
    """Return a sort key preferring fewer, longer literals. Sets with a single-character literal are unselective and rank last."""
    min_length = min(map(len, words))
    return min_length < 2, len(words), -min_length


def _exact_character(piece: RegexToken) -> str:
    """Return the character that a literal token matches, or an empty string for other tokens and surrogates."""
    character = decode_literal(piece.text) if piece.kind == "literal" else ""
    return "" if "\ud800" <= character <= "\udfff" else character


def _lower_case_character(piece: RegexToken) -> str:
    """Return the lower-case form shared by all characters a token matches, or an empty string if not guaranteed."""
    character = _exact_character(piece)
    if character.isascii():
        return "" if character in _SPECIAL_CASE_FOLD_LETTERS else character.lower()
    return (
        character
        if character.isprintable() and character.lower() == character.upper()
        else ""
    )
