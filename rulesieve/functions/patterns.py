"""Tokenize rule patterns written in Python's regex dialect and translate them so that Spark can run them natively.

These helpers run on individual patterns at planning time. They never process message data.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

_ESCAPE = (
    r"\\(?:N\{[^}]*\}|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}|.)"
)
_SET_MEMBER = re.compile(rf"({_ESCAPE}|.)(?:-({_ESCAPE}|.))?", re.DOTALL)
_VERBOSE_IGNORED = re.compile(r"[ \t-\r]+|#[^\n]*")
_TOKEN_PATTERN = re.compile(
    rf"""
      (?P<set>\[\^?\]?(?:\\.|[^\]\\])*\])
    | (?P<shorthand>\\[dDsSwWbB])
    | (?P<anchor>[\^$]|\\[AZz])
    | (?P<recall>\\(?![0-7]{{3}})[1-9][0-9]?|\(\?P=[^)]+\))
    | (?P<comment>\(\?\#(?:\\.|[^)\\])*\))
    | (?P<flags>\(\?[aimsux]+\))
    | (?P<look>\(\?<?[=!])
    | (?P<condition>\(\?\([^)]+\))
    | (?P<group>\(\?(?:>|[aimsux]*(?:-[imsx]+)?:))
    | (?P<capture>\((?:\?P<[^>]+>)?)
    | (?P<close>\))
    | (?P<repeat>(?:[*+?]|\{{(?:[0-9]+|[0-9]*,[0-9]*)\}})[?+]?)
    | (?P<bar>\|)
    | (?P<dot>\.)
    | (?P<literal>{_ESCAPE}|.)
    """,
    re.VERBOSE | re.DOTALL,
)
_GROUP_OPENERS = ("look", "condition", "group", "capture")
_LARGE_QUANTIFIER = re.compile(r"[*+]|\{[0-9]*,\}|\{[0-9,]*[0-9]{3}\}")

# Java flags: the dot excludes only line feeds (d), and character classes and case folding are Unicode-aware (U).
_PYTHON_COMPAT_FLAGS = "(?dU)"
# Java equivalents of the character classes that still differ from Python's under those flags.
_UNICODE_CLASSES = {
    r"\s": r"[\s\x1c-\x1f]",
    r"\S": r"[^\s\x1c-\x1f]",
    r"\w": r"[\p{L}\p{N}_]",
    r"\W": r"[^\p{L}\p{N}_]",
}
# Java's lookbehind steps by UTF-16 code unit, splitting surrogate pairs such as emoji, unless the pattern
# contains a character outside the Basic Multilingual Plane. This suffix adds one, repeated zero times.
_LOOK_BEHIND_BY_CODE_POINT = "\U00010000{0}"

# Line terminators that Java's "." and "$" recognize in addition to the line feed.
_EXTRA_SQL_LINE_TERMINATORS = r"\r\x85\u2028\u2029"

# Differences between the Python and Java dialects, as (name, affected token kinds, token prefix regex).
_DIALECT_DIFFERENCES = (
    ("line_ends", "dot anchor", r"[.$]|\\Z"),
    ("line_ends", "flags group", r".*m"),
    ("unicode_classes", "shorthand set", r"(?:\\.|[^\\])*?\\[dDsSwWbB]"),
    ("case_folding", "flags group", r".*i"),
    ("python_flag", "flags group", r".*[aux]"),
    ("named_group", "capture recall", r"\(\?P"),
    ("conditional_group", "condition", r""),
    ("open_lower_bound", "repeat", r"\{,"),
    ("literal_brace", "literal", r"\{"),
    ("bracket_in_set", "set", r"\[(?:\\.|[^\\])*?\["),
    ("set_intersection", "set", r".*&&"),
    ("character_escape", "literal set", r"(?:\\.|[^\\])*?\\[vU0-7]"),
)


class RegexToken(NamedTuple):
    """A regex token with its nesting depth and active inline flags."""

    kind: str
    text: str
    depth: int
    flags: frozenset[str]


def get_compile_error(pattern: str) -> str | None:
    """Return Python's compile error for a pattern, or None if it is valid. All other helpers require a valid pattern."""
    try:
        with warnings.catch_warnings(action="ignore"):
            re.compile(pattern)
    except (re.error, OverflowError, RecursionError, ValueError) as error:
        return str(error)
    return None


def pieces(pattern: str) -> list[RegexToken]:
    """Tokenize a pattern, skipping comments."""
    tokens: list[RegexToken] = []
    flag_stack: list[frozenset[str]] = [frozenset()]
    position = 0
    while position < len(pattern):
        ignored = "x" in flag_stack[-1] and _VERBOSE_IGNORED.match(pattern, position)
        match = ignored or _TOKEN_PATTERN.match(pattern, position)
        kind = match.lastgroup
        text = match.group()
        position = match.end()
        if ignored or kind == "comment":
            continue
        if kind == "close":
            flag_stack.pop()
        elif kind == "flags":
            flag_stack[-1] = _apply_inline_flags(flag_stack[-1], text)
        tokens.append(RegexToken(kind, text, len(flag_stack) - 1, flag_stack[-1]))
        if kind in _GROUP_OPENERS:
            flag_stack.append(
                _apply_inline_flags(flag_stack[-1], text)
                if kind == "group"
                else flag_stack[-1]
            )
    return tokens


def to_java(pattern: str, python_reading: bool = True) -> str:
    """Translate a pattern to Java syntax so that ``RLIKE`` matches the same text as Python's ``re.search``.

    If ``python_reading`` is false, only the syntax changes; character classes and the dot keep their SQL semantics.
    Raises ValueError for conditional groups, which Java does not support.
    """
    group_names: list[str] = []
    parts: list[str] = []
    for token in pieces(pattern):
        if token.kind == "capture":
            group_names.append(token.text[4:-1])
            parts.append("(")
        elif token.kind == "recall":
            group_number = (
                token.text[1:]
                if token.text.startswith("\\")
                else group_names.index(token.text[4:-1]) + 1
            )
            parts.append(rf"(?:\{group_number})")
        else:
            parts.append(_to_java_token(token, python_reading))
    java_pattern = "".join(parts)
    if not python_reading:
        return java_pattern
    return (
        _PYTHON_COMPAT_FLAGS
        + java_pattern
        + (_LOOK_BEHIND_BY_CODE_POINT if "(?<" in java_pattern else "")
    )


def with_rlike_semantics(pattern: str) -> str:
    """Rewrite a pattern so that Python evaluates it with plain ``RLIKE`` semantics."""

    def rewrite_token(piece: RegexToken) -> str:
        if piece.kind == "dot" and "s" not in piece.flags:
            return rf"[^\n{_EXTRA_SQL_LINE_TERMINATORS}]"
        if piece.kind == "anchor" and piece.text == "$":
            line_end = rf"\r\n|(?<!\r)\n|[{_EXTRA_SQL_LINE_TERMINATORS}]"
            return (
                rf"(?={line_end}|\Z)"
                if "m" in piece.flags
                else rf"(?=(?:{line_end})?\Z)"
            )
        return (
            piece.text.replace("u", "a")
            if piece.kind in ("flags", "group")
            else piece.text
        )

    return "(?a)" + "".join(map(rewrite_token, pieces(pattern)))


def may_overflow_java_stack(pattern: str) -> bool:
    """Return whether a variable-width group has a large or unbounded quantifier.

    Java recurses on each such repetition, overflowing the stack on long input. Fixed-width groups are matched in a loop.
    """
    tokens, group_starts = pieces(pattern), {}
    for index, (token, next_token) in enumerate(pairwise(tokens)):
        if token.kind in _GROUP_OPENERS:
            group_starts[token.depth] = index
        elif (
            token.kind == "close"
            and next_token.kind == "repeat"
            and _LARGE_QUANTIFIER.match(next_token.text)
        ):
            if not all(
                map(_has_fixed_width, tokens[group_starts[token.depth] + 1 : index])
            ):
                return True
    return False


def has_conditional_group(pattern: str) -> bool:
    """Return whether the pattern contains a conditional group, which Java does not support."""
    return any(token.kind == "condition" for token in pieces(pattern))


def dialect_differences(pattern: str) -> list[str]:
    """List the constructs in a pattern that plain ``RLIKE`` rejects or interprets differently from Python."""
    return sorted(
        {
            name
            for token in pieces(pattern)
            for name, kinds, prefix_regex in _DIALECT_DIFFERENCES
            if token.kind in kinds.split()
            and re.match(prefix_regex, token.text, re.DOTALL)
        }
        | ({"comment"} if "(?#" in pattern else set())
    )


def split_alternatives(pattern: str) -> tuple[str, list[str]]:
    """Return a pattern's leading flags and its top-level alternatives."""
    tokens = pieces(pattern)
    flags = "".join(token.text for token in tokens if token.kind == "flags")
    return flags, [
        "".join(token.text for token in branch) for branch in split_branches(tokens, 0)
    ]


def split_branches(tokens: Sequence[RegexToken], depth: int) -> list[list[RegexToken]]:
    """Split tokens into alternation branches at the given nesting depth."""
    branches: list[list[RegexToken]] = [[]]
    for token in tokens:
        if token.kind == "bar" and token.depth == depth:
            branches.append([])
        elif token.kind != "flags":
            branches[-1].append(token)
    return branches


def decode_literal(literal: str) -> str:
    """Decode a literal token's text to the character it represents."""
    is_escape_sequence = (
        len(literal) > 1 and literal[1].isascii() and literal[1].isalnum()
    )
    return (
        literal.encode("ascii").decode("unicode_escape")
        if is_escape_sequence
        else literal[-1]
    )


def _has_fixed_width(piece: RegexToken) -> bool:
    """Return whether a token has a fixed width in UTF-16 code units. One matching both letters and emoji does not."""
    if piece.kind == "set":
        return not re.search(r"^\[\^|\\[DSwWUN]|[^\x00-\uffff]", piece.text)
    return (
        piece.kind == "literal"
        or re.fullmatch(r"\\[ds]|\{[0-9]+\}", piece.text) is not None
    )


def _apply_inline_flags(flags: frozenset[str], opener: str) -> frozenset[str]:
    enabled, _, disabled = opener[2:-1].partition("-")
    return (flags | set(enabled)) - set(disabled) - ({"a"} if "u" in enabled else set())


def _to_java_token(piece: RegexToken, python_reading: bool) -> str:
    char_classes = _UNICODE_CLASSES if python_reading and "a" not in piece.flags else {}
    kind, text = piece.kind, piece.text
    if kind == "condition":
        raise ValueError("conditional groups are not supported")
    if kind == "literal":
        return _to_java_literal(text)
    if kind == "set":
        return _to_java_char_class(text, char_classes)
    if kind == "repeat":
        return text.replace("{,", "{0,")
    if kind in ("flags", "group") and text != "(?>":
        enabled, _, disabled = (
            text[2:-1].replace("x", "").replace("u", "U").partition("-")
        )
        enabled, disabled = (
            (enabled.replace("a", ""), disabled + "U")
            if "a" in enabled
            else (enabled, disabled)
        )
        return f"(?{enabled}{'-' if disabled else ''}{disabled}{text[-1]}"
    if text in (r"\b", r"\B") and python_reading:
        word_class = char_classes.get(r"\w", r"\w")
        after_word, after_non_word = ("!", "=") if text == r"\b" else ("=", "!")
        return f"(?:(?<={word_class})(?{after_word}{word_class})|(?<!{word_class})(?{after_non_word}{word_class}))"
    if text == "^" and "m" in piece.flags:
        return r"(?:\A|(?<=\n))"
    return r"\z" if text == r"\Z" else char_classes.get(text, text)


def _to_java_char_class(text: str, char_classes: dict[str, str]) -> str:
    def translate_member(match: re.Match[str]) -> str:
        if re.fullmatch(r"\\[dDsSwW]", match.group()):
            return char_classes.get(match.group(), match.group())
        return "-".join(
            _to_java_literal(endpoint) for endpoint in match.groups() if endpoint
        )

    opener = "[^" if text.startswith("[^") else "["
    return opener + _SET_MEMBER.sub(translate_member, text[len(opener) : -1]) + "]"


def _to_java_literal(text: str) -> str:
    character = decode_literal(text)
    if not character.isprintable():
        return rf"\x{{{ord(character):x}}}"
    if text.startswith(r"\u"):
        return text
    return "\\" + character if character in r"\^$.|?*+()[]{}&-" else character
