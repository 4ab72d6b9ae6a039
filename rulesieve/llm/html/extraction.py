"""Main text extraction using boosted trees and hierarchical decoding.

The model predicts the log-odds that each DOM node's subtree contains main text. Independent predictions can
conflict, such as keeping a paragraph inside a dropped sidebar. Decoding finds the most likely consistent
selection: every selected node has a selected parent, and every selected element has a selected child.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import cycle, islice, pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8, octet_length

from rulesieve.llm.batches import lengths_to_offsets, iter_text_slices
from rulesieve.llm.frames import uniform, unnest_input_columns, nest_input_columns
from rulesieve.llm.html.boosting import BoostedTrees, fit_trees
from rulesieve.llm.html.dom import BOILERPLATE_FLAGS, NODE_FLAGS, Node, parse
from rulesieve.llm.html.features import node_features
from rulesieve.llm.html.layouts import SyntheticPageBuilder

# Together with the sample size, this bounds memory use during training. Extraction has no page size limit.
MAX_SAMPLED_PAGE_BYTES = 256 * 1024

_MAX_RENDERED_WORD_LENGTH = 30


def fit_extractor(
    examples: Iterable[tuple[str, str]],
    trees: int = 150,
    depth: int = 5,
    learning_rate: float = 0.25,
    seed: int = 0,
) -> BoostedTrees:
    """Train the extractor on (HTML, main text) pairs, where the main text has one block per line."""
    pages, labels = [], []
    for html, text in examples:
        nodes, main_lines = parse(html), set(text.split("\n")) - {""}
        cumulative_matches = lengths_to_offsets(
            [node.text in main_lines for node in nodes]
        )
        pages.append(nodes)
        labels += [
            cumulative_matches[node.end] > cumulative_matches[index]
            for index, node in enumerate(nodes)
        ]
    if not pages:
        raise ValueError("there is no page to learn from")
    return fit_trees(
        node_features(pages), np.array(labels), trees, depth, learning_rate, seed
    )


def sample_labelled_examples(
    pages_df: DataFrame, max_pages: int = 500, seed: int = 0
) -> list[tuple[str, str]]:
    """Sample up to ``max_pages`` rows where both ``html`` and the labelled main ``text`` are non-null."""
    return _sample_pages(pages_df.select("html", "text").dropna(), max_pages, seed)


def generate_self_labelled_examples(
    pages_df: DataFrame, max_pages: int = 200, layouts: int = 1_500, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Generate training examples from a sample of up to ``max_pages`` pages of an unlabelled crawl.

    Sampled pages with unambiguous article markup are used directly. Words from all sampled pages also fill
    ``layouts`` synthetic pages, so the model learns to identify articles without such markup.
    """
    vocabularies = []
    for (html,) in _sample_pages(pages_df.select("html"), max_pages, seed):
        nodes = parse(html)
        if article_text := _find_article_text(nodes):
            yield html, article_text
        if words := [
            word
            for node in nodes
            for word in node.text.split()
            if len(word) <= _MAX_RENDERED_WORD_LENGTH
        ]:
            vocabularies.append(words)
    for index, words in enumerate(islice(cycle(vocabularies or [["word"]]), layouts)):
        yield SyntheticPageBuilder(words, seed * layouts + index).page()


def extract(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the main text of each full ``html`` document, adding ``text`` and ``n_chars`` columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines; ``<br>`` also ends a block. Pages that are null, empty or have no main text produce an empty
    string. Malformed markup is parsed on a best-effort basis. Rows are processed independently, without a shuffle.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        chunks = (
            extract_main_texts(htmls[span].to_pylist(), model)
            for span in iter_text_slices(htmls)
        )
        return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in chunks])

    extracted_df = nest_input_columns(
        pages_df, text=arrow_udf(extract_batch, "string")(make_valid_utf8("html"))
    )
    return unnest_input_columns(
        extracted_df.withColumn("n_chars", length("text").cast("bigint")),
        "text",
        "n_chars",
    )


def extract_main_texts(htmls: Sequence[str | None], model: BoostedTrees) -> list[str]:
    pages = [parse(html) for html in htmls]
    scores = model.log_odds(node_features(pages)).tolist()
    texts = []
    for nodes, (start, end) in zip(
        pages,
        pairwise(lengths_to_offsets([len(nodes) for nodes in pages])),
        strict=True,
    ):
        keep_mask = decode(nodes, scores[start:end])
        texts.append(
            "\n".join(
                node.text
                for node, keep in zip(nodes, keep_mask, strict=True)
                if keep and node.text
            )
        )
    return texts


def decode(nodes: Sequence[Node], log_odds: Sequence[float]) -> list[bool]:
    """Return a mask of the consistent node selection with the highest total log-odds. Ties go to the first child."""
    gains = list(log_odds)
    best_child = [0] * len(nodes)
    best_gain = [0.0 if node.text else -math.inf for node in nodes]
    for index in range(len(nodes) - 1, -1, -1):
        # A selected element needs a selected child, so include the best one even if its gain is negative.
        gains[index] += min(best_gain[index], 0.0)
        if index:
            parent = nodes[index].parent
            gains[parent] += max(gains[index], 0.0)
            if gains[index] >= best_gain[parent]:
                best_gain[parent], best_child[parent] = gains[index], index
    keep_mask = [gains[0] > 0]
    for index, node in enumerate(nodes[1:], 1):
        keep_mask.append(
            keep_mask[node.parent]
            and (gains[index] > 0 or best_child[node.parent] == index)
        )
    return keep_mask


def _find_article_text(nodes: Sequence[Node]) -> str | None:
    """Return the text of the page's only ``<article>`` if it has a title and no boilerplate flags, otherwise None."""
    article_indices = [
        index for index, node in enumerate(nodes) if node.marks & NODE_FLAGS["article"]
    ]
    subtree = (
        nodes[article_indices[0] : nodes[article_indices[0]].end]
        if len(article_indices) == 1
        else []
    )
    flags = reduce(or_, (node.marks for node in subtree), 0)
    is_unambiguous = flags & NODE_FLAGS["title"] and not flags & BOILERPLATE_FLAGS
    return (
        "\n".join(node.text for node in subtree if node.text)
        if is_unambiguous
        else None
    )


def _sample_pages(pages_df: DataFrame, max_pages: int, seed: int) -> list[tuple]:
    sample_key = uniform(seed, "html")
    sampled_df = pages_df.filter(
        (sample_key < max_pages / max(pages_df.count(), 1))
        & (octet_length("html") <= MAX_SAMPLED_PAGE_BYTES)
    )
    return [
        tuple(row)
        for row in sampled_df.distinct().orderBy(sample_key).limit(max_pages).collect()
    ]
