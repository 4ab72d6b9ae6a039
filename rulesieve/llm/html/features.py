"""Numeric features for each DOM node, covering its subtree, flags, position in the page and siblings.

All features are language-independent and are computed for a batch of pages at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rulesieve.llm.batches import lengths_to_offsets
from rulesieve.llm.html.dom import BOILERPLATE_FLAGS, CONTENT_FLAGS, NODE_FLAGS, Node


def node_features(pages: Sequence[list[Node]]) -> np.ndarray:
    """Build a (feature, node) matrix for the nodes of all pages, concatenated in page order."""
    nodes = [node for page in pages for node in page]
    page_sizes = np.array([len(page) for page in pages])
    indices = np.arange(len(nodes))
    root = np.repeat(lengths_to_offsets(page_sizes)[:-1], page_sizes)
    parent, end, content, boilerplate = (
        np.array([(n.parent, n.end, n.content, n.chrome) for n in nodes]).T + root
    )
    depth, flags, inherited_flags = np.array(
        [(n.depth, n.marks, n.inherited) for n in nodes]
    ).T
    own_chars, *own_counts = np.array(
        [(len(n.text), n.link_chars, n.tags, n.controls) for n in nodes]
    ).T

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[end] - prefix_sums[indices]

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[indices] - prefix_sums[root]

    is_text = own_chars > 0
    is_title = flags & NODE_FLAGS["title"] > 0
    chars, link_chars, tags, controls, text_runs, titles = map(
        sum_subtree, (own_chars, *own_counts, is_text, is_title)
    )
    text_share = _ratio(chars, chars[root])
    link_density = _ratio(link_chars, chars)
    mean_run_length = _ratio(chars, text_runs)
    paragraph_share = _ratio(
        sum_subtree(own_chars * (flags[parent] & NODE_FLAGS["paragraph"] > 0)), chars
    )
    # Ignore boilerplate flags on an element with all the text, or a title and much of the text: they describe the page.
    in_boilerplate = text_share[boilerplate] < np.where(
        titles[boilerplate] > 0, 0.3, 1.0
    )
    plain_chars = (own_chars - own_counts[0]) * ~in_boilerplate
    plain_share = _ratio(sum_subtree(plain_chars), sum_subtree(plain_chars)[root])

    # A text node that is its parent's only text uses the parent's flags and siblings.
    block = np.where(is_text & (text_runs[parent] == 1), parent, indices)
    block_parent = parent[block]
    # A node's branch is the largest enclosing subtree that contains no title.
    branch = np.where((titles[parent] > 0) | (parent == root), indices, parent)
    while not np.array_equal(ancestor := branch[branch], branch):
        branch = ancestor

    # The container of a title or of plain text is the nearest enclosing element flagged as content.
    container_features = []
    for node_mask in (is_title, plain_chars > 0):
        is_container = (np.bincount(content[node_mask], minlength=len(nodes)) > 0) & (
            indices != root
        )
        container_depth = (
            np.cumsum(is_container)
            - np.cumsum(np.bincount(end[is_container], minlength=len(nodes) + 1))[:-1]
        )
        container_features += [
            container_depth,
            (sum_subtree(is_container)[root] > 0)
            & (container_depth + sum_subtree(is_container) == 0),
        ]

    density_features = [
        chars,
        text_share,
        plain_share,
        link_density,
        _ratio(chars, tags + 1),
        mean_run_length,
        text_runs,
        paragraph_share,
    ]
    position_features = [
        is_text,
        depth,
        controls,
        titles,
        titles[root],
        sum_preceding(is_title),
        _ratio(sum_preceding(own_chars), chars[root]),
        _ratio(
            sum_preceding(plain_chars) + sum_subtree(plain_chars),
            sum_subtree(plain_chars)[root],
        ),
        depth - depth[branch],
        depth[content] - depth[boilerplate],
        sum_subtree(flags & NODE_FLAGS["article"] > 0)[root],
        sum_subtree(flags & CONTENT_FLAGS > 0)[root],
        in_boilerplate,
        *container_features,
    ]
    ancestor_features = [
        values[context_node]
        for context_node in (block_parent, branch, parent[branch], content, boilerplate)
        for values in (
            text_share,
            plain_share,
            link_density,
            text_runs,
            titles,
            controls,
        )
    ]
    sibling_features = [
        values[context_node]
        for values in _sibling_statistics(
            parent, end, flags, chars, link_density, titles
        )
        for context_node in (block, branch)
    ]
    flag_features = [
        bits & mask > 0
        for mask in NODE_FLAGS.values()
        for bits in (flags | flags[block], inherited_flags)
    ]
    flag_group_features = [
        bits & mask > 0
        for mask in (CONTENT_FLAGS, BOILERPLATE_FLAGS)
        for bits in (flags[block], inherited_flags)
    ]
    return np.array(
        [
            *density_features,
            *position_features,
            *ancestor_features,
            *sibling_features,
            *flag_features,
            *flag_group_features,
        ],
        np.float32,
    )


def _sibling_statistics(
    parent: np.ndarray,
    end: np.ndarray,
    flags: np.ndarray,
    chars: np.ndarray,
    *neighbour_features: np.ndarray,
) -> list[np.ndarray]:
    indices = np.arange(len(parent))
    has_next = end < end[parent]
    next_sibling = np.where(has_next, end, -1)
    prev_sibling = np.full(len(parent), -1)
    prev_sibling[end[has_next]] = indices[has_next]
    parent_key = np.where(parent == indices, -1 - indices, parent)
    _, group_ids, group_sizes = np.unique(
        parent_key << len(NODE_FLAGS) | flags, return_inverse=True, return_counts=True
    )
    max_child_chars = np.zeros_like(chars)
    np.maximum.at(max_child_chars, parent, chars * (parent != indices))
    return [
        np.bincount(parent)[parent],
        group_sizes[group_ids],
        _ratio(np.bincount(group_ids, chars)[group_ids], chars[parent]),
        _ratio(chars, chars[parent]),
        _ratio(chars, max_child_chars[parent]),
        *(
            np.append(values, -1)[sibling]
            for sibling in (prev_sibling, next_sibling)
            for values in (chars, *neighbour_features)
        ),
    ]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
