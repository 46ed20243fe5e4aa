"""DOM node features for the classifier. Every feature depends only on the node's own page."""

import numpy as np

from fleetgauge.llm.main_text.dom import CUES, DomForest


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``."""
    parent = forest.parent
    subtree_sum = forest.below
    ancestor_sum = forest.above
    node = np.arange(len(parent))
    is_child = parent != node
    root = np.maximum.accumulate(np.where(is_child, 0, node))
    own_chars = np.fromiter(map(len, forest.text), np.int64, len(node))
    is_text = own_chars > 0
    element = np.where(is_text, parent, node)
    cue_flags = {name: forest.cues >> bit & 1 for bit, name in enumerate(CUES)}

    def sum_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * is_child, len(node))

    chars = subtree_sum(own_chars)
    link_chars = subtree_sum(forest.link_chars)
    n_leaves = subtree_sum(is_text)
    link_density = _safe_ratio(link_chars, chars)
    n_children = sum_children(1)
    subtree_features = [
        is_text,
        chars,
        link_density,
        _safe_ratio(chars, forest.end - node),
        _safe_ratio(chars, n_leaves),
        _safe_ratio(chars - link_chars, (chars - link_chars)[root]),
        n_children,
        subtree_sum(cue_flags["paragraph"]),
        subtree_sum(cue_flags["title"])[element],
        ancestor_sum(is_child),
    ]
    sibling_features = [
        n_children[parent[element]],
        _safe_ratio(chars, chars[parent[element]]),
        _safe_ratio(sum_children(link_density), n_children)[parent[element]],
        _safe_ratio(sum_children(cue_flags["paragraph"]), n_children)[parent[element]],
        _safe_ratio(element - parent[element], (forest.end - node)[parent[element]]),
    ]

    container = _densest_container(
        forest, cue_flags, own_chars - forest.link_chars, root
    )
    on_container_path = (node <= container) & (container < forest.end)
    is_branch_root = ~on_container_path & on_container_path[parent]
    position_features = [
        on_container_path,
        np.where(node < container, -1, node >= forest.end[container]),
        ancestor_sum(~on_container_path)[element],
        _safe_ratio(
            ancestor_sum(is_branch_root * link_chars),
            ancestor_sum(is_branch_root * chars),
        ),
        ancestor_sum(is_branch_root * subtree_sum(cue_flags["title"])),
        ancestor_sum(is_branch_root * n_leaves),
        ancestor_sum(is_branch_root * cue_flags["paragraph"]),
        _safe_ratio(sum_children(cue_flags["paragraph"]), n_children)[container],
    ]
    for ancestor_mask in (1, cue_flags["article"], cue_flags["content"]):
        n_common_ancestors = ancestor_sum(on_container_path * ancestor_mask)
        position_features += [
            n_common_ancestors,
            n_common_ancestors[container] - n_common_ancestors,
        ]

    own_cues = [flags[element] for flags in cue_flags.values()]
    inherited_cues = [
        ancestor_sum(flags * ~on_container_path) for flags in cue_flags.values()
    ]
    return np.array(
        [
            *subtree_features,
            *sibling_features,
            *position_features,
            *own_cues,
            *inherited_cues,
        ],
        np.float32,
    )


def _densest_container(
    forest: DomForest,
    cue_flags: dict[str, np.ndarray],
    non_link_chars: np.ndarray,
    root: np.ndarray,
) -> np.ndarray:
    """Return, for each node, the index of its page's most likely main-content container.

    Containers are scored by the non-link text in their own paragraphs, weighted by cues.
    """
    parent = forest.parent
    boilerplate_penalty = forest.above(
        cue_flags["clutter"]
        | cue_flags["comment"]
        | cue_flags["header"]
        | cue_flags["form"]
    )
    content_boost = 2 * (forest.above(cue_flags["article"]) > 0) + (
        forest.above(cue_flags["content"]) > 0
    )
    weight = (
        non_link_chars
        * 0.001 ** np.minimum(boilerplate_penalty, 20)
        * 8.0**content_boost
    )
    is_text_block = (
        cue_flags["heading"] | cue_flags["paragraph"] | cue_flags["list"]
    ) > 0
    is_text_block |= (forest.below(non_link_chars > 0) <= 1) & (forest.cues == 0)
    container = parent
    for _ in range(4):
        container = np.where(is_text_block[container], parent[container], container)
    has_title = np.bincount(container, cue_flags["title"], len(parent)) > 0
    score = np.bincount(container, weight, len(parent)) * np.where(has_title, 16, 1)
    return np.lexsort((-score, root))[root]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
