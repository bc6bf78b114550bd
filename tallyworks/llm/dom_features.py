"""Vectorized feature extraction for the nodes of a DOM forest, based on prefix sums."""

import numpy as np

from tallyworks.llm.arrays import sizes_to_offsets, offsets_to_run_ids
from tallyworks.llm.dom import HINT_KEYWORDS, NODE_TYPE_TAGS, TOPICAL_ID_FLAG, DomForest


class NodeStats:
    """Statistics derived from each node's subtree, ancestors and markup."""

    def __init__(self, forest: DomForest):
        self.forest = forest
        self.root = forest.roots[
            offsets_to_run_ids(np.append(forest.roots, len(forest.kind)))
        ]
        self.is_kind = {
            name: forest.kind == type_id for type_id, name in enumerate(NODE_TYPE_TAGS)
        }
        self.has_cue = {
            name: forest.cues >> bit & 1 > 0 for bit, name in enumerate(HINT_KEYWORDS)
        }
        self.prose = forest.chars - forest.link_chars

        is_type = self.is_kind
        # Headings, or elements that start with one, whose id may simply repeat the heading text.
        self.anchor = (forest.cues >= TOPICAL_ID_FLAG) & (
            is_type["heading"] | np.roll(is_type["heading"], -1)
        )
        has_boilerplate_hint = (forest.cues >> 1 > 0) & ~self.anchor
        self.landmark = (
            is_type["article"]
            | is_type["main"]
            | (self.has_cue["content"] & ~has_boilerplate_hint)
        )
        prose_ratio = self.share_of_page(self.prose)
        # Exempt wrappers around the main content, which may be forms or have a class like "has-sidebar".
        has_content = (self.below(self.landmark) > 0) | (prose_ratio > 0.3)
        is_wrapper = (self.below(is_type["main"]) > 0) | (
            (self.below(is_type["headline"]) > 0) & has_content
        )
        is_wrapper |= (
            (self.below(is_type["article"]) > 0)
            & (prose_ratio > 0.9)
            & ~self.has_cue["comments"]
        )
        self.suspect = (
            is_type["margin"]
            | is_type["header"]
            | is_type["control"]
            | ((has_boilerplate_hint | is_type["form"]) & ~is_wrapper)
        )
        self.clear = self.above(self.suspect) == 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.forest.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(
            values - np.bincount(self.forest.end, values, len(values) + 1)[:-1]
        )

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node on its page, in document order."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def share_of_page(self, values: np.ndarray) -> np.ndarray:
        """Return each subtree's sum of ``values`` as a fraction of the page total."""
        subtree_sums = self.below(values)
        return subtree_sums / np.maximum(subtree_sums[self.root], 1)


def _adjacent_siblings(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each node's previous and next siblings, or -1 where there is none."""
    next_sibling = np.where(forest.end < forest.end[forest.parent], forest.end, -1)
    prev_sibling = np.full(len(next_sibling), -1)
    prev_sibling[next_sibling[next_sibling >= 0]] = np.flatnonzero(next_sibling >= 0)
    return prev_sibling, next_sibling


def _on_container_branch(stats: NodeStats, containers: np.ndarray) -> np.ndarray:
    """Flag the innermost ``containers`` and their ancestors and descendants. Pages with no container get -1."""
    innermost = containers & (stats.below(containers) == 1)
    return np.where(
        stats.below(containers)[stats.root] > 0,
        stats.above(innermost) + stats.below(innermost) > 0,
        -1,
    )


def build_node_features(stats: NodeStats) -> np.ndarray:
    """Build a feature matrix of shape (n_features, n_nodes). All features are language-independent."""
    forest = stats.forest
    is_type = stats.is_kind
    parent = stats.forest.parent
    n_chars = stats.below(forest.chars)
    n_runs = stats.below(is_type["text"])
    n_nodes = forest.end - np.arange(len(parent))
    link_density = stats.below(forest.link_chars) / np.maximum(n_chars, 1)
    content_chars = stats.prose * stats.clear
    is_content_landmark = stats.landmark & stats.clear
    content_ratio = stats.share_of_page(content_chars)
    is_headline = is_type["headline"] & stats.clear
    is_article = is_type["article"] & stats.clear

    markup_features = [
        *is_type.values(),
        *stats.has_cue.values(),
        stats.suspect,
        stats.landmark,
        stats.anchor,
    ]
    subtree_features = [
        n_chars,
        n_runs,
        n_chars / n_nodes,
        n_chars / np.maximum(n_runs, 1),
        link_density,
        content_ratio,
        stats.share_of_page(stats.prose),
        stats.below(content_chars) / np.maximum(n_chars, 1),
        *map(
            stats.below, (is_type["headline"], is_content_landmark, is_type["control"])
        ),
    ]
    ancestor_features = [
        forest.depth,
        stats.above(stats.suspect & ~is_type["header"] & ~stats.has_cue["frame"]),
        *map(
            stats.above,
            (
                stats.suspect,
                is_content_landmark,
                is_type["headline"],
                is_type["heading"],
                is_type["list"],
            ),
        ),
        stats.above(is_type["division"] & (content_ratio < 0.5)),
        stats.above(is_type["division"] & (stats.below(is_headline) == 0)),
        stats.above(
            ~is_type["paragraph"] & (link_density > 0.5) & (content_ratio < 0.5)
        ),
    ]
    # Heuristic candidates for the main content container.
    is_container = ~(
        is_type["text"]
        | is_type["paragraph"]
        | is_type["headline"]
        | is_type["heading"]
        | is_type["list"]
    )
    has_title = (
        is_container
        & (stats.below(is_type["headline"] & (link_density < 0.5)) > 0)
        & (content_ratio > 0.05)
        & (n_runs > 1)
    )
    direct_chars = np.bincount(
        parent, np.where(is_container, 0, stats.below(content_chars)), len(parent)
    )
    has_most_text = (
        direct_chars
        == np.maximum.reduceat(direct_chars, forest.roots)[
            np.searchsorted(forest.roots, stats.root)
        ]
    )
    candidate_masks = [
        has_title,
        has_most_text,
        is_article,
        is_article & (stats.before(is_article) == 0),
        is_content_landmark & (content_ratio > 0.3),
        is_container & (content_ratio > 0.6),
    ]
    ancestor_features += [_on_container_branch(stats, mask) for mask in candidate_masks]
    # Under an anchor, a content section contains its text directly, while comments and teasers are nested or are links.
    is_mostly_direct_text = direct_chars > 0.5 * n_chars
    ancestor_features += [
        stats.above(stats.anchor & is_mostly_direct_text),
        stats.above(stats.anchor & ~is_mostly_direct_text),
    ]
    # Lists that are siblings of the main content's paragraphs rather than nested in a separate container.
    ancestor_features.append(
        stats.above(is_type["list"] & (has_most_text | is_content_landmark)[parent])
    )
    page_features = [
        stats.before(is_headline),
        stats.below(is_headline)[stats.root],
        stats.below(is_content_landmark)[stats.root],
        stats.before(content_chars)
        / np.maximum(stats.below(content_chars)[stats.root], 1),
    ]

    # A text run with no siblings uses those of its parent element.
    n_children = np.bincount(parent, forest.depth > 0)
    element = np.where(
        is_type["text"] & (n_children[parent] == 1), parent, np.arange(len(parent))
    )
    element_parent = parent[element]
    sibling_features = [
        n_children[element_parent],
        np.bincount(parent, is_type["paragraph"])[element_parent]
        / np.maximum(n_children[element_parent], 1),
        n_chars / np.maximum(n_chars[element_parent], 1),
        *[
            values[element_parent]
            for values in (link_density, content_ratio, stats.below(is_headline))
        ],
        *[
            np.append(values, -1)[sibling[element]]
            for sibling in _adjacent_siblings(forest)
            for values in (n_chars, link_density)
        ],
    ]
    return np.array(
        [
            *markup_features,
            *subtree_features,
            *ancestor_features,
            *page_features,
            *sibling_features,
        ],
        np.float32,
    )
