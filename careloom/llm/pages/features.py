"""Compute numeric features for each DOM node in a batch of pages."""

from collections.abc import Callable, Sequence

import numpy as np

from careloom.llm.arrays import lengths_to_offsets
from careloom.llm.pages.dom import Node
from careloom.llm.pages.names import (
    CONTENT_TOKENS,
    BOILERPLATE_TITLE_PATTERN,
    names_furniture,
    tokenize_names,
)

# Tags grouped by their typical role. "furniture" means boilerplate: anything but the article.
TAG_GROUPS = {
    "article": {"article"},
    "main": {"main"},
    "furniture": {"nav", "aside", "footer", "form", "menu", "dialog"},
    "header": {"header"},
    "headline": {"h1"},
    "heading": {"h2", "h3", "h4", "h5", "h6"},
    "paragraph": {"p", "pre", "blockquote"},
    "list": {"ul", "ol", "li", "dl", "dt", "dd"},
    "table": {"table", "thead", "tbody", "tr", "td", "th"},
}


class DomForest:
    """The DOM trees of a batch of pages, flattened into one list with parents before children."""

    def __init__(self, pages: Sequence[Sequence[Node]]) -> None:
        sizes = [len(page) for page in pages]
        self.nodes = [node for page in pages for node in page]
        self.page_starts = lengths_to_offsets(sizes)
        self.root = np.repeat(self.page_starts[:-1], sizes)
        self.parent = self.root + self.each(lambda node: node.parent, np.int64)
        self.is_text = self.each(lambda node: bool(node.text), bool)
        depth = [0] * len(self.nodes)
        for idx, parent in enumerate(self.parent.tolist()):
            depth[idx] = depth[parent] + (parent != idx)
        self.depth = np.array(depth, np.int64)
        depth_order = np.argsort(self.depth, kind="stable")
        self.generations = np.split(
            depth_order, np.cumsum(np.bincount(self.depth))[:-1]
        )[1:]

    def each(self, func: Callable[[Node], float], dtype: type = float) -> np.ndarray:
        """Apply ``func`` to each node and return the results as an array."""
        return np.fromiter(map(func, self.nodes), dtype, len(self.nodes))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.generations):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.generations:
            sums[level] += sums[self.parent[level]]
        return sums

    def among_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parent, values * (self.depth > 0), len(self.nodes))

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum of ``values`` over its page."""
        page_max = np.maximum.reduceat(values, self.page_starts[:-1])
        return np.repeat(page_max, np.diff(self.page_starts))


def extract_features(forest: DomForest) -> dict[str, np.ndarray]:
    """Return per-node feature arrays, keyed by feature name."""
    parent = forest.parent
    root = forest.root
    is_text = forest.is_text
    tag_to_group_id = {
        tag: idx for idx, tags in enumerate(TAG_GROUPS.values()) for tag in tags
    }
    group_ids = forest.each(lambda node: tag_to_group_id.get(node.tag, -1))
    tag_masks = {name: group_ids == idx for idx, name in enumerate(TAG_GROUPS)}

    chars = forest.below(forest.each(lambda node: len(node.text)))
    link_chars = forest.below(forest.each(lambda node: node.link_chars))
    non_link_chars = chars - link_chars
    n_blocks = forest.below(is_text)
    link_density = _safe_ratio(link_chars, chars)
    page_share = _safe_ratio(non_link_chars, non_link_chars[root])
    n_headlines = forest.below(tag_masks["headline"] & is_text & (link_density < 1))
    headlines_before = np.cumsum(tag_masks["headline"] & is_text)

    has_boilerplate_name = _has_boilerplate_name(forest, tag_masks["heading"] & is_text)
    has_content_name = forest.each(
        lambda node: not CONTENT_TOKENS.isdisjoint(node.tokens), bool
    )
    # Ignore boilerplate markers on elements that wrap the article, such as a page-wide form.
    is_wrapper = (n_headlines > 0) & (page_share > 0.3) | (
        forest.below(tag_masks["main"]) > 0
    )
    contains_content = (
        forest.below((has_content_name | tag_masks["article"]) & ~has_boilerplate_name)
        > 0
    )
    is_wrapper |= (
        contains_content & (page_share > 0.95) & (n_headlines == n_headlines[root])
    )
    is_boilerplate = (
        tag_masks["furniture"] & ~is_text | has_boilerplate_name
    ) & ~is_wrapper
    in_boilerplate = forest.above(is_boilerplate) > 0
    content_masks = {
        "article": tag_masks["article"] & ~is_text & ~in_boilerplate,
        "main": tag_masks["main"] & ~is_text,
        "content": has_content_name & ~in_boilerplate,
    }

    # A header inside the article contains its headline. Any other header is a site header.
    is_header = tag_masks["header"] & ~is_text | forest.each(
        lambda node: "header" in node.tokens, bool
    )
    within_content = forest.above(sum(content_masks.values()))[parent] > 0
    in_site_header = forest.above(is_header & ~within_content & ~has_content_name) > 0

    # Of the remaining nodes, the article is usually the one whose children have the most non-link text.
    child_chars = forest.among_children(
        non_link_chars * ((n_blocks == 1) & ~in_boilerplate & ~in_site_header)
    )
    child_chars_ratio = _safe_ratio(child_chars, forest.best_of_page(child_chars))
    # Find the smallest subtree that contains both that node and a headline.
    is_article_root = (n_headlines > 0) & (forest.below(child_chars_ratio == 1) > 0)
    is_article_root &= forest.among_children(is_article_root) == 0

    n_siblings = forest.among_children(np.ones(len(parent)))[parent]
    chars_before = np.cumsum(chars * is_text) - chars * is_text
    return {
        **{f"tag_{name}": mask for name, mask in tag_masks.items()},
        **{f"in_{name}": forest.above(mask) for name, mask in content_masks.items()},
        **{f"holds_{name}": forest.below(mask) for name, mask in content_masks.items()},
        **{
            f"page_{name}s": forest.below(mask)[root]
            for name, mask in content_masks.items()
        },
        "is_text": is_text,
        "named_furniture": has_boilerplate_name,
        "named_content": has_content_name,
        "in_furniture": in_boilerplate,
        "in_header": forest.above(is_header),
        "in_site_header": in_site_header,
        "chars": chars,
        "n_blocks": n_blocks,
        "density": non_link_chars / forest.below(np.ones(len(parent))),
        "link_density": link_density,
        "page_share": page_share,
        "held_share": child_chars_ratio,
        "in_densest": forest.above(child_chars_ratio == 1),
        "holds_densest": forest.below(child_chars_ratio == 1),
        "headlines": n_headlines,
        "headlines_before": headlines_before - headlines_before[root],
        "in_titled": forest.above(is_article_root),
        "levels_from_headline": forest.above(n_headlines == 0),
        "depth": forest.depth,
        "position": _safe_ratio(chars_before - chars_before[root], chars[root]),
        "n_siblings": n_siblings,
        "sibling_chars": _safe_ratio(chars[parent] - chars, n_siblings - 1),
        "sibling_paragraphs": _safe_ratio(
            forest.among_children(tag_masks["paragraph"])[parent], n_siblings
        ),
        "parent_link_density": link_density[parent],
        "parent_page_share": page_share[parent],
        "parent_held_share": child_chars_ratio[parent],
        "grandparent_link_density": link_density[parent[parent]],
        "grandparent_page_share": page_share[parent[parent]],
        "grandparent_held_share": child_chars_ratio[parent[parent]],
    }


def _has_boilerplate_name(forest: DomForest, heading_mask: np.ndarray) -> np.ndarray:
    """Flag nodes whose name tokens or leading heading indicate boilerplate."""
    is_boilerplate = forest.each(lambda node: names_furniture(node.tokens), bool)
    for leaf in np.flatnonzero(heading_mask):
        container = forest.parent[forest.parent[leaf]]
        title = forest.nodes[leaf].text
        if container != leaf - 2 or forest.depth[container] == 0:
            continue
        if BOILERPLATE_TITLE_PATTERN.fullmatch(title):
            is_boilerplate[container] = True
        elif forest.nodes[container].tag == "section":
            # Sections are often named after their topic (e.g. "side-effects"), so ignore title tokens.
            is_boilerplate[container] = names_furniture(
                forest.nodes[container].tokens - tokenize_names(title)
            )
    return is_boilerplate


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
