"""Per-node feature extraction for the page content model. Feature weights are learned."""

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np

from marketmart.llm.arrays import lengths_to_offsets
from marketmart.llm.page_tree import BLOCKS, Node, Page
from marketmart.llm.tree_crf import Forest
from marketmart.llm.words import mix_hashes

FEATURES = 2**16

# Keywords that indicate an element's purpose when found in its tag, class, id or role.
CUE_WORDS = {
    "article": "article main content entry post story prose text body blog",
    "header": "header masthead head top topbar logo branding",
    "navigation": "nav navbar navigation menu breadcrumb crumb pagination pager skip toolbar toc",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "sidebar": "aside side sidebar complementary widget rail",
    "advert": "ad advert advertisement advertising adsbygoogle sponsor sponsored promo banner",
    "notice": "notice cookie consent gdpr alert dialog modal popup overlay disclaimer paywall",
    "form": "form search login signup subscribe subscription newsletter",
    "comments": "comment reply replie response discussion thread feedback",
    "extras": "related share sharing social tag teaser recommended popular trending meta byline",
    "hidden": "hidden",
}
# Phrases typical of the boilerplate around an article.
_BOILERPLATE_PHRASES = re.compile(
    r"©|copyright|rights reserved|cookie|privacy|advertis|sponsored|subscribe|newsletter|sign up"
    r"|log ?in|read more|share this|\b(?:wrote|says|said):|\brepl(?:y|ies)\b|\bcomments?\b"
)
# Modifier classes such as "has-sidebar" or "category-social" do not describe the element itself.
_MODIFIERS = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CUE_BITS = {category: 1 << bit for bit, category in enumerate(CUE_WORDS)}
_CUE_BIT_BY_WORD = {
    word: _CUE_BITS[category]
    for category, words in CUE_WORDS.items()
    for word in words.split()
}
# An article may have its own header, but does not appear under any of the other cues.
_BOILERPLATE_CUE_MASK = ~(_CUE_BITS["article"] | _CUE_BITS["header"])
_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(BLOCKS)}


@dataclass(frozen=True)
class PageBatch:
    """A batch of pages as a forest of ``nodes`` with ``features``. Pages start at ``offsets``."""

    nodes: list[Node]
    offsets: np.ndarray
    forest: Forest
    features: np.ndarray

    @classmethod
    def of(cls, pages: list[Page]) -> Self:
        nodes = [node for page in pages for node in page.nodes]
        offsets = lengths_to_offsets([len(page.nodes) for page in pages])
        roots = np.repeat(offsets[:-1], np.diff(offsets))
        attrs = np.array(
            [
                _extract_node_attributes(node, page)
                for page in pages
                for node in page.nodes
            ],
            _NODE_ATTRIBUTES_DTYPE,
        )
        forest = Forest(attrs["parent"] + roots, attrs["depth"])
        columns = np.column_stack(_build_feature_columns(attrs, forest, roots)).astype(
            np.uint64
        )
        # Hash each (column, value) pair to a feature index, separately for leaves and elements.
        namespaces = (
            2 * np.arange(columns.shape[1], dtype=np.uint64)
            + (attrs["chars"] > 0)[:, None]
        )
        features = mix_hashes((columns << np.uint64(8)) + namespaces) % np.uint64(
            FEATURES
        )
        return cls(nodes, offsets, forest, features.astype(np.int64))


_NODE_ATTRIBUTES_DTYPE = np.dtype(
    [
        (name, int)
        for name in "parent depth tag cues name chars links stops phrase title".split()
    ]
)


def _extract_node_attributes(node: Node, page: Page) -> tuple[int, ...]:
    tree_attrs = (node.parent, node.depth, _TAG_IDS[node.tag])
    text = node.text
    if not text:
        return (
            *tree_attrs,
            *_get_cues_and_name_hash(node.tag, node.names),
            0,
            0,
            0,
            0,
            0,
        )
    n_punctuation = text.count(".") + text.count(",") + text.count("。")
    # In a long paragraph, a matching phrase is subject matter rather than boilerplate.
    has_boilerplate_phrase = len(text) < 250 and bool(
        _BOILERPLATE_PHRASES.search(text.lower())
    )
    return (
        *tree_attrs,
        0,
        0,
        len(text),
        node.link_chars,
        n_punctuation,
        has_boilerplate_phrase,
        page.title.startswith(text),
    )


@lru_cache(maxsize=4096)
def _get_cues_and_name_hash(tag: str, names: str) -> tuple[int, int]:
    cues = 0 if tag == "body" else _CUE_BIT_BY_WORD.get(tag, 0)
    for word in map(str.lower, _NAME_PARTS.findall(_MODIFIERS.sub("", names))):
        cues |= _CUE_BIT_BY_WORD.get(word, 0) | _CUE_BIT_BY_WORD.get(
            word.removesuffix("s"), 0
        )
    return cues, zlib.crc32(names.encode())


def _build_feature_columns(
    attrs: np.ndarray, forest: Forest, roots: np.ndarray
) -> list[np.ndarray]:
    """Build integer-encoded categorical feature columns with one value per node."""
    tags, is_leaf = attrs["tag"], attrs["chars"] > 0
    n_chars, n_link_chars, n_punctuation, n_phrases = (
        forest.subtree_sums(attrs[name])
        for name in ("chars", "links", "stops", "phrase")
    )
    text_ratio = n_chars / np.maximum(n_chars[roots], 1)
    is_h1, is_main, is_article = (
        tags == _TAG_IDS[tag] for tag in ("h1", "main", "article")
    )

    # A page-wide wrapper, such as a form or a "sidebar-left" class, gives no signal on its contents.
    wraps_page = (text_ratio > 0.98) | (
        (text_ratio > 0.5) & (forest.subtree_sums(is_h1 | is_main) > 0)
    )
    cues = np.where(wraps_page, attrs["cues"] & _CUE_BITS["article"], attrs["cues"])
    inherited_cues = forest.inherited(cues)
    in_boilerplate = inherited_cues & _BOILERPLATE_CUE_MASK != 0
    in_article = forest.inherited(is_main | is_article)
    in_header = inherited_cues & _CUE_BITS["header"] != 0
    n_content_chars = forest.subtree_sums(
        (attrs["chars"] - attrs["links"]) * ~in_boilerplate
    )
    content_ratio = n_content_chars / np.maximum(n_content_chars[roots], 1)
    has_multiple_blocks = forest.subtree_sums(is_leaf & ~in_boilerplate) > 1
    in_main_content = _is_within_innermost_marked(
        forest, has_multiple_blocks & (content_ratio > 0.6)
    )
    is_headline = is_h1 & ~is_leaf & ~in_boilerplate & (n_link_chars < n_chars / 2)
    n_headlines = forest.subtree_sums(is_headline)
    in_headline_container = _is_within_innermost_marked(
        forest, has_multiple_blocks & (n_headlines > 0) & ~in_header
    )
    cumulative_headlines = np.cumsum(is_headline)
    after_headline = np.where(
        n_headlines[roots] > 0, cumulative_headlines > cumulative_headlines[roots], 2
    )
    _, page_tag_ids = np.unique(roots * len(BLOCKS) + tags, return_inverse=True)
    has_common_tag = (
        np.bincount(page_tag_ids, content_ratio * is_leaf)[page_tag_ids] > 0.25
    )

    phrase_bin = (n_phrases > 0) * (1 + (n_chars > 120))
    link_density_bin = np.digitize(
        n_link_chars / np.maximum(n_chars, 1), [0.01, 0.2, 0.5, 0.8]
    )
    length_bin = np.digitize(n_chars, [10, 25, 60, 150, 400, 1500])
    position_code = in_main_content + 2 * in_headline_container + 4 * after_headline
    return [
        tags,
        tags * 2 + in_header,
        tags[forest.parents[forest.parents]] * is_leaf,
        attrs["name"],
        *(
            (cues & bit != 0) + (inherited_cues & bit != 0).astype(int)
            for bit in _CUE_BITS.values()
        ),
        (cues & _BOILERPLATE_CUE_MASK != 0) + in_boilerplate.astype(int),
        in_boilerplate + 2 * in_article + 4 * in_header,
        in_boilerplate + 2 * position_code,
        in_headline_container,
        in_article + 2 * (forest.subtree_sums(is_article & ~in_boilerplate)[roots] > 0),
        length_bin,
        link_density_bin,
        link_density_bin * 16 + position_code,
        np.digitize(n_punctuation / np.maximum(n_chars, 1), [0.001, 0.01]),
        np.digitize(content_ratio, [0.001, 0.05, 0.3, 0.7]),
        np.digitize(
            n_content_chars / np.maximum(n_chars - n_link_chars, 1), [0.001, 0.999]
        ),
        phrase_bin * 2 + has_common_tag,
        link_density_bin * 2 + has_common_tag,
        (tags * 2 + has_common_tag) * 2 + (attrs["name"] != 0),
        forest.subtree_sums(attrs["title"] * (attrs["links"] == 0)) > 0,
    ]


def _is_within_innermost_marked(forest: Forest, marked: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes within a marked element that has no marked child."""
    innermost = marked.copy()
    innermost[forest.parents[marked & (forest.depths > 0)]] = False
    return forest.inherited(innermost)
