"""Extract a web page's main text using composite text density (Sun, Song and Liao, SIGIR 2011).

Articles have many characters per tag and little link text; menus are the opposite. Each node gets a
density score, and the node with the highest sum of child densities is the main content node. The
minimum density on the path from that node to the body is the threshold for including other content.
Headlines and short paragraphs are too sparse for any threshold, so they qualify as siblings along that path.
"""

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.page_tree import INLINE_TAGS, PARAGRAPH_TAGS, Node, parse_page
from tripmart.llm.tasks import Columns, annotate_texts, sanitize_text

# Density cannot distinguish a text-heavy ad or comment from an article, so markup also flags boilerplate:
# these tags, and elements with one of these keywords in their class, id or role.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select textarea".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Suffixes that do not change a keyword's meaning: 'related-posts' is boilerplate, but 'related-work' may not be.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container content cta form icons inner item items left link
    links list media panel posts right section slot stories text thread top unit wrap wrapper""".split()
)
_QUALIFIERS = frozenset({"has", "with", "no", "without", "category", "tag"})
# Density multipliers for elements with a boilerplate keyword and their descendants, used when selecting the
# main content node. User comments are the most text-heavy boilerplate, so they get a larger penalty.
MARKED_WEIGHT, COMMENT_WEIGHT = 0.02, 0.001
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLE_TAGS = frozenset({"article", "main"})
# Elements that form part of an article and never wrap the whole article.
_PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol section table tbody tfoot thead ul".split()
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]+")


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's main `text` and its `n_chars` in code points, in one pass without a shuffle.

    Character references are decoded, whitespace within each block is collapsed, and the trimmed blocks
    are joined with single spaces in document order. There is no limit on page size or nesting depth, and
    malformed HTML is repaired. Null or empty pages and pages without content produce an empty string. If
    subtrees tie, the first is the main content node. Rows are processed independently, including
    duplicates, and existing `text` or `n_chars` columns are overwritten.
    """
    return annotate_texts(
        pages,
        sanitize_text(html_col),
        "text string, n_chars bigint",
        _extract_text_batch,
    )


def _extract_text_batch(pages: pa.Array) -> Columns:
    texts = [_Page(parse_page(html)).main_text() for html in pages.to_pylist()]
    return {"text": texts, "n_chars": [len(text) for text in texts]}


class Densities:
    """Weighted text density (`density`) and sum of child densities (`sums`) for each node.

    `heart` is the index of the main content node, the container with the highest sum. Text with weight 0
    is treated as empty. Parents precede their children, so linear passes suffice and no recursion is needed.
    """

    def __init__(self, nodes: list[Node], weights: Sequence[float]):
        text_lengths = [
            len(node.text.strip()) if weight else 0
            for node, weight in zip(nodes, weights)
        ]
        in_link = _propagate_flags_to_descendants(
            nodes, [node.is_link for node in nodes]
        )
        self.chars = _subtree_sums(nodes, text_lengths)
        self.link_chars = _subtree_sums(
            nodes,
            [
                chars * is_link_text
                for chars, is_link_text in zip(text_lengths, in_link)
            ],
        )
        self.tags = _subtree_sums(nodes, [bool(node.tag) for node in nodes], own=False)
        self.links = _subtree_sums(nodes, [node.is_link for node in nodes], own=False)
        self.density = [
            weight * self._composite(index) for index, weight in enumerate(weights)
        ]

        self.sums = [0.0] * len(nodes)
        for index in range(1, len(nodes)):
            self.sums[nodes[index].parent] += self.density[index]
        containers = (
            index
            for index, node in enumerate(nodes)
            if self.chars[index] and _is_container(node)
        )
        self.heart = max(
            containers,
            key=lambda index: (self.sums[index], -nodes[index].end, index),
            default=0,
        )

    def _composite(self, index: int) -> float:
        """Return the composite density: characters per tag times a log factor that penalizes link text and tags."""
        chars = self.chars[index]
        link_chars = self.link_chars[index]
        tags = max(self.tags[index], 1)
        if not chars:
            return 0.0
        page_link_ratio = max(self.link_chars[0], 1) / self.chars[0]
        base = math.log(
            chars / max(chars - link_chars, 1) * link_chars
            + page_link_ratio * chars
            + math.e
        )
        inverse_link_ratio = (
            chars / max(link_chars, 1) * tags / max(self.links[index], 1)
        )
        # Clamp the log base: for short text on a page without links it approaches 1 and the density diverges.
        return chars / tags * math.log(inverse_link_ratio, max(base, math.e))


class _Page:
    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.in_article = _propagate_flags_to_descendants(
            nodes, [node.tag in _ARTICLE_TAGS for node in nodes]
        )
        self.is_removed = self._furniture()
        self.measured = Densities(nodes, [not removed for removed in self.is_removed])

    def main_text(self) -> str:
        for index in self._beside_the_article():
            self.is_removed[index] = True
        return _WHITE_SPACE.sub(" ", "".join(self._text_parts())).strip()

    def _furniture(self) -> list[bool]:
        """Flag hidden and boilerplate nodes, exempting visible wrappers of the page or the main content node."""
        nodes = self.nodes
        is_hidden = _propagate_flags_to_descendants(
            nodes, [node.is_hidden for node in nodes]
        )
        chars = _subtree_sums(
            nodes,
            [
                0 if hidden else len(node.text.strip())
                for node, hidden in zip(nodes, is_hidden)
            ],
        )
        headline_counts = _subtree_sums(
            nodes, [node.tag in ("h1", "main") for node in nodes]
        )

        def get_base_weight(index: int, node: Node) -> float:
            if not node.tag or is_hidden[index]:
                return not is_hidden[index]
            if (headline_counts[index] or node.tag == "form") and 2 * chars[
                index
            ] > chars[0]:
                return 1
            if (
                node.tag in BOILERPLATE_TAGS
                or node.tag == "header"
                and not self.in_article[index]
            ):
                # Some sites wrap the entire page content in a form.
                return MARKED_WEIGHT if node.tag == "form" else 0
            return self._weight_of_names(index) if node.names else 1

        base_weights = [
            get_base_weight(index, node) for index, node in enumerate(nodes)
        ]
        weights = list(base_weights)
        for index in range(1, len(nodes)):
            weights[index] *= weights[nodes[index].parent]
        # Body text in an unpenalized `article` or `main` confirms that the penalized elements are not the article.
        text_indices = (
            index
            for index, node in enumerate(nodes)
            if not node.tag and nodes[node.parent].tag not in _HEADING_TAGS
        )
        has_article_text = any(
            chars[index] and self.in_article[index] and weights[index] == 1
            for index in text_indices
        )
        if not has_article_text and any(0 < weight < 1 for weight in base_weights):
            for index in self._path(Densities(nodes, weights).heart):
                base_weights[index] = 1
        return _propagate_flags_to_descendants(
            nodes, [weight < 1 for weight in base_weights]
        )

    def _weight_of_names(self, index: int) -> float:
        """Return an element's weight based on boilerplate keywords in its class, id and role.

        Names with a qualifier, such as 'has-sidebar', are ignored. For section-like elements, only the
        last non-layout word of each name is checked.
        """
        node = self.nodes[index]
        keywords = (
            BOILERPLATE_WORDS
            if self.in_article[index]
            else BOILERPLATE_WORDS | {"header"}
        )
        names = (
            [part.lower() for part in _NAME_PARTS.findall(name)]
            for name in node.names.split()
        )
        names = [
            words
            for words in names
            if _QUALIFIERS.isdisjoint(words) and not keywords.isdisjoint(words)
        ]
        if not names or node.tag in _HEADING_TAGS:
            return 1
        first_child_tag = next(
            (
                self.nodes[child].tag
                for child in self._children(index)
                if self.nodes[child].tag
            ),
            "",
        )
        if (
            node.tag == "section"
            or node.tag in _ARTICLE_TAGS
            or first_child_tag in _HEADING_TAGS
        ):
            names = [
                [word for word in words if word not in _LAYOUT_WORDS][-1:]
                for words in names
            ]
        matches = keywords.intersection(word for words in names for word in words)
        return (
            COMMENT_WEIGHT
            if matches & _COMMENT_WORDS
            else MARKED_WEIGHT if matches else 1
        )

    def _beside_the_article(self) -> Iterator[int]:
        """Yield the indices of non-content siblings along the path from the main content node to the body."""
        nodes, stats = self.nodes, self.measured
        path = list(self._path(stats.heart))
        threshold = min(stats.density[index] for index in path)
        paragraph_counts = _subtree_sums(
            nodes,
            [
                node.tag in PARAGRAPH_TAGS and chars > 0
                for node, chars in zip(nodes, stats.chars)
            ],
        )
        headings = (
            (node.tag, i)
            for i, node in enumerate(nodes)
            if node.tag in _HEADING_TAGS and stats.chars[i]
        )
        _, headline = min(headings, default=("", 0))

        # Treat everything inside the nearest `article` or the headline's parent element as content.
        article = next((index for index in path if nodes[index].tag == "article"), None)
        wrapper_levels = [
            level
            for level, index in enumerate(path[:-1])
            if index in (article, nodes[headline].parent)
        ]
        for index in path[max(wrapper_levels, default=0) : -1]:
            node = nodes[index]
            is_fragment = (
                node.tag in _PROSE_TAGS
                or nodes[node.parent].tag == "main"
                or not index <= headline < node.end
            )
            is_outside_article = (
                self.in_article[stats.heart] and not self.in_article[node.parent]
            )
            for sibling in self._children(node.parent):
                tag = nodes[sibling].tag
                if sibling == index or sibling <= headline < nodes[sibling].end:
                    continue
                if not tag or tag in INLINE_TAGS:
                    is_content = (
                        is_fragment and node.parent > 0 and not is_outside_article
                    )
                else:
                    is_dense = stats.density[sibling] >= threshold and paragraph_counts[
                        sibling
                    ] > (not is_fragment)
                    is_content = (
                        is_fragment
                        and tag in _PROSE_TAGS
                        or is_dense
                        and (tag == "article" or not is_outside_article)
                    )
                    is_content &= 2 * stats.link_chars[sibling] < stats.chars[sibling]
                if not is_content:
                    yield sibling

    def _text_parts(self) -> Iterator[str]:
        """Yield the remaining text with spaces at block boundaries, skipping low-density link lists."""
        stats, index, block_ends = self.measured, 0, []
        while index < len(self.nodes):
            node = self.nodes[index]
            while block_ends and block_ends[-1] <= index:
                block_ends.pop()
                yield " "
            if node.tag and node.tag not in INLINE_TAGS and not node.is_hidden:
                block_ends.append(node.end)
                yield " "
            is_link_list = (
                stats.links[index] > 1
                and stats.link_chars[index] > 0.8 * stats.chars[index]
            )
            is_sparse_link_list = (
                is_link_list
                and _is_container(node)
                and stats.density[index] <= stats.density[stats.heart]
            )
            if (
                self.is_removed[index]
                or is_sparse_link_list
                and not index < stats.heart < node.end
            ):
                index = node.end
            else:
                yield node.text
                index += 1

    def _children(self, index: int) -> Iterator[int]:
        child = index + 1
        while child < self.nodes[index].end:
            yield child
            child = self.nodes[child].end

    def _path(self, index: int) -> Iterator[int]:
        while index >= 0:
            yield index
            index = self.nodes[index].parent


def _is_container(node: Node) -> bool:
    return (
        bool(node.tag)
        and node.tag not in INLINE_TAGS
        and node.tag not in PARAGRAPH_TAGS
    )


def _subtree_sums(nodes: list[Node], values: list[int], own: bool = True) -> list[int]:
    """Sum `values` over each subtree, including the subtree's root if `own` is true."""
    sums = list(values)
    for index in range(len(sums) - 1, 0, -1):
        sums[nodes[index].parent] += sums[index]
    return sums if own else [total - value for total, value in zip(sums, values)]


def _propagate_flags_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    """Flag all descendants of flagged nodes in place and return `flags`."""
    for index in range(1, len(flags)):
        flags[index] = flags[index] or flags[nodes[index].parent]
    return flags
