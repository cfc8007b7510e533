"""Parse HTML, including malformed markup, into a flat list of nodes in document order.

The standard library's parser takes quadratic time on unclosed tags, so a single page could stall a task.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre caption figcaption".split()
)

# Each start tag implicitly closes an open element in the first set, unless one in the second set lies between them.
_ITEM_SCOPE = frozenset({"ul", "ol", "menu", "dl"})
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "dt": ({"dt", "dd"}, _ITEM_SCOPE),
    "dd": ({"dt", "dd"}, _ITEM_SCOPE),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Matches a comment, a tag with its attributes, or a declaration. Unterminated markup extends to the end of input.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{40,};?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element, or a text node if `tag` is empty. Its descendants follow it up to index `end` (exclusive)."""

    tag: str
    parent: int
    end: int = 0
    text: str = ""
    names: str = ""
    is_link: bool = False
    is_hidden: bool = False


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes, with the body at index 0.

    Character references are decoded; unmatched end tags and comments are ignored.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos, tag, raw_attrs = (
            markup.end(),
            (markup["tag"] or "").lower(),
            markup["rest"],
        )
        if markup["end"]:
            builder.end(tag)
        elif tag:
            builder.start(
                tag,
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE.findall(raw_attrs)
                },
            )
            if tag not in VOID_TAGS and (
                raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/"))
            ):
                builder.end(tag)
            elif tag in _RAW_TEXT_END:
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    return builder.finished()


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", -1)]
        self._open = [0]
        self._depths: dict[str, list[int]] = {}

    def start(self, tag: str, attrs: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            return
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if (depth := self._innermost(tags_to_close)) > self._innermost(scope_tags):
            self._close_from(depth)
        if (
            tag not in INLINE_TAGS
            and tag not in VOID_TAGS
            and tag not in HIDDEN_TAGS
            and (depth := self._innermost(["p"]))
        ):
            self._close_from(depth)

        node = Node(
            tag, self._open[-1], len(self.nodes) + 1, is_hidden=tag in HIDDEN_TAGS
        )
        if attrs:
            node.names = " ".join(
                attrs.get(name, "") for name in ("class", "id", "role")
            )
            node.is_link = tag == "a" and "href" in attrs
            is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
            node.is_hidden |= is_hidden or bool(
                _HIDING_STYLE.search(attrs.get("style", ""))
            )
        self.nodes.append(node)
        if tag not in VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(len(self.nodes) - 1)

    def end(self, tag: str) -> None:
        if depth := self._innermost([tag]):
            self._close_from(depth)
        elif tag in ("p", "br"):
            self.start("br", {})

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            text = unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self.nodes.append(Node("", self._open[-1], len(self.nodes) + 1, text))

    def finished(self) -> list[Node]:
        self._close_from(1)
        self.nodes[0].end = len(self.nodes)
        return self.nodes

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching one of `tags`, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self.nodes[self._open.pop()]
            node.end = len(self.nodes)
            self._depths[node.tag].pop()
