"""Parse HTML into a tree of block elements, with the text between them as leaf nodes."""

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements. All other tags and their attributes are treated as inline markup.
BLOCKS = tuple(
    """html body main article section div p h1 h2 h3 h4 h5 h6 hgroup header footer nav aside ul ol
    li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption form
    fieldset legend address center details summary dialog menu""".split()
)
# Elements whose text is excluded from the page content.
UNREAD = frozenset(
    "title script style noscript template svg iframe object audio video canvas select textarea "
    "button".split()
)
# Open elements that a start tag implicitly closes if innermost. Every block also closes a <p>.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_ENDED_BY = {tag: {"p", *_IMPLIED_ENDS.get(tag, ())} for tag in BLOCKS}


@dataclass(slots=True)
class Node:
    """An element, or a leaf holding a block's ``text`` with ``link_chars`` characters in links.

    ``names`` holds an element's classes, id and role. A leaf has the ``tag`` of its ``parent``.
    """

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0


@dataclass(frozen=True)
class Page:
    """A parsed page with nodes in document order. The root comes first and is its own parent."""

    nodes: list[Node]
    title: str


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return Page(builder.nodes, " ".join("".join(builder.title).split()))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes, self.title = [Node(0, 0, "html")], []
        self._open, self._open_tags = [0], Counter()
        self._pending = []
        self._link_chars = 0
        self._in_link = False
        self._unread: str | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread:
            return
        if tag in _ENDED_BY:
            self._end_text()
            while self.nodes[self._open[-1]].tag in _ENDED_BY[tag]:
                self._end_element()
            self.nodes.append(
                Node(self._open[-1], len(self._open), tag, _names(dict(attrs)))
            )
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
        elif tag in UNREAD:
            self._unread = tag
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self._pending.append(" ")
        elif tag == "hr":
            self._end_text()

    def handle_endtag(self, tag: str) -> None:
        if self._unread:
            if tag == self._unread:
                self._unread = None
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._end_text()
            while self._end_element() != tag:
                pass
        elif tag == "p":
            self._end_text()

    def handle_data(self, data: str) -> None:
        if self._unread == "title":
            self.title.append(data)
        elif not self._unread:
            self._pending.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment, as browsers do; the standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_text()

    def _end_element(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            parent = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            tag = self.nodes[parent].tag
            self.nodes.append(
                Node(parent, len(self._open), tag, text=text, link_chars=link_chars)
            )
        self._pending, self._link_chars = [], 0


def _names(attributes: dict[str, str | None]) -> str:
    if not attributes:
        return ""
    style = (attributes.get("style") or "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    names = [attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")]
    return " ".join([*names, "hidden" * is_hidden]).strip()
