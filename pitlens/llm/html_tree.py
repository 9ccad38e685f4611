"""Lenient HTML parser that builds a tree of block elements and hashes every subtree."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section select summary svg table tbody td template tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes".split()

# Elements that can appear inside a paragraph without closing it.
_INLINE_TAGS = frozenset("button select svg template".split())

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !(?=--) .*? (?: --!?> | \Z )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


class Element:
    """A block element. Its ``digest`` is a hash of its tag and all nested text and blocks."""

    __slots__ = ("tag", "attributes", "parent", "contents", "digest")

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.contents: list[bytes] = []
        self.digest: int | None = None


class Page:
    """A parsed page. Parsing is iterative, so there is no limit on nesting depth.

    Attributes:
        elements: block elements, parents before children. Elements without text have no digest.
        blocks: an (element, text, link character count) tuple per text block, in document order.
    """

    def __init__(self, markup: str):
        self._open = [Element("body", "", None)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0
        self.elements = self._open.copy()
        self.blocks: list[tuple[Element, str, int]] = []

        in_link = False
        for text, is_end_tag, tag, attributes in _iter_tags(markup):
            if text:
                self._text.append(html.unescape(text))
                self._linked += in_link and len(self._text[-1].strip())
            if tag in BLOCK_TAGS:
                self._end_block()
                if is_end_tag:
                    self._end(tag)
                elif not attributes.endswith("/") or tag != "svg":
                    self._start(tag, attributes)
                in_link &= not is_end_tag
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._open[-1], text, self._linked))
            self._open[-1].contents.append(text.encode())
        self._text, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        innermost_tag = self._open[-1].tag
        if tag not in _INLINE_TAGS and (
            innermost_tag == "p" or innermost_tag in HEADING_TAGS
        ):
            self._close()
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        self._open.append(Element(tag, attributes, self._open[-1]))
        self._open_tags[tag] += 1
        self.elements.append(self._open[-1])

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._open[-1].tag != tag:
                self._close()
            self._close()

    def _close(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.contents:
            serialized = b"\0".join([element.tag.encode(), *element.contents])
            digest = blake2b(serialized, digest_size=8).digest()
            element.digest = int.from_bytes(digest, signed=True)
            element.parent.contents.append(digest)


def _iter_tags(markup: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` per tag, then the trailing text."""
    position = 0
    while match := _MARKUP.search(markup, position):
        end_tag_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield markup[position : match.start()], bool(end_tag_slash), tag, attributes
        position = match.end()
        if (
            tag in _END_TAG_PATTERNS
            and not end_tag_slash
            and not attributes.endswith("/")
        ):
            position = _END_TAG_PATTERNS[tag].search(markup, position).end()
    yield markup[position:], False, "", ""
