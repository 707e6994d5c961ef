"""A lenient, non-recursive HTML parser that produces elements and text runs in linear time."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Container tags group blocks. The other block tags are part of the text flow but still start a new line.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote br caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary".split(),
    "table tbody tfoot th thead tr ul".split(),
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title".split()
}
# The open elements that each start tag implicitly closes, innermost first, in addition to `<p>`.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLICITLY_CLOSED_TAGS |= {"tr": ["td", "th", "tr"]} | dict.fromkeys(
    [*HEADING_TAGS, "p"], sorted(HEADING_TAGS)
)

_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')?+ )*+) >?  # a tag with its attributes
           | !-- (?: -?> | .*?(?:-->|\Z) )  # a comment
           | [!?/] [^>]*+ >? )  # a declaration""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Element:
    """An HTML element, with the indices of its `parent` and its nearest enclosing `block`, which may be itself."""

    __slots__ = ("number", "tag", "source", "parent", "block")

    def __init__(self, number: int, tag: str, source: str, parent: int, block: int):
        self.number = number
        self.tag = tag
        self.source = source
        self.parent = parent
        self.block = block

    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(self.source)
        }


class TextRun(NamedTuple):
    """Decoded text directly inside an element. Runs with the same `line` belong to one block of text."""

    element: int
    line: int
    in_link: bool
    text: str


class Page:
    """A parsed page: its `elements` in document order, starting with the body, and its text `runs`."""

    def __init__(self, html: str):
        self.elements = [Element(0, "body", "", 0, 0)]
        self.runs = []
        self._open = [self.elements[0]]
        self._by_tag = defaultdict(list)
        self._line = position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (is_end_tag, tag, raw_attrs) = markup.end(), markup.groups("")
            if (tag := tag.lower()) in _RAW_TEXT_END_PATTERNS:
                position = (
                    position
                    if is_end_tag or raw_attrs.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
                )
            elif tag and tag not in _IMPLIED_TAGS:
                self._line += tag in BLOCK_TAGS
                self._end(tag) if is_end_tag else self._start(tag, raw_attrs)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            open_links = self._by_tag["a"]
            in_link = bool(open_links) and "href" in open_links[-1].source.lower()
            self.runs.append(
                TextRun(
                    self._open[-1].number, self._line, in_link, _decode_entities(text)
                )
            )

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            for tag_to_close in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())):
                if self.elements[self._open[-1].block].tag == tag_to_close:
                    self._end(tag_to_close)
        elif tag == "a":
            self._end(tag)
        parent, index = self._open[-1], len(self.elements)
        self.elements.append(
            Element(
                index,
                tag,
                raw_attrs,
                parent.number,
                index if tag in BLOCK_TAGS else parent.block,
            )
        )
        if tag not in _VOID_TAGS and (tag == "a" or not raw_attrs.endswith("/")):
            self._open.append(self.elements[-1])
            self._by_tag[tag].append(self.elements[-1])

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. Closing an inline element leaves nested blocks open."""
        if not self._by_tag[tag]:
            return
        closed = self._by_tag[tag].pop()
        if tag in BLOCK_TAGS or self._open[-1].block == closed.block:
            while (descendant := self._open.pop()) is not closed:
                if self._by_tag[descendant.tag][-1:] == [descendant]:
                    self._by_tag[descendant.tag].pop()


def _decode_entities(text: str) -> str:
    """Decode character references. Overlong numbers are truncated first to stay within Python's int conversion limit."""
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
