"""Parse HTML into lines of visible text using the standard library's streaming HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main nav section".split()
)
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li menu ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _TEXT_BLOCK_TAGS
_LINE_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = _LINE_BREAK_TAGS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Auto-generated names, such as "c7ad3f", can contain those keywords by chance.
_GENERATED_NAME = re.compile(r"(?<![a-zA-Z0-9])[a-zA-Z]*+[0-9]++[a-z][a-zA-Z0-9]*+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CHARS_AT_ONCE = 2**20


@dataclass(eq=False)
class Block:
    """A block-level element. `clutter` holds the tag and keywords that mark it as boilerplate."""

    tag: str
    classes: str = ""
    parent: Block | None = None
    clutter: frozenset[str] = frozenset()


@dataclass
class Line:
    """The text between two block boundaries or line breaks, with the number of tags since the previous line."""

    text: str
    link_share: float
    tags: int
    block: Block


def parse_html_lines(html: str) -> tuple[list[Line], list[Block], str]:
    """Return a page's lines, blocks (parents before children) and title. Accepts any string."""
    parser, html = _LineParser(), _OVERLONG_REFERENCE.sub(r"&#\1", html)
    for start in range(0, len(html), _CHARS_AT_ONCE):
        parser.feed(html[start : start + _CHARS_AT_ONCE])
    parser.close()
    return parser.lines, parser.blocks, " ".join("".join(parser.title).split())


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.title: list[str] = []
        self.blocks = [Block("html")]
        self._block = self.blocks[0]
        self._open: list[tuple[str, bool, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._open_hidden = self._open_links = self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._end_element("p")
            while self._block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_element(self._block.tag)
        elif tag == "a":
            self._end_element("a")

        attributes = {name: value or "" for name, value in attrs}
        boilerplate_markers = self._clutter(tag, attributes)
        is_hidden = (
            tag in _SKIPPED_TAGS
            or _is_hidden(attributes)
            or bool(boilerplate_markers and tag not in _BLOCK_TAGS)
        )
        is_link = tag == "a" and "href" in attributes
        self._open.append((tag, is_hidden, is_link))
        self._open_tags[tag] += 1
        self._open_hidden += is_hidden
        self._open_links += is_link
        if tag in _BLOCK_TAGS:
            self._block = Block(
                tag, attributes.get("class", ""), self._block, boilerplate_markers
            )
            self.blocks.append(self._block)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._end_element(
            self._block.tag
            if tag in HEADING_TAGS and self._block.tag in HEADING_TAGS
            else tag
        )

    def handle_data(self, data: str) -> None:
        if not self._open_hidden:
            self._parts.append(data)
            if self._open_links:
                self._link_chars += len(data.strip())
        elif self._open_tags["title"] and not self._open_tags["svg"]:
            self.title.append(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip `<![...>` as browsers do; the base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _clutter(self, tag: str, attributes: dict[str, str]) -> frozenset[str]:
        markers = _BOILERPLATE_TAGS.intersection((tag,))
        # Skip keyword matching where names describe the whole page, a heading's topic or syntax highlighting.
        if (
            not attributes
            or tag in ("html", "body", "main")
            or tag in HEADING_TAGS
            or self._open_tags["pre"]
        ):
            return markers
        names = _GENERATED_NAME.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        return markers | _BOILERPLATE_WORDS.intersection(
            map(str.lower, _NAME_WORD.findall(names))
        )

    def _end_element(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, is_hidden, is_link = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._open_hidden -= is_hidden
            self._open_links -= is_link
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
                self._block = self._block.parent

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(
                    Line(
                        text,
                        min(self._link_chars / len(text), 1),
                        self._tags,
                        self._block,
                    )
                )
                self._tags = 0
            self._parts, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
