"""A lenient HTML parser that builds an element tree and infers omitted optional tags."""

import re
from html import unescape

MAX_DEPTH = 128

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_SECTION_TAGS = frozenset("tbody tfoot thead".split())
CELL_TAGS = frozenset(("td", "th"))
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form header hgroup hr li listing main menu nav ol p pre search section summary"
    " table ul xmp".split()
)

_TABLE_CONTAINER_TAGS = TABLE_SECTION_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = TABLE_SECTION_TAGS | CELL_TAGS | {"caption", "tr"}
# Scope boundaries: a tag cannot close elements outside the nearest one.
_SCOPE = CELL_TAGS | {"button", "caption", "object", "select", "table", "template"}
_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - {"address", "div", "p"}
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_TABLE_SCOPE = frozenset(("table", "template"))
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "li": ({"li"}, _ITEM_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, _INLINE_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _INLINE_SCOPE | {"ruby"})),
}
# These wrappers can be skipped because their children have their own visibility rules.
_IGNORED_TAGS = frozenset(("body", "colgroup", "head", "html"))

# An unterminated tag or comment consumes the rest of the input, so nothing is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with a tag, attributes and child nodes (elements or text)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


def parse_html(html: str) -> Element:
    """Parse any string as HTML and return its body element.

    As in browsers, elements nested beyond `MAX_DEPTH` become siblings and keep their text.
    """
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : match.start()])
        is_end_tag, tag, attributes = match.groups()
        pos = match.end()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, _parse_attributes(attributes) if attributes else {})
        if attributes.endswith("/") and builder.is_in_foreign_content():
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            start = pos
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            raw_text = html[start:pos]
            builder.add_text(
                raw_text.replace("&", "&amp;") if tag == "xmp" else raw_text
            )
    builder.add_text(html[pos:])
    return builder.root


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    pairs = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in pairs}


class _TreeBuilder:
    def __init__(self):
        self.root = Element("body", {})
        self._open = [self.root]

    def add_text(self, text: str) -> None:
        if text and not (
            self._open[-1].tag in _TABLE_CONTAINER_TAGS and text.isspace()
        ):
            self._insert(_decode_entities(text))

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes)
        if tag in _TABLE_PART_TAGS:
            self._start_table_part(element)
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE)
        current_tag = self._open[-1].tag
        if tag == "table" and current_tag in _TABLE_CONTAINER_TAGS:
            self.end("table")
        elif tag in HEADING_TAGS and current_tag in HEADING_TAGS:
            self._open.pop()
        del self._open[MAX_DEPTH:]
        self._insert(element)
        if tag not in VOID_TAGS:
            self._open.append(element)

    def end(self, tag: str) -> None:
        if self._open[-1].tag == tag:
            self._open.pop()
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), _TABLE_SCOPE)
        elif tag == "br":
            self.start("br", {})
        elif tag == "template":
            self._close((tag,), ())
        elif (
            not self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE)
            and tag == "p"
        ):
            self._insert(Element("p", {}))

    def is_in_foreign_content(self) -> bool:
        return self._find(("math", "svg"), ()) is not None

    def _find(self, tags, boundary_tags) -> int | None:
        """Return the depth of the innermost open element in `tags`, or None if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in boundary_tags:
                break
        return None

    def _close(self, tags, boundary_tags) -> bool:
        if (depth := self._find(tags, boundary_tags)) is not None:
            del self._open[depth:]
        return depth is not None

    def _insert(self, node: Element | str) -> None:
        """Append a node. Content misplaced between cells goes on the table, to be rendered first."""
        is_misplaced = self._open[-1].tag in _TABLE_CONTAINER_TAGS
        self._open[self._find(("table",), ()) if is_misplaced else -1].children.append(
            node
        )

    def _start_table_part(self, element: Element) -> None:
        if (depth := self._find(("table",), ("template",))) is None:
            self._insert(" ")
            return
        parent_tags = (
            ["tbody", "tr"]
            if element.tag in CELL_TAGS
            else ["tbody"] * (element.tag == "tr")
        )
        open_parts = self._open[depth + 1 :][: len(parent_tags)]
        n_open_parents = sum(
            part.tag in TABLE_SECTION_TAGS or part.tag == "tr" for part in open_parts
        )
        del self._open[depth + 1 + n_open_parents :]
        for part in [
            *(Element(tag, {}) for tag in parent_tags[n_open_parents:]),
            element,
        ]:
            self._open[-1].children.append(part)
            self._open.append(part)
