"""A lenient HTML parser that reduces a web page to its layout elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Matches non-text elements, tags, comments and declarations. Unterminated markup extends to the
# end of the page, so no part of the input is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER = re.compile(
    r"(?<![a-z])(?:has|with|without|no)[-_]\S*", re.IGNORECASE
)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]+\b")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Text-level blocks. They are merged into their container's node unless they have a class or role.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre th caption figcaption summary legend address "
    "thead tbody tfoot hgroup".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset dialog menu details figure "
    "center ul ol dl table tr td".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "button select datalist svg canvas iframe object audio video".split()
)
_IGNORED_TAGS = _VOID_TAGS | {"html", "head", "body"}
_BLOCK_TAGS = _TEXT_TAGS | _CONTAINER_TAGS
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS_AND_ROLES = frozenset(
    "nav aside footer dialog menu navigation complementary contentinfo search alert "
    "alertdialog".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar footer foot "
    "copyright sidebar side aside widget related recommended share sharing social cookie cookies "
    "consent notice popup modal newsletter subscribe signup login comment comments reply replies "
    "discussion".split()
)
_HEADER_WORDS = frozenset("header masthead banner topbar logo".split())
_CONTENT_WORDS = frozenset("article entry post story".split())


class Role(IntEnum):
    """An element's semantic role, inferred from its markup.

    ``SUSPECT`` is likely boilerplate; ``FURNITURE`` is boilerplate declared by a tag or ARIA role.
    """

    PLAIN = 0
    ARTICLE = 1
    MAIN = 2
    HEADER = 3
    SUSPECT = 4
    FURNITURE = 5


@dataclass
class Node:
    """A layout element. ``style`` lists the labels of its direct children."""

    parent: int
    label: str
    ordinal: int
    role: Role
    has_headline: bool = False
    link_size: int = 0
    style: list[str] = field(default_factory=list)


class _Tag(NamedTuple):
    label: str
    role: Role
    is_hidden: bool


class _OpenElement(NamedTuple):
    name: str
    node: int
    is_hidden: bool


class PageTree:
    """A parsed page: ``nodes`` in document order and ``blocks`` as (node index, text) pairs.

    Character references are decoded and whitespace is collapsed. Scripts, styles, controls and
    hidden elements produce no text. Unmatched end tags are ignored and missing ones are inferred.
    """

    def __init__(self, html: str):
        self.nodes = [Node(-1, "", 0, Role.PLAIN)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [_OpenElement("", 0, False)]
        self._open_names: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._pending: list[str] = []
        self._link_depth = 0

        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for name, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if name and name[0] == "/":
                self._end(name[1:].lower())
            elif name:
                self._start(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._start_block(name, _parse_start_tag(name, attributes))
        elif name == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif name in ("br", "hr"):
            self._end_block()
        elif name not in _IGNORED_TAGS and not attributes.endswith("/"):
            is_hidden = _parse_start_tag(name, attributes).is_hidden
            if is_hidden or self._open_names[name]:
                self._push(name, self._open[-1].node, is_hidden)

    def _start_block(self, name: str, tag: _Tag) -> None:
        self._end_block()
        if self._open_names["p"]:
            self._end("p")
        while self._open[-1].name in _IMPLIED_END_TAGS.get(name, ()):
            self._end(self._open[-1].name)

        node_index = self._open[-1].node
        self.nodes[node_index].style.append(tag.label)
        if name in _CONTAINER_TAGS or tag.label != name or tag.role:
            self.nodes.append(
                Node(
                    node_index,
                    tag.label,
                    self._siblings[node_index, tag.label],
                    tag.role,
                )
            )
            self._siblings[node_index, tag.label] += 1
            node_index = len(self.nodes) - 1
        self.nodes[node_index].has_headline |= name == "h1"
        self._push(name, node_index, tag.is_hidden)

    def _push(self, name: str, node_index: int, is_hidden: bool) -> None:
        self._open.append(
            _OpenElement(name, node_index, is_hidden or self._open[-1].is_hidden)
        )
        self._open_names[name] += 1

    def _end(self, name: str) -> None:
        if name == "a":
            self._link_depth = 0
        elif self._open_names[name]:
            closed_name = None
            while closed_name != name:
                if self._open[-1].name in _BLOCK_TAGS:
                    self._end_block()
                closed_name = self._open.pop().name
                self._open_names[closed_name] -= 1
            if self._link_depth > len(self._open):
                self._link_depth = 0

    def _add_text(self, text: str) -> None:
        if self._open[-1].is_hidden:
            return
        if "&" in text:
            text = unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pending.append(text)
        if self._link_depth:
            self.nodes[self._open[-1].node].link_size += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((self._open[-1].node, text))
            self._pending.clear()


@lru_cache(4096)
def _parse_start_tag(name: str, attributes: str) -> _Tag:
    """Return a start tag's label, role and visibility. Labels are stable across a template."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    words = {
        word.lower()
        for word in _NAME_PARTS.findall(_LAYOUT_MODIFIER.sub("", class_and_id))
    }
    tag_and_role = {name, attrs.get("role", "").lower()}

    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    if name not in _BLOCK_TAGS:
        is_hidden |= name in _CONTROL_TAGS or bool(words & _ADVERT_WORDS)

    if tag_and_role & _BOILERPLATE_TAGS_AND_ROLES:
        role = Role.FURNITURE
    elif "main" in tag_and_role:
        role = Role.MAIN
    elif name == "form" or words & _BOILERPLATE_WORDS:
        role = Role.SUSPECT
    elif "article" in tag_and_role:
        role = Role.ARTICLE
    elif (tag_and_role | words) & _HEADER_WORDS and not words & _CONTENT_WORDS:
        role = Role.HEADER
    else:
        role = Role.PLAIN
    # Ignore the id of a heading or paragraph: it is a link anchor, not part of the template.
    selectors = attrs.get("class", "") if name in _TEXT_TAGS else class_and_id
    return _Tag(
        " ".join([name, *sorted(_SERIAL_NUMBER.sub("", selectors).split())]),
        role,
        is_hidden,
    )
