"""Lenient HTML parser that builds a tree of the content a browser would display.

Optional end tags are inferred, unmatched end tags are ignored, and hidden content is excluded from the tree.
Any input, including malformed HTML, produces a tree in linear time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the HTML standard's parsing and rendering rules.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("ul ol menu")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
PREFORMATTED = _tag_set("pre textarea xmp listing")
SPACED_BLOCKS = (
    HEADINGS | LISTS | PREFORMATTED | _tag_set("p blockquote dl figure table hr")
)
BLOCKS = SPACED_BLOCKS | _tag_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main nav option section summary"
)
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = _tag_set("script style title textarea xmp iframe noembed noframes noscript")
_HIDDEN_TAGS = (_RAW_TEXT - PREFORMATTED) | _tag_set(
    "template datalist rp audio video canvas desc defs metadata"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("table tr caption")
_SCOPE = CELLS | _tag_set("table caption template button object")
_TABLE_SCOPE = _tag_set("table template")
_INLINE_SCOPE = _SCOPE | BLOCKS

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_ENDS = {
    "li": (_tag_set("li"), _SCOPE | LISTS),
    "a": (_tag_set("a"), _INLINE_SCOPE),
    "option": (_tag_set("option"), _tag_set("select")),
    "optgroup": (_tag_set("option optgroup"), _tag_set("select")),
    "tr": (_tag_set("tr caption"), _TABLE_SCOPE),
    **dict.fromkeys(("dt", "dd"), (_tag_set("dt dd"), _SCOPE | {"dl"})),
    **dict.fromkeys(("rt", "rp"), (_tag_set("rt rp"), _tag_set("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS | {"tr", "caption"}, _TABLE_SCOPE)),
}

# Maps an end tag to the scope boundaries that stop the search for its start tag. Other end tags never close a block.
_END_SCOPES = {
    **dict.fromkeys(
        _INLINE_SCOPE | _HIDDEN_TAGS | _tag_set("select optgroup svg"), _SCOPE
    ),
    **dict.fromkeys(_TABLE_PARTS, _TABLE_SCOPE),
    "li": _SCOPE | LISTS,
    "template": frozenset(),
}

# As in browsers, elements nested more deeply than this become siblings. Their text is still rendered.
MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{9,};?|(?<=&#)0+(?=[0-9])")
_VISIBILITY = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([a-z-]+)")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_CSS_PART = re.compile(r"([^{}]*+)([{}]|\Z)")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its text nodes and child elements in document order.

    If ``displayed`` is false, the entire subtree is hidden. If ``visible`` is false, the element's text is hidden,
    but descendants can override the inherited visibility.
    """

    tag: str
    attributes: Mapping[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    displayed: bool = True
    visible: bool = True

    @property
    def is_folded(self) -> bool:
        return self.tag == "details" and "open" not in self.attributes


def parse_page(html: str) -> tuple[Element, str | None]:
    """Parse a page and return its tree of visible content and its title, if any."""
    tokens = list(
        _tokenize(
            html.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
    )
    builder = _TreeBuilder(
        _style_rules(
            content for kind, tag, content in tokens if (kind, tag) == ("text", "style")
        )
    )
    for kind, tag, content in tokens:
        if kind == "text":
            builder.add_text(content)
        elif kind == "start":
            builder.start(tag, content)
        else:
            builder.end(tag)
    return builder.root, next(
        (content for kind, tag, content in tokens if (kind, tag) == ("text", "title")),
        None,
    )


class _TreeBuilder:
    def __init__(self, style_rules: Mapping[str, Mapping[str, str]]) -> None:
        self.root = Element("body")
        self._style_rules = style_rules
        self._open = [self.root]
        self._depths: dict[str, list[int]] = {}

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.displayed and parent.visible and not parent.is_folded:
            self._append(text)

    def start(self, tag: str, raw_attributes: str) -> None:
        # No need to track <head>: its valid children are hidden anyway, and anything else implicitly closes it.
        if tag in ("html", "head", "body", "colgroup"):
            return
        if tag in _TABLE_PARTS and tag != "table" and "table" not in self._depths:
            self.add_text(" ")
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._pop()
        while tag in _IMPLIED_ENDS and self._close(*_IMPLIED_ENDS[tag]):
            pass
        if tag in CELLS and self._depth({"tr"}) < self._depth({"table"}):
            self._push(self._element("tr", ""))
        self._push(self._element(tag, raw_attributes))
        if (
            tag in _VOID
            or raw_attributes.endswith("/")
            and self._depth({"svg", "math"})
        ):
            self._pop()

    def end(self, tag: str) -> None:
        scope = _END_SCOPES.get(tag, _INLINE_SCOPE)
        if self._open[-1].tag == tag and tag != "body":
            self._pop()
        elif not self._close(HEADINGS if tag in HEADINGS else {tag}, scope) and tag in (
            "p",
            "br",
        ):
            self._push(self._element(tag, ""))
            self._pop()

    def _element(self, tag: str, raw_attributes: str) -> Element:
        parent = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        style = self._style(tag, attributes)
        hidden_by_default = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        hidden = (
            tag in _HIDDEN_TAGS
            or style.get("display", "none" if hidden_by_default else "") == "none"
        )
        displayed = (
            parent.displayed
            and not hidden
            and (tag == "summary" or not parent.is_folded)
        )
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.visible
        )
        return Element(tag, attributes, [], displayed, visible)

    def _style(self, tag: str, attributes: Mapping[str, str]) -> Mapping[str, str]:
        """Resolve an element's CSS declarations, with more specific rules taking precedence."""
        style = dict(self._style_rules.get(tag, ()))
        if attributes:
            names = [f".{name}" for name in attributes.get("class", "").split()] + [
                f"#{attributes.get('id')}"
            ]
            for selector in (prefix + name for name in names for prefix in ("", tag)):
                style.update(self._style_rules.get(selector, ()))
            style.update(_VISIBILITY.findall(attributes.get("style", "").lower()))
        return style

    def _depth(self, tags: set[str] | frozenset[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close(self, tags: set[str] | frozenset[str], scope: frozenset[str]) -> bool:
        depth = self._depth(tags)
        if not depth or depth < self._depth(scope):
            return False
        while len(self._open) > depth:
            self._pop()
        return True

    def _push(self, element: Element) -> None:
        if element.displayed:
            self._append(element)
        self._depths.setdefault(element.tag, []).append(len(self._open))
        self._open.append(element)

    def _pop(self) -> None:
        tag = self._open.pop().tag
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]

    def _append(self, child: Element | str) -> None:
        self._open[min(len(self._open), MAX_DEPTH) - 1].children.append(child)


def _tokenize(html: str) -> Iterator[tuple[str, str | None, str]]:
    """Yield ``(kind, tag, content)`` tokens, where ``kind`` is ``start``, ``end`` or ``text``.

    A start token's content is its raw attribute string. Text tokens have a tag only inside raw text elements.
    """
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            yield "text", None, _unescape(html[pos : markup.start()])
        pos = markup.end()
        if markup[2]:
            tag = markup[2].lower()
            yield "end" if markup[1] else "start", tag, markup[3]
            if not markup[1] and tag in _RAW_TEXT:
                start = pos
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
                yield "text", tag, (
                    _unescape(html[start:pos])
                    if tag in ("title", "textarea")
                    else html[start:pos]
                )
    if pos < len(html):
        yield "text", None, _unescape(html[pos:])


def _unescape(text: str) -> str:
    """Decode character references, normalizing overlong numeric ones first to avoid Python's integer digit limit."""
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(
            lambda match: "\ufffd" if match[0].startswith("&") else "", text
        )
    return unescape(text)


def _style_rules(stylesheets: Iterable[str]) -> dict[str, dict[str, str]]:
    """Extract ``display`` and ``visibility`` declarations by selector, skipping conditional rules like ``@media``."""
    rules = defaultdict(dict)
    for stylesheet in stylesheets:
        depth, selectors = 0, ""
        for text, brace in _CSS_PART.findall(_CSS_COMMENT.sub("", stylesheet)):
            if brace == "{":
                depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
            else:
                declarations = dict(_VISIBILITY.findall(text.lower()))
                for selector in selectors.split(","):
                    rules[selector.strip()].update(declarations)
                depth, selectors = max(depth - 1, 0), ""
    return rules
