"""A lenient HTML parser that builds an element tree in one linear pass, inferring omitted tags."""

import html
import re
from dataclasses import dataclass, field

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("ul ol menu dir".split())
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("thead", "tbody", "tfoot"))
BLOCK_TAGS = frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li main nav p pre search section summary table xmp""".split()
).union(HEADING_TAGS, LIST_TAGS)
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
# These tags can be skipped: they are always implied, and elements that belong in the head are never rendered.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# For each start tag: the open elements it implicitly closes, and the scope boundaries that stop the search.
_SCOPE_TAGS = CELL_TAGS | {"table", "caption", "button", "object", "template"}
_TABLE_SCOPE_TAGS = frozenset(("table", "template"))
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rt", "rp"), ({"rt", "rp"}, {"ruby"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS - HEADING_TAGS)
    ),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"}, (TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)
    ),
}
_MAX_DEPTH = 128

# Once started, every alternative matches, up to the end of the page if necessary, so no input is rescanned.
_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{32,};?")


@dataclass(eq=False)
class Element:
    """An HTML element with its attributes and children (elements and text nodes)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def build_tree(page: str) -> Element:
    """Parse a page and return its body. Elements beyond the maximum depth become siblings, as in browsers."""
    stack, pos = [Element("body")], 0
    while match := _MARKUP_RE.search(page, pos):
        _add_text(stack[-1], page[pos : match.start()])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if match["closing"] and tag != "br":
            _handle_end_tag(stack, tag)
            continue
        attribute_matches = reversed(_ATTRIBUTE_RE.findall(match["attributes"]))
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in attribute_matches}
        )
        _insert_implied_tags(stack, tag)
        stack[-1].children.append(element)
        if tag in _RAW_TEXT_TAGS:
            end = (
                re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                .search(page, pos)
                .start()
            )
            _add_text(element, page[pos:end])
            pos = end
        elif tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and match["attributes"].endswith("/")
        ):
            stack.append(element)
    _add_text(stack[-1], page[pos:])
    return stack[0]


def _add_text(parent: Element, text: str) -> None:
    if text:
        parent.children.append(
            html.unescape(_OVERLONG_CHAR_REF_RE.sub("&#xFFFD;", text))
        )


def _insert_implied_tags(stack: list[Element], tag: str) -> None:
    """Apply the end tags implied by a start tag, and open a ``tr`` if a cell has no parent row."""
    if tag in BLOCK_TAGS:
        _close_outermost(stack, {"p"}, _SCOPE_TAGS)
    if tag in _IMPLIED_END_TAGS:
        _close_outermost(stack, *_IMPLIED_END_TAGS[tag])
    del stack[_MAX_DEPTH:]
    if tag in CELL_TAGS and (
        stack[-1].tag == "table" or stack[-1].tag in ROW_GROUP_TAGS
    ):
        row = Element("tr")
        stack[-1].children.append(row)
        stack.append(row)


def _close_outermost(stack: list[Element], tags: set[str], scope: set[str]) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
        elif stack[depth].tag in scope:
            break


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    """Close the nearest matching element. Unmatched end tags are ignored, except ``</p>``, which adds an empty ``p``."""
    scope = (
        _TABLE_SCOPE_TAGS
        if tag in TABLE_PART_TAGS or tag == "table"
        else _SCOPE_TAGS - {"button"}
    )
    for depth in range(len(stack) - 1, 0, -1):
        open_tag = stack[depth].tag
        if open_tag == tag or (tag in HEADING_TAGS and open_tag in HEADING_TAGS):
            is_inline = (
                tag not in BLOCK_TAGS
                and tag not in _SCOPE_TAGS
                and tag not in TABLE_PART_TAGS
                and "-" not in tag
            )
            # In <b><p>x</b>y, the paragraph stays open after the enclosing inline element is closed.
            stack[depth:] = [
                inner
                for inner in stack[depth + 1 :]
                if is_inline and inner.tag in BLOCK_TAGS
            ]
            return
        if open_tag in scope and tag != "template":
            break
    if tag == "p":
        stack[-1].children.append(Element("p"))
