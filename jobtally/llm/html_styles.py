"""Detect elements hidden by embedded CSS, such as cookie notices and menus under ``.closed {display: none}``.

Only unconditional rules with a single tag, class or id selector hide an element. The element stays visible if
any other rule might display it, in any context or media type, so unsupported selectors never cause text loss.
"""

import re
from collections.abc import Iterator

from jobtally.llm.html_tree import Element

_COMMENT_RE = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE_RE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DISPLAY_RE = re.compile(r"(?:^|;)\s*+display\s*+:\s*+([a-z-]+)", re.IGNORECASE)
_CONDITION_RE = re.compile(r"\[[^\]]*+\]?|\([^)]*+\)?|:[\w-]*+")
_COMBINATOR_RE = re.compile(r"[\s>+~]+")
_SIMPLE_SELECTOR_RE = re.compile(r"[.#]?[\w-]++")
_UNIVERSAL_SELECTOR = "*"


def apply_style_sheets(body: Element) -> None:
    """Set the ``hidden`` attribute on elements that the tree's ``style`` elements definitely hide."""
    elements = list(_iter_descendants(body))
    hidden_selectors, visible_selectors = _classify_selectors(
        [element for element in elements if element.tag == "style"]
    )
    for element in elements if hidden_selectors else ():
        class_selectors = (
            f".{name}" for name in element.attributes.get("class", "").split()
        )
        selectors = {
            _UNIVERSAL_SELECTOR,
            element.tag,
            f"#{element.attributes.get('id', '')}",
            *class_selectors,
        }
        if selectors & hidden_selectors and not selectors & visible_selectors:
            element.attributes["hidden"] = ""


def _iter_descendants(parent: Element) -> Iterator[Element]:
    stack = [parent]
    while stack:
        children = [
            node
            for node in stack.pop().children
            if isinstance(node, Element) and node.tag != "template"
        ]
        yield from children
        stack += children


def _classify_selectors(style_sheets: list[Element]) -> tuple[set[str], set[str]]:
    """Return the selectors that hide an element and the selectors that might override them."""
    hidden_selectors = set()
    visible_selectors = set()
    tag_defaults = set()
    for sheet in style_sheets:
        is_screen_media = sheet.attributes.get("media", "").strip().lower() in (
            "",
            "all",
            "screen",
        )
        for selector, display, is_nested in _iter_display_rules(
            "".join(sheet.children)
        ):
            key_selector = _get_key_selector(selector)
            is_simple = _SIMPLE_SELECTOR_RE.fullmatch(selector)
            if display != "none":
                # A tag selector has lower specificity than a class or id selector, so it cannot override one.
                (
                    tag_defaults
                    if is_simple and key_selector[0] not in ".#"
                    else visible_selectors
                ).add(key_selector)
            elif is_simple and is_screen_media and not is_nested:
                hidden_selectors.add(key_selector)
    return hidden_selectors - tag_defaults, visible_selectors


def _iter_display_rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each selector that sets ``display``, its value, and whether the rule is nested in another block."""
    preludes = []
    for text, brace in _UP_TO_BRACE_RE.findall(_COMMENT_RE.sub("", css)):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
        elif preludes:
            prelude = preludes.pop()
            display_values = _DISPLAY_RE.findall(text)
            for selector in prelude.split(",") if display_values else ():
                yield selector.strip(), display_values[-1].lower(), bool(preludes)


def _get_key_selector(selector: str) -> str:
    """Return the rightmost tag, class or id selector, which every matching element must satisfy."""
    parts = _SIMPLE_SELECTOR_RE.findall(
        _COMBINATOR_RE.split(_CONDITION_RE.sub("", selector))[-1]
    ) or [_UNIVERSAL_SELECTOR]
    return parts[-1] if parts[-1][0] in ".#" else parts[-1].lower()
