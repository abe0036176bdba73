"""Scan raw HTML into tags and text in linear time, without raising on malformed input.

Python's built-in parser raises on invalid declarations and takes quadratic time on unterminated
tags, so a single crawled page could fail or stall a job. Here, as in a browser, unterminated markup
extends to the end of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")

# Raw text elements: their content is not markup and is skipped up to the matching end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}

# Truncate to eight digits, which is already outside the Unicode range, because Python raises when
# converting thousands of digits to an int.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def scan_html(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield (TEXT, decoded text, ""), (START, tag, raw attributes) and (END, tag, "") in page order."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield TEXT, _unescape_text(html[position : match.start()]), ""
        position = match.end()
        is_end, name, attributes = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if not is_end:
            yield START, tag, attributes
        if is_end or attributes[-2:] in _SELF_CLOSING_SUFFIXES:
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    if position < len(html):
        yield TEXT, _unescape_text(html[position:]), ""


def parse_attributes(attributes: str) -> dict[str, str]:
    """Map a start tag's lowercased attribute names to their raw values, or to "" if they have none."""
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def _unescape_text(text: str) -> str:
    return (
        unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
