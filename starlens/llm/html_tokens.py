"""Tokenize a web page into tags and text runs, annotated with their block context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from starlens.llm.markup import END, START, parse_attributes, scan_html

BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARK_TAGS = ("article", "main")

# The open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate elements are identified by their tag or by a keyword in their class, id or role.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header iframe menu nav noscript object script
    select style svg template textarea title video""".split()
)
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup related replies reply search share sharing sidebar signup
    social subscribe toolbar topbar""".split()
)

# Class names such as "has-sidebar" or "tag-cookies" describe the content rather than the element.
MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S*")
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Thai, Japanese and Chinese are written without spaces; two of their characters count as a word.
UNSPACED_BIGRAM_PATTERN = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]{2}")


@dataclass(slots=True)
class Token:
    """A tag, or a run of `text` named after its enclosing block ("a" inside a link).

    A boilerplate element is collapsed into a single "furniture" tag.
    """

    name: str
    ends_block: bool = False
    text: str | None = None
    words: int = 0


@dataclass(slots=True)
class _Element:
    tag: str
    block: str
    first: int
    is_furniture: bool
    words_before: int
    end: int = 0
    article_words: int = 0


def tokenize(html: str) -> tuple[list[Token], range | None]:
    """Return a page's tokens and the span inside its only <article>, else its only <main>, else None."""
    tokenizer = _HtmlTokenizer(html)
    tokens = []
    landmark_spans = {tag: [] for tag in LANDMARK_TAGS}
    position, open_landmarks = 0, {}
    while position < len(tokenizer.tokens):
        token = tokenizer.tokens[position]
        element = tokenizer.notable.get(position)
        position += 1
        if element and element.is_furniture and not tokenizer.wraps_page(element):
            token = Token("furniture", token.ends_block)
            position = element.end
        elif element and element.tag in LANDMARK_TAGS:
            open_landmarks.setdefault(element.tag, (len(tokens) + 1, element.end))
        tokens.append(token)
        if token.name in open_landmarks and open_landmarks[token.name][1] == position:
            landmark_spans[token.name].append(
                range(open_landmarks.pop(token.name)[0], len(tokens) - 1)
            )
    return tokens, next(
        (spans[0] for spans in landmark_spans.values() if len(spans) == 1), None
    )


class _HtmlTokenizer:
    """Lenient tokenizer that tolerates unclosed and unmatched tags and closes every open element."""

    def __init__(self, html: str):
        self.tokens: list[Token] = []
        self.notable: dict[int, _Element] = {}
        self._stack = [_Element("", "body", 0, False, 0)]
        self._open = Counter()
        self._last_start = dict.fromkeys(("main", "h1", "p"), -1)
        self._words = 0
        for event_type, value, attributes in scan_html(html):
            if event_type == START:
                self._start_tag(value, attributes)
            elif event_type == END:
                self._end_tag(value)
            else:
                self._text(value)
        while len(self._stack) > 1:
            self._end_element()

    def wraps_page(self, element: _Element) -> bool:
        """Return whether apparent boilerplate is a form or layout container around the whole article."""
        can_wrap = element.tag not in BOILERPLATE_TAGS or element.tag == "form"
        return can_wrap and 2 * element.article_words > self._words

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block and tag != "br":
            while (
                block := self._stack[-1].block
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(block)
        if tag not in VOID_TAGS:
            block = tag if is_block else self._stack[-1].block
            start_index = len(self.tokens)
            element = _Element(
                tag,
                block,
                start_index,
                self._is_furniture(tag, attributes),
                self._words,
            )
            self._stack.append(element)
            self._open[tag] += 1
            self._last_start[tag] = start_index
            if element.is_furniture or tag in LANDMARK_TAGS:
                self.notable[start_index] = element
        self.tokens.append(Token(tag, is_block))

    def _end_tag(self, tag: str) -> None:
        if self._open[tag]:
            while self._end_element() != tag:
                pass
        elif tag in BLOCK_TAGS and tag not in VOID_TAGS:
            self.tokens.append(Token(tag, True))

    def _text(self, text: str) -> None:
        word_count = len(text.split()) + (
            0 if text.isascii() else len(UNSPACED_BIGRAM_PATTERN.findall(text))
        )
        self._words += word_count
        name = "a" if self._open["a"] else self._stack[-1].block
        self.tokens.append(Token(name, text=text, words=word_count))

    def _end_element(self) -> str:
        """Close the innermost open element and return its tag.

        Its words count as article words if it contains <main>, or both an <h1> and a <p>.
        """
        element = self._stack.pop()
        last_start = self._last_start
        self._open[element.tag] -= 1
        self.tokens.append(Token(element.tag, element.tag in BLOCK_TAGS))
        element.end = len(self.tokens)
        if (
            max(last_start["main"], min(last_start["h1"], last_start["p"]))
            >= element.first
        ):
            element.article_words = self._words - element.words_before
        return element.tag

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        """Return whether an element is boilerplate. An article's header is not: it holds the headline."""
        in_article = self._open["article"] > 0
        if tag in BOILERPLATE_TAGS and not (tag == "header" and in_article):
            return True
        if not attributes or tag in HEADING_TAGS or tag in ("html", "body", "main"):
            return False
        parsed_attrs = parse_attributes(attributes)
        if "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
            "style", ""
        ).replace(" ", ""):
            return True
        names = " ".join(
            parsed_attrs.get(attr, "") for attr in ("class", "id", "role")
        ).split()
        non_modifier_names = " ".join(
            name for name in names if not MODIFIER_CLASS_PATTERN.fullmatch(name)
        )
        words = {
            word.lower() for word in IDENTIFIER_WORD_PATTERN.findall(non_modifier_names)
        }
        if in_article:
            words.discard("header")
        return not words.isdisjoint(
            BOILERPLATE_KEYWORDS if tag in BLOCK_TAGS else AD_KEYWORDS
        )
