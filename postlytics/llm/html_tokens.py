"""Tokenize HTML into the start and end tags of block elements and the text runs between them.

Otherwise identical tokens are distinguished by their *role*, the DOM path from the root. Output tags are always
balanced, even for malformed HTML.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

OPEN, CLOSE = 0, 1

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption address summary".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_SECTION_TAGS = frozenset(
    "html body main article section div center ul ol dl table tr td th figure details".split()
)
_BLOCK_TAGS = (
    PARAGRAPH_TAGS | _BOILERPLATE_TAGS | _SECTION_TAGS | {"fieldset", "hgroup", "hr"}
)
_CODE_TAGS = frozenset({"script", "style"})
_EMBEDDED_TAGS = frozenset("svg iframe object video audio canvas".split())
_SKIPPED_TAGS = (
    _CODE_TAGS
    | _EMBEDDED_TAGS
    | frozenset("title noscript template textarea select button".split())
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in a class, id or role attribute that indicate ads and other site boilerplate.
_AD_KEYWORDS = frozenset(
    "ad ads adv advert advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog footer header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup related replies reply search share sharing sidebar signup social subscribe toolbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references far outside the Unicode range, which ``unescape`` may be unable to parse.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Markings(NamedTuple):
    """Features derived from an element's attributes. ``name`` excludes digits, which tend to vary by page."""

    name: str = ""
    furniture: bool = False
    advert: bool = False
    hidden: bool = False

    @classmethod
    def of(cls, attributes: str) -> "Markings":
        """Parse a tag's raw attribute string."""
        values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = " ".join(
            values.get(attribute, "") for attribute in ("class", "role", "id")
        ).split()
        words = {
            word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)
        }
        hidden = "hidden" in values or bool(
            _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        )
        name = "-".join(_NAME_WORD_PATTERN.findall(names[0])) if names else ""
        return cls(
            name,
            hidden or bool(words & _BOILERPLATE_KEYWORDS),
            bool(words & _AD_KEYWORDS),
            hidden,
        )


@dataclass(eq=False)
class Role:
    """A DOM path. Pages tokenized with the same root share their ``Role`` instances."""

    tag: str = ""
    parent: "Role | None" = None
    furniture: bool = False
    article: "Role | None" = None
    name: str = ""
    children: dict[tuple, "Role"] = field(default_factory=dict, repr=False)

    def child(self, tag: str, markings: Markings) -> "Role":
        """Get or create the role of a direct child element. Nested articles are treated as comments (boilerplate)."""
        nested_article = tag == "article" and self.article is not None
        # A heading's id is usually a slug of its text, so it is not a boilerplate signal.
        is_flagged = markings.hidden if tag in HEADING_TAGS else markings.furniture
        key = (
            tag,
            markings.name,
            is_flagged or nested_article or tag in _BOILERPLATE_TAGS,
        )
        if key not in self.children:
            role = self.children[key] = Role(
                tag, self, key[2], self.article, markings.name
            )
            if tag == "article" and not nested_article:
                role.article = role
        return self.children[key]


Token = tuple[Role, int | str]


class Page(NamedTuple):
    """A page's tokens (a role with ``OPEN``, ``CLOSE`` or text) and its link character counts by token index."""

    tokens: list[Token]
    linked: dict[int, int]

    def text_sizes(self) -> tuple[list[int], list[int]]:
        """Return the total and link character counts of each text token, in document order."""
        return [len(self.tokens[idx][1]) for idx in self.linked], list(
            self.linked.values()
        )


def _scan(html: str) -> Iterator[tuple[str, str, bool, Markings]]:
    """Yield (preceding text, tag name, is closing, markings) for each tag, skipping non-content element bodies."""
    pos = 0
    unclosed_tags = set()
    no_markings = Markings()
    while match := _MARKUP_PATTERN.search(html, pos):
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        markings = Markings.of(attributes) if attributes else no_markings
        text, pos = html[pos : match.start()], match.end()
        should_skip = (
            tag in _SKIPPED_TAGS
            or tag not in _BLOCK_TAGS
            and (markings.hidden or markings.advert)
        )
        if (
            should_skip
            and not closing
            and not attributes.endswith("/")
            and tag not in unclosed_tags
        ):
            if end_tag := re.compile(
                rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE
            ).search(html, pos):
                pos = end_tag.start()
            elif tag in _CODE_TAGS:
                pos = len(html)
            else:
                unclosed_tags.add(tag)
        yield text, tag, bool(closing), markings
    yield html[pos:], "", False, no_markings


def tokenize(html: str, root: Role) -> Page:
    """Tokenize a page, decoding character references and collapsing ASCII whitespace in text tokens."""
    page, open_tags = Page([], {}), Counter()
    role, text_parts, link_chars, in_link = root, [], 0, False

    def flush_text() -> None:
        nonlocal link_chars
        text = b" ".join("".join(text_parts).encode().split()).decode()
        if text.strip():
            page.linked[len(page.tokens)] = min(link_chars, len(text))
            page.tokens.append((role, text))
        text_parts.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal role
        page.tokens.append((role, CLOSE))
        open_tags[role.tag] -= 1
        closed_tag, role = role.tag, role.parent
        return closed_tag

    for text, tag, closing, markings in _scan(html):
        if text:
            text_parts.append(unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text)))
            link_chars += len(text_parts[-1].strip()) if in_link else 0
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            text_parts.append(" ")
        elif tag in _BLOCK_TAGS:
            if text_parts:
                flush_text()
            if closing:
                in_link = False
                while open_tags[tag] and close_element() != tag:
                    pass
            elif tag != "hr":
                while (
                    role.tag == "p"
                    or role.tag in HEADING_TAGS
                    or role.tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    close_element()
                role = role.child(tag, markings)
                open_tags[tag] += 1
                page.tokens.append((role, OPEN))
    flush_text()
    while role is not root:
        close_element()
    return page
