"""Tokenize an HTML page into block elements and text blocks, each with a role hash that is comparable across pages."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh64_intdigest

# Elements whose content is neither parsed as markup nor treated as visible text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
# Block elements by purpose: layout containers, headings and prose, and controls or navigation.
CONTAINER_TAGS = frozenset("div section article main center table tbody tr td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = "p ul ol li dl dt dd blockquote pre address figure figcaption caption thead tfoot th details summary hgroup"
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select template svg".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS | HEADING_TAGS | _BOILERPLATE_TAGS | set(_PROSE_TAGS.split())
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({_RAW_TEXT_TAGS})(?=[\s>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+")
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{50,}")


@dataclass(slots=True)
class Token:
    """An HTML element, or a text block if `tag` is empty. `parent` is the position of its parent element.

    `role` hashes the path from the root, so the same text in a menu and in an article gives different tokens. `kind` is
    the role before same-named sibling containers are numbered. `names` holds the words of the class, id and role attributes.
    """

    role: int
    parent: int
    tag: str = ""
    kind: int = 0
    names: str = ""
    text: str = ""
    linked_chars: int = 0

    def is_control(self) -> bool:
        return self.tag in _BOILERPLATE_TAGS


def tokenize_page(html: str) -> list[Token]:
    """Return a root token followed by the page's tokens in order. Tolerates unclosed, misplaced and truncated tags."""
    tokenizer, last_end = _PageTokenizer(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > last_end:
            tokenizer.add_text(html[last_end : match.start()])
        last_end = match.end()
        _, closing, tag, attributes = match.groups()
        if tag:
            tokenizer.add_tag(tag.lower(), bool(closing), attributes)
    tokenizer.add_text(html[last_end:])
    tokenizer.end_block()
    return tokenizer.tokens


class _PageTokenizer:
    def __init__(self):
        self.tokens = [Token(0, -1, "body")]
        self._open = [0]
        self._open_tags = Counter()
        self._kinds_seen = Counter()
        self._parts = []
        self._linked_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        self._parts.append(
            unescape(_OVERLONG_CHARREF_PATTERN.sub("&#0", text))
            if "&" in text
            else text
        )
        if self._in_link:
            self._linked_chars += len(self._parts[-1])

    def add_tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _BLOCK_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self.end_block()
            if not closing:
                self._start(tag, attributes)
            elif self._open_tags[tag]:
                while self._close() != tag:
                    pass

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-1]
            role = _hash_role(text, self.tokens[parent].role)
            self.tokens.append(
                Token(
                    role,
                    parent,
                    text=text,
                    linked_chars=min(self._linked_chars, len(text)),
                )
            )
        self._parts, self._linked_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        tags_to_close = (
            ()
            if tag in ("button", "select", "svg")
            else ("p", *HEADING_TAGS, *_IMPLIED_END_TAGS.get(tag, "").split())
        )
        while self.tokens[self._open[-1]].tag in tags_to_close:
            self._close()
        parent = self._open[-1]
        names = (
            " ".join(
                _NAME_WORD_PATTERN.findall(
                    " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
                )
            ).lower()
            if attributes
            else ""
        )
        role = kind = _hash_role(f"\n{tag} {names}", self.tokens[parent].role)
        if tag in CONTAINER_TAGS:
            self._kinds_seen[parent, kind] += 1
            role = _hash_role(str(self._kinds_seen[parent, kind]), kind)
        self._open.append(len(self.tokens))
        self._open_tags[tag] += 1
        self.tokens.append(Token(role, parent, tag, kind, names))

    def _close(self) -> str:
        tag = self.tokens[self._open.pop()].tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag


def _hash_role(label: str, parent_role: int) -> int:
    return xxh64_intdigest(label.encode(), parent_role) >> 1
