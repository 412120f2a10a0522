"""Tokenize HTML pages, distinguishing each token's role by its DOM path.

Tokens are the start and end tags of block elements, and the text blocks between them. Inline markup is flattened into
the text. Malformed HTML is parsed on a best-effort basis: missing end tags are implied and unmatched ones are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Modifier names such as "has-sidebar" or "tag-social" don't describe the element itself.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")

# Tag categories: layout containers, blocks holding text or other blocks, text-only blocks, breaks, and void elements.
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure li ol pre summary th ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = HEADINGS | {"p"}
_BREAKS = frozenset("body br head hr html".split())
_VOID = frozenset("area base col embed img input link meta source track wbr".split())
# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_BLOCKS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BOILERPLATE_INLINE = frozenset("button label select svg".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# Generic words that can accompany a boilerplate keyword without changing its meaning: "comment-list", "share-buttons".
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box btn button buttons container content entry form icons inline
    inner item items left links list main outer page panel post posts reader right section signup site slot stories
    text thread tools top unit user wrap wrapper""".split()
)
_CODE = ("pre", "code")
_BLOCKS = CONTAINERS | _TEXT_BLOCK_TAGS | _PARAGRAPHS | _BOILERPLATE_BLOCKS
# Maps a start tag to the open elements it implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

START, END, TEXT = range(3)


@dataclass(eq=False)
class Element:
    """A block element spanning token indices `first` to `last`.

    `path` is a hash of the host and the element labels from the root down. `length` counts the characters in the
    element's subtree, and `prose` counts those outside links. `is_furniture` marks boilerplate identified by its tag or
    a full name match. `is_suspect` marks a partial name match, as in "social-impact".
    """

    tag: str
    path: int
    parent: "Element | None"
    first: int
    is_furniture: bool = False
    is_suspect: bool = False
    is_anonymous: bool = False
    n_anonymous_children: int = 0
    last: int = 0
    length: int = 0
    prose: int = 0


@dataclass(eq=False)
class Token:
    """A start tag, end tag or text block. Tokens share a `key` if they have the same content, path and host."""

    kind: int
    key: int
    element: Element
    text: str = ""
    prose: int = 0


def hash_token(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def tokenize(html: str, host: int) -> list[Token]:
    """Tokenize a full page. The first and last tokens always belong to a synthetic root element."""
    tokenizer = _HtmlTokenizer(host)
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            tokenizer.add_text(text)
        if slash:
            tokenizer.end_tag(tag.lower())
        elif tag:
            tokenizer.start_tag(tag.lower(), attributes)
    tokenizer.add_text(parts[-1])
    return tokenizer.finish()


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Long numeric references are truncated because Python rejects very long integer strings. Eight digits are already
    outside the Unicode range.
    """
    if "&#" in text:
        text = _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    return unescape(text)


def names_furniture(name: str) -> bool:
    """Return whether a name or heading consists solely of boilerplate keywords, ignoring generic layout words."""
    words = {word.lower() for word in _NAME_WORD.findall(name)} - _LAYOUT_WORDS
    return bool(words) and words <= _BOILERPLATE_WORDS


def _classify_element(
    tag: str, attributes: str, is_in_code: bool
) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role, and whether it is hidden or has a boilerplate name.

    Heading ids are ignored because they usually repeat the heading text. Names inside code are ignored because they
    are used for syntax highlighting.
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    name_attrs = (
        ()
        if is_in_code
        else ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    )
    names = _QUALIFIER.sub(
        "", " ".join(value for name, value in attrs.items() if name in name_attrs)
    )
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    is_hidden = (
        "hidden" in attrs
        or "hidden" in attrs.get("class", "").split()
        or attrs.get("aria-hidden", "").lower() == "true"
        or bool(_NOT_DISPLAYED.search(attrs.get("style", "")))
    )
    return words, is_hidden or not _BOILERPLATE_WORDS.isdisjoint(words) and any(
        map(names_furniture, names.split())
    )


class _HtmlTokenizer:
    def __init__(self, host: int):
        self.element = Element("", host, None, 0)
        self.tokens = [Token(START, host, self.element)]
        self.open_tags = Counter()
        self.pieces, self.linked = [], 0
        self.in_link = False
        self.muted_by = None
        self.muted_depth = 0
        self.button_holder, self.in_code = None, False

    def add_text(self, text: str) -> None:
        if not self.muted_by:
            self.pieces.append(_decode_entities(text))
            self.linked += self.in_link * len(self.pieces[-1])

    def start_tag(self, tag: str, attributes: str) -> None:
        is_in_code = self.in_code or tag in _CODE or self.open_tags["pre"] > 0
        words, is_boilerplate = (
            _classify_element(tag, attributes, is_in_code)
            if attributes
            else ([], False)
        )
        if tag in _BLOCKS:
            self._end_block()
            while (
                self.element.tag in _PARAGRAPHS
                or self.element.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close()
            self._open(
                tag,
                words,
                is_boilerplate
                or tag in _BOILERPLATE_BLOCKS
                or self.element is self.button_holder,
            )
        elif tag in _BREAKS:
            self._end_block()
        elif is_boilerplate or tag in _BOILERPLATE_INLINE or tag == self.muted_by:
            if tag not in _VOID and not attributes.endswith("/"):
                self._mute(tag)
        elif tag == "a":
            self.in_link = True
        elif tag == "code":
            self.in_code = True

    def end_tag(self, tag: str) -> None:
        if tag == "button":
            self.button_holder = None
        if self.open_tags[tag]:
            self._end_block()
            while self._close() != tag:
                pass
        elif tag in _BLOCKS or tag in _BREAKS:
            self._end_block()
        elif tag == self.muted_by:
            self.muted_depth -= 1
            self.muted_by = tag if self.muted_depth else None
        elif tag == "a":
            self.in_link = False
        elif tag == "code":
            self.in_code = False

    def finish(self) -> list[Token]:
        self._end_block()
        while self.element:
            self._close()
        return self.tokens

    def _mute(self, tag: str) -> None:
        """Skip the text of an inline boilerplate element until its end tag or the end of the block."""
        if not self.muted_by:
            self.muted_by, self.muted_depth = tag, 0
        self.muted_depth += tag == self.muted_by
        if tag == "button":
            self.button_holder = self.element

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            prose_length = max(len(text) - self.linked, 0)
            self.tokens.append(
                Token(
                    TEXT,
                    hash_token(text, self.element.path + 1),
                    self.element,
                    text,
                    prose_length,
                )
            )
            self.element.length += len(text)
            self.element.prose += prose_length
            self.in_link = False
        self.pieces, self.linked, self.muted_by, self.in_code = [], 0, None, False

    def _open(self, tag: str, words: list[str], is_boilerplate: bool) -> None:
        """Open an element and emit its start token.

        Its path label uses only the first two name words, since later ones tend to vary by page. Anonymous `div` and
        `td` elements are labeled by their position instead.
        """
        parent = self.element
        is_anonymous = tag in ("div", "td") and not words
        parent.n_anonymous_children += is_anonymous
        path = hash_token(
            f"{tag} {parent.n_anonymous_children if is_anonymous else words[:2]}",
            parent.path,
        )
        is_layout_block = (
            tag != "section"
            and tag not in _PARAGRAPHS
            and not self.open_tags["article"]
        )
        is_suspect = is_layout_block and not _BOILERPLATE_WORDS.isdisjoint(words)
        self.element = Element(
            tag,
            path,
            parent,
            len(self.tokens),
            is_boilerplate,
            is_suspect,
            is_anonymous,
        )
        self.tokens.append(Token(START, path, self.element))
        self.open_tags[tag] += 1

    def _close(self) -> str:
        closed, self.element = self.element, self.element.parent
        closed.last = len(self.tokens)
        self.tokens.append(Token(END, closed.path ^ 1, closed))
        self.open_tags[closed.tag] -= 1
        if self.element:
            self.element.length += closed.length
            self.element.prose += closed.prose
        return closed.tag
