"""Extract the visible text of an HTML page as one line per block, classified by its markup.

Pages are parsed in one pass and may be malformed: tags can be left open or closed twice.
"""

import html
import re
from collections import Counter
from enum import Enum, auto
from functools import lru_cache
from typing import NamedTuple

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The content of these elements is neither parsed as markup nor rendered as page text.
_RAW_TAGS = frozenset("iframe noscript script style textarea title".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# These elements are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li p td th tr".split())
# Generic containers. With an unrecognised class or id they may hold anything, even in an article.
_CONTAINER_TAGS = frozenset("div section".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords that sites commonly use in class names, ids and roles.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe widget""".split()
)
_ARTICLE_WORDS = frozenset("article body content entry post story text".split())
# Class names like "has-sidebar" or "tag-social" describe the page rather than the element itself.
_MODIFIER_CLASS_PREFIX = re.compile(r"(?:has|with|no|category|tag)[-_]")

_TOKEN = re.compile(
    r"""<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}


class Role(Enum):
    """A line's classification, inferred from its markup. ``FURNITURE`` means boilerplate."""

    ARTICLE = auto()
    FURNITURE = auto()
    UNKNOWN = auto()


class Line(NamedTuple):
    text: str
    role: Role


class _ElementContext(NamedTuple):
    """An open element and the parser state that applies to the text inside it."""

    tag: str = ""
    role: Role = Role.UNKNOWN
    in_headline: bool = False
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False
    unseen: bool = False


def extract_text_lines(page: str | None) -> list[Line]:
    """Return the non-empty blocks in order, with HTML entities decoded and whitespace collapsed."""
    blocks = _Scanner().scan(page or "")
    content_contexts = [
        context for _, context in blocks if context.role is not Role.FURNITURE
    ]
    has_article = any(context.in_article for context in content_contexts)
    has_main = any(context.in_main for context in content_contexts)

    def resolve_role(context: _ElementContext) -> Role:
        in_content = (
            context.in_article if has_article else context.in_main or not has_main
        )
        return context.role if in_content or context.in_headline else Role.FURNITURE

    return [Line(text, resolve_role(context)) for text, context in blocks]


class _Scanner:
    def __init__(self):
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _ElementContext]] = []
        self._blocks: list[tuple[str, _ElementContext]] = []

    def scan(self, page: str) -> list[tuple[str, _ElementContext]]:
        position = 0
        while token := _TOKEN.search(page, position):
            self._add_text(page[position : token.start()])
            position = token.end()
            closing, tag, attributes = token.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
            if closing:
                self._close(tag)
            elif (
                tag in _VOID_TAGS
                or attributes.endswith(("'/", '"/', " /"))
                or attributes == "/"
            ):
                continue
            elif tag in _RAW_TAGS:
                position = _RAW_END_PATTERNS[tag].search(page, position).end()
            else:
                self._start(tag, attributes)
        self._add_text(page[position:])
        self._end_block()
        return self._blocks

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "a" or tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._open.append(_build_child_context(self._open[-1], tag, attributes))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while (closed_tag := self._open.pop().tag) != tag:
                self._open_tags[closed_tag] -= 1
            self._open_tags[tag] -= 1

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen and (self._pieces or not text.isspace()):
            self._pieces.append((text, self._open[-1]))

    def _end_block(self) -> None:
        """Flush the current block. Link-only blocks are boilerplate unless marked up as article."""
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        context = fragments[0][1]
        if context.role is Role.UNKNOWN and any(
            element.in_link for _, element in fragments
        ):
            non_link_text = "".join(
                html.unescape(text)
                for text, element in fragments
                if not element.in_link
            )
            if not any(map(str.isalnum, non_link_text)):
                context = context._replace(role=Role.FURNITURE)
        if text := " ".join(
            "".join(html.unescape(text) for text, _ in fragments).split()
        ):
            self._blocks.append((text, context))


@lru_cache(maxsize=1024)
def _build_child_context(
    outer: _ElementContext, tag: str, attribute_text: str
) -> _ElementContext:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    return _ElementContext(
        tag=tag,
        role=(
            _infer_role(outer, tag, attributes)
            if tag in _BLOCK_TAGS and tag != "body"
            else outer.role
        ),
        in_headline=outer.in_headline or tag == "h1",
        in_article=outer.in_article or tag == "article",
        in_main=outer.in_main or tag == "main" or attributes.get("role") == "main",
        in_link=outer.in_link or tag == "a" and "href" in attributes,
        unseen=outer.unseen or tag in _NON_TEXT_TAGS or bool(is_hidden),
    )


def _infer_role(outer: _ElementContext, tag: str, attributes: dict[str, str]) -> Role:
    # <main> never inherits the boilerplate role: its ancestors are layout wrappers, however named.
    if outer.role is Role.FURNITURE and tag != "main":
        return Role.FURNITURE
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    keywords = {
        word.lower()
        for name in names.split()
        if not _MODIFIER_CLASS_PREFIX.match(name)
        for word in _NAME_WORD.findall(name)
    }
    is_article_header = tag == "header" and (
        outer.in_article or outer.role is Role.ARTICLE
    )
    if (
        keywords & _BOILERPLATE_WORDS
        or tag in _BOILERPLATE_TAGS
        and not is_article_header
    ):
        return Role.FURNITURE
    if tag == "article" or keywords & _ARTICLE_WORDS:
        return Role.ARTICLE
    return (
        Role.UNKNOWN
        if tag == "main" or tag in _CONTAINER_TAGS and keywords
        else outer.role
    )
