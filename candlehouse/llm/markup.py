"""Parse HTML into blocks of visible text, each annotated with the context of its enclosing elements.

Unclosed and misnested tags are tolerated, and pages of any length or depth are parsed in full in linear time. Numeric
character references outside the Unicode range become U+FFFD.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# HTML tags, grouped by their role in text extraction.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table td th tr ul
    """.split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTROL_TAGS = frozenset("button label select".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# A trailing slash does not self-close these tags, and may be the end of an unquoted URL.
_NEVER_EMPTY_TAGS = (_BLOCK_TAGS | _HIDDEN_TAGS | {"a"}) - {"svg"}

# Keywords in class, id or role attributes that indicate boilerplate, followed by those that only describe layout.
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget
    """.split())
_LAYOUT_NAMES = frozenset("""
    area articles bar block body bottom box buttons container content form inner item left links list main page panel
    posts reader right section site slot stories text top unit user wrap wrapper
    """.split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME = re.compile(r"\b(?:has|no|with)[-_]\w+|([a-z]+)")
# Python refuses to parse integers with thousands of digits. Truncating to eight is safe: it is still beyond Unicode.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True, slots=True)
class ElementContext:
    """Context a text fragment inherits from its enclosing elements. Elements are identified by their page offset.

    ``suspect`` is the innermost element that is a form or has a clear boilerplate name, like "comment-list".
    ``doubted`` is the innermost element with an ambiguous name that could also be a topic, like "related-work".
    ``heading`` is the heading level, or 0 outside headings.
    """

    tag: str = ""
    element: int = -1
    parent: int = -1
    article: int | None = None
    unseen: bool = False
    furniture: bool = False
    suspect: int | None = None
    in_form: bool = False
    doubted: int | None = None
    header: bool = False
    heading: int = 0
    link: bool = False


@dataclass(frozen=True, slots=True)
class TextBlock:
    text: str
    link_share: float
    place: ElementContext


def extract_text_blocks(page: str) -> Iterator[TextBlock]:
    """Yield the text blocks between block-level tags, skipping hidden elements and form controls."""
    fragments: list[tuple[str, ElementContext]] = []
    for text, ctx in _pieces(page):
        if ctx is not None:
            if not ctx.unseen:
                fragments.append((_unescape_html(text), ctx))
        elif fragments:
            if joined := " ".join("".join(text for text, _ in fragments).split()):
                link_chars = sum(
                    len(text.strip()) for text, ctx in fragments if ctx.link
                )
                yield TextBlock(
                    joined,
                    link_chars / len(joined),
                    next(ctx for text, ctx in fragments if text.strip()),
                )
            fragments = []


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _pieces(page: str) -> Iterator[tuple[str, ElementContext | None]]:
    """Yield each text fragment with its context. A context of None marks the end of a block."""
    stack = [ElementContext()]
    open_tags = Counter()
    pos = 0
    br_count = 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    while match := _MARKUP.search(page, pos):
        if text := page[pos : match.start()]:
            br_count *= text.isspace()
            yield text, stack[-1]
        pos, tag = match.end(), (match["tag"] or "").lower()
        br_count += tag == "br"
        if tag in _BLOCK_TAGS or br_count > 1:
            br_count = 0
            yield "", None
        elif tag == "br":
            yield " ", stack[-1]
        if (
            not tag
            or tag in _VOID_TAGS
            or match["attributes"].endswith("/")
            and tag not in _NEVER_EMPTY_TAGS
        ):
            continue
        if match["end"]:
            close_tag(tag)
        elif tag in _HIDDEN_TAGS:
            end_match = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                page, pos
            )
            pos = end_match.end() if end_match else len(page)
        else:
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if stack[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                close_tag(stack[-1].tag)
            stack.append(
                _build_child_context(stack[-1], tag, match["attributes"], match.start())
            )
            open_tags[tag] += 1
    yield page[pos:], stack[-1]
    yield "", None


def _build_child_context(
    parent: ElementContext, tag: str, raw_attrs: str, offset: int
) -> ElementContext:
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    full_match, partial_match, is_header = _classify_element_names(
        "" if tag in ("html", "body", "main") else names
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_main = (
        tag == "main"
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    )
    is_boilerplate = (
        "comment" in names.split() if tag == "article" else tag == "form" or full_match
    )
    # An article inside a comment section is a comment, but an article inside a form means the form wraps the page.
    is_content = is_main or (tag == "article" and parent.in_form)
    is_block = tag in _BLOCK_TAGS
    return ElementContext(
        tag=tag,
        element=offset if is_block else parent.element,
        parent=parent.element if is_block else parent.parent,
        article=(
            offset
            if parent.article is None and (is_main or tag == "article")
            else parent.article
        ),
        unseen=is_hidden
        or not is_main
        and (
            parent.unseen or tag in _CONTROL_TAGS or (is_boilerplate and not is_block)
        ),
        furniture=not is_main and (parent.furniture or tag in _BOILERPLATE_TAGS),
        suspect=(
            offset
            if is_boilerplate and not is_main
            else None if is_content else parent.suspect
        ),
        in_form=(
            (tag == "form" and parent.suspect is None)
            if is_boilerplate
            else parent.in_form
        ),
        doubted=(
            None
            if is_main or tag == "article"
            else offset if partial_match and is_block else parent.doubted
        ),
        header=not is_main and (parent.header or tag == "header" or is_header),
        heading=parent.heading or (int(tag[1]) if tag in _HEADING_TAGS else 0),
        link=parent.link or tag == "a" and "href" in attrs,
    )


def _classify_element_names(names: str) -> tuple[bool, bool, bool]:
    """Return whether any name is a full boilerplate match, any is at least a partial match, and any marks a header."""
    word_sets = [
        set(_NAME.findall(name)) - _LAYOUT_NAMES - {""} for name in names.split()
    ]
    hits = [words for words in word_sets if words & _BOILERPLATE_NAMES]
    return (
        any(words <= _BOILERPLATE_NAMES for words in hits),
        bool(hits),
        any("header" in words for words in word_sets),
    )
