"""Parse HTML into lines of text, one per block, each annotated with its markup context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_SECTION_TAGS = set(
    """address article body br center details div dl fieldset figure hgroup hr html legend main ol
    section summary table tbody tfoot thead tr ul""".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _SECTION_TAGS
_SKIPPED_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# ARIA roles, and words in class names and ids, that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related search share sidebar social sponsor sponsored subscribe widget""".split()
)
# Words that indicate a layout wrapper rather than boilerplate, as in "has-sidebar".
_WRAPPER_WORDS = {"has", "layout", "no", "with", "without"}
# Words that indicate a two-column layout wrapper only when they all appear in the same name.
_TWO_COLUMN_LAYOUT_WORDS = {"content", "sidebar", "wrap"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

OUTSIDE, IN_MAIN, IN_ARTICLE = range(3)


class ElementContext(NamedTuple):
    """The landmark and content-type flags that text inherits from its enclosing elements."""

    landmark: int = OUTSIDE
    is_prose: bool = False
    is_furniture: bool = False
    is_header: bool = False
    is_form: bool = False
    is_unread: bool = False

    @property
    def is_content(self) -> bool:
        """Whether text in this context can be part of the article."""
        return not (self.is_furniture or self.is_header or self.is_form)


class Line(NamedTuple):
    """A block's text, with character references decoded and whitespace collapsed."""

    text: str
    place: ElementContext


def page_lines(html: str) -> list[Line]:
    """Return a page's readable lines in document order, tolerating malformed HTML."""
    parser = _LineParser()
    # Browsers treat a marked section as a comment; the parser would reject unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    return parser.lines


def _find_boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the boilerplate keywords in an element's class, id and role.

    A heading's id is ignored because it only repeats the heading text.
    """
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    markers = set()
    for name in " ".join(attributes.get(key) or "" for key in keys).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if not (words & _WRAPPER_WORDS or words >= _TWO_COLUMN_LAYOUT_WORDS):
            markers |= words & _BOILERPLATE_WORDS
    return markers - {"header"} if tag in _HEADING_TAGS else markers


def _derive_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None]
) -> ElementContext:
    role = attributes.get("role")
    landmark = (
        IN_ARTICLE
        if "article" in (tag, role)
        else IN_MAIN if "main" in (tag, role) else OUTSIDE
    )
    markers = {tag} & _BOILERPLATE_TAGS
    if (
        landmark == OUTSIDE
        and tag not in ("html", "body")
        or parent.landmark == IN_ARTICLE
    ):
        markers |= _find_boilerplate_markers(tag, attributes)
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    # An article's headline counts as content, even inside the article's header.
    is_headline = tag == "h1" and parent.landmark == IN_ARTICLE
    return ElementContext(
        max(parent.landmark, landmark),
        parent.is_prose or tag in _PROSE_TAGS,
        parent.is_furniture
        and landmark != IN_MAIN
        or bool(markers - {"header", "form"}),
        (parent.is_header or "header" in markers) and not is_headline,
        # Some sites wrap the whole page in a form.
        parent.is_form and landmark <= parent.landmark or "form" in markers,
        parent.is_unread or tag in _SKIPPED_TAGS or bool(hidden),
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._open = [("", ElementContext())]
        self._depths = Counter()
        self._texts: list[str] = []
        self._place = ElementContext()

    def end_line(self) -> None:
        if self._texts:
            self.lines.append(Line(" ".join("".join(self._texts).split()), self._place))
            self._texts = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1][1].is_unread:
            self.end_line()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self._close(self._open[-1][0])
        if tag == "p" and self._depths[tag]:
            self._close_paragraph()
        if tag not in _VOID_TAGS:
            attributes = dict(attrs)
            if tag == "span" and (self._depths["pre"] or self._depths["code"]):
                # In syntax-highlighted code, a class such as "comment" is just a token type.
                attributes.pop("class", None)
            self._open.append(
                (tag, _derive_child_context(self._open[-1][1], tag, attributes))
            )
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close(tag)
        if tag in _BLOCK_TAGS and not self._open[-1][1].is_unread:
            self.end_line()

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if context.is_unread or not (self._texts or data.strip()):
            return
        if context != self._place and data.strip():
            self.end_line()
            self._place = context
        self._texts.append(data)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._depths[closed_tag] -= 1

    def _close_paragraph(self) -> None:
        if next(tag for tag, _ in reversed(self._open) if tag in _BLOCK_TAGS) == "p":
            self._close("p")
