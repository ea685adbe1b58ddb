"""Extract lines of text from HTML, with blank lines marking layout boundaries."""

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by layout role.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|noframes|iframe|xmp"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section table".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
# A table cell containing one of these tags is a layout column rather than a data cell.
_LAYOUT_INDICATOR_TAGS = frozenset("h1 h2 table ul".split())
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
# Comment sections have no HTML tag, so they get a synthetic one based on their heading level.
_COMMENT_SECTION_TAGS = {heading: f"#{heading}" for heading in SUBHEADING_TAGS}
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": (_PARAGRAPH_TAGS | _CONTAINER_TAGS) - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
} | {
    tag: {"h1", *(other for other in SUBHEADING_TAGS if other <= heading)}
    for heading, tag in _COMMENT_SECTION_TAGS.items()
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer disqus foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "trending widget".split()
)
# On these tags, such keywords describe the page's layout or topic, not the element's purpose.
_NAME_CHECK_EXEMPT_TAGS = frozenset("html body main h1 h2".split())
# Keywords that mark a header as part of the article, e.g. "entry-header".
_ARTICLE_NAMES = frozenset("article entry post story".split())
# Attributes that mark any element as the page's main content.
_MAIN_CONTENT_ATTRIBUTES = frozenset(
    {("role", "main"), ("role", "article"), ("itemprop", "articlebody")}
)

# Comment section headings and advert labels in English, French, German and Spanish.
_COMMENTS_WORD_PATTERN = "comments|commentaires|kommentare|comentarios"
_COMMENT_HEADING_PATTERN = re.compile(
    rf"(?:(?:readers?['’]?|users?) )?(?:{_COMMENTS_WORD_PATTERN})(?: ?\(\d+\))?:?"
    rf"|\d+ (?:{_COMMENTS_WORD_PATTERN}|comment|responses?|reply|replies)"
    r"|(?:leave|add|post) a (?:comment|reply)",
    re.IGNORECASE,
)
_ADVERT_LABELS = frozenset(
    "advertisement sponsored publicité anzeige publicidad".split()
)

_TOKEN_PATTERN = re.compile(
    r"(?P<text>[^<]+|<(?![a-z/!?]))"
    r"|<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s>])(?![^<>]*/>).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<[^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "comments-open" describe content or context, not purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:(?:has|with|without|no|tag|category)[-_]\S*|comments[-_](?:open|closed)\b)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An open HTML element and the context inherited by its text.

    Attributes:
        container: the nearest layout container, which may be this element.
        article: the nearest element that the page marks as its main content.
        furniture: the nearest boilerplate element, such as a menu or advert.
        block: the tag of the nearest paragraph or container.
        classes: the ``class`` attribute, used to match similar containers.
        holds_blocks: whether any direct child is a paragraph or container.
        own_chars: for boilerplate, its character count excluding links and nested boilerplate.
        holds_landmark: for boilerplate, whether it contains the headline or the main element.
    """

    tag: str
    parent: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    in_link: bool = False
    in_headline: bool = False
    block: str = ""
    classes: str = ""
    holds_blocks: bool = False
    own_chars: int = 0
    holds_landmark: bool = False

    def is_like(self, other: "Element") -> bool:
        """Return whether both elements have the same tag, classes and parent."""
        return (self.tag, self.classes, self.parent) == (
            other.tag,
            other.classes,
            other.parent,
        )


class Line(NamedTuple):
    """The full text and the link text of one block."""

    text: str = ""
    linked: str = ""
    element: Element | None = None


_BLANK_LINE = Line()

_TextFragments = list[tuple[str, Element]]


def extract_text_lines(html: str) -> list[Line]:
    """Return one line per block of visible text, with a blank line at each container boundary.

    Markup, scripts, styles and boilerplate are removed. Parsing tolerates malformed nesting and
    runs in time linear in the page size.
    """
    blocks = _parse_blocks(html)
    content_texts = (
        text
        for block in blocks
        for text, element in block
        if not (element.in_link or element.furniture)
    )
    content_chars = sum(map(len, content_texts))

    def is_content(element: Element) -> bool:
        # Some pages wrap everything in a form, or name their outermost element after its sidebar.
        boilerplate = element.furniture
        return (
            boilerplate is None
            or boilerplate.holds_landmark
            and boilerplate.own_chars > content_chars
        )

    lines = []
    for block in blocks:
        fragments = [(text, element) for text, element in block if is_content(element)]
        text = _to_plain_text(fragments)
        if text and not _is_advert_label(text, fragments[0][1]):
            link_text = _to_plain_text(
                [(text, element) for text, element in fragments if element.in_link]
            )
            lines.append(Line(text, link_text, fragments[0][1]))
            if lines[-3:-1] == [_BLANK_LINE, _BLANK_LINE] and are_paragraph_containers(
                lines[-4:][0], lines[-1]
            ):
                del lines[-3:-1]
        elif not block:
            lines.append(_BLANK_LINE)
    return lines


def are_paragraph_containers(first: Line, second: Line) -> bool:
    """Return whether two lines are in matching sibling containers that act as paragraphs."""
    a, b = (line.element and line.element.container for line in (first, second))
    if not (a and b and a.is_like(b)):
        return False
    return not (a.holds_blocks or b.holds_blocks or a.parent.tag == "body")


def _to_plain_text(fragments: _TextFragments) -> str:
    return " ".join("".join(unescape(text) for text, _ in fragments).split())


def _is_advert_label(text: str, element: Element) -> bool:
    return element.block in _CONTAINER_TAGS and text.lower() in _ADVERT_LABELS


def _parse_blocks(html: str) -> list[_TextFragments]:
    """Parse HTML into blocks of text fragments; an empty block marks a container boundary."""
    blocks: list[_TextFragments] = []
    block: _TextFragments = []
    current, open_tags = Element(""), {}

    for text, _, is_end_tag, tag, raw_attributes in _TOKEN_PATTERN.findall(html):
        if text and (block or not text.isspace()):
            block.append((text, current))
            if current.furniture and not current.in_link:
                current.furniture.own_chars += len(text)
        if not tag:
            continue
        tag = tag.lower()
        starts_comments = (
            is_end_tag
            and tag in _COMMENT_SECTION_TAGS
            and _COMMENT_HEADING_PATTERN.fullmatch(_to_plain_text(block))
        )
        if block and (tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS):
            blocks.append([] if starts_comments else block)
            block = []
        if tag in _CONTAINER_TAGS:
            blocks.append([])

        depth = open_tags.get(tag, 0)
        while (
            open_tags.get(tag) == depth > 0
            if is_end_tag
            else tag in _IMPLICITLY_CLOSED_BY.get(current.tag, ())
        ):
            if current.tag == "td" and current.container is current:
                blocks += [[], []]
            open_tags[current.tag] -= 1
            current = current.parent
        if starts_comments:
            is_end_tag = ""
            tag = _COMMENT_SECTION_TAGS[tag]
            raw_attributes = ""
        if (
            not is_end_tag
            and tag not in _VOID_TAGS
            and (tag == "a" or not raw_attributes.endswith("/"))
        ):
            if (
                current.tag == "td"
                and current.container is not current
                and tag in _LAYOUT_INDICATOR_TAGS
            ):
                current.container = current
                blocks += [[], []]
            open_tags[tag] = open_tags.get(tag, 0) + 1
            current = _create_element(tag, raw_attributes, current)
    return [*blocks, block]


def _create_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    element = Element(tag, parent, parent.container, parent.article, parent.furniture)
    element.in_link, element.in_headline = (
        parent.in_link,
        parent.in_headline or tag == "h1",
    )
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    element.classes = attributes.get("class", "")
    element.in_link |= tag == "a" and "href" in attributes

    is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
    element.block = tag if is_block else parent.block
    parent.holds_blocks |= is_block
    if tag in _CONTAINER_TAGS:
        element.container = element
    attribute_pairs = ((name, value.lower()) for name, value in attributes.items())
    if _is_boilerplate(element, attributes):
        element.furniture = element
    elif tag in ("article", "main"):
        element.article = element
    elif not parent.article and not _MAIN_CONTENT_ATTRIBUTES.isdisjoint(
        attribute_pairs
    ):
        element.article = element

    boilerplate = element.furniture
    if boilerplate and boilerplate.tag == "header":
        if tag == "h1" and boilerplate.article:
            element.furniture = boilerplate.parent.furniture
    elif boilerplate and boilerplate.tag not in _BOILERPLATE_TAGS - {"form"}:
        boilerplate.holds_landmark |= tag in ("h1", "main") or (
            tag,
            boilerplate.tag,
        ) == ("article", "form")
    return element


def _is_boilerplate(element: Element, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or marked as boilerplate by its tag, class, id or role."""
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.tag in _COMMENT_SECTION_TAGS.values()
    ):
        return True
    if not attributes:
        return False
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        return True
    # In a code block, a class such as "comment" is only syntax highlighting.
    if element.tag in _NAME_CHECK_EXEMPT_TAGS or element.parent.block == "pre":
        return False
    identifiers = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    keywords = set(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", identifiers)),
        )
    )
    is_page_header = (
        "header" in keywords
        and not element.article
        and _ARTICLE_NAMES.isdisjoint(keywords)
    )
    return is_page_header or not _BOILERPLATE_NAMES.isdisjoint(keywords)
