"""Extract the main content of a web page with Readability-style DOM scoring.

Each paragraph is scored on its length and comma count, and the score is propagated to its ancestors with decaying
weights. An element's score is then discounted by its link density. The article is the highest-scoring element plus
any siblings that look like part of the same content.
"""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from rillgauge.llm.frames import sanitise_text

# HTML tag groups: void elements, block-level elements, and boilerplate elements that never contain article text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu nav "
    "ol section table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)

# Keywords in class names and ids that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright discussion disqus foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice notices pager pagination popup promo related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe a layout or a topic, not the element itself.
_MODIFIER_CLASS_REGEX = re.compile(
    r"\S*(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S+"
)
_CLASS_WORD_REGEX = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING_REGEX = re.compile(
    r"(?:(?:\d+ |readers?'? |user |leser)?(?:comments?|kommentare?|commentaires?|comentarios?)"
    r"|\d+ (?:responses?|reply|replies)|leave a (?:comment|reply))(?: ?\(\d+\))? ?:?",
    re.IGNORECASE,
)
_COMMENT_CONTAINER_TAGS = frozenset("article div form ol section ul".split())

# Tags with an optional end tag, mapped to (open tags they implicitly close, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

_WHITESPACE_REGEX = re.compile(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_PROSE_CHARS = 80


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main content of each page's full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, ASCII whitespace within a block is collapsed to one space, and blocks are joined
    in document order with a blank line. Null, empty or boilerplate-only HTML yields empty text. Malformed and deeply
    nested markup is tolerated. Score ties go to the first container. Duplicate rows get identical results, and empty
    input returns an empty DataFrame. Does not shuffle.
    """

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py()) for html in htmls], pa.string()
        )

    return pages.withColumn("text", extract_text_udf(sanitise_text("html"))).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    _mark_comment_threads(parser.elements, parser.blocks)
    blocks = _remove_boilerplate(parser.elements, parser.blocks)
    _score_elements(parser.elements, blocks)
    selected = _select_article_elements(parser.elements)
    for element in parser.elements[1:]:
        if element.parent in selected and not element.is_link_list:
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.element in selected)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = field(default=None, repr=False)
    names: str = ""
    is_furniture: bool = False
    looks_like_furniture: bool = False
    looks_like_content: bool = False
    is_named_both_ways: bool = False
    is_landmark: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def is_link_list(self) -> bool:
        return (
            self.tag in ("div", "ul", "ol", "section", "table")
            and self.link_density > 0.7
        )

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


@dataclass
class _Block:
    text: str
    link_chars: int
    element: _Element


class _PageParser(HTMLParser):
    """Collects a page's elements in pre-order (parents before children) and its text blocks in document order."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("body")]
        self.blocks = []
        # Stack of (open element, block element that owns its text), and the stack depths at which each tag is open.
        self._open = [(self.elements[0], self.elements[0])]
        self._depths: dict[str, list[int]] = {}
        self._texts = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._line_break()
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close(
                {"p"}, unless_within={"button", "noscript", "object", "template"}
            )
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent, block = self._open[-1]
        element = _classify_element(
            tag, {name: value or "" for name, value in attrs}, parent
        )
        self.elements.append(element)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((element, element if tag in _BLOCK_TAGS else block))

    def handle_endtag(self, tag: str) -> None:
        self._close(_HEADINGS if tag in _HEADINGS else {tag})

    def handle_data(self, data: str) -> None:
        element, block = self._open[-1]
        if element.is_furniture or (
            element.looks_like_furniture and element is not block
        ):
            return
        self._texts.append(data)
        self._after_break = self._after_break and data.isspace()
        if self._depths.get("a"):
            self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, because the standard library parser fails on unknown keywords."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._texts.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._texts and (
            text := _WHITESPACE_REGEX.sub(" ", "".join(self._texts)).strip()
        ):
            self.blocks.append(
                _Block(text, min(self._link_chars, len(text)), self._open[-1][1])
            )
        self._texts, self._link_chars, self._after_break = [], 0, False

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close(self, tags, unless_within=()) -> None:
        """Close the innermost open element matching ``tags``, along with any unclosed descendants."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(unless_within):
            while len(self._open) > depth:
                element, block = self._open[-1]
                if element is block:
                    self._end_block()
                self._open.pop()
                self._depths[element.tag].pop()


def _classify_element(
    tag: str, attributes: dict[str, str], parent: _Element
) -> _Element:
    element = _Element(
        tag, parent, attributes.get("class", ""), is_landmark=tag == "main"
    )
    element.is_furniture = parent.is_furniture or tag in _BOILERPLATE_TAGS
    in_inline_boilerplate = parent.looks_like_furniture and _BLOCK_TAGS.isdisjoint(
        (tag, parent.tag)
    )
    element.looks_like_furniture = tag == "form" or in_inline_boilerplate
    element.looks_like_content = tag in ("article", "main")
    if attributes:
        class_and_id = _MODIFIER_CLASS_REGEX.sub(
            "", f"{element.names} {attributes.get('id', '')}"
        )
        word_sets = [
            {word.lower() for word in _CLASS_WORD_REGEX.findall(name)}
            for name in class_and_id.split()
        ]
        all_words = set().union(*word_sets)
        element.is_named_both_ways = any(
            words & _CONTENT_KEYWORDS and not words & _BOILERPLATE_KEYWORDS
            for words in word_sets
        )
        style = attributes.get("style", "").replace(" ", "").lower()
        is_hidden = (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or "display:none" in style
        )
        element.is_furniture |= (
            is_hidden or attributes.get("role") in _BOILERPLATE_ROLES
        )
        element.is_landmark |= (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        element.looks_like_furniture |= not all_words.isdisjoint(_BOILERPLATE_KEYWORDS)
        element.looks_like_content |= element.is_landmark or not all_words.isdisjoint(
            _CONTENT_KEYWORDS
        )
    return element


def _mark_comment_threads(elements: list[_Element], blocks: list[_Block]) -> None:
    """Mark a heading such as "3 comments" and its following siblings as boilerplate, regardless of class or id.

    Comments are expected to have their own container elements. A heading followed by plain paragraphs is treated as
    part of the article.
    """
    subheadings = (
        block
        for block in blocks
        if block.element.tag in _HEADINGS and block.element.tag != "h1"
    )
    comment_headings = {
        block.element
        for block in subheadings
        if _COMMENTS_HEADING_REGEX.fullmatch(block.text)
    }
    threads: dict[_Element, list[_Element]] = {}
    for element in elements if comment_headings else ():
        if element.tag in ("p", "pre"):
            threads.pop(element.parent, None)
        elif element in comment_headings or element.parent in threads:
            threads.setdefault(element.parent, []).append(element)
    for thread in threads.values():
        if any(sibling.tag in _COMMENT_CONTAINER_TAGS for sibling in thread):
            for sibling in thread:
                sibling.is_furniture = True


def _remove_boilerplate(elements: list[_Element], blocks: list[_Block]) -> list[_Block]:
    """Drop text blocks in forms and in elements with a boilerplate class or id, unless they wrap the main content."""
    landmark_containers = set()
    headline_ancestors = set()
    for element in reversed(elements):
        if element.is_landmark or element in landmark_containers:
            landmark_containers |= {element, element.parent}
        if element.tag in ("article", "h1") or element in headline_ancestors:
            headline_ancestors.add(element.parent)
    for element in elements[1:]:
        may_wrap_content = element.tag == "form" or element.is_named_both_ways
        is_wrapper = element in landmark_containers or (
            may_wrap_content and element in headline_ancestors
        )
        element.is_furniture |= element.parent.is_furniture or (
            element.looks_like_furniture and not is_wrapper
        )
    return [block for block in blocks if not block.element.is_furniture]


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    """Aggregate character counts per element and propagate each block's score to its ancestor containers."""
    for block in blocks:
        n_chars = len(block.text)
        block.element.chars += n_chars
        block.element.link_chars += block.link_chars
        score = (
            min(1, n_chars / 25)
            + min(3, n_chars / 100)
            + sum(map(block.text.count, ",،、，"))
        )
        container = (
            block.element.parent
            if block.element.tag in _PARAGRAPH_TAGS
            else block.element
        )
        for weight in _ANCESTOR_WEIGHTS:
            if container is not None:
                container.points += weight * score
                container = container.parent
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _select_article_elements(elements: list[_Element]) -> set[_Element]:
    """Return the highest-scoring container and any siblings that are part of the same article."""
    candidates = [
        element
        for element in elements
        if element.score > 0 and not element.is_link_list
    ]
    if not candidates:
        return set()
    best = max(
        candidates,
        key=lambda e: e.score
        + e.looks_like_content * _CONTENT_BONUS * (1 - e.link_density),
    )

    # Prefer the enclosing <article>, if any. Otherwise move up through parents that contain no additional text.
    ancestor = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return {ancestor}
    while best.parent and best.parent.chars == best.chars and not best.is_landmark:
        best = best.parent

    def is_continuation(sibling: _Element) -> bool:
        if best.is_landmark or not sibling.chars or sibling.link_density >= 0.25:
            return False
        if sibling.tag in _PARAGRAPH_TAGS:
            return sibling.tag in _HEADINGS or sibling.chars > _MIN_PROSE_CHARS
        same_tag_and_class = best.names and (sibling.tag, sibling.names) == (
            best.tag,
            best.names,
        )
        return same_tag_and_class or sibling.score >= max(
            10, _SIBLING_SCORE_RATIO * best.score
        )

    return {
        best,
        *(
            element
            for element in elements[1:]
            if element.parent is best.parent and is_continuation(element)
        ),
    }
