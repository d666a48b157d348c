"""Extract the main text of web pages by scoring their DOM elements.

Each paragraph is scored by its length and comma count, and the score propagates to its nearest ancestors. An element's
score is discounted by its link density. The highest-scoring container is kept, along with any siblings that score well
or look like prose.

Text is only excluded outright by explicit boilerplate markup, such as ``nav``. A class or id that suggests boilerplate
just down-weights the element, so it can still be selected if nothing else on the page scores higher.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeferry.llm.arrays import slice_batches

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd td th blockquote figcaption caption address summary".split()
)
# Elements that group paragraphs within a container. Scores propagate through them without decay.
GROUPING_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr figure hgroup details".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center header footer nav aside form fieldset menu".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | CONTAINER_TAGS | {"dialog"}
BREAK_TAGS = frozenset("br hr".split())
VOID_TAGS = BREAK_TAGS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video".split()
)
FORM_CONTROL_TAGS = frozenset("button select textarea".split())
# Maps a start tag to the open elements it implicitly closes, provided no other block is nested in between.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: tags, ARIA roles, and class or id keywords.
LANDMARK_TAGS = frozenset("nav header footer aside".split())
BOILERPLATE_TAGS = LANDMARK_TAGS | frozenset("form menu dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert".split()
)
AD_KEYWORDS = (
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner"
)
NOTICE_KEYWORDS = (
    "cookie cookies consent gdpr notice popup modal newsletter subscribe signup"
)
COMMENT_KEYWORDS = frozenset("comment comments reply replies disqus".split())
NON_CONTENT_KEYWORDS = (
    frozenset(f"{AD_KEYWORDS} {NOTICE_KEYWORDS}".split()) | COMMENT_KEYWORDS
)
LAYOUT_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar pagination".split()
    + "share sharing social related recommended".split()
)
# Generic wrappers that can contain anything, including the article's own title and paragraphs.
WRAPPER_KEYWORDS = frozenset("widget paywall".split())
# Prefixes of names that are written without word separators.
NON_CONTENT_STEMS = ("adsby", "cookiebar", "cookiebanner", "commentlist", "commentbox")
# These indicate a section when inside an article, and user comments when outside one.
DISCUSSION_KEYWORDS = frozenset("discussion responses reactions".split())
CONTENT_KEYWORDS = frozenset("article content main post entry story".split())
# Modifiers as in "has-sidebar", where the class describes the page rather than the element.
MODIFIER_KEYWORDS = frozenset("has with no without open closed tag category".split())
# Tags that distinguish a form wrapping the whole page from an ordinary input form.
SECTIONING_TAGS = frozenset("nav article aside".split())
# Reply link text under user comments, in English, German, French and Spanish.
REPLY_LINK_LABELS = frozenset("reply antworten répondre responder".split())
# Comma characters in the Latin, Arabic, Chinese and Japanese scripts.
COMMAS = ",،，、"

# The fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
CONTENT_BONUS = 10
SIBLING_SCORE_RATIO = 0.2
MIN_PROSE_CHARS = 80
MAX_LINK_DENSITY = 0.5
# Weights for elements whose class or id suggests they are possibly, probably or almost certainly boilerplate.
MAYBE, LIKELY, SURELY = 0.5, 0.1, 0.001
# A down-weighted element inside the article is kept if its points, capped at this value and then weighted, reach 1.
MAX_COUNTED_POINTS = 8
MIN_SCORE = 0.1

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python raises an error when parsing an integer with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+|no|one) (?:comments?|responses?|reply|replies|thoughts?)(?: (?:on|to) (?P<subject>.*))?"
    r"|(?:\d+ |readers?'? |user )?(?:comments|kommentare|commentaires|comentarios)(?: ?\(\d+\))?"
    r"|(?:leave|add|post) a (?:comment|reply)|join the (?:conversation|discussion)):?",
    re.IGNORECASE,
)


class Element:
    """A DOM element with aggregate statistics for its subtree. Elements are listed in document order, parents first."""

    __slots__ = (
        *(
            "tag",
            "style_class",
            "parent",
            "block",
            "article",
            "is_unseen",
            "is_header",
            "is_frame",
            "is_link",
        ),
        *(
            "is_content",
            "in_content",
            "in_main",
            "in_furniture",
            "in_landmark",
            "holds_headline",
            "weight",
            "standing",
        ),
        *(
            "characters",
            "link_characters",
            "links",
            "is_menu",
            "points",
            "own_points",
            "page_headers",
            "is_kept",
        ),
    )

    def __init__(
        self, tag: str, parent: Element | None, attributes: dict[str, str | None]
    ):
        self.tag = tag
        self.style_class = attributes.get("class")
        self.parent = parent
        self.block = self if tag in BLOCK_TAGS or not parent else parent.block
        self.article = self if tag == "article" else parent and parent.article
        self.is_link = (
            tag == "a" and "href" in attributes or bool(parent and parent.is_link)
        )
        self.is_unseen = (
            tag in NON_TEXT_TAGS
            or tag in FORM_CONTROL_TAGS
            or bool(parent and parent.is_unseen)
        )
        self.is_content = tag in ("article", "main")
        self.is_header = tag == "header"
        self.in_main = self.is_content or bool(parent and parent.in_main)
        self.in_content = bool(parent and (parent.is_content or parent.in_content))
        self.is_frame = self.is_header and self.in_main
        self.weight = MAYBE if self.is_frame else 0 if tag in BOILERPLATE_TAGS else 1
        if attributes and tag not in ("html", "body"):
            self._read(attributes)
        self.in_landmark = (
            tag in LANDMARK_TAGS
            and not self.is_frame
            or bool(parent and parent.in_landmark)
        )
        self.page_headers = (self.is_header and not self.in_main) + (
            parent.page_headers if parent else 0
        )
        # The boilerplate flag resets at each article, since its ancestors may turn out to be layout wrappers.
        self.in_furniture = tag != "article" and bool(
            self.weight < MAYBE or parent and parent.in_furniture
        )
        self.holds_headline = self.is_menu = self.is_kept = False
        self.characters = self.link_characters = self.links = self.points = (
            self.own_points
        ) = 0
        self.standing = 1

    def _read(self, attributes: dict[str, str | None]) -> None:
        role = attributes.get("role")
        style = attributes.get("style")
        self.is_unseen |= "hidden" in attributes or bool(
            style and _HIDDEN_STYLE_PATTERN.search(style)
        )
        self.is_content |= role in ("main", "article")
        # Treat aria-hidden as boilerplate, not invisible: a page saved with a dialog open also sets it on the article.
        if role in BOILERPLATE_ROLES or attributes.get("aria-hidden") == "true":
            self.weight = 0
        if (
            self.tag in HEADING_TAGS
            or self.block is not self
            and self.block.tag in PARAGRAPH_TAGS
        ):
            # Classes and ids on headings, or on inline elements in text or code, are only anchors or styling.
            return
        for key in ("class", "id", "itemprop", "aria-label"):
            value = attributes.get(key) or ""
            for name in [value] if key == "aria-label" and value else value.split():
                self._read_name(
                    [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)],
                    key in ("id", "aria-label"),
                )

    def _read_name(self, tokens: list[str], may_be_topic: bool) -> None:
        """Update the weight and flags from a tokenized class, id or label.

        The last token identifies the element and the others only qualify it: compare "site-footer" and "footer-wrap".
        """
        token_set = set(tokens)
        joined_name = "".join(tokens)
        self.is_content |= bool(token_set & CONTENT_KEYWORDS)
        if not token_set or token_set & MODIFIER_KEYWORDS:
            return
        self.is_header |= tokens[-1] == "header"
        is_comment_section = (
            token_set & DISCUSSION_KEYWORDS
            and self.tag == "div"
            and not self.in_content
        )
        if (
            tokens[-1] in NON_CONTENT_KEYWORDS
            or joined_name.startswith(NON_CONTENT_STEMS)
            or is_comment_section
        ):
            weight = SURELY
        elif token_set & NON_CONTENT_KEYWORDS:
            weight = LIKELY
        elif self.block is not self or self.tag in ("thead", "tr", "th"):
            return
        elif (
            token_set & WRAPPER_KEYWORDS
            and tokens[-1] not in LAYOUT_KEYWORDS
            or "header" in token_set
            and self.in_main
        ):
            weight, self.is_frame = MAYBE, True
        else:
            weight = (
                LIKELY
                if {tokens[-1], joined_name} & LAYOUT_KEYWORDS
                else MAYBE if token_set & LAYOUT_KEYWORDS else 1
            )
        if (
            may_be_topic
            and self.tag == "section"
            and tokens[-1] not in COMMENT_KEYWORDS
        ):
            weight = max(weight, MAYBE)
        self.weight = min(self.weight, weight)

    @property
    def link_density(self) -> float:
        return self.link_characters / max(self.characters, 1)

    @property
    def score(self) -> float:
        bonus = CONTENT_BONUS * self.standing * self.is_content
        return (self.points + bonus) * (1 - self.link_density) if self.points else 0


class TextRun(NamedTuple):
    """A text fragment with its parent element and the index of its block."""

    text: str
    element: Element
    block: int


class TextBlock(NamedTuple):
    text: str
    element: Element
    standing: float


class HtmlTreeBuilder(HTMLParser):
    """Collect elements and text runs, inferring optional end tags and ignoring unmatched ones."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open = Element("", None, {})
        self._open_tags = Counter()
        self._block = 0
        self.elements: list[Element] = [self._open]
        self.runs: list[TextRun] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self._block += 1
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS:
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._open.block.tag)
        elif tag == "a" and self._open.tag == "a":
            self._close("a")
        self._open = Element(tag, self._open, dict(attrs))
        self._open_tags[tag] += 1
        self.elements.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open.is_unseen:
            self.runs.append(TextRun(data, self._open, self._block))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base class raises on malformed sections."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tag: str) -> None:
        while True:
            closed, self._open = self._open, self._open.parent
            self._open_tags[closed.tag] -= 1
            self._block += closed.block is closed
            if closed.tag == tag:
                return


def extract_main_text(html: str | None) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed.

    Returns an empty string if no article is found.
    """
    tree = HtmlTreeBuilder()
    tree.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html or ""))
    tree.close()
    title = _propagate_weights(tree)
    runs = [run for run in tree.runs if run.element.standing]
    blocks = _blocks(runs)
    _score_elements(tree.elements, runs, blocks, title)
    top_candidate = max(
        _get_candidates(tree.elements, blocks), key=lambda element: element.score
    )
    if min(top_candidate.score, top_candidate.points) < MIN_SCORE:
        return ""
    _mark_main_content(tree.elements, blocks, _find_enclosing_article(top_candidate))
    content_blocks = _blocks([run for run in runs if run.element.is_kept])
    return "\n".join(
        text
        for text, element, _ in content_blocks
        if element.tag in PARAGRAPH_TAGS or not element.is_menu
    )


def _propagate_weights(tree: HtmlTreeBuilder) -> Element | None:
    """Set each element's cumulative weight (``standing``) and return the page's title element.

    The cumulative weight is the product of the element's weight and its ancestors' weights. Layout wrappers are not
    penalized: those around ``main``, an article with a headline, or the title and most of the text, and forms around
    the whole page. Any container can have a heading below ``h1``, so such a title only counts if there is no prose
    outside the wrapper.
    """
    headings = (
        element
        for element in tree.elements
        if element.tag in HEADING_TAGS and not element.is_unseen
    )
    title = min(
        headings,
        key=attrgetter("in_landmark", "page_headers", "tag", "in_furniture"),
        default=None,
    )
    char_counts = Counter()
    title_path = {title}
    section_ancestors = set()
    for text, element, _ in tree.runs:
        char_counts[element] += 0 if element.is_link else len(text.strip())
    for element in reversed(tree.elements[1:]):
        element.parent.holds_headline |= element.tag == "h1" or element.holds_headline
        if element.tag in ("article", "main") and char_counts[element]:
            char_counts[element] += MIN_PROSE_CHARS
        if element in title_path:
            title_path.add(element.parent)
        if (
            element.tag in SECTIONING_TAGS
            or element.is_content
            and element.weight == 1
            or element in section_ancestors
        ):
            section_ancestors.add(element.parent)
        if (
            element.weight >= MAYBE
            or element in title_path
            or element.tag == "form"
            and element in section_ancestors
        ):
            char_counts[element.parent] += char_counts[element]
    for element in (
        *_find_comments_by_heading(tree, title),
        *_find_comments_by_reply_link(tree),
        *_find_nested_articles(tree),
    ):
        element.weight = 0

    wrappers = set()
    for element in reversed(tree.elements[1:]):
        chars_outside = char_counts[tree.elements[0]] - char_counts[element]
        has_most_text = char_counts[element] > chars_outside
        has_prose = char_counts[element] - char_counts[title] >= (
            2 * MIN_PROSE_CHARS if element.is_header else 1
        )
        is_title_wrapper = (
            element in title_path
            and has_most_text
            and has_prose
            and not element.in_landmark
        )
        is_title_wrapper &= element.holds_headline or chars_outside < MIN_PROSE_CHARS
        is_page_form = (
            has_most_text and element.tag == "form" and element in section_ancestors
        )
        is_semantic_content = (
            element.tag == "main" or element.tag == "article" and element.holds_headline
        )
        if (
            is_title_wrapper
            or is_page_form
            or is_semantic_content
            or element in wrappers
        ):
            wrappers.add(element.parent)
            element.weight = 1
    for element in tree.elements[1:]:
        element.standing = element.weight * element.parent.standing
    return title


def _find_comments_by_heading(
    tree: HtmlTreeBuilder, title: Element | None
) -> Iterator[Element]:
    """Yield comment section headings, such as "12 comments", and their following siblings.

    A heading is skipped if the article continues under a heading of the same or a higher level. A heading such as
    "3 thoughts on ..." only matches if its subject contains the page's title.
    """
    heading_texts, comment_headings = defaultdict(list), set()
    for text, element, _ in tree.runs:
        if element.block.tag in HEADING_TAGS:
            heading_texts[element.block].append(text)
    top_levels, heading_texts = {}, {
        heading: " ".join("".join(parts).split())
        for heading, parts in heading_texts.items()
    }
    for heading, text in reversed(heading_texts.items()):
        article = heading.article
        match = _COMMENTS_HEADING_PATTERN.fullmatch(text)
        if (
            match
            and heading.tag != "h1"
            and (
                not match["subject"]
                or heading_texts.get(title, text) in match["subject"]
            )
        ):
            if not article or top_levels.get(article, "h7") > heading.tag:
                comment_headings.add(heading)
        elif not heading.in_furniture:
            top_levels[article] = min(top_levels.get(article, "h7"), heading.tag)

    open_sections = {}
    for element in tree.elements if comment_headings else ():
        if element in comment_headings:
            open_sections[element.parent] = element.tag
        elif (
            element.holds_headline
            or element.tag in HEADING_TAGS
            and element.tag <= open_sections.get(element.parent, "")
        ):
            open_sections.pop(element.parent, None)
        if element.parent in open_sections:
            yield element


def _find_comments_by_reply_link(tree: HtmlTreeBuilder) -> Iterator[Element]:
    """Return sibling elements that share a tag and class and each contain a reply link."""
    with_reply = {
        element
        for text, element, _ in tree.runs
        if element.is_link and text.strip().lower() in REPLY_LINK_LABELS
    }
    sibling_groups = defaultdict(list)
    for element in reversed(tree.elements[1:]) if with_reply else ():
        if element in with_reply:
            with_reply.add(element.parent)
            if element.tag in BLOCK_TAGS and not element.holds_headline:
                sibling_groups[element.parent, element.tag, element.style_class].append(
                    element
                )
    return (
        comment
        for group in sibling_groups.values()
        if len(group) > 1
        for comment in group
    )


def _find_nested_articles(tree: HtmlTreeBuilder) -> Iterator[Element]:
    """Yield articles nested in one with its own headline and paragraphs, the HTML convention for user comments."""
    articles_with_prose = {
        element.article
        for element in tree.elements
        if element.tag == "p" and not element.in_furniture
    }
    for element in tree.elements[1:]:
        outer_article = element.parent.article
        if (
            element.tag == "article"
            and outer_article
            and outer_article in articles_with_prose
            and outer_article.holds_headline
        ):
            if not element.holds_headline:
                yield element


def _blocks(runs: list[TextRun]) -> list[TextBlock]:
    blocks = []
    for _, group in groupby(runs, attrgetter("block")):
        block_runs = list(group)
        if text := " ".join("".join(run.text for run in block_runs).split()):
            weight = max(
                run.element.standing for run in block_runs if not run.text.isspace()
            )
            blocks.append(TextBlock(text, block_runs[0].element.block, weight))
    return blocks


def _score_elements(
    elements: list[Element],
    runs: list[TextRun],
    blocks: list[TextBlock],
    title: Element | None,
) -> None:
    """Score text blocks and propagate the scores to their ancestors.

    Link lists may be unlabeled menus, so they neither raise nor lower an ancestor's score.
    """
    for text, element, _ in runs:
        num_chars = len(text.strip())
        element.block.characters += num_chars
        if element.is_link and num_chars:
            element.block.link_characters += num_chars
            element.block.links += 1
    block_scores = [
        1 + sum(map(block.text.count, COMMAS)) + min(len(block.text) / 100, 3)
        for block in blocks
    ]
    for block, block_score in zip(blocks, block_scores):
        block.element.own_points += 0 if block.element is title else block_score
    for element in reversed(elements[1:]):
        is_link_heavy = element.links > 1 and element.link_density > MAX_LINK_DENSITY
        element.is_menu = (
            is_link_heavy
            and element.tag not in PARAGRAPH_TAGS
            and not element.is_content
        )
        if element.weight >= MAYBE and not element.is_menu:
            element.parent.characters += element.characters
            element.parent.link_characters += element.link_characters
            element.parent.links += element.links
            element.parent.own_points += element.own_points
    containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        element.is_menu |= element.parent.is_menu
        containers[element] = (
            element if element.tag in CONTAINER_TAGS else containers[element.parent]
        )
    for (_, element, block_weight), block_score in zip(blocks, block_scores):
        ancestor = containers[element]
        for ancestor_weight in () if element.is_menu else ANCESTOR_SCORE_WEIGHTS:
            ancestor.points += block_score * block_weight * ancestor_weight
            if not ancestor.parent:
                break
            ancestor = containers[ancestor.parent]


def _get_candidates(elements: list[Element], blocks: list[TextBlock]) -> list[Element]:
    """Return the candidate elements for the main content.

    Prefer ``article`` elements with a headline and body text, then ``main`` and its descendants, regardless of how
    much text is outside them. Fall back to all elements.
    """
    with_text = {
        element
        for _, element, _ in blocks
        if element.tag not in HEADING_TAGS and not element.is_menu
    }
    for element in reversed(elements[1:]):
        if element in with_text:
            with_text.add(element.parent)
    articles = [
        element
        for element in elements
        if element.tag == "article" and element.holds_headline
    ]
    in_main = set()
    for element in elements:
        if element.tag == "main" or element.parent in in_main:
            in_main.add(element)
    for preferred in (
        articles,
        [element for element in elements if element in in_main],
    ):
        if candidates := [
            element for element in preferred if element in with_text and element.score
        ]:
            return candidates
    return elements


def _find_enclosing_article(element: Element) -> Element:
    """Return the enclosing ``article``, or else the outermost wrapper that contains no additional text."""
    ancestor = element
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    element = ancestor or element
    while (
        element.parent
        and element.parent.characters == element.characters
        and element.tag not in ("article", "main")
    ):
        element = element.parent
    return element


def _mark_main_content(
    elements: list[Element], blocks: list[TextBlock], top_candidate: Element
) -> None:
    """Set ``is_kept`` on the top candidate, its related siblings and their descendants, excluding boilerplate.

    Link lists are only kept inside an ``article``, or after a paragraph in an element labeled as content.
    """
    selected = {top_candidate}
    link_list_scopes = set()
    dropped_wrappers = set()
    for element in elements[1:]:
        if (
            element.parent in selected
            or element.parent is top_candidate.parent
            and _is_related_sibling(element, top_candidate)
        ):
            selected.add(element)
    prose_weights = [
        weight
        for _, element, weight in blocks
        if element in selected and element.tag not in HEADING_TAGS
    ]
    baseline = max(
        (
            weight
            for weight in prose_weights
            if weight > SURELY * top_candidate.standing
        ),
        default=top_candidate.standing,
    )
    for element in filter(selected.__contains__, elements):
        allows_links = element.article or element.parent in link_list_scopes
        if allows_links:
            link_list_scopes.add(element)
        if element.tag == "p" and element.in_content and not element.is_menu:
            link_list_scopes.add(element.parent)
        is_reachable = element.parent not in selected or element.parent.is_kept
        is_content = (
            element is top_candidate
            or _is_content_element(element, baseline)
            and (not element.is_menu or bool(allows_links))
        )
        element.is_kept = (
            is_reachable
            and is_content
            or element.tag in HEADING_TAGS
            and element.parent in dropped_wrappers
        )
        if not element.is_kept and (
            is_reachable and element.is_frame or element.parent in dropped_wrappers
        ):
            dropped_wrappers.add(element)


def _is_content_element(element: Element, baseline_weight: float) -> bool:
    """Return whether an element is unpenalized, meets the baseline weight, or scores enough to offset its penalty.

    ``baseline_weight`` is the highest cumulative weight among the article's paragraphs.
    """
    if element.weight == 1 or element.standing >= baseline_weight:
        return True
    return (
        element.weight
        * min(element.own_points, MAX_COUNTED_POINTS)
        * (1 - element.link_density / MAX_LINK_DENSITY)
        >= 1
    )


def _is_related_sibling(sibling: Element, top_candidate: Element) -> bool:
    if sibling.link_density > MAX_LINK_DENSITY:
        return False
    if top_candidate.tag in ("article", "main"):
        # The article boundary is explicit, so only accept a headline or a content sibling with a comparable score.
        return (
            sibling.tag == "h1"
            or sibling.is_content
            and sibling.points >= SIBLING_SCORE_RATIO * top_candidate.points
        )
    has_same_tag_and_class = (sibling.tag, sibling.style_class) == (
        top_candidate.tag,
        top_candidate.style_class,
    )
    if has_same_tag_and_class and (
        top_candidate.style_class or top_candidate.tag == "section"
    ):
        return True
    is_prose = (
        sibling.tag in PARAGRAPH_TAGS | GROUPING_TAGS
        and sibling.characters >= MIN_PROSE_CHARS
    )
    threshold = max(
        SIBLING_SCORE_RATIO * top_candidate.score,
        top_candidate.standing * CONTENT_BONUS / 2,
    )
    return (
        sibling.tag in HEADING_TAGS
        or is_prose
        or sibling.weight >= top_candidate.weight
        and sibling.score >= threshold
    )


def extract_articles(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's full ``html``, in one scan with no shuffle.

    Character references are decoded, and ``br`` ends a block. Null or empty HTML and boilerplate-only pages produce
    empty text. Malformed or deeply nested markup is parsed on a best-effort basis. Ties between containers go to the
    first one. Null and duplicate ids and URLs pass through, and other columns are ignored. Memory usage is about half
    a kilobyte per element in a page.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            raw_pages = batch["html"].cast(pa.binary()).fill_null(b"").to_pylist()
            texts = [
                extract_main_text(raw_page.decode(errors="replace"))
                for raw_page in raw_pages
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    typed_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    return typed_df.mapInArrow(extract_batches, "page_id long, url string, text string")
