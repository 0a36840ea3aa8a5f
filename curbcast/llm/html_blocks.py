"""Parse HTML pages into text blocks and remove boilerplate identified from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Tags grouped by role. Prose tags structure an article without starting a new container.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = HEADING_TAGS | set(
    """p ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr th td figure figcaption
    section hgroup details summary""".split()
)
_BOILERPLATE_TAGS = set("nav header footer aside menu dialog address".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set("html body main article div center form fieldset hr".split())
)
_IGNORED_TAGS = set(
    """title script style noscript template iframe object svg canvas audio video button select
    textarea label""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, up to the nearest enclosing block element.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "a": {"a"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dt", "dd"), {"dt", "dd"}
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright legal sidebar side aside complementary
    widget related recommended teaser trending ad ads adsbygoogle advert adverts advertisement
    advertising sponsor sponsored promo cookie cookies consent gdpr notice alert popup modal overlay
    dialog newsletter subscribe signup login search share sharing social comment comments reply
    replies respond discussion""".split()
)
# Headings of comment or related-article sections, with an optional count.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*((reader |user )?comments?|responses|replies|leave a (comment|reply)|kommentare"
    r"|commentaires|comentarios|related (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_PUNCTUATION = ".,;:!?。，、！？"
_SENTENCE_ENDS = '.!?。！？"”»'
_LINE_CHARS = 80
_MAX_STACK_SEARCH_DEPTH = 64


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's blocks from ``start`` to ``end`` (exclusive).

    ``label`` is its class names without digits. ``box`` is the index of the nearest container,
    which may be the element itself.
    """

    parent: "Element | None"
    tag: str
    label: str = ""
    box: int = 0
    is_box: bool = True
    in_article: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    start: int = 0
    end: int = 0

    def holds(self, block: "Block") -> bool:
        """Return whether this element contains the block, at any depth."""
        return self.start <= block.place < self.end


@dataclass(eq=False, slots=True)
class Block:
    """A run of text between block-level tags. ``length`` excludes link text."""

    element: Element
    place: int
    text: str
    length: int
    punctuation: int

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.element.tag in HEADING_TAGS

    @property
    def is_sentence(self) -> bool:
        """Whether the block is body text rather than a heading, a name or a date."""
        return not self.is_heading and (
            self.text[-1] in _SENTENCE_ENDS or self.length > _LINE_CHARS
        )

    @property
    def is_link(self) -> bool:
        """Whether the block is mostly link text and has no punctuation."""
        return 3 * self.length < len(self.text) and not self.punctuation


class Page(NamedTuple):
    """A page's non-boilerplate elements (parents first) and their blocks in document order.
    ``has_menu`` is true if the unfiltered page contains a link-only block."""

    elements: list[Element]
    blocks: list[Block]
    has_menu: bool


def parse_page(html: str) -> Page:
    """Parse a page leniently, dropping boilerplate and link lists."""
    parser = _Parser(html)
    boilerplate = _find_boilerplate(parser.elements, parser.blocks)
    blocks, skip_until = [], 0
    for block in parser.blocks:
        element = block.element
        if element in boilerplate or block.place < skip_until:
            continue
        if (
            block.is_heading
            and element.tag != "h1"
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
        ):
            skip_until = element.parent.end
        else:
            blocks.append(block)
    return Page(
        [element for element in parser.elements if element not in boilerplate],
        _drop_link_lists(blocks),
        any(block.is_link for block in parser.blocks),
    )


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the boilerplate elements. Forms and keyword matches are exempt if they wrap the page
    title and article-length text, as are forms that wrap nearly all of the page's text.
    """
    length_sums = [0, *accumulate(block.length for block in blocks)]
    title_sums = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    sentence_sums = [0, *accumulate(block.is_sentence for block in blocks)]

    def is_content_wrapper(element: Element) -> bool:
        length, num_titles, num_sentences = (
            sums[element.end] - sums[element.start]
            for sums in (length_sums, title_sums, sentence_sums)
        )
        if num_titles and (
            2 * length > length_sums[-1]
            or num_sentences > 2
            or element.tag == "article"
        ):
            return True
        return element.tag == "form" and length > 0.9 * length_sums[-1]

    boilerplate = set()
    for elem in elements:
        if (
            elem.parent in boilerplate
            or elem.is_furniture
            or elem.is_suspect
            and not is_content_wrapper(elem)
        ):
            boilerplate.add(elem)
    return boilerplate


def _drop_link_lists(blocks: list[Block]) -> list[Block]:
    """Drop link-heavy groups of similar blocks per container, keeping a lone link within prose."""
    elements = (block.element for block in blocks)
    group_keys = [
        (elem.box, elem.tag, elem.parent and elem.parent.label) for elem in elements
    ]
    text_scores = Counter()
    for key, block in zip(group_keys, blocks):
        text_scores[key] += 3 * block.length - len(block.text)
    return [
        b
        for key, b in zip(group_keys, blocks)
        if text_scores[key] >= 0 or b.element.tag == "h1"
    ]


class _OpenTag(NamedTuple):
    """An open tag and the block-level element that its text belongs to."""

    tag: str
    element: Element
    is_unread: bool
    in_link: bool


class _Parser(HTMLParser):
    """HTML parser that collects all block-level elements and text blocks in a page."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element(None, "")]
        self.blocks = []
        self.open = [_OpenTag("", self.elements[0], False, False)]
        self.open_tags = Counter()
        self.pieces, self.link_length = [], 0
        # Browsers treat marked sections as comments, but HTMLParser may reject them.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()
        while self.open:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_implied({"p"} | HEADING_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.pieces.append(" ")
        if tag in _VOID_TAGS:
            return
        _, element, is_ignored, in_link = self.open[-1]
        attributes = dict(attrs)
        label, keywords, is_hidden = (
            _parse_attributes(attributes) if attrs else ("", set(), False)
        )
        if tag in HEADING_TAGS or self.open_tags["code"] or self.open_tags["pre"]:
            # Ignore keywords: these ids and classes come from heading text or syntax highlighting.
            keywords = set()
        if tag in _BLOCK_TAGS:
            element = self._begin(element, tag, label, keywords, attributes.get("role"))
        is_logo = (
            attributes.get("href") == "/"
            and element.tag == "h1"
            and not element.in_article
        )
        is_hidden = (
            is_hidden
            or is_logo
            or tag in _IGNORED_TAGS
            or bool(keywords)
            and tag not in _BLOCK_TAGS
        )
        in_link = in_link or tag == "a" and "href" in attributes
        self.open.append(_OpenTag(tag, element, is_ignored or is_hidden, in_link))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS:
            while self.open_tags[tag] and self._pop() != tag:
                pass
        elif self.open_tags[tag]:
            self._end_implied({tag})

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_unread:
            self.pieces.append(data)
            if self.open[-1].in_link:
                self.link_length += len(" ".join(data.split()))

    def _begin(
        self,
        parent: Element,
        tag: str,
        label: str,
        keywords: set[str],
        role: str | None,
    ) -> Element:
        is_container = (
            tag not in _PROSE_TAGS or bool(label) and tag in ("section", "td")
        )
        is_article_header = parent.in_article and (
            tag == "header" or keywords == {"header"}
        )
        is_suspect = (
            tag == "form" or bool(keywords) and tag not in ("html", "body", "main")
        )
        element = Element(
            parent,
            tag,
            label,
            box=len(self.elements) if is_container else parent.box,
            is_box=is_container,
            in_article=parent.in_article
            or not {tag, role}.isdisjoint(("article", "main")),
            is_furniture=tag in _BOILERPLATE_TAGS and not is_article_header,
            is_suspect=is_suspect and not is_article_header,
            start=len(self.blocks),
        )
        self.elements.append(element)
        return element

    def _pop(self) -> str:
        tag, element, *_ = self.open.pop()
        element.end = len(self.blocks)
        self.open_tags[tag] -= 1
        return tag

    def _end_implied(self, tags: set[str]) -> None:
        num_to_close = 0
        for depth, (tag, *_) in enumerate(
            self.open[:-_MAX_STACK_SEARCH_DEPTH:-1], start=1
        ):
            if tag in tags:
                num_to_close = depth
            elif tag in _BLOCK_TAGS:
                break
        for _ in range(num_to_close):
            self._pop()

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            punctuation_count = sum(map(text.count, _PUNCTUATION))
            length = max(len(text) - self.link_length, 0)
            self.blocks.append(
                Block(
                    self.open[-1].element,
                    len(self.blocks),
                    text,
                    length,
                    punctuation_count,
                )
            )
        self.pieces, self.link_length = [], 0


def _parse_attributes(attributes: dict) -> tuple[str, set[str], bool]:
    """Return an element's class names without digits, boilerplate keywords and hidden flag."""
    classes, *id_and_role = (
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    tokens = _NAME_TOKEN_PATTERN.findall(
        _STATE_CLASS_PATTERN.sub("", " ".join([classes, *id_and_role]))
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    label = " ".join(_NAME_TOKEN_PATTERN.findall(classes or id_and_role[0]))
    return (
        label,
        _BOILERPLATE_KEYWORDS.intersection(map(str.lower, tokens)),
        bool(is_hidden),
    )
