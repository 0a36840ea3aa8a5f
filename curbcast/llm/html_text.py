"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a root-to-leaf tag path with a lot of text and punctuation in few
containers. Menus, teasers and comments have little text across many containers. The steps are:

1. Aggregate non-link text length and punctuation per path, and normalize by container count.
   Containers enclosing a headline get their own paths, even if others have identical markup.
2. Smooth both ratios over the path tree, so that a heading or list next to high-scoring paragraphs
   inherits their score while a separate container does not. Within the article container, which
   encloses the headline and the top-scoring path, scores do not decay across body-text containers.
3. Combine the two ratios by geometric mean and select the paths close to the page's top score.
4. Refine the selection in document order by adding the headline and lead and filling short gaps.

Based on Wu et al., "Web News Extraction via Path Ratios".
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column

from curbcast.llm.batches import map_texts
from curbcast.llm.html_blocks import Block, Element, Page, parse_page

# Ratio multipliers for smoothing across a container, and for comment-like entries with a byline.
_BOX_DECAY, _ENTRY_WEIGHT = 0.3, 0.1
# Ratio boost inside an article element, and the maximum boost inside the headline's container.
_ARTICLE_BONUS, _HEADLINE_BONUS = 4, 8
# A container with a class or id and less direct text than this is likely a notice, not a paragraph.
_NOTICE_CHARS = 200


def extract_main_text(html: Column | str, threshold: float = 0.8) -> Column:
    """Extract the article text of each full HTML page as space-separated blocks in document order.

    Character references are decoded and whitespace is collapsed. A path is selected if its combined
    ratio is at least ``threshold`` times the page's maximum. Null or boilerplate-only pages return
    an empty string. Malformed markup is parsed leniently, and each row is processed independently.
    """
    if not 0 <= threshold <= 1:
        raise ValueError("the threshold is a share of the best ratio")

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page or "", threshold) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_texts(extract_batch, "string", html)


def extract_article(html: str, threshold: float = 0.8) -> str:
    """Extract the article text from a single page."""
    page = parse_page(html)
    if not page.blocks:
        return ""
    headlines = _find_headlines(page.blocks)
    title = max(headlines, key=headlines.get, default=None)
    element_paths = _build_tag_paths(page, headlines)
    paths = list(dict.fromkeys(element_paths.values()))
    _adjust_path_weights(page, element_paths, paths, title)

    length_ratios = {path: path.ratio(path.length) for path in paths}
    punct_ratios = {path: path.ratio(path.punctuation) for path in paths}
    top_block = max(
        page.blocks,
        key=lambda b: length_ratios[element_paths[b.element]]
        * punct_ratios[element_paths[b.element]],
    )
    article = _find_common_container(page, title or top_block, top_block)
    if article:
        _unblock_article_paths(
            paths, element_paths[article], element_paths[top_block.element]
        )
    length_ratios, punct_ratios = _smooth_path_ratios(
        paths, length_ratios
    ), _smooth_path_ratios(paths, punct_ratios)
    scores = {
        path: math.sqrt(length_ratios[path] * punct_ratios[path])
        for path in paths
        if path.containers
    }
    min_score = threshold * max(scores.values())
    selected = [
        block
        for block in page.blocks
        if scores[element_paths[block.element]] >= min_score
    ]
    return " ".join(
        block.text for block in _refine_block_selection(page.blocks, selected, article)
    )


@dataclass(eq=False, slots=True)
class _Path:
    """A node in the tag-path tree, shared by elements with matching tags. Containers and lists must
    also have matching classes.

    ``length`` and ``punctuation`` are totals over its own blocks. ``passages`` counts content
    blocks and ``labels`` counts name- or date-only blocks, both at any depth. ``upward`` and
    ``downward`` are the fractions of a ratio propagated to and from its parent.
    """

    parent: "_Path | None"
    tag: str
    is_named: bool = False
    upward: float = 1.0
    downward: float = 1.0
    weight: float = 1.0
    elements: int = 0
    length: int = 0
    punctuation: float = 0.0
    passages: int = 0
    labels: int = 0
    in_entry: bool = False
    containers: set[int] = field(default_factory=set)
    children: dict = field(default_factory=dict)

    def ratio(self, total: float) -> float:
        """Return the geometric mean of ``total`` and its per-container mean, times ``weight``."""
        return self.weight * total / math.sqrt(len(self.containers) or 1)


def _find_headlines(blocks: list[Block]) -> dict[Block, int]:
    """Map each of the page's highest-level headings to the punctuation count of its section."""
    top_level = min(
        (block.element.tag for block in blocks if block.is_heading), default=None
    )
    punct_counts, current_heading = Counter(), None
    for block in blocks:
        current_heading = block if block.element.tag == top_level else current_heading
        punct_counts[current_heading] += block.punctuation
    punct_counts.pop(None, None)
    return punct_counts


def _ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _build_tag_paths(page: Page, headlines: dict[Block, int]) -> dict[Element, _Path]:
    """Map each element to its tag path and aggregate block statistics per path."""
    headline_ancestors = set()
    for headline in headlines:
        for element in _ancestors(headline.element.parent):
            if element in headline_ancestors:
                break
            headline_ancestors.add(element)

    element_paths = {page.elements[0]: _Path(None, "", elements=1)}
    for element in page.elements[1:]:
        parent = element_paths[element.parent]
        tag = element.tag
        is_container = element.is_box or tag == "td" and element in headline_ancestors
        label = element.label if is_container or tag in ("ul", "ol") else ""
        key = (
            tag,
            label,
            is_container and element in headline_ancestors,
            element.in_article,
        )
        if key not in parent.children:
            decay = _BOX_DECAY if is_container else 1
            weight = _ARTICLE_BONUS if element.in_article else 1
            parent.children[key] = _Path(parent, tag, bool(label), decay, decay, weight)
        element_paths[element] = parent.children[key]
        element_paths[element].elements += 1

    for block in page.blocks:
        path = element_paths[block.element]
        path.length += block.length
        path.punctuation += block.punctuation + 0.5
        path.containers.add(block.element.box)
        is_label = (block.element.is_box or path.tag == "p") and not block.is_sentence
        path.labels += is_label
        path.passages += not is_label and not block.is_heading
    for path in reversed(dict.fromkeys(element_paths.values())):
        if path.parent:
            path.parent.labels += path.labels
            path.parent.passages += path.passages
    return element_paths


def _adjust_path_weights(
    page: Page,
    element_paths: dict[Element, _Path],
    paths: list[_Path],
    title: Block | None,
) -> None:
    """Downweight repeated containers that each have a name or date, such as comments. Boost the
    container of the title and its first sentence according to its sentence count."""
    for path in paths[1:]:
        is_entry = (
            path.upward < 1 and path.labels >= path.elements >= 2 * path.parent.elements
        )
        path.in_entry = path.parent.in_entry or is_entry and bool(path.children)
        path.weight *= _ENTRY_WEIGHT if path.in_entry else 1
    sentences = [
        b for b in page.blocks if title and b.place > title.place and b.is_sentence
    ]
    if sentences and (container := _find_common_container(page, title, sentences[0])):
        bonus = min(sum(map(container.holds, sentences)), _HEADLINE_BONUS)
        for path in {
            element_paths[block.element]
            for block in page.blocks
            if container.holds(block)
        }:
            path.weight *= bonus


def _find_common_container(page: Page, first: Block, second: Block) -> Element | None:
    """Return the article, or else the smallest container, around both blocks; None if page-wide."""
    common_ancestors = [
        elem for elem in _ancestors(first.element) if elem.holds(second)
    ]
    articles = (elem for elem in common_ancestors if elem.tag == "article")
    container = next(articles, None) or next(
        elem for elem in common_ancestors if elem.is_box or elem.tag == "td"
    )
    spans_all_blocks = (container.start, container.end) == (0, page.elements[0].end)
    is_page = (
        container.tag in ("", "html", "body")
        or spans_all_blocks
        and page.has_menu
        and not container.in_article
    )
    return None if is_page else container


def _unblock_article_paths(
    paths: list[_Path], article_path: _Path, top_path: _Path
) -> None:
    """Disable upward decay within the article, and downward decay into its body-text containers."""
    subtree = {article_path}
    for path in paths:
        if path.parent in subtree and not path.in_entry and path.tag != "article":
            subtree.add(path)
            path.upward = 1
            is_short = path.length < _NOTICE_CHARS * path.elements
            is_notice = (
                path.is_named
                and not path.children
                and is_short
                and path.tag != top_path.tag
            )
            if path.passages > path.labels and not is_notice:
                path.downward = 1


def _smooth_path_ratios(
    paths: list[_Path], ratios: dict[_Path, float]
) -> dict[_Path, float]:
    """Assign each path the maximum ratio over all paths, decayed by every container in between.

    A repeated text-only container is treated as a paragraph and propagates upward without decay.
    """
    smoothed = dict(ratios)
    for path in paths[:0:-1]:
        is_paragraph = not path.children and path.elements > 2 * path.parent.elements
        decay = 1 if is_paragraph else path.upward
        smoothed[path.parent] = max(smoothed[path.parent], decay * smoothed[path])
    for path in paths[1:]:
        smoothed[path] = max(smoothed[path], path.downward * smoothed[path.parent])
    return smoothed


def _refine_block_selection(
    blocks: list[Block], selected: list[Block], article: Element | None
) -> list[Block]:
    """Add the headline, the lead and prose between selected blocks, and drop trailing links."""
    while (
        len(selected) > 1 and selected[-1].is_link and selected[-1].element.tag == "p"
    ):
        selected.pop()
    body_start = next(
        (block for block in selected if not block.is_heading), selected[0]
    ).place
    preceding = [block for block in blocks if block.place < body_start]
    article_blocks = [block for block in blocks if article and article.holds(block)]
    headline_blocks = (
        [block for block in preceding if block.element.tag == "h1"][-1:]
        or [
            block
            for block in article_blocks[:1]
            if block.place < body_start and block.element.in_article
        ]
        or [block for block in preceding[-1:] if block.is_heading]
    )
    refined = {*headline_blocks, *selected}
    selection_start = min(block.place for block in refined)
    for block in article_blocks:
        is_lead = block.place < body_start and block.is_sentence
        if selection_start < block.place < selected[-1].place and (
            is_lead or not block.element.is_box
        ):
            refined.add(block)
    return [block for block in blocks if block in refined]
