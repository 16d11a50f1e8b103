"""Main text extraction using tag-path ratios (based on Wu et al., "Web News Extraction via Path Ratios", 2013).

The paragraphs of an article share one tag path from the root. They have more text and punctuation per node than menu
items, and more per container than teasers or comments, which each have their own container.

1. *Aggregate* text length and punctuation per root-to-leaf path, as per-node and per-container ratios.
2. *Smooth* the ratios over the path tree, so that a heading or list inherits those of its article.
3. *Combine* the ratios into one score per path.
4. *Threshold*: keep the text of every path that scores close to the best.

Each page is processed independently, so there is no shuffle and no skew from large sites.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame

from feedwright.llm.batches import map_slices
from feedwright.llm.columns import long_id, text_or_empty
from feedwright.llm.html_blocks import FLOW_TAGS, TextBlock, Element, Page, parse_page

DEFAULT_SCORE_THRESHOLD = 0.4
# Blocks above this link density are dropped. Paragraphs may cite many links, and a headline may itself be a link.
MAX_LINK_DENSITY_BY_TAG = {"p": 0.9, "h1": 1.0, None: 0.5}
# A container is cluttered if at least 1/3 of its blocks have a link density above 1/4, as is typical of bylines and ads.
CLUTTER_LINK_SHARE = 1 / 4
CLUTTER_BLOCK_SHARE = 1 / 3
# Decay factors applied when smoothing propagates ratios out of and into a container.
OUTWARD_SHARE, INWARD_SHARE = 0.25, 0.6
# Weights for paths in repeated cluttered containers, far from the headline, and outside the headline's <article>.
LISTED_WEIGHT = 0.25
REMOTE_WEIGHT = 0.25
OUTSIDE_ARTICLE_WEIGHT = 0.05
HEADLINE_WEIGHT = 8

_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？،؟।]")

Ratios = tuple[float, ...]


@dataclass(eq=False)
class _Path:
    """A tag path from the root, with totals for its own text blocks and block counts for its whole subtree."""

    tag: str
    parent: "_Path | None"
    has_headline: bool
    elements: int = 0
    nodes: int = 0
    chars: int = 0
    punctuation: int = 0
    containers: set[Element] = field(default_factory=set)
    blocks_below: int = 0
    linked_below: int = 0

    def ratios(self) -> Ratios:
        totals = (self.chars, 1 + self.punctuation) if self.nodes else (0, 0)
        return tuple(
            total / max(count, 1)
            for total in totals
            for count in (self.nodes, len(self.containers))
        )

    def is_article(self) -> bool:
        return self.tag == "article" and self.has_headline and self.blocks_below > 1

    def is_cluttered(self) -> bool:
        is_non_headline_container = self.tag not in FLOW_TAGS and not self.has_headline
        return (
            is_non_headline_container
            and self.linked_below >= CLUTTER_BLOCK_SHARE * self.blocks_below
        )

    def is_running_text(self) -> bool:
        """Return True for flow elements (paragraphs, lists, etc.) and repeated containers that each wrap one block."""
        return self.tag in FLOW_TAGS or 1 < self.blocks_below <= self.elements


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, and the ``text`` that ``extract_page_text`` finds in its ``html``.

    Null or empty HTML, or a page without content, produces an empty string. Long or deeply nested pages are parsed in
    full, in linear time. All paths that tie for the best score are kept. Every input row produces one output row,
    including duplicate rows and rows with a null or duplicate ``page_id``. Other columns are ignored; empty input
    produces empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["page_id"],
            batch["url"],
            [extract_page_text(html, threshold) for html in batch["html"].to_pylist()],
        ]

    input_df = pages.select(long_id("page_id"), "url", text_or_empty("html"))
    return map_slices(
        input_df, extract_batch, "page_id long, url string, text string", column="html"
    )


def extract_page_text(html: str, threshold: float = DEFAULT_SCORE_THRESHOLD) -> str:
    """Return the blocks whose path scores at least ``threshold`` times the best, in order and separated by blank lines.

    Link text and anything the page marks as boilerplate, such as ``<nav>`` or ``class="comments"``, are not scored.
    """
    page = parse_page(html)
    headline_elements = _find_headlines_and_ancestors(page)
    paths, text_path_pairs = _aggregate_by_path(
        Page(page.elements, _filter_boilerplate(page, headline_elements)),
        headline_elements,
    )
    scores = _combine_ratios(_smooth_ratios(_compute_weighted_ratios(paths)))
    min_score = threshold * max(scores.values())
    headline_weight = {
        path: HEADLINE_WEIGHT
        for path in paths
        if path.has_headline and path.tag in FLOW_TAGS
    }
    return "\n\n".join(
        text
        for text, path in text_path_pairs
        if scores[path] * headline_weight.get(path, 1) >= min_score
    )


def _find_headlines_and_ancestors(page: Page) -> set[Element]:
    """Return the ``h1`` elements, or the first ``h2`` if there are none, together with their ancestors."""
    h1_elements, h2_elements = (
        [block.element for block in page.blocks if block.element.tag == tag]
        for tag in ("h1", "h2")
    )
    headline_elements = set()
    for element in h1_elements or h2_elements[:1]:
        while element and element not in headline_elements:
            headline_elements.add(element)
            element = element.parent
    return headline_elements


def _filter_boilerplate(page: Page, headline_elements: set[Element]) -> list[TextBlock]:
    """Drop blocks inside boilerplate elements, exempting page wrappers that hold the headline and most of the text."""
    body_blocks = (block for block in page.blocks if block.element.tag != "h1")
    char_counts = _sum_by_subtree(
        page,
        (
            (block.element, len(block.text) - block.linked_chars)
            for block in body_blocks
        ),
    )
    boilerplate = set()
    for element in page.elements:
        wraps_page = (
            element.tag != "header"
            and element in headline_elements
            and 2 * char_counts[element] > char_counts[page.elements[0]]
        )
        if element.parent in boilerplate or element.is_furniture and not wraps_page:
            boilerplate.add(element)
    return [block for block in page.blocks if block.element not in boilerplate]


def _sum_by_subtree(page: Page, values: Iterable[tuple[Element, int]]) -> Counter:
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements):
        totals[element.parent] += totals[element]
    return totals


def _aggregate_by_path(
    page: Page, headline_elements: set[Element]
) -> tuple[list[_Path], list[tuple[str, _Path]]]:
    """Return all paths, parents first, and a ``(text, path)`` pair for every block within the link density limit.

    A block's container is the nearest one that also holds other blocks. Containers with the same tag share a path
    unless they differ in class, id, table column, or whether they contain the headline.
    """
    block_counts = _sum_by_subtree(page, ((block.element, 1) for block in page.blocks))
    link_heavy_counts = _sum_by_subtree(
        page,
        (
            (block.element, block.link_share > CLUTTER_LINK_SHARE)
            for block in page.blocks
        ),
    )
    paths_by_key = {}
    path_of = {}
    container_of = {}
    column_counts = Counter()
    for element in page.elements:
        column_counts[element.parent] += element.tag == "td"
        if element.parent and not block_counts[element]:
            continue
        parent = path_of.get(element.parent)
        has_headline = element in headline_elements
        signature = (
            ()
            if element.tag in FLOW_TAGS or element.tag == "section"
            else (element.names, column_counts[element.parent])
        )
        key = parent, element.tag, has_headline, signature
        path = path_of[element] = paths_by_key.get(key) or paths_by_key.setdefault(
            key, _Path(element.tag, parent, has_headline)
        )
        path.elements += 1
        path.blocks_below += block_counts[element]
        path.linked_below += link_heavy_counts[element]
        is_container = element.tag not in FLOW_TAGS and block_counts[element] > 1
        container_of[element] = (
            element if is_container else container_of.get(element.parent, element)
        )

    text_path_pairs = []
    for block in page.blocks:
        if block.link_share <= MAX_LINK_DENSITY_BY_TAG.get(
            block.element.tag, MAX_LINK_DENSITY_BY_TAG[None]
        ):
            path = path_of[block.element]
            path.nodes += 1
            path.chars += max(len(block.text) - block.linked_chars, 1)
            path.punctuation += len(_PUNCTUATION.findall(block.text))
            path.containers.add(container_of[block.element])
            text_path_pairs.append((block.text, path))
    return list(paths_by_key.values()), text_path_pairs


def _compute_weighted_ratios(paths: list[_Path]) -> dict[_Path, Ratios]:
    """Return each path's ratios, down-weighted inside repeated cluttered containers and outside the article."""
    cluttered_paths = _select_subtrees(
        paths, lambda path: path.elements > 1 and path.is_cluttered()
    )
    ratios = {
        path: _scale_ratios(
            path.ratios(), LISTED_WEIGHT if path in cluttered_paths else 1
        )
        for path in paths
    }
    article_paths, outside_weight = (
        _select_subtrees(paths, _Path.is_article),
        OUTSIDE_ARTICLE_WEIGHT,
    )
    if not article_paths:
        article_container = _find_article_container(_combine_ratios(ratios))
        article_paths, outside_weight = (
            _select_subtrees(paths, lambda path: path is article_container),
            REMOTE_WEIGHT,
        )
    return {
        path: values if path in article_paths else _scale_ratios(values, outside_weight)
        for path, values in ratios.items()
    }


def _find_article_container(scores: dict[_Path, float]) -> _Path:
    """Return the innermost container with the headline and text scoring at least half the best, or else the root."""
    subtree_max = {
        path: 0 if path.has_headline and path.tag in FLOW_TAGS else score
        for path, score in scores.items()
    }
    root, *descendants = scores
    for path in reversed(descendants):
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
    candidates = (
        path
        for path in reversed(descendants)
        if path.has_headline and 2 * subtree_max[path] >= subtree_max[root]
    )
    return next(candidates, root)


def _smooth_ratios(ratios: dict[_Path, Ratios]) -> dict[_Path, Ratios]:
    """Propagate higher ratios to neighbouring paths.

    Ratios propagate up the path tree and then down it. Outside an article element they decay at every container
    boundary, and they never propagate down into a cluttered container.
    """
    smoothed = dict(ratios)
    article_paths = _select_subtrees(ratios, _Path.is_article)

    def propagate(source: _Path, target: _Path, factor: float) -> None:
        smoothed[target] = tuple(
            map(max, smoothed[target], _scale_ratios(smoothed[source], factor))
        )

    _, *descendants = ratios
    for path in reversed(descendants):
        propagate(
            path,
            path.parent,
            (
                1
                if path.is_running_text() or path.parent in article_paths
                else OUTWARD_SHARE
            ),
        )
    for path in descendants:
        if not path.is_cluttered():
            inward_factor = INWARD_SHARE if path.parent.parent else OUTWARD_SHARE
            propagate(
                path.parent,
                path,
                (
                    1
                    if path.tag in FLOW_TAGS or path.parent in article_paths
                    else inward_factor
                ),
            )
    return smoothed


def _combine_ratios(ratios: dict[_Path, Ratios]) -> dict[_Path, float]:
    """Score each path as the geometric mean of its ratios."""
    return {path: prod(values) ** (1 / len(values)) for path, values in ratios.items()}


def _scale_ratios(ratios: Ratios, factor: float) -> Ratios:
    return ratios if factor == 1 else tuple(factor * ratio for ratio in ratios)


def _select_subtrees(
    paths: Iterable[_Path], predicate: Callable[[_Path], bool]
) -> set[_Path]:
    selected = set()
    for path in paths:
        if path.parent in selected or predicate(path):
            selected.add(path)
    return selected
