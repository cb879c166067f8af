"""Extract the main text of an HTML page using a minimum graph cut.

Each text block is a node. Its source capacity is the classifier's cost of labelling it boilerplate, and its
sink capacity is the cost of labelling it content. Edges between blocks that are consecutive, or close in the
DOM tree, penalise differing labels. Maximum flow gives the minimum-cost labelling, in which short or
low-confidence blocks take the label of their neighbours.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, pmod, xxhash64

from jobtrail.llm.batches import Batches, map_batches, split_batches
from jobtrail.llm.columns import PassthroughColumns, or_empty
from jobtrail.llm.html_blocks import (
    ARTICLE,
    ARTICLE_TAGS,
    FURNITURE,
    HEADINGS,
    Block,
    Element,
    Page,
    read_page,
)
from jobtrail.llm.min_cut import find_source_side

# Block features and their weights before training, as contributions to the log-odds of being content.
PRIOR_WEIGHTS = {
    "bias": -3.5,
    "log_words": 0.4,
    "link_density": -7.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_headline": 4.0,
    "in_core": 4.5,
    "is_copyright": -4.0,
}

# Log-odds adjustments from page markup: inside the article, outside it, and inside boilerplate elements.
IN_ARTICLE = 3.0
BESIDE_ARTICLE = -4.0
IN_FURNITURE = -16.0

# Penalties for differing labels on consecutive blocks, and on non-consecutive blocks in the same container.
ADJACENCY, PROXIMITY = 1.5, 0.75
MAX_TREE_DISTANCE = 8

# Core selection: score multipliers for marked articles and the headline container, and the minimum number of
# characters that container must hold in addition to the headline.
MARKED_BONUS, STORY_BONUS, STORY_CHARS = 4, 8, 100

# Costs are scaled by this factor and rounded to integers so that the flow computation is exact.
CAPACITY_SCALE = 1000

# Tags that hold text directly or only group it, and so cannot be article containers.
_TEXT_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)

# Matches comment section headings in English, German, Spanish and French.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user |leave a )?(?:comments?|repl(?:y|ies)|kommentare?|comentarios?|commentaires?)"
    r"(?: \(\d+\))?:?",
    re.IGNORECASE,
)


def _find_comment_sections(page: Page) -> set[Element]:
    """Return the elements that start with a heading such as '3 Comments'."""
    sections, visited = set(), set()
    for block in page.blocks:
        element = block.element
        is_comments_heading = element.tag in HEADINGS and _COMMENTS_HEADING.fullmatch(
            block.text
        )
        while element.parent and element not in visited:
            visited.add(element)
            is_section = (
                element.tag not in HEADINGS and element.chars < page.elements[0].chars
            )
            if is_comments_heading and is_section and not element.has_headline:
                sections.add(element)
            element = element.parent
    return sections


def _around_title(page: Page) -> set[Element]:
    """Return the h1 elements whose text is a prefix of the page title, along with their ancestors."""
    ancestors = set()
    for block in page.blocks:
        element = block.element
        if element.tag == "h1" and page.title.startswith(block.text):
            while element and element not in ancestors:
                ancestors.add(element)
                element = element.parent
    return ancestors


def _find_headline_container(page: Page, blocks: list[Block]) -> Element | None:
    """Return the smallest element containing the headline and at least `STORY_CHARS` more characters.

    Return None if there is no headline or the element spans the whole page.
    """
    headlines = [
        block
        for block in blocks
        if block.element.tag == "h1" and block.link_density < 1
    ]
    if not headlines:
        return None
    headline = max(
        headlines,
        key=lambda block: (page.title.startswith(block.text), len(block.text)),
    )
    container = headline.element
    while container.parent and container.chars < len(headline.text) + STORY_CHARS:
        container = container.parent
    return container if container.chars < page.elements[0].chars else None


class _Layout:
    """The enclosing container, boilerplate element and article of each element, plus the page's core.

    The core is the container or marked article with the most prose, together with any siblings that continue it.
    """

    def __init__(self, page: Page):
        root = page.elements[0]
        self._page_chars = root.chars
        self._comments = _find_comment_sections(page)
        self._around_title = _around_title(page)
        self.container: dict[Element, Element] = {root: root}
        self.furniture: dict[Element, Element | None] = {root: None}
        self.article: dict[Element, Element | None] = {root: None}
        for element in page.elements[1:]:
            self._inherit(element)
        blocks = [
            block
            for block in page.blocks
            if not (block.is_furniture or self.furniture[block.element])
        ]
        core = self._core_of(page, blocks)
        self.is_marked = self.article[core] is core
        self.core = {core} | self._other_parts(core, blocks)
        for element in page.elements:
            if element.parent in self.core:
                self.core.add(element)

    def _wraps_article(self, element: Element) -> bool:
        """Check whether an element marked as boilerplate wraps the article, e.g. a form or class 'sidebar-layout'."""
        if element.has_main or element.tag == "header":
            return element.has_main
        has_most_text = 2 * element.chars > self._page_chars
        if element.has_article and (
            element in self._around_title or (element.tag == "form" and has_most_text)
        ):
            return True
        return element.has_headline and has_most_text

    def _inherit(self, element: Element) -> None:
        parent = element.parent
        outer_article = self.article[element.parent]
        is_boilerplate = (
            element.role == FURNITURE or element in self._comments
        ) and not self._wraps_article(element)
        is_article = element.role == ARTICLE or element.tag in ARTICLE_TAGS
        self.container[element] = (
            self.container[parent] if element.tag in _TEXT_TAGS else element
        )
        self.furniture[element] = self.furniture[parent] or (
            element if is_boilerplate else None
        )
        self.article[element] = (
            element
            if is_article and not (outer_article and outer_article.tag == "article")
            else outer_article
        )

    def _is_like(self, candidate: Element, core: Element) -> bool:
        """Check whether an element is a sibling that could continue the core. Articles and table cells never are."""
        if (candidate.parent, candidate.tag, candidate.role) != (
            core.parent,
            core.tag,
            core.role,
        ):
            return False
        if core.tag not in ("div", "section") or (
            candidate.has_headline and core.has_headline
        ):
            return False
        if core.role == ARTICLE and not core.has_headline:
            return True
        is_fragment = core.tag == "section" or (
            not core.has_headline and core.parent.chars < self._page_chars
        )
        return is_fragment and candidate.attributes == core.attributes

    def _other_parts(self, core: Element, blocks: list[Block]) -> set[Element]:
        """Return matching siblings of the core with prose and no link-only blocks, e.g. when ads split an article."""
        is_prose: dict[Element, bool] = {}
        for block in blocks:
            container = self.container[block.element]
            candidate = self.article[container] if self.is_marked else container
            if candidate and self._is_like(candidate, core):
                is_prose[candidate] = (
                    is_prose.get(candidate, True) and block.link_density < 1
                )
        return {candidate for candidate, keep in is_prose.items() if keep}

    def _core_of(self, page: Page, blocks: list[Block]) -> Element:
        """Select the core element, boosting the headline container so it can outrank longer comment sections."""
        root = page.elements[0]
        scores: dict[Element, float] = defaultdict(float)
        for block in blocks:
            container = self.container[block.element]
            weight = len(block.text) * (1 - block.link_density)
            if article := self.article[container]:
                scores[article] += MARKED_BONUS * weight
            else:
                scores[container] += weight
                scores[container.parent or root] += weight / 2
        if (headline_container := _find_headline_container(page, blocks)) in scores:
            scores[headline_container] *= STORY_BONUS
        return max(
            scores,
            key=lambda elem: (
                elem.has_headline and elem.tag == "article",
                scores[elem],
            ),
            default=root,
        )

    def is_headline(self, block: Block, title: str) -> bool:
        """Check whether a block is the article headline. Any heading level counts inside the article's own header."""
        element = block.element
        boilerplate = self.furniture[block.element]
        if element.tag == "h1":
            return element in self.core or title.startswith(block.text)
        return (
            element.tag in HEADINGS
            and boilerplate in self.core
            and boilerplate.tag == "header"
        )

    def markup_odds(self, block: Block, is_headline: bool) -> float:
        """Return the log-odds that a block is content, based on markup alone."""
        boilerplate = self.furniture[block.element]
        # Don't penalise a headline inside the article's own header.
        if block.is_furniture or (
            boilerplate
            and not (is_headline and boilerplate in self.core and self.is_marked)
        ):
            return IN_FURNITURE
        if not self.is_marked:
            return 0.0
        return (
            IN_ARTICLE
            if block.element in self.core
            else 0.0 if is_headline else BESIDE_ARTICLE
        )


def _extract_block_features(
    page: Page, layout: _Layout
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's features, in `PRIOR_WEIGHTS` order, and its markup log-odds."""
    features, markup_log_odds = [], []
    for block in page.blocks:
        text = block.text
        tag = block.element.tag
        in_core = block.element in layout.core
        is_headline = layout.is_headline(block, page.title)
        log_words = log2(text.count(" ") + 1)
        ends_sentence = text[-1] in '.!?。"”'
        is_copyright = text[0] == "©"
        features.append(
            (
                1,
                log_words,
                block.link_density,
                ends_sentence,
                tag == "p",
                is_headline,
                in_core,
                is_copyright,
            )
        )
        markup_log_odds.append(layout.markup_odds(block, is_headline))
    return np.array(features, float).reshape(-1, len(PRIOR_WEIGHTS)), np.array(
        markup_log_odds
    )


def _tree_distance(a: Element, b: Element) -> int:
    """Return the path length between two elements in the DOM tree, capped at `MAX_TREE_DISTANCE`."""
    distance = 0
    while a is not b and distance < MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance


def _smoothness_edges(page: Page, layout: _Layout) -> Iterator[tuple[int, int, int]]:
    containers = [layout.container[block.element] for block in page.blocks]
    last_index: dict[Element, int] = {}
    for index, container in enumerate(containers):
        if index:
            yield index - 1, index, round(
                CAPACITY_SCALE
                * ADJACENCY
                / (1 + _tree_distance(containers[index - 1], container))
            )
        if last_index.get(container, index) < index - 1:
            yield last_index[container], index, round(CAPACITY_SCALE * PROXIMITY)
        last_index[container] = index


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression classifier over the features in `PRIOR_WEIGHTS`."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    def main_text(self, html: str) -> str:
        """Return the text of a page's content blocks, one block per line."""
        page = read_page(html)
        layout = _Layout(page)
        features, markup_log_odds = _extract_block_features(page, layout)
        # The two label costs, -log(1 - p) and -log(p), differ by the log-odds.
        net_capacities = (
            np.rint(CAPACITY_SCALE * (features @ self.weights + markup_log_odds))
            .astype(int)
            .tolist()
        )
        is_content = find_source_side(net_capacities, _smoothness_edges(page, layout))
        return "\n".join(
            block.text for block, keep in zip(page.blocks, is_content) if keep
        )


def _extract_training_examples(batches: Batches) -> Batches:
    for batch in batches:
        for page in map(read_page, batch["html"].to_pylist()):
            if (layout := _Layout(page)).is_marked:
                features, markup_log_odds = _extract_block_features(page, layout)
                yield pa.record_batch(
                    {"features": features.tolist(), "is_content": markup_log_odds >= 0}
                )


def _valid_utf8_html(column: str) -> Column:
    return make_valid_utf8(or_empty(column)).alias("html")


def fit_classifier(
    pages: DataFrame,
    sample_pages: int = 1000,
    max_blocks: int = 100_000,
    max_total_weight: float = 20,
    html_column: str = "html",
) -> BlockClassifier:
    """Train a block classifier on pages with article markup, for use on pages without it.

    About `sample_pages` pages are sampled by hash, and at most `max_blocks` of their blocks are used for training.
    Labels derived from markup are noisy, so their combined weight against `PRIOR_WEIGHTS` is capped at that of
    `max_total_weight` clean examples. If no sampled page has article markup, the prior weights are used unchanged.
    """
    sample_df = pages.select(_valid_utf8_html(html_column)).filter(
        pmod(xxhash64("html"), lit(pages.count() or 1)) < sample_pages
    )
    blocks_df = map_batches(
        sample_df,
        _extract_training_examples,
        "features array<double>, is_content boolean",
    )
    examples = (
        blocks_df.orderBy(xxhash64("features"), "is_content")
        .limit(max_blocks)
        .collect()
    )
    x = np.array([example.features for example in examples]).reshape(
        -1, len(PRIOR_WEIGHTS)
    )
    y = np.array([example.is_content for example in examples], float)
    sample_weight = max_total_weight / max(len(examples), max_total_weight)
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    # Using a fixed bound on the Hessian guarantees that every Newton step improves the objective.
    inv_hessian = np.linalg.inv(sample_weight * x.T @ x / 4 + np.eye(len(prior)))
    for _ in range(200):
        weights = weights + inv_hessian @ (
            sample_weight * x.T @ (y - 1 / (1 + np.exp(-x @ weights)))
            - (weights - prior)
        )
    return BlockClassifier(tuple(weights.tolist()))


def _extract_text_batches(batches: Batches, classifier: BlockClassifier) -> Batches:
    for batch in split_batches(batches, "html"):
        texts = pa.array(
            map(classifier.main_text, batch["html"].to_pylist()), pa.string()
        )
        yield batch.drop_columns("html").append_column("text", texts)


def extract_text(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    html_column: str = "html",
) -> DataFrame:
    """Replace the HTML column, and any existing `text` column, with the extracted main `text`. Does not shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines in document order; a line break also ends a block. Null pages and pages without content yield ''.
    Pages are parsed in full regardless of size or depth, and malformed markup is tolerated. Rows are processed
    independently, and other columns pass through. Empty input returns an empty DataFrame.
    """
    passthrough = PassthroughColumns(pages)
    other_columns = passthrough.seats_except(html_column, "text")
    input_df = passthrough.rows.select(
        *other_columns, _valid_utf8_html(passthrough.seat(html_column))
    )
    schema = input_df.withColumnRenamed("html", "text").schema
    return map_batches(
        input_df, partial(_extract_text_batches, classifier=classifier), schema
    ).toDF(*other_columns.values(), "text")
