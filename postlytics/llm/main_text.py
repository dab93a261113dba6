"""Extract the main text of web pages from the article slots of their host's template.

The template and its slot statistics are aggregated over all distinct pages of a host, then joined back to the
pages. Even a skewed host with a third of all pages is therefore distributed across the cluster, and the output does
not depend on partitioning. Each page is parsed twice: once for its outline, and once to extract the selected text.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, xxhash64

from postlytics.llm.batches import Batches, map_batches
from postlytics.llm.columns import extract_host
from postlytics.llm.host_templates import Layout, infer_layouts
from postlytics.llm.html_tokens import OPEN, PARAGRAPH_TAGS, Role, Token, tokenize
from postlytics.llm.page_outlines import (
    ROOT_ID,
    split_into_cohorts,
    sha256_digest,
    distinct_outlines,
    with_token_entries,
)
from postlytics.llm.page_template import Slot, Template
from postlytics.plans.scratch import materialize_and_clean_up, materialize

_MAX_LINK_DENSITY = 0.6
# Score multiplier for each cue that an element holds the main text: being inside an article, or having the headline.
_CUE_WEIGHT = 5
_TEMPLATE_TEXT_WEIGHT = 0.05


class Block(NamedTuple):
    """A text block at token index ``at``, with total and link character counts. ``fixed`` marks template text."""

    at: int
    role: Role
    size: int
    linked: int
    slot: Slot
    fixed: bool

    @property
    def container(self) -> Role:
        """The element that contains this block as a paragraph."""
        return self.role.parent if self.role.tag in PARAGRAPH_TAGS else self.role


def _subtree_elements(elements: Sequence[Role], roots: set[Role]) -> set[Role]:
    """Return ``roots`` and their descendants among ``elements``, which must be in document order."""
    subtree = set(roots)
    for role in elements:
        if role.parent in subtree:
            subtree.add(role)
    return subtree


def _distinct_elements(tokens: Sequence[Token]) -> list[Role]:
    return list(dict.fromkeys(role for role, value in tokens if value == OPEN))


def _extract_blocks(
    tokens: list[Token],
    template: Template,
    text_sizes: Sequence[int],
    link_sizes: Sequence[int],
) -> list[Block]:
    """Return the page's text blocks, excluding those whose markup identifies them as boilerplate."""
    texts = zip(template.texts(tokens), text_sizes, link_sizes)
    blocks = [
        Block(idx, tokens[idx][0], size, link_size, slot, is_template)
        for (idx, slot, is_template), size, link_size in texts
    ]
    elements = _distinct_elements(tokens)
    sizes = Counter()
    for block in blocks:
        sizes[block.role] += block.size - block.linked
    total_size = sizes.total()
    for role in reversed(elements):
        sizes[role.parent] += sizes[role]
    # A form, or an element named "with-sidebar", is not boilerplate if it wraps the article and most of the page.
    boilerplate = {
        role for role in elements if role.furniture and role.tag not in ("html", "body")
    }
    role = next(
        (
            role
            for tag in ("main", "h1", "article")
            for role in elements
            if role.tag == tag
        ),
        None,
    )
    while role is not None:
        if 2 * sizes[role] > total_size and role.tag not in (
            "header",
            "nav",
            "footer",
            "aside",
        ):
            boilerplate.discard(role)
        role = role.parent
    excluded = _subtree_elements(elements, boilerplate)

    def is_headline(role: Role) -> bool:
        return (
            role.tag == "h1"
            and role.article is not None
            and role.article not in excluded
            and not role.furniture
        )

    return [
        block
        for block in blocks
        if block.role not in excluded or is_headline(block.role)
    ]


def _tally(tokens: Sequence[Token], pages: Sequence[list[Block]]) -> Counter:
    """Aggregate counts for pages that share these tags, keyed by measure and by slot or element."""
    counts = Counter()
    for role, value in tokens:
        if value == OPEN:
            counts["openings", role] += len(pages)
            counts["children", role.parent] += len(pages)
    for blocks in pages:
        for block in blocks:
            counts["chars", block.slot] += block.size
            counts["linked", block.slot] += block.linked
            counts["fixed" if block.fixed else "varying", block.container] += (
                block.size - block.linked
            )
            counts["all fixed" if block.fixed else "all varying", None] += (
                block.size - block.linked
            )
            if block.fixed and block.role.tag == "h1":
                counts["fixed headlines", block.role.article] += 1
    return counts


class _SlotStatistics:
    """Content statistics for a template's slots and elements, aggregated over all pages of the host."""

    def __init__(self, counts: Counter):
        self._tally = counts
        self._all_copies = (
            counts["all varying", None]
            < _TEMPLATE_TEXT_WEIGHT * counts["all fixed", None]
        )

    def is_content(self, block: Block) -> bool:
        """Reject link-dense slots as navigation, and template text unless it is an article duplicated on all pages."""
        counts, article = self._tally, block.role.article
        if (
            counts["linked", block.slot]
            > _MAX_LINK_DENSITY * counts["chars", block.slot]
            and block.role.tag != "h1"
        ):
            return False
        is_duplicated = (
            counts["fixed headlines", article] > 0
            or counts["fixed", article] > counts["varying", article]
        )
        return (
            not block.fixed or self._all_copies or article is not None and is_duplicated
        )

    def prose_in(self, container: Role) -> float:
        """Return the element's mean text length per occurrence, so many comments do not outweigh one article."""
        counts = self._tally
        weighted_chars = (
            counts["varying", container]
            + _TEMPLATE_TEXT_WEIGHT * counts["fixed", container]
        )
        return weighted_chars / max(
            1,
            counts[
                "openings",
                container if counts["children", container] else container.parent,
            ],
        )


def _select_article_tokens(
    blocks: list[Block], elements: Sequence[Role], statistics: _SlotStatistics
) -> list[int]:
    """Return the text token indices of the top-scoring container or its enclosing article, headline first."""
    blocks = [block for block in blocks if statistics.is_content(block)]
    if not blocks:
        return []
    headline_containers = {
        block.role.article or block.container
        for block in blocks
        if block.role.tag == "h1"
    }

    def score_container(container: Role) -> float:
        has_headline = not headline_containers.isdisjoint(
            (container, container.parent, container.article)
        )
        return statistics.prose_in(container) * _CUE_WEIGHT ** (
            (container.article is not None) + has_headline
        )

    body = max(dict.fromkeys(block.container for block in blocks), key=score_container)
    while body.tag in ("ul", "ol", "dl", "blockquote") and body.parent.tag not in (
        "",
        "html",
        "body",
    ):
        body = body.parent
    article_elements = _subtree_elements(elements, {body.article or body})
    start_idx = next(
        idx for idx, block in enumerate(blocks) if block.role in article_elements
    )
    lead_blocks = []
    if blocks[start_idx].role.tag != "h1":
        headline_idx = next(
            (idx for idx in reversed(range(start_idx)) if blocks[idx].role.tag == "h1"),
            start_idx,
        )
        lead_blocks = [
            block
            for block in blocks[headline_idx:start_idx]
            if block.container is blocks[headline_idx].container
        ]
    return [
        block.at
        for block in lead_blocks
        + [block for block in blocks if block.role in article_elements]
    ]


def _join_text(tokens: Sequence[Token], chosen: Sequence[int]) -> str:
    return "\n\n".join(tokens[idx][1] for idx in chosen)


def extract_host_main_texts(htmls: Sequence[str], min_pages: int) -> list[str]:
    """Extract the main text of each page from a single host. Duplicate pages are counted once."""
    root, counts = Role(), Counter()
    pages = {html: tokenize(html, root) for html in dict.fromkeys(htmls)}
    template = Template.deduce([page.tokens for page in pages.values()], min_pages)
    blocks = {
        html: _extract_blocks(page.tokens, template, *page.text_sizes())
        for html, page in pages.items()
    }
    for html, page in pages.items():
        counts.update(_tally(page.tokens, [blocks[html]]))
    statistics = _SlotStatistics(counts)
    chosen = {
        html: _select_article_tokens(
            blocks[html], _distinct_elements(page.tokens), statistics
        )
        for html, page in pages.items()
    }
    return [_join_text(pages[html].tokens, chosen[html]) for html in htmls]


def _group_by_layout(
    batch: pa.RecordBatch,
) -> Iterator[tuple[Mapping, Layout, dict[bytes, list[Block]]]]:
    """For each layout in the batch, yield a representative row, the layout, and its blocks keyed by page."""
    indices_by_layout = defaultdict(list)
    pages = batch.select(["page", "sizes", "linked"]).to_pylist()
    for idx, key in enumerate(batch["layout"].to_pylist()):
        indices_by_layout[key].append(idx)
    for indices in indices_by_layout.values():
        (row,) = batch.slice(indices[0], 1).to_pylist()
        layout, blocks_by_page = Layout(row), {}
        for page in (pages[idx] for idx in indices):
            blocks_by_page[page["page"]] = _extract_blocks(
                layout.tokens, layout.template, page["sizes"], page["linked"]
            )
        yield row, layout, blocks_by_page


def _tally_ids(layout: Layout) -> dict[Slot | Role, int]:
    """Map each slot and element of a layout to the token id used as its aggregation key."""
    element_ids = {
        role: token_id
        for (role, value), token_id in layout.ids.items()
        if value == OPEN
    }
    return layout.ids | element_ids | {None: ROOT_ID, layout.root: ROOT_ID}


def _tally_pages(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        totals = Counter()
        for row, layout, blocks_by_page in _group_by_layout(batch):
            token_ids = _tally_ids(layout)
            for (measure, slot_or_role), amount in _tally(
                layout.tokens, list(blocks_by_page.values())
            ).items():
                totals[row["host"], token_ids[slot_or_role], measure] += amount
        yield *zip(*totals), list(totals.values())


def _select_main_texts(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        chosen = {}
        for row, layout, blocks_by_page in _group_by_layout(batch):
            entries_by_token = defaultdict(list)
            counts = Counter()
            for entry in json.loads(row["tally"]):
                entries_by_token[entry["token"]].append(entry)
            for slot_or_role, token_id in _tally_ids(layout).items():
                for entry in entries_by_token[token_id]:
                    counts[entry["measure"], slot_or_role] = entry["amount"]
            elements, statistics = _distinct_elements(layout.tokens), _SlotStatistics(
                counts
            )
            chosen |= {
                page: _select_article_tokens(blocks, elements, statistics)
                for page, blocks in blocks_by_page.items()
            }
        yield list(chosen), list(chosen.values())


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 128, min_pages: int = 4
) -> DataFrame:
    """Extract each page's main text, mapping (``page_id``, ``url``, ``html``) to (``page_id``, ``url``, ``text``, ``n_chars``).

    The text consists of the article's blocks in document order, separated by blank lines. Text is treated as template
    if it co-occurs with its element on at least ``min_pages`` distinct pages of the host; smaller hosts rely on
    structure and markup alone. Each task parses ``cohort_pages`` rows at a time, which does not affect the result.
    A null or empty page, or one without an article, returns ''. Pages without a host are treated as one host.
    Pages are never truncated. Duplicate rows and ids are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        make_valid_utf8(coalesce("html", lit(""))).alias("html"),
        xxhash64(extract_host(col("url"))).alias("host"),
    ).withColumn("page", sha256_digest("host", "html"))

    def select_tokens() -> DataFrame:
        outlines, layouts = infer_layouts(
            materialize(distinct_outlines(keyed_pages, cohort_pages), "outlines"),
            min_pages,
        )
        schema = "host long, token long, measure string, amount long"
        partial_counts = map_batches(
            outlines.join(layouts, "layout"), _tally_pages, schema
        )
        counts = materialize(
            partial_counts.groupBy("host", "token", "measure").agg(
                F.sum("amount").alias("amount")
            ),
            "slots",
        )
        layouts = materialize(
            with_token_entries(layouts, counts, "tally"), "layout-slots"
        )
        return map_batches(
            outlines.join(layouts, "layout"),
            _select_main_texts,
            "page binary, chosen array<int>",
        )

    def extract_texts(batches: Batches) -> Iterator[tuple]:
        for cohort in split_into_cohorts(batches, cohort_pages):
            tokens = map(
                cache(lambda html: tokenize(html, Role()).tokens),
                cohort["html"].to_pylist(),
            )
            yield cohort["page_id"], cohort["url"], list(
                map(_join_text, tokens, cohort["chosen"].to_pylist())
            )

    annotated_pages = keyed_pages.join(
        materialize_and_clean_up(pages.sparkSession, "chosen-texts", select_tokens),
        "page",
        "left",
    )
    texts = map_batches(
        annotated_pages.drop("page", "host"),
        extract_texts,
        "page_id long, url string, text string",
    )
    return texts.withColumn("n_chars", length("text").cast("long"))
