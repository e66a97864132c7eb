"""Extract the main text of web pages from the slots of their host's template.

The article is the innermost template element that contains most of the host's slot text. Its slots are extracted,
except those marked up as boilerplate or consisting mostly of links, and its static text is dropped. Where the
template does not apply, as on a host with few pages, extraction falls back to the page's own text distribution.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from playtally.llm.batches import map_rows
from playtally.llm.page_outline import (
    CONTAINER_TAGS,
    PROSE_TAGS,
    Block,
    Outline,
    parse_outline,
)
from playtally.llm.page_templates import (
    HOST_HASH_SQL,
    infer_templates,
    join_host_tokens,
)

# Minimum share of its parent's slot text for an element to be treated as the article container.
MIN_ARTICLE_SHARE = 0.6
# A block outside paragraphs and headings is treated as a menu entry if its link density exceeds this value.
MENU_LINK_DENSITY = 0.7


def extract_main_text(
    pages_df: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of each page (`page_id`, `url`, `html`).

    Returns `page_id`, `url` and `text`, with one line per block. Templates are inferred from `pages_df` unless
    `templates_df` from an earlier crawl is given. Null or empty HTML, or a page with only boilerplate, produces
    empty text; long and deeply nested pages are not truncated. Pages without a URL are treated as one host. Ids are
    passed through, so they may be null or duplicated, and duplicate rows get the same text.
    Empty input produces empty output.
    """
    templates_df = infer_templates(pages_df) if templates_df is None else templates_df
    shares_df = templates_df.selectExpr("host", "inline(tokens)").selectExpr(
        "host", "token", "share AS value"
    )
    host_pages_df = pages_df.selectExpr(
        HOST_HASH_SQL, "CAST(page_id AS BIGINT) AS id", "url", "html"
    )
    return map_rows(
        join_host_tokens(host_pages_df, shares_df, spread_by="id"),
        _extract_page,
        "page_id long, url string, text string",
    )


def extract_article_text(outline: Outline, template: Mapping[int, float]) -> str:
    """Return the article text of one page. `template` maps each host template token to its share of the slot text."""
    elements = outline.elements
    is_boilerplate = outline.furniture()

    def is_static(block: Block) -> bool:
        """Check whether the block is template text in an element with no slot text. Headlines are always kept."""
        element = elements[block.element]
        return (
            block.token in template
            and template.get(element.token) == 0
            and element.tag != "h1"
        )

    def is_menu(block: Block) -> bool:
        return (
            block.linked_characters > MENU_LINK_DENSITY * len(block.text)
            and elements[block.element].tag not in PROSE_TAGS
        )

    sizes = [
        0 if is_static(block) else size
        for block, size in zip(outline.blocks, outline.prose_sizes(is_boilerplate))
    ]
    article_indices = {_find_article_element(outline, is_boilerplate, template, sizes)}
    for index, element in enumerate(elements):
        if element.parent in article_indices and not is_boilerplate[index]:
            article_indices.add(index)
    blocks = (block for block in outline.blocks if block.element in article_indices)
    return "\n".join(
        block.text for block in blocks if not is_static(block) and not is_menu(block)
    )


def _extract_page(
    _: int,
    page_id: int,
    url: str,
    page: str | None,
    known: list | None,
    shares: list | None,
) -> Iterator:
    # Ignore a template with no slot text: it comes from duplicates of one article, not from a shared layout.
    template = dict(zip(known, shares)) if any(shares or ()) else {}
    yield page_id, url, extract_article_text(parse_outline(page or ""), template)


def _find_article_element(
    outline: Outline,
    is_boilerplate: list[bool],
    template: Mapping[int, float],
    sizes: list[int],
) -> int:
    """Descend from the root to the element that contains the article, and return its index."""
    elements = outline.elements
    subtree_sizes = outline.volumes(sizes)
    marked_indices = outline.marked_article()
    token_counts = Counter(element.token for element in elements)
    children = defaultdict(list)
    for index, element in enumerate(elements):
        if index and subtree_sizes[index] and not is_boilerplate[index]:
            children[element.parent].append(index)

    def get_text_share(index: int) -> float:
        """Return the element's share of its parent's slot text, host-wide if both are in the template."""
        token = elements[index].token
        parent = elements[index].parent
        if (
            token_counts[token] == 1
            and token in template
            and template.get(elements[parent].token)
        ):
            return template[token] / template[elements[parent].token]
        return subtree_sizes[index] / subtree_sizes[parent]

    current = 0
    while elements[current].tag != "article":
        candidates = [child for child in children[current] if child in marked_indices]
        if len(candidates) != 1:
            has_prose = elements[current].tag != "body" and any(
                elements[child].tag in PROSE_TAGS for child in children[current]
            )
            allowed_tags = {"article"} if has_prose else CONTAINER_TAGS
            candidates = [
                child
                for child in children[current]
                if elements[child].tag in allowed_tags
                and get_text_share(child) >= MIN_ARTICLE_SHARE
            ]
        if not candidates:
            break
        current = candidates[0]
    return current
