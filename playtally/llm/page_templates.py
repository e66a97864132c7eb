"""Infer the template shared by a host's pages from equivalence classes of tokens (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often in every page of the host: they have the same
*occurrence vector*. A frequent class of such tokens is valid if they always appear in the same order, and all its
occurrences fall in one slot of the enclosing class. The nested valid classes form the template, and the text
between their tokens fills its slots.

Each vector is aggregated into a hash that tasks can merge, so no single task has to hold all of a host's pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.expressions import exprs
from playtally.llm.batches import map_rows
from playtally.llm.frames import checkpoint_to_storage, salted_join
from playtally.llm.page_outline import CLOSES, OPENS, TEXT, parse_outline

HOST_HASH_SQL = r"xxhash64(regexp_extract(lower(url), r'^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)')) AS host"

# Host lookup tables with at most this many tokens in total are broadcast; larger ones use a salted join.
BROADCAST_TOKENS = 1_000_000

_OUTLINE_SCHEMA = "host long, tokens array<long>, sizes array<int>"
_TOKEN_COUNT_SCHEMA = "host long, page long, token long, count int"
_OCCURRENCE_SCHEMA = "host long, class long, token long, place int, slot long, nests boolean, inside long, everywhere long"


def infer_templates(
    pages_df: DataFrame, min_pages: int = 4, min_share: float = 0.1
) -> DataFrame:
    """Return the valid classes that occur in at least `min_pages` and `min_share` of a host's pages (`url`, `html`).

    Each row has the hashed `host`, the `class`, the `slot` it is nested in (the preceding token of the enclosing
    class; 0 at the top level) and its ordered `tokens`, each with the `share` of all slot text that it contains.
    Pages with identical tokens are deduplicated.
    """
    outlines_df = map_rows(
        pages_df.selectExpr(HOST_HASH_SQL, "html"), _tokenize_page, _OUTLINE_SCHEMA
    )
    outlines_df = checkpoint_to_storage(outlines_df.distinct(), "page-tokens")

    token_counts_df = map_rows(
        outlines_df.selectExpr("host", "xxhash64(tokens) AS page", "tokens"),
        _count_tokens,
        _TOKEN_COUNT_SCHEMA,
    )
    vector_hash_sql = "bit_xor(xxhash64(page, count)) AS class"
    vectors_df = (
        token_counts_df.groupBy("host", "token")
        .agg(*exprs(vector_hash_sql, "count(*) AS pages"))
        .filter(f"pages >= {min_pages}")
    )
    class_aggs = exprs(
        "collect_list(token) AS tokens", f"bool_or(token & 3 = {OPENS}) AS has_tag"
    )
    classes_df = (
        vectors_df.groupBy("host", "class", "pages").agg(*class_aggs).filter("has_tag")
    )
    frequent_df = classes_df.join(outlines_df.groupBy("host").count(), "host").filter(
        f"pages >= {min_share} * count"
    )
    candidates_df = frequent_df.selectExpr(
        "host", "explode(tokens) AS token", "class AS value"
    )

    occurrences_df = map_rows(
        join_host_tokens(outlines_df, candidates_df, spread_by="tokens"),
        _check_nesting,
        _OCCURRENCE_SCHEMA,
    )
    token_stats_df = occurrences_df.groupBy("host", "class", "token").agg(
        *exprs(
            "min(place) AS place",
            "min(slot) AS slot",
            "bool_and(nests) AND min(place) = max(place) AND min(slot) = max(slot) AS steady",
            "coalesce(try_divide(sum(inside), sum(everywhere)), 0D) AS share",
        )
    )
    sorted_tokens_sql = (
        "sort_array(collect_list(struct(place, token, share))) AS tokens"
    )
    validated_df = token_stats_df.groupBy("host", "class").agg(
        *exprs("min(slot) AS slot", sorted_tokens_sql, "bool_and(steady) AS valid")
    )
    return validated_df.filter("valid").drop("valid")


def join_host_tokens(df: DataFrame, tokens_df: DataFrame, spread_by: str) -> DataFrame:
    """Left join each `host`'s `token` and `value` entries from `tokens_df`, as the arrays `known` and `values`."""
    collected_df = tokens_df.groupBy("host").agg(
        F.collect_list(F.struct("token", "value")).alias("listed")
    )
    lookup_df = checkpoint_to_storage(
        collected_df.selectExpr(
            "host", "listed.token AS known", "listed.value AS values"
        ),
        "host-tokens",
    )
    if (
        lookup_df.selectExpr("coalesce(sum(size(known)), 0)").first()[0]
        <= BROADCAST_TOKENS
    ):
        return df.join(F.broadcast(lookup_df), "host", "left")
    return salted_join(df, lookup_df, "host", spread_by)


def _tokenize_page(host: int, page: str | None) -> Iterator[tuple]:
    outline = parse_outline(page or "")
    sizes = iter(outline.prose_sizes(outline.furniture()))
    yield host, outline.tokens, [
        next(sizes) if token & 3 == TEXT else 0 for token in outline.tokens
    ]


def _count_tokens(host: int, page: int, tokens: list[int]) -> Iterator[tuple]:
    return ((host, page, token, count) for token, count in Counter(tokens).items())


def _check_nesting(
    host: int, tokens: list, sizes: list, known: list | None, classes: list | None
) -> Iterator[tuple]:
    """Validate the order and nesting of the candidate classes on one page.

    Yields each candidate token with its position in the class, the class's slot, whether the class is ordered and
    properly nested on this page, and the size of the slot text inside the token's element and on the whole page.
    """
    token_to_class = dict(zip(known or (), classes or ()))
    class_sizes = Counter(classes or ())
    seen_tokens = defaultdict(list)
    slots = defaultdict(set)
    class_stack = []
    misnested = set()
    element_text_sizes, total_text_size = Counter(), 0
    for token, size in zip(tokens, sizes):
        if (class_id := token_to_class.get(token)) is None:
            total_text_size += size
            continue
        if token & 3 != TEXT:
            element_text_sizes[token & ~3] += (
                total_text_size if token & 3 == CLOSES else -total_text_size
            )
        if len(seen_tokens[class_id]) % class_sizes[class_id] == 0:
            slots[class_id].add(seen_tokens[class_stack[-1]][-1] if class_stack else 0)
            class_stack.append(class_id)
        seen_tokens[class_id].append(token)
        if class_id in class_stack:
            while class_stack[-1] != class_id:
                misnested.add(class_stack.pop())
            if len(seen_tokens[class_id]) % class_sizes[class_id] == 0:
                class_stack.pop()

    for class_id, sequence in seen_tokens.items():
        order = list(dict.fromkeys(sequence))
        is_ordered = len(order) == class_sizes[class_id] and sequence == order * (
            len(sequence) // len(order)
        )
        is_well_nested = (
            is_ordered and class_id not in misnested and len(slots[class_id]) == 1
        )
        for position, token in enumerate(order):
            yield host, class_id, token, position, min(
                slots[class_id]
            ), is_well_nested, element_text_sizes[token], total_text_size
