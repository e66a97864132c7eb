"""Format conversations as training windows within a token budget, applying loss to each assistant text exactly once.

A turn is serialised as `<turn>role<text>text</turn>` followed by a newline. Roles and texts are escaped by doubling
backslashes and inserting a backslash after the `<` of any delimiter, so delimiters only ever mark turn structure.

Prefix sums of token counts are used to find the longest span of whole turns that fits. Each window after the first
starts with the conversation's system turn and a few turns of history, which are masked out of the loss.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.joins import join_lookup
from playtally.llm.batches import Batches, chunked, map_batches, iter_rows
from playtally.llm.frames import checkpoint_to_storage, add_row_number, salted_join

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that this kind of byte-level BPE vocabulary applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?turn>|text>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
# Tokenization time is superlinear in the length of an unbroken run, so long texts are encoded in chunks.
_ENCODE_CHUNK_CHARS = 20_000

_CARRIED_SYSTEM, _CARRIED_HISTORY, _OWN = range(3)
_WINDOW_SCHEMA = (
    "conv_id long, section long, part int, n_parts int, text string, repeated_turns int, "
    "loss_spans array<struct<start: int, end: int>>, token_ids array<int>, loss_mask array<boolean>"
)
_TRANSCRIPT_SCHEMA = (
    "conv_id long, transcript struct<n_turns: long, turns_sha256: binary, loss_chars: long, loss_sha256: binary, "
    "formatted_chars: long, n_windows: long>"
)


class _Turn(NamedTuple):
    """A formatted turn, split into prefix, escaped text and suffix, both as strings and as token IDs."""

    role: str
    pieces: tuple[str, str, str]
    tokens: tuple[list[int], list[int], list[int]]

    @property
    def size(self) -> int:
        return sum(map(len, self.tokens))


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a window's text into one (role, text) pair per turn."""
    return [
        (unescape(role), unescape(body)) for role, body in _TURN_PATTERN.findall(text)
    ]


def load_tokenizer(ranks_file: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a local BPE ranks file. Defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    path = (
        Path(ranks_file)
        if ranks_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def format_windows(
    turns: DataFrame,
    tokenizer: tiktoken.Encoding,
    budget: int = 2048,
    history: int = 2,
    section_turns: int = 1024,
) -> DataFrame:
    """Format turns as training windows, sortable by `section` and `part`. Reads `conv_id`, `turn`, `role` and `text`.

    Each window has its `text`, the number of leading `repeated_turns`, the `loss_spans` in that text (code points,
    end exclusive), and `token_ids` with their `loss_mask`. It contains at most `budget` tokens, of which up to
    `history` repeated turns use at most half. A conversation with more than `section_turns` turns is split into
    sections of that size, regardless of how its turns are numbered. Sections are formatted in separate tasks, with
    the system turn and preceding history carried over. `n_parts` is the number of windows in the conversation, or
    null if it was split into sections.

    Turns are never split: a turn that does not fit even without history gets a window that exceeds the budget. Null
    roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null `conv_id` form a single conversation. Empty input gives empty output.
    """
    keyed_turns = turns.selectExpr(
        "CAST(conv_id AS BIGINT) AS conversation",
        "CAST(turn AS BIGINT) AS number",
        "coalesce(role, '') AS speaker",
        "coalesce(text, '') AS words",
    ).selectExpr(
        "struct(conversation) AS chat",
        "struct(number IS NULL AS unnumbered, number, speaker, words) AS turn",
    )
    sections = _assign_sections(keyed_turns, section_turns, history)
    sorted_df = sections.repartition("chat", "section").sortWithinPartitions(
        "chat", "section", "use", "turn"
    )
    format_partition = partial(
        _format_sections,
        turns.sparkSession.sparkContext.broadcast(tokenizer),
        budget,
        history,
    )
    flattened_df = sorted_df.select(
        "chat.*", "section", "is_long", "use", "turn.speaker", "turn.words"
    )
    return map_batches(flattened_df, format_partition, _WINDOW_SCHEMA)


def read_transcripts(windows: DataFrame) -> DataFrame:
    """Parse windows and checksum each conversation to verify that formatting did not drop or duplicate anything.

    `turns_sha256` covers the role and text of each turn, each followed by a newline. `loss_chars` and `loss_sha256`
    cover the unescaped text in the loss spans. Windows may be in any order. A conversation whose windows are
    contiguous and in order is hashed without a shuffle; `format_windows` produces that layout for all but long
    conversations. Only the rest are shuffled: hashing is sequential, so each streams through a single task, which
    keeps only a few windows in memory at a time.
    """
    nested_df = windows.selectExpr(
        "conv_id",
        "n_parts",
        "struct(section, part, text, repeated_turns, loss_spans) AS rest",
    )
    schema = (
        f"{_TRANSCRIPT_SCHEMA}, rest {nested_df.schema['rest'].dataType.simpleString()}"
    )
    parsed_df = checkpoint_to_storage(
        map_batches(nested_df, _parse_contiguous_windows, schema), "transcripts"
    )
    unparsed_df = (
        parsed_df.filter("transcript IS NULL").drop("transcript").repartition("conv_id")
    )
    sorted_df = unparsed_df.sortWithinPartitions("conv_id", "rest.section", "rest.part")
    transcripts = (
        parsed_df.filter("transcript IS NOT NULL")
        .drop("rest")
        .union(map_batches(sorted_df, _parse_sorted_windows, _TRANSCRIPT_SCHEMA))
    )
    hex_digests = {
        column: F.lower(F.hex(column)) for column in ("turns_sha256", "loss_sha256")
    }
    return transcripts.select("conv_id", "transcript.*").withColumns(hex_digests)


def _assign_sections(turns: DataFrame, section_turns: int, history: int) -> DataFrame:
    """Assign each `turn` of a `chat` to a `section`, adding its `use` (own or carried over) and an `is_long` flag."""
    single_section_exprs = (
        "chat",
        "0L AS section",
        f"{_OWN} AS use",
        "turn",
        "false AS is_long",
    )
    long_chats = checkpoint_to_storage(
        turns.groupBy("chat").count().filter(f"count > {section_turns}"),
        "long-conversations",
    )
    if long_chats.isEmpty():
        return turns.selectExpr(*single_section_exprs)

    with_counts = join_lookup(turns, long_chats, "chat")
    numbered_turns = add_row_number(
        with_counts.filter("count IS NOT NULL").drop("count"),
        within="chat",
        order="turn",
    )
    numbered_turns = numbered_turns.selectExpr(
        "*", f"place DIV {section_turns} AS section"
    )
    history_turns = numbered_turns.filter(
        f"place % {section_turns} >= {section_turns - history}"
    )
    sectioned_turns = (
        numbered_turns.selectExpr("chat", "section", f"{_OWN} AS use", "turn")
        .unionByName(
            history_turns.selectExpr(
                "chat", "section + 1 AS section", f"{_CARRIED_HISTORY} AS use", "turn"
            )
        )
        .unionByName(_replicate_system_turns(numbered_turns))
    )
    return (
        with_counts.filter("count IS NULL")
        .selectExpr(*single_section_exprs)
        .unionByName(sectioned_turns.withColumn("is_long", F.lit(True)))
    )


def _replicate_system_turns(turns: DataFrame) -> DataFrame:
    """Replicate each chat's first system turn into every subsequent section."""
    system_turns = (
        turns.filter("turn.speaker = 'system'")
        .groupBy("chat")
        .agg(F.expr("min(struct(section, turn)) AS first"))
    )
    joined_df = salted_join(
        turns.select("chat", "section").distinct(),
        system_turns,
        "chat",
        spread_by="section",
        how="inner",
    )
    later_sections = joined_df.filter("section > first.section")
    return later_sections.selectExpr(
        "chat", "section", f"{_CARRIED_SYSTEM} AS use", "first.turn"
    )


def _format_sections(
    tokenizer: Broadcast, budget: int, history: int, batches: Batches
) -> Iterator[zip]:
    def encode(text: str) -> list[int]:
        chunks = (
            text[start : start + _ENCODE_CHUNK_CHARS]
            for start in range(0, len(text), _ENCODE_CHUNK_CHARS)
        )
        return [
            token
            for chunk in chunks
            for token in tokenizer.value.encode_ordinary(chunk)
        ]

    def format_turn(role: str, text: str) -> _Turn:
        pieces = f"<turn>{escape(role)}<text>", escape(text), "</turn>\n"
        return _Turn(role, pieces, tuple(map(encode, pieces)))

    def iter_windows() -> Iterator[tuple]:
        for (*section_key, is_long), rows in groupby(
            iter_rows(batches), itemgetter(0, 1, 2)
        ):
            turns_by_use = {_CARRIED_SYSTEM: [], _CARRIED_HISTORY: [], _OWN: []}
            for *_, use, role, text in rows:
                turns_by_use[use].append(format_turn(role, text))
            windows = list(_split_into_windows(*turns_by_use.values(), budget, history))
            for part, (repeated_turns, new_turns) in enumerate(windows):
                yield *section_key, part, (
                    None if is_long else len(windows)
                ), *_build_window(repeated_turns, new_turns)

    return (zip(*chunk) for chunk in chunked(iter_windows(), 256))


def _split_into_windows(
    system_turns: list[_Turn],
    history_turns: list[_Turn],
    turns: list[_Turn],
    budget: int,
    history: int,
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield (repeated turns, new turns) for each window. `system_turns` holds the first system turn once it is seen."""
    first_new, all_turns = len(history_turns), history_turns + turns
    prefix_sums = [0, *accumulate(turn.size for turn in all_turns)]
    while first_new < len(all_turns):
        capacity = budget - sum(turn.size for turn in system_turns)
        min_start = bisect_left(
            prefix_sums,
            max(
                prefix_sums[first_new] - capacity // 2,
                prefix_sums[first_new + 1] - capacity,
            ),
        )
        start = min(max(min_start, first_new - history), first_new)
        end = max(
            bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1, first_new + 1
        )
        yield system_turns + [
            turn for turn in all_turns[start:first_new] if turn not in system_turns
        ], all_turns[first_new:end]
        system_turns = (
            system_turns
            or [turn for turn in all_turns[first_new:end] if turn.role == "system"][:1]
        )
        first_new = end


def _build_window(repeated_turns: list[_Turn], new_turns: list[_Turn]) -> tuple:
    pieces = [piece for turn in repeated_turns + new_turns for piece in turn.pieces]
    piece_tokens = [ids for turn in repeated_turns + new_turns for ids in turn.tokens]
    is_target = np.zeros(len(pieces), bool)
    is_target[3 * len(repeated_turns) + 1 :: 3] = [
        turn.role == "assistant" for turn in new_turns
    ]
    offsets = [0, *accumulate(map(len, pieces))]
    loss_spans = [(offsets[i], offsets[i + 1]) for i in np.flatnonzero(is_target)]
    token_ids = np.concatenate([np.array(ids, np.int32) for ids in piece_tokens])
    return (
        "".join(pieces),
        len(repeated_turns),
        loss_spans,
        token_ids,
        is_target.repeat(list(map(len, piece_tokens))),
    )


def _build_transcript(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for text, n_repeated, loss_spans in map(
        itemgetter("text", "repeated_turns", "loss_spans"), windows
    ):
        new_turns = parse_turns(text)[n_repeated:]
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in loss_spans
        )
        turns_hash.update(
            "".join(f"{role}\n{body}\n" for role, body in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + len(new_turns)
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(text)
        n_windows = n_windows + 1
    return (
        n_turns,
        turns_hash.digest(),
        loss_chars,
        loss_hash.digest(),
        formatted_chars,
        n_windows,
    )


def _parse_contiguous_windows(batches: Batches) -> Iterator[zip]:
    """Emit a transcript for each conversation whose windows are contiguous and in order; pass other windows through."""

    def iter_results() -> Iterator[tuple]:
        for (conv_id, n_parts), group in groupby(iter_rows(batches), itemgetter(0, 1)):
            for windows in chunked(map(itemgetter(2), group), n_parts or 1):
                if [window["part"] for window in windows] == list(range(n_parts or 0)):
                    yield conv_id, _build_transcript(windows), None
                else:
                    yield from ((conv_id, None, window) for window in windows)

    return (zip(*chunk) for chunk in chunked(iter_results(), 1024))


def _parse_sorted_windows(batches: Batches) -> Iterator[zip]:
    groups = groupby(iter_rows(batches), itemgetter(0))
    transcripts = (
        (conv_id, _build_transcript(map(itemgetter(1), group)))
        for conv_id, group in groups
    )
    return (zip(*chunk) for chunk in chunked(transcripts, 1024))
