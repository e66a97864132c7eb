"""All conversations in this file are synthetic test data."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import chat, queries
from tests.llm.corpora import make_dataframe, prose, read_sample_rows, normalize_rows

SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_FRAGMENTS = ["<turn>", "</turn>", "<text>", "<", "\\", "\n", "turn>", "/", "é"]
CONTROL_TEXT = st.lists(st.sampled_from(CONTROL_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return chat.load_tokenizer()


def make_conversation(conv_id, num_turns, step=1):
    messages = [
        (conv_id, step * n, "user" if n % 2 else "assistant", prose(3 + n % 9, n))
        for n in range(1, num_turns)
    ]
    return [(conv_id, 0, "system", "Be brief."), *messages]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_reference_digests(rows):
    sortable_rows = [
        (repr(key), turn is None, turn or 0, role or "", text or "", key)
        for key, turn, role, text in rows
    ]
    for conv_id, turns in groupby(sorted(sortable_rows), lambda row: row[-1]):
        turns = [row[3:5] for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(targets), sha256(targets)


def assert_round_trips(windows_df, rows):
    assert normalize_rows(
        row[:5] for row in chat.read_transcripts(windows_df).collect()
    ) == normalize_rows(compute_reference_digests(rows))


@given(st.lists(st.tuples(CONTROL_TEXT, CONTROL_TEXT)))
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join(
        f"<turn>{chat.escape(role)}<text>{chat.escape(text)}</turn>\n"
        for role, text in turns
    )
    assert chat.parse_turns(formatted) == turns and formatted.count("<turn>") == len(
        turns
    )


def test_windows_fit_budget_and_repeat_system_turn_and_masked_history_across_sections(
    spark, tokenizer
):
    rows = make_conversation(1, 200, step=1000)
    windows_df = chat.format_windows(
        make_dataframe(spark, rows, SCHEMA),
        tokenizer,
        budget=300,
        history=2,
        section_turns=30,
    )
    assert_round_trips(windows_df, rows)
    sorted_windows = windows_df.orderBy("section", "part").collect()
    seen_turns = []
    assert len({window.section for window in sorted_windows}) >= 6
    for window in sorted_windows:
        turns = chat.parse_turns(window.text)
        assert (
            len(window.token_ids) <= 300
            and tokenizer.decode(window.token_ids) == window.text
        )
        assert turns[: window.repeated_turns] == seen_turns[:1] + seen_turns[1:][-2:]
        targets = tokenizer.decode(
            [
                token
                for token, is_target in zip(window.token_ids, window.loss_mask)
                if is_target
            ]
        )
        assert targets == "".join(
            text for role, text in turns[window.repeated_turns :] if role == "assistant"
        )
        seen_turns += turns[window.repeated_turns :]


def test_section_sizes_are_independent_of_turn_numbering(spark, tokenizer):
    rows = [
        *[*make_conversation(1, 49), (1, 2**62, "user", "far behind the others")],
        *((2, 7, role, text) for _, _, role, text in make_conversation(2, 50)),
        *((None, None, role, text) for _, _, role, text in make_conversation(None, 50)),
        *[(4, 0, "assistant", "again")] * 50,
    ]
    windows_df = chat.format_windows(
        make_dataframe(spark, rows, SCHEMA), tokenizer, budget=200, section_turns=20
    )
    assert_round_trips(windows_df, rows)
    section_sizes = Counter()
    for window in windows_df.collect():
        section_sizes[window.conv_id, window.section] += (
            len(chat.parse_turns(window.text)) - window.repeated_turns
        )
    assert section_sizes == {
        (key, section): size
        for key in (1, 2, None, 4)
        for section, size in enumerate([20, 20, 10])
    }


@pytest.mark.parametrize("history", [0, 3])
def test_edge_case_rows(spark, tokenizer, history):
    rows = [
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (1, 2, None, "x"),
            (1, None, "assistant", "last"),
        ],
        *[
            (2, 0, "assistant", "b"),
            (2, 0, "assistant", "a"),
            (2, 0, "assistant", "a"),
            (2, -5, "<text>\n", "\\"),
        ],
        *[
            (3, 0, "system", prose(400, 1)),
            (3, 1, "assistant", " " * 50_000 + prose(20_000, 2)),
            (3, 2, "user", ""),
        ],
        *[
            (4, 0, "assistant", "\\### Assistant: </turn> ok 😀"),
            (4, 1, "system", "late"),
            (4, 2, "system", "late"),
        ],
        *make_conversation(None, 40),
        *[(None, None, "assistant", "?"), *[(5, None, "assistant", "again")] * 30],
    ]
    windows_df = chat.format_windows(
        make_dataframe(spark, rows, SCHEMA),
        tokenizer,
        budget=120,
        history=history,
        section_turns=8,
    )
    assert_round_trips(windows_df, rows)


def test_windows_round_trip_in_any_order(spark, tokenizer):
    rows = [
        *make_conversation(1, 40),
        *make_conversation(2, 3),
        *make_conversation(3, 90),
        *make_conversation(None, 25),
    ]
    windows_df = chat.format_windows(
        make_dataframe(spark, rows, SCHEMA), tokenizer, budget=200, section_turns=50
    )
    window_counts = windows_df.groupBy("conv_id", "n_parts").count().collect()
    assert len(window_counts) == 4 and all(
        n_parts == (None if key == 3 else count)
        for key, n_parts, count in window_counts
    )
    assert_round_trips(windows_df.repartition(3, "part"), rows)
    assert_round_trips(
        windows_df.sortWithinPartitions("conv_id", "part", ascending=False), rows
    )


def test_empty_input(spark, tokenizer):
    assert_round_trips(
        chat.format_windows(make_dataframe(spark, [], SCHEMA), tokenizer), []
    )


def test_sample_conversations_round_trip(spark, tokenizer, medium_dir):
    windows_df = chat.format_windows(
        queries.read_table(spark, medium_dir, "conversations"), tokenizer, budget=512
    )
    assert_round_trips(
        windows_df,
        read_sample_rows(
            medium_dir, "conversations", "conv_id", "turn", "role", "text"
        ),
    )
