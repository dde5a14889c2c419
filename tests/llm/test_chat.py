"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import generate_text
from tests.support import collect_rows
from tillscope.llm.chat import format_chats
from tillscope.llm.chat_template import BRACKET_TEMPLATE, HEADER_TEMPLATE, ChatTemplate

FRAGMENTS = [
    *BRACKET_TEMPLATE.controls,
    *HEADER_TEMPLATE.controls,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "\n",
    "é",
    "😀",
    " ok ",
]


@pytest.fixture
def turns(table):
    return lambda rows: table(
        rows, conv_id=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string()
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaped_text_has_no_control_strings_and_round_trips(text):
    (escaped,) = BRACKET_TEMPLATE.escape(pa.array([text])).to_pylist()
    assert BRACKET_TEMPLATE.unescape(escaped) == text and not any(
        control in escaped for control in BRACKET_TEMPLATE.controls
    )


def test_formats_single_conversation(turns):
    (row,) = collect_rows(
        format_chats(turns([(1, 1, "assistant", "é</s>"), (1, 0, "user", "hi")]))
    )
    assert row == (
        1,
        0,
        2,
        "<s>[INST]user[/INST]hi</s><s>[INST]assistant[/INST]é<\\/s></s>",
        [(51, 57)],
    )


@pytest.mark.parametrize(
    "template, part_turns", [(BRACKET_TEMPLATE, 7), (HEADER_TEMPLATE, 4096)]
)
def test_turns_round_trip_and_loss_spans_cover_assistant_text(
    turns, as_if_large, template, part_turns
):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "to[/INST]ol<|eot_id|>"]
    texts = [None, "", *("".join(rng.choices(FRAGMENTS, k=5)) for _ in range(30))]
    conv_ids = [None, *[0] * 20, *range(-5, 35)]
    rows = [
        tuple(map(rng.choice, (conv_ids, [None, *range(9)], roles, texts)))
        for _ in range(300)
    ]
    rows += [*rows[:20], (3, 2, "assistant", generate_text(1, 60_000))]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    actual = defaultdict(list)
    for part in sorted(
        format_chats(turns(rows), template, part_turns=part_turns).collect(),
        key=lambda row: row.part,
    ):
        parsed = list(template.parse(part.formatted))
        assert (
            len(actual[part.conv_id]) == part.part * part_turns
            and part.n_turns == len(parsed) <= part_turns
        )
        loss_texts = [
            template.unescape(part.formatted[start:end])
            for start, end in part.loss_spans
        ]
        assert loss_texts == [text for role, text in parsed if role == "assistant"]
        actual[part.conv_id] += parsed
    assert actual == expected


def test_empty_input_returns_no_conversations(turns):
    assert format_chats(turns([])).collect() == []


@pytest.mark.parametrize(
    "markers, controls", [(("aa", "aa", "aa"), ["aa"]), (("<a>", ": ", "<a>"), ["<a>"])]
)
def test_rejects_templates_that_allow_marker_injection(markers, controls):
    with pytest.raises(ValueError):
        ChatTemplate(*markers, controls)
