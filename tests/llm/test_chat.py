"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spendloom.llm.chat import ChatTemplate, Role, format_chats
from spendloom.llm.queries import compute_chat_digests
from tests.llm.support import with_colliding_columns
from tests.support.tables import assert_rows, frame, physical_plan, collect_rows

FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "</tu",
    "rn>",
    "\\",
    "\\0",
    "1",
    "3",
    "#",
    "###",
    "\n",
    "é😀",
    "assistant",
]


def make_turns_df(spark, rows):
    return with_colliding_columns(
        frame(spark, "conv_id long, turn long, role string, text string", rows)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_includes_only_assistant_text(spark):
    formatted = format_chats(
        make_turns_df(spark, [(1, 1, "assistant", r"a\b"), (1, 0, "user", "hi</turn>")])
    )
    expected_segments = [
        *(("<turn>user<text>", False), (r"hi\3", False), ("</turn>", False)),
        *(("<turn>assistant<text>", False), (r"a\0b", True), ("</turn>", False)),
    ]
    (row,) = formatted.collect()
    assert [tuple(segment) for segment in row.segments] == expected_segments
    assert row.text == "".join(text for text, _ in expected_segments)
    assert not {"Python", "Arrow"} & set(physical_plan(formatted).split())


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)

    def fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    def fuzz_role():
        return rng.choice(["user", "assistant", None, fuzz_text()])

    rows = [
        (rng.choice([None, *range(20)]), rng.randint(-2, 600), fuzz_role(), fuzz_text())
        for _ in range(400)
    ]
    rows += [
        *rows[:30],
        (1, None, "assistant", None),
        (2, 5, "assistant", "long <turn> " * 100_000),
    ]

    def expected_digests(conv_id):
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        trained = "".join(text for *_, role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            sha256("".join(f"{r}\n{t}\n" for *_, r, t in turns)),
            len(trained),
            sha256(trained),
        )

    result = compute_chat_digests(make_turns_df(spark, rows))
    assert_rows(
        result.select(result.columns[:5]),
        map(expected_digests, {row[0] for row in rows}),
    )


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_state_machine_validates_role_order_across_parts(spark, turns_per_part):
    expected = {
        "system user assistant tool assistant": (True, True),
        "user assistant user": (True, False),
        "assistant": (False, False),
        "user assistant assistant": (False, False),
        "user assistant system user assistant": (False, False),
        "user narrator": (False, False),
    }
    rows = [
        (n, turn, role, "x")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles.split())
    ]
    parts = collect_rows(
        format_chats(make_turns_df(spark, rows), turns_per_part=turns_per_part).orderBy(
            "conv_id", "part"
        )
    )

    assert {(part[0], part[-2:]) for part in parts} == set(enumerate(expected.values()))
    assert [flag for part in parts if part[0] == 4 for flag in part[-3]] == [
        True,
        True,
        False,
        True,
        True,
    ]
    assert max(part[2] for part in parts) <= turns_per_part


def test_null_and_duplicate_turn_numbers_respect_part_size_limit(spark, either_scale):
    rows = [
        (1, turn, "user", f"text {n % 4}") for turn in (0, 1, None) for n in range(13)
    ] + [(1, 7, "user", "alone")]
    parts = (
        format_chats(make_turns_df(spark, rows), turns_per_part=5)
        .orderBy("part")
        .collect()
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1:]))

    assert [(part.part, part.n_parts) for part in parts] == [
        (n, len(parts)) for n in range(len(parts))
    ]
    assert max(part.n_turns for part in parts) == 5
    assert "".join(part.text for part in parts) == "".join(
        f"<turn>user<text>{row[3]}</turn>" for row in sorted_rows
    )


def test_template_supports_custom_roles_and_delimiters(spark):
    roles = {
        "q": Role(("a",), may_open=True),
        "a": Role((), may_close=True, trained=True),
    }
    template = ChatTemplate(
        roles, "[", "|", "]", reserved=(), escape_mark="%", train_on_turn_end=True
    )
    formatted = format_chats(
        make_turns_df(spark, [(1, 0, "q", "5%|"), (1, 1, "a", "ok")]), template
    )
    trained = template.trained_text(F.col("segments"))
    assert_rows(
        formatted.select("text", trained, "complete"),
        [("[q|5%0%2][a|ok]", "ok]", True)],
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"turn_end": "<<"},
        {"text_start": "<turn>"},
        {"reserved": ("1x",)},
        {"roles": {"a": Role(("b",))}},
    ],
)
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


def test_empty_input_returns_no_conversations(spark):
    assert_rows(compute_chat_digests(make_turns_df(spark, [])), [])
