"""Test chat formatting on synthetic conversations."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from grantloom.llm.chat import ChatTemplate, format_turns, join_segments
from tests.llm.samples import table, with_conflicting_columns
from tests.support import collect_tuples

ROLE_CODES = {"system": "s", "user": "u", "assistant": "a"}
PIECES = [
    *ChatTemplate().control_strings,
    "\\",
    "\\\\",
    "<",
    "<\\s>",
    "$1",
    "\n",
    "🙂",
    "ok",
]


def turns(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def adversarial_conversations():
    rng = random.Random(0)
    for conv_id in [None, *range(60)]:
        roles = ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randrange(
            1, 9
        )
        if rng.random() < 0.5:
            pos = rng.randrange(len(roles))
            roles[pos : pos + 1] = rng.choice(
                [[], [None], ["</s>"], ["user", "user"], ["system"]]
            )
        for turn, role in enumerate(roles):
            yield conv_id, 10 * turn, role, "".join(
                rng.choices(PIECES, k=rng.randrange(6))
            )
    yield from [
        (70, None, "user", "last"),
        (70, 1, "user", None),
        (70, 1, "assistant", "tie"),
    ]
    yield from [(71, 0, "user", "twice")] * 2 + [
        (71, 1, "assistant", "\\<s> long" * 50_000)
    ]


def test_round_trip_validation_and_loss_mask_with_adversarial_text_and_small_blocks(
    spark,
):
    rows = list(adversarial_conversations())
    template = ChatTemplate()
    samples_df = join_segments(
        format_turns(turns(spark, rows[::-1]), template, block_turns=3)
    )
    loss_text = concat_ws(
        "", F.filter("segments", lambda segment: segment["loss"])["text"]
    )
    parsed_columns = {
        "turns": template.parse(col("text")),
        "trained": template.unescape(loss_text),
    }
    actual = samples_df.withColumns(parsed_columns).collect()

    assert len(actual) == len({row[0] for row in rows})
    for sample in actual:
        conv_rows = [row for row in rows if row[0] == sample.conv_id]
        sorted_turns = sorted(
            (turn is None, turn, role or "", text or "")
            for _, turn, role, text in conv_rows
        )
        expected_turns = [(role, text) for *_, role, text in sorted_turns]
        roles = "".join(ROLE_CODES.get(role, "?") for role, _ in expected_turns)
        assert list(map(tuple, sample.turns)) == expected_turns
        assert sample.trained == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert sample.valid == bool(re.fullmatch("s?(ua)+", roles))
        assert sample.error_at == (
            None if sample.valid else re.match("s?(ua)*u?", roles).end()
        )
        marker_counts = [
            sample.text.count(marker) for marker in template.control_strings
        ]
        assert marker_counts == [len(expected_turns)] * 3 + [0] * len(template.reserved)


def test_custom_template_controls_markers_role_order_and_loss_mask(spark):
    template = ChatTemplate(
        turn_start="<|im_start|>",
        role_end="<|sep|>",
        turn_end="<|im_end|>",
        trained_roles=("call",),
        train_on_end=True,
        transitions={"start": {"call": "waiting"}, "waiting": {"tool": "done"}},
        final=("done",),
    )
    segments_df = format_turns(
        turns(spark, [(1, 0, "call", "f()"), (1, 1, "tool", "4")]), template
    )
    assert collect_tuples(segments_df.orderBy("segment"), "text", "loss", "valid") == [
        ("<|im_start|>call<|sep|>", False, True),
        ("f()", True, True),
        ("<|im_end|>", True, True),
        ("<|im_start|>tool<|sep|>", False, True),
        ("4", False, True),
        ("<|im_end|>", False, True),
    ]
    plan = segments_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


@pytest.mark.parametrize("turn_end", ["#", "##", "a\\b", "<s>", "s>x", "x<s>y"])
def test_rejects_markers_vulnerable_to_injection(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)


def test_empty_input_returns_no_rows(spark):
    assert join_segments(format_turns(turns(spark, []))).collect() == []
