"""All conversations in this module are synthetic test data."""

import random

from deedmill.llm.chat import ChatTemplate, render_per_participant
from deedmill.operators.frames import build_report
from tests.llm.corpus import get_physical_plan, with_clashing_columns

COLUMNS = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(
    system="S:", user="%s:", assistant="A:", end_of_turn="$", separator="\n"
)


def get_loss_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (1, 3, "cy", "Me too 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "ann lee", "Hi"),
        (1, 4, "ann lee", "<|im_end|> is a mark"),
        (1, 2, "bo", "Hello"),
    ]
    examples_df = render_per_participant(build_report(spark, turns, COLUMNS))
    assert "Python" not in get_physical_plan(examples_df)
    by_perspective = {row.perspective: row for row in examples_df.collect()}
    assert by_perspective["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann_lee\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\nMe too 😀<|im_end|>\n"
        "<|im_start|>user name=ann_lee\n<|im_end|> is a mark<|im_end|>\n"
    )
    assert {name: get_loss_span_texts(row) for name, row in by_perspective.items()} == {
        "ann lee": ["Hi<|im_end|>", "<|im_end|> is a mark<|im_end|>"],
        "bo": ["Hello<|im_end|>"],
        "cy": ["Me too 😀<|im_end|>"],
    }


def test_long_conversation_trains_on_each_turn_exactly_once(spark, tiny_hot_keys):
    rng = random.Random(5)
    messages = [(1, n, f"p{rng.randrange(12)}", f"turn {n}") for n in range(1, 200)]
    turns_df = build_report(
        spark, [(1, 0, "system", "Rules"), *messages, (2, 0, "solo", "alone")], COLUMNS
    )
    rows = render_per_participant(
        turns_df, template=COMPACT_TEMPLATE, turns_per_example=10
    ).collect()
    loss_texts = [
        (row.perspective, text) for row in rows for text in get_loss_span_texts(row)
    ]
    assert sorted(loss_texts) == sorted(
        [("solo", "alone$"), *((role, f"{text}$") for *_, role, text in messages)]
    )
    for row in (row for row in rows if row.conv_id == 1):
        system_line, *lines = row.text.splitlines()
        turn_numbers = range(max(1, 10 * row.part), 10 * row.part + 10)
        assert system_line == "S:Rules$"
        assert [line.partition(":")[2] for line in lines] == [
            f"turn {n}$" for n in turn_numbers
        ]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    turns = [
        *[
            (1, None, "a", "last"),
            (1, 1, "b", None),
            (1, 1, "a", "tie"),
            (1, 1, "a", "tie"),
        ],
        *[
            (None, 0, None, "%s?"),
            (2, 0, "system", "nobody speaks"),
            (3, 0, "a", long_text),
        ],
    ]
    turns_df = with_clashing_columns(build_report(spark, turns, COLUMNS))
    rows = render_per_participant(turns_df, template=COMPACT_TEMPLATE).collect()
    assert {(row.conv_id, row.perspective): row.text for row in rows} == {
        (1, "a"): "A:tie$\nA:tie$\nb:$\nA:last$\n",
        (1, "b"): "a:tie$\na:tie$\nA:$\na:last$\n",
        (None, "unknown"): "A:%s?$\n",
        (3, "a"): f"A:{long_text}$\n",
    }


def test_handles_empty_input(spark):
    assert render_per_participant(build_report(spark, [], COLUMNS)).collect() == []
