"""Compare per-participant chat examples with a reference renderer. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from patronage.functions.literals import create_local_dataframe
from patronage.llm.chat import ChatTemplate, render_participant_examples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_masked_spans(row):
    return [row.text[start:end] for start, end in row.mask]


def reference_examples(rows, max_turns):
    turns = {
        (conv_id, idx is None, idx, role or "unknown", text or "")
        for conv_id, idx, role, text in rows
    }
    examples = {}
    for conv_id in {turn[0] for turn in turns}:
        ordered = [
            turn[-2:]
            for turn in sorted(turn[1:] for turn in turns if turn[0] == conv_id)
        ]
        for part, start in enumerate(range(0, len(ordered), max_turns)):
            chunk = ordered[start : start + max_turns]
            for participant in {role for role, _ in chunk} - {"system"}:
                role_map = {participant: "assistant", "system": "system"}
                text = "".join(
                    f"<|im_start|>{role_map.get(role, f'user name={role}')}\n{content}<|im_end|>\n"
                    for role, content in chunk
                )
                masked_spans = [
                    f"{content}<|im_end|>"
                    for role, content in chunk
                    if role == participant
                ]
                examples[conv_id, part, participant] = (len(chunk), text, masked_spans)
    return examples


def test_each_participant_becomes_the_assistant_once(spark):
    turns = [
        (2, "Bo", "Hej 🙂"),
        (0, "system", "Be kind"),
        (1, "Al Li", "Hi"),
        (3, "Cy", ""),
    ]
    turns_df = create_local_dataframe(
        spark, [(1, *turn) for turn in turns], TURNS_SCHEMA
    )
    examples_df = render_participant_examples(
        turns_df, template=ChatTemplate("[", "]", " ")
    )
    first, second, third = sorted(examples_df.collect())
    assert second.text == (
        "[system\nBe kind] [user name=Al_Li\nHi] [assistant\nHej 🙂] [user name=Cy\n] "
    )
    assert (
        get_masked_spans(first),
        get_masked_spans(second),
        get_masked_spans(third),
    ) == (["Hi]"], ["Hej 🙂]"], ["]"])


@pytest.mark.parametrize("max_turns", [512, 7])
def test_edge_cases_and_long_dialogues_match_reference(spark, many_tasks, max_turns):
    rng = random.Random(4)
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(2, 9)]),
            rng.choice([None, *range(10)]),
            rng.choice([None, "", "system", "user", "assistant", "Eve"]),
            rng.choice([None, "", "é\n", "<|im_end|>", f"text {i}"]),
        )
        for i in range(90)
    ]
    rows += [*rows[:20], (20, 0, "system", "alone"), (21, 0, "user", "long " * 400_000)]
    turns_df = create_local_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        {"part": F.lit("x"), "speaker": F.lit(1)}
    )
    actual = render_participant_examples(turns_df, max_turns=max_turns).collect()
    expected = reference_examples(rows, max_turns)
    assert {
        row[:3]: (row.n_turns, row.text, get_masked_spans(row)) for row in actual
    } == expected
    assert len(actual) == len(expected)


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    turns_df = create_local_dataframe(
        spark, [(i % 5, i, "a", "b") for i in range(40)], TURNS_SCHEMA
    )
    render_participant_examples(turns_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert render_participant_examples(turns_df.limit(0)).collect() == []
