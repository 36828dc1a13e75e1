"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re
from itertools import groupby, takewhile

import pytest

from ratecraft.llm.preferences import format_preferences
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import NO_BROADCAST, NO_COALESCING, make_df, get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def run_format_preferences(spark, chosen, rejected, **options):
    input_dfs = (
        with_conflicting_columns(make_df(spark, x, SCHEMA), "side", "part")
        for x in (chosen, rejected)
    )
    return format_preferences(*input_dfs, **options)


@pytest.mark.parametrize("part_turns", [512, 2])
def test_random_pairs_match_brute_force(spark, configure, part_turns):
    configure(NO_BROADCAST)
    rng = random.Random(1)

    def generate_turns(max_turns):
        roles = ["user", "assistant"]
        texts = ["yes", "yes!", "", "😀 é", "<|im_end|>\n"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    prompts = [[("system", "Be brief.")] + generate_turns(5) for _ in range(150)]
    prompts.append([("user", generate_text(1, 50_000))] + generate_turns(1500))
    pairs = [
        (prompt + generate_turns(3), prompt + generate_turns(3)) for prompt in prompts
    ]
    rows_by_side = (
        [
            (n, position, *turn)
            for n, pair in enumerate(pairs)
            for position, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    result = run_format_preferences(spark, *rows_by_side, part_turns=part_turns)
    parts_by_conversation = [
        list(parts)
        for _, parts in groupby(sorted(result.collect()), lambda row: row.conv_id)
    ]
    assert len(parts_by_conversation) == len(pairs) and not re.search(
        "Python|Arrow", get_physical_plan(result)
    )
    for parts, pair in zip(parts_by_conversation, pairs):
        prefix_length = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert sum(row.shared_turns for row in parts) == prefix_length
        assert "".join(row.prompt for row in parts) == render(pair[0][:prefix_length])
        responses = [
            [
                f"{text}<|im_end|>\n"
                for role, text in conversation[prefix_length:]
                if role == "assistant"
            ]
            for conversation in pair
        ]
        for side, conversation, expected in zip(
            ("chosen", "rejected"), pair, responses
        ):
            assert "".join(row[side] for row in parts) == render(
                conversation[prefix_length:]
            )
            assert [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ] == expected
        assert {row.usable for row in parts} == {all(responses)}


def test_handles_nulls_ties_duplicates_and_different_turn_numbering(spark):
    chosen = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    chosen += [
        (1, 1, "assistant", "good"),
        (None, 0, "user", "lost"),
        (2, 0, "assistant", "alone"),
    ]
    rejected = [(1, -5, None, ""), (1, 10, "user", "a"), (1, 20, "user", "b")]
    rejected += [(1, 30, "assistant", "bad")]
    matched, unmatched = sorted(
        run_format_preferences(spark, chosen, rejected).collect()
    )
    assert matched.prompt == render([("unknown", ""), ("user", "a"), ("user", "b")])
    assert matched.rejected == render([("assistant", "bad")]) and matched.usable
    assert (unmatched.prompt, unmatched.rejected, unmatched.usable) == ("", "", False)


def test_empty_tables(spark):
    assert run_format_preferences(spark, [], []).collect() == []


def test_many_tied_turns_are_split_into_bounded_parts(spark):
    shared_rows = [
        (1, (None, 0, 1)[n % 3], "user", f"note {n}.") for n in range(900)
    ] * 2
    chosen, rejected = (
        [*shared_rows, (1, 2, "assistant", response)] for response in ("yes", "no")
    )
    parts = sorted(
        run_format_preferences(spark, chosen, rejected, part_turns=8).collect()
    )

    assert [row.part for row in parts] == list(range(len(parts)))
    assert max(row.shared_turns for row in parts) <= 32 and all(
        row.usable for row in parts
    )
    prompt = "".join(row.prompt for row in parts)
    note_numbers = [int(number) for number in re.findall(r"note (\d+)", prompt)]
    assert sorted(note_numbers) == list(range(900))
    assert [number % 3 for number in note_numbers] == [0] * 300 + [1] * 300 + [2] * 300
    assert (
        "".join(row.chosen for row in parts) == "<|im_start|>assistant\nyes<|im_end|>\n"
    )


@pytest.mark.parametrize(
    "first, step, length", [(1, 1, 600), (0, 10, 60), (-700, 10, 600)]
)
def test_prompt_is_complete_regardless_of_turn_numbering(spark, first, step, length):
    prompt_turns = [(("user", "assistant")[n % 2], f"note {n}") for n in range(length)]
    chosen_turn = ("assistant", "good")
    rejected_turn = ("assistant", "bad")
    chosen = [(1, n, *turn) for n, turn in enumerate([*prompt_turns, chosen_turn])]
    rejected = [
        (1, first + step * n, *turn)
        for n, turn in enumerate([*prompt_turns, rejected_turn])
    ]
    parts = sorted(run_format_preferences(spark, chosen, rejected * 10).collect())

    assert "".join(row.prompt for row in parts) == render(prompt_turns)
    assert [row.part for row in parts] == list(range(length // 512 + 1))
    for side, response in (("chosen", chosen_turn), ("rejected", rejected_turn)):
        assert "".join(row[side] for row in parts) == render([response])
        loss_spans = [
            row[side][start:end] for row in parts for start, end in row[f"{side}_mask"]
        ]
        assert loss_spans == [f"{response[1]}<|im_end|>\n"]


def test_many_tied_turns_are_ordered_by_role_and_text(spark, configure):
    configure({**NO_BROADCAST, **NO_COALESCING})
    turns = [(("user", "assistant")[n % 2], f"note {n}") for n in range(1100)]
    rows = [(1, 7, *turn) for turn in turns]
    parts = sorted(run_format_preferences(spark, rows, rows).collect())
    assert "".join(row.prompt for row in parts) == render(sorted(turns))
    assert [row.shared_turns for row in parts] == [512, 512, 76]
