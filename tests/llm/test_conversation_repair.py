"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

import random
from itertools import count, product

import pytest

from tests.llm import brute_force
from tests.llm.support import generate_text, with_conflicting_columns
from wardspan.llm import frames
from wardspan.llm.conversation_repair import ConversationRepair
from wardspan.llm.turn_edits import EditCosts, TurnRepairer, Turn
from wardspan.operators.frames import small_frame


def make_conversations_df(spark, conversations: dict):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    random.Random(0).shuffle(rows)
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(small_frame(spark, rows, schema).coalesce(2))


def get_repair_audit(roles: list[str], costs: EditCosts = EditCosts()) -> str:
    turns = (Turn(index, role, b"Turn %d." % index) for index, role in enumerate(roles))
    return "".join(edit.edit for edit in TurnRepairer(costs).edits(turns))


def generate_malformed_turns(seed: int, n_turns: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "User", "agent", "", None]
    texts = ["Again.", "Again. ", "cut off", "Really?\x0b", "é! ", " \t\n", "", None]
    return [
        (
            rng.choice([index, index, index, index - 1, 3 * index, None]),
            rng.choice(roles),
            rng.choice(texts) if rng.random() < 0.4 else f"Turn {index}.",
        )
        for index in range(n_turns)
    ]


def test_all_short_conversations_match_brute_force_repair():
    repairer = TurnRepairer()
    templates = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", ""),
    ]
    for conversation in (
        combo for size in range(5) for combo in product(templates, repeat=size)
    ):
        turns = [
            (role, text.format(index))
            for index, (role, text) in enumerate(conversation)
        ]
        edits = list(
            repairer.edits(Turn(0, role, text.encode()) for role, text in turns)
        )
        assert brute_force.min_cost_repair(turns) == (
            sum(edit.cost for edit in edits),
            "".join(edit.edit for edit in edits),
            tuple(
                (edit.new_role, edit.text.decode()) for edit in edits if edit.new_role
            ),
        )


def test_repair_examples_and_cost_validation():
    assert get_repair_audit(["system"]) == "D"
    assert get_repair_audit(["system", "user"]) == "KKI"
    assert get_repair_audit(["assistant"]) == "IK"
    assert get_repair_audit(["user", "user", "assistant"]) == "KIKK"
    assert get_repair_audit(["user", "user", "assistant"], EditCosts(insert=4)) == "DKK"
    with pytest.raises(ValueError, match="insertion"):
        TurnRepairer(EditCosts(insert=0))


def test_streams_edits_from_unbounded_input():
    turn_counter = count()
    turns = (
        Turn(n, ["user", "assistant"][n % 2], b"Turn %d." % n) for n in turn_counter
    )
    for edit in TurnRepairer().edits(turns):
        if edit.turn == 5000:
            break
    assert edit.edit == "K" and next(turn_counter) < 5005


@pytest.mark.parametrize(("n_turns", "first"), [(20_000, "R"), (20_001, "D")])
def test_first_edit_can_depend_on_last_turn(n_turns, first):
    assert get_repair_audit(["tool"] * n_turns) == first + "R" * (n_turns - 1)


@pytest.mark.parametrize(
    ("segment_turns", "broadcast_rows"), [(1000, 9), (7, 1000), (60, 0)]
)
def test_repair_matches_brute_force_with_and_without_segmentation(
    spark, monkeypatch, segment_turns, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    conversations = {
        seed: generate_malformed_turns(seed, 1 + seed % 9) for seed in range(-5, 40)
    } | {
        None: generate_malformed_turns(50, 70),
        51: [(index, "tool", f"{index}.") for index in range(61)],
        52: [(0, "user", "The same.")] * 70
        + [(1, "assistant", generate_text(1, 50_000))],
    }
    repair = ConversationRepair(
        make_conversations_df(spark, conversations), segment_turns=segment_turns
    )
    actual = {conv_id: tuple(rest) for conv_id, *rest in repair.report().collect()}
    assert actual == {
        key: brute_force.repair_report(rows) for key, rows in conversations.items()
    }

    repaired_rows = repair.turns().orderBy("segment", "step").collect()
    for conv_id, rows in conversations.items():
        turns = tuple(
            (row.role, row.text) for row in repaired_rows if row.conv_id == conv_id
        )
        assert turns == brute_force.min_cost_repair(brute_force.ordered_turns(rows))[2]


def test_duplicate_rows_are_distributed_across_segments(spark):
    duplicates_df = make_conversations_df(spark, {1: [(0, "user", "Hello.")] * 400})
    edits_df = ConversationRepair(duplicates_df, segment_turns=100).edits()
    segment_sizes = [
        row["count"] for row in edits_df.groupBy("segment").count().collect()
    ]
    assert sum(segment_sizes) == 401 and max(segment_sizes) < 150


def test_empty_table(spark):
    repair = ConversationRepair(make_conversations_df(spark, {}))
    assert repair.report().collect() == repair.turns().collect() == []
