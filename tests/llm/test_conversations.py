"""Tests comparing conversation repair with a brute-force search. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.conversations import repair_conversations
from lakeferry.llm.edit_lattice import EditCosts, select_min_cost_paths, crossings
from tests import support
from tests.llm.corpora import LARGE_DATA_CONF, collect_by_id, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}
WHITESPACE = " \t\n\x0b\x0c\r"


def brute_force_repair(
    role_codes: str, faults: str, costs: EditCosts = EditCosts()
) -> tuple[int, str, str]:
    """Return the optimal (cost, audit, repaired role codes) by trying every edit that leaves a valid conversation prefix."""

    @cache
    def search(pos: int, prefix: str, consecutive_inserts: int) -> tuple:
        if not re.fullmatch("s?(ua)*u?", prefix) or consecutive_inserts > 3:
            return 10**9, "", ""
        candidates = [
            (
                (
                    0
                    if pos == len(role_codes) and re.fullmatch("(s?(ua)+)?", prefix)
                    else 10**9
                ),
                "",
                "",
            )
        ]
        transitions = [("I", costs.insert, role) for role in "ua"]
        if pos < len(role_codes):
            transitions.append(("D", costs.delete, ""))
            if faults[pos] not in "bd":
                penalty = costs.truncated * (faults[pos] == "t")
                transitions += [
                    ("K", penalty, role_codes[pos]),
                    *(("R", costs.rerole + penalty, role) for role in "ua"),
                ]
        for edit, edit_cost, role in transitions:
            next_prefix = re.sub("^s?(ua)+", "ua", prefix + role)
            cost, audit, roles = search(
                pos + (edit != "I"),
                next_prefix,
                consecutive_inserts + 1 if edit == "I" else 0,
            )
            candidates.append((edit_cost + cost, edit + audit, role + roles))
        return min(candidates)

    return search(0, "", 0)


def compute_expected_repairs(rows: list[tuple]) -> dict[int, tuple]:
    """Map each conversation ID to its expected report row (including the digest) and repaired turns."""
    conversations, expected = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    conversations.pop(None, None)
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        faults, seen = "", set()
        for _, role, text in turns:
            stripped = text.strip(WHITESPACE)
            faults += (
                "b"
                if not stripped
                else (
                    "d"
                    if (role, text) in seen
                    else "-" if stripped[-1] in ".!?" else "t"
                )
            )
            seen.add((role, text))
        role_codes = "".join(role[:1] or "?" for _, role, _ in turns)
        cost, audit, repaired_codes = brute_force_repair(role_codes, faults)
        turn_iter = iter(turns)
        code_iter = iter(repaired_codes)
        repaired_turns = []
        for edit in audit:
            _, role, text = (None, None, "") if edit == "I" else next(turn_iter)
            if edit != "D":
                role_code = next(code_iter)
                repaired_turns.append((role if edit == "K" else ROLES[role_code], text))
        turn_numbers = {turn for turn, _, _ in turns if turn is not None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            prev + curr not in ("su", "ua", "au")
            for prev, curr in zip(role_codes, role_codes[1:])
        )
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        expected[conv_id] = (
            conv_id,
            gaps,
            *map(faults.count, "bdt"),
            invalid_transitions,
            cost,
            audit,
            digest,
        ), repaired_turns
    return expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from("suuaa?"), st.sampled_from("---bdt")),
        min_size=1,
        max_size=12,
    ),
    st.builds(
        EditCosts,
        st.integers(0, 4),
        st.integers(0, 4),
        st.integers(1, 4),
        st.integers(0, 4),
    ),
    st.integers(1, 12),
)
def test_min_cost_path_and_tie_break_match_brute_force_for_any_segment_size(
    turns, costs, segment_size
):
    role_codes, faults = map("".join, zip(*turns))
    segments = [
        crossings(
            role_codes[start : start + segment_size],
            faults[start : start + segment_size],
            start == 0,
            start + segment_size >= len(turns),
            costs,
        )
        for start in range(0, len(turns), segment_size)
    ]
    path_indices = select_min_cost_paths(
        [[path[:3] for path in candidates] for candidates in segments]
    )
    paths = [candidates[index] for candidates, index in zip(segments, path_indices)]
    repaired_codes = "".join(
        role
        for path in paths
        for edit, role in zip(path.audit, path.speakers)
        if edit != "D"
    )
    actual = (
        sum(path.cost for path in paths),
        "".join(path.audit for path in paths),
        repaired_codes,
    )
    assert actual == brute_force_repair(role_codes, faults, costs)


@pytest.mark.parametrize("segment_turns", [3, 256])
def test_repairs_edge_case_rows_and_conversation_spanning_tasks(spark, segment_turns):
    rng = random.Random(segment_turns)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "😀", "", None]
    texts = [
        None,
        "",
        " \t\n",
        "Yes.",
        "Yes. ",
        "No!\r\n",
        "Why?",
        "cut of",
        "é",
        " ",
        "a. ",
        "x" * 100_000,
    ]

    def make_row(conv_id: int | None, num_turns: int) -> tuple:
        text = rng.choice([rng.choice(texts), f"Turn {rng.random()}."])
        return (
            conv_id,
            rng.choice([None, *range(-1, num_turns)]),
            rng.choice(roles),
            text,
        )

    rows = [make_row(rng.choice([None, *range(40)]), 9) for _ in range(200)] + [
        make_row(99, 150) for _ in range(120)
    ]
    rows += rows[:30] + [(98, None, "user", "Again.")] * 40 + [(97, 5, "user", " ")]
    expected = compute_expected_repairs(rows)
    with support.settings(spark, LARGE_DATA_CONF):
        repair = repair_conversations(
            table(spark, rows, TURN_SCHEMA), segment_turns=segment_turns
        )
        report = repair.report().join(repair.digests(), "conv_id").collect()
        turns = support.to_multiset(repair.turns())
    assert sorted(map(tuple, report)) == sorted(
        summary for summary, _ in expected.values()
    )
    assert turns == {
        (conv_id, n, *turn): 1
        for conv_id, (_, repaired_turns) in expected.items()
        for n, turn in enumerate(repaired_turns)
    }
    assert repair.segments.selectExpr("max(size(turns))").first()[0] <= segment_turns


def test_edits_record_operation_applied_to_each_turn(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 4, "user", "Hello"),
        (1, 5, "user", "Bye."),
    ]
    rows += [(2, -(2**63), "user", "Far."), (2, 2**63 - 1, "assistant", "Apart.")]
    repair = repair_conversations(table(spark, rows, TURN_SCHEMA), EditCosts(delete=9))
    assert [
        tuple(row)[1:] for row in repair.edits().filter("conv_id = 1").collect()
    ] == [
        ("K", None, 0, "user", 0, "user", "Hi."),
        ("D", "duplicate", 1, "user", None, "user", "Hi."),
        ("I", None, None, None, 1, "assistant", ""),
        ("K", "truncated", 4, "user", 2, "user", "Hello"),
        ("R", None, 5, "user", 3, "assistant", "Bye."),
    ]
    assert {
        conv_id: row.gaps for conv_id, row in collect_by_id(repair.report()).items()
    } == {1: 2, 2: None}


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    repair = repair_conversations(table(spark, [], TURN_SCHEMA))
    assert (
        repair.report().isEmpty()
        and repair.turns().isEmpty()
        and repair.digests().isEmpty()
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)
