"""Tests for formatting preference pairs as prompts and masked completions. All chat turns are synthetic."""

from folioguard.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import with_colliding_columns
from tests.support import (
    make_dataframe,
    keyed,
    get_physical_plan,
    collect_records,
    rows,
)

TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn=";", trained_role="bot"
)
TEXT_COLUMNS = ("prompt", "chosen", "rejected")


def make_preference_pair(pair_id, chosen, rejected):
    sides = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, n, ("me", "bot")[n % 2], text)
        for side in sides
        for n, text in enumerate(sides[side])
    ]


def format_turns(spark, turns, **options):
    schema = "pair_id bigint, side string, turn bigint, role string, text string"
    return format_preferences(
        with_colliding_columns(make_dataframe(spark, schema, turns)),
        TEMPLATE,
        **options,
    )


def get_trained_spans(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_prompt_is_common_prefix_and_loss_mask_covers_only_responses(spark):
    result = format_turns(
        spark,
        make_preference_pair(
            1,
            ["hi", "yes", "📎?", "é📎", "ok", "bye"],
            ["hi", "yes", "📎?", "no", "ok"],
        ),
    )
    (row,) = collect_records(result)
    assert [row[name] for name in TEXT_COLUMNS] == [
        "[me]hi;[bot]yes;[me]📎?;",
        "[bot]é📎;[me]ok;[bot]bye;",
        "[bot]no;[me]ok;",
    ]
    assert [row[f"{name}_turns"] for name in TEXT_COLUMNS] == [3, 3, 2]
    assert (get_trained_spans(row, "chosen"), get_trained_spans(row, "rejected")) == (
        ["é📎;", "bye;"],
        ["no;"],
    )
    assert "Python" not in get_physical_plan(result)


def test_identical_divergent_truncated_and_missing_sides(spark):
    turns = (
        make_preference_pair(1, "ab", "ab")
        + make_preference_pair(2, "ab", "xb")
        + make_preference_pair(3, "ab", "a")
        + make_preference_pair(4, "a", "")
    )
    assert rows(format_turns(spark, turns), "pair_id", *TEXT_COLUMNS) == [
        (1, "[me]a;[bot]b;", "", ""),
        (2, "", "[me]a;[bot]b;", "[me]x;[bot]b;"),
        (3, "[me]a;", "[bot]b;", ""),
        (4, "", "[me]a;", ""),
    ]


def test_nulls_duplicates_and_tied_turn_numbers(spark):
    turns = [
        (None, side, None, None, None)
        for side in ("chosen", "rejected", "rejected", "other", None)
    ]
    turns += [(None, "chosen", 5, "bot", text) for text in ("z", "y", "y")]
    (row,) = collect_records(format_turns(spark, turns))
    assert [row[name] for name in TEXT_COLUMNS] == ["[unknown];", "[bot]y;[bot]z;", ""]
    assert format_turns(spark, []).count() == 0


def test_splits_oversized_pair_across_rows(spark):
    chosen = ["x" * 1_000_000, *map(str, range(60))]
    turns = make_preference_pair(1, chosen, [*chosen[:25], "other", *chosen[26:]])
    (unsplit,), parts = collect_records(format_turns(spark, turns)), keyed(
        format_turns(spark, turns, part_turns=8), "part"
    )
    for name in TEXT_COLUMNS:
        assert "".join(parts[i][name] for i in range(8)) == unsplit[name]
    assert [
        span for i in range(8) for span in get_trained_spans(parts[i], "rejected")
    ] == get_trained_spans(unsplit, "rejected")
