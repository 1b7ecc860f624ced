"""All chat turns in this module are synthetic test data."""

import os
import random

import pytest
from tokenizers import Tokenizer

from spokecast.llm import preferences
from spokecast.llm.vocabularies import read_vocabulary
from spokecast.operators.frames import create_small_dataframe
from tests.llm import corpus

TURNS_TYPE = "array<struct<role: string, text: string>>"
TURN_ROW_SCHEMA = "side string, conv_id long, turn long, role string, text string"
OPENER, CLOSER = 50_257, 50_258


def make_pairs_df(spark, rows):
    return create_small_dataframe(
        spark, rows, f"chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
    )


def normalise_turns(turns) -> list[tuple[str, str]]:
    return [(turn["role"] or "unknown", turn["text"] or "") for turn in turns or []]


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.fixture(scope="module")
def decode():
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json").decode())
    tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])
    return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)


def test_formats_example_preference_pair(spark):
    prefix = [("system", "Be brief."), ("user", "2+2?")]
    chosen = [*prefix, ("assistant", "4"), ("user", "Sure?"), ("assistant", "Yes")]
    rejected = [*prefix, ("assistant", "5"), ("user", "Sure?")]
    [row] = corpus.records(
        preferences.format_preferences(make_pairs_df(spark, [(chosen, rejected)]))
    )
    assert row["prompt"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row["rejected_completion"] == render_chatml(rejected[2:])
    assert corpus.span_pairs(row["chosen_loss_spans"]) == [(22, 33), (89, 102)]
    assert (row["prompt_turns"], row["is_trainable"]) == (2, True)


def test_edge_case_pairs_match_brute_force_and_round_trip(spark, decode):
    rng = random.Random(15)

    def random_turns() -> list[tuple]:
        roles = ["user", "assistant", None]
        texts = [None, "", "\nhi 😀 ", "<|im_end|>"]
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(4))]

    rows = [
        ((prefix := random_turns()) + random_turns(), prefix + random_turns())
        for _ in range(200)
    ]
    long_chat = [("assistant", corpus.generate_text(rng, 100)) for _ in range(500)]
    rows += [
        (None, None),
        (None, long_chat[:1]),
        (long_chat, long_chat),
        (long_chat, long_chat[:250]),
        rows[0],
    ]
    pairs_df = corpus.with_conflicting_columns(
        make_pairs_df(spark, rows), "prompt", "text", "chosen_ids"
    )
    result = corpus.records(
        preferences.tokenize_preferences(preferences.format_preferences(pairs_df))
    )
    assert len(result) == len(rows)
    corpus.assert_conflicting_columns_preserved(result)

    for row in result:
        prompt_turns = os.path.commonprefix(
            [normalise_turns(row["chosen"]), normalise_turns(row["rejected"])]
        )
        assert row["prompt"] == decode(row["prompt_ids"]) == render_chatml(prompt_turns)
        for side in preferences.SIDES:
            completion_turns = normalise_turns(row[side])[len(prompt_turns) :]
            text, ids = row[f"{side}_completion"], row[f"{side}_ids"]
            replies = [
                f"{reply}<|im_end|>"
                for role, reply in completion_turns
                if role == "assistant"
            ]
            assert text == decode(ids) == render_chatml(completion_turns)
            assert [
                text[start:end]
                for start, end in corpus.span_pairs(row[f"{side}_loss_spans"])
            ] == replies
            loss_token_ids = [
                token
                for token, in_loss in zip(ids, row[f"{side}_mask"], strict=True)
                if in_loss
            ]
            assert decode(loss_token_ids) == "".join(replies)
            assert ids.count(OPENER) == ids.count(CLOSER) == len(completion_turns)
        assert row["is_trainable"] == (
            any(row["chosen_mask"]) and any(row["rejected_mask"])
        )


def test_edge_case_turns_are_collected_in_deterministic_order(spark):
    rows = [(1, None, "user", "first"), (1, 1, "user", "b"), *[(1, 1, "user", "a")] * 2]
    rows += [(1, 0, None, None), (None, 0, "user", "x"), (None, 1, "user", "y")]
    turns_df = create_small_dataframe(
        spark, [("chosen", *row) for row in rows], TURN_ROW_SCHEMA
    )
    conflicting_df = corpus.with_conflicting_columns(
        turns_df, "part", "apart", "chosen"
    )
    formatted_df = preferences.format_conversations(conflicting_df).select(
        "conv_id", *preferences.SIDES
    )
    assert formatted_df.orderBy("conv_id", "chosen").collect() == [
        (None, [("user", "x")], []),
        (None, [("user", "y")], []),
        (1, [("user", "first"), (None, None), ("user", "a"), ("user", "b")], []),
    ]


def test_long_conversation_parts_concatenate_to_full_text(spark):
    chosen = [(("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(35)]
    rejected_by_pos = {
        pos: [*chosen[:pos], ("assistant", "no"), *chosen[pos + 1 :]]
        for pos in (0, 15, 20, 35)
    }
    rows = [
        (side, pos, turn_number, *turn)
        for pos, rejected in rejected_by_pos.items()
        for side, turns in zip(preferences.SIDES, (chosen, rejected))
        for turn_number, turn in enumerate(turns)
    ]
    turns_df = create_small_dataframe(spark, rows, TURN_ROW_SCHEMA)
    result = corpus.records(
        preferences.format_conversations(turns_df, part_turns=10).orderBy("part")
    )

    for pos, rejected in rejected_by_pos.items():
        parts = [row for row in result if row["conv_id"] == pos]
        columns = ("prompt", "chosen_completion", "rejected_completion")
        texts = ["".join(part[column] for part in parts) for column in columns]
        assert len(parts) == 4
        assert texts == [
            render_chatml(chosen[:pos]),
            render_chatml(chosen[pos:]),
            render_chatml(rejected[pos:]),
        ]


def test_turns_with_same_number_are_split_into_bounded_chunks(spark):
    common_turns = [(None, "user", f"unnumbered {n}") for n in range(300)] + [
        (0, "user", "question")
    ]
    common_turns += [(2, "assistant", f"tied {n}") for n in range(300)]
    rows = [(side, 1, *turn) for side in preferences.SIDES for turn in common_turns]
    rows += [
        ("chosen", 1, 1, "assistant", "yes"),
        ("rejected", 1, 1, "assistant", "no"),
    ]
    rows += [
        ("chosen", 2, turn_number, "user", "repeated") for turn_number in range(10)
    ] * 50
    turns_df = corpus.with_conflicting_columns(
        create_small_dataframe(spark, rows, TURN_ROW_SCHEMA), "share", "number"
    )
    formatted_df = preferences.format_conversations(turns_df, part_turns=10)
    *chunks, deduplicated = corpus.records(
        formatted_df.orderBy("conv_id", "part", "share")
    )

    assert (
        deduplicated["conv_id"],
        deduplicated["share"],
        len(deduplicated["chosen"]),
    ) == (2, 0, 10)
    assert sum(chunk["prompt_turns"] for chunk in chunks) == 301
    for side, reply in zip(preferences.SIDES, ("yes", "no")):
        all_turns = [turn for chunk in chunks for turn in normalise_turns(chunk[side])]
        assert max(len(chunk[side]) for chunk in chunks) <= 40
        assert all_turns[300:302] == [("user", "question"), ("assistant", reply)]
        assert sorted(all_turns[:301] + all_turns[302:]) == sorted(
            turn[1:] for turn in common_turns
        )
        assert "".join(chunk["prompt"] for chunk in chunks) == render_chatml(
            all_turns[:301]
        )
        assert "".join(
            chunk[f"{side}_completion"] for chunk in chunks
        ) == render_chatml(all_turns[301:])


def test_empty_table(spark):
    formatted_df = preferences.format_conversations(
        create_small_dataframe(spark, [], TURN_ROW_SCHEMA)
    )
    assert preferences.tokenize_preferences(formatted_df).collect() == []
