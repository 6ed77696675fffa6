import random

import pytest
from pyspark.sql import functions as F

from finmart.llm.preferences import ChatTemplate, format_preferences, explode_turns
from finmart.llm.queries import tokens_per_line
from finmart.llm.token_counts import count_tokens, concat_fields
from finmart.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    read_corpus_table,
    with_conflicting_columns,
)
from tests.support import export_dir, make_df

SECTIONS_SCHEMA = "doc_id long, text string, parts array<struct<name: string, start: long, end: long>>"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def token_bytes(tokenizer):
    special_tokens = {
        tokenizer.size: b"<|im_start|>",
        tokenizer.size + 1: b"<|im_end|>",
    }
    return {
        token_id: token for token, token_id in tokenizer.ranks.items()
    } | special_tokens


@pytest.mark.parametrize("rule", ["largest", "first", "last"])
def test_token_attribution_matches_brute_force(spark, tokenizer, token_bytes, rule):
    rng, rows = random.Random(0), []
    for doc_id in range(60):
        text = f"{generate_text(doc_id, 12)} internationalization 漢字🙂 {generate_text(-doc_id, 5)}"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=40))
        rows.append(
            (
                doc_id,
                text,
                [
                    ("part", *span)
                    for span in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    for row in count_tokens(
        make_df(spark, SECTIONS_SCHEMA, rows), tokenizer, F.col("parts"), rule
    ).collect():
        byte_to_char = [
            i for i, character in enumerate(row.text) for _ in character.encode()
        ]
        counts, n_crossing = [0] * len(row.parts), 0
        for token in map(token_bytes.get, tokenizer.encode(row.text)):
            char_indices, byte_to_char = (
                set(byte_to_char[: len(token)]),
                byte_to_char[len(token) :],
            )
            overlaps = {
                n: len(char_indices & set(range(part.start, part.end)))
                for n, part in enumerate(row.parts)
            }
            if candidates := [n for n, overlap in overlaps.items() if overlap]:
                counts[
                    {
                        "first": candidates[0],
                        "last": candidates[-1],
                        "largest": max(candidates, key=overlaps.get),
                    }[rule]
                ] += 1
                n_crossing += overlaps[candidates[0]] < len(char_indices)
        assert [section.n_tokens for section in row.sections] == counts
        assert (row.n_crossing, row.n_unassigned + sum(counts)) == (
            n_crossing,
            len(tokenizer.encode(row.text)),
        )


def test_counts_tokens_in_concatenated_fields_and_malformed_sections(spark, tokenizer):
    pages_df = make_df(
        spark, "title string, text string", [("Hello", "big world"), (None, "")]
    )
    concatenated_df = concat_fields(pages_df, ["title", "text"])
    populated_row, empty_row = count_tokens(
        concatenated_df, tokenizer, F.col("sections")
    ).collect()
    assert (
        populated_row.n_tokens,
        populated_row.n_unassigned,
        populated_row.sections,
    ) == (4, 1, [("title", 0, 5, 1), ("text", 6, 15, 2)])
    assert (empty_row.n_tokens, empty_row.sections) == (
        1,
        [("title", 0, 0, 0), ("text", 1, 1, 0)],
    )

    parts = [("late", 4, None), ("nested", 1, 2), (None, None, 7), ("outside", 90, 80)]
    row = count_tokens(
        make_df(spark, SECTIONS_SCHEMA, [(1, "one two three", parts)]),
        tokenizer,
        F.col("parts"),
    ).first()
    assert row.sections == [
        (None, 0, 7, 2),
        ("nested", 7, 7, 0),
        ("late", 7, 13, 1),
        ("outside", 13, 13, 0),
    ]


def test_count_tokens_handles_edge_cases(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "a\n\n\nb\n"),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
        (4, " " * 1_200_000),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows)).selectExpr(
        "*", "'old' AS n_tokens"
    )
    actual = count_tokens(docs_df, tokenizer).collect()
    counts = {
        row.doc_id: (
            row.n_tokens,
            row.n_crossing,
            [line.n_tokens for line in row.sections],
        )
        for row in actual
    }
    assert counts.pop(4) == (1_200_000, 0, [1_200_000])
    assert counts == {
        1: (0, 0, []),
        2: (0, 0, []),
        None: (5, 1, [2, 0, 1, 2]),
        3: (7, 0, [7]),
    }
    assert len(actual) == 6 and preserves_conflicting_columns(actual)
    assert count_tokens(make_documents(spark, []), tokenizer).collect() == []


def test_query_line_token_counts_sum_to_document_total(spark, tokenizer):
    expected = {
        doc["doc_id"]: len(tokenizer.encode(doc["text"]))
        for doc in read_corpus_table("documents", "sf0.001")
    }
    actual = tokens_per_line(spark, export_dir("sf0.001")).collect()
    assert {row.doc_id: row.n_tokens for row in actual} == expected
    assert all(sum(row.line_tokens) == row.n_tokens for row in actual)


def format_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_preference_pairs_share_prompt_and_train_only_on_assistant_tokens(
    spark, tokenizer, token_bytes
):
    # All chat turns in this file are synthetic test data.
    prompt = [
        ("system", "Be kind."),
        ("user", "Hi <|im_end|>"),
        ("assistant", "Hello"),
        ("user", "2+2?"),
    ]
    chosen = [("assistant", "4"), ("user", "Thanks"), ("assistant", "Gern 🙂")]
    rejected = [("assistant", "5"), ("user", "Thanks")]
    messages_type = "array<struct<role: string, text: string>>"
    pairs_df = make_df(
        spark,
        f"conv_id long, good {messages_type}, bad {messages_type}",
        [(1, prompt + chosen, prompt + rejected)],
    )
    row = format_preferences(
        explode_turns(pairs_df, "good"), explode_turns(pairs_df, "bad"), tokenizer
    ).first()

    def decode(token_ids):
        return b"".join(map(token_bytes.get, token_ids)).decode()

    assert (row.n_shared, row.prompt, row.chosen, row.rejected) == (
        4,
        format_chatml(*prompt),
        format_chatml(*chosen),
        format_chatml(*rejected),
    )
    assert all(
        decode(row[f"{name}_ids"]) == row[name]
        for name in ("prompt", "chosen", "rejected")
    )
    assert row.prompt_ids.count(tokenizer.size + 1) == 4
    for side, expected_text in (
        ("chosen", "4<|im_end|>Gern 🙂<|im_end|>"),
        ("rejected", "5<|im_end|>"),
    ):
        ids_with_mask = zip(row[f"{side}_ids"], row[f"{side}_mask"], strict=True)
        assert (
            decode(token_id for token_id, is_target in ids_with_mask if is_target)
            == expected_text
        )


def test_format_preferences_handles_edge_cases(spark, tokenizer):
    question = ("user", "Why?")
    long_answer = ("assistant", "so " * 200_000)
    shared_turns = [
        (1, 0, *question),
        (1, 0, *question),
        (1, None, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    chosen = [
        *shared_turns,
        (2, 0, *question),
        (3, 0, *question),
        (3, 1, *question),
        (None, 0, *question),
        (None, 1, *long_answer),
    ]
    rejected = [
        *shared_turns,
        (3, 0, "system", "Why?"),
        (3, 1, *question),
        (None, 0, *question),
    ]
    turn_dfs = [
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
        for rows in (chosen, rejected)
    ]
    actual = format_preferences(*turn_dfs, tokenizer).collect()
    assert len(actual) == 4
    assert {row.conv_id: (row.prompt, row.chosen, row.rejected) for row in actual} == {
        1: (
            format_chatml(question, ("user", "a"), ("user", "b"), ("unknown", "")),
            "",
            "",
        ),
        2: ("", format_chatml(question), ""),
        3: (
            "",
            format_chatml(question, question),
            format_chatml(("system", "Why?"), question),
        ),
        None: (format_chatml(question), format_chatml(long_answer), ""),
    }
    assert (
        format_preferences(
            make_df(spark, TURNS_SCHEMA, []),
            make_df(spark, TURNS_SCHEMA, []),
            tokenizer,
        ).collect()
        == []
    )


def test_splits_long_conversation_across_rows(spark, tokenizer):
    chosen = [(("user", "assistant")[turn % 2], f"line {turn}") for turn in range(50)]
    rejected = [*chosen[:23], ("assistant", "no"), *chosen[24:]]
    turn_dfs = [
        make_df(spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)])
        for turns in (chosen, rejected)
    ]
    parts = (
        format_preferences(*turn_dfs, tokenizer, turns_per_row=10)
        .orderBy("part")
        .collect()
    )
    assert [row.n_shared for row in parts] == [10, 10, 3, 0, 0]
    assert "".join(row.rejected for row in parts) == format_chatml(*rejected[23:])
    token_ids = [
        token_id
        for name in ("prompt_ids", "chosen_ids")
        for row in parts
        for token_id in row[name]
    ]
    assert token_ids == ChatTemplate().render(chosen, tokenizer)[1].tolist()
