"""Format pairs of chosen and rejected conversations for preference training."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.columns import MAX_LONG, text_bytes, with_struct_fields
from finmart.llm.tokenizer import Tokenizer

TURNS_PER_ROW = 4096

_RENDERED_SCHEMA = (
    "n_shared long, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``<start>role\\ntext<end>\\n`` and defines which turns contribute to the loss.

    The two special tokens use the first two ids after the tokenizer's vocabulary. Inside a role or text they are
    encoded as ordinary text, which prevents special token injection.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(
        self, turns: Sequence[tuple[str, str]], tokenizer: Tokenizer
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Render (role, text) turns as text, token ids and a loss mask, true for the trained role's text and end token."""
        rendered_turns = []
        token_chunks = [np.zeros(0, np.int32)]
        chunk_mask = [False]
        start_ids = [tokenizer.size]
        end_ids = [tokenizer.size + 1]
        newline_ids = tokenizer.encode("\n")
        for role, text in turns:
            rendered_turns.append(f"{self.start}{role}\n{text}{self.end}\n")
            token_chunks += [
                start_ids,
                tokenizer.encode(f"{role}\n"),
                tokenizer.encode(text),
                end_ids,
                newline_ids,
            ]
            chunk_mask += [
                False,
                False,
                role == self.trained_role,
                role == self.trained_role,
                False,
            ]
        return (
            "".join(rendered_turns),
            np.concatenate(token_chunks).astype(np.int32),
            np.repeat(chunk_mask, list(map(len, token_chunks))),
        )


def explode_turns(pairs: DataFrame, messages_col: str) -> DataFrame:
    """Explode ``messages_col``, an array of (``role``, ``text``), into one row per turn with its ``conv_id``."""
    exploded = pairs.select(
        "conv_id", F.posexplode(messages_col).alias("turn", "message")
    )
    return exploded.select("conv_id", "turn", "message.role", "message.text")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render a training pair per ``conv_id`` from two DataFrames of turns (``conv_id``, ``turn``, ``role``, ``text``).

    The longest common prefix of the two sides, compared on turn number, role and text, is rendered once as
    ``prompt`` and ``prompt_ids``; it has ``n_shared`` turns. The remaining turns become the ``chosen`` and ``rejected``
    completions, each with its ``_ids`` and loss ``_mask``. Prompt plus completion reconstructs each side.

    To bound row size, a conversation starts a new ``part`` at each turn number that is a multiple of
    ``turns_per_row``. Concatenating each column in part order reconstructs the full conversation.

    Rows are deduplicated before the single shuffle of the texts. Distinct turns with the same number are ordered
    by role and text, and null turn numbers sort last in the first part. Null text is treated as empty, a null role
    defaults to ``template.missing_role``, and rows with a null ``conv_id`` form one pair. Identical sides have empty
    completions, as does a missing side. Other input columns are dropped.
    """

    def normalize_turns(turns: DataFrame, is_chosen: bool) -> DataFrame:
        message = F.struct(
            F.coalesce(F.col("turn").cast("long"), F.lit(MAX_LONG)).alias("number"),
            F.coalesce("role", F.lit(template.missing_role))
            .cast("binary")
            .alias("role"),
            text_bytes().alias("text"),
        )
        key = F.struct(
            "conv_id", F.expr(f"greatest(turn, 0) DIV {turns_per_row} AS part")
        )
        return turns.select(
            key.alias("key"), message.alias("turn"), F.lit(is_chosen).alias("is_chosen")
        )

    all_turns = normalize_turns(chosen, True).union(normalize_turns(rejected, False))
    parts = all_turns.groupBy("key").agg(
        F.expr("sort_array(collect_set(IF(is_chosen, turn, NULL))) AS good"),
        F.expr("sort_array(collect_set(IF(is_chosen, NULL, turn))) AS bad"),
    )
    # Parts after the first divergence have no shared prompt. Finding them shuffles only keys, not texts.
    divergence_sql = "min(IF(differs, key.part, NULL)) OVER (PARTITION BY key.conv_id)"
    divergence_flags = parts.selectExpr("key", "good <> bad AS differs").selectExpr(
        "key", f"key.part > {divergence_sql} AS forked"
    )

    @F.arrow_udf(_RENDERED_SCHEMA)
    def render(
        chosen_turns: pa.Array, rejected_turns: pa.Array, has_diverged: pa.Array
    ) -> pa.Array:
        fields = {
            "n_shared": pa.int64(),
            "prompt": pa.string(),
            "prompt_ids": pa.list_(pa.int32()),
        }
        for name in ("chosen", "rejected"):
            fields |= {
                name: pa.string(),
                f"{name}_ids": pa.list_(pa.int32()),
                f"{name}_mask": pa.list_(pa.bool_()),
            }
        pairs = zip(
            chosen_turns.to_pylist(),
            rejected_turns.to_pylist(),
            has_diverged.to_pylist(),
        )
        return pa.array(
            [_render_pair(*pair, tokenizer, template) for pair in pairs],
            pa.struct(fields),
        )

    rendered = with_struct_fields(
        parts.join(divergence_flags.filter("forked"), "key", "left"),
        render("good", "bad", "forked"),
    )
    return rendered.select("key.*", "*").drop("key", "good", "bad", "forked")


def _render_pair(
    chosen: list[dict],
    rejected: list[dict],
    has_diverged: bool | None,
    tokenizer: Tokenizer,
    template: ChatTemplate,
) -> tuple:
    def render_turns(turns: list[dict]) -> tuple[str, np.ndarray, np.ndarray]:
        decoded = [
            (
                turn["role"].decode(errors="replace"),
                turn["text"].decode(errors="replace"),
            )
            for turn in turns
        ]
        return template.render(decoded, tokenizer)

    n_shared = (
        0
        if has_diverged
        else sum(
            takewhile(bool, (left == right for left, right in zip(chosen, rejected)))
        )
    )
    prompt, prompt_ids, _ = render_turns(chosen[:n_shared])
    return (
        n_shared,
        prompt,
        prompt_ids,
        *render_turns(chosen[n_shared:]),
        *render_turns(rejected[n_shared:]),
    )
