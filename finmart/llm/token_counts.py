"""Document token counts, broken down by field or section.

Encoding sections separately gives counts that do not sum to the document total, because tokens cross section
boundaries. Each document is instead encoded once, as in training, and its token character spans are interval-joined
to its sections. Both are sorted and in the same row, so the join is a binary search and needs no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.arrays import lengths_to_offsets
from finmart.llm.columns import text_bytes, with_struct_fields
from finmart.llm.tokenizer import Tokenizer

# Rules for assigning a token that overlaps several sections. Each returns np.lexsort keys, primary key last.
CROSSING_RULES = {
    "largest": lambda section_idx, overlap: (section_idx, -overlap),
    "first": lambda section_idx, overlap: (section_idx,),
    "last": lambda section_idx, overlap: (-section_idx,),
}

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_unassigned long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text``, treating nulls as empty, and record their offsets in ``sections``."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    sections, start = [], F.lit(0).cast("long")
    for name, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.withColumns(
        {"text": F.concat_ws(separator, *values), "sections": F.array(sections)}
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | None = None,
    rule: str = "largest",
) -> DataFrame:
    """Add each row's total ``n_tokens`` and a ``sections`` array with per-section ``n_tokens``.

    ``sections`` is an array of (``name``, ``start``, ``end``) with code point offsets, end exclusive. If it is omitted
    or null, each line, including its line feed, is a section. Returned sections are sorted by start and clipped to
    the text bounds and to the end of preceding sections. Null starts and ends default to the text bounds.

    Each token is counted once. ``n_crossing`` counts tokens that cross a section boundary; ``rule`` assigns them to
    the ``first`` or ``last`` overlapping section, or to the one with the ``largest`` overlap (ties go to the first).
    ``n_unassigned`` counts tokens that overlap no section. Null or empty text has no tokens and no lines. Rows are
    processed independently.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"rule must be one of {', '.join(CROSSING_RULES)}")

    @F.arrow_udf(_COUNTS_SCHEMA)
    def count_tokens_udf(texts: pa.Array, section_lists: pa.Array) -> pa.Array:
        section_type = pa.struct(
            {
                "name": pa.string(),
                **dict.fromkeys(("start", "end", "n_tokens"), pa.int64()),
            }
        )
        count_fields = dict.fromkeys(
            ("n_tokens", "n_crossing", "n_unassigned"), pa.int64()
        )
        rows = [
            _count(
                text.as_py().decode(errors="replace"),
                row_sections.as_py(),
                tokenizer,
                rule,
            )
            for text, row_sections in zip(texts, section_lists)
        ]
        return pa.array(
            rows, pa.struct({**count_fields, "sections": pa.list_(section_type)})
        )

    if sections is not None:
        sections = F.transform(
            sections,
            lambda section: F.struct(section["name"], section["start"], section["end"]),
        )
    return with_struct_fields(
        docs, count_tokens_udf(text_bytes(), F.lit(sections).cast(_SECTIONS_SCHEMA))
    )


def _count(
    text: str, sections: list[dict] | None, tokenizer: Tokenizer, rule: str
) -> tuple:
    names, starts, ends = (
        _line_sections(text)
        if sections is None
        else _make_disjoint(sections, len(text))
    )
    token_starts, token_ends = tokenizer.character_spans(text)
    counts, n_crossing = attribute_tokens(token_starts, token_ends, starts, ends, rule)
    section_rows = list(zip(names, starts.tolist(), ends.tolist(), counts.tolist()))
    return (
        len(token_starts),
        n_crossing,
        len(token_starts) - int(counts.sum()),
        section_rows,
    )


def _line_sections(text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    lines = text.removesuffix("\n").split("\n") if text else []
    bounds = np.minimum(
        lengths_to_offsets([len(line) + 1 for line in lines]), len(text)
    )
    return ["line"] * len(lines), bounds[:-1], bounds[1:]


def _make_disjoint(
    sections: list[dict], text_length: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    sections = sorted(sections, key=lambda section: section["start"] or 0)
    starts = np.array([section["start"] or 0 for section in sections], np.int64).clip(
        0, text_length
    )
    ends = np.array(
        [
            text_length if section["end"] is None else section["end"]
            for section in sections
        ],
        np.int64,
    )
    ends = np.maximum.accumulate(ends.clip(starts, text_length))
    return (
        [section["name"] for section in sections],
        np.maximum(starts, np.append(0, ends)[:-1]),
        ends,
    )


def attribute_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, int]:
    """Interval-join sorted tokens to sorted, disjoint sections.

    Return the token count per section and the number of boundary-crossing tokens. The tokens overlapping a section
    form a contiguous range, in which only the first and last can extend beyond the section.
    """
    first_overlap = token_ends.searchsorted(starts, "right")
    after_overlap = token_starts.searchsorted(ends)
    first_inside = token_starts.searchsorted(starts)
    after_inside = token_ends.searchsorted(ends, "right")
    counts = np.maximum(after_inside - first_inside, 0)
    at_start = np.flatnonzero((first_overlap < first_inside) & (starts < ends))
    at_end = np.flatnonzero((after_inside < after_overlap) & (starts < ends))
    if not len(at_start) + len(at_end):
        return counts, 0
    section_idx = np.append(at_start, at_end)
    token = np.append(first_overlap[at_start], after_inside[at_end])
    overlap = np.minimum(token_ends[token], ends[section_idx]) - np.maximum(
        token_starts[token], starts[section_idx]
    )
    sort_order = np.lexsort((*CROSSING_RULES[rule](section_idx, overlap), token))
    assigned_sections = section_idx[sort_order][
        np.diff(token[sort_order], prepend=-1) != 0
    ]
    return counts + np.bincount(assigned_sections, minlength=len(counts)), len(
        assigned_sections
    )
