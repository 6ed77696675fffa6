import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from finmart.llm import suffixes
from finmart.llm.arrays import lengths_to_offsets
from finmart.llm.queries import repeated_passages
from finmart.llm.string_sort import byte_words, multikey_quicksort, string_keys
from finmart.llm.suffix_dedup import find_repeats, remove_repeats
from finmart.llm.suffixes import Layout, Suffixes, partition_suffixes
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    read_corpus_table,
    with_conflicting_columns,
)
from tests.support import to_multiset, export_dir


def deduplicate_brute_force(rows, length=50):
    """Yield (document ID, byte count, removed byte count, removed spans, remaining bytes) for each row."""
    ranked = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(ranked, key=lambda row: -row[1]):
        min_rank_by_window.update(
            (text[offset : offset + length], rank)
            for offset in range(len(text) - length + 1)
        )
    for doc_id, rank, text in ranked:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if min_rank_by_window[text[offset : offset + length]] < rank:
                removal_mask[offset : offset + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def outcome(rows):
    return to_multiset(
        [
            (row.doc_id, row.n_bytes, row.n_removed, tuple(row.spans), bytes(row.kept))
            for row in rows
        ]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\x7f", max_size=20).map(lambda text: b"shared " + text.encode()),
        max_size=60,
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(strings):
    lengths = np.array([len(string) for string in strings], int)
    words = byte_words(np.frombuffer(b"".join(strings), np.uint8), padding=32)
    ranks = multikey_quicksort(
        np.zeros(len(strings), int),
        string_keys(words, lengths_to_offsets(lengths)[:-1], lengths),
    )
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


def test_every_window_belongs_to_exactly_one_suffix(monkeypatch):
    monkeypatch.setattr(suffixes, "_BYTES_AT_ONCE", 333)
    monkeypatch.setattr(suffixes, "_WINDOWS_AT_ONCE", 100)
    texts = [generate_text(1, 300).encode(), b"", b"x" * 49, b"y" * 50, b"ab" * 400]
    batch = pa.record_batch({"doc": range(5), "variant": [0] * 5, "text": texts})
    windows = [
        (doc_id, start + step, chunk.data[offset + step : offset + step + 50].tobytes())
        for chunk in Suffixes.of_documents(batch, Layout(50))
        for doc_id, start, offset, length in zip(
            chunk.doc, chunk.start, chunk.at, chunk.length
        )
        for step in range(length - 49)
    ]
    assert windows == [
        (doc_id, offset, text[offset : offset + 50])
        for doc_id, text in enumerate(texts)
        for offset in range(len(text) - 49)
    ]


def collect_contexts(chunks):
    return sorted(
        (doc_id, start, before, chunk.data[offset : offset + length].tobytes())
        for chunk in chunks
        for doc_id, start, before, offset, length in zip(
            chunk.doc, chunk.start, chunk.before, chunk.at, chunk.length
        )
    )


@pytest.mark.parametrize(
    "most_held, one_block_per_bucket", [(10**6, True), (300, False)]
)
def test_blocks_span_batches_and_preserve_all_suffixes(
    monkeypatch, most_held, one_block_per_bucket
):
    monkeypatch.setattr(suffixes, "_MOST_HELD", most_held)
    monkeypatch.setattr(suffixes, "_CONTEXTS_AT_ONCE", 100)
    layout = Layout(50)
    texts = [[generate_text(seed, 300).encode(), b""] for seed in range(8)] + [
        [b"x" * 40, b"y" * 40]
    ]
    batches = [
        pa.record_batch({"doc": [n, -n], "variant": [0, 0], "text": pair})
        for n, pair in enumerate(texts)
    ]
    chunks = [
        chunk for batch in batches for chunk in Suffixes.of_documents(batch, layout)
    ]
    blocks = pa.Table.from_batches(
        partition_suffixes(batches, np.sort(chunks[0].keys())[::10], layout)
    )
    assert collect_contexts([Suffixes.from_blocks(blocks, layout)]) == collect_contexts(
        chunks
    )
    assert (len(blocks["bucket"].unique()) == len(blocks)) == one_block_per_bucket


@pytest.mark.parametrize(
    "length, bucket_bytes", [(50, 1000), (50, 10**7), (9, 300), (1, 300)]
)
def test_frequent_passages_and_near_misses_match_brute_force(
    spark, scratch, length, bucket_bytes
):
    rng = random.Random(length)
    passage = generate_text(0, 60)
    rows = []
    for doc_id in rng.sample(range(-200, 200), 150):
        start = rng.randrange(200)
        segments = [
            generate_text(doc_id + 1000, 8),
            passage[start : start + rng.randint(40, 70)],
            "ab" * rng.randint(0, 40),
        ]
        segments += [passage[:90]] * (doc_id % 3 == 0) + [
            "".join(rng.choices("\0\0\0\0\0\0\0\0\0\0\0\0x", k=70))
        ]
        rows.append((doc_id, "".join(rng.sample(segments, len(segments)))))
    actual = find_repeats(
        make_documents(spark, rows), scratch, length, bucket_bytes
    ).collect()
    assert outcome(actual) == to_multiset(list(deduplicate_brute_force(rows, length)))


def test_deduplication_handles_edge_cases(spark, scratch):
    shared_text = "0123456789" * 5
    base_text = generate_text(1, 30)
    long_text = generate_text(2, 60_000)
    rows = [
        (1, f"é{shared_text}"),
        (2, f"x©{shared_text}ö"),
        (3, shared_text),
        (4, shared_text[:49]),
        (5, None),
        (6, ""),
    ]
    rows += [
        (7, base_text + base_text),
        (7, base_text + base_text),
        (7, f"{base_text}{shared_text}"),
        (None, f"?{base_text}"),
        (None, generate_text(3, 30)),
    ]
    rows += [(8, long_text), (9, f"!{long_text}")]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    actual = find_repeats(docs_df.selectExpr("*", "'old' AS spans"), scratch).collect()
    assert outcome(actual) == to_multiset(list(deduplicate_brute_force(rows)))

    deduped_rows = remove_repeats(docs_df, scratch).collect()
    # U+00A9 in document 2 shares its last UTF-8 byte with U+00E9 in document 1, so the whole character is removed.
    trimmed_rows = [(2, "xö"), (7, base_text), (None, "?"), (9, "!")]
    assert to_multiset([row[:2] for row in deduped_rows]) == to_multiset(
        [rows[0], *rows[3:8], *rows[10:12], *trimmed_rows]
    )
    assert preserves_conflicting_columns([*actual, *deduped_rows])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_input_without_a_full_window_is_unchanged(spark, scratch, rows):
    assert to_multiset(
        remove_repeats(make_documents(spark, rows), scratch)
    ) == to_multiset(rows)


def test_query_matches_brute_force(spark):
    expected = deduplicate_brute_force(
        [(doc["doc_id"], doc["text"]) for doc in read_corpus_table("documents")]
    )
    digests = [
        (*row[:3], len(spans), hashlib.sha256(deduped).hexdigest())
        for *row, spans, deduped in expected
    ]
    assert to_multiset(repeated_passages(spark, export_dir("sf0.01"))) == to_multiset(
        digests
    )
