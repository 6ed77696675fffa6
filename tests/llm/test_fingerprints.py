import math
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from finmart.llm.block_tables import block_table_join
from finmart.llm.fingerprints import (
    fingerprint_documents,
    hamming_neighbours,
    hamming_similarity,
)
from tests.llm.corpus import (
    make_clustered_fingerprints,
    hamming_distance,
    make_documents,
    split_words,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def weighted_simhash(text):
    votes = [0] * 64
    for term, count in Counter(
        word.encode() for word in split_words((text or "").lower())
    ).items():
        weight, term_hash = int(
            4 * (1 + math.log(count)) * min(len(term), 10)
        ), xxhash.xxh64_intdigest(term, 42)
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def test_fingerprints_match_brute_force_on_edge_cases(spark):
    rows = [
        (1, generate_text(1, 300)),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "tie eit"),
        (6, "ÉTÉ, été"),
    ]
    rows += [
        (7, generate_text(7, 100_000)),
        (None, "no id"),
        (8, "one text"),
        (8, "another"),
    ]
    result_df = fingerprint_documents(
        with_conflicting_columns(make_documents(spark, [*rows, rows[0]]))
    )
    assert "Python" not in get_physical_plan(result_df) and result_df.columns == [
        "doc_id",
        "fingerprint",
    ]
    assert to_multiset(
        [(doc_id, value % 2**64) for doc_id, value in result_df.collect()]
    ) == to_multiset([(doc_id, weighted_simhash(text)) for doc_id, text in rows])


def test_similarity_decreases_as_more_words_are_edited(spark):
    words = generate_text(1, 900).split()
    replacements = generate_text(2, 900).split()
    rows = [
        (n_edits, " ".join(words[: 900 - n_edits] + replacements[:n_edits]))
        for n_edits in (0, 9, 300, 900)
    ]
    fingerprints_df = fingerprint_documents(make_documents(spark, rows))
    original = F.lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    similarity = dict(
        fingerprints_df.select(
            "doc_id", hamming_similarity(F.col("fingerprint"), original)
        ).collect()
    )
    assert 1 == similarity[0] >= similarity[9] > 0.9 > similarity[300] > similarity[900]


@pytest.mark.parametrize(
    "radius, key_blocks, bucket_size", [(3, 3, 512), (2, 1, 30), (0, 1, 512)]
)
def test_block_table_join_returns_each_pair_within_radius_once(
    spark, scratch, radius, key_blocks, bucket_size
):
    values = make_clustered_fingerprints()
    expected = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(values, 2)
        if hamming_distance(a, b) <= radius
    ]
    fingerprints_df = make_df(spark, "fingerprint long", [(value,) for value in values])
    assert to_multiset(
        block_table_join(fingerprints_df, radius, scratch, key_blocks, bucket_size)
    ) == to_multiset(expected)


def test_hamming_neighbours_counts_duplicates_and_breaks_ties(spark, scratch):
    rows = [
        (5, 0b0),
        (5, 0b0),
        (None, 0b0),
        (7, 0b1),
        (6, 0b10),
        (1, 0b1111),
        (2, -1),
        (3, None),
    ]
    fingerprints_df = with_conflicting_columns(
        make_df(spark, "doc_id long, fingerprint long", rows)
    )
    assert to_multiset(hamming_neighbours(fingerprints_df, scratch)) == to_multiset(
        [
            *[(5, 0, 5, 4, 6)] * 2,
            (None, 0, 5, 4, 6),
            (7, 1, 7, 5, 5),
            (6, 2, 6, 5, 5),
            (1, 15, 1, 2, 6),
            (2, -1, 2, 0, None),
            (3, None, None, None, None),
        ]
    )


def test_empty_table(spark, scratch):
    assert (
        hamming_neighbours(
            fingerprint_documents(make_documents(spark, [])), scratch
        ).collect()
        == []
    )
