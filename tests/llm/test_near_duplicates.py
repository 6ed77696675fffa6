import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from finmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from finmart.llm.queries import near_duplicate_components
from finmart.llm.spanning import spanning_stars
from finmart.llm.trie_join import trie_self_join
from tests.llm.corpus import (
    make_clustered_fingerprints,
    hamming_distance,
    make_documents,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
    read_corpus_table,
    with_conflicting_columns,
)
from tests.support import to_multiset, export_dir, make_df


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def compute_expected_components(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = {value: {value} for _, value in fingerprints}
    for a, b in combinations(list(components), 2):
        if hamming_distance(a, b) <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, value in fingerprints
                    if value in components[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize("max_distance, subtree_size", [(2, 10_000), (3, 40)])
def test_trie_join_matches_brute_force(spark, scratch, max_distance, subtree_size):
    values = make_clustered_fingerprints()
    expected = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    fingerprints_df = make_df(spark, "fingerprint long", [(value,) for value in values])
    actual = trie_self_join(
        fingerprints_df, max_distance, scratch, subtree_size
    ).collect()
    assert expected and to_multiset([sorted(pair) for pair in actual]) == to_multiset(
        expected
    )


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {frozenset(nodes) for nodes in components.values() if len(nodes) > 1}


def collect_star_edges(batches, chunk_size):
    schema = pa.schema({"src": pa.int64(), "dst": pa.int64()})
    edges = (
        pa.record_batch([[a for a, _ in batch], [b for _, b in batch]], schema)
        for batch in batches
    )
    return [
        (row["src"], row["dst"])
        for batch in spanning_stars(edges, chunk_size)
        for row in batch.to_pylist()
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(-30, 30), st.integers(-30, 30)), max_size=12)
    ),
    st.integers(1, 60),
)
def test_spanning_stars_preserve_connected_components(batches, chunk_size):
    assert find_connected_components(
        collect_star_edges(batches, chunk_size)
    ) == find_connected_components(edge for batch in batches for edge in batch)


def test_clique_and_chain_each_reduce_to_one_star():
    chain = random.Random(0).sample(range(100, 600), 500)
    star_edges = collect_star_edges(
        [list(combinations(range(50), 2)), list(zip(chain, chain[1:]))], 10_000
    )
    assert star_edges == [(0, node) for node in range(1, 50)] + [
        (100, node) for node in range(101, 600)
    ]


def test_groups_are_transitive_and_handle_edge_cases(spark, scratch):
    rng, edited_words, rows = random.Random(1), generate_text(1, 1500).split(), []
    for doc_id in range(60, 20, -1):
        edited_words[rng.randrange(1500)] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(edited_words)))
    rows += [(doc_id, "One copy\tof MANY") for doc_id in range(100, 140)] + [
        (99, "one  copy of many\n")
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (None, "twice"),
        (None, "alone"),
    ]
    rows += [(-5, "É a"), (6, "é a"), (8, generate_text(8, 70_000))]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    expected = compute_expected_components(rows)
    actual = near_duplicate_groups(docs_df, scratch).collect()
    assert to_multiset(
        [(doc_id, value % 2**64, min_id) for doc_id, value, min_id in actual]
    ) == to_multiset(expected)
    assert any(
        hamming_distance(a[1], b[1]) > 2 and a[2] == b[2]
        for a, b in combinations(expected[:40], 2)
    )

    deduped_rows = drop_near_duplicates(docs_df, scratch).collect()
    assert to_multiset([row[:2] for row in deduped_rows]) == to_multiset(
        {row for row, (doc_id, _, min_id) in zip(rows, expected) if doc_id == min_id}
    )
    assert preserves_conflicting_columns(deduped_rows)


def test_texts_are_shuffled_once(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deduped_df = drop_near_duplicates(
        make_df(session, "doc_id long, text string", [(1, "a"), (2, "b")]), scratch
    )
    above_window, _, below_window = get_physical_plan(deduped_df).partition("Window [")
    assert (
        "SortMergeJoin" in above_window
        and "Exchange" not in above_window
        and "Exchange" in below_window
    )


def test_empty_table(spark, scratch):
    assert drop_near_duplicates(make_documents(spark, []), scratch).collect() == []


def test_query_matches_brute_force(spark):
    expected = compute_expected_components(
        [(doc["doc_id"], doc["text"]) for doc in read_corpus_table("documents")]
    )
    result_df = near_duplicate_components(spark, export_dir("sf0.01"))
    assert to_multiset(result_df) == to_multiset(
        [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected]
    )
