import hashlib
import random
from collections import defaultdict

import pytest

from finmart.llm.decontamination import drop_contaminated, find_contamination
from finmart.llm.postings import build_index, search_phrases
from finmart.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    split_words,
    get_physical_plan,
    generate_text,
    read_corpus_table,
    with_conflicting_columns,
)
from tests.support import to_multiset, export_dir, make_df

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven"


def make_benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_blocks(spark, scratch, slop):
    rng = random.Random(slop)
    words_by_doc_id = {
        doc_id: rng.choices("aaaabbcdeé", k=rng.randint(0, 40)) for doc_id in range(60)
    }
    phrases = [(str(n), rng.choices("abcdeéz", k=rng.randint(1, 5))) for n in range(40)]
    expected = []
    for doc_id, words in words_by_doc_id.items():
        for query_id, terms in phrases:
            for start in (pos for pos, word in enumerate(words) if word == terms[0]):
                nearest_matches = [
                    min(
                        (
                            (abs(pos - start - offset), pos)
                            for pos, word in enumerate(words)
                            if word == term
                        ),
                        default=(99, 0),
                    )
                    for offset, term in enumerate(terms)
                ]
                if max(nearest_matches)[0] <= slop:
                    expected.append(
                        (
                            doc_id,
                            query_id,
                            start,
                            max(pos for _, pos in nearest_matches) + 1,
                            max(nearest_matches)[0],
                        )
                    )
    docs = make_documents(
        spark,
        [
            (doc_id, "-".join(words).replace("a", "A"))
            for doc_id, words in words_by_doc_id.items()
        ],
    )
    index = build_index(docs, scratch, segment_bytes=300)
    queries_df = make_df(
        spark,
        "query_id string, terms array<string>",
        [*phrases, ("empty", []), ("null", None)],
    )
    matches_df = search_phrases(index, queries_df, scratch, slop, block_bytes=400)
    assert to_multiset(
        matches_df.select("doc_id", "query_id", "start", "end", "distance")
    ) == to_multiset(expected)


def test_search_handles_segments_split_across_partitions_and_batches(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    docs = make_documents(
        session,
        [
            (doc_id, f"{generate_text(doc_id, doc_id)} {BENCHMARK_TEXT}")
            for doc_id in range(30)
        ],
    )
    index = build_index(docs, scratch, segment_bytes=300)
    index = session.read.parquet(*index.inputFiles())
    repartitioned_index = index.filter("segment % 2 = 0").unionByName(
        index.filter("segment % 2 = 1").repartition(3, "term")
    )
    matches_df = search_phrases(
        repartitioned_index,
        make_df(
            session, "query_id int, terms array<string>", [(1, BENCHMARK_TEXT.split())]
        ),
        scratch,
    )
    assert to_multiset(matches_df.select("doc_id", "start")) == to_multiset(
        [(doc_id, doc_id) for doc_id in range(30)]
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, scratch):
    rows = [
        (
            1,
            f"Before: {BENCHMARK_TEXT.upper()}! between, two three four five six seven eight nine ten eleven",
        ),
        (2, "one two three four five"),
        (3, "six seven eight nine ten"),
        (4, "one two three four five extra six seven eight nine ten"),
        (5, None),
        (6, ""),
        (7, "a Short Item"),
        (7, "a Short Item"),
        (None, "nameless"),
        (None, "ÉTÉ"),
        (8, "filler " * 400_000 + "short item"),
    ]
    items = [
        (10, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (2, "short item"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "nameless"), (5, "été")]
    docs, items = with_conflicting_columns(
        make_documents(spark, rows, 1)
    ), with_conflicting_columns(make_benchmark(spark, items))
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.spans),
            tuple(row["items"]),
            tuple(row.near_items),
        )
        for row in find_contamination(docs, items, scratch).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        [
            (1, 23, 21, ((1, 12), (13, 23)), ("10", "9"), ()),
            (2, 5, 0, (), (), ()),
            (3, 5, 0, (), (), ()),
            (4, 11, 0, (), (), ("10", "9")),
            (5, 0, 0, (), (), ()),
            (6, 0, 0, (), (), ()),
            *[(7, 3, 2, ((1, 3),), ("2",), ())] * 2,
            (None, 1, 1, ((0, 1),), (), ()),
            (None, 1, 0, (), (), ()),
            (8, 400_002, 2, ((400_000, 400_002),), ("2",), ()),
        ]
    )
    clean_rows = drop_contaminated(docs, items, scratch).collect()
    assert to_multiset([row[:2] for row in clean_rows]) == to_multiset(
        [*rows[1:6], rows[9]]
    )
    assert preserves_conflicting_columns(clean_rows)


def test_dropping_few_contaminated_documents_does_not_shuffle_text(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = make_df(
        session, "doc_id long, text string", [(1, BENCHMARK_TEXT), (2, "clean")]
    )
    clean_df = drop_contaminated(
        docs, make_benchmark(session, [(1, BENCHMARK_TEXT)]), scratch
    )
    assert "hashpartitioning" not in get_physical_plan(
        clean_df
    ) and clean_df.collect() == [(2, "clean")]


def test_empty_tables(spark, scratch):
    assert (
        find_contamination(
            make_documents(spark, []),
            make_benchmark(spark, [(1, BENCHMARK_TEXT)]),
            scratch,
        ).collect()
        == []
    )
    (row,) = find_contamination(
        make_documents(spark, [(1, generate_text(1, 20))]),
        make_benchmark(spark, []),
        scratch,
    ).collect()
    assert (row.n_words, row.contaminated) == (20, False)


def test_benchmark_contamination_matches_brute_force(spark):
    item_ids_by_ngram = defaultdict(set)
    for item in read_corpus_table("benchmark"):
        terms = split_words(item["text"])
        for start in range(len(terms) - 9):
            item_ids_by_ngram[tuple(terms[start : start + 10])].add(
                str(item["item_id"])
            )
    expected = []
    for doc in read_corpus_table("documents"):
        terms = split_words(doc["text"])
        hit_positions = set()
        item_ids = set()
        for start in range(len(terms)):
            if matched_ids := item_ids_by_ngram.get(tuple(terms[start : start + 10])):
                hit_positions = hit_positions | set(range(start, start + 10))
                item_ids = item_ids | matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(terms),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(
        benchmark_contamination(spark, export_dir("sf0.01")).drop("n_near_items")
    ) == to_multiset(expected)
