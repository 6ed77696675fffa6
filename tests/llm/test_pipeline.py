import pytest

import corpus_pipeline
from finmart.llm.tables import CORPUS_TABLES, read_corpus
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

PASSAGE = generate_text(7001, 60)
QUESTION = generate_text(7002, 15)
TOXIC, COPY, NEAR_COPY, FIRST_QUOTE, SECOND_QUOTE, ONLY_QUOTE, LEAK, NULL, EMPTY = (
    range(200, 209)
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus of clean documents (0-59), labelled toxic documents (100-129) and one document per test case."""
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
    # "quaxling" is a synthetic stand-in for a toxic term.
    texts |= {
        doc_id: " quaxling ".join(generate_text(doc_id * 10 + n, 30) for n in range(5))
        for doc_id in [*range(100, 130), TOXIC]
    }
    texts |= {
        COPY: texts[1],
        NEAR_COPY: texts[2].replace(" ", "  ").replace("a", "A"),
        NULL: None,
        EMPTY: "",
    }
    texts |= {
        doc_id: f"{generate_text(doc_id, 100)}{doc_id}{PASSAGE}"
        for doc_id in (FIRST_QUOTE, SECOND_QUOTE)
    }
    texts |= {
        ONLY_QUOTE: PASSAGE,
        LEAK: f"{generate_text(LEAK, 100)} {QUESTION}",
        None: generate_text(7003, 50),
    }
    docs = [
        (doc_id, text, None, [None, "a", "b"][len(text or "") % 3], text and len(text))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": [(*row[:4], row[4] or None) for row in [*docs, docs[0]]],
        "labels": [
            (doc_id, None, int(doc_id >= 100))
            for doc_id in [*range(40), *range(100, 130)]
        ],
        "benchmark": [(1, QUESTION)],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        make_df(spark, CORPUS_TABLES[name], rows).coalesce(2).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, scratch, corpus):
    docs_df = with_conflicting_columns(read_corpus(spark, corpus, "documents"))
    input_dtypes = docs_df.dtypes
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch.store(stage(spark, docs_df, corpus))
        rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes and preserves_conflicting_columns(rows)
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [
        {*range(100, 130), TOXIC},
        {COPY, NEAR_COPY, EMPTY},
        {ONLY_QUOTE},
        {LEAK},
    ]
    assert len(rows) == len(remaining_ids) and all(
        row.n_chars == (row.text and len(row.text)) for row in rows
    )
    text_by_id = {row.doc_id: row.text for row in rows}
    assert (
        text_by_id[FIRST_QUOTE].endswith(PASSAGE)
        and text_by_id[SECOND_QUOTE]
        == f"{generate_text(SECOND_QUOTE, 100)}{SECOND_QUOTE}"
    )
    assert all(text_by_id[doc_id] == generate_text(doc_id, 150) for doc_id in range(60))


def test_mix_contains_only_documents_that_pass_all_stages(spark, corpus):
    mix_rows = corpus_pipeline.run(spark, corpus).collect()
    assert {row.doc_id for row in mix_rows} <= {
        *range(60),
        FIRST_QUOTE,
        SECOND_QUOTE,
        None,
    }
    word_counts = [
        sum(row.n_words for row in mix_rows if row.source == source)
        for source in ("a", "b", None)
    ]
    assert word_counts == pytest.approx(
        [sum(word_counts) * weight / 6 for weight in (1, 2, 3)], abs=1.5
    )


def test_every_stage_handles_empty_table(spark, corpus):
    docs_df = make_df(spark, CORPUS_TABLES["documents"], [])
    assert [
        stage(spark, docs_df, corpus).collect() for _, stage in corpus_pipeline.STAGES
    ] == [[]] * 5
