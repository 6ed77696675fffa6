import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from finmart.llm import toxicity
from finmart.llm.quality import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from finmart.llm.queries import quality_scores, toxicity_scores
from finmart.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    read_corpus_table,
    with_conflicting_columns,
)
from tests.support import export_dir, make_df


def junk(seed):
    return (
        generate_text(seed, 60).replace(" ", "$$$ ")
        if seed % 2
        else f"{generate_text(seed, 1)} " * 80
    )


def generate_toxic_text(seed, n_words=60):
    # "quaxling" is a synthetic toxic word used only in tests.
    return " ".join(
        f"{generate_text(seed + start, 30)} quaxling" for start in range(0, n_words, 30)
    )


def make_labelled_documents(spark, label_col, make_positive_text, make_negative_text):
    """Create 60 documents per class and their labels, including duplicate, conflicting, null and orphaned ones."""
    rows = [(n, make_positive_text(n)) for n in range(60)] + [
        (n, make_negative_text(n)) for n in range(60, 120)
    ]
    labels = [(n, int(n < 60)) for n in range(120)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
        (61, 7),
    ]
    docs = make_documents(spark, [*rows, rows[0], (None, "no id"), (500, None)])
    return with_conflicting_columns(docs), with_conflicting_columns(
        make_df(spark, f"doc_id long, {label_col} int", labels)
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    feature_map = FourierFeatures.draw(
        np.full(3, -9), np.full(3, 9), np.full(3, 2.0), size=20_000, seed=0
    )
    features = feature_map(pa.array(points.tolist()))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(1 + kernel, abs=0.04)


def test_isotonic_curve_pools_violators_by_weight():
    knots, rates = fit_isotonic_curve(
        [(0.0, 2, 0), (0.2, 1, 1), (0.6, 3, 1), (1.0, 4, 4)]
    )
    assert (knots.tolist(), rates.tolist()) == (pytest.approx([0, 0.5, 1]), [0, 0.5, 1])


def test_quality_model_matches_ridge_solution_and_handles_edge_cases(spark):
    docs, labels = make_labelled_documents(
        spark, "quality", lambda n: generate_text(n, 40 + n * n), junk
    )
    model = fit_quality_model(docs, labels, n_features=64)
    examples = (
        docs.filter("doc_id < 120").select("doc_id", document_statistics()).collect()
    )
    features = model.features(pa.array([row[1] for row in examples]))
    targets = np.array([row[0] < 60 for row in examples])
    assert features.T @ (targets - features @ model.weights) == pytest.approx(
        0.03 * model.weights, abs=1e-7
    )

    rows = [
        (1, generate_text(900, 200)),
        (1, generate_text(900, 200)),
        (None, generate_text(901, 200_000)),
        (3, junk(903)),
        (4, None),
        (5, ""),
    ]
    test_df = with_conflicting_columns(make_documents(spark, rows)).selectExpr(
        "*", "'old' AS Score"
    )
    scored_rows = score_quality(test_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert (
        min(scores[1], scores[None]) > 0.7
        and scores[3] < 0.3
        and 0 <= scores[4] == scores[5] <= 1
    )
    assert len(scored_rows) == 6 and preserves_conflicting_columns(scored_rows)
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_toxicity_model_handles_edge_cases(spark):
    docs, labels = make_labelled_documents(
        spark,
        "toxic",
        lambda n: generate_toxic_text(100 * n),
        lambda n: generate_text(n, 60),
    )
    model = fit_toxicity_model(docs, labels, max_examples=100, n_features=128)
    rows = [
        (1, generate_toxic_text(90_000)),
        (1, generate_toxic_text(90_000)),
        (None, generate_toxic_text(7, 200_000)),
        (2, generate_text(902, 200_000)),
    ]
    rows += [(4, None), (5, "")]
    test_df = with_conflicting_columns(make_documents(spark, rows))
    scored_rows = score_toxicity(
        test_df.selectExpr("*", "'old' AS predicted"), model
    ).collect()
    assert {row.doc_id: row.predicted for row in scored_rows} == {
        1: 1,
        None: 1,
        2: 0,
        4: 0,
        5: 0,
    }
    assert len({row.score for row in scored_rows if row.doc_id in (4, 5)}) == 1
    non_toxic_rows = drop_toxic(test_df, model).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == [
        2,
        4,
        5,
    ] and preserves_conflicting_columns([*scored_rows, *non_toxic_rows])
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_few_toxic_examples_produce_small_model_that_generalizes(spark):
    train_rows = [
        (n, generate_toxic_text(1000 * n, 150) if n < 8 else generate_text(n, 150))
        for n in range(80)
    ]
    labels = make_df(
        spark, "doc_id long, toxic int", [(n, int(n < 8)) for n in range(80)]
    )
    model = fit_toxicity_model(make_documents(spark, train_rows), labels)
    test_rows = [
        (n, generate_toxic_text(1000 * n, 150) if n % 2 else generate_text(n, 150))
        for n in range(100, 140)
    ]
    assert len(model.weights) == 128
    assert {
        row.doc_id
        for row in drop_toxic(make_documents(spark, test_rows), model).collect()
    } == {*range(100, 140, 2)}


def test_ngrams_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(1, 50)
    unchunked_counts = Counter(
        np.concatenate(list(toxicity._ngram_buckets(text))).tolist()
    )
    assert unchunked_counts.total() == sum(
        len(text) - length + 1 for length in toxicity.NGRAM_LENGTHS
    )
    monkeypatch.setattr(toxicity, "_PIECE_CHARACTERS", 7)
    assert (
        Counter(np.concatenate(list(toxicity._ngram_buckets(text))).tolist())
        == unchunked_counts
    )


@pytest.mark.parametrize(
    "known, quality, toxic",
    [([], 0.5, 0), ([(1, 1, 1)], 1, 1), ([(1, 0, 0), (2, 0, 0)], 0, 0)],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, known, quality, toxic):
    docs = make_documents(spark, [(1, "some text"), (2, None)], 1)
    labels = make_df(spark, "doc_id long, quality int, toxic int", known)
    model = fit_quality_model(docs, labels, n_features=8)
    assert {row.score for row in score_quality(docs, model).collect()} == {quality}
    assert {
        row.score
        for row in score_toxicity(docs, fit_toxicity_model(docs, labels)).collect()
    } == {toxic}


@pytest.mark.parametrize(
    "query, column, folds, fold",
    [(quality_scores, "quality", 5, 0), (toxicity_scores, "toxic", 4, 2)],
)
def test_held_out_accuracy_per_class(spark, query, column, folds, fold):
    label_by_doc_id = {
        row["doc_id"]: row[column] for row in read_corpus_table("labels", "sf0.1")
    }
    rows = query(spark, export_dir("sf0.1")).collect()
    assert len(rows) == len(read_corpus_table("documents", "sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and label_by_doc_id.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.93
