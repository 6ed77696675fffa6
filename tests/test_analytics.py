"""Test approximate aggregates against their error bounds and ML models for accuracy on held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from finmart.analytics import (
    anomalies,
    forecast,
    fraud_model,
    households,
    merchant_risk,
    queries,
    segments,
)
from finmart.definitions import definition
from finmart.models.staging import TRANSACTIONS
from finmart.models.star import StarSchema
from finmart.operators.skew import SkewLimits
from tests.support import (
    assert_same_rows,
    to_multiset,
    export_dir,
    make_df,
    open_export,
    raw_transactions,
)

LOW_SKEW_LIMITS = SkewLimits(rows_per_part=3, broadcast_rows=0)


@pytest.fixture(scope="module")
def export():
    return export_dir("sf0.01")


@pytest.fixture(scope="module")
def staged(export):
    return (
        open_export(export)
        .sql(definition("stg_transactions"))
        .to_arrow_table()
        .to_pylist()
    )


def rank_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_households_link_transitively_and_ignore_incomplete_identities(spark, scratch):
    # All names and addresses are synthetic.
    birth_date = date(1990, 1, 1)
    profiles = [
        (5, "Ann", "Lee", birth_date, "1 High St", "1"),
        (4, "ANN", "lee", birth_date, "2 Low St", "2"),
        (9, "Bob", "Ray", birth_date, "2 LOW ST", "2"),
        (1, "Ánn", "Lee", birth_date, "2  Low St", "2"),
        (2, "", "Poe", birth_date, None, "3"),
        (3, "", "Poe", birth_date, None, "3"),
        (None, "Ann", "Lee", birth_date, "1 High St", "1"),
        *((card, f"n{card}", "Roe", None, "Big Tower", "4") for card in range(20, 40)),
    ]
    schema = "card_number int, first_name string, last_name string, date_of_birth date, street string, zip_code string"
    households_df = households.link_households(
        make_df(spark, schema, profiles), scratch, LOW_SKEW_LIMITS
    )
    singletons = [(card, card, 1) for card in (1, 2, 3)]
    assert to_multiset(households_df) == to_multiset(
        [
            *singletons,
            (4, 4, 3),
            (5, 4, 3),
            (9, 4, 3),
            *((card, 20, 20) for card in range(20, 40)),
        ]
    )


def test_salting_skewed_cards_and_merchants_does_not_change_risk(
    spark, scratch, rough_export
):
    risk_df = merchant_risk.propagate_risk(
        StarSchema(spark, rough_export).stg_transactions,
        scratch,
        limits=LOW_SKEW_LIMITS,
    )
    assert_same_rows(
        risk_df, open_export(rough_export).sql(definition("merchant_risk_propagation"))
    )


def test_approx_active_cards_are_within_five_percent(spark, export, staged):
    cards_by_date = defaultdict(list)
    for row in staged:
        if row["card_number"] is not None and row["transaction_date"]:
            cards_by_date[row["transaction_date"]].append(row["card_number"])
    estimates = queries.approx_active_cards(spark, export).collect()
    assert {row[0]: row.transaction_count for row in estimates} == {
        day: len(cards) for day, cards in cards_by_date.items()
    }
    for row in estimates:
        for window_days, estimate in ((1, row.cards_1d), (30, row.cards_30d)):
            exact_count = len(
                {
                    card
                    for offset in range(window_days)
                    for card in cards_by_date[
                        row.transaction_date - timedelta(days=offset)
                    ]
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, export, staged):
    amounts_by_group = defaultdict(list)
    for row in staged:
        if row["transaction_amount"] is not None:
            amounts_by_group[row["category"], row["is_fraud"] == 1].append(
                row["transaction_amount"]
            )
    estimates = queries.approx_amount_quantiles(spark, export).collect()
    assert {row[:2]: row.amount_count for row in estimates} == {
        key: len(group) for key, group in amounts_by_group.items()
    }
    for row in estimates:
        amounts = amounts_by_group[row[:2]]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.001) * len(amounts) - 1
            )


def test_fraud_classifier_meets_auc_threshold_on_holdout(spark, export, staged):
    scores = queries.fraud_classifier(spark, export).collect()
    holdout_rows = [
        row
        for row in staged
        if row["transaction_at"] and row["transaction_at"] >= queries.TRAINING_END
    ]
    assert to_multiset([row[:2] for row in scores]) == to_multiset(
        [(row["trans_num"], row["is_fraud"]) for row in holdout_rows]
    )
    assert all(0 <= row.fraud_score <= 1 for row in scores)
    labelled_rows = [row for row in scores if row.is_fraud in (0, 1)]
    assert (
        rank_auc(
            [row.fraud_score for row in labelled_rows],
            [row.is_fraud for row in labelled_rows],
        )
        >= 0.85
    )


def test_single_class_training_data_gives_constant_scores(spark, tmp_path):
    raw_df = raw_transactions(
        spark, {}, {"trans_num": "t2", "amt": 900.0, "is_fraud": 2}
    )
    features_df = fraud_model.features(TRANSACTIONS.clean(raw_df))
    model = fraud_model.train(features_df, str(tmp_path / "model"))
    assert to_multiset(fraud_model.score(model, features_df).select("fraud_score")) == {
        (0.5,): 2
    }


def test_anomaly_scores_detect_fraud_without_labels(spark, export, staged):
    scores = dict(
        queries.transaction_anomalies(spark, export)
        .select("trans_num", "anomaly_score")
        .collect()
    )
    assert len(scores) == len(staged) and all(
        0 <= score < float("inf") for score in scores.values()
    )
    assert (
        rank_auc(
            [scores[row["trans_num"]] for row in staged],
            [row["is_fraud"] for row in staged],
        )
        >= 0.85
    )


def test_anomaly_score_is_relative_to_card_spending_baseline(spark, scratch):
    baseline_rows = [
        {"trans_num": f"{card}-{n}", "cc_num": Decimal(card), "amt": base_amount + n}
        for card, base_amount in ((1, 10.0), (2, 900.0))
        for n in range(40)
    ]
    high_amount_rows = [
        {"trans_num": f"large {card}", "cc_num": Decimal(card), "amt": 920.0}
        for card in (1, 2)
    ]
    scored_df = anomalies.score_anomalies(
        TRANSACTIONS.clean(raw_transactions(spark, *baseline_rows, *high_amount_rows)),
        scratch,
    )
    scores = dict(scored_df.select("trans_num", "anomaly_score").collect())
    assert max(scores, key=scores.get) == "large 1" and scores["large 2"] < 1


def test_segments_have_low_within_cluster_variance(spark, export):
    profiles_df = queries.customer_clusters(spark, export)
    assert_same_rows(
        profiles_df.drop("cluster_id"),
        open_export(export).sql(definition("spending_profiles")),
    )
    profiles_pdf = profiles_df.toPandas()
    features = profiles_pdf[list(segments.FEATURES)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(profiles_pdf.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == profiles_pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[range(len(profiles_pdf)), profiles_pdf.cluster_id].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("amounts", [[], [5.0], [5.0, 5.0, 9.0]])
def test_clustering_handles_fewer_cards_than_segments(spark, amounts):
    rows = [
        {"trans_num": str(n), "cc_num": Decimal(n), "amt": amount}
        for n, amount in enumerate(amounts)
    ]
    profiles_df = segments.spending_profiles(
        TRANSACTIONS.clean(raw_transactions(spark, *rows))
    )
    cluster_ids = [
        row.cluster_id
        for row in segments.cluster_profiles(profiles_df, attempts=1).collect()
    ]
    assert (len(cluster_ids), len(set(cluster_ids))) == (
        len(amounts),
        len(set(amounts)),
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, export, staged):
    daily_counts = Counter((row["category"], row["transaction_date"]) for row in staged)
    rows = queries.volume_forecast(spark, export).collect()
    assert len(rows) == 28 * len(
        {category for category, _ in daily_counts if category is not None}
    )
    for row in rows:
        lag_weeks = (row.forecast_date - queries.FORECAST_START).days // 7 + 1
        assert row.actual_count == daily_counts[row.category, row.forecast_date]
        assert (
            row.baseline_count
            == daily_counts[
                row.category, row.forecast_date - timedelta(weeks=lag_weeks)
            ]
        )
        assert row.forecast_count >= 0
    absolute_errors = [
        sum(abs(row[column] - row.actual_count) for row in rows)
        for column in ("forecast_count", "baseline_count")
    ]
    assert absolute_errors[0] <= 0.95 * absolute_errors[1]


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    forecast_start = date(2025, 11, 1)
    days = [forecast_start + timedelta(days=offset) for offset in range(-70, 28)]
    rows = [
        ("food", day, 10 + day.weekday() if day < forecast_start else 999)
        for day in days
    ]
    counts_df = make_df(
        spark, "category string, transaction_date date, transactions bigint", rows
    )
    for row in forecast.backtest(counts_df, forecast_start).collect():
        assert row.forecast_count == pytest.approx(10 + row.forecast_date.weekday())
