"""Tests for churn prediction on a holdout month and k-means customer segmentation."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from subtally.functions.calendar import month_label
from subtally.operators.churn_model import predict_churn
from subtally.operators.lifecycle import LIFECYCLE_INPUT_COLUMNS
from subtally.operators.recurring import active_months
from subtally.operators.segments import RFM_COLUMNS, customer_segments
from subtally.plans import accounts, subscriptions
from subtally.plans.cross_checks import cross_check_sql
from subtally.plans.dataset import Dataset
from subtally.schemas import (
    ACCOUNT_KEY,
    TIMESTAMP,
    LONG,
    DOUBLE,
    STRING,
    UNIFIED_EVENTS,
    Table,
)
from tests.support import (
    assert_same_rows,
    event_row,
    create_df,
    collect_dicts,
    run_sql,
    values,
)

REVENUE = Table.of(
    "revenue",
    platform=STRING,
    customer_uuid=STRING,
    payments=LONG,
    revenue_eur=DOUBLE,
    last_paid_at=TIMESTAMP,
)


def area_under_roc(labeled_scores):
    positives = np.array([score for churned, score in labeled_scores if churned])[
        :, None
    ]
    negatives = np.array([score for churned, score in labeled_scores if not churned])
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def build_expected_examples(data_dir):
    """Return training and holdout examples as (account, renewal period, churned) tuples."""

    def to_month_index(month):
        return 12 * month.year + month.month

    periods = {}
    for row in run_sql(data_dir, cross_check_sql("subscriber_snapshot")):
        account = row["platform"], row["customer_uuid"]
        periods[account, to_month_index(row["report_month"])] = row["renewal_period"]
    holdout_month = max(month for _, month in periods) - 1
    training, holdout = [], []
    for (account, month), period in periods.items():
        if month <= holdout_month:
            example = account, period, (account, month + 1) not in periods
            (holdout if month == holdout_month else training).append(example)
    return training, holdout


def test_churn_model_beats_baseline_on_holdout_month(spark, sample_dir):
    events_df = Dataset(spark, sample_dir).events(*LIFECYCLE_INPUT_COLUMNS)
    result = predict_churn(active_months(events_df))
    training, holdout = build_expected_examples(sample_dir)

    def get_baseline_churn_rate(period):
        period_labels = [
            churned
            for _, example_period, churned in training
            if example_period == period
        ]
        return np.mean(period_labels or [churned for *_, churned in training])

    churn_rates = {
        period: get_baseline_churn_rate(period)
        for period in {period for _, period, _ in holdout}
    }
    baseline_auc = area_under_roc(
        [(churned, churn_rates[period]) for _, period, churned in holdout]
    )
    model_auc = area_under_roc(values(result.scores, "churned", "churn_probability"))

    expected_labels = sorted((*account, churned) for account, _, churned in holdout)
    assert values(result.scores, *ACCOUNT_KEY, "churned") == expected_labels
    assert result.scores.where("churn_probability not between 0 and 1").isEmpty()
    assert (result.model_auc, result.baseline_auc) == pytest.approx(
        (model_auc, baseline_auc)
    )
    assert model_auc > baseline_auc

    # Check for leakage: cancelling everyone in the final month must change only the holdout labels.
    in_final_month = month_label("event_timestamp") == lit(
        events_df.agg(month_label(F.max("event_timestamp"))).first()[0]
    )
    modified_type = when(in_final_month, "SUBSCRIPTION_CANCELLED").otherwise(
        col("event_type")
    )
    modified_scores_df = predict_churn(
        active_months(events_df.withColumn("event_type", modified_type))
    ).scores
    score_columns = (*ACCOUNT_KEY, "churn_probability")
    assert values(modified_scores_df, "churned") != values(result.scores, "churned")
    assert values(modified_scores_df, *score_columns) == values(
        result.scores, *score_columns
    )


@pytest.mark.parametrize(("months", "probability"), [(2, 0.5), (3, 0.0)])
def test_churn_model_handles_empty_or_single_class_training_set(
    spark, months, probability
):
    retained_events = [
        event_row(f"e{month}", f"2025-0{month}-01") for month in range(1, months + 1)
    ]
    result = predict_churn(
        active_months(create_df(spark, UNIFIED_EVENTS, retained_events))
    )
    assert values(result.scores, "churned", "churn_probability") == [
        (False, probability)
    ]
    assert result.model_auc is None


def assert_kmeans_converged(rows, num_clusters=5, settled=0.95):
    log_rfm = np.log1p(
        np.maximum([[row[name] for name in RFM_COLUMNS] for row in rows], 0)
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / np.where(
        np.ptp(log_rfm, axis=0), log_rfm.std(axis=0), np.inf
    )
    labels = np.array([row["segment"] for row in rows])
    cluster_ids = sorted(set(labels))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in cluster_ids]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )

    distinct_points = {tuple(point) for point in points}
    assert len({(*point, label) for point, label in zip(points, labels)}) == len(
        distinct_points
    )
    assert len(cluster_ids) == min(num_clusters, len(distinct_points)) and set(
        cluster_ids
    ) <= set(range(num_clusters))
    assert np.mean(np.take(cluster_ids, nearest_centroid) == labels) >= settled


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_segments_are_deterministic_kmeans_clusters_of_paying_accounts(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    segments_df = accounts.customer_segments(spark, data_dir)
    rfm_sql = f"""
        SELECT platform, customer_uuid, payments, revenue_eur,
            max(last_paid_at::DATE) OVER () - last_paid_at::DATE AS recency_days
        FROM ({cross_check_sql("customer_revenue")}) WHERE last_paid_at IS NOT NULL
    """

    assert_same_rows(
        collect_dicts(segments_df.drop("segment")), run_sql(data_dir, rfm_sql)
    )
    assert_kmeans_converged(collect_dicts(segments_df))
    repartitioned_df = accounts.customer_revenue(spark, data_dir).repartition(3)
    assert values(customer_segments(repartitioned_df)) == values(segments_df)


@pytest.mark.parametrize(
    "revenues",
    [[5.0], [-1.0, 0.0, 5.0, 5.0], [5.0] * 500 + [5.01, 5.02, 5.03, 1e3, 1e9]],
    ids=["one point", "two points", "six points, four nearly equal"],
)
def test_segmentation_handles_few_distinct_points(spark, revenues):
    paid_at = datetime(2025, 1, 1)
    rows = [
        {"customer_uuid": f"c{n}", "payments": 3, "revenue_eur": revenue}
        | {"last_paid_at": paid_at + timedelta(seconds=n)}
        for n, revenue in enumerate(revenues)
    ]
    assert_kmeans_converged(
        collect_dicts(customer_segments(create_df(spark, REVENUE, rows)))
    )


def test_kmeans_continues_fitting_until_converged(spark, monkeypatch):
    monkeypatch.setattr("subtally.operators.segments.FIRST_ITERATIONS", 1)
    monkeypatch.setattr("subtally.operators.segments.SETTLED_SHARE", 1.0)
    rows = [
        {"customer_uuid": f"c{n}", "payments": 1 + n % 17, "revenue_eur": 1.03**n}
        | {"last_paid_at": datetime(2025, 1, 1) + timedelta(days=n * n % 89)}
        for n in range(200)
    ]
    assert_kmeans_converged(
        collect_dicts(customer_segments(create_df(spark, REVENUE, rows))), settled=1.0
    )


def test_models_return_no_rows_for_empty_input(spark, empty_dir):
    assert accounts.customer_segments(spark, empty_dir).isEmpty()
    assert subscriptions.churn_prediction(spark, empty_dir).isEmpty()
