"""Subscription queries: lifecycle history, recurring revenue, retention and forecasts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from subtally.operators import forecasts, lifecycle, recurring
from subtally.operators.churn_model import predict_churn
from subtally.operators.lifecycle import LIFECYCLE_INPUT_COLUMNS
from subtally.operators.recurring import RECURRING_INPUT_COLUMNS
from subtally.plans.dataset import Dataset

logger = logging.getLogger(__name__)


def _active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurring.active_months(
        Dataset(spark, data_dir).events(*LIFECYCLE_INPUT_COLUMNS)
    )


def _active_months_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return recurring.active_months_with_revenue(
        dataset.events(*RECURRING_INPUT_COLUMNS), dataset.rates()
    )


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's state history with validity intervals for point-in-time lookups."""
    return lifecycle.subscription_history(
        Dataset(spark, data_dir).events(*LIFECYCLE_INPUT_COLUMNS)
    )


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and billing period changes per month."""
    return lifecycle.plan_transitions(
        Dataset(spark, data_dir).events(*LIFECYCLE_INPUT_COLUMNS)
    )


def subscriber_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriptions active at each month end, with their MRR."""
    return recurring.subscriber_snapshot(_active_months_with_revenue(spark, data_dir))


def active_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR as finance defines it: the monthly value of subscriptions active at month end."""
    return recurring.active_mrr(_active_months_with_revenue(spark, data_dir))


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly active MRR changes into new, reactivation, expansion, contraction and churn."""
    return recurring.mrr_movements(_active_months_with_revenue(spark, data_dir))


def constant_currency_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active MRR at actual and fixed exchange rates to separate growth from FX effects."""
    rates = Dataset(spark, data_dir).rates()
    return recurring.constant_currency_mrr(
        _active_months_with_revenue(spark, data_dir), rates
    )


def churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly subscriber churn and net revenue retention by platform, tier and country."""
    return recurring.churn_rates(_active_months_with_revenue(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retained account counts and revenue for each monthly cohort."""
    return recurring.cohort_retention(_active_months_with_revenue(spark, data_dir))


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival by platform and tier, treating active subscriptions as right-censored."""
    return recurring.subscription_survival(_active_months(spark, data_dir))


def subscriber_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project existing accounts twelve months ahead using historical tier transitions."""
    return forecasts.subscriber_projection(_active_months(spark, data_dir))


def mrr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's active MRR for the next three months using a linear trend."""
    return forecasts.mrr_forecast(_active_months_with_revenue(spark, data_dir))


def renewal_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upcoming renewals and their value by due month, for cash flow planning."""
    return forecasts.renewal_schedule(_active_months_with_revenue(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime revenue per subscriber by platform and plan."""
    return forecasts.lifetime_value(_active_months_with_revenue(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each subscriber's churn probability for a held-out month."""
    result = predict_churn(_active_months(spark, data_dir))
    logger.info(
        "Held-out ROC AUC: model %s, baseline %s", result.model_auc, result.baseline_auc
    )
    return result.scores
