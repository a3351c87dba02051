"""Churn model that predicts which subscribers will be inactive next month.

All features are boolean, so a single aggregation reduces any number of examples to a few hundred
weighted rows. Training on these gives the same model as training on every example, with one pass
over the data instead of one per iteration.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dayofmonth,
    exp,
    lit,
    row_number,
    when,
)

from subtally.functions import vocabulary as words
from subtally.functions.calendar import month_number, month_start_from_number, utc_date
from subtally.functions.money import safe_divide, total
from subtally.operators.joins import null_safe_join
from subtally.operators.recurring import account_month_window, next_month_value
from subtally.schemas import ACCOUNT_KEY
from subtally.storage.scratch import materialize

DEFAULT_CHURN_PROBABILITY = 0.5
REGULARIZATION = 0.001
NEW_SUBSCRIBER_MONTHS = 2
LATE_DAY_OF_MONTH = 28


@dataclass(frozen=True)
class ChurnScores:
    """Predictions for the holdout month, with the ROC AUC of the model and the baseline.

    The AUC values are ``None`` unless the holdout month contains both classes.
    """

    scores: DataFrame
    model_auc: float | None
    baseline_auc: float | None


def _build_features() -> Column:
    """Build an account's features as of month end. No window looks ahead, to avoid data leakage."""
    months_since_payment = col("month") - month_number("event_timestamp")
    renewal_due = months_since_payment == words.months_paid() - 1
    months_active = row_number().over(account_month_window())
    paid_near_month_end = dayofmonth(utc_date("event_timestamp")) >= LATE_DAY_OF_MONTH
    return array(
        words.is_yearly(),
        col("renewal_period").eqNullSafe(words.MONTHLY),
        renewal_due,
        renewal_due & paid_near_month_end,
        renewal_due & words.is_type(words.STARTED),
        renewal_due & (months_active <= NEW_SUBSCRIBER_MONTHS),
        col("subscription_type").eqNullSafe(words.TIERS[0]),
        col("platform") == words.PLATFORM_A,
    )


def build_churn_examples(active_df: DataFrame) -> DataFrame:
    """Build examples from active months with a known outcome. The last month is ``held_out``."""
    months_remaining = col("final_month") - col("month")
    return (
        active_df.withColumn("features", _build_features())
        .withColumn("churned", next_month_value("month").isNull())
        .where(months_remaining > 0)
        .select(
            *ACCOUNT_KEY,
            "month",
            "renewal_period",
            "features",
            "churned",
            (months_remaining == 1).alias("held_out"),
        )
    )


def _churn_rate() -> Column:
    return safe_divide(total(when(col("churned"), col("count"))), F.sum("count"))


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over ``features``."""
    # Sort the small aggregate in a single partition, so the summation order is deterministic.
    weighted_df = (
        train_df.groupBy("features", "churned")
        .agg(F.sum("count").alias("weight"))
        .repartition(1)
        .sortWithinPartitions("features", "churned")
        .select(
            array_to_vector(col("features").cast("array<double>")).alias("features"),
            col("churned").cast("double").alias("label"),
            "weight",
        )
    )
    model = LogisticRegression(regParam=REGULARIZATION, weightCol="weight").fit(
        weighted_df
    )
    log_odds = lit(model.intercept)
    for index, coefficient in enumerate(model.coefficients.toArray().tolist()):
        log_odds += when(col("features")[index], coefficient).otherwise(0.0)
    return 1 / (1 + exp(-log_odds))


def _area_under_roc(counts_df: DataFrame, probability: Column) -> float:
    scored_df = counts_df.select(
        probability.alias("rawPrediction"),
        col("churned").cast("double").alias("label"),
        "count",
    )
    return BinaryClassificationEvaluator(weightCol="count", numBins=0).evaluate(
        scored_df
    )


def predict_churn(active_df: DataFrame) -> ChurnScores:
    """Train a logistic regression on all but the last labelled month, and score that month.

    The baseline predicts the historical churn rate for the account's billing period.
    """
    examples_df = materialize(build_churn_examples(active_df), "examples")
    grouped_df = examples_df.groupBy(
        "held_out", "renewal_period", "features", "churned"
    ).count()
    counts_df = materialize(grouped_df, "cells")
    train_df = counts_df.where("not held_out")
    holdout_df = counts_df.where("held_out")
    churn_rates = dict(counts_df.groupBy("held_out").agg(_churn_rate()).collect())

    base_rate = lit(churn_rates.get(False, DEFAULT_CHURN_PROBABILITY))
    probability = _fit(train_df) if 0 < churn_rates.get(False, 0) < 1 else base_rate
    scores_df = examples_df.where("held_out").select(
        *ACCOUNT_KEY,
        month_start_from_number("month").alias("report_month"),
        "churned",
        probability.alias("churn_probability"),
    )
    if not 0 < churn_rates.get(True, 0) < 1:
        return ChurnScores(scores_df, None, None)

    period_rates_df = train_df.groupBy("renewal_period").agg(
        _churn_rate().alias("period_share")
    )
    baseline_df = null_safe_join(
        holdout_df, period_rates_df, ["renewal_period"], "left"
    )
    return ChurnScores(
        scores_df,
        model_auc=_area_under_roc(holdout_df, probability),
        baseline_auc=_area_under_roc(baseline_df, coalesce("period_share", base_rate)),
    )
