"""Cost and failure risk models for batch attempts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.times import to_micros, to_epoch_minute
from minutebook.operators.batches import compute_batch_sizes, has_failed
from minutebook.operators.ordered import (
    RunningAggregate,
    assign_range_blocks,
    with_running_aggregates,
)
from minutebook.operators.skew import find_hot_keys, salted_join
from minutebook.session import materialize

HOLD_OUT = timedelta(hours=24)
FEATURES = ("is_retry", "log_failures", "is_empty", "log_size", "recent_failure_share")

# Failures occur in bursts. The trailing-window failure rate is smoothed with a pseudocount of successful attempts.
FAILURE_WINDOW_MINUTES = 15
FAILURE_PRIOR_ATTEMPTS = 5


def fit_cost_model(attempts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Estimate fixed and per-event cost by least-squares regression of successful attempt duration on batch size."""
    successes = attempts.filter(~has_failed() & F.col("duration_s").isNotNull())
    duration = F.col("duration_s")
    size = F.col("deliveries")
    sizes_vary = F.min(size) < F.max(size)
    durations_vary = F.min(duration) < F.max(duration)
    slope = F.when(
        sizes_vary, F.try_divide(F.covar_pop(duration, size), F.var_pop(size))
    )
    r_squared = F.try_divide(slope * F.covar_pop(duration, size), F.var_pop(duration))
    return salted_join(
        successes, compute_batch_sizes(deliveries), ["batch_id"], ["attempt_id"]
    ).agg(
        F.count("*").alias("observations"),
        (F.avg(duration) - slope * F.avg(size)).alias("fixed_s"),
        slope.alias("per_event_s"),
        F.when(durations_vary, r_squared).alias("r_squared"),
    )


def build_attempt_features(attempts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each attempt's start time `at` in microseconds, its `failed` label, and its `FEATURES` as of that time."""
    starts = attempts.select(
        "attempt_id",
        "batch_id",
        F.unix_micros("started_at").alias("at"),
        to_epoch_minute("started_at").alias("minute"),
        has_failed().alias("failed"),
    )
    # Record each failure one microsecond after its start to avoid label leakage between simultaneous attempts.
    failure_events = starts.filter("failed").select(
        "batch_id", (F.col("at") + 1).alias("at")
    )
    order_cols = ["at", "attempt_id"]
    enriched = with_running_aggregates(
        starts.unionByName(failure_events, allowMissingColumns=True),
        ["batch_id"],
        order_cols,
        assign_range_blocks(starts, order_cols),
        failures=RunningAggregate(F.sum, F.col("attempt_id").isNull().cast("long")),
    ).filter(F.col("attempt_id").isNotNull())
    for lookup, join_key in (
        (compute_batch_sizes(deliveries), "batch_id"),
        (_compute_recent_failure_rates(starts), "minute"),
    ):
        enriched = salted_join(
            enriched,
            lookup,
            [join_key],
            ["attempt_id"],
            "left",
            find_hot_keys(starts, [join_key]),
        )

    is_retry = F.col("failures") > 0
    return enriched.fillna({"deliveries": 0, "share": 0.0}).select(
        "attempt_id",
        "at",
        "failed",
        is_retry.cast("double").alias("is_retry"),
        F.log(F.greatest("failures", F.lit(1))).alias("log_failures"),
        (F.col("deliveries") == 0).cast("double").alias("is_empty"),
        F.when(is_retry, 0.0).otherwise(F.log1p("deliveries")).alias("log_size"),
        F.when(is_retry, 0.0).otherwise(F.col("share")).alias("recent_failure_share"),
    )


def predict_failure_risk(
    attempts: DataFrame, deliveries: DataFrame, hold_out: timedelta = HOLD_OUT
) -> DataFrame:
    """Score attempts in the final `hold_out` period with a logistic regression trained on earlier attempts."""
    features = materialize(build_attempt_features(attempts, deliveries))
    is_train = F.col("at") < (features.agg(F.max("at")).first()[0] or 0) - to_micros(
        hold_out
    )
    risk = _fit_risk_model(features.filter(is_train))
    return features.filter(~is_train).select("attempt_id", "failed", risk.alias("risk"))


def _compute_recent_failure_rates(starts: DataFrame) -> DataFrame:
    """Compute each minute's smoothed failure rate (`share`) over a trailing window that excludes that minute."""
    per_minute = starts.groupBy("minute").agg(
        F.count("*").alias("tried"), F.count_if("failed").alias("failed")
    )
    target_minute = F.explode(
        F.sequence(F.col("minute") + 1, F.col("minute") + FAILURE_WINDOW_MINUTES)
    )
    failure_rate = F.sum("failed") / (F.sum("tried") + FAILURE_PRIOR_ATTEMPTS)
    return (
        per_minute.withColumn("minute", target_minute)
        .groupBy("minute")
        .agg(failure_rate.alias("share"))
    )


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression. Single-class data always predicts that class."""
    n_attempts, n_failed = train_df.agg(F.count("*"), F.count_if("failed")).first()
    if n_failed in (0, n_attempts):
        return F.lit(n_failed / n_attempts if n_attempts else 0.0)
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df.withColumn("label", F.col("failed").cast("double")))
    model = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, tol=0.01, maxIter=10
    ).fit(examples)
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
