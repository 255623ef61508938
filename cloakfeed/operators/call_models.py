"""Models that predict a service call's latency and retry risk from features available at request time.

Both are linear in the same features: the target-encoded endpoint, request size, queue wait time
and time of day. They are fitted with Spark ML and scored as plain column expressions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions.times import DAY_MS
from cloakfeed.operators.calls import deduplicate_calls, started_ms
from cloakfeed.operators.skew import broadcast_if_small
from cloakfeed.service.retry import is_failure, needs_retry
from cloakfeed.session import materialize

_REQUEST_TIME_COLUMNS = ("url", "request_bytes", "queue_ms", "started_at")
# Floating-point sums across partitions vary slightly between runs; rounding the weights hides that noise.
_WEIGHT_DIGITS = 5


@dataclass(frozen=True)
class CallModel:
    """A fitted model. ``levels`` holds one target encoding per URL; unseen URLs fall back to ``overall_level``."""

    levels: DataFrame
    overall_level: Column
    intercept: float
    weights: list[float]
    from_linear: Callable[[Column], Column]

    def predict(self, calls: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction for each call as ``output_column``."""
        terms = (
            weight * feature
            for weight, feature in zip(
                self.weights, _build_features(self.overall_level)
            )
        )
        linear_predictor = sum(terms, F.lit(self.intercept))
        return (
            calls.join(self.levels, "url", "left")
            .withColumn(output_column, self.from_linear(linear_predictor))
            .drop("level")
        )


def fit_latency(calls: DataFrame) -> CallModel:
    """Fit a model of ``latency_ms``, on a log scale to limit the influence of slow outliers."""
    return _fit_call_model(
        calls.withColumn("label", F.log1p("latency_ms")),
        LinearRegression(solver="normal", regParam=1e-4),
        prior_calls=3,
        to_level=lambda mean: mean,
        from_linear=lambda log_ms: F.expm1(
            F.least(F.greatest(log_ms, F.lit(0.0)), F.lit(math.log(2**63)))
        ),
    )


def fit_retry_risk(calls: DataFrame) -> CallModel:
    """Fit a model of the probability that a call's ``status`` requires a retry."""
    return _fit_call_model(
        calls.withColumn("label", needs_retry(F.col("status")).cast("double")),
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5),
        prior_calls=100,
        to_level=lambda rate: F.log((rate + 1e-6) / (1 - rate + 1e-6)),
        from_linear=lambda log_odds: 1 / (1 + F.exp(-log_odds)),
    )


def backtest_latency(traces: DataFrame) -> DataFrame:
    """Return the successful calls of the last 24 hours, with ``predicted_ms`` from a model trained on earlier ones."""
    successful_calls = traces.filter(
        ~is_failure(F.col("status")) & F.col("latency_ms").isNotNull()
    )
    train, holdout = _hold_out_last_day(
        deduplicate_calls(successful_calls, *_REQUEST_TIME_COLUMNS, "latency_ms")
    )
    return (
        fit_latency(train)
        .predict(holdout, "predicted_ms")
        .select("call_id", "latency_ms", "predicted_ms")
    )


def backtest_retry_risk(traces: DataFrame) -> DataFrame:
    """Return the first attempts of the last 24 hours, with ``risk`` from a model trained on earlier ones."""
    first_attempts = traces.filter(F.col("attempt") == 1)
    train, holdout = _hold_out_last_day(
        deduplicate_calls(first_attempts, *_REQUEST_TIME_COLUMNS, "status")
    )
    scored = fit_retry_risk(train).predict(holdout, "risk")
    return scored.select(
        "call_id", needs_retry(F.col("status")).alias("needs_retry"), "risk"
    )


def _hold_out_last_day(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    calls = materialize(calls)
    is_train = started_ms() <= (calls.agg(F.max(started_ms())).first()[0] or 0) - DAY_MS
    return calls.filter(is_train), calls.filter(~is_train)


def _fit_call_model(
    labelled: DataFrame,
    estimator: Estimator,
    prior_calls: int,
    to_level: Callable[[Column], Column],
    from_linear: Callable[[Column], Column],
) -> CallModel:
    """Fit a model, target-encoding URLs with smoothing toward the global mean (pseudo-count ``prior_calls``)."""
    global_mean, min_label, max_label = labelled.agg(
        F.avg("label"), F.min("label"), F.max("label")
    ).first()
    global_mean = round(global_mean or 0.0, _WEIGHT_DIGITS)
    smoothed_mean = (F.sum("label") + prior_calls * global_mean) / (
        F.count("*") + prior_calls
    )
    levels = broadcast_if_small(
        labelled.groupBy("url").agg(
            to_level(F.round(smoothed_mean, _WEIGHT_DIGITS)).alias("level")
        )
    )
    overall_level = to_level(F.lit(global_mean))
    if min_label == max_label:
        return CallModel(levels, overall_level, 0.0, [1.0], from_linear)

    features = array_to_vector(F.array(*_build_features(overall_level))).alias(
        "features"
    )
    model = estimator.fit(
        labelled.join(levels, "url", "left").select("label", features)
    )
    weights = [round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients]
    return CallModel(
        levels,
        overall_level,
        round(model.intercept, _WEIGHT_DIGITS),
        weights,
        from_linear,
    )


def _build_features(overall_level: Column) -> list[Column]:
    log_size = F.log1p("request_bytes")
    log_wait = F.log1p("queue_ms")
    time_of_day = F.pmod(started_ms(), F.lit(DAY_MS)) * (2 * math.pi / DAY_MS)
    request_features = [
        log_size,
        log_size * log_size,
        F.col("request_bytes") == 0,
        log_size.isNull(),
        log_wait,
        log_wait.isNull(),
    ]
    return [
        F.coalesce("level", overall_level),
        *(
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in request_features
        ),
        F.sin(time_of_day),
        F.cos(time_of_day),
    ]
