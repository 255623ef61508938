"""Test that forecasts and models beat their baselines on a holdout day and that injected anomalies are detected."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import mean, median

import pytest

from cloakfeed.operators import call_models, seasonality
from cloakfeed.plans import calls, feed
from tests.support.awkward import START, START_MS, make_event
from tests.support.brute_force import group_rows
from tests.support.tables import assert_same_rows, create_table_df, collect_rows

DAY, HOUR = timedelta(days=1), timedelta(hours=1)


def split(traces):
    unique_calls = {call["call_id"]: call for call in traces}.values()
    cutoff = max(call["started_at"] for call in unique_calls) - DAY
    training = [call for call in unique_calls if call["started_at"] <= cutoff]
    return training, [call for call in unique_calls if call["started_at"] > cutoff]


def test_forecast_beats_mean_baseline(spark, sample_tables):
    counts = Counter(
        (row["db"], row["received_at"].replace(minute=0, second=0, microsecond=0))
        for row in sample_tables["change_events"]
        if row["after_doc"] is not None
    )
    first = min(hour for _, hour in counts)
    last = max(hour for _, hour in counts)
    train_counts = Counter()
    for (db, hour), count in counts.items():
        train_counts[db] += count * (hour <= last - DAY)
    expected = [
        {
            "db": db,
            "hour_start": last - offset * HOUR,
            "actual": counts[db, last - offset * HOUR],
        }
        for db in +train_counts
        for offset in range(24)
    ]
    rows = collect_rows(feed.forecast_hourly_calls(spark, sample_tables.folder))
    baseline_mae = mean(
        abs(row["actual"] - train_counts[row["db"]] / ((last - DAY - first) / HOUR + 1))
        for row in rows
    )
    assert (
        mean(abs(row["actual"] - row.pop("forecast")) for row in rows)
        < 0.9 * baseline_mae
    )
    assert_same_rows(rows, expected)


def test_forecast_excludes_holdout_day_from_training(spark):
    hours = [0, 0, 3, 27, 27, 27]
    events = [
        make_event(i, after_doc="", received_at=START + hour * HOUR)
        for i, hour in enumerate(hours)
    ]
    events.append(make_event(9, after_doc="", db="new", received_at=START + 20 * HOUR))
    rows = collect_rows(
        seasonality.forecast_calls(create_table_df(spark, "change_events", events))
    )
    assert len(rows) == 24 and {row["db"] for row in rows} == {"shop"}
    assert {row["forecast"] for row in rows} == {0.0, 0.5, 0.75, 1.0, 2.0}


def test_latency_model_beats_per_url_median_baseline(spark, sample_tables):
    successful_calls = [
        call
        for call in sample_tables["call_traces"]
        if call["status"] in range(200, 300)
    ]
    training, holdout = split(
        call for call in successful_calls if call["latency_ms"] is not None
    )
    medians = {
        key["url"]: median(call["latency_ms"] for call in rows)
        for key, rows in group_rows(training, "url")
    }
    rows = collect_rows(calls.learn_call_latency(spark, sample_tables.folder))
    assert_same_rows(calls.learn_call_latency(spark, sample_tables.folder), rows)

    model_error = mean(
        abs(math.log1p(row.pop("predicted_ms")) - math.log1p(row["latency_ms"]))
        for row in rows
    )
    baseline_error = mean(
        abs(math.log1p(medians[call["url"]]) - math.log1p(call["latency_ms"]))
        for call in holdout
    )
    assert model_error < 0.9 * baseline_error
    assert_same_rows(rows, holdout)


def test_risk_model_ranks_failures_above_successes(spark, sample_tables):
    _, holdout = split(
        call for call in sample_tables["call_traces"] if call["attempt"] == 1
    )
    rows = collect_rows(calls.learn_call_failure_risk(spark, sample_tables.folder))
    assert_same_rows(calls.learn_call_failure_risk(spark, sample_tables.folder), rows)

    negatives, positives = (
        sorted(row.pop("risk") for row in rows if row["needs_retry"] == label)
        for label in (False, True)
    )
    assert (
        mean(
            bisect_left(negatives, risk) + bisect_right(negatives, risk)
            for risk in positives
        )
        / 2
        / len(negatives)
        > 0.6
    )
    retryable_statuses = (None, 408, 429, *range(500, 600))
    assert_same_rows(
        rows,
        [
            {**call, "needs_retry": call["status"] in retryable_statuses}
            for call in holdout
        ],
    )


@pytest.mark.parametrize("earlier_calls", [0, 1, 3])
def test_models_handle_little_or_no_training_data(spark, earlier_calls):
    call = {"attempt": 1, "url": "old", "started_at": START}
    statuses = (200, 200, 503)[:earlier_calls]
    traces = [
        {**call, "call_id": i, "latency_ms": 9 * i, "status": status}
        for i, status in enumerate(statuses)
    ]
    traces.append(
        {
            **call,
            "call_id": 9,
            "url": "new",
            "started_at": START + DAY,
            "latency_ms": 5,
            "status": 200,
        }
    )
    (latency,) = call_models.backtest_latency(
        create_table_df(spark, "call_traces", traces)
    ).collect()
    (risk,) = call_models.backtest_retry_risk(
        create_table_df(spark, "call_traces", traces)
    ).collect()
    assert 0 <= latency.predicted_ms < 10 and 0 <= risk.risk <= 1


def test_detects_injected_anomalies_with_few_false_positives(spark):
    rng, events = random.Random(10), []
    injected = {
        30: "stall",
        45: "flood",
        60: "lag",
        75: "replay",
        90: "deletes",
        105: "snapshot",
    }
    for rs in ("troubled", "steady"):
        for hour in range(5 * 24):
            anomaly_type = injected.get(hour) if rs == "troubled" else None
            rate = 60 + 30 * math.sin(hour * math.pi / 12)
            for ordinal in range(
                int(rng.gauss(rate, math.sqrt(rate)))
                * {"stall": 0, "flood": 4}.get(anomaly_type, 1)
            ):
                source_ms = START_MS + (hour - (anomaly_type == "replay")) * 3_600_000
                lag_ms = int(rng.lognormvariate(6, 0.5)) * (
                    100 if anomaly_type == "lag" else 1
                )
                op = rng.choice(
                    {"deletes": "ddu", "snapshot": "rru"}.get(
                        anomaly_type, "cccuuuuuud"
                    )
                )
                timestamps = {
                    "received_at": START + hour * HOUR,
                    "source_ts_ms": source_ms,
                    "ts_ms": source_ms + lag_ms,
                }
                events.append(
                    make_event(len(events), rs=rs, op=op, ord=ordinal, **timestamps)
                )
    rows = collect_rows(
        seasonality.feed_anomalies(create_table_df(spark, "change_events", events))
    )
    detected = {
        (row["rs"], math.ceil((row["hour_start"] - START) / HOUR), row["anomaly"])
        for row in rows
    }
    expected = {("troubled", hour, anomaly) for hour, anomaly in injected.items()}
    assert detected >= expected and len(detected - expected) <= 2


def test_anomalies_are_rare_and_have_no_null_fields(spark, tables):
    rows = collect_rows(feed.detect_feed_anomalies(spark, tables.folder))
    shard_hours = {
        (row["rs"], row["received_at"].strftime("%F %H"))
        for row in tables["change_events"]
    }
    assert len(rows) <= 3 + len(shard_hours) / 10
    assert all(None not in row.values() and row["score"] > 3.5 for row in rows)


def test_anomaly_baseline_is_robust_to_outlier_and_new_shard(spark, sample_tables):
    def detect_anomalies(events):
        rows = collect_rows(
            seasonality.feed_anomalies(create_table_df(spark, "change_events", events))
        )
        return {(row["rs"], row["hour_start"], row["anomaly"]) for row in rows}

    events = sample_tables["change_events"]
    last = max(row["received_at"] for row in events)
    outlier = {**events[0], "event_id": -1, "ord": -1, "received_at": last - 13 * DAY}
    new_shard_events = [
        make_event(
            -2 - i, rs="joiner", op="c", ord=i, received_at=last - i // 50 * HOUR
        )
        for i in range(1000)
    ]
    assert (
        len(
            detect_anomalies(events)
            ^ detect_anomalies([*events, outlier, *new_shard_events])
        )
        <= 2
    )
