"""Tests for the failure prediction and failure reason models on held-out sessions."""

import random
from datetime import datetime

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from fleetgauge.models.failure_reasons import CAUSES, suggest_failure_reasons
from fleetgauge.models.imminent_failure import (
    FEATURE_COLUMNS,
    build_failure_examples,
    predict_imminent_failures,
)
from fleetgauge.queries import estimates
from fleetgauge.queries.catalog import load_sql_definitions
from fleetgauge.sources.tables import read_telemetry
from tests.support import (
    read_delivered_rows,
    read_latest_rows,
    collect_sorted_rows,
    run_sql,
    make_telemetry_row,
    telemetry,
)

CUTOFF = "2025-01-01"
AFTER_CUTOFF = datetime(2025, 6, 1)


def get_sessions_before_cutoff(data_dir: str) -> set[str]:
    return set(read_delivered_rows(data_dir).query("received_at < @CUTOFF").session_id)


@pytest.mark.parametrize("scale, least_auc", [("sf0.01", 0.85), ("sf0.1", 0.9)])
def test_imminent_failure_model_meets_minimum_auc(
    spark, store, test_data, scale, least_auc
):
    telemetry_df = read_telemetry(spark, str(test_data / scale))
    predictions = predict_imminent_failures(telemetry_df, store, CUTOFF).toPandas()
    positives = predictions.fails_soon.sum()
    negatives = (1 - predictions.fails_soon).sum()
    mean_rank = predictions.probability.rank()[predictions.fails_soon == 1].mean()
    auc = (mean_rank - (positives + 1) / 2) / negatives
    assert auc >= least_auc
    assert collect_sorted_rows(store.read("failure_model_quality")) == [
        (len(predictions), positives, pytest.approx(auc))
    ]


def test_scores_all_pre_failure_rows_of_held_out_sessions(spark, data_dir):
    rows = read_latest_rows(data_dir).query("fail_t.isna() or t_s < fail_t")
    rows = rows[~rows.session_id.isin(get_sessions_before_cutoff(data_dir))]
    predictions_df = estimates.imminent_failure_model(spark, data_dir)
    expected = zip(
        rows.session_id, rows.t_s, (rows.fail_t - rows.t_s <= 30).astype(int)
    )
    assert collect_sorted_rows(
        predictions_df, "session_id", "t_s", "fails_soon"
    ) == sorted(expected)
    assert predictions_df.toPandas().probability.between(0, 1).all()


def test_features_do_not_leak_future_data(spark, odd_data):
    telemetry_df = read_telemetry(spark, odd_data)
    time_filter = col("t_s") <= 1030
    columns = ("session_id", "t_s", *FEATURE_COLUMNS)
    features_from_full_data = collect_sorted_rows(
        build_failure_examples(telemetry_df).filter(time_filter), *columns
    )
    assert features_from_full_data == collect_sorted_rows(
        build_failure_examples(telemetry_df.filter(time_filter)), *columns
    )


def test_scores_rows_when_training_set_is_empty(spark, store):
    rows = [
        make_telemetry_row(
            "S1", 0, received_at=AFTER_CUTOFF, voltage_v=None, temp_c=None, link_q=None
        )
    ]
    predictions_df = predict_imminent_failures(telemetry(spark, rows), store, CUTOFF)
    assert collect_sorted_rows(predictions_df) == [("S1", 0, 0, 0.5)]


@pytest.mark.parametrize("scale, least_accuracy", [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_reason_classifier_meets_minimum_accuracy(
    spark, store, test_data, scale, least_accuracy
):
    predictions_df = suggest_failure_reasons(
        read_telemetry(spark, str(test_data / scale)), store, CUTOFF
    )
    labelled = predictions_df.toPandas().query("labelled")
    accuracy = (labelled.predicted_reason == labelled.fail_reason).mean()
    assert accuracy >= least_accuracy
    assert collect_sorted_rows(store.read("reason_model_quality")) == [
        (len(labelled), pytest.approx(accuracy))
    ]
    assert LogisticRegressionModel.load(
        store.location("reason_model")
    ).numClasses == len(CAUSES)


def test_reason_classifier_scores_every_failure_outside_training_set(spark, data_dir):
    sessions = run_sql(data_dir, load_sql_definitions()["metrics_export"]).to_pandas()
    failed = sessions.query("had_fail == 1")
    failed = failed.assign(labelled=failed.fail_reason.isin(CAUSES))
    held_out = failed[
        ~(
            failed.labelled
            & failed.session_id.isin(get_sessions_before_cutoff(data_dir))
        )
    ]
    predictions_df = estimates.failure_reason_classifier(spark, data_dir)
    expected = zip(
        held_out.session_id,
        held_out.first_fail_t_s,
        held_out.fail_reason,
        held_out.labelled,
    )
    assert collect_sorted_rows(
        predictions_df, "session_id", "fail_t", "fail_reason", "labelled"
    ) == sorted(expected)
    assert all(
        row.predicted_reason in CAUSES and 0 <= row.confidence <= 1
        for row in predictions_df.collect()
    )


@pytest.mark.parametrize(
    "taught, expected", [(None, (None, None)), *((c, (c, 1.0)) for c in CAUSES[::3])]
)
def test_reason_classifier_handles_zero_or_one_training_example(
    spark, store, taught, expected
):
    rows = [
        make_telemetry_row("S1", 0, "FAIL", fail_reason=taught),
        make_telemetry_row("S2", 0, "FAIL", link_q=None),
    ]
    predictions_df = suggest_failure_reasons(telemetry(spark, rows), store, CUTOFF)
    assert set(
        collect_sorted_rows(predictions_df, "predicted_reason", "confidence")
    ) == {expected}


def test_reason_classifier_runs_after_spark_session_uses_observation(spark, store):
    spark.range(1).observe(Observation(), count("*")).collect()
    rows = [
        make_telemetry_row("S1", 0, "FAIL", fail_reason=CAUSES[0]),
        make_telemetry_row("S2", 0, "FAIL"),
    ]
    predictions_df = suggest_failure_reasons(telemetry(spark, rows), store, CUTOFF)
    assert collect_sorted_rows(predictions_df, "predicted_reason") == [(CAUSES[0],)]
