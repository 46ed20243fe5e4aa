"""Per-second prediction of whether a session is about to fail."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    lag,
    lit,
    rint,
    try_divide,
)

from fleetgauge.config import MONITORED_SENSORS
from fleetgauge.functions.clock import to_timestamp_ntz
from fleetgauge.functions.events import is_failure
from fleetgauge.functions.readings import (
    normalized_severity,
    clip,
    has_out_of_range_reading,
)
from fleetgauge.operators.deliveries import TELEMETRY_KEY, get_latest_values
from fleetgauge.partitioning.blocks import (
    saturating_elapsed,
    is_in_current_block,
    block_window,
)
from fleetgauge.partitioning.joins import attach_per_session
from fleetgauge.partitioning.ordering import range_partition, with_running_total
from fleetgauge.runtime import materialize, stage
from fleetgauge.sources.store import Store

log = logging.getLogger(__name__)

FEATURE_COLUMNS = [
    *(
        f"{sensor}_{kind}"
        for kind in ("level", "trend")
        for sensor in MONITORED_SENSORS
    ),
    "glitches",
]

_RECENT_ROWS = 4
_HISTORY_ROWS = 30

# Features are quantized to steps of 1/16 so identical examples can be aggregated before training.
_QUANTIZATION_STEPS = 16


def predict_imminent_failures(
    telemetry: DataFrame, store: Store, cutoff: str, horizon_s: int = 30
) -> DataFrame:
    """Train on sessions first received before ``cutoff`` and score each second of the rest.

    Publishes the model, its ``failure_predictions`` and their ``failure_model_quality``, and
    returns the predictions.
    """
    is_training = col("first_heard") < to_timestamp_ntz(cutoff)
    with store.commit() as commit:
        examples = build_failure_examples(telemetry, horizon_s)
        path = commit.folder("failure_model")
        train_failure_model(examples.filter(is_training)).save(path)
        scored = score_examples(
            examples.filter(~is_training), LogisticRegressionModel.load(path)
        )
        predictions = commit.replace("failure_predictions", scored)
        metrics = commit.replace(
            "failure_model_quality", evaluate_predictions(predictions)
        )
    log.info("failure model on held-out sessions: %s", metrics.first().asDict())
    return predictions


def build_failure_examples(telemetry: DataFrame, horizon_s: int = 30) -> DataFrame:
    """Return ``FEATURE_COLUMNS`` and the ``fails_soon`` label for each second before any failure."""
    features = stage(_compute_features(telemetry), "failure-signals")
    failures = (
        features.filter("failed")
        .groupBy("session_id")
        .agg(F.min("t_s").alias("fail_t"))
    )
    session_times = materialize(
        telemetry.groupBy("session_id")
        .agg(F.min("received_at").alias("first_heard"))
        .join(failures, "session_id", "left")
    )
    time_to_failure = saturating_elapsed("t_s", "fail_t")
    fails_soon = (time_to_failure <= horizon_s).eqNullSafe(True).cast("bigint")
    return (
        attach_per_session(features, session_times)
        .filter(time_to_failure.isNull() | (time_to_failure > 0))
        .select(
            *TELEMETRY_KEY,
            "first_heard",
            *FEATURE_COLUMNS,
            fails_soon.alias("fails_soon"),
        )
    )


def train_failure_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the distinct examples, weighted by their counts.

    One all-zero example per class is added so the model can be fitted even without failures.
    """
    labels = examples.sparkSession.range(2, numPartitions=1)
    prior = labels.withColumns(dict.fromkeys(FEATURE_COLUMNS, lit(0)))
    columns = ["fails_soon", *FEATURE_COLUMNS]
    weighted_examples = materialize(
        examples.select(*columns).union(prior).groupBy(*columns).count()
    )
    features = array_to_vector(array(*FEATURE_COLUMNS).cast("array<double>"))
    estimator = LogisticRegression(
        labelCol="fails_soon", weightCol="count", regParam=1e-4, tol=1e-4
    )
    return estimator.fit(weighted_examples.withColumn("features", features))


def score_examples(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Apply the model as a column expression to avoid building a feature vector per row."""
    weights = zip(FEATURE_COLUMNS, model.coefficients.toArray().tolist())
    log_odds = sum(
        (col(feature) * weight for feature, weight in weights), lit(model.intercept)
    )
    return examples.select(
        *TELEMETRY_KEY, "fails_soon", (1 / (1 + exp(-log_odds))).alias("probability")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the example count, positive count and exact ROC AUC (ties count half)."""
    is_positive = col("fails_soon") == 1
    counts = predictions.groupBy("probability").agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return with_running_total(
        range_partition(counts, "probability"), "negatives", "probability"
    ).agg(
        F.sum(col("positives") + col("negatives")).alias("examples"),
        F.sum("positives").alias("positives"),
        try_divide(F.sum(col("positives") * negatives_below), num_pairs).alias(
            "roc_auc"
        ),
    )


def _compute_features(telemetry: DataFrame) -> DataFrame:
    """Compute each monitored sensor's current severity, its increase over the last half minute,
    and the out-of-range reading count over that period. No feature uses future rows.
    """
    values = {sensor: normalized_severity(sensor) for sensor in MONITORED_SENSORS}
    values |= {"failed": is_failure(), "glitched": has_out_of_range_reading()}
    recent_window = block_window().rowsBetween(1 - _RECENT_ROWS, 0)
    window_aggs = {
        sensor: avg(sensor).over(recent_window) for sensor in MONITORED_SENSORS
    }
    window_aggs["glitched"] = count_if("glitched").over(block_window())

    def lag_diff(name: str) -> Column:
        return col(name) - lag(name, _HISTORY_ROWS).over(block_window())

    feature_exprs = [
        *map(col, MONITORED_SENSORS),
        *(lag_diff(sensor) * 2 for sensor in MONITORED_SENSORS),
        lag_diff("glitched") / 8,
    ]
    quantized = (
        rint(clip(col(name), 0, 1) * _QUANTIZATION_STEPS).cast("int").alias(name)
        for name in FEATURE_COLUMNS
    )
    return (
        get_latest_values(telemetry, values, look_back=2 * _HISTORY_ROWS)
        .withColumns(window_aggs)
        .withColumns(dict(zip(FEATURE_COLUMNS, feature_exprs)))
        .filter(is_in_current_block())
        .fillna(0.0, FEATURE_COLUMNS)
        .select(*TELEMETRY_KEY, "failed", *quantized)
    )
