"""Root cause classification from sensor data, for failures without a useful logged reason."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from fleetgauge.config import SENSORS, MONITORED_SENSORS
from fleetgauge.functions.clock import to_timestamp_ntz
from fleetgauge.functions.readings import normalized_severity, has_out_of_range_reading
from fleetgauge.operators.sessions import compute_session_outcomes
from fleetgauge.partitioning.blocks import saturating_add
from fleetgauge.partitioning.joins import join_rows_around_anchors
from fleetgauge.runtime import materialize
from fleetgauge.sources.store import Store

log = logging.getLogger(__name__)

CAUSES = ["battery_sag", "link_drop", "overheat", "sensor_glitch"]

_RECENT_S = 15
_HISTORY_S = 60


def suggest_failure_reasons(
    telemetry: DataFrame, store: Store, cutoff: str
) -> DataFrame:
    """Train on labelled failed sessions first received before ``cutoff`` and classify the rest.

    Publishes the model, its ``reason_suggestions`` and, as ``reason_model_quality``, its accuracy
    on the held-out labelled failures. Suggestions are null if there is no training data.
    """
    failures = materialize(extract_failure_features(telemetry)).withColumn(
        "features", array_to_vector(col("symptoms"))
    )
    is_training = col("labelled") & (col("first_heard") < to_timestamp_ntz(cutoff))
    label = array_position(lit(CAUSES), col("fail_reason")) - 1
    train_df = failures.filter(is_training).withColumn("label", label)
    scoring_df = failures.filter(~is_training)
    with store.commit() as commit:
        if train_df.isEmpty():
            reason, confidence = lit(None).cast("string"), lit(None).cast("double")
            commit.withdraw("reason_model")
        else:
            model = LogisticRegression(
                family="multinomial", regParam=0.02, tol=1e-4
            ).fit(train_df)
            model.save(commit.folder("reason_model"))
            # Reload to drop the training summary, whose SparkSession is not always serializable.
            scoring_df = LogisticRegressionModel.load(
                commit.location("reason_model")
            ).transform(scoring_df)
            reason = lit(CAUSES)[col("prediction").cast("int")]
            confidence = array_max(vector_to_array(col("probability")))
        suggestions = commit.replace(
            "reason_suggestions",
            scoring_df.select(
                "session_id",
                "fail_t",
                "fail_reason",
                "labelled",
                reason.alias("predicted_reason"),
                confidence.alias("confidence"),
            ),
        )
        is_correct = (col("predicted_reason") == col("fail_reason")).cast("int")
        accuracy = suggestions.filter("labelled").agg(
            count("*").alias("failures"), avg(is_correct).alias("accuracy")
        )
        metrics = commit.replace("reason_model_quality", accuracy)
    log.info("reason model on held-out failures: %s", metrics.first().asDict())
    return suggestions


def extract_failure_features(telemetry: DataFrame) -> DataFrame:
    """Return each failed session with ``symptoms``, a feature array from its pre-failure readings:
    recent mean severity per monitored sensor, severity stddev per sensor, and an out-of-range score.
    """
    first_received = telemetry.groupBy("session_id").agg(
        F.min("received_at").alias("first_heard")
    )
    failures = materialize(
        compute_session_outcomes(telemetry.filter(col("event") == "FAIL"))
        .join(first_received, "session_id")
        .select(
            "session_id",
            col("first_fail_t_s").alias("fail_t"),
            "fail_reason",
            col("fail_reason").isin(CAUSES).alias("labelled"),
            "first_heard",
        )
    )
    is_recent = col("t_s") >= saturating_add(col("fail_t"), -_RECENT_S)
    feature_exprs = [
        *(
            avg(when(is_recent, normalized_severity(sensor)))
            for sensor in MONITORED_SENSORS
        ),
        *(stddev_pop(normalized_severity(sensor)) for sensor in SENSORS),
        sqrt(avg(has_out_of_range_reading().cast("int"))),
    ]
    feature_names = [f"symptom_{index}" for index in range(len(feature_exprs))]
    anchors = failures.select("session_id", "fail_t")
    features = (
        join_rows_around_anchors(
            telemetry, anchors, "fail_t", before=_HISTORY_S, after=0
        )
        .groupBy("session_id")
        .agg(*(expr.alias(name) for name, expr in zip(feature_names, feature_exprs)))
    )
    joined = failures.join(features, "session_id", "left").fillna(0.0, feature_names)
    return joined.select(*failures.columns, array(*feature_names).alias("symptoms"))
