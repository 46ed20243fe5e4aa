"""Estimate score weights from how well each ratio predicts failure."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if

from fleetgauge.config import Limits
from fleetgauge.operators.failures import with_first_failure
from fleetgauge.operators.sessions import build_ratio_predicates
from fleetgauge.runtime import materialize, create_small_dataframe
from fleetgauge.schemas import RATIO_COLUMNS


def learned_score_weights(
    telemetry: DataFrame, limits: Limits = Limits(), penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression of session failure on the four pre-failure ratios.

    The objective is the mean log loss plus ``penalty`` times the sum of squared coefficients.
    The result is empty unless the input contains both failed and non-failed sessions.
    """
    predicates = build_ratio_predicates(limits)
    ratio_exprs = (count_if(name) / count("*") for name in predicates)
    # Healthy sessions share one feature vector, so collapse identical examples into a weighted row.
    training_df = materialize(
        with_first_failure(telemetry, predicates)
        .filter(col("fail_t").isNull() | (col("t_s") < col("fail_t")))
        .groupBy("session_id")
        .agg(
            F.max("fail_t").isNotNull().cast("int").alias("label"),
            array(*ratio_exprs).alias("ratios"),
        )
        .groupBy("label", "ratios")
        .agg(count("*").alias("sessions"))
    )
    session_count, has_both_labels = training_df.agg(
        F.sum("sessions"), F.min("label") < F.max("label")
    ).first()
    rows = []
    if has_both_labels:
        model = LogisticRegression(
            weightCol="sessions",
            regParam=2 * penalty,
            standardization=False,
            tol=1e-12,
            maxIter=1000,
        ).fit(training_df.withColumn("features", array_to_vector(col("ratios"))))
        terms = zip(
            [*RATIO_COLUMNS, "intercept"],
            [*model.coefficients.toArray().tolist(), model.intercept],
        )
        rows = [(term, coefficient, session_count) for term, coefficient in terms]
    schema = "term string, coefficient double, sessions bigint"
    return create_small_dataframe(telemetry.sparkSession, rows, schema)
