"""Point-in-time monthly risk history, and retention rollups from which scores can be recomputed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
)

from fleetgauge.config import SENSORS, Limits, Scoring
from fleetgauge.functions.clock import (
    flight_minute,
    format_month,
    truncate_to_month,
    to_timestamp_ntz,
)
from fleetgauge.functions.events import is_failure
from fleetgauge.functions.readings import finite_or_null
from fleetgauge.operators.drilldown import focus_windows
from fleetgauge.operators.scoring import assign_risk, reliability_score
from fleetgauge.operators.sessions import (
    RATIO_COUNTERS,
    merge_counters,
    build_ratio_predicates,
    compute_session_counters,
    with_features,
)
from fleetgauge.partitioning.joins import attach_per_session
from fleetgauge.runtime import materialize

# Maps each session counter to its column name in the minute summaries.
_SUMMARY_COLUMN_MAPPING = {
    "rows_total": "rows_rolled",
    "t_max": "last_t_s",
    "warn_rows": "warn_rows",
    "battery_rows": "battery_sag_rows",
    "link_rows": "link_drop_rows",
    "overheat_rows": "overheat_rows",
}


def risk_history(telemetry: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Return each session's intervals of unchanged risk class, based on month-end scoring runs.

    A run is simulated for each month in which a row arrived, using only the rows received by then.
    One scan counts rows per session and month; the runs use cumulative sums of those counters.
    """
    with_month = telemetry.withColumn("month", truncate_to_month("received_at"))
    monthly_counters = materialize(
        compute_session_counters(with_month, scoring.limits, ["month"])
    )
    months = sorted(
        month for (month,) in monthly_counters.select("month").distinct().collect()
    )
    run_months = lit(months).cast("array<date>")

    window = Window.partitionBy("session_id").orderBy("month")
    totals = {
        name: F.sum(name).over(window)
        for name in ("rows_total", *RATIO_COUNTERS.values())
    }
    totals["first_fail_t_s"] = F.min("first_fail_t_s").over(window)
    first_run = array_position(run_months, col("month")).cast("int")
    monthly_scores = (
        with_features(monthly_counters.withColumns(totals))
        .transform(reliability_score, scoring.weights)
        .withColumn(
            "runs", lead(first_run, default=len(months) + 1).over(window) - first_run
        )
        .select(
            "session_id",
            "reliability_score",
            "rows_total",
            explode(F.slice(run_months, first_run, col("runs"))).alias("month"),
        )
    )
    return (
        assign_risk(monthly_scores, scoring.fractions, ["month"])
        .withColumn(
            "continues", lag("risk_class").over(window).eqNullSafe(col("risk_class"))
        )
        .filter(~col("continues"))
        .select(
            "session_id",
            format_month("month").alias("from_month"),
            lead(format_month("month")).over(window).alias("until_month"),
            "risk_class",
            col("reliability_score").alias("entry_score"),
            col("rows_total").alias("entry_rows"),
        )
    )


def split_for_retention(
    telemetry: DataFrame, cutoff: str, span: int = 60
) -> tuple[DataFrame, DataFrame]:
    """Split telemetry into retained and expired rows.

    A row is retained if it was received at or after ``cutoff`` or falls within a focus window.
    """
    windows = focus_windows(telemetry, span).select(
        "session_id", "win_start", "win_end"
    )
    in_focus = col("t_s").between(col("win_start"), col("win_end"))
    retain = (col("received_at") >= to_timestamp_ntz(cutoff)) | in_focus
    joined = attach_per_session(telemetry, materialize(windows))
    retained, expired = (
        joined.filter(cond).select(telemetry.columns) for cond in (retain, ~retain)
    )
    return retained, expired


def minute_summaries(telemetry: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Aggregate scoring counters and the min, mean and max finite reading per session and minute."""
    agg_funcs = {"min": F.min, "mean": avg, "max": F.max}
    predicates = build_ratio_predicates(limits)
    return telemetry.groupBy("session_id", flight_minute()).agg(
        count("*").alias("rows_rolled"),
        F.max("t_s").alias("last_t_s"),
        count_if(is_failure()).alias("fail_rows"),
        *(
            count_if(cond).alias(_SUMMARY_COLUMN_MAPPING[name])
            for name, cond in predicates.items()
        ),
        *(
            agg_func(finite_or_null(sensor)).alias(f"{name}_{sensor}")
            for sensor in SENSORS
            for name, agg_func in agg_funcs.items()
        ),
    )


def compute_features_after_retention(
    retained: DataFrame, summaries: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Reproduce the original ``compute_session_features`` result from retained rows and summaries.

    Relies on each session's first failure always being among the retained rows.
    """
    counters = (
        col(source).alias(name) for name, source in _SUMMARY_COLUMN_MAPPING.items()
    )
    rolled_up = summaries.select("session_id", *counters)
    combined = compute_session_counters(retained, limits).unionByName(
        rolled_up, allowMissingColumns=True
    )
    return with_features(merge_counters(combined))
