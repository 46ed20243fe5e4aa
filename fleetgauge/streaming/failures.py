"""Alerts for logged failures, and telemetry context for failures reported by ground crews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.config import MONITORED_SENSORS
from fleetgauge.functions.clock import to_micros
from fleetgauge.functions.events import is_failure, is_warning
from fleetgauge.functions.readings import reading
from fleetgauge.functions.text import null_as_empty
from fleetgauge.operators.deliveries import TELEMETRY_KEY
from fleetgauge.partitioning.blocks import SESSION_BLOCK_KEYS, with_block, with_margins
from fleetgauge.partitioning.joins import filter_by_blocks, join_rows_around_anchors
from fleetgauge.runtime import materialize
from fleetgauge.sources.store import Commit, Store
from fleetgauge.streaming.runner import start

_REPORT_COLUMNS = ["report_id", "session_id", "fail_t"]


def raise_failure_alerts(
    telemetry: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per failing session in ``alerts``, updated if an earlier failure arrives.

    State is two small structs per failing session, and each batch emits only the updated sessions.
    """
    first_received = F.min(struct("received_at", "t_s"))
    received_at_desc = -to_micros(col("received_at"))
    first_failure = F.min(
        struct("t_s", received_at_desc, null_as_empty("fail_reason").alias("reason"))
    )
    alerts_df = (
        telemetry.filter(is_failure())
        .groupBy("session_id")
        .agg(
            first_received["received_at"].alias("alerted_at"),
            first_received["t_s"].alias("alert_t_s"),
            first_failure["t_s"].alias("first_fail_t_s"),
            first_failure["reason"].alias("fail_reason"),
            (first_failure["t_s"] < first_received["t_s"]).alias("backdated"),
        )
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.upsert("alerts", batch_df, ["session_id"])

    return start("alerts", alerts_df, store, process_batch, every)


def attach_failure_context(
    telemetry: DataFrame,
    reports: DataFrame,
    store: Store,
    every: str | None = None,
    span: int = 60,
) -> StreamingQuery:
    """Maintain ``failure_context``: telemetry stats within ``span`` seconds of each report.

    Either side may arrive years after the other, so a stream-stream join would keep all telemetry
    in state. Both sides are appended to tables instead, and each batch recomputes only the reports
    that are new or close in time to its telemetry.
    """

    def expand_to_blocks(reports_df: DataFrame) -> DataFrame:
        return with_margins(
            reports_df, look_back=span, look_ahead=span, position="fail_t"
        )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        is_report = col("report_id").isNotNull()
        existing_df = commit.read("reports") if "reports" in commit else None
        readings_df = commit.append(
            "seconds", _select_context_columns(batch_df.filter(~is_report))
        )
        affected_df = commit.append(
            "reports", batch_df.filter(is_report).select(*_REPORT_COLUMNS).distinct()
        )
        if existing_df is not None:
            nearby_df = expand_to_blocks(existing_df).join(
                with_block(readings_df).select(*SESSION_BLOCK_KEYS).distinct(),
                SESSION_BLOCK_KEYS,
                "left_semi",
            )
            affected_df = materialize(
                affected_df.unionByName(nearby_df.select(*_REPORT_COLUMNS)).distinct()
            )
            readings_df = filter_by_blocks(
                commit.read("seconds"), expand_to_blocks(affected_df)
            )
        commit.upsert(
            "failure_context",
            _build_failure_context(affected_df, readings_df, span),
            ["report_id"],
        )

    timed_reports_df = reports.filter(col("fail_t").isNotNull()).select(
        *_REPORT_COLUMNS
    )
    combined_df = telemetry.unionByName(timed_reports_df, allowMissingColumns=True)
    return start("context", combined_df, store, process_batch, every, span=span)


def _select_context_columns(telemetry: DataFrame) -> DataFrame:
    """Select the failure context columns, sorted by key so later scans can skip other sessions."""
    columns = {sensor: reading(sensor) for sensor in MONITORED_SENSORS}
    columns |= {"warned": is_warning(), "failed": is_failure()}
    return (
        telemetry.withColumns(columns)
        .select(*TELEMETRY_KEY, *columns)
        .sortWithinPartitions(*TELEMETRY_KEY)
    )


def _build_failure_context(
    reports: DataFrame, readings_df: DataFrame, span: int
) -> DataFrame:
    """Aggregate the telemetry around each report, once per distinct session and failure time."""
    join_keys = ["session_id", "fail_t"]
    nearby_df = join_rows_around_anchors(
        readings_df,
        reports.select(*join_keys).distinct(),
        "fail_t",
        before=span,
        after=span,
    )
    aggregations = {
        "seconds_seen": count("*"),
        "warn_seconds": count_if("warned"),
        "first_logged_fail_t": F.min(when(col("failed"), col("t_s"))),
        "min_voltage_v": F.min("voltage_v"),
        "min_link_q": F.min("link_q"),
        "max_temp_c": F.max("temp_c"),
    }
    context_df = (
        nearby_df.groupBy(*join_keys, "t_s")
        .agg(
            *(F.max(name).alias(name) for name in ("warned", "failed", "temp_c")),
            *(F.min(name).alias(name) for name in ("voltage_v", "link_q")),
        )
        .groupBy(*join_keys)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    joined_df = reports.join(context_df, join_keys, "left").fillna(
        0, ["seconds_seen", "warn_seconds"]
    )
    return joined_df.select(*_REPORT_COLUMNS, *aggregations)
