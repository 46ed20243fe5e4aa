"""Archival jobs: backfill risk class history and roll up old telemetry into minute summaries."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.config import Limits, Scoring
from fleetgauge.operators import history
from fleetgauge.plans.etl import table_counts
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import Tables

log = logging.getLogger(__name__)


def backfill_risk_history(
    source: Tables, out: Store, scoring: Scoring = Scoring()
) -> DataFrame:
    """Overwrite and return ``risk_history``, the validity intervals of each session's risk classes."""
    risk_intervals = history.risk_history(source.read("telemetry"), scoring)
    with out.commit() as commit:
        return commit.replace("risk_history", risk_intervals)


def apply_retention(
    source: Tables, cutoff: str, out: Store, span: int = 60, limits: Limits = Limits()
) -> DataFrame:
    """Overwrite ``retained_telemetry`` and ``minute_summaries``, and return the summaries.

    The input is not modified. Nothing is published unless the row counts reconcile with the input.
    """
    telemetry = source.read("telemetry")
    retained, expired = history.split_for_retention(telemetry, cutoff, span)
    with out.commit() as commit:
        retained = commit.replace("retained_telemetry", retained)
        summaries = commit.replace(
            "minute_summaries", history.minute_summaries(expired, limits)
        )
        counts = table_counts(rows=telemetry, kept=retained).first().asDict()
        counts["rolled_up"] = summaries.agg(F.sum("rows_rolled")).first()[0] or 0
        if counts["kept"] + counts["rolled_up"] != counts["rows"]:
            raise RuntimeError(f"retention does not account for every row: {counts}")
        commit.progress["retention"] = counts
    log.info("of %(rows)d rows, kept %(kept)d and rolled up %(rolled_up)d", counts)
    return summaries
