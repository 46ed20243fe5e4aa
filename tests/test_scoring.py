"""Tests for scoring, risk classes, filters, panels and the report, using hand-computed cases."""

import pytest

from fleetgauge.config import RiskFractions
from fleetgauge.operators import (
    drilldown,
    panels,
    scoring,
    sessions,
)
from fleetgauge.queries.catalog import load_sql_definitions
from fleetgauge.queries.scoring import fleet_summary_report
from fleetgauge.runtime import materialize
from tests.support import collect_sorted_rows, run_sql, table


def ids(df) -> str:
    return " ".join(
        session_id[-1] for (session_id,) in collect_sorted_rows(df, "session_id")
    )


def test_risk_class_sizes_round_half_to_even_with_tied_scores(spark, like_a_cluster):
    expected_counts = {
        1: (1, 0),
        2: (1, 1),
        3: (1, 1),
        5: (1, 2),
        15: (3, 4),
        25: (5, 8),
        30: (6, 9),
        35: (7, 10),
    }
    rows = [(size, f"S{i}", 100.0) for size in expected_counts for i in range(size)]
    tied_df = spark.createDataFrame(
        rows, "size int, session_id string, reliability_score double"
    )
    classified_df = scoring.assign_risk(tied_df, fleet=["size"])
    counts_df = (
        classified_df.groupBy("size")
        .pivot("risk_class", ["HIGH", "MEDIUM"])
        .count()
        .fillna(0)
    )
    assert {
        size: (high, medium) for size, high, medium in counts_df.collect()
    } == expected_counts


@pytest.mark.parametrize(
    "high, medium", [(0, 0.3), (0.2, 0), (0.5, 0.5), (float("nan"), 0.3)]
)
def test_rejects_invalid_risk_fractions(high, medium):
    with pytest.raises(ValueError, match="risk fraction"):
        RiskFractions(high, medium)


def test_rolling_failure_rate_spans_block_boundaries(spark, like_a_cluster):
    cohort_df = spark.range(3000).selectExpr(
        "'c' AS cohort_name",
        "format_string('S%04d', id) AS session_id",
        "int(id % 7 = 0) AS had_fail",
    )
    full_windows_df = panels.rolling_failure_rate(cohort_df).filter(
        "session_index >= 7"
    )
    assert collect_sorted_rows(
        full_windows_df.groupBy("rolling_fail_rate").count()
    ) == [(1 / 7, 2994)]


def test_summary_report_matches_exported_metrics(spark, data_dir):
    metrics = run_sql(data_dir, load_sql_definitions()["metrics_export"]).to_pandas()
    kpis = [
        len(metrics),
        metrics.had_fail.sum(),
        metrics.had_fail.mean(),
        metrics.first_fail_t_s.mean(),
    ]
    worst_sessions = metrics.sort_values(["reliability_score", "session_id"]).head(10)
    expected_sections = {
        "kpi": zip(["sessions", "failures", "failure_rate", "mttf_s"], kpis),
        "risk": sorted(
            metrics.risk_class.value_counts().items(),
            key=lambda pair: (-pair[1], pair[0]),
        ),
        "threshold": [
            ("HIGH", metrics.risk_threshold_high[0]),
            ("MEDIUM", metrics.risk_threshold_medium[0]),
        ],
        "worst": zip(worst_sessions.session_id, worst_sessions.reliability_score),
    }
    assert collect_sorted_rows(fleet_summary_report(spark, data_dir).drop("shown")) == [
        (section, line_number, item, pytest.approx(value))
        for section, lines in expected_sections.items()
        for line_number, (item, value) in enumerate(lines, 1)
    ]
