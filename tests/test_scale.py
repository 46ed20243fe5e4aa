"""Tests for code paths specific to large or skewed data, and for physical plan structure."""

import re

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, spark_partition_id

from fleetgauge.operators import cohorts, drilldown, sessions
from fleetgauge.operators.deliveries import deduplicate_telemetry
from fleetgauge.partitioning import blocks, joins, ordering, salting
from fleetgauge.partitioning.joins import filter_by_sessions
from fleetgauge.partitioning.spans import merge_spans
from fleetgauge.queries.catalog import discover_queries, load_sql_definitions
from fleetgauge.runtime import create_small_dataframe
from fleetgauge.sources.csv_files import write_series_csvs
from fleetgauge.sources.tables import read_telemetry
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    spark_settings,
    table,
)

QUERIES = discover_queries()
SQL = load_sql_definitions()

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


SKEW_SENSITIVE_QUERIES = [
    "store_rebuild",
    "duplicate_keys",
    "late_arrival_report",
    "fill_short_gaps",
    "event_timeline",
    "relabel_telemetry",
    "session_data_quality",
]


@pytest.mark.parametrize("listed", [1_000, 1])
@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_queries_match_sql_with_skewed_blocks(
    spark, like_a_cluster, odd_data, monkeypatch, name, listed
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 150)
    monkeypatch.setattr(blocks, "MAX_LISTED_FLOODS", listed)
    assert_same_rows(QUERIES[name](spark, odd_data), run_sql(odd_data, SQL[name]))


@pytest.mark.parametrize(
    "name",
    [
        "latch_failures",
        "relabel_telemetry",
        "late_arrival_report",
        "stream_fleet_health_windows",
    ],
)
def test_queries_match_sql_when_sessions_exceed_broadcast_threshold(
    spark, odd_data, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(QUERIES[name](spark, odd_data), run_sql(odd_data, SQL[name]))


@pytest.mark.parametrize(
    "text_length, strategy", [(10, "BroadcastHashJoin"), (50_000, "SortMergeJoin")]
)
def test_broadcast_depends_on_byte_size_not_row_count(spark, text_length, strategy):
    lookup_df = spark.range(1_000).withColumn("text", repeat(lit("x"), text_length))
    assert strategy in get_physical_plan(
        spark.range(10**9).join(joins.materialize_with_join_hint(lookup_df), "id")
    )


def test_split_isolates_only_the_skewed_block(spark):
    df = spark.range(90_000).selectExpr(
        "'S007' AS session_id", "if(id % 3 = 0, 5, id) AS t_s"
    )
    regular_df, skewed_df = blocks.split_skewed_blocks(df)
    assert collect_sorted_rows(skewed_df.agg(F.max("t_s"))) == [(1022,)]
    assert collect_sorted_rows(regular_df.agg(F.min("t_s"))) == [(1024,)]


def test_shuffle_join_spreads_hot_key_across_partitions(spark, like_a_cluster):
    df = spark.range(90_000, numPartitions=9).selectExpr(
        "'S007' AS session_id", "if(id % 3 = 0, 5, id) AS t_s"
    )
    lookup_df = create_small_dataframe(
        spark, [("S007", 1)], "session_id string, fact bigint"
    )
    joined_df = joins.attach_per_session(df, lookup_df).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy("task").sum("fact").collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 20_000


def test_skewed_export_is_split_into_time_ordered_files(spark, tmp_path):
    df = spark.range(90_000, numPartitions=9).selectExpr(
        "if(id < 500, 'calm', 'flooded') AS name", "if(id % 9 = 0, id % 100, 50) AS t_s"
    )
    write_series_csvs(df, str(tmp_path / "out"), ["name"])
    regular_files, skewed_files = (
        sorted(folder.glob("*.csv")) for folder in sorted(tmp_path.glob("out/name=*"))
    )
    times = [
        int(line) for path in skewed_files for line in path.read_text().split()[1:]
    ]
    assert len(regular_files) == 1 and len(skewed_files) > 4
    assert len(times) == 89_500 and times == sorted(times)


def test_tied_scores_are_ranked_in_balanced_range_partitions(spark, like_a_cluster):
    tied_df = spark.range(40_000).selectExpr(
        "format_string('S%05d', id) AS session_id", "least(id, 100) AS score"
    )
    sizes_df = (
        ordering.range_partition(tied_df, "score", "session_id")
        .groupBy(ordering.RANGE_PARTITION_COL)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 2 * 40_000 / 8
    ranked_df = ordering.with_rank(tied_df, ["score", "session_id"], "place")
    assert ranked_df.filter(
        "place <> int(substr(session_id, 2)) + 1 OR group_size <> 40000"
    ).isEmpty()


@few_examples
@given(
    rows=st.lists(
        st.tuples(st.sampled_from("aab"), st.integers(-5, 30)), min_size=3, max_size=60
    )
)
def test_quantiles_match_numpy(spark, like_a_cluster, rows):
    df = create_small_dataframe(spark, rows, "name string, value bigint")
    groups = {
        name: [value for row_name, value in rows if row_name == name]
        for name, _ in rows
    }
    expected = {name: np.quantile(values, 0.3) for name, values in groups.items()}
    for order_fn in (ordering.in_value_order, ordering.counted_in_value_order):
        result_df = (
            order_fn(df, ["name"], "value")
            .groupBy("name")
            .agg(ordering.quantile("value", 0.3))
        )
        assert dict(result_df.collect()) == pytest.approx(expected)


@few_examples
@given(
    spans=st.lists(
        st.tuples(st.integers(-300, 300), st.sampled_from([0, 0, 1, 3, 40])),
        min_size=20,
        max_size=80,
    ),
    reach=st.sampled_from([1, 3, 8, 20]),
)
def test_merge_spans_matches_sequential_interval_merge(spark, spans, reach):
    expected = []
    for start, length in sorted(spans):
        if expected and start - expected[-1][1] <= reach:
            prev_start, prev_end, count = expected.pop()
            expected.append((prev_start, max(prev_end, start + length), count + 1))
        else:
            expected.append((start, start + length, 1))
    rows = [("S1", start, start + length, 1) for start, length in spans]
    df = create_small_dataframe(
        spark, rows, "session_id string, start bigint, end bigint, spans bigint"
    )
    merged_df = merge_spans(
        df, ["session_id"], reach, {"spans": F.sum("spans")}, bits=4
    )
    assert collect_sorted_rows(merged_df.drop("session_id")) == expected


def test_session_filter_pushdown_matches_join_fallback(spark, odd_data):
    telemetry_df = read_telemetry(spark, odd_data)
    keys_df = create_small_dataframe(
        spark, [("S9",), ("S9",), ("S10",)], "session_id string"
    )
    assert "In(session_id" in get_physical_plan(
        filter_by_sessions(telemetry_df, keys_df)
    )
    assert_same_rows(
        filter_by_sessions(telemetry_df, keys_df, max_listed=1),
        filter_by_sessions(telemetry_df, keys_df),
    )


@pytest.mark.parametrize("max_listed", [None, 1])
def test_session_filter_handles_special_characters_in_ids(spark, max_listed):
    session_ids = ["S9", "S9", "S9", "", "Sö", "it's", "a\\n", "${x}"]
    keys_df = create_small_dataframe(
        spark,
        [(session_id,) for session_id in [*session_ids, None]],
        "session_id string",
    )
    session_filter = joins.build_session_filter(keys_df, max_listed)
    assert (session_filter.is_exact, session_filter.most_rows) == (
        max_listed is None,
        3,
    )
    assert keys_df.filter(session_filter.test).count() == len(session_ids)


def test_salting_skips_counting_when_keys_are_known_to_be_small(spark):
    failing_df = spark.range(1).selectExpr(
        "id", "bigint(raise_error('counted')) AS count"
    )
    assert (
        salting.build_salt_bucket_count(
            failing_df, ["id"], at_most=salting.HOT_KEY_ROWS
        )
        is None
    )


def count_rows_per_partition(df) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def bench_rig(spark):
    """Return one session with a row in each of 2,000 blocks, all in one input partition."""
    df = spark.range(2_000, numPartitions=1)
    return df.selectExpr("'S007' AS session_id", "id * 1024 AS t_s", "'OK' AS event")


def test_session_filter_join_partitions_by_block(spark, like_a_cluster, bench_rig):
    keys_df = spark.range(9).selectExpr("concat('S00', id) AS session_id")
    partition_sizes = count_rows_per_partition(
        filter_by_sessions(bench_rig, keys_df, max_listed=1)
    )
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) < 400


def test_wide_and_unbounded_windows_spread_across_partitions(
    spark, like_a_cluster, bench_rig
):
    requests = [(n, "S007", None, None) for n in range(100)]
    requests += [(100 + n, "S007", n * 1024, (n + 84) * 1024) for n in range(1_900)]
    block_keys_df = blocks.with_block(bench_rig).select(*blocks.SESSION_BLOCK_KEYS)
    requests = table(spark, "window_requests", requests)
    partition_sizes = count_rows_per_partition(
        joins.explode_intervals_to_blocks(
            requests, "win_start", "win_end", block_keys_df
        )
    )
    assert (
        sum(partition_sizes) == 100 * 2_000 + 1_900 * 85
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_many_windows_on_one_block_spread_across_partitions(spark):
    df = spark.range(100, numPartitions=1).selectExpr(
        "'S1' session_id", "id t_s", "'OK' event"
    )
    requests_df = table(
        spark, "window_requests", [(n, "S1", 10, 59) for n in range(12_000)]
    )
    partition_sizes = count_rows_per_partition(drilldown.time_window(df, requests_df))
    assert (
        sum(partition_sizes) == 12_000 * 50
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_single_window_request_pushes_session_filter_to_every_scan(
    spark, odd_data, monkeypatch
):
    plans = []
    original_materialize = joins.materialize
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    requests_df = table(spark, "window_requests", [(1, "S9", None, 5)])
    plans.append(
        get_physical_plan(
            drilldown.time_window(read_telemetry(spark, odd_data), requests_df)
        )
    )
    scans = re.findall("PushedFilters: .*", "".join(plans))
    assert len(scans) == 2 and all("EqualTo(session_id,S9)" in scan for scan in scans)


def test_block_lookup_pushes_down_session_and_time_filters(spark, odd_data):
    keys_df = create_small_dataframe(
        spark, [("S007", 70_000)], "session_id string, t_s bigint"
    )
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            joins.filter_by_blocks(read_telemetry(spark, odd_data), keys_df)
        )
    assert (
        "EqualTo(session_id,S007)" in plan and "GreaterThanOrEqual(t_s,65536)" in plan
    )


def test_cohort_members_avoids_shuffle_by_risk_class(spark, like_a_cluster):
    metrics_df = spark.range(99).selectExpr(
        "string(id) risk_class", "id reliability_score", "0 had_fail", "'' fail_reason"
    )
    filters_df = table(spark, "cohort_filters", [("all", None, None, None, False)])
    assert "hashpartitioning" not in get_physical_plan(
        cohorts.cohort_members(metrics_df, filters_df)
    )


def test_late_arrival_report_uses_one_scan_and_shuffle_without_skew(spark, odd_data):
    plan = get_physical_plan(QUERIES["late_arrival_report"](spark, odd_data))
    assert len(re.findall("ReadSchema: .*t_s", plan)) == plan.count(") Exchange\n") == 1


def test_session_features_use_one_column_pruned_scan(spark, odd_data):
    plan = get_physical_plan(
        sessions.compute_session_features(read_telemetry(spark, odd_data))
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "current_a" not in read_schema and "received_at" not in read_schema


def test_session_lookup_pushes_down_filter(spark, odd_data):
    plan = get_physical_plan(
        drilldown.session_telemetry(read_telemetry(spark, odd_data), "S9")
    )
    assert "EqualTo(session_id,S9)" in plan


@pytest.mark.parametrize("name", ["fill_short_gaps", "sensor_spikes"])
def test_window_functions_reuse_deduplication_shuffle(spark, odd_data, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_data))
    assert (
        len(re.findall(r"\) Exchange\n", plan))
        == len(re.findall(r"\) Sort\n", plan))
        == 1
    )
    assert re.search(r"hashpartitioning\(session_id#\d+, _block#", plan)


def test_deduplication_uses_one_scan_without_skew(spark, odd_data):
    assert (
        get_physical_plan(deduplicate_telemetry(read_telemetry(spark, odd_data))).count(
            "ReadSchema"
        )
        == 1
    )
