"""Compare fitted and iterative models with brute-force NumPy reference implementations."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from fleetgauge.config import KNOWN_REASONS, SENSORS, VALID_RANGES
from fleetgauge.models import (
    baselines,
    change_points,
    markov,
    neighbours,
    profiles,
    sensor_fits,
    weibull,
)
from fleetgauge.models.score_weights import learned_score_weights
from fleetgauge.queries import estimates
from fleetgauge.queries.catalog import load_sql_definitions
from fleetgauge.schemas import RATIO_COLUMNS
from tests.support import (
    assert_same_rows,
    read_delivered_rows,
    read_latest_rows,
    collect_sorted_rows,
    run_sql,
    make_telemetry_row,
    telemetry,
)

SQL = load_sql_definitions()


def approx_rows(rows: list[tuple], tolerance: float = 1e-8) -> list:
    def approx_if_float(value: object) -> object:
        return (
            pytest.approx(value, rel=tolerance, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    return [tuple(map(approx_if_float, row)) for row in sorted(rows)]


def compute_reference_metrics(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, SQL["metrics_export"]).to_pandas()


def test_battery_fit_matches_ordinary_least_squares(spark, data_dir):
    rows = read_latest_rows(data_dir).query(
        "event != 'FAIL' and 12 <= voltage_v <= 16.8 and 5 <= current_a <= 35"
    )
    expected = []
    for session_id, session in rows.groupby("session_id"):
        if len(session) >= 30:
            design = np.column_stack(
                [np.ones(len(session)), -session.t_s, 18 - session.current_a]
            )
            scale = np.abs(design).max(axis=0)
            coefficients = np.linalg.lstsq(design / scale, session.voltage_v)[0] / scale
            rmse = math.sqrt(((design @ coefficients - session.voltage_v) ** 2).mean())
            expected.append((session_id, len(session), *coefficients, rmse))
    assert collect_sorted_rows(
        estimates.battery_model_fit(spark, data_dir)
    ) == approx_rows(expected, 1e-7)


def test_battery_fit_is_exact_on_linear_data_and_null_when_rank_deficient(spark):
    current_fns = {
        "plane": lambda t: 10.0 + t % 7,
        "steady": lambda t: 20.1,
        "ramp": lambda t: 5 + t / 2,
    }
    rows = [
        make_telemetry_row(
            session_id,
            t,
            current_a=current_fn(t),
            voltage_v=16 - 0.01 * t - 0.02 * (current_fn(t) - 18),
        )
        for session_id, current_fn in current_fns.items()
        for t in range(30)
    ]
    null_fits = [
        (session_id, 30, None, None, None, None) for session_id in ("ramp", "steady")
    ]
    fits_df = sensor_fits.battery_model_fit(
        telemetry(spark, [*rows, make_telemetry_row("short", 0)])
    )
    assert collect_sorted_rows(fits_df) == approx_rows(
        [("plane", 30, 16.0, 0.01, 0.02, 0.0), *null_fits]
    )


def sigma_clip(values: np.ndarray, max_clips: int = 100) -> tuple:
    inliers, iterations = values, 0
    while (
        iterations < max_clips
        and (is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(values),
        len(inliers),
        iterations,
        inliers.mean(),
        inliers.std(),
        inliers.min(),
        inliers.max(),
    )


def test_baselines_match_sigma_clipping(spark, data_dir):
    rows = read_delivered_rows(data_dir)
    expected = [
        (sensor, *sigma_clip(rows[sensor].dropna().to_numpy())) for sensor in SENSORS
    ]
    assert collect_sorted_rows(
        estimates.clipped_sensor_baselines(spark, data_dir)
    ) == approx_rows(expected)


@pytest.mark.parametrize("max_clips", [2, 100])
def test_baselines_handle_extreme_outliers_and_null_or_constant_sensors(
    spark, max_clips
):
    temps = [30 + t % 5 / 100 for t in range(60)] + [1e3, 1e7, 1e15, 1e30]
    rows = [
        make_telemetry_row("S1", t, temp_c=temp, link_q=None, voltage_v=16.1)
        for t, temp in enumerate(temps)
    ]
    baselines_df = baselines.clipped_sensor_baselines(
        telemetry(spark, rows), max_clips=max_clips
    )
    stats_by_sensor = {
        sensor: tuple(stats) for sensor, *stats in baselines_df.collect()
    }
    assert "link_q" not in stats_by_sensor
    assert stats_by_sensor["voltage_v"] == (64, 64, 0, 16.1, 0.0, 16.1, 16.1)
    assert [stats_by_sensor["temp_c"]] == approx_rows(
        [sigma_clip(np.array(temps), max_clips)]
    )


def fit_weibull_by_bisection(lifetimes: np.ndarray, failed: np.ndarray) -> tuple:
    if len(set(lifetimes[failed])) < 2:
        return None, None
    ratio = lifetimes / lifetimes.max()
    low = 1e-3
    high = 1e9
    for _ in range(200):
        shape = math.sqrt(low * high)
        weighted_mean = np.average(np.log(ratio), weights=ratio**shape)
        slope = weighted_mean - 1 / shape - np.log(ratio[failed]).mean()
        low, high = (shape, high) if slope < 0 else (low, shape)
    return shape, lifetimes.max() * ((ratio**shape).sum() / failed.sum()) ** (1 / shape)


def test_weibull_fit_matches_maximum_likelihood_estimate(spark, data_dir):
    sessions = compute_reference_metrics(data_dir)
    sessions["life"] = (sessions.first_fail_t_s + 1).fillna(sessions.duration_s)
    sessions = sessions.query("life >= 1")
    expected = []
    for cause in [*KNOWN_REASONS, "ALL"]:
        has_cause = (sessions.fail_reason == cause) | (cause == "ALL")
        failed = ((sessions.had_fail == 1) & has_cause).to_numpy()
        fit = fit_weibull_by_bisection(sessions.life.to_numpy(), failed)
        expected.append((cause, failed.sum(), (~failed).sum(), *fit))
    assert collect_sorted_rows(
        estimates.weibull_life_fit(spark, data_dir)
    ) == approx_rows(expected)


def test_weibull_fit_converges_for_large_shape_parameter(spark):
    rows = [
        make_telemetry_row("S1", 99_998, "FAIL"),
        make_telemetry_row("S2", 99_999, "FAIL"),
        make_telemetry_row("S3", 5),
    ]
    fit_df = weibull.weibull_life_fit(telemetry(spark, rows), reasons=[])
    expected = fit_weibull_by_bisection(
        np.array([99_999.0, 100_000, 6]), np.array([True, True, False])
    )
    assert collect_sorted_rows(fit_df) == approx_rows([("ALL", 2, 1, *expected)], 1e-7)


def test_clusters_match_k_means(spark, data_dir):
    sessions = compute_reference_metrics(data_dir)
    points = sessions[["had_fail", *RATIO_COLUMNS]].to_numpy()
    cluster_names = list(profiles.INITIAL_CENTROIDS)
    centroids = np.array([*profiles.INITIAL_CENTROIDS.values()])
    for _ in range(100):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    expected = [
        (
            session_id,
            cluster_names[cluster],
            math.dist(point, centroids[cluster]),
            (assignments == cluster).sum(),
        )
        for session_id, point, cluster in zip(sessions.session_id, points, assignments)
    ]
    assert collect_sorted_rows(
        estimates.session_profile_clusters(spark, data_dir)
    ) == approx_rows(expected)


def test_anomaly_scores_match_mahalanobis_distances(spark, data_dir):
    readings_by_session = read_delivered_rows(data_dir).groupby("session_id")[
        list(SENSORS)
    ]
    features = pd.concat(
        [readings_by_session.mean(), readings_by_session.std(ddof=0)], axis=1
    )
    centred = features.dropna().to_numpy() - features.dropna().to_numpy().mean(axis=0)
    squared_distances = (
        centred @ np.linalg.inv(np.cov(centred.T, bias=True)) * centred
    ).sum(axis=1)
    scores = dict(zip(features.dropna().index, np.sqrt(squared_distances)))
    expected = [(session_id, scores.get(session_id)) for session_id in features.index]
    assert squared_distances.mean() == pytest.approx(10)
    assert collect_sorted_rows(
        estimates.session_anomaly_scores(spark, data_dir)
    ) == approx_rows(expected, 1e-7)


@pytest.mark.parametrize(
    "flaw", ["ten_sessions", "constant_sensor", "dependent_sensor"]
)
def test_anomaly_scores_are_null_when_covariance_is_singular(spark, flaw):
    rng, rows = random.Random(1), []
    for session_idx, t in itertools.product(
        range(10 if flaw == "ten_sessions" else 30), range(7)
    ):
        values = {
            sensor: rng.uniform(*limits) for sensor, limits in VALID_RANGES.items()
        }
        temp_overrides = {
            "constant_sensor": 33.3,
            "dependent_sensor": 3 * values["current_a"] + 1,
        }
        rows.append(
            make_telemetry_row(
                f"S{session_idx}",
                t,
                **values | {"temp_c": temp_overrides.get(flaw, values["temp_c"])},
            )
        )
    scores_df = profiles.session_anomaly_scores(telemetry(spark, rows).repartition(5))
    assert set(collect_sorted_rows(scores_df, "anomaly_score")) == {(None,)}


def test_horizon_probabilities_match_transition_matrix_powers(spark, data_dir):
    edges = run_sql(data_dir, SQL["event_transitions"]).to_pandas()
    states = sorted({*edges.from_state, *edges.to_state})
    matrix = pd.DataFrame(np.eye(len(states)), states, states)
    for state, outgoing_edges in edges[edges.from_state != "FAIL"].groupby(
        "from_state"
    ):
        matrix.loc[state] = outgoing_edges.set_index("to_state").probability.reindex(
            states, fill_value=0
        )
    expected = [
        (
            state,
            horizon,
            np.linalg.matrix_power(matrix.to_numpy(), horizon)[
                state_idx, states.index("FAIL")
            ],
        )
        for state_idx, state in enumerate(states)
        for horizon in (1, 10, 60, 300, 600)
        if state != "FAIL"
    ]
    assert collect_sorted_rows(
        estimates.failure_horizon_probability(spark, data_dir)
    ) == approx_rows(expected)


@pytest.mark.parametrize("max_local_edges", [0, 100])
def test_fail_and_terminal_states_are_absorbing_in_local_and_distributed_chains(
    spark, max_local_edges
):
    edges = [
        ("OK", "OK", 0.5),
        ("OK", "FAIL", 0.25),
        ("OK", "WARN_END", 0.25),
        ("FAIL", "OK", 1.0),
    ]
    transitions_df = spark.createDataFrame(
        edges, "from_state string, to_state string, probability double"
    )
    assert collect_sorted_rows(
        markov.failure_horizon_probability(transitions_df, (1, 7), max_local_edges)
    ) == approx_rows(
        [
            ("OK", 1, 0.25),
            ("OK", 7, 0.5 - 0.5**8),
            ("WARN_END", 1, 0),
            ("WARN_END", 7, 0),
        ]
    )


def test_learned_weights_match_l2_regularised_logistic_regression(spark, data_dir):
    rows = read_delivered_rows(data_dir).query("fail_t.isna() or t_s < fail_t")
    raw_rows = read_delivered_rows(data_dir, finite_only=False).loc[rows.index]
    conditions = [
        rows.event.fillna("").str.startswith("WARN"),
        raw_rows.voltage_v < 13.2,
        raw_rows.link_q < 0.45,
        raw_rows.temp_c > 85,
    ]
    flags = pd.concat([*conditions, rows.fail_t.notna()], axis=1)
    session_means = flags.groupby(rows.session_id).mean().to_numpy()
    design = np.column_stack([session_means[:, :4], np.ones(len(session_means))])
    labels = session_means[:, 4]
    weights, ridge = np.zeros(5), np.diag([0.001] * 4 + [0])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (
            design.T * (probabilities * (1 - probabilities)) @ design / len(labels)
            + ridge
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) / len(labels) + ridge @ weights
        )
    expected = [
        (term, weight, len(labels))
        for term, weight in zip([*RATIO_COLUMNS, "intercept"], weights)
    ]
    assert collect_sorted_rows(
        estimates.learned_score_weights(spark, data_dir)
    ) == approx_rows(expected, 1e-3)


def test_learned_weights_are_empty_for_single_class_training_data(spark):
    rows = [
        make_telemetry_row("S1", 0),
        make_telemetry_row("S2", 0, "WARN_LINK"),
        make_telemetry_row("S3", 0, "FAIL"),
    ]
    assert learned_score_weights(telemetry(spark, rows)).count() == 0


def brute_force_segments(times: np.ndarray, values: np.ndarray) -> list[tuple]:
    def sum_squared_errors(segment_values: np.ndarray) -> float:
        return segment_values @ segment_values - segment_values.sum() ** 2 / len(
            segment_values
        )

    gains = {
        split: sum_squared_errors(values)
        - sum_squared_errors(values[:split])
        - sum_squared_errors(values[split:])
        for split in range(5, len(values) - 4)
    }
    best_gain = max(gains.values(), default=0)
    split = next(
        (split for split, gain in gains.items() if gain >= best_gain - 1e-9), None
    )
    if split is None or gains[split] <= 0.25 + 1e-9:
        return [(times[0], times[-1], len(values), values.mean())]
    sides = (slice(split), slice(split, None))
    return [
        segment
        for side in sides
        for segment in brute_force_segments(times[side], values[side])
    ]


def test_change_points_match_binary_segmentation(spark, data_dir):
    expected = []
    for session_id, session in (
        read_latest_rows(data_dir).dropna(subset="link_q").groupby("session_id")
    ):
        for _, contiguous_rows in session.groupby((session.t_s.diff() > 60).cumsum()):
            segments = brute_force_segments(
                contiguous_rows.t_s.to_numpy(),
                contiguous_rows.link_q.clip(0, 1).to_numpy(),
            )
            expected += [(session_id, *segment) for segment in segments]
    assert collect_sorted_rows(
        estimates.link_change_points(spark, data_dir)
    ) == approx_rows(expected)


def test_distributed_change_points_match_single_task_result(spark, like_a_cluster):
    rng = random.Random(3)
    levels = [0.9] * 1024 + [0.5] * 700 + [0.8] * 40 + [0.2] * 1500
    rows = [
        make_telemetry_row("long", t, link_q=level + rng.gauss(0, 0.05))
        for t, level in enumerate(levels)
    ]
    rows += [
        make_telemetry_row("tied", t + 900, link_q=float(150 <= t < 153))
        for t in range(303)
    ]
    rows += [make_telemetry_row("short", t, link_q=t // 10 / 2) for t in range(20)]
    telemetry_df = telemetry(spark, rows)
    distributed_df = change_points.link_change_points(telemetry_df, max_task_values=100)
    assert_same_rows(distributed_df, change_points.link_change_points(telemetry_df))


def brute_force_nearest_neighbors(points: dict[str, list[float]]) -> list[tuple]:
    expected = []
    for session_id, point in points.items():
        distances = sorted(
            (math.dist(point, other_point), other_id)
            for other_id, other_point in points.items()
            if other_id != session_id
        )
        expected += [
            (session_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(distances[:5], 1)
        ]
    return expected


def test_similar_failures_match_brute_force_knn(spark, data_dir):
    last_minute = read_delivered_rows(data_dir).query("fail_t - 60 <= t_s <= fail_t")
    means = last_minute.groupby("session_id")[list(SENSORS)].mean().dropna() / [
        4.8,
        30,
        90,
        85,
        1,
    ]
    expected = brute_force_nearest_neighbors(dict(zip(means.index, means.to_numpy())))
    assert collect_sorted_rows(
        estimates.similar_failures(spark, data_dir)
    ) == approx_rows(expected)


@pytest.mark.parametrize("size", [1, 3, 400])
def test_knn_is_exact_across_cells_with_duplicates_ties_and_outliers(
    spark, like_a_cluster, size
):
    rng = random.Random(size)
    point_factories = [
        lambda: [0.5, 0.5, 0.5],
        lambda: [rng.gauss(0, 1), rng.gauss(0, 0.01), 0.0],
        lambda: [float(rng.randint(0, 3)) for _ in range(3)],
        lambda: [rng.lognormvariate(0, 3) for _ in range(3)],
    ]
    points = {f"S{i}": rng.choice(point_factories)() for i in range(size)}
    points_df = spark.createDataFrame(
        list(points.items()), "session_id string, point array<double>"
    )
    result_df = neighbours.nearest_sessions(points_df, axes=3, count=5, cell_size=16)
    assert collect_sorted_rows(result_df) == approx_rows(
        brute_force_nearest_neighbors(points)
    )
