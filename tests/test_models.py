"""Tests that validate models against brute-force implementations or by their accuracy on holdout data."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadsift.models import profiles
from loadsift.models.change_points import detect_change_points
from loadsift.models.failure_risk import FailureModel, split_outcomes
from loadsift.models.forecast import forecast_last_builds
from loadsift.operators.history import request_trend
from loadsift.queries.builds import failure_risk_model
from loadsift.queries.history import latency_forecast, latency_profile_clusters
from loadsift.queries.sql import build_statement
from loadsift.sinks.table import Table
from loadsift.sources.tables import Tables
from tests.rows import create_table_df, sample, make_history_row
from tests.support import assert_same_rows, data_dir, collect_dicts, connect_duckdb

SERIES_SQL = f"""
    SELECT request_name, method, list(build_id ORDER BY seq), list(pct95 ORDER BY seq)
    FROM ({build_statement("request_trend")})
    GROUP BY project_id, simulation, env, test_type, users, request_name, method"""


def test_request_trend_matches_sql_with_small_blocks(tables, sql, small_partitions):
    expected = sql.sql(build_statement("request_trend")).to_arrow_table()
    assert_same_rows(
        request_trend(tables["comparison_history"], block_rows=5), expected
    )


def brute_force_change_points(build_ids: list[str], values: list[int], depth: int = 1):
    def mean(segment: list[int]) -> Fraction:
        return Fraction(sum(segment), len(segment))

    def sum_squared_errors(split: int) -> Fraction:
        return sum(
            (value - mean(segment)) ** 2
            for segment in (values[:split], values[split:])
            for value in segment
        )

    if len(values) >= 6:
        best_split = min(range(3, len(values) - 2), key=sum_squared_errors)
        means = mean(values[:best_split]), mean(values[best_split:])
        if max(means) > Fraction(5, 4) * min(means):
            yield build_ids[best_split], depth, *map(float, means)
            yield from brute_force_change_points(
                build_ids[:best_split], values[:best_split], depth + 1
            )
            yield from brute_force_change_points(
                build_ids[best_split:], values[best_split:], depth + 1
            )


@pytest.mark.parametrize("task_rows", [11, 50_000])
def test_change_points_match_brute_force(spark, tables, sql, task_rows):
    synthetic = {
        "tie": [1] * 4 + [9] * 4 + [1] * 4,
        "just refused": [4] * 6 + [5] * 6,
        "huge": [10**17] * 6 + [1] * 6,
    }
    rows = [
        make_history_row(f"c{i}", i, ms, request_name=name)
        for name in synthetic
        for i, ms in enumerate(synthetic[name])
    ]
    series = sql.sql(SERIES_SQL).fetchall()
    series += [
        (name, "GET", [f"c{i}" for i in range(12)], values)
        for name, values in synthetic.items()
    ]
    expected = [
        (point[0], name, method, *point[1:])
        for name, method, *args in series
        for point in brute_force_change_points(*args)
    ]
    history_df = tables["comparison_history"].unionByName(
        create_table_df(spark, "comparison_history", rows)
    )
    assert sorted(
        map(tuple, detect_change_points(history_df, task_rows=task_rows).collect())
    ) == sorted(expected)


def test_clusters_are_converged_compact_and_reproducible(spark, tmp_path):
    clusters_df = latency_profile_clusters(spark, data_dir("sf0.01"), str(tmp_path))
    pdf = clusters_df.toPandas()
    points = pdf[["speed", "tail"]].to_numpy()
    labels = pdf.cluster.to_numpy() - 1
    centers = np.array([points[labels == cluster].mean(axis=0) for cluster in range(5)])
    assert pdf[["center_speed", "center_tail"]].to_numpy() == pytest.approx(
        centers[labels], abs=1e-12
    )
    assert (np.diff(centers[:, 0]) > 0).all()

    nearest = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    bands = np.array_split(points[points[:, 0].argsort()], 5)
    assert ((points - centers[labels]) ** 2).sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in bands
    )

    saved_model = profiles.Clustering.from_rows(
        Table(spark, f"{tmp_path}/profile_centers").read()
    )
    assert (
        saved_model.assign(clusters_df.select("speed", "tail"))
        .toPandas()
        .cluster.tolist()
        == (nearest + 1).tolist()
    )
    assert (
        profiles.fit_clusters(
            clusters_df.select("speed", "tail").repartition(7)
        ).centers
        == saved_model.centers
    )


@pytest.mark.parametrize(
    "levels", [[], [5], [5] * 20 + [9, 70], [5] * 40 + [6, 7, 8, 9, 10]]
)
def test_duplicate_profiles_do_not_produce_empty_clusters(spark, levels):
    rows = [
        make_history_row(pct95=latency, request_name=f"r{i}")
        for i, latency in enumerate(levels)
    ]
    profiles_df = profiles.build_request_profiles(
        create_table_df(spark, "comparison_history", rows)
    )
    clusters = {
        row.cluster
        for row in profiles.fit_clusters(profiles_df).assign(profiles_df).collect()
    }
    assert clusters == set(range(1, 1 + min(5, len(set(levels)))))


def test_failure_model_beats_constant_baseline_and_scores_unseen_requests(
    spark, tmp_path
):
    pdf = failure_risk_model(spark, data_dir("sf0.01"), str(tmp_path)).toPandas()
    assert pdf.risk.between(0, 1, inclusive="neither").all()
    log_likelihoods = pdf.failures * np.log(pdf.risk) + (
        pdf.samples - pdf.failures
    ) * np.log(1 - pdf.risk)
    metrics = Table(spark, f"{tmp_path}/failure_model/quality").read().first()
    assert metrics.log_loss == pytest.approx(-log_likelihoods.sum() / pdf.samples.sum())
    assert metrics.log_loss < metrics.constant_log_loss

    unseen_rows = [
        sample(i, status=status, request_name=status)
        for i in range(50)
        for status in ("OK", "KO")
    ]
    scores_df = FailureModel.load(spark, f"{tmp_path}/failure_model").score(
        create_table_df(spark, "request_samples", unseen_rows)
    )
    risks = {row.request_name: row.risk for row in scores_df.collect()}
    assert risks["OK"] < 0.05 < risks["KO"]


def test_holdout_outcomes_do_not_leak_into_risk_predictions(spark):
    rng = random.Random(9)
    train_rows = [
        sample(i, status=rng.choice(["OK", "KO"]), request_name=f"r{i % 3}")
        for i in range(51)
    ]

    def predict_risks(status: str) -> dict:
        holdout_rows = [
            sample(i, status=status, request_name=f"r{i % 4}") for i in range(51, 101)
        ]
        outcomes_df = split_outcomes(
            create_table_df(spark, "request_samples", train_rows + holdout_rows)
        )
        return {
            row.request_name: row.risk
            for row in FailureModel.fit(outcomes_df)
            .predict_later(outcomes_df)
            .collect()
        }

    assert len(predict_risks("OK")) == 4 and predict_risks("OK") == predict_risks("KO")


def test_forecasts_beat_mean_baseline_and_intervals_are_calibrated(spark, tmp_path):
    pdf = latency_forecast(spark, data_dir("sf0.1"), str(tmp_path)).toPandas()
    series = [
        row[3]
        for row in connect_duckdb(data_dir("sf0.1")).sql(SERIES_SQL).fetchall()
        if len(row[3]) >= 6
    ]
    assert sorted(zip(pdf.history, pdf.actual)) == sorted(
        (len(values) - 1, values[-1]) for values in series
    )
    assert (
        (0 <= pdf.low) & (pdf.low <= pdf.predicted) & (pdf.predicted <= pdf.high)
    ).all()

    log_mae = np.abs(np.log1p(pdf.predicted) - np.log1p(pdf.actual)).mean()
    coverage = pdf.actual.between(pdf.low, pdf.high).mean()
    assert log_mae < np.mean(
        [
            abs(np.log1p(np.mean(values[:-1])) - np.log1p(values[-1]))
            for values in series
        ]
    )
    assert 0.85 < coverage < 0.95
    assert Table(spark, f"{tmp_path}/forecast_quality").read().first()[
        1:
    ] == pytest.approx((log_mae, coverage))


def test_holdout_builds_do_not_leak_into_forecasts(spark):
    history_df = Tables(spark, data_dir("sf0.001"))["comparison_history"]
    forecasts_df = forecast_last_builds(history_df)
    holdout_df = forecasts_df.select("build_id", "request_name", "method", "actual")
    perturbed_df = history_df.join(
        holdout_df, holdout_df.columns[:3], "left"
    ).withColumn("pct95", F.expr("IF(actual IS NULL, pct95, 99999)"))
    assert collect_dicts(forecasts_df)
    assert_same_rows(
        forecast_last_builds(perturbed_df).drop("actual"), forecasts_df.drop("actual")
    )
