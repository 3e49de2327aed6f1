"""Tests for research queries with known results, approximation accuracy and model quality."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, desc

from carrylens.catalog import QUERIES
from carrylens.operators.series import newest_tick
from carrylens.research import backtest, episodes, models, profiles, venues
from carrylens.sources.inputs import read_funding
from carrylens.statements import expand_subqueries
from tests.compare import query_duckdb, assert_same_rows
from tests.rows import (
    parse_utc_timestamp,
    create_funding_df,
    make_funding_row,
    make_apy_row,
    values,
)

RECENT_EXAMPLES_SQL = """
    WITH closes AS ${hourly_closes}
    SELECT known.*, later.apy_close AS apy_actual
    FROM closes known JOIN closes later USING (exchange, symbol_canonical)
    WHERE later.hour_start = known.hour_start + INTERVAL %d HOUR
      AND known.hour_start >= date_trunc('hour', ${newest_tick}) - INTERVAL 24 HOUR"""


def make_hourly_rows(apys, venue: str = "a", symbol: str = "S") -> list[tuple]:
    return [
        make_apy_row(
            parse_utc_timestamp("00:00") + timedelta(hours=hour), apy, venue, symbol
        )
        for hour, apy in enumerate(apys)
    ]


def test_half_life_can_end_after_episode_or_be_censored_by_next_episode(spark):
    apys = [0.6, 0.8, 0.8, 0.45, 0.4, 0.6, 0.45, 0.7, -0.9]
    half_life_df = episodes.anomaly_half_life(
        create_funding_df(spark, *make_hourly_rows(apys))
    ).orderBy("start_ts")
    assert values(half_life_df, "peak_apy", "duration_s", "censored") == [
        (0.8, 3 * 3600, False),
        (0.6, 2 * 3600, True),
        (0.7, 3600, False),
        (-0.9, 0, True),
    ]
    survival_df = episodes.half_life_survival(half_life_df, [30, 60, 120, 180]).orderBy(
        "horizon_min"
    )
    assert values(survival_df, "survival") == pytest.approx([1, 2 / 3, 2 / 3, 0])


def test_episodes_overlapping_multi_day_episode_form_one_wave(spark):
    rows = make_hourly_rows([1.0] * 80) + make_hourly_rows(
        [0, 0, 1.0] + [0] * 60 + [2.0] + [0] * 16 + [1.0], "b"
    )
    waves_df = episodes.anomaly_waves(
        episodes.anomaly_episodes(create_funding_df(spark, *rows))
    )
    actual = values(
        waves_df.orderBy("start_ts"), "episodes", "first_venue", "spread_delay_s"
    )
    assert actual == [(3, "a", 7200), (1, "b", None)]


def test_realized_carry_counts_payouts_after_alert_through_window_end(spark):
    rows = [
        make_funding_row("00:00", "a", "S", 0.001, 1),
        make_funding_row("00:00", "b", "S", 0.0, 1),
    ]
    for hour, rate in enumerate([0.5, 0.001, 0.001, 0.0005, 0.5]):
        payout_ts = parse_utc_timestamp("00:00") + timedelta(hours=hour)
        rows.append(
            make_funding_row(
                payout_ts - timedelta(minutes=20),
                "a",
                "S",
                rate,
                1,
                next_funding_ts=payout_ts,
            )
        )
    carry_df = backtest.alert_realized_carry(
        create_funding_df(spark, *rows), now=parse_utc_timestamp("03:04")
    )
    assert values(carry_df, "short_payouts", "long_payouts", "net_carry", "repaid") == [
        (3, 0, 0, True)
    ]


def test_lead_lag_identifies_known_leader(spark):
    apys = (
        np.random.default_rng(1)
        .choice([0.0, 0.1, 1.0], 60, p=[0.45, 0.45, 0.1])
        .tolist()
    )
    funding_df = create_funding_df(
        spark,
        *make_hourly_rows(apys, "early"),
        *make_hourly_rows([0.0, 0.0, *apys], "late"),
    )
    best = venues.venue_lead_lag(funding_df).orderBy(desc("correlation")).first()
    assert (best.leader, best.lag_h, best.correlation) == ("early", 2, pytest.approx(1))


def test_venue_premium_is_robust_to_outlier_series(spark):
    premiums = {"a": 0.0, "b": 0.25, "c": -0.125}
    rows = [
        make_apy_row(
            "00:00", 99.0 if (venue, n) == ("b", 0) else n + premium, venue, f"S{n}"
        )
        for venue, premium in premiums.items()
        for n in range(5)
    ]
    result_df = venues.venue_funding_premium(create_funding_df(spark, *rows), sweeps=2)
    assert dict(values(result_df, "exchange", "premium_apy")) == premiums


def test_mean_reversion_fit_recovers_known_parameters(spark):
    rows = make_hourly_rows([0.1 + 4 * 0.5**n for n in range(14)]) + make_hourly_rows(
        [0.1] * 14, "flat"
    )
    (fit,) = profiles.mean_reversion_fit(create_funding_df(spark, *rows)).collect()
    assert (fit.slope, fit.half_life_h, fit.long_run_apy) == pytest.approx(
        (0.5, 1, 0.1)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    sql = """SELECT exchange, funding_interval_h, list(abs(apy_norm)) AS sizes
             FROM funding WHERE isfinite(apy_norm) GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(values(QUERIES["approx_apy_quantiles"](spark, tables_dir)))
    for estimate, group in zip(
        estimates, query_duckdb(sql, tables_dir).to_pylist(), strict=True
    ):
        abs_apys = np.array(group.pop("sizes"))
        assert estimate[:4] == (*group.values(), len(abs_apys), (abs_apys >= 0.5).sum())
        tolerance = 0.0005 * len(abs_apys) + 1
        for p, value in zip((0.5, 0.9, 0.99, 0.999), estimate[4:], strict=True):
            assert (
                (abs_apys < value).sum() - tolerance
                <= p * len(abs_apys)
                <= (abs_apys <= value).sum() + tolerance
            )


def test_approx_symbol_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    sql = """WITH seen AS (SELECT exchange, ts_utc::DATE AS utc_day, symbol_canonical
                           FROM ${stored_rows})
             SELECT exchange, utc_day, count(*) AS rows_total,
                    count(DISTINCT symbol_canonical) AS symbols_that_day,
                    (SELECT count(DISTINCT symbol_canonical) FROM seen o
                     WHERE o.exchange = s.exchange AND o.utc_day <= s.utc_day) AS symbols_to_date
             FROM seen s GROUP BY exchange, utc_day"""
    result_df = QUERIES["approx_symbols_seen"](spark, awkward_dir)
    assert_same_rows(result_df, query_duckdb(expand_subqueries(sql), awkward_dir))


def test_clusters_are_compact_and_use_expected_features(spark, sample_dir):
    clustered = QUERIES["series_behavior_clusters"](spark, sample_dir).toArrow()
    sql = """SELECT exchange, symbol_canonical,
                    avg((abs(apy_close) >= 0.5)::INT) AS anomalous_share,
                    avg((apy_close < 0)::INT) AS negative_share,
                    avg(abs(apy_close)) AS mean_abs_apy,
                    stddev_pop(apy_close) AS stddev_apy
             FROM ${hourly_closes} GROUP BY ALL HAVING count(*) >= 12"""
    assert_same_rows(
        clustered.drop_columns("cluster_id"),
        query_duckdb(expand_subqueries(sql), sample_dir),
    )

    features, labels = (
        np.column_stack(clustered.columns[2:6]),
        clustered["cluster_id"].to_numpy(),
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2


def test_identical_series_share_one_cluster(spark):
    funding_df = create_funding_df(
        spark, *make_hourly_rows([0.1] * 12, "a"), *make_hourly_rows([0.1] * 13, "b")
    )
    assert values(profiles.series_behavior_clusters(funding_df), "cluster_id") == [0, 0]


def test_forecast_outperforms_no_change_and_constant_baselines(
    spark, sample_dir, tmp_path
):
    funding_df = read_funding(spark, sample_dir)
    predictions_df, metrics = models.forecast_apy(
        funding_df, str(tmp_path), now=newest_tick(funding_df)
    )
    expected = query_duckdb(expand_subqueries(RECENT_EXAMPLES_SQL % 2), sample_dir)
    assert_same_rows(predictions_df.drop("apy_forecast"), expected)

    close, actual, forecast = np.array(
        values(predictions_df, "apy_close", "apy_actual", "apy_forecast")
    ).T
    mse = np.mean((forecast - actual) ** 2)
    assert mse < min(np.mean((close - actual) ** 2), actual.var())
    assert metrics["mean_squared_error"] == pytest.approx(mse)
    assert dict(values(spark.read.parquet(f"{tmp_path}/quality"))) == metrics


def test_forecast_handles_constant_outlier_series(spark, sample_dir, tmp_path):
    funding_df = read_funding(spark, sample_dir)
    now = newest_tick(funding_df)
    outlier_rows = [
        make_apy_row(now - timedelta(hours=hours), 175.2, "a", "HUGE")
        for hours in range(72)
    ]
    result = models.forecast_apy(
        funding_df.union(create_funding_df(spark, *outlier_rows)),
        str(tmp_path),
        now=now,
    )
    assert (
        result.quality["mean_squared_error"]
        < result.quality["no_change_mean_squared_error"]
    )


def test_forecast_has_no_lookahead_bias(spark, awkward_dir, tmp_path):
    funding_df = read_funding(spark, awkward_dir)
    now = newest_tick(funding_df)
    train_cutoff = now.replace(minute=0) - timedelta(days=1)
    holdout_midpoint = train_cutoff + timedelta(hours=12)

    def run_perturbed_forecast(name: str, perturb_from) -> tuple:
        apy = col("apy_norm") + (col("ts_utc") >= perturb_from).cast("int")
        result = models.forecast_apy(
            funding_df.withColumn("apy_norm", apy), f"{tmp_path}/{name}", now=now
        )
        first_half_df = result.predictions.where(
            col("hour_start") < holdout_midpoint
        ).drop("apy_actual")
        return (
            list(
                PipelineModel.load(f"{tmp_path}/{name}/model").stages[-1].coefficients
            ),
            first_half_df,
        )

    coefficients, first_half_df = run_perturbed_forecast(
        "plain", now + timedelta(days=1)
    )
    assert run_perturbed_forecast("last-day", train_cutoff)[0] == pytest.approx(
        coefficients
    )
    assert not first_half_df.isEmpty()
    assert_same_rows(
        run_perturbed_forecast("afternoon", holdout_midpoint)[1], first_half_df
    )


def test_persistence_model_meets_min_roc_auc(spark, sample_dir, tmp_path):
    funding_df = read_funding(spark, sample_dir)
    predictions_df, metrics = models.predict_persistence(
        funding_df, str(tmp_path), now=newest_tick(funding_df)
    )
    sql = f"""SELECT * EXCLUDE (apy_actual), sign(apy_close) * apy_actual >= 0.5 AS persisted
              FROM ({RECENT_EXAMPLES_SQL % 4}) WHERE abs(apy_close) >= 0.5"""
    assert_same_rows(
        predictions_df.drop("probability"),
        query_duckdb(expand_subqueries(sql), sample_dir),
    )

    labels, probabilities = np.array(
        values(predictions_df, "persisted", "probability")
    ).T
    roc_auc = (probabilities[labels == 1][:, None] > probabilities[labels == 0]).mean()
    assert roc_auc >= 0.75
    assert metrics["roc_auc"] == pytest.approx(roc_auc, abs=0.01)
    assert PipelineModel.load(f"{tmp_path}/model").stages[-1].numClasses == 2


@pytest.mark.parametrize(("hours", "chance"), [(10, 0.5), (40, 1.0)])
def test_persistence_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, hours, chance
):
    funding_df = create_funding_df(spark, *make_hourly_rows([1.0] * hours))
    result = models.predict_persistence(
        funding_df, str(tmp_path), now=newest_tick(funding_df)
    )
    assert set(values(result.predictions, "probability")) == {chance}
    assert result.quality["roc_auc"] is None
