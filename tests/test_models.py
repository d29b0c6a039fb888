"""Evaluate the models on holdout data and check for data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from flightcase.plans.models.air_time import impute_air_time
from flightcase.plans.models.cancellations import predict_cancellations
from flightcase.plans.models.case_curves import (
    cluster_county_curves,
    forecast_county_cases,
)
from flightcase.plans.models.flight_effect import (
    fit_lagged_effects,
    flight_effect_on_cases,
    weekly_panel,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import INPUT_TABLES, make_df, collect_sorted, run_sql, to_tuples

MONDAY = date(2020, 3, 2)
HELD_OUT = {"date": date(2020, 3, 5)}


def table(data_dir, sql) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def edge_case_rows(table_name) -> list[dict]:
    return [
        dict(zip(INPUT_TABLES[table_name], row))
        for row in make_edge_case_tables()[table_name]
    ]


def last_column(df) -> list[float]:
    return [row[-1] for row in collect_sorted(df)]


def test_air_time_imputation_outperforms_linear_baseline(spark, sample_dir):
    flights = table(
        sample_dir,
        """
        SELECT flight_id, distance, air_time, air_time > 0 AND day(date) % 5 <> 0 AS trains
        FROM fact_flight WHERE cancelled IS NOT TRUE AND distance > 0
        """,
    )
    train_mask = flights.trains.eq(True)
    result = impute_air_time(spark, sample_dir).toPandas().merge(flights)
    assert sorted(result.flight_id) == sorted(flights.flight_id[~train_mask])
    assert (result.role == "holdout").equals(result.air_time > 0)

    baseline = np.polynomial.Polynomial.fit(
        flights.distance[train_mask], flights.air_time[train_mask], 1
    )
    holdout = result[result.role == "holdout"]
    mae = (holdout.predicted_air_time - holdout.air_time).abs().mean()
    assert mae < (baseline(holdout.distance) - holdout.air_time).abs().mean()


def test_imputation_ignores_held_out_air_times_and_stays_positive(spark, make_tables):
    flights = edge_case_rows("fact_flight")
    perturbed = [
        row | {"air_time": 999} if row["date"].day % 5 == 0 and row["air_time"] else row
        for row in flights
    ]
    before, after = (
        last_column(impute_air_time(spark, make_tables(fact_flight=rows)))
        for rows in (flights, perturbed)
    )
    assert after == pytest.approx(before)
    assert before and all(0 < estimate < math.inf for estimate in before)


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], None),
        ([{}], 60.0),
        ([{"distance": 100}, {"distance": 101, "air_time": 1}], 1.0),
    ],
    ids=["no rows", "one distance", "falling line"],
)
def test_imputation_handles_unseen_route_with_sparse_training_data(
    spark, make_tables, training, expected
):
    unseen = {"air_time": None, "distance": 900, "origin_airport_id": 99}
    data_dir = make_tables(fact_flight=[unseen, *training])
    assert collect_sorted(impute_air_time(spark, data_dir)) == [
        (1, "missing", expected)
    ]


def test_cancellation_model_meets_holdout_auc_and_brier_thresholds(spark, sample_dir):
    flights = table(
        sample_dir,
        "SELECT *, day(date) % 5 = 0 AS held FROM fact_flight WHERE cancelled IS NOT NULL",
    )
    scored = predict_cancellations(spark, sample_dir).toPandas()
    assert sorted(scored.flight_id) == sorted(flights.flight_id[flights.held])

    positives = scored.cancelled.sum()
    negatives = (~scored.cancelled).sum()
    rank_sum = scored.probability.rank()[scored.cancelled].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) > 0.75
    base_rate = flights.cancelled[~flights.held].mean()
    brier_score = ((scored.probability - scored.cancelled) ** 2).mean()
    assert brier_score < 0.9 * ((base_rate - scored.cancelled) ** 2).mean()


def test_cancellation_model_has_no_target_leakage(spark, make_tables):
    flights = edge_case_rows("fact_flight")
    case_records = edge_case_rows("fact_case")
    perturbed = [row | {"air_time": None, "tail_number": ""} for row in flights]
    for row in perturbed:
        if row["date"].day % 5 == 0 and row["cancelled"] is not None:
            row["cancelled"] = not row["cancelled"]
    before, after = (
        last_column(
            predict_cancellations(
                spark, make_tables(fact_flight=rows, fact_case=case_records)
            )
        )
        for rows in (flights, perturbed)
    )
    assert after == pytest.approx(before, abs=1e-6)
    assert before and all(0 <= probability <= 1 for probability in before)


@pytest.mark.parametrize(
    ("training", "expected"), [([], 0.5), ([{}], 0.25), ([{"cancelled": True}], 0.75)]
)
def test_cancellation_probability_is_constant_without_both_classes(
    spark, make_tables, training, expected
):
    data_dir = make_tables(fact_flight=[HELD_OUT, *training])
    assert collect_sorted(predict_cancellations(spark, data_dir)) == [
        (1, False, expected)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_forecasts_cover_seven_days_per_county_reporting_on_cutoff(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    expected_sql = """
        WITH days AS (
            SELECT state_id, county_id, date, arg_max(cases, record_id) AS cases
            FROM fact_case GROUP BY ALL
        ),
        ahead AS (
            SELECT state_id, county_id, date + unnest([1, 2, 3, 4, 5, 6, 7]) AS date, cases AS last
            FROM days WHERE days.date = (SELECT max(date) - 7 FROM days)
        )
        SELECT * FROM ahead LEFT JOIN days USING (state_id, county_id, date) ORDER BY ALL
    """
    actual = collect_sorted(forecast_county_cases(spark, data_dir))
    assert actual and all(0 <= row[5] < math.inf for row in actual)
    assert [row[:5] for row in actual] == to_tuples(run_sql(data_dir, expected_sql))


def test_forecast_is_empty_when_no_county_reports_on_cutoff(spark, make_tables):
    records = [{"date": MONDAY + timedelta(day)} for day in (0, 2, 8)]
    assert (
        collect_sorted(forecast_county_cases(spark, make_tables(fact_case=records)))
        == []
    )


def test_forecasts_outperform_naive_baseline(spark, sample_dir):
    result = forecast_county_cases(spark, sample_dir).toPandas().dropna()
    median_abs_error = (result.forecast_cases - result.actual_cases).abs().median()
    assert len(result) >= 100
    assert (
        median_abs_error
        <= 0.5 * (result.last_cases - result.actual_cases).abs().median()
    )


def test_forecasts_ignore_records_after_the_cutoff(spark, make_tables):
    def run_forecast(last_week_jump):
        records = [
            {
                "county_id": county,
                "date": MONDAY + timedelta(day),
                "cases": 10 * (day + 1) + (last_week_jump if day >= 35 else 0),
            }
            for county in range(30)
            for day in range(42)
        ]
        return last_column(forecast_county_cases(spark, make_tables(fact_case=records)))

    assert (
        run_forecast(0)
        == run_forecast(5000)
        == pytest.approx(list(range(360, 430, 10)) * 30)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_counties_are_assigned_to_nearest_centroid(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    records = table(
        data_dir, "SELECT *, date_trunc('month', date) AS month FROM fact_case"
    )
    monthly_max = records.pivot_table(
        "cases", ["state_id", "county_id"], "month", "max"
    )
    monthly_max = monthly_max.cummax(axis=1).ffill(axis=1).fillna(0)
    peaks = monthly_max.iloc[:, -1][lambda peak: peak >= 100]
    curves = monthly_max.loc[peaks.index].div(peaks, axis=0).to_numpy()

    result = (
        cluster_county_curves(spark, data_dir)
        .orderBy("state_id", "county_id")
        .toPandas()
    )
    assert list(zip(result.state_id, result.county_id)) == list(peaks.index)
    assert list(result.peak_cases) == list(peaks)
    centroids = np.array(
        [curves[result.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    squared_distances = ((curves[:, None] - centroids) ** 2).sum(axis=2)
    assert list(squared_distances.argmin(axis=1)) == list(result.cluster)
    assert list(result.squared_distance) == pytest.approx(
        squared_distances.min(axis=1), abs=1e-12
    )


@pytest.mark.parametrize("early_counts", [[10], [10, 90], [10] * 300 + [11, 99]])
def test_cluster_count_matches_distinct_curves_up_to_k(
    spark, make_tables, early_counts
):
    records = [
        {"county_id": county, "date": date(2020, month, 1), "cases": cases}
        for county, early_count in enumerate(early_counts)
        for month, cases in ((3, early_count), (4, 100))
    ]
    result = collect_sorted(
        cluster_county_curves(spark, make_tables(fact_case=records))
    )
    assert {row[3] for row in result} == set(range(len(set(early_counts))))
    assert [row[4] for row in result] == pytest.approx([0] * len(early_counts))


def test_regression_recovers_known_effect_with_state_and_week_fixed_effects(spark):
    rng = np.random.default_rng(4)
    states, weeks, lag, true_effect = 20, 30, 2, 0.6
    confounders = rng.uniform(0, 2, (states, 1)) + rng.uniform(0, 2, weeks)
    arrivals = np.exp(4 + confounders + rng.normal(0, 0.3, (states, weeks))).astype(int)
    lagged_effect = true_effect * np.log1p(np.roll(arrivals, lag, axis=1))
    cases = np.exp(
        1 + confounders + lagged_effect + rng.normal(0, 0.1, (states, weeks))
    ).astype(int)
    rows = [
        (
            state,
            MONDAY + timedelta(weeks=week),
            int(arrivals[state, week]),
            int(cases[state, week]),
        )
        for state, week in np.ndindex(states, weeks)
    ]
    schema = "state_id long, week_start date, arrivals long, new_cases long"
    panel = spark.createDataFrame(rows, schema)
    fits = {fit.lag_weeks: fit for fit in fit_lagged_effects(panel).collect()}

    assert fits[lag].effect_low < true_effect < fits[lag].effect_high
    assert all(
        abs(fit.effect) < 0.1 for other_lag, fit in fits.items() if other_lag != lag
    )

    state, week = np.indices((states, weeks - lag)).reshape(2, -1)
    design = np.column_stack(
        [
            np.log1p(arrivals[state, week]),
            np.eye(states)[state],
            np.eye(weeks - lag)[week],
        ]
    )
    outcome = np.log1p(cases[state, week + lag])
    design_pinv = np.linalg.pinv(design, rcond=1e-10)
    influence = np.bincount(
        state, design_pinv[0] * (outcome - design @ design_pinv @ outcome)
    )
    assert fits[lag].effect == pytest.approx(design_pinv[0] @ outcome)
    clustered_std_error = math.sqrt((influence**2).sum() * states / (states - 1))
    assert fits[lag].standard_error == pytest.approx(clustered_std_error)


def test_weekly_panel_drops_partial_weeks_and_handles_counter_dips(spark):
    def make_row(day):
        return {"date": MONDAY + timedelta(day)}

    inbound = {"origin_state_id": 2, "destination_state_id": 1}
    flights = [make_row(day) | inbound for day in (-1, 0, 1, 22)]
    records = [
        make_row(day) | {"cases": cases}
        for day, cases in [(0, 5), (9, 0), (16, 8), (25, 50)]
    ]
    panel = weekly_panel(
        make_df(spark, "fact_flight", [*flights, make_row(3)]),
        make_df(spark, "fact_case", records),
        make_df(spark, "dim_state", [(1, "NV", "Northvale"), (2, "EM", "Eastmoor")]),
    )
    assert [row[2:] for row in collect_sorted(panel)] == [(2, 5), (0, 0), (0, 3)]
    assert {row.effect for row in fit_lagged_effects(panel).collect()} == {None}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_effect_is_estimated_for_each_lag(request, spark, tables):
    fits = flight_effect_on_cases(spark, request.getfixturevalue(tables)).collect()
    assert [fit.lag_weeks for fit in fits] == [1, 2, 3, 4]
    for fit in fits:
        assert fit.effect_low < fit.effect < fit.effect_high
        assert fit.observations % fit.states == 0
