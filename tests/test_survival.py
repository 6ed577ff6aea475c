"""Validate Weibull fits against MLlib and the log-likelihood, and check survival job outputs."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import functions as F

from modelyard.errors import ConvergenceError, SchemaError
from modelyard.functions.weibull import WeibullModel
from modelyard.operators.concordance import concordance
from modelyard.operators.features import as_vector
from modelyard.operators.lifetimes import add_merge_metadata
from modelyard.operators.weibull_fit import fit_weibull, fit_weibull_per_group
from modelyard.plans import survival, survival_sql
from modelyard.plans.inputs import subjects
from modelyard.sources.storage import Folder
from modelyard.sources.tables import inline_table, read_table
from tests.brute_force import (
    has_weibull_maximum,
    in_sample,
    valid_lifetimes,
    weibull_log_likelihood,
)
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.stopping import stop_before_publishing
from tests.tables import read_rows, write_tables

SURVIVAL_SCHEMA = "label double, censor double, features array<double>"


def simulate_survival_rows(num_rows: int, seed: int = 0) -> list[tuple]:
    """Simulate Weibull rows (intercept 1, coefficients 0.5 and -0.3, scale 0.6) censored at 6."""
    rng = random.Random(seed)
    covariates = [[rng.gauss(0, 1), rng.gauss(0, 1)] for _ in range(num_rows)]
    times = [
        rng.weibullvariate(math.exp(1 + 0.5 * a - 0.3 * b), 1 / 0.6)
        for a, b in covariates
    ]
    return [(min(time, 6.0), float(time < 6), x) for time, x in zip(times, covariates)]


def fit_mllib_model(df):
    estimator = AFTSurvivalRegression(
        tol=1e-14,
        maxIter=500,
        quantileProbabilities=[0.3, 0.6],
        quantilesCol="quantiles",
    )
    return estimator.fit(as_vector(df).coalesce(1))


def gradient(function, x: np.ndarray, step: float = 1e-5) -> np.ndarray:
    perturbations = step * np.eye(len(x))
    return np.array(
        [(function(x + d) - function(x - d)) / (2 * step) for d in perturbations]
    )


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_parameters_and_quantiles_match_mllib(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    model = fit_mllib_model(subjects(spark, data_dir))
    params = (model.intercept, *model.coefficients, model.scale)
    expected = [
        (row.subject_id, row.label, row.censor, row.prediction, *row.quantiles, *params)
        for row in model.transform(as_vector(subjects(spark, data_dir))).collect()
    ]
    predictions_df = survival.lifetimes_weibull_job(spark, data_dir, out_dir=tmp_path)
    assert_same_rows(predictions_df.collect(), expected, tolerance=1e-6)
    out = Folder(spark, str(tmp_path))
    assert out.read("parameters").first()[2:] == pytest.approx(params, abs=1e-6)
    assert out.read("quarantine").count() + len(expected) == len(
        read_rows(data_dir, "lifetimes")
    )


def test_censored_rows_can_identify_more_parameters_than_events(spark):
    rows = [
        (1.0, 1.0, [1.0, -1.0]),
        (0.4, 1.0, [-1.0, 1.0]),
        (3.0, 0.0, [1.0, 1.0]),
        (4.0, 0.0, [-1.0, -0.5]),
        (2.5, 0.0, [0.0, 2.0]),
    ]
    df = inline_table(spark, rows, SURVIVAL_SCHEMA)
    model = fit_mllib_model(df)
    expected = (model.intercept, *model.coefficients, model.scale)
    assert fit_weibull(df).parameters == pytest.approx(expected, abs=1e-6)


def test_standard_errors_match_inverse_hessian_at_mle(spark, small_tables):
    rows = valid_lifetimes(small_tables)
    terms = {
        row.term: row
        for row in survival.weibull_parameters(spark, small_tables).collect()
    }
    terms = [terms[name] for name in ("intercept", "coef_0", "coef_1", "log_scale")]
    estimates = np.array([row.estimate for row in terms])

    def log_likelihood_gradient(x):
        return gradient(lambda params: weibull_log_likelihood(rows, params), x)

    np.testing.assert_allclose(log_likelihood_gradient(estimates), 0, atol=1e-5)
    covariance = np.linalg.inv(-gradient(log_likelihood_gradient, estimates, 1e-3))
    np.testing.assert_allclose(
        [row.std_error for row in terms], np.diag(covariance) ** 0.5, 1e-4
    )
    assert (terms[0].subjects, terms[0].events) == (
        len(rows),
        sum(row[3] for row in rows),
    )


NO_MLE_CASES = {
    "no rows": [],
    "one row": [(2.0, 1.0, [1.0, 2.0])],
    "no events": [(time, 0.0, x) for time, _, x in simulate_survival_rows(50)],
    "constant covariate": [
        (time, event, [0.1, x[1]]) for time, event, x in simulate_survival_rows(50)
    ],
    "collinear covariates": [
        (time, event, [x[0], 3 * x[0] + 1])
        for time, event, x in simulate_survival_rows(50)
    ],
    "equal times": [(0.3, event, x) for _, event, x in simulate_survival_rows(50)],
    "times on a plane": [
        (math.exp(1 + x[0] - x[1]), 1.0, x) for *_, x in simulate_survival_rows(50)
    ],
    "a kind without events": [
        (time, event, [x[0], 1 - event])
        for time, event, x in simulate_survival_rows(50)
    ],
    "an offset kind without events": [
        (t, e, [x[0], 0.7 - e]) for t, e, x in simulate_survival_rows(50)
    ],
    "events after all censoring": [
        (1.0 + event, event, x) for _, event, x in simulate_survival_rows(50)
    ],
}

ILL_CONDITIONED_CASES = {
    "huge times": [
        (time * 1e200, event, x) for time, event, x in simulate_survival_rows(200)
    ],
    "times far apart": [
        (time**40, event, x) for time, event, x in simulate_survival_rows(200)
    ],
    "times close together": [
        (time**0.001, event, x) for time, event, x in simulate_survival_rows(200)
    ],
    "covariates in odd units": [
        (t, e, [1e6 + x[0], 1e-9 * x[1]]) for t, e, x in simulate_survival_rows(200)
    ],
    "one absurd time": [*simulate_survival_rows(200), (1e300, 0.0, [0.0, 0.0])],
    "one absurd covariate": [*simulate_survival_rows(200), (1.0, 0.0, [1e9, 0.0])],
    "one absurd event": [*simulate_survival_rows(200), (1e-300, 1.0, [-1e6, 0.0])],
}


def test_fit_returns_parameters_iff_unique_finite_mle_exists(spark):
    cases = NO_MLE_CASES | ILL_CONDITIONED_CASES
    rows = [
        (case_no, *row) for case_no, name in enumerate(cases) for row in cases[name]
    ]
    fits_df = fit_weibull_per_group(
        inline_table(spark, rows, f"case_no long, {SURVIVAL_SCHEMA}"), "case_no", 2
    )
    fitted_cases = {
        list(cases)[row.case_no] for row in fits_df.collect() if row.scale is not None
    }
    assert fitted_cases == set(ILL_CONDITIONED_CASES)
    assert fits_df.where("out_of_passes").collect() == []


def test_small_cohorts_are_fitted_iff_mle_exists(spark):
    rng = random.Random(5)
    cohorts = [
        [
            (rng.randrange(2), *rng.choices(range(-2, 3), k=3))
            for _ in range(rng.randint(3, 9))
        ]
        for _ in range(1_000)
    ]
    rows = [
        (cohort_id, 1.5 * 2.0**log_time, observed, [0.3 + 0.1 * a, 7.0 * b])
        for cohort_id, cohort in enumerate(cohorts)
        for observed, a, b, log_time in cohort
    ]
    df = inline_table(spark, rows, f"cohort_id long, {SURVIVAL_SCHEMA}")
    fits_df = fit_weibull_per_group(df, "cohort_id", 2)
    fitted_ids = {row.cohort_id for row in fits_df.collect() if row.scale is not None}
    assert fitted_ids == {
        cohort_id for cohort_id, rows in enumerate(cohorts) if has_weibull_maximum(rows)
    }
    assert 300 < len(fitted_ids) < 700
    assert fits_df.where("out_of_passes").collect() == []


def test_parameters_are_equivariant_under_unit_changes(spark):
    def fit_params(rows):
        return fit_weibull(inline_table(spark, rows, SURVIVAL_SCHEMA)).parameters

    intercept, coef_0, coef_1, scale = fit_params(simulate_survival_rows(200))
    expected = (intercept + math.log(1e200), coef_0, coef_1, scale)
    assert fit_params(ILL_CONDITIONED_CASES["huge times"]) == pytest.approx(expected)
    expected = (intercept - 1e6 * coef_0, coef_0, 1e9 * coef_1, scale)
    assert fit_params(
        ILL_CONDITIONED_CASES["covariates in odd units"]
    ) == pytest.approx(expected)


def test_valid_rows_get_null_predictions_when_no_mle_exists(spark):
    censored_df = inline_table(spark, NO_MLE_CASES["no events"], SURVIVAL_SCHEMA)
    rows = survival.fit_and_predict(censored_df).collect()
    assert len(rows) == 50
    assert {row[3:] for row in rows} == {(None,) * 7}


@pytest.mark.parametrize("max_rows_per_task", [500_000, 200])
def test_per_cohort_fit_maximizes_cohort_likelihood(
    spark, medium_tables, max_rows_per_task
):
    rows = valid_lifetimes(medium_tables)
    fits = fit_weibull_per_group(
        subjects(spark, medium_tables),
        "cohort_id",
        covariates=2,
        min_events=20,
        max_rows_per_task=max_rows_per_task,
    ).collect()
    job_rows = survival.weibull_per_cohort(spark, medium_tables).collect()
    assert_same_rows(fits, [(*row, False) for row in job_rows])
    assert {fit.cohort_id for fit in fits} == {row[1] for row in rows} - {None}
    for fit in fits:
        cohort = [row for row in rows if row[1] == fit.cohort_id]
        assert (fit.subjects, fit.events) == (
            len(cohort),
            sum(row[3] for row in cohort),
        )
        assert (fit.scale is None) == (fit.events < 20)
        if fit.scale is not None:
            estimates = np.array(
                [fit.intercept, fit.coef_0, fit.coef_1, math.log(fit.scale)]
            )
            grad = gradient(
                lambda x, cohort=cohort: weibull_log_likelihood(cohort, x), estimates
            )
            np.testing.assert_allclose(grad, 0, atol=1e-4)


def test_holdout_likelihoods_match_mllib(spark, small_tables):
    rows = valid_lifetimes(small_tables)
    test = [row for row in rows if in_sample(row[0], 0.2)]
    train = [row for row in rows if not in_sample(row[0], 0.2)]
    inputs = {
        "full": [row[2:] for row in train],
        "intercept_only": [(*row[2:4], [0, 0]) for row in train],
    }
    expected = []
    for name, training_rows in inputs.items():
        model = fit_mllib_model(inline_table(spark, training_rows, SURVIVAL_SCHEMA))
        params = [model.intercept, *model.coefficients, math.log(model.scale)]
        means = [
            weibull_log_likelihood(split, params) / len(split)
            for split in (train, test)
        ]
        expected.append((name, len(train), len(test), *means))
    assert_same_rows(
        survival.weibull_holdout_check(spark, small_tables).collect(), expected, 1e-6
    )


def test_profile_predictions_match_mllib_or_are_null_if_malformed(spark, small_tables):
    model = fit_mllib_model(subjects(spark, small_tables))
    features = Vectors.dense(2.0, -0.5)
    predictions_df = survival.weibull_profile_quantiles(
        spark, small_tables, profiles=[(2, -0.5), (1,)]
    )
    expected = [
        (0, 2.0, -0.5, model.predict(features), *model.predictQuantiles(features)),
        (1, 1.0, None, None, None, None),
    ]
    assert_same_rows(predictions_df.collect(), expected, tolerance=1e-6)


def test_residuals_sum_to_zero_and_flag_high_risk_cohort(spark, tmp_path):
    rows = [
        (i, [1, 2, None][i % 3], *row)
        for i, row in enumerate(simulate_survival_rows(3_000))
    ]
    high_risk = [
        (-i, 3, time / 2, *rest)
        for i, (time, *rest) in enumerate(simulate_survival_rows(100, 1), 1)
    ]
    data_dir = write_tables(
        tmp_path, lifetimes=[*rows, *high_risk, (9_999, 4, None, 1.0, None)]
    )
    cohorts = survival.weibull_cohort_residuals(spark, data_dir).toPandas()
    assert sorted(cohorts.subjects) == [100, 1_000, 1_000, 1_000]
    assert cohorts.expected_events.sum() == pytest.approx(cohorts.events.sum())
    assert cohorts.cohort_id[cohorts.z_score.abs() > 4].tolist() == [3]
    assert cohorts.event_ratio.max() == pytest.approx(2 ** (1 / 0.6), rel=0.25)


def test_accepts_feature_vectors_of_any_length(spark):
    rows = [
        (time, event, [*x, x[0] * x[1]])
        for time, event, x in simulate_survival_rows(2_000)
    ]
    predictions_df = survival.fit_and_predict(
        as_vector(inline_table(spark, rows, SURVIVAL_SCHEMA)),
        covariates=3,
        probabilities=[0.025, 0.5],
    )
    assert predictions_df.columns[3:6] == ["prediction", "quantile_2_5", "quantile_50"]
    assert predictions_df.first()[6:] == pytest.approx((1, 0.5, -0.3, 0, 0.6), abs=0.05)


@pytest.mark.parametrize(
    "schema",
    [
        "label double, features array<double>",
        "label string, censor double, features array<double>",
        "label double, censor double, features double",
    ],
)
def test_invalid_schema_raises_schema_error(spark, schema):
    with pytest.raises(SchemaError):
        survival.fit_and_predict(inline_table(spark, [], schema))


def test_quantiles_use_custom_model_and_probabilities(spark, awkward_tables):
    exponential = WeibullModel(
        intercept=math.log(10), coefficients=(0.0, 0.0), scale=1.0
    )
    df = survival.weibull_quantiles(
        spark, awkward_tables, model=exponential, probabilities=[0.5]
    )
    assert df.dropna().first()[1:] == pytest.approx((10, 10 * math.log(2)))


@pytest.mark.parametrize("age", [1e-300, 1.0, 1e12])
def test_exponential_model_is_memoryless_at_any_age(spark, age):
    model = WeibullModel(intercept=0.0, coefficients=(), scale=1.0)
    features = F.array().cast("array<double>")
    metrics = [
        model.risk(features, F.lit(age), 1.0),
        model.median_remaining(features, F.lit(age)),
    ]
    assert spark.range(1).select(metrics).first() == pytest.approx(
        (1 - math.exp(-1), math.log(2))
    )


@pytest.mark.parametrize(
    ("distinct", "cells_per_task"), [(4, 3), (30, 25), (10_000, 100)]
)
def test_concordance_is_exact_when_ties_span_partitions(
    spark, distinct, cells_per_task
):
    rng = np.random.default_rng(distinct)
    time, score = rng.integers(distinct, size=(2, 900)) * (rng.random((2, 900)) < 0.66)
    observed = rng.integers(2, size=900)
    schema = "label double, censor double, score double"
    df = inline_table(spark, zip(time, observed, score), schema)
    comparable = (time[:, None] < time) & (observed[:, None] == 1)
    pair_signs = np.sign(score[:, None] - score)[comparable]
    actual = concordance(df, F.col("score"), cells_per_task=cells_per_task).first()
    assert actual[:4] == (
        len(pair_signs),
        *(np.sum(pair_signs == sign) for sign in (-1, 0, 1)),
    )


@pytest.mark.usefixtures("many_partitions")
def test_survival_curves_are_exact_when_cohort_spans_partitions(spark, medium_tables):
    curves_df = survival.cohort_survival_curves(spark, medium_tables)
    assert_same_table(
        curves_df, run_sql(survival_sql.KAPLAN_MEIER_CURVES, medium_tables)
    )


def test_valid_rows_are_written_with_vector_features(spark, awkward_tables, tmp_path):
    statuses_df = survival.lifetimes_validate(spark, awkward_tables, out_dir=tmp_path)
    out = Folder(spark, str(tmp_path))
    assert out.read("valid").schema["features"].dataType == VectorUDT()
    valid_rows = [
        (*row[:4], row.features.tolist()) for row in out.read("valid").collect()
    ]
    assert sorted(valid_rows) == valid_lifetimes(awkward_tables)
    assert_same_rows(
        out.read("quarantine").select("subject_id", "status").collect(),
        statuses_df.where("status != 'ok'").select("subject_id", "status").collect(),
    )


def test_upsert_is_idempotent_and_independent_of_batching(spark, awkward_tables):
    updates_df = read_table(spark, awkward_tables, "lifetime_updates")
    merged_df = base_df = add_merge_metadata(subjects(spark, awkward_tables))
    for bucket in (2, 0, 1, 0):
        batch_df = updates_df.where(F.pmod("update_id", F.lit(3)) == bucket)
        merged_df = survival.apply_reports(merged_df, batch_df)
    assert_same_rows(
        merged_df.collect(), survival.apply_reports(base_df, updates_df).collect()
    )


def test_interrupted_upsert_produces_same_table_on_rerun(
    spark, awkward_tables, tmp_path
):
    with stop_before_publishing("merged"):
        survival.lifetimes_upsert(spark, awkward_tables, out_dir=tmp_path)
    merged_df = survival.lifetimes_upsert(spark, awkward_tables, out_dir=tmp_path)
    assert_same_table(merged_df, run_sql(survival_sql.MERGED_LIFETIMES, awkward_tables))
    invalid_count = len(read_rows(awkward_tables, "lifetimes")) - len(
        valid_lifetimes(awkward_tables)
    )
    assert (
        Folder(spark, str(tmp_path)).read("quarantined_subjects").count()
        == invalid_count
    )


def test_non_convergence_is_distinguished_from_missing_mle(
    spark, medium_tables, tmp_path
):
    with pytest.raises(ConvergenceError, match="2 passes"):
        fit_weibull(subjects(spark, medium_tables), max_passes=2)
    with pytest.warns(UserWarning, match="more than 2 passes"):
        two_pass_df = survival.weibull_per_cohort(
            spark, medium_tables, max_passes=2, out_dir=tmp_path
        )
    converged_df = survival.weibull_per_cohort(spark, medium_tables)
    flagged_df = Folder(spark, str(tmp_path)).read("fits").where("out_of_passes")
    assert two_pass_df.count() == converged_df.count()
    assert_same_rows(
        *(
            df.select("cohort_id").collect()
            for df in (flagged_df, converged_df.dropna())
        )
    )


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_order_intervals_match_reference_and_fit_matches_mllib(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = defaultdict(lambda: defaultdict(list))
    for order in pq.read_table(f"{data_dir}/orders.parquet").to_pylist():
        if (
            None not in (order["o_custkey"], order["o_orderdate"])
            and 0 < (order["o_totalprice"] or 0) < math.inf
        ):
            history[order["o_custkey"]][order["o_orderdate"].date()].append(order)
    censor_date = max(map(max, history.values())) + timedelta(1)
    intervals = {}
    for customer, orders_by_day in history.items():
        days = sorted(orders_by_day)
        for prior_order_days, (day, end_date) in enumerate(
            zip(days, [*days[1:], censor_date])
        ):
            log_price = math.log(
                sum(order["o_totalprice"] for order in orders_by_day[day])
            )
            is_urgent = any(
                order["o_orderpriority"] == "1-URGENT" for order in orders_by_day[day]
            )
            intervals[customer, day] = (
                (end_date - day).days,
                float(end_date != censor_date),
                [log_price, prior_order_days, float(is_urgent)],
            )

    rows = survival.order_history_survival_job(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, *interval[:2]) for key, interval in intervals.items()
    )
    df = as_vector(inline_table(spark, intervals.values(), SURVIVAL_SCHEMA))
    model = AFTSurvivalRegression(tol=1e-12, quantileProbabilities=[0.3, 0.6]).fit(df)
    for row in rows[:20]:
        features = Vectors.dense(intervals[row[:2]][2])
        predicted = model.predict(features), *model.predictQuantiles(features)
        params = model.intercept, *np.exp(model.coefficients), model.scale
        assert row[4:] == pytest.approx((*predicted, *params), rel=1e-4)
