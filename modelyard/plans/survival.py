"""Survival analysis jobs: validate and merge lifetimes, and fit and apply Weibull models."""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import is_finite, utc_day
from modelyard.functions.sampling import in_sample
from modelyard.functions.weibull import WeibullModel
from modelyard.operators.concordance import concordance
from modelyard.operators.execution import cached, run_concurrently
from modelyard.operators.features import as_vector
from modelyard.operators.lifetimes import (
    COVARIATES,
    add_merge_metadata,
    is_observed,
    kaplan_meier,
    merge_reports,
    filter_valid_rows,
    validate_lifetimes,
    add_time_to_event,
)
from modelyard.operators.weibull_fit import (
    MAX_PASSES,
    WeibullFit,
    fit_weibull,
    fit_weibull_per_group,
    fitted_model,
    parameter_names,
)
from modelyard.plans.inputs import subjects
from modelyard.sources.storage import Folder, output_folder
from modelyard.sources.tables import inline_table, read_table, small_table

# Default model for the jobs that apply a model without fitting one.
DEFAULT_MODEL = WeibullModel(intercept=1.5, coefficients=(-0.5, 0.25), scale=0.7)
DEFAULT_PROBABILITIES = (0.3, 0.6)


def fit_and_predict(
    lifetimes: DataFrame,
    *,
    covariates: int = COVARIATES,
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit a Weibull model to ``label``, ``censor`` and ``features`` (an array or a vector).

    Returns the valid rows with ``prediction``, a ``quantile_<percent>`` per probability and the
    fitted parameters. These columns are null if the likelihood has no unique finite maximum.
    Writes the fit to ``parameters`` and the invalid rows to ``quarantine``.
    """
    spark = lifetimes.sparkSession
    out = output_folder(spark, out_dir)
    valid = _quarantine_invalid_rows(lifetimes, out, "quarantine", covariates)
    fit = fit_weibull(valid)
    names = parameter_names(covariates)
    values = fit.parameters or [None] * len(names)
    schema = ", ".join(
        ["subjects long", "events long", *(f"{name} double" for name in names)]
    )
    out.publish(
        "parameters", small_table([(fit.subjects, fit.events, *values)], schema)
    )
    parameters = {
        name: F.lit(value).cast("double") for name, value in zip(names, values)
    }
    return valid.withColumns(
        _prediction_columns(fitted_model(fit), probabilities) | parameters
    )


def apply_reports(
    merged: DataFrame, reports: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Upsert follow-up reports into the output of a previous merge or ``add_merge_metadata``.

    Writes and returns the new ``merged`` table. Writes invalid reports to ``quarantined_reports``.
    """
    out = output_folder(merged.sparkSession, out_dir)
    valid = _quarantine_invalid_rows(reports, out, "quarantined_reports")
    return out.deliver("merged", merge_reports(merged, valid))


def lifetimes_weibull_job(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit a Weibull model and predict each subject's survival time and quantiles."""
    predictions = fit_and_predict(
        read_table(spark, data_dir, "lifetimes"), out_dir=out_dir
    )
    return predictions.drop("cohort_id", "features")


def order_history_survival_job(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit a time-to-next-order model and predict for each customer and order day.

    The covariates are the log of the day's total price, the number of earlier order days and
    whether any order was urgent. ``ratio_<n>`` is the time ratio for a one-unit increase in
    covariate n. Writes the derived ``waits`` table and the outputs of ``fit_and_predict``.
    """
    out = output_folder(spark, out_dir)
    orders = read_table(spark, data_dir, "orders").dropna(
        subset=["o_custkey", "o_orderdate"]
    )
    is_timestamp = dict(orders.dtypes)["o_orderdate"] == "timestamp"
    day = utc_day("o_orderdate") if is_timestamp else F.col("o_orderdate").cast("date")
    is_urgent = F.col("o_orderpriority").eqNullSafe("1-URGENT")
    daily_orders = (
        orders.filter(is_finite("o_totalprice") & (F.col("o_totalprice") > 0))
        .groupBy("o_custkey", day.alias("order_day"))
        .agg(
            F.sum("o_totalprice").alias("price"),
            F.max(is_urgent.cast("int")).alias("urgent"),
        )
    )
    covariates = [F.log("price"), "earlier_days", "urgent"]
    durations = add_time_to_event(daily_orders, "o_custkey", "order_day").select(
        "o_custkey",
        "order_day",
        "label",
        "censor",
        F.array(*covariates).alias("features"),
    )
    durations = out.deliver("waits", durations)
    return fit_and_predict(
        durations, covariates=len(covariates), out_dir=out.path
    ).select(
        "o_custkey",
        "order_day",
        F.col("label").cast("int").alias("days"),
        is_observed().alias("observed"),
        "prediction",
        "quantile_30",
        "quantile_60",
        "intercept",
        *(F.exp(f"coef_{i}").alias(f"ratio_{i}") for i in range(len(covariates))),
        "scale",
    )


def lifetimes_validate(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate survival rows for fitting and return each row's validation status.

    Writes valid rows to ``valid``, with features as a vector, and invalid rows to ``quarantine``.
    """
    out = output_folder(spark, out_dir)
    lifetimes = read_table(spark, data_dir, "lifetimes")
    out.publish(
        "valid", as_vector(_quarantine_invalid_rows(lifetimes, out, "quarantine"))
    )
    columns = {"label": F.col("label"), "observed": is_observed(), **_feature_columns()}
    is_valid = F.col("status") == "ok"
    return validate_lifetimes(lifetimes).select(
        "subject_id",
        "status",
        *[F.when(is_valid, column).alias(name) for name, column in columns.items()],
    )


def lifetimes_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert follow-up reports into the lifetimes to get each subject's latest state for fitting.

    Writes ``merged``, ``quarantined_subjects`` and ``quarantined_reports``.
    """
    out = output_folder(spark, out_dir)
    lifetimes = read_table(spark, data_dir, "lifetimes")
    target = add_merge_metadata(
        _quarantine_invalid_rows(lifetimes, out, "quarantined_subjects")
    )
    merged = apply_reports(
        target, read_table(spark, data_dir, "lifetime_updates"), out.path
    )
    outcome = (
        F.when(F.isnull("update_id"), "kept")
        .when(F.col("enrolled"), "updated")
        .otherwise("inserted")
        .alias("outcome")
    )
    features = [column.alias(name) for name, column in _feature_columns().items()]
    return merged.select(
        "subject_id", "cohort_id", "label", "censor", *features, "update_id", outcome
    )


def weibull_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted parameters with standard errors, to assess covariate significance."""
    fit = fit_weibull(subjects(spark, data_dir))
    terms = [*parameter_names(COVARIATES)[:-1], "log_scale"]
    nulls = [None] * len(terms)
    rows = zip(terms, fit.estimates or nulls, fit.std_errors or nulls)
    return inline_table(
        spark, rows, "term string, estimate double, std_error double"
    ).select(
        "term",
        "estimate",
        F.exp("estimate").alias("exp_estimate"),
        "std_error",
        F.lit(fit.subjects).cast("long").alias("subjects"),
        F.lit(fit.events).cast("long").alias("events"),
    )


def weibull_per_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    min_events: int = 20,
    max_passes: int = MAX_PASSES,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit a separate Weibull model for each cohort and write the results to ``fits``.

    Parameters are null if a cohort has too few events, has no likelihood maximum, or does not
    converge within ``max_passes``. Cohorts that hit the pass limit trigger a warning and are
    flagged ``out_of_passes`` in ``fits``.
    """
    limits = {"min_events": min_events, "max_passes": max_passes}
    fits = fit_weibull_per_group(
        subjects(spark, data_dir), "cohort_id", COVARIATES, **limits
    )
    fits = output_folder(spark, out_dir).deliver("fits", fits)
    if num_unconverged := fits.filter("out_of_passes").count():
        warnings.warn(
            f"{num_unconverged} cohorts need more than {max_passes} passes",
            stacklevel=2,
        )
    return fits.drop("out_of_passes")


def weibull_holdout_check(
    spark: SparkSession, data_dir: str, *, test_fraction: float = 0.2
) -> DataFrame:
    """Compare the full and intercept-only models by mean log-likelihood on a holdout set."""
    is_test = F.col("held_out")
    features = {
        "full": F.col("features"),
        "intercept_only": F.array().cast("array<double>"),
    }
    split = subjects(spark, data_dir).withColumn(
        "held_out", in_sample("subject_id", test_fraction)
    )

    def evaluate_model(name: str) -> tuple:
        df = split.withColumn("features", features[name])
        fit = fit_weibull(df.filter(~is_test))
        log_likelihood = _log_likelihood(fit)
        means = [
            F.avg(F.when(condition, log_likelihood))
            for condition in (~is_test, is_test)
        ]
        return name, fit.subjects, *df.agg(F.count_if(is_test), *means).first()

    with cached(split):
        results = run_concurrently(spark, evaluate_model, list(features))
    schema = (
        "model string, train_rows long, test_rows long, "
        "train_log_likelihood double, test_log_likelihood double"
    )
    return inline_table(spark, results, schema)


def weibull_profile_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    profiles: Sequence[Sequence[float]] = (
        (0.0, 0.0),
        (1.0, 0.0),
        (0.0, 1.0),
        (1.0, 1.0),
    ),
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
) -> DataFrame:
    """Fit a model to all lifetimes and predict survival time and quantiles per feature profile."""
    fit = fit_weibull(subjects(spark, data_dir))
    profiles_df = inline_table(
        spark, enumerate(profiles), "profile_no int, features array<double>"
    )
    output_columns = _feature_columns() | _prediction_columns(
        fitted_model(fit), probabilities
    )
    return profiles_df.withColumns(output_columns).drop("features")


def weibull_cohort_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected events per cohort to check the pooled model's goodness of fit.

    ``z_score`` is approximately standard normal if the model holds, and positive when lifetimes
    are shorter than predicted.
    """
    valid = subjects(spark, data_dir)
    hazard = F.lit(None).cast("double")
    if model := fitted_model(fit_weibull(valid)):
        hazard = model.cumulative_hazard(F.col("features"), F.col("label"))
    observed = F.col("events")
    expected = F.col("expected_events")
    return (
        valid.groupBy("cohort_id")
        .agg(
            F.count("*").alias("subjects"),
            F.count_if(is_observed()).alias("events"),
            F.sum(hazard).alias("expected_events"),
        )
        .withColumn("event_ratio", F.try_divide(observed, expected))
        .withColumn("z_score", F.try_divide(observed - expected, F.sqrt(expected)))
    )


def weibull_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    model: WeibullModel = DEFAULT_MODEL,
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
) -> DataFrame:
    """Predict each subject's survival time and quantiles with ``model``, using only features."""
    lifetimes = read_table(spark, data_dir, "lifetimes").select(
        "subject_id", "features"
    )
    return lifetimes.withColumns(_prediction_columns(model, probabilities)).drop(
        "features"
    )


def weibull_expected_events(
    spark: SparkSession,
    data_dir: str,
    *,
    model: WeibullModel = DEFAULT_MODEL,
    horizon: float = 1.0,
) -> DataFrame:
    """Forecast the number of events among each cohort's censored subjects within ``horizon``."""
    features, age = F.col("features"), F.col("label")
    return (
        subjects(spark, data_dir)
        .filter(~is_observed())
        .groupBy("cohort_id")
        .agg(
            F.count("*").alias("at_risk"),
            F.sum(model.risk(features, age, horizon)).alias("expected_events"),
            F.avg(model.median_remaining(features, age)).alias("mean_remaining"),
        )
    )


def weibull_concordance(
    spark: SparkSession, data_dir: str, *, model: WeibullModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute the model's concordance index over all comparable pairs of subjects."""
    return concordance(subjects(spark, data_dir), model.score(F.col("features")))


def cohort_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's Kaplan-Meier curve as a baseline for checking the Weibull fit."""
    return kaplan_meier(subjects(spark, data_dir), "cohort_id")


def _quarantine_invalid_rows(
    rows: DataFrame, out: Folder, name: str, covariates: int = COVARIATES
) -> DataFrame:
    out.publish(
        name, validate_lifetimes(rows, covariates).filter(F.col("status") != "ok")
    )
    return filter_valid_rows(rows, covariates)


def _feature_columns() -> dict[str, Column]:
    return {f"feature_{i}": F.get("features", i) for i in range(COVARIATES)}


def _prediction_columns(
    model: WeibullModel | None, probabilities: Sequence[float]
) -> dict[str, Column]:
    names = [
        "prediction",
        *(f"quantile_{100 * p:g}".replace(".", "_") for p in probabilities),
    ]
    if model is None:
        return dict.fromkeys(names, F.lit(None).cast("double"))
    features = F.col("features")
    quantiles = [model.quantile(features, probability) for probability in probabilities]
    return dict(zip(names, [model.characteristic_life(features), *quantiles]))


def _log_likelihood(fit: WeibullFit) -> Column:
    if (model := fitted_model(fit)) is None:
        return F.lit(None).cast("double")
    return model.log_likelihood(F.col("features"), F.col("label"), is_observed())
