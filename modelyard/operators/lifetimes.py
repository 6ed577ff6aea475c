"""Right-censored survival data: validation, report upserts and Kaplan-Meier estimation.

``label`` is the survival time. Despite its name, ``censor`` is an event indicator: 1 if the event
was observed and 0 if the row was censored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from modelyard.errors import SchemaError
from modelyard.functions.numeric import all_finite, is_finite
from modelyard.operators.execution import fits_broadcast
from modelyard.operators.features import as_array
from modelyard.operators.running import OrderedGroups
from modelyard.sources.tables import require_columns

COVARIATES = 2


def is_observed() -> Column:
    """Check whether the subject's event was observed rather than censored."""
    return F.col("censor") == 1


def validate_lifetimes(df: DataFrame, num_covariates: int = COVARIATES) -> DataFrame:
    """Cast ``label``, ``censor`` and ``features`` to their declared types and add a ``status``.

    The status is the first failed check ('null_field', 'bad_time', 'bad_flag', 'bad_dimension' or
    'bad_feature'), or 'ok' if all pass. A missing or non-numeric column raises an error.
    """
    status = (
        F.when(
            F.isnull("label") | F.isnull("censor") | F.isnull("features"), "null_field"
        )
        .when(~is_finite("label") | (F.col("label") <= 0), "bad_time")
        .when((F.col("censor") != 0) & (F.col("censor") != 1), "bad_flag")
        .when(F.array_size("features") != num_covariates, "bad_dimension")
        .when(~all_finite("features"), "bad_feature")
        .otherwise("ok")
    )
    return _cast_to_declared_types(df).withColumn("status", status)


def filter_valid_rows(df: DataFrame, num_covariates: int = COVARIATES) -> DataFrame:
    """Return the rows that pass validation and can be used for fitting."""
    return (
        validate_lifetimes(df, num_covariates)
        .filter(F.col("status") == "ok")
        .drop("status")
    )


def add_time_to_event(visits_df: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Add ``label``, ``censor`` and ``earlier_days`` to a table with one row per key and date.

    The time to event is the number of days until the key's next date. Each key's last row is
    censored on the day after the latest date in the table.
    """
    window = Window.partitionBy(key_col).orderBy(date_col)
    next_date = F.lead(date_col).over(window)
    censoring_date = visits_df.agg(F.date_add(F.max(date_col), 1)).scalar()
    return visits_df.withColumns(
        {
            "label": F.datediff(F.coalesce(next_date, censoring_date), date_col).cast(
                "double"
            ),
            "censor": next_date.isNotNull().cast("double"),
            "earlier_days": F.row_number().over(window) - 1,
        }
    )


def add_merge_metadata(subjects_df: DataFrame) -> DataFrame:
    """Add the metadata columns that ``merge_reports`` uses to track each subject's version."""
    return subjects_df.withColumns(
        {
            "reported_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("long"),
            "enrolled": F.lit(True),
        }
    )


def merge_reports(target_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Upsert reports, keeping each subject's latest version by ``reported_at``, then ``update_id``.

    Each merged row records its source report, so the merge is idempotent and independent of
    batching and order. ``enrolled`` indicates whether the subject existed before its first report.
    """
    updates_df = reports_df.withColumn("enrolled", F.lit(False))
    update_keys_df = reports_df.select("subject_id").distinct()
    if not fits_broadcast(update_keys_df):
        return _get_latest_versions(target_df.unionByName(updates_df))
    # Broadcast the small set of updated keys to avoid shuffling subjects with no updates.
    matched_df, unmatched_df = (
        target_df.join(F.broadcast(update_keys_df), "subject_id", how)
        for how in ("left_semi", "left_anti")
    )
    return _get_latest_versions(matched_df.unionByName(updates_df)).unionByName(
        unmatched_df
    )


def kaplan_meier(subjects_df: DataFrame, group_col: str) -> DataFrame:
    """Estimate each group's survival at every event time; rows censored then count as at risk."""
    counts_df = subjects_df.groupBy(group_col, F.col("label").alias("event_time")).agg(
        F.count("*").alias("leaving"), F.count_if(is_observed()).alias("events")
    )
    events = F.col("events")
    at_risk = F.col("at_risk")
    has_survivors = events < at_risk
    log_factor = F.when(has_survivors, F.log1p(-events / at_risk)).otherwise(0.0)
    return (
        OrderedGroups.of(counts_df, [group_col], ["event_time"])
        .running_sums({"at_risk": F.col("leaving")}, reverse=True)
        .running_sums({"log_survival": log_factor})
        .rows()
        .filter(events > 0)
        .withColumn(
            "survival", F.when(has_survivors, F.exp("log_survival")).otherwise(0.0)
        )
        .select(group_col, "event_time", at_risk, events, "survival")
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    # Nulls sort first: a report with no timestamp is oldest, but still supersedes the initial row.
    latest = F.max(
        F.struct("reported_at", "update_id", "cohort_id", "label", "censor", "features")
    )
    return (
        versions_df.groupBy("subject_id")
        .agg(latest.alias("newest"), F.bool_or("enrolled").alias("enrolled"))
        .select("subject_id", "newest.*", "enrolled")
    )


def _cast_to_declared_types(df: DataFrame) -> DataFrame:
    declared_types = {
        "label": "double",
        "censor": "double",
        "features": "array<double>",
    }
    require_columns(df, declared_types)
    df = as_array(df)
    for name in declared_types:
        actual_type = df.schema[name].dataType
        element_type = (
            actual_type.elementType
            if isinstance(actual_type, ArrayType)
            else actual_type
        )
        has_expected_shape = isinstance(actual_type, ArrayType) == (name == "features")
        if not (has_expected_shape and isinstance(element_type, NumericType)):
            raise SchemaError(
                f"{name} must be {declared_types[name]}, not {actual_type.simpleString()}"
            )
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in declared_types.items()}
    )
