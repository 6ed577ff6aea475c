"""Incrementally update per-cohort survival metrics from a stream of follow-up reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.lifetimes import (
    is_observed,
    filter_valid_rows,
    validate_lifetimes,
)
from modelyard.sources.storage import Folder, output_folder
from modelyard.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    RunningTotals,
    await_all,
    read_stream,
    start,
    start_append_query,
)
from modelyard.streaming.stateful import to_changelog

_TOTALS_SCHEMA = (
    "cohort_id long, unit double, subjects long, events long, multiples decimal(38, 0)"
)


def stream_cohort_status(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    out_dir: str | None = None
) -> DataFrame:
    """Maintain each cohort's event count and time at risk using the latest report per subject.

    Each batch writes only changed cohorts to ``cohort_status``; use ``read_cohort_status`` to get
    the full table at any time. Invalid reports are appended to ``quarantine``. Restarting with the
    same ``out_dir`` resumes from the checkpoint.
    """
    out = output_folder(spark, out_dir)
    reports_df = read_stream(spark, data_dir, "lifetime_updates", pace)
    changelog_df = to_changelog(
        filter_valid_rows(reports_df),
        key="subject_id",
        rank=F.unix_micros("reported_at"),
        tiebreak="update_id",
        values=["cohort_id", "label", "censor"],
    )
    invalid_df = validate_lifetimes(reports_df).filter(F.col("status") != "ok")
    totals = _get_cohort_totals(out)
    await_all(
        start(
            _terms_by_magnitude(changelog_df),
            totals.add,
            out / "checkpoints" / totals.name,
            pace,
        ),
        start_append_query(invalid_df, out, "quarantine", pace),
    )
    return read_cohort_status(out)


def read_cohort_status(out: Folder) -> DataFrame:
    """Read the current metrics per cohort from a ``stream_cohort_status`` output folder."""
    totals_df = _get_cohort_totals(out).read().filter(F.col("subjects") > 0)
    return (
        totals_df.groupBy("cohort_id")
        .agg(
            F.sum("subjects").alias("subjects"),
            F.sum("events").alias("events"),
            F.sum(F.col("multiples").cast("double") * F.col("unit")).alias("exposure"),
        )
        .withColumn("event_rate", F.col("events") / F.col("exposure"))
    )


def _get_cohort_totals(out: Folder) -> RunningTotals:
    return RunningTotals(out, "cohort_status", ("cohort_id", "unit"), _TOTALS_SCHEMA)


def _terms_by_magnitude(changelog_df: DataFrame) -> DataFrame:
    """Encode durations as integer multiples of a power-of-two unit chosen by magnitude.

    This makes retractions exact. In a floating-point sum, one extreme outlier would permanently
    erase the other durations through precision loss, even if it were later corrected.
    """
    unit = F.pow(2.0, F.greatest(F.floor(F.log2("label") / 8) * 8 - 53, F.lit(-1074)))
    signed_multiple = (F.col("label") / F.col("unit")).cast("long") * F.col("sign")
    return changelog_df.withColumn("unit", unit).withColumns(
        {
            "subjects": F.col("sign"),
            "events": F.when(is_observed(), F.col("sign")).otherwise(0),
            "multiples": signed_multiple.cast("decimal(38, 0)"),
        }
    )
