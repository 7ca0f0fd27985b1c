"""Match report notifications to the runs in a panel portal's run history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.functions.notices import extract_report_name, is_notification
from tillfeed.functions.text import stripped
from tillfeed.operators.joins import (
    find_substring_pairs,
    running_max_as_of,
    join_aggregate,
)
from tillfeed.scratch import materialize, materialize_with_metrics

COMPLETE = "run complete"
NO_RUN = "no_run"
LANDING_FAILED = "landing_failed"

_REQUEST_COLUMNS = ("object_id", "modified_at", "report_name")


def find_notifications(messages: DataFrame, notifier: str) -> DataFrame:
    """Return the portal's notifications with the extracted ``report_name``, or null if absent."""
    return messages.filter(is_notification("sender", notifier)).select(
        "object_id", "modified_at", extract_report_name("body").alias("report_name")
    )


def get_latest_runs(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return notification and finished-run counts and the latest run per lower-cased report name."""
    latest_run = F.max("run").alias("run")
    runs_by_name = (
        _finished(runs)
        .distinct()
        .withColumn("run", F.struct("ended_at", "run_id", "run_name"))
        .groupBy("text")
        .agg(F.count("*").alias("n_runs"), latest_run)
    )
    report_names = requests.groupBy(F.lower("report_name").alias("needle")).count()
    runs_by_report = (
        find_substring_pairs(report_names, runs_by_name)
        .transform(join_aggregate, runs_by_name, ["text"])
        .groupBy("needle")
        .agg(F.sum("n_runs").alias("n_runs"), latest_run)
    )
    return report_names.join(runs_by_report, "needle", "left").select(
        F.col("needle").alias("report_name"),
        F.col("count").alias("n_notices"),
        F.coalesce("n_runs", F.lit(0)).alias("n_runs"),
        *(f"run.{name}" for name in ("run_id", "run_name", "ended_at")),
    )


def match_requests_to_runs(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``run_id`` and ``ended_at`` of the report's latest finished run as of each request."""
    keyed_requests = requests.withColumns(
        {"key": F.lower("report_name"), "at": F.col("modified_at")}
    )
    finished_runs = _finished(runs).dropna(subset="ended_at")
    run_events = (
        find_substring_pairs(
            keyed_requests.select(F.col("key").alias("needle")), finished_runs
        )
        .join(finished_runs, "text")
        .select(
            F.col("needle").alias("key"),
            F.col("ended_at").alias("at"),
            F.struct("ended_at", "run_id").alias("value"),
        )
    )
    matched = keyed_requests.join(
        running_max_as_of(keyed_requests, run_events), ["key", "at"], "left"
    )
    return matched.select(*requests.columns, "value.run_id", "value.ended_at")


def get_latest_attempts(fetch_log: DataFrame) -> DataFrame:
    """Return the rows of each request's latest attempt."""
    attempt_rank = F.rank().over(
        Window.partitionBy("object_id").orderBy(F.desc("attempt"))
    )
    return (
        fetch_log.withColumn("age", attempt_rank).filter(F.col("age") == 1).drop("age")
    )


def find_newly_finished_runs(runs: DataFrame, known_runs: DataFrame) -> DataFrame:
    """Return finished runs not in ``known_runs``, including those last seen as still running."""
    finished_runs = runs.filter(_is_finished()).dropna(subset=["run_name", "ended_at"])
    new_runs = finished_runs.join(
        known_runs, ["run_id", "run_name", "ended_at"], "left_anti"
    )
    return new_runs.select("run_id", "run_name", "status", "ended_at")


def find_requests_to_retry(fetch_log: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Return the processed requests that need another ``attempt``, each with the run to fetch.

    A request is retried with the same run if one of its files could not be written, or with one of
    ``new_runs`` if that is a better match. A recurring report always has an older run, which
    matches a notification until the correct run is listed. Only notifications received after a new
    run ended are rematched.
    """
    run = F.struct("ended_at", "run_id")
    candidates = fetch_log.filter(F.col("status") == LANDING_FAILED).select(
        "object_id", run.alias("run")
    )
    new_runs, metrics = materialize_with_metrics(
        new_runs, first_end=F.min("ended_at").cast("string")
    )
    if metrics["first_end"] is not None:
        is_after_new_run = F.col("modified_at") >= F.lit(metrics["first_end"]).cast(
            "timestamp_ntz"
        )
        recent_requests = (
            fetch_log.filter(is_after_new_run).select(*_REQUEST_COLUMNS).distinct()
        )
        matched = match_requests_to_runs(materialize(recent_requests), new_runs).dropna(
            subset="run_id"
        )
        candidates = candidates.union(matched.select("object_id", run))
    candidates = materialize(
        candidates.groupBy("object_id").agg(F.max("run").alias("offer"))
    )

    attempts = get_latest_attempts(fetch_log.join(candidates, "object_id")).groupBy(
        *_REQUEST_COLUMNS, "offer"
    )
    attempt_summary = attempts.agg(
        (F.max("attempt") + 1).alias("attempt"),
        F.max(run).alias("run"),
        F.bool_or(F.col("status") == LANDING_FAILED).alias("failed"),
    )
    latest_run = F.greatest("offer", "run")
    needs_retry = F.col("failed") | ~latest_run.run_id.eqNullSafe(F.col("run.run_id"))
    return (
        attempt_summary.filter(needs_retry)
        .withColumn("run", latest_run)
        .select(*_REQUEST_COLUMNS, "attempt", "run.*")
    )


def deduplicate_run_files(run_files: DataFrame) -> DataFrame:
    """Return one row per run and member, preferring successful attempts over failed ones."""
    key_columns = ["run_id", "member_no"]
    value_columns = (name for name in run_files.columns if name not in key_columns)
    preferred_row = F.min(
        F.struct((F.col("status") == LANDING_FAILED).alias("failed"), *value_columns)
    )
    return (
        run_files.groupBy(*key_columns)
        .agg(preferred_row.alias("best"))
        .select(*key_columns, "best.*")
        .drop("failed")
    )


def _finished(runs: DataFrame) -> DataFrame:
    """Return finished runs. A run matches every report name that its lower-cased name contains."""
    return runs.filter(_is_finished()).select(
        "run_id", "run_name", "ended_at", F.lower("run_name").alias("text")
    )


def _is_finished() -> Column:
    return F.lower(stripped("status")) == COMPLETE
