"""Analysis of the search attempt log: failures, their causes and compute cost.

The log can contain duplicate rows, so all attempt counts are deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    regexp_replace,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from foldcensus.checkpoints import checkpoint
from foldcensus.functions import text
from foldcensus.functions.values import MICROS_PER_SECOND, micros_between, utc_hour
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.skew import join_aggregates, partition_by_range, running_sum


def failed(exit_code: Column | None = None) -> Column:
    """Return true unless the exit code is 0. A null exit code (lost process) is a failure."""
    return ~(col("exit_code") if exit_code is None else exit_code).eqNullSafe(0)


def seconds() -> Column:
    """Return the attempt duration in seconds, or null if it is unknown or not positive."""
    micros = micros_between("started_at", "finished_at")
    return when(micros > 0, micros / MICROS_PER_SECOND)


def deduplicate_attempts(attempts: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate attempts and select ``extra_cols``, the timestamps and the exit code."""
    columns = [*extra_cols, "started_at", "finished_at", "exit_code"]
    return attempts.select("attempt_id", *columns).distinct().select(columns)


def _attempt_sort_key() -> Column:
    return struct("started_at", "attempt_id", "exit_code")


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return each structure's ``last`` attempt and ``last_success`` as (start, id, exit code)."""
    return attempts.groupBy(*STRUCTURE_KEY).agg(
        F.max(_attempt_sort_key()).alias("last"),
        F.max(when(~failed(), _attempt_sort_key())).alias("last_success"),
    )


def retry_queue(structure_ids: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return structures that were never searched or whose latest attempt failed.

    ``n_failures`` counts the consecutive failures since the last success, if any.
    """
    latest = get_latest_attempts(attempts)
    needs_search = failed(col("last.exit_code"))
    in_streak = col("last_success").isNull() | (
        _attempt_sort_key() > col("last_success")
    )
    consecutive_failures = (
        join_aggregates(
            attempts.filter(failed()), latest.filter(needs_search), STRUCTURE_KEY
        )
        .filter(in_streak)
        .dropDuplicates(["attempt_id"])
        .groupBy(*STRUCTURE_KEY)
        .count()
    )
    return (
        structure_ids.join(latest, STRUCTURE_KEY, "left")
        .filter(needs_search)
        .join(consecutive_failures, STRUCTURE_KEY, "left")
        .select(
            *STRUCTURE_KEY,
            zeroifnull("count").alias("n_failures"),
            col("last.attempt_id").alias("last_attempt_id"),
            col("last.exit_code").alias("last_exit_code"),
        )
    )


def summarize_failure_causes(attempts: DataFrame) -> DataFrame:
    """Count failures by exit code and last stderr line, masking the numbers in that line."""
    last_line = text.last_line(text.trim_whitespace(coalesce("stderr", lit(""))))
    return (
        attempts.filter(failed())
        .groupBy(
            coalesce(col("exit_code").cast("string"), lit("lost")).alias("exit_status"),
            regexp_replace(text.trim_whitespace(last_line), "[0-9]+", "#").alias(
                "cause"
            ),
        )
        .agg(
            count_distinct("attempt_id").alias("n_attempts"),
            count_distinct(*STRUCTURE_KEY).alias("n_structures"),
            count_distinct("worker").alias("n_workers"),
        )
    )


def worker_reliability(attempts: DataFrame, suspect_above: float) -> DataFrame:
    """Compute each non-null worker's failure rate and its z-score against all other workers."""
    worker_stats = checkpoint(
        deduplicate_attempts(attempts.filter(col("worker").isNotNull()), "worker")
        .groupBy("worker")
        .agg(*_outcome_aggregates())
    )
    n_attempts = col("n_attempts")
    n_failed = col("n_failed")
    n_total, n_total_failed = (
        worker_stats.agg(F.sum(c)).scalar() for c in (n_attempts, n_failed)
    )
    pooled_rate = n_total_failed / n_total
    variance = pooled_rate * (1 - pooled_rate) * n_attempts * (1 - n_attempts / n_total)
    z_score = try_divide(n_failed - pooled_rate * n_attempts, sqrt(variance))
    return (
        worker_stats.withColumn("failure_rate", n_failed / n_attempts)
        .withColumn("z_score", z_score)
        .withColumn("is_suspect", (col("z_score") > suspect_above).eqNullSafe(True))
    )


def _outcome_aggregates() -> list[Column]:
    return [
        count("*").alias("n_attempts"),
        count_if(failed()).alias("n_failed"),
        avg(when(~failed(), seconds())).alias("mean_seconds"),
    ]


def search_cost(attempts: DataFrame) -> DataFrame:
    """Compute attempt counts, total run time and peak concurrency per organism."""
    attempts = checkpoint(deduplicate_attempts(attempts, "organism"))
    totals = attempts.groupBy("organism").agg(
        count("*").alias("n_attempts"),
        count_if(failed()).alias("n_failed"),
        F.sum(seconds()).alias("total_seconds"),
        F.sum(when(failed(), seconds())).alias("failed_seconds"),
    )
    return totals.join(_compute_peak_concurrency(attempts), "organism", "left").fillna(
        0
    )


def _compute_peak_concurrency(attempts: DataFrame) -> DataFrame:
    """Return each organism's peak running sum of starts minus finishes, netted per timestamp."""
    events = array(
        struct(col("started_at").alias("instant"), lit(1).alias("change")),
        struct(col("finished_at").alias("instant"), lit(-1).alias("change")),
    )
    deltas = (
        attempts.filter(seconds().isNotNull())
        .select("organism", inline(events))
        .groupBy("organism", "instant")
        .agg(F.sum("change").alias("change"))
    )
    timeline = partition_by_range(deltas, ["organism"], col("instant"))
    return (
        running_sum(timeline, ["organism"], col("instant"), "change", "running")
        .groupBy("organism")
        .agg(F.max("running").alias("peak_running"))
    )


def compute_mean_durations(attempts: DataFrame) -> DataFrame:
    """Compute the mean duration of each structure's successful attempts as ``observed_seconds``."""
    successes = deduplicate_attempts(
        attempts.filter(~failed() & seconds().isNotNull()), *STRUCTURE_KEY
    )
    return successes.groupBy(*STRUCTURE_KEY).agg(
        avg(seconds()).alias("observed_seconds")
    )


def summarize_hourly_progress(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts, failures and mean success duration by organism and UTC start hour."""
    return (
        attempts.select(
            "attempt_id", "organism", "started_at", "finished_at", "exit_code"
        )
        .dropDuplicates(["attempt_id"])
        .groupBy("organism", utc_hour("started_at").alias("hour_start"))
        .agg(*_outcome_aggregates())
    )
