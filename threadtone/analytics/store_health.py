"""Job store health checks: referential integrity and status transitions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from threadtone.functions.guids import normalize_guid
from threadtone.operators.jobs import SCORING
from threadtone.operators.ordering import with_previous_row

_MICROS_PER_SECOND = 1_000_000


def find_integrity_violations(
    jobs: DataFrame, messages: DataFrame, results: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find guids with orphaned rows, and jobs in ``SCORING`` status that are missing messages or a result."""
    job_kind = when(col("job_status") == SCORING, "scoring_job").otherwise("other_job")
    refs_by_table = [
        jobs.select(normalize_guid("guid"), job_kind),
        messages.select(normalize_guid("job_guid"), lit("message")),
        results.select(normalize_guid("jobid"), lit("result")),
        updates.select(normalize_guid("guid"), lit("update")),
    ]
    scoring_job_count, other_job_count, message_count, result_count, update_count = (
        count_if(col("kind") == kind)
        for kind in ("scoring_job", "other_job", "message", "result", "update")
    )
    is_orphaned = scoring_job_count + other_job_count == 0
    checks = [
        ("messages_without_job", message_count, is_orphaned & (message_count > 0)),
        ("results_without_job", result_count, is_orphaned & (result_count > 0)),
        ("updates_without_job", update_count, is_orphaned & (update_count > 0)),
        (
            "job_without_messages",
            message_count,
            (scoring_job_count > 0) & (message_count == 0),
        ),
        (
            "job_without_result",
            result_count,
            (scoring_job_count > 0) & (result_count == 0),
        ),
    ]
    findings = [
        struct(
            lit(check_name).alias("problem"),
            row_count.alias("row_count"),
            is_violated.alias("found"),
        )
        for check_name, row_count, is_violated in checks
    ]
    all_refs = reduce(DataFrame.union, refs_by_table).toDF("guid", "kind")
    findings_by_guid = all_refs.groupBy("guid").agg(array(*findings).alias("findings"))
    return (
        findings_by_guid.select("guid", inline("findings"))
        .filter("found")
        .drop("found")
    )


def summarize_status_transitions(updates: DataFrame) -> DataFrame:
    """Return counts and durations per status transition. Negative durations (clock skew) are excluded from timings."""
    deduplicated = updates.withColumn("guid", normalize_guid("guid")).distinct()
    transitions = with_previous_row(
        deduplicated, ["guid"], "seq", ["status", "updated_at"]
    ).dropna(subset="previous")
    elapsed_micros = unix_micros("updated_at") - unix_micros("previous.updated_at")
    elapsed_seconds = when(elapsed_micros >= 0, elapsed_micros / _MICROS_PER_SECOND)
    return transitions.groupBy(
        col("previous.status").alias("from_status"), col("status").alias("to_status")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("guid").alias("jobs"),
        count(elapsed_seconds).alias("timed"),
        avg(elapsed_seconds).alias("mean_seconds"),
        F.max(elapsed_seconds).alias("max_seconds"),
    )
