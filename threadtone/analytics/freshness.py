"""Verdict freshness: reuse of recent verdicts and drift caused by newer comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, struct, when

from threadtone.functions.guids import normalize_guid
from threadtone.functions.scoring import verdict
from threadtone.functions.times import SECONDS_PER_DAY, from_epoch_seconds
from threadtone.operators.comments import filter_latest_comments, is_collectable
from threadtone.operators.jobs import (
    compact_results,
    effective_quota,
    validate_requests,
)
from threadtone.operators.lookup import WordLookup
from threadtone.operators.ordering import with_running_totals
from threadtone.operators.scoring import score_groups
from threadtone.operators.search import (
    SEARCH_KEY,
    SearchSettings,
    find_matches,
    with_search_key,
)
from threadtone.operators.skew import enable_skew_split, salted_join
from threadtone.scratch import materialize


def find_reusable_verdicts(
    requests: DataFrame,
    jobs: DataFrame,
    results: DataFrame,
    now: float,
    max_age_days: float = 30,
    min_quota_share: float = 1.0,
) -> DataFrame:
    """Return new valid requests that need no job, each with the latest eligible verdict for its search key.

    A verdict is eligible if its job has no conflicting results, was created in the ``max_age_days`` up
    to ``now``, and has a quota of at least ``min_quota_share`` times the request's. Jobs are first reduced
    to the latest per search key and quota to limit join fan-out.
    """
    age_seconds = now - col("created_datetime").cast("double")
    recent_jobs = with_search_key(jobs).filter(
        (col("query") != "") & age_seconds.between(0, max_age_days * SECONDS_PER_DAY)
    )
    scored_jobs = recent_jobs.join(
        compact_results(results).filter("NOT conflict"),
        normalize_guid("guid") == col("jobid"),
    )
    job_struct = struct("created_datetime", "guid", "results")
    candidates = scored_jobs.groupBy(
        *SEARCH_KEY, effective_quota().alias("offered")
    ).agg(F.max(job_struct).alias("job"))

    valid_requests, _ = validate_requests(requests.join(jobs, "id", "left_anti"))
    keyed_requests = with_search_key(valid_requests)
    join_keys = [*SEARCH_KEY, "min_messages"]
    matches = salted_join(
        keyed_requests.select(*join_keys).distinct(),
        materialize(candidates, "offers"),
        SEARCH_KEY,
    )
    eligible = matches.filter(col("offered") >= col("min_messages") * min_quota_share)
    reusable = keyed_requests.join(
        enable_skew_split(
            eligible.groupBy(*join_keys).agg(F.max("job").alias("job")), *join_keys
        ),
        join_keys,
    )
    return reusable.selectExpr(
        "id", "job.guid AS job_guid", "job.created_datetime", "job.results AS result"
    )


def compute_verdict_drift(
    jobs: DataFrame,
    threads: DataFrame,
    fetches: DataFrame,
    weights: WordLookup,
    search: SearchSettings,
) -> DataFrame:
    """Return the count and sentiment of collectable comments in each job's threads, up to and after its creation.

    ``overtaken`` indicates whether the later comments reverse the verdict on the earlier ones. It is
    null if the earlier ones have no known words and therefore no verdict. Jobs with no collectable comments
    are omitted. Comments and jobs are unioned into one timeline per search key to avoid a range join.
    """
    comments = filter_latest_comments(fetches, is_collectable()).withColumn(
        "time", from_epoch_seconds(col("created_utc"))
    )
    scored = materialize(
        score_groups(comments.dropna(subset="time"), weights, ["thread_id", "time"]),
        "moments",
    )
    matches = materialize(
        find_matches(jobs, threads, search).select(*SEARCH_KEY, "thread_id"), "matches"
    )
    comment_events = salted_join(matches, scored, ["thread_id"]).select(
        *SEARCH_KEY, "time", "texts", "sentiment", "known_words"
    )
    job_events = with_search_key(jobs).selectExpr(
        *SEARCH_KEY, "guid", "explode(array(created_datetime, NULL)) AS time"
    )

    # Each job appears twice: at its creation time (after comments with that timestamp), and after all comments.
    timeline = comment_events.unionByName(job_events, allowMissingColumns=True)
    metrics = {
        "comments": col("texts"),
        "score": col("sentiment"),
        "known": col("known_words"),
    }
    totals = with_running_totals(
        timeline, SEARCH_KEY, [asc_nulls_last("time"), "guid"], metrics
    ).dropna(subset="guid")

    at_creation = col("time").isNotNull()
    comments_before, score_before, known_before = (
        F.max(when(at_creation, col(name))) for name in metrics
    )
    comments_now, score_now, _ = (
        F.max(when(~at_creation, col(name))) for name in metrics
    )
    drift = totals.groupBy("guid").agg(
        comments_before.alias("comments_before"),
        (comments_now - comments_before).alias("comments_since"),
        score_before.alias("sentiment_before"),
        (score_now - score_before).alias("sentiment_since"),
        when(known_before > 0, verdict(score_before) != verdict(score_now)).alias(
            "overtaken"
        ),
    )
    return drift.filter("comments_before + comments_since > 0")
