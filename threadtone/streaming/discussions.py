"""Streaming jobs that route and analyze incoming comments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    to_json,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from threadtone.functions.text import digest
from threadtone.functions.times import from_epoch_seconds, utc_day
from threadtone.operators.comments import (
    normalized_community,
    is_collectable,
    is_usable,
)
from threadtone.operators.lexicon import build_weight_lookup
from threadtone.operators.scoring import score_groups
from threadtone.operators.search import (
    SearchSettings,
    find_matches,
    join_matches_to_jobs,
)
from threadtone.operators.skew import SizedTable, salted_join
from threadtone.schemas import THREAD_OPENINGS, PENDING_COMMENTS
from threadtone.scratch import cached, materialize
from threadtone.session import temporary_setting
from threadtone.sources.versioned import VersionedTable
from threadtone.streaming.runner import StreamRun, add_stored_totals

_FETCH_KEY = ["comment_id", "retrieved_utc"]

# Without this, AQE does not split skewed partitions in a join whose result is cached.
_CACHED_PLAN_AQE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def route_comments(
    comments: DataFrame,
    jobs: DataFrame,
    threads: DataFrame,
    search: SearchSettings,
    target: VersionedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Route each collectable comment fetch once to every job whose search matches its thread, ignoring quotas."""
    matches = materialize(find_matches(jobs, threads, search), "matches")
    routes = materialize(
        join_matches_to_jobs(jobs, matches).select("thread_id", "job_guid"), "routes"
    )
    matched_threads = SizedTable.of(
        matches.select("thread_id").distinct(), "watched-threads"
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        target.append(salted_join(batch_df, routes, ["thread_id"]), tag)

    fetches = comments.filter(is_collectable()).select(
        *_FETCH_KEY, "thread_id", "score", "body"
    )
    if matched_threads.fits_broadcast:
        # Filter early to keep comments on unmatched threads out of the shuffle and the state store.
        fetches = fetches.join(
            broadcast(matched_threads.rows), "thread_id", "left_semi"
        )
    return run.start(run.distinct(fetches, _FETCH_KEY), target, write_batch)


def track_daily_sentiment(
    messages: DataFrame, lexicon: DataFrame, target: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain sentiment totals per community and UTC day, deduplicating comments across jobs."""
    weights = build_weight_lookup(lexicon)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        daily_scores = score_groups(batch_df, weights, ["subreddit", "day"])
        with cached(daily_scores.withColumnRenamed("texts", "comments")) as increments:
            target.upsert(
                add_stored_totals(increments, target, ["comments", "sentiment"]), tag
            )

    # Deduplicate on a 16-byte hash to keep comment text out of the state store.
    dedup_key = struct(
        unix_micros("created").alias("created"),
        "subreddit_name_prefixed",
        "permalink",
        "body",
    )
    comments = messages.dropna(subset=["created", "subreddit_name_prefixed"]).select(
        digest(to_json(dedup_key)).alias("comment"),
        normalized_community().alias("subreddit"),
        utc_day("created").alias("day"),
        "body",
    )
    return run.start(run.distinct(comments, ["comment"]), target, write_batch)


def track_bursts(
    comments: DataFrame, target: VersionedTable, run: StreamRun, gap_seconds: int = 3600
) -> StreamingQuery:
    """Sessionize each thread into bursts of comments at most ``gap_seconds`` apart.

    A late comment may merge two bursts. Spark's session windows would drop late comments and send
    all of a thread's comments to one task. Instead, comments are pre-aggregated into time buckets as
    wide as the gap. A bucket never spans two bursts, so only buckets and existing bursts are merged,
    and their number is bounded by the time range regardless of comment volume.
    """
    gap_millis = gap_seconds * 1000

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        buckets = batch_df.groupBy(
            "thread_id", floor(unix_millis("time") / gap_millis).alias("slot")
        ).agg(
            F.min("time").alias("started"),
            F.max("time").alias("ended"),
            count("*").alias("comments"),
        )
        existing_bursts = target.read().join(
            batch_df.select("thread_id").distinct(), "thread_id", "left_semi"
        )
        target.upsert(
            _merge_intervals(
                buckets.drop("slot").unionByName(existing_bursts), gap_millis
            ),
            tag,
        )

    event_key = ["thread_id", "comment_id", "created_utc"]
    events = comments.select(
        *event_key, from_epoch_seconds(col("created_utc")).alias("time")
    ).dropna(subset="time")
    return run.start(run.distinct(events, event_key), target, write_batch)


def pair_early_comments(
    threads: DataFrame,
    comments: DataFrame,
    target: VersionedTable,
    run: StreamRun,
    within_seconds: int = 3600,
) -> StreamingQuery:
    """Append each usable fetch of a comment posted at most ``within_seconds`` after its thread was created.

    Either side may arrive first. A fetch whose thread is known is evaluated immediately and adds no
    state. Unmatched fetches are buffered with no timeout. They and the thread creation times are
    stored in tables under the checkpoint directory.
    """
    threads_table = VersionedTable(
        threads.sparkSession, f"{run.checkpoint}/threads", THREAD_OPENINGS
    )
    pending_table = VersionedTable(
        threads.sparkSession, f"{run.checkpoint}/waiting", PENDING_COMMENTS
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        batch_threads = THREAD_OPENINGS.conform(
            batch_df.filter("comment_id IS NULL")
        ).distinct()
        batch_fetches = PENDING_COMMENTS.conform(
            batch_df.filter("comment_id IS NOT NULL")
        )
        threads_table.append(
            batch_threads.join(threads_table.read(), "thread_id", "left_anti"), tag
        )

        classified = _classify_fetches(
            batch_fetches, pending_table.read(), threads_table.read(), within_seconds
        )
        with temporary_setting(
            batch_df.sparkSession, _CACHED_PLAN_AQE_SETTING, True
        ), cached(classified):
            early_comments = classified.filter("early").dropDuplicates(_FETCH_KEY)
            target.append(
                early_comments.join(target.read(), _FETCH_KEY, "left_anti"), tag
            )
            resolved = classified.filter("stops_waiting").select("thread_id").distinct()
            pending_table.exchange(
                resolved,
                PENDING_COMMENTS.conform(
                    classified.filter("starts_waiting")
                ).distinct(),
                tag,
            )

    fetches = PENDING_COMMENTS.conform(comments.filter(is_usable())).dropna()
    thread_events = threads.selectExpr(
        "thread_id", "subreddit", "created_utc AS opened_utc"
    )
    return run.start(
        fetches.unionByName(thread_events, allowMissingColumns=True),
        pending_table,
        write_batch,
    )


def _classify_fetches(
    incoming: DataFrame, pending: DataFrame, threads: DataFrame, within_seconds: int
) -> DataFrame:
    """Flag fetches as ``early``, ``starts_waiting`` or ``stops_waiting``, dropping those that need no write."""
    fetches = incoming.withColumn("waited", lit(False)).union(
        pending.withColumn("waited", lit(True))
    )
    joined_df = fetches.join(
        threads.withColumn("known", lit(True)), "thread_id", "left"
    )
    delay = col("created_utc") - col("opened_utc")
    derived_cols = {
        "delay_seconds": delay,
        "early": delay.between(0, within_seconds),
        "starts_waiting": ~col("waited") & col("known").isNull(),
        "stops_waiting": col("waited") & col("known").isNotNull(),
    }
    changes = joined_df.withColumns(derived_cols).filter(
        "early OR starts_waiting OR stops_waiting"
    )
    return changes.drop("waited", "known", "opened_utc")


def _merge_intervals(intervals: DataFrame, gap_millis: int) -> DataFrame:
    """Merge each thread's time intervals that overlap or are at most ``gap_millis`` apart."""
    window = Window.partitionBy("thread_id").orderBy("started", "ended")
    prev_max_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals.withColumn(
        "opens", unix_millis("started") - unix_millis(prev_max_end) > gap_millis
    )
    bursts = flagged_df.withColumn("burst", count_if("opens").over(window)).groupBy(
        "thread_id", "burst"
    )
    return bursts.agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("comments").alias("comments"),
    )
