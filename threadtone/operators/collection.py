"""Collect each job's comments from paginated thread search results until its quota is met."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from threadtone.functions.scoring import zero_if_null
from threadtone.operators.comments import (
    to_messages,
    filter_latest_comments,
    is_collectable,
)
from threadtone.operators.jobs import effective_quota
from threadtone.operators.ordering import with_running_totals
from threadtone.operators.search import (
    SEARCH_KEY,
    SearchSettings,
    rank_matches,
    with_search_key,
)
from threadtone.operators.skew import (
    SizedTable,
    repeat_rows,
    enable_skew_split,
    salted_join,
)
from threadtone.scratch import detach_from_scope, materialize, materialize_with_metrics
from threadtone.session import get_max_group_rows

# If jobs match at most this fraction of the threads, their comments are prefiltered before any shuffle.
_MAX_SELECTIVE_FRACTION = 0.1

_PROGRESS_COLUMNS = ["guid", "quota", "threads", "messages", "matched"]


@dataclass(frozen=True)
class Collection:
    """The output of a collection run.

    ``progress`` has one row per job: ``guid``, ``quota``, the number of ``threads`` and ``messages`` collected,
    and ``matched``, whether its search found any thread. ``messages`` has one row per job and comment.
    """

    progress: DataFrame
    messages: DataFrame


class CollectionCache:
    """Lazily computed intermediate results shared by collection runs over the same threads and fetches."""

    def __init__(self, threads: DataFrame, fetches: DataFrame):
        self._threads, self._fetches = threads, fetches

    @cached_property
    def thread_count(self) -> int:
        return self._threads.count()

    @cached_property
    def comment_counts(self) -> DataFrame:
        """The ``count`` of current, collectable comments per thread."""
        return detach_from_scope(
            materialize(_count_per_thread(self._comments), "comment-counts")
        )

    def comments_of(self, matched_ids: SizedTable) -> DataFrame:
        """Return current, collectable comments, filtered to ``matched_ids`` only if a broadcast can avoid the shuffle."""
        if matched_ids.fits_broadcast:
            return self._comments.join(
                broadcast(matched_ids.rows), "thread_id", "left_semi"
            )
        return self._comments

    @cached_property
    def _comments(self) -> DataFrame:
        return detach_from_scope(
            _materialize_comments(_get_collectable_comments(self._fetches))
        )


def collect(
    jobs: DataFrame,
    threads: DataFrame,
    fetches: DataFrame,
    settings: SearchSettings,
    cache: CollectionCache | None = None,
) -> Collection:
    """Collect whole pages for each job until the running count of collectable comments reaches its quota.

    The quota is a minimum that the last page usually overshoots; jobs that fall short keep their partial results.
    The dump is deduplicated to current comments once per run, or once across runs that share a ``cache``.
    Pages are selected from counts alone, and comment bodies are joined only to the selected threads.
    """
    search_results = materialize(
        rank_matches(jobs, threads, settings).select(*SEARCH_KEY, "page", "thread_id"),
        "listed",
    )
    matched_ids = _materialize_thread_ids(search_results)
    is_selective = _is_selective(
        matched_ids, cache.thread_count if cache else threads.count()
    )
    if cache and not is_selective:
        comments = cache.comments_of(matched_ids)
        cached_counts = cache.comment_counts
    else:
        comments = _materialize_comments(
            _get_collectable_comments(fetches, matched_ids, is_selective)
        )
        cached_counts = None
    counts = _count_per_thread(comments) if cached_counts is None else cached_counts
    max_pages = math.ceil(matched_ids.count / settings.page_size)
    progress = _select_pages_within_quota(
        jobs, _compute_page_sizes(search_results, counts, max_pages), max_pages
    )
    progress, metrics = materialize_with_metrics(
        progress, "reach", messages=zero_if_null(F.sum("messages"))
    )

    selected_pages = repeat_rows(
        progress.selectExpr("guid AS job_guid", *SEARCH_KEY, "pages"), "pages", "page"
    )
    selected_threads = selected_pages.join(
        search_results, [*SEARCH_KEY, "page"]
    ).select("job_guid", "thread_id")
    # Skip salting if the entire join output would fit in one task.
    if metrics["messages"] <= get_max_group_rows(jobs.sparkSession):
        messages = selected_threads.join(comments, "thread_id")
    else:
        messages = salted_join(
            materialize(selected_threads, "taken"),
            comments,
            ["thread_id"],
            cached_counts,
        )
    return Collection(progress.select(*_PROGRESS_COLUMNS), messages.drop("thread_id"))


def compute_expected_progress(
    jobs: DataFrame, threads: DataFrame, fetches: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Compute the ``progress`` that :func:`collect` would report, without shuffling comment bodies."""
    search_results = rank_matches(jobs, threads, settings)
    matched_ids = _materialize_thread_ids(search_results)
    max_pages = math.ceil(matched_ids.count / settings.page_size)
    comments = _get_collectable_comments(
        fetches, matched_ids, _is_selective(matched_ids, threads.count())
    )
    pages = _compute_page_sizes(search_results, _count_per_thread(comments), max_pages)
    return _select_pages_within_quota(jobs, pages, max_pages).select(*_PROGRESS_COLUMNS)


def _materialize_thread_ids(search_results: DataFrame) -> SizedTable:
    return SizedTable.of(
        search_results.select("thread_id", lit(True).alias("listed")).distinct(),
        "thread-ids",
    )


def _is_selective(matched_ids: SizedTable, thread_count: int) -> bool:
    return matched_ids.count <= _MAX_SELECTIVE_FRACTION * thread_count


def _materialize_comments(comments: DataFrame) -> DataFrame:
    return materialize(to_messages(comments, "thread_id", "comment_id"), "comments")


def _get_collectable_comments(
    fetches: DataFrame,
    matched_ids: SizedTable | None = None,
    is_selective: bool = False,
) -> DataFrame:
    """Return current, collectable comments. Threads outside ``matched_ids`` are filtered out only where that saves work."""
    if is_selective:
        # A later fetch may place a comment in another thread, so all of its fetches are needed.
        comment_ids = (
            fetches.join(matched_ids.rows, "thread_id", "left_semi")
            .select("comment_id")
            .distinct()
        )
        fetches = fetches.join(
            materialize(comment_ids, "comment-ids"), "comment_id", "left_semi"
        )
    predicate = is_collectable()
    if matched_ids and matched_ids.fits_broadcast:
        fetches = fetches.join(broadcast(matched_ids.rows), "thread_id", "left")
        predicate = predicate & col("listed")
    # A fetch that fails the predicate can still supersede one that passes, so keep the row but null out its text columns.
    text_columns = {
        name: when(col("wanted"), col(name)) for name in ("body", "permalink")
    }
    return filter_latest_comments(
        fetches.withColumn("wanted", predicate).withColumns(text_columns), col("wanted")
    )


def _count_per_thread(comments: DataFrame) -> DataFrame:
    return comments.groupBy("thread_id").count()


def _compute_page_sizes(
    search_results: DataFrame, counts: DataFrame, max_pages: int
) -> DataFrame:
    """Return thread and comment counts per search page, plus the comment total of preceding pages (``before``)."""
    per_thread = enable_skew_split(counts, "thread_id")
    pages = (
        search_results.join(per_thread, "thread_id", "left")
        .groupBy(*SEARCH_KEY, "page")
        .agg(
            count("*").alias("page_threads"),
            zero_if_null(F.sum("count")).alias("page_comments"),
        )
    )
    totals = with_running_totals(
        pages, SEARCH_KEY, ["page"], {"so_far": col("page_comments")}, max_pages
    )
    return totals.withColumn("before", col("so_far") - col("page_comments"))


def _select_pages_within_quota(
    jobs: DataFrame, pages: DataFrame, max_pages: int
) -> DataFrame:
    """Return the number of ``pages``, ``threads`` and ``messages`` that each job collects.

    Each search's pages and jobs are unioned and sorted by position: the preceding comment count for a page,
    the quota for a job. The running totals at a job's row give its counts, which avoids a range join
    between jobs and pages. A sentinel row that sorts first indicates that the search matched threads.
    """
    with_sentinel = pages.selectExpr(
        "*",
        "before AS position",
        "explode(if(page = 0, array(1, 0), array(0))) AS mark",
    )
    fields = (
        f"if(mark = 0, {name}, NULL) AS {name}"
        for name in ("position", "page", "page_threads", "page_comments")
    )
    page_rows = with_sentinel.selectExpr(*SEARCH_KEY, "mark", *fields)
    job_rows = with_search_key(jobs).select(
        *SEARCH_KEY,
        effective_quota().alias("position"),
        "guid",
        effective_quota().alias("quota"),
    )
    combined = page_rows.unionByName(job_rows, allowMissingColumns=True)
    measures = {
        "marks": col("mark"),
        "pages": col("page").isNotNull().cast("int"),
        "threads": col("page_threads"),
        "messages": col("page_comments"),
    }
    # Nulls sort first: the sentinel has a null position, and a job precedes a page at the same position.
    totals = with_running_totals(
        combined,
        SEARCH_KEY,
        ["position", "page", "guid"],
        measures,
        1 + max_pages + jobs.count(),
    )
    progress = totals.filter(col("quota").isNotNull()).withColumn(
        "matched", col("marks") > 0
    )
    return progress.select(*_PROGRESS_COLUMNS, *SEARCH_KEY, "pages")
