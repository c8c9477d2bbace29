"""Find threads whose titles contain all terms of a topic.

Comparing every topic with every thread in its community would be quadratic for large communities.
Instead, each topic is joined only to the titles containing its rarest term, and jobs with the same
search key share one search.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lower,
    posexplode,
    size,
    split,
    struct,
)

from threadtone.functions.text import canonical_topic, search_terms
from threadtone.functions.times import SECONDS_PER_DAY
from threadtone.operators.ordering import with_row_number
from threadtone.operators.skew import SizedTable, enable_skew_split, salted_join
from threadtone.scratch import materialize

SEARCH_KEY = ["community", "query"]

# Standard lookback periods in days, and the descending sort column for each search order.
PERIODS = {
    "hour": 1 / 24,
    "day": 1,
    "week": 7,
    "month": 30,
    "year": 365,
    "all": math.inf,
}
ORDERS = {"relevance": "relevance", "new": "created_utc"}


@dataclass(frozen=True)
class SearchSettings:
    """Settings for searching the ``days`` before ``as_of`` (epoch seconds). ``order`` is a key of ``ORDERS``."""

    as_of: float
    days: float = PERIODS["year"]
    page_size: int = 100
    order: str = "relevance"


def with_search_key(jobs: DataFrame) -> DataFrame:
    """Add normalized ``community`` and ``query`` columns, so equivalent searches share a key."""
    return jobs.withColumns(
        {"community": lower("subreddit"), "query": canonical_topic("topic")}
    )


def search_threads(
    jobs: DataFrame, threads: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return each job's matching threads with their ``relevance``, ``rank`` and ``page``."""
    return join_matches_to_jobs(jobs, rank_matches(jobs, threads, settings))


def find_matches(
    jobs: DataFrame, threads: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return one row per distinct search in ``jobs`` and matching thread within the lookback period."""
    since = settings.as_of - settings.days * SECONDS_PER_DAY
    recent_threads = threads.filter(col("created_utc").between(since, settings.as_of))
    return match_titles(
        with_search_key(jobs), recent_threads, scope=["community"], keep=["created_utc"]
    )


def rank_matches(
    jobs: DataFrame, threads: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return matches with a 1-based ``rank`` in search order (ties broken by thread id) and a 0-based ``page``."""
    order = [desc(ORDERS[settings.order]), "thread_id"]
    ranked = with_row_number(
        find_matches(jobs, threads, settings), SEARCH_KEY, order, "rank"
    ).drop("created_utc")
    return ranked.withColumn("page", expr(f"(rank - 1) DIV {settings.page_size:d}"))


def join_matches_to_jobs(jobs: DataFrame, matches: DataFrame) -> DataFrame:
    """Join matches to every job with the same search key, replacing that key with ``job_guid``."""
    job_keys = with_search_key(jobs).select(*SEARCH_KEY, col("guid").alias("job_guid"))
    return salted_join(job_keys, matches, SEARCH_KEY).drop(*SEARCH_KEY)


def match_titles(
    searches: DataFrame,
    threads: DataFrame,
    scope: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Match each distinct ``query`` to the distinct threads whose title contains all its terms.

    If ``scope`` includes ``community``, a search matches only threads in its own community.
    ``relevance`` counts occurrences of query terms in the title, including repeats. The thread
    columns in ``keep`` are passed through.
    """
    join_keys = [*scope, "term"]
    query_terms = split("query", " ")
    exploded = (
        searches.select(*scope, "query")
        .distinct()
        .filter("query != ''")
        .withColumn("term", explode(query_terms))
    )
    query_index = SizedTable.of(exploded, "asked-terms")
    titles = materialize(
        _filter_title_terms(threads, query_index, join_keys, keep), "titles"
    )
    postings = titles.withColumn("term", explode(array_distinct("terms")))

    title_counts = postings.groupBy(*join_keys).agg(count("*").alias("titles"))
    rarest_terms = (
        query_index.rows.join(enable_skew_split(title_counts, *join_keys), join_keys)
        # A query has only a few terms, so a sort-based partial aggregation before the shuffle would save nothing.
        .repartition(*scope, "query")
        .groupBy(*scope, "query")
        .agg(F.min(struct("titles", "term"))["term"].alias("term"))
    )
    candidates = postings.join(
        materialize(rarest_terms, "anchors").withColumn("query_terms", query_terms),
        join_keys,
    )
    relevance = size(
        F.filter("terms", lambda term: array_contains("query_terms", term))
    )
    matches = candidates.filter(size(array_except("query_terms", "terms")) == 0)
    return matches.select(*SEARCH_KEY, "thread_id", relevance.alias("relevance"), *keep)


def _filter_title_terms(
    threads: DataFrame,
    query_index: SizedTable,
    join_keys: list[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per candidate thread, with the title ``terms`` that appear in at least one query.

    Most terms appear in no query and are dropped before any shuffle. If the queries are too large
    to broadcast, their vocabulary, which grows far more slowly, is used as a prefilter.
    """
    thread_columns = ["thread_id", "community", *keep]
    valid_threads = threads.withColumn("community", lower("subreddit")).filter(
        col("subreddit").isNotNull()
    )
    title_terms = valid_threads.select(
        *thread_columns, posexplode(search_terms("title")).alias("place", "term")
    )
    query_terms = query_index.join_side().select(*join_keys)
    if not query_index.fits_broadcast:
        query_terms = query_terms.distinct()
        vocabulary = SizedTable.of(
            query_index.rows.select("term").distinct(), "vocabulary"
        )
        if vocabulary.fits_broadcast:
            title_terms = title_terms.join(
                broadcast(vocabulary.rows), "term", "left_semi"
            )
    matched_terms = title_terms.join(
        enable_skew_split(query_terms, *join_keys), join_keys, "left_semi"
    )
    # A set of (position, term) preserves repeated terms in a title but deduplicates repeated threads in the dump.
    terms = collect_set(struct("place", "term"))["term"]
    return matched_terms.groupBy(*thread_columns).agg(terms.alias("terms"))
