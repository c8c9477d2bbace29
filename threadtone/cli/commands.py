"""Command registry: maps each CLI command to its function and the options for that function's arguments."""

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from threadtone import schemas
from threadtone.cli.options import (
    JSON_LINES_STREAM,
    DATABASE,
    INPUT_PATH,
    OUTPUT_FOLDER,
    NUMBERED_LINES,
    STREAM_CHECKPOINT,
    SEARCH_TIME,
    STORE,
    TIME,
    Option,
    UsageError,
    stream_source_option,
    count,
    external_table_option,
    number_option,
    overwrite_table_option,
    rows,
    flag_option,
    table,
    text,
    versioned,
)
from threadtone.operators.jobs import DEFAULT_QUOTA, job_details, list_jobs
from threadtone.operators.reviews import line_errors
from threadtone.plans import (
    database_store,
    ingestion,
    job_store,
    modelling,
    review_loading,
    scoring,
    training,
    workflow,
)
from threadtone.queries.catalog import QUERIES
from threadtone.streaming import discussions as discussion_streams
from threadtone.streaming import jobs as job_streams
from threadtone.streaming import training as training_streams


class Command(NamedTuple):
    function: Callable[..., Any]
    options: dict[str, Option]


def command(function: Callable[..., Any], **options: Option) -> Command:
    return Command(function, options)


def run_query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run one of the named queries over a data folder."""
    if name not in QUERIES:
        raise UsageError(
            f"There is no query {name}. The queries are: {', '.join(sorted(QUERIES))}."
        )
    return QUERIES[name](spark, data)


_GUID = text("guid of the job")
_REVIEWS = rows(schemas.LOADED_REVIEWS)
_TRAINING = external_table_option(schemas.LABELLED_TEXTS)
_LEXICON = external_table_option(schemas.LEXICON)
_REQUESTS = rows(schemas.REQUESTS)
_JOBS = rows(schemas.JOBS)
_UPDATES = rows(schemas.STATUS_UPDATES)
_THREADS = rows(schemas.THREADS)
_COMMENTS = rows(schemas.COMMENTS)
_MESSAGES = rows(schemas.MESSAGES)
_RESULTS = rows(schemas.JOB_RESULTS)
_REQUEST_OPTIONS = {
    "subreddit": text("community to search"),
    "topic": text("terms that a thread's title must hold"),
    "min_messages": count(f"comments to collect at least (default: {DEFAULT_QUOTA})"),
}

COMMANDS = {
    "query": command(
        run_query, name=text("name of the query"), data=Option("FOLDER", "data folder")
    ),
    # Reviews
    "load-reviews": command(
        review_loading.load_reviews,
        path=INPUT_PATH,
        target=table(schemas.LOADED_REVIEWS),
        failures=table(schemas.FAILED_FILES),
    ),
    "load-tagged-reviews": command(
        review_loading.load_tagged_reviews,
        path=INPUT_PATH,
        target=table(schemas.LOADED_REVIEWS),
        quarantine=table(schemas.REJECTED_LINES),
        source=text("source tag, instead of each file's name"),
    ),
    "load-reviews-in-batches": command(
        review_loading.load_in_batches,
        lines=NUMBERED_LINES,
        target=versioned(schemas.BATCHED_REVIEWS),
        ledger=versioned(schemas.LOAD_LEDGER),
        batches_per_commit=count(
            "batches stored together; a stop loses at most this much work"
        ),
    ),
    "check-review-files": command(line_errors, lines=NUMBERED_LINES),
    "reload-reviews": command(
        review_loading.reload_reviews,
        reviews=_REVIEWS,
        target=overwrite_table_option(schemas.LOADED_REVIEWS),
    ),
    "label-reviews": command(
        training.store_labels,
        reviews=_REVIEWS,
        target=overwrite_table_option(schemas.LABELLED_TEXTS),
        positive_from=number_option("fewest stars of a positive review"),
        negative_to=number_option("most stars of a negative review"),
    ),
    # Lexicons and models
    "train": command(
        training.train,
        training=_TRAINING,
        target=overwrite_table_option(schemas.LEXICON),
        export=table(schemas.LEXICON),
        replace_export=flag_option("replace an export that exists"),
    ),
    "publish-lexicon": command(
        training.publish,
        training=_TRAINING,
        target=table(schemas.LEXICON),
        replace=flag_option("replace a target that exists"),
    ),
    "train-pairs": command(
        training.train_pairs,
        training=_TRAINING,
        target=overwrite_table_option(schemas.PAIR_LEXICON),
    ),
    "train-from-files": command(
        training.train_from_files,
        path=INPUT_PATH,
        quarantine=overwrite_table_option(schemas.REJECTED_LINES),
        reviews=overwrite_table_option(schemas.LOADED_REVIEWS),
        training=overwrite_table_option(schemas.LABELLED_TEXTS),
        lexicon=overwrite_table_option(schemas.LEXICON),
    ),
    "merge-reviews": command(
        training.merge_reviews,
        reviews=_REVIEWS,
        lexicon=versioned(schemas.LEXICON),
        batch_name=text("name by which a repeated batch is recognised"),
    ),
    "train-classifier": command(
        modelling.train_classifier, training=_TRAINING, model_path=OUTPUT_FOLDER
    ),
    "assess-classifier": command(
        modelling.assess_classifier,
        training=rows(schemas.TRAINING_TEXTS),
        model_path=OUTPUT_FOLDER,
    ),
    "assess-rating-model": command(
        modelling.assess_rating_model,
        reviews=rows(schemas.REVIEWS),
        model_path=OUTPUT_FOLDER,
    ),
    "classify-messages": command(
        modelling.classify_messages,
        messages=_MESSAGES,
        model_path=INPUT_PATH,
        target=overwrite_table_option(schemas.CLASSIFIED_MESSAGES),
    ),
    # Discussions and other inputs
    "ingest-dumps": command(
        ingestion.ingest_dumps,
        thread_dump=INPUT_PATH,
        comment_dump=INPUT_PATH,
        threads=table(schemas.THREADS),
        comments=table(schemas.COMMENTS),
    ),
    "merge-fetches": command(
        ingestion.merge_fetches, fetches=_COMMENTS, comments=versioned(schemas.COMMENTS)
    ),
    "store-comment-history": command(
        ingestion.store_comment_history,
        fetches=_COMMENTS,
        lexicon=_LEXICON,
        target=overwrite_table_option(schemas.COMMENT_VERSIONS),
    ),
    "import-csv": command(ingestion.import_csv, path=INPUT_PATH, target=table(None)),
    "filter-lines": command(
        ingestion.filter_lines,
        path=INPUT_PATH,
        output=OUTPUT_FOLDER,
        field=count("position of the piece, from 0"),
        length=count("its length in characters"),
    ),
    "copy-column": command(
        ingestion.copy_column,
        rows=rows(None),
        column=text("column to copy"),
        target=table(None),
        export=table(None),
    ),
    # Standalone steps on arbitrary tables
    "collect-messages": command(
        workflow.collect_messages,
        jobs=_JOBS,
        threads=_THREADS,
        comments=_COMMENTS,
        search=SEARCH_TIME,
        target=table(schemas.MESSAGES),
    ),
    "score-job": command(
        scoring.score_one,
        guid=_GUID,
        messages=_MESSAGES,
        lexicon=_LEXICON,
        results=table(schemas.JOB_RESULTS),
    ),
    "score-jobs": command(
        scoring.score_all,
        messages=_MESSAGES,
        lexicon=_LEXICON,
        results=table(schemas.JOB_RESULTS),
    ),
    "list-jobs": command(list_jobs, jobs=_JOBS, results=_RESULTS),
    "job-details": command(job_details, results=_RESULTS, guid=_GUID),
    "export-jobs": command(
        job_store.export_job_list, jobs=_JOBS, results=_RESULTS, path=OUTPUT_FOLDER
    ),
    "compact-results": command(
        job_store.store_compact_results,
        results=_RESULTS,
        target=overwrite_table_option(schemas.COMPACT_RESULTS),
    ),
    # Job store
    "adopt-tables": command(
        job_store.adopt_tables,
        store=STORE,
        jobs=_JOBS,
        messages=_MESSAGES,
        results=_RESULTS,
    ),
    "ask": command(
        workflow.ask,
        store=STORE,
        **_REQUEST_OPTIONS,
        threads=_THREADS,
        comments=_COMMENTS,
        lexicon=_LEXICON,
        search=SEARCH_TIME,
    ),
    "run-jobs": command(
        workflow.run_jobs,
        store=STORE,
        requests=_REQUESTS,
        threads=_THREADS,
        comments=_COMMENTS,
        lexicon=_LEXICON,
        search=SEARCH_TIME,
    ),
    "accept-requests": command(
        job_store.accept_requests, store=STORE, requests=_REQUESTS, now=TIME
    ),
    "collect-open-jobs": command(
        workflow.collect_open_jobs,
        store=STORE,
        threads=_THREADS,
        comments=_COMMENTS,
        search=SEARCH_TIME,
    ),
    "score-pending-jobs": command(
        workflow.score_pending_jobs, store=STORE, lexicon=_LEXICON, now=TIME
    ),
    "apply-status-updates": command(
        job_store.apply_status_updates, store=STORE, updates=_UPDATES
    ),
    "delete-jobs": command(job_store.delete_jobs, store=STORE, updates=_UPDATES),
    "compact-messages": command(
        job_store.compact_messages, store=STORE, updates=_UPDATES
    ),
    # Database-backed job store
    "import-into-database": command(
        database_store.import_tables,
        store=DATABASE,
        jobs=_JOBS,
        messages=_MESSAGES,
        results=_RESULTS,
        oversized=table(schemas.MESSAGES),
    ),
    "update-database-jobs": command(
        database_store.update_jobs,
        store=DATABASE,
        requests=_REQUESTS,
        updates=_UPDATES,
        now=TIME,
        refused=table(schemas.REFUSED_REQUESTS),
    ),
    "list-database-jobs": command(database_store.list_jobs, store=DATABASE),
    "database-job-details": command(
        database_store.job_details, store=DATABASE, guid=_GUID
    ),
    # Streaming
    "watch-requests": command(
        job_streams.answer_requests,
        requests=stream_source_option(schemas.REQUESTS),
        store=STORE,
        threads=_THREADS,
        comments=_COMMENTS,
        lexicon=_LEXICON,
        search=SEARCH_TIME,
        run=STREAM_CHECKPOINT,
    ),
    "submit-request": command(
        job_streams.submit_request,
        requests=Option("FOLDER", "folder that watch-requests reads"),
        **_REQUEST_OPTIONS,
    ),
    "watch-reviews": command(
        training_streams.load_reviews,
        lines=JSON_LINES_STREAM,
        target=versioned(schemas.LOADED_REVIEWS),
        quarantine=versioned(schemas.REJECTED_LINES),
        run=STREAM_CHECKPOINT,
    ),
    "watch-training": command(
        training_streams.count_words,
        texts=stream_source_option(schemas.LABELLED_TEXTS),
        target=versioned(schemas.LEXICON),
        run=STREAM_CHECKPOINT,
    ),
    "watch-statuses": command(
        job_streams.track_statuses,
        updates=stream_source_option(schemas.STATUS_UPDATES),
        jobs=versioned(schemas.TRACKED_JOBS),
        run=STREAM_CHECKPOINT,
    ),
    "watch-quotas": command(
        job_streams.track_quotas,
        messages=stream_source_option(schemas.MESSAGES),
        jobs=_JOBS,
        target=versioned(schemas.QUOTA_PROGRESS),
        run=STREAM_CHECKPOINT,
    ),
    "watch-scores": command(
        job_streams.track_scores,
        messages=stream_source_option(schemas.MESSAGES),
        lexicon=_LEXICON,
        target=versioned(schemas.LIVE_SCORES),
        run=STREAM_CHECKPOINT,
    ),
    "watch-topics": command(
        discussion_streams.route_comments,
        comments=stream_source_option(schemas.COMMENTS),
        jobs=_JOBS,
        threads=_THREADS,
        search=SEARCH_TIME,
        target=versioned(schemas.ROUTED_COMMENTS),
        run=STREAM_CHECKPOINT,
    ),
    "watch-daily-sentiment": command(
        discussion_streams.track_daily_sentiment,
        messages=stream_source_option(schemas.MESSAGES),
        lexicon=_LEXICON,
        target=versioned(schemas.DAILY_SENTIMENT),
        run=STREAM_CHECKPOINT,
    ),
    "watch-bursts": command(
        discussion_streams.track_bursts,
        comments=stream_source_option(schemas.COMMENTS),
        target=versioned(schemas.BURSTS),
        run=STREAM_CHECKPOINT,
    ),
    "watch-early-comments": command(
        discussion_streams.pair_early_comments,
        threads=stream_source_option(schemas.THREADS),
        comments=stream_source_option(schemas.COMMENTS),
        target=versioned(schemas.EARLY_COMMENTS),
        run=STREAM_CHECKPOINT,
    ),
}
