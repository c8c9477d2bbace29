"""Tests for query plan properties that affect performance on large and skewed data."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.helpers import (
    get_executed_plan,
    recorded_writes,
    rows,
    session_settings,
    create_weights_df,
)
from threadtone.analytics.uncertainty import compute_sampled_verdicts
from threadtone.operators import search
from threadtone.operators.collection import collect
from threadtone.operators.comments import (
    filter_latest_comments,
    flatten_trees,
    is_usable,
)
from threadtone.operators.jobs import list_jobs, get_active_job_messages
from threadtone.operators.lexicon import train_lexicon
from threadtone.operators.ordering import with_row_number, top_rows
from threadtone.operators.reviews import clean_reviews, parse_review_lines
from threadtone.operators.scoring import score_groups, score_jobs
from threadtone.operators.search import SearchSettings, match_titles, search_threads
from threadtone.operators.skew import join_lookup, repeat_rows, salted_join
from threadtone.queries.catalog import QUERIES
from threadtone.schemas import COMMENTS
from threadtone.session import BROADCAST_SETTING, GROUP_ROWS_SETTING
from threadtone.sources.dataset import Dataset

# Broadcast and skew-splitting thresholds, scaled down to the size of the test data.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    BROADCAST_SETTING: "0",
    GROUP_ROWS_SETTING: "1000",
}
NUM_ROWS = 30_000


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of ``id`` and ``key`` in which a third of the rows share one hot key."""
    with session_settings(spark, SCALED_DOWN_CONF):
        yield spark.range(NUM_ROWS, numPartitions=8).withColumn(
            "key", expr("if(id % 3 = 0, 'hot', string(id DIV 5))")
        )


def get_max_partition_share(df):
    partition_sizes_df = df.groupBy(spark_partition_id()).count()
    return partition_sizes_df.agg(F.max("count") / F.sum("count")).first()[0]


def test_lexicon_training_uses_one_pruned_scan_and_one_shuffle(data):
    plan = get_executed_plan(train_lexicon(data["training_texts"]))
    assert (
        plan.count("FileScan")
        == plan.count("Exchange hashpartitioning")
        == plan.count("regexp_replace")
        == 1
    )
    assert "PushedFilters: [In(label" in plan and "text_id" not in plan


def test_scoring_one_job_pushes_down_guid_filter_and_does_not_shuffle_words(
    spark, data
):
    guid = data["messages"].first().job_guid
    plan = get_executed_plan(
        score_jobs(
            data["messages"].filter(col("job_guid") == guid),
            create_weights_df(spark, good=1),
        )
    )
    assert (
        "EqualTo(job_guid" in plan
        and "ReadSchema: struct<job_guid:string,body:string>" in plan
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["job_guid"]
    assert "Python" not in plan


def test_review_lines_are_parsed_once(data):
    plan = get_executed_plan(
        clean_reviews(parse_review_lines(data["review_lines"])).filter("fault IS NULL")
    )
    assert plan.count("from_json") == 1


def test_reply_trees_are_flattened_in_one_scan_without_shuffle(data):
    plan = get_executed_plan(flatten_trees(data["thread_trees"]))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_counting_comments_does_not_shuffle_bodies(data):
    plan = get_executed_plan(
        filter_latest_comments(data["raw_comments"], is_usable())
        .groupBy("thread_id")
        .count()
    )
    above_scan_stage = plan[: plan.rindex("WindowGroupLimit")]
    assert (
        "Exchange hashpartitioning(comment_id" in above_scan_stage
        and "body" not in above_scan_stage
    )


def test_top_rows_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        get_executed_plan(top_rows(skewed, ["key"], ["id"], 3)),
        re.DOTALL,
    )


def test_row_numbering_distributes_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_share(
            with_row_number(skewed, ["key"], ["id"], "number").filter("number > 0")
        )
        < 0.15
    )


def test_row_numbers_are_correct_after_shuffle_output_loss(spark, skewed):
    numbered_df = with_row_number(skewed, ["key"], ["id"], "number").filter(
        "key = 'hot'"
    )
    numbered_df.collect()
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == [
        (index * 3, "hot", index + 1) for index in range(NUM_ROWS // 3)
    ]


def test_repeat_rows_distributes_copies_across_partitions(skewed):
    assert (
        get_max_partition_share(
            repeat_rows(skewed.groupBy("key").count(), "count", "copy")
        )
        < 0.15
    )


def test_hot_out_of_vocabulary_word_triggers_skew_join(spark, skewed):
    scores_df = score_groups(
        skewed, create_weights_df(spark, good=1), ["id"], text="key"
    )
    assert "skew=true" in get_executed_plan(scores_df)


def test_hot_search_term_triggers_skew_join(skewed):
    threads_df = skewed.selectExpr(
        "string(id) AS thread_id", "'films' AS subreddit", "key AS title"
    )
    assert "skew=true" in get_executed_plan(
        match_titles(skewed.selectExpr("key AS query"), threads_df)
    )


@pytest.mark.parametrize(
    "budget, shuffled_joins",
    [("1000000", 0), ("1000", 1)],
    ids=["searches", "vocabulary"],
)
def test_non_query_terms_are_filtered_before_shuffle(spark, budget, shuffled_joins):
    communities_df = spark.range(200).selectExpr("string(id) AS community")
    threads_df = communities_df.selectExpr(
        "community AS thread_id", "community AS subreddit", "'cat and dog' AS title"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_SETTING: budget}
    ):
        with mock.patch.object(
            search, "materialize", wraps=search.materialize
        ) as materialize_spy:
            assert (
                match_titles(
                    communities_df.withColumn("query", lit("cat")),
                    threads_df,
                    ["community"],
                ).count()
                == 200
            )
        [titles_df] = (
            call.args[0]
            for call in materialize_spy.call_args_list
            if call.args[1] == "titles"
        )
        plan = get_executed_plan(titles_df)
    pre_shuffle_plan = plan[: plan.index("Generate posexplode")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert (
        "BroadcastHashJoin" in pre_shuffle_plan
        and plan.count("SortMergeJoin") == shuffled_joins
    )


def test_rarest_term_selection_uses_one_sort(data):
    with mock.patch.object(
        search, "materialize", wraps=search.materialize
    ) as materialize_spy:
        search_threads(data["jobs"], data["threads"], SearchSettings(1704067200))
    [rarest_terms_df] = (
        call.args[0]
        for call in materialize_spy.call_args_list
        if call.args[1] == "anchors"
    )
    assert get_executed_plan(rarest_terms_df).count("Sort [") == 1


def test_hot_job_triggers_skew_join_in_listing_and_compaction(data, skewed):
    results_df = skewed.selectExpr("key AS jobid", "hash(id) AS results")
    assert "skew=true" in get_executed_plan(list_jobs(data["jobs"], results_df))
    messages_df = skewed.selectExpr("key AS job_guid", "md5(string(id)) AS body")
    jobs_df = data["jobs"].withColumn("guid", col("id").cast("string"))
    assert "skew=true" in get_executed_plan(
        get_active_job_messages(messages_df, jobs_df, data["status_updates"])
    )


@pytest.fixture
def crowded(spark):
    """Yield 9,000 rows, a third sharing one hot ``key``, with Spark's default thresholds but broadcasts disabled."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, {**settings, BROADCAST_SETTING: "0"}):
        yield spark.range(9_000, numPartitions=4).selectExpr(
            "string(id)", "if(id % 3 = 0, 'hot', string(id)) AS key"
        )


def create_jobs_for_topics(topics_df):
    return topics_df.selectExpr(
        "id AS guid", "'films' AS subreddit", "key AS topic", "1 AS min_messages"
    )


def test_search_is_salted_for_query_shared_by_many_jobs(crowded):
    threads_df = crowded.selectExpr(
        "id AS thread_id", "'films' AS subreddit", "key AS title", "0D AS created_utc"
    )
    assert (
        get_max_partition_share(
            search_threads(
                create_jobs_for_topics(crowded), threads_df, SearchSettings(0)
            )
        )
        < 0.15
    )


def test_collection_is_salted_for_thread_with_many_comments_and_jobs(spark, crowded):
    threads_df = crowded.selectExpr(
        "key AS thread_id", "'films' AS subreddit", "key AS title", "0D AS created_utc"
    )
    usable_comment_exprs = ["0 AS depth", "1 AS score", "'u' AS author", "'' AS body"]
    comments_df = crowded.selectExpr(
        "id AS comment_id", "key AS thread_id", *usable_comment_exprs
    )
    comments_df = COMMENTS.empty(spark).unionByName(
        comments_df, allowMissingColumns=True
    )
    assert (
        get_max_partition_share(
            collect(
                create_jobs_for_topics(crowded),
                threads_df,
                comments_df,
                SearchSettings(0),
            ).messages
        )
        < 0.15
    )


def test_salted_join_matches_unsalted_join(spark, cluster_like):
    left_df = spark.range(60).selectExpr(
        "nullif(id % 7 DIV 3, 2) AS key", "id DIV 2 AS a"
    )
    right_df = spark.range(40).selectExpr(
        "if(id < 30, 0, id - 30) AS key", "id % 9 AS b"
    )
    assert rows(salted_join(left_df, right_df, ["key"])) == rows(
        left_df.join(right_df, "key")
    )
    assert rows(
        salted_join(left_df, right_df, ["key"], right_df.groupBy("key").count())
    ) == rows(left_df.join(right_df, "key"))


def test_salted_join_distributes_hot_key_using_precomputed_counts(crowded):
    key_counts_df = crowded.groupBy("key").count()
    assert (
        get_max_partition_share(
            salted_join(
                crowded.selectExpr("key", "id AS asker"),
                crowded,
                ["key"],
                key_counts_df,
            )
        )
        < 0.15
    )


def test_lookup_too_large_to_broadcast_is_salted(spark, skewed):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            skewed,
            skewed.groupBy("key").agg(F.max("id").alias("last")),
            "key",
            spread_by="id",
        )
        assert get_max_partition_share(joined_df) < 0.15
        assert rows(joined_df.filter("key = 'hot'").groupBy("last").count()) == [
            (NUM_ROWS - 3, NUM_ROWS // 3)
        ]


@pytest.mark.parametrize(
    "name", ["collect_messages", "resume_stopped_collection", "run_jobs"]
)
def test_collection_deduplicates_comments_once_and_joins_bodies_once(
    spark, sample_dir, name
):
    with recorded_writes() as plans:
        plans.append(
            QUERIES[name](spark, sample_dir)
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
    assert sum(plan.count("WindowGroupLimit [comment_id") for plan in plans) == 1
    assert (
        sum(
            "body" in plan and bool(re.search(r"Join Inner, \(+thread_id", plan))
            for plan in plans
        )
        == 1
    )


def test_message_sampling_uses_one_scan(spark, data):
    plan = get_executed_plan(
        compute_sampled_verdicts(data["messages"], create_weights_df(spark, good=1))
    )
    assert plan.count("ReadSchema: struct<job_guid") == 1
