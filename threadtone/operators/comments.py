"""Filter, deduplicate, flatten and rank comments."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    desc_nulls_last,
    flatten,
    inline,
    lit,
    lower,
    row_number,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from threadtone.functions.times import from_epoch_seconds
from threadtone.operators.ordering import with_row_number, top_rows
from threadtone.schemas import COMMENT_CONTENT, MESSAGE_CONTENT

# Number of reply tree levels to collect; top-level comments have depth 0.
MAX_COLLECTION_LEVELS = 4

# Placeholder body of a comment removed by moderators. Comments deleted by their author are still included.
REMOVED_BODY = "[removed]"


def normalized_community() -> Column:
    """Return the community of a comment or message, lower-cased because casing varies between dumps."""
    return lower("subreddit_name_prefixed")


def is_usable() -> Column:
    """Return a predicate for comments that have a positive score, an author and a body, and were not removed."""
    return (
        (col("score") > 0) & col("author").isNotNull() & (col("body") != REMOVED_BODY)
    )


def is_collectable(max_levels: int = MAX_COLLECTION_LEVELS) -> Column:
    """Return a predicate for usable comments with a depth less than ``max_levels``."""
    return is_usable() & (col("depth") < max_levels)


def filter_outcome(max_levels: int = MAX_COLLECTION_LEVELS) -> Column:
    """Return ``kept`` for a collectable comment, otherwise the first matching rejection reason."""
    return (
        when(col("depth").isNull(), "no_depth")
        .when(col("depth") >= max_levels, "too_deep")
        .when(
            col("score").isNull() | col("author").isNull() | col("body").isNull(),
            "missing_field",
        )
        .when(col("score") <= 0, "low_score")
        .when(col("body") == REMOVED_BODY, "removed")
        .otherwise("kept")
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate to the latest fetch of each comment. Each task drops its own older fetches before the shuffle."""
    latest_first = Window.partitionBy("comment_id").orderBy(desc("retrieved_utc"))
    return (
        fetches.withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_latest_comments(fetches: DataFrame, condition: Column) -> DataFrame:
    """Return the comments whose latest fetch satisfies ``condition``."""
    # Evaluate the condition before the shuffle, so bodies can be pruned unless the caller reads them.
    return (
        get_latest_fetches(fetches.withColumn("_passes", condition))
        .filter("_passes")
        .drop("_passes")
    )


def build_discussion_texts(comments: DataFrame, threads: DataFrame) -> DataFrame:
    """Union distinct thread titles with comment bodies as (``thread_id``, ``text``) rows."""
    titles = threads.selectExpr("thread_id", "title AS text").distinct()
    return titles.unionByName(comments.selectExpr("thread_id", "body AS text"))


def to_messages(comments: DataFrame, *leading_columns: str) -> DataFrame:
    """Project comments to the message schema, preceded by ``leading_columns``. The author is not stored."""
    return comments.withColumn(
        "created", from_epoch_seconds(col("created_utc"))
    ).select(*leading_columns, *MESSAGE_CONTENT)


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union the collectable comments of all batches as messages, keeping duplicates; ``origin`` is the batch name."""
    tagged = (
        batch.filter(is_collectable()).withColumn("origin", lit(name))
        for name, batch in batches.items()
    )
    return reduce(
        DataFrame.unionByName,
        (to_messages(batch, "origin", "thread_id", "comment_id") for batch in tagged),
    )


def rank_comments(comments: DataFrame, limit: int | None = None) -> DataFrame:
    """Add each comment's ``rank`` within its thread by descending score, keeping only the top ``limit`` if set."""
    order = [desc_nulls_last("score"), "comment_id"]
    if limit is None:
        return with_row_number(comments, ["thread_id"], order, "rank")
    return top_rows(comments, ["thread_id"], order, limit)


def flatten_trees(
    trees: DataFrame, max_levels: int = MAX_COLLECTION_LEVELS
) -> DataFrame:
    """Flatten the top ``max_levels`` levels of nested reply trees to one row per usable comment, in a single scan.

    Replies are traversed even if their parent comment is not usable.
    """
    if max_levels < 1:
        raise ValueError("levels must be at least 1")
    flattened = _visit(
        col("comments"),
        trees.schema["comments"].dataType,
        lit(None).cast("string"),
        0,
        max_levels,
    )
    return trees.select("thread_id", inline(flattened)).filter(is_usable())


def _visit(
    siblings: Column,
    array_type: ArrayType,
    parent_id: Column,
    depth: int,
    max_levels: int,
) -> Column:
    """Recursively flatten ``siblings`` and their replies into one array, down to the level limit."""
    should_recurse = (
        depth + 1 < max_levels and "replies" in array_type.elementType.names
    )

    def flatten_subtree(comment: Column) -> Column:
        current = array(
            struct(
                comment["comment_id"].alias("comment_id"),
                parent_id.alias("parent_id"),
                lit(depth).alias("depth"),
                *(comment[name].alias(name) for name in COMMENT_CONTENT),
            )
        )
        if not should_recurse:
            return current
        replies = comment["replies"]
        descendants = _visit(
            replies,
            array_type.elementType["replies"].dataType,
            comment["comment_id"],
            depth + 1,
            max_levels,
        )
        return when(replies.isNull(), current).otherwise(concat(current, descendants))

    return flatten(transform(siblings, flatten_subtree))
