"""Detection of jobs that share comments and whose verdicts are therefore not independent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from threadtone.operators.graphs import connected_components
from threadtone.operators.skew import enable_skew_split
from threadtone.scratch import materialize


def find_job_components(messages: DataFrame) -> DataFrame:
    """Return each job's connected component in the graph of jobs linked by shared comments.

    Each comment links its jobs only to the one with the lowest guid, so the work is linear in the message count.
    """
    comment_jobs = _get_comment_job_pairs(messages)
    targets = comment_jobs.groupBy("permalink").agg(
        F.min("job_guid").alias("target"), count("*").alias("jobs")
    )
    edges = comment_jobs.join(
        enable_skew_split(targets.filter("jobs > 1"), "permalink"), "permalink"
    )
    components = connected_components(edges.selectExpr("job_guid AS source", "target"))

    jobs = (
        messages.selectExpr("job_guid AS node")
        .distinct()
        .join(components, "node", "left")
    )
    members = materialize(
        jobs.selectExpr("node AS job_guid", "coalesce(component, node) AS component"),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("job_guid").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(enable_skew_split(groups, "component"), "component").drop(
        "component"
    )


def compute_job_overlaps(messages: DataFrame, jobs_per_tile: int = 1_000) -> DataFrame:
    """Return every pair of jobs that share comments, with the shared count and Jaccard similarity.

    Comments with identical job sets are pre-aggregated, so the self-join emits a pair once per
    distinct job set rather than once per comment. Large sets are split into tiles to spread the
    join across tasks. The output can still be quadratic in the number of jobs; use
    :func:`find_job_components` for a linear-size summary.
    """
    comment_jobs = _get_comment_job_pairs(messages)
    job_sizes = comment_jobs.groupBy("job_guid").agg(count("*").alias("comments"))
    num_tiles = ceil(col("jobs") / jobs_per_tile)
    members = comment_jobs.join(_get_distinct_job_sets(comment_jobs), "permalink").join(
        enable_skew_split(job_sizes, "job_guid"), "job_guid"
    )
    members = materialize(
        members.withColumn("tile", pmod(xxhash64("job_guid"), num_tiles)), "members"
    )
    replicated = members.withColumn(
        "other_tile", explode(sequence(lit(0), num_tiles - 1))
    )

    left = replicated.selectExpr(
        "permalink",
        "tile AS tile_a",
        "other_tile AS tile_b",
        "job_guid AS job_a",
        "comments AS comments_a",
        "shared",
    )
    right = replicated.selectExpr(
        "permalink",
        "other_tile AS tile_a",
        "tile AS tile_b",
        "job_guid AS job_b",
        "comments AS comments_b",
    )
    joined = left.join(right, ["permalink", "tile_a", "tile_b"]).filter("job_a < job_b")
    pairs = joined.groupBy("job_a", "job_b", "comments_a", "comments_b").agg(
        F.sum("shared").alias("shared")
    )
    return pairs.selectExpr(
        "job_a",
        "job_b",
        "shared",
        "comments_a",
        "comments_b",
        "shared / (comments_a + comments_b - shared) AS jaccard",
    )


def _get_comment_job_pairs(messages: DataFrame) -> DataFrame:
    return (
        messages.select("permalink", "job_guid")
        .filter("permalink IS NOT NULL AND job_guid IS NOT NULL")
        .distinct()
    )


def _get_distinct_job_sets(comment_jobs: DataFrame) -> DataFrame:
    """For each set of two or more jobs, count the comments shared by exactly that set and pick one ``permalink``."""
    # Two independent 64-bit fingerprints identify a set without collecting its members.
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "job_guid")) for seed in (0, 1)))
    comments = comment_jobs.groupBy("permalink").agg(
        count("*").alias("jobs"), fingerprint.alias("fingerprint")
    )
    job_sets = comments.filter("jobs > 1").groupBy("jobs", "fingerprint")
    return job_sets.agg(
        F.min("permalink").alias("permalink"), count("*").alias("shared")
    ).drop("fingerprint")
