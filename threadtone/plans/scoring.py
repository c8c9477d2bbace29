"""Score stored messages and write the job verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtone.operators.lexicon import build_weight_lookup
from threadtone.operators.scoring import score_jobs
from threadtone.schemas import JOB_RESULTS
from threadtone.scratch import materialize
from threadtone.sources.tables import Table


def score_all(messages: DataFrame, lexicon: DataFrame, results: Table) -> DataFrame:
    """Append a verdict for every job with a lexicon match, preserving existing results, and return the scores."""
    scores = materialize(score_jobs(messages, build_weight_lookup(lexicon)), "scores")
    results.append(JOB_RESULTS.conform(scores))
    return scores


def score_one(
    guid: str, messages: DataFrame, lexicon: DataFrame, results: Table
) -> DataFrame:
    """Score only the messages whose job GUID exactly matches ``guid``, append the verdict and return the score."""
    return score_all(messages.filter(col("job_guid") == guid), lexicon, results)
