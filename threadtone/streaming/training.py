"""Streaming jobs that ingest reviews and update the lexicon incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadtone.operators.lexicon import train_lexicon
from threadtone.operators.reviews import (
    to_rejected_lines,
    to_reviews,
    clean_reviews,
    is_malformed,
    parse_review_lines,
)
from threadtone.scratch import cached
from threadtone.sources.versioned import VersionedTable
from threadtone.streaming.runner import StreamRun, add_stored_totals


def load_reviews(
    lines: DataFrame, target: VersionedTable, quarantine: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Append incoming reviews with valid text, and quarantine individual malformed lines."""

    def write_batch(parsed_df: DataFrame, tag: str) -> None:
        quarantine.append(to_rejected_lines(parsed_df.filter(is_malformed())), tag)
        target.append(to_reviews(clean_reviews(parsed_df)), tag)

    return run.start(parse_review_lines(lines), target, write_batch)


def count_words(
    texts: DataFrame, target: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Add word counts from labelled texts to a new or existing lexicon, upserting only the words in each batch."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(train_lexicon(batch_df)) as increments:
            target.upsert(
                add_stored_totals(increments, target, ["pos_count", "neg_count"]), tag
            )

    return run.start(texts, target, write_batch, keep=False)
