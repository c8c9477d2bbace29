"""Join tokenized texts to a word lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    struct,
    when,
    xxhash64,
)

from threadtone.functions.scoring import wide_sum
from threadtone.functions.text import STOP_WORDS
from threadtone.operators.words import explode_tokens_outer
from threadtone.scratch import materialize_with_metrics
from threadtone.session import get_broadcast_bytes


class WordLookup:
    """A lookup table of ``word``, ``frequency`` and numeric value columns, prepared for joining to texts.

    The table is materialized and its size estimated. If it fits the broadcast budget, lookups need
    no shuffle. Otherwise only the most frequent words are broadcast. These cover nearly all tokens,
    so only the few rare words go through a shuffle join with the rest of the table.
    """

    def __init__(self, table: DataFrame, stop_words: Sequence[str] = STOP_WORDS):
        self._stop_words = stop_words
        self._values = [
            name for name in table.columns if name not in ("word", "frequency")
        ]
        # A broadcast stores each word twice (as the key and in the row), plus the fixed-width fields.
        row_bytes = 2 * octet_length("word") + 8 * len(self._values) + 64
        budget_bytes = get_broadcast_bytes(table.sparkSession)

        self.table, metrics = materialize_with_metrics(
            table, "words", size=F.sum(row_bytes)
        )
        self._common, self._rare = self.table, None
        if (metrics["size"] or 0) > budget_bytes:
            is_common = _build_hot_word_filter(self.table, row_bytes, budget_bytes)
            self._common, self._rare = self.table.filter(is_common), self.table.filter(
                ~is_common
            )

    def totals(
        self, texts: DataFrame, by: Sequence[str], wide: bool = False
    ) -> DataFrame:
        """Sum the value columns over all word occurrences in each group's ``tokens``.

        A sum is null if the group has no known word. ``texts``, ``words`` and ``known_words`` count
        the group's rows, word occurrences and occurrences found in the table. Integer sums that
        overflow 64 bits raise an error unless ``wide`` is set, which computes them as decimals.
        """
        joined = explode_tokens_outer(texts, by, self._stop_words).join(
            broadcast(self._common), "word", "left"
        )
        aggregates = [
            count_if("opens_text").alias("texts"),
            count("word").alias("words"),
            count("frequency").alias("known_words"),
            *((wide_sum if wide else F.sum)(name).alias(name) for name in self._values),
        ]
        if self._rare is None:
            return joined.groupBy(*by).agg(*aggregates)
        unmatched_word = when(col("frequency").isNull(), col("word")).alias("_missed")
        return self._add_rare_words(
            joined.groupBy(*by, unmatched_word).agg(*aggregates), by
        )

    def known(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``word`` is in the lookup table, with the value columns added."""
        table = broadcast(self.table) if self._rare is None else self.table
        return df.join(table, "word").drop("frequency")

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``word`` is not in the lookup table."""
        unmatched = df.join(broadcast(self._common), "word", "left_anti")
        return (
            unmatched
            if self._rare is None
            else unmatched.join(self._rare, "word", "left_anti")
        )

    def _add_rare_words(
        self, partial_totals: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Add rare words to partial totals, which have one row for a group's common words and one per ``_missed``."""
        # Salt the common-word rows to avoid skew. Words never contain a space, so this key matches nothing.
        salted_key = concat(lit(" "), xxhash64(lit(0), *by).cast("string"))
        values = (
            col(name).cast(partial_totals.schema[name].dataType).alias(name)
            for name in self._values
        )
        rare_words = self._rare.select("word", struct(*values).alias("_rare"))
        joined = partial_totals.withColumn(
            "word", coalesce("_missed", salted_key)
        ).join(rare_words, "word", "left")
        return joined.groupBy(*by).agg(
            F.sum("texts").alias("texts"),
            F.sum("words").alias("words"),
            expr("sum(if(_rare IS NULL, known_words, words)) AS known_words"),
            *(
                expr(f"sum(coalesce({name}, _rare.{name} * words)) AS {name}")
                for name in self._values
            ),
        )


def _build_hot_word_filter(
    table: DataFrame, row_bytes: Column, budget_bytes: int
) -> Column:
    """Build a predicate that selects the most frequent words that fit within ``budget_bytes``."""
    frequency_bucket = floor(log2(greatest("frequency", lit(1))))
    # Safe to collect: one row per power of two, so at most 64 rows.
    bucket_sizes = sorted(
        table.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    for bucket, size in bucket_sizes:
        budget_bytes -= size
        if budget_bytes < 0:
            return frequency_bucket > bucket
    return lit(True)
