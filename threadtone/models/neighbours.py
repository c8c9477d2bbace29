"""Word similarity for topic query expansion and for finding lexicon candidates.

A word's vector encodes which words co-occur with it more often than by chance. Vectors, candidates and
ranks are all DataFrames, so the vocabulary can be arbitrarily large.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    desc,
    get,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    signum,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from threadtone.models.features import text_terms
from threadtone.operators.ordering import top_rows
from threadtone.operators.skew import join_lookup, repartition_for_explode
from threadtone.scratch import materialize, materialize_with_metrics
from threadtone.session import get_task_rows, temporary_setting

# Subtracted from every co-occurrence count, since most pairs that occur only once are noise.
_DISCOUNT = 0.9
_NO_FLOOR = -2.0
# Each bucket is a multi-megabyte row, so use smaller input partitions and Arrow batches than usual.
_TASK_BYTES = 32 * 1024 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
# Assumed cost of a bucket file when sizing input partitions, regardless of how well it compresses.
_BUCKET_BYTES = 4 * 1024 * 1024
# Approximate maximum number of word vectors built per task.
_TASK_WORDS = 4096
# Each task streams about this many buckets against its own, so the pruning thresholds have time to rise.
_PASSING_BUCKETS = 64
# Gathering one pair of vectors costs about as much as this many cells of a matrix product.
_GATHER_COST = 100
_BUCKETS = "bucket bigint, words array<string>, matrix binary"
_CANDIDATES = "word string, neighbour string, similarity double"


def train_word_vectors(
    texts: DataFrame,
    size: int = 512,
    min_count: int = 10,
    window_size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Build a unit ``vector`` for each ``word`` with at least ``min_count`` occurrences in ``text``.

    Context words are those up to ``window_size`` positions away. Each is weighted by its positive pointwise
    mutual information (PPMI) and the square root of its count, then hashed to one of ``size`` dimensions
    with a random sign. Words without any positive-PMI context are omitted.
    """
    spark = texts.sparkSession
    sentences = materialize(texts.select(text_terms().alias("terms")), "sentences")
    marginals, metrics = materialize_with_metrics(
        _compute_marginal_counts(sentences, min_count, window_size),
        "margins",
        total=F.sum("margin"),
        words=count_if("common"),
    )
    total = metrics["total"] or 0
    pairs = _count_cooccurrences(
        repartition_for_explode(sentences, total // 2), window_size
    )
    for side, other in (("first", "second"), ("second", "first")):
        pairs = join_lookup(
            pairs,
            marginals.toDF(side, f"of_{side}", f"{side}_common"),
            side,
            spread_by=other,
        )
    # Emit each pair in both directions. A word paired with itself yields one row with twice the count.
    symmetric_pairs = pairs.selectExpr(
        "if(first = second, 2, 1) * double(count) AS together",
        """stack(2, first, second, of_first, of_second, first_common,
                    second, first, of_second, of_first, second_common AND first != second)
           AS (word, context, of_word, of_context, wanted)""",
    )

    discounted_count = col("together") - _DISCOUNT
    pmi = log(discounted_count * total / col("of_word") / col("of_context"))
    context_hash = xxhash64(lit(seed), "context")
    # Integer-valued weights sum identically in any order, so the vectors do not depend on the partitioning.
    weight = ceil(1000 * pmi * sqrt(discounted_count)) * signum(context_hash)
    ppmi_pairs = symmetric_pairs.where(col("wanted") & (pmi > 0))
    entries = ppmi_pairs.select(
        "word",
        pmod(context_hash, lit(size)).cast("int").alias("slot"),
        weight.alias("weight"),
    )

    def build_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            table = pa.Table.from_batches(buffered)
            words = table["word"].combine_chunks().dictionary_encode()
            count = len(words.dictionary)
            cells = words.indices.to_numpy() * size + table["slot"].to_numpy()
            matrix = _l2_normalize(
                np.bincount(cells, table["weight"].to_numpy(), count * size).reshape(
                    count, size
                )
            )
            vectors = pa.ListArray.from_arrays(
                np.arange(count + 1) * size, matrix.astype(np.float32).ravel()
            )
            yield pa.record_batch({"word": words.dictionary, "vector": vectors})

    num_partitions = max(
        math.ceil(total / get_task_rows(spark)),
        math.ceil(metrics["words"] / _TASK_WORDS),
        1,
    )
    word_vectors = entries.repartition(num_partitions, "word").mapInArrow(
        build_vectors, "word string, vector array<float>"
    )
    return materialize(word_vectors, "vectors")


def find_nearest_words(
    vectors: DataFrame, limit: int = 10, bucket_words: int = 1024
) -> DataFrame:
    """Return each word's ``limit`` nearest neighbours by cosine similarity of the mean-centred vectors.

    The search is exact, and ties are broken lexicographically. Words are hashed into buckets of about
    ``bucket_words``, and each pair of buckets is compared in one matrix product. Compute cost is quadratic
    in the vocabulary size, but a task holds only a few buckets and emits only each word's top candidates.
    The product is computed in float32, and pairs that it cannot prune are rescored in float64.
    """
    spark = vectors.sparkSession
    num_buckets = max(math.ceil(vectors.count() / bucket_words), 1)
    component_means = (
        vectors.select(posexplode("vector")).groupBy("pos").agg(avg("col"))
    )
    centroid = np.array(
        [mean for _, mean in sorted(component_means.collect())], np.float32
    )

    def pack_bucket(key: tuple, bucket: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(bucket["vector"]).astype(np.float32).tobytes()
        return pd.DataFrame(
            {"bucket": key, "words": [bucket["word"].tolist()], "matrix": [matrix]}
        )

    def unpack_bucket(content: pa.StructScalar) -> _VectorBucket:
        matrix = np.frombuffer(content["matrix"].as_buffer(), np.float32).reshape(
            -1, len(centroid)
        )
        # Copy the words, since a slice would keep its whole batch in memory.
        return _VectorBucket(
            pa.array(content["words"].as_py(), pa.string()),
            _l2_normalize(matrix.astype(float) - centroid),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_pairs = (
            dict(zip(batch.column_names, row))
            for batch in batches
            for row in zip(*batch.columns)
        )
        top_k_by_bucket, bucket_cache = {}, {}
        for pair in bucket_pairs:
            query_id = pair["bucket"].as_py()
            other_id = pair["other_bucket"].as_py()
            if query_id not in top_k_by_bucket:
                top_k_by_bucket[query_id] = _TopKNeighbours(
                    unpack_bucket(pair["content"]), limit
                )
            if other_id not in bucket_cache:
                bucket_cache = {other_id: unpack_bucket(pair["other_content"])}
            top_k_by_bucket[query_id].meet(
                bucket_cache[other_id], itself=query_id == other_id
            )
        for top_k in top_k_by_bucket.values():
            yield top_k.candidates()

    bucketed = vectors.withColumn(
        "bucket", pmod(xxhash64("word"), lit(num_buckets))
    ).repartition(num_buckets, "bucket")
    packed_buckets = materialize(
        bucketed.groupBy("bucket").applyInPandas(pack_bucket, _BUCKETS), "buckets"
    )
    candidates = _build_bucket_pairs(packed_buckets, num_buckets).mapInArrow(
        search_partition, _CANDIDATES
    )
    ranked = top_rows(candidates, ["word"], [desc("similarity"), "neighbour"], limit)
    with (
        temporary_setting(spark, "spark.sql.files.maxPartitionBytes", _TASK_BYTES),
        temporary_setting(spark, "spark.sql.files.openCostInBytes", _BUCKET_BYTES),
        temporary_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
        ),
    ):
        return materialize(
            ranked.select("word", "rank", "neighbour", "similarity"), "neighbours"
        )


def _compute_marginal_counts(
    sentences: DataFrame, min_count: int, window_size: int
) -> DataFrame:
    """Return each ``word`` with its marginal co-occurrence count (``margin``) and whether it meets ``min_count`` (``common``)."""
    tokens = sentences.withColumn("last", F.size("terms") - 1).select(
        "last", posexplode("terms").alias("at", "word")
    )
    context_size = least("at", lit(window_size)) + least(
        col("last") - col("at"), lit(window_size)
    )
    return tokens.groupBy("word").agg(
        F.sum(context_size).alias("margin"), (F.count("*") >= min_count).alias("common")
    )


def _count_cooccurrences(sentences: DataFrame, window_size: int) -> DataFrame:
    """Count unordered term pairs at most ``window_size`` positions apart, with ``first`` <= ``second``."""
    tokens = sentences.select("terms", posexplode("terms").alias("at", "term"))
    contexts = tokens.select(
        "term",
        *(
            get("terms", col("at") + i).alias(f"_{i}")
            for i in range(1, window_size + 1)
        ),
    )
    pairs = contexts.select(
        "term", stack(lit(window_size), *contexts.columns[1:]).alias("near")
    ).where("near IS NOT NULL")
    return pairs.groupBy(
        least("term", "near").alias("first"), greatest("term", "near").alias("second")
    ).count()


def _build_bucket_pairs(packed_buckets: DataFrame, num_buckets: int) -> DataFrame:
    """Cross join every ``bucket`` with every ``other_bucket``, in consecutive runs of the same ``other_bucket``.

    Within a task, each side's content is included only in the first pair that needs it.
    """
    # The low 33 bits of this id are the row index within the partition.
    is_first_row = (monotonically_increasing_id() % (1 << 33) == 0).alias("opens")
    columns = ["bucket", struct("words", "matrix").alias("content"), is_first_row]
    queries = packed_buckets.select(columns)
    others = packed_buckets.coalesce(math.ceil(num_buckets / _PASSING_BUCKETS)).select(
        columns
    )
    # Tasks read both sides from the materialized table, which avoids reshuffling or broadcasting the vectors.
    bucket_pairs = others.toDF(
        *(f"other_{name}" for name in queries.columns)
    ).crossJoin(queries.hint("shuffle_replicate_nl"))
    return bucket_pairs.select(
        "bucket",
        "other_bucket",
        when(col("other_opens"), col("content")).alias("content"),
        when(col("opens"), col("other_content")).alias("other_content"),
    )


class _VectorBucket:
    """Words and their unit vectors in float64 (``exact``) and float32 (``rough``)."""

    def __init__(self, words: pa.Array, directions: np.ndarray):
        self.words = words
        self.exact = directions
        self.rough = directions.astype(np.float32)


class _TopKNeighbours:
    """Running top-k neighbours for each word in a bucket. A word's k-th best similarity is its pruning threshold."""

    def __init__(self, query_bucket: _VectorBucket, limit: int):
        self._own, self._limit = query_bucket, limit
        self._floors = np.full(len(query_bucket.words), _NO_FLOOR)
        self._best: pa.RecordBatch | None = None

    def meet(self, other: _VectorBucket, itself: bool) -> None:
        rows, columns = self._contenders(other, itself)
        if len(rows) * _GATHER_COST > len(self._own.words) * len(other.words):
            cosines = (self._own.exact @ other.exact.T)[rows, columns]
        else:
            cosines = np.vecdot(self._own.exact[rows], other.exact[columns])
        scored = pa.record_batch(
            {
                "row": rows,
                "neighbour": other.words.take(columns),
                "similarity": cosines.round(9),
            }
        )
        merged = (
            scored if self._best is None else pa.concat_batches([self._best, scored])
        )
        merged = merged.sort_by(
            [
                ("row", "ascending"),
                ("similarity", "descending"),
                ("neighbour", "ascending"),
            ]
        )
        rows = merged["row"].to_numpy()
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
        self._floors[rows[ranks == self._limit]] = merged["similarity"].to_numpy()[
            ranks == self._limit
        ]
        self._best = merged.filter(ranks <= self._limit)

    def candidates(self) -> pa.RecordBatch:
        return self._best.set_column(0, "word", self._own.words.take(self._best["row"]))

    def _contenders(
        self, other: _VectorBucket, itself: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of pairs that could enter the top k, allowing for worst-case float32 rounding error."""
        approx = self._own.rough @ other.rough.T
        thresholds = self._floors
        max_error = (other.rough.shape[1] + 2) * np.finfo(np.float32).eps
        if itself:
            np.fill_diagonal(approx, -np.inf)
        if thresholds.min() == _NO_FLOOR and len(other.words) >= self._limit:
            thresholds = np.maximum(
                thresholds,
                np.partition(approx, -self._limit)[:, -self._limit] - max_error,
            )
        return np.divmod(
            np.flatnonzero(
                approx >= (thresholds - max_error).astype(np.float32)[:, None]
            ),
            len(other.words),
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(float).tiny
    )
