"""Unsupervised topic modelling to discover discussion themes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    length,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    when,
)

from threadtone.functions.scoring import verdict, zero_if_null
from threadtone.models.features import text_terms
from threadtone.operators.lookup import WordLookup
from threadtone.operators.ordering import top_rows
from threadtone.operators.scoring import score_groups
from threadtone.operators.skew import join_lookup, repartition_for_explode
from threadtone.operators.words import explode_values
from threadtone.scratch import materialize, materialize_with_metrics, release

_LABEL_TERMS = 8
_SMOOTHING = 0.1
# Fixed-point scale for EM responsibilities, so their sums do not depend on the order of addition.
_PARTS = 1000


@dataclass(frozen=True)
class ThemeSettings:
    """Hyperparameters for the theme model.

    A term is included if it appears in at least ``min_threads`` threads and is at least ``min_lift`` times
    as frequent in the discussions as in the background corpus. Terms are hashed into ``slots`` features,
    so the model has ``themes * slots`` parameters regardless of corpus size.
    """

    themes: int = 20
    min_threads: int = 5
    min_lift: float = 5.0
    slots: int = 1 << 16
    iterations: int = 12
    seed: int = 0


def assign_themes(
    texts: DataFrame, background: DataFrame, settings: ThemeSettings = ThemeSettings()
) -> DataFrame:
    """Assign each ``thread_id`` in ``texts`` its most likely ``theme`` and that theme's most representative ``terms``.

    The model is a mixture of multinomials, fitted by full-batch expectation maximisation (EM). Generic and
    opinion words are just as frequent in the ``background`` corpus and are filtered out, so themes reflect
    subject matter rather than sentiment. Threads with no remaining terms are omitted.
    """
    term_counts, total_tokens = _count_thread_terms(texts)
    vocabulary = _select_distinctive_terms(
        term_counts, total_tokens, background, settings
    )
    filtered_counts = materialize(
        join_lookup(term_counts, vocabulary, "term", spread_by="thread_id"),
        "chosen-terms",
    )
    bags, metrics = materialize_with_metrics(
        _build_bags_of_words(filtered_counts, settings.slots),
        "bags",
        threads=count("*"),
    )

    model = (
        np.random.default_rng(settings.seed)
        .normal(size=(settings.themes, settings.slots))
        .astype(np.float32)
    )
    for _ in range(settings.iterations if metrics["threads"] else 0):
        model = _run_em_step(model, bags)

    @arrow_udf("int")
    def predict_theme(batch: pa.Array) -> pa.Array:
        return pa.array(_log_likelihoods(model, batch).argmax(axis=0), pa.int32())

    assignments = materialize(
        bags.select("thread_id", predict_theme("bag").alias("theme")), "themes"
    )
    usage = (
        join_lookup(filtered_counts, assignments, "thread_id", spread_by="term")
        .groupBy("theme", "term", "threads")
        .count()
    )
    relevance_desc = (col("count") ** 2 / col("threads")).desc()
    labels = (
        top_rows(usage, ["theme"], [relevance_desc, "term"], _LABEL_TERMS)
        .groupBy("theme")
        .agg(
            array_join(
                sort_array(collect_list(struct("rank", "term")))["term"], " "
            ).alias("terms")
        )
    )
    return assignments.join(broadcast(labels), "theme").select(
        "thread_id", "theme", "terms"
    )


def aggregate_theme_sentiment(
    themed_threads: DataFrame, comments: DataFrame, weights: WordLookup
) -> DataFrame:
    """Aggregate counts and sentiment per theme. Threads with comments but no theme are grouped under a null theme."""
    scored = themed_threads.join(
        score_groups(comments, weights, ["thread_id"]), "thread_id", "full"
    )
    return scored.groupBy("theme", "terms").agg(
        count("*").alias("threads"),
        zero_if_null(F.sum("texts")).alias("comments"),
        zero_if_null(F.sum("sentiment")).alias("sentiment"),
        (F.sum("sentiment") / F.sum("texts")).alias("mean_sentiment"),
        when(F.sum("known_words") > 0, verdict(F.sum("sentiment"))).alias("result"),
    )


def _term_uses(texts: DataFrame) -> DataFrame:
    return explode_values(texts.withColumn("terms", text_terms()), "terms", "term")


def _count_thread_terms(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the occurrence count (``uses``) of each ``term`` per thread, and the overall total."""
    materialized, metrics = materialize_with_metrics(
        texts.select("thread_id", "text"), "texts", size=F.sum(length("text"))
    )
    # Nearly every token is a distinct grouping key in its task. A token and its separator take at least two characters.
    repartitioned = repartition_for_explode(materialized, (metrics["size"] or 0) // 2)
    per_thread = (
        _term_uses(repartitioned)
        .groupBy("thread_id", "term")
        .agg(count("*").alias("uses"))
    )
    term_counts, metrics = materialize_with_metrics(
        per_thread, "terms", uses=F.sum("uses")
    )
    release(materialized)
    return term_counts, metrics["uses"] or 0


def _select_distinctive_terms(
    term_counts: DataFrame,
    total_tokens: int,
    background: DataFrame,
    settings: ThemeSettings,
) -> DataFrame:
    term_stats = term_counts.groupBy("term").agg(
        count("*").alias("threads"), (F.sum("uses") / total_tokens).alias("share")
    )
    frequent = term_stats.filter(col("threads") >= settings.min_threads)
    background_counts = _term_uses(background).groupBy("term").count()
    expected = col("share") * zero_if_null(
        background_counts.agg(F.sum("count")).scalar()
    )
    distinctive = frequent.join(background_counts, "term", "left").filter(
        expected >= settings.min_lift * zero_if_null("count")
    )
    return distinctive.select("term", "threads")


def _build_bags_of_words(term_counts: DataFrame, num_slots: int) -> DataFrame:
    """Build each thread's ``bag`` of hashed terms. Counts are log-scaled to keep bags small even for huge threads."""
    per_slot = term_counts.groupBy(
        "thread_id", pmod(F.hash("term"), lit(num_slots)).alias("slot")
    )
    log_scaled = per_slot.agg(
        array_repeat("slot", ceil(log2(F.sum("uses") + 1)).cast("int")).alias("repeats")
    )
    return log_scaled.groupBy("thread_id").agg(
        sort_array(flatten(collect_list("repeats"))).alias("bag")
    )


def _log_likelihoods(model: np.ndarray, bags: pa.Array) -> np.ndarray:
    """Return a log-likelihood matrix with one row per theme and one column per bag."""
    slots = bags.flatten().to_numpy()
    bag_indices = pc.list_parent_indices(bags).to_numpy()
    return np.array(
        [
            np.bincount(bag_indices, log_probabilities[slots], len(bags))
            for log_probabilities in model
        ]
    )


def _run_em_step(model: np.ndarray, bags: DataFrame) -> np.ndarray:
    """Run one EM iteration: compute theme responsibilities under ``model``, then re-estimate its log probabilities."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(model.shape)
        for batch in batches:
            scores = _log_likelihoods(model, batch["bag"])
            odds = np.exp(scores - scores.max(axis=0))
            slots, bag_indices = (
                batch["bag"].flatten().to_numpy(),
                pc.list_parent_indices(batch["bag"]).to_numpy(),
            )
            responsibilities = np.rint(_PARTS * odds / odds.sum(axis=0))
            sums += [
                np.bincount(slots, weights[bag_indices], model.shape[1])
                for weights in responsibilities
            ]
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "parts": sums.flat[cells]})

    partial_counts = bags.select("bag").mapInArrow(
        compute_expected_counts, "cell bigint, parts double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("parts")).toArrow()
    counts = np.zeros(model.shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy() / _PARTS
    theme_totals = (
        counts.sum(axis=1, keepdims=True) + _SMOOTHING * counts.any(axis=0).sum()
    )
    return np.log((counts + _SMOOTHING) / theme_totals).astype(np.float32)
