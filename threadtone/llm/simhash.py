"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Two fingerprints within
the Hamming radius match on all but ``radius`` of any set of disjoint bands, so it is enough to compare
within buckets that match on some bands. Oversized buckets are split into tiles across tasks. Tasks use
bit-sliced comparisons and emit a spanning forest rather than all pairs. Every step preserves connectivity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from threadtone.llm.batches import (
    make_batch_udf,
    sizes_to_bounds,
    flatten_bytes,
    concat_ranges,
    segment_sums,
)
from threadtone.llm.bit_slices import BITS, cluster_fingerprints
from threadtone.llm.columns import to_valid_text
from threadtone.llm.words import split_words
from threadtone.operators.graphs import connected_components
from threadtone.operators.skew import join_lookup, unique_column_name
from threadtone.scratch import materialize, materialize_with_metrics

_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash parameters. Texts are near-duplicates if their fingerprints differ in at most ``radius`` bits.

    ``tile_rows`` only affects performance: a tile compares at most about twice that many fingerprints pairwise.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_rows: int = 4096


def fingerprint(
    text: Column | str, shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Return the 64-bit SimHash as a bigint: the bits set in the XXH64 of over half of the text's shingles.

    A to Z are lower-cased, and words are split on ASCII whitespace. Repeated shingles count each time,
    and a tied bit is 0. A short text is a single shingle; a null or blank text gives 0.
    """
    return make_batch_udf(
        "bigint", lambda: lambda texts: _compute_fingerprints(texts, shingle_words)
    )(to_valid_text(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts form a group like any other. Duplicate rows are all returned, and a group
    whose ids are all null has a null id. Other columns are ignored, and empty input gives an
    empty result.
    """
    fingerprints = docs.select(
        col(id_col).alias("member"),
        fingerprint(text_col, config.shingle_words).alias("fingerprint"),
    )
    grouped = _with_group_representative(fingerprints, config)
    return grouped.select(
        col("member").alias("doc_id"), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest id, nulls last.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    row_key = struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("digest"),
    )
    fingerprints = docs.select(
        row_key.alias("member"),
        fingerprint(text_col, config.shingle_words).alias("fingerprint"),
    )
    member_counts = (
        _with_group_representative(fingerprints, config)
        .groupBy("member", col("member") == col("first"))
        .count()
    )

    key_col = unique_column_name(docs, "member")
    keep_col = unique_column_name(docs, "stays")
    duplicates = (
        member_counts.toDF(key_col, keep_col, "rows")
        .filter(~col(keep_col) | (col("rows") > 1))
        .drop("rows")
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates, "duplicates", repeated=count_if(keep_col)
    )
    flagged = join_lookup(
        docs.withColumn(key_col, row_key),
        duplicates,
        key_col,
        spread_by=id_col,
        how="left",
    )
    deduplicated = flagged.filter(isnull(keep_col))
    if metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter(col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_col)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, bounds = split_words(pc.ascii_lower(texts))
    data, offsets = flatten_bytes(words)
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(bounds[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, np.repeat(bounds[1:], shingle_counts))
    buffer = data.tobytes()
    spans = zip(offsets[starts].data, (offsets[ends] - 1).data, strict=True)
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans),
        np.uint64,
        len(starts),
    )

    # Count bits i and i + 32 in one pass, using the two halves of a uint64 as separate counters.
    shingle_bounds = sizes_to_bounds(shingle_counts)
    result = np.zeros((len(texts), 2), "<u4")
    for bit in range(BITS // 2):
        bit_counts = (
            segment_sums(hashes >> bit & (1 << 32 | 1), shingle_bounds, np.uint64)
            .view("<u4")
            .reshape(-1, 2)
        )
        result[bit_counts > shingle_counts[:, None] // 2] |= 1 << bit
    return pa.array(result.view("<i8").ravel())


def _with_group_representative(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Add ``first``, the smallest ``member`` of each row's group."""
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("member").alias("first"), count("*").alias("copies")
    )
    distinct, metrics = materialize_with_metrics(
        distinct, "distinct-fingerprints", rows=count("*")
    )
    components = connected_components(
        _build_edges(distinct.select("fingerprint"), metrics["rows"], config)
    )

    duplicates = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = duplicates.filter("copies > 1 OR component IS NOT NULL")
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint")),
        "shared-fingerprints",
    )
    representatives = duplicates.groupBy("component").agg(F.min("first").alias("first"))
    labels = join_lookup(
        duplicates.select("fingerprint", "component"),
        representatives,
        "component",
        spread_by="fingerprint",
    )
    labelled = join_lookup(
        fingerprints,
        labels.drop("component"),
        "fingerprint",
        spread_by="member",
        how="left",
    )
    return labelled.withColumn("first", coalesce("first", "member"))


def build_bucket_masks(num_fingerprints: int, config: SimHashConfig) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one.

    More bands give more, but wider, masks. Uses the fewest bands that fit an average bucket in one tile.
    """
    for num_bands in range(config.radius + 1, BITS + 1):
        band_bounds = [BITS * band // num_bands for band in range(num_bands + 1)]
        bands = [(1 << end) - (1 << start) for start, end in pairwise(band_bounds)]
        masks = [
            sum(subset) for subset in combinations(bands, num_bands - config.radius)
        ]
        if (
            num_fingerprints >> min(mask.bit_count() for mask in masks)
            < config.tile_rows
        ):
            return np.array(masks, np.uint64).view(np.int64).tolist()
    raise ValueError(f"A radius of {config.radius} bits is too wide to search.")


def _build_edges(
    distinct: DataFrame, num_fingerprints: int, config: SimHashConfig
) -> DataFrame:
    """Build ``source``-``target`` edges with the same connectivity as all near-duplicate fingerprint pairs."""
    masks = lit(build_bucket_masks(num_fingerprints, config)).cast("array<bigint>")
    bucketed = distinct.withColumn("mask", explode(masks))
    bucketed = bucketed.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    oversized = (
        bucketed.groupBy("bucket")
        .agg(ceil(count("*") / config.tile_rows).alias("parts"))
        .filter("parts > 1")
    )
    bucketed = join_lookup(
        bucketed, oversized, "bucket", spread_by="fingerprint", how="left"
    )

    # A tile holds two parts of an oversized bucket, or the whole of any other bucket.
    tiled = bucketed.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS part",
        "explode_outer(sequence(1, parts - 1)) AS step",
    ).withColumn("other", expr("(part + step) % parts"))
    tiled = tiled.selectExpr(
        "xxhash64(bucket, least(part, other), greatest(part, other)) AS tile",
        "fingerprint",
    )
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    radius = config.radius
    return sorted_tiles.mapInArrow(
        lambda batches: _link_tiles(batches, radius), "source bigint, target bigint"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for tiles, fingerprints in _rebatch_by_tile(batches):
        roots = cluster_fingerprints(
            fingerprints.view(np.uint64),
            np.searchsorted(tiles, tiles, side="right"),
            radius,
        )
        has_edge = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {"source": fingerprints[has_edge], "target": fingerprints[roots[has_edge]]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches of tiles and fingerprints so that no tile is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer
