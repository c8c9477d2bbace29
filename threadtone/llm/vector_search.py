"""Exact top-k search by inner product, for any number of queries and vectors.

Vectors are hash-partitioned by id into bounded shards, each with a ball tree, and queries into blocks.
A task searches one shard for one block. Shards are processed in rounds of growing size, and each query's
k-th result becomes its threshold for the next round. That prunes later trees from the root down, so
they return only the few rows that beat the threshold. Nothing is broadcast or collected.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from threadtone.llm.ball_tree import NO_ID, NO_SCORE, BallTree, TreeSearch, build_tree
from threadtone.operators.ordering import top_rows
from threadtone.scratch import materialize, materialize_with_metrics

_ROUND_GROWTH_FACTOR = 16
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class ShardingConfig:
    """Target row counts per shard, tree leaf and query block. They do not affect the result."""

    shard_rows: int = 16_384
    leaf_rows: int = 256
    block_rows: int = 4096


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to floor(scale * x). Values that are non-finite or overflow a bigint become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: ShardingConfig = ShardingConfig(),
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer id and an array of integers. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id, vector or component are dropped. Ids are deduplicated,
    keeping the smallest vector. Short vectors are zero-padded, and scores saturate at the 64-bit
    limits. Other columns are ignored; if either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vector_shards, num_shards = _assign_partitions(
        vectors, id_col, vector_col, "shard", config.shard_rows
    )
    query_blocks, num_blocks = _assign_partitions(
        queries, id_col, vector_col, "block", config.block_rows
    )
    tree_schema = ", ".join(
        ["shard bigint", *(f"{name} binary" for name in BallTree._fields)]
    )
    trees = vector_shards.groupBy("shard").applyInArrow(
        lambda shard: _build_serialized_tree(shard, config.leaf_rows), tree_schema
    )
    trees = materialize(trees, "ball-trees")

    top_k = vectors.sparkSession.createDataFrame(
        [], f"{_MATCHES_SCHEMA}, rank int"
    ).limit(0)
    start, end = 0, 1
    while start < num_shards:
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score", "vec_id"
        )
        round_queries = query_blocks.join(thresholds, "id", "left").withColumn(
            "shard", _explode_range(start, end)
        )
        round_trees = trees.filter(col("shard").between(start, end - 1)).withColumn(
            "block", _explode_range(0, num_blocks)
        )
        cogrouped = round_trees.groupBy("shard", "block").cogroup(
            round_queries.groupBy("shard", "block")
        )
        matches = cogrouped.applyInArrow(
            lambda tree, block: _search_shard(tree, block, k), _MATCHES_SCHEMA
        )
        ranked = top_rows(
            matches.unionByName(top_k.drop("rank")),
            ["query_id"],
            [desc("score"), "vec_id"],
            k,
        )
        top_k = materialize(ranked, "neighbours")
        start = end
        end = min(end * _ROUND_GROWTH_FACTOR, num_shards)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _assign_partitions(
    df: DataFrame, id_col: str, vector_col: str, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows as ``id``, ``vector`` and ``partition_col``, and the partition count."""
    typed = df.select(
        col(id_col).cast("bigint").alias("id"),
        col(vector_col).cast("array<bigint>").alias("vector"),
    )
    valid = typed.filter(
        "id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )
    deduplicated = valid.groupBy("id").agg(F.min("vector").alias("vector"))
    materialized, metrics = materialize_with_metrics(
        deduplicated, "vectors", rows=count("*")
    )
    num_partitions = max(ceil(metrics["rows"] / partition_rows), 1)
    return (
        materialized.withColumn(
            partition_col, pmod(xxhash64("id"), lit(num_partitions))
        ),
        num_partitions,
    )


def _explode_range(start: int, end: int) -> Column:
    return explode(sequence(lit(start).cast("bigint"), lit(end - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_serialized_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    tree = build_tree(shard["id"].to_numpy(), _to_matrix(shard["vector"]), leaf_rows)
    return pa.table(
        {
            "shard": shard["shard"][:1],
            **{name: [arr.tobytes()] for name, arr in tree._asdict().items()},
        }
    )


def _deserialize_tree(serialized_tree: pa.Table) -> BallTree:
    dtypes = dict.fromkeys(BallTree._fields, np.int64) | {
        "centres": np.float64,
        "radii": np.float64,
    }
    flat = BallTree(
        **{
            name: np.frombuffer(serialized_tree[name][0].as_py(), dtype)
            for name, dtype in dtypes.items()
        }
    )
    dim = len(flat.vectors) // len(flat.ids)
    vectors = flat.vectors.reshape(len(flat.ids), dim)
    centres = flat.centres.reshape(len(flat.radii), dim)
    return flat._replace(vectors=vectors, centres=centres)


def _search_shard(serialized_tree: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not (len(serialized_tree) and len(block)):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    query_ids = block["id"].to_numpy()
    thresholds = np.array(
        [
            block["score"].fill_null(NO_SCORE).to_numpy(),
            block["vec_id"].fill_null(NO_ID).to_numpy(),
        ]
    )
    search = TreeSearch(
        _deserialize_tree(serialized_tree),
        query_ids,
        _to_matrix(block["vector"]),
        k,
        thresholds,
    )
    is_new = (search.scores != thresholds[0, :, None]) | (
        search.ids != thresholds[1, :, None]
    )
    matched_query_ids = np.repeat(query_ids, is_new.sum(axis=1))
    return pa.table(
        {
            "query_id": matched_query_ids,
            "vec_id": search.ids[is_new],
            "score": search.scores[is_new],
        }
    )
