"""Traverse parent links to any depth, handling missing parents and cycles.

Both operators use pointer jumping. Every node holds a pointer (``ahead``) to a distant ancestor, and
each pass follows several pointers in a row, which multiplies that distance. The number of passes
is logarithmic in the depth, and each pass processes a fixed number of rows per node: neither whole
trees nor the transitive closure are ever built. Nodes that remain active are written to a separate
partition and released after the next pass, so only rows needed for the result stay on disk.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    when,
)

from threadtone.operators.skew import enable_skew_split
from threadtone.scratch import materialize, materialize_with_metrics, release_partition

# Each pass multiplies the pointer distance by this factor. Must be at least 3 to distinguish cycles from long chains.
_HOPS_PER_PASS = 4


def find_roots(links: DataFrame) -> DataFrame:
    """Find the ``root`` of each unique ``node`` by following its ``parent`` links.

    ``outcome`` is ``rooted`` if the root has no parent and ``orphan`` if its parent is missing from the
    input. A chain that leads into a cycle has the outcome ``loop`` and a null root.
    """
    links = materialize(links.select("node", "parent"), "links")
    active = links.filter("parent IS NOT NULL").selectExpr(
        "node", "node AS last", "parent AS ahead"
    )
    state, finished = links, []
    while True:
        prev_state = state
        next_state = _jump_pointers(active).withColumn(
            "goes_on", (col("hops") == _HOPS_PER_PASS - 1).cast("int")
        )
        state, metrics = materialize_with_metrics(
            next_state,
            "walks",
            by="goes_on",
            stopped_late=count_if(col("hops") == _HOPS_PER_PASS - 2),
        )
        release_partition(prev_state, 1)
        finished.append(state.filter("goes_on = 0").drop("hops", "goes_on"))
        active = state.filter("goes_on = 1").drop("hops", "goes_on")
        # A chain has nodes at every distance from its root, so if none finished on the last hop, only cycles remain.
        if not metrics["stopped_late"]:
            break

    # A node finishes when it reaches one that finished in an earlier pass, so resolve it through that node's pointer.
    resolved = reduce(
        lambda acc, earlier: _advance_one_hop(acc, earlier)
        .drop("moved")
        .unionByName(earlier),
        reversed(finished),
    )
    roots = links.filter("parent IS NULL")
    descendants = resolved.join(
        roots.selectExpr("node AS top"), col("ahead") == col("top"), "left"
    ).selectExpr(
        "node",
        "coalesce(top, last) AS root",
        "if(top IS NULL, 'orphan', 'rooted') AS outcome",
    )
    cyclic = active.selectExpr("node", "NULL AS root", "'loop' AS outcome")
    return descendants.unionByName(
        roots.selectExpr("node", "node AS root", "'rooted' AS outcome")
    ).unionByName(cyclic)


def aggregate_descendants(nodes: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Sum the integer ``value_columns`` over the descendants of each unique ``node``.

    A node's descendants are the other nodes that reach it through ``parent`` links. Each is counted once,
    so the descendants of a node on a cycle are all other nodes on or leading into that cycle.
    """
    nodes = materialize(nodes.select("node", "parent", *value_columns), "nodes")
    is_active = col("ahead").isNotNull().cast("int")
    state = nodes.selectExpr(
        "node", "parent AS ahead", "node AS lowest", *value_columns
    ).withColumn("goes_on", is_active)
    on_cycle = col("farthest") == _HOPS_PER_PASS - 1
    # Only nodes on a cycle have descendants at arbitrarily large distances.
    unfinished = (col("farthest") == _HOPS_PER_PASS - 2) | (on_cycle & col("lowered"))

    partial_sums = []
    while True:
        partial_sums.append(state.filter("goes_on = 0"))
        prev_state = state
        next_state = _propagate_sums_to_ancestors(
            state.filter("goes_on = 1"), value_columns
        ).withColumn("goes_on", is_active)
        state, metrics = materialize_with_metrics(
            next_state,
            "subtrees",
            by="goes_on",
            unfinished=count_if(unfinished),
            on_loops=count_if(on_cycle),
        )
        release_partition(prev_state, 1)
        if not metrics["unfinished"]:
            break
    partial_sums.append(state.filter(~on_cycle))
    if metrics["on_loops"]:
        members = (
            state.filter(col("loop").isNotNull())
            .select("node", "loop")
            .join(nodes, "node")
        )
        cycle_totals = members.groupBy("loop").agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )
        partial_sums.append(
            state.filter(on_cycle)
            .select("node", "loop")
            .join(enable_skew_split(cycle_totals, "loop"), "loop")
        )

    # Subtract each node's own values from its sums, and drop missing parents, which have accumulated sums too.
    corrections = nodes.select(
        "node",
        lit(True).alias("present"),
        *((-col(name)).alias(name) for name in value_columns),
    )
    combined = reduce(
        DataFrame.union,
        (df.select("node", lit(False), *value_columns) for df in partial_sums),
        corrections,
    )
    totals = combined.groupBy("node").agg(
        bool_or("present").alias("present"),
        *(F.sum(name).alias(name) for name in value_columns),
    )
    return totals.filter("present").drop("present")


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pass of pointer jumping; ``hops`` counts the pointers that each node followed."""
    paths = pointers.withColumn("hops", lit(0))
    for _ in range(_HOPS_PER_PASS - 1):
        paths = _advance_one_hop(paths, pointers).selectExpr(
            "node", "last", "ahead", "hops + int(moved) AS hops"
        )
    return paths


def _advance_one_hop(paths: DataFrame, pointers: DataFrame) -> DataFrame:
    """Extend each path by one hop if its ``ahead`` node has a pointer; ``last`` is the child of ``ahead`` on the path."""
    next_pointers = pointers.selectExpr(
        "node AS ahead", "last AS next_last", "ahead AS next_ahead"
    )
    updates = {
        "last": coalesce("next_last", "last"),
        "ahead": coalesce("next_ahead", "ahead"),
        "moved": col("next_ahead").isNotNull(),
    }
    return (
        paths.join(next_pointers, "ahead", "left")
        .withColumns(updates)
        .drop("next_last", "next_ahead")
    )


def _propagate_sums_to_ancestors(
    state: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Run one pass of pointer jumping, adding each node's sums to the ancestors that it visits.

    A node's sums cover itself and all descendants closer than its pointer distance.
    ``lowest`` is the minimum node id spanned by the pointer, which eventually identifies the cycle (``loop``)
    that the node leads into. ``farthest`` is the maximum hop count at which any node visited this one.
    """
    paths = state.withColumnsRenamed({"ahead": "stop_1", "lowest": "lowest_0"})
    for hop in range(1, _HOPS_PER_PASS):
        pointers = state.selectExpr(
            "node AS target", f"ahead AS stop_{hop + 1}", f"lowest AS lowest_{hop}"
        )
        # Paths that have passed their root use their own node id as the join key to avoid null-key skew.
        join_condition = expr(
            f"coalesce(stop_{hop}, node) = target AND stop_{hop} IS NOT NULL"
        )
        paths = paths.join(pointers, join_condition, "left").drop("target")

    min_node = least(*(f"lowest_{hop}" for hop in range(_HOPS_PER_PASS)))
    state_columns = {
        "ahead": col(f"stop_{_HOPS_PER_PASS}"),
        "lowest": min_node,
        "lowered": min_node != col("lowest_0"),
        "loop": col(f"lowest_{_HOPS_PER_PASS - 1}"),
    }
    path_nodes = array("node", *(f"stop_{hop}" for hop in range(1, _HOPS_PER_PASS)))
    visits = paths.select("*", posexplode(path_nodes).alias("hop", "stop")).filter(
        col("stop").isNotNull()
    )
    return visits.groupBy(col("stop").alias("node")).agg(
        *(
            F.max(when(col("hop") == 0, value)).alias(name)
            for name, value in state_columns.items()
        ),
        F.max("hop").alias("farthest"),
        *(F.sum(name).alias(name) for name in value_columns),
    )
