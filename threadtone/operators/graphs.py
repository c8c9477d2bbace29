"""Connected components and PageRank over edge DataFrames."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from threadtone.operators.skew import enable_skew_split
from threadtone.scratch import materialize, materialize_with_metrics, release

# PageRank iterations per query plan. Iterations in the same plan reuse one shuffle or broadcast of the edges.
_ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` id to each ``node`` in the (``source``, ``target``) edges, ignoring self-loops.

    Uses randomized contraction: each pass merges nodes into a nearby node chosen by hash, so the graph shrinks
    by a constant factor whether it is a long chain or one huge star. The id is one of the component's nodes.
    """
    mappings, prev_edges = [], None
    while True:
        canonical = edges.filter("source != target").selectExpr(
            "least(source, target)", "greatest(source, target)"
        )
        edges, metrics = materialize_with_metrics(
            canonical.toDF("source", "target").distinct(), "edges", edges=count("*")
        )
        if prev_edges is not None:
            release(prev_edges)
        prev_edges = edges
        if not metrics["edges"]:
            break
        mapping = materialize(_merge_neighbours(edges, seed=len(mappings)), "merges")
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("source", "new_source"), "source")
        relabelled = relabelled.join(mapping.toDF("target", "new_target"), "target")
        edges = relabelled.selectExpr("new_source AS source", "new_target AS target")

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever hashes lower."""
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    priority = struct(
        xxhash64(lit(seed), "other").alias("rank"), col("other").alias("id")
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(F.min(priority).alias("near"))
    second_hop = enable_skew_split(min_neighbours, "node").toDF("via", "far")
    joined = min_neighbours.join(second_hop, col("near.id") == col("via"))
    return joined.select("node", least("near", "far")["id"].alias("component"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` of each distinct ``node`` from edges with ``source``, ``target`` and a positive ``weight``.

    Ranks start uniform and sum to 1; dangling nodes distribute their rank over all nodes.
    Each iteration thus adds a uniform teleport term and propagates the remaining mass along the edges.
    By linearity, it is enough to propagate one unit of mass per node and sum the steps, scaling
    step ``k`` by the teleport term from ``k`` iterations before the end. No step has to wait for a
    global aggregate or process nodes that receive no mass.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(enable_skew_split(out_weights, "source"), "source").select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
    )
    transitions = materialize(transitions, "shares")

    def with_step(mass: DataFrame, step: int) -> DataFrame:
        return mass.withColumn("step", lit(step))

    mass, metrics = materialize_with_metrics(
        nodes.select("node", lit(1.0).alias("mass")), "walks", nodes=count("*")
    )
    mass_history = [with_step(mass, 0)]
    mass_totals = [float(metrics["nodes"])]
    while len(mass_totals) <= iterations and mass_totals[-1]:
        steps = range(
            len(mass_totals),
            min(len(mass_totals) + _ITERATIONS_PER_PLAN, iterations + 1),
        )
        step_results = []
        for step in steps:
            incoming = mass.join(transitions, "node").groupBy(
                col("target").alias("node")
            )
            # The next join implies this filter. Making it explicit lets both consumers of this step reuse the same plan.
            mass = enable_skew_split(
                incoming.agg(expr("sum(mass * share) AS mass")), "node"
            ).filter("node IS NOT NULL")
            step_results.append(with_step(mass, step))
        step_sums = {
            str(step): expr(f"sum(if(step = {step}, mass, 0))") for step in steps
        }
        materialized, metrics = materialize_with_metrics(
            reduce(DataFrame.unionByName, step_results), "walks", **step_sums
        )
        mass_history.append(materialized)
        mass_totals += [metrics[str(step)] or 0.0 for step in steps]
        mass = materialized.filter(col("step") == steps[-1]).drop("step")

    scale = lit(_compute_teleport_terms(mass_totals, iterations)[::-1])[col("step")]
    return (
        reduce(DataFrame.unionByName, mass_history)
        .groupBy("node")
        .agg(F.sum(col("mass") * scale).alias("rank"))
    )


def _compute_teleport_terms(mass_totals: list[float], iterations: int) -> list[float]:
    """Return the initial per-node rank, then each iteration's teleport term, chosen so that ranks sum to 1.

    ``mass_totals[k]`` is the total mass remaining after ``k`` steps, starting from one unit per node.
    """
    teleport_terms: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            term * total
            for term, total in zip(reversed(teleport_terms), mass_totals[1:])
        )
        teleport_terms.append((1 - propagated_mass) / max(mass_totals[0], 1))
    return teleport_terms
