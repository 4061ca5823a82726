"""Weighted PageRank implemented with iterative joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from moodwire.operators.joins import union_all
from moodwire.workspace import cached, checkpoint

# Teleportation goes through a virtual node, so each iteration is a single join and sum with no
# global aggregation. The node's self-loop keeps the random walk from oscillating.
TELEPORT_NODE = ""
TELEPORT_SELF_LOOP_PROBABILITY = 0.3

STEPS_PER_CHECKPOINT = 5
MAX_CHECKPOINTS = 100


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Return each ``node`` with its ``rank``, normalised so that ranks sum to 1.

    ``nodes`` holds distinct non-empty names, and ``edges`` has ``source``, ``target`` and a
    positive ``weight``. Iteration stops once no rank's relative change between checkpoints
    exceeds ``tolerance``. The edges are partitioned once; only ranks are shuffled.
    """
    nodes = checkpoint(nodes)
    n_nodes = max(nodes.count(), 1)
    mass = nodes.withColumn("mass", lit(1 / n_nodes))
    transitions = checkpoint(
        _build_transitions(nodes, n_nodes, edges, damping)
    ).repartition("node")
    with cached(transitions):
        transitions.count()
        for _ in range(MAX_CHECKPOINTS):
            previous_mass = mass.withColumnRenamed("mass", "before")
            for _ in range(STEPS_PER_CHECKPOINT):
                mass = _propagate_mass(transitions, mass)
            mass = checkpoint(mass)
            exceeds_tolerance = F.abs(col("mass") - col("before")) > tolerance * col(
                "mass"
            )
            if mass.join(previous_mass, "node").filter(exceeds_tolerance).isEmpty():
                node_mass = mass.filter(col("node") != TELEPORT_NODE)
                total_mass = node_mass.agg(F.sum("mass")).first()[0]
                return node_mass.select(
                    "node", (col("mass") / total_mass).alias("rank")
                )
    raise RuntimeError("PageRank did not converge")


def _propagate_mass(transitions: DataFrame, mass: DataFrame) -> DataFrame:
    contributions = transitions.join(mass.hint("shuffle_hash"), "node")
    incoming_mass = F.sum(col("mass") * col("chance"))
    return contributions.groupBy(col("target").alias("node")).agg(
        incoming_mass.alias("mass")
    )


def _build_transitions(
    nodes: DataFrame, n_nodes: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``node`` to each ``target``."""
    edges = edges.withColumnRenamed("source", "node")
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    teleport_node = lit(TELEPORT_NODE)
    teleport_prob = when(col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    edge_prob = damping * col("weight") / col("outgoing")
    transition_dfs = [
        edges.join(out_weights, "node").select("node", "target", edge_prob),
        nodes.join(out_weights, "node", "left").select(
            "node", teleport_node, teleport_prob
        ),
        nodes.select(
            teleport_node, "node", lit((1 - TELEPORT_SELF_LOOP_PROBABILITY) / n_nodes)
        ),
        nodes.sparkSession.range(1).select(
            teleport_node, teleport_node, lit(TELEPORT_SELF_LOOP_PROBABILITY)
        ),
    ]
    return union_all(df.toDF("node", "target", "chance") for df in transition_dfs)
