"""Connected components of a general (non-spatial) graph, using repeated local contraction.

Each node is mapped to the node with the smallest hash among itself and its neighbors, and the edges
are relabeled accordingly. This shrinks the graph by a constant factor in expectation, regardless
of its topology (Łącki, Mirrokni and Włodarczyk, 2018). To avoid skew, a node's edges are only ever
aggregated or salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallygrid.llm.staging import stored, stored_step
from tallygrid.plans.joins import Lookup


@stored_step
def connected_components(links: DataFrame, depth: int = 0) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component``, a representative node's id.

    ``links`` has the long columns ``node`` and ``other``, and is scanned several times.
    """
    endpoints = links.select(
        explode(array("node", "other")).alias("end"), "node", "other"
    )
    node_hash, other_hash = (
        xxhash64(lit(depth), col_name) for col_name in ("node", "other")
    )
    min_hash_node = when(node_hash < other_hash, col("node")).otherwise(col("other"))
    leader = min_by(min_hash_node, least(node_hash, other_hash)).alias("leader")
    leader_lookup = Lookup(endpoints.groupBy("end").agg(leader), ["end"])

    source_relabeled = leader_lookup.join(
        links.select(col("node").alias("end"), "other")
    )
    relabeled = leader_lookup.join(
        source_relabeled.select(col("other").alias("end"), col("leader").alias("first"))
    )
    canonical_edges = relabeled.select(
        least("first", "leader"), greatest("first", "leader")
    )
    contracted_edges = stored(
        canonical_edges.toDF("node", "other").filter("node != other").distinct()
    )
    if not contracted_edges.count():
        return leader_lookup.table.toDF("node", "component")
    leader_components = connected_components(contracted_edges, depth + 1)
    component_lookup = Lookup(leader_components.toDF("leader", "merged"), ["leader"])
    return component_lookup.join(leader_lookup.table, "left").select(
        col("end").alias("node"), coalesce("merged", "leader").alias("component")
    )
