"""Connected components by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).

In each pass, every node selects the first member of its neighbourhood in a pseudo-random order as its representative,
and the graph is contracted to those representatives. It shrinks by a constant factor per pass regardless of topology,
so a long chain needs only a logarithmic number of passes, and high-degree nodes are reduced by aggregation. The first
pass orders by node id instead, so a star of any size centred on its smallest node is contracted in a single pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.skew import salted_join
from tillhouse.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each node in the edge list `(one, other)` with its `component`, the id of a representative node.

    Self-loops are ignored. The result reads from `scratch`.
    """
    mappings = []
    edges = scratch.keep(_normalize_edges(edges))
    while not edges.isEmpty():
        representatives = scratch.keep(
            _select_representatives(edges, pass_no=len(mappings))
        )
        mappings.append(representatives)
        contracted = edges
        for endpoint in ("one", "other"):
            joined = salted_join(
                contracted,
                representatives.toDF(endpoint, "leader"),
                endpoint,
                probe=edges,
            )
            contracted = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = scratch.keep(_normalize_edges(contracted))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for representatives in reversed(mappings):
        resolved = salted_join(
            representatives, labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.selectExpr("node", "coalesce(final, component) as component")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("one != other").selectExpr(
        "least(one, other) as one", "greatest(one, other) as other"
    )
    return ordered.distinct()


def _select_representatives(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the node with the lowest sort key among itself and its neighbours."""

    def sort_key(node_col: str) -> str:
        return f"xxhash64({node_col}, {pass_no})" if pass_no else node_col

    candidates = edges.selectExpr(
        "explode(array(one, other)) as node",
        f"if({sort_key('one')} < {sort_key('other')}, one, other) as offer",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, {sort_key('offer')}) as component")
    )
