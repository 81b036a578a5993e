"""Connected components using randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the lowest hash. This removes a constant fraction of
the nodes, so even a path graph needs only a logarithmic number of iterations, each on a smaller graph.
"""

import itertools

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.runtime.scratch import materialize

# At or below this edge count, single-task union-find is faster than another contraction iteration.
UNION_FIND_MAX_EDGES = 100_000


def group_linked_nodes(
    links: DataFrame, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Group nodes that share a link, directly or transitively. `links` has columns `node` and `link`.

    Returns `node` and `label` for every node linked to another; the label is one of the component's nodes.
    Nulls are ignored. Each node is connected to its link's minimum node instead of to all the link's nodes.
    """
    links = links.where("node IS NOT NULL AND link IS NOT NULL")
    hubs = links.groupBy("link").agg(*named_columns(hub="min(node)"))
    edges = join_lookups(links, Lookup(hubs, ["link"]), spread_by="node")
    return connected_components(
        edges.selectExpr("node AS a", "hub AS b"), union_find_max_edges
    )


def connected_components(
    edges: DataFrame, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return `node` and its component `label` for every endpoint of the edges (`a`, `b`), ignoring self-loops."""
    edges = _normalize_edges(edges)
    node_mappings = []
    for seed in itertools.count():
        node_mappings.append(_merge_targets(edges, seed))
        edges = _normalize_edges(_relabel(edges, node_mappings[-1]))
        if edges.count() <= union_find_max_edges:
            break

    labels = _label_with_union_find(edges)
    for mapping in reversed(node_mappings):
        lookup = Lookup(materialize(labels, "labels").toDF("label", "final"), ["label"])
        labels = join_lookups(mapping, lookup, spread_by="node").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return materialize(labels, "labels")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct(), "edges")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    min_endpoint_expr = f"least(struct(xxhash64({seed}, a), a AS node), struct(xxhash64({seed}, b), b AS node))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_expr} AS lower_end"
    )
    return materialize(
        endpoints.groupBy("node").agg(*named_columns(label="min(lower_end).node")),
        "merges",
    )


def _relabel(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    lookups = [
        Lookup(mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint])
        for endpoint in ("a", "b")
    ]
    return join_lookups(edges, *lookups, spread_by="a, b").selectExpr(
        "new_a AS a", "new_b AS b"
    )


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches):
        import pyarrow as pa

        parent = {}

        def find(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find(a)] = find(b)
        if nodes := list(parent):
            yield pa.record_batch(
                {
                    "node": pa.array(nodes, node_type),
                    "label": pa.array(map(find, nodes), node_type),
                }
            )

    node_type = dict(edges.dtypes)["a"]
    return edges.coalesce(1).mapInArrow(
        union_find, f"node {node_type}, label {node_type}"
    )
