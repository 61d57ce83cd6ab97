"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm.batches import map_batches
from textsieve.operators.relational import lookup_join
from textsieve.runtime import materialize

# A contracted graph with this many edges fits in a few megabytes and is solved in a single task.
SMALL_GRAPH_EDGES = 100_000


def find_component_roots(
    n_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node index in each node's component, using vectorised union-find."""
    root = np.arange(n_nodes)
    for a, b in edge_batches:
        while (roots_differ := root[a] != root[b]).any():
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, compressed := root[root]):
                root = compressed
    return root


def connected_components(
    input_edges_df: DataFrame, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Label each ``node`` of the edges ``a``, ``b`` with a ``component``, ignoring self-loops.

    The label is one of the component's nodes. Each iteration merges every node into the neighbour
    (or itself) with the smallest hash. This leaves a constant fraction of the nodes for any graph
    shape, so even a chain takes O(log n) iterations. Neighbourhoods are aggregated, never
    collected, and each iteration is checkpointed. Contraction stops once at most
    ``small_graph_edges`` edges remain. The joins are skew-safe: the edges of a hub and the nodes
    of a giant component are never joined in a single task.
    """
    edges_df = materialize(input_edges_df.select("a", "b").filter("a != b"))
    mappings = []
    while not mappings or edges_df.count() > small_graph_edges:
        endpoints_df = edges_df.selectExpr("explode(array(a, b)) AS node", "a", "b")
        neighbours_df = endpoints_df.selectExpr("node", "explode(array(a, b)) AS near")
        representative = F.min_by(
            "near", F.xxhash64("near", F.lit(len(mappings)))
        ).alias("component")
        mappings.append(
            mapping_df := materialize(neighbours_df.groupBy("node").agg(representative))
        )
        partly_mapped_df = lookup_join(
            edges_df, mapping_df.toDF("a", "new_a"), ["a"], "b"
        )
        edges_df = materialize(
            lookup_join(partly_mapped_df, mapping_df.toDF("b", "new_b"), ["b"], "a")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
    labels_df = map_batches(
        edges_df.coalesce(1), _label_small_graph, "node long, component long"
    )
    for mapping_df in reversed(mappings):
        final_labels_df = materialize(labels_df.toDF("component", "final"))
        labels_df = lookup_join(
            mapping_df, final_labels_df, ["component"], "node", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels_df


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
    if edges := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(edges), return_inverse=True)
        yield nodes, nodes[
            find_component_roots(len(nodes), [node_indices.reshape(2, -1)])
        ]
