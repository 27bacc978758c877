"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.relational.lookup import lookup_join
from pollcrew.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a neighbour with its `component`, identified by a representative node.

    `edges` has two columns, the endpoints of each edge. Every iteration gives each node a random
    priority and merges it into the nearby node with the lowest value. The graph shrinks by a constant
    factor each time, so even a long chain takes only O(log n) iterations.
    """
    edges = stored(edges.toDF("node", "other").where(F.col("node") != F.col("other")))
    # The graph only shrinks, so no later table needs more files than the first.
    mappings = []
    num_partitions = max(len(edges.inputFiles()), 1)
    while not mappings or not edges.isEmpty():
        mappings.append(
            stored(
                _find_merge_targets(edges, seed=len(mappings)).coalesce(num_partitions)
            )
        )
        edges = stored(_contract_edges(edges, mappings[-1]).coalesce(num_partitions))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"]
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the `component` it merges into in this iteration.

    The candidates are the nodes connected to it within one Arrow batch of edges. These always
    include its direct neighbours, and speed up convergence once few edges remain.
    """

    def find_batch_components(batches):
        for batch in batches:
            endpoints, nodes = pd.factorize(pd.concat([batch["node"], batch["other"]]))
            priorities = np.empty(len(nodes), dtype="int64")
            priorities[endpoints] = pd.concat([batch["node_draw"], batch["other_draw"]])
            priority_order = priorities.argsort()
            endpoints = priority_order.argsort()[endpoints].reshape(2, -1)
            parents = np.arange(len(nodes))
            while ((roots := parents[endpoints])[0] != roots[1]).any():
                np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
                while (parents[parents] != parents).any():
                    parents = parents[parents]
            targets = priority_order[parents]
            yield pd.DataFrame(
                {
                    "node": nodes[priority_order],
                    "draw": priorities[targets],
                    "component": nodes[targets],
                }
            )

    node_type = edges.schema["node"].dataType.simpleString()
    return (
        edges.withColumns(
            {
                f"{endpoint}_draw": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in ("node", "other")
            }
        )
        .mapInPandas(
            find_batch_components, f"node {node_type}, draw long, component {node_type}"
        )
        .groupBy("node")
        .agg(F.min_by("component", F.struct("draw", "component")).alias("component"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Replace endpoints with their components, dropping self-loops and duplicate edges."""
    edges = lookup_join(edges, merge_targets.toDF("node", "first"), ["node"])
    edges = lookup_join(edges, merge_targets.toDF("other", "second"), ["other"])
    return (
        edges.where(F.col("first") != F.col("second"))
        .select(
            F.least("first", "second").alias("node"),
            F.greatest("first", "second").alias("other"),
        )
        .distinct()
    )
