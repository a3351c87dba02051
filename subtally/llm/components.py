"""Connected components for clustering linked documents or vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.operators.graphs import connected_components
from subtally.operators.joins import look_up
from subtally.storage.scratch import materialize

# Each task labels its edges locally in batches of about 4 MB before distributed graph contraction.
EDGES_PER_TASK = 250_000


def label_components(num_nodes: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``num_nodes`` - 1 with the smallest node in its component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[one] != labels[other]).any():
        one = labels[one[unmerged]]
        other = labels[other[unmerged]]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def _build_star_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    nodes, node_indices = np.unique(
        np.concatenate(edge_arrays).ravel(), return_inverse=True
    )
    labels = label_components(len(nodes), node_indices[0::2], node_indices[1::2])
    return pa.record_batch({"one": nodes, "other": nodes[labels]})


def _reduce_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the smallest node in its component within the buffered edges."""
    edge_arrays, num_buffered = [], 0
    for batch in batches:
        edge_arrays.append(
            np.column_stack([column.to_numpy() for column in batch.columns])
        )
        if (num_buffered := num_buffered + batch.num_rows) >= EDGES_PER_TASK:
            yield _build_star_edges(edge_arrays)
            edge_arrays, num_buffered = [], 0
    if num_buffered:
        yield _build_star_edges(edge_arrays)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in edges ``(one, other)`` to a ``component``, an arbitrary member's id."""
    distinct_edges = edges.select("one", "other").distinct()
    return connected_components(
        distinct_edges.mapInArrow(_reduce_to_stars, "one long, other long")
    )


def find_min_id_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``component_id``, the smallest node id in its component."""
    components = find_connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled = look_up(
        components, materialize(min_ids, "component-names"), ["component"]
    )
    return materialize(labelled.select("node", "component_id"), "named-components")
