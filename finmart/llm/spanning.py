"""Map-side reduction of graph edges to a spanning forest, which preserves connectivity and shrinks the shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from finmart.llm.arrays import batch_by_size

EDGE_BATCH_SIZE = 1 << 20


def spanning_stars(
    links: Iterator[pa.RecordBatch], at_once: int = EDGE_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of ``at_once`` edges (``src``, ``dst``) to star graphs rooted at each component's smallest node.

    Connected components are preserved, but a dense component of n nodes shrinks to n - 1 edges and paths are flattened.
    """
    for batches in batch_by_size(links, at_once):
        endpoints = [
            batch[column].to_numpy() for column in ("src", "dst") for batch in batches
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = nodes[
            _find_roots(node_indices.reshape(2, len(node_indices) // 2), len(nodes))
        ]
        is_leaf = roots != nodes
        yield pa.record_batch({"src": roots[is_leaf], "dst": nodes[is_leaf]})


def _find_roots(links: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorized union-find with path compression."""
    parent = np.arange(n_nodes)
    while links.size:
        np.minimum.at(parent, links.max(axis=0), links.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        links = parent[links]
        links = links[:, links[0] != links[1]]
    return parent
