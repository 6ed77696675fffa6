"""A Hamming-distance self-join of 64-bit fingerprints that traverses node pairs in a binary trie.

Each node represents a prefix. A pair of nodes at the same depth tracks the Hamming distance between their prefixes
and is pruned, along with its descendants, once that exceeds the maximum distance. The upper levels are traversed
with joins, a few bits at a time. Once both subtrees of a pair are small, a single task finishes the traversal bit
by bit. Skewed branches are therefore split as deeply as needed, and no local traversal holds more than two small
subtrees.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.frames import union_by_name
from finmart.storage.scratch import Scratch

BITS = 64
SUBTREE_SIZE = 32_768

_BITS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 65_536


def trie_self_join(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    subtree_size: int = SUBTREE_SIZE,
    combine: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Return each pair (``src``, ``dst``) of distinct ``fingerprint`` values within ``max_distance`` bits once.

    ``subtree_size`` is the maximum number of fingerprints per subtree in a task. It does not affect the result.
    ``combine`` is a map-side combiner that reduces pairs as they are found, for callers that do not need them all.
    """
    members = fingerprints.select("fingerprint")
    pairs = None
    subtree_pair_dfs = []
    for depth in range(_BITS_PER_JOIN, BITS + 1, _BITS_PER_JOIN):
        members = members.select(
            "fingerprint",
            F.shiftrightunsigned("fingerprint", BITS - depth).alias("node"),
        )
        nodes = scratch.store(
            members.groupBy("node")
            .agg((F.count("*") <= subtree_size).alias("small"))
            .withColumn("parent", F.shiftrightunsigned("node", _BITS_PER_JOIN))
        )
        if pairs is None:
            pairs = nodes.selectExpr(
                "parent AS a", "parent AS b", "0 AS errors"
            ).distinct()
        pairs = scratch.store(_child_pairs(pairs, nodes, max_distance))
        subtree_pair_dfs.append(
            _with_subtrees(pairs.filter("small"), members, nodes).withColumn(
                "depth", F.lit(depth)
            )
        )
        pairs = pairs.filter("NOT small")
        if pairs.isEmpty():
            break
        frontier = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
        members = scratch.store(
            members.join(scratch.store(frontier), "node", "left_semi")
        )

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, prefix_distance, depth in zip(*batch.columns):
                subtrees = (
                    np.sort(side.values.to_numpy().view(np.uint64))
                    for side in (left, right)
                )
                for src, dst in walk_subtrees(
                    *subtrees, depth.as_py(), prefix_distance.as_py(), max_distance
                ):
                    yield pa.record_batch(
                        {"src": src.view(np.int64), "dst": dst.view(np.int64)}
                    )

    return union_by_name(subtree_pair_dfs).mapInArrow(
        lambda it: combine(find_matches(it)), "src long, dst long"
    )


def _child_pairs(pairs: DataFrame, children: DataFrame, max_distance: int) -> DataFrame:
    """Expand node pairs to child pairs, pruning those beyond ``max_distance`` and symmetric duplicates."""
    pairs = pairs.select("a", "b", "errors")
    for side in "ab":
        side_children = children.selectExpr(
            f"parent AS {side}", f"node AS child_{side}", f"small AS small_{side}"
        )
        pairs = pairs.join(side_children, side)
    distance_expr = (
        f"errors + bit_count((child_a ^ child_b) & {(1 << _BITS_PER_JOIN) - 1})"
    )
    return pairs.filter(
        f"{distance_expr} <= {max_distance} AND (a <> b OR child_a <= child_b)"
    ).selectExpr(
        "child_a AS a",
        "child_b AS b",
        f"{distance_expr} AS errors",
        "small_a AND small_b AS small",
    )


def _with_subtrees(pairs: DataFrame, members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each pair of small nodes to the fingerprints in its two subtrees."""
    small_node_members = members.join(nodes.filter("small"), "node", "left_semi")
    subtrees = small_node_members.groupBy("node").agg(
        F.collect_list("fingerprint").alias("subtree")
    )
    for side in "ab":
        pairs = pairs.join(
            subtrees.selectExpr(f"node AS {side}", f"subtree AS subtree_{side}").hint(
                "merge"
            ),
            side,
        )
    return pairs.select("subtree_a", "subtree_b", "errors")


def walk_subtrees(
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
    prefix_distance: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint pairs within ``max_distance`` bits from two subtrees rooted at ``depth``.

    ``prefix_distance`` is the Hamming distance between the roots' prefixes. Each subtree is a sorted fingerprint
    array, so every descendant node is an index range. A node pair is stored as a five-element column: two ranges
    and the accumulated distance. Pairs of single-fingerprint nodes are compared directly.
    """
    is_self_pair = left[0] == right[0]
    left_ones = _bit_prefix_sums(left)
    right_ones = _bit_prefix_sums(right)
    stack = [
        (
            depth,
            np.array(
                [[0], [len(left)], [0], [len(right)], [prefix_distance]], np.int32
            ),
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        src = left[pairs[0][is_leaf_pair]]
        dst = right[pairs[2][is_leaf_pair]]
        is_match = (src != dst) & (np.bitwise_count(src ^ dst) <= max_distance)
        if is_match.any():
            yield src[is_match], dst[is_match]
        if is_leaf_pair.all():
            continue
        a_low, a_high, b_low, b_high, distance = pairs.compress(~is_leaf_pair, axis=1)
        a_split = a_high - (left_ones[depth][a_high] - left_ones[depth][a_low])
        b_split = b_high - (right_ones[depth][b_high] - right_ones[depth][b_low])
        children = np.block(
            [
                [a_low, a_split, a_low, a_split],
                [a_split, a_high, a_split, a_high],
                [b_low, b_split, b_split, b_low],
                [b_split, b_high, b_high, b_split],
                [distance, distance, distance + 1, distance + 1],
            ]
        )
        is_candidate = (
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[4] <= max_distance)
        )
        if is_self_pair:
            is_candidate &= children[0] <= children[2]
        children = children.compress(is_candidate, axis=1)
        starts = range(0, children.shape[1], _PAIR_BATCH_SIZE)
        stack.extend(
            (depth + 1, children[:, start : start + _PAIR_BATCH_SIZE])
            for start in starts
        )


def _bit_prefix_sums(fingerprints: np.ndarray) -> np.ndarray:
    """Return prefix sums where ``[b, i]`` counts the first ``i`` fingerprints with bit ``b`` set (MSB first)."""
    bits = np.unpackbits(fingerprints.astype(">u8").view(np.uint8)).reshape(-1, BITS).T
    counts = np.zeros((BITS, len(fingerprints) + 1), np.int32)
    np.cumsum(bits, axis=1, dtype=np.int32, out=counts[:, 1:])
    return counts
