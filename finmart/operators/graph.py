"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.frames import create_empty_df
from finmart.operators.skew import (
    DEFAULT_LIMITS,
    SkewLimits,
    find_hot_keys_from_counts,
    skew_join,
)
from finmart.storage.scratch import Scratch, temporary


def connected_components(
    edges: DataFrame, scratch: Scratch, limits: SkewLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the ``component`` label of each ``node`` connected to another node by an edge (``src``, ``dst``).

    A component's label is one of its node IDs. Each iteration maps every node to the minimum of itself and
    its neighbours, then drops the resulting self-loops. The first iteration orders nodes by value, which
    contracts a star centred on its smallest node in one step. Later iterations order them by a reseeded
    hash, which shrinks any graph, including long chains, by a constant fraction on average. The number of
    iterations is therefore logarithmic, and fully contracted components drop out of later iterations.
    Each iteration's node mapping is stored in ``scratch``.
    """
    contractions = []
    with temporary(edges.sparkSession, "links") as edge_scratch:
        active_edges, edge_count = edge_scratch.store_counted(_deduplicate_edges(edges))
        for seed in count():
            if not edge_count:
                break
            sort_key = (
                f"struct(xxhash64({seed}, neighbour), neighbour)"
                if seed
                else "neighbour"
            )
            neighbour_pairs = "struct(src AS node, dst AS neighbour), struct(dst AS node, src AS neighbour)"
            self_loops = "struct(src AS node, src AS neighbour), struct(dst AS node, dst AS neighbour)"
            node_mapping, node_count = scratch.store_counted(
                active_edges.selectExpr(
                    f"inline(array({neighbour_pairs}, {self_loops}))"
                )
                .groupBy("node")
                .agg(
                    F.expr(f"min_by(neighbour, {sort_key}) AS component"),
                    F.expr("count_if(neighbour <> node) AS count"),
                )
            )
            contractions.append((node_mapping.drop("count"), node_count))
            hot_nodes = find_hot_keys_from_counts(node_mapping, ["node"], limits)
            for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
                active_edges = _relabel(
                    active_edges,
                    endpoint,
                    other_endpoint,
                    node_mapping,
                    node_count,
                    limits,
                    hot_nodes.withColumnRenamed("node", endpoint),
                )
            active_edges, edge_count = edge_scratch.store_counted(
                _deduplicate_edges(active_edges)
            )

    if not contractions:
        return create_empty_df(
            edges.sparkSession,
            dict.fromkeys(("node", "component"), dict(active_edges.dtypes)["src"]),
        )
    labels, label_count = contractions.pop()
    for node_mapping, node_count in reversed(contractions):
        labels = _relabel(
            node_mapping, "component", "node", labels, label_count, limits
        )
        label_count = node_count
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _relabel(
    df: DataFrame,
    column: str,
    spread_by: str,
    labels: DataFrame,
    label_count: int,
    limits: SkewLimits,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined = skew_join(
        df,
        lookup,
        [column],
        "left",
        spread_by=spread_by,
        lookup_rows=label_count,
        hot=hot_keys,
        limits=limits,
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)
