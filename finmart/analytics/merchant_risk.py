"""Score merchant risk by propagating fraud labels over the bipartite card-merchant graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.frames import cached
from finmart.operators.skew import (
    DEFAULT_LIMITS,
    SALT,
    SALT_COUNT,
    SkewLimits,
    build_salt_array,
    find_hot_keys,
    assign_salt,
    skew_join,
)
from finmart.storage.scratch import Scratch, temporary

ITERATIONS = 10
# Weight of a card's own fraud flag in its score. The remainder comes from its merchants.
OWN_WEIGHT = 0.5

_CARD = ("card_number", "card_salts")
_MERCHANT = ("merchant_name", "merchant_salts")
_CHECKPOINT_INTERVAL = 2


def propagate_risk(
    staged: DataFrame,
    scratch: Scratch,
    iterations: int = ITERATIONS,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each merchant's card count and a ``risk_score`` between 0 and 1, materialized in ``scratch``.

    A card's initial score is 1 if it has any fraudulent transaction, otherwise 0. Each iteration sets a
    merchant's score to the mean of its cards' scores, then sets a card's score to a weighted average of its
    fraud flag and its merchants' mean score.

    Edges are partitioned once by card and once by merchant, with hot keys salted, and then cached.
    Only the scores are shuffled in each iteration.
    """
    if iterations < 1:
        raise ValueError("risk needs at least one iteration")
    with (
        temporary(staged.sparkSession, "iterations") as temp_dir,
        cached(
            _partition_edges(
                edges := _build_edges(staged, temp_dir, limits), _CARD, _MERCHANT
            )
        ) as edges_by_card,
        cached(_partition_edges(edges, _MERCHANT, _CARD)) as edges_by_merchant,
    ):
        scored_edges = edges_by_card.withColumn("score", F.col("flag"))
        for iteration in range(1, iterations):
            merchant_scores = scored_edges.groupBy(*_MERCHANT).agg(
                F.avg("score").alias("score")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0:
                merchant_scores = temp_dir.store(merchant_scores)
            card_scores = (
                _join_scores_to_edges(merchant_scores, edges_by_merchant, _MERCHANT)
                .groupBy(*_CARD)
                .agg(
                    F.expr(
                        f"{OWN_WEIGHT}D * max(flag) + {1 - OWN_WEIGHT}D * avg(score) AS score"
                    )
                )
            )
            scored_edges = _join_scores_to_edges(card_scores, edges_by_card, _CARD)
        return scratch.store(
            scored_edges.groupBy("merchant_name").agg(
                F.count("*").alias("card_count"), F.avg("score").alias("risk_score")
            )
        )


def _build_edges(staged: DataFrame, scratch: Scratch, limits: SkewLimits) -> DataFrame:
    """Build one edge per observed card-merchant pair, with the card's fraud flag and salt counts for hot keys."""
    pairs, pair_count = scratch.store_counted(
        staged.dropna(subset=["card_number", "merchant_name"])
        .groupBy("card_number", "merchant_name")
        .agg(F.expr("max(if(is_fraud = 1, 1D, 0D)) AS flag"))
    )
    fraud_flags = pairs.groupBy("card_number").agg(F.max("flag").alias("flag"))
    edges = skew_join(
        pairs.drop("flag"),
        fraud_flags,
        ["card_number"],
        "inner",
        spread_by="merchant_name",
        lookup_rows=pair_count,
        limits=limits,
    )
    for node_col, salt_count_col in (_CARD, _MERCHANT):
        edges = edges.join(
            find_hot_keys(pairs, [node_col], limits), node_col, "left"
        ).withColumnRenamed(SALT_COUNT, salt_count_col)
    return scratch.store(edges)


def _partition_edges(
    edges: DataFrame, side: tuple[str, str], other_side: tuple[str, str]
) -> DataFrame:
    node_col, salt_count_col = side
    salted = edges.withColumn(SALT, assign_salt(other_side[0], salt_count_col))
    return salted.repartition(node_col, SALT).sortWithinPartitions(node_col, SALT)


def _join_scores_to_edges(
    scores: DataFrame, partitioned_edges: DataFrame, side: tuple[str, str]
) -> DataFrame:
    """Join each edge to the ``score`` of its node on the given side of the graph."""
    node_col, salt_count_col = side
    replicated_scores = scores.select(
        node_col, F.explode(build_salt_array(salt_count_col)).alias(SALT), "score"
    )
    return partitioned_edges.join(replicated_scores.hint("merge"), [node_col, SALT])
