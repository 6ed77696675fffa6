"""Group cards into households using connected components over shared cardholders and addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.graph import connected_components
from finmart.operators.skew import DEFAULT_LIMITS, SkewLimits, skew_join
from finmart.storage.scratch import Scratch

# Two cards are linked when they match, case-insensitively, on every column of any one of these keys.
MATCH_KEYS = (("first_name", "last_name", "date_of_birth"), ("street", "zip_code"))


def link_households(
    customers: DataFrame, scratch: Scratch, limits: SkewLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each card's household ID (the household's lowest card number) and household size.

    Cards that share a match key are linked to the lowest card number rather than pairwise, so an
    address with a million cards produces only a million edges. The result is backed by files in ``scratch``.
    """
    match_keys_sql = ", ".join(
        "array("
        + ", ".join(f"lower(CAST({column} AS string))" for column in key_cols)
        + ")"
        for key_cols in MATCH_KEYS
    )
    valid_keys_sql = f"filter(array({match_keys_sql}), parts -> forall(parts, part -> coalesce(part, '') <> ''))"
    cards, card_count = scratch.store_counted(
        customers.filter("card_number IS NOT NULL").selectExpr(
            "card_number", f"{valid_keys_sql} AS identities"
        )
    )

    def join_groups(
        df: DataFrame, groups: DataFrame, join_key: str, spread_by: str
    ) -> DataFrame:
        # Every group has at least two cards, so the card count is an upper bound on the group count.
        return skew_join(
            df,
            groups,
            [join_key],
            "inner",
            spread_by=spread_by,
            lookup_rows=card_count,
            limits=limits,
        )

    card_keys = cards.selectExpr(
        "card_number AS src", "explode(identities) AS identity"
    )
    shared_keys = (
        card_keys.groupBy("identity")
        .agg(F.min("src").alias("dst"), F.count("*").alias("cards"))
        .filter("cards > 1")
    )
    components = connected_components(
        join_groups(card_keys, shared_keys, "identity", "src"), scratch, limits
    )
    households = components.groupBy("component").agg(
        F.min("node").alias("household_id"), F.count("*").alias("household_size")
    )
    card_households = join_groups(
        components, households, "component", "node"
    ).withColumnRenamed("node", "card_number")
    return cards.join(card_households, "card_number", "left").selectExpr(
        "card_number",
        "coalesce(household_id, card_number) AS household_id",
        "coalesce(household_size, 1) AS household_size",
    )
