"""Identity resolution across merged accounts and store cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    when,
)

from patronage.functions.text import trim_ascii, upper_ascii
from patronage.operators.joins import fits_broadcast, skew_join
from patronage.operators.totals import merge_totals, totals_to_metrics, to_window_totals
from patronage.operators.windows import DateWindow
from patronage.sources.scratch import materialize


def resolve_account_groups(members: DataFrame) -> DataFrame:
    """Map each ``account`` involved in a merge to its group's smallest id (``buyer``) and size (``accounts``).

    ``members`` has one row per ``customer_id``, optionally linked to another id by ``merged_into``. Handles
    chains, cycles, self-references and links to unregistered ids.
    """
    linked_df = members.filter(isnotnull("merged_into"))
    null_root = lit(None).cast(members.schema["merged_into"].dataType)
    edges = linked_df.selectExpr(
        "customer_id AS account", "merged_into AS ahead", "merged_into AS smallest"
    )
    paths = materialize(edges.withColumn("anchor", null_root))
    # Check the size once: none of the later lookup tables is larger than this one.
    can_broadcast = fits_broadcast(paths)
    # The last account in a chain has no outgoing edge, so it appears only as a root (``anchor``).
    endpoints = explode(array("account", "anchor")).alias("account")
    account_roots = materialize(
        _find_roots(paths, can_broadcast).select(endpoints, "anchor").distinct()
    )
    groups = account_roots.groupBy("anchor").agg(
        F.min("account").alias("buyer"), count("*").alias("accounts")
    )
    return skew_join(account_roots, groups, ["anchor"], small=can_broadcast).drop(
        "anchor"
    )


def _find_roots(paths: DataFrame, can_broadcast: bool) -> DataFrame:
    """Find each linked account's root (``anchor``): the end of its chain, or the smallest id in its cycle.

    Uses pointer jumping, since an account has at most one outgoing edge. Each row tracks the id some hops
    ``ahead`` and the ``smallest`` id on that path. Every pass doubles the hop count, so a chain of n accounts
    takes about log2(n) passes. Two consecutive path segments with the same smallest id indicate a cycle.
    """
    resolved_df = paths.limit(0)
    while not (unresolved_df := paths.filter(isnull("anchor"))).isEmpty():
        next_hops = paths.union(resolved_df).selectExpr(
            "account AS ahead",
            "ahead AS next_ahead",
            "smallest AS next_smallest",
            "anchor AS next_anchor",
        )
        resolved_df = resolved_df.union(paths.filter(isnotnull("anchor")))
        root = coalesce(
            "next_anchor",
            when(isnull("next_ahead"), col("ahead")),
            when(col("next_smallest") == col("smallest"), col("smallest")),
        )
        paths = materialize(
            skew_join(unresolved_df, next_hops, ["ahead"], small=can_broadcast).select(
                "account",
                col("next_ahead").alias("ahead"),
                least("smallest", "next_smallest").alias("smallest"),
                root.alias("anchor"),
            )
        )
    return resolved_df.union(paths).select("account", "anchor")


def compute_merged_account_metrics(
    transactions: DataFrame, members: DataFrame, window: DateWindow
) -> DataFrame:
    """Compute metrics and the number of ``accounts`` per group of merged accounts, keyed by its smallest id.

    Transactions are pre-aggregated by account, so the join has one row per account.
    """
    account_totals = merge_totals(
        to_window_totals(transactions, window, latency=False), ["track_id"]
    )
    groups = resolve_account_groups(members)
    id_type = account_totals.schema["track_id"].dataType
    groups = groups.select(
        col("account").cast(id_type).alias("track_id"),
        col("buyer").cast(id_type),
        "accounts",
    )
    rekeyed_df = account_totals.join(groups, "track_id", "left").withColumns(
        {
            "track_id": coalesce("buyer", "track_id"),
            "accounts": coalesce(
                "accounts", col("track_id").isNotNull().cast("bigint")
            ),
        }
    )
    return totals_to_metrics(
        merge_totals(rekeyed_df, ["track_id"], F.max("accounts").alias("accounts")),
        window,
    )


def normalize_card_number(card: Column) -> Column:
    """Trim and uppercase a card number, returning null if the result is empty."""
    return nullif(upper_ascii(trim_ascii(card)), lit(""))


def compute_combined_source_metrics(
    transactions: DataFrame,
    card_transactions: DataFrame,
    members: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Compute metrics across account-keyed and card-keyed transactions, counting the latter in ``till_rows``.

    A card on several accounts maps to the smallest id, and an unknown card to a null id. Card transactions are
    pre-aggregated by card, so a heavily used guest card does not skew the join.
    """
    cardholders = (
        members.groupBy(normalize_card_number(col("card_no")).alias("card"))
        .agg(
            F.min("customer_id")
            .cast(transactions.schema["track_id"].dataType)
            .alias("track_id")
        )
        .filter(col("card").isNotNull())
    )
    card = normalize_card_number(col("track_id")).alias("card")
    card_totals = merge_totals(
        to_window_totals(card_transactions, window, latency=False), [card]
    )
    till_totals = (
        card_totals.join(cardholders, "card", "left")
        .drop("card")
        .withColumn("till_rows", col("row_count"))
    )
    account_totals = to_window_totals(transactions, window, latency=False).withColumn(
        "till_rows", lit(0)
    )
    combined_df = account_totals.unionByName(till_totals, allowMissingColumns=True)
    return totals_to_metrics(
        merge_totals(combined_df, ["track_id"], F.sum("till_rows").alias("till_rows")),
        window,
    )
