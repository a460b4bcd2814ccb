"""Tests comparing merged account groups with a reference connected-components implementation."""

from random import Random

from patronage.operators.identity import resolve_account_groups
from tests.support import collect_by_key, create_df


def reference_account_groups(edges):
    group_by_account = {}
    for edge in edges.items():
        group = set(edge).union(
            *(group_by_account.get(account, ()) for account in edge)
        )
        group_by_account |= dict.fromkeys(group, group)
    return {
        account: (min(group), len(group)) for account, group in group_by_account.items()
    }


def test_resolves_chains_cycles_stars_and_missing_accounts(spark):
    rng = Random(1)
    chain = rng.sample(range(1000, 2000), 130)
    cycle = rng.sample(range(2000, 3000), 37)
    edges = {
        **{account: rng.randrange(-20, 400) for account in rng.sample(range(400), 250)},
        **dict(zip(chain, chain[1:], strict=False)),
        **dict(zip(cycle, [*cycle[1:], cycle[0]], strict=True)),
        **dict.fromkeys(range(3000, 3200), 9999),
        500: cycle[5],
        501: 501,
    }
    members_df = create_df(
        spark,
        "customer_id bigint, merged_into bigint",
        [*edges.items(), (chain[-1], None), (600, None)],
    )
    actual = collect_by_key(resolve_account_groups(members_df), "account")
    assert {
        account: (row["buyer"], row["accounts"]) for account, row in actual.items()
    } == reference_account_groups(edges)
