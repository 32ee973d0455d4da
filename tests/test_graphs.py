"""Connected components of accounts against a plain union-find."""

import random

from lanedrift.operators.graphs import account_communities, connected_accounts


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in edges:
        find(node)
        by_link.setdefault(link, []).append(node)
    for nodes in by_link.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_components_match_union_find(spark):
    # A chain of 120 accounts, each battle linking two neighbours, walked from the
    # high end so labels have far to travel; a star around one busy battle; a
    # lone account; and a repeated edge.
    edges = [(1000 - i, f"chain{i}") for i in range(120)] + [(1000 - i - 1, f"chain{i}") for i in range(120)]
    edges += [(5000 + i, "busy") for i in range(40)] + [(5039, "tail"), (7, "tail")]
    edges += [(9000, "alone"), (9000, "alone")]
    df = spark.createDataFrame(edges, "accountid bigint, link string")
    got = {r.accountid: r.community for r in connected_accounts(df).collect()}
    assert got == _union_find(edges)


def test_rings_with_chance_links_are_told_apart(spark):
    """Made-up battles: eight rings of six play often together, and each account now and then with two of another ring."""
    rng = random.Random(6)
    seats, battle = [], 0
    for ring in range(8):
        members = [100 * ring + i for i in range(6)]
        for _ in range(12):
            battle += 1
            seats += [(battle, a) for a in rng.sample(members, 5)]
        for member in members:
            others = [100 * rng.choice([r for r in range(8) if r != ring]) + rng.randrange(6) for _ in range(2)]
            for _ in range(2):
                battle += 1
                seats += [(battle, a) for a in {member, *others}]
    clean = spark.createDataFrame([("d", *seat) for seat in seats], "logymd string, battleid long, accountid long")
    got = {r.accountid: (r.community, r.community_size) for r in account_communities(clean).collect()}
    assert got == {100 * ring + i: (100 * ring, 6) for ring in range(8) for i in range(6)}
