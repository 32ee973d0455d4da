"""Communities of accounts that play together more than chance would have it.

Two accounts are linked when they shared enough battles; pairs are counted inside
complete battles, which have ten players. A link weighs the more, the larger the part of
both accounts' battles that they shared. Active accounts meet so many others that nearly
all are connected somehow, so groups are told apart by modularity: an account joins the
group with which it shares most beyond what the group's and its own weight lead to expect.
Half of the accounts, another half each round, may move at a time, so that neighbours do
not just trade places. Each round is a few joins and sums over links and accounts.

What remains linked inside a group is a community. These are connected components, found
by min-label propagation: each round a link takes the smallest label of its accounts, and each
account the smallest label of its links. After each round every account also
takes the label of its label (pointer jumping), which shortens long chains
from a number of rounds linear in their length to about its logarithm. Labels
only fall and stay inside a component, so rounds continue until no label
changes, with no round limit. Every round writes its labels, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanedrift.sinks.files import stored


def connected_accounts(edges: DataFrame, node: str = "accountid", link: str = "link") -> DataFrame:
    """Component label (smallest account id) of every account in ``edges(node, link)``."""
    edges = stored(edges.select(F.col(node).alias("node"), F.col(link).alias("link")).distinct(), "account-links")
    labels = edges.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        link_labels = edges.join(labels, "node").groupBy("link").agg(F.min("label").alias("label"))
        spread = edges.join(link_labels, "link").groupBy("node").agg(F.min("label").alias("label"))
        jumped = spread.join(labels.select(F.col("node").alias("label"), F.col("label").alias("_of_label")), "label", "left")
        spread = jumped.select("node", F.least("label", F.coalesce("_of_label", "label")).alias("label"))
        updated = stored(
            spread.join(labels.withColumnRenamed("label", "old"), "node").select(
                "node", F.least("label", "old").alias("label"), (F.col("label") < F.col("old")).alias("changed")
            ),
            "account-labels",
        )
        labels = updated.select("node", "label")
        if updated.where("changed").isEmpty():
            return labels.select(F.col("node").alias(node), F.col("label").alias("community"))


def dense_groups(links: DataFrame, rounds: int = 16) -> DataFrame:
    """``node, label`` of every account in ``links(a, b, weight)``; accounts of one dense group have the same label.

    Stops after ``rounds`` rounds, or earlier when neither half of the accounts moves.
    """
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"), "weight")
    ends = stored(ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other"), "weight")), "account-links")
    groups = stored(ends.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("label", F.col("node")), "account-groups")
    whole = groups.agg(F.sum("degree")).first()[0]
    still = 0
    for step in range(rounds):
        own = groups.select("node", "degree", F.col("label").alias("own"))
        totals = groups.groupBy("label").agg(F.sum("degree").alias("total"))
        near = ends.join(groups.select(F.col("node").alias("other"), "label"), "other").select("node", "label", "weight").unionByName(
            groups.select("node", "label", F.lit(0.0).alias("weight"))
        ).groupBy("node", "label").agg(F.sum("weight").alias("shared"))
        is_own = F.col("label") == F.col("own")
        others = F.col("total") - F.when(is_own, F.col("degree")).otherwise(0.0)
        # Rounded, so that sums in another order give the same choice.
        gain = F.round(F.col("shared") - F.col("degree") * others / whole, 9)
        best = near.join(totals, "label").join(own, "node").groupBy("node", "degree", "own").agg(
            F.max(F.struct(gain.alias("gain"), is_own.alias("stays"), (-F.col("label")).alias("order"), "label")).alias("best")
        )
        may_move = F.pmod(F.xxhash64("node") + step, F.lit(2)) == 0
        label = F.when(may_move, F.col("best.label")).otherwise(F.col("own"))
        groups = stored(best.select("node", "degree", label.alias("label"), (label != F.col("own")).alias("moved")), "account-groups")
        still = still + 1 if groups.where("moved").isEmpty() else 0
        if still == 2:
            break
    return groups.select("node", "label")


def account_communities(clean: DataFrame, min_shared: int = 2) -> DataFrame:
    """Communities of accounts of the clean cohort, linked when they shared at least ``min_shared`` battles.

    One shared battle says little, as matchmaking brings strangers together. Pairs
    are counted inside battles, whose roster is complete and so has ten accounts.
    The cohort's seats are written once, as pairs, weights and sizes all read them.
    """
    seats = stored(clean.where(F.col("accountid").isNotNull()).groupBy("logymd", "battleid", "accountid").agg(F.count(F.lit(1)).alias("plays")), "seats")
    stats = seats.groupBy("accountid").agg(F.sum("plays").alias("plays"), F.count_distinct("battleid").alias("battles"))
    played = lambda name: stats.select(F.col("accountid").alias(name), F.col("battles").alias(f"{name}_battles"))
    others = seats.select("logymd", "battleid", F.col("accountid").alias("other"))
    pairs = seats.join(others, ["logymd", "battleid"]).where("accountid < other").groupBy("accountid", "other").agg(
        F.count(F.lit(1)).alias("shared")
    ).where(F.col("shared") >= min_shared)
    weight = F.col("shared") / F.sqrt(F.col("accountid_battles") * F.col("other_battles"))
    links = stored(pairs.join(played("accountid"), "accountid").join(played("other"), "other").select(
        F.col("accountid").alias("a"), F.col("other").alias("b"), weight.alias("weight")
    ), "weighted-links")
    label = lambda name: dense.select(F.col("node").alias(name), F.col("label").alias(f"{name}_label"))
    dense = dense_groups(links)
    inner = links.join(label("a"), "a").join(label("b"), "b").where("a_label = b_label")
    edges = inner.select(F.explode(F.array("a", "b")).alias("accountid"), F.concat_ws(":", "a", "b").alias("link"))
    members = connected_accounts(edges)
    placed = stats.join(members, "accountid", "left").withColumn("community", F.coalesce("community", "accountid"))
    sizes = placed.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return placed.join(sizes, "community").select("accountid", "community", "community_size", "plays", "battles")
