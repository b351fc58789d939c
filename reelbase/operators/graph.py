"""Graph algorithms over the actor co-appearance graph, as iterated DataFrame joins.

Nodes are distinct actors; two actors are adjacent when one stored row names both.
A row naming k actors would add k*(k-1)/2 edges, so the algorithms avoid
materialising them where they can: components link each row's actors to the
row's smallest name (a star with the same connectivity) and breadth-first search
steps through the rows themselves. Only the random-walk score needs true edges.

Each iteration's state is checkpointed to the session's checkpoint folder, which
bounds the lineage of long loops and lets a lost executor resume from the last
completed iteration.

Joins ask for a merge: sizes are estimated from the stored files, which say little about how many
rows the exploded casts have, and would have whole graphs broadcast through the driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.functions.columns import person_items


def cast_memberships(active: DataFrame) -> DataFrame:
    """Distinct (cast, actor): each cast, named by a digest of its text, stands for the rows that carry it."""
    casts = active.where(F.col("star_cast").isNotNull()).select("star_cast").distinct()
    return casts.select(F.md5("star_cast").alias("cast"), F.explode(F.array_distinct(person_items("star_cast"))).alias("actor"))


def actors(active: DataFrame) -> DataFrame:
    return cast_memberships(active).select("actor").distinct()


def star_edges(active: DataFrame) -> DataFrame:
    """Both directions of an edge from every actor of a cast to the cast's smallest name."""
    casts = active.where(F.col("star_cast").isNotNull()).select(F.array_distinct(person_items("star_cast")).alias("a"))
    hub = casts.where(F.size("a") >= 2).select(F.array_min("a").alias("hub"), F.explode("a").alias("actor"))
    both = F.array(
        F.struct(F.col("hub").alias("src"), F.col("actor").alias("dst")),
        F.struct(F.col("actor").alias("src"), F.col("hub").alias("dst")),
    )
    spokes = hub.where(F.col("hub") != F.col("actor")).select(F.explode(both).alias("e"))
    return spokes.select("e.src", "e.dst").distinct()


def actor_components(active: DataFrame) -> DataFrame:
    """Each actor with its component's smallest name (binary order).

    Minimum-label propagation along the star edges, with a pointer-jumping step
    (a node adopts its label's label) that shortens long chains. Stops when no
    label changes.
    """
    edges = star_edges(active).checkpoint()
    labels = (
        cast_memberships(active).groupBy("actor").agg(F.min("actor").alias("component")).checkpoint()
    )
    while True:
        offered = (
            edges.join(labels.withColumnRenamed("actor", "dst").hint("merge"), "dst")
            .groupBy(F.col("src").alias("actor"))
            .agg(F.min("component").alias("offered"))
        )
        merged = labels.join(offered.hint("merge"), "actor", "left").select(
            "actor", F.least("component", F.coalesce("offered", "component")).alias("component")
        )
        jump = merged.select(F.col("actor").alias("component"), F.col("component").alias("via"))
        jumped = merged.join(jump.hint("merge"), "component", "left").select(
            "actor", F.least("component", F.coalesce("via", "component")).alias("component")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("component", "before").hint("merge"), "actor")
            .where(F.col("component") != F.col("before"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def most_credited_actor(active: DataFrame) -> DataFrame:
    """One row: the actor named in the most distinct titles, ties to the smallest name."""
    credits = active.select("show_id", F.explode(person_items("star_cast")).alias("actor")).distinct()
    return credits.groupBy("actor").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("actor")).limit(1)


def collaboration_distance(active: DataFrame) -> DataFrame:
    """Hops from the most credited actor to every actor reachable from them.

    Breadth-first search through casts: the frontier's casts give the next ring of
    actors, minus those already reached. Stops when a ring is empty.
    """
    members = cast_memberships(active).checkpoint()
    frontier = most_credited_actor(active).select("actor", F.lit(0).alias("hops")).checkpoint()
    reached = frontier
    for hop in itertools.count(1):
        casts = frontier.join(members.hint("merge"), "actor").select("cast").distinct()
        ring = (
            casts.join(members.hint("merge"), "cast").select("actor").distinct()
            .join(reached.hint("merge"), "actor", "left_anti")
            .select("actor", F.lit(hop).alias("hops"))
            .checkpoint()
        )
        if ring.isEmpty():
            return reached
        reached = reached.unionByName(ring).checkpoint()
        frontier = ring


def co_appearance_edges(active: DataFrame) -> DataFrame:
    """Distinct directed edges (both directions) between different actors of one cast."""
    casts = active.where(F.col("star_cast").isNotNull()).select(
        F.array_distinct(person_items("star_cast")).alias("a")
    ).distinct()
    pairs = casts.select(F.explode("a").alias("src"), "a").select("src", F.explode("a").alias("dst"))
    return pairs.where(F.col("src") != F.col("dst")).distinct()


def person_rank(
    active: DataFrame,
    damping: float = 0.85,
    rel_tolerance: float = 1e-6,
    steps_per_round: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Random-walk importance of each actor (PageRank with uniform teleport).

    ``r(v) = (1-d)/N + d * (sum of r(u)/deg(u) over neighbours u + dangling mass / N)``,
    where actors without edges spread their score uniformly. Scores sum to 1.

    Edges and scores are hash-partitioned and sorted by the actor once, so each power step
    shuffles only the per-neighbour contributions. Actors without edges all share
    one score, so their mass follows a scalar recurrence on the driver. Steps run
    in rounds of ``steps_per_round``; each round is checkpointed (bounding the
    lineage) and stops the iteration when no score moved by more than
    ``rel_tolerance`` of itself over the round, which bounds the remaining error by
    ``rel_tolerance * d / (1 - d)`` relative.
    """
    spark = active.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = co_appearance_edges(active).repartition(parts, "src").sortWithinPartitions("src").checkpoint()
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    graph = (
        actors(active)
        .join(degree.withColumnRenamed("src", "actor").hint("merge"), "actor", "left")
        .select("actor", F.coalesce("deg", F.lit(0)).alias("deg"))
        .repartition(parts, "actor").sortWithinPartitions("actor")
        .checkpoint()
    )
    counts = graph.agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("deg") == 0, 1).otherwise(0)).alias("nd")).first()
    n, n_dangling = counts["n"], counts["nd"] or 0
    if n == 0:
        return graph.select("actor", F.lit(0.0).alias("score"))
    ranks = graph.select("actor", "deg", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling = n_dangling / n
    while True:
        current = ranks
        for _ in range(steps_per_round):
            shares = current.where("deg > 0").select(F.col("actor").alias("src"), (F.col("score") / F.col("deg")).alias("c"))
            contrib = (
                edges.join(shares.hint("merge"), "src")
                .groupBy("dst")
                .agg(F.sum("c").alias("c"))
            )
            teleport = (1 - damping) / n + damping * dangling / n
            current = graph.join(contrib.withColumnRenamed("dst", "actor").hint("merge"), "actor", "left").select(
                "actor", "deg", (F.lit(teleport) + damping * F.coalesce("c", F.lit(0.0))).alias("score")
            )
            dangling = n_dangling * teleport
        current = current.checkpoint()
        change = (
            current.join(ranks.select("actor", F.col("score").alias("before")).hint("merge"), "actor")
            .agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("before")))
            .first()[0]
        )
        ranks = current
        if change is None or change < rel_tolerance:
            return ranks.select("actor", "score")
