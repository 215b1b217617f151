"""Graphs given as edge tables: connected components and link ranks.

Both work in rounds of joins and partial aggregations. Each round's small
result is written to the checkpoint folder, which keeps plans short and lets a
lost executor re-read files instead of repeating earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.operators.joins import has_at_most, join_bounded
from lineforge.operators.scratch import materialize

# Steps along links between two writes of the weights.
STEPS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``, both long) that has a neighbour.

    Each round merges every node into its smallest neighbour and rewrites the
    edges, until none is left. A component's root is its smallest node. Nodes
    should be numbered at random: then each round removes a constant share of
    them, while a chain numbered in order shrinks by one node a round.
    """
    edges = materialize(edges.select("a", "b").where("a != b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select("node", F.least("node", "root").alias("root"))
        rounds.append(materialize(parent, "parents"))
        edges = materialize(_merged_edges(edges, rounds[-1]), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # From the last round back, so that the many nodes of the first are rewritten once and not in every round.
    roots = rounds.pop()
    while rounds:
        roots = materialize(_followed(rounds.pop(), roots), "roots")
    return roots


def _merged_edges(edges: DataFrame, parent: DataFrame) -> DataFrame:
    """The distinct ``edges`` left between different roots once every node is merged into its ``root`` in ``parent``."""
    ends = edges.join(parent.toDF("a", "x"), "a").join(parent.toDF("b", "y"), "b")
    return ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a != b").distinct()


def _followed(parent: DataFrame, roots: DataFrame) -> DataFrame:
    """``parent`` with each ``root`` replaced by its own root in ``roots`` (``node``, ``root``), if it has one."""
    later = roots.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    return parent.join(later, "root", "left").withColumn("root", F.coalesce("new_root", "root")).select(parent.columns)


def linked_groups(links: DataFrame) -> DataFrame:
    """``id``, ``group_id`` and ``size`` for every id in ``links`` (``a``, ``b``).

    Ids joined by a chain of links, in either direction, form a group, named
    after its least id.
    """
    # The hash of one long never collides with another's, so it renumbers the ids at random.
    number = lambda name: F.xxhash64(F.col(name).cast("long"))
    both = links.select(F.col("a").alias("id"), number("b").alias("near"))
    both = both.unionByName(links.select(F.col("b").alias("id"), number("a").alias("near")))
    near = both.groupBy("id").agg(F.min("near").alias("least"), F.max("near").alias("most"))
    # An id with one neighbour joins it whatever their numbers, so the many ids at the rim of a group are gone after this step.
    root = F.when(F.col("least") == F.col("most"), F.col("least")).otherwise(F.least(number("id"), "least"))
    merged = materialize(near.select("id", root.alias("root")), "merged-ids")
    edges = links.select(number("a").alias("a"), number("b").alias("b"))
    roots = connected_components(_merged_edges(edges, merged.select(number("id"), "root")))
    # Groups are summed up over what is left of their ids, and each id then looks up its group once.
    parts = merged.groupBy(F.col("root").alias("part")).agg(F.min("id").alias("least_id"), F.count(F.lit(1)).alias("ids"))
    parts = materialize(_followed(parts.withColumn("root", F.col("part")), roots), "group-parts")
    groups = parts.groupBy("root").agg(F.min("least_id").alias("group_id"), F.sum("ids").alias("size"))
    found = materialize(join_bounded(parts.select("part", "root"), groups, "root").select(F.col("part").alias("root"), "group_id", "size"), "groups")
    return join_bounded(merged, found, "root").select("id", "group_id", "size")


def link_ranks(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``id`` and ``rank`` for every id in the distinct ``links`` (``a`` links to ``b``).

    A reader follows a random link with probability ``damping`` and otherwise,
    or where no link leaves, goes to any id; the rank is the share of time spent
    at an id. Ranks lie within a share of ``tolerance`` of the exact ones.

    Jumps reach all ids alike, so ranks are proportional to weights that solve
    ``weight(v) = 1 + damping * sum(weight(u) / links of u)``. Only ids with links
    both in and out have to be solved in rounds; the others follow in one step.
    """
    out = materialize(links.groupBy("a").agg(F.count(F.lit(1)).alias("out")), "links-out")
    shares = materialize(join_bounded(links, out, "a").select("a", "b", (damping / F.col("out")).alias("share")), "link-shares")
    inner = materialize(out.select(F.col("a").alias("id")).join(links.select(F.col("b").alias("id")).distinct(), "id"), "inner-ids")
    hint = F.broadcast if has_at_most(inner) else lambda df: df
    into = shares.join(hint(inner.toDF("b")), "b", "left_semi")
    core = materialize(into.join(hint(inner.toDF("a")), "a", "left_semi"), "core-links")
    # Ids without links in weigh 1, so what they pass on never changes.
    fixed = into.join(hint(inner.toDF("a")), "a", "left_anti").select(F.col("b").alias("id"), F.col("share").alias("weight"))
    fixed = fixed.unionByName(inner.withColumn("weight", F.lit(1.0))).groupBy("id").agg(F.sum("weight").alias("weight"))
    # A link from an id to itself returns the same share each time, a geometric series that is summed at once.
    loops = core.where("a = b").select("b", (1 / (1 - F.col("share"))).alias("times"))
    loops = materialize(inner.toDF("b").join(loops, "b", "left").select("b", F.coalesce("times", F.lit(1.0)).alias("times")), "loops")
    core = core.where("a != b").join(hint(loops), "b").select("a", "b", (F.col("share") * F.col("times")).alias("share"))
    core = materialize(core, "core-links")
    fixed = fixed.join(hint(loops.toDF("id", "times")), "id").select("id", (F.col("weight") * F.col("times")).alias("weight"))
    weights = fixed = materialize(fixed, "fixed-weights")
    growth = 1.0
    while growth > tolerance:
        # Weights only grow, and growth of at most the tolerance everywhere can add no more than that share later on.
        later = weights
        for _ in range(STEPS):
            passed = core.join(hint(later.toDF("a", "weight")), "a").select(F.col("b").alias("id"), (F.col("share") * F.col("weight")).alias("weight"))
            later = fixed.unionByName(passed).groupBy("id").agg(F.sum("weight").alias("weight"))
        later = materialize(later, "weights")
        growth = later.join(weights.toDF("id", "old"), "id").agg(F.max(F.col("weight") - F.col("old"))).first()[0] or 0.0
        weights = later
    sent = shares.join(hint(weights.toDF("a", "weight")), "a", "left").select(F.col("b").alias("id"), (F.col("share") * F.coalesce("weight", F.lit(1.0))).alias("weight"))
    ids = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id"))).distinct()
    final = materialize(sent.unionByName(ids.withColumn("weight", F.lit(1.0))).groupBy("id").agg(F.sum("weight").alias("weight")), "final-weights")
    total = final.agg(F.sum("weight")).first()[0]
    return final.select("id", (F.col("weight") / F.lit(total)).alias("rank"))
