"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs under it.

Rows are leaves of one tree per group, and the groups' roots are leaves of a
last tree.  Every 16 neighbours are hashed to their parent, so each level is a
sixteenth of the one below it.

Proofs are found by pointer jumping.  Each node starts with its parent and the
digests of its siblings.  Joining the nodes with themselves takes every node to
its ancestor's ancestor and appends what the ancestor holds, which doubles the
distance; a tree of 8 levels needs three joins.  Leaves share all but their last
step with their 15 neighbours, so they take the finished proof of their parent
and are never joined one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.operators.ordering import ordered_positions
from gearwatch.session import discard, materialize

FANOUT = 16
#: The tree above all groups.
TOP = -1


def record_digest(*values: Column) -> Column:
    """Hex SHA-256 of the values' text: each as its length in UTF-8 bytes, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf digest and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _joined(members: Column) -> Column:
    return F.array_join(F.transform(members, lambda m: m["digest"]), "")


def _step(members: Column, at: Column) -> Column:
    """The digests before and after one member of a run."""
    after = F.slice(members, at + 2, F.size(members))
    return F.struct(_joined(F.slice(members, 1, at)).alias("before"), _joined(after).alias("after"))


def _node(tree: Column, height: int, place: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(height).alias("height"), place.alias("place"))


def _climb(level: DataFrame, height: int, largest: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Hash a level's runs to parents until every tree has one node left.

    ``level`` has ``node``, ``tree``, ``place``, ``digest`` and ``size``, the
    nodes of the tree on this level, at most ``largest``.  Returns the links
    from nodes to their parents, the top nodes of the trees and their height.
    """
    links, tops = [], []
    while True:
        tops.append(level.where("size = 1"))
        if largest <= 1:
            return links, tops, height
        height, largest = height + 1, -(-largest // FANOUT)
        runs = materialize(
            level.where("size > 1").groupBy("tree", F.expr(f"place div {FANOUT}").alias("place")).agg(
                F.array_sort(F.collect_list(F.struct("place", "digest", "node"))).alias("members"),  # at most 16
                F.expr(f"(first(size) + {FANOUT - 1}) div {FANOUT}").alias("size"),
            )
        )
        parent = _node(F.col("tree"), height, F.col("place"))
        links.append(
            runs.select(parent.alias("up"), "members", F.posexplode("members").alias("at", "member")).select(
                F.col("member.node").alias("node"), "up", F.array(_step(F.col("members"), F.col("at"))).alias("steps")
            )
        )
        level = runs.select(parent.alias("node"), "tree", "place", F.sha2(_joined(F.col("members")), 256).alias("digest"), "size")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def merkle_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold their own digest in the column ``leaf``.

    Rows stand in ascending ``order`` within their ``group``; groups stand in
    ascending order.  A null group is a group of its own and comes first, as a
    null order does.  Rows equal in both stand in the order of their digests,
    so repeated rows get proofs of their own.  An empty table gives no rows.
    ``proof`` lists, from the leaf up, the digests ``before`` and ``after`` the
    node among its neighbours; it is empty where a single row is the whole table.
    Columns that have one of the added names are replaced.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
        F.col(order).alias("order"), F.col("leaf").alias("digest"), F.struct("*").alias("row"),
    )
    placed = ordered_positions(rows, "group", "order", "digest")
    groups = placed.groupBy("group").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("n"))
    trees = ordered_positions(groups, "group").select("group", "start", "n", F.col("position").alias("tree"))
    n_trees, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()

    place = (F.col("position") - F.col("start")).alias("place")
    runs = placed.join(trees, "group").select("tree", "n", place, "digest", "row").groupBy(
        "tree", "n", F.expr(f"place div {FANOUT}").alias("place")
    ).agg(F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))  # at most 16
    runs = materialize(runs)
    # A single row is the root of its group as it is.
    digest = F.when(F.col("n") == 1, F.col("members")[0]["digest"]).otherwise(F.sha2(_joined(F.col("members")), 256))
    size = F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("size")
    node = _node(F.col("tree"), 1, F.col("place")).alias("node")

    links, tops, height = _climb(runs.select(node, "tree", "place", digest.alias("digest"), size), 1, -(-largest // FANOUT))
    subroots = materialize(_union(tops).select("node", "tree", "digest"))
    top_level = subroots.select(
        "node", F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(n_trees).alias("size")
    )
    top_links, top, height = _climb(top_level, height, n_trees)
    root = _union(top).select("node", "digest").first()
    if root is None:
        return _with_proofs(runs, subroots, None, "")

    paths = None
    if links + top_links:
        paths = materialize(_union(links + top_links))
        is_root = F.col("up") == F.struct(*[F.lit(v).alias(k) for k, v in root["node"].asDict().items()])
        reached = 1
        while reached < height:
            above = paths.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("further"))
            jumped = paths.where(~is_root).join(above, "up").select(
                "node", F.col("next").alias("up"), F.concat("steps", "further").alias("steps")
            )
            longer = materialize(jumped.unionByName(paths.where(is_root)))
            discard(paths)
            paths, reached = longer, reached * 2
    return _with_proofs(runs, subroots, paths, root["digest"])


def _with_proofs(runs: DataFrame, subroots: DataFrame, paths: DataFrame | None, root: str) -> DataFrame:
    """The rows of all runs with their proofs: their own neighbours, then the path of their parent."""
    rows = runs.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    if paths is None:
        rows = rows.withColumn("steps", no_steps)
    else:
        rows = rows.withColumn("node", _node(F.col("tree"), 1, F.col("place"))).join(paths.drop("up"), "node", "left")
    own = F.when(F.col("n") > 1, F.array(_step(F.col("members"), F.col("at")))).otherwise(no_steps)
    return rows.select("*", F.posexplode("members").alias("at", "member")).select(
        "member.row.*", "subroot", F.lit(root).alias("root"), F.concat(own, F.coalesce("steps", no_steps)).alias("proof")
    )
