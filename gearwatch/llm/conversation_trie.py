"""Prefix trie of conversations: which of them share their first turns, and what that saves.

Conversations are compared in blocks of eight turns first.  The digest of a
block is the sum of its turns' hashes, each taken with the turn's depth, so a
block's digest added to that of the prefix before it gives the next prefix, and
equal prefixes are found by grouping one row per block instead of per turn.
Only where a prefix goes on in different blocks are the turns inside these
blocks grouped one by one, once for each distinct block; elsewhere a block is a
chain of nodes with the same members.

What a subtree holds is added up over its members, not level by level: the
smallest conversation below a node owns it, so the nodes of a subtree are those
that its members own from that depth on.  The cost does not depend on how long
conversations are, and none has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.operators.ordering import ordered_positions, running_totals
from gearwatch.session import discard, materialize

BLOCK_TURNS = 8
#: Hashes are added modulo 2**59, so that a block's sum fits a long; two of them identify a prefix.
MASK = (1 << 59) - 1
PREFIX = ["depth", "hash_1", "hash_2"]


def _masked(value: Column) -> Column:
    return value.bitwiseAND(F.lit(MASK))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns, its digest, and the prefix and characters before it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.char_length(text).cast("long").alias("chars"),
        *[F.xxhash64(F.lit(seed), role, text).alias(f"turn_{seed}") for seed in (1, 2)],
    )
    placed = ordered_positions(hashed, "conv_id", "turn", "turn_1", "turn_2")
    whole = placed.groupBy("conv_id").agg(F.min("position").alias("start"), F.sum("chars").alias("conv_chars"), F.count(F.lit(1)).alias("n_turns"))
    at_depth = placed.join(whole, "conv_id").withColumn("depth", F.col("position") - F.col("start") + 1)
    tagged = at_depth.select(
        "conv_id", "conv_chars", "n_turns", "depth", "chars",
        *[_masked(F.xxhash64("depth", f"turn_{i}")).alias(f"hash_{i}") for i in (1, 2)],
    )
    blocks = tagged.groupBy("conv_id", "conv_chars", "n_turns", F.expr(f"(depth - 1) div {BLOCK_TURNS}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "chars", "hash_1", "hash_2"))).alias("turns"),  # at most a block
        *[F.sum(c).cast("decimal(28,0)").alias(f"block_{c}") for c in ("hash_1", "hash_2", "chars")],
    )
    sums = ["block_hash_1", "block_hash_2", "block_chars"]
    summed = running_totals(blocks, "conv_id", sums, ["block"])
    before = {c: F.col(f"cum_{c}") - F.col(c) for c in sums}
    starts = summed.where("block = 0").select("conv_id", *[before[c].alias(f"start_{c}") for c in sums])
    since = {c: before[c] - F.col(f"start_{c}") for c in sums}
    return materialize(
        summed.join(starts, "conv_id").select(
            "conv_id", "conv_chars", "n_turns", "block", "turns",
            *[_masked(F.col(c).cast("long")).alias(c) for c in sums[:2]],
            *[(since[c] % (MASK + 1)).cast("long").alias(f"before_{i}") for i, c in enumerate(sums[:2], 1)],
            since["block_chars"].cast("long").alias("before_chars"),
        )
    )


BLOCK_KEY = ["block", "before_1", "before_2"]


def _nodes(blocks: DataFrame, values: list[str]) -> DataFrame:
    """Every distinct prefix with the number of its members, their sums of ``values`` and those of the smallest.

    Members of one block share it, so they are counted once for the block;
    turns are grouped only where the prefix before a block goes on in several ways.
    """
    distinct = materialize(
        blocks.groupBy(*BLOCK_KEY, "block_hash_1", "block_hash_2").agg(
            F.count(F.lit(1)).alias("n_convs"), F.min(F.struct("conv_id", *values)).alias("least"),
            *[F.sum(v).alias(v) for v in values],
            F.any_value("before_chars").alias("before_chars"), F.any_value("turns").alias("turns"),
        )
    )
    # All conversations start from one root; there, blocks need no count to know that they may differ.
    forks = distinct.where("block > 0").groupBy(*BLOCK_KEY).count().where("count > 1").drop("count")

    def turn_nodes(rows: DataFrame) -> DataFrame:
        upto = F.slice("turns", 1, F.col("at") + 1)

        def total(field: str) -> Column:
            return F.aggregate(upto, F.lit(0).cast("long"), lambda s, t: s + t[field])

        return rows.select("*", F.posexplode("turns").alias("at", "one")).select(
            F.col("one.depth").alias("depth"),
            *[_masked(F.col(f"before_{i}") + _masked(total(f"hash_{i}"))).alias(f"hash_{i}") for i in (1, 2)],
            F.col("one.chars").alias("chars"),
            (F.col("before_chars") + total("chars") - F.col("one.chars")).alias("chars_above"),
            F.struct(*[F.col(f"one.hash_{i}").alias(f"hash_{i}") for i in (1, 2)]).alias("turn_hash"),
            "n_convs", "least", *values,
        )

    chains = turn_nodes(distinct.where("block > 0").join(forks, BLOCK_KEY, "left_anti"))
    forked = distinct.where("block > 0").join(forks, BLOCK_KEY, "left_semi").unionByName(distinct.where("block = 0"))
    split = turn_nodes(forked).groupBy(*PREFIX).agg(
        *[F.any_value(c).alias(c) for c in ("chars", "chars_above", "turn_hash")],
        F.sum("n_convs").alias("n_convs"), F.min("least").alias("least"), *[F.sum(v).alias(v) for v in values],
    )
    nodes = materialize(chains.unionByName(split))
    discard(distinct)
    return nodes


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node that each conversation ends at.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are equal
    if role and text are; null counts as empty.  A null turn number comes first,
    and turns of equal number stand in the order of their hashes, so repeated
    rows are turns of their own.  Turns without a ``conv_id`` belong to no
    conversation and are left out.  ``conversations`` adds the ``conv_id`` of
    conversations that may have no turn.  Without conversations there is no node.

    A node is known by its ``depth`` and the two hashes of its prefix, or by its
    depth and ``conv_id``, its smallest member.  ``saved_chars`` is the text that
    a subtree holds once although several members share it.
    """
    spark = turns.sparkSession
    blocks = _blocks(turns)
    nodes = _nodes(blocks, ["conv_chars"])

    ends = blocks.where(f"n_turns - block * {BLOCK_TURNS} <= {BLOCK_TURNS}").select(
        "conv_id", F.col("n_turns").alias("depth"),
        *[_masked(F.col(f"before_{i}") + F.col(f"block_hash_{i}")).alias(f"hash_{i}") for i in (1, 2)],
    )
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in PREFIX]))
    ends = materialize(ends)

    above = [_masked(F.col(f"hash_{i}") - F.col(f"turn_hash.hash_{i}")).alias(f"hash_{i}") for i in (1, 2)]
    with_parent = nodes.select((F.col("depth") - 1).alias("depth"), *above, F.struct(*PREFIX).alias("child"))
    children = with_parent.groupBy(*PREFIX).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, PREFIX, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    # What each conversation owns: the nodes of which it is the smallest member.
    owned = counted.groupBy("least.conv_id").agg(
        F.sum("chars").alias("own_chars"), F.count_if(F.col("n_children") == 0).alias("own_leaves")
    )
    owned = materialize(owned)
    below = _nodes(blocks.join(owned, "conv_id"), ["own_chars", "own_leaves"]).select(
        *PREFIX, F.col("own_chars").alias("below_chars"), F.col("own_leaves").alias("n_leaves"),
        F.col("least.own_chars").alias("least_own_chars"),
    )
    shared = F.col("conv_chars") - F.col("n_convs") * F.col("chars_above")
    once = F.col("least.conv_chars") - F.col("chars_above") + F.col("below_chars") - F.col("least_own_chars")
    parents = with_parent.where("depth > 0").join(nodes.select(*PREFIX, F.col("least.conv_id").alias("parent_conv_id")), PREFIX)
    full = counted.join(below, PREFIX).join(parents.select("child.*", "parent_conv_id"), PREFIX, "left")

    members = ends.agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least")).first()
    top = nodes.where("depth = 1").agg(F.count(F.lit(1)).alias("children"), F.sum("conv_chars").alias("chars")).first()
    sums = owned.agg(F.sum("own_chars").alias("chars"), F.sum("own_leaves").alias("leaves")).first()
    root = [(0, 0, 0, members.least, None, members.n, top.children, sums.leaves or 1, (top.chars or 0) - (sums.chars or 0))]
    columns = "depth long, hash_1 long, hash_2 long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"
    rest = full.select(
        *PREFIX, F.col("least.conv_id").alias("conv_id"),
        F.when(F.col("depth") == 1, F.lit(members.least)).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (shared - once).alias("saved_chars"),
    )
    return spark.createDataFrame(root if members.n else [], columns).unionByName(rest), ends
