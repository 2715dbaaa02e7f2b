"""Fingerprints from which two versions of a document can tell what differs.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is
added to three of its cells, which keep a count, the sum (by exclusive or) of
the digests and that of their check values.  Subtracting one version's table
from another's cancels what both have.  A cell that then holds one digest gives
it away, which empties it from its other cells, and so on, until the digests of
all differing paragraphs are known.  If the table is too small for the
difference, a larger one is tried.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearwatch.functions.expressions import with_evaluated_once
from gearwatch.llm.corpus import read_documents
from gearwatch.session import materialize

#: A paragraph is a line; a long line is cut at the first white space after every 100 characters.
PARAGRAPH = r"[^\n]{100}[^\s]*|[^\n]+"
#: A digest has a place in each third of the table; the width of a third is a power of two.
PLACES = 3
CELLS, GROWTH = 24, 2
#: Digests of two versions that one table of a comparison takes on average: half as many as it has cells.
PART_DIGESTS = 12
#: Bits of a digest that choose its place in each third.
PLACE_BITS = 20
#: Bytes of text that one task puts in order.
RANGE_BYTES = 24_000_000

_CELL = "struct<n: int, digest: bigint, check: bigint>"
_STATE = f"struct<cells: array<{_CELL}>, found: array<{_CELL}>>"


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs, blank ones left out; a null text has none."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    worded = F.filter(F.transform(paragraphs, lambda p: F.btrim(p, F.lit(" \t\n\x0b\x0c\r"))), lambda p: p != "")
    return F.array_sort(F.array_distinct(F.transform(worded, lambda p: F.xxhash64(p))))


def _inside(digest: str, third: str, place: str, width: int) -> str:
    """Whether a digest belongs in a cell."""
    return f"(shiftright({digest}, {third} * {PLACE_BITS}) & {width - 1}) = {place}"


def sketch(digests: str, cells: int) -> Column:
    """The fingerprint of an array column of digests."""
    width = cells // PLACES
    return F.expr(f"""
        flatten(transform(sequence(0, {PLACES - 1}), third -> transform(sequence(0, {width - 1}), place -> aggregate(
            filter({digests}, d -> {_inside('d', 'third', 'place', width)}),
            cast(named_struct('n', 0, 'digest', 0, 'check', 0) as {_CELL}),
            (sum, d) -> named_struct('n', sum.n + 1, 'digest', sum.digest ^ d, 'check', sum.check ^ xxhash64(d))
        ))))""")


def difference(a: str, b: str) -> Column:
    """One fingerprint minus another of the same size."""
    return F.expr(f"""
        zip_with({a}, {b}, (x, y) ->
            named_struct('n', x.n - y.n, 'digest', x.digest ^ y.digest, 'check', x.check ^ y.check))""")


def peeled(cells: str, n_cells: int) -> Column:
    """The digests that a difference holds, ``n`` 1 for those of the first version and -1 for the second; null on failure.

    Each round takes the digests of all cells that hold just one, and removes them everywhere.
    """
    rounds, width = 4 + math.ceil(math.log2(n_cells)), n_cells // PLACES
    pure = f"""
        array_distinct(filter(state.cells, c -> abs(c.n) = 1 and c.check = xxhash64(c.digest)))"""
    removed = f"""
        aggregate(filter(single, d -> {_inside('d.digest', f'shiftright(i, {width.bit_length() - 1})', f'(i & {width - 1})', width)}), c, (sum, d) ->
            named_struct('n', sum.n - d.n, 'digest', sum.digest ^ d.digest, 'check', sum.check ^ d.check))"""
    return F.expr(f"""
        aggregate(sequence(1, {rounds}),
            cast(named_struct('cells', {cells}, 'found', array()) as {_STATE}),
            (state, round) -> transform(array({pure}), single -> if(size(single) = 0, state,
                named_struct('cells', transform(state.cells, (c, i) -> {removed}), 'found', concat(state.found, single))))[0],
            state -> if(exists(state.cells, c -> c.n != 0 or c.digest != 0), null, state.found))""")


def fingerprint(digests: str) -> Column:
    """The fingerprint of an array column of digests as text: count, digest and check of each cell."""
    cells = F.transform(sketch(digests, CELLS), lambda c: F.concat_ws(":", c["n"], F.hex(c["digest"]), F.hex(c["check"])))
    return F.array_join(cells, " ")


def _summed_difference(digests: DataFrame, cells: int) -> DataFrame:
    """The difference of two fingerprints for each ``pair`` and ``part``, summed from rows of digests.

    Adding the digests of one version to a table and taking those of the other
    away gives the same cells as subtracting one table from the other, and as
    plain aggregates over a row per digest this is compiled code.
    """
    width = cells // PLACES
    sums = []
    for third in range(PLACES):
        for place in range(width):
            inside = F.expr(_inside("digest", str(third), str(place), width))
            for value, total in (("n", F.sum), ("digest", F.bit_xor), ("check", F.bit_xor)):
                sums.append(total(F.when(inside, F.col(value)).otherwise(F.lit(0))).alias(f"{value}{third * width + place}"))
    table = [f"struct(int(n{i}) as n, digest{i} as digest, check{i} as check)" for i in range(cells)]
    return digests.groupBy("pair", "part").agg(*sums, F.count("digest").alias("both")).select(
        "pair", "part", "both", F.expr(f"array({', '.join(table)})").alias("_cells")
    )


def _peel(tables: DataFrame, cells: int, recover: bool) -> DataFrame:
    """Peel ``_cells`` and add ``n_found``, null on failure, and ``found`` if ``recover``."""
    tried = with_evaluated_once(tables, "found", peeled("_cells", cells)).drop("_cells")
    tried = tried.withColumn("n_found", F.when(F.col("found").isNotNull(), F.size("found")))
    return tried if recover else tried.drop("found")


def differing_paragraphs(pairs: DataFrame, recover: bool = True) -> DataFrame:
    """Recover what differs between two versions from their fingerprints alone.

    ``pairs`` has ``pair``, a key, and the arrays of digests ``a`` and ``b``.
    Returns ``pair``, ``found`` (the differing digests with their sign) and
    ``likeness``, the share of common paragraphs among all of both; two
    versions without paragraphs are alike.  Without ``recover`` the digests are
    only counted once they are known, and ``found`` is left out.

    The digests of long versions are dealt by hash to several tables, so the
    work grows with the text and not with its square.  A table that can't hold
    its difference is made again twice as large, until none is left.
    """
    # Each pair is dealt out and summed in one place, so only the arrays are shuffled.
    n_parts = F.greatest(F.ceil((F.size("a") + F.size("b")) / PART_DIGESTS), F.lit(1))
    signed = F.expr("concat(transform(a, d -> struct(d as digest, 1 as n)), transform(b, d -> struct(d as digest, -1 as n)))")
    digests = pairs.repartition("pair").select("pair", n_parts.alias("parts"), F.explode_outer(signed).alias("at")).select(
        "pair",
        "at.*",
        F.xxhash64("at.digest").alias("check"),
        F.coalesce(F.pmod(F.shiftright(F.xxhash64("at.digest"), 8), "parts"), F.lit(0)).alias("part"),
    )
    cells = CELLS
    kept = ["both", "n_found", *(["found"] if recover else [])]
    solved = materialize(_peel(_summed_difference(digests, cells), cells, recover))
    results = solved.where("n_found is not null").select("pair", "part", *kept)
    failed = solved.where("n_found is null").select("pair", "part")
    left = digests.join(failed, ["pair", "part"]).groupBy("pair", "part").agg(
        F.collect_list(F.when(F.col("n") > 0, F.col("digest"))).alias("a"),
        F.collect_list(F.when(F.col("n") < 0, F.col("digest"))).alias("b"),
    )
    while not failed.isEmpty():
        cells *= GROWTH
        tried = with_evaluated_once(left, "_a", sketch("a", cells))
        tried = with_evaluated_once(tried, "_b", sketch("b", cells))
        tried = with_evaluated_once(tried, "_cells", difference("_a", "_b")).drop("_a", "_b")
        tried = materialize(_peel(tried.withColumn("both", F.size("a") + F.size("b")), cells, recover))
        results = results.unionByName(tried.where("n_found is not null").select("pair", "part", *kept))
        left = failed = tried.where("n_found is null").select("pair", "part", "a", "b")
    found = [F.flatten(F.collect_list("found")).alias("found")] if recover else []
    whole = results.groupBy("pair").agg(F.sum("both").alias("both"), F.sum("n_found").alias("n_found"), *found)
    n = F.col("n_found")
    likeness = F.when(F.col("both") == 0, 1.0).otherwise((F.col("both") - n) / (F.col("both") + n))
    return whole.select("pair", *kept[2:], likeness.alias("likeness"))


def with_following(docs: DataFrame, *carried: str) -> DataFrame:
    """Add ``following``, a struct of the ``carried`` columns of the next row in the order of ``doc_id``.

    The last row is followed by the first.  Rows with the same id follow each
    other by the hash of their text, and a null id comes first.  Ranges of ids
    are put in order separately; the first row of each also closes the range before it.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    rows = docs.withColumn("_key", key).withColumn("_tie", F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil((size + 1) / RANGE_BYTES)
    cuts = rows.select(F.percentile_approx("_key", [i / n for i in range(1, n)], 100 * n)).first()[0] if n > 1 else []
    splits = [float("-inf"), *sorted({float(c) for c in cuts or []}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_number", outputCol="_range") if len(splits) > 2 else None
    rows = rows.withColumn("_number", F.col("_key").cast("double"))
    rows = (ranged.transform(rows) if ranged else rows.withColumn("_range", F.lit(0.0))).drop("_number")
    # One row per range.
    firsts = rows.groupBy("_range").agg(F.min(F.struct("_key", "_tie")).alias("_first"))
    before = F.lag("_range").over(Window.orderBy("_range"))
    last = F.max("_range").over(Window.partitionBy())
    firsts = firsts.select(F.col("_range").alias("_of"), "_first", F.coalesce(before, last).alias("_before"))
    placed = rows.join(F.broadcast(firsts), F.col("_range") == F.col("_of"))
    closing = F.when(F.struct("_key", "_tie") == F.col("_first"), F.struct(F.lit(True).alias("closing"), F.col("_before").alias("range")))
    own = F.struct(F.lit(False).alias("closing"), F.col("_range").alias("range"))
    twice = placed.withColumn("_at", F.explode(F.array_compact(F.array(own, closing))))
    order = Window.partitionBy("_at.range").orderBy("_at.closing", "_key", "_tie")
    following = F.lead(F.struct(*carried)).over(order)
    return twice.withColumn("following", following).where("not _at.closing").select(*docs.columns, "following")


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare it with that and with the next document.

    The edited version ends with the beginning of the next document in place of
    its own second half.  A null text is an empty one.
    """
    docs = read_documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_evaluated_once(docs, "digests", paragraph_digests(F.col("text")))
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("following.text", F.lit(1), half))
    versions = with_evaluated_once(with_following(docs, "text", "digests"), "edited", edited)
    versions = materialize(
        versions.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            n_chars.cast("long").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            "digests",
            paragraph_digests(F.col("edited")).alias("edited_digests"),
            F.col("following.digests").alias("next_digests"),
        )
    )
    others = F.array(
        F.struct(F.lit("edited").alias("other"), F.col("edited_digests").alias("b")),
        F.struct(F.lit("next").alias("other"), F.col("next_digests").alias("b")),
    )
    pairs = versions.select("row", F.col("digests").alias("a"), F.inline(others)).select(F.struct("row", "other").alias("pair"), "a", "b")
    likeness = differing_paragraphs(pairs, recover=False).groupBy("pair.row").agg(
        *[F.max(F.when(F.col("pair.other") == other, F.col("likeness"))).alias(f"near_{other}") for other in ("edited", "next")]
    )
    return versions.join(likeness, "row").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint("digests").alias("fingerprint"),
        fingerprint("edited_digests").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
