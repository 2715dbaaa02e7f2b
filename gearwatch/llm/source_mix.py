"""Mix sources to target weights by thresholds on a hash, without sorting documents.

Every document has a fixed hash.  A source's budget beyond whole passes over it
is met by the documents whose hash lies below a threshold; a larger budget
raises the threshold and so only adds documents.  The threshold comes from
histograms of words by hash bucket: the bucket in which the budget runs out is
split again, until it is too small to matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearwatch.llm.corpus import read_documents, word_count
from gearwatch.session import materialize

MOST_REPEATS = 3
BUCKET_BITS = 10
LEVELS = 4
HASH_BITS = BUCKET_BITS * LEVELS


def mix_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = MOST_REPEATS) -> dict:
    """The size to take from each source: the whole total by weight, at most ``most`` times what a source has.

    What a source can't give is shared among the others by weight, until no
    share is above its source's limit.
    """
    targets, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > most * sizes[s]}
        for s in full or open_sources:
            targets[s] = most * float(sizes[s]) if full else share * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def mix_plan(sized: DataFrame, weight_of: Callable[[list], dict], most: float = MOST_REPEATS) -> DataFrame:
    """One row per source: its size, its target, the whole passes over it and the hash threshold for the rest.

    ``sized`` has ``source``, ``size`` and ``hash`` for every document and is
    read several times.  ``weight_of`` maps the list of sources to their
    weights, so there are no more sources than a caller can weigh.
    """
    spark = sized.sparkSession
    sizes = {r["source"]: r["size"] or 0 for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = mix_targets(sizes, weight_of(list(sizes)), most)
    rows = [(s, sizes[s], targets[s], int(targets[s] // max(sizes[s], 1))) for s in sizes]
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, passes int")
    edge = plan.select(
        F.col("source").alias("_source"),
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("_left"),
        F.lit(0).cast("long").alias("_bucket"),
    )
    for level in range(LEVELS):
        below = HASH_BITS - BUCKET_BITS * (level + 1)
        in_edge = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("hash", below + BUCKET_BITS) == F.col("_bucket"))
        histogram = (
            sized.join(F.broadcast(edge), in_edge)
            .groupBy("_source", "_left", F.shiftright("hash", below).alias("_bucket"))
            .agg(F.sum("size").alias("_size"))
        )
        # At most 2**BUCKET_BITS rows per source.
        upto = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = histogram.withColumn("_upto", F.sum("_size").over(upto)).where(F.col("_upto") > F.col("_left"))
        edge = running.groupBy("_source").agg(F.min(F.struct("_bucket", "_size", "_upto", "_left")).alias("_at")).select(
            "_source",
            (F.col("_at._left") - F.col("_at._upto") + F.col("_at._size")).alias("_left"),
            F.col("_at._bucket").alias("_bucket"),
            F.col("_at._size").alias("_size"),
        )
    # What is left in the last bucket goes to the nearer side.
    threshold = F.col("_bucket") + (2 * F.col("_left") > F.col("_size")).cast("long")
    return plan.join(F.broadcast(edge), F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.struct("source", "source_size", "target", "passes", F.coalesce(threshold, F.lit(0)).alias("threshold")).alias("_mix")
    )


def document_hash(*columns: str) -> Column:
    """The hash that decides which documents a source gives first; rows equal in ``columns`` go together."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def with_times(df: DataFrame, plan: DataFrame, hashed: Column) -> DataFrame:
    """Add ``_mix``, the plan of the row's source, and ``_times``, how often the row is taken."""
    once_more = (hashed < F.col("_mix.threshold")).cast("int")
    return df.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_mix.source"))).withColumn(
        "_times", F.col("_mix.passes") + once_more
    )


def rotating_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, a missing source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(1 + i % 3) for i, s in enumerate(ordered)}


def mix_sources(docs: DataFrame, weight_of: Callable[[list], dict] = rotating_weights) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each repeated as often as the mix takes it.

    Sizes are words.  Null texts and texts without words have no size; they
    follow their hash like the others.  Rows with the same id and text are
    taken or left together.
    """
    size, hashed = word_count("text"), document_hash("doc_id", "text")
    sized = materialize(docs.select("source", size.alias("size"), hashed.alias("hash")))
    # The caller's columns travel in one struct, so none can clash with those used here.
    rows = docs.select("source", F.struct("*").alias("row"), hashed.alias("hash"))
    taken = with_times(rows, mix_plan(sized, weight_of), F.col("hash"))
    return taken.select(F.explode(F.array_repeat("row", F.col("_times"))).alias("row")).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, sources weighing 1, 2, 3 in turn."""
    sized = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size"), document_hash("doc_id", "text").alias("hash")
        )
    )
    return with_times(sized, mix_plan(sized, rotating_weights), F.col("hash")).select(
        "doc_id",
        "size",
        F.col("_mix.source_size").alias("source_size"),
        F.col("_mix.target").alias("target"),
        (F.col("size") * F.col("_times")).alias("taken"),
        "source",
    )
