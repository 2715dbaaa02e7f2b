"""Exact quantiles per group, found by counting instead of gathering values.

Spark's ``percentile`` keeps every distinct value of a group in one task.
Here each wanted rank starts with the whole range of its group.  A pass counts
the values in equal parts of every range that is still open and keeps the part
that holds the rank, until that part is a single value.  A task sees counts of
parts only, so its memory does not depend on the number of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.session import discard, materialize

#: Parts of a range per pass.  Values on a grid of 0.001 within +-30 take two passes.
PARTS = 256


def exact_quantiles(values: DataFrame, keys: list[str], probs: list[float], parts: int = PARTS) -> DataFrame:
    """Continuous quantiles (linear interpolation) of ``value``: one row of ``keys``, ``n``, ``p`` and ``q`` each.

    Null values are ignored, as are groups that have no others; all others must be
    finite.  Keys must not be null.  ``values`` is read once more per pass, so
    pass a written table.  There may be many rows but only few groups, because
    the ranges (at most two per group and probability) are broadcast.
    """
    values = values.select(*keys, "value").where("value is not null")
    groups = materialize(values.groupBy(*keys).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")))
    position = F.col("p") * (F.col("n") - 1)
    wanted = groups.withColumn("p", F.explode(F.array(*map(F.lit, probs)))).withColumn("position", position)
    around = F.array_distinct(F.array(F.floor("position"), F.ceil("position")))
    wanted = wanted.select(*keys, "n", "p", "position", F.explode(around).alias("rank"))

    ranks = materialize(wanted.join(groups.drop("n"), keys).select(*keys, "rank", "low", "high", F.lit(0).cast("long").alias("below")).distinct())
    passes = [ranks]
    ranges = groups.select(*keys, "low", "high", F.lit(0).cast("long").alias("below"))
    inside = values.join(F.broadcast(ranges), keys)
    while not ranks.where("low < high").isEmpty():
        share = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
        part = F.least(F.floor(share * parts), F.lit(parts - 1)).alias("part")
        inside = inside.where("low < high").select(*keys, "value", F.col("low").alias("start"), "below", part)
        counts = inside.groupBy(*keys, "start", "below", "part").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        # At most ``parts`` rows per range.
        upto = F.sum("n").over(Window.partitionBy(*keys, "start").orderBy("part"))
        counts = counts.withColumn("below", F.col("below") + upto - F.col("n"))
        still_open = ranks.where("low < high").select(*keys, "rank", F.col("low").alias("start"))
        holds_rank = (F.col("below") <= F.col("rank")) & (F.col("rank") < F.col("below") + F.col("n"))
        ranks = materialize(still_open.join(counts, [*keys, "start"]).where(holds_rank).drop("n"))
        passes.append(ranks)
        narrowed = ranks.where("low < high").drop("rank").distinct()
        inside = inside.drop("below").join(F.broadcast(narrowed), [*keys, "start", "part"])

    found = passes[0].where("low = high").select(*keys, "rank", "low")
    for later in passes[1:]:
        found = found.union(later.where("low = high").select(*keys, "rank", "low"))
    weight = F.when(F.col("position") == F.col("rank"), 1.0).otherwise(1 - F.abs(F.col("position") - F.col("rank")))
    between = F.sum(weight * F.col("low"))
    quantiles = materialize(
        wanted.join(found, [*keys, "rank"]).groupBy(*keys, "n", "p").agg(
            F.when(F.min("low") == F.max("low"), F.min("low")).otherwise(between).alias("q")
        )
    )
    discard(groups, *passes)
    return quantiles
