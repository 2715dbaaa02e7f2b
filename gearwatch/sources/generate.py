"""Synthetic labelled corpus: healthy and damaged readings drawn from channel_specs.

Each value is a deterministic function of (seed, channel, id): two uniforms
from the md5 digest of '<seed>:<channel>:<id>' feed a Box-Muller normal,
which is clamped to the class bounds and snapped to the 0.001 grid.  Rows
come from ``spark.range``, so generation is spread over all executors and
no value depends on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch import CHANNELS, DAMAGED, DEFAULT_SEED, HEALTHY
from gearwatch.sources.tables import collect_specs

N_HEALTHY = 24_000_000
N_DAMAGED = 250_000


def generate_corpus(
    spark: SparkSession,
    specs: DataFrame,
    n_healthy: int = N_HEALTHY,
    n_damaged: int = N_DAMAGED,
    seed: int = DEFAULT_SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """HEALTHY rows get ids 0..n_healthy-1, DAMAGED rows the next n_damaged ids.

    The standard normal draw of a channel depends only on (seed, channel,
    id), so it is computed once per row and channel; only the class's mean,
    stddev and bounds (literals) differ between the classes.
    """
    by_key = {(s.channel, s.reading_type): s for s in collect_specs(specs)}
    missing = [(c, k) for c in CHANNELS for k in (HEALTHY, DAMAGED) if (c, k) not in by_key]
    if missing:
        raise ValueError(f"channel specification lacks {missing}")
    rows = spark.range(0, n_healthy + n_damaged, numPartitions=num_partitions)
    healthy = F.col("id") < F.lit(n_healthy)

    def per_class(attr: str, channel: str) -> Column:
        return F.when(healthy, F.lit(getattr(by_key[(channel, HEALTHY)], attr))).otherwise(
            F.lit(getattr(by_key[(channel, DAMAGED)], attr))
        )

    # First the eight digests (one md5 per row and channel, kept as columns so
    # each is computed once), then the values derived from them.
    id_text = F.col("id").cast("string")
    digested = rows.select(
        "id", *[F.md5(F.concat(F.lit(f"{seed}:{c}:"), id_text)).alias(f"_h_{c}") for c in CHANNELS]
    )
    scale = F.lit(4294967296.0)
    cols = [F.col("id")]
    for c in CHANNELS:
        h = F.col(f"_h_{c}")
        u1 = (F.conv(F.substring(h, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / scale
        u2 = (F.conv(F.substring(h, 9, 8), 16, 10).cast("double") + F.lit(0.5)) / scale
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
        x = per_class("mean", c) + per_class("stddev", c) * z
        clamped = F.least(F.greatest(x, per_class("min_value", c)), per_class("max_value", c))
        cols.append((F.floor(clamped * F.lit(1000.0) + F.lit(0.5)) / F.lit(1000.0)).alias(c))
    cols.append(F.when(healthy, F.lit(HEALTHY)).otherwise(F.lit(DAMAGED)).alias("ReadingType"))
    return digested.select(*cols)


def mix_rows(corpus: DataFrame, num_partitions: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded random order without a global sort: a hash shuffle into partitions, then a seeded sort within each.

    Both classes land in every partition in proportion, and the order is
    the same on every run with the same partition count.
    """
    order = F.xxhash64(F.lit(seed), F.lit("shuffle"), F.col("id"))
    return corpus.repartition(num_partitions, "id").sortWithinPartitions(order, "id")


def reset_database(spark: SparkSession, database: str, location: str, drop: bool = False) -> None:
    """Create the database if needed; drop it first (with its tables) only when asked."""
    if drop:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def land_corpus(spark: SparkSession, corpus: DataFrame, database: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite the bronze table with the corpus and read it back."""
    name = f"`{database}`.`{table}`"
    corpus.write.format(fmt).mode("overwrite").saveAsTable(name)
    return spark.table(name)


def corpus_sql(n_healthy: int = N_HEALTHY, n_damaged: int = N_DAMAGED, seed: int = DEFAULT_SEED) -> str:
    """Reference SQL (DuckDB dialect) of the corpus over channel_specs."""
    parts = []
    for c in CHANNELS:
        h = f"md5('{seed}:{c}:' || CAST(r.id AS VARCHAR))"
        u1 = f"((('0x' || substr({h}, 1, 8))::BIGINT + 0.5) / 4294967296.0)"
        u2 = f"((('0x' || substr({h}, 9, 8))::BIGINT + 0.5) / 4294967296.0)"
        s = f"(SELECT * FROM channel_specs WHERE channel = '{c}' AND reading_type = r.ReadingType)"
        z = f"(sqrt(-2.0 * ln({u1})) * cos(2.0 * pi() * {u2}))"
        parts.append(
            f"(SELECT floor(least(greatest(s.mean + s.stddev * {z}, s.min_value), s.max_value) * 1000.0 + 0.5) / 1000.0"
            f" FROM {s} s) AS {c}"
        )
    return f"""
WITH r AS (
  SELECT range AS id, CASE WHEN range < {n_healthy} THEN 'HEALTHY' ELSE 'DAMAGED' END AS ReadingType
  FROM range(0, {n_healthy + n_damaged})
)
SELECT r.id, {", ".join(parts)}, r.ReadingType FROM r
"""
