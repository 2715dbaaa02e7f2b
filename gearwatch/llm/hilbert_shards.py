"""Shards whose files can be skipped on several metadata columns at once.

Documents are ordered along a Hilbert curve through the space of their
quantised metadata, and the curve is cut into runs of nearly equal bytes.  A
run is compact in every dimension, so the minimum and maximum that Parquet
keeps for each file let a reader skip most shards whichever column it filters
on; a plain sort would serve its first column only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.llm.corpus import read_documents
from gearwatch.operators.ordering import ordered_positions, running_totals
from gearwatch.session import materialize, ship_package

BITS = 5
SHARDS = 40


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates below ``2**bits``.

    Skilling's transform: undo the excess work of the Gray code from the
    highest bit down, then interleave the bits of all dimensions.
    """
    x = coordinates.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        q, low = 1 << bit, (1 << bit) - 1
        for i in range(dims):
            inverted = (x[i] & q) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[dims - 1] & (1 << bit)) != 0, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


def cut_points(df: DataFrame, column: str, cells: int) -> list:
    """At most ``cells - 1`` values, in order, that begin new cells of similar row counts.

    Texts are cut by their rank among all values, however long a beginning they share.
    """
    if df.schema[column].dataType != T.StringType():
        probabilities = [i / cells for i in range(1, cells)]
        found = df.select(F.percentile_approx(F.col(column).cast("double"), probabilities, 100 * cells)).first()[0]
        return sorted(set(found or []))
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ranked = running_totals(counts, "value", ["n"])
    total = ranked.agg(F.max("cum_n")).first()[0]
    cell = F.floor((F.col("cum_n") - F.col("n") / 2) * cells / F.lit(total))
    return sorted(r[1] for r in ranked.groupBy(cell).agg(F.min("value")).collect())[1:]  # one row per cell


def with_hilbert_index(df: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """Add ``hilbert``, the position of each row's ``dimensions`` along the curve.

    Each dimension is cut into at most ``2**bits`` cells of similar row counts.
    A null lies in the lowest cell.
    """
    ship_package(df.sparkSession)

    def cell(column: str) -> Column:
        cuts = cut_points(df, column, 1 << bits)
        if not cuts:
            return F.lit(0)
        return F.when(F.col(column).isNull(), 0).otherwise(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(column))))

    @F.pandas_udf("long")
    def place(points: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(points.to_numpy()), bits))

    return df.withColumn("hilbert", place(F.array(*map(cell, dimensions))))


def cut_into_shards(df: DataFrame, size: str, shards: int, *order: str) -> DataFrame:
    """Add ``shard`` and ``slot``: runs of nearly equal total ``size`` in the given order.

    A row belongs to the shard in which its middle byte falls, so a shard's
    size is off the mean by no more than one row.  ``slot`` counts a shard's
    rows from 0.  More shards than rows leave some shards empty.
    """
    placed = ordered_positions(df, *order)
    # One row per partition of the sort.
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_run").agg(F.sum(size).alias("_bytes"))
    starts = totals.select(
        "_run",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_run_start"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    upto = Window.partitionBy("_run").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_run_start") + F.sum(size).over(upto) - F.col(size) / 2
    cut = placed.join(F.broadcast(starts), "_run").withColumn(
        "shard", F.least(F.floor(middle * shards / F.greatest("_total", F.lit(1))), F.lit(shards - 1)).cast("int")
    )
    # At most one row per shard.
    firsts = cut.groupBy("shard").agg(F.min("position").alias("_first"))
    return cut.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("position") - F.col("_first")).select(
        *df.columns, "shard", "slot"
    )


def write_shards(df: DataFrame, folder: str) -> None:
    """Write rows that carry ``shard`` and ``slot`` as one file per shard, in slot order."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of nearly equal bytes along a curve of source, language and length.

    A document weighs its UTF-8 bytes and 16 bytes of overhead; a null text has
    none.  Only this metadata is sorted, never the texts.  Documents with the
    same metadata follow in the order of their ids, and repeated rows stay
    apart, each with a slot of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = materialize(
        read_documents(spark, data_dir).select(
            "doc_id",
            "source",
            "lang",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
    )
    curve = with_hilbert_index(sized, ["source", "lang", "size"])
    return cut_into_shards(curve, "size", SHARDS, "hilbert", "doc_id", "text_crc32").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hilbert",
    )
