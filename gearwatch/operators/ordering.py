"""Running totals and positions over a global order, without a single-task window.

A window with no partition key moves every row into one task.  Here the rows
are range-partitioned by the order columns, so the number of ranges follows
the session's shuffle partitions and no task sorts more than its range.  Each
range is summed on its own, and the totals of the ranges before it (one row
per range) are added by a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.session import materialize


def running_totals(
    df: DataFrame, order_col: str, sum_cols: list[str], tie_cols: list[str] | None = None, descending: bool = False
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum in order) for each of ``sum_cols``.

    The order is ``order_col`` (ascending, or descending when asked) and then
    ``tie_cols`` ascending; rows must be unique in that order.
    """
    key = -F.col(order_col) if descending else F.col(order_col)
    placed = ordered_positions(df.withColumn("_order_key", key), "_order_key", *(tie_cols or []))
    upto = Window.partitionBy("_run").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range.
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_run").agg(*[F.sum(c).alias(f"_total_{c}") for c in sum_cols])
    offsets = totals.select("_run", *[F.coalesce(F.sum(f"_total_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in sum_cols])
    summed = placed.select("*", *[F.sum(c).over(upto).alias(f"_upto_{c}") for c in sum_cols]).join(F.broadcast(offsets), "_run")
    return summed.select(*df.columns, *[(F.col(f"_upto_{c}") + F.col(f"_before_{c}")).alias(f"cum_{c}") for c in sum_cols])


def ordered_positions(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``position`` (from 0, without gaps) in ascending order of the key columns, nulls first.

    Rows are range-partitioned by the keys, so no task sees more than its
    range however many rows there are; rows that are equal in every key take
    neighbouring positions.  ``_run`` names the range a row was sorted in.
    The rows are written once, which fixes the positions.
    """
    place = F.monotonically_increasing_id()  # the partition in the upper bits, the row within it in the lower 33
    written = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", place))
    placed = written.withColumn("_run", F.shiftright("_place", 33))
    # One row per partition of the sort.
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_run").count().select("_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), "_run").withColumn("position", F.col("_start") + within).drop("_place", "_start")
