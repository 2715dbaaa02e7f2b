"""Structured Streaming over the reading message feed.

``land_message_stream`` appends every message, parsed and judged, to a landed
table.  Spark's file sink commits each micro-batch once, so a stopped or
replayed batch leaves no copies.  Redelivered readings are settled when the
table is read: of all copies the earliest arrival counts, in whatever order the
files came in.  No state has to remember every reading.

Enriched readings are streamed on from the landed table in the same way.  Scores
go to a table keyed by reading, so a copy is never scored again.  For windows the
landed table is partitioned by day: they are added up once their last reading
must have arrived, each is appended once, and only days with open windows are read.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch import CHANNELS
from gearwatch.functions.expressions import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from gearwatch.operators.assets import with_attributes
from gearwatch.operators.bronze import latest_by
from gearwatch.operators.merged_table import MergedTable
from gearwatch.operators.metrics import FLAG_THRESHOLD
from gearwatch.operators.training import damaged_index, positive_probability
from gearwatch.session import _fs_path, committed_subdirs, discard, materialize
from gearwatch.sources.messages import (
    classify_messages,
    first_arrivals,
    quarantined_messages,
    valid_message_readings,
)
from gearwatch.sources.tables import MESSAGE_SCHEMA, ChannelBounds

#: Message files that one micro-batch reads at most.
FILES_PER_BATCH = 1_000

#: A parsed message: its typed fields, where it stood in the feed, and why it was rejected, if it was.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("_reading_id", T.LongType()),
        T.StructField("_asset_id", T.LongType()),
        T.StructField("_ts", T.TimestampType()),
        *[T.StructField(f"_{c}", T.DoubleType()) for c in CHANNELS],
        T.StructField("_label", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

#: Landed messages by the UTC day of their reading; rejected ones have none.
LANDED_BY_DAY_SCHEMA = T.StructType([*LANDED_SCHEMA.fields, T.StructField("event_day", T.DateType())])

#: One row per scored reading; ``content`` tells copies of it from another reading under its id.
SCORE_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("probability_damaged", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("content", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("msg_id", T.LongType()),
    ]
)


def message_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The message table at ``path`` (a Parquet file or folder of files) as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def run_available_now(writer, timeout_s: int | None = None) -> None:
    """Start a stream that processes everything available, then stops; re-raise its failure."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def append_stream(df: DataFrame, out_dir: str, name: str, partition_by: str | None = None) -> str:
    """Append a stream to the table ``name`` in ``out_dir``, going on where its checkpoint stands; return its folder."""
    path = os.path.join(out_dir, name)
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
        .outputMode("append")
    )
    run_available_now(writer.partitionBy(partition_by) if partition_by else writer)
    return path


def land_message_stream(messages: DataFrame, bounds: ChannelBounds, out_dir: str) -> str:
    """Parse and judge all messages that the stream has not landed yet; return the landed table's folder."""
    return append_stream(classify_messages(messages, bounds).select(*LANDED_SCHEMA.names), out_dir, "landed")


def land_messages_by_day(messages: DataFrame, bounds: ChannelBounds, out_dir: str) -> str:
    """As ``land_message_stream``, in partitions by the day of the reading."""
    parsed = classify_messages(messages, bounds).select(*LANDED_SCHEMA.names)
    valid_day = F.when(F.col("reason").isNull(), utc_date(F.col("_ts")))
    return append_stream(parsed.withColumn("event_day", valid_day), out_dir, "landed_by_day", "event_day")


def landed_readings(spark: SparkSession, landed: str) -> DataFrame:
    """One row per valid reading of the landed table, from its earliest arrival."""
    return first_arrivals(valid_message_readings(spark.read.schema(LANDED_SCHEMA).parquet(landed)))


def landed_quarantine(spark: SparkSession, landed: str) -> DataFrame:
    """The rejected messages of the landed table."""
    return quarantined_messages(spark.read.schema(LANDED_SCHEMA).parquet(landed))


def landed_stream(spark: SparkSession, landed: str) -> DataFrame:
    """Every valid copy of a reading as it lands; what is made of them keeps ``arrival_ts`` and ``msg_id``."""
    return valid_message_readings(spark.readStream.schema(LANDED_SCHEMA).parquet(landed))


def settled(appended: DataFrame) -> DataFrame:
    """A table made from ``landed_stream`` with one row per reading, from its earliest arrival."""
    columns = [c for c in appended.columns if c not in ("arrival_ts", "msg_id")]
    return latest_by(appended, "reading_id", ["arrival_ts", "msg_id"], columns, earliest=True)


def scores_table(spark: SparkSession, out_dir: str) -> MergedTable:
    def earliest(rows: DataFrame) -> DataFrame:
        return latest_by(rows, "reading_id", ["arrival_ts", "msg_id"], earliest=True)

    return MergedTable(spark, os.path.join(out_dir, "scores"), SCORE_SCHEMA, earliest)


def score_stream(readings: DataFrame, model: PipelineModel, out_dir: str) -> MergedTable:
    """Score streamed readings with a fitted pipeline and merge them into the scores table in ``out_dir``.

    Only readings that the table does not hold yet meet the model.  A micro-batch
    is complete in the table or not there at all, and one that Spark replays
    after a stop is known by its number.  The payload's class label is ignored.
    """
    table = scores_table(readings.sparkSession, out_dir)

    def merge_scores(batch: DataFrame, number: int) -> None:
        if number <= table.last_batch():
            return
        content = F.xxhash64("asset_id", "ts", *CHANNELS)
        known = table.read().select("reading_id", F.struct(*[c for c in SCORE_SCHEMA.names if c != "reading_id"]).alias("known"))
        arrived = first_arrivals(batch).drop("ReadingType").withColumn("content", content)
        earlier = F.struct("arrival_ts", "msg_id") < F.struct("known.arrival_ts", "known.msg_id")
        new = materialize(arrived.join(known, "reading_id", "left").where(F.col("known").isNull() | earlier))
        copied = F.coalesce(F.col("known.content") == F.col("content"), F.lit(False))
        scored = positive_probability(model.transform(new.where(~copied)), damaged_index(model)).withColumn(
            "prediction", (F.col("probability_damaged") > 0.5).cast("int")
        )
        # An earlier copy of a scored reading takes over its score.
        moved = new.where(copied).withColumns({c: F.col(f"known.{c}") for c in ("probability_damaged", "prediction")})
        table.append(scored.select(*SCORE_SCHEMA.names).unionByName(moved.select(*SCORE_SCHEMA.names)), number)
        discard(new)

    checkpoint = os.path.join(out_dir, "_checkpoints", "scores")
    run_available_now(readings.writeStream.foreachBatch(merge_scores).option("checkpointLocation", checkpoint))
    return table


def enrich_stream(readings: DataFrame, master: DataFrame, columns: list[str]) -> DataFrame:
    """Stream-static left join to the current master table."""
    return with_attributes(readings, master.select("asset_id", *columns), "asset_id", columns)


def class_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy("ReadingType").agg(F.count(F.lit(1)).alias("n"))


def quarantine_summary(landed: DataFrame) -> DataFrame:
    """Rejected messages per partition and reason, beside all messages of the partition."""
    counts = landed.groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("n"))
    # From here on one row per partition and reason.
    totals = counts.groupBy("partition").agg(F.sum("n").alias("n_messages"))
    return counts.where("reason is not null").join(totals, "partition").select("partition", "reason", "n", "n_messages")


def turbine_status(scores: DataFrame) -> DataFrame:
    """Each turbine's newest reading and its predicted condition; a late reading counts but replaces no newer one."""
    newest = F.max_by(F.struct("reading_id", "ts", "probability_damaged", "prediction"), F.struct("ts", "reading_id"))
    return scores.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("n_damaged"), newest.alias("last")
    ).select(
        "asset_id", "n", "n_damaged", F.col("last.reading_id").alias("last_reading_id"), F.col("last.ts").alias("last_ts"),
        F.col("last.probability_damaged").alias("probability_damaged"), F.col("last.prediction").alias("prediction"),
    )


def window_stats(readings: DataFrame, window_us: int, lateness_us: int) -> DataFrame:
    """Per turbine and tumbling event-time window: counts and AN9 statistics of the readings that came in time.

    A reading counts only if it arrived no later than ``deadline``, the window's end plus ``lateness_us``.
    """
    start_us = F.floor(F.unix_micros("ts") / F.lit(window_us)).cast("long") * F.lit(window_us)
    timed = readings.where("asset_id is not null and ts is not null").select(
        "asset_id",
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(window_us)).alias("window_end"),
        F.timestamp_micros(start_us + F.lit(window_us + lateness_us)).alias("deadline"),
        "AN9",
        "arrival_ts",
    )
    return timed.where("arrival_ts <= deadline").groupBy("asset_id", "window_start", "window_end", "deadline").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.abs("AN9") > FLAG_THRESHOLD).alias("n_flagged"),
        F.avg("AN9").alias("an9_mean"),
        F.max(F.abs("AN9")).alias("an9_max_abs"),
    )


def hourly_window_stats(readings: DataFrame, lateness_hours: int = 1) -> DataFrame:
    return window_stats(readings, MICROS_PER_HOUR, lateness_hours * MICROS_PER_HOUR).drop("n_flagged")


def daily_damage_alerts(
    readings: DataFrame, min_readings: int = 5, min_share: float = 0.25, lateness_hours: int = 6
) -> DataFrame:
    stats = window_stats(readings, MICROS_PER_DAY, lateness_hours * MICROS_PER_HOUR)
    share = F.col("n_flagged") / F.col("n")
    return stats.drop("an9_mean", "an9_max_abs").withColumn("flagged_share", share).where(
        (F.col("n") >= min_readings) & (F.col("flagged_share") >= min_share)
    )


@dataclass(frozen=True)
class Windows:
    """A kind of windows: how they are made from readings, and how long after its start one can still change."""

    make: Callable[[DataFrame], DataFrame]
    open_hours: int


HOURLY_STATS = Windows(hourly_window_stats, 1 + 1)
DAILY_ALERTS = Windows(daily_damage_alerts, 24 + 6)


def append_final_windows(
    spark: SparkSession, landed: str, windows: Windows, out_dir: str, feed_ended: bool = False, disorder_hours: int = 24
) -> tuple[DataFrame, DataFrame]:
    """Append the windows that can no longer change to the table in ``out_dir``; return that table and the open windows.

    ``landed`` is partitioned by day, and only days that may hold open windows
    are read.  A window is final once its deadline lies ``disorder_hours``
    behind the latest arrival, which is how far the files of the feed may come
    out of order.  ``feed_ended`` makes all windows final that are there.  Each
    call writes the windows between its own mark and that of the last complete
    one to a folder named for it, so a stopped call is made up for by the next.
    Copies of a reading have the same event time, so they meet in one window.
    """
    done = committed_subdirs(spark, out_dir, "upto=")
    days = spark.read.schema(LANDED_BY_DAY_SCHEMA).parquet(landed).where("event_day is not null")
    if done:
        first_open = int(done[-1]) - windows.open_hours * MICROS_PER_HOUR
        days = days.where(F.col("event_day") >= F.lit(datetime.date(1970, 1, 1) + datetime.timedelta(microseconds=first_open)))
    found = windows.make(first_arrivals(valid_message_readings(days)))
    if done:
        found = found.where(F.unix_micros("deadline") >= int(done[-1]))
    if feed_ended:
        latest = found.agg(F.unix_micros(F.max("deadline"))).first()[0]
        mark = 0 if latest is None else latest + 1
    else:
        latest = days.agg(F.unix_micros(F.max("arrival_ts"))).first()[0]
        mark = max((latest or 0) - disorder_hours * MICROS_PER_HOUR, 0)
    if mark and (not done or int(done[-1]) < mark):
        final = found.where(F.unix_micros("deadline") < mark).drop("deadline")
        final.write.mode("overwrite").parquet(os.path.join(out_dir, f"upto={mark:020d}"))
        done.append(f"{mark:020d}")
    schema = found.drop("deadline").schema
    folders = [os.path.join(out_dir, f"upto={name}") for name in done]
    appended = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    still_open = found.where(F.unix_micros("deadline") >= (int(done[-1]) if done else 0)).drop("deadline")
    return appended, still_open


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the final results of the streams, over
# reading_messages, channel_specs and asset_records.

def _stream_cte() -> str:
    from gearwatch.sources.asset_records import PARSED_RECORDS_CTE_SQL
    from gearwatch.sources.messages import CLASSIFIED_MESSAGES_CTE_SQL

    return CLASSIFIED_MESSAGES_CTE_SQL.rstrip() + ",\n" + PARSED_RECORDS_CTE_SQL.strip()[len("WITH"):] + "\n"


STREAM_CLASS_COUNTS_SQL = _stream_cte() + "SELECT ReadingType, count(*) AS n FROM message_readings GROUP BY 1"

DAMAGE_ALERTS_STREAM_SQL = _stream_cte() + """
, w AS (
  SELECT *, make_timestamptz(epoch_us(ts) // 86400000000 * 86400000000) AS window_start
  FROM message_readings WHERE asset_id IS NOT NULL AND ts IS NOT NULL
), c AS (
  SELECT asset_id, window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS n,
    count(*) FILTER (WHERE abs(AN9) > 5) AS n_flagged
  FROM w WHERE arrival_ts <= window_start + INTERVAL 30 HOUR GROUP BY asset_id, window_start
)
SELECT asset_id, window_start, window_end, n, n_flagged, n_flagged / n AS flagged_share
FROM c WHERE n >= 5 AND n_flagged / n >= 0.25
"""

STREAM_ASSET_WINDOW_STATS_SQL = _stream_cte() + """
, w AS (
  SELECT *, make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS window_start
  FROM message_readings WHERE asset_id IS NOT NULL AND ts IS NOT NULL
)
SELECT asset_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n,
  avg(AN9) AS an9_mean, max(abs(AN9)) AS an9_max_abs
FROM w WHERE arrival_ts <= window_start + INTERVAL 2 HOUR GROUP BY asset_id, window_start
"""

STREAM_ENRICHED_READINGS_SQL = _stream_cte() + f"""
SELECT r.reading_id, r.asset_id, r.ts, {", ".join(f"r.{c}" for c in CHANNELS)}, r.ReadingType,
  m.oem, m.model, m.gearbox_manufacturer, m.last_maintenance_date
FROM message_readings r LEFT JOIN current_master m ON r.asset_id = m.asset_id
"""

STREAM_QUARANTINE_SUMMARY_SQL = _stream_cte() + """
SELECT "partition", reason, n, n_messages
FROM (SELECT "partition", reason, count(*) AS n, sum(count(*)) OVER (PARTITION BY "partition")::BIGINT AS n_messages
      FROM classified_messages GROUP BY 1, 2)
WHERE reason IS NOT NULL
"""
