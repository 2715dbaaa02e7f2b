"""Streaming jobs over the message feed, each run until the available input is consumed.

Every job lands the feed first and works from the landed table.  Tables and
checkpoints live in ``out_dir``: called again with the same folder, a job goes
on where it stopped and reads only new files.  Without one it takes a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators.merged_table import publish
from gearwatch.plans.fleet import current_master
from gearwatch.plans.inputs import bounds
from gearwatch.plans.modelling import deployable_model
from gearwatch.session import table_path, work_dir
from gearwatch.streaming import jobs

STREAM_ENRICH_COLUMNS = ["oem", "model", "gearbox_manufacturer", "last_maintenance_date"]


def _land(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    stream = jobs.message_stream(spark, table_path(data_dir, "reading_messages"))
    return jobs.land_message_stream(stream, bounds(spark, data_dir), out_dir)


def stream_bronze_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the message feed as a bronze table: one row per valid reading, from its first arrival."""
    out_dir = out_dir or work_dir(spark, "stream_bronze_ingest")
    return jobs.landed_readings(spark, _land(spark, data_dir, out_dir))


def score_reading_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Score each streamed reading once with the saved deployable model."""
    out_dir = out_dir or work_dir(spark, "score_reading_stream")
    model = PipelineModel.load(model_dir or deployable_model(spark, data_dir))
    scores = jobs.score_stream(jobs.landed_stream(spark, _land(spark, data_dir, out_dir)), model, out_dir)
    return scores.read().select("reading_id", "asset_id", "ts", "probability_damaged", "prediction")


def _windows(spark: SparkSession, data_dir: str, out_dir: str, windows: jobs.Windows, name: str, feed_ended: bool) -> DataFrame:
    """The windows appended so far, and those still open as they stand now."""
    stream = jobs.message_stream(spark, table_path(data_dir, "reading_messages"))
    landed = jobs.land_messages_by_day(stream, bounds(spark, data_dir), out_dir)
    appended, still_open = jobs.append_final_windows(spark, landed, windows, os.path.join(out_dir, name), feed_ended)
    return appended.unionByName(still_open)


def damage_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed_ended: bool = False
) -> DataFrame:
    """Turbine-day damage alerts: those that are final, then those of days that more messages may still change.

    Final alerts are appended once to ``alerts`` in ``out_dir``; ``feed_ended`` makes the last ones final too.
    """
    return _windows(spark, data_dir, out_dir or work_dir(spark, "damage_alerts_stream"), jobs.DAILY_ALERTS, "alerts", feed_ended)


def stream_asset_window_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed_ended: bool = False
) -> DataFrame:
    """Hourly per-turbine vibration statistics from the stream, with a one-hour lateness limit.

    Final hours are appended once to ``window_stats`` in ``out_dir``; the last
    ones follow as they stand, unless ``feed_ended`` makes them final too.
    """
    out_dir = out_dir or work_dir(spark, "stream_asset_window_stats")
    return _windows(spark, data_dir, out_dir, jobs.HOURLY_STATS, "window_stats", feed_ended)


def stream_class_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count of the readings streamed so far per class label, unlabelled ones included."""
    out_dir = out_dir or work_dir(spark, "stream_class_counts")
    return jobs.class_counts(jobs.landed_readings(spark, _land(spark, data_dir, out_dir)))


def stream_enriched_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streamed readings left-joined to the current turbine master table as they arrive."""
    out_dir = out_dir or work_dir(spark, "stream_enriched_readings")
    readings = jobs.landed_stream(spark, _land(spark, data_dir, out_dir))
    enriched = jobs.enrich_stream(readings, current_master(spark, data_dir), STREAM_ENRICH_COLUMNS)
    return jobs.settled(spark.read.schema(enriched.schema).parquet(jobs.append_stream(enriched, out_dir, "enriched")))


def stream_quarantine_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected messages of the stream per partition and reason, to watch the health of the feed."""
    landed = _land(spark, data_dir, out_dir or work_dir(spark, "stream_quarantine_summary"))
    return jobs.quarantine_summary(spark.read.schema(jobs.LANDED_SCHEMA).parquet(landed))


def live_turbine_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Every turbine's newest streamed reading and its predicted condition, kept as the table ``status`` in ``out_dir``."""
    out_dir = out_dir or work_dir(spark, "live_turbine_status")
    status = jobs.turbine_status(score_reading_stream(spark, data_dir, out_dir, model_dir))
    return publish(status, os.path.join(out_dir, "status"))
