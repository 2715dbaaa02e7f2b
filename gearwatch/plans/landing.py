"""Landing jobs: bronze table, quarantine, daily merges and data-quality reports."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators import bronze as bronze_ops
from gearwatch.operators import combined, quality
from gearwatch.plans.inputs import bounds, current
from gearwatch.session import named_dir, work_dir
from gearwatch.sources.tables import read_csv_lines, read_messages, read_readings


def land_bronze_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the valid current readings as a bronze table (and rejected ones as quarantine); read it back.

    The table in ``out_dir`` is replaced as a whole: until the new one is
    complete, readers get the old one.  Without ``out_dir``, a fresh folder is used.
    """
    out = out_dir or work_dir(spark, "land_bronze_readings")
    return bronze_ops.land_bronze(read_readings(spark, data_dir), bounds(spark, data_dir), out)


def combine_reading_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land batch readings, streamed messages and uploaded CSV lines as one table, and what each source rejects.

    ``out_dir`` gets the tables ``readings`` and ``quarantine``, which
    ``combined_readings`` and ``combined_quarantine`` find in later sessions; by
    default it is a lasting folder of this data folder.
    """
    limits = bounds(spark, data_dir)
    out = out_dir or named_dir(spark, "combined_readings", data_dir)
    return combined.land_sources(
        combined.Sources(read_readings(spark, data_dir), read_messages(spark, data_dir), read_csv_lines(spark, data_dir)),
        limits, out,
    )


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings that fail validation, with the first rule each breaks."""
    return bronze_ops.quarantined_readings(read_readings(spark, data_dir), bounds(spark, data_dir))


def upsert_bronze_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the raw readings into a bronze table one ingest day at a time; return the final table.

    A table already in ``out_dir`` takes up the days it lacks.  The readings
    whose latest version is invalid go to a new ``quarantine`` folder beside it.
    """
    out = out_dir or work_dir(spark, "upsert_bronze_readings")
    merge = bronze_ops.DailyBronzeMerge(spark, os.path.join(out, "bronze"), bounds(spark, data_dir))
    if merge.run(read_readings(spark, data_dir)):
        merge.quarantine().write.parquet(os.path.join(out, f"quarantine-{uuid.uuid4().hex}"))
    return merge.bronze()


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: late arrivals, missing event times and faulty clocks."""
    return quality.late_arrival_report(read_readings(spark, data_dir))


def sensor_fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN, saturated and out-of-range values per turbine and channel."""
    return quality.sensor_fault_summary(current(spark, data_dir), bounds(spark, data_dir))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that landed more than once, telling re-deliveries from corrections."""
    return quality.duplicate_readings_report(read_readings(spark, data_dir))
