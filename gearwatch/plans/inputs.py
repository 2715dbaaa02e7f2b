"""Common inputs of the jobs: the bronze view and the channel bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators.bronze import current_readings, valid_current_readings
from gearwatch.sources.tables import ChannelBounds, channel_bounds, read_channel_specs, read_readings


def bounds(spark: SparkSession, data_dir: str) -> ChannelBounds:
    return channel_bounds(read_channel_specs(spark, data_dir))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current readings of the raw table, as a lazy DataFrame."""
    return valid_current_readings(read_readings(spark, data_dir), bounds(spark, data_dir))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every reading, valid or not."""
    return current_readings(read_readings(spark, data_dir))
