"""Ingest jobs for user-supplied readings: JSON messages and uploaded CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwatch.plans.inputs import bounds
from gearwatch.sources import csv_lines, messages
from gearwatch.sources.tables import read_csv_lines, read_messages


def ingest_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the message payloads, one per reading from its first arrival."""
    return messages.ingest_json_messages(read_messages(spark, data_dir), bounds(spark, data_dir))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload cannot give a valid reading, with a reason."""
    return messages.quarantine_messages(read_messages(spark, data_dir), bounds(spark, data_dir))


def ingest_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the uploaded CSV lines, read by each file's own header."""
    return csv_lines.ingest_csv_readings(read_csv_lines(spark, data_dir), bounds(spark, data_dir))


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV data lines that fail parsing or validation, with a reason."""
    return csv_lines.quarantine_csv_lines(read_csv_lines(spark, data_dir), bounds(spark, data_dir))
