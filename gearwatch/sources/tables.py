"""Declared schemas and readers for the input tables.

Every reader applies a declared schema instead of inferring one, so a
changed upstream file fails loudly rather than silently re-typing columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch import CHANNELS, CLASSES
from gearwatch.session import table_path

READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in CHANNELS],
        T.StructField("ReadingType", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

ASSET_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("updated_ts", T.TimestampType()),
        T.StructField("record", T.StringType()),
    ]
)

CHANNEL_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("channel_index", T.IntegerType()),
        T.StructField("reading_type", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("step", T.DoubleType()),
    ]
)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(READING_SCHEMA).parquet(table_path(data_dir, "gearbox_readings"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, "reading_messages"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CSV_LINE_SCHEMA).parquet(table_path(data_dir, "reading_csv_lines"))


def read_asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ASSET_RECORD_SCHEMA).parquet(table_path(data_dir, "asset_records"))


def read_channel_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CHANNEL_SPEC_SCHEMA).parquet(table_path(data_dir, "channel_specs"))


@dataclass(frozen=True)
class ChannelSpec:
    channel: str
    reading_type: str
    mean: float
    stddev: float
    min_value: float
    max_value: float
    step: float


@dataclass(frozen=True)
class ChannelBounds:
    """Widest valid range of each channel over all classes."""

    lo: dict[str, float]
    hi: dict[str, float]

    def within(self, channel: str, col=None):
        c = F.col(channel) if col is None else col
        return (c >= F.lit(self.lo[channel])) & (c <= F.lit(self.hi[channel]))


def collect_specs(specs: DataFrame) -> list[ChannelSpec]:
    """Bring the specification to the driver: one row per known channel and class, the first by ``spec_id``."""
    known = specs.where(F.col("channel").isin(CHANNELS) & F.col("reading_type").isin(*CLASSES))
    one = known.groupBy("channel", "reading_type").agg(F.min_by(F.struct("*"), "spec_id").alias("spec"))
    rows = one.select("spec.*").orderBy("spec_id").collect()
    return [
        ChannelSpec(r["channel"], r["reading_type"], r["mean"], r["stddev"], r["min_value"], r["max_value"], r["step"])
        for r in rows
    ]


def channel_bounds(specs: DataFrame, channels: list[str] = CHANNELS) -> ChannelBounds:
    """Smallest min_value and largest max_value per channel over both classes."""
    # One row per known channel.
    widest = specs.where(F.col("channel").isin(channels)).groupBy("channel").agg(
        F.min("min_value").alias("lo"), F.max("max_value").alias("hi")
    ).collect()
    lo = {r["channel"]: r["lo"] for r in widest}
    hi = {r["channel"]: r["hi"] for r in widest}
    missing = [c for c in channels if c not in lo]
    if missing:
        raise ValueError(f"channel specification lacks channels {missing}")
    return ChannelBounds(lo, hi)
