"""Data-quality reports over the raw readings: lateness, sensor faults, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch import CHANNELS
from gearwatch.functions import clean_label, seconds_between, utc_date, utc_instant
from gearwatch.sources.tables import ChannelBounds

CLOCK_FAULT_BEFORE = "2000-01-01 00:00:00"
LATE_AFTER_SECONDS = 3600.0
SATURATION = 9999.0


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per UTC landing day: rows, missing event times, faulty clocks and late arrivals."""
    ts_ok = F.col("ts") >= utc_instant(CLOCK_FAULT_BEFORE)
    lateness = seconds_between(F.col("ingest_ts"), F.col("ts"))
    return raw.groupBy(utc_date(F.col("ingest_ts")).alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ts").isNull()).alias("n_null_ts"),
        F.count_if(F.col("ts") < utc_instant(CLOCK_FAULT_BEFORE)).alias("n_clock_fault"),
        F.count_if(ts_ok & (lateness > F.lit(LATE_AFTER_SECONDS))).alias("n_late"),
        F.max(F.when(ts_ok, lateness)).alias("max_lateness_s"),
    )


def sensor_fault_summary(current: DataFrame, bounds: ChannelBounds) -> DataFrame:
    """Per turbine (NULL its own group) and channel: missing, NaN, saturated and out-of-range counts."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in CHANNELS:
        v = F.col(c)
        number = v.isNotNull() & ~F.isnan(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"n_null_{c}"),
            F.count_if(F.isnan(v)).alias(f"n_nan_{c}"),
            F.count_if(number & (F.abs(v) >= F.lit(SATURATION))).alias(f"n_saturated_{c}"),
            F.count_if(number & ~bounds.within(c)).alias(f"n_out_of_range_{c}"),
        ]
    wide = current.groupBy("asset_id").agg(*aggs)
    stats = ["n_null", "n_nan", "n_saturated", "n_out_of_range"]
    parts = ", ".join(f"'{c}', " + ", ".join(f"`{s}_{c}`" for s in stats) for c in CHANNELS)
    return wide.select(
        "asset_id", "n", F.expr(f"stack({len(CHANNELS)}, {parts}) AS (channel, {', '.join(stats)})")
    ).select("asset_id", "channel", "n", *stats)


def duplicate_readings_report(raw: DataFrame) -> DataFrame:
    """Readings landed more than once; ``changed`` tells corrections from exact re-deliveries.

    Two rows of a reading differ when asset_id, ts, a channel or the cleaned
    label differ; grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    content = F.struct("asset_id", "ts", *CHANNELS, clean_label("ReadingType").alias("label"))
    # Rows of one landing are alike, so versions are counted once each instead of distinct over all rows.
    versions = raw.groupBy("reading_id", "ingest_ts").agg(
        F.count(F.lit(1)).alias("n"), F.min(content).alias("least"), F.max(content).alias("most")
    )
    grouped = versions.groupBy("reading_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        (~F.min("least").eqNullSafe(F.max("most"))).alias("changed"),
    )
    return grouped.filter(F.col("copies") > 1)


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS ingest_day, count(*) AS n,
  count(*) FILTER (WHERE ts IS NULL) AS n_null_ts,
  count(*) FILTER (WHERE ts < TIMESTAMPTZ '2000-01-01 00:00:00+00') AS n_clock_fault,
  count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
                   AND epoch_us(ingest_ts) - epoch_us(ts) > 3600000000) AS n_late,
  max((epoch_us(ingest_ts) - epoch_us(ts)) / 1e6) FILTER (WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00') AS max_lateness_s
FROM gearbox_readings GROUP BY 1
"""


def _fault_sql() -> str:
    parts = []
    for c in CHANNELS:
        lo = f"(SELECT min(min_value) FROM channel_specs WHERE channel = '{c}')"
        hi = f"(SELECT max(max_value) FROM channel_specs WHERE channel = '{c}')"
        parts.append(
            f"""SELECT asset_id, '{c}' AS channel, count(*) AS n,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan({c})) AS n_nan,
  count(*) FILTER (WHERE NOT isnan({c}) AND abs({c}) >= 9999) AS n_saturated,
  count(*) FILTER (WHERE NOT isnan({c}) AND ({c} < {lo} OR {c} > {hi})) AS n_out_of_range
FROM current_readings GROUP BY asset_id"""
        )
    return "\nUNION ALL\n".join(parts)


SENSOR_FAULT_SUMMARY_SQL = f"""
WITH current_readings AS (
  SELECT * FROM gearbox_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts DESC) = 1
)
{_fault_sql()}
"""

DUPLICATE_READINGS_REPORT_SQL = f"""
SELECT reading_id, count(*) AS copies, count(DISTINCT ingest_ts) AS versions,
  min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
  count(DISTINCT (asset_id, ts, {", ".join(CHANNELS)},
        upper(trim(ReadingType, chr(32) || chr(9) || chr(13) || chr(10))))) > 1 AS changed
FROM gearbox_readings GROUP BY reading_id HAVING count(*) > 1
"""
