"""Parsing of uploaded CSV files stored one line per row.

Each file names its columns in its own first line, so the channel order
follows the header.  Files uploaded twice under the same name are read
once: for each (file_name, line_no) only the lowest line_id counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch import CHANNELS, CLASSES
from gearwatch.functions import clean_label, parse_integer, parse_number
from gearwatch.functions.expressions import with_evaluated_once
from gearwatch.operators.bronze import latest_by
from gearwatch.session import materialize
from gearwatch.sources.tables import ChannelBounds

# Timestamp text in the uploaded files: 'YYYY-MM-DD hh:mm:ss' with optional fraction, in UTC.
CSV_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

CSV_READING_COLUMNS = ["reading_id", "asset_id", "ts", *CHANNELS, "ReadingType", "file_name", "line_no"]


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """Fields split at commas (empty trailing fields kept); a field wrapped in double quotes loses them."""
    return F.transform(F.split(text, ",", -1), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def deduplicated_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the copy with the smallest line_id."""
    return latest_by(lines, ["file_name", "line_no"], ["line_id"], ["file_name", "line_no", "line_id", "line"], earliest=True)


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_header"), name)
    return F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int")))


def classify_lines(lines: DataFrame, bounds: ChannelBounds) -> DataFrame:
    """Typed fields and ``reason`` (NULL when valid) for every non-blank data line."""
    # One de-duplication pass, written once: headers and data lines both read it.
    dedup = materialize(deduplicated_lines(lines)).withColumn("_text", clean_line(F.col("line")))
    headers = dedup.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("_text")), lambda f: F.trim(f)).alias("_header")
    )
    data = dedup.filter((F.col("line_no") > 1) & (F.trim(F.col("_text")) != F.lit("")))
    joined = with_evaluated_once(
        data.join(headers, "file_name", "left"),
        "_fields",
        split_fields(F.col("_text")),
    )
    asset_text = F.trim(_field("asset_id"))
    ts_text = F.trim(_field("ts"))
    typed = joined.select(
        "file_name", "line_no", "line",
        (F.col("_header").isNull() | (F.size("_fields") != F.size("_header"))).alias("_bad_count"),
        parse_integer(_field("id")).alias("_reading_id"),
        asset_text.alias("_asset_text"),
        parse_integer(asset_text).alias("_asset_id"),
        F.when(ts_text.rlike(CSV_TS_PATTERN), F.concat(ts_text, F.lit("Z")).try_cast("timestamp")).alias("_ts"),
        *[parse_number(_field(c)).alias(f"_{c}") for c in CHANNELS],
        clean_label(_field("ReadingType")).alias("_label"),
    )
    channel_ok = F.lit(True)
    for c in CHANNELS:
        channel_ok = channel_ok & F.col(f"_{c}").isNotNull() & bounds.within(c, F.col(f"_{c}"))
    asset_ok = F.col("_asset_text").isNull() | (F.col("_asset_text") == F.lit("")) | F.col("_asset_id").isNotNull()
    reason = (
        F.when(F.col("_bad_count"), F.lit("field_count"))
        .when(F.col("_reading_id").isNull(), F.lit("bad_id"))
        .when(~asset_ok, F.lit("bad_asset_id"))
        .when(F.col("_ts").isNull(), F.lit("bad_ts"))
        .when(~channel_ok, F.lit("bad_channel"))
        .when(F.col("_label").isNull() | ~F.col("_label").isin(*CLASSES), F.lit("bad_label"))
    )
    return typed.withColumn("reason", reason)


def valid_csv_readings(classified: DataFrame) -> DataFrame:
    """Typed readings of the valid lines, with the place of each."""
    return classified.filter(F.col("reason").isNull()).select(
        F.col("_reading_id").alias("reading_id"),
        F.col("_asset_id").alias("asset_id"),
        F.col("_ts").alias("ts"),
        *[F.col(f"_{c}").alias(c) for c in CHANNELS],
        F.col("_label").alias("ReadingType"),
        "file_name",
        "line_no",
    )


def ingest_csv_readings(lines: DataFrame, bounds: ChannelBounds) -> DataFrame:
    return valid_csv_readings(classify_lines(lines, bounds))


def quarantine_csv_lines(lines: DataFrame, bounds: ChannelBounds) -> DataFrame:
    classified = classify_lines(lines, bounds)
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over reading_csv_lines and channel_specs.

def _bound(c: str, side: str) -> str:
    agg = "min(min_value)" if side == "lo" else "max(max_value)"
    return f"(SELECT {agg} FROM channel_specs WHERE channel = '{c}')"


def _f(name: str) -> str:
    return f"CASE WHEN list_position(h, '{name}') > 0 THEN f[list_position(h, '{name}')] END"


_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT = r"^[+-]?[0-9]+$"


def _num(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '{_NUM}') THEN TRY_CAST(trim({x}) AS DOUBLE) END"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '{_INT}') THEN TRY_CAST(trim({x}) AS BIGINT) END"


_UNQUOTE = "list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^\"(.*)\"$', '\\1'))"

CLASSIFIED_LINES_CTE_SQL = f"""
WITH d AS (
  SELECT * FROM reading_csv_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY line_id) = 1
), c AS (
  SELECT *, regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, '\\r$', '') AS t
  FROM d
), hdr AS (
  SELECT file_name, list_transform({_UNQUOTE}, lambda x: trim(x)) AS h FROM c WHERE line_no = 1
), rows AS (
  SELECT c.file_name, c.line_no, c.line, hdr.h, {_UNQUOTE} AS f
  FROM c LEFT JOIN hdr USING (file_name) WHERE c.line_no > 1 AND trim(c.t) <> ''
), typed AS (
  SELECT file_name, line_no, line,
    h IS NULL OR len(f) <> len(h) AS bad_count,
    {_int(_f("id"))} AS _reading_id,
    trim({_f("asset_id")}) AS _asset_text,
    {_int(_f("asset_id"))} AS _asset_id,
    CASE WHEN regexp_matches(trim({_f("ts")}), '{CSV_TS_PATTERN}') THEN TRY_CAST(trim({_f("ts")}) || 'Z' AS TIMESTAMPTZ) END AS _ts,
    {", ".join(f"{_num(_f(c))} AS _{c}" for c in CHANNELS)},
    upper(trim({_f("ReadingType")}, chr(32) || chr(9) || chr(13) || chr(10))) AS _label
  FROM rows
), classified_lines AS (
  SELECT *, CASE
    WHEN bad_count THEN 'field_count'
    WHEN _reading_id IS NULL THEN 'bad_id'
    WHEN NOT (_asset_text IS NULL OR _asset_text = '' OR _asset_id IS NOT NULL) THEN 'bad_asset_id'
    WHEN _ts IS NULL THEN 'bad_ts'
    WHEN NOT ({" AND ".join(f"_{c} IS NOT NULL AND _{c} BETWEEN {_bound(c, 'lo')} AND {_bound(c, 'hi')}" for c in CHANNELS)}) THEN 'bad_channel'
    WHEN _label IS NULL OR _label NOT IN ('HEALTHY', 'DAMAGED') THEN 'bad_label'
  END AS reason
  FROM typed
)
"""

INGEST_CSV_READINGS_SQL = CLASSIFIED_LINES_CTE_SQL + f"""
SELECT _reading_id AS reading_id, _asset_id AS asset_id, _ts AS ts, {", ".join(f"_{c} AS {c}" for c in CHANNELS)},
  _label AS ReadingType, file_name, line_no
FROM classified_lines WHERE reason IS NULL
"""

QUARANTINE_CSV_LINES_SQL = CLASSIFIED_LINES_CTE_SQL + """
SELECT file_name, line_no, line, reason FROM classified_lines WHERE reason IS NOT NULL
"""
