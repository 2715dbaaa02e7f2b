"""Parsing and validation of the JSON reading messages of the stream feed.

Payloads are parsed with a declared schema in strict JSON mode.  Every
field is declared as text so that a number, a quoted numeral, the string
"NaN" or a nested value all reach the validation rules instead of failing
the whole record; the rules then decide what is a valid reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch import CHANNELS, CLASSES
from gearwatch.functions import clean_label, parse_integer, parse_number
from gearwatch.functions.expressions import with_evaluated_once
from gearwatch.sources.asset_records import STRICT_JSON
from gearwatch.sources.tables import ChannelBounds

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["reading_id", "asset_id", "ts", *CHANNELS, "ReadingType"]]
)

# ISO-8601 date and time (joined by T or a space) ending in Z or a +hh:mm / -hh:mm offset.
ISO_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"

# The ts field written as a bare JSON number (epoch milliseconds) rather than a string.
TS_NUMBER_PATTERN = r'"ts"\s*:\s*-?[0-9]'

MESSAGE_READING_COLUMNS = ["reading_id", "asset_id", "ts", *CHANNELS, "ReadingType", "arrival_ts", "msg_id"]


def parse_payload_ts(text: Column, payload: Column) -> Column:
    """UTC timestamp from an ISO-8601 string with zone, or from epoch milliseconds given as a JSON number."""
    t = F.trim(text)
    # The text always carries its zone (Z or an offset), so the cast does not depend on the session zone.
    iso = F.when(t.rlike(ISO_TS_PATTERN), F.regexp_replace(t, "T", " ").try_cast("timestamp"))
    millis = F.when(payload.rlike(TS_NUMBER_PATTERN), F.timestamp_millis(parse_integer(t)))
    return F.coalesce(iso, millis)


def classify_messages(messages: DataFrame, bounds: ChannelBounds) -> DataFrame:
    """Parse each message's payload and add typed fields and ``reason`` (NULL when valid).

    Reasons, first failing check first: null_payload, bad_json, bad_id,
    bad_ts, bad_channel, bad_label.
    """
    # In brackets, so that text after the object spoils the array instead of being ignored.
    objects = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), STRICT_JSON)
    p = with_evaluated_once(messages, "_objects", objects)
    p = p.withColumn("_p", F.when(F.size("_objects") == 1, F.get("_objects", F.lit(0))))
    fields = F.struct(
        parse_integer(F.col("_p.reading_id")).alias("_reading_id"),
        parse_integer(F.col("_p.asset_id")).alias("_asset_id"),
        parse_payload_ts(F.col("_p.ts"), F.col("payload")).alias("_ts"),
        *[parse_number(F.col(f"_p.{c}")).alias(f"_{c}") for c in CHANNELS],
        clean_label(F.col("_p.ReadingType")).alias("_label"),
        F.col("_p").isNull().alias("_bad_json"),
    )
    typed = with_evaluated_once(p, "_fields", fields).select(*messages.columns, "_fields.*")
    channel_ok = F.lit(True)
    for c in CHANNELS:
        channel_ok = channel_ok & F.col(f"_{c}").isNotNull() & bounds.within(c, F.col(f"_{c}"))
    reason = (
        F.when(F.col("payload").isNull() | (F.col("payload") == ""), F.lit("null_payload"))
        .when(F.col("_bad_json"), F.lit("bad_json"))
        .when(F.col("_reading_id").isNull() | F.col("_asset_id").isNull(), F.lit("bad_id"))
        .when(F.col("_ts").isNull(), F.lit("bad_ts"))
        .when(~channel_ok, F.lit("bad_channel"))
        .when(F.col("_label").isNotNull() & ~F.col("_label").isin(*CLASSES), F.lit("bad_label"))
    )
    return typed.withColumn("reason", reason)


def valid_message_readings(classified: DataFrame) -> DataFrame:
    """Typed readings of the valid messages, every copy kept (one row per valid message)."""
    return classified.filter(F.col("reason").isNull()).select(
        F.col("_reading_id").alias("reading_id"),
        F.col("_asset_id").alias("asset_id"),
        F.col("_ts").alias("ts"),
        *[F.col(f"_{c}").alias(c) for c in CHANNELS],
        F.col("_label").alias("ReadingType"),
        "arrival_ts",
        "msg_id",
    )


def quarantined_messages(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("msg_id", "partition", "offset", "reason")


def first_arrivals(readings: DataFrame) -> DataFrame:
    """One row per reading_id: its earliest arriving copy (lowest arrival_ts, then msg_id)."""
    from gearwatch.operators.bronze import latest_by

    return latest_by(readings, "reading_id", ["arrival_ts", "msg_id"], MESSAGE_READING_COLUMNS, earliest=True)


def ingest_json_messages(messages: DataFrame, bounds: ChannelBounds) -> DataFrame:
    return first_arrivals(valid_message_readings(classify_messages(messages, bounds)))


def quarantine_messages(messages: DataFrame, bounds: ChannelBounds) -> DataFrame:
    return quarantined_messages(classify_messages(messages, bounds))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over reading_messages and channel_specs.

def _bound(c: str, side: str) -> str:
    agg = "min(min_value)" if side == "lo" else "max(max_value)"
    return f"(SELECT {agg} FROM channel_specs WHERE channel = '{c}')"


_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT = r"^[+-]?[0-9]+$"


def _num(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '{_NUM}') THEN TRY_CAST(trim({x}) AS DOUBLE) END"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '{_INT}') THEN TRY_CAST(trim({x}) AS BIGINT) END"


_ISO = ISO_TS_PATTERN.replace("\\", "\\")

_CHANNEL_OK = " AND ".join(
    f"_{c} IS NOT NULL AND _{c} BETWEEN {_bound(c, 'lo')} AND {_bound(c, 'hi')}" for c in CHANNELS
)

CLASSIFIED_MESSAGES_CTE_SQL = f"""
WITH m0 AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND trim(payload) <> '' AND json_valid(payload)
                  AND NOT regexp_matches(payload, ',\\s*[}}\\]]') THEN TRY_CAST(payload AS JSON) END AS j
  FROM reading_messages
), m1 AS (
  SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_obj FROM m0
), m AS (
  SELECT msg_id, "partition", "offset", arrival_ts, payload, is_obj,
    {_int("j->>'$.reading_id'")} AS _reading_id,
    {_int("j->>'$.asset_id'")} AS _asset_id,
    CASE
      WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN make_timestamptz(TRY_CAST(j->>'$.ts' AS BIGINT) * 1000)
      WHEN regexp_matches(trim(j->>'$.ts'), '{_ISO}') THEN TRY_CAST(trim(j->>'$.ts') AS TIMESTAMPTZ)
    END AS _ts,
    {", ".join(f"{_num(f"j->>'$.{c}'")} AS _{c}" for c in CHANNELS)},
    upper(trim(j->>'$.ReadingType', chr(32) || chr(9) || chr(13) || chr(10))) AS _label
  FROM m1
), classified_messages AS (
  SELECT *, CASE
    WHEN payload IS NULL OR payload = '' THEN 'null_payload'
    WHEN NOT is_obj THEN 'bad_json'
    WHEN _reading_id IS NULL OR _asset_id IS NULL THEN 'bad_id'
    WHEN _ts IS NULL THEN 'bad_ts'
    WHEN NOT ({_CHANNEL_OK}) THEN 'bad_channel'
    WHEN _label IS NOT NULL AND _label NOT IN ('HEALTHY', 'DAMAGED') THEN 'bad_label'
  END AS reason
  FROM m
), message_readings AS (
  SELECT _reading_id AS reading_id, _asset_id AS asset_id, _ts AS ts,
    {", ".join(f"_{c} AS {c}" for c in CHANNELS)}, _label AS ReadingType, arrival_ts, msg_id
  FROM classified_messages WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY _reading_id ORDER BY arrival_ts, msg_id) = 1
)
"""

INGEST_JSON_MESSAGES_SQL = CLASSIFIED_MESSAGES_CTE_SQL + "SELECT * FROM message_readings"

QUARANTINE_MESSAGES_SQL = CLASSIFIED_MESSAGES_CTE_SQL + """
SELECT msg_id, "partition", "offset", reason FROM classified_messages WHERE reason IS NOT NULL
"""
