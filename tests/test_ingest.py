"""Ingest of JSON messages and uploaded CSV lines against reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, duck
from gearwatch.plans import ingest
from gearwatch.plans.inputs import bounds
from gearwatch.sources import asset_records, csv_lines, messages
from gearwatch.sources.tables import ASSET_RECORD_SCHEMA, MESSAGE_SCHEMA, read_csv_lines, read_messages

TABLES = ["reading_messages", "reading_csv_lines", "channel_specs"]

CASES = [
    (ingest.ingest_json_messages, messages.INGEST_JSON_MESSAGES_SQL, ["reading_id"]),
    (ingest.quarantine_messages, messages.QUARANTINE_MESSAGES_SQL, ["msg_id"]),
    (ingest.ingest_csv_readings, csv_lines.INGEST_CSV_READINGS_SQL, ["file_name", "line_no"]),
    (ingest.quarantine_csv_lines, csv_lines.QUARANTINE_CSV_LINES_SQL, ["file_name", "line_no"]),
]


@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, data, fn, sql, keys):
    d = os.path.join(data_root, data)
    assert_frames_match(fn(spark, d).toPandas(), duck(d, TABLES).sql(sql).df(), keys)


def test_every_message_is_valid_or_quarantined(spark, sf001):
    classified = messages.classify_messages(read_messages(spark, sf001), bounds(spark, sf001))
    assert classified.count() == read_messages(spark, sf001).count()
    assert classified.select("msg_id").distinct().count() == classified.count()


def test_message_rules(spark, sf001):
    # Made-up payloads, one per rule, plus a redelivery of a valid one.
    good = '{"reading_id": 1, "asset_id": 9, "ts": "2024-03-01T00:00:00Z", ' + ", ".join(
        f'"AN{i}": "0.5"' for i in range(3, 11)
    ) + "}"
    rows = [
        (1, "2024-03-01 00:00:01", good),
        (2, "2024-03-01 00:00:05", good),
        (3, "2024-03-01 00:00:02", None),
        (4, "2024-03-01 00:00:02", good[:-5]),
        (5, "2024-03-01 00:00:02", good.replace('"reading_id": 1', '"reading_id": "x"')),
        (6, "2024-03-01 00:00:02", good.replace('"2024-03-01T00:00:00Z"', '"2024-03-01 00:00:00"')),
        (7, "2024-03-01 00:00:02", good.replace('"AN3": "0.5"', '"AN3": "NaN"')),
        (8, "2024-03-01 00:00:02", good.replace("}", ', "ReadingType": "broken"}')),
        (9, "2024-03-01 00:00:02", good.replace('"reading_id": 1', '"reading_id": 2').replace(
            '"2024-03-01T00:00:00Z"', "1709251200000")),
    ]
    df = spark.createDataFrame(rows, "msg_id bigint, arrival_ts string, payload string").selectExpr(
        "msg_id", "'t' AS topic", "0 AS partition", "msg_id AS offset", "'9' AS key",
        "CAST(arrival_ts AS TIMESTAMP) AS arrival_ts", "payload",
    )
    b = bounds(spark, sf001)
    reasons = {r.msg_id: r.reason for r in messages.quarantine_messages(df, b).collect()}
    assert reasons == {3: "null_payload", 4: "bad_json", 5: "bad_id", 6: "bad_ts", 7: "bad_channel", 8: "bad_label"}
    got = {r.reading_id: (r.msg_id, str(r.ts)) for r in messages.ingest_json_messages(df, b).collect()}
    assert got == {1: (1, "2024-03-01 00:00:00"), 2: (9, "2024-03-01 00:00:00")}


def test_every_csv_data_line_is_valid_or_quarantined(spark, sf001):
    lines = read_csv_lines(spark, sf001)
    b = bounds(spark, sf001)
    valid = csv_lines.ingest_csv_readings(lines, b).select("file_name", "line_no")
    bad = csv_lines.quarantine_csv_lines(lines, b).select("file_name", "line_no")
    dedup = csv_lines.deduplicated_lines(lines)
    from pyspark.sql import functions as F

    data = dedup.filter((F.col("line_no") > 1) & (F.trim(csv_lines.clean_line(F.col("line"))) != ""))
    assert valid.count() + bad.count() == data.count()
    assert valid.union(bad).distinct().count() == data.count()


def test_csv_header_order_and_dirt(spark, sf001):
    # Made-up files: reversed channel order, BOM, CR, quotes, lower-case label, short line.
    header = "﻿id,asset_id,ts," + ",".join(f"AN{i}" for i in range(10, 2, -1)) + ",ReadingType\r"
    values = ",".join(str(i / 10) for i in range(10, 2, -1))
    rows = [
        (1, "a.csv", 1, header),
        (2, "a.csv", 2, f'7,,2024-03-01 00:00:00.5,{values},"damaged"\r'),
        (3, "a.csv", 3, "8,5,2024-03-01 00:00:00,1.0\r"),
        (4, "a.csv", 4, "\r"),
        (5, "a.csv", 2, "99,1,2024-03-01 00:00:00,1,1,1,1,1,1,1,1,HEALTHY"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    b = bounds(spark, sf001)
    good = csv_lines.ingest_csv_readings(df, b).collect()
    assert len(good) == 1
    r = good[0]
    assert (r.reading_id, r.asset_id, r.ReadingType, r.AN3, r.AN10) == (7, None, "DAMAGED", 0.3, 1.0)
    assert str(r.ts) == "2024-03-01 00:00:00.500000"
    bad = [(x.line_no, x.reason) for x in csv_lines.quarantine_csv_lines(df, b).collect()]
    assert bad == [(3, "field_count")]


def test_only_whole_json_objects_are_accepted(spark, sf0001):
    """The messages and records are made up: text around the object, and fields of another type."""
    good = next(r for r in messages.valid_message_readings(messages.classify_messages(read_messages(spark, sf0001), bounds(spark, sf0001))).collect())
    payload = read_messages(spark, sf0001).where(F.col("msg_id") == good.msg_id).first().payload
    texts = [payload, payload + " tail", payload + payload, f"[{payload}]", f"{payload},{payload}", "  ", "", None]
    rows = [(i, "t", 0, i, None, None, text) for i, text in enumerate(texts)]
    classified = messages.classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), bounds(spark, sf0001))
    reasons = {r.msg_id: r.reason for r in classified.collect()}
    assert reasons == {0: None, **{i: "bad_json" for i in range(1, 6)}, 6: "null_payload", 7: "null_payload"}

    records = ['{"kind": "k", "legal": "text", "data": {"OEM": "o", "location": 7}}', '{"kind": "k"} tail', "{}", '{"kind": "k",}', " "]
    df = spark.createDataFrame([(i, i, None, text) for i, text in enumerate(records)], ASSET_RECORD_SCHEMA)
    parsed = {r.record_id: (r.kind, r.oem) for r in asset_records.parse_asset_records(df).collect()}
    assert parsed == {0: ("k", "o"), 2: (None, None)}
    assert {r.record_id: r.reason for r in asset_records.quarantine_asset_records(df).collect()} == {1: "bad_json", 3: "bad_json", 4: "null_record"}
