"""Turbine master records, enrichment joins and fleet reports against reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, duck
from gearwatch.operators import fleet as fleet_ops
from gearwatch.plans import fleet
from gearwatch.sources import asset_records
from gearwatch.sources.tables import read_asset_records

TABLES = ["gearbox_readings", "channel_specs", "asset_records"]

CASES = [
    (fleet.parse_asset_records, asset_records.PARSE_ASSET_RECORDS_SQL, ["record_id"]),
    (fleet.quarantine_asset_records, asset_records.QUARANTINE_ASSET_RECORDS_SQL, ["record_id"]),
    (fleet.asset_master_upsert, asset_records.ASSET_MASTER_UPSERT_SQL, ["asset_id"]),
    (fleet.asset_master_history, asset_records.ASSET_MASTER_HISTORY_SQL, ["asset_id", "valid_from"]),
    (fleet.enrich_readings, fleet_ops.ENRICH_READINGS_SQL, ["reading_id"]),
    (fleet.enrich_readings_as_of, fleet_ops.ENRICH_READINGS_AS_OF_SQL, ["reading_id"]),
    (fleet.asset_damage_summary, fleet_ops.ASSET_DAMAGE_SUMMARY_SQL, ["asset_id"]),
    (fleet.fleet_damage_by_model, fleet_ops.FLEET_DAMAGE_BY_MODEL_SQL, ["oem", "model"]),
    (fleet.damage_onset_by_asset, fleet_ops.DAMAGE_ONSET_BY_ASSET_SQL, ["asset_id"]),
    (fleet.asset_window_stats, fleet_ops.ASSET_WINDOW_STATS_SQL, ["asset_id", "window_start"]),
    (fleet.damage_alerts, fleet_ops.DAMAGE_ALERTS_SQL, ["asset_id", "window_start"]),
    (fleet.alert_delay_by_turbine, fleet_ops.ALERT_DELAY_BY_TURBINE_SQL, ["asset_id"]),
    (fleet.maintenance_priority, fleet_ops.MAINTENANCE_PRIORITY_SQL, ["rank"]),
]


@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, data, fn, sql, keys):
    d = os.path.join(data_root, data)
    assert_frames_match(fn(spark, d).toPandas(), duck(d, TABLES).sql(sql).df(), keys)


def test_parse_and_quarantine_cover_every_record_once(spark, sf001):
    parsed = fleet.parse_asset_records(spark, sf001).select("record_id")
    bad = fleet.quarantine_asset_records(spark, sf001).select("record_id")
    total = read_asset_records(spark, sf001).count()
    assert parsed.count() + bad.count() == total
    assert parsed.union(bad).distinct().count() == total


def test_record_field_parsing(spark):
    # Made-up records exercising units, placeholders, date layouts and bad JSON.
    rows = [
        (1, 10, '{"kind": " k ", "data": {"HubHeight": "87.5 m", "TurbineCapacity": "n/a", '
                '"LastMaintenanceDate": "2024-01-05T00:00:00Z", "InstallationDate": "12/09/2021", "OEM": "  "}}'),
        (2, 10, '{"kind": "k", "data": {"HubHeight": "",}}'),
        (3, 11, '{"kind": "k", "data": {"HubHeight": "2.3 MW", "LastMaintenanceDate": "2024-13-45"'),
        (4, 12, "   "),
        (5, 12, None),
    ]
    df = spark.createDataFrame(rows, "record_id bigint, asset_id bigint, record string").withColumn(
        "updated_ts", F.lit("2024-01-01 00:00:00").cast("timestamp")
    )
    got = asset_records.parse_asset_records(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.kind, r.hub_height, r.turbine_capacity, r.oem) == ("k", 87.5, None, None)
    assert str(r.last_maintenance_date) == "2024-01-05" and str(r.installation_date) == "2021-12-09"
    reasons = {x.record_id: x.reason for x in asset_records.quarantine_asset_records(df).collect()}
    assert reasons == {2: "bad_json", 3: "bad_json", 4: "null_record", 5: "null_record"}


def test_history_current_rows_equal_master(spark, sf001):
    hist = fleet.asset_master_history(spark, sf001)
    cur = hist.filter("is_current").select("asset_id", "record_id")
    master = fleet.current_master(spark, sf001).select("asset_id", "record_id")
    assert cur.exceptAll(master).count() == 0 and master.exceptAll(cur).count() == 0


def test_enrichment_keeps_every_reading(spark, sf001):
    from gearwatch.plans.inputs import bronze

    n = bronze(spark, sf001).count()
    for fn in (fleet.enrich_readings, fleet.enrich_readings_as_of):
        df = fn(spark, sf001)
        assert df.count() == n and df.select("reading_id").distinct().count() == n
