"""Parsing of nested JSON turbine master records into typed columns.

Records are parsed with a declared schema in strict JSON mode (no single
quotes, no bare NaN); a record that is not a JSON object, is cut short or
has a trailing comma lands in the corrupt-record column and is quarantined.
Every value under ``data`` is text: numbers may carry a unit word or be a
placeholder, dates come in several layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.functions import parse_number
from gearwatch.functions.expressions import with_evaluated_once

_S = T.StringType()

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("kind", _S),
        T.StructField(
            "acl",
            T.StructType([T.StructField("viewers", T.ArrayType(_S)), T.StructField("owners", T.ArrayType(_S))]),
        ),
        T.StructField(
            "legal",
            T.StructType(
                [
                    T.StructField("legaltags", T.ArrayType(_S)),
                    T.StructField("otherRelevantDataCountries", T.ArrayType(_S)),
                    T.StructField("status", _S),
                ]
            ),
        ),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("location", T.StructType([T.StructField("latitude", _S), T.StructField("longitude", _S)])),
                    *[
                        T.StructField(n, _S)
                        for n in ["OEM", "ContractedMaintenanceProvider", "Model", "PitchRange", "YawRange", "TowerHeight"]
                    ],
                    T.StructField(
                        "Blade",
                        T.StructType([T.StructField("Model", _S), T.StructField("Pitch", _S), T.StructField("Material", _S)]),
                    ),
                    *[
                        T.StructField(n, _S)
                        for n in [
                            "HubHeight",
                            "TurbineCapacity",
                            "RotorDiameter",
                            "RotorSweptArea",
                            "TotalHeight",
                            "GearboxManufacturer",
                            "GearboxBearingManufacturer",
                            "LastMaintenanceDate",
                            "InstallationDate",
                        ]
                    ],
                ]
            ),
        ),
        T.StructField("_corrupt_record", _S),
    ]
)

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

ASSET_COLUMNS = [
    "record_id", "asset_id", "updated_ts", "kind", "legal_tags", "data_countries", "legal_status",
    "latitude", "longitude", "oem", "maintenance_provider", "model", "pitch_range", "yaw_range",
    "tower_height", "blade_model", "blade_material", "hub_height", "turbine_capacity", "rotor_diameter",
    "rotor_swept_area", "total_height", "gearbox_manufacturer", "bearing_manufacturer",
    "last_maintenance_date", "installation_date",
]


def clean_text(c: Column) -> Column:
    """Trimmed text, empty becoming NULL, case kept."""
    return F.nullif(F.trim(c), F.lit(""))


def parse_measure(c: Column) -> Column:
    """A number from text such as '87.5', '87.5 m' or '2.3 MW'; NULL for blanks and placeholders."""
    t = F.trim(c)
    without_unit = F.regexp_replace(t, r"\s+\S+$", "")
    return parse_number(without_unit)


def parse_record_date(c: Column) -> Column:
    """A date from 'YYYY-MM-DD' (optionally followed by a time part) or 'MM/DD/YYYY'; else NULL."""
    t = F.trim(c)
    iso = F.regexp_extract(t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?$", 1)
    us = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), t)
    return F.coalesce(
        F.try_to_date(F.nullif(iso, F.lit("")), "yyyy-MM-dd"),
        F.try_to_date(us, "MM/dd/yyyy"),
    )


def is_json_object(text: str) -> Column:
    """Whether a text column is one strict JSON object, whatever its fields hold.

    In brackets, text after the object spoils the array instead of being ignored.
    """
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string, string>>", STRICT_JSON)
    return F.coalesce(F.aggregate(objects, F.lit(0), lambda n, o: n + F.when(o.isNull(), 2).otherwise(1)) == 1, F.lit(False))


def _with_parsed(records: DataFrame) -> DataFrame:
    """Add the record's fields, null where a value has another type than declared, and whether it is an object."""
    parsed = with_evaluated_once(records, "_r", F.from_json(F.col("record"), RECORD_SCHEMA, STRICT_JSON))
    return with_evaluated_once(parsed, "_is_object", is_json_object("record"))


def _is_blank(records_col: Column) -> Column:
    return records_col.isNull() | (F.trim(records_col) == F.lit(""))


def _is_parsed(df: DataFrame) -> Column:
    return F.col("_is_object")


def parse_asset_records(records: DataFrame) -> DataFrame:
    """One typed row per record that is a strict JSON object."""
    parsed = _with_parsed(records)
    r, d = F.col("_r"), F.col("_r.data")
    return parsed.filter(_is_parsed(parsed)).select(
        "record_id",
        "asset_id",
        "updated_ts",
        clean_text(r["kind"]).alias("kind"),
        r["legal"]["legaltags"].alias("legal_tags"),
        r["legal"]["otherRelevantDataCountries"].alias("data_countries"),
        clean_text(r["legal"]["status"]).alias("legal_status"),
        parse_measure(d["location"]["latitude"]).alias("latitude"),
        parse_measure(d["location"]["longitude"]).alias("longitude"),
        clean_text(d["OEM"]).alias("oem"),
        clean_text(d["ContractedMaintenanceProvider"]).alias("maintenance_provider"),
        clean_text(d["Model"]).alias("model"),
        clean_text(d["PitchRange"]).alias("pitch_range"),
        clean_text(d["YawRange"]).alias("yaw_range"),
        parse_measure(d["TowerHeight"]).alias("tower_height"),
        clean_text(d["Blade"]["Model"]).alias("blade_model"),
        clean_text(d["Blade"]["Material"]).alias("blade_material"),
        parse_measure(d["HubHeight"]).alias("hub_height"),
        parse_measure(d["TurbineCapacity"]).alias("turbine_capacity"),
        parse_measure(d["RotorDiameter"]).alias("rotor_diameter"),
        parse_measure(d["RotorSweptArea"]).alias("rotor_swept_area"),
        parse_measure(d["TotalHeight"]).alias("total_height"),
        clean_text(d["GearboxManufacturer"]).alias("gearbox_manufacturer"),
        clean_text(d["GearboxBearingManufacturer"]).alias("bearing_manufacturer"),
        parse_record_date(d["LastMaintenanceDate"]).alias("last_maintenance_date"),
        parse_record_date(d["InstallationDate"]).alias("installation_date"),
    )


def quarantine_asset_records(records: DataFrame) -> DataFrame:
    """Records that cannot be parsed: 'null_record' (NULL or blank) or 'bad_json'."""
    parsed = _with_parsed(records)
    reason = F.when(_is_blank(F.col("record")), F.lit("null_record")).otherwise(F.lit("bad_json"))
    return parsed.filter(~_is_parsed(parsed)).select("record_id", "asset_id", "updated_ts", reason.alias("reason"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for record parsing, over the table asset_records.

_NUM_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _num_sql(path: str) -> str:
    x = f"regexp_replace(trim(j->>'{path}'), '\\s+\\S+$', '')"
    return f"CASE WHEN regexp_matches({x}, '{_NUM_RE}') THEN CAST({x} AS DOUBLE) END"


def _text_sql(path: str) -> str:
    return f"nullif(trim(j->>'{path}'), '')"


def _date_sql(path: str) -> str:
    t = f"trim(j->>'{path}')"
    iso = f"nullif(regexp_extract({t}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([T ].*)?$', 1), '')"
    us = f"CASE WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN {t} END"
    return f"coalesce(CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE), CAST(try_strptime({us}, '%m/%d/%Y') AS DATE))"


PARSED_RECORDS_CTE_SQL = rf"""
WITH parsed_records AS (
  SELECT record_id, asset_id, updated_ts, CAST(record AS JSON) AS j
  FROM asset_records
  WHERE record IS NOT NULL AND trim(record) <> '' AND json_valid(record)
    AND NOT regexp_matches(record, ',\s*[}}\]]')
    AND json_type(CAST(record AS JSON)) = 'OBJECT'
), typed_records AS (
  SELECT record_id, asset_id, updated_ts,
    {_text_sql("$.kind")} AS kind,
    from_json(json_extract(j, '$.legal.legaltags'), '["VARCHAR"]') AS legal_tags,
    from_json(json_extract(j, '$.legal.otherRelevantDataCountries'), '["VARCHAR"]') AS data_countries,
    {_text_sql("$.legal.status")} AS legal_status,
    {_num_sql("$.data.location.latitude")} AS latitude,
    {_num_sql("$.data.location.longitude")} AS longitude,
    {_text_sql("$.data.OEM")} AS oem,
    {_text_sql("$.data.ContractedMaintenanceProvider")} AS maintenance_provider,
    {_text_sql("$.data.Model")} AS model,
    {_text_sql("$.data.PitchRange")} AS pitch_range,
    {_text_sql("$.data.YawRange")} AS yaw_range,
    {_num_sql("$.data.TowerHeight")} AS tower_height,
    {_text_sql("$.data.Blade.Model")} AS blade_model,
    {_text_sql("$.data.Blade.Material")} AS blade_material,
    {_num_sql("$.data.HubHeight")} AS hub_height,
    {_num_sql("$.data.TurbineCapacity")} AS turbine_capacity,
    {_num_sql("$.data.RotorDiameter")} AS rotor_diameter,
    {_num_sql("$.data.RotorSweptArea")} AS rotor_swept_area,
    {_num_sql("$.data.TotalHeight")} AS total_height,
    {_text_sql("$.data.GearboxManufacturer")} AS gearbox_manufacturer,
    {_text_sql("$.data.GearboxBearingManufacturer")} AS bearing_manufacturer,
    {_date_sql("$.data.LastMaintenanceDate")} AS last_maintenance_date,
    {_date_sql("$.data.InstallationDate")} AS installation_date
  FROM parsed_records
), current_master AS (
  SELECT * FROM typed_records
  QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY updated_ts DESC, record_id DESC) = 1
), record_versions AS (
  SELECT asset_id, updated_ts, max(record_id) AS record_id FROM typed_records GROUP BY asset_id, updated_ts
), master_history AS (
  SELECT asset_id, record_id, updated_ts AS valid_from,
    lead(updated_ts) OVER (PARTITION BY asset_id ORDER BY updated_ts) AS valid_to,
    CAST(row_number() OVER (PARTITION BY asset_id ORDER BY updated_ts) AS INTEGER) AS version_no
  FROM record_versions
)
"""

PARSE_ASSET_RECORDS_SQL = PARSED_RECORDS_CTE_SQL + "SELECT * FROM typed_records"

QUARANTINE_ASSET_RECORDS_SQL = PARSED_RECORDS_CTE_SQL + """
SELECT record_id, asset_id, updated_ts,
  CASE WHEN record IS NULL OR trim(record) = '' THEN 'null_record' ELSE 'bad_json' END AS reason
FROM asset_records WHERE record_id NOT IN (SELECT record_id FROM typed_records)
"""

ASSET_MASTER_UPSERT_SQL = PARSED_RECORDS_CTE_SQL + "SELECT * FROM current_master"

ASSET_MASTER_HISTORY_SQL = PARSED_RECORDS_CTE_SQL + """
SELECT asset_id, record_id, valid_from, valid_to, version_no, valid_to IS NULL AS is_current FROM master_history
"""
