"""Bronze landing of raw gearbox readings.

Raw readings repeat: whole batches are re-delivered and corrections land
later under the same reading_id.  The *current* version of a reading is its
row with the latest ``ingest_ts``; a current reading is *valid* when its
cleaned label is HEALTHY or DAMAGED and every channel is a number inside the
channel's widest specified range.  A reading whose latest version is invalid
is rejected, never replaced by an older version.

The latest-version pick is one aggregation keyed by reading_id with partial
aggregation on the map side, so a reading delivered many times is reduced
before the shuffle and cannot overload one task.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch import CHANNELS, CLASSES
from gearwatch.functions import clean_label
from gearwatch.functions.expressions import MICROS_PER_DAY
from gearwatch.operators.merged_table import publish, published
from gearwatch.session import committed_subdirs
from gearwatch.sources.tables import READING_SCHEMA, ChannelBounds

READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]


def latest_by(
    df: DataFrame, key: str | list[str], order: list[str], columns: list[str] | None = None, earliest: bool = False
) -> DataFrame:
    """One row per key: the row with the largest (or, with ``earliest``, smallest) ``order`` tuple.

    Rows that tie on the whole order tuple must be identical; the job then
    keeps any of them.  The pick is an aggregate with a map-side partial
    step, so a key with very many rows is reduced before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = columns or df.columns
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    pick = F.min_by if earliest else F.max_by
    picked = df.groupBy(*keys).agg(pick(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row"))
    return picked.select("_row.*")


def current_readings(raw: DataFrame) -> DataFrame:
    """Per reading_id, the row with the latest ingest_ts (no validity filter)."""
    return latest_by(raw.select(*READING_COLUMNS), "reading_id", ["ingest_ts"])


def rejection_reason(bounds: ChannelBounds, label: Column | None = None) -> Column:
    """The first validation rule a reading breaks, NULL when it is valid.

    Rules in order: ``bad_label``, ``null_channel``, ``nan_channel``, ``out_of_range``.
    """
    lab = clean_label("ReadingType") if label is None else label
    any_null = F.lit(False)
    any_nan = F.lit(False)
    any_out = F.lit(False)
    for c in CHANNELS:
        any_null = any_null | F.col(c).isNull()
        any_nan = any_nan | F.isnan(F.col(c))
        any_out = any_out | ~bounds.within(c)
    return (
        F.when(lab.isNull() | ~lab.isin(*CLASSES), F.lit("bad_label"))
        .when(any_null, F.lit("null_channel"))
        .when(any_nan, F.lit("nan_channel"))
        .when(any_out, F.lit("out_of_range"))
    )


def classify_readings(current: DataFrame, bounds: ChannelBounds) -> DataFrame:
    """Add ``label`` (cleaned ReadingType) and ``reason`` (NULL when valid)."""
    return current.withColumn("label", clean_label("ReadingType")).withColumn(
        "reason", rejection_reason(bounds, F.col("label"))
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Bronze rows: all columns as read, ReadingType holding the cleaned label."""
    return classified.filter(F.col("reason").isNull()).select(
        *[c for c in READING_COLUMNS if c != "ReadingType"], F.col("label").alias("ReadingType")
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("reading_id", "ingest_ts", "reason")


def valid_current_readings(raw: DataFrame, bounds: ChannelBounds) -> DataFrame:
    """The bronze table as a lazy DataFrame: valid current readings."""
    return valid_rows(classify_readings(current_readings(raw), bounds))


def quarantined_readings(raw: DataFrame, bounds: ChannelBounds) -> DataFrame:
    """Current readings that fail validation, with the first rule they break."""
    return rejected_rows(classify_readings(current_readings(raw), bounds))


def _landed_schema() -> T.StructType:
    extra = [T.StructField(c, T.StringType()) for c in ("label", "reason")]
    return T.StructType([*READING_SCHEMA.fields, *extra, T.StructField("rejected", T.BooleanType())])


def land_bronze(raw: DataFrame, bounds: ChannelBounds, folder: str, fmt: str = "parquet") -> DataFrame:
    """Replace the landed readings in ``folder`` and return the bronze rows among them.

    Valid and rejected readings are two partitions of one table, so both come
    from a single pass over the raw input and change in the same moment.
    """
    landed = classify_readings(current_readings(raw), bounds).withColumn("rejected", F.col("reason").isNotNull())
    publish(landed.select(*_landed_schema().names), folder, fmt, partition_by="rejected")
    return landed_bronze(raw.sparkSession, folder, fmt)


def landed_bronze(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The valid readings that ``land_bronze`` last landed in ``folder``."""
    return valid_rows(published(spark, folder, _landed_schema(), fmt).where("not rejected"))


def landed_quarantine(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The rejected readings that ``land_bronze`` last landed in ``folder``, each with its reason."""
    return rejected_rows(published(spark, folder, _landed_schema(), fmt).where("rejected"))


class DailyBronzeMerge:
    """Merge raw readings into a bronze table one UTC ingest day at a time.

    The table is kept in levels, like a log-structured store: days merge into
    weeks, and weeks into blocks of four weeks.  A row is rewritten once per
    level, however long the table gets.  Every merge keeps the latest version
    of each reading, valid or not; the bronze view shows the valid ones and the
    quarantine the invalid ones.

    Each write goes to a folder of its own, named for its period, the number of
    raw rows in it and the write.  A day whose rows have grown since, because
    more of it landed or a write was cut short, is written again, and readers
    take the fullest complete copy of each period, so no rows get lost and
    applying a day again changes nothing.
    """

    #: Days in a period of each level.
    LEVELS = (1, 7, 28)

    def __init__(self, spark: SparkSession, table_dir: str, bounds: ChannelBounds):
        self.spark = spark
        self.table_dir = table_dir
        self.bounds = bounds

    def _copies(self, days: int) -> dict[int, tuple[int, str]]:
        """Rows and folder of the fullest complete copy of each period of a level, by its number."""
        copies: dict[int, tuple[int, str]] = {}
        for name in committed_subdirs(self.spark, self.table_dir, f"days{days}-"):
            period, rows, _ = name.split("-")
            folder = os.path.join(self.table_dir, f"days{days}-{name}")
            copies[int(period)] = max(copies.get(int(period), (-1, "")), (int(rows), folder))
        return copies

    def _write(self, df: DataFrame, days: int, period: int, rows: int) -> None:
        name = f"days{days}-{period:06d}-{rows}-{uuid.uuid4().hex}"
        latest_by(df, "reading_id", ["ingest_ts"]).write.parquet(os.path.join(self.table_dir, name))

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(READING_SCHEMA).parquet(*folders)

    @staticmethod
    def batch_days(raw: DataFrame) -> dict[int, int]:
        """Raw rows per UTC ingest day, counted from 1970 (one small row per calendar day)."""
        day = F.floor(F.unix_micros("ingest_ts") / MICROS_PER_DAY).alias("day")
        return {r["day"]: r["count"] for r in raw.groupBy(day).count().orderBy("day").collect()}

    def apply(self, raw: DataFrame, day: int, rows: int) -> None:
        """Write one day's batch; the day is selected by an ingest_ts range the Parquet reader can skip on."""
        start, end = (F.timestamp_micros(F.lit(d * MICROS_PER_DAY)) for d in (day, day + 1))
        self._write(raw.select(*READING_COLUMNS).where((F.col("ingest_ts") >= start) & (F.col("ingest_ts") < end)), 1, day, rows)

    def run(self, raw: DataFrame, stop_after: int | None = None) -> list[int]:
        """Apply, in day order, every day with rows that the table does not have yet; return those days."""
        have = self._copies(1)
        due = [(day, rows) for day, rows in self.batch_days(raw).items() if have.get(day, (0, ""))[0] < rows]
        for day, rows in due[:stop_after]:
            self.apply(raw, day, rows)
        self.compact()
        return [day for day, _ in due[:stop_after]]

    def compact(self) -> None:
        """Merge periods that lie before the latest one, level by level, where their days have changed."""
        for low, high in zip(self.LEVELS, self.LEVELS[1:]):
            parts, merged = self._copies(low), self._copies(high)
            groups: dict[int, list[tuple[int, str]]] = {}
            for period, copy in parts.items():
                groups.setdefault(period * low // high, []).append(copy)
            for period in sorted(groups)[:-1]:
                rows = sum(n for n, _ in groups[period])
                if merged.get(period, (0, ""))[0] < rows:
                    self._write(self._read([folder for _, folder in groups[period]]), high, period, rows)

    def state(self) -> DataFrame | None:
        """Latest version per reading over everything applied: the largest merged periods, then what they lack."""
        days = self._copies(1)
        folders, missing = [], set(days)
        for level in reversed(self.LEVELS):
            for period, (rows, folder) in self._copies(level).items():
                inside = {d for d in days if d // level == period}
                # A merged period counts only while it has all rows of its days.
                if inside <= missing and sum(days[d][0] for d in inside) == rows:
                    folders.append(folder)
                    missing -= inside
        return latest_by(self._read(folders), "reading_id", ["ingest_ts"]) if folders else None

    def bronze(self) -> DataFrame:
        current = self.state()
        if current is None:
            return self.spark.createDataFrame([], READING_SCHEMA)
        return valid_rows(classify_readings(current, self.bounds))

    def quarantine(self) -> DataFrame:
        current = self.state()
        if current is None:
            return self.spark.createDataFrame([], "reading_id bigint, ingest_ts timestamp, reason string")
        return rejected_rows(classify_readings(current, self.bounds))


def _bounds_sql(channel: str, side: str) -> str:
    agg = "min(min_value)" if side == "lo" else "max(max_value)"
    return f"(SELECT {agg} FROM channel_specs WHERE channel = '{channel}')"


def _valid_condition_sql() -> str:
    parts = ["label IN ('HEALTHY', 'DAMAGED')"]
    for c in CHANNELS:
        parts.append(
            f"{c} IS NOT NULL AND NOT isnan({c}) AND {c} BETWEEN {_bounds_sql(c, 'lo')} AND {_bounds_sql(c, 'hi')}"
        )
    return "\n    AND ".join(parts)


# Reference SQL (DuckDB dialect) for the bronze view, used by tests as a
# common table expression prefix: ``current_readings``, ``classified`` and
# ``valid_readings``.
BRONZE_CTE_SQL = f"""
WITH current_readings AS (
  SELECT * FROM gearbox_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts DESC) = 1
),
classified AS (
  SELECT *, upper(trim(ReadingType, chr(32) || chr(9) || chr(13) || chr(10))) AS label
  FROM current_readings
),
valid_readings AS (
  SELECT reading_id, asset_id, ts, ingest_ts, {", ".join(CHANNELS)}, label AS ReadingType
  FROM classified
  WHERE {_valid_condition_sql()}
)
"""

LAND_BRONZE_READINGS_SQL = BRONZE_CTE_SQL + "SELECT * FROM valid_readings"

QUARANTINE_READINGS_SQL = (
    BRONZE_CTE_SQL
    + f"""
SELECT reading_id, ingest_ts,
  CASE
    WHEN label IS NULL OR label NOT IN ('HEALTHY', 'DAMAGED') THEN 'bad_label'
    WHEN {" OR ".join(f"{c} IS NULL" for c in CHANNELS)} THEN 'null_channel'
    WHEN {" OR ".join(f"isnan({c})" for c in CHANNELS)} THEN 'nan_channel'
    ELSE 'out_of_range'
  END AS reason
FROM classified
WHERE reading_id NOT IN (SELECT reading_id FROM valid_readings)
"""
)
