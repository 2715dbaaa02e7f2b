"""One readings table from three sources: landed batches, the message feed and uploaded CSV files.

A reading found in several sources is taken whole from the first of ``batch``,
``stream`` and ``csv`` that has a valid version of it.  All sources go into one
aggregation that picks a row per reading, so the table takes a single shuffle
of what each source has already reduced to its own valid readings.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch import CHANNELS
from gearwatch.operators.bronze import BRONZE_CTE_SQL, classify_readings, current_readings, latest_by, valid_rows
from gearwatch.operators.merged_table import publish, published
from gearwatch.session import discard, materialize
from gearwatch.sources.csv_lines import CLASSIFIED_LINES_CTE_SQL, classify_lines, valid_csv_readings
from gearwatch.sources.messages import CLASSIFIED_MESSAGES_CTE_SQL, classify_messages, first_arrivals, valid_message_readings
from gearwatch.sources.tables import READING_SCHEMA, ChannelBounds

#: In order of precedence.
SOURCES = ("batch", "stream", "csv")

COMBINED_SCHEMA = T.StructType(
    [*[f for f in READING_SCHEMA.fields if f.name != "ingest_ts"], T.StructField("source", T.StringType())]
)
#: ``item`` names the rejected input in its source: the reading_id, the msg_id, or file_name:line_no.
QUARANTINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("source", "item", "reason")])


@dataclass(frozen=True)
class Sources:
    """The raw tables of the three sources."""

    batch: DataFrame
    stream: DataFrame
    csv: DataFrame


def combine_readings(batch: DataFrame, stream: DataFrame, csv: DataFrame) -> DataFrame:
    """One row per reading of three tables of valid readings, each taken whole from the first source that has it.

    Within ``csv`` a reading is taken from its smallest ``file_name``, then the smallest ``line_no``.
    """
    nothing = [F.lit("").alias("file_name"), F.lit(0).alias("line_no")]
    columns = [c for c in COMBINED_SCHEMA.names if c != "source"]
    parts = [batch.select(*columns, *nothing), stream.select(*columns, *nothing), csv.select(*columns, "file_name", "line_no")]
    ranked = [
        part.withColumns({"source": F.lit(name), "rank": F.lit(i)}) for i, (name, part) in enumerate(zip(SOURCES, parts))
    ]
    order = ["rank", "file_name", "line_no"]
    every = ranked[0].unionByName(ranked[1]).unionByName(ranked[2])
    return latest_by(every, "reading_id", order, COMBINED_SCHEMA.names, earliest=True)


def land_sources(sources: Sources, bounds: ChannelBounds, folder: str) -> DataFrame:
    """Replace the tables ``readings`` and ``quarantine`` in ``folder``; return the readings.

    Each source is parsed once for both.
    """
    batch = materialize(classify_readings(current_readings(sources.batch), bounds))
    stream = materialize(classify_messages(sources.stream, bounds).drop("payload", "key", "topic"))
    csv = materialize(classify_lines(sources.csv, bounds))
    items = {
        "batch": (batch, F.col("reading_id").cast("string")),
        "stream": (stream, F.col("msg_id").cast("string")),
        "csv": (csv, F.concat("file_name", F.lit(":"), "line_no")),
    }
    rejected = [
        df.where("reason is not null").select(F.lit(name).alias("source"), item.alias("item"), "reason")
        for name, (df, item) in items.items()
    ]
    publish(rejected[0].unionByName(rejected[1]).unionByName(rejected[2]), os.path.join(folder, "quarantine"))
    combined = combine_readings(valid_rows(batch), first_arrivals(valid_message_readings(stream)), valid_csv_readings(csv))
    readings = publish(combined, os.path.join(folder, "readings"))
    discard(batch, stream, csv)
    return readings


def combined_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings that ``land_sources`` last landed in ``folder``."""
    return published(spark, os.path.join(folder, "readings"), COMBINED_SCHEMA)


def combined_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """What the sources had to reject when they were last landed in ``folder``."""
    return published(spark, os.path.join(folder, "quarantine"), QUARANTINE_SCHEMA)


def _combined_sql() -> str:
    """Reference SQL (DuckDB dialect) over the three raw tables and channel_specs."""
    columns = ", ".join(["reading_id", "asset_id", "ts", *CHANNELS, "ReadingType"])
    messages, lines = (cte.strip()[len("WITH"):] for cte in (CLASSIFIED_MESSAGES_CTE_SQL, CLASSIFIED_LINES_CTE_SQL))
    csv = ", ".join(["_reading_id", "_asset_id", "_ts", *[f"_{c}" for c in CHANNELS], "_label"])
    return f"""{BRONZE_CTE_SQL.rstrip()},
{messages.rstrip()},
{lines.rstrip()},
sources AS (
  SELECT {columns}, 'batch' AS source, 1 AS rank, '' AS file_name, 0 AS line_no FROM valid_readings
  UNION ALL SELECT {columns}, 'stream', 2, '', 0 FROM message_readings
  UNION ALL SELECT {csv}, 'csv', 3, file_name, line_no FROM classified_lines WHERE reason IS NULL
)
SELECT {columns}, source FROM sources
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY rank, file_name, line_no) = 1
"""


COMBINE_READING_SOURCES_SQL = _combined_sql()
