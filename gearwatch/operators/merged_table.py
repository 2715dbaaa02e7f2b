"""Tables that grow by numbered batches and hold one row per key.

Plain files have no transactions, so every batch is a folder of its own that
counts once Spark has marked it as complete: a stopped write leaves nothing
behind that readers see, and a batch that comes again under its number is
ignored.  Rows of one key meet when the table is read.  To keep that cheap,
eight neighbouring batches are merged into one part, eight such parts into a
larger one, and so on, so a row is rewritten once per level.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gearwatch.session import committed_subdirs

#: Parts of one size that are merged into the next.
FAN_IN = 8


class MergedTable:
    """The table in ``folder``; ``merge`` makes one row per key of any rows of ``schema``.

    It must not matter in which order, or how often, parts of the table have been merged before.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.schema, self.merge = spark, folder, schema, merge

    def parts(self) -> list[tuple[int, int, str]]:
        """First and last batch and name of the complete parts that make up the table, none inside another."""
        named = [(*map(int, name.split("-")[:2]), name) for name in committed_subdirs(self.spark, self.folder, "part-")]
        live: list[tuple[int, int, str]] = []
        for part in sorted(named, key=lambda p: (p[0], -p[1], p[2])):
            if not live or part[1] > live[-1][1]:
                live.append(part)
        return live

    def last_batch(self) -> int:
        """Number of the latest complete batch, -1 for a new table."""
        live = self.parts()
        return live[-1][1] if live else -1

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows.write.parquet(os.path.join(self.folder, f"part-{first:09d}-{last:09d}-{uuid.uuid4().hex}"))

    def _rows(self, parts: list[tuple[int, int, str]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        folders = [os.path.join(self.folder, f"part-{name}") for _, _, name in parts]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(self, rows: DataFrame, batch: int | None = None) -> bool:
        """Add a batch, by default under the next number; tell whether it was new."""
        last = self.last_batch()
        if batch is None:
            batch = last + 1
        elif batch <= last:
            return False
        self._write(self.merge(rows.select(*self.schema.names)), batch, batch)
        self.compact()
        return True

    def read(self) -> DataFrame:
        return self.merge(self._rows(self.parts()))

    def compact(self) -> None:
        """Merge the latest parts of a size as soon as they fill one of the next size."""
        live, size = self.parts(), FAN_IN
        while live and size <= live[-1][1] - live[0][0] + 1:
            tail = [p for p in live if p[1] - p[0] + 1 < size]
            if len(tail) > 1 and tail[-1][1] - tail[0][0] + 1 >= size:
                self._write(self.merge(self._rows(tail)), tail[0][0], tail[-1][1])
                live = self.parts()
            size *= FAN_IN


def publish(table: DataFrame, folder: str, fmt: str = "parquet", partition_by: str | None = None) -> DataFrame:
    """Replace the table in ``folder`` as a whole, and read it back.

    Every call writes a new version, which takes the place of the one before it
    when it is complete.  Whoever reads during the write, or after it was cut
    short, gets the earlier version.  Old versions stay until someone deletes them.
    """
    done = committed_subdirs(table.sparkSession, folder, "version-")
    following = int(done[-1].split("-")[0]) + 1 if done else 1
    writer = table.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(os.path.join(folder, f"version-{following:09d}-{uuid.uuid4().hex}"))
    return published(table.sparkSession, folder, table.schema, fmt)


def published(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The latest complete version of a published table."""
    done = committed_subdirs(spark, folder, "version-")
    if not done:
        raise FileNotFoundError(f"no complete version of a table in {folder}")
    return spark.read.format(fmt).schema(schema).load(os.path.join(folder, f"version-{done[-1]}"))
