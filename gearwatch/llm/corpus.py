"""What the corpus operators share: the documents table and the definition of a word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.session import table_path

#: Words are runs of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def words(text: str) -> Column:
    """The words of a text column as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACES), lambda w: w != "")


def word_count(text: str) -> Column:
    """Number of words of a text column, without building them."""
    trimmed = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), rf"^{SPACES}|{SPACES}$", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACES))).cast("long")
