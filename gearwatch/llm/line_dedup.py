"""Remove passages of three or more lines that occurred before, in any document.

Every three consecutive lines with words form a window.  Windows are compared
over the whole corpus by a 128-bit hash.  The first occurrence stays; of every
later one the covered lines go, overlapping windows merging into one passage.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.corpus import read_documents
from gearwatch.session import discard, materialize, ship_package

WINDOW = 3
ASCII_SPACES = " \t\n\v\f\r"


def lines_with_words(text: str) -> list[tuple[int, str]]:
    """Number and content, without outer white space, of each line that has a word."""
    return [(i, line) for i, raw in enumerate(text.split("\n")) if (line := raw.strip(ASCII_SPACES))]


def window_digests(text: str) -> list[tuple[bytes, int]]:
    """A digest for each window of consecutive lines with words, and the place of its first line among them."""
    lines = [line for _, line in lines_with_words(text)]
    return [
        (xxhash.xxh3_128_digest("\n".join(lines[i : i + WINDOW])), i) for i in range(len(lines) - WINDOW + 1)
    ]


def without_windows(text: str, starts: list[int]) -> tuple[str, int]:
    """The text without the lines that the windows cover, and how many lines with words went.

    Blank lines go with the line before them.
    """
    covered = {start + i for start in starts for i in range(WINDOW)}
    gone = {line for nth, (line, _) in enumerate(lines_with_words(text)) if nth in covered}
    worded = {line for line, _ in lines_with_words(text)}
    kept, dropping = [], False
    for i, line in enumerate(text.split("\n")):
        if i in worded:
            dropping = i in gone
        if not dropping:
            kept.append(line)
    return "\n".join(kept), len(gone)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed_lines`` for each row.

    The first occurrence is the one in the document with the smallest
    ``doc_id`` (a null id comes first), then the one nearest its start.  Rows
    with the same id and text count as one document.  Texts of fewer than
    three lines, empty and null ones stay as they are.  A column named
    ``removed_lines`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<struct<digest: binary, start: int>>")
    def windows(texts: pd.Series) -> pd.Series:
        return texts.map(window_digests)

    @F.pandas_udf("struct<text: string, removed: int>")
    def cleaned(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if text is None else without_windows(text, at) for text, at in zip(texts, starts)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    # The caller's columns travel in one struct, so none can clash with those used here.
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    found = materialize(
        keyed.where("row.text is not null").select(F.col("row.doc_id").alias("doc_id"), "text_key", F.inline(windows("row.text")))
    )
    place = F.struct("doc_id", "text_key", "start")
    repeated = materialize(
        found.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    )
    later = found.join(repeated, "digest").where(~place.eqNullSafe(F.col("first")))
    cuts = materialize(
        later.groupBy("doc_id", F.col("text_key").alias("cut_key")).agg(F.collect_set("start").alias("starts"))
    )
    discard(found, repeated)
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("cut_key"))
    # The cuts grow with the corpus, so they are never broadcast.  Only texts with cuts go to Python.
    cut_text = F.when(F.col("starts").isNotNull(), F.col("row.text"))
    changed = keyed.join(cuts.hint("merge"), same, "left").withColumn("cleaned", cleaned(cut_text, "starts"))
    text = F.when(F.col("starts").isNull(), F.col("row.text")).otherwise(F.col("cleaned.text"))
    return changed.select(
        F.col("row").withField("text", text).withField("removed_lines", F.col("cleaned.removed")).alias("row")
    ).select("row.*")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of three or more lines that an earlier document or place already has."""
    return remove_repeated_lines(read_documents(spark, data_dir))
