"""Make a training corpus of the documents table, stage by stage.

Low-quality documents go first, then repeated lines and near-duplicates; what
is left is mixed to the sources' weights and packed into training sequences.
Each stage works on all that the one before it kept, written as Parquet in
between, so a lost executor repeats no more than its own stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.corpus import read_documents
from gearwatch.llm.line_dedup import remove_repeated_lines
from gearwatch.llm.near_dedup import drop_near_duplicates
from gearwatch.llm.quality_rules import keep_good_documents
from gearwatch.llm.sequence_packing import pack_texts
from gearwatch.llm.source_mix import mix_sources
from gearwatch.session import discard, materialize, table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and those learned from the labels table."""
    return keep_good_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))


def remove_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occurred before; documents that consist of nothing else go."""
    cleaned = remove_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(*[F.col(f"`{c}`") for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mixed documents, repeats included, into sequences of 2048 tokens."""
    return pack_texts(docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the packed pieces are the result."""
    docs, written = read_documents(spark, data_dir), []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        discard(*written)
        written = [docs]
    return docs
