"""Score text quality by how well it compresses beside good and beside bad text.

Excerpts of labelled documents form two zstandard dictionaries, one of good
text and one of bad.  A text that resembles the good ones shrinks more with
the good dictionary.  The difference of the two compressed sizes, per byte of
text, and the compressed size itself are turned into a probability by a
logistic curve fitted on other labelled documents.

A text is compressed in blocks that know nothing of each other, so every part
of a long one is held against the dictionaries and not against its own beginning.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.corpus import read_documents
from gearwatch.session import ship_package, table_path

#: The model is fitted on a bounded sample of the labelled documents: excerpts
#: for each dictionary, and whole texts for the calibration.
EXCERPTS, EXCERPT_CHARS, CALIBRATED = 600, 2_000, 6_000
#: A longer text gives an excerpt of so many parts.
EXCERPT_PARTS = 4
BLOCK_BYTES = 16_384
LEVEL = 6
#: Bytes added to every length, so that short texts are judged mildly.
PADDING = 16
GOOD_FROM = 0.7


@functools.cache
def _compressor(excerpts: bytes) -> zstandard.ZstdCompressor:
    """A compressor with a dictionary, prepared once per Python worker."""
    dictionary = zstandard.ZstdCompressionDict(excerpts, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)


def size_features(texts: pd.Series, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: what the good dictionary saves over the bad one, and the size with the good one, both per byte."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    rows = np.empty((len(texts), 2))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        blocks = [data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)] or [data]
        size = sum(len(with_good.compress(block)) for block in blocks)
        rows[i] = (sum(len(with_bad.compress(block)) for block in blocks) - size, size)
        rows[i] /= len(data) + PADDING
    return rows


def spread_excerpt(text: str) -> Column:
    """A text column's excerpt for a dictionary: parts at even distances from start to end, or all of a short text."""
    part = EXCERPT_CHARS // EXCERPT_PARTS
    step = (F.length(text) - part) / (EXCERPT_PARTS - 1)
    parts = [F.substring(text, (F.floor(step * i) + 1).cast("int"), F.lit(part)) for i in range(EXCERPT_PARTS)]
    return F.when(F.length(text) <= EXCERPT_CHARS, F.col(text)).otherwise(F.concat_ws("\n", *parts))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of the features and a constant, by Newton steps on the ridge-penalised likelihood."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    penalty = np.diag([ridge] * features.shape[1] + [1e-6])
    weights = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, x @ w).sum() - labels @ x @ w + w @ penalty @ w / 2

    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty + 1e-9 * np.eye(len(weights)), x.T @ (labels - p) - penalty @ weights)
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    slopes = weights[:-1] / spread
    return np.append(slopes, weights[-1] - slopes @ mean)


@dataclass
class QualityModel:
    """Two dictionaries and the weights of the calibration."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def score(self, text: str) -> Column:
        """The probability that a text column holds good text; a null text scores as an empty one."""
        good, bad, weights = self.good, self.bad, self.weights

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            z = size_features(texts, good, bad) @ weights[:-1] + weights[-1]
            return pd.Series(1 / (1 + np.exp(-z.clip(-30, 30))))

        return scored(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents: ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad.

    Labels that are null or contradict each other are left out.  Documents are
    drawn by a hash of their id, so the same tables give the same model.  With
    no labels at all every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    agreed = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where("quality = most")
        .join(docs.select("doc_id").where("text is not null").distinct(), "doc_id")
        .select("doc_id", "quality", F.xxhash64("doc_id").alias("draw"))
    )

    # A text in a dictionary compresses too well to calibrate with.
    calibrating = F.col("draw") % 2 == 0

    def texts(drawn: DataFrame) -> DataFrame:
        # As many rows as the caller's limit allows.
        return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])

    def excerpts(quality: int) -> bytes:
        drawn = agreed.where((F.col("quality") == quality) & ~calibrating).orderBy("draw").limit(EXCERPTS)
        rows = texts(drawn).select("draw", spread_excerpt("text").alias("excerpt")).collect()
        return "\n".join(r["excerpt"] for r in sorted(rows)).encode()

    good, bad = excerpts(1) or b"\n" * 8, excerpts(0) or b"\n" * 8
    drawn = agreed.where(calibrating).orderBy("draw").limit(CALIBRATED)

    @F.pandas_udf("array<double>")
    def features(column: pd.Series) -> pd.Series:
        return pd.Series(list(size_features(column, good, bad)))

    known = texts(drawn).select("draw", "quality", features("text").alias("features")).orderBy("draw").collect()
    if not known:
        return QualityModel(good, bad, np.zeros(3))
    weights = fit_logistic(np.array([r["features"] for r in known]), np.array([r["quality"] for r in known], dtype=float))
    return QualityModel(good, bad, weights)


def in_training(doc_id: str, held_out: int, of: int) -> Column:
    """Whether a document may be learned from; a null id never is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % of != held_out, F.lit(False))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every whole text, by a model that has not seen the labels of a quarter of the ids."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit_quality_model(docs, labels.where(in_training("doc_id", 2, of=4)))
    scored = docs.select("doc_id", (~in_training("doc_id", 2, of=4)).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
