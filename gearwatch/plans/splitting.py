"""Jobs for seeded randomness: draws, split, folds, shuffle and the preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators import sampling
from gearwatch.plans.inputs import bronze


def uniform_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable uniform draws per reading for the split, fold and shuffle purposes."""
    return sampling.uniform_draws(bronze(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for every valid reading by a seeded hash of its id."""
    return sampling.train_test_split(bronze(spark, data_dir))


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of three cross-validation folds for every training reading."""
    return sampling.cv_fold_assignment(bronze(spark, data_dir))


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded random order of the valid readings, independent of partitioning."""
    return sampling.shuffle_rows(bronze(spark, data_dir))


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test rows per class."""
    return sampling.split_row_counts(bronze(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 valid bronze readings by id."""
    return sampling.preview_rows(bronze(spark, data_dir))
