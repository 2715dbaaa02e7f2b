"""Profiling jobs over the bronze readings.

Each job reads the raw tables of a data folder, derives the bronze view and
returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators import profile
from gearwatch.plans.inputs import bounds, bronze, current


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings per cleaned class label, unknown and missing labels included."""
    return profile.class_counts(current(spark, data_dir))


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each channel per class."""
    return profile.describe_by_class(bronze(spark, data_dir))


def channel_separation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels ranked by how much wider damaged readings spread than healthy ones."""
    return profile.channel_separation_rank(bronze(spark, data_dir))


def channel_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class histograms of each channel on shared equal-width bins."""
    return profile.channel_histograms(bronze(spark, data_dir), bounds(spark, data_dir))


def qq_points_between_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Healthy against damaged quantile-quantile points for every channel."""
    return profile.qq_points_between_classes(bronze(spark, data_dir))


def qq_points_against_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class's channel quantiles against a fitted normal distribution."""
    return profile.qq_points_against_normal(bronze(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per class and channel."""
    return profile.box_stats(bronze(spark, data_dir))


def box_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading value outside its class's box-plot fences."""
    return profile.box_outlier_rows(bronze(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures from approximate quartiles, for very large inputs."""
    return profile.approx_box_stats(bronze(spark, data_dir))


def approx_channel_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of every channel per class with rank error below n / 10,000."""
    return profile.approx_channel_deciles(bronze(spark, data_dir))


def feature_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean and spread of every channel per class, to see sensors drift before labels change."""
    return profile.feature_drift_by_week(bronze(spark, data_dir))
