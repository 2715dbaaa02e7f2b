"""Metrics of the fixed |AN9| rule: the model-free baseline every model must beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators import metrics, sampling
from gearwatch.plans.inputs import bronze


def _test_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fixed_score(sampling.test_rows(bronze(spark, data_dir)))


def match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-rule prediction of each valid reading and whether it matches the label."""
    return metrics.match_flags(bronze(spark, data_dir))


def fixed_score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and confusion counts of the fixed rule on the test split."""
    return metrics.confusion_summary(_test_scored(spark, data_dir))


def fixed_score_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of the fixed score on the test split, ties counted as half."""
    return metrics.exact_auroc(_test_scored(spark, data_dir))


def fixed_score_auroc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC of the fixed score from a curve of at most 1,000 thresholds."""
    return metrics.binned_auroc(_test_scored(spark, data_dir))


def fixed_score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the fixed score, one point per distinct test score."""
    return metrics.roc_curve(_test_scored(spark, data_dir))
