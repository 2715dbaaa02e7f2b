"""Modelling jobs: featurisation, single fits, depth searches, experiments and scoring.

The deployable model has one lasting place per data folder, under the shared
checkpoint folder.  Only tuning writes it; all jobs that score load it from
there, so new readings never change the model they are scored with.

Experiments are saved with their tables in a place named for the state of their
input, so that reports on them always fit the current readings.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch import DAMAGED
from gearwatch.functions import uniform_draw
from gearwatch.operators import backtests, explain, features, forecasts, metrics, sampling, training
from gearwatch.operators.assets import ENRICH_COLUMNS
from gearwatch.operators.merged_table import publish
from gearwatch.operators.scoring import ScoringLedger
from gearwatch.plans.fleet import enrich_readings_as_of
from gearwatch.plans.inputs import bounds, bronze
from gearwatch.session import (
    checkpoint_root,
    committed_subdirs,
    discard,
    materialize,
    named_dir,
    path_exists,
    table_path,
    table_state,
    work_dir,
)
from gearwatch.sources.tables import read_readings


def _saved(spark: SparkSession, data_dir: str, purpose: str, search: Callable[[str], DataFrame]) -> tuple[str, DataFrame]:
    """The folder and summary table of a search over the current input, run only if none is complete.

    ``search`` writes its files to the folder it is given and returns the
    summary, which is written last and so marks the search as complete.
    """
    state = table_state(spark, table_path(data_dir, "gearbox_readings"), table_path(data_dir, "channel_specs"))
    root = os.path.join(checkpoint_root(spark), "gearwatch", purpose, state)
    done = committed_subdirs(spark, root, "summary-")
    if not done:
        done = [uuid.uuid4().hex]
        search(os.path.join(root, done[0])).coalesce(1).write.parquet(os.path.join(root, f"summary-{done[0]}"))
    return os.path.join(root, done[0]), spark.read.parquet(os.path.join(root, f"summary-{done[0]}"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight channels of every valid reading packed into one array, in channel order."""
    return features.assemble_features(bronze(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels divided by their training-set sample standard deviation, not centred."""
    return features.scale_features(bronze(spark, data_dir))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric labels of the classes, most frequent first, fitted on training rows."""
    return features.index_labels(bronze(spark, data_dir))


def featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The featuriser fitted on training rows, applied to every valid reading."""
    return features.featurize(bronze(spark, data_dir))[1]


def _single_fit(spark: SparkSession, data_dir: str, family: str):
    model, feat = features.featurize(bronze(spark, data_dir))
    feat = materialize(feat)
    train = feat.filter(F.col("split") == "train").select("reading_id", "label", F.col("features"))
    from pyspark.ml.functions import array_to_vector

    train = train.withColumn("features", array_to_vector("features"))
    training.require_both_classes(train)
    with training.bounded_partitions(train) as rows:
        fitted = training.estimator(family, max_depth=5).fit(rows)
    return model, fitted, feat


def _single_fit_predictions(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    _, fitted, feat = _single_fit(spark, data_dir, family)
    test = feat.filter(F.col("split") == "test").withColumn("features", array_to_vector("features"))
    scored = training.predict(fitted, test)
    return scored.select(
        "reading_id", "label", "probability_damaged", F.col("prediction_damaged").alias("prediction")
    )


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree classifier (5 rounds, depth 5, seed 42) fitted on training rows; test predictions."""
    return _single_fit_predictions(spark, data_dir, "gbt")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 20-tree random forest (depth 5, seed 42) fitted on training rows; test predictions."""
    return _single_fit_predictions(spark, data_dir, "random_forest")


def _cross_validate(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    _, feat = features.featurize(bronze(spark, data_dir))
    train = feat.filter(F.col("split") == "train").withColumn("features", array_to_vector("features"))
    train = materialize(train.select("reading_id", "features", "label"))
    try:
        training.require_both_classes(train)
        return training.cross_validate(spark, training.estimator(family), training.folded_training(train)).table
    finally:
        discard(train)


def cross_validate_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold AUROC of boosted trees at depths 4, 5 and 6, with the best marked."""
    return _cross_validate(spark, data_dir, "gbt")


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold AUROC of random forests at depths 4, 5 and 6, with the best marked."""
    return _cross_validate(spark, data_dir, "random_forest")


def experiment(spark: SparkSession, data_dir: str, family: str) -> tuple[str, DataFrame]:
    """The saved experiment of a model family: its folder and its summary.

    The folder holds ``model``, ``featurizer`` and the tables ``depths`` (the
    cross-validation), ``importances``, ``debug_text`` and ``trees``.
    """

    def search(folder: str) -> DataFrame:
        found = training.run_experiment(spark, bronze(spark, data_dir), family)
        found.featurizer.save(os.path.join(folder, "featurizer"))
        std = found.featurizer.stages[1].std.toArray().tolist()
        trees = explain.tree_nodes(spark, found.model, os.path.join(folder, "model"), std)
        tables = {
            "depths": found.search.table,
            "importances": explain.feature_importance(spark, family, found.model),
            "debug_text": explain.debug_text(spark, family, found.model),
            "trees": trees.drop("class1_share"),
        }
        for name, table in tables.items():
            table.write.parquet(os.path.join(folder, name))
        return found.summary

    return _saved(spark, data_dir, f"{family}_experiment", search)


def gbt_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned 5-round boosted trees: chosen depth and held-out AUROC and accuracy."""
    return experiment(spark, data_dir, "gbt")[1]


def forest_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned 20-tree random forest: chosen depth and held-out AUROC and accuracy."""
    return experiment(spark, data_dir, "random_forest")[1]


def _of_both_families(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(*[os.path.join(experiment(spark, data_dir, f)[0], table) for f in training.FAMILIES])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel importances of the chosen boosted-tree and forest models, ranked."""
    return _of_both_families(spark, data_dir, "importances")


def model_debug_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted trees of both chosen models as readable text lines."""
    return _of_both_families(spark, data_dir, "debug_text")


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split and leaf of the single fitted forest, thresholds in original channel units."""
    feat_model, fitted, _ = _single_fit(spark, data_dir, "random_forest")
    std = feat_model.stages[1].std.toArray().tolist()
    nodes = explain.tree_nodes(spark, fitted, os.path.join(work_dir(spark, "tree_nodes"), "forest"), std)
    return nodes.drop("class1_share")


def deployable_model(spark: SparkSession, data_dir: str) -> str:
    """The folder of the deployable pipeline of a data folder.

    It is tuned and saved if there is none yet.  From then on it stays as it
    is, whatever lands, until ``tune_deployable_forest`` replaces it.
    """
    folder = os.path.join(named_dir(spark, "deployable_forest", data_dir), "model")
    if not path_exists(spark, os.path.join(folder, "metadata", "_SUCCESS")):
        tune_deployable_forest(spark, data_dir)
    return folder


def _tuned(spark: SparkSession, data_dir: str, folder: str) -> training.PipelineSearch:
    """Search, then save the best model and its AUROC on the test split in ``folder``."""
    forests = [c for c in training.default_candidates() if c.family == "random_forest"]
    found = training.compare_pipelines(spark, bronze(spark, data_dir), forests)
    test = spark.createDataFrame([(found.test_auroc,)], "test_auroc double")
    test.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "test"))
    training.save_model(found.model, os.path.join(folder, "model"))
    return found


def tune_deployable_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validated search of the whole pipeline (assemble, scale, index, forest) over its depth.

    The best model replaces the one in ``out_dir``, by default the one that the scoring jobs load.
    """
    found = _tuned(spark, data_dir, out_dir or named_dir(spark, "deployable_forest", data_dir))
    return found.table.select("max_depth", "avg_auroc", "std_auroc", "is_best")


def deployable_test_auroc(spark: SparkSession, data_dir: str) -> float:
    """AUROC of the deployable pipeline on the test split, when it was tuned."""
    return spark.read.parquet(os.path.join(os.path.dirname(deployable_model(spark, data_dir)), "test")).first()["test_auroc"]


def compare_deployable_learners(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, candidates: list[training.Candidate] | None = None
) -> DataFrame:
    """Cross-validated AUROC of whole pipelines with different learners; the best is saved and tested.

    ``candidates`` may hold any binary classifiers of Spark ML.  The best model
    replaces the one in ``out_dir``/model, by default in a lasting folder of its own.
    """
    found = training.compare_pipelines(spark, bronze(spark, data_dir), candidates or training.default_candidates())
    training.save_model(found.model, os.path.join(out_dir or named_dir(spark, "compared_learners", data_dir), "model"))
    return found.table


def save_load_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune the deployable model, save it over the last one, reload it in a new session and compare test predictions."""
    folder = out_dir or named_dir(spark, "deployable_forest", data_dir)
    fitted = _tuned(spark, data_dir, folder).model
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(os.path.join(folder, "model"))

    def scores(session: SparkSession, scorer: PipelineModel, suffix: str) -> DataFrame:
        test = sampling.test_rows(bronze(session, data_dir))
        return training.score_with_pipeline(scorer, test).select(
            "reading_id",
            F.col("probability_damaged").alias(f"probability_{suffix}"),
            F.col("prediction").cast("double").alias(f"prediction_{suffix}"),
        )

    return scores(spark, fitted, "saved").join(scores(fresh, loaded, "loaded"), "reading_id").select(
        "reading_id", "probability_saved", "probability_loaded", "prediction_saved", "prediction_loaded"
    )


def score_batch_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Score every valid current reading with the saved deployable model; write and read back the table.

    ``model_dir`` names a pipeline saved elsewhere; the ``predictions`` in ``out_dir`` are replaced.
    """
    model = PipelineModel.load(model_dir or deployable_model(spark, data_dir))
    scored = training.score_with_pipeline(model, bronze(spark, data_dir)).select(
        "reading_id", "asset_id", "ts", "probability_damaged", "prediction"
    )
    return publish(scored, os.path.join(out_dir or work_dir(spark, "score_batch_readings"), "predictions"))


def nightly_scoring_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Bring the predictions table in ``out_dir`` up to date with all days landed since the last run; return its log.

    Only readings that are new or corrected are scored.  The default
    ``out_dir`` lasts as long as the stored model, so later sessions go on there.
    """
    ledger = ScoringLedger(spark, out_dir or named_dir(spark, "nightly_scoring", data_dir), bounds(spark, data_dir))
    ledger.run(read_readings(spark, data_dir), PipelineModel.load(model_dir or deployable_model(spark, data_dir)))
    return ledger.log()


def monthly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every month, a forest trained on what had landed before it and tested on the month's readings."""
    return backtests.monthly_retraining(read_readings(spark, data_dir), bounds(spark, data_dir))


def turbine_attributes_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests with and without turbine master data, tested on turbines that they have not seen."""
    return backtests.turbine_attributes(enrich_readings_as_of(spark, data_dir), ENRICH_COLUMNS)


def alarm_threshold_choice(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """From which predicted probability a reading should raise an alarm, for several shares of false alarms.

    One half of the test split, drawn by id, chooses the thresholds and the other judges them.
    """
    model = PipelineModel.load(model_dir or deployable_model(spark, data_dir))
    scored = training.score_with_pipeline(model, sampling.test_rows(bronze(spark, data_dir)), keep_class=True)
    label = (F.col("true_class") == DAMAGED).cast("double").alias("label")
    half = (uniform_draw("reading_id", "threshold") < 0.5).alias("chooses")
    scored = materialize(scored.select(F.col("probability_damaged").alias("score"), label, half))
    return metrics.alarm_threshold_choice(scored.where("chooses"), scored.where("not chooses"))


def forecast_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine and day before damage: the past week's vibration and whether damage shows within two weeks."""
    return forecasts.forecast_training_table(bronze(spark, data_dir))


def damage_forecast_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a healthy turbine's past week tells that it turns damaged soon, tested on unseen turbines."""
    return forecasts.damage_forecast(forecast_training_table(spark, data_dir))
