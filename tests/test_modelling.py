"""Featurisation against reference SQL, and trained-model properties.

Trained trees have no SQL oracle; the checks are independent laws: held-out
AUROC, determinism under a fixed seed, the node table reproducing the
forest's probabilities, importances and reload equality.
"""

import os
import tempfile
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from conftest import duck
from gearwatch.operators import features, metrics, sampling, training
from gearwatch.plans import modelling
from gearwatch.plans.inputs import bronze
from gearwatch.sources.tables import read_channel_specs, read_readings

TABLES = ["gearbox_readings", "channel_specs"]


def _same(got, want, keys):
    g = got.sort_values(keys).reset_index(drop=True)
    w = want.sort_values(keys).reset_index(drop=True)
    assert list(g.columns) == list(w.columns) and len(g) == len(w)
    for c in g.columns:
        first = g[c].iloc[0]
        if hasattr(first, "__len__") and not isinstance(first, str):
            assert np.allclose(np.stack(g[c].map(np.asarray)), np.stack(w[c].map(np.asarray)), rtol=1e-12, atol=1e-12)
        else:
            assert (g[c].astype(str) == w[c].astype(str)).all(), c


@pytest.mark.parametrize(
    "fn,sql,keys",
    [
        (modelling.assemble_features, features.ASSEMBLE_FEATURES_SQL, ["reading_id"]),
        (modelling.scale_features, features.SCALE_FEATURES_SQL, ["reading_id"]),
        (modelling.index_labels, features.INDEX_LABELS_SQL, ["ReadingType"]),
        (modelling.featurize, features.FEATURIZE_SQL, ["reading_id"]),
    ],
    ids=["assemble_features", "scale_features", "index_labels", "featurize"],
)
def test_features_match_sql(spark, sf001, fn, sql, keys):
    _same(fn(spark, sf001).toPandas(), duck(sf001, TABLES).sql(sql).df(), keys)


def test_damaged_is_label_one(spark, sf001):
    rows = {r.ReadingType: r.label for r in modelling.index_labels(spark, sf001).collect()}
    assert rows == {"HEALTHY": 0.0, "DAMAGED": 1.0}


def test_learners_get_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(training, "PARTITION_ROWS", 100)
    # Made-up rows: two separate classes, all in one partition.
    channels = VectorAssembler(inputCols=["id"], outputCol="features")
    train = channels.transform(spark.range(0, 3000, 1, 1)).withColumn("label", (F.col("id") < 900).cast("double"))
    with training.bounded_partitions(train) as rows:
        sizes = [r[0] for r in rows.groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert sum(sizes) == 3000 and max(sizes) < 200
        trees = [training.random_forest(3).fit(rows).toDebugString.split("\n", 1)[1] for _ in range(2)]
        assert trees[0] == trees[1]
        assert sorted(r.id for r in rows.select("id").collect()) == list(range(3000))
    monkeypatch.setattr(training, "PARTITION_ROWS", 3000)
    with training.bounded_partitions(train) as rows:
        assert rows is train


def test_forests_of_all_depths_are_read_from_one(spark, sf001, monkeypatch):
    train = features.featurizer().fit(bronze(spark, sf001)).transform(bronze(spark, sf001))
    rows = train.select("reading_id", "features", "label").repartition(4, "reading_id").cache()
    fits = []
    fit = training.Pipeline._fit
    monkeypatch.setattr(training.Pipeline, "_fit", lambda self, df: fits.append(self.getStages()) or fit(self, df))
    search = training.SearchedPipeline(stages=[])
    depths = [1, 3, 4, 6]
    found = dict(search.fitMultiple(rows, [{search.stages: [training.random_forest(d)]} for d in depths]))
    assert [stages[-1].getMaxDepth() for stages in fits] == [6]
    for i, depth in enumerate(depths):
        alone = training.predict(training.random_forest(depth).fit(rows), rows)
        both = alone.select("reading_id", "probability_damaged").join(
            found[i].transform(rows).select("reading_id", "probability"), "reading_id"
        )
        assert both.where("abs(probability - probability_damaged) > 1e-12").count() == 0
        assert both.count() == rows.count()
    rows.unpersist()


def test_channels_are_scaled_once_per_fold_for_all_candidates(spark, sf001, monkeypatch):
    fits = []
    fit = training.Pipeline._fit
    monkeypatch.setattr(training.Pipeline, "_fit", lambda self, df: fits.append(self.getStages()) or fit(self, df))
    lines = [LogisticRegression(featuresCol="features", labelCol="label", maxIter=n) for n in (1, 2)]
    found = training.compare_pipelines(spark, bronze(spark, sf001), [training.Candidate("line", line) for line in lines])
    assert found.table.count() == 2
    assert sum(any(isinstance(stage, StandardScaler) for stage in stages) for stages in fits) == 3 + 1


def test_scores_of_many_models_are_judged_in_one_sort(spark):
    # Made-up scores of three models: good with ties, constant, and inverted.
    rows = [([i // 7 / 10, 0.5, 1 - i / 100], float(i % 3 == 0 or i > 70)) for i in range(100)]
    scored = spark.createDataFrame(rows, "scores array<double>, label double")
    alone = [
        metrics.exact_auroc(scored.withColumn("score", F.col("scores")[i])).first()["auroc"] for i in range(3)
    ]
    assert np.allclose(metrics.exact_aurocs(scored, 3), alone, rtol=0, atol=1e-12) and alone[1] == 0.5


def test_learners_of_many_partitions_are_fitted_one_by_one(spark):
    cores = spark.sparkContext.defaultParallelism
    assert training.fits_at_once(spark.range(0, 1000, 1, 1), 3) == 3
    assert training.fits_at_once(spark.range(0, 1000, 1, 5 * cores), 3) == 1


def test_equal_counts_order_alphabetically(spark):
    # Made-up rows: two classes of equal size.
    df = spark.createDataFrame([("HEALTHY",), ("DAMAGED",)] * 3, "ReadingType string")
    assert features.label_indexer().fit(df).labels == ["DAMAGED", "HEALTHY"]


def test_constant_channel_scales_to_zero(spark):
    # Made-up rows: AN3 is constant.
    rows = [(i, 1.0, *[float(i % 5 + k) for k in range(7)], "HEALTHY") for i in range(20)]
    cols = "reading_id bigint, " + ", ".join(f"AN{i} double" for i in range(3, 11)) + ", ReadingType string"
    df = spark.createDataFrame(rows, cols)
    out = features.Pipeline(stages=[features.assembler(), features.scaler()]).fit(df).transform(df)
    vals = [r[0] for r in out.select(features.vector_to_array("features")[0]).collect()]
    assert set(vals) == {0.0}


def _auc(df, score="probability_damaged"):
    return metrics.exact_auroc(df, score, "label").collect()[0]


@pytest.mark.parametrize("fn", [modelling.train_gbt, modelling.train_random_forest], ids=["gbt", "forest"])
def test_single_fit_laws(spark, sf001, fn):
    first = fn(spark, sf001)
    pdf = first.toPandas()
    assert pdf.probability_damaged.between(0, 1).all()
    assert ((pdf.probability_damaged > 0.5) == (pdf.prediction == 1.0)).all()
    auc = _auc(first)
    if auc.n_pos >= 100:
        assert auc.auroc >= 0.85
    again = fn(spark, sf001).toPandas()
    merged = pdf.merge(again, on="reading_id")
    assert np.allclose(merged.probability_damaged_x, merged.probability_damaged_y)


def test_training_one_class_fails_clearly(spark):
    # Made-up rows: only one class.
    df = spark.createDataFrame([(0.0,)] * 5, "label double")
    with pytest.raises(ValueError, match="both classes"):
        training.require_both_classes(df)


def test_cross_validation_reads_training_rows_written_once(spark, sf001, monkeypatch):
    files = []

    def search(spark, learner, folded):
        files.extend(folded.inputFiles())
        return SimpleNamespace(table=None)

    monkeypatch.setattr(training, "cross_validate", search)
    modelling.cross_validate_forest(spark, sf001)
    assert files and all("/materialized/" in f for f in files)


def test_cross_validation_and_experiment_laws(spark, sf001):
    table = modelling.cross_validate_forest(spark, sf001).toPandas()
    assert sorted(table.max_depth) == [4, 5, 6] and table.is_best.sum() == 1
    best = table[table.is_best].iloc[0]
    assert best.avg_auroc == table.avg_auroc.max()
    assert (table.avg_auroc >= 0.85).all()
    summary = modelling.forest_experiment(spark, sf001).collect()[0]
    assert summary.max_depth in (4, 5, 6)
    if summary.test_damaged >= 100:
        assert summary.test_auroc >= 0.85
        baseline = (summary.test_rows - summary.test_damaged) / summary.test_rows
        assert summary.test_accuracy >= baseline - 0.005


def test_feature_importance_laws(spark, sf001):
    imp = modelling.feature_importance(spark, sf001).toPandas()
    for fam, g in imp.groupby("model_family"):
        assert len(g) == 8 and abs(g.weight.sum() - 1) < 1e-9
        assert sorted(g["rank"]) == list(range(1, 9))
        assert all(len(t.split(".")[1]) == 10 for t in g.weight_text)
    forest = imp[imp.model_family == "random_forest"].sort_values("rank")
    assert forest.feature.iloc[0] == "AN9"


def test_deployable_model_round_trip(spark, sf001):
    table = modelling.tune_deployable_forest(spark, sf001).toPandas()
    assert table.is_best.sum() == 1 and (table.avg_auroc >= 0.85).all()
    cmp = modelling.save_load_model(spark, sf001).toPandas()
    assert len(cmp) > 0
    assert (cmp.probability_saved == cmp.probability_loaded).all()
    assert (cmp.prediction_saved == cmp.prediction_loaded).all()
    assert 0.85 <= modelling.deployable_test_auroc(spark, sf001) <= 1
    model = PipelineModel.load(modelling.deployable_model(spark, sf001))
    rows = bronze(spark, sf001).limit(50)
    with_label = training.score_with_pipeline(model, rows).select("reading_id", "probability_damaged")
    flipped = rows.withColumn("ReadingType", F.lit("DAMAGED"))
    without = training.score_with_pipeline(model, rows.drop("ReadingType")).select("reading_id", "probability_damaged")
    changed = training.score_with_pipeline(model, flipped).select("reading_id", "probability_damaged")
    assert with_label.exceptAll(without).count() == 0 and with_label.exceptAll(changed).count() == 0
    assert len(model.stages[-1].trees) == 20


def test_new_readings_never_start_a_search(spark, sf001, monkeypatch):
    work = tempfile.mkdtemp(prefix="growing-input-")
    readings = os.path.join(work, "gearbox_readings.parquet")
    read_readings(spark, sf001).where("reading_id % 2 = 0").write.parquet(readings)
    read_channel_specs(spark, sf001).write.parquet(os.path.join(work, "channel_specs.parquet"))
    model = modelling.deployable_model(spark, work)
    before = modelling.score_batch_readings(spark, work)

    def trained(*args, **kwargs):
        raise AssertionError("a search ran although a model is stored")

    monkeypatch.setattr(training, "compare_pipelines", trained)
    read_readings(spark, sf001).where("reading_id % 2 = 1").write.mode("append").parquet(readings)
    after = modelling.score_batch_readings(spark, work)
    assert modelling.deployable_model(spark, work) == model
    assert after.count() > before.count() and before.exceptAll(after).count() == 0
    # Scoring with the saved model leaves no cached data behind.
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_saving_twice_leaves_the_second_model(spark, sf001):
    train = sampling.training_rows(bronze(spark, sf001))
    folder = os.path.join(tempfile.mkdtemp(), "model")
    for depth in (2, 3):
        pipeline = Pipeline(stages=[*features.featurizer().getStages(), training.random_forest(depth)])
        training.save_model(pipeline.fit(train), folder)
    loaded = PipelineModel.load(folder).stages[-1]
    assert loaded.getMaxDepth() == 3 and len(loaded.trees) == 20


def test_experiments_are_kept_with_their_tables(spark, sf001):
    folder, _ = modelling.experiment(spark, sf001, "random_forest")
    assert spark.read.parquet(os.path.join(folder, "depths")).count() == 3
    assert spark.read.parquet(os.path.join(folder, "trees")).count() > 20


def test_any_learner_can_be_compared_and_the_best_is_stored(spark, sf001):
    candidates = [
        training.Candidate("logistic_regression", LogisticRegression(featuresCol="features", labelCol="label")),
        training.Candidate("one_tree", DecisionTreeClassifier(featuresCol="features", labelCol="label", seed=1), 5),
    ]
    out = tempfile.mkdtemp()
    rows = {r.model_family: r for r in modelling.compare_deployable_learners(spark, sf001, out, candidates).collect()}
    tree, line = rows["one_tree"], rows["logistic_regression"]
    assert (tree.is_best, line.is_best) == (True, False) and tree.avg_auroc > line.avg_auroc
    assert line.test_auroc is None and tree.test_auroc > 0.7
    stored = PipelineModel.load(os.path.join(out, "model"))
    test = training.score_with_pipeline(stored, sampling.test_rows(bronze(spark, sf001)), keep_class=True)
    labelled = test.withColumn("label", (F.col("true_class") == "DAMAGED").cast("double"))
    assert abs(_auc(labelled).auroc - tree.test_auroc) < 1e-12


def test_seven_candidates_by_default():
    names = [(c.family, c.max_depth) for c in training.default_candidates()]
    assert names == [*[(f, d) for f in ("gbt", "random_forest") for d in (4, 5, 6)], ("logistic_regression", None)]


def test_batch_scores_cover_every_reading(spark, sf001):
    scores = modelling.score_batch_readings(spark, sf001)
    n = bronze(spark, sf001).count()
    assert scores.count() == n and scores.select("reading_id").distinct().count() == n
    pdf = scores.toPandas()
    assert pdf.probability_damaged.between(0, 1).all()
    assert ((pdf.probability_damaged > 0.5) == (pdf.prediction == 1)).all()
