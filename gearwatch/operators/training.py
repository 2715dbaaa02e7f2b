"""Tree classifiers with Spark ML: single fits, cross-validated depth search, experiments.

Cross-validation folds come from a seeded hash of the reading id, so every
candidate sees the same folds on any cluster.  The training set is
written once per search and deleted afterwards.
"""

from __future__ import annotations

import math
import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import add
from statistics import mean, stdev

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from gearwatch import CHANNELS, DAMAGED, DEFAULT_SEED
from gearwatch.operators import explain, metrics, sampling
from gearwatch.operators.features import featurizer
from gearwatch.session import discard, materialize, work_dir

DEPTHS = [4, 5, 6]
GBT_ROUNDS = 5
FOREST_TREES = 20
FAMILIES = ("gbt", "random_forest")
#: Training rows in one partition.  Learners hold a partition unpacked, at some hundred bytes a row.
PARTITION_ROWS = 500_000


def gbt(max_depth: int = 5, seed: int = DEFAULT_SEED) -> GBTClassifier:
    """Boosted trees: 5 rounds, logistic loss, step 0.1, 32 bins."""
    return GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=GBT_ROUNDS, maxDepth=max_depth, stepSize=0.1,
        maxBins=32, lossType="logistic", seed=seed,
    )


def random_forest(max_depth: int = 5, seed: int = DEFAULT_SEED) -> RandomForestClassifier:
    """Random forest: 20 trees, Gini, 32 bins, square-root feature subsets."""
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=FOREST_TREES, maxDepth=max_depth, impurity="gini",
        maxBins=32, featureSubsetStrategy="sqrt", seed=seed,
    )


def estimator(family: str, max_depth: int = 5, seed: int = DEFAULT_SEED):
    if family == "gbt":
        return gbt(max_depth, seed)
    if family == "random_forest":
        return random_forest(max_depth, seed)
    raise ValueError(f"unknown model family {family!r}")


def require_both_classes(df: DataFrame, label_col: str = "label") -> None:
    classes = df.select(label_col).distinct().limit(3).count()
    if classes < 2:
        raise ValueError("training needs rows of both classes; the input holds at most one")


@contextmanager
def bounded_partitions(train: DataFrame) -> Iterator[DataFrame]:
    """The training rows in partitions of about ``PARTITION_ROWS`` at most, for as long as the context lasts.

    A well compressed file has millions of rows in one partition, which a
    learner unpacks and reads again for every level of its trees.  Such rows
    are dealt and sorted by a hash, so that a refit draws the same samples;
    others stay where they are.
    """
    parts = math.ceil(train.count() / PARTITION_ROWS)
    if parts <= train.rdd.getNumPartitions():
        yield train
        return
    place = F.xxhash64(*train.columns)
    dealt = train.repartition(parts, place).sortWithinPartitions(place).persist(StorageLevel.DISK_ONLY)
    try:
        yield dealt
    finally:
        dealt.unpersist()


def positive_probability(df: DataFrame, index: int = 1, out: str = "probability_damaged") -> DataFrame:
    return df.withColumn(out, vector_to_array("probability")[index])


def predict(model: Model, rows: DataFrame, index: int = 1) -> DataFrame:
    """Add probability_damaged (class ``index``) and prediction (1.0 above 0.5)."""
    scored = positive_probability(model.transform(rows), index)
    return scored.withColumn(
        "prediction_damaged", F.when(F.col("probability_damaged") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def auroc_evaluator() -> BinaryClassificationEvaluator:
    """Exact AUROC (no curve down-sampling) from the class-1 probability."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )


def leaf_shares(nodes: dict, depth: int) -> list[float]:
    """Per leaf of a tree, in preorder, the share of damage that the same tree gives when grown to ``depth`` only.

    ``nodes`` are the rows of ``explain.tree_nodes`` by node id.  As in a
    fitted tree, sister leaves that predict the same class are one leaf.
    """

    def visit(node_id: int, level: int) -> tuple[list[float], float | None]:
        node = nodes[node_id]
        if node.is_leaf:
            return [node.class1_share], node.prediction
        left, left_class = visit(node.left_child, level + 1)
        right, right_class = visit(node.right_child, level + 1)
        if level >= depth or (left_class is not None and left_class == right_class):
            return [node.class1_share] * len(left + right), node.prediction
        return left + right, None

    return visit(0, 0)[0]


class GrownForest:
    """A fitted pipeline that ends in a forest, from which the forests of smaller depth can be read."""

    def __init__(self, model: PipelineModel, spark: SparkSession):
        self.model = model
        forest = model.stages[-1]
        nodes = explain.tree_nodes(spark, forest, os.path.join(work_dir(spark, "grown_forest"), "forest"))
        self.trees = [{} for _ in range(forest.getNumTrees)]
        shape = nodes.select(
            "tree_id", "node_id", "is_leaf", "left_child", "right_child", "prediction", "class1_share"
        )
        for node in shape.collect():  # at most 2 ** (depth + 1) rows a tree
            self.trees[node.tree_id][node.node_id] = node
        forest.setLeafCol("leaf")

    def leaves(self, rows: DataFrame) -> DataFrame:
        """Add ``leaf``, the number of the leaf that a row reaches in each tree."""
        return self.model.transform(rows).withColumn("leaf", vector_to_array("leaf"))


class ForestOfDepth(Transformer):
    """Scores rows as the forest of ``depth`` would that is the top of a deeper one."""

    def __init__(self, grown: GrownForest, depth: int):
        super().__init__()
        self.grown, self.depth = grown, depth

    def probability(self, leaf: str = "leaf") -> Column:
        shares = [
            F.lit(leaf_shares(tree, self.depth))[F.col(leaf)[i].cast("int")] for i, tree in enumerate(self.grown.trees)
        ]
        return reduce(add, shares) / len(shares)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.grown.leaves(dataset).withColumn("probability", self.probability())


class SearchedPipeline(Pipeline):
    """A pipeline for searches over ``stages``: forests that differ only in their depth are grown once.

    A forest grows level by level and draws its rows and channels from its
    seed, so on equal rows a shallow forest is the top of a deeper one (while
    the counts of a level fit in the learner's ``maxMemoryInMB``).
    """

    def fitMultiple(self, dataset: DataFrame, paramMaps) -> Iterator[tuple[int, Transformer]]:
        learners = [params[self.stages][-1] for params in paramMaps]
        settings = [_settings_but_depth(params[self.stages]) for params in paramMaps]
        grown: dict[int, GrownForest] = {}
        growing = threading.Lock()

        def fit(i: int) -> tuple[int, Transformer]:
            twins = [j for j, other in enumerate(settings) if other is not None and other == settings[i]]
            if len(twins) < 2:
                return i, self.fit(dataset, paramMaps[i])
            deepest = max(twins, key=lambda j: learners[j].getMaxDepth())
            with growing:
                if deepest not in grown:
                    grown[deepest] = GrownForest(self.fit(dataset, paramMaps[deepest]), dataset.sparkSession)
            return i, ForestOfDepth(grown[deepest], learners[i].getMaxDepth())

        return map(fit, range(len(learners)))


def _settings_but_depth(stages: list) -> tuple[list, dict] | None:
    """What two pipelines must share for the forest of one to be the top of the other's; None for other learners."""
    *before, learner = stages
    if not isinstance(learner, RandomForestClassifier):
        return None
    return before, {p.name: value for p, value in learner.extractParamMap().items() if p.name != "maxDepth"}


def scores_of_each(models: list[Transformer], rows: DataFrame) -> DataFrame:
    """``label`` and the array ``scores``: the probability of class 1 by each model, in one pass over the rows."""
    kept, scores, grown = rows.columns, [], []
    for i, model in enumerate(models):
        if not isinstance(model, ForestOfDepth):
            scored = model.transform(rows).withColumn(f"score_{i}", vector_to_array("probability")[1])
            kept, score = [*kept, f"score_{i}"], F.col(f"score_{i}")
        else:
            if model.grown not in grown:
                grown.append(model.grown)
                scored = model.grown.leaves(rows).withColumnRenamed("leaf", f"leaf_{len(grown) - 1}")
                kept = [*kept, f"leaf_{len(grown) - 1}"]
            score = model.probability(f"leaf_{grown.index(model.grown)}")
        rows = scored.select(*kept)
        scores.append(score)
    return rows.select("label", F.array(*scores).alias("scores"))


def fits_at_once(train: DataFrame, most: int) -> int:
    """How many learners to fit side by side: one where the rows keep the cluster busy, up to ``most`` where they don't.

    Each holds its own copy of the training rows in memory.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return max(1, min(most, 4 * cores // max(1, train.rdd.getNumPartitions())))


def fold_aurocs(
    folded: DataFrame, learners: list[Estimator], parallelism: int, before: Pipeline | None = None
) -> list[list[float]]:
    """Per learner its AUROC on every fold, fitted on the other folds.

    ``before`` makes ``features`` and ``label``; it is fitted once inside every fold, for all learners.
    """
    found = []
    for fold in range(sampling.NUM_FOLDS):
        train, held = folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold)
        if before:
            prepared = before.fit(train)
            train, held = prepared.transform(train), prepared.transform(held)
        train = train.select("features", "label").persist(StorageLevel.DISK_ONLY)
        try:
            search = SearchedPipeline(stages=[])
            fits = search.fitMultiple(train, [{search.stages: [learner]} for learner in learners])
            with ThreadPool(fits_at_once(train, parallelism)) as pool:
                fit = inheritable_thread_target(folded.sparkSession)(lambda _: next(fits))
                models = dict(pool.map(fit, learners, chunksize=1))
        finally:
            train.unpersist()
        scored = scores_of_each([models[i] for i in range(len(learners))], held.select("features", "label"))
        found.append(metrics.exact_aurocs(scored, len(learners)))
    return [list(of_learner) for of_learner in zip(*found)]


def depth_grid(est: Estimator, depths: list[int] = DEPTHS, param=None):
    p = param if param is not None else est.maxDepth
    return ParamGridBuilder().addGrid(p, depths).build()


@dataclass
class SearchResult:
    model: Model
    table: DataFrame
    best_depth: int


def cross_validate(
    spark: SparkSession,
    est: Estimator,
    folded: DataFrame,
    depths: list[int] = DEPTHS,
    depth_param=None,
    parallelism: int = 3,
) -> SearchResult:
    """Mean and sample stddev of fold AUROC per depth; the best (ties to smaller depth) is refitted."""
    learners = [est.copy(depth) for depth in depth_grid(est, depths, depth_param)]
    with bounded_partitions(folded) as rows:
        aurocs = fold_aurocs(rows, learners, parallelism)
        best = max(range(len(depths)), key=lambda i: (mean(aurocs[i]), -depths[i]))
        model = learners[best].fit(rows)
    rows = [(depth, mean(a), stdev(a), i == best) for i, (depth, a) in enumerate(zip(depths, aurocs))]
    table = spark.createDataFrame(rows, "max_depth int, avg_auroc double, std_auroc double, is_best boolean")
    return SearchResult(model, table, depths[best])


def folded_training(featurized_train: DataFrame) -> DataFrame:
    folded = sampling.with_folds(featurized_train)
    sampling.check_folds(folded, "label")
    return folded


@dataclass
class Experiment:
    family: str
    featurizer: PipelineModel
    search: SearchResult
    summary: DataFrame
    test_scores: DataFrame

    @property
    def model(self):
        return self.search.model


def run_experiment(spark: SparkSession, bronze: DataFrame, family: str, parallelism: int = 3) -> Experiment:
    """Featurise (fitted on training rows, DAMAGED pinned to 1), tune depth by 3-fold AUROC,
    refit the best on all training rows and evaluate it on the test split."""
    split = materialize(sampling.with_split(bronze))
    train_raw = split.filter(F.col("split") == "train")
    feat = featurizer(pin_labels=True).fit(train_raw)
    data = materialize(feat.transform(split).select("reading_id", "split", "features", "label"))
    try:
        train = data.filter(F.col("split") == "train")
        require_both_classes(train)
        search = cross_validate(spark, estimator(family), folded_training(train), parallelism=parallelism)
        test = data.filter(F.col("split") == "test")
        scored = materialize(
            predict(search.model, test).select("reading_id", "label", "probability_damaged", "prediction_damaged")
        )
        counts = data.agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
            F.count_if((F.col("split") == "test") & (F.col("label") == 1.0)).alias("test_damaged"),
        ).collect()[0]
        auc = metrics.exact_auroc(scored, "probability_damaged", "label").collect()[0]["auroc"]
        acc = scored.agg(F.avg((F.col("prediction_damaged") == F.col("label")).cast("double"))).collect()[0][0]
        summary = spark.createDataFrame(
            [(family, search.best_depth, counts["train_rows"], counts["test_rows"], counts["test_damaged"], auc, acc)],
            "model_family string, max_depth int, train_rows bigint, test_rows bigint, test_damaged bigint, "
            "test_auroc double, test_accuracy double",
        )
        return Experiment(family, feat, search, summary, scored)
    finally:
        discard(split, data)


@dataclass(frozen=True)
class Candidate:
    """A binary classifier to try; it reads ``features`` and ``label`` and gives a ``probability``."""

    family: str
    learner: Estimator
    max_depth: int | None = None


def default_candidates() -> list[Candidate]:
    """Boosted trees and forests of depth 4, 5 and 6, and logistic regression."""
    trees = [Candidate(family, estimator(family, depth), depth) for family in FAMILIES for depth in DEPTHS]
    return [*trees, Candidate("logistic_regression", LogisticRegression(featuresCol="features", labelCol="label"))]


@dataclass
class PipelineSearch:
    """``table`` has a row per candidate; ``model`` is the best one, from raw channels to prediction."""

    model: PipelineModel
    table: DataFrame
    test_auroc: float | None


def compare_pipelines(
    spark: SparkSession, bronze: DataFrame, candidates: list[Candidate], parallelism: int = 6
) -> PipelineSearch:
    """Cross-validate whole pipelines that differ in their learner, on equal folds.

    Each takes the raw channels and the class name; scaling and label order are
    fitted anew inside every fold.  The best mean AUROC wins, on a tie the
    candidate listed first.  It is refitted on all training rows and tested on
    the test split.
    """
    split = materialize(sampling.with_split(bronze.select("reading_id", *CHANNELS, "ReadingType")).drop("u"))
    train = materialize(sampling.with_folds(split.where("split = 'train'").drop("split")))
    try:
        sampling.check_folds(train)
        with bounded_partitions(train) as rows:
            aurocs = fold_aurocs(rows, [c.learner for c in candidates], parallelism, featurizer())
            best = max(range(len(candidates)), key=lambda i: (mean(aurocs[i]), -i))
            model = Pipeline(stages=[*featurizer().getStages(), candidates[best].learner]).fit(rows)
        tested = score_with_pipeline(model, split.where("split = 'test'"), keep_class=True)
        labelled = tested.select("probability_damaged", (F.col("true_class") == DAMAGED).cast("double").alias("label"))
        auroc = metrics.exact_auroc(labelled, "probability_damaged", "label").first()["auroc"]
    finally:
        discard(split, train)
    rows = [
        (c.family, c.max_depth, mean(a), stdev(a), i == best, auroc if i == best else None)
        for i, (c, a) in enumerate(zip(candidates, aurocs))
    ]
    schema = "model_family string, max_depth int, avg_auroc double, std_auroc double, is_best boolean, test_auroc double"
    return PipelineSearch(model, spark.createDataFrame(rows, schema), auroc)


def save_model(model: PipelineModel, folder: str) -> None:
    """Save a fitted pipeline to ``folder``, in place of the model that is there."""
    model.write().overwrite().save(folder)


def damaged_index(model: PipelineModel) -> int:
    """Position of DAMAGED among the fitted label indexer's labels."""
    for stage in model.stages:
        labels = getattr(stage, "labels", None)
        if labels:
            return list(labels).index(DAMAGED)
    raise ValueError("the pipeline has no fitted label indexer")


def score_with_pipeline(model: PipelineModel, rows: DataFrame, keep_class: bool = False) -> DataFrame:
    """Score raw readings with the deployable pipeline.

    The model never sees the class label: ReadingType is dropped, or kept
    aside as ``true_class`` when the caller wants to evaluate.
    """
    if "ReadingType" in rows.columns:
        rows = rows.withColumnRenamed("ReadingType", "true_class") if keep_class else rows.drop("ReadingType")
    scored = positive_probability(model.transform(rows), damaged_index(model))
    return scored.withColumn("prediction", (F.col("probability_damaged") > 0.5).cast("int"))
