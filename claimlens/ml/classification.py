"""Classification jobs: indexed pipelines for logistic regression and a
decision tree, prediction tables, scores and model descriptions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.ml.features import assign_split, with_vector

TRAIN_TEST = {"train": 0.7, "test": 0.3}


@dataclass
class FittedClassifier:
    """A fitted label indexer and feature pipeline, and the held-out predictions."""

    labels: list[str]
    model: PipelineModel
    predictions: DataFrame

    @property
    def classifier(self):
        """The fitted classifier stage (between feature indexing and label decoding)."""
        return self.model.stages[-2]


def _split(features: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    data = with_vector(assign_split(features, TRAIN_TEST, seed, keys=["features", "label"]))
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test")


def _fit(features: DataFrame, classifier, max_categories: int, seed: int) -> FittedClassifier:
    train, test = _split(features, seed)
    # Label indexing is fitted on training rows only; test labels never seen
    # in training keep a NULL index.
    indexer = StringIndexer(inputCol="label", outputCol="label_index",
                            stringOrderType="frequencyDesc").fit(train)
    test_indexer = indexer.copy().setHandleInvalid("keep")
    labels = list(indexer.labels)
    pipeline = Pipeline(stages=[
        VectorIndexer(inputCol="vec", outputCol="indexed", maxCategories=max_categories, handleInvalid="keep"),
        classifier,
        IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=labels),
    ])
    model = pipeline.fit(indexer.transform(train))
    scored = model.transform(test_indexer.transform(test))
    predictions = scored.select(
        "features", "label",
        F.when(F.col("label_index") < len(labels), F.col("label_index")).alias("label_index"),
        "predictedLabel",
        vector_to_array("probability").alias("probability"),
    )
    return FittedClassifier(labels, model, predictions)


def logistic_classifier(features: DataFrame, seed: int = 42, max_iter: int = 100, reg_param: float = 0.3,
                        elastic_net: float = 0.8, max_categories: int = 20) -> FittedClassifier:
    """Multinomial elastic-net logistic regression on a 70:30 seeded split."""
    lr = LogisticRegression(featuresCol="indexed", labelCol="label_index", maxIter=max_iter, regParam=reg_param,
                            elasticNetParam=elastic_net, family="multinomial")
    return _fit(features, lr, max_categories, seed)


def tree_classifier(features: DataFrame, seed: int = 42, max_depth: int = 5, max_categories: int = 4) -> FittedClassifier:
    """Gini decision-tree classifier on a 70:30 seeded split."""
    dt = DecisionTreeClassifier(featuresCol="indexed", labelCol="label_index", impurity="gini", maxDepth=max_depth,
                                seed=seed)
    return _fit(features, dt, max_categories, seed)


def classification_score(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Weighted F1 (each true label's F1 weighted by its share of rows) and accuracy.

    Works from the confusion counts, whose size is bounded by the number of
    classes, so no row-level data leaves the executors.
    """
    conf = predictions.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    actual = conf.groupBy(F.col("t").alias("k")).agg(F.sum("c").alias("actual"),
                                                     F.sum(F.when(F.col("t") == F.col("p"), F.col("c"))).alias("tp"))
    predicted = conf.groupBy(F.col("p").alias("k")).agg(F.sum("c").alias("predicted"))
    per_label = actual.join(predicted, "k", "left").select(
        "actual", F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("predicted", F.lit(0)).alias("predicted")
    )
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("actual")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return per_label.agg(
        (F.sum(F.col("actual") * f1) / F.sum("actual")).alias("f1"),
        (F.sum("tp") / F.sum("actual")).cast("double").alias("accuracy"),
        F.sum("actual").cast("bigint").alias("n"),
    )


def logistic_coefficients(fitted: FittedClassifier) -> DataFrame:
    """One row per (class, feature) with the coefficient, the class intercept and the matrix shape."""
    lr = fitted.classifier
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = [
        (i, j, float(matrix[i][j]), float(intercepts[i]), int(lr.numClasses), int(lr.numFeatures))
        for i in range(matrix.shape[0]) for j in range(matrix.shape[1])
    ]
    return fitted.predictions.sparkSession.createDataFrame(
        rows, "class_index int, feature_index int, coefficient double, intercept double, num_classes int, "
              "num_features int")


def tree_description(fitted: FittedClassifier) -> DataFrame:
    """Depth, node count and the readable split rules of a fitted tree."""
    tree = fitted.classifier
    return fitted.predictions.sparkSession.createDataFrame(
        [(int(tree.depth), int(tree.numNodes), tree.toDebugString)], "depth int, num_nodes int, description string"
    )
