"""Clustering of admissions by disease, sex, age and total fee."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def admission_kmeans(features: DataFrame, k: int = 6, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """Assign each admission of the clustering features to one of ``k`` clusters.

    Disease codes are one-hot encoded (sparse); sex, age and total fee are
    standardized so that no one unit dominates the distance.
    """
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="DiseaseCode", outputCol="disease_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["disease_index"], outputCols=["disease_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["Sex", "Age", "TotalFee"], outputCol="numeric", handleInvalid="keep"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["disease_vec", "numeric_scaled"], outputCol="vec"),
        KMeans(featuresCol="vec", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    data = features.fillna({"Age": 0, "TotalFee": 0.0})
    model = pipeline.fit(data)
    return model.transform(data).select(
        "HosRegisterCode", "DiseaseCode", "Sex", "Age", "TotalFee", F.col("cluster").cast("int").alias("cluster")
    )
