"""Models over clean crashes, trained and applied with Spark ML (distributed fitting)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.temporal import weekday_name
from starforge.operators.analytics import unknown_folded, usable_position

FATALITY_FEATURES = ["hour_f", "weekday_f", "borough_f", "vehicle_f", "factor_f"]
HASHED_FEATURES = 1 << 14


def _holdout(df: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by line number: every ``folds``-th line is held out for testing."""
    test = F.pmod(F.col("line_no"), F.lit(folds)) == 0
    return df.where(~test), df.where(test)


def fatality_features(clean: DataFrame) -> DataFrame:
    """Label (a death occurred) and categorical features known when the crash is reported."""
    missing = F.lit("(null)")
    return clean.select(
        "line_no",
        (F.col("number_of_persons_killed") > 0).alias("label"),
        F.coalesce(F.hour("crash_ts").cast("string"), missing).alias("hour_f"),
        F.coalesce(weekday_name("crash_ts"), missing).alias("weekday_f"),
        F.coalesce(F.col("borough"), missing).alias("borough_f"),
        unknown_folded("vehicle_type").alias("vehicle_f"),
        unknown_folded("factor_name").alias("factor_f"),
    )


def fatality_risk_model(clean: DataFrame, reg: float = 0.01) -> DataFrame:
    """Probability that a held-out crash is fatal, from a logistic model fitted on the rest."""
    data = fatality_features(clean).withColumn("y", F.col("label").cast("double"))
    train, test = _holdout(data)
    # Hashed features have a fixed width, however many spellings the free-text columns hold.
    hasher = FeatureHasher(inputCols=FATALITY_FEATURES, outputCol="features", numFeatures=HASHED_FEATURES)
    model = Pipeline(stages=[hasher, LogisticRegression(labelCol="y", regParam=reg, maxIter=100)]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "line_no", "label", vector_to_array("probability")[1].alias("fatal_probability")
    )


def borough_from_position(clean: DataFrame, trees: int = 30, depth: int = 12, seed: int = 11) -> DataFrame:
    """Predict the district of crashes from their coordinates alone.

    Trained on crashes with a known district (every fifth line held out for testing); applied
    to the held-out crashes and to every crash whose district is missing.
    """
    usable = clean.where(usable_position()).select("line_no", "borough", "latitude", "longitude")
    known = usable.where(F.col("borough").isNotNull())
    train, test = _holdout(known)
    targets = usable.where(F.col("borough").isNull())
    label = StringIndexer(inputCol="borough", outputCol="y").fit(train)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features"),
            RandomForestClassifier(labelCol="y", numTrees=trees, maxDepth=depth, seed=seed),
            IndexToString(inputCol="prediction", outputCol="predicted_borough", labels=label.labels),
        ]
    )
    model = pipeline.fit(label.transform(train))
    apply_to = test.unionByName(targets)
    return model.transform(apply_to).select(
        "line_no", F.col("borough").alias("known_borough"), "predicted_borough"
    )


KMEANS_ROUNDS = 10_000


def hotspot_clusters(clean: DataFrame, k: int = 20, seed: int = 3) -> DataFrame:
    """``k`` spatial clusters of crash positions (k-means), with their centres and totals."""
    points = clean.where(usable_position()).select(
        "latitude", "longitude", "number_of_persons_injured", "number_of_persons_killed"
    )
    assembled = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points)
    # Rounds end when the centres settle; the limit only guards against never getting there.
    model = KMeans(k=k, seed=seed, maxIter=KMEANS_ROUNDS, featuresCol="features", predictionCol="cluster").fit(assembled)
    if model.hasSummary and model.summary.numIter >= KMEANS_ROUNDS:
        raise RuntimeError(f"cluster centres still move after {KMEANS_ROUNDS} rounds")
    assigned = model.transform(assembled)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("crashes"),
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
        F.sum("number_of_persons_injured").cast("long").alias("persons_injured"),
        F.sum("number_of_persons_killed").cast("long").alias("persons_killed"),
    ).select(F.col("cluster").cast("long").alias("cluster_id"), "center_latitude", "center_longitude", "crashes", "persons_injured", "persons_killed")
