"""Jobs over a data folder: graph analysis and models over clean crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import graph as G
from starforge.operators import learning as L
from starforge.plans.jobs import staged_clean
from starforge.session import run_folder


def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of streets named together on crashes."""
    return G.connected_components(staged_clean(spark, data_dir, "components-input"))


def street_centrality_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped random-walk centrality of every street in the co-occurrence graph."""
    return G.centrality(staged_clean(spark, data_dir, "centrality-input"))


def fatality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality probability of held-out crashes from a model trained on the others."""
    return L.fatality_risk_model(staged_clean(spark, data_dir, "fatality-model"))


def missing_borough_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts predicted from coordinates; filled districts are written beside the clean table."""
    clean = staged_clean(spark, data_dir, "borough-inference")
    predicted = L.borough_from_position(clean)
    filled = clean.join(
        predicted.where(F.col("known_borough").isNull()).select("line_no", "predicted_borough"), "line_no", "left"
    ).select(
        "line_no",
        F.coalesce("borough", "predicted_borough").alias("borough"),
        (F.col("borough").isNull() & F.col("predicted_borough").isNotNull()).alias("borough_inferred"),
    )
    filled.write.mode("overwrite").parquet(f"{run_folder(spark, 'borough-filled')}/clean_borough_filled")
    return predicted


def crash_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty spatial crash clusters found by k-means, with centres and casualty totals."""
    return L.hotspot_clusters(staged_clean(spark, data_dir, "hotspot-clusters"))
