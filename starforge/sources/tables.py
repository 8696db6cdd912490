"""Reading raw tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.schema import USED_COLUMNS


class MissingColumnError(ValueError):
    """A column the load needs is absent from the input."""


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a narrow input over all cores before expensive per-row work.

    A table stored as one unsplittable file (one Parquet row group) is read by a single task;
    the cleaning expressions are CPU-heavy, so such an input is hash-partitioned on ``key`` to the
    session's parallelism. A large input already has many splits and is left untouched, so this
    never adds a shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a SparkContext (remote clients) leave partitioning to the server.
        return df
    if partitions >= cores:
        return df
    return df.repartition(cores, key) if key else df.repartition(cores)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Raise ``MissingColumnError`` naming every required column that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"input lacks required column(s): {', '.join(missing)}")


def extract_text(df: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Select the order column and the 20 used columns by name, as text.

    Fails with the column name when a used column is absent; extra columns are ignored.
    """
    require_columns(df, [order_col, *USED_COLUMNS])
    return df.select(
        F.col(order_col).cast("long").alias("line_no"),
        *[F.col(c).cast("string").alias(c) for c in USED_COLUMNS],
    )


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash extract (``crash_records``) as ``line_no`` plus the 20 used text columns."""
    return spread(extract_text(read_table(spark, data_dir, "crash_records")), "line_no")
