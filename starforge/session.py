"""Session-level helpers: the shared working folder and staging of intermediate tables.

Intermediate tables are written under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a real cluster) or, where that is unset, under the session's warehouse
folder, which all executors share too; never under a machine-local temporary folder. The
session's settings are only read, never changed.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared working folder of this session: its checkpoint folder, else its warehouse.

    On a cluster a warehouse on the local disk isn't shared, so ``spark.checkpoint.dir`` must be set there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if folder.startswith(("file:", "/")) and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


T = TypeVar("T")


def run_concurrently(tasks: dict[str, Callable[[], T]], workers: int = 8) -> dict[str, T]:
    """Run independent Spark actions from several driver threads and collect their results.

    Small jobs (writing a dimension, measuring a table) leave most of a cluster idle when run
    one after another; submitted together, the scheduler runs their tasks side by side.
    """
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/starforge/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    This cuts the lineage: later stages that reuse the table read the written files instead of
    recomputing it, and a lost executor costs only a re-read.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _file_system(spark: SparkSession, path: str) -> tuple:
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(context._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark can read."""
    files, folder = _file_system(spark, path)
    return files.exists(folder)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``run_folder`` named for this very run, once nothing reads it any more."""
    files, folder = _file_system(spark, path)
    files.delete(folder, True)


def ship_with_tasks(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value when they are sent to tasks.

    Task-side Python (``mapInPandas``, ``applyInPandas``) then needs no copy of this package on
    the executors; only the standard library, pandas and pyarrow are required there.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
