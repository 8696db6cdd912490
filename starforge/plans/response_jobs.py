"""Jobs over a data folder: saved responses of the export query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import responses as R
from starforge.session import run_folder
from starforge.sources.responses import read_responses


def response_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome class, rows returned, total rows and cut-short flag of every saved response."""
    return R.envelope_audit(read_responses(spark, data_dir))


def export_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every usable response paired with its field name.

    The envelope audit (errors, invalid JSON, incomplete jobs, cut-short responses) is written
    beside the flattened cells as the run's report.
    """
    responses = read_responses(spark, data_dir)
    R.envelope_audit(responses).write.mode("overwrite").parquet(f"{run_folder(spark, 'response-report')}/audit")
    return R.flatten_cells(responses)


def response_rows_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed export rows recovered from responses with the export's five fields."""
    return R.typed_export_rows(read_responses(spark, data_dir))
