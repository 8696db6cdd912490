"""Reading saved query responses (``query_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.tables import read_table, require_columns, spread

RESPONSE_COLUMNS = ["response_id", "requested_at", "limit_rows", "status_code", "body"]


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved response with its status and raw JSON body."""
    df = read_table(spark, data_dir, "query_responses")
    require_columns(df, RESPONSE_COLUMNS)
    return spread(
        df.select(
            F.col("response_id").cast("long"),
            F.col("requested_at").cast("timestamp_ntz"),
            F.col("limit_rows").cast("long"),
            F.col("status_code").cast("int"),
            F.col("body").cast("string"),
        ),
        "response_id",
    )
