"""Audits of the raw extract: profiles, exact copies and spelling variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import is_missing, null_if_blank, scrub_missing, strip_text
from starforge.schema import RAW_TEXT_COLUMNS, STREET_ROLES


def raw_column_profile(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Per raw column: lines, missing cells, padded cells, distinct values and longest value.

    The table is unpivoted to (column, value) and aggregated twice: first per distinct value
    (partial aggregation collapses repeats inside each task), then per column.
    """
    long = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = (
        long.withColumn("missing", is_missing("value"))
        .groupBy("column_name", "value", "missing")
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    present = ~F.col("missing")
    return per_value.groupBy("column_name").agg(
        F.sum("cells").cast("long").alias("lines"),
        F.sum(F.when(F.col("missing"), F.col("cells")).otherwise(0)).cast("long").alias("missing"),
        F.sum(F.when(present & (strip_text("value") != F.col("value")), F.col("cells")).otherwise(0))
        .cast("long")
        .alias("padded"),
        F.sum(F.when(present, 1).otherwise(0)).cast("long").alias("distinct_values"),
        F.max(F.when(present, F.char_length("value"))).cast("long").alias("max_length"),
    )


def exact_duplicate_lines(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Lines that repeat an earlier line in every column (null equal to null).

    A 64-bit fingerprint of the cells is counted first (8 bytes per line, partial aggregation),
    so only lines whose fingerprint occurs twice or more take part in the exact comparison.
    Groups of copies are then found by aggregation and joined back; a very large group is split
    by adaptive skew handling instead of landing whole in one window task.
    """
    marked = raw.withColumn("_fp", F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in columns]))
    repeated = marked.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_fp")
    candidates = marked.join(repeated, "_fp", "left_semi")
    groups = (
        candidates.groupBy("_fp", *columns)
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    g = groups.alias("g")
    r = candidates.alias("r")
    cond = (F.col("r._fp") == F.col("g._fp")) & reduce(
        lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in columns]
    )
    return (
        r.join(g, cond)
        .where(F.col("r.line_no") > F.col("g.first_line_no"))
        .select(F.col("r.line_no").alias("line_no"), F.col("g.first_line_no").alias("first_line_no"))
    )


def street_spelling_variants(raw: DataFrame) -> DataFrame:
    """Cleaned street names reached from two or more distinct raw spellings, over all lines."""
    cells = raw.select(
        F.explode(F.array(*[scrub_missing(c) for c in STREET_ROLES])).alias("raw_text")
    ).where(F.col("raw_text").isNotNull())
    per_spelling = (
        cells.withColumn("street_name", F.upper(null_if_blank("raw_text")))
        .where(F.col("street_name").isNotNull())
        .groupBy("street_name", "raw_text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_spelling.groupBy("street_name")
        .agg(F.count(F.lit(1)).cast("long").alias("spellings"), F.sum("n").cast("long").alias("cells"))
        .where(F.col("spellings") >= 2)
    )
