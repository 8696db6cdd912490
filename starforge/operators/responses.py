"""Decoding saved export responses: envelope audit, cell flattening and typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.json import field_names, get, has_member, parse_body, result_rows

EXPORT_FIELDS = ["calendar_date", "borough", "zip_code", "number_of_persons_injured", "number_of_persons_killed"]

ISO_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
WHOLE = r"^[+-]?[0-9]+$"


def parsed(responses: DataFrame) -> DataFrame:
    """Responses with the body parsed once into a variant column ``_v``."""
    return responses.withColumn("_v", parse_body("body"))


def envelope_audit(responses: DataFrame) -> DataFrame:
    """Classify each response: error, invalid_json, incomplete, no_schema, no_rows or rows.

    Also counts the rows returned, reads ``totalRows`` and flags a response that was cut short
    (a ``pageToken`` is present or ``totalRows`` exceeds the rows returned).
    """
    p = parsed(responses)
    v = F.col("_v")
    names = field_names(v)
    rows = get(v, "$.rows", "array<variant>")
    outcome = (
        F.when((F.col("status_code") != 200) | has_member(v, "$.error"), F.lit("error"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(get(v, "$.jobComplete", "boolean") == F.lit(False), F.lit("incomplete"))
        .when(F.coalesce(F.size(names), F.lit(0)) <= 0, F.lit("no_schema"))
        .when(F.coalesce(F.size(rows), F.lit(0)) <= 0, F.lit("no_rows"))
        .otherwise(F.lit("rows"))
    )
    returned = F.greatest(F.coalesce(F.size(rows), F.lit(0)), F.lit(0)).cast("long")
    total = get(v, "$.totalRows", "string").try_cast("long")
    return p.select(
        "response_id",
        outcome.alias("outcome"),
        returned.alias("rows_returned"),
        total.alias("total_rows"),
        (has_member(v, "$.pageToken") | F.coalesce(total > returned, F.lit(False))).alias("cut_short"),
    )


def _usable(p: DataFrame) -> DataFrame:
    v = F.col("_v")
    return p.where(
        (F.col("status_code") == 200)
        & v.isNotNull()
        & (F.coalesce(F.size(field_names(v)), F.lit(0)) > 0)
        & (F.coalesce(F.size(result_rows(v)), F.lit(0)) > 0)
    )


def flatten_cells(responses: DataFrame) -> DataFrame:
    """One row per (response, result row, field): the cell text paired with its field name."""
    usable = _usable(parsed(responses)).select(
        "response_id", field_names("_v").alias("names"), result_rows("_v").alias("rows")
    )
    per_row = usable.select("response_id", "names", F.posexplode("rows").alias("r", "row"))
    per_cell = per_row.select(
        "response_id", "r", "row", F.posexplode("names").alias("i", "field_name")
    )
    return per_cell.select(
        "response_id",
        (F.col("r") + 1).cast("long").alias("row_no"),
        (F.col("i") + 1).cast("long").alias("field_no"),
        "field_name",
        F.try_element_at(F.col("row.f"), (F.col("i") + 1).cast("int"))["v"].alias("value"),
    )


def typed_export_rows(responses: DataFrame, fields: list[str] = EXPORT_FIELDS) -> DataFrame:
    """Typed rows of responses whose schema is exactly the export's five fields, in order."""
    p = _usable(parsed(responses)).where(field_names("_v") == F.array(*[F.lit(f) for f in fields]))
    per_row = p.select("response_id", F.posexplode(result_rows("_v")).alias("r", "row"))

    def cell(i: int):
        return F.try_element_at(F.col("row.f"), F.lit(i))["v"]

    def whole(c):
        return F.when(c.rlike(WHOLE), c.try_cast("long"))

    day = cell(1)
    return per_row.select(
        "response_id",
        (F.col("r") + 1).cast("long").alias("row_no"),
        F.when(
            day.rlike(ISO_DAY),
            F.try_make_timestamp_ntz(
                F.regexp_extract(day, ISO_DAY, 1).cast("int"),
                F.regexp_extract(day, ISO_DAY, 2).cast("int"),
                F.regexp_extract(day, ISO_DAY, 3).cast("int"),
                F.lit(0),
                F.lit(0),
                F.lit(0),
            ).cast("date"),
        ).alias("calendar_date"),
        cell(2).alias("borough"),
        cell(3).alias("zip_code"),
        whole(cell(4)).alias("number_of_persons_injured"),
        whole(cell(5)).alias("number_of_persons_killed"),
    )
