"""Expressions over JSON response bodies, using Spark's variant type.

``try_parse_json`` parses a body once into a variant (null when the text is not valid JSON);
fields are then read with ``try_variant_get`` and a target type, so nothing is re-parsed and no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_TYPE = "array<struct<name string, type string, mode string>>"
ROWS_TYPE = "array<struct<f array<struct<v string>>>>"


def parse_body(body: Column | str) -> Column:
    """The body as a variant, or null when it is not valid JSON."""
    body = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(body)


def get(v: Column | str, path: str, type_: str) -> Column:
    """Value at JSON ``path`` cast to ``type_``; null when absent or not convertible."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, path, type_)


def field_names(v: Column | str) -> Column:
    """``schema.fields[].name`` as an array of strings (null when there is no schema)."""
    return F.transform(get(v, "$.schema.fields", FIELDS_TYPE), lambda f: f["name"])


def result_rows(v: Column | str) -> Column:
    """``rows[]`` with each row's cells ``f[].v`` as text."""
    return get(v, "$.rows", ROWS_TYPE)


def has_member(v: Column | str, path: str) -> Column:
    """True when ``path`` exists in the body (whatever its type)."""
    return get(v, path, "variant").isNotNull()
