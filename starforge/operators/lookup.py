"""Resolving dimension keys onto fact rows.

Dimensions are broadcast only after their row count has been checked against a limit; above it
the lookup falls back to a shuffled join. In that case rows whose lookup name is null (which can
never match) are spread over many partitions with a salt, so a mostly-null column cannot pile up
in one reducer, and a hot name is left to adaptive skew-join splitting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension that is broadcast to every task: a row cap and an estimated byte size.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 << 20

NULL_SALT_BUCKETS = 64


def estimated_bytes(df: DataFrame) -> Column:
    """A per-row size estimate: string lengths in bytes plus 8 bytes per column and 16 per row."""
    parts = [F.lit(16 + 8 * len(df.columns))]
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(field.name), F.lit(0)))
    return reduce(lambda a, b: a + b, parts)


def fits_broadcast(dim: DataFrame, rows: int = BROADCAST_ROW_LIMIT, size: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``dim`` has at most ``rows`` rows and about ``size`` bytes (measured, not guessed).

    The measurement reads at most ``rows + 1`` rows, so a huge table is rejected early.
    """
    capped = dim.limit(rows + 1)
    stats = capped.agg(F.count(F.lit(1)).alias("n"), F.sum(estimated_bytes(dim)).alias("b")).first()
    return stats["n"] <= rows and (stats["b"] or 0) <= size


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    key: str,
    as_name: str | None = None,
    null_safe: bool = False,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join ``dim[key]`` onto ``fact`` by ``on`` (fact column -> dimension column).

    With ``null_safe`` a null matches the dimension's null member; otherwise a null never
    matches and yields a null key. A dimension value that occurs twice yields two rows, as a
    relational lookup does. ``broadcast`` is the result of ``fits_broadcast(dim)`` when the
    caller has already measured it; otherwise it is measured here.
    """
    as_name = as_name or key
    right_cols = {d: f"_d_{i}" for i, d in enumerate(on.values())}
    right = dim.select(*[F.col(d).alias(a) for d, a in right_cols.items()], F.col(key).alias(as_name))
    pairs = [(F.col(f), F.col(right_cols[d])) for f, d in on.items()]
    small = fits_broadcast(dim) if broadcast is None else broadcast
    if small:
        right = F.broadcast(right)
        conds = [f.eqNullSafe(d) if null_safe else f == d for f, d in pairs]
        joined = fact.join(right, reduce(lambda a, b: a & b, conds), "left")
    elif null_safe:
        conds = [f.eqNullSafe(d) for f, d in pairs]
        joined = fact.join(right, reduce(lambda a, b: a & b, conds), "left")
    else:
        any_null = reduce(lambda a, b: a | b, [f.isNull() for f, _ in pairs])
        salted = fact.withColumn(
            "_salt",
            F.when(any_null, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(NULL_SALT_BUCKETS)) + 1)
            .otherwise(F.lit(0))
            .cast("long"),
        )
        right = right.withColumn("_dsalt", F.lit(0).cast("long"))
        conds = [f == d for f, d in pairs] + [F.col("_salt") == F.col("_dsalt")]
        joined = salted.join(right, reduce(lambda a, b: a & b, conds), "left").drop("_salt", "_dsalt")
    return joined.drop(*right_cols.values())
