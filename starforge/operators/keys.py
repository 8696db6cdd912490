"""Gap-free surrogate keys in a given order, computed without a single-task window.

A global ``row_number()`` over an unpartitioned window moves every row into one task. Instead,
rows are dealt to buckets of consecutive positions; each bucket is numbered by a window partitioned
on the bucket, and the running total of the bucket sizes is added as an offset. The result equals a
global ``row_number`` over the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket covers 2 ** BUCKET_BITS positions.
BUCKET_BITS = 16

# Places a whole sequence of positions behind another one: role 0 first, then role 1, and so on.
ROLE_STRIDE = 1 << 60


def sequence_keys(
    df: DataFrame,
    name: str,
    position: str,
    order: list[Column | str] | None = None,
    start: int = 1,
    bucket_bits: int = BUCKET_BITS,
    copies: Column | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    ``position`` is a long column that rises with the order (the first sort key, e.g. a line
    number); ``order`` is the full sort order (defaults to ``position``) and must be total. With unique
    positions no bucket holds more than ``2 ** bucket_bits`` rows, however sparse they are. With
    ``copies`` a row takes that many numbers and ``name`` is the first of them.

    Only one row per bucket meets in one task, for the running total. The join to these totals uses
    the partitioning of the numbering, so the rows are shuffled once.
    """
    tagged = df.withColumn("_bucket", F.shiftright(F.col(position).cast("long"), bucket_bits))
    taken = F.lit(1) if copies is None else copies
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_bucket")
        .agg(F.sum(taken).alias("_size"))
        .select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_bucket").orderBy(*(order or [position]))
    if copies is None:
        rank = F.row_number().over(within) - 1
    else:
        rank = F.coalesce(F.sum(copies).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        tagged.withColumn("_rank", rank)
        .join(offsets, "_bucket")
        .withColumn(name, (F.col("_rank") + F.col("_offset") + F.lit(start)).cast("long"))
        .drop("_bucket", "_rank", "_offset")
    )


def ordered_positions(df: DataFrame, order: list[Column | str], folder: str, name: str = "_pos") -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... following the total sort ``order``, skew-proof.

    A global sort range-partitions on the whole sort key, so even one key value holding a large
    share of the rows is split over many tasks. Each task tags its rows with its partition index
    and a per-partition counter; the tagged table is written to ``folder`` so later steps see
    exactly these tags, the per-partition row counts (one row per partition) give running
    offsets, and position = offset + index within the partition.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged.write.mode("overwrite").parquet(folder)
    staged = df.sparkSession.read.parquet(folder)
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    offsets = (
        staged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_size"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + within).cast("long"))
        .drop("_part", "_mid", "_offset")
    )
