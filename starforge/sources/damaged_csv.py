"""Loading a CSV file whose quotes are damaged.

An ordinary reader takes everything between two quotes for one cell, so a single stray quote swallows records up to
the next one. Here a record must prove itself by its number of cells, which is that of the header. A cell is
quoted only if it begins with a quote; its inner quotes are doubled and the closing one ends it. In other cells quotes
are text.

1. Each line that has the right number of cells is a record by itself.
2. Between these lines, records may span several lines. From the top, the first run of lines that makes up a record
   is one.
3. All other lines are damaged. They are returned with their numbers, so that nothing gets lost unnoticed.

Few lines reach the second step, and it needs no task to see a whole stretch of them. Read from inside a quoted cell, a
line either stays inside, leaves the cell and ends inside another one, or ends the record. So whichever line a record
starts on, it can only end on the next line of the third kind, and running totals of separators tell its number of cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.keys import sequence_keys
from starforge.operators.lookup import fits_broadcast
from starforge.schema import USED_COLUMNS
from starforge.session import run_folder, stage
from starforge.sources.tables import MissingColumnError

QUOTED_START = r'"[^"]*+(?:""[^"]*+)*+'
CELL = rf'(?:{QUOTED_START}"|(?!")[^,\n]*+)'
# An odd number of quotes in a row. Without any, a line can't leave a quoted cell.
ODD_QUOTES = r'(?<!")"(?:"")*+(?!")'


@dataclass
class RecoveredFile:
    """``records``: first line and used columns of every record; ``damaged``: all lines that belong to none."""

    records: DataFrame
    damaged: DataFrame


def whole_cells(text: Column) -> Column:
    """The cells of a text that consists of whole cells, still in their quotes; else null."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({CELL})"), F.lit(1))
    return F.when(F.array_join(cells, ",") == text, cells)


def separators_before_open_cell(text: Column) -> Column:
    """How many separators precede the quoted cell that a text leaves open; null if it leaves none open."""
    before = F.regexp_extract(text, rf"\A((?:{CELL},)*+){QUOTED_START}\z", 1)
    return F.when(text.rlike(rf"\A(?:{CELL},)*+{QUOTED_START}\z"), F.regexp_count(before, F.lit(f"{CELL},")))


def without_line_end(text: Column) -> Column:
    """A text without the CR of a CRLF line end; inside a cell it is text."""
    return F.regexp_replace(text, r"\r\z", "")


def unquoted(cells: Column) -> Column:
    """The text of each cell; an empty one is null."""
    inner = lambda c: F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.transform(cells, lambda c: F.nullif(F.when(F.startswith(c, F.lit('"')), inner(c)).otherwise(c), F.lit("")))


def numbered_lines(spark: SparkSession, path: str, width: int, folder: str) -> DataFrame:
    """``line_no`` (from 1), ``line`` and, where the line is a record by itself, its ``cells``."""
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")
    )
    cells = whole_cells(without_line_end(F.col("line")))
    staged = stage(raw.withColumn("cells", cells).withColumn("cells", F.when(F.size("cells") == width, F.col("cells"))), f"{folder}/lines")
    # Lines of a split follow each other, so a split's first place and the lines before it are all it takes.
    splits = staged.groupBy("split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    placed = staged.join(F.broadcast(splits) if fits_broadcast(splits) else splits, "split")
    return placed.select((F.col("place") + F.col("shift")).alias("line_no"), "line", "cells")


def spanning_records(rest: DataFrame, width: int, folder: str) -> DataFrame:
    """``first_line`` and ``last_line`` of the records that span several of the lines in ``rest``."""
    inside = F.concat(F.lit('"'), F.col("line"))
    turns = sequence_keys(rest, "nth", "line_no").where(F.col("line").rlike(ODD_QUOTES)).select(
        "line_no",
        "nth",
        separators_before_open_cell(F.col("line")).alias("opens"),
        separators_before_open_cell(inside).alias("reopens"),
        (F.size(whole_cells(without_line_end(inside))) - 1).alias("closes"),
    )
    turns = turns.withColumn("ends", F.col("reopens").isNull().cast("int")).withColumn("adds", F.coalesce("reopens", "closes", F.lit(0)))
    turns = sequence_keys(turns, "earlier_ends", "line_no", start=0, copies=F.col("ends"))
    turns = stage(sequence_keys(turns, "earlier", "line_no", start=0, copies=F.col("adds")), f"{folder}/turns")

    # Each possible start with the one line on which its record could end. Lines must follow each other without a gap.
    ends = turns.where("ends = 1").select(
        (F.col("earlier_ends") + 1).alias("end"), F.col("line_no").alias("last_line"), F.col("nth").alias("last_nth"), "closes", (F.col("earlier") + F.col("adds")).alias("upto")
    )
    starts = turns.where("opens is not null").select(
        (F.col("earlier_ends") + F.col("ends") + 1).alias("end"), "line_no", "nth", F.col("ends").alias("at_end"), (F.col("opens") - F.col("earlier") - F.col("adds")).alias("from")
    )
    whole = (F.col("closes").isNotNull()) & (F.col("from") + F.col("upto") == width - 1) & (F.col("last_nth") - F.col("nth") == F.col("last_line") - F.col("line_no"))
    fits = starts.join(ends, "end").where(whole)

    # A start that is itself the previous possible end is free only if no record ends there. Where another start
    # fits as well, or none does, the answer doesn't depend on the end before; in between it alternates.
    found = fits.groupBy("end").agg(F.min(F.when(F.col("at_end") == 0, F.col("line_no"))).alias("inner"), F.min(F.when(F.col("at_end") == 1, F.col("line_no"))).alias("edge"))
    found = ends.select("end", "last_line").join(found, "end", "left").withColumn("settled", (F.col("inner").isNotNull() | F.col("edge").isNull()).cast("int"))
    found = stage(sequence_keys(found, "stretch", "end", start=0, copies=F.col("settled")), f"{folder}/found")
    found = found.withColumn("stretch", F.col("stretch") + F.col("settled"))
    heads = found.where("settled = 1").select("stretch", F.col("end").alias("head"), F.col("inner").isNotNull().alias("head_used"))
    ahead = F.col("end") - F.coalesce("head", F.lit(0))
    used = F.coalesce("head_used", F.lit(False)) != (ahead % 2 == 1)
    found = found.join(heads, "stretch", "left").withColumn("used", used)
    before = found.where("used").select((F.col("end") + 1).alias("end"), F.lit(True).alias("edge_taken"))
    free_edge = F.when(F.col("edge_taken").isNull(), F.col("edge"))
    return found.where("used").join(before, "end", "left").select(F.coalesce(free_edge, "inner").alias("first_line"), "last_line")


def recover_csv(spark: SparkSession, path: str) -> RecoveredFile:
    """Read one damaged CSV file with a header line; cells are raw text, an empty one is null.

    Lines end with LF or CRLF. Blank lines count as damaged. Fails with the column name if the header lacks a used column.
    """
    folder = run_folder(spark, "csv-recovery")
    top = spark.read.text(path, lineSep="\n").where("_metadata.file_block_start = 0").first()
    line = top.value.lstrip("\ufeff").rstrip("\r") if top else ""
    header = spark.range(1).select(unquoted(whole_cells(F.lit(line))).alias("cells")).first().cells or []
    missing = [c for c in USED_COLUMNS if c not in header]
    if missing:
        raise MissingColumnError(f"CSV input lacks required column(s): {', '.join(missing)}")

    lines = numbered_lines(spark, path, len(header), folder).where("line_no > 1")
    rest = stage(lines.where("cells is null").select("line_no", "line"), f"{folder}/rest")
    spans = stage(spanning_records(rest, len(header), folder), f"{folder}/spans")
    parts = spans.select("first_line", F.explode(F.sequence("first_line", "last_line")).alias("line_no")).join(rest, "line_no")
    joined = parts.groupBy("first_line").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    records = lines.where("cells is not null").select(F.col("line_no").alias("first_line"), "cells").unionByName(
        joined.select("first_line", whole_cells(without_line_end(F.array_join("lines.line", "\n"))).alias("cells"))
    )
    texts = records.select("first_line", unquoted(F.col("cells")).alias("cells"))
    records = stage(texts.select("first_line", *[F.col("cells")[header.index(c)].alias(c) for c in USED_COLUMNS]), f"{folder}/records")
    damaged = stage(rest.join(parts.select("line_no"), "line_no", "left_anti"), f"{folder}/damaged")
    return RecoveredFile(records, damaged)
