"""Serving the star: the casualty export, SQL access, partitioned CSV export and CSV round trips.

The export joins the fact to its date and location members. Both dimensions are broadcast after
a row-count check (``operators.lookup.fits_broadcast``), so the fact is scanned once and never
shuffled. A row-limited export is an ordered limit, which Spark runs as a per-task top-n merge.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.keys import ordered_positions
from starforge.operators.lookup import fits_broadcast
from starforge.plans.star import Star
from starforge.schema import MEASURES
from starforge.session import run_folder

EXPORT_COLUMNS = [
    "calendar_date",
    "borough",
    "zip_code",
    "number_of_persons_injured",
    "number_of_persons_killed",
]

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("calendar_date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("number_of_persons_injured", T.LongType()),
        T.StructField("number_of_persons_killed", T.LongType()),
    ]
)

# CSV dialect: comma separator, double quotes doubled inside quoted cells, cells with a comma,
# quote or line break quoted, nothing trimmed, empty cell for null, UTF-8, header line.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

FOLDER_PAGES = 1000

# The export statement; the row limit is a bound parameter, never pasted into the text.
EXPORT_STATEMENT = """
SELECT d.calendar_date, l.borough, l.zip_code, f.number_of_persons_injured, f.number_of_persons_killed
FROM fact_collision f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_location l ON f.location_key = l.location_key
LIMIT :limit_rows
"""


def _maybe_broadcast(dim: DataFrame) -> DataFrame:
    return F.broadcast(dim) if fits_broadcast(dim) else dim


def star_casualty_join(star: Star) -> DataFrame:
    """Every fact row with its calendar date, district and ZIP (the export's columns)."""
    fact = star.fact.select(
        "collision_key", "date_key", "location_key", "number_of_persons_injured", "number_of_persons_killed"
    )
    dates = _maybe_broadcast(star["dim_date"].select("date_key", "calendar_date"))
    places = _maybe_broadcast(star["dim_location"].select("location_key", "borough", "zip_code"))
    return (
        fact.join(dates, "date_key")
        .join(places, "location_key")
        .select("collision_key", *EXPORT_COLUMNS)
    )


def flat_crashes(star: Star) -> DataFrame:
    """Every fact row with the values its eight keys stand for."""
    rows = star.fact
    members = [
        ("dim_date", "date_key", "date_key", {"calendar_date": "calendar_date", "weekday": "weekday"}),
        ("dim_time", "time_key", "time_key", {"clock_time": "clock_time"}),
        ("dim_location", "location_key", "location_key", {"borough": "borough", "zip_code": "zip_code"}),
        ("dim_street", "street_key", "on_street_key", {"street_name": "on_street_name"}),
        ("dim_street", "street_key", "cross_street_key", {"street_name": "cross_street_name"}),
        ("dim_street", "street_key", "off_street_key", {"street_name": "off_street_name"}),
        ("dim_vehicle_type", "vehicle_type_key", "vehicle_type_key", {"vehicle_type": "vehicle_type"}),
        ("dim_contributing_factor", "factor_key", "factor_key", {"factor_name": "factor_name"}),
    ]
    for table, key, fact_key, values in members:
        member = star[table].select(F.col(key).alias(fact_key), *[F.col(c).alias(name) for c, name in values.items()])
        rows = rows.join(_maybe_broadcast(member), fact_key, "left")
    values = [name for *_, names in members for name in names.values()]
    return rows.select("collision_key", "collision_id", *values, *MEASURES, "latitude", "longitude")


def flat_export(star: Star, path: str) -> ExportResult:
    """Write all of ``flat_crashes`` as headered CSV files under ``path``; nothing if there are no facts."""
    if star.fact.isEmpty():
        return ExportResult(None, 0)
    rows = flat_crashes(star)
    written = csv_round_trip(rows, path, rows.schema)
    return ExportResult(written, written.count())


def lowest_keys(fact: DataFrame, n: int) -> DataFrame:
    """The ``n`` fact rows with the lowest ``collision_key``: each task sends its first ``n`` at most."""
    return fact.orderBy("collision_key").limit(n)


def check_limit(limit_rows) -> int:
    """A row limit must be a non-negative integer; anything else is rejected before running."""
    if isinstance(limit_rows, bool) or not isinstance(limit_rows, int) or limit_rows < 0:
        raise ValueError(f"limit_rows must be a non-negative integer, got {limit_rows!r}")
    return limit_rows


@dataclass
class ExportResult:
    """Outcome of one export: the rows written (None when nothing was written) and their count."""

    rows: DataFrame | None
    rows_written: int

    @property
    def written(self) -> bool:
        return self.rows_written > 0


def casualty_export(star: Star, path: str, limit_rows: int = 200) -> ExportResult:
    """Write up to ``limit_rows`` joined casualty rows as one headered CSV file under ``path``.

    Any ``limit_rows`` rows are a correct export; the rows with the lowest ``collision_key`` are
    taken so the output is reproducible. With no rows nothing is written and an existing export
    at ``path`` stays as it was.
    """
    n = check_limit(limit_rows)
    spark = star.fact.sparkSession
    if n == 0:
        return ExportResult(None, 0)
    chosen = (
        star_casualty_join(Star({**star.tables, "fact_collision": lowest_keys(star.fact, n)}))
        .orderBy("collision_key")
        .limit(n)
        .select(*EXPORT_COLUMNS)
    )
    # At most ``limit_rows`` rows: a single output file is the export's format.
    staged = run_folder(spark, "export-staging")
    chosen.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(staged)
    back = spark.read.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(staged)
    count = back.count()
    if count == 0:
        return ExportResult(None, 0)
    back.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return ExportResult(spark.read.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path), count)


def sql_limit_query(star: Star, limit_rows: int, statement: str = EXPORT_STATEMENT) -> DataFrame:
    """Register the seven star tables under their names and run ``statement`` with a bound limit.

    Errors in the statement propagate to the caller.
    """
    n = check_limit(limit_rows)
    star.register()
    return star.fact.sparkSession.sql(statement, args={"limit_rows": n})


def export_partitioned(star: Star, path: str) -> DataFrame:
    """Write every joined casualty row as headered CSV, one folder per (year, district).

    Returns one row per folder with the number of data records read back from it. A null year or
    district gets its own folder. The write replaces any previous export at ``path``.
    """
    spark = star.fact.sparkSession
    rows = star_casualty_join(star).select(
        *EXPORT_COLUMNS, F.year("calendar_date").cast("long").alias("year"), F.col("borough").alias("borough_part")
    )
    (
        rows.write.mode("overwrite")
        .partitionBy("year", "borough_part")
        .options(**CSV_WRITE_OPTIONS)
        .csv(path)
    )
    schema = T.StructType(
        [*EXPORT_SCHEMA.fields, T.StructField("year", T.LongType()), T.StructField("borough_part", T.StringType())]
    )
    back = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("basePath", path).csv(path)
    return back.groupBy("year", F.col("borough_part").alias("borough")).agg(
        F.count(F.lit(1)).cast("long").alias("records")
    )


def read_partitioned_export(spark, path: str) -> DataFrame:
    """All rows of a partitioned export, with the export's five columns."""
    schema = T.StructType(
        [*EXPORT_SCHEMA.fields, T.StructField("year", T.LongType()), T.StructField("borough_part", T.StringType())]
    )
    return (
        spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("basePath", path).csv(path).select(*EXPORT_COLUMNS)
    )


def csv_round_trip(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as headered CSV under ``path`` (replacing it) and read it back by header name."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    back = df.sparkSession.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)
    return back.select(*[f.name for f in schema.fields])


def write_pages(star: Star, path: str, page_rows: int = 200) -> DataFrame:
    """Store every joined casualty row under ``path``, in pages of ``page_rows`` by date, then ``collision_key``.

    Pages are numbered from 1; a folder holds a thousand of them, so that ``read_page`` finds one without the pages before it.
    """
    spark = star.fact.sparkSession
    order = [F.asc_nulls_last("calendar_date"), "collision_key"]
    rows = ordered_positions(star_casualty_join(star), order, f"{run_folder(spark, 'export-order')}/rows")
    page = F.floor(F.col("_pos") / page_rows).cast("long") + 1
    paged = rows.select(page.alias("page_no"), "collision_key", *EXPORT_COLUMNS, F.floor(page / FOLDER_PAGES).alias("folder"))
    paged.write.mode("overwrite").partitionBy("folder").parquet(path)
    return spark.read.parquet(path).drop("folder")


def read_page(spark: SparkSession, path: str, page_no: int) -> DataFrame:
    """One page of an export stored by ``write_pages``, in its order; empty beyond the last page."""
    at = (F.col("folder") == page_no // FOLDER_PAGES) & (F.col("page_no") == page_no)
    return spark.read.parquet(path).where(at).drop("folder").orderBy(F.asc_nulls_last("calendar_date"), "collision_key")


def star_integrity_check(star: Star) -> DataFrame:
    """Per fact foreign key: null keys, orphan keys, rows at the unknown member, duplicate members.

    The unknown member is key 0 for the name dimensions and, for date, time and location, the
    member whose attributes are all null (time key 0 is a real time). Each dimension is reduced
    to one flag row per key, and the fact meets all of them in a single pass.
    """
    checks = [
        ("vehicle_type_key", "dim_vehicle_type", "vehicle_type_key", None),
        ("factor_key", "dim_contributing_factor", "factor_key", None),
        ("date_key", "dim_date", "date_key", ["calendar_date", "year", "month", "day", "weekday"]),
        ("time_key", "dim_time", "time_key", ["clock_time", "hour", "minute"]),
        ("location_key", "dim_location", "location_key", ["borough", "zip_code"]),
        ("on_street_key", "dim_street", "street_key", None),
        ("cross_street_key", "dim_street", "street_key", None),
        ("off_street_key", "dim_street", "street_key", None),
    ]
    joined, duplicates = star.fact.select(*[c[0] for c in checks]), []
    for fk, table, key, attrs in checks:
        unknown = F.col(key) == 0 if attrs is None else reduce(and_, [F.col(a).isNull() for a in attrs])
        flags = star[table].groupBy(F.col(key).alias(f"_k_{fk}")).agg(
            F.max(unknown).alias(f"_unknown_{fk}"), F.count(F.lit(1)).alias("_copies")
        )
        repeated = F.coalesce(F.sum((F.col("_copies") > 1).cast("long")), F.lit(0))
        duplicates.append(flags.agg(repeated.alias("duplicate_members")).withColumn("fk_column", F.lit(fk)))
        joined = joined.join(_maybe_broadcast(flags.drop("_copies")), F.col(fk) == F.col(f"_k_{fk}"), "left")

    def rows_where(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    counts = [
        F.struct(
            F.lit(fk).alias("fk_column"),
            rows_where(F.col(fk).isNull()).alias("null_keys"),
            rows_where(F.col(fk).isNotNull() & F.col(f"_k_{fk}").isNull()).alias("orphan_keys"),
            rows_where(F.col(f"_unknown_{fk}")).alias("unknown_rows"),
        )
        for fk, *_ in checks
    ]
    found = joined.agg(F.array(*counts).alias("checks")).select(F.inline("checks"))
    return found.join(reduce(DataFrame.unionByName, duplicates), "fk_column").select(
        "fk_column", "null_keys", "orphan_keys", "unknown_rows", "duplicate_members"
    )


def write_fact_by_year(star: Star, path: str) -> DataFrame:
    """Write the fact partitioned by crash year (from its date member) and count each partition.

    Date-bounded queries over the written table read only the matching year folders. The date
    dimension is broadcast after a size check; a null crash date gets its own partition.
    Returns one row per partition: ``crash_year`` and ``facts``, counted from the written files.
    """
    spark = star.fact.sparkSession
    years = _maybe_broadcast(
        star["dim_date"].select("date_key", F.year("calendar_date").cast("long").alias("crash_year"))
    )
    star.fact.join(years, "date_key").write.mode("overwrite").partitionBy("crash_year").parquet(path)
    return spark.read.parquet(path).groupBy("crash_year").agg(F.count(F.lit(1)).cast("long").alias("facts"))
