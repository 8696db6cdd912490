"""Casualty analytics over clean crash lines.

All of these are declarative aggregations: partial (map-side) aggregation runs before every
shuffle, so a hot group (a district or a street holding a large share of the lines) never moves
more than one partial row per task. Top-k reports end in an ordered limit, which Spark plans as
a per-task top-k followed by a merge of those few rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.temporal import weekday_name
from starforge.schema import STREET_ROLES, UNKNOWN


def _year(ts: str = "crash_ts") -> Column:
    return F.year(ts).cast("long")


def _sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _count() -> Column:
    return F.count(F.lit(1)).cast("long")


def _fatal() -> Column:
    return F.sum(F.when(F.col("number_of_persons_killed") > 0, 1).otherwise(0)).cast("long")


def known_name(c: str) -> Column:
    """True when a cleaned name is present and not the literal ``UNKNOWN``."""
    return F.col(c).isNotNull() & (F.col(c) != F.lit(UNKNOWN))


def unknown_folded(c: str) -> Column:
    """A cleaned name with null and ``UNKNOWN`` folded into ``UNKNOWN``."""
    return F.when(known_name(c), F.col(c)).otherwise(F.lit(UNKNOWN))


def usable_position() -> Column:
    """Both coordinates present, not both zero, and within the valid ranges."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~((lat == 0) & (lon == 0))
        & lat.between(-90, 90)
        & lon.between(-180, 180)
    )


def ranked_top(agg: DataFrame, order: list[Column], n: int, cols: list[str]) -> DataFrame:
    """The first ``n`` rows of ``agg`` in ``order``, numbered 1..n as ``position``."""
    top = agg.orderBy(*order).limit(n)
    # At most n rows remain, so one ordered window over them is cheap.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long")).select(
        "position", *cols
    )


def casualties_by_borough_year(clean: DataFrame) -> DataFrame:
    """Crashes, persons injured and killed, and fatal crashes per district and crash year."""
    return (
        clean.groupBy("borough", _year().alias("year"))
        .agg(
            _count().alias("crashes"),
            _sum("number_of_persons_injured").alias("persons_injured"),
            _sum("number_of_persons_killed").alias("persons_killed"),
            _fatal().alias("fatal_crashes"),
        )
    )


def casualties_by_month(clean: DataFrame) -> DataFrame:
    """City-wide monthly crash and casualty totals."""
    return clean.groupBy(_year().alias("year"), F.month("crash_ts").cast("long").alias("month")).agg(
        _count().alias("crashes"),
        _sum("number_of_persons_injured").alias("persons_injured"),
        _sum("number_of_persons_killed").alias("persons_killed"),
        _sum("number_of_pedestrians_injured").alias("pedestrians_injured"),
        _sum("number_of_cyclist_injured").alias("cyclist_injured"),
    )


def casualties_by_weekday_hour(clean: DataFrame) -> DataFrame:
    """Crash counts and persons injured by weekday name and hour of day."""
    return clean.groupBy(
        weekday_name("crash_ts").alias("weekday"), F.hour("crash_ts").cast("long").alias("hour")
    ).agg(_count().alias("crashes"), _sum("number_of_persons_injured").alias("persons_injured"))


def top_streets_by_injuries(clean: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` on-streets with the most persons injured."""
    agg = (
        clean.where(known_name("on_street_name"))
        .groupBy(F.col("on_street_name").alias("street_name"))
        .agg(_sum("number_of_persons_injured").alias("persons_injured"), _count().alias("crashes"))
    )
    order = [F.desc("persons_injured"), F.desc("crashes"), F.asc("street_name")]
    return ranked_top(agg, order, n, ["street_name", "persons_injured", "crashes"])


def contributing_factor_ranking(clean: DataFrame) -> DataFrame:
    """Factors of the first vehicle ranked by crash count within each district (dense rank)."""
    agg = (
        clean.where(F.col("borough").isNotNull())
        .groupBy("borough", unknown_folded("factor_name").alias("factor_name"))
        .agg(_count().alias("crashes"), _sum("number_of_persons_injured").alias("persons_injured"))
    )
    w = Window.partitionBy("borough").orderBy(F.desc("crashes"))
    return agg.withColumn("factor_rank", F.dense_rank().over(w).cast("long"))


def vehicle_type_severity(clean: DataFrame) -> DataFrame:
    """Casualties and share of fatal crashes by first-vehicle type."""
    return (
        clean.groupBy(unknown_folded("vehicle_type").alias("vehicle_type"))
        .agg(
            _count().alias("crashes"),
            _sum("number_of_persons_injured").alias("persons_injured"),
            _sum("number_of_persons_killed").alias("persons_killed"),
            _fatal().alias("fatal_crashes"),
        )
        .withColumn("fatal_rate", F.col("fatal_crashes") / F.col("crashes"))
    )


def zip_code_rank_within_borough(clean: DataFrame) -> DataFrame:
    """ZIP codes ranked by persons injured within each district (ties share, next rank skips)."""
    agg = (
        clean.where(F.col("borough").isNotNull() & F.col("zip_code").isNotNull())
        .groupBy("borough", "zip_code")
        .agg(_count().alias("crashes"), _sum("number_of_persons_injured").alias("persons_injured"))
    )
    w = Window.partitionBy("borough").orderBy(F.desc("persons_injured"))
    return agg.withColumn("zip_rank", F.rank().over(w).cast("long"))


def daily_by_borough(clean: DataFrame) -> DataFrame:
    """Persons injured per district and calendar day (days with crashes only)."""
    return (
        clean.where(F.col("borough").isNotNull() & F.col("crash_ts").isNotNull())
        .groupBy("borough", F.col("crash_ts").cast("date").alias("calendar_date"))
        .agg(_sum("number_of_persons_injured").alias("daily_injured"))
    )


def rolling_28_day_injuries(clean: DataFrame, days: int = 28) -> DataFrame:
    """Daily persons injured per district, gap-free, with a trailing ``days``-day total."""
    daily = daily_by_borough(clean)
    span = daily.groupBy("borough").agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi"))
    calendar = span.select(
        "borough", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )
    filled = calendar.join(daily, ["borough", "calendar_date"], "left").withColumn(
        "daily_injured", F.coalesce("daily_injured", F.lit(0)).cast("long")
    )
    day_no = F.datediff("calendar_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("borough").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return filled.withColumn("rolling_28d", F.sum("daily_injured").over(w).cast("long")).select(
        "borough", "calendar_date", "daily_injured", "rolling_28d"
    )


def borough_year_over_year(clean: DataFrame) -> DataFrame:
    """Persons injured per district and year against the previous year."""
    cur = (
        clean.where(F.col("borough").isNotNull() & F.col("crash_ts").isNotNull())
        .groupBy("borough", _year().alias("year"))
        .agg(_sum("number_of_persons_injured").alias("persons_injured"))
    )
    prev = cur.select(
        "borough", (F.col("year") + 1).alias("year"), F.col("persons_injured").alias("prev_injured")
    )
    return cur.join(prev, ["borough", "year"], "left").select(
        "borough",
        "year",
        "persons_injured",
        "prev_injured",
        F.when(
            F.col("prev_injured") != 0,
            F.lit(100.0) * (F.col("persons_injured") - F.col("prev_injured")) / F.col("prev_injured"),
        ).alias("change_pct"),
    )


def intersection_hotspots(clean: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` unordered (on, cross) street pairs with the most crashes."""
    on, cross = F.col("on_street_name"), F.col("cross_street_name")
    agg = (
        clean.where(known_name("on_street_name") & known_name("cross_street_name") & (on != cross))
        .groupBy(F.least(on, cross).alias("street_a"), F.greatest(on, cross).alias("street_b"))
        .agg(
            _count().alias("crashes"),
            _sum("number_of_persons_injured").alias("persons_injured"),
            _sum("number_of_persons_killed").alias("persons_killed"),
        )
    )
    order = [F.desc("crashes"), F.desc("persons_injured"), F.asc("street_a"), F.asc("street_b")]
    return ranked_top(agg, order, n, ["street_a", "street_b", "crashes", "persons_injured", "persons_killed"])


def crash_dedup_latest_by_id(clean: DataFrame) -> DataFrame:
    """One row per crash id: its clean line with the largest ``line_no``."""
    cols = clean.columns
    return (
        clean.groupBy("collision_id")
        .agg(F.max(F.struct(*cols)).alias("_latest"))
        .select(*[F.col(f"_latest.{c}").alias(c) for c in cols])
    )


def borough_zip_conflicts(clean: DataFrame) -> DataFrame:
    """ZIP codes that clean crashes place in more than one district."""
    pairs = (
        clean.where(F.col("borough").isNotNull() & F.col("zip_code").isNotNull())
        .groupBy("zip_code", "borough")
        .agg(_count().alias("n"))
    )
    return (
        pairs.groupBy("zip_code")
        .agg(F.array_sort(F.collect_list("borough")).alias("boroughs"), _sum("n").alias("crashes"))
        .where(F.size("boroughs") >= 2)
    )


def street_role_usage(clean: DataFrame) -> DataFrame:
    """How many clean lines name each street as on, cross and off street."""
    stacked = clean.select(
        F.posexplode(F.array(*[F.col(c) for c in STREET_ROLES])).alias("role", "street_name")
    ).where(known_name("street_name"))

    def role_count(i: int) -> Column:
        return F.sum(F.when(F.col("role") == i, 1).otherwise(0)).cast("long")

    return stacked.groupBy("street_name").agg(
        role_count(0).alias("on_count"), role_count(2).alias("cross_count"), role_count(1).alias("off_count")
    )


def fatal_crash_listing(clean: DataFrame) -> DataFrame:
    """Every clean line with a death, with place, streets, vehicle, factor and death counts."""
    return clean.where(F.col("number_of_persons_killed") > 0).select(
        "line_no",
        "collision_id",
        "crash_ts",
        "borough",
        "zip_code",
        "on_street_name",
        "cross_street_name",
        "vehicle_type",
        "factor_name",
        F.col("number_of_persons_killed").alias("persons_killed"),
        F.col("number_of_pedestrians_killed").alias("pedestrians_killed"),
        F.col("number_of_cyclist_killed").alias("cyclist_killed"),
        F.col("number_of_motorist_killed").alias("motorist_killed"),
    )


def vulnerable_road_user_share(clean: DataFrame) -> DataFrame:
    """Share of casualties who are pedestrians or cyclists per district and year."""
    vulnerable = sum(
        F.col(c)
        for c in [
            "number_of_pedestrians_injured",
            "number_of_pedestrians_killed",
            "number_of_cyclist_injured",
            "number_of_cyclist_killed",
        ]
    )
    everyone = F.col("number_of_persons_injured") + F.col("number_of_persons_killed")
    return (
        clean.groupBy("borough", _year().alias("year"))
        .agg(F.sum(vulnerable).cast("long").alias("vulnerable"), F.sum(everyone).cast("long").alias("all_casualties"))
        .withColumn(
            "share",
            F.when(F.col("all_casualties") != 0, F.col("vulnerable") / F.col("all_casualties")),
        )
    )


def daily_casualty_calendar(clean: DataFrame) -> DataFrame:
    """A gap-free daily series of crashes and casualties over the observed date range.

    The calendar is generated with ``spark.range`` between the first and last day, so even a long
    range is produced in parallel; only the two end dates reach the driver.
    """
    dated = clean.where(F.col("crash_ts").isNotNull()).withColumn(
        "calendar_date", F.col("crash_ts").cast("date")
    )
    daily = dated.groupBy("calendar_date").agg(
        _count().alias("crashes"),
        _sum("number_of_persons_injured").alias("persons_injured"),
        _sum("number_of_persons_killed").alias("persons_killed"),
    )
    epoch = F.lit("1970-01-01").cast("date")
    span = daily.agg(
        F.min(F.datediff("calendar_date", epoch)).alias("lo"), F.max(F.datediff("calendar_date", epoch)).alias("hi")
    ).first()
    spark = clean.sparkSession
    if span is None or span["lo"] is None:
        return daily.select(
            "calendar_date", weekday_name("calendar_date").alias("weekday"), "crashes", "persons_injured", "persons_killed"
        )
    days = spark.range(int(span["lo"]), int(span["hi"]) + 1).select(
        F.date_add(epoch, F.col("id").cast("int")).alias("calendar_date")
    )
    return days.join(daily, "calendar_date", "left").select(
        "calendar_date",
        weekday_name("calendar_date").alias("weekday"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["crashes", "persons_injured", "persons_killed"]],
    )


def casualty_rollup_cube(clean: DataFrame) -> DataFrame:
    """Totals by (district, year), by district, by year and overall, in one pass (a cube)."""
    level = (
        F.when(F.grouping_id() == 0, F.lit("borough_year"))
        .when(F.grouping_id() == 1, F.lit("borough"))
        .when(F.grouping_id() == 2, F.lit("year"))
        .otherwise(F.lit("total"))
    )
    return (
        clean.withColumn("year", _year())
        .cube("borough", "year")
        .agg(
            level.alias("grouping_level"),
            _count().alias("crashes"),
            _sum("number_of_persons_injured").alias("persons_injured"),
            _sum("number_of_persons_killed").alias("persons_killed"),
        )
        .select("grouping_level", "borough", "year", "crashes", "persons_injured", "persons_killed")
    )


def crash_grid_hotspots(clean: DataFrame, n: int = 100, cells_per_degree: int = 100) -> DataFrame:
    """The ``n`` map cells (1/``cells_per_degree`` degree) with the most persons injured."""
    agg = (
        clean.where(usable_position())
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("long").alias("lat_cell"),
            F.floor(F.col("longitude") * cells_per_degree).cast("long").alias("lon_cell"),
        )
        .agg(
            _count().alias("crashes"),
            _sum("number_of_persons_injured").alias("persons_injured"),
            _sum("number_of_persons_killed").alias("persons_killed"),
        )
    )
    order = [F.desc("persons_injured"), F.desc("crashes"), F.asc("lat_cell"), F.asc("lon_cell")]
    return ranked_top(agg, order, n, ["lat_cell", "lon_cell", "crashes", "persons_injured", "persons_killed"])


def casualty_total_mismatch(clean: DataFrame) -> DataFrame:
    """Clean lines whose person totals disagree with the pedestrian, cyclist and motorist parts."""
    inj = F.col("number_of_persons_injured") - (
        F.col("number_of_pedestrians_injured") + F.col("number_of_cyclist_injured") + F.col("number_of_motorist_injured")
    )
    kil = F.col("number_of_persons_killed") - (
        F.col("number_of_pedestrians_killed") + F.col("number_of_cyclist_killed") + F.col("number_of_motorist_killed")
    )
    return (
        clean.select("line_no", "collision_id", inj.alias("injured_gap"), kil.alias("killed_gap"))
        .where((F.col("injured_gap") != 0) | (F.col("killed_gap") != 0))
    )


def coordinate_quality_flags(clean: DataFrame) -> DataFrame:
    """Clean lines with a missing, zero or out-of-range position, with the first problem."""
    lat, lon = F.col("latitude"), F.col("longitude")
    flag = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when((lat == 0) & (lon == 0), F.lit("zero"))
        .when(~lat.between(-90, 90) | ~lon.between(-180, 180), F.lit("out_of_range"))
    )
    return clean.select("line_no", "collision_id", flag.alias("flag")).where(F.col("flag").isNotNull())


def duplicate_collision_report(clean: DataFrame) -> DataFrame:
    """Crash ids on two or more clean lines, with how many distinct images the repeats carry."""
    image = [c for c in clean.columns if c not in ("line_no",)]
    per_image = clean.groupBy(*image).agg(
        _count().alias("n"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi")
    )
    return (
        per_image.groupBy("collision_id")
        .agg(
            _sum("n").alias("clean_rows"),
            _count().alias("distinct_images"),
            F.min("lo").alias("first_line_no"),
            F.max("hi").alias("last_line_no"),
        )
        .where(F.col("clean_rows") >= 2)
    )


def approx_distinct_streets_by_borough(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct on-streets per district (relative std. error ``rsd``)."""
    return (
        clean.where(F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(F.approx_count_distinct("on_street_name", rsd).cast("double").alias("distinct_streets"))
    )


def approx_injury_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of persons injured per crash, per district."""
    q = F.percentile_approx("number_of_persons_injured", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.where(F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(_count().alias("n"), q.alias("_q"))
        .select(
            "borough",
            "n",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def stratified_crash_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each clean line taken independently with probability ``fraction`` in every district.

    The coin is a hash of the line number and the seed, so the sample does not depend on
    partitioning and the same seed and input give the same sample.
    """
    scale = 1 << 30
    coin = F.pmod(F.xxhash64(F.col("line_no"), F.lit(seed)), F.lit(scale)) / F.lit(float(scale))
    return clean.where(coin < F.lit(fraction)).select("line_no", "borough")


def heavy_hitter_streets_approx(clean: DataFrame, threshold: float = 0.01) -> DataFrame:
    """On-streets holding at least ``threshold`` of clean lines, found with bounded memory.

    A frequent-items pass with support ``threshold / 2`` keeps at most ``2 / threshold`` counters
    per task and returns a superset of every street above ``threshold / 2``; those few candidates
    are then counted exactly with a broadcast semi-join, and streets at or above the midpoint
    ``0.75 * threshold`` are reported.
    """
    support = threshold / 2
    n = clean.count()
    candidates = (
        clean.select("on_street_name")
        .stat.freqItems(["on_street_name"], support)
        .select(F.explode("on_street_name_freqItems").alias("on_street_name"))
        .where(F.col("on_street_name").isNotNull())
    )
    counted = (
        clean.join(F.broadcast(candidates), "on_street_name", "left_semi")
        .groupBy(F.col("on_street_name").alias("street_name"))
        .agg(_count().alias("estimated_count"))
    )
    return counted.where(F.col("estimated_count") >= F.lit(math.ceil(0.75 * threshold * n)))
