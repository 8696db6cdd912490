"""Reference SQL (DuckDB dialect) stating what the cleaning-based jobs return.

These statements are an independent second spelling of the rules, run by the tests on DuckDB
over the same raw tables (registered as views under their table names) and compared with the
Spark jobs. ``CLEAN_CTE`` is the cleaning stage; the other statements build on it.
"""

from __future__ import annotations

from starforge.functions.numbers import NUMBER_PATTERN
from starforge.functions.text import MISSING_TOKENS, WHITESPACE
from starforge.schema import MEASURES, RAW_TEXT_COLUMNS, STREET_ROLES

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUM = NUMBER_PATTERN.strip("^$")


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} = '' OR {x} IN ({_TOKENS}))"


def _stripped(x: str) -> str:
    return f"trim(CASE WHEN NOT {_missing(x)} THEN {x} END, {_WS})"


def _blank_null(s: str) -> str:
    return f"CASE WHEN {s} NOT IN ('', 'nan') THEN {s} END"


def _title(s: str) -> str:
    return (
        f"array_to_string(list_transform(range(1, length({s}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
        f"regexp_full_match(substr({s}, i - 1, 1), '\\p{{L}}') THEN upper(substr({s}, i, 1)) "
        f"ELSE lower(substr({s}, i, 1)) END), '')"
    )


def _upper(s: str) -> str:
    return f"upper(replace({_blank_null(s)}, 'ß', 'SS'))"


def _dec(s: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN {s} END AS DECIMAL(38,18))"


def _count(s: str) -> str:
    return f"COALESCE(TRY_CAST(round_even({_dec(s)}, 0) AS BIGINT), 0)"


def _double(s: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN {s} END AS DOUBLE)"


_ISO = "^([0-9]{4})-([0-9]{2})-([0-9]{2})(T.*)?$"
_US = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_CLOCK = "^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"


def _date_part(s: str, iso_group: int, us_group: int) -> str:
    return (
        f"CASE WHEN regexp_matches({s}, '{_ISO}') THEN TRY_CAST(regexp_extract({s}, '{_ISO}', {iso_group}) AS INT) "
        f"WHEN regexp_matches({s}, '{_US}') THEN TRY_CAST(regexp_extract({s}, '{_US}', {us_group}) AS INT) END"
    )


def _time_part(s: str, group: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({s}, '{_CLOCK}', {group}), '') AS INT)"


def _ts(d: str, t: str) -> str:
    h, m, sec = _time_part(t, 1), _time_part(t, 2), f"COALESCE({_time_part(t, 4)}, 0)"
    ok = f"regexp_matches({t}, '{_CLOCK}') AND {h} <= 23 AND {m} <= 59 AND {sec} <= 59"
    return (
        f"CASE WHEN {ok} THEN try(make_timestamp({_date_part(d, 1, 3)}, {_date_part(d, 2, 1)}, "
        f"{_date_part(d, 3, 2)}, {h}, {m}, {sec})) END"
    )


def _stripped_columns(table: str = "crash_records", keys: str = "line_no") -> str:
    cols = ",\n    ".join(f"{_stripped(c)} AS s_{c}" for c in RAW_TEXT_COLUMNS)
    req = " AND ".join(f"NOT {_missing(c)}" for c in ["collision_id", "crash_date", "crash_time"])
    return f"SELECT {keys}, ({req}) AS required_ok,\n    {cols}\n  FROM {table}"


def _typed_columns(keys: str = "line_no", source: str = "stripped") -> str:
    d = _dec("s_collision_id")
    parts = [
        keys,
        "required_ok",
        f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END AS collision_id",
        f"{_ts('s_crash_date', 's_crash_time')} AS crash_ts",
        f"{_title(_blank_null('s_borough'))} AS borough",
        f"{_blank_null('s_zip_code')} AS zip_code",
        *[f"{_upper('s_' + c)} AS {c}" for c in STREET_ROLES],
        *[f"{_count('s_' + m)} AS {m}" for m in MEASURES],
        f"{_double('s_latitude')} AS latitude",
        f"{_double('s_longitude')} AS longitude",
        f"{_upper('s_vehicle_type_code1')} AS vehicle_type",
        f"{_upper('s_contributing_factor_vehicle_1')} AS factor_name",
    ]
    return "SELECT " + ",\n    ".join(parts) + f"\n  FROM {source}"


_NONZERO = " OR ".join(f"{m} <> 0" for m in MEASURES)
_CLEAN_COLS = (
    "line_no, collision_id, crash_ts, borough, zip_code, on_street_name, off_street_name, "
    "cross_street_name, " + ", ".join(MEASURES) + ", latitude, longitude, vehicle_type, factor_name"
)

# The cleaning stage as common table expressions ending in ``clean``.
CLEAN_CTE = f"""stripped AS (
  {_stripped_columns()}
),
typed AS (
  {_typed_columns()}
),
clean AS (
  SELECT {_CLEAN_COLS} FROM typed
  WHERE required_ok AND collision_id IS NOT NULL AND ({_NONZERO})
)"""

# Clean crash lines.
CLEAN_COLLISIONS_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"


def _with(body: str) -> str:
    return f"WITH {CLEAN_CTE}\n{body}"


_RAW_COLS = ", ".join(RAW_TEXT_COLUMNS)

# Raw cells with missing-value tokens nulled.
MISSING_TOKEN_SCRUB_SQL = "SELECT line_no, " + ", ".join(
    f"CASE WHEN NOT {_missing(c)} THEN {c} END AS {c}" for c in RAW_TEXT_COLUMNS
) + " FROM crash_records"

# Lines whose id is a whole 64-bit number.
COLLISION_ID_PARSE_SQL = _with("SELECT line_no, collision_id FROM typed WHERE collision_id IS NOT NULL")

# Timestamp and its date and time attributes for every line.
CRASH_TIMESTAMP_PARTS_SQL = _with(
    """SELECT line_no, crash_ts, CAST(crash_ts AS DATE) AS calendar_date,
  strftime(crash_ts, '%H:%M:%S') AS clock_time, CAST(hour(crash_ts) AS BIGINT) AS hour,
  CAST(minute(crash_ts) AS BIGINT) AS minute, CAST(year(crash_ts) AS BIGINT) AS year,
  CAST(month(crash_ts) AS BIGINT) AS month, CAST(day(crash_ts) AS BIGINT) AS day,
  dayname(crash_ts) AS weekday
FROM typed"""
)

# The eight cleaned counts of every line.
CASUALTY_MEASURES_CLEAN_SQL = _with("SELECT line_no, " + ", ".join(MEASURES) + " FROM typed")

# Lines with a non-zero cleaned count and their count sum.
ZERO_CASUALTY_FILTER_SQL = _with(
    "SELECT line_no, CAST(" + " + ".join(MEASURES) + f" AS BIGINT) AS casualty_sum FROM typed WHERE {_NONZERO}"
)

# Standardized text of every line.
TEXT_STANDARDIZE_SQL = _with(
    "SELECT line_no, borough, zip_code, on_street_name, off_street_name, cross_street_name, "
    "vehicle_type, factor_name FROM typed"
)

# Parsed coordinates of every line.
COORDINATE_PARSE_SQL = _with("SELECT line_no, latitude, longitude FROM typed")

# Lines the cleaning drops with the first failing rule.
REJECTED_LINE_QUARANTINE_SQL = _with(
    f"""SELECT t.line_no, CASE WHEN NOT t.required_ok THEN 'missing_required'
  WHEN t.collision_id IS NULL THEN 'bad_id' ELSE 'no_casualties' END AS reason,
  r.collision_id AS raw_collision_id
FROM typed t JOIN crash_records r USING (line_no)
WHERE NOT t.required_ok OR t.collision_id IS NULL OR NOT ({_NONZERO.replace("number_of", "t.number_of")})"""
)

# Clean lines kept without a usable timestamp.
UNPARSED_TIMESTAMP_REPORT_SQL = _with(
    f"""SELECT c.line_no, c.collision_id, r.crash_date AS raw_date, r.crash_time AS raw_time,
  CASE WHEN try(make_date({_date_part('s.s_crash_date', 1, 3)}, {_date_part('s.s_crash_date', 2, 1)},
    {_date_part('s.s_crash_date', 3, 2)})) IS NULL THEN 'date' ELSE 'time' END AS cause
FROM clean c JOIN crash_records r USING (line_no) JOIN stripped s USING (line_no)
WHERE c.crash_ts IS NULL"""
)

# Date dimension numbered by first appearance.
DIM_DATE_SQL = _with(
    """SELECT calendar_date, CAST(year(calendar_date) AS BIGINT) AS year,
  CAST(month(calendar_date) AS BIGINT) AS month, CAST(day(calendar_date) AS BIGINT) AS day,
  dayname(calendar_date) AS weekday, row_number() OVER (ORDER BY first_line) AS date_key
FROM (SELECT CAST(crash_ts AS DATE) AS calendar_date, min(line_no) AS first_line FROM clean GROUP BY 1)"""
)

# Time dimension numbered from zero by first appearance.
DIM_TIME_SQL = _with(
    """SELECT clock_time, CAST(hour AS BIGINT) AS hour, CAST(minute AS BIGINT) AS minute,
  row_number() OVER (ORDER BY first_line) - 1 AS time_key
FROM (SELECT strftime(crash_ts, '%H:%M:%S') AS clock_time, hour(crash_ts) AS hour,
  minute(crash_ts) AS minute, min(line_no) AS first_line FROM clean GROUP BY 1, 2, 3)"""
)

# Location dimension of distinct (borough, ZIP) pairs.
DIM_LOCATION_SQL = _with(
    """SELECT borough, zip_code, row_number() OVER (ORDER BY first_line) AS location_key
FROM (SELECT borough, zip_code, min(line_no) AS first_line FROM clean GROUP BY 1, 2)"""
)


def _named_dim_sql(members: str, name: str, key: str, resolve: bool) -> str:
    where = f"WHERE {name} <> 'UNKNOWN'" if resolve else ""
    return _with(
        f"""SELECT 'UNKNOWN' AS {name}, CAST(0 AS BIGINT) AS {key}
UNION ALL
SELECT {name}, row_number() OVER (ORDER BY first_pos) AS {key}
FROM ({members}) {where}"""
    )


_STREET_MEMBERS = """SELECT street_name, min(role * 1000000000000 + line_no) AS first_pos FROM (
  SELECT line_no, 0 AS role, on_street_name AS street_name FROM clean
  UNION ALL SELECT line_no, 1, off_street_name FROM clean
  UNION ALL SELECT line_no, 2, cross_street_name FROM clean
) WHERE street_name IS NOT NULL GROUP BY 1"""
_VEHICLE_MEMBERS = "SELECT vehicle_type, min(line_no) AS first_pos FROM clean WHERE vehicle_type IS NOT NULL GROUP BY 1"
_FACTOR_MEMBERS = "SELECT factor_name, min(line_no) AS first_pos FROM clean WHERE factor_name IS NOT NULL GROUP BY 1"

# Street dimension (UNKNOWN resolved to key 0).
DIM_STREET_SQL = _named_dim_sql(_STREET_MEMBERS, "street_name", "street_key", True)
# Street dimension with a literal UNKNOWN numbered beside key 0.
DIM_STREET_APPEND_SQL = _named_dim_sql(_STREET_MEMBERS, "street_name", "street_key", False)
# First-vehicle type dimension (UNKNOWN resolved to key 0).
DIM_VEHICLE_TYPE_SQL = _named_dim_sql(_VEHICLE_MEMBERS, "vehicle_type", "vehicle_type_key", True)
# First-vehicle type dimension with a literal UNKNOWN numbered beside key 0.
DIM_VEHICLE_TYPE_APPEND_SQL = _named_dim_sql(_VEHICLE_MEMBERS, "vehicle_type", "vehicle_type_key", False)
# Contributing-factor dimension (UNKNOWN resolved to key 0).
DIM_CONTRIBUTING_FACTOR_SQL = _named_dim_sql(_FACTOR_MEMBERS, "factor_name", "factor_key", True)
# Contributing-factor dimension with a literal UNKNOWN numbered beside key 0.
DIM_CONTRIBUTING_FACTOR_APPEND_SQL = _named_dim_sql(_FACTOR_MEMBERS, "factor_name", "factor_key", False)


def _fact_sql(resolve: bool) -> str:
    def dim(sql: str) -> str:
        return sql[len(f"WITH {CLEAN_CTE}\n"):]

    street = dim(DIM_STREET_SQL if resolve else DIM_STREET_APPEND_SQL)
    vehicle = dim(DIM_VEHICLE_TYPE_SQL if resolve else DIM_VEHICLE_TYPE_APPEND_SQL)
    factor = dim(DIM_CONTRIBUTING_FACTOR_SQL if resolve else DIM_CONTRIBUTING_FACTOR_APPEND_SQL)
    fill = (lambda k: f"COALESCE({k}, 0)") if resolve else (lambda k: k)
    return f"""WITH {CLEAN_CTE},
dd AS ({dim(DIM_DATE_SQL)}),
dt AS ({dim(DIM_TIME_SQL)}),
dl AS ({dim(DIM_LOCATION_SQL)}),
ds AS ({street}),
dv AS ({vehicle}),
df AS ({factor}),
joined AS (
  SELECT c.*, dd.date_key, dt.time_key, dl.location_key, s_on.street_key AS on_key,
    s_off.street_key AS off_key, s_cross.street_key AS cross_key, dv.vehicle_type_key AS v_key,
    df.factor_key AS f_key
  FROM clean c
  LEFT JOIN dd ON CAST(c.crash_ts AS DATE) IS NOT DISTINCT FROM dd.calendar_date
  LEFT JOIN dt ON strftime(c.crash_ts, '%H:%M:%S') IS NOT DISTINCT FROM dt.clock_time
  LEFT JOIN dl ON c.borough IS NOT DISTINCT FROM dl.borough AND c.zip_code IS NOT DISTINCT FROM dl.zip_code
  LEFT JOIN ds s_on ON c.on_street_name = s_on.street_name
  LEFT JOIN ds s_off ON c.off_street_name = s_off.street_name
  LEFT JOIN ds s_cross ON c.cross_street_name = s_cross.street_name
  LEFT JOIN dv ON c.vehicle_type = dv.vehicle_type
  LEFT JOIN df ON c.factor_name = df.factor_name
)
SELECT row_number() OVER (ORDER BY line_no, on_key, off_key, cross_key, v_key, f_key) AS collision_key,
  collision_id, {fill('v_key')} AS vehicle_type_key, {fill('f_key')} AS factor_key, date_key, time_key,
  location_key, {fill('on_key')} AS on_street_key, {fill('cross_key')} AS cross_street_key,
  {fill('off_key')} AS off_street_key, {', '.join(MEASURES)}, latitude, longitude,
  TIMESTAMP '2025-01-01 00:00:00' AS ingestion_date
FROM joined"""


# Collision fact, every key resolved (run date 2025-01-01).
FACT_COLLISION_SQL = _fact_sql(True)
# Collision fact in append mode (run date 2025-01-01).
FACT_COLLISION_APPEND_SQL = _fact_sql(False)

def _body(sql: str) -> str:
    return sql[len(f"WITH {CLEAN_CTE}\n"):]


# Fact joined to its date and location members.
STAR_CASUALTY_JOIN_SQL = f"""WITH {CLEAN_CTE}
SELECT f.collision_key, d.calendar_date, l.borough, l.zip_code, f.number_of_persons_injured,
  f.number_of_persons_killed
FROM ({FACT_COLLISION_SQL}) f
JOIN ({_body(DIM_DATE_SQL)}) d ON f.date_key = d.date_key
JOIN ({_body(DIM_LOCATION_SQL)}) l ON f.location_key = l.location_key"""

_YEAR = "CAST(year(crash_ts) AS BIGINT)"
_FATAL = "CAST(sum(CASE WHEN number_of_persons_killed > 0 THEN 1 ELSE 0 END) AS BIGINT)"


def _s(c: str) -> str:
    return f"CAST(COALESCE(sum({c}), 0) AS BIGINT)"


# Crash and casualty totals by borough and year.
CASUALTIES_BY_BOROUGH_YEAR_SQL = _with(
    f"""SELECT borough, {_YEAR} AS year, count(*) AS crashes, {_s('number_of_persons_injured')} AS persons_injured,
  {_s('number_of_persons_killed')} AS persons_killed, {_FATAL} AS fatal_crashes FROM clean GROUP BY 1, 2"""
)

# Monthly totals.
CASUALTIES_BY_MONTH_SQL = _with(
    f"""SELECT {_YEAR} AS year, CAST(month(crash_ts) AS BIGINT) AS month, count(*) AS crashes,
  {_s('number_of_persons_injured')} AS persons_injured, {_s('number_of_persons_killed')} AS persons_killed,
  {_s('number_of_pedestrians_injured')} AS pedestrians_injured, {_s('number_of_cyclist_injured')} AS cyclist_injured
FROM clean GROUP BY 1, 2"""
)

# Crashes by weekday and hour.
CASUALTIES_BY_WEEKDAY_HOUR_SQL = _with(
    f"""SELECT dayname(crash_ts) AS weekday, CAST(hour(crash_ts) AS BIGINT) AS hour, count(*) AS crashes,
  {_s('number_of_persons_injured')} AS persons_injured FROM clean GROUP BY 1, 2"""
)

# Top 25 on-streets by persons injured.
TOP_STREETS_BY_INJURIES_SQL = _with(
    f"""SELECT row_number() OVER (ORDER BY persons_injured DESC, crashes DESC, street_name) AS position, *
FROM (SELECT on_street_name AS street_name, {_s('number_of_persons_injured')} AS persons_injured, count(*) AS crashes
  FROM clean WHERE on_street_name IS NOT NULL AND on_street_name <> 'UNKNOWN' GROUP BY 1)
ORDER BY position LIMIT 25"""
)

_FOLD_FACTOR = "CASE WHEN factor_name IS NULL OR factor_name = 'UNKNOWN' THEN 'UNKNOWN' ELSE factor_name END"
_FOLD_VEHICLE = "CASE WHEN vehicle_type IS NULL OR vehicle_type = 'UNKNOWN' THEN 'UNKNOWN' ELSE vehicle_type END"

# Factor ranking within borough.
CONTRIBUTING_FACTOR_RANKING_SQL = _with(
    f"""SELECT *, dense_rank() OVER (PARTITION BY borough ORDER BY crashes DESC) AS factor_rank
FROM (SELECT borough, {_FOLD_FACTOR} AS factor_name, count(*) AS crashes,
  {_s('number_of_persons_injured')} AS persons_injured FROM clean WHERE borough IS NOT NULL GROUP BY 1, 2)"""
)

# Severity by first-vehicle type.
VEHICLE_TYPE_SEVERITY_SQL = _with(
    f"""SELECT *, fatal_crashes / crashes AS fatal_rate FROM (
  SELECT {_FOLD_VEHICLE} AS vehicle_type, count(*) AS crashes, {_s('number_of_persons_injured')} AS persons_injured,
  {_s('number_of_persons_killed')} AS persons_killed, {_FATAL} AS fatal_crashes FROM clean GROUP BY 1)"""
)

# ZIP rank within borough.
ZIP_CODE_RANK_WITHIN_BOROUGH_SQL = _with(
    f"""SELECT *, rank() OVER (PARTITION BY borough ORDER BY persons_injured DESC) AS zip_rank
FROM (SELECT borough, zip_code, count(*) AS crashes, {_s('number_of_persons_injured')} AS persons_injured
  FROM clean WHERE borough IS NOT NULL AND zip_code IS NOT NULL GROUP BY 1, 2)"""
)

# Daily injured per borough with trailing 28-day totals.
ROLLING_28_DAY_INJURIES_SQL = _with(
    f"""SELECT borough, calendar_date, daily_injured,
  CAST(sum(daily_injured) OVER (PARTITION BY borough ORDER BY calendar_date
    RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_28d
FROM (
  SELECT g.borough, CAST(g.d AS DATE) AS calendar_date, COALESCE(x.inj, 0) AS daily_injured
  FROM (SELECT borough, unnest(generate_series(min(CAST(crash_ts AS DATE)), max(CAST(crash_ts AS DATE)), INTERVAL 1 DAY)) AS d
        FROM clean WHERE borough IS NOT NULL AND crash_ts IS NOT NULL GROUP BY borough) g
  LEFT JOIN (SELECT borough, CAST(crash_ts AS DATE) AS d, {_s('number_of_persons_injured')} AS inj
        FROM clean WHERE borough IS NOT NULL AND crash_ts IS NOT NULL GROUP BY 1, 2) x
  ON g.borough = x.borough AND CAST(g.d AS DATE) = x.d)"""
)

# Year-over-year change of persons injured per borough.
BOROUGH_YEAR_OVER_YEAR_SQL = _with(
    f"""SELECT c.borough, c.year, c.persons_injured, p.persons_injured AS prev_injured,
  CASE WHEN p.persons_injured <> 0 THEN 100.0 * (c.persons_injured - p.persons_injured) / p.persons_injured END AS change_pct
FROM (SELECT borough, {_YEAR} AS year, {_s('number_of_persons_injured')} AS persons_injured FROM clean
      WHERE borough IS NOT NULL AND crash_ts IS NOT NULL GROUP BY 1, 2) c
LEFT JOIN (SELECT borough, {_YEAR} AS year, {_s('number_of_persons_injured')} AS persons_injured FROM clean
      WHERE borough IS NOT NULL AND crash_ts IS NOT NULL GROUP BY 1, 2) p
ON c.borough = p.borough AND c.year = p.year + 1"""
)

# Top 50 unordered intersections.
INTERSECTION_HOTSPOTS_SQL = _with(
    f"""SELECT row_number() OVER (ORDER BY crashes DESC, persons_injured DESC, street_a, street_b) AS position, *
FROM (SELECT least(on_street_name, cross_street_name) AS street_a, greatest(on_street_name, cross_street_name) AS street_b,
  count(*) AS crashes, {_s('number_of_persons_injured')} AS persons_injured, {_s('number_of_persons_killed')} AS persons_killed
  FROM clean WHERE on_street_name IS NOT NULL AND cross_street_name IS NOT NULL AND on_street_name <> 'UNKNOWN'
  AND cross_street_name <> 'UNKNOWN' AND on_street_name <> cross_street_name GROUP BY 1, 2)
ORDER BY position LIMIT 50"""
)

# Latest clean line per crash id.
CRASH_DEDUP_LATEST_BY_ID_SQL = _with(
    "SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY line_no DESC) = 1"
)

# ZIP codes in more than one borough.
BOROUGH_ZIP_CONFLICTS_SQL = _with(
    """SELECT zip_code, list_sort(list(DISTINCT borough)) AS boroughs, count(*) AS crashes FROM clean
WHERE borough IS NOT NULL AND zip_code IS NOT NULL GROUP BY 1 HAVING count(DISTINCT borough) >= 2"""
)

# Raw spellings per cleaned street name.
STREET_SPELLING_VARIANTS_SQL = _with(
    """SELECT street_name, count(DISTINCT raw_text) AS spellings, count(*) AS cells FROM (
  SELECT """ + _upper("s") + """ AS street_name, raw_text FROM (
    SELECT raw_text, """ + _stripped("raw_text") + """ AS s FROM (
      SELECT unnest([on_street_name, off_street_name, cross_street_name]) AS raw_text FROM crash_records))
  WHERE NOT """ + _missing("raw_text") + """)
WHERE street_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT raw_text) >= 2"""
)

# Fatal crash lines.
FATAL_CRASH_LISTING_SQL = _with(
    """SELECT line_no, collision_id, crash_ts, borough, zip_code, on_street_name, cross_street_name,
  vehicle_type, factor_name, number_of_persons_killed AS persons_killed,
  number_of_pedestrians_killed AS pedestrians_killed, number_of_cyclist_killed AS cyclist_killed,
  number_of_motorist_killed AS motorist_killed FROM clean WHERE number_of_persons_killed > 0"""
)

# Pedestrian and cyclist share by borough and year.
VULNERABLE_ROAD_USER_SHARE_SQL = _with(
    f"""SELECT *, CASE WHEN all_casualties <> 0 THEN vulnerable / all_casualties END AS share FROM (
  SELECT borough, {_YEAR} AS year,
  CAST(sum(number_of_pedestrians_injured + number_of_pedestrians_killed + number_of_cyclist_injured
    + number_of_cyclist_killed) AS BIGINT) AS vulnerable,
  CAST(sum(number_of_persons_injured + number_of_persons_killed) AS BIGINT) AS all_casualties
  FROM clean GROUP BY 1, 2)"""
)

# Gap-free daily calendar.
DAILY_CASUALTY_CALENDAR_SQL = _with(
    f"""SELECT CAST(g.d AS DATE) AS calendar_date, dayname(g.d) AS weekday, COALESCE(x.crashes, 0) AS crashes,
  COALESCE(x.inj, 0) AS persons_injured, COALESCE(x.kil, 0) AS persons_killed
FROM (SELECT unnest(generate_series(min(CAST(crash_ts AS DATE)), max(CAST(crash_ts AS DATE)), INTERVAL 1 DAY)) AS d
      FROM clean WHERE crash_ts IS NOT NULL) g
LEFT JOIN (SELECT CAST(crash_ts AS DATE) AS d, count(*) AS crashes, {_s('number_of_persons_injured')} AS inj,
  {_s('number_of_persons_killed')} AS kil FROM clean WHERE crash_ts IS NOT NULL GROUP BY 1) x
ON CAST(g.d AS DATE) = x.d"""
)

# Totals with subtotals by borough, year, both and overall.
CASUALTY_ROLLUP_CUBE_SQL = _with(
    f"""SELECT CASE grouping(borough, year) WHEN 0 THEN 'borough_year' WHEN 1 THEN 'borough'
  WHEN 2 THEN 'year' ELSE 'total' END AS grouping_level, borough, year, count(*) AS crashes,
  {_s('number_of_persons_injured')} AS persons_injured, {_s('number_of_persons_killed')} AS persons_killed
FROM (SELECT *, {_YEAR} AS year FROM clean) GROUP BY CUBE (borough, year)"""
)

# Street use per role.
STREET_ROLE_USAGE_SQL = _with(
    """SELECT street_name, count(*) FILTER (WHERE role = 0) AS on_count, count(*) FILTER (WHERE role = 2) AS cross_count,
  count(*) FILTER (WHERE role = 1) AS off_count FROM (
  SELECT 0 AS role, on_street_name AS street_name FROM clean UNION ALL
  SELECT 1, off_street_name FROM clean UNION ALL SELECT 2, cross_street_name FROM clean)
WHERE street_name IS NOT NULL AND street_name <> 'UNKNOWN' GROUP BY 1"""
)

_USABLE = (
    "latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0) "
    "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)

# Top 100 grid cells by persons injured.
CRASH_GRID_HOTSPOTS_SQL = _with(
    f"""SELECT row_number() OVER (ORDER BY persons_injured DESC, crashes DESC, lat_cell, lon_cell) AS position, *
FROM (SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
  count(*) AS crashes, {_s('number_of_persons_injured')} AS persons_injured, {_s('number_of_persons_killed')} AS persons_killed
  FROM clean WHERE {_USABLE} GROUP BY 1, 2)
ORDER BY position LIMIT 100"""
)

_IMAGE = [c for c in ["collision_id", "crash_ts", "borough", "zip_code", *STREET_ROLES, *MEASURES, "latitude", "longitude", "vehicle_type", "factor_name"]]

# Crash ids on two or more clean lines.
DUPLICATE_COLLISION_REPORT_SQL = _with(
    f"""SELECT collision_id, count(*) AS clean_rows,
  count(DISTINCT ({', '.join(_IMAGE)})) AS distinct_images, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM clean GROUP BY 1 HAVING count(*) >= 2"""
)

# Clean lines whose totals disagree with their parts.
CASUALTY_TOTAL_MISMATCH_SQL = _with(
    """SELECT * FROM (SELECT line_no, collision_id,
  number_of_persons_injured - (number_of_pedestrians_injured + number_of_cyclist_injured + number_of_motorist_injured) AS injured_gap,
  number_of_persons_killed - (number_of_pedestrians_killed + number_of_cyclist_killed + number_of_motorist_killed) AS killed_gap
  FROM clean) WHERE injured_gap <> 0 OR killed_gap <> 0"""
)

# Position problems of clean lines.
COORDINATE_QUALITY_FLAGS_SQL = _with(
    """SELECT * FROM (SELECT line_no, collision_id, CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
  WHEN latitude = 0 AND longitude = 0 THEN 'zero'
  WHEN NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180) THEN 'out_of_range' END AS flag
  FROM clean) WHERE flag IS NOT NULL"""
)

# Profile of every raw column.
RAW_COLUMN_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS lines, count(*) FILTER (WHERE {_missing(c)}) AS missing,
  count(*) FILTER (WHERE NOT {_missing(c)} AND trim({c}, {_WS}) <> {c}) AS padded,
  count(DISTINCT CASE WHEN NOT {_missing(c)} THEN {c} END) AS distinct_values,
  max(CASE WHEN NOT {_missing(c)} THEN length({c}) END) AS max_length FROM crash_records"""
    for c in RAW_TEXT_COLUMNS
) + ")"

# Lines repeating an earlier line in every column.
EXACT_DUPLICATE_LINES_SQL = f"""SELECT line_no, first_line_no FROM (
  SELECT line_no, min(line_no) OVER (PARTITION BY {_RAW_COLS}) AS first_line_no FROM crash_records)
WHERE line_no > first_line_no"""


_IMAGE_COLS = (
    "collision_id, crash_ts, borough, zip_code, on_street_name, off_street_name, cross_street_name, "
    + ", ".join(MEASURES)
    + ", latitude, longitude, vehicle_type, factor_name"
)

# Distinct feed messages cleaned without the all-zero filter, as common table expressions
# ending in ``feed_images``; ``extract_images`` is the same rule over the extract.
FEED_CTE = f"""feed_distinct AS (
  SELECT * FROM crash_updates QUALIFY row_number() OVER (PARTITION BY update_seq ORDER BY delivered_at) = 1
),
feed_stripped AS (
  {_stripped_columns("feed_distinct", "update_seq, delivered_at")}
),
feed_typed AS (
  {_typed_columns("update_seq, delivered_at", "feed_stripped")}
),
feed_images AS (
  SELECT update_seq, delivered_at, {_IMAGE_COLS} FROM feed_typed WHERE required_ok AND collision_id IS NOT NULL
),
extract_images AS (
  SELECT line_no, {_IMAGE_COLS} FROM typed WHERE required_ok AND collision_id IS NOT NULL
)"""


def _with_feed(body: str) -> str:
    return f"WITH {CLEAN_CTE},\n{FEED_CTE}\n{body}"


# Feed messages delivered more than once and whether all copies are identical.
FEED_REDELIVERY_REPORT_SQL = f"""SELECT update_seq, sum(n) AS copies, count(*) = 1 AS identical FROM (
  SELECT update_seq, delivered_at, {_RAW_COLS}, count(*) AS n FROM crash_updates
  GROUP BY ALL) GROUP BY update_seq HAVING sum(n) > 1"""

# Messages and crashes per delivery-lag bucket.
FEED_LATENESS_PROFILE_SQL = _with_feed(
    """SELECT lag_bucket, count(*) AS messages, count(DISTINCT collision_id) AS collisions FROM (
  SELECT collision_id, CASE WHEN crash_ts IS NULL THEN 'unknown'
    WHEN delivered_at < crash_ts THEN 'negative'
    WHEN delivered_at < crash_ts + INTERVAL 1 HOUR THEN 'under_1h'
    WHEN delivered_at < crash_ts + INTERVAL 1 DAY THEN '1h_to_1d'
    WHEN delivered_at < crash_ts + INTERVAL 7 DAY THEN '1d_to_7d'
    WHEN delivered_at < crash_ts + INTERVAL 30 DAY THEN '7d_to_30d'
    WHEN delivered_at < crash_ts + INTERVAL 365 DAY THEN '30d_to_365d'
    ELSE 'over_365d' END AS lag_bucket FROM feed_images) GROUP BY lag_bucket"""
)

# Version history of every revised crash.
CRASH_REVISION_HISTORY_SQL = _with_feed(
    """SELECT collision_id,
  row_number() OVER w AS version, update_seq, delivered_at AS valid_from,
  lead(delivered_at) OVER w AS valid_to, lead(update_seq) OVER w IS NULL AS is_current,
  number_of_persons_injured, number_of_persons_killed
FROM feed_images WINDOW w AS (PARTITION BY collision_id ORDER BY delivered_at, update_seq)"""
)

# Crashes whose death count a later revision raised.
KILLED_COUNT_UPGRADES_SQL = _with_feed(
    """, base AS (SELECT collision_id, arg_max(number_of_persons_killed, line_no) AS extract_killed
  FROM extract_images GROUP BY collision_id),
ordered AS (SELECT f.*, b.extract_killed FROM feed_images f JOIN base b USING (collision_id))
SELECT collision_id, extract_killed,
  arg_max(number_of_persons_killed, (delivered_at, update_seq)) AS latest_killed,
  arg_min(delivered_at, (delivered_at, update_seq)) FILTER (WHERE number_of_persons_killed > extract_killed) AS first_raised_at
FROM ordered GROUP BY collision_id, extract_killed
HAVING arg_max(number_of_persons_killed, (delivered_at, update_seq)) > extract_killed"""
)

_IMAGE_REST = _IMAGE_COLS.replace("collision_id, ", "", 1)

# The clean crash table with the feed merged in (feed beats extract, latest wins, zeros removed).
CRASH_REVISION_UPSERT_SQL = _with_feed(
    f""", ranked AS (
  SELECT collision_id, 0 AS source, CAST(NULL AS TIMESTAMP) AS d, CAST(NULL AS BIGINT) AS update_seq, line_no,
    {_IMAGE_REST} FROM extract_images
  UNION ALL
  SELECT collision_id, 1, delivered_at, update_seq, CAST(NULL AS BIGINT), {_IMAGE_REST} FROM feed_images
),
winners AS (
  SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY collision_id
    ORDER BY source DESC, d DESC NULLS LAST, update_seq DESC NULLS LAST, line_no DESC NULLS LAST) = 1
)
SELECT {_IMAGE_COLS}, update_seq FROM winners WHERE {_NONZERO}"""
)

# Outcome class, rows returned, total rows and cut-short flag of every saved response.
RESPONSE_ENVELOPE_AUDIT_SQL = """WITH parsed AS (
  SELECT response_id, status_code, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM query_responses
), measured AS (
  SELECT response_id, status_code, j,
    COALESCE(CASE WHEN json_type(j, '$.rows') = 'ARRAY' THEN json_array_length(j, '$.rows') END, 0) AS n_rows,
    COALESCE(CASE WHEN json_type(j, '$.schema.fields') = 'ARRAY' THEN json_array_length(j, '$.schema.fields') END, 0) AS n_fields,
    TRY_CAST(json_extract_string(j, '$.totalRows') AS BIGINT) AS total_rows
  FROM parsed
)
SELECT response_id,
  CASE WHEN status_code <> 200 OR COALESCE(json_exists(j, '$.error'), FALSE) THEN 'error'
    WHEN j IS NULL THEN 'invalid_json'
    WHEN json_type(j, '$.jobComplete') = 'BOOLEAN' AND NOT json_extract(j, '$.jobComplete')::BOOLEAN THEN 'incomplete'
    WHEN n_fields = 0 THEN 'no_schema'
    WHEN n_rows = 0 THEN 'no_rows'
    ELSE 'rows' END AS outcome,
  CAST(n_rows AS BIGINT) AS rows_returned, total_rows,
  COALESCE(json_exists(j, '$.pageToken'), FALSE) OR COALESCE(total_rows > n_rows, FALSE) AS cut_short
FROM measured"""

_USABLE_RESPONSES = """usable AS (
  SELECT response_id, body::JSON AS j FROM query_responses
  WHERE status_code = 200 AND json_valid(body)
    AND json_type(body::JSON, '$.schema.fields') = 'ARRAY' AND json_array_length(body::JSON, '$.schema.fields') > 0
    AND json_type(body::JSON, '$.rows') = 'ARRAY' AND json_array_length(body::JSON, '$.rows') > 0
)"""

# Every cell of every usable response paired with its field name by position.
EXPORT_RESPONSE_FLATTEN_SQL = f"""WITH {_USABLE_RESPONSES}
SELECT response_id, r.i + 1 AS row_no, k.i + 1 AS field_no,
  json_extract_string(j, '$.schema.fields[' || k.i || '].name') AS field_name,
  json_extract_string(j, '$.rows[' || r.i || '].f[' || k.i || '].v') AS value
FROM usable,
  LATERAL (SELECT range AS i FROM range(CAST(json_array_length(j, '$.rows') AS BIGINT))) r,
  LATERAL (SELECT range AS i FROM range(CAST(json_array_length(j, '$.schema.fields') AS BIGINT))) k"""

_FIVE = ["calendar_date", "borough", "zip_code", "number_of_persons_injured", "number_of_persons_killed"]
_FIVE_NAMES = " AND ".join(
    f"json_extract_string(j, '$.schema.fields[{i}].name') = '{n}'" for i, n in enumerate(_FIVE)
)


def _cell(i: int) -> str:
    return f"json_extract_string(j, '$.rows[' || r.i || '].f[{i}].v')"


def _whole(i: int) -> str:
    return f"CASE WHEN regexp_full_match({_cell(i)}, '[+-]?[0-9]+') THEN TRY_CAST({_cell(i)} AS BIGINT) END"


# Typed export rows of responses whose schema is exactly the export's five fields.
RESPONSE_ROWS_TYPED_SQL = f"""WITH {_USABLE_RESPONSES}
SELECT response_id, r.i + 1 AS row_no,
  CASE WHEN regexp_full_match({_cell(0)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({_cell(0)} AS DATE) END AS calendar_date,
  {_cell(1)} AS borough, {_cell(2)} AS zip_code,
  {_whole(3)} AS number_of_persons_injured, {_whole(4)} AS number_of_persons_killed
FROM usable, LATERAL (SELECT range AS i FROM range(CAST(json_array_length(j, '$.rows') AS BIGINT))) r
WHERE json_array_length(j, '$.schema.fields') = 5 AND {_FIVE_NAMES}"""

_LATEST_FEED = f"""latest AS (
  SELECT *, ({_NONZERO}) AS has_casualties FROM feed_images
  QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY delivered_at DESC, update_seq DESC) = 1
)"""

# Latest clean image per crash from the feed, all-zero images kept.
CRASH_FEED_STREAM_INGEST_SQL = _with_feed(
    f""", {_LATEST_FEED}
SELECT {_IMAGE_COLS}, update_seq, delivered_at, has_casualties FROM latest"""
)

# Daily totals over each crash's latest feed image.
STREAMING_DAILY_CASUALTY_TOTALS_SQL = _with_feed(
    f""", {_LATEST_FEED}
SELECT CAST(crash_ts AS DATE) AS calendar_date, count(*) AS crashes,
  {_s('number_of_persons_injured')} AS persons_injured, {_s('number_of_persons_killed')} AS persons_killed
FROM latest WHERE has_casualties GROUP BY 1"""
)

# First fatal feed image per crash.
STREAMING_FATALITY_ALERTS_SQL = _with_feed(
    """SELECT collision_id, update_seq, delivered_at, number_of_persons_killed AS persons_killed FROM feed_images
WHERE number_of_persons_killed > 0
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY update_seq) = 1"""
)

# Distinct messages and crash ids per hour of arrival.
STREAMING_HOURLY_MESSAGE_COUNTS_SQL = """SELECT date_trunc('hour', delivered_at) AS window_start,
  date_trunc('hour', delivered_at) + INTERVAL 1 HOUR AS window_end,
  count(DISTINCT update_seq) AS messages, count(DISTINCT collision_id) AS collisions
FROM crash_updates GROUP BY 1"""

# The street dimension read back from CSV equals the street dimension.
DIM_STREET_CSV_ROUNDTRIP_SQL = DIM_STREET_SQL

# Records per (year, district) folder of the partitioned export.
CASUALTY_EXPORT_PARTITIONED_SQL = f"""SELECT CAST(year(calendar_date) AS BIGINT) AS year, borough, count(*) AS records
FROM ({STAR_CASUALTY_JOIN_SQL}) GROUP BY 1, 2"""

# Facts per crash-year partition.
CRASH_YEAR_PARTITIONED_FACT_SQL = f"""SELECT CAST(year(calendar_date) AS BIGINT) AS crash_year, count(*) AS facts
FROM ({STAR_CASUALTY_JOIN_SQL}) GROUP BY 1"""

# Rows written by the 200-row export.
EXPORT_ROW_COUNT_SQL = f"""SELECT CAST(least(200, count(*)) AS BIGINT) AS rows_written, least(200, count(*)) > 0 AS written
FROM ({FACT_COLLISION_SQL})"""


def _integrity_part(fk: str, dim_sql: str, key: str, null_attrs: list[str] | None) -> str:
    if null_attrs is None:
        unknown = f"{fk} = 0"
    else:
        cond = " AND ".join(f"{a} IS NULL" for a in null_attrs)
        unknown = f"{fk} IN (SELECT {key} FROM ({dim_sql}) WHERE {cond})"
    return f"""SELECT '{fk}' AS fk_column,
  count(*) FILTER (WHERE {fk} IS NULL) AS null_keys,
  count(*) FILTER (WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {key} FROM ({dim_sql}))) AS orphan_keys,
  count(*) FILTER (WHERE {fk} IS NOT NULL AND {unknown}) AS unknown_rows,
  (SELECT count(*) FROM (SELECT {key} FROM ({dim_sql}) GROUP BY 1 HAVING count(*) > 1)) AS duplicate_members
FROM ({FACT_COLLISION_SQL})"""


# Foreign-key integrity of the refreshed star.
STAR_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    [
        _integrity_part("vehicle_type_key", DIM_VEHICLE_TYPE_SQL, "vehicle_type_key", None),
        _integrity_part("factor_key", DIM_CONTRIBUTING_FACTOR_SQL, "factor_key", None),
        _integrity_part("date_key", DIM_DATE_SQL, "date_key", ["calendar_date", "year", "month", "day", "weekday"]),
        _integrity_part("time_key", DIM_TIME_SQL, "time_key", ["clock_time", "hour", "minute"]),
        _integrity_part("location_key", DIM_LOCATION_SQL, "location_key", ["borough", "zip_code"]),
        _integrity_part("on_street_key", DIM_STREET_SQL, "street_key", None),
        _integrity_part("cross_street_key", DIM_STREET_SQL, "street_key", None),
        _integrity_part("off_street_key", DIM_STREET_SQL, "street_key", None),
    ]
)

# Crashes and casualties by district and year, without and with the revision feed.
CASUALTY_RESTATEMENT_SQL = f"""WITH old AS (
  WITH crash_updates AS (SELECT * FROM main.crash_updates WHERE FALSE) SELECT * FROM ({CRASH_REVISION_UPSERT_SQL})
), sides AS (
  SELECT *, 1 AS b, 0 AS a FROM old UNION ALL SELECT *, 0, 1 FROM ({CRASH_REVISION_UPSERT_SQL})
)
SELECT borough, year(crash_ts) AS year, sum(b)::BIGINT AS crashes_before, sum(a)::BIGINT AS crashes_after,
  sum(b * number_of_persons_injured)::BIGINT AS persons_injured_before, sum(a * number_of_persons_injured)::BIGINT AS persons_injured_after,
  sum(b * number_of_persons_killed)::BIGINT AS persons_killed_before, sum(a * number_of_persons_killed)::BIGINT AS persons_killed_after
FROM sides GROUP BY ALL"""

# Merged crashes but for those withdrawn at or after the delivery of their winning message.
CRASH_WITHDRAWALS_APPLY_SQL = f"""WITH ids AS (
  WITH crash_records AS (
    SELECT r.* REPLACE (w.notice_seq AS line_no, w.collision_id AS collision_id)
    FROM crash_withdrawals w CROSS JOIN (SELECT * FROM main.crash_records LIMIT 1) r)
  SELECT * FROM ({COLLISION_ID_PARSE_SQL})
), notices AS (
  SELECT i.collision_id, w.delivered_at FROM ids i JOIN crash_withdrawals w ON i.line_no = w.notice_seq
), messages AS (SELECT update_seq, any_value(delivered_at) AS delivered_at FROM crash_updates GROUP BY update_seq)
SELECT m.* FROM ({CRASH_REVISION_UPSERT_SQL}) m LEFT JOIN messages u ON m.update_seq = u.update_seq
WHERE NOT EXISTS (SELECT 1 FROM notices n WHERE n.collision_id = m.collision_id
  AND (m.update_seq IS NULL OR n.delivered_at >= u.delivered_at))"""


def _vehicle_sql(n: int) -> str:
    kind = f"vehicle_type_code{n}" if n < 3 else f"vehicle_type_code_{n}"
    moved = f"{kind} AS vehicle_type_code1, contributing_factor_vehicle_{n} AS contributing_factor_vehicle_1"
    return f"""SELECT {n}::BIGINT AS vehicle_no, line_no, vehicle_type, factor_name FROM (
  WITH crash_records AS (SELECT * REPLACE ({moved}) FROM main.crash_records) SELECT * FROM ({TEXT_STANDARDIZE_SQL}))"""


# Type and factor of every vehicle of the clean crash lines.
CRASH_VEHICLE_FACT_SQL = f"""WITH vehicles AS ({" UNION ALL ".join(_vehicle_sql(n) for n in range(1, 6))}),
lines AS (SELECT line_no, collision_id, row_number() OVER (ORDER BY line_no) AS collision_key FROM ({CLEAN_COLLISIONS_SQL}))
SELECT collision_key, vehicle_no, collision_id, COALESCE(vehicle_type, 'UNKNOWN') AS vehicle_type,
  COALESCE(factor_name, 'UNKNOWN') AS factor_name
FROM lines JOIN vehicles USING (line_no) WHERE vehicle_type IS NOT NULL OR factor_name IS NOT NULL"""

# Each crash with the latest earlier one within two hours and a kilometre, by comparing all pairs.
SECONDARY_CRASH_LINKS_SQL = f"""WITH crashes AS (
  SELECT collision_id AS id, epoch(crash_ts)::BIGINT AS s, radians(latitude) AS lat, radians(longitude) AS lon
  FROM ({CRASH_DEDUP_LATEST_BY_ID_SQL}) WHERE crash_ts IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT b.id AS collision_id, a.id AS primary_collision_id, b.s - a.s AS seconds_between,
    2 * 6371000 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_m
  FROM crashes a JOIN crashes b ON a.s BETWEEN b.s - 7200 AND b.s - 1
)
SELECT * FROM pairs WHERE distance_m <= 1000
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY seconds_between, distance_m, primary_collision_id) = 1"""


# Crashes with the registered street that bore their street name on the crash date.
CRASH_REGISTER_STREETS_SQL = f"""WITH days AS (
  SELECT street_code, effective_on, {_upper(_stripped('street_name'))} AS name FROM street_register
  WHERE {_upper(_stripped('street_name'))} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY street_code, effective_on ORDER BY entry_no DESC) = 1
), versions AS (
  SELECT *, lead(effective_on) OVER (PARTITION BY street_code ORDER BY effective_on) AS ends,
    last_value(name) OVER (PARTITION BY street_code ORDER BY effective_on ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_name
  FROM days
), crashes AS (
  SELECT collision_id, on_street_name, CAST(crash_ts AS DATE) AS day FROM ({CRASH_DEDUP_LATEST_BY_ID_SQL})
  WHERE crash_ts IS NOT NULL AND on_street_name IS NOT NULL
)
SELECT collision_id, count(street_code) AS matches, CASE WHEN count(street_code) = 1 THEN min(street_code) END AS street_code,
  CASE WHEN count(street_code) = 1 THEN min(current_name) END AS current_name
FROM crashes LEFT JOIN versions ON name = on_street_name AND day >= effective_on AND (ends IS NULL OR day < ends) GROUP BY collision_id"""
