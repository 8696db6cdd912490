"""Column names of the raw collision extract and of the star schema."""

from __future__ import annotations

# The eight casualty counts, in the order the fact table lists them.
MEASURES = [
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
]

STREET_ROLES = ["on_street_name", "off_street_name", "cross_street_name"]

# The 29 text columns of one extract line, in extract order.
RAW_TEXT_COLUMNS = [
    "collision_id",
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "location",
    "on_street_name",
    "cross_street_name",
    "off_street_name",
    *MEASURES,
    "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2",
    "contributing_factor_vehicle_3",
    "contributing_factor_vehicle_4",
    "contributing_factor_vehicle_5",
    "vehicle_type_code1",
    "vehicle_type_code2",
    "vehicle_type_code_3",
    "vehicle_type_code_4",
    "vehicle_type_code_5",
]

# The 20 extract columns the star schema needs, in extract order.
USED_COLUMNS = [
    "collision_id",
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "on_street_name",
    "cross_street_name",
    "off_street_name",
    *MEASURES,
    "contributing_factor_vehicle_1",
    "vehicle_type_code1",
]

# Columns of a cleaned crash line.
CLEAN_COLUMNS = [
    "line_no",
    "collision_id",
    "crash_ts",
    "borough",
    "zip_code",
    "on_street_name",
    "off_street_name",
    "cross_street_name",
    *MEASURES,
    "latitude",
    "longitude",
    "vehicle_type",
    "factor_name",
]

FACT_COLUMNS = [
    "collision_key",
    "collision_id",
    "vehicle_type_key",
    "factor_key",
    "date_key",
    "time_key",
    "location_key",
    "on_street_key",
    "cross_street_key",
    "off_street_key",
    *MEASURES,
    "latitude",
    "longitude",
    "ingestion_date",
]

DIMENSION_TABLES = [
    "dim_date",
    "dim_time",
    "dim_location",
    "dim_street",
    "dim_vehicle_type",
    "dim_contributing_factor",
]

STAR_TABLES = [*DIMENSION_TABLES, "fact_collision"]

UNKNOWN = "UNKNOWN"
