"""Small invented inputs built by the tests themselves.

Every row here is made up for the tests; none is real collision data.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.schema import USED_COLUMNS

# Ten invented extract lines covering the cleaning rules: a padded street, an all-zero line,
# a missing id, a non-numeric id, a missing time, a decimal id with ties to round, an
# impossible date, a 0.5 count, a literal Unknown vehicle, a leading-zero ZIP and a repeated id.
GOLDEN_CSV = """collision_id,crash_date,crash_time,borough,zip_code,latitude,longitude,on_street_name,off_street_name,cross_street_name,number_of_persons_injured,number_of_persons_killed,number_of_pedestrians_injured,number_of_pedestrians_killed,number_of_cyclist_injured,number_of_cyclist_killed,number_of_motorist_injured,number_of_motorist_killed,contributing_factor_vehicle_1,vehicle_type_code1
101,2021-09-11,2:39,BROOKLYN,11208,40.6672,-73.8665, main st ,2 AVE,,2,0,0,0,0,0,2,0,Unsafe Speed,Sedan
102,2021-09-12,9:00,BRONX,10475,40.8,-73.8,ZERO RD,,,0,0,0,0,0,0,0,0,Glare,Bus
,2021-09-11,3:00,QUEENS,11101,,,,,,1,0,0,0,0,0,1,0,Glare,Bus
abc,2021-09-11,4:00,QUEENS,11101,,,,,,1,0,0,0,0,0,1,0,Glare,Bus
105,2021-09-11,,QUEENS,11101,,,,,,1,0,0,0,0,0,1,0,Glare,Bus
106.0,2021-03-14,2:30,staten island,10301,0,0,2 ave,MAIN ST,"5 ELM ST, REAR",2.5,1.5,x,,0,0,0,0,,N/A
107,2021-02-30,8:15,,,x,,,OAK LN,,1,0,1,0,0,0,0,0,unsafe speed,Bike
108,2021-09-11,2:39,QUEENS,11101,,,,,,0.5,0,0,0,0,0,0,0,Glare,Bus
109,2021-09-11,23:59, brooklyn ,11208,40.7,-73.9,PARK PL,,,1,-1,0,0,0,0,0,0,Unspecified,Unknown
101,2020-02-29,0:00,o'neil-park,00083,40.78,-73.96,MAIN ST,,,0,0,0,0,1,0,0,0,Unspecified,sedan
"""

EXTRACT_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), *[T.StructField(c, T.StringType()) for c in USED_COLUMNS]]
)


def csv_extract(spark: SparkSession, text: str = GOLDEN_CSV, partitions: int = 3) -> DataFrame:
    """An extract DataFrame from CSV text: line_no by position, empty cells as null."""
    rows = list(csv.DictReader(io.StringIO(text, newline="")))
    data = [(i + 1, *[(r.get(c) or None) for c in USED_COLUMNS]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, EXTRACT_SCHEMA).repartition(partitions)


def text_column(spark: SparkSession, values: list, name: str = "s") -> DataFrame:
    """A one-column text DataFrame with a line number."""
    schema = T.StructType([T.StructField("line_no", T.LongType()), T.StructField(name, T.StringType())])
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], schema)
