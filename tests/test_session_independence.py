"""Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

from starforge.plans import jobs as J
from starforge.plans import response_jobs as R
from starforge.plans import sql as S
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def test_ansi_off_and_other_zone(spark, data_root):
    d = f"{data_root}/odd"
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for job, sql in (
            (J.clean_collisions, S.CLEAN_COLLISIONS_SQL),
            (J.crash_timestamp_parts, S.CRASH_TIMESTAMP_PARTS_SQL),
            (R.response_rows_typed, S.RESPONSE_ROWS_TYPED_SQL),
        ):
            assert_same_rows(spark_rows(job(spark, d)), duckdb_rows(d, sql), job.__name__)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
