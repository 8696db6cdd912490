"""Numbers with many digits, title case of special letters, and long chains of links."""

from __future__ import annotations

import unicodedata
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from starforge.functions.numbers import clean_count, parse_double, parse_whole_long
from starforge.functions.text import title_case
from starforge.operators.components import component_labels

NUMBERS = [
    "1e-30", "4000123.0000000000000000001", "4000123.0", "4.000123e6", "4000123.5", "0.50000000000000000001", "0.5", "1.5", "2.5",
    "-2.5", "-1", "+3", ".5", "7.", "0.4999999999999999999999", "1.9999999999999999999999999", "9223372036854775807", "9223372036854775808",
    "1e19", "1e99", "1e-99", "000000000000000000000000000012", "12e0", "0.05e1", "0.05e2", "1234567e-3",
]


def test_numbers_are_decided_on_all_their_digits(spark):
    rows = spark.createDataFrame([(t,) for t in NUMBERS], "t string")
    for row in rows.select("t", parse_whole_long("t").alias("whole"), clean_count("t").alias("count")).collect():
        exact = Decimal(row["t"])
        inside = -(2**63) <= exact < 2**63
        assert row["whole"] == (int(exact) if inside and exact == exact.to_integral_value() else None), row
        rounded = int(exact.quantize(Decimal(1), ROUND_HALF_EVEN)) if inside else 0
        assert row["count"] == rounded, row


def test_a_number_beyond_doubles_is_null(spark):
    assert spark.range(1).select(parse_double(F.lit("1e999")), parse_double(F.lit("1e9"))).first()[:] == (None, 1e9)


def test_title_case_of_a_dotted_capital(spark):
    found = spark.range(1).select(title_case(F.lit("İSTANBUL KING'S-WHARF"))).first()[0]
    assert unicodedata.normalize("NFC", found) == "İstanbul King'S-Wharf"


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(f"street {i:04}", f"street {i + 1:04}") for i in range(400)] + [("x", "x"), ("y", "z")], "a string, b string")
    found = {r["component"]: r["count"] for r in component_labels(chain).groupBy("component").count().collect()}
    assert found == {"street 0000": 401, "y": 2}


def test_numbers_with_exponents_are_exact(spark):
    import random
    from decimal import ROUND_HALF_EVEN, Context

    from pyspark.sql import functions as F

    from starforge.functions.numbers import clean_count, parse_whole_long

    chosen = random.Random(11)
    digits = lambda n: "".join(chosen.choice("0001579") for _ in range(n))
    texts = ["4000123.0000000000000000001e0", "5.0000000000000000001e-1", "4.000123e6", "1e-30", "0e99999999999", "1e99999999999", "1e-99999999999"]
    texts += [f"{chosen.choice(['', '-', '+'])}{digits(chosen.randint(1, 25))}.{digits(chosen.randint(0, 30))}e{chosen.randint(-30, 30)}" for _ in range(600)]
    texts += [f".{digits(chosen.randint(1, 30))}E+{chosen.randint(0, 40)}" for _ in range(100)]
    fits = lambda x: -(1 << 63) <= x < 1 << 63
    exact = Context(prec=200, Emax=10**12, Emin=-(10**12))

    def expected(text):
        value = exact.create_decimal(text)
        if value.adjusted() > 30 and value:
            return None, 0
        if value.adjusted() < -100 or not value:
            return (0, 0) if not value else (None, 0)
        rounded = int(value.to_integral_value(ROUND_HALF_EVEN, exact))
        return (int(value) if value == int(value) and fits(int(value)) else None), (rounded if fits(rounded) else 0)

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_whole_long(F.col("t")).alias("whole"), clean_count(F.col("t")).alias("count"))
    assert {r.t: (r.whole, r["count"]) for r in rows.collect()} == {t: expected(t) for t in texts}
