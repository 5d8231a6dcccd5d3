"""Rates and means round half away from zero exactly, checked against rational arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cardwatch.functions.columns import exact_mean, rate_pct


def _half_up(x: Fraction, places: int) -> Decimal:
    sign = -1 if x < 0 else 1
    scaled = abs(x) * 10**places
    q = (scaled.numerator * 2 + scaled.denominator) // (scaled.denominator * 2)
    return (Decimal(sign * q) / Decimal(10**places)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_rate_matches_rational_rounding(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(-50, 10**7), rnd.randrange(1, 10**8)) for _ in range(300)]
    pairs += [(1, 20), (99999, 2000000), (99998, 2000000), (1, 3), (2, 3), (-1, 8), (0, 7)]
    df = spark.createDataFrame(pairs, "s long, n long").select("s", "n", rate_pct(F.col("s"), F.col("n")).alias("r"))
    for row in df.collect():
        assert row["r"] == _half_up(Fraction(100 * row["s"], row["n"]), 4), (row["s"], row["n"])


def test_mean_matches_rational_rounding(spark):
    rnd = random.Random(9)
    pairs = [(Decimal(rnd.randrange(-10**6, 10**9)) / 100, rnd.randrange(1, 10**5)) for _ in range(300)]
    pairs += [(Decimal("0.07"), 2), (Decimal("0.05"), 2), (Decimal("-0.07"), 2)]
    df = spark.createDataFrame(pairs, "t decimal(38,2), n long").select("t", "n", exact_mean(F.col("t"), F.col("n")).alias("m"))
    for row in df.collect():
        assert row["m"] == _half_up(Fraction(row["t"]) / row["n"], 2), (row["t"], row["n"])


def test_rate_and_mean_are_null_without_a_denominator(spark):
    df = spark.createDataFrame([(3, 0)], "s long, n long")
    row = df.select(rate_pct(F.col("s"), F.col("n")).alias("r"), exact_mean(F.col("s").cast("decimal(38,2)"), F.col("n")).alias("m")).first()
    assert row["r"] is None and row["m"] is None
