"""Money arithmetic: guarded ratios round once, half away from zero, and the
strict money cast rounds text the same way."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastlab.functions import money, ratio
from roastlab.schemas import MONEY, RATE, RATIO_2

numerators = st.integers(min_value=-10**7, max_value=10**7)
denominators = st.integers(min_value=-10**9, max_value=10**9).filter(lambda d: d <= 0 or d >= 100)


def expected(num: Decimal, den: Decimal, places: str) -> Decimal:
    if den <= 0:
        return Decimal(0).quantize(Decimal(places))
    return (num / den).quantize(Decimal(places), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(numerators, denominators), min_size=1, max_size=200))
def test_ratio_matches_decimal_rounding(spark, pairs):
    from decimal import getcontext
    getcontext().prec = 60
    rows = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs]
    # Exact ties at the fourth and second place, positive and negative.
    rows += [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")),
             (Decimal("0.05"), Decimal("2.00")), (Decimal("-0.05"), Decimal("2.00")),
             (Decimal("3.00"), Decimal("0.00")), (Decimal("3.00"), Decimal("-1.00"))]
    schema = T.StructType([T.StructField("n", MONEY), T.StructField("d", MONEY)])
    df = spark.createDataFrame(rows, schema).select(
        "n", "d",
        ratio("n", "d", RATE).alias("r4"),
        ratio("n", "d", RATIO_2).alias("r2"),
        ratio("n", "d", MONEY).alias("m2"),
    )
    for r in df.collect():
        assert r.r4 == expected(r.n, r.d, "0.0001"), r
        assert r.r2 == expected(r.n, r.d, "0.01"), r
        assert r.m2 == expected(r.n, r.d, "0.01"), r


def test_ratio_overflow_raises(spark):
    df = spark.createDataFrame([(Decimal("10000.00"), Decimal("0.01"))], "n decimal(14,2), d decimal(14,2)")
    try:
        df.select(ratio("n", "d", RATE)).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_money_cast_rounds_half_away_from_zero(spark):
    values = ["1.005", "-1.005", "12", "12.5", "0.004", "-0.005", "999999999999.994"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", money("v").alias("m"))
    got = {r.v: r.m for r in df.collect()}
    for v in values:
        assert got[v] == Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_money_cast_rejects_overflow(spark):
    df = spark.createDataFrame([("999999999999.995",)], "v string").select(money(F.col("v")).alias("m"))
    try:
        df.collect()
        raised = False
    except Exception:
        raised = True
    assert raised
