"""Tests that metrics are exact at numeric type limits and rounding boundaries."""

from decimal import Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from liftledger.functions.metrics import (
    exact_ratio,
    percentage,
    next_progression_weight,
    volume,
)
from liftledger.functions.text import key_text
from tests.support.compare import collect_tuples
from tests.support.serial import increase_weight


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in collect_tuples(
            spark.createDataFrame(rows, schema).select(expression)
        )
    ]


def test_volume_does_not_overflow(spark):
    max_int = 2**31 - 1
    rows = [(max_int, -max_int, Decimal("9999.99"))]
    assert evaluate(
        spark, volume("a", "b", "c"), "a int, b int, c decimal(6,2)", rows
    ) == [-max_int * max_int * rows[0][2]]


def test_next_progression_weight_matches_decimal_arithmetic(spark):
    weights = map(
        Decimal,
        [
            "-5",
            "0",
            "0.01",
            "0.10",
            "0.20",
            "82.50",
            "115",
            "9756.09",
            "9756.10",
            "9999.99",
        ],
    )
    percentages = map(Decimal, ["-300", "0", "0.01", "2.50", "7.50", "100", "999.99"])
    rows = list(product(weights, percentages))
    actual = evaluate(
        spark,
        next_progression_weight(F.col("w"), F.col("p")),
        "w decimal(6,2), p decimal(5,2)",
        rows,
    )
    assert actual == [increase_weight(*row) for row in rows]


def test_exact_ratio_rounds_correctly_just_below_half(spark):
    totals = map(
        Decimal,
        [
            "49999999.99",
            "50000000",
            "-50000000",
            "0.01",
            "99999999.99",
            "199999999.99",
            "1E+30",
        ],
    )
    rows = list(product(totals, [1, 2, 3, 10**10]))

    def compute_expected_ratio(total, count):
        hundredths = int(abs(Fraction(total)) * 100 / count + Fraction(1, 2))
        return (
            Decimal(hundredths).scaleb(-2).copy_sign(total)
            if hundredths < 10**10
            else None
        )

    ratio = exact_ratio(F.col("total"), F.col("n"), DecimalType(10, 2))
    assert evaluate(spark, ratio, "total decimal(38,2), n bigint", rows) == [
        compute_expected_ratio(*row) for row in rows
    ]


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    percentages = evaluate(
        spark,
        percentage(F.col("a"), F.col("b")),
        "a bigint, b bigint",
        [(1, 32), (3, 3), (0, 0)],
    )
    assert percentages == [Decimal("3.13"), Decimal("100.00"), None]


def test_key_text_ignores_only_case_and_trailing_spaces(spark):
    rows = [("ÁNA  ",), (" ana",), ("ana\t",), (None,)]
    assert evaluate(spark, key_text("text"), "text string", rows) == [
        "ána",
        " ana",
        "ana\t",
        None,
    ]
