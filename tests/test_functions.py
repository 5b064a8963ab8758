"""Test column expressions against expected values computed in Python."""

import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from marketmart.functions.csv_fields import (
    EXPORT_FORMATS,
    UPLOAD_FORMATS,
    parse_typed_value,
)
from marketmart.functions.dates import elapsed_seconds
from marketmart.functions.geo import EARTH_RADIUS_KM, great_circle_km
from marketmart.functions.numbers import ratio, true_rate
from marketmart.functions.text import normalize_text, words
from tests.support import collect_as_strings, collect_rows


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def round_half_away_from_zero(quotient: Fraction, places: int) -> Decimal:
    magnitude = math.floor(abs(quotient) * 10**places + Fraction(1, 2))
    return Decimal(magnitude if quotient >= 0 else -magnitude).scaleb(-places)


@pytest.mark.parametrize("places", [2, 4])
def test_ratio_avoids_double_rounding(spark, places):
    rng = random.Random(1)
    cents = [
        (rng.randint(-500, 500), rng.choice([-40, 3, 8, 11, 40, 160]))
        for _ in range(500)
    ]
    # These quotients are within 1e-22 of a tie; intermediate rounding would make them exact ties.
    cents += [
        (10**17, 2 * 10**21 + 1),
        (10**17, 2 * 10**21 - 1),
        (-(10**17), 2 * 10**21 + 1),
    ]
    amounts = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in cents]
    pairs_df = spark.createDataFrame(amounts, "a decimal(22,2), b decimal(22,2)")
    quotients = [
        row[0] for row in pairs_df.select(ratio(col("a"), col("b"), places)).collect()
    ]
    assert quotients == [
        round_half_away_from_zero(Fraction(a, b), places) for a, b in cents
    ]


def test_ratio_beyond_64_bits_does_not_overflow(spark):
    quotient = ratio(lit(Decimal(10**12)), lit(Decimal("0.01")), 4)
    assert evaluate_expression(spark, quotient) == 10**14


def test_ratio_with_zero_denominator_is_null(spark):
    assert evaluate_expression(spark, ratio(lit(1), lit(0), 2)) is None


def test_true_rate_ignores_nulls(spark):
    flags_df = spark.createDataFrame(
        [(True,)] * 5 + [(False,)] * 6 + [(None,)], "flag boolean"
    )
    assert collect_as_strings(flags_df.agg(true_rate("flag"))) == ["0.4545"]


def test_elapsed_seconds_ignores_daylight_saving(spark):
    start = datetime(2023, 3, 12, 1, 30)
    ends = [
        datetime(2023, 3, 12, 3, 30, 0, 999_999),
        start,
        datetime(2023, 3, 12),
        None,
    ]
    intervals_df = spark.createDataFrame(
        [(start, end) for end in ends], "a timestamp_ntz, b timestamp_ntz"
    )
    assert collect_rows(intervals_df.select(elapsed_seconds("a", "b"))) == [
        (7200,),
        (0,),
        (None,),
        (None,),
    ]


def test_antipodal_distance_is_half_earth_circumference(spark):
    distance = great_circle_km(lit(12.3), lit(-170.0), lit(-12.3), lit(10.0))
    assert evaluate_expression(spark, distance) == pytest.approx(
        math.pi * EARTH_RADIUS_KM
    )


def test_tokenization_normalizes_case_and_unicode_but_preserves_accents(spark):
    texts_df = spark.createDataFrame(
        [("O\u0301TIMO,ótimo;otimo é 1a2",), (None,)], "text string"
    )
    tokens_df = texts_df.select(normalize_text("text").alias("text")).select(
        words("text", 3)
    )
    assert collect_rows(tokens_df) == [(["ótimo", "ótimo", "otimo"],), (None,)]


@pytest.mark.parametrize(
    ("text", "kind", "expected"),
    [
        ("+007", "int", 7),
        ("-2147483648", "int", -(2**31)),
        ("2147483648", "int", None),
        (" 1", "int", None),
        ("1\n", "int", None),
        ("1.0", "int", None),
        ("", "int", None),
        ("-1.005", "decimal(10,2)", Decimal("-1.01")),
        ("0.00" + "4" + "9" * 60, "decimal(10,2)", Decimal("0.00")),
        ("0" * 60 + "5", "decimal(10,2)", Decimal("5.00")),
        ("99999999.994", "decimal(10,2)", Decimal("99999999.99")),
        ("99999999.995", "decimal(10,2)", None),
        ("12,50", "decimal(10,2)", None),
        ("1e2", "decimal(10,2)", None),
        ("-1.5E-3", "double", -0.0015),
        ("1e999", "double", None),
        ("1d", "double", None),
        ("NaN", "double", None),
        ("2024-02-29 23:59:59", "timestamp_ntz", datetime(2024, 2, 29, 23, 59, 59)),
        ("2023-03-12 02:30:00", "timestamp_ntz", datetime(2023, 3, 12, 2, 30)),
        ("2023-02-29 00:00:00", "timestamp_ntz", None),
        ("2024-01-01 00:00:00.5", "timestamp_ntz", None),
        ("2024-01-01", "timestamp_ntz", None),
    ],
)
def test_parses_upload_values(spark, text, kind, expected):
    assert (
        evaluate_expression(spark, parse_typed_value(lit(text), kind, UPLOAD_FORMATS))
        == expected
    )


def test_export_formats_accept_fractional_seconds_and_infinity(spark):
    timestamp = parse_typed_value(
        lit("2024-01-01 00:00:00.5"), "timestamp_ntz", EXPORT_FORMATS
    )
    assert evaluate_expression(spark, timestamp) == datetime(
        2024, 1, 1, 0, 0, 0, 500_000
    )
    assert (
        evaluate_expression(
            spark, parse_typed_value(lit("-Infinity"), "double", EXPORT_FORMATS)
        )
        == -math.inf
    )
