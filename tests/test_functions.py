"""Tests for column expressions against hand-computed expected values."""

import string
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallwise.functions import dates, geometry, text
from stallwise.functions.parsing import parse
from stallwise.functions.scores import classify_review
from stallwise.operators import conversion, features
from stallwise.operators.relational import create_small_table
from stallwise.schemas import MONEY, NUMBER, PURCHASED_AT, TIME
from tests.comparing import rows_of
from tests.made_up import INVALID_NUMBERS, INVALID_TIMESTAMPS


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(function, values, data_type="string"):
        df = create_small_table(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [result for (result,) in rows_of(df.select(function(F.col("value"))))]

    return evaluate_expression


def test_parse_accepts_only_valid_timestamps_in_expected_format(evaluate):
    valid = ["2020-02-29 23:59:59", "0001-01-01 00:00:00", "9999-12-31 00:00:00"]
    parsed = evaluate(
        lambda _: parse("value", TIME), [*valid, None, *INVALID_TIMESTAMPS]
    )
    assert parsed == [
        *map(datetime.fromisoformat, valid),
        *[None] * (len(INVALID_TIMESTAMPS) + 1),
    ]


def test_parse_accepts_only_plain_decimals(evaluate):
    parsed = evaluate(
        lambda _: parse("value", NUMBER), ["5", "-007.50", *INVALID_NUMBERS]
    )
    assert parsed == [5.0, -7.5, *[None] * len(INVALID_NUMBERS)]


def test_parse_money_rounds_half_away_from_zero(evaluate):
    amounts = ["1.005", "-1.005", "1.004" + "9" * 60, "999999999.999"]
    parsed = evaluate(lambda _: parse("value", MONEY), amounts)
    assert parsed == [*map(Decimal, ["1.01", "-1.01", "1.00", "1000000000.00"])]


def test_strict_parsing_reports_column_and_value_but_accepts_null(spark):
    df = create_small_table(spark, [(None, "12,5")], "bought string, price string")
    assert rows_of(conversion.parse_timestamps(df, ["bought"])) == [(None, "12,5")]
    assert rows_of(conversion.cast_numeric(df, {"price": MONEY}, strict=False)) == [
        (None, None)
    ]
    with pytest.raises(PySparkException, match="price: '12,5'"):
        conversion.cast_numeric(df, {"price": MONEY}).collect()
    with pytest.raises(ValueError, match="numeric"):
        conversion.cast_numeric(df, {"bought": TIME})


def test_review_classes(evaluate):
    scores = [5.0, 4.0, 3.0, 3.5, 1.0, None, float("nan")]
    classes = evaluate(classify_review, scores, "double")
    assert classes == ["Excelente!"] * 2 + ["Buena"] + ["Mala"] * 4


def test_daypart_upper_bound_is_inclusive(evaluate):
    dayparts = evaluate(dates.daypart, [0, 6, 7, 12, 13, 18, 19, 23, None], "int")
    assert dayparts == [
        *(label for label in dates.DAYPART_LABELS for _ in range(2)),
        None,
    ]


def test_daypart_accepts_custom_bounds_and_labels(evaluate):
    dayparts = evaluate(
        lambda hour: dates.daypart(hour, [11, 23], ["am", "pm"]), [11, 12], "int"
    )
    assert dayparts == ["am", "pm"]
    with pytest.raises(ValueError, match="one label"):
        dates.daypart(F.lit(1), [11, 23], ["am"])


def test_add_calendar_features(spark):
    orders = create_small_table(
        spark, [(datetime(2018, 1, 1, 6, 59),), (None,)], f"{PURCHASED_AT} {TIME}"
    )
    monday = (2018, 1, 1, 6, 0, "January", "Jan", "Monday", "Mon", "201801", "20180101")
    assert rows_of(features.calendar_features(orders).drop(PURCHASED_AT)) == [
        (*monday, 0, "Madrugrada"),
        (None,) * 13,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(evaluate, configure):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    gap_times = ["2017-10-15 00:30:00"]
    timestamp = parse("value", TIME)
    day_before = F.lit("2017-10-14 00:30:00").cast(TIME)
    assert evaluate(lambda _: F.hour(timestamp), gap_times) == [0]
    assert evaluate(
        lambda _: dates.seconds_between(day_before, timestamp), gap_times
    ) == [86_400]


def test_is_after_year_boundary_is_midnight(evaluate):
    timestamps = [datetime(2016, 12, 31, 23, 59, 59), datetime(2017, 1, 1), None]
    assert evaluate(
        lambda timestamp: dates.is_after_year(timestamp, 2016), timestamps, TIME
    ) == [False, True, None]


def test_strips_only_ascii_punctuation(evaluate):
    comments = ["Ótimo,produto! «já»", string.punctuation, None]
    assert evaluate(text.strip_punctuation, comments) == ["Ótimoproduto «já»", "", None]


def test_lower_words_matches_python_lower_and_split(evaluate):
    whitespace = [chr(code) for code in range(0x3100) if chr(code).isspace()]
    comments = [
        "x".join(whitespace),
        "a\u200bb \ufeffc",
        "İSTANBUL ΟΔΟΣ ẞ",
        "",
        "Bom " * 20_000,
    ]
    assert evaluate(text.lower_words, comments) == [
        comment.lower().split() for comment in comments
    ]


def test_lowercasing_is_locale_independent(spark, evaluate):
    locale_class = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert evaluate(text.lower_words, ["ÓTIMO"]) == [["ótimo"]]
    finally:
        locale_class.setDefault(original_locale)


def test_removes_stop_words_and_keeps_duplicate_tokens(evaluate):
    def tokenize(comment):
        return text.remove_stopwords(text.tokenize_comment(comment), ["o"])

    assert evaluate(tokenize, ["O produto  BOM, bom", "!!!"]) == [
        ["produto", "bom", "bom"],
        [],
    ]


def test_grid_index_rounds_down(evaluate):
    cells = evaluate(
        lambda degrees: geometry.grid_index(degrees, 0.5), [-0.1, 0.0, 0.5], "double"
    )
    assert cells == [-1, 0, 1]


def test_pixel_coordinates_are_finite_at_poles(evaluate):
    y_pixels = evaluate(
        lambda lat: geometry.pixel_y(lat, F.lit(0)), [90.0, 0.0, -500.0], "double"
    )
    x_pixels = evaluate(
        lambda lng: geometry.pixel_x(lng, F.lit(1)), [-180.0, 0.0, 90.0], "double"
    )
    assert (y_pixels, x_pixels) == ([0, 128, 255], [0, 256, 384])
