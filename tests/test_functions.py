import math
from datetime import date, datetime

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlens.functions import dates, html, numbers
from rosterlens.sources.tables import create_literal_df
from tests.support.tables import at

FEW_EXAMPLES = settings(max_examples=10, deadline=None)


def evaluate(spark, column_fn, data_type, *columns):
    """Apply a column function to input columns given as lists of ``data_type`` values and collect the results."""
    schema = ", ".join(f"c{index} {data_type}" for index in range(len(columns)))
    df = create_literal_df(spark, zip(*columns), schema)
    return [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()]


def test_parse_us_date(spark):
    valid = {
        "1/5/2024": at("2024-01-05"),
        "01/05/2024": at("2024-01-05"),
        "9/7/2025": at("2025-09-07"),
    }
    invalid = [
        "2/30/2024",
        "1/5/24",
        "2024-01-05",
        "1/5/2024 x",
        "1/5/2024\n",
        "1/5/0000",
        "",
        None,
    ]
    assert evaluate(spark, dates.parse_us_date, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@FEW_EXAMPLES
@given(st.lists(st.datetimes(datetime(1, 1, 2)), min_size=20))
@example([at("2025-09-07T00:30:00"), at("2025-01-01T00:00:00.5")])
def test_iso_timestamp_round_trip(spark, timestamps):
    iso_strings = evaluate(
        spark, dates.format_iso_timestamp, "timestamp_ntz", timestamps
    )
    assert iso_strings == [timestamp.isoformat() for timestamp in timestamps]
    assert evaluate(spark, dates.parse_iso_date, "string", iso_strings) == timestamps


def test_span_duration_ignores_dst_and_truncates_toward_zero(spark):
    starts = [at("2025-09-06"), at("2025-01-01T00:00:00.0019")]
    ends = [at("2025-09-08"), at("2025-01-01")]
    assert evaluate(spark, dates.span_duration, "timestamp_ntz", starts, ends) == [
        2 * 86_400_000,
        -1,
    ]


def test_format_long_date(spark):
    for padded, expected in {True: "July 01, 2025", False: "July 1, 2025"}.items():
        assert evaluate(
            spark,
            lambda col: dates.format_long_date(col, padded),
            "date",
            [date(2025, 7, 1)],
        ) == [expected]


def test_parse_number(spark):
    valid = {"1.5": 1.5, "1e2": 100.0, " +.5 ": 0.5}
    invalid = ["TBD", "1,5", "1d", "NaN", "1e999", "", None]
    assert evaluate(spark, numbers.parse_number, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_percentages_round_half_to_even_or_half_up(spark):
    counts, totals = zip(
        *[(count, total) for total in range(1, 81) for count in range(100)]
    )
    rates = [count / total * 100 for count, total in zip(counts, totals)]
    assert evaluate(spark, numbers.percent_static, "long", counts, totals) == [
        f"{round(rate)}%" for rate in rates
    ]
    half_up = [f"{math.floor(rate + 0.5)}%" for rate in rates]
    assert (
        evaluate(spark, numbers.percent_interactive, "long", counts, totals) == half_up
    )


def test_percentages_with_zero_denominator(spark):
    assert evaluate(spark, numbers.percent_static, "long", [1, 0], [0, 0]) == [
        "inf%",
        "nan%",
    ]
    assert evaluate(spark, numbers.percent_interactive, "long", [1, 0], [0, 0]) == [
        "0%",
        "0%",
    ]


def test_plain_decimal_uses_shortest_round_trip_representation(spark):
    rng = np.random.default_rng(1)
    samples = rng.choice([-1, 1], 3000) * 10 ** rng.uniform(-12, 12, 3000)
    values = [
        0.0,
        -105.0,
        1e-5,
        -0.00025,
        1e7,
        12345678.5,
        2e23,
        5e-324,
        *samples.tolist(),
    ]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate(spark, numbers.plain_decimal, "double", values) == expected


def test_html_escape_produces_single_line(spark):
    texts = ['<a b="c">&\r\n\x01', None]
    assert evaluate(spark, html.escape, "string", texts) == [
        "&lt;a b=&quot;c&quot;&gt;&amp; &#10; ",
        "",
    ]
