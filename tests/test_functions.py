"""Tests for column expressions against manually computed expected values."""

from datetime import date
from fractions import Fraction
from math import inf

import pytest
from pyspark.sql.functions import array, col, lit

from starsift.functions import dates, labels, missing, numbers, text
from starsift.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, schema
from tests.builders import at, make_df


def evaluate(spark, function, data_type, inputs):
    """Evaluate a column function on each input, given as one argument or a tuple of arguments."""
    rows = [args if isinstance(args, tuple) else (args,) for args in inputs]
    columns = [f"c{i}" for i in range(len(rows[0]))]
    df = make_df(
        spark,
        schema(**dict.fromkeys(columns, data_type)),
        [dict(zip(columns, row)) for row in rows],
    )
    return [row[0] for row in df.select(function(*map(col, columns))).collect()]


CASES = [
    (
        labels.label_sentiment,
        INT,
        {4: "Positive", 3: "Neutral", 2: "Negative", None: "Negative"},
    ),
    (
        labels.normalize_topic,
        TEXT,
        {
            "[Topic: Network, Package]": "Package",
            "[Topic: network]": "[Topic: network]",
            "": "",
        },
    ),
    (
        missing.decode_missing,
        TEXT,
        {"empty": None, "Empty": "Empty", "": "", None: None},
    ),
    (missing.encode_missing, INT, {None: "empty", 0: "0"}),
    (
        text.clean_translation,
        TEXT,
        {
            '[EN: too "many" ads]': "too many ads",
            "[EN: a  b　]\n": "a  b",
            "[EN: SCREEN: black]": "SCRE black",
            "E[N: x": "x",
            "EN]: x": "EN: x",
            None: None,
        },
    ),
    (
        text.is_valid_translation,
        TEXT,
        dict.fromkeys(["[EN: ok]", "[EN: ok]\n", "[EN: a\nb]"], True)
        | dict.fromkeys(
            ["[EN: ]", "[EN:ok]", "[EN: [b]]", "So [EN: ok]", "[EN: ok]\r\n"], False
        ),
    ),
    (
        text.words,
        TEXT,
        {
            " Iklan2x,  CAFÉ!": ["iklan", "x", "café"],
            "İyi": ["i̇yi"],
            "👍": [],
            None: None,
        },
    ),
    (text.text_key, TEXT, {"\tIklan  TERUS\n": "iklan terus"}),
    (
        dates.parse_time,
        TEXT,
        {"2024-02-29 23:59:59": at("2024-02-29 23:59:59")}
        | dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-01-01T00:00:00", "2024-01-01 24:00:00"]
        ),
    ),
    (
        dates.format_refresh_time,
        TIME,
        {
            at("2024-01-04 19:05:09.9"): "Friday, January 05 2024 at 02:05:09",
            at("2024-03-09 19:30:00"): "Sunday, March 10 2024 at 02:30:00",
        },
    ),
    (dates.hour_start, TIME, {at("2024-03-10 02:59:59.9"): at("2024-03-10 02:00")}),
    (numbers.format_count, LONG, {1234567: "1,234,567", 0: "0"}),
    (numbers.normalize_installs, TEXT, {"50.000.000+": "50,000,000+"}),
    (
        numbers.parse_installs,
        TEXT,
        {"5.000+": 5000, "+": None, "5 rb": None, "1" * 19: None},
    ),
    (
        numbers.growth_pct,
        DOUBLE,
        {(3, None): 0, (0, 0): 0, (2, 0): inf, (-2, 0): -inf, (0, 4): -100, (3, 2): 50},
    ),
]


@pytest.mark.parametrize(
    "function, kind, cases", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_functions_return_expected_values(spark, function, kind, cases):
    assert evaluate(spark, function, kind, cases) == list(cases.values())


@pytest.mark.parametrize(
    "period, start, bucket",
    [
        ("day", date(2024, 8, 1), date(2024, 8, 31)),
        ("week", date(2024, 6, 8), date(2024, 9, 1)),
        ("month", date(2024, 2, 29), date(2024, 8, 31)),
    ],
)
def test_default_start_and_bucket(spark, period, start, bucket):
    def get_start_and_bucket(date_col):
        return array(
            dates.default_start(date_col, lit(period)),
            dates.date_bucket(date_col, lit(period)),
        )

    assert evaluate(spark, get_start_and_bucket, DATE, [date(2024, 8, 31)]) == [
        [start, bucket]
    ]


def test_rounded_ratio_uses_exact_half_even_rounding(spark):
    ratios = [
        (numerator, denominator)
        for numerator in range(-60, 500)
        for denominator in (3, 8, 200, 400)
    ]
    expected = [float(round(Fraction(*ratio), 2)) for ratio in ratios]
    assert evaluate(spark, numbers.rounded_ratio, LONG, [*ratios, (1, 0)]) == [
        *expected,
        None,
    ]


def test_ratio_order_distinguishes_ratios_beyond_double_precision(spark):
    large = 10**15
    ascending_ratios = [
        (-7, 2),
        (-1, 3),
        (0, 5),
        (1, 3),
        (large - 1, large),
        (large, large + 1),
        (9, 2),
    ]
    sort_keys = evaluate(
        spark, numbers.ratio_order, LONG, [*ascending_ratios, (2, 6), (1, 0)]
    )
    assert all(
        previous < current for previous, current in zip(sort_keys[:6], sort_keys[1:7])
    )
    assert sort_keys[7:] == [sort_keys[3], None]
