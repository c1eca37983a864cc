import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, settings
from wardhouse.functions import clinical, parsing, text, utc
from wardhouse.operators.frames import create_literal_df


def evaluate(spark, function, values, dtype="string"):
    df = create_literal_df(spark, enumerate(values), f"place int, value {dtype}")
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", function(F.col("value")).alias("result"))
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parser", "good", "junk"),
    [
        (
            parsing.parse_long,
            {"7": 7, "+007": 7, "-9223372036854775808": -(2**63)},
            ["", " 7", "7\n", "7.0", "1e3", "9223372036854775808", "٧"],
        ),
        (
            parsing.parse_double,
            {"12.5": 12.5, "-.5": -0.5, "3.": 3.0, "+1E-2": 0.01},
            ["", "tbd", "$5", "1,200.00", "1d", "0x1p3", ".", "nan"],
        ),
        (
            parsing.parse_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "0001-01-01": date(1, 1, 1),
                "1582-10-10": date(1582, 10, 10),
            },
            [
                "2023-02-29",
                "2024-1-5",
                "2024",
                "0000-01-01",
                "2024-01-05 ",
                "2024-01-05\n",
                "2024-01-05 00:00:00",
            ],
        ),
        (
            parsing.parse_timestamp,
            {
                "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
                "1900-01-01 00:00:00": datetime(1900, 1, 1),
            },
            [
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 23:59:60",
                "2025-03-09 2:30:00",
            ],
        ),
    ],
)
def test_parsers_accept_only_strict_formats(spark, ansi, parser, good, junk):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parser, [*good, *junk, None]) == [
            *good.values(),
            *[None] * (len(junk) + 1),
        ]


def test_parse_double_accepts_nan(spark):
    assert math.isnan(evaluate(spark, parsing.parse_double, ["NaN"])[0])


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 1, 0, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert evaluate(spark, utc.date_of, timestamps, "timestamp") == [
        date(2025, 3, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, utc.month_of, timestamps, "timestamp") == [
        date(2025, 3, 1),
        date(1969, 12, 1),
    ]
    assert evaluate(spark, utc.hour_of, timestamps, "timestamp") == [
        datetime(2025, 3, 1),
        datetime(1969, 12, 31, 23),
    ]


def test_age_counts_completed_years(spark):
    birth_dates = [
        date(2000, 2, 28),
        date(2000, 2, 29),
        date(2025, 2, 28),
        date(2025, 3, 1),
        None,
    ]
    ages = evaluate(
        spark,
        lambda birth_date: clinical.age_on(F.lit(date(2025, 2, 28)), birth_date),
        birth_dates,
        "date",
    )
    assert ages == [25, 24, 0, None, None]


def test_cost_sums_ignore_non_finite_values(spark):
    costs = [
        (1.5, "A"),
        (-0.5, "A"),
        (math.nan, "A"),
        (math.inf, "A"),
        (-math.inf, "B"),
        (None, "B"),
        (4.0, None),
    ]
    df = create_literal_df(spark, costs, "cost double, status string")
    assert tuple(
        df.agg(
            clinical.sum_finite_costs(),
            clinical.sum_finite_costs("A"),
            clinical.sum_finite_costs("B"),
        ).first()
    ) == (5, 1, None)


def test_normalizes_phone_numbers_and_emails(spark):
    # The contact details are synthetic.
    phones = ["+1 (555) 010-2030 x77", "555.010.2030", "555-0102 X3040", "unknown"]
    assert evaluate(spark, text.normal_phone, phones) == [
        "5550102030",
        "5550102030",
        None,
        None,
    ]
    assert evaluate(spark, text.normal_email, [" ÄB@Example.org ", "n/a", ""]) == [
        "Äb@example.org",
        None,
        None,
    ]
