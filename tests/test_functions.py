"""Tests for column expressions. All names, phone numbers and malformed values are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate_column_function, session_settings, table
from tillhouse.functions import cells, cleansing, dates
from tillhouse.functions.measures import compute_sale_measures
from tillhouse.functions.packages import parse_package_attributes
from tillhouse.functions.text import fingerprint, title_case

EXAMPLES = {
    title_case: {
        "o'mel-élo 4LIFE": "O'Mel-Élo 4life",
        "  a  b\rc_d ": "  A  B\rC_D ",
        "": "",
        None: None,
    },
    cells.as_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                " 2024-01-01",
                "2024-01-01\n",
                "0000-01-01",
                "",
                None,
            ]
        ),
    },
    cells.as_us_date: {
        "05/02/1993": date(1993, 5, 2),
        **dict.fromkeys(["13/01/1993", "5/2/1993", "1993-05-02"]),
    },
    cells.as_time: {
        "23:59:59": "23:59:59",
        **dict.fromkeys(["24:00:00", "9:00:00", "time", "10:00:00\r", None]),
    },
    cells.as_integer: {
        "-007": -7,
        "999999999": 999999999,
        **dict.fromkeys(["1000000000", "10.0", "+1", " 1", "٣"]),
    },
    cells.as_number: {
        "-1.005": Decimal("-1.01"),
        "1.00" + "4" + "9" * 60: Decimal("1.00"),
        "999999.994": Decimal("999999.99"),
        **dict.fromkeys(["999999.995", "9" * 60, "1.", ".5", "1e3", "$1", "NaN", ""]),
    },
    cleansing.clean_city: {
        "nyc": "New York City",
        " s diego ": "San Diego",
        "chicago  cty": "Chicago City",
        "w park pk": "West Park Park",
        "kel-mir city county": "Kel Mir City",
        "key west": "Key",
        "NYC": "Nyc",
        "oak pk\r": "Oak Pk ",
    },
    cleansing.clean_street: {
        "elm str.": "ELM STREET",
        "astra way": "ASTREET",
        "str 5 strt": "STR 5 STREET",
        "Elm STR": "ELM STR",
    },
    cleansing.clean_zip: {"6061-0": "60610", "none": "", "606101": None, None: None},
    cleansing.clean_subcategory: {
        " beta-class ": "Beta",
        "beta class": "Beta ",
        "statins": "Statin",
        "STATINS": "Statins",
    },
    cleansing.strip_quotes: {'“"a "b" c”': 'a "b" c'},
    cleansing.clean_customer_phone: {
        "+1-555-000-1234x9": "5550001234",
        "001-555.000": "555000",
        "n/a": "",
    },
    cleansing.clean_employee_phone: {"+1 (555) 000-1234x9": "5550001234", "0011": ""},
    cleansing.clean_gender: {"MALE": "male", " male": None, "x": None},
    dates.time_of_day_id: {"00:00:00": 1, "23:59:59": 86400, "ab:cd:ef": 1, None: 1},
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert (
        evaluate_column_function(spark, function, EXAMPLES[function])
        == EXAMPLES[function]
    )


def test_split_name_splits_on_every_space(spark):
    expected = {
        "ada lind-ek jr": ["Ada", "Lind-Ek"],
        "ada": ["Ada", ""],
        "ada  lind": ["Ada", ""],
        None: [None, None],
    }
    assert (
        evaluate_column_function(
            spark, lambda name: F.array(*cleansing.split_name(name)), expected
        )
        == expected
    )


def test_parse_package_attributes(spark):
    expected = {
        "KELMIR 40MG TABLET 10 PCS": ("TABLET", "MG", 40, 10),
        "GEL 5 ML 10 PCS": ("GEL", "ML", 5, 10),
        "KELMIR 2.5MG CREAM 30 G": ("CREAM", "MG", 2, 1),
        "KELMIR 5 GEL": ("GEL", "n.a.", -1, 1),
        "KELMIR 100000 MG 1234567890": ("n.a.", "MG", -1, 1),
        "": ("n.a.", "n.a.", -1, 1),
    }
    parsed = evaluate_column_function(
        spark, lambda name: F.struct(*parse_package_attributes(name).values()), expected
    )
    assert {name: tuple(attributes) for name, attributes in parsed.items()} == expected


def test_event_time_ignores_session_time_zone(spark):
    df = table(
        spark,
        "day string; time string",
        [("2024-03-10", "02:30:00"), ("2024-03-10", "time"), ("soon", "02:30:00")],
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timestamps = [
            row[0] for row in df.select(cells.event_time("day", "time")).collect()
        ]
    assert timestamps == [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10), None]


def test_date_keys(spark):
    dates_df = table(spark, "day date", [("2024-02-29",), ("0987-01-02",)])
    keys = dates_df.select(dates.year_month("day"), dates.day_id("day")).collect()
    assert [tuple(row) for row in keys] == [("2024_02", 20240229), ("0987_01", 9870102)]


def test_fingerprint_avoids_concatenation_collisions(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a,", "b"),
        ("a", ",b"),
        ("null", "a"),
        (None, None),
    ]
    hashes_df = table(spark, "x string; y string", rows * 2).select(
        fingerprint(["x", "y"])
    )
    assert hashes_df.distinct().count() == len(rows)


def divide_and_round_to_cents(dividend, divisor=1):
    if dividend is None or divisor == 0:
        return None
    quotient = Fraction(dividend) / divisor
    return (
        Decimal(int(abs(quotient) * 100 + Fraction(1, 2)) * (1 if quotient > 0 else -1))
        / 100
    )


def test_sale_measures_match_exact_arithmetic(spark):
    rng = random.Random(1)
    amounts = [
        None,
        Decimal("0.05"),
        Decimal("-0.01"),
        Decimal("999999.99"),
        *(Decimal(rng.randrange(10**5)) / 100 for _ in range(20)),
    ]
    sales = [
        (
            rng.choice(amounts),
            rng.choice([0, -2, 1, 2, 3, 8, 2**31 - 1]),
            rng.choice(amounts),
            rng.choice([None, -1, 0, 15, 20, 99, 100, 101]),
        )
        for _ in range(2000)
    ]
    sales_df = table(spark, "c decimal(8,2); q int; s decimal(8,2); d int", sales)
    actual = sales_df.select(
        *compute_sale_measures(*map(F.col, "cqsd")).values()
    ).collect()
    for (cost, quantity, amount, discount), measures in zip(sales, actual, strict=True):
        paid_fraction = 1 - Fraction(discount if discount in range(101) else 0, 100)
        regular_amount = divide_and_round_to_cents(amount, paid_fraction)
        total_cost = None if cost is None else cost * quantity
        assert tuple(measures) == (
            cost,
            divide_and_round_to_cents(amount, quantity * paid_fraction),
            divide_and_round_to_cents(amount, quantity),
            quantity,
            total_cost,
            None if regular_amount is None else regular_amount - amount,
            amount,
            None if None in (amount, cost) else amount - total_cost,
        )
