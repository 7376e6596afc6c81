"""Test column expressions against hand-computed values."""

from __future__ import annotations

import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from custody_ledger.functions import clock, fields, ids, text
from custody_ledger.schemas import Table
from tests.support import collect_dicts, create_df, settings, utc


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(
        spark, Table("values", {"value": data_type}), [(value,) for value in values]
    )
    return [
        row["result"]
        for row in collect_dicts(df.select(function("value").alias("result")))
    ]


def expect_null_for(*inputs):
    return dict.fromkeys((*inputs, "", None))


TEXT_CASES = {
    text.clean_text: {
        "\xa0\t a b \n": "a b",
        "\x1c\u2003a\xa0b\x85\u3000": "a\xa0b",
        "\u200ba": "\u200ba",
        None: None,
    },
    text.lines: {"A,\nA": ["A", "A"]},
    text.distinct_lines: {
        "B,\r\nA\tB\xa0C, D": ["B", "A", "C, D"],
        "a\nA": ["a", "A"],
        ", ,": [],
        None: None,
    },
    text.collapse_lines: {"A,\nB\nA": "A B", "": "", None: None},
    text.person_name: {
        "  doe,   josé ": "DOE, JOSÉ",
        **expect_null_for(" ", "Unknown,  unknown"),
    },
    fields.us_date: {
        "01/02/1990": date(1990, 1, 2),
        "1/2/1990": date(1990, 1, 2),
        "2/29/2024": date(2024, 2, 29),
        "1/1/0001": date(1, 1, 1),
        **expect_null_for(
            "02/30/1990",
            "1/2/90",
            "1/1/0000",
            "13/1/1990",
            "1990-01-02",
            "1/2/1990\n",
            "١/٢/١٩٩٠",
        ),
    },
    fields.height_inches: {
        "511": 71,
        "5110": 71,
        "59": 69,
        "599": 159,
        "000": 0,
        **expect_null_for("5", "5'11", "51x"),
    },
    fields.weight_pounds: {
        "095": 95,
        "-7": -7,
        "+2147483647": 2**31 - 1,
        **expect_null_for("180.5", "2147483648", "1e2"),
    },
    fields.bail_amount: {
        "1,250.50": Decimal("1250.50"),
        "5000": Decimal(5000),
        "0": Decimal(0),
        ",1,,2.": Decimal(12),
        "-.005": Decimal("-0.01"),
        "0" * 60 + "1.004" + "9" * 60: Decimal(1),
        **expect_null_for(
            "$5,000", "*NO BOND*", "nan", "1e3", ".", "1.2.3", "9" * 16 + ".995"
        ),
    },
    fields.bail_status: {
        "*NO BOND*": "*NO BOND*",
        **expect_null_for("*no bond*", "5000"),
    },
    ids.booking_day: {
        "2024-0309007": date(2024, 3, 9),
        "2024-0229123456789": date(2024, 2, 29),
        **expect_null_for(
            "2023-0229001",
            "2024-030901",
            "2024-03091234567890",
            "2024-0309007A",
            "2024-0309007\n",
            "2024-03",
        ),
    },
    ids.booking_serial: {
        "2024-0309007": 7,
        "2024-03091000": 1000,
        **expect_null_for("2024-0309007A"),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function, ansi):
    cases = TEXT_CASES[function]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_serials_are_zero_padded_but_never_truncated(spark):
    booking_ids = apply_column_function(
        spark,
        lambda serial: ids.booking_id(lit(date(2024, 3, 9)), serial),
        [7, 1000],
        "int",
    )
    assert booking_ids == ["2024-0309007", "2024-03091000"]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kathmandu"])
def test_local_time_uses_site_time_zone_regardless_of_session_time_zone(spark, zone):
    cases = {
        "2024-01-02 05:59:59.999999": (date(2024, 1, 1), 23),
        "2024-01-02 06:00": (date(2024, 1, 2), 0),
        "2024-07-02 04:59:59": (date(2024, 7, 1), 23),
        "2024-07-02 05:00": (date(2024, 7, 2), 0),
        "2023-11-05 06:30": (date(2023, 11, 5), 1),
        "2023-11-05 07:30": (date(2023, 11, 5), 1),
        "1970-01-01 05:59:59.5": (date(1969, 12, 31), 23),
    }
    timestamps = [utc(timestamp) for timestamp in cases]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        days, hours = (
            apply_column_function(spark, function, timestamps, "timestamp")
            for function in (clock.local_day, clock.local_hour)
        )
        midnights = apply_column_function(
            spark, clock.local_midnight, [date(2024, 3, 10), date(2024, 3, 11)], "date"
        )
    assert list(zip(days, hours)) == list(cases.values())
    assert midnights == [utc("2024-03-10 06:00"), utc("2024-03-11 05:00")]
