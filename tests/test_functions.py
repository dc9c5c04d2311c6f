"""Test edge cases in parsing and timestamp arithmetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cardvigil.functions import parsing, text, times
from tests.support import at, frame

# Raw feed values and their expected results for each parser. The malformed values are synthetic.
PARSING_CASES = {
    parsing.parse_amount: {
        "1250,40": Decimal("1250.40"),
        "7": Decimal("7.00"),
        "0.005": Decimal("0.01"),
        "-0,005": Decimal("-0.01"),
        "0" * 50 + "1," + "9" * 50: Decimal("2.00"),
        "99999999,994": Decimal("99999999.99"),
        **dict.fromkeys(["99999999,995", "1 204,70", "3,410,25"]),
        **dict.fromkeys(["+1", ",5", "1e3", "1\n", "", None]),
    },
    parsing.parse_time: {
        "2024-03-31 02:30:00": at("31 02:30"),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-03-01 24:00:00", "2024-03-01 10:00:60"]
        ),
        **dict.fromkeys(
            ["0000-01-01 00:00:00", "2024-3-1 10:00:00", "2024-03-01T10:00:00"]
        ),
    },
    parsing.parse_any_time: {
        **dict.fromkeys(["2024-03-02", "02.03.2024"], at("2")),
        **dict.fromkeys(["2024-03-02 10:00:00", "02.03.2024 10:00:00"], at("2 10:00")),
        "02.03.2024 10:00": None,
    },
    parsing.parse_serial_date: {
        **dict.fromkeys(["45352", "45352.75", "4.5352E4"], date(2024, 3, 1)),
        "0": date(1899, 12, 30),
        **dict.fromkeys(["1e30", "-1e30", "NaN", "x"]),
    },
    parsing.parse_file_date: {
        "terminals_01042024_b00017.xlsx": date(2024, 4, 1),
        **dict.fromkeys(
            ["t_30022024", "t_1042024", "t_010420245", "t2_01042024", "t.txt"]
        ),
    },
    text.strip_padding: {" a b  ": " a b", "a\t": "a\t", "   ": None, "": None},
}


@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parses_raw_values(spark, read):
    raw_df = frame(spark, [(value,) for value in PARSING_CASES[read]], "value string")
    assert (
        dict(raw_df.select("value", read(col("value"))).collect())
        == PARSING_CASES[read]
    )


def test_full_name_preserves_separators_for_null_parts(spark):
    names = [("Doe", "Sam", None), (None, None, None)]
    df = frame(spark, names, "last_name string, first_name string, patronymic string")
    assert [row[0] for row in df.select(text.full_name()).collect()] == [
        "Doe Sam ",
        "  ",
    ]


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    before_gap = times.moment(at("31 01:30"))
    in_gap = times.moment(at("31 02:30:59"))
    result_df = spark.range(1).select(
        times.seconds_between(before_gap, in_gap),
        times.plus_seconds(before_gap, 3600),
        times.floor_time(in_gap, 1200),
        times.format_time(in_gap),
    )
    assert tuple(result_df.first()) == (
        3659,
        at("31 02:30"),
        at("31 02:20"),
        "2024-03-31 02:30:59",
    )
