"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

import datetime
import math

import pytest
from pyspark.sql.functions import col

from betaline.functions import clock, numeric, parsing
from tests.support import configured, make_df, moment


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(request):
    with configured({"spark.sql.ansi.enabled": request.param}):
        yield


def assert_maps(column_fn, input_type, expected):
    df = make_df(f"value {input_type}", [(value,) for value in expected])
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_parse_symbol_trims_and_uppercases():
    cases = {
        " spy\t\r\n": "SPY",
        "brk b": "BRK B",
        "\xa0x": "\xa0X",
        " \v": None,
        None: None,
    }
    assert_maps(parsing.parse_symbol, "string", cases)


def test_parse_date_uses_first_ten_characters():
    leap_day = datetime.date(2024, 2, 29)
    valid = [" 2024-02-29", "2024-02-29T23:00:00-05:00", "2024-02-29junk"]
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "29/02/2024",
        "0000-01-01",
        "NaT",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, leap_day) | dict.fromkeys(invalid)
    assert_maps(parsing.parse_date, "string", cases)


def test_parse_price_accepts_only_finite_decimals():
    valid = {" 12.5\n": 12.5, "+.5": 0.5, "-3.": -3.0, "2.2e+01": 22.0, "0": 0.0}
    invalid = [
        "n/a",
        "NaN",
        "inf",
        "1e999",
        "1,204.50",
        "12.5d",
        "0x1p3",
        "١٢",
        "1 2",
        ".",
        "",
    ]
    long_input = "9" * 100_000 + "x"
    assert_maps(
        parsing.parse_price, "string", valid | dict.fromkeys([*invalid, long_input])
    )


def test_parse_volume_rounds_half_away_from_zero_without_precision_loss():
    cases = {
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999": 2,
        "0.5": 1,
        "1e-400": 0,
        "7.983e+07": 79_830_000,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775807.5": None,
        "1e999999999999": None,
        "12L": None,
    }
    assert_maps(parsing.parse_volume, "string", cases)


def test_non_finite_values_become_null():
    df = make_df(
        "value double", [(math.nan,), (math.inf,), (-math.inf,), (None,), (-1e308,)]
    )
    assert [row[0] for row in df.select(numeric.finite("value")).collect()] == [
        *[None] * 4,
        -1e308,
    ]


def test_ratio_or_zero_handles_zero_denominator_and_propagates_nulls():
    df = make_df(
        "a double, b double", [(1.0, 0.0), (None, 0.0), (1.0, None), (6.0, 3.0)]
    )
    ratios_df = df.select(numeric.ratio_or_zero(col("a"), col("b")))
    assert [row[0] for row in ratios_df.collect()] == [0.0, None, None, 2.0]


def test_slope_and_correlation_are_null_for_constant_predictor():
    df = make_df("x double, y double", [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)])
    agg_exprs = (
        numeric.slope("y", "x"),
        numeric.slope("x", "y"),
        numeric.correlation("x", "y"),
    )
    assert tuple(df.select(*agg_exprs).first()) == (None, 0.0, None)


def test_time_slots_ignore_dst_and_support_pre_epoch_timestamps():
    def floor_to_slot(timestamp):
        return clock.slot_start(clock.slot_number(timestamp, 300), 300)

    dst_gap_time = datetime.datetime(2024, 3, 10, 2, 30)
    cases = {
        moment("14:34:59.999999"): moment("14:30"),
        moment("14:35"): moment("14:35"),
        dst_gap_time: dst_gap_time,
        datetime.datetime(1969, 12, 31, 23, 59, 59, 1): datetime.datetime(
            1969, 12, 31, 23, 55
        ),
    }
    assert_maps(floor_to_slot, "timestamp_ntz", cases)
