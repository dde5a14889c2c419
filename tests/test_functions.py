import math
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillscope.functions import bands, clock, parsing
from tillscope.functions.arithmetic import round_total
from tillscope.functions.masking import fingerprint, mask


def evaluate(spark, column_fn, values, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_cases(spark, column_fn, cases, dtype="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, dtype))) == cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def test_parse_number(spark, either_ansi_mode):
    valid = {
        "12.50": 12.5,
        " -3 ": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1.25e1": 12.5,
        "1E-2": 0.01,
    }
    invalid = [None, "", " ", "n/a", "12,50", "1 2", "e1", "１"]
    invalid_but_castable = ["NaN", "Infinity", "1e999", "1d", "0x1p3", "\t1", "1\n"]
    assert_cases(
        spark,
        parsing.parse_number,
        valid | dict.fromkeys(invalid + invalid_but_castable),
    )


def test_parse_integer(spark, either_ansi_mode):
    valid = {
        "2.7": 2,
        "-0.5": 0,
        "+4": 4,
        "007": 7,
        "3.": 3,
        "2147483647": 2**31 - 1,
        "-2147483648.9": -(2**31),
    }
    invalid = [None, "", "1e2", " 1", "1 ", ".5", "two", "2147483648", "1.2.3", "1\n"]
    assert_cases(spark, parsing.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_day(spark, either_ansi_mode):
    valid = dict.fromkeys(
        ["2019-12-1", "2019-12-01", "2019-12-01 junk", "2019-12-01T23:59:59-08:00"],
        date(2019, 12, 1),
    )
    invalid = [
        None,
        "",
        "2019",
        "2019-12",
        "2019-11-31",
        "0000-01-01",
        " 2019-12-01",
        "2019-12-011",
        "01/12/2019",
    ]
    assert_cases(spark, parsing.parse_day, valid | dict.fromkeys(invalid))


def test_parse_time_ignores_time_zone(spark, either_ansi_mode):
    variants = [
        "2024-03-10 02:30:00",
        "2024-3-10T02:30:00Z",
        "2024-03-10 02:30:00.999+08:00",
    ]
    valid = dict.fromkeys(variants, datetime(2024, 3, 10, 2, 30)) | {
        "2024-03-10": datetime(2024, 3, 10)
    }
    invalid = [
        None,
        "2024-03-10 ",
        "2024-03-10 2:30:00",
        "2024-03-10 02:30",
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
    ]
    assert_cases(spark, parsing.parse_time, valid | dict.fromkeys(invalid))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eE ", max_size=6), min_size=150, max_size=200))
def test_numeric_parsers_match_python_reference(spark, texts):
    def parse_number_reference(text):
        is_number = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text
        ) and math.isfinite(float(text))
        return float(text) if is_number else None

    def parse_integer_reference(text):
        return int(Decimal(text)) if re.fullmatch(r"[+-]?\d+(\.\d*)?", text) else None

    actual = evaluate(
        spark,
        lambda text: struct(parsing.parse_number(text), parsing.parse_integer(text)),
        texts,
    )
    assert actual == [
        (parse_number_reference(text), parse_integer_reference(text)) for text in texts
    ]


def test_written_hour(spark):
    assert_cases(
        spark,
        parsing.written_hour,
        {"2019-11-12 09:30:00 UTC": 9, "2019-11-12T23:00:00Z": 23, "2019-11-12": None},
    )


def test_epoch_seconds_conversion_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    epoch_seconds = {
        ts: int((ts - datetime(1970, 1, 1)).total_seconds()) for ts in timestamps
    }
    assert_cases(spark, clock.to_seconds, epoch_seconds, "timestamp_ntz")
    assert_cases(
        spark,
        clock.from_seconds,
        {seconds: ts for ts, seconds in epoch_seconds.items()},
        "bigint",
    )


def test_time_slots_and_week_starts_before_epoch(spark):
    assert_cases(
        spark,
        lambda seconds: clock.time_slot_index(seconds, 60),
        {-61: -2, -1: -1, 0: 0, 59: 0, 60: 1},
        "bigint",
    )
    assert_cases(
        spark,
        clock.week_start,
        {date(1970, 1, 1): date(1969, 12, 29), date(2019, 11, 11): date(2019, 11, 11)},
        "date",
    )


def test_upper_bounds_are_inclusive_and_null_maps_to_last_band(spark):
    cases = {
        -5.0: "0-100",
        100.0: "0-100",
        100.01: "101-500",
        500.0: "101-500",
        500.01: "rest",
        None: "rest",
    }
    assert_cases(
        spark,
        lambda value: bands.band_by_upper_edge(
            value, bands.label_edges([100, 500]), "rest"
        ),
        cases,
        "double",
    )


def test_inclusive_range_can_wrap_around(spark):
    cases = {
        23: "night",
        24: "night",
        -1: "night",
        5: "night",
        6: "morning",
        10: "morning",
        11: None,
        None: None,
    }
    assert_cases(
        spark,
        lambda hour: bands.band_by_inclusive_range(
            hour, {"night": (23, 5), "morning": (6, 10)}
        ),
        cases,
        "int",
    )


def test_thresholds_are_exclusive_and_order_independent(spark):
    tiers = {"silver": 1, "gold": 300}
    assert_cases(
        spark,
        lambda v: bands.tier_by_threshold(v, tiers),
        {300.01: "gold", 300.0: "silver", 1.0: None, None: None},
        "double",
    )
    assert_cases(
        spark,
        lambda v: bands.count_thresholds_exceeded(v, tiers.values()),
        {300.01: 2, 300.0: 1, 1.0: 0, None: 0},
        "double",
    )


def test_round_total_ignores_floating_point_error_at_half_cent(spark):
    assert_cases(
        spark,
        round_total,
        {
            1.0049999999999997: 1.01,
            1.0050000000000001: 1.01,
            -1.005: -1.01,
            1.00499: 1.0,
        },
        "double",
    )


def test_mask(spark):
    assert_cases(spark, mask, {"a": "0cc175b9", "b": "92eb5ffe", None: None})


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ["ab", "c"],
        ["a", "bc"],
        ["a", None],
        [None, "a"],
        ["a", "null"],
        ["a", ""],
    ]
    hashes = evaluate(
        spark, lambda pair: F.hex(fingerprint(pair[0], pair[1])), pairs, "array<string>"
    )
    assert len(set(hashes)) == len(pairs)
