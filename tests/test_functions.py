"""Test column expressions with a non-UTC session time zone."""

from datetime import date, datetime

from pyspark.sql import functions as F

from playmart.functions import text, times
from tests.samples import make_df, to_epoch_millis


def evaluate(spark, column_fn, sql_type, values):
    df = make_df(spark, [(value,) for value in values], x=sql_type)
    return dict(df.select("x", column_fn(F.col("x"))).collect())


def test_epoch_millis_truncate_toward_zero_and_are_null_out_of_range(spark):
    expected = {
        1541154791796: datetime(2018, 11, 2, 10, 33, 11),
        -1: datetime(1970, 1, 1),
        -1500: datetime(1969, 12, 31, 23, 59, 59),
        times.LATEST_MS: datetime(9999, 12, 31, 23, 59, 59),
        times.LATEST_MS + 1: None,
        times.EARLIEST_MS - 1: None,
        -(2**63): None,
        2**63 - 1: None,
        None: None,
    }
    assert evaluate(spark, times.whole_second, "bigint", expected) == expected


def test_time_key_has_fourteen_digits_and_ignores_daylight_saving(spark):
    expected = {
        1541154791796: "20181102103311",
        to_epoch_millis("2018-03-11T02:30:00"): "20180311023000",
        times.EARLIEST_MS: "00010101000000",
        None: None,
    }
    keys = evaluate(
        spark, lambda ts: times.time_key(times.whole_second(ts)), "bigint", expected
    )
    assert keys == expected


def test_dates_round_down_before_the_epoch(spark):
    expected = {
        -1: date(1969, 12, 31),
        -times.DAY_MS: date(1969, 12, 31),
        0: date(1970, 1, 1),
    }
    assert evaluate(spark, times.utc_date, "bigint", expected) == expected


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    def extract_parts(ts):
        start_ts = times.whole_second(ts)
        return F.struct(*times.calendar_parts(start_ts), times.is_weekend(start_ts))

    expected = {
        to_epoch_millis("2018-11-01T21:11:13"): (2018, 11, 1, 44, 21, False),
        to_epoch_millis("2018-11-03T00:00:00"): (2018, 11, 3, 44, 0, True),
        to_epoch_millis("2018-11-04T23:59:59"): (2018, 11, 4, 44, 23, True),
        to_epoch_millis("2024-12-31T05:00:00"): (2024, 12, 31, 1, 5, False),
        None: (None, None, None, None, None, False),
    }
    assert evaluate(spark, extract_parts, "bigint", expected) == expected


def test_user_id_parsing_accepts_only_ascii_digits_within_int_range(spark):
    expected = {"7": 7, "07": 7, "0" * 40 + "7": 7, "2147483647": 2147483647}
    expected |= dict.fromkeys(
        ["", " 7", "7\n", "+7", "-7", "7.0", "٧", "2147483648", "x", None]
    )
    assert evaluate(spark, text.user_number, "string", expected) == expected


def test_platform_is_extracted_after_first_parenthesis(spark):
    expected = {'"P/1 (Desk 3; x)"': "desk", "a\n(DESK)": "desk", "(Désk)": "d"}
    expected |= dict.fromkeys(["P (9) (Desk)", "P (", "P", "", None], "unknown")
    assert evaluate(spark, text.platform, "string", expected) == expected


def test_text_normalization_lowercases_and_trims_only_spaces(spark):
    expected = {"  ÉA ": "éa", "\tA": "\ta", "ЖА": "жа", None: None}
    assert evaluate(spark, text.fold, "string", expected) == expected
