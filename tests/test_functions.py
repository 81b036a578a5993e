import math
import random
from datetime import UTC, date, datetime

import pytest

from tests.support.made_up import create_df
from tillstar.functions import parsing, text
from tillstar.functions.dates import to_utc_date
from tillstar.functions.measures import money_sum
from tillstar.runtime.session import settings


def evaluate(spark, expression, values, sql_type="string") -> dict:
    df = create_df(spark, {"value": sql_type}, [{"value": value} for value in values])
    return dict(zip(values, (row[0] for row in df.selectExpr(expression).collect())))


@pytest.fixture(params=["true", "false"], autouse=True)
def in_both_ansi_modes(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_to_integer_truncates_toward_zero(spark):
    expected = {
        "7": 7,
        "12.7": 12,
        "-2.9": -2,
        "-.9": 0,
        "5.": 5,
        "+4": 4,
        "1e3": 1000,
        "\u3000 6\xa0": 6,
    }
    expected |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "1e-999999999": 0,
        "0" * 50 + "1": 1,
    }
    assert evaluate(spark, parsing.to_integer("value"), expected) == expected


def test_to_integer_returns_null_on_overflow(spark):
    expected = dict.fromkeys(
        ["3e9", "2147483648", "-2147483649", "1e999999999", "9" * 60]
    )
    assert evaluate(spark, parsing.to_integer("value"), expected) == expected


def test_to_integer_preserves_bigint_precision(spark):
    expected = {
        str(2**63 - 1): 2**63 - 1,
        f"{2**53 + 1}.5": 2**53 + 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    assert evaluate(spark, parsing.to_integer("value", "bigint"), expected) == expected


def test_to_double_returns_finite_value_or_null(spark):
    expected = {
        ".5": 0.5,
        " -1.5E2\t": -150.0,
        "19.99": 19.99,
        "1e999": None,
        "-1e999": None,
    }
    assert evaluate(spark, parsing.to_double("value"), expected) == expected


@pytest.mark.parametrize("parse", [parsing.to_double, parsing.to_integer])
def test_non_decimal_strings_parse_to_null(spark, parse):
    invalid_values = [
        None,
        "",
        " ",
        "nan",
        "Infinity",
        "12,50",
        "1.5d",
        "1f",
        "0x1p3",
        "1_000",
        "1 2",
        ".",
        "e3",
        "٣",
        "\x015",
    ]
    assert evaluate(spark, parse("value"), invalid_values) == dict.fromkeys(
        invalid_values
    )


def test_message_dates_accept_three_formats(spark):
    valid_dates = [
        "3/4/2020",
        "03/04/2020",
        "2020-3-4",
        "2020-03-04",
        "4.3.2020",
        "04.03.2020",
    ]
    invalid_dates = [
        None,
        "",
        "02/30/2020",
        "2/29/2023",
        "1/2/20",
        " 3/4/2020",
        "3/4/2020\n",
        "1/1/0000",
        "2020/03/04",
        "2020",
    ]
    expected = (
        dict.fromkeys(valid_dates, date(2020, 3, 4))
        | dict.fromkeys(invalid_dates)
        | {"1/1/0001": date(1, 1, 1)}
    )
    assert (
        evaluate(
            spark, parsing.to_date("value", parsing.MESSAGE_DATE_FORMATS), expected
        )
        == expected
    )


def test_file_dates_accept_only_one_format(spark):
    expected = {"2/29/2024": date(2024, 2, 29), "2024-02-29": None, "29.2.2024": None}
    assert (
        evaluate(spark, parsing.to_date("value", parsing.FILE_DATE_FORMATS), expected)
        == expected
    )


def test_trimming_handles_all_unicode_whitespace(spark):
    padded = f"{text.WHITE_SPACE}A  É{text.WHITE_SPACE}"
    values = [padded, text.WHITE_SPACE, "", None, "\u200b"]
    assert list(evaluate(spark, text.cleaned("value"), values).values()) == [
        "A  É",
        None,
        None,
        None,
        "\u200b",
    ]
    assert list(evaluate(spark, text.normalize_text("value"), values).values()) == [
        "a  é",
        None,
        None,
        None,
        "\u200b",
    ]
    assert list(evaluate(spark, text.null_if_blank("value"), values).values()) == [
        padded,
        None,
        None,
        None,
        "\u200b",
    ]


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 4, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, to_utc_date("value"), timestamps, "timestamp") == {
            ts: ts.date() for ts in timestamps
        }


def total(spark, amounts):
    df = create_df(
        spark, {"amount": "double"}, [{"amount": amount} for amount in amounts]
    )
    return df.selectExpr(money_sum("amount")).first()[0]


def test_money_sum_is_exact_in_any_order(spark):
    rng = random.Random(1)
    cents = [rng.randrange(-(10**9), 10**9) for _ in range(5000)]
    assert total(spark, [amount / 100 for amount in cents]) == sum(cents) / 100
    assert total(spark, [0.1, 0.2, -0.3]) == 0


def test_money_sum_handles_edge_case_amounts(spark):
    assert total(spark, [0.004, 0.004, None]) == pytest.approx(0.008)
    assert total(spark, [1e30, 1e30]) == pytest.approx(2e30)
    assert total(spark, [math.inf, 1.0]) == math.inf
    assert math.isnan(total(spark, [math.nan, 1.0]))
    assert total(spark, [None]) is None
