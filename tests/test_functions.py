"""Test column expressions against plain Python. Malformed dates and strings are synthetic."""

import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col
from bomcast.functions.dates import (
    add_days,
    parse_date_prefix,
    week_start,
    weekly_dates,
)
from bomcast.functions.numbers import (
    positive_or_zero,
    round_hundredths,
    set_fingerprint,
)
from bomcast.settings import ForecastSettings
from tests.tables import make_df


def evaluate(spark, values, dtype, column):
    df = make_df(spark, list(enumerate(values)), f"place int, value {dtype}")
    return [result for _, result in sorted(df.select("place", column).collect())]


def parse_date_strict(text):
    if text is None or not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date.fromisoformat(text[:10]).isoformat()
    except ValueError:
        return None


def test_parse_date_prefix_matches_strict_parser(spark):
    rng = random.Random(1)
    values = [
        None,
        "",
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
    ]
    for _ in range(20_000):
        chars = list("2024-06-20 10:00:00")
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(11)] = rng.choice([*"0139-+ T/\t\x00\x7f２", "", "00"])
        values.append("".join(chars[: rng.choice([4, 7, 9, 10, 19, 19, 19])]))
    parsed = evaluate(
        spark, values, "string", parse_date_prefix("value").cast("string")
    )
    assert parsed == [parse_date_strict(value) for value in values]


def test_week_starts_on_monday(spark):
    days = [date(2024, 6, 30), date(2024, 7, 1), date(1970, 1, 1)]
    mondays = [date(2024, 6, 24), date(2024, 7, 1), date(1969, 12, 29)]
    assert evaluate(spark, days, "date", week_start("value")) == mondays


def test_date_arithmetic_clamps_to_supported_range():
    assert add_days(date(2024, 7, 1), -(2**31)) == date.min
    assert add_days(date(2024, 7, 1), 2**31) == date.max
    assert weekly_dates(date(2024, 7, 1), -1, 0) == [
        date(2024, 6, 24),
        date(2024, 7, 1),
    ]


def test_rounding_uses_exact_binary_value(spark):
    rng = random.Random(2)
    midpoints = [
        (rng.randrange(10 ** rng.randint(1, 17)) + 0.5) / 100 for _ in range(3000)
    ]
    values = [1.005, 0.125, 2.675, 0.0, 5e-324, 2.0**46, 1.7e308, *midpoints]
    values += [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (0, math.inf)
    ]
    values += [-value for value in values]
    expected = [
        float(
            Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=400))
        )
        for value in values
    ]
    assert expected[:3] == [1.0, 0.13, 2.67]
    assert evaluate(spark, values, "double", round_hundredths(col("value"))) == expected


def test_non_finite_values_round_to_null_and_give_zero_demand(spark):
    values = [math.nan, math.inf, -math.inf, None]
    assert (
        evaluate(spark, values, "double", round_hundredths(col("value"))) == [None] * 4
    )
    assert (
        evaluate(spark, values, "double", positive_or_zero(col("value"))) == [0.0] * 4
    )


def test_fingerprint_distinguishes_sets_and_ignores_order(spark):
    sets = [["a", "b"], ["b", "a"], ["ab"], ["a", "b", ""], ["a", "B"]]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    digests = make_df(spark, rows, "place int, member string").groupBy("place")
    digests = dict(digests.agg(set_fingerprint(col("member"))).collect())
    assert digests[0] == digests[1]
    assert len(set(digests.values())) == 4


def test_parses_settings_positionally_and_ignores_extra_args():
    parsed = ForecastSettings.parse(["5e-2", "030", "-2.", "14", "t", "more"])
    assert parsed == ForecastSettings(0.05, 30, -2.0, 14, "t")


@pytest.mark.parametrize(
    "args",
    [
        "0.1 60 0.5 7",
        "0,1 60 0.5 7 t",
        "0 60 0.5 7 t",
        "NaN 60 0.5 7 t",
        "1e999 60 0.5 7 t",
        "0.1 60.0 0.5 7 t",
        "0.1 0 0.5 7 t",
        "0.1 2147483648 0.5 7 t",
        "0.1 60 inf 7 t",
        "0.1 60 0.5 0 t",
        "0.1 60 0.5 ٧ t",
    ],
)
def test_rejects_invalid_settings(args):
    with pytest.raises(ValueError):
        ForecastSettings.parse(args.split())
