from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import (
    clip,
    comparable_ratio,
    percentage,
    ratio,
    round_sql,
    round_compound_rate_sql,
)
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.metrics import STANDARD_METRICS
from ledgerloom.model import MONEY_TYPE, FiscalYears
from ledgerloom.sources.literals import literal_table
from ledgerloom.tag_map import MAX_LINE_ITEMS, LineItem, TagMap
from tests.building import TAG_MAP, money, collect_sorted_rows


def evaluate(spark, column, rows, schema):
    return [
        row[0] for row in literal_table(spark, rows, schema).select(column).collect()
    ]


def rounded_ratio(numerator, divisor):
    margin = STANDARD_METRICS.sql(
        "gross_margin", gross_profit=numerator, total_revenue=divisor
    )
    return F.expr(round_sql(margin))


def divide(spark, ratio_fn, pairs):
    amounts = [tuple(map(money, pair)) for pair in pairs]
    return evaluate(
        spark, ratio_fn("a", "b"), amounts, f"a {MONEY_TYPE}, b {MONEY_TYPE}"
    )


def test_rounded_ratio_edge_cases(spark):
    pairs = [(1234496, 10**7), (57, 800), (-57, 800), (1, 0), (None, 1), (1, None)]
    assert divide(spark, rounded_ratio, pairs) == [
        0.1234,
        0.0713,
        -0.0713,
        None,
        None,
        None,
    ]


def test_rounded_ratio_matches_exact_fractions_near_ties(spark):
    rng = random.Random(0)
    pairs = []
    for _ in range(2_000):
        scale = rng.choice([-1, 1]) * rng.randint(1, 10**8)
        tie_numerator = 2 * rng.randint(-9999, 9999) + 1
        pairs.append((tie_numerator * scale + rng.randint(-1, 1), 20_000 * scale))

    def round_exact_ratio(numerator, divisor):
        quotient = Fraction(numerator, divisor) * 10_000
        return (
            int(abs(quotient) + Fraction(1, 2)) * (1 if quotient > 0 else -1) / 10_000
        )

    assert divide(spark, rounded_ratio, pairs) == [
        round_exact_ratio(*pair) for pair in pairs
    ]


def test_equal_quotients_produce_identical_doubles(spark):
    pairs = [(1, 3), ("0.1", "0.3"), ("0.0007", "0.0021"), (10**12, 3 * 10**12)]
    assert set(divide(spark, ratio, pairs)) == {1 / 3}
    pairs.append((20_000_000_000_003, 60_000_000_000_009))
    assert set(divide(spark, comparable_ratio, pairs)) == {1 / 3}


def test_ratio_has_no_negative_zero(spark):
    assert repr(divide(spark, ratio, [(0, -5)])[0]) == "0.0"


def test_compound_rates_round_exactly_near_ties(spark):
    def compute_cagr(last, first):
        rate_sql = STANDARD_METRICS.sql(
            "compound_growth", first=first, last=last, years="4"
        )
        return F.expr(round_compound_rate_sql(rate_sql, first, last, years=4))

    # Annual growth factors of 4001 / 4000 and 3999 / 4000 give rates of exactly +/-0.00025.
    end_values = [
        Decimal(base**4) + Decimal(offset) / 10_000
        for base in (4001, 3999)
        for offset in (-1, 0, 1)
    ]
    actual = divide(
        spark, compute_cagr, [(last, 4000**4) for last in [*end_values, 0, -1, None]]
    )
    assert actual == [0.0002, 0.0003, 0.0003, -0.0003, -0.0003, -0.0002, -1, None, None]


def test_percentage_rounds_half_to_even(spark):
    counts = [(1, 16), (3, 16), (3, 2000), (210, 1500), (0, 0)]
    actual = evaluate(spark, percentage("a", "b"), counts, "a bigint, b bigint")
    assert actual == [6.2, 18.8, 0.2, 14.0, 0.0]


def test_clip_preserves_null(spark):
    values = [(-3.0,), (0.5,), (3.0,), (None,)]
    assert evaluate(spark, clip(F.col("x"), -1.0, 1.0), values, "x double") == [
        -1,
        0.5,
        1,
        None,
    ]


def test_parse_date_accepts_only_complete_valid_dates(spark):
    valid = ["2021-09-30", "2021-9-30", "2020-2-29"]
    invalid = [
        None,
        "",
        "2021",
        "2021-09",
        "2021-02-29",
        "2021-09-30T00:00",
        " 2021-09-30",
    ]
    invalid += [
        "2021-09-30\n",
        "2021-09-3 ",
        "2021-09-3T",
        "02021-9-30",
        "0000-01-01",
        "٢٠٢١-9-30",
    ]
    actual = evaluate(
        spark, parse_date("x"), [(text,) for text in valid + invalid], "x string"
    )
    assert actual[:3] == [date(2021, 9, 30), date(2021, 9, 30), date(2020, 2, 29)]
    assert actual[3:] == [None] * len(invalid)


def test_reversed_year_range_is_rejected():
    with pytest.raises(ValueError, match="after the last"):
        FiscalYears(2023, 2019)


def test_tag_map_too_large_to_broadcast_is_rejected():
    items = [
        LineItem(f"item{n}", "balance_sheet", ("Tag",))
        for n in range(MAX_LINE_ITEMS + 1)
    ]
    with pytest.raises(ValueError, match="at most"):
        TagMap(tuple(items))


def test_duplicate_tag_keeps_first_priority(spark):
    priorities = TAG_MAP.priorities(spark).where("line_item = 'net_income'")
    assert collect_sorted_rows(priorities, "tag", "priority") == [
        ("Net", 0),
        ("Operating", 1),
    ]


def test_literal_table_preserves_decimal_precision(spark):
    amount = Decimal("9999999999999999.9999")
    assert evaluate(spark, F.col("x"), [(amount,)], f"x {MONEY_TYPE}") == [amount]
