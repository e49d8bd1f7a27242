"""Fuzz tests comparing the parsers with pure-Python references on thousands of randomly generated strings."""

import math
import random
import re
from datetime import date, datetime, time
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tests.support import evaluate
from venuecast.functions import numbers, text, times

DAY = date(2025, 3, 9)
NUMBER_PARTS = [
    *"0019",
    "000",
    "41",
    ".",
    ".",
    "e",
    "E",
    "-",
    "+",
    " ",
    "\t",
    "d",
    "٣",
    "922337203685477580",
    "7",
    "8",
]
DAY_PARTS = [
    "2024",
    "2025",
    "1900",
    "0000",
    "02",
    "12",
    "13",
    "00",
    "29",
    "31",
    "1",
    "-",
    "-",
    " ",
]
CLOCK_PARTS = [
    "0",
    "7",
    "00",
    "23",
    "24",
    "59",
    "60",
    ":",
    ":",
    ":00",
    ":59",
    " ",
    ".5",
    "Z",
]
TEXT_PARTS = [*"aIzZ '-2\t\u00a0\u3000ñÑßÿİıǆǅﬁª麺🍦\u212a\u0301"]


def as_number(written):
    if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", written):
        return float(written) if math.isfinite(float(written)) else None


def as_fraction(written):
    number = as_number(written)
    if number == 0:
        return Fraction(1, 2) if float(re.split("[eE]", written)[0]) else Fraction(0)
    return number and Fraction(written)


def as_truncated(written):
    exact_value = as_fraction(written)
    return (
        int(exact_value)
        if exact_value is not None and -(2**63) <= int(exact_value) < 2**63
        else None
    )


def as_whole(written):
    return (
        as_truncated(written) if as_truncated(written) == as_fraction(written) else None
    )


def as_day(written):
    try:
        return date.fromisoformat(
            re.fullmatch(r" *([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}) *", written)[1]
        )
    except (TypeError, ValueError):
        return None


def as_time(written):
    try:
        parts = re.fullmatch(
            r" *([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))? *", written
        ).groups("0")
        return datetime.combine(DAY, time(*map(int, parts)))
    except (AttributeError, ValueError):
        return None


def as_plain_title(written):
    return re.sub("[^a-z]+", " ", written.lower()).strip().title()


CASES = {
    "number": (numbers.parse_number, as_number, NUMBER_PARTS),
    "whole": (numbers.parse_whole, as_whole, NUMBER_PARTS),
    "truncated": (numbers.parse_truncated, as_truncated, NUMBER_PARTS),
    "day": (times.parse_day, as_day, DAY_PARTS),
    "time": (
        lambda time_col: times.combine_date_and_time(lit(DAY), time_col),
        as_time,
        CLOCK_PARTS,
    ),
    "plain_title": (text.plain_title, as_plain_title, TEXT_PARTS),
    "title_case": (
        text.title_case,
        lambda written: written.strip().title(),
        TEXT_PARTS,
    ),
    "match_key": (
        text.match_key,
        lambda written: " ".join(written.lower().split()),
        TEXT_PARTS,
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_spark_parser_matches_python_reference(spark, case):
    spark_parser, reference_parser, tokens = CASES[case]
    rng = random.Random(case)
    values = sorted(
        {"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(30_000)}
    )
    actual = dict(zip(values, evaluate(spark, spark_parser, values), strict=True))
    assert {
        value: result
        for value, result in actual.items()
        if result != reference_parser(value)
    } == {}
    assert sum(result is not None for result in actual.values()) > 10
