"""Tests for line parsing and row validation. The malformed lines are synthetic test data."""

import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from ratecraft.operators.screening import (
    parse_personal_lines,
    parse_rating_lines,
    usable,
)
from tests.support import make_df, collect_sorted_rows

PADDING = "".join(map(chr, range(33)))


def collect_parse_results(spark, parser, lines, columns):
    """Map each line to its rejection reason, or to its parsed values if it is valid."""
    rows = parser(make_df(spark, [(line,) for line in lines], "line string")).collect()
    return {
        row.line: row.reason or tuple(row[column] for column in columns) for row in rows
    }


def collect_rating_parse_results(spark, lines):
    return collect_parse_results(
        spark, parse_rating_lines, lines, ["user_id", "item_id", "rating"]
    )


def test_parse_rating_lines(spark):
    expected = {
        "1\t10\t5\t1700000000": (1, 10, 5.0),
        " 2 \t 10\t3.5\t1": (2, 10, 3.5),
        "+007\t-3\t.45E+1": (7, -3, 4.5),
        f"{'0' * 40}1\t{-(2**63)}\t5.": (1, -(2**63), 5.0),
        '1\t2\t3\t"unclosed\t\t': (1, 2, 3.0),
        "": "blank",
        " \t\x00\t": "blank",
        "1\t10": "short",
        "1,10,5": "short",
        "3.0\t10\t5": "user",
        f"{2**63}\t10\t5": "user",
        "1\u00a0\t10\t5": "user",
        "1\x7f\t10\t5": "user",
        "\u0661\t10\t5": "user",
        "1\t\t10\t5": "item",
        "1\t10\t": "rating",
        "1\t10\tNaN": "rating",
        "1\t10\t3,5": "rating",
        "1\t10\t3d": "rating",
        "1\t10\t3\u2028": "rating",
        "1\t10\t0.999": "range",
        "1\t10\t1e400": "range",
    }
    assert collect_rating_parse_results(spark, expected) == expected


def test_control_characters_are_trimmed(spark):
    lines = [f"{c}1{c}\t{c}2{c}\t{c}3{c}" for c in PADDING if c != "\t"]
    assert set(collect_rating_parse_results(spark, lines).values()) == {(1, 2, 3.0)}


def test_parser_matches_python_reference_on_random_lines(spark):
    def parse_line(line):
        fields = [field.strip(PADDING) for field in line.split("\t")]
        if not any(fields):
            return "blank"
        if len(fields) < 3:
            return "short"
        for name, field in zip(("user", "item"), fields):
            if not re.fullmatch("[+-]?[0-9]+", field):
                return name
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", fields[2]
        ):
            return "rating"
        rating = float(fields[2])
        return (int(fields[0]), int(fields[1]), rating) if 1 <= rating <= 5 else "range"

    rng = random.Random(1)

    def make_random_field():
        return "".join(rng.choices("001233345+-.e \x01", k=rng.randrange(5)))

    lines = {
        "\t".join(make_random_field() for _ in range(rng.randrange(1, 6)))
        for _ in range(4000)
    }
    assert collect_rating_parse_results(spark, lines) == {
        line: parse_line(line) for line in lines
    }


def test_parse_personal_lines(spark):
    expected = {
        "1,A (1995),5": (1, "A (1995)", 5.0),
        "2,B,": (2, "B", None),
        "3,C": (3, "C", None),
        " 4 , Déjà  vu\u00a0 , 3.5 ,,": (4, "Déjà  vu\u00a0", 3.5),
        "5, ": (5, "", None),
        "6,,2": (6, "", 2.0),
        '7,"Quoted"': (7, '"Quoted"', None),
        " ": "blank",
        "8,,": "short",
        '9,"D, The",4': "long",
        "id,title,rating": "item",
        "10,E, A (1994),": "rating",
        "11,F, ": "rating",
        "12,G,6": "range",
    }
    columns = ["item_id", "title", "rating"]
    assert (
        collect_parse_results(spark, parse_personal_lines, expected, columns)
        == expected
    )


@pytest.mark.parametrize(
    ("row", "status"),
    [
        ((None, 1, 3.0), "no_user"),
        ((1, None, 3.0), "no_item"),
        ((1, 1, None), "no_rating"),
        ((1, 1, float("nan")), "not_a_number"),
        ((1, 1, 0.5), "below_range"),
        ((1, 1, 6.0), "above_range"),
    ],
)
def test_invalid_rows_are_dropped_or_raise_in_strict_mode(spark, row, status):
    ratings = make_df(spark, [(1, 1, 1.0), row])
    assert collect_sorted_rows(usable(ratings)) == [(1, 1, 1.0)]
    with pytest.raises(SparkRuntimeException, match=status):
        usable(ratings, strict=True).count()
