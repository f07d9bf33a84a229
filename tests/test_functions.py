"""Tests for column expressions, checked against Python's exact arithmetic and JSON parser."""

import json
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from runsheet.functions import numbers
from runsheet.functions import records as literals
from runsheet.functions.maps import merge_maps
from runsheet.functions.text import csv_cell
from runsheet.functions.times import utc_date
from tests.support import at, create_df, collect_tuples


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate a column expression on each value and return the results in input order."""
    df = create_df(spark, f"place int, x {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_tuples(df.select("place", expression(F.col("x"))))
    ]


@pytest.mark.parametrize("scale", [0, 2, 4])
@pytest.mark.parametrize("half_up", [False, True])
def test_quotient_is_rounded_exactly_once(spark, scale, half_up):
    rng = random.Random(scale)
    pairs = [
        (Decimal(n).scaleb(-scale), d) for n in range(-30, 31) for d in (2, -4, 7, 20)
    ]
    pairs += [
        (Decimal(rng.randrange(10**22)), rng.randrange(1, 10**6)) for _ in range(50)
    ]
    pairs += [
        (Decimal(15 * 10**14 + offset).scaleb(-scale), 10**15) for offset in (-1, 0, 1)
    ]

    def compute_expected(dividend, divisor):
        scaled = Fraction(dividend) / divisor * 10**scale
        rounded_half_up = math.floor(abs(scaled) + Fraction(1, 2)) * (
            1 if scaled > 0 else -1
        )
        return Fraction(rounded_half_up if half_up else round(scaled), 10**scale)

    results = evaluate_expression(
        spark,
        "struct<a: decimal(28,4), b: bigint>",
        [*pairs, (Decimal(1), 0), (None, 1)],
        lambda x: numbers.divide_rounded(x["a"], x["b"], scale, half_up=half_up),
    )
    assert results == [*(compute_expected(*pair) for pair in pairs), None, None]


def test_numeric_parsers_accept_only_plain_notation(spark):
    valid = ["0", "-12", "007"]
    invalid = ["", " 1", "1\n", "+1", "1e3", ".5", "5.", "NaN", "٣", "9" * 40, None]
    for parse in (numbers.integer, numbers.plain_decimal):
        assert (
            evaluate_expression(spark, "string", valid + invalid, parse)
            == [0, -12, 7] + [None] * 11
        )


def test_digits_beyond_stored_scale_break_rounding_ties(spark):
    texts = ["0.125", "0.125" + "0" * 30 + "1", "0.134" + "9" * 30, "1" * 19]
    rounded = evaluate_expression(
        spark, "string", texts, lambda x: numbers.parse_measurement(x, 2)
    )
    assert rounded == [Decimal("0.12"), Decimal("0.13"), Decimal("0.13"), None]


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def to_dict_if_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else pairs

    hooks = {
        "parse_constant": reject_constant,
        "object_pairs_hook": to_dict_if_unique_keys,
    }
    try:
        parsed = json.loads(text, parse_float=str, parse_int=str, **hooks)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def test_parse_record_matches_strict_json_parser(spark):
    # Synthetic documents, mutated at every position by truncation, deletion or insertion.
    documents = [
        '{"a": 12.50, "A": "x\\": 1", "b": [1, {"c": "]"}], "d": true, "e": null, "f": -1e3}',
        ' {\n\t"k\\u00e9" : ":v" ,"n":36308540.0,"o":{"p":"}"},"":"\\\\"}\r\n',
    ]
    texts = [
        None,
        "",
        "{}",
        "[]",
        "7",
        '"{}"',
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        "{}]",
    ]
    for document in documents:
        for position in range(len(document) + 1):
            head, tail = document[:position], document[position:]
            texts += [
                head,
                head + tail[1:],
                *(head + char + tail for char in '",:}]0.-\\'),
            ]

    def extract_scalars(record):
        scalars = {
            key: value for key, value in record.items() if isinstance(value, str | bool)
        }
        return {
            key: json.dumps(v) if isinstance(v, bool) else v
            for key, v in scalars.items()
        }

    results = evaluate_expression(
        spark,
        "string",
        texts,
        lambda x: literals.scalar_attributes(literals.parse_record(x)),
    )
    for text, attributes in zip(texts, results):
        expected = parse_strict_json_object(text)
        assert attributes == (
            None if expected is None else extract_scalars(expected)
        ), text


def test_literals_preserve_json_type(spark):
    cases = {
        "-7.9": (-7, False),
        '"7.9"': (7, False),
        "1e3": (1000, False),
        '"1e3"': (None, False),
        "1e0002": (100, False),
        "1e-999999999": (0, False),
        "1e999999999": (None, False),
        "true": (None, False),
        "[1]": (None, True),
        '"[1]"': (None, False),
    }

    def parse_literal(body):
        literal = literals.parse_record(body)["v"]
        return F.struct(literals.as_whole(literal), literals.is_nested(literal))

    results = evaluate_expression(
        spark, "string", [f'{{"v": {value}}}' for value in cases], parse_literal
    )
    assert [tuple(result.values()) for result in results] == list(cases.values())


def test_preserves_deeply_nested_values(spark):
    nested = '{"x":[' * 20 + '{"y":"y","n":2}' + "]}" * 20
    body = f'{{"deep": {nested}, "after": 1.50}}'
    results = evaluate_expression(
        spark,
        "string",
        [body],
        lambda x: literals.all_attributes(literals.parse_record(x)),
    )
    assert results == [{"deep": nested, "after": "1.50"}]


def test_parses_large_record_without_truncation(spark):
    record = {
        "text": 'a"\\' * 200_000,
        **{f"k{n}": None for n in range(20_000)},
        "last": "end",
    }
    results = evaluate_expression(
        spark,
        "string",
        [json.dumps(record)],
        lambda x: literals.all_attributes(literals.parse_record(x)),
    )
    assert results == [record]


def test_merge_maps_keeps_last_value_even_if_null(spark):
    maps = [[{"a": "1", "b": "1"}, None, {"b": None, "B": "3"}]]
    data_type = "array<map<string,string>>"
    merged = evaluate_expression(
        spark, data_type, maps, lambda x: merge_maps(x[0], x[1], x[2])
    )
    assert merged == [{"a": "1", "b": None, "B": "3"}]


def test_csv_cell_sanitises_delimiters_and_newlines(spark):
    cells = evaluate_expression(spark, "string", ['a,b\t"c"\n', "", None], csv_cell)
    assert cells == ['a;b\\t"c"\\n', "", "-999999999999"]


def test_extracts_dates_in_utc(spark):
    timestamps = [at(-0.000001), at(0), at(-60 * 365 * 86400 - 1)]
    assert evaluate_expression(spark, "timestamp", timestamps, utc_date) == [
        ts.date() for ts in timestamps
    ]
