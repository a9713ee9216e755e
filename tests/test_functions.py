"""Test column expressions against Python reference implementations. All texts, URLs and emails are synthetic."""

import math
import random
import re
import time
import unicodedata
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise

import pytest
from pyspark.sql.functions import avg, col, corr, struct, unix_seconds

from helpsift.functions import arrays, dates, numbers, text
from helpsift.functions.draws import seeded_uniform
from tests.made_up import EDGE_CASE_TEXTS
from tests.support import evaluate_expression

_TEXT_FRAGMENTS = [
    *"<>@. \t\n _'!?-aZ9éİK😀",
    "  ",
    "http",
    "HTTP",
    "s://",
    "www",
    "WwW.",
    "ab",
    "b@c.d",
]
_rng = random.Random(3)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "".join(_rng.choices(_TEXT_FRAGMENTS, k=_rng.randint(1, 25)))
        for _ in range(1_500)
    ),
]


def replaced(value, patterns, replacement=" ", flags=0):
    for pattern in patterns:
        value = re.sub(pattern, replacement, value, flags=flags)
    return value


def prose(value):
    return replaced(value.lower(), [r"<[^>]+>", r"http\S+|www\.\S+", r"\S+@\S+"])


def reference_strict_clean(value):
    return replaced(
        value.lower(),
        [r"https?://\S+|www\.\S+", r"\S+@\S+\.\S+", r"<[^>]+>"],
        flags=re.ASCII,
    )


def multilingual(value):
    value = replaced(value, [r"<[^>]+>", r"http\S+|www\S+"], "")
    valid_chars = (
        c
        for c in value
        if unicodedata.category(c)[0] in "LN" or c.isspace() or c in "_.!?,-"
    )
    return " ".join("".join(valid_chars).split()).lower()


@pytest.mark.parametrize(
    ("function", "in_python"),
    [
        (
            text.clean_ascii,
            lambda value: " ".join(
                re.sub(r"[^a-z0-9\s.,!?]", " ", prose(value)).split()
            ),
        ),
        (text.clean_multilingual, multilingual),
        (
            text.plain_words,
            lambda value: re.findall("[a-z0-9_]+", reference_strict_clean(value)),
        ),
        (
            text.content_words,
            lambda value: [
                word for word in re.findall("[a-z0-9]+", prose(value)) if len(word) > 1
            ],
        ),
        (text.letter_runs, lambda value: re.findall("[a-z]+", value.lower())),
        (text.spaced_tokens, lambda value: re.findall(r"\S+", value.lower(), re.ASCII)),
        (
            text.length_in_words,
            lambda value: 1 + len(re.findall(r"\s+", value, re.ASCII)),
        ),
    ],
)
def test_text_function_matches_python_reference(spark, function, in_python):
    assert evaluate_expression(spark, function(col("value")), TEXTS) == [
        in_python(value or "") for value in TEXTS
    ]


@pytest.mark.parametrize(
    "function", [text.plain_words, text.content_words, text.clean_multilingual]
)
def test_long_tokens_and_repeated_symbols_take_linear_time(spark, function):
    pathological_inputs = [
        "x" * 200_000 + " me@shop.example",
        "@" * 200_000,
        "a@" * 100_000,
        "> " + "<" * 200_000,
    ]
    evaluate_expression(spark, function(col("value")), ["warm up"])
    start = time.perf_counter()
    evaluate_expression(spark, function(col("value")), pathological_inputs)
    assert time.perf_counter() - start < 10


def test_term_counts_and_bigrams(spark):
    token_lists = [[], ["a"], ["a", "a", "a"], ["b", "a", "b", "c", "a", "b"]]
    counts = evaluate_expression(
        spark, arrays.term_counts(col("value")), token_lists, "array<string>"
    )
    assert [
        {entry["term"]: entry["term_count"] for entry in row} for row in counts
    ] == list(map(Counter, token_lists))
    bigrams = evaluate_expression(
        spark, arrays.bigrams(col("value")), token_lists, "array<string>"
    )
    assert bigrams == [
        [" ".join(pair) for pair in pairwise(tokens)] for tokens in token_lists
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numbers.parse_price,
            {"$1,299.00": 1299.0, "from 12.50": 12.5, "0.0": 0.0, "5.": 5.0, ".5": 0.5},
        ),
        (
            numbers.parse_price,
            dict.fromkeys(["$1.50 - $2.50", "—", "", ".", "9" * 400, "٣", None]),
        ),
        (numbers.parse_number, {"4": 4.0, " -4.5 ": -4.5, "1e2": 100.0}),
        (
            numbers.parse_number,
            dict.fromkeys(["NaN", "Infinity", "5d", "five", "1e999", "", None]),
        ),
        (
            numbers.parse_whole_number,
            {"7": 7, "3.0": 3, "-1.5": -2, "9007199254740993": 9007199254740993},
        ),
        (numbers.parse_whole_number, dict.fromkeys(["many", "1e30", "true", None])),
    ],
)
def test_number_parsing(spark, function, cases):
    assert evaluate_expression(spark, function(col("value")), list(cases)) == list(
        cases.values()
    )


def test_sigmoid_saturates(spark):
    actual = evaluate_expression(
        spark, numbers.sigmoid(col("value")), [-1e6, 0.0, 2.0, 1e6], "double"
    )
    assert actual == pytest.approx([0, 0.5, 1 / (1 + math.exp(-2)), 1])


def test_calendar_fields_are_utc_and_floored(spark):
    millis = [-1, 0, 999, 1_672_531_199_999, 1_672_531_200_000, 1_709_208_000_500]
    timestamp_col = dates.timestamp_from_millis(col("value"))
    fields = struct(
        unix_seconds(timestamp_col),
        dates.utc_month_label(timestamp_col),
        dates.utc_hour(timestamp_col),
    )
    expected = [datetime.fromtimestamp(value // 1000, UTC) for value in millis]
    assert [
        tuple(row.values())
        for row in evaluate_expression(spark, fields, millis, "bigint")
    ] == [(dt.timestamp(), dt.strftime("%Y-%m"), dt.hour) for dt in expected]
    assert (
        evaluate_expression(spark, timestamp_col, [None, 2**62, -(2**62)], "bigint")
        == [None] * 3
    )


def test_seeded_uniform_is_uniform_and_independent_across_salts_and_seeds(spark):
    key = col("id")
    baseline = seeded_uniform(key, 1, "a")
    other_salt = seeded_uniform(key, 1, "b")
    other_seed = seeded_uniform(key, 2, "a")
    aggregations = [
        avg(baseline),
        corr(baseline, other_salt),
        corr(baseline, other_seed),
        corr(baseline, key),
    ]
    assert list(spark.range(100_000).agg(*aggregations).first()) == pytest.approx(
        [0.5, 0, 0, 0], abs=0.015
    )
