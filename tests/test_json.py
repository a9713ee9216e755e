"""Test JSON Lines parsing and profiling against Python's JSON parser. The malformed lines are synthetic."""

import gzip
import json
import random
from collections import defaultdict

from helpsift.jobs.profiling import profile_json_fields
from helpsift.operators.json_profile import profile_nested_fields
from helpsift.operators.parsing import (
    LINES_SCHEMA,
    catalog_from_lines,
    parse_product_lines,
    parse_review_lines,
)
from tests.support import frame, records

INVALID_JSON_OBJECTS = [
    "",
    "null",
    '"text"',
    '[{"asin": "A"}]',
    '{"asin": "A"',
    '{"asin": "A"} trailing',
    '{"asin": "A"}{"asin": "B"}',
    '{"asin": "A"},{"asin": "B"}',
    '{"asin": "A"}]',
    '{"asin": "A",}',
    "{'asin': 'A'}",
    '{"asin": "A", "images": [{"url": "u"}',
    '{"asin": "A", "rating": NaN}',
]


def create_lines_df(spark, lines):
    return frame(spark, LINES_SCHEMA, enumerate(lines, start=1))


def random_value(rng, depth):
    kind = rng.choice(["plain", "plain", "dict", "list"] if depth else ["plain"])
    if kind == "dict":
        return random_object(rng, depth - 1)
    if kind == "list":
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return rng.choice(
        [
            None,
            True,
            0,
            -7,
            10**30,
            5.0,
            1e300,
            "",
            "12",
            "true",
            '{"a": 1}',
            'x": \\',
            "[é]",
        ]
    )


def random_object(rng, depth):
    keys = rng.sample(["a", "A", "a.b", "b", "", 'q"uote', "é:", " "], rng.randrange(4))
    return {key: random_value(rng, depth) for key in keys}


def iter_fields(value, path=()):
    if isinstance(value, list):
        for element in value:
            yield from iter_fields(element, path)
    elif isinstance(value, dict):
        for key, child in value.items():
            yield ".".join([*path, key]), type(child).__name__
            yield from iter_fields(child, (*path, key))


def test_only_complete_objects_are_parsed(spark):
    rows = records(parse_review_lines(create_lines_df(spark, INVALID_JSON_OBJECTS)))
    assert {(row["is_parsed"], row["asin"], row["review_length"]) for row in rows} == {
        (False, None, 1)
    }


def test_review_fields_are_parsed_leniently(spark):
    line = ' {"ASIN": "x", "user_id": "u", "user_id": "v", "rating": "4", "helpful_vote": [1], "timestamp": "1999"}\r'
    (row,) = records(parse_review_lines(create_lines_df(spark, [line])))
    assert (row["asin"], row["user_id"], row["star_rating"], row["is_helpful"]) == (
        None,
        "v",
        4.0,
        None,
    )
    assert (row["ts"].timestamp(), row["year"], row["month"]) == (1, 1970, 1)


def test_distinguishes_missing_from_null_product_fields(spark):
    lines = [
        '{"title": null, "store": " padded ", "price": 12000000.5, "details": {"main_category": "decoy"}}'
    ]
    (row,) = records(parse_product_lines(create_lines_df(spark, lines)))
    assert (row["product_id"], row["product_title"], row["brand"], row["category"]) == (
        "",
        None,
        " padded ",
        "",
    )
    assert row["price"] == 12000000.5


def test_catalog_deduplicates_to_latest_record_without_merging_fields(spark):
    lines = [
        '{"parent_asin": "P", "price": 5, "store": "S"}',
        '{"parent_asin": "P", "price": null}',
        '{"price": 1}',
    ]
    (row,) = records(catalog_from_lines(create_lines_df(spark, lines)))
    assert (row["product_id"], row["price"], row["brand"]) == ("P", None, "")


def test_nested_profile_matches_recursive_traversal(spark):
    rng = random.Random(11)
    lines = [
        json.dumps(random_object(rng, 4), ensure_ascii=index % 2)
        for index in range(300)
    ]
    lines.append('{"twice": {"lost": 1}, "twice": 2.0}')
    types_by_path = defaultdict(list)
    for line in lines:
        for path, type_name in iter_fields(json.loads(line)):
            types_by_path[path].append(type_name)
    actual = records(
        profile_nested_fields(create_lines_df(spark, lines + INVALID_JSON_OBJECTS))
    )
    assert {row["field_path"]: (row["seen"], row["value_types"]) for row in actual} == {
        path: (len(type_names), ",".join(sorted(set(type_names))))
        for path, type_names in types_by_path.items()
    }


def test_plain_and_compressed_files_are_profiled_as_sources(spark, tmp_path):
    (tmp_path / "plain.jsonl").write_text(
        '{"a": 1}\n{}\nbroken\n{"a": "1", "b": null}\n'
    )
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(b'{"a": 1e3}\n'))
    profile_df = profile_json_fields(
        spark, [str(tmp_path / "plain.jsonl"), str(tmp_path / "packed.jsonl.gz")]
    )
    assert sorted(map(tuple, profile_df.collect())) == [
        ("packed", "a", 1, 1, "float"),
        ("plain", "a", 2, 3, "int,str"),
        ("plain", "b", 1, 3, "NoneType"),
    ]
