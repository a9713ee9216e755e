"""A small synthetic test dataset in the standard layout. All rows, URLs, emails and malformed lines are fictitious."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from helpsift.plans import tables

Row = dict[str, Any]

SCHEMAS = tables.SCHEMAS | {
    "shop_reviews": (
        "id bigint, customer_id bigint, item_id string, stars int, item_price double, content string, "
        "review_body string, photo_count int, text_version int, total_votes bigint, posted_at timestamp"
    )
}

LEXICON = {
    "good": 1.9,
    "great": 3.1,
    "bad": -2.5,
    "dull": -0.6,
    "okay": 0.1,
    "gift": 0.2,
    "slow": -0.3,
    "average": 0.0,
}
STOP_WORDS = ("the", "a", "is", "it", "and")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "!!!",
    "😀👍",
    "okay gift slow",
    "GREAT",
    " leading and trailing ",
    "no break em\u0085next\x0bvertical\x0cfeed",
    "<b>Good</b>ness<br/>bad <unclosed tag",
    "see HTTP://shop.example/a?b=1 or www.shop.example now, www. http",
    "ht<i>tp://joined.example stays",
    "mail me@shop.example, not @handle or a@b",
    "Café crème brûlée ΑΒΓ Привет 中文 ٣ x_y don't é",
    "Really?! Yes... it is good. Is it? -- it is, and it is",
    "x" * 3_000,
    "the good the good the good " * 40,
)
_WORDS = (
    *LEXICON,
    *STOP_WORDS,
    "disc",
    "plot",
    "sound",
    "cast",
    "ending.",
    "4k",
    "Why?",
)
_PRICES = (
    None,
    "12.99",
    "$1,299.00",
    "from 8.49",
    " 9.95 USD",
    "$5.00 - $13.00",
    "0.0",
    "—",
    "",
    ".",
    "20",
    "55.5",
)
_CATEGORIES = ("Discs", "Discs", "Discs", "discs", "Discs ", "", "Unknown", None)
_MALFORMED_LINES = (
    "",
    "   ",
    "\t",
    "null",
    "42",
    "[]",
    '[{"asin": "A"}]',
    "<html>timeout</html>",
    '{"asin": "A", "rat',
)


def generate_edge_case_tables() -> dict[str, list[Row]]:
    """Generate rows for every table, skewed so that one user and one product each have a third of the reviews."""
    rng = random.Random(7)
    train_reviews = reviews(rng, 1, 360)
    test_reviews = reviews(rng, 1_001, 150)
    catalog = products(rng)
    term_weights = {
        f"term:{word.lower()}": rng.uniform(-0.5, 0.5) for word in _WORDS
    } | {"term:the": 9.0, "term:😀👍": -800.0}
    weights = {"intercept": 0.3, "rating": -0.4, "review_length": 0.01, **term_weights}
    return {
        "reviews": train_reviews,
        "test_reviews": test_reviews,
        "products": catalog,
        "review_lines": _number_lines(review_lines(rng, 300)),
        "product_lines": _number_lines(product_lines(rng, catalog)),
        "shop_reviews": _generate_shop_reviews(rng),
        "model_scores": _generate_model_scores(rng, test_reviews),
        "model_outputs": _generate_model_outputs(),
        "submission_rows": _generate_submission_rows(rng, test_reviews),
        "sentiment_lexicon": [
            {"word": word, "valence": Decimal(str(valence))}
            for word, valence in LEXICON.items()
        ],
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "model_weights": [
            {"feature": feature, "weight": weight}
            for feature, weight in weights.items()
        ],
    }


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[Row]]) -> str:
    """Write each table as Parquet in the data directory and return the directory path."""
    for name, rows in rows_by_table.items():
        write_rows(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(data_dir)


def write_rows(path: Path, rows: Sequence[Row], schema: str) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema))),
        path,
    )


def reviews(rng: random.Random, first_id: int, count: int) -> list[Row]:
    """Generate reviews. Helpful ones tend to be longer, have lower ratings and contain the word 'transfer'."""
    rows = []
    for index in range(count):
        is_helpful = rng.random() < 0.3
        words = rng.choices(
            _WORDS, k=rng.randint(8, 130) if is_helpful else rng.randint(1, 40)
        )
        text = " ".join([*words, *["transfer"] * (is_helpful and rng.random() < 0.7)])
        product_id = "P0" if index % 3 == 0 else f"P{rng.randrange(44)}"
        row = {
            "asin": product_id + rng.choice(["", "v"]),
            "parent_asin": product_id,
            "user_id": "U0" if index % 3 == 1 else f"U{rng.randrange(150)}",
            "rating": _maybe_null(
                rng,
                rng.choice(
                    [1.0, 2.0, 3.0, 5.0] if is_helpful else [2.0, 4.0, 4.5, 5.0, 5.0]
                ),
            ),
            "title": _maybe_null(rng, ""),
            "text": EDGE_CASE_TEXTS[index] if index < len(EDGE_CASE_TEXTS) else text,
            "images": _maybe_null(rng, []),
            "timestamp_ms": _maybe_null(
                rng,
                rng.choice(
                    [-1, 1_672_531_199_999, 1_672_531_200_000 + index * 9_000_000]
                ),
            ),
            "helpful_vote": rng.choice([1, 2, 6, 400]) if is_helpful else 0,
            "verified_purchase": _maybe_null(rng, index % 4 > 0),
        }
        rows.append(
            {**(rows[-1] if index % 25 == 24 else row), "review_id": first_id + index}
        )
    return rows


def products(rng: random.Random) -> list[Row]:
    """Generate a catalog that omits some reviewed products and has one unpriced and one unrated category."""
    base_products = [
        {
            "parent_asin": f"P{index}",
            "title": _maybe_null(rng, f"Title {index}"),
            "main_category": _CATEGORIES[index % len(_CATEGORIES)],
            "store": None if index % 9 == 5 else "Main Store",
            "price": _PRICES[(index + 1) % len(_PRICES)],
            "average_rating": _maybe_null(
                rng, rng.choice([1.5, 2.0, 3.0, 4.0, 4.4, 4.5])
            ),
            "rating_number": _maybe_null(rng, rng.choice([0, 3, 12, 90_000])),
            "categories": _maybe_null(rng, []),
            "features": ["90 min"],
        }
        for index in range(38)
    ]
    unpriced = {
        "parent_asin": "P38",
        "main_category": "Unpriced",
        "average_rating": 2.5,
    }
    unrated = {"parent_asin": "P39", "main_category": "Unrated", "price": "7"}
    return [*base_products, unpriced, unrated, {"parent_asin": "never reviewed"}]


def review_lines(rng: random.Random, count: int) -> list[str]:
    """Generate raw review JSON lines with missing keys, quoted and unparseable numbers, and malformed lines."""
    lines = []
    for row in reviews(rng, 1, count):
        record = {**row, "timestamp": row["timestamp_ms"], "extra": {"text": "nested"}}
        key_to_corrupt = rng.choice(
            ["rating", "helpful_vote", "timestamp", *[None] * 12]
        )
        if key_to_corrupt:
            record[key_to_corrupt] = rng.choice(
                [str(record[key_to_corrupt]), "many", None]
            )
        dropped_keys = {
            "review_id",
            "timestamp_ms",
            rng.choice(["text", "parent_asin", "rating", *[None] * 20]),
        }
        payload = {
            name: value for name, value in record.items() if name not in dropped_keys
        }
        lines.append(json.dumps(payload, ensure_ascii=rng.random() < 0.5))
    return [*lines[:20], *_MALFORMED_LINES, "{}", *lines[20:], lines[30]]


def product_lines(rng: random.Random, catalog: Sequence[Row]) -> list[str]:
    """Generate raw product JSON lines with conflicting nested keys, numeric prices, recrawls and malformed lines."""
    details = {
        "price": 1,
        "No. of discs": 2.0,
        "Sizes": [{"cm": 12}, [{"cm": "?"}]],
        "sizes": {"title": None},
    }
    first_crawl = [
        {**product, "details": details if index % 2 else {}}
        for index, product in enumerate(catalog)
    ]
    second_crawl = [
        {**product, "price": rng.choice([4.5, 30, None]), "rating_number": "17"}
        for product in catalog[:6]
    ]
    missing_id_records = [
        {"title": "no key"},
        {"parent_asin": None, "price": 99},
        {"parent_asin": "", "average_rating": "high"},
    ]
    return [
        *map(json.dumps, first_crawl),
        *_MALFORMED_LINES,
        *map(json.dumps, [*second_crawl, *missing_id_records]),
    ]


def _generate_shop_reviews(rng: random.Random) -> list[Row]:
    rows = [
        {
            "id": review["review_id"],
            "customer_id": _maybe_null(rng, 7_000_000_000 + rng.randrange(9)),
            "item_id": _maybe_null(rng, review["asin"]),
            "stars": _maybe_null(rng, rng.randint(1, 5)),
            "item_price": _maybe_null(rng, rng.choice([0.0, 2.5, 300.0])),
            "content": "teaser",
            "review_body": review["text"],
            "photo_count": _maybe_null(rng, 0),
            "text_version": _maybe_null(rng, 1),
            "total_votes": _maybe_null(rng, 3),
        }
        for review in reviews(rng, 2_000_000_001, 90)
    ]
    return rows + [rows[20]] * 40


def _generate_model_scores(
    rng: random.Random, test_reviews: Sequence[Row]
) -> list[Row]:
    def sample_score(model: str) -> float | None:
        score = rng.choice(
            [
                None,
                -0.1,
                1.1,
                0.0,
                0.1,
                0.3,
                0.5,
                0.58,
                0.7,
                0.9,
                1.0,
                1.0,
                *[rng.random()] * 6,
            ]
        )
        return round(score, 1) if score and model == "coarse" else score

    ids = [999, *(review["review_id"] for review in test_reviews)]
    scores = [
        (review_id, model, sample_score(model))
        for model in ("logreg", "boosted", "coarse")
        for review_id in ids
    ]
    for review in test_reviews[:30]:
        scores.append(
            (
                review["review_id"],
                "all helpful" if review["helpful_vote"] else "none helpful",
                rng.random(),
            )
        )
    return [
        {"review_id": i, "model_name": model, "probability": p}
        for i, model, p in scores + scores[::7]
    ]


def _generate_model_outputs() -> list[Row]:
    probabilities = (None, [], [0.2], [0.7, 0.3], [0.5, None], [0.1, 0.2, 0.7])
    margins = (
        None,
        [],
        [0.4],
        [-900.0],
        [450.0, -450.0],
        [-800.0, 800.0],
        [None, 1.0],
        [1.0, 2.0, 9.0],
    )
    pairs = [
        (probability, margin) for probability in probabilities for margin in margins
    ]
    return [
        {"review_id": i, "probability": p, "raw_prediction": z}
        for i, (p, z) in enumerate(pairs, start=1_001)
    ]


def _generate_submission_rows(
    rng: random.Random, test_reviews: Sequence[Row]
) -> list[Row]:
    ids = [review["asin"] for review in test_reviews[:100]] + [
        None,
        None,
        "",
        "p0",
        " P0",
        'say "P0", twice',
    ]
    scores = (None, -0.2, 1.3, 0.0, 0.3, 0.5, 0.7, 1.0)
    return [
        {
            "line_no": 3 * index + 1,
            "review_id": review_id,
            "probability_helpful": rng.choice([*scores, *[rng.random()] * 8]),
        }
        for index, review_id in enumerate(rng.sample(ids, len(ids)))
    ]


def _number_lines(lines: Sequence[str]) -> list[Row]:
    return [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _maybe_null(rng: random.Random, value: Any) -> Any:
    return None if rng.random() < 0.1 else value
