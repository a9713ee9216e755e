"""DuckDB SQL fragments shared by the plan definitions."""

from __future__ import annotations

# Regex character class contents for Unicode whitespace; [:space:] alone only matches ASCII.
WHITESPACE_CHARS = r"[:space:]\x{85}\p{Z}"

REVIEW_LENGTH = "(1 + len(regexp_extract_all(coalesce(text, ''), '[[:space:]]+')))::INT"

NORMALIZED_TEXT = rf"""regexp_replace(regexp_replace(regexp_replace(lower(coalesce(text, '')),
    '<[^>]+>', ' ', 'g'), 'http[^{WHITESPACE_CHARS}]+|www\.[^{WHITESPACE_CHARS}]+', ' ', 'g'), '[^{WHITESPACE_CHARS}]+@[^{WHITESPACE_CHARS}]+', ' ', 'g')"""

PLAIN_WORDS = r"""regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(text, '')),
    'https?://[^[:space:]]+|www\.[^[:space:]]+', ' ', 'g'), '[^[:space:]]+@[^[:space:]]+\.[^[:space:]]+', ' ', 'g'),
    '<[^>]+>', ' ', 'g'), '[a-z0-9_]+')"""

CATALOG = """(
    SELECT * REPLACE (try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS price) FROM products
)"""

LABELLED_SCORES = """(
    SELECT s.model_name, s.probability, t.*, (t.helpful_vote > 0)::INT AS is_helpful
    FROM (SELECT DISTINCT * FROM model_scores WHERE probability BETWEEN 0 AND 1) s JOIN test_reviews t USING (review_id)
)"""


def joined(reviews_table: str = "reviews") -> str:
    """Return a subquery that adds the label, review length and product fields to reviews."""
    return f"""(
        SELECT r.*, (helpful_vote > 0)::INT AS is_helpful, {REVIEW_LENGTH} AS review_length,
            p.title AS product_title, p.store, p.main_category, p.price, p.average_rating, p.rating_number
        FROM {reviews_table} r LEFT JOIN {CATALOG} p USING (parent_asin)
    )"""


def with_sentiment(reviews_table: str = "reviews", text_col: str = "text") -> str:
    """Return a subquery that adds ``token_count`` and the four sentiment scores to reviews."""
    return f"""(
        WITH hits AS (
            SELECT words, sum(valence)::DOUBLE AS t, count_if(valence > 0) AS pos, count_if(valence < 0) AS neg
            FROM (SELECT words, unnest(regexp_extract_all(words, '[a-z]+')) AS word
                  FROM (SELECT DISTINCT lower({text_col}) AS words FROM {reviews_table})) JOIN sentiment_lexicon USING (word)
            GROUP BY words
        )
        SELECT r.*, len(regexp_extract_all(lower(coalesce({text_col}, '')), '[a-z]+')) AS token_count,
            coalesce(t / sqrt(t * t + 15), 0) AS sentiment_compound,
            coalesce(pos / token_count, 0) AS sentiment_pos, coalesce(neg / token_count, 0) AS sentiment_neg,
            coalesce((token_count - pos - neg) / token_count, 1) AS sentiment_neu
        FROM {reviews_table} r LEFT JOIN hits ON lower({text_col}) = words
    )"""


def without_stop_words(pattern: str) -> str:
    """Return a subquery of training reviews with ``tokens``: pattern matches in normalized text, minus stop words."""
    return f"""(
        SELECT r.*, regexp_extract_all({NORMALIZED_TEXT}, '{pattern}') AS words,
            list_filter(words, lambda word: NOT list_contains(stops, word)) AS tokens
        FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stops FROM reviews) r
    )"""


def with_margin(reviews_table: str) -> str:
    """Return a subquery that adds the stored linear model's ``margin`` to reviews."""
    intercept, rating_weight, length_weight = (
        f"coalesce((SELECT weight FROM model_weights WHERE feature = '{feature}'), 0)"
        for feature in ("intercept", "rating", "review_length")
    )
    return f"""(
        WITH tokens AS (SELECT review_id, unnest(regexp_extract_all(lower(text), '[^[:space:]]+')) AS w FROM {reviews_table})
        SELECT *, {intercept} + {rating_weight} * coalesce(rating, 0) + {length_weight} * {REVIEW_LENGTH} + coalesce(terms, 0) AS margin
        FROM {reviews_table} LEFT JOIN (
            SELECT review_id, sum(weight) AS terms FROM tokens JOIN model_weights ON feature = 'term:' || w GROUP BY ALL
        ) USING (review_id)
    )"""


def json_objects(lines_table: str) -> str:
    """Return a subquery that parses each raw line into ``j``, which is null unless the line is a JSON object."""
    return f"""(
        SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^[[:space:]]*[{{]') THEN line::JSON END AS j
        FROM {lines_table}
    )"""


def lower_median(expr: str) -> str:
    """Return an aggregate expression for the lower median: rank ceil(n/2) among the n non-null values."""
    return f"list_sort(list({expr}), 'ASC', 'NULLS LAST')[(count({expr}) + 1) // 2]"


def safe_divide(numerator: str, denominator: str, default: str = "0") -> str:
    """Return a division expression that falls back to ``default`` for a zero denominator or a null operand."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), {default})"


PARSED_REVIEWS = f"""(
    SELECT line_no, line, j, j ->> 'asin' AS asin, j ->> 'user_id' AS user_id, j ->> 'parent_asin' AS product_id,
        text AS review_text, try_cast(j ->> 'rating' AS DOUBLE) AS star_rating,
        try_cast(j ->> 'helpful_vote' AS BIGINT) AS helpful_votes,
        epoch_ms(floor(try_cast(j ->> 'timestamp' AS BIGINT) / 1000)::BIGINT * 1000) AS ts,
        year(ts)::INT AS year, month(ts)::INT AS month,
        {REVIEW_LENGTH} AS review_length, (helpful_votes > 0)::INT AS is_helpful
    FROM (SELECT *, j ->> 'text' AS text FROM {json_objects("review_lines")})
)"""
