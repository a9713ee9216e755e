"""Plans that process review text: cleaning, tokenisation, sentiment and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from helpsift.functions.arrays import bigrams
from helpsift.functions.text import plain_words, punctuated_words
from helpsift.jobs import text as jobs
from helpsift.operators import sentiment, tfidf
from helpsift.operators.sentiment_rules import with_rule_based_sentiment
from helpsift.operators.text_features import (
    STYLE_FEATURES,
    with_content_words,
    remove_stop_words,
)
from helpsift.plans import sql
from helpsift.plans.tables import Tables


def text_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each review's text and compute word, sentence, punctuation and uppercase features."""
    tables = Tables(spark, data_dir)
    features = jobs.add_text_features(
        spark, tables.path("reviews"), tables.output("text_features")
    )
    return features.select("review_id", "cleaned_text", *STYLE_FEATURES)


TEXT_FEATURE_JOB_SQL = rf"""
WITH cleaned AS (
    SELECT review_id, coalesce(text, '') AS original,
        lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(original,
            '<[^>]+>', '', 'g'), 'http[^{sql.WHITESPACE_CHARS}]+|www[^{sql.WHITESPACE_CHARS}]+', '', 'g'),
            '[^\pL\pN_{sql.WHITESPACE_CHARS}.!?,-]', '', 'g'), '[{sql.WHITESPACE_CHARS}]+', ' ', 'g'), ' ')) AS cleaned_text
    FROM reviews
)
SELECT review_id, cleaned_text, (cleaned_text <> '')::INT AS has_text, length(cleaned_text)::INT AS text_length,
    len(regexp_extract_all(cleaned_text, '[^ ]+'))::INT AS word_count,
    len(regexp_extract_all(cleaned_text, '[.!?]+'))::INT AS sentence_count,
    {sql.safe_divide("text_length", "word_count")} AS avg_word_length,
    has_text * len(regexp_extract_all(original, '!'))::INT AS exclamation_count,
    has_text * len(regexp_extract_all(original, '[?]'))::INT AS question_count,
    coalesce(len(regexp_extract_all(original, '\p{{Lu}}')) / nullif(length(original), 0), 0) AS uppercase_ratio
FROM cleaned
"""


def sentiment_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's lexicon sentiment scores, sentiment category and alignment with the star rating."""
    tables = Tables(spark, data_dir)
    reviews_path, lexicon_path = tables.paths("reviews", "sentiment_lexicon")
    features = jobs.add_sentiment_features(
        spark, reviews_path, tables.output("sentiment"), lexicon_path
    )
    return features.select(
        "review_id", *sentiment.SENTIMENT_SCORES, *sentiment.SENTIMENT_FEATURES
    )


SENTIMENT_FEATURE_JOB_SQL = f"""
SELECT review_id, sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu,
    CASE WHEN c >= 0.05 THEN 'positive' WHEN c <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment_category,
    abs(c) AS sentiment_strength, (abs(c) >= 0.5)::INT AS is_polarized,
    if((c > 0.05 AND rating >= 4) OR (c < -0.05 AND rating <= 2), 1, 0) AS sentiment_rating_alignment,
    abs(2 * c + 3 - rating) AS sentiment_rating_gap
FROM (SELECT *, sentiment_compound AS c FROM {sql.with_sentiment()})
"""


def text_sentiment_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic feature table: cleaned text, sentiment scores, and length and rating features."""
    tables = Tables(spark, data_dir)
    reviews_path, lexicon_path = tables.paths("reviews", "sentiment_lexicon")
    features = jobs.add_first_features(
        spark, reviews_path, tables.output("first_features"), lexicon_path
    )
    return features.select("review_id", "clean_text", *jobs.BASIC_FEATURES)


TEXT_SENTIMENT_FEATURE_JOB_SQL = f"""
SELECT review_id, trim(regexp_replace({sql.NORMALIZED_TEXT}, '[^a-z0-9.,!?]+', ' ', 'g')) AS clean_text,
    sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu, {sql.REVIEW_LENGTH} AS review_length,
    ln(1 + review_length) AS review_length_log, (review_length > 100)::INT AS is_long_review,
    abs(rating - 3) AS rating_deviation
FROM {sql.with_sentiment()}
"""


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each review's text and score it by its distinct positive and negative keywords."""
    scored = sentiment.with_keyword_sentiment(Tables(spark, data_dir).texts())
    length_cols = ("char_count", "word_count", "avg_word_len", "is_long_review")
    return scored.select(
        "review_id", "cleaned_text", *length_cols, "sent_pos", "sent_neg", "sent_score"
    )


KEYWORD_SENTIMENT_SQL = f"""
SELECT review_id, if(text IS NULL, NULL, coalesce(array_to_string(words, ' '), '')) AS cleaned_text,
    length(cleaned_text)::INT AS char_count, len(words)::INT AS word_count,
    {sql.safe_divide("char_count", "word_count")} AS avg_word_len, (word_count >= 100)::INT AS is_long_review,
    len(list_intersect(words, {sentiment.POSITIVE_KEYWORDS}))::INT AS sent_pos,
    len(list_intersect(words, {sentiment.NEGATIVE_KEYWORDS}))::INT AS sent_neg,
    {sql.safe_divide("sent_pos - sent_neg", "word_count")} AS sent_score
FROM (SELECT *, {sql.PLAIN_WORDS} AS words FROM reviews)
"""


def rule_based_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score review sentiment with rules for negation, intensifiers, contrast, uppercase, punctuation and emoticons."""
    tables = Tables(spark, data_dir)
    scored = with_rule_based_sentiment(tables.texts(), tables.lexicon())
    category = sentiment.sentiment_category(col("sentiment_compound")).alias(
        "sentiment_category"
    )
    return scored.select("review_id", *sentiment.SENTIMENT_SCORES, category)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenise each review, removing stop words."""
    tables = Tables(spark, data_dir)
    tokenised = with_content_words(tables.texts(), tables.read("stop_words"))
    return tokenised.select("review_id", "clean_tokens", "token_count")


_CONTENT_WORDS_SQL = sql.without_stop_words("[a-z0-9]{2,}")

REVIEW_TOKENS_SQL = f"SELECT review_id, tokens AS clean_tokens, len(tokens)::INT AS token_count FROM {_CONTENT_WORDS_SQL}"


def bigram_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bigram vocabulary with document frequencies and IDF weights."""
    tables = Tables(spark, data_dir)
    tokenised = with_content_words(tables.texts(), tables.read("stop_words"))
    with_bigrams = tokenised.withColumn("pairs", bigrams(col("clean_tokens")))
    return tfidf.fit_term_weights(
        with_bigrams, "pairs", with_total_count=True
    ).withColumnRenamed("term", "bigram")


BIGRAM_IDF_SQL = f"""
SELECT bigram, count(DISTINCT review_id) AS doc_freq, count(*) AS total_count,
    ln(((SELECT count(*) FROM reviews) + 1) / (doc_freq + 1)) AS idf
FROM (
    SELECT review_id, unnest(list_transform(tokens[2:], lambda word, i: tokens[i] || ' ' || word)) AS bigram
    FROM {_CONTENT_WORDS_SQL}
)
GROUP BY bigram HAVING doc_freq >= 5
"""


def tfidf_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit term weights on the training reviews and return per-term TF-IDF values for the test reviews."""
    tables = Tables(spark, data_dir)
    weights_path = tables.output("term_weights")
    jobs.learn_term_weights(spark, tables.path("reviews"), weights_path)
    return jobs.weigh_terms(spark, tables.path("test_reviews"), weights_path)


TFIDF_FIT_APPLY_SQL = f"""
SELECT review_id, term, count(*)::INT AS term_count, doc_freq,
    count(*) * ln(((SELECT count(*) FROM reviews) + 1) / (doc_freq + 1)) AS tfidf
FROM (SELECT review_id, unnest({sql.PLAIN_WORDS}) AS term FROM test_reviews)
JOIN (
    SELECT term, count(DISTINCT review_id) AS doc_freq
    FROM (SELECT review_id, unnest({sql.PLAIN_WORDS}) AS term FROM reviews) GROUP BY term HAVING doc_freq >= 5
) USING (term)
GROUP BY review_id, term, doc_freq
"""


def hashed_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's fixed-size sparse TF-IDF vector as hash buckets, counts and weights."""
    documents = (
        Tables(spark, data_dir)
        .texts()
        .withColumn("words", plain_words(col("review_text")))
    )
    return tfidf.compute_hashed_tfidf_components(documents, "words")


def tfidf_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token counts, sparsity and TF-IDF norms per class to check the text features before training."""
    tables = Tables(spark, data_dir)
    tokens = punctuated_words(col("review_text"))
    return tfidf.diagnose_tfidf(
        remove_stop_words(tables.texts(), tokens, tables.read("stop_words"), "terms"),
        "terms",
    )


TFIDF_DIAGNOSTICS_SQL = f"""
WITH documents AS {sql.without_stop_words("[a-z0-9.,!?]+")},
counts AS (
    SELECT review_id, term, count(*) AS n FROM (SELECT review_id, unnest(tokens) AS term FROM documents) GROUP BY ALL
), vocabulary AS (
    SELECT term, ln(((SELECT count(*) FROM reviews) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term HAVING count(*) >= 5
), vectors AS (
    SELECT review_id, sqrt(sum((n * idf) ** 2)) AS norm, count_if(idf <> 0) AS nonzero
    FROM counts JOIN vocabulary USING (term) GROUP BY review_id
)
SELECT (helpful_vote > 0)::INT AS is_helpful, count(*) AS review_count,
    avg(len(tokens)) AS avg_tokens, stddev_samp(len(tokens)) AS std_tokens,
    avg(coalesce(norm, 0)) AS avg_norm, stddev_samp(coalesce(norm, 0)) AS std_norm,
    avg(coalesce(nonzero, 0)) AS avg_nonzero, (SELECT count(*) FROM vocabulary) AS vocabulary_size
FROM documents LEFT JOIN vectors USING (review_id) GROUP BY is_helpful
"""


def text_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the test reviews' monthly out-of-vocabulary rate and TF-IDF centroid similarity to the training set."""
    tables = Tables(spark, data_dir)
    return jobs.detect_text_drift(
        spark,
        tables.path("test_reviews"),
        tables.output("drift"),
        tables.path("reviews"),
    )


TEXT_DRIFT_REPORT_SQL = f"""
WITH known AS (
    SELECT term, ln(((SELECT count(*) FROM reviews) + 1) / (count(DISTINCT review_id) + 1)) AS idf, count(*) AS seen
    FROM (SELECT review_id, unnest({sql.PLAIN_WORDS}) AS term FROM reviews)
    GROUP BY term HAVING count(DISTINCT review_id) >= 5
), grouped AS (
    SELECT unnest([coalesce(strftime(epoch_ms(timestamp_ms), '%Y-%m'), 'unknown'), 'all']) AS review_month,
        {sql.PLAIN_WORDS} AS words
    FROM test_reviews
), counts AS (
    SELECT review_month, term, count(*) AS n FROM (SELECT review_month, unnest(words) AS term FROM grouped) GROUP BY ALL
), drift AS (
    SELECT review_month, coalesce(sum(n) FILTER (idf IS NULL), 0) / sum(n) AS unknown_share,
        sum(n * idf * seen * idf) / nullif(sqrt(sum((n * idf) ** 2) * (SELECT sum((seen * idf) ** 2) FROM known)), 0)
            AS centroid_similarity
    FROM counts LEFT JOIN known USING (term) GROUP BY review_month
)
SELECT * FROM (SELECT review_month, count(*) AS review_count, sum(len(words))::BIGINT AS token_count
               FROM grouped GROUP BY review_month) LEFT JOIN drift USING (review_month)
"""
