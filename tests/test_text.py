"""Tests for rule-based sentiment, hashed TF-IDF and the text feature jobs. The review texts are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.ml.feature import HashingTF

from helpsift.errors import InputError
from helpsift.jobs import text as jobs
from helpsift.operators.sentiment_rules import with_rule_based_sentiment
from helpsift.operators.text_features import STYLE_FEATURES
from helpsift.plans import sql
from helpsift.plans import text as plans
from tests.compare import connect
from tests.support import frame, read_json, records, write_parquet, table

GOOD, BAD = 1.9, -2.5
VALENCE_SUMS = {
    "the plot": 0,
    "good": GOOD,
    "not good": -0.74 * GOOD,
    "it isn’t all that good": -0.74 * GOOD,
    "not one two three good": GOOD,
    "why not? good": GOOD,
    "very good": GOOD + 0.293,
    "really very bad": BAD - 0.293 - 0.95 * 0.293,
    "slightly bad": BAD + 0.293,
    "not very good": -0.74 * (GOOD + 0.293),
    "a GOOD plot": GOOD + 0.733,
    "A GOOD PLOT": GOOD,
    "good but bad": 0.5 * GOOD + 1.5 * BAD,
    "good!!": GOOD + 2 * 0.292,
    "bad!!!!!!!": BAD - 4 * 0.292,
    "bad??": BAD - 2 * 0.18,
    "the plot!!!": 0,
    "the plot :-(": -2,
    "the plot :D 👍": 4.5,
    "note:disc <a title='bad'> http://bad.example": 0,
}


def test_sentiment_rules_match_hand_computed_scores(spark, awkward):
    texts_df = frame(spark, "review_text string", zip(VALENCE_SUMS))
    scored_pdf = table(
        with_rule_based_sentiment(texts_df, awkward.lexicon()), "review_text"
    )
    expected = {
        text: total / math.sqrt(total * total + 15)
        for text, total in VALENCE_SUMS.items()
    }
    assert scored_pdf.sentiment_compound.to_dict() == pytest.approx(expected)
    raw_scores = [0.5 * GOOD + 1, 1 - 1.5 * BAD, 1]
    assert list(scored_pdf.loc["good but bad"])[1:] == pytest.approx(
        [score / sum(raw_scores) for score in raw_scores]
    )


def test_sentiment_rules_accept_custom_modifier_and_emoticon_tables(
    spark, awkward, tmp_path
):
    valence_sums = {
        "sehr good": GOOD + 0.5,
        "very good": GOOD,
        "nie good": -0.74 * GOOD,
        "aber bad ^_^": 1.5 * (BAD + 1),
    }
    modifiers = [
        ("sehr", "booster", 0.5),
        ("nie", "negation", 0.0),
        ("aber", "contrast", 0.0),
    ]
    tables = {
        "reviews": frame(spark, "text string", zip(valence_sums)),
        "modifiers": frame(
            spark, "word string, kind string, strength double", modifiers
        ),
        "emoticons": frame(spark, "emoticon string, valence double", [("^_^", 1.0)]),
        "lexicon": awkward.lexicon(),
    }
    paths = {name: write_parquet(df, tmp_path / name) for name, df in tables.items()}
    scored_pdf = table(
        jobs.add_sentiment_features(
            spark, output=str(tmp_path / "out"), rules=True, **paths
        ),
        "text",
    )
    expected = {
        text: total / math.sqrt(total * total + 15)
        for text, total in valence_sums.items()
    }
    assert scored_pdf.sentiment_compound.to_dict() == pytest.approx(expected)


def test_rule_based_scores_are_complete_and_in_range(spark, awkward):
    scored_pdf = table(plans.rule_based_sentiment(spark, awkward.folder), "review_id")
    proportions_pdf = scored_pdf[["sentiment_pos", "sentiment_neg", "sentiment_neu"]]
    assert len(scored_pdf) == 360 and scored_pdf.notna().all(axis=None)
    assert (
        scored_pdf.sentiment_compound.abs().max() <= 1
        and proportions_pdf.min(axis=None) >= 0
    )
    assert list(proportions_pdf.sum(axis=1)) == pytest.approx([1] * 360)


def test_rule_based_sentiment_correlates_with_star_rating(spark, sample):
    scored_pdf = table(
        plans.rule_based_sentiment(spark, sample.folder).join(
            sample.read("reviews"), "review_id"
        )
    )
    assert scored_pdf.sentiment_compound.corr(scored_pdf.rating) > 0.5


def test_hashed_tfidf_vectors_match_python_reference(spark, awkward):
    tokens_by_review = dict(
        connect(awkward.folder)
        .execute(f"SELECT review_id, {sql.PLAIN_WORDS} FROM reviews")
        .fetchall()
    )
    hashing_tf = HashingTF(numFeatures=20_000)
    bucket_by_token = {
        token: hashing_tf.indexOf(token)
        for token in set().union(*tokens_by_review.values())
    }
    term_freq_by_review = {
        review_id: Counter(map(bucket_by_token.get, tokens))
        for review_id, tokens in tokens_by_review.items()
    }
    doc_freq = Counter(
        bucket for term_freq in term_freq_by_review.values() for bucket in term_freq
    )
    idf = {
        bucket: math.log(361 / (count + 1)) if count >= 5 else 0
        for bucket, count in doc_freq.items()
    }

    for row in records(plans.hashed_tfidf_vectors(spark, awkward.folder)):
        term_freq = term_freq_by_review.pop(row["review_id"])
        assert row["token_count"] == term_freq.total()
        assert list(zip(row["buckets"], row["bucket_counts"], strict=True)) == sorted(
            term_freq.items()
        )
        assert row["weights"] == pytest.approx(
            [term_freq[bucket] * idf[bucket] for bucket in sorted(term_freq)]
        )
    assert not term_freq_by_review


def test_missing_text_column_yields_zero_features_and_fails_sentiment_scoring(
    spark, awkward, tmp_path, caplog
):
    input_path = write_parquet(frame(spark, "id int", [(1,)]), tmp_path / "in")
    (row,) = records(jobs.add_text_features(spark, input_path, str(tmp_path / "out")))
    assert (
        row == {"id": 1, "cleaned_text": "", **dict.fromkeys(STYLE_FEATURES, 0)}
        and "text column" in caplog.text
    )
    for text_column in (None, "body"):
        with pytest.raises(InputError, match="sentiment scoring needs"):
            lexicon_path = awkward.path("sentiment_lexicon")
            jobs.add_sentiment_features(
                spark,
                input_path,
                str(tmp_path / "out"),
                lexicon_path,
                text_column=text_column,
            )


def test_text_features_support_text_column_override_and_append_mode(spark, tmp_path):
    input_path = write_parquet(
        frame(spark, "text string, note string", [("one", "one two")]), tmp_path / "in"
    )
    jobs.add_text_features(spark, input_path, str(tmp_path / "out"))
    combined_df = jobs.add_text_features(
        spark, input_path, str(tmp_path / "out"), "append", text_column="note"
    )
    assert sorted(table(combined_df).word_count) == [1, 2]


def test_add_first_features_writes_partitioned_table_and_summary_stats(
    spark, awkward, tmp_path
):
    reviews_path, lexicon_path = awkward.paths("reviews", "sentiment_lexicon")
    features_pdf = table(
        jobs.add_first_features(spark, reviews_path, str(tmp_path), lexicon_path)
    )
    assert (
        tmp_path / "year=2022" / "month=12"
    ).is_dir() and "verified_purchase" in features_pdf
    for feature_summary in read_json(tmp_path / "_report.json")["features"]:
        name, *stats = feature_summary.values()
        assert stats == pytest.approx(
            list(features_pdf[name].agg(["count", "mean", "std", "min", "max"]))
        )
