"""Tests for language identification: held-out accuracy, out-of-place distance and filtering."""

import zlib
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col

from helpsift.llm import queries
from helpsift.llm.language_id import LanguageIdentifier, fit_profiles
from tests.llm.support import (
    documents,
    edge_case_rows,
    read_table_rows,
    count_tuples,
    with_conflicting_columns,
)
from tests.support import evaluate_expression, frame, write_parquet

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_TEXTS = {
    "en": "The weather was rather cold, and then the other three went through the northern woods.",
    "de": "Die Straße führt über eine schöne Brücke, und die Kinder gehen durch den dichten Wald.",
    "ru": "Погода была довольно холодной, и потом дети пошли через северный лес.",
}


def reference_profile(text, size):
    padded_words = [
        f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [(1, text, lang) for lang, text in TRAINING_TEXTS.items()]
    rows += [(2, "unlabelled", None), (None, None, "xx"), (3, "1", "yy")]
    return with_conflicting_columns(frame(spark, LABELLED_SCHEMA, rows))


def test_held_out_documents_are_identified(spark, sample):
    labels = dict(read_table_rows(sample.folder, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, sample.folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) / len(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        doc_id for doc_id in range(20) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    labels = {doc_id: "de" if doc_id in held_out_ids else "en" for doc_id in range(20)}
    rows = [(doc_id, TRAINING_TEXTS[lang], lang) for doc_id, lang in labels.items()]
    write_parquet(frame(spark, LABELLED_SCHEMA, rows), tmp_path / "documents.parquet")
    assert held_out_ids and count_tuples(
        queries.language_predictions(spark, str(tmp_path)), "lang_pred"
    ) == {("en",): 20}


def test_score_is_derived_from_out_of_place_distance(spark, lessons):
    profiles = {
        lang: reference_profile(text, 60) for lang, text in TRAINING_TEXTS.items()
    }

    def reference_prediction(text):
        text_profile = reference_profile(text, 20)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 60
                    for rank, ngram in enumerate(text_profile)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return {
            "lang": lang,
            "score": pytest.approx(1 - distance / (60 * len(text_profile))),
        }

    texts = [
        "THEN the brother",
        "Über die Wälder",
        "холодный лес",
        "x",
        "東京",
        "the " * 50_000,
    ]
    identifier = LanguageIdentifier(fit_profiles(lessons, 60), text_profile_size=20)
    assert evaluate_expression(spark, identifier.identify(col("value")), texts) == list(
        map(reference_prediction, texts)
    )
    non_alphabetic = [None, "", "12 ?", "\u0301"]
    assert (
        evaluate_expression(spark, identifier.identify(col("value")), non_alphabetic)
        == [{"lang": "und", "score": 0}] * 4
    )


def test_rejects_only_texts_matching_no_language(spark, lessons):
    rows = [
        (1, "東京都"),
        (2, "лес"),
        (3, "12345"),
        *edge_case_rows("Another winter")[:4],
        (4, "one"),
        (4, "one"),
    ]
    docs = documents(spark, rows)
    identified_df = LanguageIdentifier(fit_profiles(lessons)).keep_identified(docs)
    assert identified_df.dtypes == docs.dtypes and count_tuples(
        identified_df, "doc_id"
    ) == {(2,): 1, (4,): 2}

    untrained = LanguageIdentifier(fit_profiles(lessons.limit(0)))
    assert count_tuples(untrained.keep_identified(docs), "doc_id") == {
        (1,): 1,
        (2,): 1,
        (4,): 2,
    }
    assert evaluate_expression(spark, untrained.identify(col("value")), ["text"]) == [
        {"lang": "und", "score": 0}
    ]
