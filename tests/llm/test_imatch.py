"""Tests for I-Match lexicon construction, signatures and fingerprint similarity."""

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from helpsift.llm.imatch import (
    IDF_BAND,
    SUBSETS,
    Fingerprinter,
    build_lexicon,
    fingerprint_similarity,
)
from helpsift.operators import dictionary
from tests.llm.support import documents, edge_case_rows, prose, count_tuples
from tests.support import frame, physical_plan

CORPUS = [
    ["the", f"only{seed}", *prose(seed, 150, vocabulary=1000)] for seed in range(200)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate(map(" ".join, CORPUS))))


def fingerprints(spark, lexicon, texts):
    fingerprinted_df = Fingerprinter(lexicon).with_fingerprint(
        documents(spark, enumerate(texts))
    )
    return [row.fingerprint for row in fingerprinted_df.orderBy("doc_id").collect()]


def test_lexicon_matches_idf_band_and_first_signature_hashes_sorted_terms(
    spark, lexicon
):
    doc_freqs = Counter(term for terms in CORPUS for term in set(terms))
    band_terms = {
        term
        for term, count in doc_freqs.items()
        if count > 1 and IDF_BAND[0] <= math.log(200 / count) <= IDF_BAND[1]
    }
    assert {
        row.term for row in lexicon.collect()
    } == band_terms and "the" not in band_terms

    signatures = fingerprints(spark, lexicon, [" ".join(CORPUS[0])])[0].split(":")
    assert (
        signatures[0]
        == hashlib.sha256(
            " ".join(sorted(band_terms & set(CORPUS[0]))).encode()
        ).hexdigest()
    )
    assert len(signatures) == SUBSETS + 1


def test_similarity_decreases_as_texts_diverge(spark, lexicon):
    def make_variants(original, other):
        noisy = [word.upper() for word in reversed(original)] + ["the", "typo"]
        return [
            original,
            noisy,
            original[:-2] + other[-2:],
            original[:100] + other[100:],
            other,
        ]

    texts = [
        " ".join(tokens)
        for i in range(20)
        for tokens in make_variants(CORPUS[i], CORPUS[i + 20])
    ]
    doc_fingerprints = fingerprints(spark, lexicon, texts)
    pair_rows = [
        (i % 5, doc_fingerprints[i - i % 5], doc_fingerprints[i]) for i in range(100)
    ]
    pairs_df = frame(spark, "step int, one string, other string", pair_rows)
    means = (
        pairs_df.groupBy("step")
        .agg(avg(fingerprint_similarity(col("one"), col("other"))))
        .orderBy("step")
        .collect()
    )
    identical, noisy, edited, rewritten, unrelated = (mean for _, mean in means)
    assert identical == noisy == 1 > edited > 0.5 > rewritten > 0.05 > unrelated


@pytest.mark.parametrize("inline_words", [10, 50_000])
def test_edge_case_fingerprints_are_independent_of_inline_threshold(
    spark, lexicon, monkeypatch, inline_words
):
    rows = edge_case_rows(" ".join(CORPUS[0]))
    expected = fingerprints(spark, lexicon, [text for _, text in rows])
    assert (
        len(set(expected[:4])) == len(set(expected[-3:])) == 1
        and len(set(expected)) == 6
    )

    monkeypatch.setattr(dictionary, "MAX_INLINE_WORDS", inline_words)
    fingerprinted_df = Fingerprinter(lexicon).with_fingerprint(documents(spark, rows))
    assert count_tuples(fingerprinted_df, "doc_id", "fingerprint", "terms") == Counter(
        (doc_id, fingerprint, "terms")
        for (doc_id, _), fingerprint in zip(rows, expected, strict=True)
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(fingerprinted_df))


def test_empty_corpus_yields_usable_empty_lexicon(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    assert empty_lexicon.count() == 0 and fingerprints(spark, empty_lexicon, []) == []
    assert len(set(fingerprints(spark, empty_lexicon, ["a b", "b a", "a c"]))) == 2
