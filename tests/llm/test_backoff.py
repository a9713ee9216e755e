"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from helpsift.llm import queries
from helpsift.llm.backoff import score_documents
from tests.compare import assert_same_rows
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    read_table_rows,
    windows,
    words,
)


def ngram_counts(texts, order):
    counts = Counter()
    for tokens in map(words, texts):
        counts.update(
            ngram for length in range(1, order + 1) for ngram in windows(tokens, length)
        )
        counts[()] += len(tokens)
    return counts


def reference_scores(rows, order, training_texts=None):
    counts = ngram_counts(training_texts or [text for _, text in rows], order)

    def score(ngram, held_out_counts):
        if not ngram:
            return 1 / max(counts[()] - held_out_counts[()], 1)
        frequency = counts[ngram] - held_out_counts[ngram]
        return (
            frequency / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            if frequency
            else 0.4 * score(ngram[1:], held_out_counts)
        )

    for doc_id, text in rows:
        tokens, held_out_counts = words(text), ngram_counts(
            [] if training_texts else [text], order
        )
        ngrams = [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(1, len(tokens) + 1)
        ]
        log_score = float(
            sum(math.log(score(ngram, held_out_counts)) for ngram in ngrams)
        )
        backoff_count, oov_count = (
            sum(
                counts[ngram[start:]] == held_out_counts[ngram[start:]]
                for ngram in ngrams
            )
            for start in (0, -1)
        )
        yield doc_id, len(tokens), backoff_count, oov_count, log_score, (
            math.exp(-log_score / len(tokens)) if tokens else None
        )


def test_sample_scores_match_reference(spark, sample):
    rows = read_table_rows(sample.folder, "documents", "doc_id", "text")
    assert_same_rows(
        queries.backoff_scores(spark, sample.folder).collect(),
        reference_scores(rows, 3),
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_edge_case_rows_across_multiple_blocks(spark, order):
    rows = [(seed, " ".join(prose(seed, 60, vocabulary=6))) for seed in range(40)]
    rows += [(50, "w1 " * 20_000), *edge_case_rows("W1, w2; one two three")]
    scores = score_documents(documents(spark, rows), order=order, block_bytes=12_000)
    assert_same_rows(scores.collect(), reference_scores(rows, order))


def test_scores_with_separate_training_corpus(spark):
    training_texts = ["the cat sat on the mat", "the cat ran", None]
    rows = [(1, "The cat sat."), (2, "mat the cat flew"), (3, "")]
    scores = score_documents(
        documents(spark, rows), documents(spark, enumerate(training_texts))
    )
    assert_same_rows(scores.collect(), reference_scores(rows, 3, training_texts))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_handles_empty_and_single_document_corpora(spark, rows):
    assert_same_rows(
        score_documents(documents(spark, rows)).collect(), reference_scores(rows, 3)
    )
