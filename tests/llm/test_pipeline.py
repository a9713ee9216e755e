"""End-to-end tests for the corpus pipeline, from documents to tokens."""

import random
import string
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from helpsift.llm import cli
from helpsift.llm.pieces import load_codec
from tests.llm.support import prose, read_table_rows, with_conflicting_columns
from tests.support import frame, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, folder, texts, benchmark_text):
    rows = [
        (doc_id, text, "xx" if doc_id < 7 else None, None, text and len(text))
        for doc_id, text in texts
    ]
    write_parquet(
        with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows)),
        folder / "documents.parquet",
    )
    write_parquet(
        frame(spark, "item_id bigint, text string", [(1, benchmark_text)]),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_retains_expected_documents(spark, tmp_path):
    clean_text, other_text, benchmark_text = (
        " ".join(prose(seed, length)) for seed, length in enumerate([3000, 40, 15])
    )
    # The password is a dummy test value.
    texts = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text),
        (3, f"{clean_text} more"),
        (4, f"{other_text} {benchmark_text}"),
    ]
    texts += [(5, "w é password = made-up")]
    folder = write_corpus(
        spark,
        tmp_path,
        [*texts, (6, None), (7, "123 456"), (8, "東京都"), (9, other_text[:90])],
        benchmark_text,
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = spark.read.parquet(
            write_parquet(stage(spark, docs, folder), tmp_path / name)
        )
        assert result_df.dtypes == docs.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in result_df.collect()))
        docs = result_df
    assert doc_ids_by_stage == [
        [1, 1, 2, 3, 4, 5, 9],
        [1, 4, 5, 9],
        [1, 5, 9],
        [1, 5, 9],
    ]

    decoded_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", load_codec().decode(col("token_ids"))
    )
    assert dict(decoded_df.collect()) == {
        1: clean_text,
        5: "w é password = [SECRET]",
        9: other_text[:90],
    }


def test_language_filter_drops_junk_and_unknown_languages_but_keeps_short_texts(
    spark, sample
):
    rng = random.Random(1)
    # The random letters, the hex dump and the Finnish and Polish sentences are synthetic test data.
    unknown_texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200)),
        rng.randbytes(800).hex(" ", 4),
        "Eilen illalla kävelimme järven rannalla ja katselimme, kuinka aurinko laski hitaasti metsän taakse.",
        "Wczoraj wieczorem spacerowaliśmy nad jeziorem i patrzyliśmy, jak słońce powoli zachodzi za lasem.",
    ]
    short_texts = [
        "The weather was rather cold.",
        "Die Kinder gehen nicht.",
        "Les enfants",
        "one",
    ]
    valid_rows = read_table_rows(sample.folder, "documents", "doc_id", "text", "lang")
    valid_rows += [
        (doc_id, text, None) for doc_id, text in enumerate(short_texts, -100)
    ]
    invalid_rows = [
        (doc_id, text, "en" if doc_id % 2 else None)
        for doc_id, text in enumerate(unknown_texts, -200)
    ]
    docs = frame(
        spark, "doc_id bigint, text string, lang string", valid_rows + invalid_rows
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, sample.folder)
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        doc_id for doc_id, _, _ in valid_rows
    )


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, None)).count()
        == 0
    )


def test_cli_writes_query_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    folder = write_corpus(spark, tmp_path, [(1, "some text"), (2, "Some text!")], None)
    cli.main(
        argv=["document-fingerprints", "--data", folder, "--output", f"{folder}/result"]
    )
    first, second = spark.read.parquet(f"{folder}/result").collect()
    assert first.fingerprint == second.fingerprint


@pytest.mark.slow
def test_executors_do_not_need_the_package(samples_folder, tmp_path, monkeypatch):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from helpsift.llm import queries
from helpsift.session import local_session
for query in corpus_pipeline.run, queries.article_texts, queries.backoff_scores, queries.repeated_text_removal:
    assert query(local_session(2), {str(samples_folder / "sf0.001")!r}).collect()
"""
    monkeypatch.delenv("PYTHONPATH", raising=False)
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
