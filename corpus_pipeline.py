"""Five-stage pipeline that turns raw documents into training tokens. Each stage reads the previous stage's output.

A stage is a function that takes a SparkSession, the documents and the data directory. Every stage
except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpsift.llm.cli import main
from helpsift.llm.corpus import read_table, stored
from helpsift.llm.decontamination import drop_contaminated
from helpsift.llm.language_id import (
    LanguageIdentifier,
    calibrate_min_scores,
    fit_profiles,
)
from helpsift.llm.pieces import encode_documents, load_codec
from helpsift.llm.secret_scan import mask_secrets
from helpsift.llm.simhash import drop_near_duplicates
from helpsift.operators.sizing import spread


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return LanguageIdentifier(fit_profiles(docs)).keep_identified(
        spread(docs), by_language=calibrate_min_scores(docs)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark table, since the text around a question may leak its answer."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping any documents."""
    return mask_secrets(docs)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids."""
    return encode_documents(docs, load_codec())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main([run])
