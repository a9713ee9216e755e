"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from helpsift.functions.arrays import array_sum, count_where
from helpsift.llm.backoff import score_documents
from helpsift.llm.corpus import read_table, sanitize_text
from helpsift.llm.decontamination import find_overlaps
from helpsift.llm.html_extraction import extract_articles
from helpsift.llm.imatch import Fingerprinter, build_lexicon
from helpsift.llm.language_id import LanguageIdentifier, fit_profiles
from helpsift.llm.paragraph_dedup import remove_repeated_text
from helpsift.llm.pieces import load_codec
from helpsift.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from helpsift.llm.simhash import find_near_duplicate_groups
from helpsift.llm.url_filter import HostRule, classify_urls, mine_rules
from helpsift.operators.sizing import spread

HOST_RULES = (
    HostRule("block", "net", "/"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that occur in an earlier document, and report the removed spans."""
    cleaned = remove_repeated_text(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    lengths = transform("removed_spans", lambda span: span["end"] - span["start"])
    return cleaned.select(
        "doc_id",
        array_sum(lengths, "long").alias("n_removed_chars"),
        "removed_spans",
        "text",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the host rules, falling back to rules mined from labels joined by id.

    A page is unwanted if it is labelled as toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_unwanted = greatest(col("toxic") == 1, col("quality") == 0).alias("unwanted")
    labels = read_table(spark, data_dir, "labels").select(
        col("doc_id").alias("page_id"), is_unwanted
    )
    return classify_urls(
        pages, HOST_RULES, mine_rules(pages.join(labels.distinct(), "page_id"))
    )


HOST_RULE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), urls AS (
    SELECT row_number() OVER () AS position, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY position ORDER BY length(rule) DESC) = 1
"""


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram stupid-backoff score and perplexity using leave-one-out counts."""
    return score_documents(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest of the base-rule findings.

    Base-rule spans cover the whole match, so the span of an assignment starts at the variable name.
    """

    def to_finding(span: Column) -> Column:
        start = when(span["kind"].isin(base_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        order = array_position(lit([rule.kind for rule in DEFAULT_RULES]), span["kind"])
        return struct(
            start.alias("start"),
            order.alias("rule"),
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            count_where(col("spans"), lambda span: span["kind"] == kind)
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    findings = find_secrets(spread(read_table(spark, data_dir, "documents")))
    return findings.withColumn(
        "spans", sort_array(transform("spans", to_finding))
    ).select(
        "doc_id",
        *map(count_kind, base_kinds),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"].isin(base_kinds))),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the full corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        Fingerprinter(build_lexicon(docs)).with_fingerprint(spread(docs)).drop("text")
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, locating the article by consensus among pages from the same host."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", length, "path", "by_consensus")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on 75% of the corpus, flagging the rest as held out."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    identifier = LanguageIdentifier(fit_profiles(docs.filter(~col("held_out"))))
    predictions = spread(docs).withColumn("guess", identifier.identify(sanitize_text()))
    return predictions.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", load_codec().encode_verified(sanitize_text()).alias("encoded")
    ).select(
        "doc_id",
        col("encoded.ids").alias("token_ids"),
        size("encoded.ids").cast("long").alias("n_tokens"),
        col("encoded.is_exact").alias("round_trip_ok"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, matched items and spans."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        col("spans").alias("removal_spans"),
    )
