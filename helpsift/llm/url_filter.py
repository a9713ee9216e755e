"""Classify URLs using a short list of host rules and association rules mined from labelled URLs with FP-growth."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    forall,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from helpsift.functions.arrays import filter_by_non_null
from helpsift.llm.corpus import stored, sanitize_text
from helpsift.operators.dictionary import WordLookup
from helpsift.operators.joins import lookup_join
from helpsift.sources.records import records_to_dataframe

RULES_SCHEMA = "items array<string>, rarest string, support bigint, confidence double"

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_CHUNK_TOKENS = 3


class HostRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, restricted to a path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds that a token itemset must meet to become a rule.

    Attributes:
        min_support: Minimum fraction of the unwanted URLs that contain the itemset.
        min_urls: Minimum number of such URLs, which guards against spurious rules when labels are scarce.
        min_confidence: Minimum fraction of unwanted URLs among all labelled URLs that contain the itemset.
        max_tokens: Maximum itemset size.
    """

    min_support: float = 0.002
    min_urls: int = 5
    min_confidence: float = 0.8
    max_tokens: int = 3


def extract_host(url: Column) -> Column:
    """Extract the text from after the first '://' up to '/', '?' or '#', with A-Z lowercased; empty if no '://'."""
    return translate(
        regexp_extract(url, _URL_PARTS, 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to '?' or '#'."""
    return regexp_extract(url, _URL_PARTS, 2)


def tokenize_url(url: Column) -> Column:
    """Split host, path and query into sorted, distinct, lowercase alphabetic tokens, prefixed as in ``host:casino``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(regexp_extract(url, _URL_PARTS, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return sort_array(
        array_distinct(
            concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def mine_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine the minimal token itemsets that predict a ``url`` is ``unwanted``, as ``RULES_SCHEMA`` rows.

    Rows with a null in either column are skipped, and URLs are deduplicated per label. ``support`` is the number
    of unwanted URLs that contain all ``items``, and ``rarest`` is the item used as the rule's index key.
    """
    distinct = (
        labelled.select("url", col("unwanted").cast("boolean")).dropna().distinct()
    )
    examples = stored(
        distinct.select(tokenize_url(sanitize_text("url")).alias("tokens"), "unwanted"),
        "url-examples",
    )
    unwanted = examples.filter("unwanted")
    min_count = max(
        math.ceil(settings.min_support * unwanted.count()), settings.min_urls, 1
    )
    candidates = _find_frequent_itemsets(unwanted, min_count, settings.max_tokens)
    if candidates is None:
        return records_to_dataframe(labelled.sparkSession, [], RULES_SCHEMA)

    token_sets = examples.groupBy("tokens").agg(
        count_if("unwanted").alias("unwanted"), count("*").alias("urls")
    )
    by_rule = _match_rules(stored(token_sets, "token-sets"), candidates).groupBy(
        "rule.items", "rule.rarest"
    )
    metrics = by_rule.agg(
        F.sum("unwanted").alias("support"),
        (F.sum("unwanted") / F.sum("urls")).alias("confidence"),
    )
    is_strong = (col("support") >= min_count) & (
        col("confidence") >= settings.min_confidence
    )
    strong_rules = stored(metrics.filter(is_strong), "strong-rules")
    subset_matches = _match_rules(
        strong_rules.select(col("items").alias("tokens")), strong_rules
    )
    redundant = subset_matches.filter(size("rule.items") < size("tokens")).select(
        col("tokens").alias("items")
    )
    return stored(strong_rules.join(redundant, "items", "left_anti"), "url-rules")


def classify_urls(
    pages: DataFrame, host_rules: Sequence[HostRule], mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` for every row.

    The longest matching host rule takes precedence, with ties broken by list order, and is reported in ``rule``.
    Otherwise the verdict is 'block' if a mined rule matches and 'allow' if none does. ``mined_rule`` is the
    highest-confidence match. A null URL, or one without '://', has an empty host and path and is allowed.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    url = sanitize_text("url")
    url_cols = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        tokenize_url(url).alias("tokens"),
    )
    urls = pages.select("page_id", *url_cols)
    token_sets = stored(urls.groupBy("tokens").count(), "token-sets")
    best_rule = F.max(struct("rule.confidence", "rule.support", "rule.items")).alias(
        "mined"
    )
    blocked = stored(
        _match_rules(token_sets, mined_rules).groupBy("tokens").agg(best_rule),
        "blocked-token-sets",
    )
    joined = lookup_join(
        urls, blocked, "tokens", probe=token_sets, probe_weight="count"
    )
    return joined.withColumn("listed", _match_longest_rule(host_rules)).select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce(
            "listed.verdict", when(col("mined").isNull(), "allow").otherwise("block")
        ).alias("verdict"),
        array_join("mined.items", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _match_longest_rule(rules: Sequence[HostRule]) -> Column:
    def match_rule(rule: HostRule) -> Column:
        cond = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            cond,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule:string,verdict:string>"),
    )


def _find_frequent_itemsets(
    urls: DataFrame, min_count: int, max_tokens: int
) -> DataFrame | None:
    """Return all itemsets in at least ``min_count`` URLs, possibly with a few extras; None if no token is frequent."""
    counts = urls.select(explode("tokens").alias("token")).groupBy("token").count()
    frequent_tokens = WordLookup(
        stored(counts.filter(col("count") >= min_count), "frequent-tokens")
    )
    with_counts = frequent_tokens.look_up(urls.select("tokens"), "tokens", "counts")
    pruned = with_counts.select(
        filter_by_non_null(col("tokens"), col("counts")).alias("tokens")
    )
    baskets = stored(_build_baskets(pruned, max_tokens), "baskets").filter(
        size("items") > 0
    )
    if not (basket_count := baskets.count()):
        return None
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=num_partitions,
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(size("items") <= max_tokens)
    sorted_itemsets = frequent_tokens.look_up(
        itemsets.select(sort_array("items").alias("items")), "items", "counts"
    )
    rarest = array_min(arrays_zip("counts", "items"))["items"]
    return stored(
        sorted_itemsets.select("items", rarest.alias("rarest")), "combinations"
    )


def _build_baskets(urls: DataFrame, max_tokens: int) -> DataFrame:
    """Build bounded-size baskets that together cover every combination of up to ``max_tokens`` of a URL's tokens.

    FP-growth has no itemset size limit and would enumerate all 2**n subsets of n co-occurring tokens.
    A URL with few tokens yields one basket; a longer one is split into chunks, with one basket per chunk combination.
    """
    num_chunks = greatest(
        ceil(size("tokens") / _CHUNK_TOKENS).cast("int"), lit(max_tokens)
    )
    baskets = urls.withColumns(
        {"chunk": lit(-1), "items": array().cast("array<string>")}
    )
    for remaining in range(max_tokens, 0, -1):
        exploded = baskets.withColumn(
            "chunk", explode(sequence(col("chunk") + 1, num_chunks - remaining))
        )
        tokens = F.slice("tokens", col("chunk") * _CHUNK_TOKENS + 1, _CHUNK_TOKENS)
        baskets = exploded.withColumn("items", concat("items", tokens))
    return baskets.select("items")


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose items are a subset of its ``tokens``, using an inverted token index."""
    postings = rules.groupBy(col("rarest").alias("token")).agg(
        collect_list(struct("*")).alias("rules")
    )
    candidates = lookup_join(
        token_sets.withColumn("token", explode("tokens")), postings, "token", "inner"
    )
    matches = F.filter(
        "rules",
        lambda rule: forall(rule["items"], lambda item: array_contains("tokens", item)),
    )
    return candidates.select(*token_sets.columns, explode(matches).alias("rule"))
