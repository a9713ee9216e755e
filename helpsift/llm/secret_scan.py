"""Detect and mask credentials using a trigram index and built-in Spark functions only.

Each rule's regex is compiled to a Boolean trigram query. The postings of those trigrams are
intersected per document, and the regex runs only on the documents that satisfy the query.
A rule with no required trigram, such as a bare hex string, runs on every document.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from helpsift.functions.arrays import let, running
from helpsift.llm.corpus import join_by_document, to_keyed_rows, sanitize_text
from helpsift.llm.spans import replace_row_spans
from helpsift.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Matches are found left to right and do not overlap.

    Attributes:
        kind: The name under which findings are reported.
        secret: Java regex for the secret itself. Must not match the empty string.
        lead: Regex for the prefix that must directly precede the secret. It is part of the match but is not masked.
        min_length: Minimum secret length. Shorter secrets are dropped, and their matched text is not rescanned.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1

    @property
    def pattern(self) -> str:
        """The full regex; group 1 captures the ``lead`` prefix."""
        return f"({self.lead})(?:{self.secret})"


# Assignments to sensitive variable names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identifiable by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:\s+Proc-Type: 4,ENCRYPTED\s+DEK-Info: [A-Z0-9-]+,)?"
        r"[A-Za-z0-9+/=\s\\]*-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----",
    ),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"[^\s/@]+(?=@)", lead=r"://[^\s/:@]+:", min_length=3),
    SecretRule(
        "authorization",
        r"[A-Za-z0-9+/_.~=-]+",
        lead=r"""[Aa]uthorization["']?:\x20*["']?(?:Bearer|Basic)\x20+""",
        min_length=16,
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index (``trigram``, ``doc``) of the lowercased texts, optionally limited to ``trigrams``.

    A persisted index of all trigrams lets later rules find their candidates without reading the texts.
    """
    trigram_regex = "..." if trigrams is None else _build_trigram_regex(trigrams)
    doc_trigrams = regexp_extract_all(
        lower(sanitize_text("row.text")), lit(f"(?s)(?=({trigram_regex}))"), 1
    )
    return to_keyed_rows(docs).select(
        explode(array_distinct(doc_trigrams)).alias("trigram"), "doc"
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for every row.

    Spans are ``struct<start, end, kind, match_start>``, sorted by start, then by rule.
    ``start`` is the offset of the secret itself, and ``match_start`` the offset of its rule's ``lead`` prefix.
    ``index`` is a persisted ``build_trigram_index`` result; by default only the required postings are built.
    A null or empty text has no spans. Duplicate rows and rows with a null id are scanned like any other,
    other columns are ignored, and empty input returns an empty result.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = MASK
) -> DataFrame:
    """Mask the spans that ``find_secrets`` reports and update ``n_chars``, preserving all rows and columns."""
    return replace_row_spans(_scan_documents(docs, rules, None), mask).select("row.*")


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as the struct ``row``, with the ``spans`` of its secrets."""
    all_queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    prefilters = {
        rule_id: query for rule_id, query in all_queries.items() if query != MATCH_ALL
    }
    rows = to_keyed_rows(docs)
    if prefilters:
        rows = join_by_document(rows, _find_candidates(docs, prefilters, index))

    def apply_rule(rule_id: int, text: Column) -> Column:
        is_candidate = (
            array_contains("rules", rule_id) if rule_id in prefilters else lit(True)
        )
        is_matched = coalesce(is_candidate, lit(False)) & text.rlike(
            rules[rule_id].pattern
        )
        return when(is_matched, _find_rule_matches(text, rules[rule_id], rule_id))

    matches = let(
        sanitize_text("row.text"),
        lambda text: array(*(apply_rule(i, text) for i in all_queries)),
    )
    sorted_matches = sort_array(flatten(array_compact(matches)))
    return rows.select(
        "row",
        transform(sorted_matches, lambda match: match.dropFields("rule")).alias(
            "spans"
        ),
    )


def _find_candidates(
    docs: DataFrame, queries: dict[int, TrigramQuery], index: DataFrame | None
) -> DataFrame:
    """Return each ``doc`` that satisfies at least one query, with the ids of the corresponding ``rules``."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    postings = (
        build_trigram_index(docs, trigrams)
        if index is None
        else index.filter(col("trigram").isin(trigrams))
    )
    doc_trigrams = postings.groupBy("doc").agg(collect_set("trigram").alias("held"))
    rule_ids = (
        when(query.evaluate(lambda trigram: array_contains("held", trigram)), rule_id)
        for rule_id, query in queries.items()
    )
    return doc_trigrams.select(
        "doc", array_compact(array(*rule_ids)).alias("rules")
    ).filter(size("rules") > 0)


def _find_rule_matches(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's matches as an array of ``struct<start, rule, end, kind, match_start>``.

    Spark does not return match offsets, so they are derived from a cumulative sum of match and gap lengths.
    """

    def get_lengths(texts: Column) -> Column:
        return transform(texts, lambda part: F.length(part))

    def get_group_lengths(group: int) -> Column:
        return get_lengths(regexp_extract_all(text, lit(rule.pattern), group))

    def to_span(end: Column, length: Column) -> Column:
        return struct((end - length).alias("start"), end.alias("end"))

    def to_finding(match: Column, lead_length: Column) -> Column:
        return struct(
            (match["start"] + lead_length).alias("start"),
            lit(rule_id).alias("rule"),
            match["end"].alias("end"),
            lit(rule.kind).alias("kind"),
            match["start"].alias("match_start"),
        )

    def locate_matches(lengths: Column) -> Column:
        deltas = zip_with(
            get_lengths(split(text, rule.pattern)),
            lengths,
            lambda gap, length: gap + length,
        )
        return zip_with(
            zip_with(running(deltas, operator.add), lengths, to_span),
            get_group_lengths(1),
            to_finding,
        )

    return F.filter(
        let(get_group_lengths(0), locate_matches),
        lambda m: m["end"] - m["start"] >= rule.min_length,
    )


def _build_trigram_regex(trigrams: Collection[str]) -> str:
    """Build a regex matching any of the trigrams, factored so that each first character is tested only once."""
    groups = groupby(sorted(trigrams), key=operator.itemgetter(0))
    return "|".join(
        f"{re.escape(prefix)}(?:{'|'.join(re.escape(t[1:]) for t in group)})"
        for prefix, group in groups
    )
