"""Extend duplicate excerpts to the boundaries of the passages that contain them.

Winnowing detects a duplicate passage, but its outermost excerpts may miss a few words at either end.
The context words of each such excerpt are compared with those of the retained copy. Only word hashes
are joined, which avoids sending the text to every document that duplicates it.
"""

from __future__ import annotations

import re
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from helpsift.functions.arrays import let
from helpsift.llm.corpus import join_by_document, stored
from helpsift.llm.spans import span
from helpsift.operators.joins import lookup_join

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Context word hashes on one side of a span, nearest first. ``edge`` is the span boundary if that word is included.
_CONTEXT_WORDS_TYPE = pa.list_(pa.struct([("word", pa.int64()), ("edge", pa.int32())]))
_SPAN_CONTEXTS_TYPE = pa.list_(
    pa.struct(
        [
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("before", _CONTEXT_WORDS_TYPE),
            ("after", _CONTEXT_WORDS_TYPE),
        ]
    )
)


def outermost(excerpts: Column) -> Column:
    """Return the first and last excerpt of each overlapping run. All excerpts must have the same word count."""

    def filter_boundaries(sorted_excerpts: Column) -> Column:
        def is_run_boundary(excerpt: Column, index: Column) -> Column:
            before = get(sorted_excerpts, index - 1)
            after = get(sorted_excerpts, index + 1)
            return coalesce(
                (before["end"] < excerpt["start"]) | (excerpt["end"] < after["start"]),
                lit(True),
            )

        return F.filter(sorted_excerpts, is_run_boundary)

    return let(sort_array(excerpts), filter_boundaries)


def extend_excerpt_spans(
    texts: DataFrame, excerpts: DataFrame, context_size: int
) -> DataFrame:
    """Extend each excerpt by up to ``context_size`` words per side, as far as they match the retained copy.

    ``texts`` has columns ``doc`` and ``text``. ``excerpts`` has ``doc``, ``start`` and ``end``, plus a ``kept``
    struct with the same fields for the retained copy. Returns ``doc`` and ``span``.
    """
    duplicates = excerpts.select(
        struct("doc", "start", "end").alias("place"),
        "kept",
        col("doc.content").alias("id"),
    )
    contexts = _build_context_table(
        texts, duplicates.select(inline(array("place", "kept"))), context_size
    )
    joined = lookup_join(
        duplicates, contexts.toDF("kept", "kept_before", "kept_after"), "kept"
    ).join(contexts, "place")
    start = coalesce(
        _common_prefix_boundary(col("before"), col("kept_before")), "place.start"
    )
    end = coalesce(
        _common_prefix_boundary(col("after"), col("kept_after")), "place.end"
    )
    return joined.select("place.doc", span(start, end).alias("span"))


def _common_prefix_boundary(context: Column, retained_context: Column) -> Column:
    """Return the ``edge`` of the last word in the common prefix of two contexts, or null if the prefix is empty."""
    matches = zip_with(
        context["word"],
        retained_context["word"],
        lambda left, right: left.eqNullSafe(right),
    )
    first_mismatch = array_position(array_append(matches, False), False).cast("int")
    return get(context, first_mismatch - 2)["edge"]


def _build_context_table(
    texts: DataFrame, locations: DataFrame, context_size: int
) -> DataFrame:
    """Materialize each distinct ``place`` with the context words ``before`` and ``after`` it."""

    def extract_contexts(batch: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(batch, spans, strict=True)
        return pa.array(
            [
                _extract_context_words(text.as_py(), text_spans.as_py(), context_size)
                for text, text_spans in rows
            ],
            _SPAN_CONTEXTS_TYPE,
        )

    doc_spans = locations.groupBy("doc").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    joined = join_by_document(texts, doc_spans, "inner")
    exploded = joined.select(
        "doc",
        inline(
            arrow_udf(extract_contexts, from_arrow_type(_SPAN_CONTEXTS_TYPE))(
                "text", "spans"
            )
        ),
    )
    contexts = exploded.select(
        struct("doc", "start", "end").alias("place"), "before", "after"
    )
    return stored(contexts.distinct(), "surroundings")


def _extract_context_words(
    text: str, spans: list[dict[str, int]], context_size: int
) -> list[dict]:
    def hash_word(word: re.Match) -> int:
        return xxhash.xxh3_64_intdigest(word[0].encode().lower()) >> 1

    reversed_text, contexts = text[::-1], []
    for bounds in spans:
        preceding = islice(
            _WORD.finditer(reversed_text, len(text) - bounds["start"]), context_size
        )
        following = list(islice(_WORD.finditer(text, bounds["end"]), context_size + 1))
        ends = [*(word.start() for word in following[1:]), len(text)]
        before = [(hash_word(word), len(text) - word.end()) for word in preceding]
        contexts.append(
            {
                **bounds,
                "before": before,
                "after": list(zip(map(hash_word, following[:context_size]), ends)),
            }
        )
    return contexts
