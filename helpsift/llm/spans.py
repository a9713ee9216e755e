"""Text span utilities. Spans are arrays of ``struct<start, end>``: zero-based code point offsets, end exclusive.

All operations use built-in Spark functions and run in O(n log n) for a row with n spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from helpsift.functions.arrays import let, array_indices, running
from helpsift.llm.corpus import join_by_document, to_keyed_rows, stored, sanitize_text

SPANS_TYPE = "array<struct<start:int,end:int>>"

# Without an explicit byte order mark, decoding a substring that begins with U+FEFF would drop that character.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return struct(start.alias("start"), end.alias("end"))


def merged(spans: Column) -> Column:
    """Sort the spans and merge those that overlap or are adjacent."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return (i == 0) | (get(ordered, i)["start"] > get(max_ends, i - 1))

        def build_spans(starts: Column) -> Column:
            return transform(
                starts,
                lambda idx, i: span(
                    get(ordered, idx)["start"],
                    get(max_ends, coalesce(get(starts, i + 1), size(max_ends)) - 1),
                ),
            )

        return let(F.filter(array_indices(ordered), is_group_start), build_spans)

    return let(
        sort_array(spans),
        lambda ordered: let(
            running(ordered["end"], greatest), lambda max_ends: merge(ordered, max_ends)
        ),
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring that each span covers."""

    def decode_span(utf32: Column, bounds: Column) -> Column:
        span_bytes = substring(
            utf32, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return decode(concat(lit(_UTF32_BOM), span_bytes), "UTF-32")

    # Fixed-width UTF-32 allows constant-time indexing; on a string, Spark scans from the start for every span.
    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda bounds: decode_span(utf32, bounds)),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge the spans and replace each resulting range of the text with ``replacement``."""

    def get_gaps(ranges: Column) -> Column:
        return zip_with(
            array_prepend(ranges["end"], 0),
            array_append(ranges["start"], length(text)),
            span,
        )

    return array_join(extract_spans(text, let(merged(spans), get_gaps)), replacement)


def replace_row_spans(df: DataFrame, replacement: str) -> DataFrame:
    """Replace the ``spans`` in ``row.text``, and update ``row.n_chars`` if that field exists.

    Rows without spans are unchanged.
    """
    row_schema = df.schema["row"].dataType
    has_spans = size("spans") > 0
    new_text = when(
        has_spans, replace_spans(sanitize_text("row.text"), col("spans"), replacement)
    )
    row = col("row").withField(
        "text", coalesce("new_text", col("row.text").cast("string"))
    )
    if "n_chars" in row_schema.names:
        row = row.withField("n_chars", coalesce(length("new_text"), "row.n_chars"))
    return df.withColumn("new_text", new_text).withColumn("row", row).drop("new_text")


def remove_spans(docs: DataFrame, doc_spans: DataFrame) -> DataFrame:
    """Remove the text covered by ``doc_spans``, a table of document key ``doc`` and ``spans``.

    Preserves all rows and columns and adds ``removed_spans``, whose offsets refer to the original text.
    """
    spans_to_remove = stored(
        doc_spans.filter(size("spans") > 0).select("doc", "spans"), "cuts"
    )
    rewritten = replace_row_spans(
        join_by_document(to_keyed_rows(docs), spans_to_remove), ""
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return rewritten.select(
        col("row").withField("removed_spans", spans).alias("row")
    ).select("row.*")
