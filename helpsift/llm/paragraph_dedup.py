"""Cross-document deduplication of near-duplicate paragraphs, verbatim passages and full texts.

Each paragraph (a line) gets a MinHash signature over its word shingles, which is split into LSH bands.
Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered into connected
components. Each component's text is kept in its first document and removed from all others.

A passage pasted into a paragraph may not make that paragraph similar to any other, so a sliding
single-hash MinHash also selects excerpts from every document (winnowing; Schleimer et al., 2003).
Documents that share a long enough passage select the same excerpts from it, which then collide.
The outermost excerpts are extended word by word to the passage boundaries.

Each full text is also hashed, so exact duplicates are removed regardless of text or line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    size,
    struct,
    when,
)

from helpsift.errors import InputError
from helpsift.llm.batches import lengths_to_offsets, make_batched_text_udf
from helpsift.llm.components import connected_components
from helpsift.llm.corpus import (
    document_key,
    join_by_document,
    stored,
    stored_briefly,
    sanitize_text,
)
from helpsift.llm.passage_ends import outermost, extend_excerpt_spans
from helpsift.llm.set_join import find_similar_set_edges, verified
from helpsift.llm.spans import remove_spans, extract_spans, merged, span
from helpsift.llm.words import RollingHasher, TokenizedTexts, mix64
from helpsift.operators.joins import lookup_join
from helpsift.operators.sizing import spread


@dataclass(frozen=True)
class DedupSettings:
    """Settings for duplicate text detection.

    Attributes:
        shingle_words: Shingle length in words. Every paragraph with at least one shingle is compared.
        threshold: Minimum Jaccard similarity for two paragraphs to be near duplicates.
        recall: Minimum collision probability for two paragraphs exactly at the threshold; used to tune the bands.
        max_hashes: Maximum signature length that band tuning may choose.
        min_words: Excerpt length, and therefore the minimum passage length. Paragraphs and texts may be shorter.
        passage_words: Verbatim passages of at least this length are always detected, and are removed as far
            as they match the retained copy.
        crowd_size: Maximum bucket size for pairwise comparison. Larger buckets use ``set_join.find_similar_set_edges``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64
    min_words: int = 40
    passage_words: int = 50
    crowd_size: int = 16


def tune_bands(settings: DedupSettings) -> tuple[int, int]:
    """Return ``(bands, rows)`` that meet the target recall, maximizing rows per band to minimize false positives."""
    for rows in range(settings.max_hashes, 0, -1):
        for bands in range(1, settings.max_hashes // rows + 1):
            if 1 - (1 - settings.threshold**rows) ** bands >= settings.recall:
                return bands, rows
    raise InputError(
        f"{settings.max_hashes} hashes cannot reach a recall of {settings.recall}"
    )


def remove_repeated_text(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Remove duplicate text and record it in ``removed_spans``, preserving all rows and columns.

    The document with the smallest id keeps the text; null ids sort last. Duplicates within a document are
    kept, and rows with the same id and text count as one document. Lines shorter than a shingle are removed
    only as part of a duplicate passage or text. Null and empty texts are unchanged, ``n_chars`` is updated
    if present, and empty input gives an empty result.
    """
    return remove_spans(docs, find_repeated_text(docs, settings))


def find_repeated_text(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return the ``doc`` key and merged ``spans`` for each document that has duplicate text to remove."""
    if not 0 < settings.shingle_words <= settings.min_words <= settings.passage_words:
        raise InputError(
            "a shingle cannot be longer than min_words, nor that longer than passage_words"
        )
    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    unit_type = "array<struct<start:int,end:int,digest:long,is_excerpt:boolean,bands:array<long>>>"
    extract_units = make_batched_text_udf(
        _SignatureExtractor(settings, *tune_bands(settings)).units, unit_type
    )
    with stored_briefly(
        spread(texts).select("doc", inline(extract_units(col("text")))), "units"
    ) as units:
        clusters = _assign_clusters(
            units, connected_components(_find_paragraph_edges(texts, units, settings))
        )
        duplicates = lookup_join(
            units.drop("bands"),
            clusters,
            "digest",
            "inner",
            probe=clusters,
            probe_weight="count",
        )
        duplicates = stored(duplicates.drop("digest", "count"), "repeats")

    retained = duplicates.groupBy("cluster").agg(
        F.min(struct("doc", "start", "end")).alias("kept")
    )
    with_retained = lookup_join(
        duplicates, retained, "cluster", probe=clusters, probe_weight="count"
    )
    removals = with_retained.filter(col("doc") != col("kept.doc"))
    return _build_removal_spans(
        texts, removals, settings.passage_words - settings.min_words
    )


def _build_removal_spans(
    texts: DataFrame, removals: DataFrame, context_size: int
) -> DataFrame:
    """Merge each document's duplicate units into ``spans``, extending excerpts to their passage boundaries."""
    excerpt = when(col("is_excerpt"), struct("start", "end", "kept"))
    per_document = removals.groupBy("doc").agg(
        merged(collect_list(span(col("start"), col("end")))).alias("spans"),
        outermost(collect_list(excerpt)).alias("outermost"),
    )
    doc_removals = stored(per_document, "removals")
    extended_spans = extend_excerpt_spans(
        texts, doc_removals.select("doc", inline("outermost")), context_size
    )
    spans = extended_spans.union(doc_removals.select("doc", explode("spans")))
    return spans.groupBy("doc").agg(merged(collect_list("span")).alias("spans"))


def _assign_clusters(units: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``digest``, ``count`` and ``cluster`` for units that have an exact or near duplicate."""
    members = components.union(
        components.select("component", "component").distinct()
    ).toDF("digest", "component")
    digest_counts = units.groupBy("digest").count().join(members, "digest", "left")
    duplicates = digest_counts.filter((col("count") > 1) | col("component").isNotNull())
    return stored(
        duplicates.select(
            "digest", "count", coalesce("component", "digest").alias("cluster")
        ),
        "clusters",
    )


def _find_paragraph_edges(
    texts: DataFrame, units: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return verified similarity edges between paragraph digests. Exact copies are deduplicated before banding."""
    by_digest = units.filter(size("bands") > 0).groupBy(col("digest").alias("id"))
    first_occurrences = by_digest.agg(
        F.min(struct("doc", "start", "end", "bands")).alias("first")
    )
    is_oversized = col("count") > settings.crowd_size
    with stored_briefly(
        first_occurrences.select("id", "first.*"), "paragraphs"
    ) as paragraphs:
        entries = paragraphs.select("id", explode("bands").alias("bucket"))
        buckets = stored(
            entries.groupBy("bucket").count().filter(col("count") > 1), "buckets"
        )
        collisions = lookup_join(
            entries, buckets, "bucket", "inner", probe=buckets, probe_weight="count"
        )
        collisions = stored(collisions, "colliding")
        oversized_flags = collisions.groupBy("id").agg(
            F.max(is_oversized).alias("is_crowded")
        )
        candidates = stored(
            paragraphs.drop("bands").join(oversized_flags, "id"), "candidates"
        )

    shingle_sets = _build_shingle_sets(texts, candidates, settings.shingle_words)
    small_buckets = collisions.filter(~is_oversized).select("bucket", "id")
    pairs = (
        small_buckets.join(small_buckets.toDF("bucket", "other"), "bucket")
        .filter(col("id") < col("other"))
        .drop("bucket")
    )
    edges = verified(pairs, shingle_sets, settings.threshold)
    large_bucket_sets = shingle_sets.filter("is_crowded")
    return (
        edges
        if large_bucket_sets.isEmpty()
        else edges.union(find_similar_set_edges(large_bucket_sets, settings.threshold))
    )


def _build_shingle_sets(
    texts: DataFrame, paragraphs: DataFrame, shingle_words: int
) -> DataFrame:
    """Extract the candidate paragraphs from their documents and materialize the distinct shingle hashes of each."""

    def hash_shingles(batch: pa.Array) -> pa.Array:
        words = TokenizedTexts(batch)
        hashes = RollingHasher(words).windows(shingle_words).view(np.int64)
        bounds = zip(
            words.offsets[:-1], words.offsets[1:] - shingle_words + 1, strict=True
        )
        return pa.array(
            [np.unique(hashes[start:stop]) for start, stop in bounds],
            pa.list_(pa.int64()),
        )

    doc_spans = paragraphs.groupBy("doc").agg(
        collect_list(struct("start", "end", "id", "is_crowded")).alias("place")
    )
    extracted = join_by_document(texts, doc_spans, "inner").withColumn(
        "paragraph", extract_spans(col("text"), col("place"))
    )
    exploded = extracted.select(inline(arrays_zip("place", "paragraph")))
    shingles = make_batched_text_udf(hash_shingles, "array<long>")(
        col("paragraph")
    ).alias("shingles")
    return stored(
        exploded.select("place.id", "place.is_crowded", shingles), "shingle-sets"
    )


class _SignatureExtractor:
    """Extracts deduplication units (paragraphs, excerpts and full texts) on the executors."""

    def __init__(self, settings: DedupSettings, bands: int, rows: int):
        self._settings = settings
        # Multiplying well-mixed hashes by an odd number approximates a random permutation.
        self._multipliers = (
            np.random.default_rng(0).integers(
                1 << 64, size=(bands, rows), dtype=np.uint64
            )
            | 1
        )

    def units(self, texts: pa.Array) -> pa.Array:
        """Return each text's units with their span, word digest and, for paragraphs, one LSH bucket per band."""
        words = TokenizedTexts(texts)
        hasher = RollingHasher(words)
        lines = words.line_offsets()
        has_shingle = np.diff(lines) >= self._settings.shingle_words
        line_starts = lines[:-1][has_shingle]
        line_stops = lines[1:][has_shingle]
        excerpt_starts = self._excerpts(words, hasher)
        buckets = self._buckets(hasher, line_starts, line_stops)

        unit_starts = np.concatenate([line_starts, excerpt_starts])
        unit_stops = np.concatenate(
            [line_stops, excerpt_starts + self._settings.min_words]
        )
        segments = (
            words.text_of[unit_starts],
            *words.spans(unit_starts, unit_stops),
            hasher.between(unit_starts, unit_stops),
        )
        text_indices, starts, ends, digests = map(
            np.concatenate,
            zip(segments, self._wholes(texts, words, hasher), strict=True),
        )
        order = np.argsort(text_indices, kind="stable")
        fields = {
            "start": starts[order].astype(np.int32),
            "end": ends[order].astype(np.int32),
            "digest": digests[order].view(np.int64),
            "is_excerpt": (order >= len(line_starts)) & (order < len(unit_starts)),
            "bands": pa.ListArray.from_arrays(
                lengths_to_offsets(order < len(line_starts)) * buckets.shape[1],
                buckets.ravel(),
            ),
        }
        units = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))), units
        )

    def _wholes(
        self, texts: pa.Array, words: TokenizedTexts, hasher: RollingHasher
    ) -> tuple[np.ndarray, ...]:
        """Return the index, start, end and digest of every non-empty text."""
        # Rehash so that a single-paragraph text is not treated as a duplicate of that paragraph.
        digests = mix64(hasher.between(words.offsets[:-1], words.offsets[1:]))
        # Very short texts have too few words to identify them, so punctuation and case must match too.
        short_indices = np.flatnonzero(
            np.diff(words.offsets) < self._settings.shingle_words
        )
        digests[short_indices] = [
            xxhash.xxh3_64_intdigest(text.encode())
            for text in texts.take(short_indices).to_pylist()
        ]
        lengths = pc.utf8_length(texts).to_numpy()
        non_empty = np.flatnonzero(lengths)
        return (
            non_empty,
            np.zeros_like(non_empty),
            lengths[non_empty],
            digests[non_empty],
        )

    def _buckets(
        self, hasher: RollingHasher, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        shingles = np.append(hasher.windows(self._settings.shingle_words), np.uint64(0))
        bounds = np.column_stack(
            [starts, stops - self._settings.shingle_words + 1]
        ).ravel()
        buckets = np.zeros((len(starts), len(self._multipliers)), np.uint64)
        for (band, _), multiplier in np.ndenumerate(self._multipliers):
            buckets[:, band] = mix64(
                buckets[:, band]
                ^ np.minimum.reduceat(shingles * multiplier, bounds)[::2]
            )
        return buckets.view(np.int64)

    def _excerpts(self, words: TokenizedTexts, hasher: RollingHasher) -> np.ndarray:
        """Return the starting word index of the minimum-hash excerpt in each window of ``passage_words`` words."""
        words_left = words.offsets[words.text_of + 1] - np.arange(len(words.ids))
        window_starts = np.flatnonzero(words_left >= self._settings.passage_words)
        if not len(window_starts):
            return window_starts
        excerpts_per_window = (
            self._settings.passage_words - self._settings.min_words + 1
        )
        min_offsets = sliding_window_view(
            hasher.windows(self._settings.min_words), excerpts_per_window
        ).argmin(axis=1)
        return np.unique(window_starts + min_offsets[window_starts])
