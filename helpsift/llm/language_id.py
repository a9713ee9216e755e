"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams (one to three characters, including word boundaries).
Each text is assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    greatest,
    lit,
    lower,
    pmod,
    regexp_replace,
    try_element_at,
    when,
    xxhash64,
)

from helpsift.errors import InputError
from helpsift.llm.batches import slice_by_size, make_batched_text_udf
from helpsift.llm.corpus import stored, sanitize_text
from helpsift.operators.sizing import spread
from helpsift.session import session_settings

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 2000
TEXT_PROFILE_SIZE = 300
MAX_PROFILE_ROWS = 500_000
# Enough to reject unseen scripts, which score 0. Use ``calibrate_min_scores`` for stricter filtering.
MIN_SCORE = 0.1
# Junk and other same-script languages score about half of a language's median; its noisiest texts score two thirds.
MEDIAN_SCORE_FRACTION = 0.6

_CODE_POINT_BITS = 21
_PREDICTION_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def fit_profiles(docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE) -> DataFrame:
    """Fit and materialize an n-gram profile per language, with columns ``lang``, ``gram`` and zero-based ``rank``.

    Each n-gram's code points are packed into a long, which also breaks frequency ties. Rows with a null
    language or no letters are ignored. Duplicate rows are counted once per occurrence.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    normalized = spread(labelled).select(
        "lang", _normalize_text(sanitize_text()).alias("text")
    )
    partial_counts = normalized.mapInArrow(
        _count_grams, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(desc("count"), "gram")
    )
    ranked = counts.withColumn("place", row_number).filter(col("place") <= size)
    # Up to this threshold Spark also applies the limit before the shuffle, so no task gets all of a language's counts.
    with session_settings(
        docs.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(size)}
    ):
        return stored(
            ranked.select("lang", "gram", (col("place") - 1).alias("rank")), "profiles"
        )


def calibrate_min_scores(docs: DataFrame) -> dict[str, float]:
    """Compute a minimum score for each ``lang`` as a fraction of its median held-out score.

    A quarter of the texts is held out and scored against profiles fitted on the rest; duplicates stay in
    the same split. Unlike a low quantile, the median is robust to mislabelled junk and does not reject a
    fixed share of a clean corpus. Languages with no correctly identified held-out text are omitted.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    is_held_out = pmod(xxhash64(sanitize_text()), 4) == 0
    identifier = LanguageIdentifier(fit_profiles(labelled.filter(~is_held_out)))
    predictions = spread(labelled.filter(is_held_out)).select(
        "lang", identifier.identify(sanitize_text()).alias("guess")
    )
    # Rounding limits the exact median computation to at most 1,001 distinct values.
    score = when(col("guess.lang") == col("lang"), F.round("guess.score", 3))
    medians = predictions.groupBy("lang").agg(F.median(score)).collect()
    return {
        lang: MEDIAN_SCORE_FRACTION * median
        for lang, median in medians
        if median is not None
    }


class LanguageIdentifier:
    """Applies fitted language profiles to any text column without a shuffle.

    Args:
        profiles: The output of ``fit_profiles``. Must not exceed ``MAX_PROFILE_ROWS`` rows.
        text_profile_size: How many of a text's most frequent n-grams are compared.
    """

    def __init__(self, profiles: DataFrame, text_profile_size: int = TEXT_PROFILE_SIZE):
        rows = profiles.limit(MAX_PROFILE_ROWS + 1).toArrow()
        if len(rows) > MAX_PROFILE_ROWS:
            raise InputError(
                f"the language profiles have over {MAX_PROFILE_ROWS} rows; learn shorter ones"
            )
        self._table = _RankTable(rows, text_profile_size)

    def identify(self, text: Column) -> Column:
        """Return the nearest language and its score as ``struct<lang, score>``, breaking ties by language name.

        The score is 1 if every n-gram has the same rank in both profiles and 0 if the profiles share none.
        Returns 'und' with score 0 if the text is null or has no letters, or if no profiles were fitted.
        """
        return make_batched_text_udf(
            self._table.identify, "struct<lang:string,score:double>"
        )(_normalize_text(text))

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        by_language: Mapping[str, float] | None = None,
    ) -> DataFrame:
        """Filter to rows whose text matches a fitted language, preserving all columns.

        The score must meet both ``min_score`` and any threshold for the predicted language in ``by_language``
        (see ``calibrate_min_scores``). If no profiles were fitted, only texts without letters are dropped.
        """
        with_letters = docs.filter(_has_letter(sanitize_text()))
        prediction = self.identify(sanitize_text())
        thresholds = create_map(
            *(lit(part) for entry in (by_language or {}).items() for part in entry)
        )
        language_threshold = try_element_at(
            thresholds.cast("map<string,double>"), prediction["lang"]
        )
        meets_threshold = prediction["score"] >= greatest(
            language_threshold, lit(min_score)
        )
        return (
            with_letters.filter(meets_threshold)
            if self._table.languages
            else with_letters
        )


class _RankTable:
    """Executor-side lookup table of n-gram ranks per language."""

    def __init__(self, rows: pa.Table, text_profile_size: int):
        languages, language_indices = np.unique(
            rows["lang"].to_numpy(), return_inverse=True
        )
        self.languages: list[str] = languages.tolist()
        self._grams, gram_indices = np.unique(
            rows["gram"].to_numpy(), return_inverse=True
        )
        self._text_profile_size = text_profile_size
        self._penalty = max(
            int(rows["rank"].to_numpy().max(initial=0)) + 1, text_profile_size
        )
        self._ranks = np.full((len(self._grams), len(languages)), -1, np.int32)
        self._ranks[gram_indices, language_indices] = rows["rank"].to_numpy()

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the nearest language and its score for each text."""
        return pa.array(
            [self._nearest(text) for text in texts.to_pylist()], _PREDICTION_TYPE
        )

    def _nearest(self, text: str) -> tuple[str, float]:
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        grams, counts = _gram_counts(text)
        profile = grams[np.argsort(-counts, kind="stable")[: self._text_profile_size]]
        rows = np.minimum(np.searchsorted(self._grams, profile), len(self._grams) - 1)
        ranks = self._ranks[rows]
        is_known = (ranks >= 0) & (self._grams[rows] == profile)[:, None]
        distances = np.where(
            is_known, np.abs(ranks - np.arange(len(profile))[:, None]), self._penalty
        ).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - int(distances[best]) / (
            len(profile) * self._penalty
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace all but letters and combining marks with spaces. Return '' if it has no letters."""
    return when(
        _has_letter(text), regexp_replace(lower(text), r"[^ \p{L}\p{M}]+", " ")
    ).otherwise("")


def _gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order and their counts. N-grams never span multiple words."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    is_letter = code_points != ord(" ")
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    grams = [
        code_points[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(grams), return_counts=True)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in slice_by_size(pc.binary_length(texts), 1 << 18):
                grams, counts = _gram_counts(" ".join(texts[rows].to_pylist()))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                )
