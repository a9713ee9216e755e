"""I-Match document fingerprints with randomized lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

Very common terms are uninformative and very rare ones are mostly noise, so a document is reduced to its
distinct mid-frequency terms, which are sorted and hashed. A single changed term changes that signature,
so additional signatures are computed over random subsets of the lexicon. Subset sizes decay geometrically,
so the fraction of matching signatures falls gradually as two texts diverge.

The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from helpsift.errors import InputError
from helpsift.functions.arrays import count_where, let
from helpsift.functions.numbers import to_indicator
from helpsift.llm.corpus import stored, sanitize_text
from helpsift.operators.dictionary import WordLookup
from helpsift.operators.sizing import spread

# Keep terms with a document frequency between roughly 1/400 and 1/5.
IDF_BAND = (1.5, 6.0)
SUBSETS = 48
# Size of each subset relative to the previous one. The 48th samples one term in 269.
SUBSET_DECAY = 0.89
MIN_TERMS = 5

_SEPARATOR = ":"


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return a materialized table of ``term`` and ``idf`` for the terms within ``idf_band``.

    IDF is ln(total rows / rows containing the term), counting duplicate and empty rows. Terms that occur in
    only one row are excluded. Regardless of corpus size, the lexicon has at most exp(upper bound) times as
    many terms as the average document.
    """
    terms = spread(docs.select("text")).select(
        explode(_distinct_terms(sanitize_text())).alias("term")
    )
    doc_frequencies = terms.groupBy("term").count().filter(col("count") > 1)
    with_idf = doc_frequencies.select(
        "term", log(docs.count() / col("count")).alias("idf")
    )
    return stored(with_idf.filter(col("idf").between(*idf_band)), "lexicon")


class Fingerprinter:
    """Computes I-Match fingerprints, which are comparable only when built with the same lexicon and settings.

    Args:
        lexicon: The output of ``build_lexicon``.
        num_subsets: The number of random subsets, at most 63.
        thinning: The decay factor for subset size. The k-th subset samples the lexicon at rate ``thinning ** k``.
        min_terms: Texts with fewer lexicon terms are hashed on all their terms, to avoid false matches between them.
        seed: The random seed for subset sampling.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        num_subsets: int = SUBSETS,
        thinning: float = SUBSET_DECAY,
        min_terms: int = MIN_TERMS,
        seed: int = 0,
    ):
        if not (0 < num_subsets < 64 and 0 < thinning < 1):
            raise InputError(
                "there must be 1 to 63 subsets, and their thinning must lie between 0 and 1"
            )
        # A term belongs to a subset if its hash, a signed long, is below the subset's threshold.
        self._limits = [
            int((thinning**power - 0.5) * 2**64) for power in range(1, num_subsets + 1)
        ]
        self._min_terms, self._seed = min_terms, seed
        self._lexicon = WordLookup(
            lexicon.select("term", self._subsets_of(col("term")))
        )

    def with_fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the colon-separated signatures for the full lexicon and each subset.

        A subset containing none of the text's terms has an empty signature. All rows are preserved. A fingerprint
        depends only on the set of terms, so identical texts share one, as do null texts and texts with no terms.
        """
        rows = docs.select(
            struct("*").alias("row"),
            sort_array(_distinct_terms(sanitize_text(text_col))).alias("terms"),
        )
        with_subsets = self._lexicon.look_up(rows, "terms", "subsets")
        lexicon_terms = F.filter(
            arrays_zip("terms", "subsets"), lambda entry: entry["subsets"].isNotNull()
        )
        all_terms = arrays_zip(
            "terms",
            transform("terms", lambda term: self._subsets_of(term)).alias("subsets"),
        )
        selected_terms = let(
            lexicon_terms,
            lambda terms: when(size(terms) >= self._min_terms, terms).otherwise(
                all_terms
            ),
        )
        with_signatures = with_subsets.select(
            "row", let(selected_terms, self._signatures).alias("signatures")
        )
        return with_signatures.select(
            col("row").withField(output_col, col("signatures")).alias("row")
        ).select("row.*")

    def _subsets_of(self, term: Column) -> Column:
        """Encode a term's subset membership as a long bitmask, with the first subset in the highest bit used."""
        membership = transform(
            lit(self._limits),
            lambda threshold, index: xxhash64(lit(self._seed), index, term) < threshold,
        )
        return aggregate(
            membership,
            lit(0).cast("long"),
            lambda acc, is_member: 2 * acc + to_indicator(is_member),
        )

    def _signatures(self, entries: Column) -> Column:
        def hash_subset(mask: Column) -> Column:
            members = F.filter(
                entries, lambda entry: entry["subsets"].bitwiseAND(mask) > 0
            )
            return let(
                array_join(members["terms"], " "),
                lambda joined: when(joined != "", F.hex(xxhash64(joined))),
            )

        masks = lit([1 << bit for bit in reversed(range(len(self._limits)))]).cast(
            "array<long>"
        )
        subset_signatures = array_join(transform(masks, hash_subset), _SEPARATOR, "")
        return concat_ws(
            _SEPARATOR,
            sha2(array_join(entries["terms"], " "), 256),
            lower(subset_signatures),
        )


def fingerprint_similarity(
    left_fingerprint: Column, right_fingerprint: Column
) -> Column:
    """Return the fraction of matching signatures, from 0 to 1, ignoring those that are empty in both fingerprints."""

    def compare_signatures(left: Column, right: Column) -> Column:
        return when((left != "") | (right != ""), left == right)

    match_flags = array_compact(
        zip_with(
            split(left_fingerprint, _SEPARATOR),
            split(right_fingerprint, _SEPARATOR),
            compare_signatures,
        )
    )
    return let(
        match_flags,
        lambda flags: count_where(flags, lambda is_match: is_match) / size(flags),
    )


def _distinct_terms(text: Column) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
