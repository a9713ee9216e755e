"""Review text cleaning and tokenisation.

There are three cleaning strategies, each used for different features:

* ``clean_ascii`` keeps ASCII words and sentence punctuation, for the text models;
* ``clean_multilingual`` keeps words in any script and punctuation, for writing-style counts;
* ``plain_words`` keeps only words, for keyword sentiment and TF-IDF.

These expressions account for most of the library's CPU time. Two rules limit the cost: only run a regex
on text that could match it, and avoid replacements that match at every word, which are ten times slower
than extracting the words.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring_index,
    trim,
    when,
)

from helpsift.functions.arrays import let


class NoisePattern(NamedTuple):
    """A regex for text noise, with ASCII substrings (``marks``) as a prefilter. Every match contains at least one.

    Matches of a ``closed`` pattern end with its marker. Text after the last marker is skipped, since the
    regex would scan to the end from every opening delimiter there without finding a match.
    """

    pattern: str
    marks: tuple[str, ...]
    closed: bool = False

    def replaced(self, text: Column, replacement: str) -> Column:
        """Replace every match in ``text`` with ``replacement``."""

        def replace(value: Column) -> Column:
            has_marker = reduce(operator.or_, map(value.contains, self.marks))
            if not self.closed:
                return when(
                    has_marker, regexp_replace(value, self.pattern, replacement)
                ).otherwise(value)
            suffix = substring_index(value, self.marks[0], -1)
            prefix = left(value, length(value) - length(suffix))
            cleaned = concat(regexp_replace(prefix, self.pattern, replacement), suffix)
            return when(has_marker, cleaned).otherwise(value)

        return let(text, replace)


# HTML tags, URLs and email addresses. (?U) makes \s and \S Unicode-aware; by default they are ASCII-only.
# The email patterns are equivalent to \S+@\S+ and \S+@\S+\.\S+ but avoid backtracking,
# which would take quadratic time on long tokens.
HTML_TAG_PATTERN = NoisePattern(r"<[^>]+>", (">",), closed=True)
URL_PATTERN = NoisePattern(r"(?U)http\S+|www\.\S+", ("http", "www."))
LOOSE_URL_PATTERN = NoisePattern(r"(?U)http\S+|www\S+", ("http", "www"))
STRICT_URL_PATTERN = NoisePattern(r"https?://\S+|www\.\S+", ("://", "www."))
EMAIL_PATTERN = NoisePattern(r"(?U)(?<!\S)\S[^\s@]*+@\S+", ("@",))
STRICT_EMAIL_PATTERN = NoisePattern(r"(?<!\S)\S[^\s@]*+@\S[^\s.]*+\.\S+", ("@",))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def remove_noise(
    text: Column, *patterns: NoisePattern, replacement: str = " "
) -> Column:
    """Apply each noise pattern in order, replacing its matches with ``replacement``."""
    return reduce(
        lambda cleaned, pattern: pattern.replaced(cleaned, replacement), patterns, text
    )


def length_in_words(text: Column) -> Column:
    """Count words as the number of ASCII whitespace runs plus one. Empty or null text counts as 1."""
    return size(split(null_to_empty(text), r"\s+"))


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of a single ASCII character."""
    return octet_length(text) - octet_length(F.replace(text, lit(char)))


def clean_ascii(text: Column) -> Column:
    """Lowercase the text, strip HTML tags, URLs and emails, and keep a-z, digits and ``.,!?`` with single spaces."""
    return concat_ws(" ", punctuated_words(text))


def clean_multilingual(text: Column) -> Column:
    """Lowercase the text, strip HTML tags and URLs, and keep Unicode letters and numbers, ``_`` and ``.!?,-``."""
    stripped_text = remove_noise(
        null_to_empty(text), HTML_TAG_PATTERN, LOOSE_URL_PATTERN, replacement=""
    )
    filtered_text = regexp_replace(stripped_text, r"(?U)[^\p{L}\p{N}_\s.!?,-]+", "")
    return lower(trim(regexp_replace(filtered_text, r"(?U)\s(?:\s+|(?<! ))", " ")))


def plain_words(text: Column) -> Column:
    """Extract lowercase tokens of a-z, digits and underscores, ignoring URLs, emails and HTML tags."""
    return _extract_matches(
        remove_noise(
            _lowercase(text), STRICT_URL_PATTERN, STRICT_EMAIL_PATTERN, HTML_TAG_PATTERN
        ),
        r"\w+",
    )


def content_words(text: Column) -> Column:
    """Extract lowercase tokens of two or more ASCII letters or digits, ignoring HTML tags, URLs and emails."""
    return _extract_matches(
        remove_noise(_lowercase(text), HTML_TAG_PATTERN, URL_PATTERN, EMAIL_PATTERN),
        "[a-z0-9]{2,}",
    )


def punctuated_words(text: Column) -> Column:
    """Extract lowercase tokens of a-z, digits and ``.,!?``, ignoring HTML tags, URLs and emails."""
    return _extract_matches(
        remove_noise(_lowercase(text), HTML_TAG_PATTERN, URL_PATTERN, EMAIL_PATTERN),
        "[a-z0-9.,!?]+",
    )


def letter_runs(text: Column) -> Column:
    """Extract a-z tokens from the lowercased text for sentiment lexicon lookups."""
    return _extract_matches(_lowercase(text), "[a-z]+")


def spaced_tokens(text: Column) -> Column:
    """Split the lowercased text on ASCII whitespace, leaving punctuation attached."""
    return _extract_matches(_lowercase(text), r"\S+")


def _lowercase(text: Column) -> Column:
    return lower(null_to_empty(text))


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)
