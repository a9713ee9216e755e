"""Rule-based lexicon sentiment with negation, intensifiers, contrast, capitalisation, punctuation and emoticons.

The rules and their weights follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for
Sentiment Analysis of Social Media Text" (ICWSM 2014). They are array expressions over a review's
tokens, so scoring needs neither Python workers nor a shuffle. Unlike in the paper, modifiers do
not apply across clause boundaries.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    nullifzero,
    regexp_extract_all,
    signum,
    transform,
    try_element_at,
    when,
)

from helpsift.functions.arrays import array_sum, count_where
from helpsift.functions.numbers import safe_divide
from helpsift.functions.text import (
    URL_PATTERN,
    HTML_TAG_PATTERN,
    count_char,
    null_to_empty,
    remove_noise,
)
from helpsift.operators.columns import require_columns
from helpsift.operators.dictionary import WordLookup
from helpsift.operators.sentiment import SENTIMENT_SCORES, compound_score
from helpsift.operators.summaries import stack_rows
from helpsift.sources.records import records_to_dataframe, as_records

# Words that modify a subsequent sentiment word. Any word ending in n't is also a negation.
NEGATIONS = (
    "not no never none nothing nowhere neither nor without cannot rarely seldom dont doesnt didnt isnt wasnt"
).split()
INTENSIFIERS = (
    "absolutely completely deeply entirely especially exceptionally extremely highly hugely incredibly "
    "particularly quite really remarkably so thoroughly too totally truly utterly very"
).split()
DAMPENERS = "almost barely bit hardly kinda less little marginally mildly partly scarcely slightly somewhat".split()
CONTRAST_WORDS = "but however".split()

# Valences on the lexicon's scale of -4 to 4.
EMOTICONS = {
    ":)": 2.0,
    ":-)": 2.0,
    ":d": 2.5,
    ":-d": 2.5,
    ";)": 1.0,
    ";-)": 1.0,
    "<3": 2.0,
    ":(": -2.0,
    ":-(": -2.0,
    ":'(": -2.5,
    ":/": -1.0,
    ":-/": -1.0,
    "😀": 2.0,
    "😊": 2.0,
    "😍": 3.0,
    "👍": 2.0,
    "❤": 2.5,
    "😞": -2.0,
    "😡": -3.0,
    "👎": -2.0,
}

NEGATION_FACTOR = -0.74
INTENSIFIER_INCREMENT = 0.293
ALL_CAPS_INCREMENT = 0.733
# Intensifier scaling factors at a distance of one, two and three tokens.
DISTANCE_DECAY = (1.0, 0.95, 0.9)
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_STEP, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_STEP, MANY_QUESTIONS = 0.18, 0.96

_CLAUSE_DELIMITERS = list(".!?;,")


@dataclass(frozen=True)
class ContextWords:
    """Lowercase sentiment modifiers and emoticons used by the scoring rules.

    Attributes:
        boosters: Increment each word adds to the magnitude of a subsequent valence; negative for dampeners.
        negations: Words that flip the polarity of a subsequent valence.
        contrasts: Contrast words that down-weight the text before them and up-weight the text after them.
        emoticons: Valence of each emoticon, matched case-insensitively.
    """

    boosters: Mapping[str, float]
    negations: Sequence[str]
    contrasts: Sequence[str]
    emoticons: Mapping[str, float]

    def with_modifiers(self, modifiers: DataFrame) -> ContextWords:
        """Return a copy with the modifiers replaced by those in the given table.

        Expects the columns ``word``, ``kind`` ('booster', 'negation' or 'contrast') and ``strength``.
        """
        by_kind = defaultdict(dict)
        for row in as_records(
            modifiers.select("word", "kind", col("strength").cast("double"))
        ):
            by_kind[row["kind"]][row["word"].replace("’", "'")] = row["strength"]
        return ContextWords(
            by_kind["booster"],
            list(by_kind["negation"]),
            list(by_kind["contrast"]),
            self.emoticons,
        )

    def with_emoticons(self, emoticons: DataFrame) -> ContextWords:
        """Return a copy with the emoticons replaced by those in a table of ``emoticon`` and ``valence``."""
        valences_df = emoticons.groupBy(lower("emoticon").alias("face")).agg(
            avg("valence").alias("valence")
        )
        return replace(
            self,
            emoticons={
                row["face"]: float(row["valence"]) for row in as_records(valences_df)
            },
        )

    @property
    def token_pattern(self) -> str:
        """Regex that matches a word, an emoticon or a clause delimiter."""
        longest_first = sorted(self.emoticons, key=len, reverse=True)
        patterns = (
            re.escape(emoticon) + (r"(?!\w)" if emoticon.isascii() else "")
            for emoticon in longest_first
        )
        return (
            rf"\p{{L}}++(?:'\p{{L}}++)?|(?=\S)(?i:{'|'.join([*patterns, '[.!?;,]'])})"
        )


ENGLISH_CONTEXT_WORDS = ContextWords(
    dict.fromkeys(INTENSIFIERS, INTENSIFIER_INCREMENT)
    | dict.fromkeys(DAMPENERS, -INTENSIFIER_INCREMENT),
    NEGATIONS,
    CONTRAST_WORDS,
    EMOTICONS,
)


def with_rule_based_sentiment(
    df: DataFrame,
    lexicon: DataFrame,
    text: str = "review_text",
    context_words: ContextWords = ENGLISH_CONTEXT_WORDS,
) -> DataFrame:
    """Add the four sentiment scores, adjusting each word's valence for its context.

    In the positive, negative and neutral proportions, a sentiment token is weighted by its absolute
    valence plus one, and any other word by one.
    """
    require_columns(df, [text], "sentiment scoring")
    cleaned = remove_noise(
        F.replace(null_to_empty(col(text)), lit("’"), lit("'")),
        HTML_TAG_PATTERN,
        URL_PATTERN,
    )
    tokens_df = (
        df.withColumn("_prose", cleaned)
        .withColumn(
            "_written",
            regexp_extract_all("_prose", lit(context_words.token_pattern), 0),
        )
        .withColumn("_tokens", transform("_written", lambda token: lower(token)))
    )
    tokens = col("_tokens")
    contrast_flags = transform(
        tokens, lambda token: token.isin(*context_words.contrasts)
    )
    context = {
        "_contrast_at": nullifzero(array_position(contrast_flags, True)) - 1,
        "_mixed_case": col("_prose").rlike(r"\p{Ll}"),
        "_words": count_where(tokens, lambda token: ~token.isin(_CLAUSE_DELIMITERS)),
        "_emphasis": _emphasis(col("_prose")),
    }
    tokens_df = WordLookup(_with_emoticons(lexicon, context_words.emoticons)).look_up(
        tokens_df, "_tokens", "_valences"
    )
    # Passing the context through a generator keeps Spark from recomputing it for every token.
    tokens_df = tokens_df.select("*", stack_rows([context]))
    adjusted = transform(
        "_valences",
        lambda valence, index: _adjust_valence(valence, index, context_words),
    )
    scored_df = _with_scores(tokens_df.withColumn("_adjusted", array_compact(adjusted)))
    return scored_df.drop(*(set(scored_df.columns) - {*df.columns, *SENTIMENT_SCORES}))


def _with_scores(df: DataFrame) -> DataFrame:
    """Add sentiment scores from the adjusted valences. Punctuation emphasis is added to the dominant polarity."""
    adjusted = col("_adjusted")
    net_valence = col("_balance")
    emphasis = col("_emphasis")

    def sum_polarity(sign: int) -> Column:
        weights = transform(
            adjusted, lambda valence: when(signum(valence) == sign, F.abs(valence) + 1)
        )
        return array_sum(weights) + when(
            signum(net_valence) == sign, emphasis
        ).otherwise(0)

    neutral_count = col("_words") - count_where(adjusted, lambda valence: valence != 0)
    total_weight = col("_positive") + col("_negative") + col("_neutral")
    scores = {
        "sentiment_compound": compound_score(
            net_valence + signum(net_valence) * emphasis
        ),
        "sentiment_pos": safe_divide("_positive", total_weight),
        "sentiment_neg": safe_divide("_negative", total_weight),
        "sentiment_neu": safe_divide("_neutral", total_weight, default=1.0),
    }
    return (
        df.withColumn("_balance", F.round(array_sum(adjusted), 9))
        .withColumns(
            {
                "_positive": sum_polarity(1),
                "_negative": sum_polarity(-1),
                "_neutral": neutral_count,
            }
        )
        .withColumns(scores)
    )


def _with_emoticons(lexicon: DataFrame, emoticons: Mapping[str, float]) -> DataFrame:
    records = [
        {"word": emoticon, "valence": valence}
        for emoticon, valence in emoticons.items()
    ]
    words_df = lexicon.filter(~col("word").isin(list(emoticons))).select(
        "word", col("valence").cast("double")
    )
    return words_df.unionByName(
        records_to_dataframe(
            lexicon.sparkSession, records, "word string, valence double"
        )
    )


def _adjust_valence(
    valence: Column, index: Column, context_words: ContextWords
) -> Column:
    """Return the context-adjusted valence of the token at ``index``, or null if it has no sentiment."""
    raw_token = get("_written", index)
    has_caps_emphasis = col("_mixed_case") & raw_token.rlike(r"^\p{Lu}{2,}$")
    magnitude = F.abs(valence) + when(has_caps_emphasis, ALL_CAPS_INCREMENT).otherwise(
        0
    )
    booster_map = from_json(
        lit(json.dumps(context_words.boosters)), "map<string,double>"
    )
    is_negated = lit(False)
    in_same_clause = lit(True)
    for distance, decay in enumerate(DISTANCE_DECAY, start=1):
        prev_token = coalesce(get("_tokens", index - distance), lit("."))
        in_same_clause &= ~prev_token.isin(
            *_CLAUSE_DELIMITERS, *context_words.contrasts
        )
        magnitude += decay * coalesce(
            when(in_same_clause, try_element_at(booster_map, prev_token)), lit(0)
        )
        is_negated |= in_same_clause & (
            prev_token.isin(*context_words.negations) | prev_token.endswith("n't")
        )

    contrast_index = col("_contrast_at")
    contrast_factor = (
        when(index < contrast_index, BEFORE_CONTRAST)
        .when(index > contrast_index, AFTER_CONTRAST)
        .otherwise(1)
    )
    polarity = signum(valence) * when(is_negated, NEGATION_FACTOR).otherwise(1)
    return when(valence != 0, polarity * greatest(magnitude, lit(0)) * contrast_factor)


def _emphasis(text: Column) -> Column:
    """Return the sentiment boost from exclamation marks and repeated question marks."""
    question_count = count_char(text, "?")
    question_boost = (
        when(question_count > 3, MANY_QUESTIONS)
        .when(question_count > 1, question_count * QUESTION_STEP)
        .otherwise(0)
    )
    return (
        least(count_char(text, "!"), lit(MAX_EXCLAMATIONS)) * EXCLAMATION_STEP
        + question_boost
    )
