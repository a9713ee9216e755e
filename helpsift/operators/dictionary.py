"""Token lookups against a word table, such as a lexicon, a stop word list or model weights."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from helpsift.operators.joins import lookup_join
from helpsift.sources.scratch import materialize

# Dictionaries with up to this many words are inlined in the query plan as a literal.
MAX_INLINE_WORDS = 50_000


class WordLookup:
    """A two-column lookup table (unique word, value) that can be reused across DataFrames.

    Small dictionaries are applied as a projection to avoid shuffling the text. Larger ones are
    joined to the exploded tokens.
    """

    def __init__(self, table: DataFrame):
        self._table = table.toDF("_token", "_value").dropna()
        entries = self._table.withColumn("_hash", F.hash("_token")).take(
            MAX_INLINE_WORDS + 1
        )
        self._entries = entries if len(entries) <= MAX_INLINE_WORDS else None

    def look_up(self, df: DataFrame, tokens: str, output: str) -> DataFrame:
        """Add an array with the value of each token in the array column ``tokens``; unknown tokens map to null."""
        if self._entries is None:
            return self._joined_values(df, tokens, output)
        return df.withColumn(output, transform(tokens, self._inline_value))

    def remove_listed(self, df: DataFrame, tokens: str) -> DataFrame:
        """Remove dictionary words from the array column ``tokens``, preserving the order of the rest."""
        if self._entries is not None:
            return df.withColumn(
                tokens,
                F.filter(tokens, lambda token: self._inline_value(token).isNull()),
            )
        unmatched = zip_with(
            tokens, "_values", lambda token, value: when(value.isNull(), token)
        )
        return (
            self._joined_values(df, tokens, "_values")
            .withColumn(tokens, array_compact(unmatched))
            .drop("_values")
        )

    def _inline_value(self, token: Column) -> Column:
        # Spark map lookups are linear scans, so bucket the words by hash into many small maps.
        num_buckets = len(self._entries) // 2 + 1
        buckets: list[dict] = [{} for _ in range(num_buckets)]
        for word, value, word_hash in self._entries:
            buckets[word_hash % num_buckets][word] = value
        value_type = self._table.schema["_value"].dataType.simpleString()
        bucket_maps = from_json(
            lit(json.dumps(buckets)), f"array<map<string,{value_type}>>"
        )
        return try_element_at(get(bucket_maps, pmod(F.hash(token), num_buckets)), token)

    def _joined_values(self, df: DataFrame, tokens: str, output: str) -> DataFrame:
        # Join on a hash of the token list, so identical lists are looked up once and no row key is needed.
        keyed = df.withColumn("_digest", unhex(sha2(to_json(tokens), 256)))
        token_lists = materialize(
            keyed.groupBy("_digest", tokens).count(), "token-lists"
        )
        exploded = token_lists.select(
            "_digest", posexplode(tokens).alias("_index", "_token")
        )
        ordered_values = sort_array(collect_list(struct("_index", "_value")))["_value"]
        values = (
            lookup_join(exploded, self._table, "_token")
            .groupBy("_digest")
            .agg(ordered_values.alias(output))
        )
        joined = lookup_join(
            keyed, values, "_digest", probe=token_lists, probe_weight="count"
        )
        empty_array = array().cast(values.schema[output].dataType)
        return joined.withColumn(output, coalesce(output, empty_array)).drop("_digest")
