"""Substring matching of dictionary words in text, including scripts written without spaces."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_BROADCAST_CHARACTERS = "spark.tillhouse.maxBroadcastCharacters"

_DEFAULT_MAX_BROADCAST_CHARACTERS = 5_000_000


def broadcast_words(dictionary_df: DataFrame) -> Broadcast | None:
    """Broadcast the ``word`` column as a set, or return None if the dictionary exceeds the broadcast limit."""
    spark = dictionary_df.sparkSession
    max_characters = int(
        spark.conf.get(MAX_BROADCAST_CHARACTERS, str(_DEFAULT_MAX_BROADCAST_CHARACTERS))
    )
    words_df = dictionary_df.where("word <> ''").select("word")
    if (words_df.agg(F.sum(F.length("word"))).first()[0] or 0) > max_characters:
        return None
    return spark.sparkContext.broadcast(
        frozenset(row.word for row in words_df.collect())
    )


def find_word_occurrences(
    texts_df: DataFrame, key: str, text_col: str, dictionary_df: DataFrame
) -> DataFrame:
    """Return one row per match, with its ``key``, zero-based ``start`` offset and ``word``.

    Joins the dictionary with every substring that has the length of some word, so the dictionary can be any size.
    """
    words_df = dictionary_df.where("word <> ''").select("word")
    lengths = words_df.agg(F.collect_set(F.length("word"))).scalar()
    chars_df = texts_df.where(F.col(text_col) != "").select(
        key, F.split(text_col, "").alias("letters"), lengths.alias("lengths")
    )
    offsets_df = chars_df.selectExpr(
        "*", "explode(sequence(0, size(letters) - 1)) AS start"
    )
    spans_df = offsets_df.selectExpr("*", "explode(lengths) AS length").where(
        "start + length <= size(letters)"
    )
    candidates_df = spans_df.selectExpr(
        key, "start", "array_join(slice(letters, start + 1, length), '') AS word"
    )
    return candidates_df.join(words_df, "word", "left_semi")


def with_matched_words(
    texts_df: DataFrame,
    key: str,
    text_col: str,
    dictionary_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add a sorted array of the distinct words in each text, including overlapping matches. ``key`` must be unique.

    A dictionary small enough to broadcast is matched in one pass over each text, without a shuffle. Larger
    dictionaries fall back to a join.
    """
    words_broadcast = broadcast_words(dictionary_df)
    if words_broadcast is None:
        matches_df = (
            find_word_occurrences(texts_df, key, text_col, dictionary_df)
            .groupBy(key)
            .agg(F.collect_set("word").alias(output_col))
        )
        return texts_df.join(matches_df, key, "left").withColumn(
            output_col, F.sort_array(F.coalesce(output_col, F.array()))
        )

    @F.pandas_udf("array<string>")
    def match_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for word in words_broadcast.value:
            automaton.add_word(word, word)
        automaton.make_automaton()

        def find_matches(text: str | None) -> list[str]:
            return (
                sorted({word for _, word in automaton.iter(text)})
                if text and automaton
                else []
            )

        for batch in batches:
            yield batch.map(find_matches)

    return texts_df.withColumn(output_col, match_words(text_col))
