"""Dictionary-based word segmentation for Han text, which has no spaces. Supports dictionaries of any size."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import sha256_digest
from tillhouse.functions.text import HAN_RANGE, Splitter
from tillhouse.operators.words import broadcast_words, with_matched_words
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Han numerals, in both their ordinary and financial forms.
_NUMERALS = regex.compile("[零一二两三四五六七八九十百千万亿壹贰叁肆伍陆柒捌玖拾佰仟]+")
_DIGITS = regex.compile("[0-9.]+")
_HAN_CHARACTER = regex.compile(f"[{HAN_RANGE}]")
_OTHER_LETTER = rf"(?![{HAN_RANGE}])[\p{{L}}\p{{N}}]"
_HAN_OR_OTHER_RUN = regex.compile(rf"([{HAN_RANGE}]+)|((?:{_OTHER_LETTER})+)")
_OTHER_RUN_WITH_POINTS = regex.compile(rf"(?:{_OTHER_LETTER}|(?<=[0-9])\.(?=[0-9]))+")

Span = tuple[int, int]


class _Lexicon(NamedTuple):
    members: frozenset[str]
    longest: int

    @classmethod
    def of(cls, words: Collection[str]) -> _Lexicon:
        return cls(frozenset(words), max(map(len, words), default=1))

    def ends(self, text: str, start: int) -> list[int]:
        """Return the end offsets of all dictionary words that begin at ``start`` in ``text``."""
        candidate_ends = range(start + 1, min(len(text), start + self.longest) + 1)
        return [end for end in candidate_ends if text[start:end] in self.members]


@dataclass(frozen=True)
class Segmenter:
    """Segments each text by calling ``rule`` with the words from ``dictionaries``.

    The dictionaries are broadcast if they are all small enough. Otherwise, a join first filters them to the words
    that occur in each text.
    """

    rule: Callable[..., list[str]]
    dictionaries: Sequence[DataFrame]

    def split(self, texts_df: DataFrame, text: str) -> DataFrame:
        """Add a ``segments`` array column to a DataFrame of distinct texts."""
        if (splitter := self._broadcast_splitter()) is not None:
            return texts_df.withColumn("segments", splitter(text))
        matched_df = texts_df.withColumn("_key", sha256_digest(text))
        word_cols = []
        for dictionary_df in self.dictionaries:
            word_cols.append(f"_words_{len(word_cols)}")
            matched_df = with_matched_words(
                matched_df, "_key", text, dictionary_df, word_cols[-1]
            )
        return matched_df.select(
            *texts_df.columns,
            self._narrowed_splitter()(text, F.array(*word_cols)).alias("segments"),
        )

    def register(self, name: str) -> None:
        """Register a SQL table function: ``FROM searches, LATERAL name(term)`` returns ``pos`` and ``keyword``."""
        spark = self.dictionaries[0].sparkSession
        splitter = self._broadcast_splitter()
        udf_args, from_clause = "text", ""
        if splitter is None:
            splitter = self._narrowed_splitter()
            udf_args = "whole, words"
            from_clause = self._words_found_sql(name)
        spark.udf.register(f"{name}_array", splitter)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(text STRING) RETURNS TABLE (pos INT, keyword STRING)"
            f" RETURN SELECT posexplode(`{name}_array`({udf_args})) {from_clause}"
        )

    def _words_found_sql(self, name: str) -> str:
        """Build a FROM clause with the ``text`` argument as ``whole`` and its matches per dictionary as ``words``."""
        indexed_dfs = [
            df.withColumn("number", F.lit(index))
            for index, df in enumerate(self.dictionaries)
        ]
        words_df = reduce(DataFrame.union, indexed_dfs)
        words_df.createOrReplaceTempView(f"{name}_words")
        max_length = words_df.agg(F.max(F.length("word"))).first()[0] or 1
        word_sets_sql = ", ".join(
            f"collect_set(IF(number = {index}, word, NULL))"
            for index in range(len(indexed_dfs))
        )
        return f"""FROM (
            SELECT whole, array({word_sets_sql}) AS words
            FROM (
                SELECT whole, substring(whole, piece DIV {max_length} + 1, piece % {max_length} + 1) AS word
                FROM (SELECT text AS whole) LATERAL VIEW explode(sequence(0, length(whole) * {max_length})) AS piece
            ) LEFT JOIN `{name}_words` USING (word)
            GROUP BY whole
        )"""

    def _broadcast_splitter(self) -> Splitter | None:
        rule = self.rule
        broadcasts = [
            broadcast_words(dictionary_df) for dictionary_df in self.dictionaries
        ]
        if None in broadcasts:
            return None

        @F.pandas_udf("array<string>")
        def segment_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicons = [
                _Lexicon.of(words_broadcast.value) for words_broadcast in broadcasts
            ]
            for batch in batches:
                yield batch.map(lambda text: rule(text or "", *lexicons))

        return segment_texts

    def _narrowed_splitter(self) -> Callable:
        rule = self.rule

        @F.pandas_udf("array<string>")
        def segment_texts(texts: pd.Series, matches: pd.Series) -> pd.Series:
            return pd.Series(
                [
                    rule(text or "", *map(_Lexicon.of, word_lists))
                    for text, word_lists in zip(texts, matches)
                ]
            )

        return segment_texts


def make_longest_match_segmenter(lexicon: DataFrame) -> Segmenter:
    """Create a forward maximum matching segmenter. At a Han character, it emits the longest word starting there, or
    the character itself if none matches. A run of non-Han letters and numbers becomes one lowercase segment.
    """
    return Segmenter(_segment_longest_match, [_filter_han_words(lexicon)])


def make_best_path_segmenter(lexicon: DataFrame, measure_words: DataFrame) -> Segmenter:
    """Create a segmenter that resolves overlapping words and merges a number with the measure word that follows it.

    Candidates are words from both dictionaries, runs of Han numerals, and runs of non-Han letters and numbers. Within
    each group of overlapping candidates, it picks the path that covers the most characters. Ties are broken by fewest
    segments, widest span, latest end, most even lengths, longer segments last, and earliest boundaries, in that order.
    An uncovered Han character becomes its own segment.
    """
    return Segmenter(
        _segment_best_path,
        [_filter_han_words(lexicon), _filter_han_words(measure_words)],
    )


def _filter_han_words(dictionary_df: DataFrame) -> DataFrame:
    return dictionary_df.where(F.col("word").rlike(rf"^[{HAN_RANGE}]+\z")).select(
        "word"
    )


def _segment_longest_match(text: str, lexicon: _Lexicon) -> list[str]:
    segments = []
    for han_run, non_han_run in _HAN_OR_OTHER_RUN.findall(text):
        if non_han_run:
            segments.append(non_han_run.lower())
        start = 0
        while start < len(han_run):
            segments.append(
                han_run[start : max(lexicon.ends(han_run, start), default=start + 1)]
            )
            start += len(segments[-1])
    return segments


class _SegmentPath(NamedTuple):
    """A linked list of non-overlapping candidate spans, with head ``first`` and tail ``rest``."""

    first: Span
    rest: _SegmentPath | None
    covered: int
    count: int
    end: int
    product: int
    weighted: int

    @classmethod
    def of(cls, first: Span, rest: _SegmentPath | None) -> _SegmentPath:
        length = first[1] - first[0]
        if rest is None:
            return cls(first, None, length, 1, first[1], length, length)
        covered = length + rest.covered
        return cls(
            first,
            rest,
            covered,
            rest.count + 1,
            rest.end,
            length * rest.product,
            covered + rest.weighted,
        )

    def merit(self, span_start: int = 0) -> tuple:
        boundaries = (-self.first[0], -self.first[1])
        return (
            self.covered,
            -self.count,
            self.end - span_start,
            self.end,
            self.product,
            self.weighted,
            boundaries,
        )


def _find_best_path(candidates: list[Span]) -> Iterator[Span]:
    """Yield the best path's spans. One backward pass suffices because the best suffix is independent of its prefix."""
    paths = []
    best_suffixes = [None] * (len(candidates) + 1)
    for index, span in reversed(list(enumerate(candidates))):
        paths.append(
            _SegmentPath.of(span, best_suffixes[bisect_left(candidates, (span[1], 0))])
        )
        best_suffixes[index] = max(
            filter(None, (paths[-1], best_suffixes[index + 1])), key=_SegmentPath.merit
        )
    best_path = max(paths, key=lambda path: path.merit(span_start=path.first[0]))
    while best_path is not None:
        yield best_path.first
        best_path = best_path.rest


def _group_overlapping_spans(candidates: list[Span]) -> list[list[Span]]:
    groups, max_end = [], 0
    for start, end in candidates:
        if start >= max_end:
            groups.append([])
        groups[-1].append((start, end))
        max_end = max(max_end, end)
    return groups


def _segment_best_path(
    text: str, lexicon: _Lexicon, measure_words: _Lexicon
) -> list[str]:
    han_offsets = [match.start() for match in _HAN_CHARACTER.finditer(text)]
    candidates = {
        (pos, end)
        for pos in han_offsets
        for words in (lexicon, measure_words)
        for end in words.ends(text, pos)
    }
    candidates.update(
        match.span()
        for pattern in (_NUMERALS, _OTHER_RUN_WITH_POINTS)
        for match in pattern.finditer(text)
    )
    end_by_start = {start: start + 1 for start in han_offsets}
    for group in _group_overlapping_spans(sorted(candidates)):
        end_by_start.update(_find_best_path(group))

    def get_segment_at(pos: int) -> str:
        return text[pos : end_by_start.get(pos, pos)]

    segments, start = [], 0
    while start < len(text):
        segment = first_segment = get_segment_at(start)
        if _DIGITS.fullmatch(first_segment) and _NUMERALS.fullmatch(
            next_segment := get_segment_at(start + len(segment))
        ):
            segment += next_segment
        is_number = _DIGITS.fullmatch(first_segment) or _NUMERALS.fullmatch(
            first_segment
        )
        if (
            is_number
            and (next_segment := get_segment_at(start + len(segment)))
            in measure_words.members
        ):
            segment += next_segment
        segments += [segment.lower()] if segment else []
        start += len(segment) or 1
    return segments
