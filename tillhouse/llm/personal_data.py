"""Detect and redact personal data (PII) with weak supervision, using only built-in Spark functions.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The first pass
counts each vote pattern in the corpus. From these counts, expectation-maximisation estimates labeler reliabilities,
and the resulting soft labels train a classifier that a second pass applies as an expression. Text is never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let, running, cumulative_sums, extract_substrings
from tillhouse.llm.corpus import read_corpus_table, sanitize_text
from tillhouse.llm.personal_kinds import ANY_DIGIT, ENTITY_TYPES, EntityType
from tillhouse.llm.weak_labels import (
    fit_classifier,
    fit_reliabilities,
    log_odds,
    compute_posterior,
)

LABELERS = (
    "format",
    "placeholder",
    "first_word",
    "last_word",
    "denying_word",
    "text_before",
    "text_after",
)

_CONTEXT_CHARACTERS = 32
_PLACEHOLDER_PATTERN = r"(?i)xxxx|example|your_|^(?:[^0-9]*+0){6,}+$"
# Classifier features besides the votes: a bias term, whether the span is assigned or quoted, and whether it is long.
_NUM_SHAPE_FEATURES = 3


@dataclass(frozen=True)
class PersonalDataModel:
    """The ``reliabilities`` of the ``LABELERS`` and the classifier ``weights`` for each of ``ENTITY_TYPES``."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def spans(
        self, text: Column | str = "text", min_probability: float = 0.6
    ) -> Column:
        """Return an array of (``start``, ``kind``, ``end``, ``certain``) spans, by start then ``ENTITY_TYPES`` order.

        Offsets are in code points, and the end is exclusive. Spans marked ``certain`` are well-formed emails, host
        addresses, card numbers and phone numbers, and may overlap. Candidates of other types are included if they have
        a positive vote, pass the classifier and are not contained in earlier spans. Null or empty text has no spans.
        """
        weights = F.from_json(F.lit(str(self.weights.tolist())), "array<array<double>>")

        def classify_candidate(candidate: Column) -> Column:
            type_idx = candidate["kind"]
            features = candidate["features"]
            terms = F.zip_with(
                features, weights[type_idx], lambda feature, weight: feature * weight
            )
            margin = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            has_positive_vote = F.array_contains(F.slice(features, 1, len(LABELERS)), 1)
            is_likely = has_positive_vote & (margin >= float(log_odds(min_probability)))
            is_certain = type_idx.isin(
                [i for i, entity_type in enumerate(ENTITY_TYPES) if entity_type.certain]
            )
            span = candidate.dropFields("features").withField("certain", is_certain)
            return F.when(
                F.when(is_certain, features[LABELERS.index("format")] == 1).otherwise(
                    is_likely
                ),
                span,
            )

        def drop_nested_spans(spans: Column) -> Column:
            def filter_span(span: Column, prev_end: Column) -> Column:
                named_span = span.withField(
                    "kind",
                    F.lit([entity_type.name for entity_type in ENTITY_TYPES])[
                        span["kind"]
                    ],
                )
                return F.when(span["certain"] | (span["end"] > prev_end), named_span)

            return F.array_compact(
                F.zip_with(spans, _running_max_span_end(spans), filter_span)
            )

        return let(
            F.sort_array(
                F.array_compact(F.transform(_find_candidates(text), classify_candidate))
            ),
            drop_nested_spans,
        )


def fit_personal_data_model(docs: DataFrame) -> PersonalDataModel:
    """Fit the model on the votes for every candidate. Entity types with no candidates keep the labeler priors."""
    candidates = docs.select(F.inline(_find_candidates("text")))
    # Safe to collect: there are at most 3 ** len(LABELERS) vote patterns per entity type and shape.
    pattern_counts = sorted(candidates.groupBy("kind", "features").count().collect())
    matrix = np.array(
        [[type_idx, count, *features] for type_idx, features, count in pattern_counts],
        np.float64,
    )
    matrix = matrix.reshape(-1, 2 + len(LABELERS) + _NUM_SHAPE_FEATURES)
    type_indices = matrix[:, 0]
    counts = matrix[:, 1]
    features = matrix[:, 2:]
    votes = features[:, : len(LABELERS)]

    reliabilities, weights = [], []
    for type_idx in range(len(ENTITY_TYPES)):
        mask = (type_indices == type_idx) & votes.any(axis=1)
        type_reliabilities = fit_reliabilities(votes[mask], counts[mask])
        prior = np.concatenate(
            [log_odds(type_reliabilities), np.zeros(_NUM_SHAPE_FEATURES)]
        )
        reliabilities.append(type_reliabilities)
        weights.append(
            fit_classifier(
                features[mask],
                compute_posterior(votes[mask], type_reliabilities),
                counts[mask],
                prior,
            )
        )
    return PersonalDataModel(np.array(reliabilities), np.array(weights))


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span with its entity type, such as ``[EMAIL]``. Text with no spans, including null, is unchanged."""

    def replace_spans(detected_spans: Column) -> Column:
        def build_gap(span: Column, prev_end: Column) -> Column:
            end = F.greatest(
                prev_end, F.coalesce(span["start"], F.length(sanitize_text(text)))
            )
            label = F.when(
                span["end"] > prev_end,
                F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )
            return F.struct(
                prev_end.alias("start"), end.alias("end"), label.alias("label")
            )

        def join_segments(gaps: Column) -> Column:
            segments = extract_substrings(sanitize_text(text), gaps)
            return F.array_join(
                F.zip_with(
                    segments,
                    gaps,
                    lambda segment, gap: F.concat_ws("", segment, gap["label"]),
                ),
                "",
            )

        return F.when(
            F.size(detected_spans) > 0,
            let(
                F.zip_with(
                    detected_spans, _running_max_span_end(detected_spans), build_gap
                ),
                join_segments,
            ),
        )

    return F.coalesce(let(spans, replace_spans), text)


def _running_max_span_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.array_prepend(running(spans["end"], F.greatest), 0)


def _find_candidates(text: Column | str) -> Column:
    """Return an array of candidates with ``start``, ``kind`` (entity type index), ``end`` and ``features``."""

    def match_all_types(clean_text: Column, has_digit: Column) -> Column:
        def match_type(entity_type: EntityType) -> Column:
            may_match = (
                has_digit
                if entity_type.needs is ANY_DIGIT
                else reduce(or_, map(clean_text.contains, entity_type.needs or [""]))
            )
            values = F.when(
                may_match,
                F.regexp_extract_all(clean_text, F.lit(entity_type.pattern), 0),
            )
            return let(
                values,
                lambda matches: F.when(
                    F.size(matches) > 0,
                    F.array(matches, F.split(clean_text, entity_type.pattern)),
                ),
            )

        return F.flatten(
            F.array_compact(
                F.transform(F.array(*map(match_type, ENTITY_TYPES)), _locate_matches)
            )
        )

    return let(
        sanitize_text(text),
        lambda clean_text: let(
            clean_text.rlike("[0-9]"),
            lambda has_digit: match_all_types(clean_text, has_digit),
        ),
    )


def _locate_matches(pieces: Column, kind: Column) -> Column:
    """Build one entity type's candidates, deriving offsets from the cumulative lengths of its matches and gaps."""
    values = pieces[0]
    gaps = pieces[1]
    context_size = F.lit(_CONTEXT_CHARACTERS)

    def build_candidate(end: Column, i: Column) -> Column:
        context = F.array(
            values[i], F.right(gaps[i], context_size), F.left(gaps[i + 1], context_size)
        )
        features = let(
            context, lambda texts: _extract_features(kind, texts[0], texts[1], texts[2])
        )
        start = end - F.length(values[i])
        return F.struct(
            start.alias("start"),
            kind.alias("kind"),
            end.alias("end"),
            features.alias("features"),
        )

    ends = cumulative_sums(
        F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
    )
    return F.transform(ends, build_candidate)


def _extract_features(
    type_idx: Column, value: Column, text_before: Column, text_after: Column
) -> Column:
    """Return the ``LABELERS`` votes followed by the shape features for a match of the given entity type."""
    type_conditions = [type_idx == i for i in range(len(ENTITY_TYPES))]

    def evaluate_by_type(attr_name: str, predicate: Callable[..., Column]) -> Column:
        """Apply ``predicate`` to the named attribute of the match's entity type, or return null if it is unset."""
        cases = zip(
            type_conditions,
            (getattr(entity_type, attr_name) for entity_type in ENTITY_TYPES),
        )
        return F.coalesce(
            *(
                F.when(condition, predicate(attr_value))
                for condition, attr_value in cases
                if attr_value
            )
        )

    def has_keyword(
        text: Column, attr_name: str, prefix: str = "", suffix: str = ""
    ) -> Column:
        def matches_any(keywords: str) -> Column:
            return text.rlike(
                rf"(?iu){prefix}(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}}){suffix}"
            )

        return F.when(evaluate_by_type(attr_name, matches_any), 1).otherwise(0)

    return F.array(
        F.coalesce(
            2
            * evaluate_by_type("well_formed", lambda validator: validator(value)).cast(
                "int"
            )
            - 1,
            F.lit(0),
        ),
        -value.rlike(_PLACEHOLDER_PATTERN).cast("int"),
        has_keyword(value, "first_words", prefix="^"),
        has_keyword(value, "last_words", suffix="$"),
        -has_keyword(value, "denying_words"),
        has_keyword(text_before, "cues_before", suffix=r"\P{L}*+(?:\p{L}++\P{L}*+)?$")
        - has_keyword(text_before, "denials_before"),
        has_keyword(text_after, "cues_after", prefix=r"^\P{L}*+"),
        F.lit(1),
        text_before.rlike("""[:="'] ?$""").cast("int"),
        (F.length(value) > 24).cast("int"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a digest of the ``certain`` spans."""
    docs = read_corpus_table(spark, data_dir)
    spans_df = docs.select(
        "doc_id", fit_personal_data_model(docs).spans().alias("spans")
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(entity_type: EntityType) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == entity_type.name))
            .cast("long")
            .alias(f"n_{entity_type.name}")
        )

    digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span["certain"])), 256
    ).alias("base_sha256")
    counts = [
        count_spans(entity_type) for entity_type in ENTITY_TYPES if entity_type.certain
    ]
    return spans_df.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )
