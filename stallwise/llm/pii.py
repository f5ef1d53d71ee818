"""PII detection with weak supervision. Text is processed with built-in Spark functions only.

Emails, IP addresses, card numbers and international phone numbers have exact formats. For names,
street addresses, local phone numbers, ID numbers and secrets, a loose pattern finds candidate
spans, and regex, gazetteer and context labelers vote on them. The first pass counts the vote
combinations in the corpus. The counts are used to estimate labeler reliabilities and train a span
classifier, which the second pass applies as a column expression. No text or span is shuffled.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.expressions import let, running_sums, sanitised_text
from stallwise.llm.label_model import estimate_reliabilities, train_span_classifier
from stallwise.llm.pii_patterns import (
    AMBIGUOUS_PATTERNS,
    VALIDATED_PATTERNS,
    AmbiguousPattern,
    ValidatedPattern,
)

_CONTEXT_CHARS = 48

# Classifier features used alongside the labeler votes, as (span field, regex) pairs.
_SPAN_FEATURES = (
    ("value", r"^.{20}"),
    ("value", r"^\P{Ll}*+$"),
    ("before", r"""[:=]\s?["']?\z"""),
    ("before", r"(?:^|[.!?]\s|\n)\z"),
    ("after", r"""^(?:["',.;\n]|\z)"""),
)


class SpanModel(NamedTuple):
    """Labeler reliabilities and classifier weights for one ambiguous PII kind."""

    reliabilities: np.ndarray
    weights: np.ndarray


def fit_span_models(docs: DataFrame) -> dict[str, SpanModel]:
    """Fit one model per ambiguous PII kind from the labeler votes on all candidate spans."""

    def extract_evidence(kind: str) -> Column:
        return F.transform(
            _matches(AMBIGUOUS_PATTERNS[kind]),
            lambda span: F.struct(
                F.lit(kind).alias("kind"),
                F.array(*_votes_and_features(span, kind)).alias("evidence"),
            ),
        )

    # Safe to collect: at most 2^(labelers + features) rows per kind, a few thousand in total.
    evidence_counts = (
        _with_prefilter_flags(docs)
        .select(F.inline(F.concat(*map(extract_evidence, AMBIGUOUS_PATTERNS))))
        .groupBy("kind", "evidence")
        .count()
        .collect()
    )

    models = {}
    for kind, (_, _, labelers) in AMBIGUOUS_PATTERNS.items():
        rows = sorted(
            [*evidence, count]
            for row_kind, evidence, count in evidence_counts
            if row_kind == kind
        )
        matrix = np.array(rows, float).reshape(
            -1, len(labelers) + len(_SPAN_FEATURES) + 1
        )
        (votes, features), counts = (
            np.hsplit(matrix[:, :-1], [len(labelers)]),
            matrix[:, -1],
        )
        priors = np.array([labeler.trust for labeler in labelers])
        reliabilities = estimate_reliabilities(votes, counts, priors)
        weights = train_span_classifier(votes, features, counts, reliabilities)
        models[kind] = SpanModel(reliabilities, weights)
    return models


def find_personal_data(
    docs: DataFrame,
    models: Mapping[str, SpanModel] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``probability``, which is 1 for validated formats. Spans are ordered by kind, validated kinds
    first, and then by start; spans of different kinds may overlap. If ``models`` is omitted, the
    models are fitted on ``docs``.

    Null and empty texts have no spans. Duplicate rows and null ids are processed like any other
    row, other columns are ignored, and empty input returns no rows.
    """
    models = fit_span_models(docs) if models is None else models
    validated = [_validated_spans(kind) for kind in VALIDATED_PATTERNS]
    scored = [_scored_spans(kind, model) for kind, model in models.items()]
    spans = F.filter(
        F.concat(*validated, *scored),
        lambda span: span["probability"] >= min_probability,
    )
    return _with_prefilter_flags(docs).select("doc_id", spans.alias("spans"))


def _with_prefilter_flags(docs: DataFrame) -> DataFrame:
    """Sanitise the text and add a ``clues`` map of prefilter flags so most searches can be skipped."""
    prefilters = sorted(
        {
            spec.clue
            for spec in (*VALIDATED_PATTERNS.values(), *AMBIGUOUS_PATTERNS.values())
        }
    )
    flags = F.array(*(F.col("text").rlike(prefilter) for prefilter in prefilters))
    texts = docs.select("doc_id", sanitised_text().alias("text"))
    return texts.withColumn("clues", F.map_from_arrays(F.lit(prefilters), flags))


def _matches(spec: ValidatedPattern | AmbiguousPattern) -> Column:
    """Return the leftmost non-overlapping matches with their ``end`` offset and surrounding context.

    Spark returns the matched text but not its position, so offsets are computed as the cumulative
    length of the matches and the gaps between them.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running_sums(lengths),
            lambda end, i: F.struct(
                values[i].alias("value"),
                end.alias("end"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(
            F.split("text", spec.pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    values = F.regexp_extract_all("text", F.lit(spec.pattern), 0)
    return let(F.when(F.col("clues")[spec.clue], values), build_matches_or_empty)


def _votes_and_features(span: Column, kind: str) -> list[Column]:
    """Return the labeler votes for a span, followed by its features."""
    votes = [
        span[labeler.looks_at].rlike(labeler.pattern).cast("int") * labeler.vote
        for labeler in AMBIGUOUS_PATTERNS[kind].labelers
    ]
    return votes + [
        span[field].rlike(pattern).cast("int") for field, pattern in _SPAN_FEATURES
    ]


def _span_struct(match: Column, kind: str, probability: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        (match["end"] - F.length(match["value"])).alias("start"),
        match["end"].alias("end"),
        probability.alias("probability"),
    )


def _validated_spans(kind: str) -> Column:
    valid = F.filter(
        _matches(VALIDATED_PATTERNS[kind]),
        lambda match: VALIDATED_PATTERNS[kind].is_valid(match["value"]),
    )
    return F.transform(valid, lambda match: _span_struct(match, kind, F.lit(1.0)))


def _scored_spans(kind: str, model: SpanModel) -> Column:
    intercept, *weights = model.weights.tolist()

    def score_match(match: Column) -> Column:
        terms = (
            value * weight
            for value, weight in zip(_votes_and_features(match, kind), weights)
        )
        return _span_struct(match, kind, 1 / (1 + F.exp(-sum(terms, F.lit(intercept)))))

    return F.transform(_matches(AMBIGUOUS_PATTERNS[kind]), score_match)
