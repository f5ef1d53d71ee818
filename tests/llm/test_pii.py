"""Tests for PII detection. All names, numbers and credentials here are synthetic."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
import regex

from stallwise.llm import pii, queries
from stallwise.llm.label_model import estimate_reliabilities, train_span_classifier
from stallwise.llm.pii import find_personal_data, fit_span_models
from stallwise.llm.pii_patterns import AMBIGUOUS_PATTERNS
from tests.comparing import assert_rows, rows_of
from tests.llm.corpora import documents, junk, prose


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_detected_spans(spark, texts) -> list[list[tuple]]:
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    return [[span[:3] for span in spans] for _, spans in sorted(rows)]


def test_personal_data_matches_reference_regexes(spark, supplied_dir):
    docs = queries.read_table(spark, supplied_dir, "documents")
    texts = dict(rows_of(docs.select("doc_id", "text")))
    result = queries.personal_data(spark, supplied_dir)
    for doc_id, *counts, digest, serialized_spans, n_spans in rows_of(result):
        spans = find_reference_spans(texts.pop(doc_id))
        expected = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_FORMATS
        ]
        assert digest == hashlib.sha256(
            expected.encode()
        ).hexdigest() and serialized_spans.startswith(expected)
        assert 2 * n_spans == serialized_spans.count(":")
    assert not texts


def test_detects_exact_formats_in_fuzzed_text(spark):
    parts = [
        *" .-+@_(é😐\n",
        "a@b.c",
        "x.y",
        "1.2",
        "0.0",
        ".255",
        "256",
        "0007",
        "+1",
        "555 01",
    ]
    parts += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "10.0.0.1",
        "9" * 12,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    actual = [
        [span for span in spans if span[0] in REFERENCE_PII_FORMATS]
        for spans in collect_detected_spans(spark, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]


def test_labeler_votes_distinguish_pii_from_false_positives(spark):
    positives = {
        "Dear Quentin Vexley, welcome.": ("name", "Quentin Vexley"),
        "We met Maria Silva there.": ("name", "Maria Silva"),
        "They live at 12 Nowhere Lane now.": ("address", "12 Nowhere Lane"),
        "Please call (555) 010-9999.": ("local_phone", "(555) 010-9999"),
        "ssn: 219-09-9999": ("id_number", "219-09-9999"),
        "é password=0a1b2c3d4e5f6a7b8c9 é": ("secret", "0a1b2c3d4e5f6a7b8c9"),
        "call +1 (555) 010-9999": ("phone", "+1 (555) 010-9999"),
    }
    negatives = [
        "under the General Public License, version 3.",
        "Quentin Vexley",
        "order 219-09-9999 and part 555-210-9999",
        "in 2019 Summer Games",
        "commit " + "0a1b2c3d" * 5,
        *(junk(n, 40).title() for n in range(2, 90, 3)),
        *(prose(n, 60) for n in range(30)),
    ]
    texts = [*positives, *negatives]
    actual = [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, collect_detected_spans(spark, texts))
    ]
    assert actual == [[span] for span in positives.values()] + [[]] * len(negatives)


def get_candidate_spans(texts: list[str], kind: str) -> tuple[list[tuple], np.ndarray]:
    """Return the candidate spans for a PII kind and a matrix of their votes and features."""

    def has_match(pattern: str, text: str) -> bool:
        return bool(regex.search(pattern.replace(r"\z", r"\Z"), text))

    pattern, _, labelers = AMBIGUOUS_PATTERNS[kind]
    spans, model_inputs = [], []
    for doc_id, text in enumerate(texts):
        gaps = regex.split(pattern, text)
        for match, before, after in zip(regex.finditer(pattern, text), gaps, gaps[1:]):
            context = {"value": match[0], "before": before[-48:], "after": after[:48]}
            votes = [
                labeler.vote * has_match(labeler.pattern, context[labeler.looks_at])
                for labeler in labelers
            ]
            spans.append((doc_id, kind, *match.span()))
            model_inputs.append(
                [
                    *votes,
                    *(
                        has_match(feature, context[field])
                        for field, feature in pii._SPAN_FEATURES
                    ),
                ]
            )
    return spans, np.array(model_inputs)


def reference_reliabilities(
    all_votes: list[list[int]], priors: list[float]
) -> list[float]:
    """Estimate labeler reliabilities with unvectorised expectation-maximisation."""
    reliabilities = priors
    for _ in range(200):
        correct_counts, vote_counts = [20 * prior for prior in priors], [20] * len(
            priors
        )
        for votes in (row for row in all_votes if sum(map(abs, row)) > 1):
            odds = math.prod(
                (p / (1 - p)) ** vote for p, vote in zip(reliabilities, votes)
            )
            for labeler, vote in enumerate(votes):
                correct_counts[labeler] += abs(vote) * odds**vote / (1 + odds**vote)
                vote_counts[labeler] += abs(vote)
        reliabilities = [
            min(max(correct / total, 0.5), 0.99)
            for correct, total in zip(correct_counts, vote_counts)
        ]
    return reliabilities


def test_span_models_and_predictions_match_reference(spark):
    parts = [
        "Dear",
        "the",
        "Maria Silva",
        "New Lake City",
        "John Vexley",
        "ship",
        "12 No Lane",
    ]
    parts += [
        "2019 May Games",
        "call",
        "order",
        "(555) 010-9999",
        "800-555-0100",
        "ssn:",
        "and",
    ]
    parts += ["219-09-9999", "123-45-6789", "key =", "commit", "0a1b2c3d" * 4]
    parts += ["sk-example-0000000a"]
    # Pair context cues with values, since the model treats random co-occurrence as noise.
    parts += ["ssn: 219-09-9999", "key = " + "0a1b2c3d" * 4]
    rng = random.Random(1)
    texts = [" ".join(rng.choices([*parts, "."], k=8)) for _ in range(300)]
    docs = documents(spark, enumerate(texts))
    models, expected = fit_span_models(docs), []
    for kind, (reliabilities, weights) in models.items():
        priors = [labeler.trust for labeler in AMBIGUOUS_PATTERNS[kind].labelers]
        spans, model_inputs = get_candidate_spans(texts, kind)
        votes, features = np.hsplit(model_inputs, [len(priors)])
        assert reliabilities == pytest.approx(
            reference_reliabilities(votes.tolist(), priors)
        )
        expected_weights = train_span_classifier(
            votes, features, np.ones(len(spans)), reliabilities
        )
        assert weights == pytest.approx(expected_weights, abs=1e-5)
        span_odds = np.exp(weights[0] + model_inputs @ weights[1:]).tolist()
        expected += [
            (*span, odds / (1 + odds))
            for span, odds in zip(spans, span_odds)
            if odds >= 1
        ]
    result = find_personal_data(docs, models).selectExpr("doc_id", "inline(spans)")
    assert {span[1] for span in expected} == set(AMBIGUOUS_PATTERNS)
    assert_rows(result.filter(result.kind.isin(*AMBIGUOUS_PATTERNS)), expected)


def test_long_texts_do_not_hang_or_overflow_stack(spark):
    long_email = "a@b" + ".c" * 200_000
    many_emails = "é a@b.c " * 20_000
    actual = collect_detected_spans(
        spark,
        ["a" * 10**6 + " @", "1" * 10**6, "1 " * 200_000, long_email, many_emails],
    )
    assert actual[:4] == [[], [], [], [("email", 0, len(long_email))]]
    assert actual[4] == [
        ("email", start + 2, start + 7) for start in range(0, len(many_emails), 8)
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    span = {"kind": "ip", "start": 0, "end": 8, "probability": 1.0}
    rows = [(1, None), (2, ""), (None, "10.0.0.1"), (3, "10.0.0.1"), (3, "10.0.0.1")]
    expected = [(doc_id, [span] if text else []) for doc_id, text in rows]
    assert_rows(find_personal_data(documents(spark, rows)), expected)
    assert_rows(find_personal_data(documents(spark, [])), [])


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.8, 0.6, 0.7])
    true_labels = rng.choice([-1, 1], (200_000, 1))
    votes = np.where(rng.random((200_000, 4)) < accuracy, true_labels, -true_labels)
    votes *= rng.integers(2, size=votes.shape)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates = estimate_reliabilities(patterns, counts, np.full(4, 0.75))
    assert estimates == pytest.approx(accuracy, abs=0.02)


def test_classifier_uses_features_when_labelers_abstain():
    votes = np.array([[1, 0], [0, -1], [0, 0], [0, 0]])
    features = np.array([[1], [0], [1], [0]])
    counts = np.array([900, 900, 20, 900])
    intercept, _, _, feature_weight = train_span_classifier(
        votes, features, counts, np.array([0.97, 0.9])
    )
    assert intercept < 0 < intercept + feature_weight
