"""Tests for PII detection and masking. All names, numbers, addresses and credentials are fake."""

import random
import re

import numpy as np
import pytest

from freshet.llm.pii import (
    find_personal_data,
    mask_personal_data,
    train_span_classifier,
)
from freshet.llm.weak_supervision import fit_classifier, fit_label_model
from tests.llm.documents import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

PII_CASES = {
    "write to ana.b [at] gmail [dot] com": "write to [MAILBOX]",
    "call (415) 555-0132 today": "call [DIAL] today",
    "from 10.1.2.77 4111111111111111 on": "from [IP] [ACCOUNT] on",
    "IBAN DE89 3704 0044 0532 0130 00.": "IBAN [IBAN].",
    "her ssn is 219-09-9999": "her ssn is [IDENTITY]",
    "born on 1984-03-09": "born on [BIRTHDATE]",
    "lives at 12 Elm Grove Road now": "lives at [ADDRESS] now",
    'token = "0b96a8c8d79c4a5085c919698889f59b"': 'token = "[SECRET]"',
    "Dear Maria Okafor, hello": "Dear [NAME], hello",
    "😀 é a@b.example, +1 (974) 555-3436!": "😀 é [EMAIL], [PHONE]!",
    "1.2.3.4@mail.example x": "[EMAIL] x",
}
NON_PII_TEXTS = [
    "Licensed under the General Public License, version 3.",
    "commit: 0b96a8c8d79c4a5085c919698889f59b",
    "order 20240131 shipped on 2024-02-01 from Saint Paul University",
    "Note: nothing here; 999.1.1.1 and 12 34",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card_number(digits):
    luhn_sum = sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1]))
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda text: is_card_number(extract_digits(text))),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark):
    return train_span_classifier(
        create_documents_df(spark, enumerate([*PII_CASES, *NON_PII_TEXTS] * 5))
    )


def test_base_spans_match_reference_regexes(spark, classifier):
    parts = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1.2",
        "256",
        "0007",
        "4111111111111111",
        "é😀",
        "x",
    ]
    parts += ["+49 (30) 1234", "567", "5500 0000-0000 0004", "\n", "10.0.0.1"]
    rng = random.Random(0)
    rows = EDGE_CASE_DOCUMENTS + [
        (n, "".join(rng.choices(parts, k=n % 40))) for n in range(600)
    ]
    actual = [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["is_base"]
            ],
        )
        for doc_id, spans in collect_tuples(
            find_personal_data(create_documents_df(spark, rows), classifier)
        )
    ]
    assert {kind for _, spans in actual for kind, *_ in spans} == set(BASE_DETECTORS)
    assert_same_rows(
        actual, [(doc_id, reference_base_spans(text)) for doc_id, text in rows]
    )


def test_masks_pii_and_preserves_other_content(spark, classifier):
    adversarial = [
        "1" * 200_000,
        "1 " * 100_000,
        "b" * 200_000 + " @",
        "a@" + "b." * 50_000 + "c",
    ]
    expected = [
        *adversarial[:-1],
        "[EMAIL]",
        "[IP] " * 3000,
        *PII_CASES.values(),
        *NON_PII_TEXTS,
    ]
    texts = [*adversarial, "1.2.3.4 " * 3000, *PII_CASES, *NON_PII_TEXTS]
    actual_df = mask_personal_data(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]),
        classifier,
    )
    assert_same_rows(
        actual_df,
        with_conflicting_columns([*EDGE_CASE_DOCUMENTS, *enumerate(expected)]),
    )


def test_label_model_recovers_reliabilities_and_classifier_generalizes_beyond_weak_labels():
    rng = np.random.default_rng(0)
    votes = [1, 1, 1, -1]
    rates = np.array([[0.05, 0.3, 0.02, 0.6, 0.1], [0.9, 0.8, 0.7, 0.05, 0.9]])
    labels = rng.random(50_000) < 0.3
    features = (rng.random((len(labels), 5)) < rates[labels.astype(int)]).astype(int)
    patterns, counts = np.unique(features, axis=0, return_counts=True)

    model = fit_label_model(patterns[:, :4], counts, votes)
    assert model.share == pytest.approx(0.3, abs=0.02)
    assert model.rates == pytest.approx(rates[:, :4], abs=0.02)
    assert model.reliabilities[1] < 0.6 < 0.9 < model.reliabilities[2]
    intercept, *weights = fit_classifier(patterns, counts, model)
    assert np.mean((intercept + features @ weights > 0) == labels) > 0.95
