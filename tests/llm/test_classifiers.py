"""Quality and toxicity scoring tests on held-out and edge-case documents. Insults are synthetic."""

import random

import numpy as np
import pytest
import xxhash

from freshet.llm.corpus import sample_labelled_docs
from freshet.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from freshet.llm.toxicity import (
    Thresholds,
    calibrate_thresholds,
    score_toxicity,
    train_dictionaries,
)
from tests.llm.documents import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_same_rows, create_df, collect_tuples

LABEL_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [(None, 1), (900, None), (901, 2), (5000, 1)]


def generate_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for insult in rng.sample(["blorx", "Snarfle!", "“grumbo”", "WEXLY", "dolt,"], 4):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_sample_respects_limit_and_keeps_one_valid_label_per_document(spark):
    docs = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (900, "x"), (901, "y"), (None, "z")]
    )
    labels = create_df(spark, [(1, 0), (1, 1), (2, 0), *EDGE_CASE_LABELS], LABEL_SCHEMA)
    assert_same_rows(sample_labelled_docs(docs, labels, 5), [(1, 1, "a"), (2, 0, "")])
    assert sample_labelled_docs(docs, labels, 1).count() == 1


def test_vote_matches_exact_cosine_weighted_knn():
    rng = np.random.default_rng(0)
    examples, queries = rng.normal(size=(2, 300, 8)).astype(np.float32)
    examples /= np.linalg.norm(examples, axis=1, keepdims=True)
    labels = rng.integers(2, size=300)
    scores = QualityModel(np.eye(8, dtype=np.float32), examples, labels).vote(
        queries, 5
    )
    for query, score in zip(queries, scores):
        nearest = np.argsort(examples @ query)[-5:]
        expected = np.average(labels[nearest], weights=examples[nearest] @ query)
        assert score == pytest.approx(expected, abs=0.005)


def test_quality_model_classifies_held_out_docs_and_scores_every_row(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:60] * 9,
    ]
    rows = [
        (n, generate_text(n, 80) if n % 4 else corruptions[n % 3](generate_text(n, 80)))
        for n in range(400)
    ]
    labels = create_df(
        spark,
        [*[(n, int(n % 4 > 0)) for n in range(300)], *EDGE_CASE_LABELS],
        LABEL_SCHEMA,
    )
    docs = create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    scores = collect_tuples(score_quality(docs, train_quality_model(docs, labels)))
    scores_by_id = dict(scores)
    assert len(scores) == len(rows + EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all((scores_by_id[n] >= 0.5) == (n % 4 > 0) for n in range(300, 400))
    assert [scores_by_id[900], scores_by_id[901], scores_by_id[902]] == pytest.approx(
        [0.75] * 3
    )


def test_detects_toxicity_in_held_out_docs_and_at_end_of_long_text(spark):
    rows = [
        (n, generate_text(n, 150) if n % 5 else generate_toxic_text(n, 150))
        for n in range(400)
    ]
    rows.append((400, f"{generate_text(400, 64 * 300)} {generate_toxic_text(400, 30)}"))
    labels = create_df(
        spark,
        [*[(n, int(n % 5 == 0)) for n in range(300)], *EDGE_CASE_LABELS],
        LABEL_SCHEMA,
    )
    scores = collect_tuples(
        score_toxicity(create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS), labels)
    )
    assert len(scores) == len(rows + EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {n for n, score in scores if score >= 0.5} == set(range(0, 401, 5))
    assert dict(scores)[900] == dict(scores)[901] == 0


def test_toxic_dictionary_excludes_weakly_correlated_common_word(spark):
    labels = [(n, int(n < 200)) for n in range(2000)]
    rows = [
        (n, f"{n} {'blorx the' if is_toxic else 'the' * (n % 2)}")
        for n, is_toxic in labels
    ]
    toxic_hashes = train_dictionaries(
        create_documents_df(spark, rows), create_df(spark, labels, LABEL_SCHEMA)
    ).toxic
    assert [
        xxhash.xxh64_digest(word)[::-1] in toxic_hashes for word in ("blorx", "the")
    ] == [True, False]


def test_calibrated_thresholds_separate_classes(spark):
    gain_rows = [(1, 0, 0.0), (2, 20, 2.0), (3, 9, 6.0), (4, 30, 40.0)]
    gains = create_df(spark, gain_rows, "doc_id long, peak long, spread double")
    thresholds = calibrate_thresholds(
        gains, create_df(spark, [(1, 0), (2, 0), (3, 1), (4, 1)], LABEL_SCHEMA)
    )
    assert (thresholds.spread, thresholds.peak) == (pytest.approx(4, abs=0.3), 21)
    assert (
        calibrate_thresholds(gains, create_df(spark, [(1, 0)], LABEL_SCHEMA))
        == Thresholds()
    )
