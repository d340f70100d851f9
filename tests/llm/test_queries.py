"""Tests for the built-in corpus jobs and the pipeline on generated and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from freshet.llm import queries
from freshet.llm.duckdb_sql import RULE_VERDICTS
from freshet.llm.tokenizing import vocabulary_path
from tests.llm.documents import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.llm.test_neighbours import exact_neighbours
from tests.llm.test_pii import BASE_DETECTORS, reference_base_spans
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    groups_of,
    reference_simhash,
)
from tests.support import assert_same_rows, pairwise_auc, collect_tuples

JOBS = (
    queries.simhash_components,
    queries.repeat_removal_report,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.nearest_embeddings,
    queries.quality_rule_verdicts,
    queries.packed_pieces,
    queries.quality_scores,
    queries.token_file_listing,
    queries.sentence_piece_round_trip,
)


def run_jobs_concurrently(spark, jobs, data_dir):
    """Run jobs in a thread pool, since they spend most of their time waiting on inputs this small."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            job: pool.submit(lambda run: run(spark, data_dir).toArrow(), job)
            for job in jobs
        }


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    futures = run_jobs_concurrently(spark, JOBS, medium_dir)
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def texts(medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(sorted(collect_tuples(table)))


def test_simhash_components(result, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    min_doc_ids = {value: doc_id for doc_id, value in reversed(fingerprints.items())}
    groups = groups_of(min_doc_ids, find_pairs_within_distance(min_doc_ids))
    expected = [
        (n, f"{v:016x}", min(map(min_doc_ids.get, groups[v])))
        for n, v in fingerprints.items()
    ]
    assert_same_rows(collect_tuples(result(queries.simhash_components)), expected)


def test_personal_data_spans(result, texts):
    rows = collect_tuples(result(queries.personal_data_spans))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = reference_base_spans(texts[doc_id])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span
            for span in spans.split(",")
            if span.partition(":")[0] in BASE_DETECTORS
        ] == expected
        assert not spans or any(map(str.isdigit, texts[doc_id]))


def test_nearest_embeddings(result, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    exact = exact_neighbours(
        np.array(table["embedding"].to_pylist()), range(0, len(table), 50)
    )
    actual = {
        (query, n)
        for query, _, n, _ in collect_tuples(result(queries.nearest_embeddings))
    }
    assert len(actual) == len(exact) and len(actual & exact.keys()) >= 0.95 * len(exact)


def test_quality_rule_verdicts(result, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(RULE_VERDICTS).to_arrow_table()
    assert result(queries.quality_rule_verdicts).column_names == expected.column_names
    assert_same_rows(
        collect_tuples(result(queries.quality_rule_verdicts)), collect_tuples(expected)
    )


def test_packed_pieces(result, texts, plain_ids):
    ids = {n: plain_ids(text) for n, text in texts.items()}
    pieces = result(queries.packed_pieces)
    for doc_id, start, length, crc, doc_tokens, _, _ in collect_tuples(pieces):
        assert crc == checksum(ids[doc_id][start : start + length])
        assert doc_tokens == len(ids[doc_id])
    capacity = 1024 * len(pieces["sequence_id"].unique())
    assert (
        sum(pieces["length"].to_pylist())
        == sum(map(len, ids.values()))
        > 0.995 * capacity
    )


@pytest.mark.parametrize(
    "job, label, folds, held_fold",
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_scores(result, texts, medium_dir, job, label, folds, held_fold):
    labels = dict(
        collect_tuples(
            pq.read_table(f"{medium_dir}/labels.parquet", columns=["doc_id", label])
        )
    )
    rows = collect_tuples(result(job))
    expected_split = [
        (n, zlib.crc32(str(n).encode()) % folds == held_fold) for n in texts
    ]
    assert_same_rows([row[:2] for row in rows], expected_split)
    assert all(predicted == (score >= 0.5) for _, _, score, predicted in rows)
    holdout = [
        (labels[n], score)
        for n, is_holdout, score, _ in rows
        if is_holdout and n in labels
    ]
    assert pairwise_auc(holdout) > 0.9
    assert (
        np.mean([true_label == (score >= 0.5) for true_label, score in holdout]) > 0.93
    )


def test_repeat_removal_report(result, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_remove_repeats(texts.items())
    ]
    assert_same_rows(collect_tuples(result(queries.repeat_removal_report)), expected)


def test_token_file_listing(result, texts, plain_ids):
    ids = list(map(plain_ids, texts.values()))
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert_same_rows(collect_tuples(result(queries.token_file_listing)), expected)


def test_sentence_piece_round_trip(result, texts):
    reference = SentencePieceProcessor(
        model_file=vocabulary_path(queries.SENTENCE_PIECE_FILE)
    )
    encoded = zip(texts, reference.encode(list(texts.values())))
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert sorted(collect_tuples(result(queries.sentence_piece_round_trip))) == expected


def test_empty_tables_give_empty_results(spark, result, medium_dir, tmp_path):
    for name in ("documents", "embeddings", "labels"):
        schema = pq.read_schema(f"{medium_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    futures = run_jobs_concurrently(spark, [corpus_pipeline.run, *JOBS], str(tmp_path))
    assert [len(future.result()) for future in futures.values()] == [0] * len(futures)
    assert all(futures[job].result().schema == result(job).schema for job in JOBS)


def test_pipeline_applies_every_stage(spark, tmp_path, plain_ids):
    long_text = generate_text(1, 2000)
    passage = generate_text(2, 60)
    prefix_a = generate_text(3, 40)
    prefix_b = generate_text(4, 40)
    unchanged = {
        1: long_text,
        2: f"{prefix_a}\n{passage}",
        None: generate_text(908, 50),
        -7: generate_text(909, 30),
    }
    # The email address is fake.
    changed = (3, f"{prefix_b} to jo@mail.example or\t{passage}")
    dropped = [
        (1, long_text),
        (4, f"{long_text} again"),
        (5, prefix_a.upper()),
        *EDGE_CASE_DOCUMENTS[:5],
        EDGE_CASE_DOCUMENTS[-1],
    ]
    docs_df = create_documents_df(spark, [*unchanged.items(), changed, *dropped])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    actual = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        actual.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = unchanged | {3: f"{prefix_b} to [EMAIL] or\t"}
    assert actual == {doc_id: plain_ids(text) for doc_id, text in expected.items()}
