"""Document quality scoring with a k-nearest-neighbour classifier in a latent semantic space.

The features are the frequencies of words, word shapes and distances between repeated bigrams. They
are projected onto the leading singular vectors of the labelled examples (truncated SVD). The
examples are broadcast, and every document is compared with all of them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freshet.llm.arrays import Batches, flatten_binary, segment_ids, slice_batches
from freshet.llm.corpus import as_bytes, sample_labelled_docs
from freshet.llm.words import Words, find_words

MAX_EXAMPLES = 10_000
DIMENSIONS = 64
NEIGHBOURS = 15

# Character classes for the first and last byte of a word. All other bytes share one extra class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    bytes(range(0x80, 0x100)),
    b".",
    b",;:",
    b"!?",
)
_LENGTH_BINS = (2, 4, 8)
_WORD_TERMS, _DISTANCE_TERMS = 752, 16
_SHAPE_TERMS = (len(_BYTE_CLASSES) + 1) ** 2 * (len(_LENGTH_BINS) + 1)
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _DISTANCE_TERMS
_BLOCK_ROWS = 256
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A projection from terms to the latent space, and labelled unit vectors in that space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, terms: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Return the mean label of each row's nearest examples, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        similarities = _normalize_rows(terms @ self.projection) @ self.examples.T
        kth = max(len(self.labels) - n_neighbours, 0)
        threshold = np.partition(similarities, kth, axis=1)[:, [kth]].clip(
            np.finfo(np.float32).tiny
        )
        rows, nearest = np.divmod(
            np.flatnonzero(similarities >= threshold), len(self.labels)
        )
        weights = similarities[rows, nearest].astype(float)
        positive_weight = np.bincount(rows, weights * self.labels[nearest], len(terms))
        total_weight = np.bincount(rows, weights, len(terms))
        return (positive_weight + _PRIOR_WEIGHT * self.labels.mean()) / (
            total_weight + _PRIOR_WEIGHT
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the latent space on at most ``max_examples`` documents labelled 0 or 1.

    ``labels`` has ``doc_id`` and ``label`` columns. ``max_examples`` limits the data collected to
    the driver (4 kB per example) and broadcast later (4 bytes per example per dimension).
    """

    def featurize(batches: Batches) -> Batches:
        for block in _iter_blocks(batches):
            terms = pa.array(
                [row.tobytes() for row in build_term_vectors(block["text"])],
                pa.binary(),
            )
            yield block.drop_columns("text").append_column("terms", terms)

    sample = as_bytes(sample_labelled_docs(docs, labels, max_examples), "label")
    rows = sorted(
        sample.mapInArrow(featurize, "doc_id long, label int, terms binary").collect()
    )
    terms = np.frombuffer(b"".join(row.terms for row in rows), np.float32).reshape(
        -1, _TERMS
    )
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    _, eigenvectors = np.linalg.eigh((terms.T @ terms) * np.outer(idf, idf))
    components = eigenvectors[:, ::-1][:, : min(dimensions, len(terms))]
    projection = (idf[:, None] * components).astype(np.float32)
    example_labels = np.array([row.label for row in rows], np.int8)
    return QualityModel(projection, _normalize_rows(terms @ projection), example_labels)


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` in [0, 1] for its full text, without a shuffle.

    Examples tied with the last of the ``n_neighbours`` also vote; those with non-positive cosine
    similarity don't. Null text or text without words scores the fraction of positive examples, and
    a model without examples always scores 0.5. Duplicate rows and rows with a null id are scored too.
    """
    # Only the arrays are broadcast, as executors may not be able to import the class.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Batches) -> Batches:
        local_model = QualityModel(**model_broadcast.value)
        for block in _iter_blocks(batches):
            scores = local_model.vote(build_term_vectors(block["text"]), n_neighbours)
            yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

    return as_bytes(docs).mapInArrow(score_batches, "doc_id long, score double")


def build_term_vectors(texts: pa.BinaryArray) -> np.ndarray:
    """Return each text's square-rooted relative frequencies of words, shapes and repeat distances.

    Each of the three feature groups has unit L2 norm, so none dominates in a long text.
    """
    data, offsets = flatten_binary(texts)
    words = find_words(data, offsets, data > ord(" "))
    rows = segment_ids(words.counts)
    feature_groups = (
        (words.hashes % _WORD_TERMS, _WORD_TERMS),
        (_encode_word_shapes(data, words), _SHAPE_TERMS),
        (_repeat_distances(words, rows), _DISTANCE_TERMS),
    )
    counts = [
        np.bincount(rows * size + term_ids, minlength=len(texts) * size).reshape(
            -1, size
        )
        for term_ids, size in feature_groups
    ]
    return np.sqrt(
        np.hstack(counts) / np.maximum(words.counts, 1)[:, None], dtype=np.float32
    )


def _encode_word_shapes(data: np.ndarray, words: Words) -> np.ndarray:
    classes = np.zeros(256, np.int64)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        classes[list(members)] = class_id
    class_pairs = (
        classes[data[words.starts]] * (len(_BYTE_CLASSES) + 1)
        + classes[data[words.ends - 1]]
    )
    return class_pairs * (len(_LENGTH_BINS) + 1) + np.digitize(
        words.ends - words.starts, _LENGTH_BINS
    )


def _repeat_distances(words: Words, rows: np.ndarray) -> np.ndarray:
    """Return the bit length of each bigram's distance to its prior occurrence in the text, or 0."""
    bigram_ends = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    bigram_hashes = (
        words.hashes[bigram_ends - 1] * 31
        + words.hashes[bigram_ends]
        + rows[bigram_ends]
    )
    order = np.argsort(bigram_hashes, kind="stable")
    repeats = np.flatnonzero(np.diff(bigram_hashes[order]) == 0)
    previous = bigram_ends[order[repeats]]
    current = bigram_ends[order[repeats + 1]]
    distances = np.zeros(len(rows), np.int64)
    distances[current] = np.minimum(
        np.frexp(current - previous)[1], _DISTANCE_TERMS - 1
    )
    return distances


def _iter_blocks(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        yield from (
            batch.slice(start, _BLOCK_ROWS)
            for start in range(0, len(batch), _BLOCK_ROWS)
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
