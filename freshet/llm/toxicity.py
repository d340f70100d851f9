"""Toxicity scoring based on which of two Zstandard dictionaries compresses a text better.

Toxic documents consist mostly of ordinary words, so dictionaries trained on whole documents differ
by little more than noise. Two steps make them more discriminative. Every word is replaced with an
eight-byte hash, so that only whole words match and each match saves the same number of bytes. And
each training document contributes only the words most predictive of its class.

A text is compressed in windows. A window's gain is the number of bytes that the toxic dictionary
saves over the ordinary one. A text is toxic if its aggregate gain reaches a threshold, or if a
single window reaches a higher one, so that a toxic passage is still detected in a long document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.arrays import Batches, flatten_binary, slice_batches
from freshet.llm.corpus import (
    doc_id,
    sample_labelled_docs,
    stored,
    clean_labels,
    version,
    text_or_empty,
)
from freshet.llm.words import find_words

MAX_EXAMPLES = 20_000
WINDOW_WORDS = 64
DICTIONARY_BYTES = 32 << 10
_WORDS_PER_EXAMPLE = 2
_WILSON_Z_SCORE = 3.0
_WORD_HASH_BYTES = 8
# Zstandard leaves a block uncompressed unless it shrinks by some margin. Padding ensures it does.
_PADDING = bytes(64)
# A single window flags a text only if its gain exceeds that of two words and few texts reach it.
_MIN_PEAK_THRESHOLD = 2 * _WORD_HASH_BYTES - 2
_PEAK_ERROR_RATE = 0.001
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Dictionaries:
    """The compression dictionaries for ordinary and toxic text."""

    ordinary: bytes
    toxic: bytes


@dataclass(frozen=True)
class Thresholds:
    """Toxicity thresholds for the ``spread`` and ``peak`` columns of :func:`compression_gains`."""

    spread: float = _WORD_HASH_BYTES / 2
    peak: float = _MIN_PEAK_THRESHOLD

    def score(self) -> Column:
        """Return a score from 0 to 1 that reaches 0.5 as soon as either threshold is met."""
        ratio = F.greatest(
            F.col("spread") / self.spread, F.col("peak") / self.peak, F.lit(0.0)
        )
        return ratio / (1 + ratio)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each row's ``doc_id`` and a full-text ``score`` from 0 to 1; 0.5 or more is toxic.

    ``labels`` has ``doc_id`` and ``label``. The dictionaries are trained on at most
    ``max_examples`` labelled documents, and the thresholds are calibrated on all of them. Null
    texts and texts without words score 0, as does every text if no example is toxic. Duplicate rows
    and rows with a null id are each scored.
    """
    gains = stored(
        compression_gains(docs, train_dictionaries(docs, labels, max_examples))
    )
    return gains.select(
        "doc_id", calibrate_thresholds(gains, labels).score().alias("score")
    )


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Dictionaries:
    """Train one dictionary per class on the two most discriminative words of each sampled example."""

    def extract_distinct_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = pa.array(
                list(map(np.unique, _hash_words(batch["text"]))), pa.list_(pa.int64())
            )
            yield batch.drop_columns("text").append_column("words", words)

    examples = stored(
        sample_labelled_docs(docs, labels, max_examples)
        .select(version().alias("example"), "label", _valid_text())
        .mapInArrow(
            extract_distinct_words, "example long, label int, words array<long>"
        )
        .dropDuplicates(["example", "label"])
    )
    toxic_prior = examples.agg(F.avg("label")).first()[0] or 0.0
    occurrences = examples.select("example", "label", F.explode("words").alias("word"))
    purity_window = Window.partitionBy("example", "label").orderBy(
        F.desc("purity"), "word"
    )
    top_word_rows = (
        occurrences.join(
            stored(_select_discriminative_words(occurrences, toxic_prior)),
            ["word", "label"],
        )
        .withColumn("rank", F.row_number().over(purity_window))
        .where(F.col("rank") <= _WORDS_PER_EXAMPLE)
        .groupBy("example", "label")
        .agg(F.sort_array(F.collect_list("word")).alias("words"))
        .collect()
    )
    samples = ([], [])
    for _, label, words in sorted(top_word_rows):
        samples[label].append(np.array(words, "<i8").tobytes())
    return Dictionaries(*map(_train_dictionary, samples))


def compression_gains(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return each row's ``doc_id`` and the ``peak`` and ``spread`` of its per-window gains.

    The spread is the sum of the positive gains divided by a power of the number of windows. It is a
    compromise between the sum, which accumulates noise in a long text, and the mean, which a single
    word can dominate in a short one.
    """

    def compute_batch_gains(batches: Batches) -> Batches:
        ordinary = _compressor(dictionaries.ordinary)
        toxic = _compressor(dictionaries.toxic)

        def compute_peak_and_spread(words: np.ndarray) -> tuple[int, float]:
            gains = [0]
            for start in range(0, len(words), WINDOW_WORDS):
                window = (
                    _PADDING + words[start : start + WINDOW_WORDS].tobytes() + _PADDING
                )
                gains.append(
                    max(len(ordinary.compress(window)) - len(toxic.compress(window)), 0)
                )
            return max(gains), sum(gains) / (len(gains) + 1) ** 0.7

        for batch in slice_batches(batches):
            peaks, spreads = zip(
                *map(compute_peak_and_spread, _hash_words(batch["text"]))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "peak": peaks, "spread": spreads}
            )

    texts = docs.select(doc_id(), _valid_text())
    return texts.mapInArrow(
        compute_batch_gains, "doc_id long, peak long, spread double"
    )


def calibrate_thresholds(gains: DataFrame, labels: DataFrame) -> Thresholds:
    """Calibrate thresholds on the gains of all labelled documents, using a bounded-size histogram.

    The spread threshold is the middle of those that maximize F1. The peak threshold is the lowest
    with a false positive rate of at most 0.1%. Returns the defaults if no document is toxic.
    """
    spread_bin = F.floor(F.log2(1 + F.col("spread")) * _BINS_PER_DOUBLING).alias("step")
    histogram = (
        gains.join(clean_labels(labels), "doc_id")
        .groupBy("label", spread_bin, "peak")
        .count()
    )
    is_toxic, spread_bins, peaks, counts = (
        np.array(histogram.collect(), np.int64).reshape(-1, 4).T
    )
    if not is_toxic.any():
        return Thresholds()

    def count_at_or_above(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(values, weights, values.max() + 2)[::-1])[::-1]

    flagged = count_at_or_above(spread_bins, counts)
    true_positives = count_at_or_above(spread_bins, counts * is_toxic)
    f1 = 2 * true_positives[1:] / (flagged[1:] + true_positives[0])
    best_spreads = 2 ** ((np.flatnonzero(f1 == f1.max()) + 1) / _BINS_PER_DOUBLING) - 1
    spread = best_spreads[
        np.abs(best_spreads - (best_spreads[0] + best_spreads[-1]) / 2).argmin()
    ]
    false_positives = count_at_or_above(peaks, counts * (1 - is_toxic))
    peak = np.argmax(false_positives <= _PEAK_ERROR_RATE * false_positives[0])
    return Thresholds(float(spread), float(max(peak, _MIN_PEAK_THRESHOLD)))


def _select_discriminative_words(
    occurrences: DataFrame, toxic_prior: float
) -> DataFrame:
    """Return the words significantly and strongly associated with one class, with that ``label``.

    ``purity``, the Wilson lower bound on the class's fraction of the documents containing the word,
    must exceed the class prior. In a large sample, common words with only a weak association pass
    that test too, so a word must also halve the probability of the other class.
    """
    n = F.col("n")
    toxic_rate = F.col("toxic")
    z = _WILSON_Z_SCORE
    indicates_toxic = toxic_rate > toxic_prior
    class_rate = F.when(indicates_toxic, toxic_rate).otherwise(1 - toxic_rate)
    class_prior = F.when(indicates_toxic, toxic_prior).otherwise(1 - toxic_prior)
    margin = z * F.sqrt(class_rate * (1 - class_rate) / n + z**2 / (4 * n * n))
    purity = (class_rate + z**2 / (2 * n) - margin) / (1 + z**2 / n)
    return (
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"), F.avg("label").alias("toxic"))
        .where(
            (n > 1) & (purity > class_prior) & (1 - class_rate < (1 - class_prior) / 2)
        )
        .select(
            "word", indicates_toxic.cast("int").alias("label"), purity.alias("purity")
        )
    )


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a dictionary on ``samples``. If there are too few, concatenate the distinct samples."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES,
            samples,
            k=_WORDS_PER_EXAMPLE * _WORD_HASH_BYTES,
            d=_WORD_HASH_BYTES,
            split_point=1,
        )
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))
    return dictionary.as_bytes()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, so both classes encode literals alike."""
    params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=6, window_log=17, hash_log=17, write_content_size=False
    )
    padded = _PADDING + dictionary + _PADDING
    raw_dict = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _hash_words(texts: pa.StringArray) -> list[np.ndarray]:
    """Return the hashes of each text's lowercased words, ignoring punctuation."""
    data, offsets = flatten_binary(pc.utf8_lower(texts))
    in_word = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])[
        data
    ]
    # Characters with these UTF-8 lead bytes are non-ASCII punctuation, spaces and symbols.
    for lead_byte, length in (0xC2, 2), (0xE2, 3):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    words = find_words(data, offsets, in_word)
    return np.split(words.hashes, np.cumsum(words.counts)[:-1])
