"""Vectorized word splitting and hashing for batches of texts, run on executors."""

from typing import NamedTuple

import numpy as np
import xxhash

from freshet.llm.arrays import build_binary_column, lengths_to_offsets


class Words(NamedTuple):
    """The words in a buffer of concatenated texts: byte offsets, hashes, and counts per text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Find and hash the runs of bytes marked ``in_word``, splitting runs at text boundaries."""
    word_after = np.append(in_word, False)
    word_before = np.append(False, in_word)
    is_boundary = word_after != word_before
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)
    dict_array = build_binary_column(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct_words), np.uint64).view(
        np.int64
    )
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(starts, ends, hashes[dict_array.indices.to_numpy()], counts)
