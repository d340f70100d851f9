"""A run-length Burrows-Wheeler index with sampled run ends (Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) lists the byte preceding each suffix of a text, in sorted suffix
order. For repetitive text it has few runs of equal bytes. The index stores three integers per run
instead of the suffix array, which is enough to find every suffix's lexicographic predecessor.
"""

import numpy as np

from freshet.llm.arrays import changes, sliding_uint64, lengths_to_offsets

_LANE_BYTES = 128


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes, including the empty one, in lexicographic order.

    Uses prefix doubling; each round sorts only the suffixes that are still tied.
    """
    size = len(text) + 1
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    keys = sliding_uint64(text).byteswap()
    prefix_len = 8
    while len(tied_rows):
        key_order = np.argsort(keys, kind="stable" if prefix_len > 8 else None)
        suffix_array[tied_rows] = suffixes = suffix_array[tied_rows][key_order]
        is_first = changes(keys[key_order])
        ranks[suffixes] = group_ranks = np.maximum.accumulate(tied_rows * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True))
        tied_rows = tied_rows[is_tied]
        next_starts = suffixes[is_tied] + prefix_len
        next_ranks = np.where(
            next_starts < size,
            ranks.take(next_starts, mode="clip"),
            size - 1 - next_starts,
        )
        keys = group_ranks[is_tied] * (size + prefix_len) + next_ranks
        prefix_len = 2 * prefix_len
    return suffix_array


class RunLengthIndex:
    """Run-length BWT index over a byte array. A 'row' is an index into the suffix array."""

    def __init__(self, text: np.ndarray):
        suffix_array = build_suffix_array(text)
        bwt = np.append(text.astype(np.int16), np.int16(-1))[suffix_array - 1]
        self._text = text
        self._first_rows = np.flatnonzero(changes(bwt))
        run_lengths = np.diff(self._first_rows, append=len(suffix_array))
        end_samples = suffix_array[self._first_rows + run_lengths - 1]

        # LF mapping sends each run to consecutive rows, ordered by byte and then by run.
        lf_order = np.argsort(bwt[self._first_rows], kind="stable")
        self._landing_rows, self._samples_above = np.empty(
            (2, len(run_lengths)), np.int64
        )
        self._landing_rows[lf_order] = lengths_to_offsets(run_lengths[lf_order])[:-1]
        self._samples_above[lf_order] = np.roll(end_samples[lf_order], 1)

        # Sample entry points at fixed intervals from the end to vectorize traversal across lanes.
        entry_rows = np.flatnonzero((len(text) - suffix_array) % _LANE_BYTES == 0)
        self._entry_rows = entry_rows[np.argsort(-suffix_array[entry_rows])]
        self._entry_sources = suffix_array[self._entry_rows - 1]

    @property
    def n_runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._first_rows)

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset of each suffix's lexicographic predecessor and their LCP length.

        Longest common prefix (LCP) lengths are capped at ``max_length``. Following predecessors
        while the length is at least n visits all smaller suffixes with the same n-byte prefix.
        """
        sources = self._stream_sources()
        is_jump = np.append(sources[1:] != sources[:-1] + 1, True)[: len(sources)]
        is_jump |= self._text != self._text.take(sources, mode="clip")
        jumps = np.flatnonzero(is_jump)
        match_ends = jumps + self._shared_bytes(jumps, sources[jumps], max_length)
        lengths = np.repeat(match_ends, np.diff(jumps, prepend=-1)) - np.arange(
            len(sources)
        )
        return sources, np.minimum(lengths, max_length)

    def _stream_sources(self) -> np.ndarray:
        """Find each suffix's predecessor by traversing the text backwards with LF mapping.

        Within a run, the previous row has the same BWT byte, so the match extends by one. At the
        start of a run, the predecessor comes from the end sample of the previous run in LF order.
        """
        rows = self._entry_rows
        predecessors = self._entry_sources
        lanes = np.empty((_LANE_BYTES, len(rows)), np.int64)
        for step in range(_LANE_BYTES):
            lanes[step] = predecessors
            runs = np.searchsorted(self._first_rows, rows, "right") - 1
            offsets_in_run = rows - self._first_rows[runs]
            predecessors = (
                np.where(offsets_in_run == 0, self._samples_above[runs], predecessors)
                - 1
            )
            rows = self._landing_rows[runs] + offsets_in_run
        size = len(self._text)
        return lanes.T.ravel()[size:0:-1] % (size + 1)

    def _shared_bytes(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the LCP length of each suffix pair. Lengths below ``max_length`` are exact."""
        words = sliding_uint64(self._text)
        lcp, active = np.zeros(len(left), np.int64), np.arange(len(left))
        for offset in range(0, max_length, 8):
            left_words, right_words = (
                words.take(starts[active] + offset, mode="clip")
                for starts in (left, right)
            )
            diff_bits = left_words ^ right_words
            lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            active = active[diff_bits == 0]
        return np.minimum(lcp, len(self._text) - np.maximum(left, right))
