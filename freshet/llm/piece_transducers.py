"""Compile a SentencePiece model to finite-state transducers.

The normaliser is deterministic, so composing it with a text just rewrites the text. The lexicon is
weighted and ambiguous: it reads any piece and emits its id, or reads one character and emits its
bytes, which all map to the unknown piece in a model without byte fallback. Its composition with
a text is a lattice, whose shortest path in the tropical semiring is the encoding.

In a unigram model a piece's weight is its negative log-probability. The scores of a BPE model are
merge ranks, and summing them would give a different segmentation than merging does. However, a
sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe,
2023). For BPE, a state therefore tracks the previous piece, and an arc has weight 0 if it may
follow that piece and infinity otherwise.
"""

import math
import re
from collections import defaultdict
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0


class Normaliser:
    """Rewrites characters by the longest matching rule, then collapses and escapes spaces."""

    def __init__(
        self, rules: dict[str, str], remove_extra_spaces: bool, add_dummy_prefix: bool
    ):
        self._rules = rules
        self._longest = max(map(len, rules), default=0)
        trigger_chars = {
            character for source in rules for character in source[1:] or source
        }
        pattern = f"(?s).?[{re.escape(''.join(sorted(trigger_chars)))}]+"
        self._stretch = re.compile(pattern) if rules else None
        self.tidies_spaces = remove_extra_spaces
        self.adds_prefix = add_dummy_prefix

    def __call__(self, text: str) -> str:
        if not text:
            return text
        if self._stretch:
            text = self._stretch.sub(lambda match: self._rewritten(match[0]), text)
        if self.tidies_spaces:
            text = re.sub(" +", " ", text.lstrip(" "))
        text = SPACE * self.adds_prefix + text.replace(" ", SPACE)
        return text.rstrip(SPACE) if self.tidies_spaces else text

    def _rewritten(self, text: str) -> str:
        parts, start = [], 0
        while start < len(text):
            source = text[start : start + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            parts.append(self._rules.get(source, source))
            start += len(source)
        return "".join(parts)


class Lexicon:
    """The weighted transducer from normalised text to token ids, with byte fallback."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        byte_ids: dict[int, int],
        unknown_id: int,
        is_bpe: bool,
    ):
        self.unknown_id = unknown_id
        self._ids = {piece: (piece_id,) for piece, (piece_id, _) in pieces.items()}
        self._costs = {piece: -score for piece, (_, score) in pieces.items()}
        self._fallback_cost = max(self._costs.values()) + _UNKNOWN_PENALTY
        self._byte_ids = [byte_ids.get(byte, unknown_id) for byte in range(256)]
        self._is_bpe = is_bpe
        # Vocabulary trie: each state is a prefix, and is final if that prefix is a complete piece.
        self._is_final = {
            piece[:end]: False for piece in pieces for end in range(2, len(piece))
        }
        self._is_final |= dict.fromkeys(pieces, True)
        self._weights_after: dict[str, dict[str, float]] = defaultdict(dict)

    def spanned_byte_pairs(self) -> np.ndarray:
        """Return a mask of the byte pairs an arc may span. Any other pair is a token boundary."""
        spanned = np.zeros((256, 256), bool)
        spanned[:, 0x80:0xC0] = True
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            spanned[pair] = True
        return spanned

    def shortest_path(self, text: str) -> list[int]:
        """Return the token ids along the shortest path through the composition with ``text``.

        Dijkstra's algorithm builds the composition lazily. Ties go to the path that has consumed
        the most input, so the search rarely backtracks. Only one state per position is reachable
        with finite weight, so states are identified by position.
        """
        is_final = self._is_final
        size = len(text)
        visited = set()
        # A path is (weight, remaining characters, last arc's start, last piece, previous path).
        heap, path = [], (0.0, size, 0, "", None)
        while remaining := path[1]:
            if remaining not in visited:
                visited.add(remaining)
                start = size - remaining
                prev_piece = path[3] if self._is_bpe else ""
                weights, piece, final = (
                    self._weights_after[prev_piece],
                    text[start],
                    True,
                )
                while final is not None:
                    remaining -= 1
                    if final:
                        if piece not in weights:
                            weights[piece] = self._weight(prev_piece, piece)
                        if (total := path[0] + weights[piece]) < math.inf:
                            heappush(heap, (total, remaining, start, piece, path))
                    final = (
                        is_final.get(piece := piece + text[-remaining])
                        if remaining
                        else None
                    )
            path = heappop(heap)

        ids = []
        while piece := path[3]:
            ids += self._ids.get(piece) or [
                self._byte_ids[byte] for byte in piece.encode()[::-1]
            ]
            path = path[4]
        return ids[::-1]

    def forget_weights(self, max_entries: int) -> None:
        """Clear the arc weight cache if its size exceeds ``max_entries``."""
        if sum(map(len, self._weights_after.values())) > max_entries:
            self._weights_after.clear()

    def _weight(self, prev_piece: str, piece: str) -> float:
        if not self._is_bpe:
            return self._costs.get(piece, self._fallback_cost)
        return 0.0 if self._survive_merging(prev_piece, piece) else math.inf

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE merges on ``left + right``, in rank order, reproduce the two pieces."""
        symbols, n_left = list(left + right), len(left)
        while ranks := [self._costs.get(a + b, math.inf) for a, b in pairwise(symbols)]:
            index = ranks.index(best_rank := min(ranks))
            if best_rank == math.inf:
                break
            if index == n_left - 1:
                return False
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            n_left -= index < n_left
        return len(symbols) == 1 + bool(left)


def compile_model(model_bytes: bytes) -> tuple[Normaliser, Lexicon, list[str | bytes]]:
    """Return a serialized model's normaliser, lexicon and the surface form each id decodes to.

    Supports BPE and unigram models, with or without byte fallback. Pieces must treat whitespace as
    a prefix and must not be user-defined or marked unused.
    """
    model = ModelProto.FromString(model_bytes)
    piece_type = ModelProto.SentencePiece
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not spec.escape_whitespaces
        or trainer.treat_whitespace_as_suffix
        or model.denormalizer_spec.precompiled_charsmap
        or any(
            entry.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for entry in model.pieces
        )
    ):
        raise ValueError("only plain BPE and unigram models are supported")

    pieces, byte_ids, surfaces = {}, {}, []
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == piece_type.NORMAL:
            pieces[entry.piece] = piece_id, entry.score
            surfaces.append(entry.piece)
        elif entry.type == piece_type.BYTE:
            byte_ids[byte := int(entry.piece.strip("<>"), 16)] = piece_id
            surfaces.append(bytes([byte]))
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == piece_type.UNKNOWN
                else b""
            )
    normaliser = Normaliser(
        _rules(spec), spec.remove_extra_whitespaces, spec.add_dummy_prefix
    )
    unknown_id = [entry.type for entry in model.pieces].index(piece_type.UNKNOWN)
    lexicon = Lexicon(
        pieces, byte_ids, unknown_id, trainer.model_type == TrainerSpec.BPE
    )
    return normaliser, lexicon, surfaces


def _rules(spec: NormalizerSpec) -> dict[str, str]:
    """Decode the normalisation rules from the model's double-array trie and output table."""
    charsmap = spec.precompiled_charsmap
    if not charsmap:
        return {}
    trie_bytes = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4)
    outputs = charsmap[4 + trie_bytes :]
    children = np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))
    labels = units & 0x800000FF
    all_bytes = np.arange(1, 256)
    rules, stack = {}, [(0, b"")]
    while stack:
        node, source = stack.pop()
        base = int(children[node])
        if units[node] & 0x100:
            start = int(units[base]) & 0x7FFFFFFF
            rules[source.decode()] = outputs[start : outputs.index(0, start)].decode()
        for byte in all_bytes[labels[base ^ all_bytes] == all_bytes].tolist():
            stack.append((base ^ byte, source + bytes([byte])))
    return rules
