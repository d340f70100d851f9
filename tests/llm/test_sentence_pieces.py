"""Tests for the compiled transducers against the SentencePiece library."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from freshet.llm.piece_transducers import compile_model
from freshet.llm.queries import SENTENCE_PIECE_FILE
from freshet.llm.sentence_pieces import PieceCodec
from freshet.llm.tokenizing import vocabulary_path
from tests.llm.documents import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_tokenizer_edge_cases,
)
from tests.support import assert_same_rows, create_df


def load_pretrained_model():
    return ModelProto.FromString(
        Path(vocabulary_path(SENTENCE_PIECE_FILE)).read_bytes()
    )


@pytest.fixture(
    scope="module", params=["bpe", "unigram", "bpe_no_bytes", "unigram_no_bytes"]
)
def codecs(request, tmp_path_factory):
    """Return the codec and reference processor for a variant of the pretrained model.

    Unigram variants use synthetic scores and a full normaliser. The no_bytes variants disable
    byte fallback.
    """
    model = load_pretrained_model()
    path = tmp_path_factory.mktemp("pieces") / "pieces.model"
    if request.param.endswith("no_bytes"):
        model.trainer_spec.byte_fallback = False
        for piece in model.pieces:
            if piece.type == piece.BYTE:
                piece.type = piece.CONTROL
    if request.param.startswith("unigram"):
        rng = random.Random(0)
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece in model.pieces:
            piece.score = -rng.randint(16, 160) / 16
        normalizer_proto = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
        model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
            normalizer_proto
        ).normalizer_spec.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = True
    path.write_bytes(model.SerializeToString())
    return PieceCodec(str(path)), SentencePieceProcessor(model_file=str(path))


def test_encoding_matches_sentencepiece(spark, codecs):
    codec, reference = codecs
    texts = [
        *generate_tokenizer_edge_cases(800),
        *[f"a{' ' * n}b{'=' * n}" for n in range(40)],
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts, 1000))
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(codec.encode(create_documents_df(spark, rows)), expected)


def test_decoding_matches_sentencepiece_and_skips_invalid_ids(spark, codecs):
    codec, reference = codecs
    rng = random.Random(0)
    token_ids = [0, 1, 2, *range(3, 259, 5), 259, 272, reference.piece_to_id("▁")]
    valid = reference.encode(generate_tokenizer_edge_cases(300))
    valid += [rng.choices(token_ids + token_ids[-3:] * 9, k=n % 7) for n in range(500)]
    invalid = {(None, None): "", (-1, (None, -5, 32_000, 272)): "the"}
    df = create_df(spark, [*enumerate(valid), *invalid], "doc_id long, ids array<long>")
    expected = [
        *enumerate(map(reference.decode, valid)),
        *[(key[0], invalid[key]) for key in invalid],
    ]
    assert_same_rows(codec.decode(df).select("doc_id", "text"), expected)


def test_rejects_model_with_user_defined_pieces():
    model = load_pretrained_model()
    model.pieces.add(piece="<turn>", type=ModelProto.SentencePiece.USER_DEFINED)
    with pytest.raises(ValueError, match="plain BPE and unigram"):
        compile_model(model.SerializeToString())
