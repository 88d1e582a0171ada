import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from castline.llm.queries import get_tokenizer_path
from castline.llm.token_counts import count_tokens
from tests.llm.support import (
    TEXTS_SCHEMA,
    collect_column_by_id,
    create_texts_df,
    generate_text,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path("piece_bpe_32k.model")


def encode_protobuf_field(field_number, payload):
    """Encode a short length-delimited protobuf field."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


# Append this to a serialized SentencePiece model to set its type to unigram.
UNIGRAM_TRAINER_SPEC = encode_protobuf_field(2, b"\x18\x01")


def build_unigram_model(piece_scores):
    unk_piece = encode_protobuf_field(
        1, encode_protobuf_field(1, b"<unk>") + b"\x18\x02"
    )
    pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score),
        )
        for text, score in piece_scores.items()
    )
    return unk_piece + b"".join(pieces) + UNIGRAM_TRAINER_SPEC


def generate_short_texts():
    rng = random.Random(2)
    alphabet = [*"etaoin   \n▁é漢🦩\x00", "the", "ing"]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(3000)]


def test_token_counts_match_sentencepiece_for_short_texts(spark, model_path, tmp_path):
    # SentencePiece sums in float32, so this model's -1e9 score for spaces would cause all other scores to be lost to rounding.
    model_proto = (
        Path(model_path)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
        + UNIGRAM_TRAINER_SPEC
    )
    (tmp_path / "unigram.model").write_bytes(model_proto)
    reference_tokenizer = SentencePieceProcessor(model_proto=model_proto)
    texts = [*generate_short_texts(), "a<s>", "a<0x41>"]
    counts = collect_column_by_id(
        count_tokens(create_texts_df(spark, texts), tmp_path / "unigram.model"),
        "n_tokens",
    )
    assert counts == [len(reference_tokenizer.encode(text)) for text in texts]


def test_token_counts_match_huggingface_tokenizers_for_long_and_short_texts(
    spark, model_path
):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 60_000),
        generate_text(rng, 20_000, "east").replace(" ", ""),
        "a" * 50_000,
        " " * 999,
        *generate_short_texts(),
    ]
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(model.get_piece_size())
    ]
    reference_tokenizer = Tokenizer(Unigram(pieces, unk_id=0, byte_fallback=True))
    counts = collect_column_by_id(
        count_tokens(create_texts_df(spark, texts), model_path), "n_tokens"
    )
    assert counts == [
        len(reference_tokenizer.encode(model.normalize(text))) for text in texts
    ]


@pytest.mark.parametrize("more", [{}, {"b▁a": -2}])
def test_handles_ties_consecutive_unknown_characters_and_cross_word_pieces(
    spark, tmp_path, more
):
    # Each piece's score is the negative of its length, so all segmentations tie.
    pieces = ("▁", "a", "b", "ab", "ba", "aab", "▁ab", "bab", "xb")
    model_proto = build_unigram_model({piece: -len(piece) for piece in pieces} | more)
    (tmp_path / "tied.model").write_bytes(model_proto)
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("aaabbb xy", k=rng.randint(0, 16))) for _ in range(1000)
    ]
    counts = collect_column_by_id(
        count_tokens(create_texts_df(spark, texts), tmp_path / "tied.model"), "n_tokens"
    )
    reference_tokenizer = SentencePieceProcessor(model_proto=model_proto)
    assert counts == [len(reference_tokenizer.encode(text)) for text in texts]


def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(
    spark, model_path
):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "", "x"), (None, None, None)]
    docs_df = spark.createDataFrame(rows, f"{TEXTS_SCHEMA}, n_tokens string")
    assert collect_sorted_tuples(count_tokens(docs_df, model_path)) == [
        (1, "a", 1),
        (1, "a", 1),
        (2, "", 0),
        (None, None, 0),
    ]
    assert count_tokens(docs_df.limit(0), model_path).count() == 0
