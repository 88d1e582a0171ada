import base64
import random
import sys
import unicodedata

import pytest
import regex
from pyspark.sql.functions import lit

from castline.llm.byte_bpe import BpeVocabulary, decode, encode, encode_and_decode
from castline.llm.queries import get_tokenizer_path, load_training_vocabulary
from tests.llm.support import (
    TEXTS_SCHEMA,
    collect_column_by_id,
    library_encoder,
    create_texts_df,
    generate_text,
)
from tests.support import collect_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return load_training_vocabulary()


def generate_edge_case_texts():
    rng = random.Random(1)
    alphabet = [
        *"aab  \n\t'sdt01=.é漢🙂\x00\x1c\x85\xa0 ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(400)
    ]
    merge_ties = [
        unit * count
        for unit in ("a", "=", " ", "ab", "0", "\n")
        for count in (2, 3, 5, 63, 64, 65, 131)
    ]
    long_words = [
        "a" * 300_001,
        generate_text(rng, 3000).replace(" ", ""),
        "漢字" * 5000,
        "".join(rng.choices("acgt", k=9000)),
    ]
    return [
        None,
        "",
        *random_texts,
        *merge_ties,
        *long_words,
        generate_text(rng, 400_000, "south"),
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rows = collect_rows(
        encode_and_decode(
            create_texts_df(spark, generate_edge_case_texts()),
            BpeVocabulary.from_file(get_tokenizer_path(name)),
        )
    )
    assert len(rows) == len(generate_edge_case_texts())
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == library_encoder(name)(text), text[:80]
        assert row["decoded"] == text.encode()


def test_long_words_with_varied_run_lengths_match_tiktoken(spark, vocabulary):
    rng = random.Random(1)
    run_lengths = [1, 1, 1, 1, 2, 3, 7, 33, 70]
    alphabets = [
        "01",
        "0129",
        "=-",
        "=-_*#.",
        "aelt",
        ["ab", "a", "an", "na"],
        ["ÃÂ", "Ã"],
        "\n ",
    ]
    texts = [
        "".join(rng.choice(alphabet) * rng.choice(run_lengths) for _ in range(60))
        for alphabet in alphabets * 25
    ]
    texts.append("".join(rng.choices("0123456789", k=50_000)))
    assert collect_column_by_id(
        encode(create_texts_df(spark, texts), vocabulary), "token_ids"
    ) == list(map(library_encoder(), texts))


def test_pretokenization_of_new_unicode_alphanumerics_matches_tiktoken(
    spark, vocabulary
):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # A contraction stays intact after a letter or number; otherwise its apostrophe joins the preceding character.
    text = "".join(
        f"{char}'ll" for char in alphanumerics if unicodedata.category(char) == "Cn"
    )
    assert collect_column_by_id(
        encode(create_texts_df(spark, [text]), vocabulary), "token_ids"
    ) == [library_encoder()(text)]


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_characters(
    spark, vocabulary
):
    token_id_lists = [
        None,
        [],
        [64, 99_999],
        [64, None],
        [-1],
        library_encoder()("🙂")[:1],
        [65, 64, 65],
    ]
    decoded_df = decode(
        spark.createDataFrame(
            list(enumerate(token_id_lists)), "id int, token_ids array<int>"
        ),
        vocabulary,
    )
    *edge_cases, partial_bytes, ascii_bytes = (
        value for _, value in collect_sorted_tuples(decoded_df, "id", "decoded")
    )
    assert edge_cases == [None, b"", None, None, None] and ascii_bytes == b"bab"
    assert 0 < len(partial_bytes) < 4 and "🙂".encode().startswith(partial_bytes)


def test_encode_handles_duplicate_rows_null_ids_and_column_collisions(
    spark, vocabulary
):
    rows = [(1, "a", "old", 7), (1, "a", "old", 7), (None, "b", None, 8)]
    docs_df = spark.createDataFrame(
        rows, f"{TEXTS_SCHEMA}, token_ids string, input0 int"
    )
    assert collect_sorted_tuples(encode(docs_df, vocabulary)) == [
        (1, "a", [64], 7),
        (1, "a", [64], 7),
        (None, "b", [65], 8),
    ]
    assert encode(docs_df.limit(0), vocabulary).count() == 0


def test_invalid_utf8_is_replaced(spark, vocabulary):
    # Synthetic input that is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert collect_sorted_tuples(encode_and_decode(docs_df, vocabulary), "decoded") == [
        ("a�".encode(),)
    ]


def test_rank_file_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="256"):
        BpeVocabulary.from_file(tmp_path / "ranks")
