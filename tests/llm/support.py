"""Synthetic text generation and shared helpers for the training-data operator tests."""

import base64
import random
from functools import cache
from pathlib import Path

import tiktoken

from castline.llm.byte_bpe import SPLIT_PATTERN
from castline.llm.queries import get_tokenizer_path
from tests.support import collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXTS_SCHEMA = "doc_id bigint, text string"

# Syllables for each synthetic language.
SYLLABLES = {
    "north": ["sk", "ett", "orn", "ul", "ag", "vin", "st"],
    "south": ["la", "mi", "ño", "ca", "re", "to", "st"],
    "east": ["ка", "но", "ри", "сть", "ов"],
}


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), TEXTS_SCHEMA)


def collect_column_by_id(df, name, key="doc_id"):
    """Collect the values of column ``name``, ordered by ``key``."""
    return [row[name] for row in sorted(collect_rows(df), key=lambda row: row[key])]


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


@cache
def library_encoder(name="byte_bpe_50k.tiktoken"):
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
