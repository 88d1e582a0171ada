"""Lemmatize text: split it into normalized tokens, remove stop words and look up the rest in a lexicon.

Spark can't join array elements to a table without exploding them and regrouping with a shuffle.
If the lookup table's measured size is small, it is broadcast and applied to Arrow batches to avoid
shuffling tokens. Larger tables fall back to a join.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)

from castline.functions.arrays import collect_in_order
from castline.functions.batches import (
    in_slices,
    limit_arrow_batch_size,
    group_into_lists,
)
from castline.functions.text import PUNCTUATION_PATTERN, extract_normalized_words
from castline.operators.sizing import SizedFrame, measure

_POSTINGS_SCHEMA = (
    "array<struct<lemma string, occurrences bigint, segment_ids array<int>>>"
)


def build_lemma_lookup(lexicon: DataFrame) -> SizedFrame:
    """Return one row per word the lexicon replaces or removes, with its smallest lemma and a stop word flag.

    Stop words match case-insensitively, while lemmas require an exact match on the form.
    """
    return measure(
        lexicon.groupBy(expr("if(is_stopword, lower(form), form) AS word"))
        .agg(F.min("lemma").alias("lemma"), bool_or("is_stopword").alias("is_stopword"))
        .filter("is_stopword OR lemma != word")
    )


def _join_lemmas(tokens: DataFrame, words: SizedFrame) -> DataFrame:
    """Replace ``word`` with ``lemma``, which is null for stop words."""
    lemma = expr("if(is_stopword, NULL, coalesce(lemma, word))")
    return (
        tokens.join(words.for_join(), "word", "left")
        .withColumn("lemma", lemma)
        .drop("word", "is_stopword")
    )


def _tokenize_and_lemmatize(
    texts: pa.Array, words: pa.RecordBatch
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each token's text index and lemma, in order. Each distinct token is normalized and looked up once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), PUNCTUATION_PATTERN, ""
    )
    matches = words.take(pc.index_in(normalized, words["word"]))
    drop_mask = pc.or_(
        pc.equal(normalized, ""), matches["is_stopword"].fill_null(False)
    )
    lemmas = (
        pc.if_else(drop_mask, None, pc.coalesce(matches["lemma"], normalized))
        .dictionary_encode()
        .take(tokens.indices)
    )
    return (
        pc.list_parent_indices(token_lists).filter(lemmas.is_valid()).to_numpy(),
        lemmas.drop_null(),
    )


def _build_lemma_lists(texts: pa.Array, words: pa.RecordBatch) -> pa.ListArray:
    text_idx, lemmas = _tokenize_and_lemmatize(texts, words)
    return group_into_lists(lemmas.dictionary_decode(), text_idx, len(texts))


def _build_paragraph_lemma_lists(
    files: pa.ListArray, words: pa.RecordBatch
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pc.subtract(files.offsets, files.offsets[0]),
        _build_lemma_lists(files.flatten(), words),
    )


def _build_postings(files: pa.ListArray, words: pa.RecordBatch) -> pa.ListArray:
    texts = files.flatten()
    paragraph_idx, lemmas = _tokenize_and_lemmatize(texts, words)
    file_offsets = files.offsets.to_numpy() - files.offsets[0].as_py()
    paragraph_to_file = np.repeat(np.arange(len(files)), np.diff(file_offsets))
    # Pack the file, lemma and paragraph indices into one integer key so a single sort groups by all three.
    posting_keys = (
        paragraph_to_file[paragraph_idx] * len(lemmas.dictionary)
        + lemmas.indices.to_numpy()
    )
    unique_keys, counts = np.unique(
        posting_keys * len(texts) + paragraph_idx, return_counts=True
    )
    posting_keys, paragraph_idx = np.divmod(unique_keys, len(texts))
    posting_offsets = np.flatnonzero(np.diff(posting_keys, prepend=-1))
    file_idx, lemma_idx = np.divmod(
        posting_keys[posting_offsets], len(lemmas.dictionary)
    )
    segment_ids = pa.array(
        paragraph_idx - file_offsets[paragraph_to_file[paragraph_idx]] + 1, pa.int32()
    )
    fields = {
        "lemma": lemmas.dictionary.take(lemma_idx),
        "occurrences": np.add.reduceat(counts, posting_offsets),
        "segment_ids": pa.ListArray.from_arrays(
            np.append(posting_offsets, len(unique_keys)).astype(np.int32), segment_ids
        ),
    }
    return group_into_lists(
        pa.record_batch(fields).to_struct_array(), file_idx, len(files)
    )


def _apply_lemma_udf(
    batch_fn: Callable, result_type: str, words: SizedFrame, texts: str
) -> Column:
    lookup_table = words.frame.toArrow()
    lookup_batch = pa.record_batch(
        [column.combine_chunks() for column in lookup_table.columns],
        lookup_table.column_names,
    )
    broadcast_lookup = words.frame.sparkSession.sparkContext.broadcast(lookup_batch)

    def lemmatize(batch: pa.Array) -> pa.Array:
        return in_slices(
            batch, lambda batch_slice: batch_fn(batch_slice, broadcast_lookup.value)
        )

    # Mark the UDF nondeterministic so downstream filters reuse its result instead of evaluating it again.
    return arrow_udf(lemmatize, result_type).asNondeterministic()(texts)


def with_lemmas(paragraphs: DataFrame, words: SizedFrame) -> DataFrame:
    """Replace each paragraph's ``text`` with ``finished``, the ordered list of its lemmas.

    The remaining columns must uniquely identify each paragraph.
    """
    key_cols = [name for name in paragraphs.columns if name != "text"]
    if words.is_small:
        lemmas = _apply_lemma_udf(
            _build_lemma_lists, "array<string>", words, "text"
        ).alias("finished")
        return limit_arrow_batch_size(paragraphs).select(*key_cols, lemmas)
    tokens = paragraphs.select(
        *key_cols,
        posexplode_outer(extract_normalized_words(col("text"))).alias("_place", "word")
    )
    lemmas = array_compact(collect_in_order(col("lemma"), "_place")).alias("finished")
    return _join_lemmas(tokens, words).groupBy(*key_cols).agg(lemmas)


def with_lemma_lists(files: DataFrame, words: SizedFrame) -> DataFrame:
    """Replace each file's ``texts`` with ``lists``, which holds one list of lemmas per paragraph.

    Files with no paragraphs may be dropped. ``path`` must uniquely identify each file.
    """
    passthrough_cols = [name for name in files.columns if name != "texts"]
    if words.is_small:
        lemma_lists = _apply_lemma_udf(
            _build_paragraph_lemma_lists, "array<array<string>>", words, "texts"
        ).alias("lists")
        return limit_arrow_batch_size(files).select(*passthrough_cols, lemma_lists)
    paragraphs = with_lemmas(
        files.select("path", posexplode("texts").alias("place", "text")), words
    )
    lemma_lists = paragraphs.groupBy("path").agg(
        collect_in_order(col("finished"), "place").alias("lists")
    )
    return (
        lemma_lists
        if passthrough_cols == ["path"]
        else files.select(passthrough_cols).join(lemma_lists, "path")
    )


def with_postings(files: DataFrame, words: SizedFrame) -> DataFrame:
    """Replace each file's ``texts`` (one per paragraph) with ``postings``. Files with no lemmas are dropped.

    Each posting holds a lemma, its occurrence count and the segment_ids of the paragraphs containing it.
    The remaining columns must uniquely identify each file.
    """
    key_cols = [name for name in files.columns if name != "texts"]
    if words.is_small:
        postings = _apply_lemma_udf(
            _build_postings, _POSTINGS_SCHEMA, words, "texts"
        ).alias("postings")
        return (
            limit_arrow_batch_size(files)
            .select(*key_cols, postings)
            .filter(array_size("postings") > 0)
        )
    paragraphs = files.select(*key_cols, posexplode("texts").alias("place", "text"))
    tokens = paragraphs.select(
        *key_cols, "place", explode(extract_normalized_words(col("text"))).alias("word")
    )
    return (
        _join_lemmas(tokens, words)
        .dropna(subset="lemma")
        .groupBy(*key_cols, "lemma")
        .agg(
            count("*").alias("occurrences"),
            sort_array(collect_set(col("place") + 1)).alias("segment_ids"),
        )
        .groupBy(*key_cols)
        .agg(
            collect_list(struct("lemma", "occurrences", "segment_ids")).alias(
                "postings"
            )
        )
    )
