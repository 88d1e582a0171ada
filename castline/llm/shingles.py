"""Word shingling and shingle overlap between documents.

Each shingle is stored as a 64-bit hash. Shingles that occur in exactly the same documents are interchangeable when
counting overlap, so they are merged into one weighted *run*, keyed by a hash of those document ids. A thousand-word
passage shared by two documents then takes one row per document, and shingles unique to one document are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, inline, pmod, xxhash64

from castline.llm.batches import add_columns, offsets_of, slice_by_bytes
from castline.operators.sizing import SizedFrame

_SLICE_BYTES = 4 * 1024 * 1024
_POSTINGS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 256
_MIN_REPEATS_IN_SLICE = 4
_MAX_HOT_SHINGLES = 1 << 20
_PAIRS_PER_CELL = 1_000_000
_PROFILE_BYTES_PER_BLOCK = 128 * 1024 * 1024


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on 64-bit integers."""
    bits = values.view(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def _is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first position in each group of equal keys. Keys must be sorted."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text and a parallel array of text indices.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``width`` words yields one shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]

    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    positions = np.arange(len(text_indices)) + text_indices * (width - 1)
    padded_hashes = np.zeros(len(text_indices) + len(texts) * (width - 1), np.uint64)
    padded_hashes[positions] = hashes[encoded.indices.to_numpy()[is_word]]
    is_shingle_start = _is_group_start(text_indices) | (
        padded_hashes[positions + width - 1] != 0
    )
    positions = positions[is_shingle_start]
    text_indices = text_indices[is_shingle_start]
    shingles = np.zeros(len(positions), np.int64)
    for shift in range(width):
        shingles = _splitmix64(shingles) ^ padded_hashes[positions + shift].view(
            np.int64
        )

    for start, stop in pairwise(
        text_indices.searchsorted(np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:stop].sort()
    is_first = _is_group_start(text_indices, shingles)
    return shingles[is_first], text_indices[is_first]


def profile_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Add ``n_shingles`` for the text column, and ``repeats``, the partial counts that ``find_hot_shingles`` sums.

    A shingle shared by several rows in a slice is emitted once, with its document count, on the first of those rows.
    """

    def profile_batch(values: pa.Array) -> list:
        shingles, text_indices = build_shingle_sets(values, width)
        distinct, counts = np.unique(shingles, return_counts=True)
        distinct = distinct[counts >= _MIN_REPEATS_IN_SLICE]
        counts = counts[counts >= _MIN_REPEATS_IN_SLICE]
        first_text_indices = text_indices[
            pc.index_in(distinct, pa.array(shingles)).to_numpy()
        ]
        order = first_text_indices.argsort()
        repeats = pa.StructArray.from_arrays(
            [distinct[order], counts[order]], ["shingle", "documents"]
        )
        offsets = offsets_of(np.bincount(first_text_indices, minlength=len(values)))
        return [
            np.bincount(text_indices, minlength=len(values)),
            pa.ListArray.from_arrays(offsets, repeats),
        ]

    schema = (
        "n_shingles bigint, repeats array<struct<shingle bigint, documents bigint>>"
    )
    return add_columns(
        texts, [col("text")], schema, lambda: profile_batch, _SLICE_BYTES
    )


def find_hot_shingles(profiles: DataFrame, min_documents: int) -> pa.Table:
    """Return shingles known to occur in at least ``min_documents`` documents, with a lower bound on their frequency.

    The list is sorted by descending frequency and capped at 16 MiB. It only affects skew handling, not results.
    """
    counts = (
        profiles.select(inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
    )
    hot_shingles = counts.filter(col("documents") >= min_documents).orderBy(
        desc("documents"), "shingle"
    )
    return hot_shingles.limit(_MAX_HOT_SHINGLES).toArrow()


def find_shared_runs(
    texts: DataFrame, width: int, num_postings: int, hot_shingles: pa.Table
) -> DataFrame:
    """Return id, run, frequency (document count) and weight (shingle count) for each run a text shares with another.

    ``texts`` has id and text columns and about ``num_postings`` shingles in total. These are shuffled once, as packed
    arrays, into buckets of bounded size. To avoid skew, each hot shingle is bucketed by document and forms its own run.
    """
    num_buckets = max(_MIN_BUCKETS, num_postings // _POSTINGS_PER_BUCKET)
    hot_hashes = pa.array(hot_shingles["shingle"].to_numpy())
    hot_counts = hot_shingles["documents"].to_numpy()

    def get_hot_indices(shingles: np.ndarray) -> np.ndarray:
        return pc.index_in(shingles, hot_hashes).fill_null(-1).to_numpy()

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                shingles, text_indices = build_shingle_sets(
                    batch["text"][row_slice], width
                )
                ids = batch["id"][row_slice].to_numpy()[text_indices]
                bucket_ids = (
                    np.where(get_hot_indices(shingles) < 0, shingles, _splitmix64(ids))
                    % num_buckets
                ).astype(np.int32)
                order = bucket_ids.astype(np.min_scalar_type(num_buckets)).argsort(
                    kind="stable"
                )
                offsets = np.append(
                    np.flatnonzero(_is_group_start(bucket_ids[order])), len(order)
                )
                packed = [
                    pa.ListArray.from_arrays(offsets, column[order])
                    for column in (shingles, ids)
                ]
                yield pa.record_batch(
                    [bucket_ids[order[offsets[:-1]]], *packed],
                    names=["bucket", "shingles", "ids"],
                )
        pa.default_memory_pool().release_unused()

    def merge_into_runs(bucket: pa.Table) -> pa.Table:
        shingles, ids = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("shingles", "ids")
        )
        sorted_shingles = np.sort(shingles)
        duplicates = pa.array(sorted_shingles[~_is_group_start(sorted_shingles)])
        shared_indices = np.flatnonzero(
            pc.is_in(shingles, duplicates).to_numpy(False)
            | (get_hot_indices(shingles) >= 0)
        )
        shared_indices = shared_indices[
            np.lexsort((ids[shared_indices], shingles[shared_indices]))
        ]
        shared_indices = shared_indices[
            _is_group_start(shingles[shared_indices], ids[shared_indices])
        ]
        shingles = shingles[shared_indices]
        ids = ids[shared_indices]

        is_start = _is_group_start(shingles)
        group_ids = np.cumsum(is_start) - 1
        run_ids = np.add.reduceat(_splitmix64(ids), np.flatnonzero(is_start))[group_ids]
        frequency = np.bincount(group_ids)[group_ids]
        hot_indices = get_hot_indices(shingles)
        run_ids[hot_indices >= 0], frequency[hot_indices >= 0] = (
            shingles[hot_indices >= 0],
            hot_counts[hot_indices[hot_indices >= 0]],
        )
        postings = pa.table({"id": ids, "run": run_ids, "frequency": frequency}).filter(
            frequency > 1
        )
        weighted_runs = postings.group_by(
            postings.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        return weighted_runs.rename_columns({"count_all": "weight"})

    return (
        texts.mapInArrow(
            bucket_postings, "bucket int, shingles array<bigint>, ids array<bigint>"
        )
        .repartitionById(
            int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket"
        )
        .groupBy("bucket")
        .applyInArrow(
            merge_into_runs, "id bigint, run bigint, frequency bigint, weight bigint"
        )
        .groupBy("id", "run", "frequency")
        .agg(F.sum("weight").alias("weight"))
    )


def _count_overlaps(pairs: pa.Table, documents: pa.Table) -> pa.Table:
    """Compute the overlap of each pair in a cell. A document's run mask is built once and reused for all its pairs."""
    pairs = pairs.sort_by("id")
    left_indices, right_indices = (
        pc.index_in(pairs[id_column], documents["id"].combine_chunks()).to_numpy()
        for id_column in ("id", "other_id")
    )
    encoded = pc.list_flatten(documents["run"]).combine_chunks().dictionary_encode()
    runs = encoded.indices.to_numpy()
    weights = pc.list_flatten(documents["weight"]).to_numpy()
    lengths = pc.list_value_length(documents["run"]).to_numpy()
    doc_offsets = offsets_of(lengths)
    run_mask = np.zeros(len(encoded.dictionary), bool)
    overlaps = np.zeros(len(pairs), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(_is_group_start(left_indices)).tolist(), len(pairs)]
    ):
        left_runs = runs[
            doc_offsets[left_indices[start]] : doc_offsets[left_indices[start] + 1]
        ]
        candidates = right_indices[start:stop]
        offsets = offsets_of(lengths[candidates])
        positions = np.arange(offsets[-1]) + np.repeat(
            doc_offsets[candidates] - offsets[:-1], lengths[candidates]
        )
        run_mask[left_runs] = True
        overlaps[start:stop] = np.add.reduceat(
            weights[positions] * run_mask[runs[positions]], offsets[:-1]
        )
        run_mask[left_runs] = False
    return pairs.drop_columns("cell").append_column("overlap", pa.array(overlaps))


def with_overlaps(pairs: SizedFrame, profiles: SizedFrame) -> DataFrame:
    """Add ``overlap``, the number of shingles shared by id and other_id. ``profiles`` holds the runs for each id.

    Documents are hash-partitioned into blocks, and the pairs between two blocks form a cell. A document's runs are
    shuffled once to each cell that needs them, regardless of how many pairs reference it there.
    """
    parallelism = pairs.frame.sparkSession.sparkContext.defaultParallelism
    target_cells = max(4 * parallelism, pairs.rows / _PAIRS_PER_CELL)
    num_blocks = math.ceil(
        max(math.sqrt(target_cells), profiles.size_bytes / _PROFILE_BYTES_PER_BLOCK)
    )
    left_block, right_block = (
        pmod(xxhash64(id_column), num_blocks) for id_column in ("id", "other_id")
    )
    cell = left_block * num_blocks + right_block
    cell_doc_ids = pairs.frame.select(
        cell.alias("cell"), explode(array("id", "other_id")).alias("id")
    ).distinct()
    documents = cell_doc_ids.join(
        profiles.frame.select("id", "runs.run", "runs.weight"), "id"
    )
    # Cost depends on comparisons rather than bytes, so set the partition count explicitly instead of by data size.
    pairs_by_cell, documents_by_cell = (
        df.repartition(max(parallelism, num_blocks**2 // 4), "cell").groupBy("cell")
        for df in (pairs.frame.withColumn("cell", cell), documents)
    )
    return pairs_by_cell.cogroup(documents_by_cell).applyInArrow(
        _count_overlaps, f"{pairs.frame.schema.toDDL()}, overlap bigint"
    )
