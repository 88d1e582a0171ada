import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from castline.llm.sharding import assign_shards, line_bytes, write_shards
from tests.llm.support import TEXTS_SCHEMA, create_texts_df
from tests.support import (
    LARGE_INPUT_CONF,
    collect_rows,
    settings,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("shards", [1, 8, 500])
def test_assigns_shards_by_global_cumulative_size(spark, shards):
    rng = random.Random(1)
    texts = [rng.choice([None, "", "é" * rng.randint(1, 400)]) for _ in range(300)] + [
        "x" * 20_000
    ]
    sizes = [len((text or "").encode()) + 1 for text in texts]
    expected, shard_row_counts = [], Counter()
    for doc_id, size in enumerate(sizes):
        shard = int((sum(sizes[:doc_id]) + size / 2) * shards / sum(sizes))
        expected.append((doc_id, sum(sizes[:doc_id]), shard, shard_row_counts[shard]))
        shard_row_counts[shard] += 1
    with settings(spark, LARGE_INPUT_CONF):
        sharded_df = assign_shards(
            create_texts_df(spark, texts).repartition(5), shards, line_bytes()
        )
        assert (
            sorted(
                collect_sorted_tuples(
                    sharded_df, "doc_id", "byte_offset", "shard", "slot"
                )
            )
            == expected
        )


def test_handles_duplicate_and_null_keys_column_collisions_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [(None, "a", "x")] * 6 + [(1, "a", "x")] * 6, f"{TEXTS_SCHEMA}, shard string"
    )
    with settings(spark, LARGE_INPUT_CONF):
        assignments = collect_sorted_tuples(
            assign_shards(docs_df, 4, line_bytes()), "shard", "slot", "doc_id"
        )
    assert assignments == [
        (shard, slot, None if shard < 2 else 1)
        for shard in range(4)
        for slot in range(3)
    ]
    assert collect_sorted_tuples(
        assign_shards(docs_df.limit(2), 4, lit(None)), "shard", "slot"
    ) == [(0, 0), (0, 1)]
    assert collect_rows(assign_shards(docs_df.limit(0), 4, line_bytes())) == []


def test_write_shards_preserves_row_order(spark, tmp_path):
    with settings(spark, LARGE_INPUT_CONF):
        write_shards(
            assign_shards(create_texts_df(spark, ["text"] * 90), 2, line_bytes()),
            str(tmp_path / "shards"),
        )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert len(files) > 2
    assert [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == list(range(90))
