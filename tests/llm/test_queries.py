"""Run the built-in queries on the smallest tables, checking schemas and comparing results with independent implementations."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from castline.llm import queries, queries_sql
from tests.llm.support import library_encoder
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_pii import REFERENCE_PATTERNS, find_reference_seed_spans
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def run(spark, small):
    def run_query(query, leading_columns_ddl):
        result_df = query(spark, small.folder)
        expected_schema = StructType.fromDDL(leading_columns_ddl)
        assert result_df.dtypes[: len(expected_schema)] == [
            (field.name, field.dataType.simpleString()) for field in expected_schema
        ]
        return sorted(
            collect_rows(result_df), key=lambda row: row[expected_schema.names[0]]
        )

    return run_query


@pytest.fixture(scope="module")
def documents(small):
    return (
        pq.read_table(f"{small.folder}/documents.parquet").sort_by("doc_id").to_pylist()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, columns, sql",
    [
        (
            queries.balanced_shards,
            "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
            queries_sql.BYTE_BALANCED_SHARDS,
        ),
        (
            queries.embedding_duplicates,
            "vec_id long, n_links long, component_id long, kept boolean",
            queries_sql.EMBEDDING_COMPONENTS,
        ),
        (
            queries.near_duplicate_groups,
            "doc_id long, n_shingles long, component_id long",
            queries_sql.SHINGLE_COMPONENTS,
        ),
    ],
    ids=["shards", "embeddings", "shingles"],
)
def test_query_matches_sql(run, small, query, columns, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small.folder}/{table}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    rows = [
        {name: row[name] for name in expected.column_names}
        for row in run(query, columns)
    ]
    assert_same_rows(rows, expected.to_pylist())


def test_nearest_embeddings(run, small):
    rows = run(
        queries.nearest_embeddings, "query_id long, rank int, vec_id long, score double"
    )
    matrix = np.array(
        pq.read_table(f"{small.folder}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert compute_recall(rows, matrix, range(0, len(matrix), 20), 20) >= 0.9


def test_url_verdicts(run):
    rows = run(
        queries.url_verdicts,
        "page_id long, host string, path string, rule string, verdict string",
    )
    for row in rows:
        tld = row["host"][-4:]
        path_prefix = row["path"][:4]
        is_blocked = (
            path_prefix != "/en/"
            if tld == ".net"
            else (tld, path_prefix) == (".com", "/de/")
        )
        assert row["verdict"] == ("block" if is_blocked else "allow")
    assert {row["verdict"] for row in rows} == {"allow", "block"}


def test_bpe_round_trip(run, documents):
    rows = run(
        queries.bpe_round_trip,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    for row, document in zip(rows, documents, strict=True):
        token_ids = library_encoder()(document["text"])
        digests = sha256(" ".join(map(str, token_ids))), sha256(document["text"])
        assert list(row.values()) == [document["doc_id"], len(token_ids), *digests]


def test_document_languages(run, documents):
    rows = run(
        queries.document_languages,
        "doc_id long, held_out boolean, lang_pred string, score double",
    )
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1 for doc in documents
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for row, doc in zip(rows, documents)
                if row["held_out"]
            ]
        )
        >= 0.95
    )


def test_source_mix(run, documents):
    rows = run(
        queries.source_mix,
        "doc_id long, size long, source_size long, target double, taken long",
    )
    sizes = [len(document["text"].encode().split()) for document in documents]
    assert [row["size"] for row in rows] == sizes
    assert 0 <= 1.5 * sum(sizes) - sum(row["taken"] for row in rows) < max(sizes)


def test_personal_data(run, documents):
    count_columns_ddl = ", ".join(f"n_{kind} long" for kind in REFERENCE_PATTERNS)
    rows = run(
        queries.personal_data,
        f"doc_id long, {count_columns_ddl}, base_sha256 string, spans string",
    )
    for row, document in zip(rows, documents, strict=True):
        seeds = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_seed_spans(document["text"])
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            seeds.count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert row["base_sha256"] == sha256(seeds)
        assert (
            ",".join(
                span for span in row["spans"].split(",") if span in seeds.split(",")
            )
            == seeds
        )
        assert (
            not row["spans"]
            or sum(map(str.isdigit, document["text"])) >= 6
            or "@" in document["text"]
        )
    assert any(row["spans"] for row in rows)


def test_unigram_token_counts(run, documents):
    for row, document in zip(
        run(queries.unigram_token_counts, "doc_id long, n_tokens long"),
        documents,
        strict=True,
    ):
        assert (
            len(document["text"].split())
            <= row["n_tokens"]
            <= len(document["text"].encode()) + 1
        )
