"""Integration tests for the queries and pipeline on sample, edge-case and empty corpora."""

from __future__ import annotations

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from prodrome.definitions import get_sql_definition
from prodrome.llm import queries
from prodrome.llm.documents import read_corpus_table
from prodrome.session import map_concurrently
from prodrome.storage import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_prose,
    with_clashing_columns,
)

TABLES = ("documents", "labels", "benchmark")
PER_DOCUMENT_QUERIES = [
    queries.language_id,
    queries.sentencepiece_round_trip,
    queries.benchmark_contamination,
    queries.token_store_round_trip,
    queries.quality_scores,
    queries.simhash_groups,
    queries.quality_rule_verdicts,
    queries.language_model_scores,
    queries.licence_scan,
]


def write_corpus(folder: Path, template_corpus: str, **tables: list[tuple]) -> str:
    for name in TABLES:
        schema = pq.read_schema(Path(template_corpus, f"{name}.parquet"))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def assign_folds(doc_ids: pd.Series, n_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.fixture(scope="module")
def documents(medium_study) -> pd.DataFrame:
    """Return the sample documents with their labels and a flag for verbatim benchmark contamination."""
    texts, labels, benchmark = (
        pd.read_parquet(f"{medium_study}/{name}.parquet") for name in TABLES
    )
    texts["leaks"] = texts.text.str.lower().str.contains(
        "|".join(map(re.escape, benchmark.text.str.lower()))
    )
    return texts.merge(labels, how="left").sort_values("doc_id")


@pytest.fixture(scope="module")
def odd_corpus(small_study, tmp_path_factory) -> str:
    rows = [
        *(
            (doc_id, text, "en" if doc_id != 3 else None)
            for doc_id, text in EDGE_CASE_ROWS
        ),
        (50, generate_prose(200, 50), "en"),
    ]
    labels = [(2, 1), (2, 1), (3, 1), (50, 1), (100, 1), (112, 0), (1, None), (None, 1)]
    items = [(1, generate_prose(20, 50)), (None, None), (2, "")]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        small_study,
        documents=rows,
        labels=labels,
        benchmark=items,
    )


@pytest.mark.parametrize(
    "query", [queries.quality_rule_verdicts, queries.language_model_scores]
)
@pytest.mark.parametrize("corpus_name", ["small_study", "odd_corpus"])
def test_query_matches_sql_definition(spark, request, query, corpus_name):
    corpus = request.getfixturevalue(corpus_name)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        assert_same_rows(
            query(spark, corpus), pa.table(connection.sql(get_sql_definition(query)))
        )


def test_language_id_accuracy_on_held_out_fold(spark, medium_study, documents):
    result = documents.merge(queries.language_id(spark, medium_study).toPandas())
    assert result.held_out.equals(assign_folds(result.doc_id, 4) == 2)
    assert (result.lang == result.lang_pred)[result.held_out].mean() >= 0.99


def test_quality_classifier_accuracy_on_held_out_fold(spark, medium_study, documents):
    result = documents.merge(queries.quality_scores(spark, medium_study).toPandas())
    assert result.held_out.equals(assign_folds(result.doc_id, 3) == 1)
    acceptance_rates = result[result.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.1


def test_digests_match_reference_tokenizers(
    spark, medium_study, documents, piece_library, byte_tokenizer
):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = zip(documents.doc_id, map(piece_library.encode, documents.text))
    digests = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(piece_library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert to_multiset(
        queries.sentencepiece_round_trip(spark, medium_study)
    ) == to_multiset(digests)

    tokens = [
        np.array([*byte_tokenizer.encode(text).ids, 2], "<u4")
        for text in documents.text
    ]
    expected = zip(
        documents.doc_id,
        np.cumsum([0, *map(len, tokens)]),
        map(len, tokens),
        map(zlib.crc32, tokens),
    )
    assert to_multiset(
        queries.token_store_round_trip(spark, medium_study)
    ) == to_multiset(expected)


def test_detects_contamination_and_licences_in_sample(spark, medium_study, documents):
    result = documents.merge(
        queries.benchmark_contamination(spark, medium_study).toPandas()
    )
    assert result.leaks.any() and result.contaminated.equals(result.leaks)

    result = documents.merge(queries.licence_scan(spark, medium_study).toPandas())
    licence_by_keyword = {
        "MIT License": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
        "reserved": "proprietary",
    }
    assert result.licence.equals(
        result.text.str.extract(f"({'|'.join(licence_by_keyword)})")[0]
        .map(licence_by_keyword)
        .fillna("unknown")
    )


def test_queries_return_one_result_per_edge_case_row(spark, odd_corpus):
    expected = to_multiset(
        read_corpus_table(spark, odd_corpus, "documents").select("doc_id")
    )
    for rows in map_concurrently(
        spark, lambda query: query(spark, odd_corpus).collect(), PER_DOCUMENT_QUERIES
    ):
        assert to_multiset(row[:1] for row in rows) == expected


def test_empty_tables_produce_empty_results(spark, small_study, tmp_path):
    corpus = write_corpus(tmp_path, small_study)
    all_queries = [
        *PER_DOCUMENT_QUERIES,
        queries.token_length_histogram,
        corpus_pipeline.run,
    ]
    assert not any(
        map_concurrently(
            spark, lambda query: query(spark, corpus).collect(), all_queries
        )
    )


def test_pipeline_keeps_only_clean_deduplicated_documents(
    spark, medium_study, documents
):
    result = corpus_pipeline.run(spark, medium_study).toPandas()
    retained = documents.merge(result[["doc_id", "decoded"]])
    assert retained.text.is_unique and retained.decoded.equals(retained.text)
    assert not retained.leaks.any() and not (retained.quality == 0).any()
    clean = documents[
        (documents.quality == 1) & ~documents.leaks & ~documents.text.duplicated()
    ]
    assert clean.doc_id.isin(retained.doc_id).mean() >= 0.99


def test_each_filter_stage_returns_strict_subset_of_edge_case_rows(spark, odd_corpus):
    docs = with_clashing_columns(
        read_corpus_table(spark, odd_corpus, "documents"),
        "score",
        "quality",
        "language",
        "ids",
    )
    *filters, (_, tokenise) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered = materialize(stage(spark, docs, odd_corpus), name)
        assert filtered.columns == docs.columns and to_multiset(filtered) < to_multiset(
            docs
        ), name
        docs = filtered
    assert {-5, 1, 3, None} <= {
        row["doc_id"] for row in tokenise(spark, docs, odd_corpus).collect()
    }
