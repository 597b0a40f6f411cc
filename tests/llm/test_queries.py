"""Tests for the predefined queries and the corpus pipeline, run against the test tables."""

import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ratingflow.llm import queries
from ratingflow.llm.staging import stage
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, corpus
from tests.llm.test_repeated_spans import (
    brute_force_repeated_spans as spans_by_brute_force,
)
from tests.llm.test_tokens import token_ids_to_bytes, plain_ids
from tests.support import assert_matches_sql, to_multiset


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_nearest_vectors, queries.EXACT_NEAREST_VECTORS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.common_line_removal, queries.COMMON_LINE_REMOVAL_SQL),
    ],
    ids=["vectors", "near duplicates", "lines"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert assert_matches_sql(query(spark, data_dir), sql, data_dir) > 0


def test_query_checksums_match_reference_output(spark, tiny_dir):
    docs = [
        Doc(*row)
        for row in queries.load_table(spark, tiny_dir)
        .select("doc_id", "text")
        .collect()
    ]
    assert to_multiset(queries.repeated_span_removal(spark, tiny_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in spans_by_brute_force(docs, 400)
    )
    assert to_multiset(
        queries.token_file_round_trip(spark, tiny_dir).select("doc_id", "ids_crc32")
    ) == to_multiset(
        (
            doc.doc_id,
            zlib.crc32(
                token_ids_to_bytes(plain_ids(queries.STORAGE_TOKENIZER, doc.text))
            ),
        )
        for doc in docs
    )


def test_every_pipeline_stage_takes_effect(spark, data_dir):
    stage_dfs = [queries.load_table(spark, data_dir)]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, line_deduped, doc_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    assert set(filtered) < set(raw) and len(filtered) > 0.8 * len(raw)
    assert sorted(row.doc_id for row in line_deduped) == sorted(
        row.doc_id for row in filtered
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sum(row.n_chars for row in line_deduped) < sum(
        row.n_chars for row in filtered
    )
    assert set(doc_deduped) < set(line_deduped)
    assert (
        max(Counter(row.text for row in doc_deduped if row.text.strip()).values()) == 1
    )
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    available_words, sampled_words = (
        sum(len(row.text.split()) for row in rows) for rows in (doc_deduped, mixed)
    )
    assert sampled_words == pytest.approx(1.5 * available_words, rel=0.02)
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_line_removal_keeps_one_copy_of_heavily_duplicated_text(spark, tiny_dir):
    text = "first line\nsecond line"
    docs_df = corpus(spark, [Doc(i, text) for i in range(12)])
    cleaned_df = corpus_pipeline.remove_common_lines(spark, docs_df, tiny_dir)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        0: text
    } | dict.fromkeys(range(1, 12), "")


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    docs_df = corpus(spark, EDGE_CASE_DOCS).withColumn(
        "n_chars", lit(None).cast("long")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs_df.select("doc_id", lit(1).alias("quality")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert {9007, 9010} <= packed_ids and packed_ids.isdisjoint({9001, 9002, 9003})
