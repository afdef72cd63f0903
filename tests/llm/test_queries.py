"""Test the predefined corpus queries and the pipeline on the sample datasets."""

from __future__ import annotations

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from floorglow.llm import queries, queries_sql
from floorglow.llm.frames import checkpoint_table
from floorglow.llm.token_shards import SEQUENCE_LENGTH, read_token_shards
from tests.llm.corpus import (
    get_data_dir,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.test_repeats import brute_force_remove_repeats as repeats_by_brute_force
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def session(spark):
    return spark.newSession()


@pytest.fixture(scope="module")
def sql():
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "benchmark"):
            connection.register(
                name, pq.read_table(f"{get_data_dir('sf0.01')}/{name}.parquet")
            )
        yield connection


def test_repeated_passages(session):
    rows = pq.read_table(f"{get_data_dir('sf0.001')}/documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes in repeats_by_brute_force(
            [(row["doc_id"], row["text"]) for row in rows], 50
        )
    ]
    assert sorted(
        map(
            tuple, queries.repeated_passages(session, get_data_dir("sf0.001")).collect()
        )
    ) == sorted(expected)


def test_top_inner_products(session, sql):
    expected = sql.sql(queries_sql.TOP_INNER_PRODUCTS).to_arrow_table()
    assert_same_rows(
        queries.top_inner_products(session, get_data_dir("sf0.01")), expected
    )


def test_language_model_scores(session, sql):
    scores = queries.language_model_scores(session, get_data_dir("sf0.01")).toArrow()
    assert scores["held_out"].to_pylist() == [
        zlib.crc32(b"%d" % n) % 7 == 2 for n in scores["doc_id"].to_pylist()
    ]
    sql.register("held_out", scores.filter(scores["held_out"]))
    expected = sql.sql(queries_sql.UNIGRAM_BASELINE).to_arrow_table()
    assert_same_rows(scores.select(expected.column_names), expected)


def test_quality_scores_have_high_recall_on_holdout_set(session, sql):
    sql.register(
        "scores", queries.quality_scores(session, get_data_dir("sf0.01")).toArrow()
    )
    holdout = sql.sql("FROM scores JOIN labels USING (doc_id) WHERE held_out")
    recalls = holdout.aggregate("avg((predicted = quality)::INT)", "quality")
    assert [recall >= 0.9 for (recall,) in recalls.fetchall()] == [True, True]


def test_benchmark_leaks_include_all_verbatim_matches(session, sql):
    verbatim_matches = sql.sql(
        "SELECT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    )
    flagged = (
        queries.benchmark_leaks(session, get_data_dir("sf0.01"))
        .filter("contaminated")
        .select("doc_id")
        .collect()
    )
    assert (
        set(verbatim_matches.fetchall()) <= set(map(tuple, flagged))
        and 0 < len(flagged) < 50
    )


def test_each_stage_takes_effect_and_handles_edge_cases(spark):
    data_dir = get_data_dir("sf0.01")
    source_df = queries.read_table(spark, data_dir, "documents")
    docs_df = with_conflicting_columns(
        source_df.unionByName(
            documents(spark, edge_case_documents()), allowMissingColumns=True
        )
    )
    columns = docs_df.columns
    ids_by_stage = [[row.doc_id for row in docs_df.select("doc_id").collect()]]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_table(stage(spark, docs_df, data_dir), name)
        assert docs_df.columns == columns
        ids_by_stage.append([row.doc_id for row in docs_df.select("doc_id").collect()])
        assert set(ids_by_stage[-1]) < set(ids_by_stage[-2])
    assert len(ids_by_stage[3]) > 0.7 * len(ids_by_stage[0]) and len(
        ids_by_stage[4]
    ) > len(set(ids_by_stage[4]))
    sequences = (
        corpus_pipeline.write_tokens(spark, docs_df, data_dir)
        .select("doc_ids")
        .collect()
    )
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(
        ids_by_stage[-1]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_pipeline_resumes_after_last_completed_stage(spark, out):
    data_dir = get_data_dir("sf0.001")
    started_stages = []

    def make_filter_stage(condition: str):
        def stage(_spark, docs_df, _data_dir):
            started_stages.append(condition)
            return docs_df.filter(condition)

        return "filter", stage

    even = "doc_id % 2 = 0"
    failing = "assert_true(doc_id < 50, 'stopped') IS NULL"
    multiple_of_three = "doc_id % 3 = 0"
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(
            spark, data_dir, [make_filter_stage(even), make_filter_stage(failing)], out
        )
    resumed_df = corpus_pipeline.run(
        spark,
        data_dir,
        [make_filter_stage(even), make_filter_stage(multiple_of_three)],
        out,
    )
    assert started_stages == [even, failing, multiple_of_three]
    assert_same_rows(
        resumed_df,
        queries.read_table(spark, data_dir, "documents").filter("doc_id % 6 = 0"),
    )


def test_cli_writes_readable_shards(spark, out):
    corpus_pipeline.main(
        ["--tables", get_data_dir("sf0.001"), "--out", out, "--key", "5"]
    )
    assert {len(sequence) for sequence in read_token_shards(out)} == {SEQUENCE_LENGTH}
