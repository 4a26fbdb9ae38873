"""Tests for the corpus pipeline and the built-in queries, checked against their reference SQL and sample labels."""

import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelkit.llm import queries
from reelkit.llm.__main__ import QUERIES, main
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    create_arrow_table,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    run_queries_concurrently,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def write_corpus(folder, documents, labels=()):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, documents), folder / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id bigint, toxic int", labels),
        folder / "labels.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory, sample_tables):
    """Write a corpus of the sample documents and edge-case texts, and return its path."""
    texts = (
        pq.read_table(f"{sample_tables}/documents.parquet")["text"].to_pylist()
        + 2 * EDGE_CASE_TEXTS
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        ((n - 5, text, None) for n, text in enumerate(texts)),
    )


def test_exact_duplicates_cli_matches_reference_sql(spark, odd_corpus, tmp_path):
    main(
        [
            "exact_duplicates",
            "--tables",
            odd_corpus,
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    expected = run_sql(queries.definition("exact_duplicates"), odd_corpus)
    assert_same_table(pq.read_table(tmp_path / "result"), expected)


def test_unigram_scores_match_reference_sql_and_network_improves_on_them(
    spark, odd_corpus
):
    scores = queries.language_model_scores(spark, odd_corpus).toArrow()
    expected = run_sql(queries.definition("unigram_scores"), odd_corpus)
    assert_same_table(scores.drop_columns(["score", "perplexity"]), expected)
    held_out = scores.to_pandas().query("held_out")
    assert held_out.base_score.sum() < held_out.score.sum() < 0


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_held_out_accuracy(spark, sample_tables, query, label, folds, fold):
    folder = str(Path(sample_tables).with_name("sf0.01"))
    rows = (
        query(spark, folder)
        .join(queries.read_labels(spark, folder, label), "doc_id")
        .toPandas()
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % folds == fold for n in rows.doc_id
    ]
    held_out = rows.query("held_out")
    assert (held_out.predicted == held_out.label).groupby(
        held_out.label
    ).mean().min() > 0.6
    assert (held_out.predicted == held_out.label).mean() > 0.93


def test_detects_license_notices(spark, sample_tables):
    docs = queries.read_documents(spark, sample_tables)
    docs_with_notice = docs.where(
        "text RLIKE '(?i)(licensed|released) under|all rights reserved'"
    ).select("doc_id")
    matches = queries.license_matches(spark, sample_tables)
    assert matches.select("doc_id").distinct().count() == docs.count()
    assert (
        set(collect_sorted_rows(matches.where("license IS NOT NULL").select("doc_id")))
        >= set(collect_sorted_rows(docs_with_notice))
        != set()
    )


def test_token_counts_match_encoded_lengths(spark, sample_tables):
    encoded = queries.encoded_documents(spark, sample_tables).where(
        "parity AND round_trip"
    )
    counts = queries.token_counts(spark, sample_tables).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        encoded.selectExpr("doc_id", "size(ids)", "size(ids) > 4096")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "grubnik" is a made-up insult.
    rows = [
        (n, random_text(n, 100) + " grubnik" * (n % 4 == 0), "ab"[n < 130])
        for n in range(100, 180)
    ]
    long_text = random_text(0, 5_000)
    rows += [
        (200, long_text, "a"),
        (201, long_text.replace(" ", "\n"), "b"),
        (202, long_text + " more", "b"),
    ]
    edge_cases = [(doc_id, text, None) for doc_id, text in edge_case_rows()]
    folder = write_corpus(
        tmp_path, rows + edge_cases, ((n, int(n % 4 == 0)) for n in range(100, 160))
    )
    docs = with_clashing_columns(queries.read_documents(spark, folder))
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.where("doc_id BETWEEN 100 AND 202").select("doc_id")
                )
            ]
        )
    non_toxic_ids = [n for n in range(100, 180) if n % 4]
    assert ids_by_stage[:3] == [
        [*non_toxic_ids, 200, 201, 202],
        [*non_toxic_ids, 200, 202],
        [*non_toxic_ids, 200],
    ]
    assert ids_by_stage[3] == ids_by_stage[4] == sorted(2 * ids_by_stage[2])
    assert docs.where("NOT (parity AND round_trip)").isEmpty()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result.isEmpty() and "ids" in result.columns


def test_malformed_bytes_are_read_as_replacement_characters(spark, tmp_path_factory):
    # Synthetic malformed UTF-8: invalid bytes, a truncated sequence, and an overlong encoding.
    raw_texts = [
        random_text(0, 80).encode(),
        b"stray \xff\xfe bytes",
        b"cut \xe6\x97",
        b"\xc0\xaf All rights reserved",
    ]
    labels = pa.table(
        {"doc_id": range(4), "quality": [1, 0, 1, 0], "toxic": [0, 0, 0, 0]}
    )

    def run_all_queries(texts):
        folder = tmp_path_factory.mktemp("damaged")
        pq.write_table(
            pa.table({"doc_id": range(4), "text": texts, "source": texts}),
            folder / "documents.parquet",
        )
        pq.write_table(labels, folder / "labels.parquet")
        pipeline = {"pipeline": lambda *args: corpus_pipeline.run(*args).drop("source")}
        return run_queries_concurrently(spark, pipeline | QUERIES, str(folder))

    expected = run_all_queries(
        pa.array([text.decode(errors="replace") for text in raw_texts])
    )
    for name, future in run_all_queries(pa.array(raw_texts).view(pa.string())).items():
        assert set(future.result()["doc_id"].to_pylist()) == {0, 1, 2, 3}, name
        assert_same_table(future.result(), expected[name].result())
