"""Tests for exact deduplication and the digest index that persists across batches."""

import hashlib
import re
from itertools import product

import pytest

from reelkit.llm.exact_dedup import DigestIndex, deduplicate, drop_exact_duplicates
from tests.llm.corpora import corpus, sort_rows, edge_case_rows, with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "index"), buckets=4)


def sha256(text):
    return hashlib.sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()


def test_normalises_only_ascii_whitespace_runs(spark, index):
    texts = ["".join(characters) for characters in product("aA \t\v ", repeat=4)]
    result = deduplicate(corpus(spark, enumerate(texts)), index)
    assert collect_sorted_rows(result.select("doc_id", "text_sha256")) == list(
        enumerate(map(sha256, texts))
    )


def test_keeps_one_row_with_smallest_id_per_group(spark, index):
    rows = [
        (3, "a  b"),
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a b"),
        (2, " a b"),
        (5, None),
        (4, ""),
        (None, "c"),
    ]
    assert collect_sorted_rows(
        deduplicate(corpus(spark, rows), index).select(*DECISION_COLUMNS)
    ) == [
        (None, None, 1, True),
        (None, 1, 4, False),
        (1, 1, 4, False),
        (1, 1, 4, True),
        (2, 2, 1, True),
        (3, 1, 4, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
    ]


def test_incremental_dedup_against_reopened_index_is_idempotent(spark, tmp_path, index):
    deduplicate(corpus(spark, [(10, "old"), (11, "other")]), index)
    reopened = DigestIndex(spark, str(tmp_path / "index"), buckets=9)
    assert reopened.buckets == 4
    for _ in range(2):
        result = deduplicate(
            corpus(spark, [(1, "old"), (12, "new"), (13, "new")]), reopened
        )
        assert collect_sorted_rows(result.select(*DECISION_COLUMNS)) == [
            (1, 10, 1, False),
            (12, 12, 2, True),
            (13, 12, 2, False),
        ]
        assert collect_sorted_rows(reopened.read().select("keep_id")) == [
            (10,),
            (11,),
            (12,),
        ]
    assert not spark.catalog.listTables(pattern="digest_index*")


def test_anti_join_does_not_shuffle_bucketed_index(spark, index):
    deduplicate(corpus(spark, enumerate("abcdefgh")), index)
    plan = get_physical_plan(
        index.unseen(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_preserves_extra_columns_for_edge_case_rows(spark, index, no_broadcast):
    docs = with_clashing_columns(corpus(spark, edge_case_rows()))
    expected_by_digest = {}
    for row in sorted(edge_case_rows(), key=lambda row: (row[0] is None, row[0])):
        expected_by_digest.setdefault(sha256(row[1]), row)
    deduped_df = drop_exact_duplicates(docs, index)
    assert deduped_df.dtypes == docs.dtypes and not re.search(
        "Python|Pandas", get_physical_plan(deduped_df)
    )
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text", "row_key")
    ) == sort_rows((*row, "extra") for row in expected_by_digest.values())


def test_handles_skewed_duplicate_group(spark, index, no_broadcast):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )
    result = deduplicate(docs, index)
    assert "_slice" in get_physical_plan(result)
    counts = collect_sorted_rows(result.groupBy("group_size", "kept").count())
    assert counts == [(1, True, 6_000), (3_000, False, 2_999), (3_000, True, 1)]


def test_handles_empty_corpus(spark, index):
    assert drop_exact_duplicates(corpus(spark, []), index).isEmpty()
