"""Tests for the helpers shared by all corpus operators."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelkit.llm import batches
from reelkit.llm.batches import TextBytes, iter_group_slices
from reelkit.llm.corpus import in_fold, with_shuffle_key
from tests.llm.corpora import corpus
from tests.support import collect_sorted_rows


def decode_spans(text_bytes, spans):
    words = [
        text_bytes.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    return [words[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])]


def test_word_spans_respect_text_boundaries_in_sliced_array():
    text_bytes = TextBytes.of(pa.array(["skipped", "it’s\vé", "", "a-1😀b ©", "z"])[1:])
    assert decode_spans(text_bytes, text_bytes.words()) == [
        ["it’s", "é"],
        [],
        ["a-1😀b", "©"],
        ["z"],
    ]
    assert decode_spans(text_bytes, text_bytes.bare_words()) == [
        ["it", "s", "é"],
        [],
        ["a", "1", "b"],
        ["z"],
    ]


def test_word_hashes_are_consistent_and_collision_free_across_slices(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 700)
    words = [str(number % 997) + "\0" * (number % 2) for number in range(5_000)]
    text_bytes = TextBytes.of(pa.array([" ".join(words)]))
    hashes = text_bytes.hashes(text_bytes.words().starts, text_bytes.words().ends)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_slices_cover_all_groups_and_isolate_oversized_group():
    assert list(iter_group_slices(np.array([0, 2, 4, 4, 20, 21]), 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [None, *range(-20, 20)]
    expected = [
        (n, n is not None and zlib.crc32(str(n).encode()) % 5 == 2) for n in ids
    ]
    assert (
        collect_sorted_rows(
            corpus(spark, ((n, "") for n in ids)).select("doc_id", in_fold(5, 2))
        )
        == expected
    )


def test_shuffle_key_is_salted_only_for_heavily_duplicated_rows(spark):
    skewed_df = spark.range(30_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "0L AS text_hash"
    )
    keyed_df = with_shuffle_key(skewed_df, seed=1)
    assert keyed_df.groupBy("draw").count().agg(F.max("count")).first()[0] < 3_000
    assert collect_sorted_rows(keyed_df.dropna()) == collect_sorted_rows(
        with_shuffle_key(skewed_df.dropna(), seed=1)
    )
