"""Ready-made corpus queries. Each takes a session and a folder with ``documents.parquet``, and returns a DataFrame.

The classifiers also read ``labels.parquet``, which holds ``(doc_id, quality, toxic)`` for some of the documents.
Where plain SQL can state a result, a file in ``sql`` does, and the tests hold the query to it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import (
    exact_dedup,
    language_model,
    licenses,
    mixing,
    piece_codec,
    quality,
    simhash,
    toxicity,
)
from reelkit.llm.batches import configure_arrow_batch_size
from reelkit.llm.corpus import in_fold
from reelkit.llm.token_counts import count_tokens, load_counter
from reelkit.operators.frames import ensure_parallelism
from reelkit.sources.scratch import scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_EPOCHS = 2
THRESHOLD = 0.3
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096


def definition(name: str) -> str:
    """Read the DuckDB statement from ``sql/<name>.sql``."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from ``data_dir`` and configure the session's Arrow batch size for large rows."""
    configure_arrow_batch_size(spark)
    return ensure_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), min_task_bytes=1 << 20
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column as ``(doc_id, label)``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(label_col).alias("label")
    )


def create_temp_digest_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """Create a digest index in scratch space for deduplicating within a single corpus."""
    return exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index"))


def build_default_mix(docs: DataFrame) -> mixing.CorpusMix:
    """Build a mix of 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.round_robin_weights(*SOURCE_WEIGHTS), MIX_SCALE, MIX_MAX_EPOCHS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = quality.fit_quality(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(
        quality.score_quality(docs, model),
        held_out,
        "n_passages",
        "top_passage",
        "top_attention",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out one of seven folds from language model training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per matched license text or notice. Unmatched documents get one row with null license fields."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", F.inline_outer("licenses")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(read_documents(spark, data_dir), load_counter(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents as token ids, and report whether they match ``sentencepiece`` and round-trip to the text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return piece_codec.encode_documents(docs, piece_codec.load_codec(TOKENIZER)).drop(
        "text"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one with the same text, treating whitespace characters as equivalent."""
    return exact_dedup.deduplicate(
        read_documents(spark, data_dir), create_temp_digest_index(spark)
    ).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    usage = build_default_mix(read_documents(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-trigram SimHash and its connected component at a maximum Hamming distance of 2."""
    return simhash.find_near_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )
